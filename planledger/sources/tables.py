"""The planning tables and how to read them.

Every table is read with its declared schema, so a scan never infers types and
only the columns a plan uses are read (Parquet column pruning); filters on
budget, account or period reach the scan as pushed predicates.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "fiscal_period": (
        "fiscal_period_id BIGINT, fiscal_year SMALLINT, fiscal_quarter SMALLINT, fiscal_month SMALLINT, "
        "period_name STRING, period_start_date DATE, period_end_date DATE, is_closed BOOLEAN, "
        "closed_by_user_id BIGINT, closed_date_time TIMESTAMP_NTZ, is_adjustment_period BOOLEAN, "
        "working_days SMALLINT, created_date_time TIMESTAMP_NTZ, modified_date_time TIMESTAMP_NTZ"
    ),
    "gl_account": (
        "gl_account_id BIGINT, account_number STRING, account_name STRING, account_type STRING, "
        "account_sub_type STRING, parent_account_id BIGINT, account_level SMALLINT, is_postable BOOLEAN, "
        "is_budgetable BOOLEAN, is_active BOOLEAN, is_statistical BOOLEAN, intercompany_flag BOOLEAN, "
        "normal_balance STRING, currency_code STRING, consolidation_account_id BIGINT, tax_code STRING, "
        "statutory_account_code STRING, ifrs_account_code STRING, created_date_time TIMESTAMP_NTZ, "
        "modified_date_time TIMESTAMP_NTZ"
    ),
    "budget_header": (
        "budget_header_id BIGINT, budget_code STRING, budget_name STRING, budget_type STRING, "
        "scenario_type STRING, fiscal_year SMALLINT, start_period_id BIGINT, end_period_id BIGINT, "
        "base_budget_header_id BIGINT, status_code STRING, submitted_by_user_id BIGINT, "
        "approved_by_user_id BIGINT, submitted_date_time TIMESTAMP_NTZ, approved_date_time TIMESTAMP_NTZ, "
        "locked_date_time TIMESTAMP_NTZ, version_number INT, notes STRING, extended_properties STRING, "
        "created_date_time TIMESTAMP_NTZ, modified_date_time TIMESTAMP_NTZ"
    ),
    "close_request": (
        "close_request_id BIGINT, fiscal_period_id BIGINT, close_type STRING, force_close BOOLEAN, "
        "requested_by_user_id BIGINT, requested_date_time TIMESTAMP_NTZ, notes STRING"
    ),
    "cost_center": (
        "cost_center_id BIGINT, cost_center_code STRING, cost_center_name STRING, "
        "parent_cost_center_id BIGINT, manager_employee_id BIGINT, department_code STRING, "
        "cost_center_type STRING, is_active BOOLEAN, effective_from_date DATE, effective_to_date DATE, "
        "allocation_weight DECIMAL(18,6), valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
    ),
    "cost_center_change": (
        "change_id BIGINT, cost_center_id BIGINT, change_type STRING, changed_date_time TIMESTAMP_NTZ, "
        "received_date_time TIMESTAMP_NTZ, cost_center_code STRING, cost_center_name STRING, "
        "parent_cost_center_id BIGINT, is_active BOOLEAN, allocation_weight DECIMAL(18,6), "
        "effective_to_date DATE, changed_by_user_id BIGINT"
    ),
    "budget_line": (
        "budget_line_item_id BIGINT, budget_header_id BIGINT, gl_account_id BIGINT, cost_center_id BIGINT, "
        "fiscal_period_id BIGINT, original_amount DECIMAL(19,4), adjusted_amount DECIMAL(19,4), "
        "local_currency_amount DECIMAL(19,4), reporting_currency_amount DECIMAL(19,4), "
        "statistical_quantity DECIMAL(18,6), unit_of_measure STRING, spread_method_code STRING, "
        "seasonality_factor DECIMAL(8,6), source_system STRING, source_reference STRING, "
        "import_batch_id STRING, is_allocated BOOLEAN, allocation_source_line_id BIGINT, "
        "allocation_percentage DECIMAL(8,6), last_modified_by_user_id BIGINT, "
        "last_modified_date_time TIMESTAMP_NTZ"
    ),
    "intercompany_partner": "budget_line_item_id BIGINT, partner_entity_code STRING",
    "allocation_rule": (
        "allocation_rule_id BIGINT, rule_code STRING, rule_name STRING, rule_description STRING, "
        "rule_type STRING, allocation_method STRING, source_cost_center_id BIGINT, "
        "source_cost_center_pattern STRING, source_account_pattern STRING, target_specification STRING, "
        "allocation_basis STRING, allocation_percentage DECIMAL(8,6), rounding_method STRING, "
        "rounding_precision SMALLINT, minimum_amount DECIMAL(19,4), depends_on_rule_id BIGINT, "
        "execution_sequence INT, effective_from_date DATE, effective_to_date DATE, is_active BOOLEAN, "
        "created_by_user_id BIGINT, modified_by_user_id BIGINT, created_date_time TIMESTAMP_NTZ, "
        "modified_date_time TIMESTAMP_NTZ"
    ),
    "journal": (
        "journal_id BIGINT, journal_number STRING, journal_type STRING, budget_header_id BIGINT, "
        "fiscal_period_id BIGINT, posting_date DATE, description STRING, status_code STRING, "
        "source_entity_code STRING, target_entity_code STRING, is_auto_reverse BOOLEAN, "
        "is_reversed BOOLEAN, reversal_period_id BIGINT, reversed_from_journal_id BIGINT, "
        "prepared_by_user_id BIGINT, prepared_date_time TIMESTAMP_NTZ, reviewed_by_user_id BIGINT, "
        "reviewed_date_time TIMESTAMP_NTZ, approved_by_user_id BIGINT, approved_date_time TIMESTAMP_NTZ, "
        "posted_by_user_id BIGINT, posted_date_time TIMESTAMP_NTZ, attachment_row_guid STRING"
    ),
    "journal_line": (
        "journal_line_id BIGINT, journal_id BIGINT, line_number INT, gl_account_id BIGINT, "
        "cost_center_id BIGINT, debit_amount DECIMAL(19,4), credit_amount DECIMAL(19,4), "
        "local_currency_code STRING, local_currency_amount DECIMAL(19,4), exchange_rate DECIMAL(18,10), "
        "description STRING, reference_number STRING, partner_entity_code STRING, "
        "partner_account_id BIGINT, allocation_rule_id BIGINT, statistical_quantity DECIMAL(18,6), "
        "statistical_uom STRING, created_date_time TIMESTAMP_NTZ"
    ),
    "budget_staging": (
        "row_id BIGINT, import_batch_id STRING, budget_header_id BIGINT, loaded_date_time TIMESTAMP_NTZ, "
        "gl_account_id BIGINT, cost_center_id BIGINT, fiscal_period_id BIGINT, account_number STRING, "
        "cost_center_code STRING, fiscal_year SMALLINT, fiscal_month SMALLINT, "
        "original_amount DECIMAL(19,4), adjusted_amount DECIMAL(19,4), spread_method_code STRING, "
        "notes STRING"
    ),
    "budget_upload": "file_name STRING, line_number BIGINT, line_text STRING",
}

# Tables whose size does not grow with the business: the calendar, the chart
# of accounts, budget headers and close requests.  Joins may broadcast them.
FIXED_TABLES = frozenset({"fiscal_period", "gl_account", "budget_header", "close_request"})


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one planning table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class PlanningTables:
    """Lazy handles on the planning tables of one data folder.

    Attribute access reads the table on first use; nothing is scanned until
    an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def fiscal_period(self) -> DataFrame:
        return self.table("fiscal_period")

    @cached_property
    def gl_account(self) -> DataFrame:
        return self.table("gl_account")

    @cached_property
    def budget_header(self) -> DataFrame:
        return self.table("budget_header")

    @cached_property
    def close_request(self) -> DataFrame:
        return self.table("close_request")

    @cached_property
    def cost_center(self) -> DataFrame:
        return self.table("cost_center")

    @cached_property
    def cost_center_change(self) -> DataFrame:
        return self.table("cost_center_change")

    @cached_property
    def budget_line(self) -> DataFrame:
        return self.table("budget_line")

    @cached_property
    def intercompany_partner(self) -> DataFrame:
        return self.table("intercompany_partner")

    @cached_property
    def allocation_rule(self) -> DataFrame:
        return self.table("allocation_rule")

    @cached_property
    def journal(self) -> DataFrame:
        return self.table("journal")

    @cached_property
    def journal_line(self) -> DataFrame:
        return self.table("journal_line")

    @cached_property
    def budget_staging(self) -> DataFrame:
        return self.table("budget_staging")

    @cached_property
    def budget_upload(self) -> DataFrame:
        return self.table("budget_upload")

# Tables written by the import workflows.
SCHEMAS.update({
    "import_error": "import_batch_id STRING, row_key STRING, error_code STRING, severity STRING, "
                    "error_message STRING",
    "upload_quarantine": "file_name STRING, line_number BIGINT, line_text STRING",
})
