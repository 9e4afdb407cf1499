"""Raw CSV budget uploads: reading files as numbered lines and parsing them.

An upload file has a header line and comma-separated fields with
double-quote quoting (a doubled quote inside quotes is a quote).  Parsing is
done with built-in string and regex functions on each line, so the work
stays in the JVM and splits with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.functions.ids import number_rows

UPLOAD_FIELDS = ["account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount",
                 "adjusted_amount", "spread_method_code", "notes"]
MAX_MALFORMED_PER_FILE = 1000

# Possessive repetitions: they never give characters back, so a field of any length needs no stack.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+$"
_FIELD_AFTER_COMMA = rf",({_FIELD})"
_DECIMAL4 = r"^[+-]?(?:[0-9]+(?:\.[0-9]{0,4})?|\.[0-9]{1,4})$"


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as (file_name, line_number, line_text), numbering lines from 1 per file.

    A large file is read by several tasks; its lines are numbered by where
    their part of the file begins and by their place in it.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("file_name"), F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("_part"), F.monotonically_increasing_id().alias("_place"))
    return number_rows(lines, ["_part", "_place"], name="line_number", partition_by=["file_name"]) \
        .select("file_name", "line_number", "line_text")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_upload_lines(lines: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """Typed staging rows from raw upload lines, with malformed lines flagged.

    A trailing carriage return and a leading byte-order mark are removed;
    line 1 of each file is the header and blank lines are skipped.  A data
    line is malformed unless it is well quoted, has exactly 8 fields, its
    year and month parse as integers and its non-empty amounts are decimals
    with at most 4 decimals.  An empty adjusted amount means 0, an empty
    original amount NULL, empty text NULL.  Codes are kept as written.
    Malformed lines keep their text and have every typed field NULL.
    ``layout`` names the fields in file order when a file does not use the
    standard order (``UPLOAD_FIELDS``); it must name all eight fields.
    """
    order = list(layout) if layout is not None else UPLOAD_FIELDS
    if sorted(order) != sorted(UPLOAD_FIELDS):
        raise ValueError(f"layout must name the fields {UPLOAD_FIELDS}")
    position = {name: i for i, name in enumerate(order)}
    text = F.regexp_replace(F.regexp_replace(F.col("line_text"), "\r$", ""), "^\ufeff", "")
    cleaned = (lines.withColumn("_text", text)
               .filter((F.col("line_number") != 1) & (F.trim(F.col("_text")) != "")))
    raw = F.regexp_extract_all(F.concat(F.lit(","), "_text"), F.lit(_FIELD_AFTER_COMMA), 1)
    fields = F.transform(raw, _unquote)
    parsed = cleaned.withColumn("_fields", F.when(F.col("_text").rlike(_WELL_FORMED), fields))

    def field(name: str) -> Column:
        return F.try_element_at(F.col("_fields"), F.lit(position[name] + 1))

    year = field("fiscal_year").try_cast("smallint")
    month = field("fiscal_month").try_cast("smallint")
    orig, adj = field("original_amount"), field("adjusted_amount")
    orig_value = orig.try_cast("decimal(19,4)")
    adj_value = adj.try_cast("decimal(19,4)")
    amount_ok = (((orig == "") | (orig.rlike(_DECIMAL4) & orig_value.isNotNull()))
                 & ((adj == "") | (adj.rlike(_DECIMAL4) & adj_value.isNotNull())))
    well = (F.col("_fields").isNotNull() & (F.size(F.col("_fields")) == 8)
            & year.isNotNull() & month.isNotNull() & amount_ok)
    parsed = parsed.withColumn("is_malformed", ~F.coalesce(well, F.lit(False)))
    ok = ~F.col("is_malformed")

    def typed(c: Column, name: str) -> Column:
        return F.when(ok, c).alias(name)

    return parsed.select(
        "file_name", "line_number", "is_malformed",
        typed(_empty_to_null(field("account_number")), "account_number"),
        typed(_empty_to_null(field("cost_center_code")), "cost_center_code"),
        typed(year, "fiscal_year"), typed(month, "fiscal_month"),
        typed(F.when(orig != "", orig_value), "original_amount"),
        typed(F.when(adj != "", adj_value).otherwise(F.lit(0).cast("decimal(19,4)")),
              "adjusted_amount"),
        typed(_empty_to_null(field("spread_method_code")), "spread_method_code"),
        typed(_empty_to_null(field("notes")), "notes"),
        F.col("line_text"))
