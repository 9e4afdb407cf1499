"""Staging rows from a query on a remote database, read over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REMOTE_COLUMNS = ["account_number", "cost_center_code", "fiscal_year", "fiscal_month", "original_amount",
                  "adjusted_amount", "notes"]


def read_remote_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
                      batch_id: str = "REMOTE", budget_id: int | None = None,
                      num_partitions: int | None = None, partition_column: str | None = None,
                      lower_bound: int | None = None, upper_bound: int | None = None) -> DataFrame:
    """Run ``query`` on a JDBC source and stage its first seven columns by position.

    The columns are taken as account number, cost-center code, fiscal year,
    fiscal month, original amount, adjusted amount and notes (no spread
    method).  With a numeric ``partition_column`` and bounds the read is split
    over ``num_partitions`` parallel connections.  The result has the staging
    shape expected by ``planledger.operators.ingest.resolve_keys``; give the
    rows ids (for example ``number_rows`` over all columns) before validating,
    since duplicates in a batch are judged in row-id order.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        # A partitioned read needs the query as a table expression.
        reader = (reader.option("dbtable", f"({query}) remote_rows").option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    else:
        reader = reader.option("query", query)
    raw = reader.load()
    named = raw.select(*[F.col(c).alias(n) for c, n in zip(raw.columns[:7], REMOTE_COLUMNS)])
    return named.select(
        F.lit(None).cast("long").alias("row_id"), F.lit(batch_id).alias("import_batch_id"),
        F.lit(budget_id).cast("long").alias("budget_header_id"),
        F.current_timestamp().cast("timestamp_ntz").alias("loaded_date_time"),
        F.lit(None).cast("long").alias("gl_account_id"), F.lit(None).cast("long").alias("cost_center_id"),
        F.lit(None).cast("long").alias("fiscal_period_id"),
        F.col("account_number").cast("string"), F.col("cost_center_code").cast("string"),
        F.col("fiscal_year").try_cast("smallint").alias("fiscal_year"),
        F.col("fiscal_month").try_cast("smallint").alias("fiscal_month"),
        F.col("original_amount").try_cast("decimal(19,4)").alias("original_amount"),
        F.col("adjusted_amount").try_cast("decimal(19,4)").alias("adjusted_amount"),
        F.lit(None).cast("string").alias("spread_method_code"), F.col("notes").cast("string"))
