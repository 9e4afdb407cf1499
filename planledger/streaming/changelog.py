"""A keyed change log: the sink shared by the streaming jobs.

Each micro-batch writes the rows it changed to its own folder
``<path>/batch_id=<n>``, overwriting that folder.  A micro-batch that is
replayed after a failure (Structured Streaming replays the last uncommitted
batch with the same id) therefore replaces its own output instead of adding
to it, which together with the query checkpoint gives exactly-once results.
Readers fold the log to the current row per key; ``compact`` writes that
fold as a snapshot so the log can be trimmed by the owner of the folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from planledger.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of table ``name`` under ``folder`` as a stream with the table's schema.

    The table is the file ``<name>.parquet`` or a folder of that name with
    part files; ``glob`` selects other files directly under ``folder``.  New
    files that match are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table = f"{folder}/{name}.parquet"
    files, path = _file_system(spark, table)
    if glob is None and files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", "*.parquet").parquet(table)
    return reader.option("pathGlobFilter", glob or f"{name}.parquet").parquet(folder)


def _file_system(spark: SparkSession, path: str):
    """(the file system that holds ``path``, the path as it takes it)."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


class ChangeLog:
    """Per-micro-batch output folders under ``path``, keyed by ``keys``."""

    def __init__(self, path: str, keys: Sequence[str], schema: StructType | None = None):
        self.path = path
        self.keys = list(keys)
        self.schema = schema

    def batch_folder(self, batch_id: int) -> str:
        return os.path.join(self.path, f"batch_id={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
        rows.write.mode("overwrite").parquet(self.batch_folder(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Every logged row with its batch_id; empty (with the log's schema, if known) before any batch."""
        batches = os.path.join(self.path, "batch_id=*")
        files, pattern = _file_system(spark, batches)
        if self.schema is not None and not files.globStatus(pattern):
            fields = [f for f in self.schema.fields if f.name != "batch_id"]
            return spark.createDataFrame([], StructType([*fields, StructField("batch_id", LongType())]))
        return spark.read.option("basePath", self.path).parquet(batches)

    def latest(self, spark: SparkSession, order: Column | None = None) -> DataFrame:
        """The row per key with the highest ``order`` (default: the latest batch)."""
        log = self.read(spark)
        rank = order if order is not None else F.col("batch_id")
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        folded = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
        return folded.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession, snapshot_path: str, order: Column | None = None) -> None:
        """Write the folded current rows to ``snapshot_path``."""
        self.latest(spark, order).write.mode("overwrite").parquet(snapshot_path)


def run_to_completion(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                      output_mode: str = "update", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``on_batch``.

    With ``available_now`` the query processes everything present and stops
    (and a later call resumes from the checkpoint); otherwise it runs on a
    processing-time trigger until stopped.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
