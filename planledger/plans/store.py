"""A folder of planning tables that workflows read and write.

Each table is a Parquet folder ``<root>/<name>``.  Budget lines lie in slices,
one folder per budget and period: a workflow that changes some slices rewrites
only those (dynamic partition overwrite), and readers prune the rest.  Before
data read out of a folder is written back to it, it is checkpointed to the
shared work folder, so the write never reads the files it is replacing.  There
is one writer at a time and no atomicity across tables: workflows write lines
before headers, so a failed run leaves lines without a header, never a header
without lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planledger.session import checkpoint_root
from planledger.sources.tables import SCHEMAS, read_table

SLICE = ["budget_header_id", "fiscal_period_id"]
PLANNING_TABLES = ("fiscal_period", "gl_account", "budget_header", "close_request", "cost_center",
                   "cost_center_change", "budget_line", "intercompany_partner", "allocation_rule", "journal",
                   "journal_line", "budget_staging", "budget_upload")


class PlanningStore:
    """Read and write planning tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def create_from(cls, spark: SparkSession, data_dir: str, root: str,
                    tables: tuple[str, ...] = PLANNING_TABLES) -> "PlanningStore":
        """Copy the planning tables of a data folder (one file per table) into a new store."""
        store = cls(spark, root)
        for name in tables:
            store.replace(name, read_table(spark, data_dir, name), materialize=False)
        return store

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def read(self, name: str) -> DataFrame:
        """The table with its declared schema and column order."""
        rows = self._files(name)
        # An emptied slice keeps one row without an id, since an overwrite replaces only slices that have rows.
        return rows.filter(F.col("budget_line_item_id").isNotNull()) if name == "budget_line" else rows

    def _files(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)).select(*self._columns(name))

    def _writer(self, df: DataFrame, name: str):
        writer = df.select(*self._columns(name)).write
        return writer.partitionBy(*SLICE) if name == "budget_line" else writer

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to a table."""
        self._writer(df, name).mode("append").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, materialize: bool = True) -> None:
        """Rewrite a whole table; ``materialize`` first cuts the lineage to the files being replaced."""
        if materialize:
            checkpoint_root(self.spark)
            df = df.checkpoint(eager=True)
        if name == "budget_line":
            df = df.repartition(*SLICE, F.pmod(F.xxhash64("budget_line_item_id"), F.lit(self._files_per_slice(df))))
        self._writer(df, name).mode("overwrite").parquet(self.path(name))

    def _files_per_slice(self, lines: DataFrame) -> int:
        """Files that the lines of one slice go to, about five million lines each."""
        return 1 + lines.count() // (5_000_000 * max(1, lines.select(*SLICE).distinct().count()))

    def replace_slices(self, lines: DataFrame, emptied: DataFrame | None = None) -> None:
        """Rewrite only the budgets' periods present in ``lines``, and empty those listed in ``emptied``."""
        checkpoint_root(self.spark)
        if emptied is not None:
            lines = lines.unionByName(self.conform("budget_line", emptied.select(*SLICE).distinct()))
        lines = lines.select(*self._columns("budget_line")).checkpoint(eager=True)
        lines = lines.repartition(*SLICE, F.pmod(F.xxhash64("budget_line_item_id"), F.lit(self._files_per_slice(lines))))
        self._writer(lines, "budget_line").mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .parquet(self.path("budget_line"))

    def lines_in(self, slices: DataFrame) -> DataFrame:
        """Budget lines of the given budgets and periods; there are few of these, as both tables are small."""
        return self.read("budget_line").join(F.broadcast(slices.select(*SLICE).distinct()), SLICE, "left_semi")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def conform(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the table's other columns added as typed NULLs, in the table's order."""
        template = self.spark.createDataFrame([], SCHEMAS[name])
        return template.unionByName(df, allowMissingColumns=True).select(*self._columns(name))

    def _columns(self, name: str) -> list[str]:
        return self.spark.createDataFrame([], SCHEMAS[name]).columns


class WorkingStore(PlanningStore):
    """A store on top of a data folder: it reads tables there and keeps only what is written.

    Nothing is copied at the start and the data folder stays as it is.  What
    was written is known to this object alone, so it is for one run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        super().__init__(spark, root)
        self.data_dir = data_dir
        self._replaced: set[str] = set()
        self._added: set[str] = set()

    def _files(self, name: str) -> DataFrame:
        if name in self._replaced:
            return super()._files(name)
        source = read_table(self.spark, self.data_dir, name).select(*self._columns(name))
        if name not in self._added:
            return source
        own = super()._files(name)
        if name == "budget_line":
            source = source.join(F.broadcast(own.select(*SLICE).distinct()), SLICE, "left_anti").select(*own.columns)
        return source.unionByName(own)

    def append(self, name: str, df: DataFrame) -> None:
        if name == "budget_line" and name not in self._replaced:
            # A slice is read either from the data folder or from here, so its old lines come along.
            self.replace_slices(self.lines_in(df).unionByName(df.select(*self._columns(name))))
        else:
            super().append(name, df)
            self._added.add(name)

    def replace(self, name: str, df: DataFrame, materialize: bool = True) -> None:
        super().replace(name, df, materialize)
        self._replaced.add(name)

    def replace_slices(self, lines: DataFrame, emptied: DataFrame | None = None) -> None:
        super().replace_slices(lines, emptied)
        self._added.add("budget_line")
