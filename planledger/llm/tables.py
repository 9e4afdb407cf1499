"""Tables between the steps of a job, and joins that a hot group cannot stall."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import planledger
from planledger.session import scratch_path

_SHIPPED: set[str] = set()
#: Tables that this process has written and not removed.
_WRITTEN: list[str] = []

#: Groups holding more than one row in so many are joined by broadcast: there can be no more of them than this.
HOT_GROUPS = 1000


def ship_library(spark: SparkSession) -> None:
    """Give this package's source to the Python workers, so that they need no installation."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(planledger.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="planledger-")) / "planledger.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps and retries start from the table."""
    path = scratch_path(df.sparkSession, name)
    _WRITTEN.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``written`` makes inside, once they are no longer needed at the end.

    What was computed from them must be in a table of its own by then.
    """
    first = len(_WRITTEN)
    yield
    while len(_WRITTEN) > first:
        path = spark._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Left join of ``rows`` to one row per group, where a group may hold a large share of all rows.

    ``size`` is the group's number of rows in ``rows``.  The few largest groups
    reach the rows by broadcast and need no shuffle; the others are small
    enough for one task each.  Both tables are read more than once.
    """
    total = rows.count()
    groups = groups.withColumn("_hot", F.col(size) * HOT_GROUPS > total)
    hot, rest = groups.where("_hot"), groups.where("not _hot").drop("_hot")
    tagged = rows.join(F.broadcast(hot), keys, "left")
    known = tagged.where("_hot").drop("_hot")
    others = tagged.where("_hot is null").select(*rows.columns)
    return known.unionByName(others.join(rest, keys, "left").select(*known.columns))
