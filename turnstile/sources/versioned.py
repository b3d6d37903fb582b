"""Stored tables that are replaced or merged into without disturbing readers.

Every write goes to a new folder ``v=<n>``, which counts once Spark's commit
marker is there. A write that stopped midway leaves a folder that readers and
later writes pass over, so the same call can be made again. Folders that newer
ones supersede are never deleted here: readers may still be at work on them, and
how long to keep them is the owner's choice (``superseded`` lists them).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import materialize, release

# Enough for tables of some GB; name more for larger ones.
BUCKETS = 16


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Stored paths that match a glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def _number(folder: str) -> int:
    return int(folder.rpartition("=")[2])


class VersionedTable:
    """A table that each commit replaces as a whole; the newest complete version is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _versions(self) -> list[str]:
        """Folders of the complete versions, oldest first."""
        return sorted((os.path.dirname(marker) for marker in _matching(self.spark, f"{self.root}/v=*/_SUCCESS")), key=_number)

    def _next_version(self) -> str:
        taken = [_number(folder) for folder in _matching(self.spark, f"{self.root}/v=*")]
        return os.path.join(self.root, f"v={max(taken, default=0) + 1}")

    def current(self) -> DataFrame | None:
        versions = self._versions()
        return self.spark.read.parquet(versions[-1]) if versions else None

    def superseded(self) -> list[str]:
        """Folders that no new reader uses."""
        return self._versions()[:-1]

    def commit(self, df: DataFrame) -> None:
        df.write.parquet(self._next_version())


class MergedTable(VersionedTable):
    """A table with one row per ``id``, of which a merge rewrites only the buckets that it has ids for.

    A row's bucket follows from a hash of its id. A version holds the buckets that
    its merge touched; the current table is the newest complete copy of each.
    ``buckets`` must stay the same for the whole life of a table: more of them
    make small merges cheaper and add files.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root)
        self.buckets = buckets

    def _copies(self) -> list[str]:
        """Folders of all complete copies of buckets, oldest first."""
        complete = set(self._versions())
        copies = [c for c in _matching(self.spark, f"{self.root}/v=*/bucket=*") if os.path.dirname(c) in complete]
        return sorted(copies, key=lambda copy: _number(os.path.dirname(copy)))

    def _newest(self) -> dict[int, str]:
        return {_number(copy): copy for copy in self._copies()}

    def current(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows, or those of some buckets; None if there are none."""
        folders = [folder for bucket, folder in self._newest().items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def superseded(self) -> list[str]:
        newest = set(self._newest().values())
        return [copy for copy in self._copies() if copy not in newest]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def merge(self, records: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge ``records`` and return the current table; rows with a NULL id are left out.

        ``reduce`` makes one row per id out of stored and new ones. If it does not
        depend on their order or grouping, merging the same records again changes nothing.
        """
        new = materialize(records.where(F.col("id").isNotNull()), "merge-records")
        touched = [row[0] for row in new.select(self._bucket()).distinct().collect()]
        if touched:
            stored = self.current(touched)
            merged = reduce(new if stored is None else new.unionByName(stored)).withColumn("bucket", self._bucket())
            # Rebalancing gives each bucket few files and splits those too large for one task.
            merged.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(self._next_version())
        release(new)
        current = self.current()
        return records.limit(0) if current is None else current
