"""Slices of a stored data set that later runs replace as a whole.

A slice is what one run is responsible for: an arrival day, a load, or a batch of a
stream.  Every run writes its rows or files under a new version and commits
that version last.  Readers see the latest committed version of each slice, so
a rerun replaces its slice, also with nothing, and a failed run changes nothing.
Replaced versions stay in storage, unread, until their owner removes them.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow import storage

COMMIT_SCHEMA = "slice STRING, version STRING"
# Commits after which the list goes on in a new folder that starts with a summary of all earlier ones.
COMMITS_PER_PERIOD = 500


def new_version() -> str:
    """A name for the next version; names sort by time."""
    return f"{time.time_ns():016x}{uuid.uuid4().hex[:8]}"


class SliceCommits:
    """The committed version of each slice: one small file for each commit, in folders by period.

    A period begins with a summary of the one before, so readers need the last two folders only: the
    one before the last may still get commits of runs that had looked up the period earlier.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/{name}"

    def _periods(self) -> list[str]:
        import pyarrow.fs as pafs

        fs, base = storage.filesystem(self.path)
        found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        return sorted(info.base_name for info in found if info.type == pafs.FileType.Directory)

    def _write(self, period: str, name: str, rows: list[dict]) -> None:
        import pyarrow as pa
        import pyarrow.parquet as pq

        fs, base = storage.filesystem(self.path)
        file = storage.HiddenFile(fs, posixpath.join(base, period, f"{name}.parquet"))
        pq.write_table(pa.Table.from_pylist(rows, pa.schema([("slice", pa.string()), ("version", pa.string())])), file.stream)
        file.publish()

    def commit(self, slice_id: str, version: str) -> None:
        self.commit_all([slice_id], version)

    def commit_all(self, slice_ids: list[str], version: str) -> None:
        """Commit a version that holds the rows of several slices, all at once."""
        import pyarrow.fs as pafs

        period = (self._periods() or ["000000000"])[-1]
        self._write(period, version, [{"slice": slice_id, "version": version} for slice_id in slice_ids])
        fs, base = storage.filesystem(self.path)
        if len(fs.get_file_info(pafs.FileSelector(posixpath.join(base, period)))) > COMMITS_PER_PERIOD:
            self._write(f"{int(period) + 1:09d}", "summary", [row.asDict() for row in self.latest().collect()])

    def latest(self) -> DataFrame:
        """One row for each slice: (slice, version)."""
        periods = self._periods()[-2:]
        if not periods:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(*[f"{self.path}/{period}" for period in periods])
        return rows.groupBy("slice").agg(F.max("version").alias("version"))


class SlicedTable:
    """A Parquet table whose slices are replaced by name.

    Tables that are written together can share their commits; one commit then shows all of a run's rows at once.
    """

    def __init__(self, spark: SparkSession, warehouse: str, name: str, schema: T.StructType,
                 commits: SliceCommits | None = None):
        self.spark = spark
        self.schema = schema
        self.path = f"{warehouse.rstrip('/')}/{name}"
        self.commits = commits or SliceCommits(spark, warehouse, f"{name}.commits")

    def write(self, df: DataFrame, version: str) -> None:
        """Write the rows of a version, which readers see once it is committed; columns go by name."""
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]).write.parquet(
            f"{self.path}/version={version}")

    def replace(self, slice_id: str, df: DataFrame) -> None:
        version = new_version()
        self.write(df, version)
        self.commits.commit(slice_id, version)

    def read(self) -> DataFrame:
        """Rows of the latest versions, with their ``slice``."""
        if not storage.exists(self.path):
            return self.spark.createDataFrame([], T.StructType([*self.schema, T.StructField("slice", T.StringType())]))
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("version", T.StringType())])).parquet(self.path)
        return rows.join(F.broadcast(self.commits.latest()), "version").drop("version")

    def read_versions(self, versions: list[str]) -> DataFrame:
        """Rows of given versions; only their folders are listed."""
        paths = [path for version in versions if storage.exists(path := f"{self.path}/version={version}")]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
