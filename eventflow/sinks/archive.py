"""Named JSONL archive files written by Spark executors.

Spark's file writers name their own part files, while the archive layout
needs '<folder>/part-<window>-<version>-<shard>-of-<n>.jsonl'.  This module is
a Python data source whose writer runs inside every write task:

* the caller repartitions rows by ``file_name`` and sorts them, so each file
  is produced by exactly one task, in order;
* a task streams each file's lines (value + '\\n', untouched) into a hidden
  temporary file beside it and renames it into place when the file is
  complete, so readers never see a partial file;
* under '<root>/_index/version=<version>/' each task writes the slice, byte offset and
  length of every message in its files, because payloads may contain newlines
  and the lines alone cannot tell messages apart.

Every run writes one slice of the archive, such as a day or a stream's batch,
under a new version that is committed last (:mod:`eventflow.sinks.versions`).
Files go through ``pyarrow.fs``, which reaches local, HDFS and S3 storage alike.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from eventflow import storage
from eventflow.sinks.versions import SliceCommits, new_version

FORMAT_NAME = "eventflow_jsonl_archive"
INDEX_SCHEMA = ("file_name STRING, destination STRING, window_start TIMESTAMP, seq BIGINT, "
                "byte_offset BIGINT, byte_length BIGINT, slice STRING, version STRING")
INDEX_DIR = "_index"
COMMITS = "_commits"
# A write task flushes its index rows as a Parquet part after this many.
INDEX_PART_ROWS = 1_000_000
# Bytes of messages that a reading task holds at once, unless one message is longer.
READ_BYTES = 32 << 20


@dataclass
class ArchiveCommit(WriterCommitMessage):
    files: int
    messages: int


class ArchiveWriter(DataSourceArrowWriter):
    def __init__(self, root: str, version: str):
        self.root = root
        self.version = version

    def write(self, iterator):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        fs, base = storage.filesystem(self.root)
        index_dir = posixpath.join(base, INDEX_DIR, f"version={self.version}")
        task = TaskContext.get().partitionId() if TaskContext.get() else 0
        name = file = None
        written = files = messages = parts = 0
        index: list = []

        def write_index() -> None:
            """Write the gathered index rows; a task that runs again gives its parts the same names."""
            nonlocal index, parts
            if index:
                part = storage.HiddenFile(fs, posixpath.join(index_dir, f"{task:06d}-{parts:06d}.parquet"))
                pq.write_table(pa.concat_tables(index), part.stream)
                part.publish()
                index, parts = [], parts + 1

        def finish() -> None:
            nonlocal files
            if file is not None:
                file.publish()
                files += 1

        for batch in iterator:
            n = batch.num_rows
            if n == 0:
                continue
            names = batch.column("file_name")
            texts = batch.column("text")
            # One encode per batch; each file gets a byte slice of it.
            payload = memoryview(("\n".join(texts.to_pylist()) + "\n").encode("utf-8"))
            lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(lengths + 1)
            # Runs of equal file names: rows arrive sorted by file name.
            change = pc.not_equal(names.slice(1), names.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [n]))
            offsets = ends - lengths - 1
            for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if names[lo].as_py() != name:
                    finish()
                    name, written = names[lo].as_py(), 0
                    file = storage.HiddenFile(fs, posixpath.join(base, name))
                first, last = int(offsets[lo]), int(ends[hi - 1])
                file.stream.write(payload[first:last])
                offsets[lo:hi] += written - first
                written += last - first
            index.append(pa.table({
                "file_name": names, "destination": batch.column("destination"),
                "window_start": batch.column("window_start"), "seq": batch.column("seq"),
                "byte_offset": pa.array(offsets), "byte_length": pa.array(lengths), "slice": batch.column("slice"),
            }))
            messages += n
            if sum(table.num_rows for table in index) >= INDEX_PART_ROWS:
                write_index()
        finish()
        write_index()
        return ArchiveCommit(files=files, messages=messages)


class ArchiveDataSource(DataSource):
    @classmethod
    def name(cls):
        return FORMAT_NAME

    def writer(self, schema, overwrite):
        return ArchiveWriter(self.options["path"], self.options["version"])


def register_archive_format(spark: SparkSession) -> None:
    """Make the archive format known to a session.

    A streaming query runs its batches on a copy of the session taken when it
    starts, so jobs register the format before starting the stream.
    """
    import sys

    from pyspark import cloudpickle

    # Ship the modules by value so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(storage)
    spark.dataSource.register(ArchiveDataSource)


def write_tasks(spark: SparkSession) -> int:
    """Tasks for a write whose cost grows with the number of files, not bytes."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def write_archive(placed: DataFrame, root: str, slice_id: str, partitions: int | None = None) -> str:
    """Write rows with ``file_name``, ``destination``, ``window_start``, ``seq`` and ``value`` as one slice.

    Writing a slice again replaces it; other slices stay, also those with
    messages of the same window.  Rows are hash-partitioned by file name (one
    task per file, many files per task) and sorted by file name and sequence,
    so each file holds its messages in feed order.  ``partitions`` is explicit
    because the cost grows with the number of files, not bytes: adaptive
    coalescing would otherwise fold many small files into one task.  Give more
    for a large slice than the session's shuffle partitions.  Returns the version written.
    """
    version = new_version()
    _write_version(placed.withColumn("slice", F.lit(slice_id)), root, version, partitions)
    SliceCommits(placed.sparkSession, root, COMMITS).commit(slice_id, version)
    return version


def _write_version(placed: DataFrame, root: str, version: str, partitions: int | None) -> None:
    spark = placed.sparkSession
    register_archive_format(spark)
    name = F.regexp_replace("file_name", r"-([0-9]+-of-[0-9]+\.jsonl)$", f"-{version}-$1")
    rows = placed.select(name.alias("file_name"), "destination", "window_start", "seq", "slice",
                         F.coalesce(F.col("value"), F.lit("")).alias("text"))
    (rows.repartition(partitions or write_tasks(spark), F.col("file_name")).sortWithinPartitions("file_name", "seq")
     .write.format(FORMAT_NAME).mode("append").option("path", root).option("version", version).save())


def merge_slices(spark: SparkSession, root: str, partitions: int | None = None) -> None:
    """Write the slices that have versions of their own, such as a stream's batches, again as one version.

    Their messages then lie in one file for each folder, window and shard, and readers open one index. Slices merged
    earlier stay as they are, so a merge costs what came since the last one.  Each message keeps the name of
    its slice; a slice that is written again later takes the place of its merged messages.  Don't merge
    while an earlier run or batch is being repeated.
    """
    version = new_version()
    commits = SliceCommits(spark, root, COMMITS)
    alone = commits.latest().groupBy("version").agg(F.count("*").alias("slices"), F.min("slice").alias("slice"))
    small = [(row.slice, row.version) for row in alone.where("slices = 1").collect()]  # a row for each batch since
    if len(small) < 2:
        return
    messages = _cut(_live_index(spark, root, small), root, partitions).withColumnRenamed("text", "value")
    unversioned = F.regexp_replace("file_name", r"-[0-9a-f]+(-[0-9]+-of-[0-9]+\.jsonl)$", "$1")
    _write_version(messages.withColumn("file_name", unversioned), root, version, partitions)
    commits.commit_all([slice_id for slice_id, _ in small], version)


def _live_index(spark: SparkSession, root: str, slices: list[tuple[str, str]]) -> DataFrame:
    """Index rows of given slices at given versions; only these versions' folders are listed."""
    folder = f"{root.rstrip('/')}/{INDEX_DIR}"
    paths = [path for version in sorted({version for _, version in slices})
             if storage.exists(path := f"{folder}/version={version}")]
    if not paths:  # nothing but empty slices
        return spark.createDataFrame([], INDEX_SCHEMA)
    live = spark.createDataFrame(slices, "slice STRING, version STRING")
    index = spark.read.schema(INDEX_SCHEMA).option("basePath", folder).parquet(*paths)
    return index.join(F.broadcast(live), ["slice", "version"], "left_semi")


def written_days(spark: SparkSession, root: str, slice_id: str, version: str) -> DataFrame:
    """What a slice holds of each arrival day: (window_start, messages, bytes, files)."""
    # A line break follows each message.
    return _live_index(spark, root, [(slice_id, version)]).groupBy("window_start").agg(
        F.count("*").alias("messages"), F.sum(F.col("byte_length") + 1).alias("bytes"),
        F.count_distinct("file_name").alias("files"))


def archive_index(spark: SparkSession, root: str) -> DataFrame:
    """Where every message of the archive lies: one row per message of the latest version of each slice."""
    latest = SliceCommits(spark, root, COMMITS).latest().collect()
    return _live_index(spark, root, [(row.slice, row.version) for row in latest])


def _cut_messages(root: str):
    """mapInArrow function: index rows (sorted by file and offset) -> message texts."""

    def cut(batches):
        import pyarrow as pa

        fs, base = storage.filesystem(root)
        name = file = None
        for batch in batches:
            places = list(zip(batch.column("file_name").to_pylist(), batch.column("byte_offset").to_pylist(),
                              batch.column("byte_length").to_pylist()))
            start, held, texts = 0, 0, []
            for i, (file_name, offset, length) in enumerate(places):
                if file_name != name:
                    if file is not None:
                        file.close()
                    name, file = file_name, fs.open_input_stream(posixpath.join(base, file_name), buffer_size=1 << 16)
                    at = 0
                if offset > at:
                    file.read(offset - at)  # the newline between two messages
                texts.append(file.read(length).decode("utf-8"))
                at = offset + length
                held += length
                if held >= READ_BYTES or i + 1 == len(places):
                    rows = batch.slice(start, len(texts))
                    yield pa.record_batch({
                        "file_name": rows.column("file_name"), "destination": rows.column("destination"),
                        "window_start": rows.column("window_start"), "seq": rows.column("seq"),
                        "slice": rows.column("slice"), "text": pa.array(texts, pa.string()),
                    })
                    start, held, texts = i + 1, 0, []

    return cut


def read_archive(spark: SparkSession, root: str, partitions: int | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """Read an archive back: one row per archived message.

    The index is split by file name over the tasks; each task reads each of its
    files once, in order, and cuts it at the indexed offsets, so a payload
    spanning several lines comes back as one row.  With ``only``, the messages of its pairs of
    ``slice`` and ``window_start`` are read and no others.
    """
    index = archive_index(spark, root)
    if only is not None:
        index = index.join(only, ["slice", "window_start"], "left_semi")
    return _cut(index, root, partitions).drop("slice")


def _cut(index: DataFrame, root: str, partitions: int | None) -> DataFrame:
    ordered = (index.repartition(partitions or write_tasks(index.sparkSession), "file_name")
               .sortWithinPartitions("file_name", "byte_offset"))
    schema = "file_name STRING, destination STRING, window_start TIMESTAMP, seq BIGINT, slice STRING, text STRING"
    return ordered.mapInArrow(_cut_messages(root), schema)
