"""The purchase message feed as a bounded table or an unbounded stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from eventflow.schemas import MESSAGE_SCHEMA
from eventflow.storage import is_folder

# Files a streaming micro-batch reads at most, so that a backlog is worked off in bounded steps.
FILES_PER_BATCH = 1000


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table stored as '<folder>/<name>.parquet'."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read '<folder>/<name>.parquet', a file or a folder of files, in Spark's own splits."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_messages(spark: SparkSession, folder: str, name: str = "messages") -> DataFrame:
    """The landed feed as a bounded frame with the declared message schema."""
    return read_table(spark, folder, name, MESSAGE_SCHEMA)


def read_message_stream(spark: SparkSession, landing: str, file_glob: str | None = None,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The landed feed as an unbounded stream of Parquet files with a fixed schema.

    ``landing`` is the folder the broker connector lands files in;
    ``file_glob`` optionally restricts which file names belong to the feed.
    A backlog is read in batches of at most ``max_files_per_trigger`` files.
    Progress is tracked by the checkpoint of the query that consumes the
    stream, so a restart resumes after the last committed file and picks up
    files landed meanwhile.  A Kafka source fits the same jobs when its value,
    timestamp and offset are renamed to value, arrival_ts and seq.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(landing)


def table_as_stream(spark: SparkSession, folder: str, name: str = "messages",
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the table stored as '<folder>/<name>.parquet' (a file or a folder of files).

    The table's own file system says which of the two it is, so shared storage works like a local disk.
    """
    path = table_path(folder, name)
    if is_folder(path):
        return read_message_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return read_message_stream(spark, folder, posixpath.basename(path), max_files_per_trigger)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows as feed rows with the declared message schema.

    ``value`` bytes become UTF-8 text, the broker ``timestamp`` is the
    arrival time and the partition offset is the sequence (``partition``
    keeps offsets of different partitions apart: seq = partition * 2^40 +
    offset).  The record key, when set, is the ordering key; the broker
    message id is the topic, partition and offset.
    """
    from pyspark.sql import functions as F

    seq = F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")
    return records.select(
        F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        seq.alias("seq"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("ordering_key"),
        F.col("value").cast("string").alias("value"),
    )
