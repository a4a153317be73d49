"""Queries of the raw-message archive: folders, windows, shards, files and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import utc_hour_path, utc_ntz
from eventflow.operators.archive import (
    archive_manifest as manifest_of,
    archived_lines,
    hot_companies,
    late_arrivals as late_arrivals_of,
    latest_attempts,
    shard_of,
    utc_hour_fields,
    with_daily_window,
)
from eventflow.operators.decode import decode_purchases, extract_archive_fields
from eventflow.operators.purchases import purchased_items
from eventflow.sinks.archive import read_archive, write_archive
from eventflow.sinks.folders import read_folders, write_folders
from eventflow.sources.feed import read_messages
from eventflow.streaming.outputs import name_archive_files, place_for_archive
from eventflow.workspace import new_run_folder

# Arrival day archived by the bounded daily run example.
DAILY_RUN_DAY = dt.date(2025, 3, 10)
# Where the files of the message archive lie.
ARCHIVE_FOLDER = "/archive/purchase-messages"


def placed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with window, folder, shard and file name (no batch tag)."""
    return place_for_archive(extract_archive_fields(read_messages(spark, folder)))


def hour_paths(spark: SparkSession, folder: str) -> DataFrame:
    fields = extract_archive_fields(read_messages(spark, folder))
    return fields.filter(F.col("event_ts").isNotNull()).select("seq", utc_hour_path(F.col("event_ts")).alias("hour_path"))


def destinations(spark: SparkSession, folder: str) -> DataFrame:
    return placed_messages(spark, folder).select("seq", "destination")


def daily_windows(spark: SparkSession, folder: str) -> DataFrame:
    return with_daily_window(read_messages(spark, folder)).select("seq", "window_start", "window_end")


def archive_integrity(spark: SparkSession, folder: str, day: dt.date = DAILY_RUN_DAY) -> DataFrame:
    """Lines of one arrival day whose counts differ between the feed and the archive's files.

    Both sides are counted before they meet, so a line that occurs very often is one row. More in the feed means
    missing, more in the archive extra; a misfiled line shows under both destinations.
    """
    start = f"{day.isoformat()} 00:00:00+00:00"
    end = f"{(day + dt.timedelta(days=1)).isoformat()} 00:00:00+00:00"
    arrived = read_messages(spark, folder).where(F.col("arrival_ts") >= F.lit(start).cast("timestamp"))
    arrived = arrived.where(F.col("arrival_ts") < F.lit(end).cast("timestamp"))
    fed = place_for_archive(extract_archive_fields(arrived)).select(
        "destination", F.explode(F.split(F.coalesce("value", F.lit("")), "\n", -1)).alias("line")
    )
    files = spark.read.parquet(f"{folder}/archive_files.parquet").where(
        F.col("window_start") == F.lit(start).cast("timestamp")
    )
    # Text after a file's last newline is no line.
    lines = F.split("value", "\n", -1)
    kept = files.select(
        F.regexp_extract("path", r"(?s)^/archive/purchase-messages/(.*)/[^/]*$", 1).alias("destination"),
        F.explode(F.slice(lines, F.lit(1), F.size(lines) - 1)).alias("line"),
    )
    both = fed.withColumns({"fed": F.lit(1), "kept": F.lit(0)}).unionByName(
        kept.withColumns({"fed": F.lit(0), "kept": F.lit(1)})
    )
    counts = both.groupBy("destination", "line").agg(F.sum("fed").alias("in_feed"), F.sum("kept").alias("in_archive"))
    return counts.where("in_feed != in_archive")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    return placed_messages(spark, folder).select("seq", "destination", "window_start", "shard")


def file_names(spark: SparkSession, folder: str) -> DataFrame:
    return placed_messages(spark, folder).select("seq", "destination", "window_start", "shard", "file_name")


def _write_and_read(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "archive")
    write_archive(placed_messages(spark, folder), root, "whole feed")
    return read_archive(spark, root)


def archive_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole feed as named JSONL files and read the files back per message."""
    return _write_and_read(spark, folder).select("destination", "window_start", "text")


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_of(placed_messages(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals_of(placed_messages(spark, folder))


def hot_companies_by_window(spark: SparkSession, folder: str) -> DataFrame:
    return hot_companies(placed_messages(spark, folder))


def archive_daily_batch(spark: SparkSession, folder: str, day: dt.date = DAILY_RUN_DAY) -> DataFrame:
    """Archive one arrival day as a bounded run, twice; the rerun replaces the first."""
    from eventflow.plans.jobs import arrival_on

    day_rows = read_messages(spark, folder).filter(arrival_on(day))
    root = new_run_folder(spark, "archive-day")
    placed = place_for_archive(extract_archive_fields(day_rows))
    for _ in range(2):
        write_archive(placed, root, day.isoformat())
    return read_archive(spark, root).select("destination", "window_start", "text")


def archive_partitioned(spark: SparkSession, folder: str, files_per_folder: int = 4) -> DataFrame:
    """Archive raw text in folders that readers can skip, and read it back.

    Folders are company, year, month, day, hour (UTC payload hour) and window_day;
    unidentified messages go under company 'notIdentified' with empty time fields.
    The rows of a large folder are spread over up to ``files_per_folder`` files.
    """
    placed = placed_messages(spark, folder)
    identified = F.col("destination") != F.lit("notIdentified")
    hours = dict(zip(("year", "month", "day", "hour"), utc_hour_fields(F.col("event_ts"))))
    rows = placed.select(
        F.when(identified, F.col("companyId")).otherwise(F.lit("notIdentified")).alias("company"),
        *[F.when(identified, field).otherwise(F.lit("")).alias(name) for name, field in hours.items()],
        F.to_date(utc_ntz(F.col("window_start"))).alias("window_day"),
        F.coalesce(F.col("value"), F.lit("")).alias("text"), "seq",
    )
    root = new_run_folder(spark, "archive-partitioned")
    keys = ["company", *hours, "window_day"]
    write_folders(rows, root, keys, "whole feed", shard_of(F.col("seq"), files_per_folder))
    return read_folders(spark, root, T.StructType.fromDDL(
        "company STRING, year STRING, month STRING, day STRING, hour STRING, window_day DATE, text STRING"), keys)


def compact_files(files: DataFrame, source: str, root: str, slice_id: str) -> None:
    """Merge archive files below ``source`` into at most three for each folder and arrival day, in the archive at ``root``.

    Every line stays as it is.  Readers of ``root`` see the merged files once all are written; merging again
    under the same ``slice_id`` takes their place.
    """
    lines = with_daily_window(archived_lines(latest_attempts(files), source), "window_start")
    placed = name_archive_files(lines.withColumn("shard", shard_of(F.col("path"))))
    write_archive(placed.withColumnsRenamed({"line_no": "seq", "line": "value"}), root, slice_id)


def compacted_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files of the message archive and read the merged files back by line."""
    root = new_run_folder(spark, "archive-compacted")
    compact_files(spark.read.parquet(f"{folder}/archive_files.parquet"), ARCHIVE_FOLDER, root, "whole archive")
    return read_archive(spark, root).select("destination", "window_start", F.col("text").alias("line"))


def replay_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Purchased-item rows rebuilt from the archive's lines, each line decoded as a message."""
    lines = _write_and_read(spark, folder).select(F.explode(F.split("text", "\n", -1)).alias("line"))
    events = decode_purchases(lines, value_col="line").filter(F.col("error_code").isNull())
    return purchased_items(events)
