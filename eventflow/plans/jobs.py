"""The ingestion jobs run over the landed feed, and the daily backfill."""

from __future__ import annotations

import datetime as dt
import re

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.decode import decode_purchases, split_errors
from eventflow.operators.purchases import purchased_items, used_coupons
from eventflow.plans.store import campaign_rules, stored_cells
from eventflow.schemas import (
    PURCHASED_ITEM_SCHEMA,
    PURCHASED_ITEM_TABLE,
    USED_COUPON_SCHEMA,
    USED_COUPON_TABLE,
)
from eventflow.sinks.archive import archive_index, read_archive
from eventflow.sinks.versions import SlicedTable
from eventflow.sources.feed import read_messages, table_as_stream
from eventflow.streaming.days import ArchiveDays
from eventflow.streaming.jobs import (
    archive_handler,
    combined_handler,
    fan_out_handler,
    keyed_store_handler,
    run_until_caught_up,
)
from eventflow.streaming.outputs import IngestTables
from eventflow.streaming.sales import HourlySales
from eventflow.workspace import new_run_folder

# Arrival day recomputed by the backfill example.
BACKFILL_DAY = dt.date(2025, 3, 10)


def _run_twice(spark: SparkSession, folder: str, make_handler, checkpoint: str) -> None:
    """Run a job to the end of the feed, then restart it from its checkpoint."""
    for _ in range(2):
        run_until_caught_up(table_as_stream(spark, folder), make_handler(), checkpoint)


def fan_out_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "fan-out")
    tables = IngestTables(spark, f"{run}/warehouse")
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: fan_out_handler(tables, checkpoint), checkpoint)
    return tables.analytics_union()


def fan_out_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """The fan-out job with a place for errors: every message ends in both tables or as one dead letter."""
    run = new_run_folder(spark, "fan-out-errors")
    tables = IngestTables(spark, f"{run}/warehouse")
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: fan_out_handler(tables, checkpoint, keep_errors=True), checkpoint)
    return tables.dead_letters.read().select("seq", "arrival_ts", "code", "raw")


def keyed_store_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "keyed-store")
    tables = IngestTables(spark, f"{run}/warehouse")
    tables.load_store(stored_cells(spark, folder))
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: keyed_store_handler(tables, lambda: campaign_rules(spark, folder), checkpoint), checkpoint)
    return tables.current_store()


def keyed_store_fail_on_oversize(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed-store job with the fail-fast key policy: an oversized key stops it.

    The failing batch writes no cells.  Returns one row: the outcome
    ('completed' or 'stopped'), the reason, and the cells the job has written.
    Any other failure is raised.
    """
    run = new_run_folder(spark, "fail-on-oversize")
    tables = IngestTables(spark, f"{run}/warehouse")
    tables.load_store(stored_cells(spark, folder))
    checkpoint = f"{run}/checkpoint"
    handler = keyed_store_handler(tables, lambda: campaign_rules(spark, folder), checkpoint, fail_on_oversize=True)
    outcome, reason = "completed", None
    try:
        run_until_caught_up(table_as_stream(spark, folder), handler, checkpoint)
    except StreamingQueryException as failure:
        found = re.search(r"row key larger than \d+ bytes", str(failure))
        if found is None:
            raise
        outcome, reason = "stopped", found.group()
    written = tables.cells.read().where("seq is not null")
    return written.agg(F.lit(outcome).alias("outcome"), F.lit(reason).cast("string").alias("reason"),
                       F.count(F.lit(1)).alias("cells_written"))


def compacted_store_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed-store job followed by a compaction: current cells read from the
    key-sorted snapshot (plus any later log batches) instead of the whole log."""
    run = new_run_folder(spark, "compacted-store")
    tables = IngestTables(spark, f"{run}/warehouse")
    tables.load_store(stored_cells(spark, folder))
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: keyed_store_handler(tables, lambda: campaign_rules(spark, folder), checkpoint), checkpoint)
    tables.compact_store()
    return tables.current_store()


def archive_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "archive-stream")
    tables = IngestTables(spark, f"{run}/warehouse")
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: archive_handler(tables, checkpoint), checkpoint)
    back = read_archive(spark, tables.archive_root)
    shard = F.regexp_extract(F.col("file_name"), r"-([0-9]{5})-of-[0-9]{5}\.jsonl\z", 1).cast("int")
    return back.select("destination", "window_start",
                       F.timestamp_micros(F.unix_micros("window_start") + F.lit(86_400_000_000)).alias("window_end"),
                       shard.alias("shard"), "file_name", "text")


def closed_archive_days(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival days that the streamed archive has completely, with their size, after a restart of the stream."""
    run = new_run_folder(spark, "archive-days")
    checkpoint = f"{run}/checkpoint"
    days = ArchiveDays(IngestTables(spark, f"{run}/warehouse"), checkpoint)
    _run_twice(spark, folder, lambda: days.handle, checkpoint)
    return days.closed()


def hourly_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases by hour and item, counted from the feed as it arrives, with a restart from the checkpoint."""
    run = new_run_folder(spark, "hourly-sales")
    sales = HourlySales(spark, f"{run}/warehouse")
    for _ in range(2):
        sales.start(table_as_stream(spark, folder), f"{run}/checkpoint", availableNow=True).awaitTermination()
    return sales.read()


def combined_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """All outputs from one stream read; returns the row count of every output."""
    run = new_run_folder(spark, "combined")
    tables = IngestTables(spark, f"{run}/warehouse")
    tables.load_store(stored_cells(spark, folder))
    checkpoint = f"{run}/checkpoint"
    _run_twice(spark, folder, lambda: combined_handler(tables, lambda: campaign_rules(spark, folder), checkpoint), checkpoint)
    counts = [
        (PURCHASED_ITEM_TABLE, tables.purchased.read()),
        (USED_COUPON_TABLE, tables.coupons.read()),
        ("dead_letters", tables.dead_letters.read()),
        ("cells", tables.cells.read().filter(F.col("seq").isNotNull())),
        ("quarantine", tables.quarantine.read()),
        ("archive_lines", archive_index(spark, tables.archive_root)),
    ]
    frames = [df.select(F.lit(name).alias("output")).groupBy("output").count() for name, df in counts]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    names = spark.createDataFrame([(n,) for n, _ in counts], "output STRING")
    return names.join(out, "output", "left").select(
        "output", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("rows"))


def arrival_on(day: dt.date):
    """Arrival on one UTC day, as a plain range on the column so Parquet can skip row groups."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return (F.col("arrival_ts") >= F.lit(start)) & (F.col("arrival_ts") < F.lit(start + dt.timedelta(days=1)))


def backfill_day(tables: dict[str, SlicedTable], messages: DataFrame, day: dt.date) -> None:
    """Recompute one arrival day of both analytics tables; the day's earlier rows go, also if no new ones come."""
    _, events = split_errors(decode_purchases(messages.filter(arrival_on(day))))
    events = events.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables[PURCHASED_ITEM_TABLE].replace(day.isoformat(), purchased_items(events))
        tables[USED_COUPON_TABLE].replace(day.isoformat(), used_coupons(events))
    finally:
        events.unpersist()


def fan_out_backfill_day(spark: SparkSession, folder: str, day: dt.date = BACKFILL_DAY) -> DataFrame:
    """Recompute one arrival day of both analytics tables, twice; each run replaces the day."""
    warehouse = new_run_folder(spark, "backfill")
    schemas = {PURCHASED_ITEM_TABLE: PURCHASED_ITEM_SCHEMA, USED_COUPON_TABLE: USED_COUPON_SCHEMA}
    tables = {name: SlicedTable(spark, warehouse, name, schema) for name, schema in schemas.items()}
    for _ in range(2):
        backfill_day(tables, read_messages(spark, folder), day)
    frames = [table.read().where(F.col("slice") == day.isoformat()).withColumn("table", F.lit(name))
              for name, table in tables.items()]
    return frames[0].unionByName(frames[1], allowMissingColumns=True).select(
        F.to_date("slice").alias("arrival_date"), "table", "eventDateTime", "userAccountId", "itemId", "sku", "couponCode")
