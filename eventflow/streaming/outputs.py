"""The tables the ingestion jobs write, and how one micro-batch is written to them.

A micro-batch writes its rows to all tables under one version and commits that
version last, under the batch's name.  ``foreachBatch`` delivers a batch at least
once; a replay commits a new version in place of the old one, also where it has
no rows any more, so each table ends with every row exactly once.  The name
holds a writer id derived from the checkpoint location: a new checkpoint restarts
batch numbering at 0, and a different writer id keeps it from replacing older data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.archive import (
    DEFAULT_SHARDS,
    archive_file_name,
    shard_of,
    with_daily_window,
    with_destination,
)
from eventflow.operators.cells import (
    current_cells,
    quarantine_rows,
    split_oversized_keys,
    wide_rows,
    with_event_key,
)
from eventflow.operators.decode import EVENT_COLUMNS, decode_purchases, split_errors
from eventflow.operators.feed import error_counts
from eventflow.operators.purchases import CampaignRules, purchased_items, used_coupons
from eventflow.schemas import (
    CELL_LOG_SCHEMA,
    DEAD_LETTER_SCHEMA,
    KEYED_STORE_TABLE,
    PURCHASED_ITEM_SCHEMA,
    PURCHASED_ITEM_TABLE,
    QUARANTINE_SCHEMA,
    USED_COUPON_SCHEMA,
    USED_COUPON_TABLE,
)
from eventflow.sinks.archive import register_archive_format, write_archive
from eventflow.sinks.versions import SliceCommits, SlicedTable, new_version

COVERED_SCHEMA = T.StructType([T.StructField("covered", T.StringType())])
ERROR_COUNT_SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("errors", T.LongType())])
STORE_LOAD = "store-load"
SNAPSHOT = "snapshot"


def store_order() -> list:
    """Winner order of the store at equal version: feed writes (with a sequence)
    beat loaded cells, and a larger sequence wins among feed writes."""
    return [F.col("seq").isNotNull(), F.coalesce(F.col("seq"), F.lit(-1))]


def writer_id_for(checkpoint: str) -> str:
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:16]


class IngestTables:
    """All outputs of the ingestion jobs under one warehouse folder."""

    def __init__(self, spark: SparkSession, warehouse: str, store_table: str = KEYED_STORE_TABLE):
        self.warehouse = warehouse.rstrip("/")
        self.commits = SliceCommits(spark, warehouse, "commits")

        def table(name: str, schema: T.StructType) -> SlicedTable:
            return SlicedTable(spark, warehouse, name, schema, self.commits)

        self.purchased = table(PURCHASED_ITEM_TABLE, PURCHASED_ITEM_SCHEMA)
        self.coupons = table(USED_COUPON_TABLE, USED_COUPON_SCHEMA)
        self.dead_letters = table("dead_letters", DEAD_LETTER_SCHEMA)
        self.error_counts = table("error_counts", ERROR_COUNT_SCHEMA)
        self.quarantine = table("quarantine", QUARANTINE_SCHEMA)
        self.cells = table(store_table, CELL_LOG_SCHEMA)
        self.snapshots = table(f"{store_table}.snapshots", CELL_LOG_SCHEMA)
        self.covered = table(f"{store_table}.covered", COVERED_SCHEMA)
        self.spark = spark
        self.archive_root = f"{self.warehouse}/archive"
        register_archive_format(spark)

    @contextmanager
    def batch(self, writer_id: str, batch_id: int) -> Iterator[str]:
        """The version under which a batch writes to any of the tables; it is committed if nothing fails."""
        version = new_version()
        yield version
        self.commits.commit(f"{writer_id}-{batch_id}", version)

    def load_store(self, stored_cells: DataFrame) -> None:
        """Seed the cell log with an existing store's cells (no feed sequence)."""
        cells = stored_cells.select("row_key", "family", "qualifier", "value", "version_ts",
                                    F.lit(None).cast("long").alias("seq"))
        with self.batch(STORE_LOAD, 0) as version:
            self.cells.write(cells, version)

    def store_inputs(self, commits: DataFrame | None = None) -> DataFrame:
        """The cells that decide the store's current state.

        The latest snapshot plus only the batches committed since, whose folders
        are the only ones of the log that are listed.  ``commits`` is
        the list of committed batches if the caller has read it already.
        """
        commits = self.commits.latest() if commits is None else commits
        covered = self.covered.read().select(F.col("covered").alias("version"))
        newer = commits.where(F.col("slice") != SNAPSHOT).join(covered, "version", "left_anti")
        log = self.cells.read_versions([row.version for row in newer.collect()])
        return self.snapshots.read().drop("slice").unionByName(log)

    def current_store(self) -> DataFrame:
        """Current cells: greatest version; at equal version a feed write beats a
        stored cell, and among feed writes the larger sequence wins."""
        return current_cells(self.store_inputs(), order=store_order())

    def compact_store(self, partitions: int | None = None) -> None:
        """Write the current cells as a snapshot sorted by row key, in place of the last one.

        The snapshot is range-partitioned and sorted by row key, so key-range
        reads skip files and row groups.  The list of the batches it covers is committed
        with it; a compaction that fails before that changes nothing.
        """
        commits = self.spark.createDataFrame(self.commits.latest().collect(), "slice STRING, version STRING")
        current = current_cells(self.store_inputs(commits), order=store_order(), carry=("seq",))
        if partitions is None:
            partitions = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                             self.spark.sparkContext.defaultParallelism)
        ordered = current.repartitionByRange(partitions, "row_key").sortWithinPartitions("row_key", "family",
                                                                                        "qualifier")
        version = new_version()
        self.snapshots.write(ordered, version)
        self.covered.write(commits.select(F.col("version").alias("covered")), version)
        self.commits.commit(SNAPSHOT, version)

    def analytics_union(self) -> DataFrame:
        """Both analytics tables as one frame, ``table`` naming the source table."""
        items = self.purchased.read().select(F.lit(PURCHASED_ITEM_TABLE).alias("table"), "eventDateTime",
                                             "userAccountId", "itemId", "sku",
                                             F.lit(None).cast("string").alias("couponCode"))
        coupons = self.coupons.read().select(F.lit(USED_COUPON_TABLE).alias("table"), "eventDateTime",
                                             "userAccountId", F.lit(None).cast("string").alias("itemId"),
                                             F.lit(None).cast("string").alias("sku"), "couponCode")
        return items.unionByName(coupons)


def write_fan_out(tables: IngestTables, events: DataFrame, version: str) -> None:
    tables.purchased.write(purchased_items(events), version)
    tables.coupons.write(used_coupons(events), version)


def write_errors(tables: IngestTables, errors: DataFrame, version: str) -> None:
    tables.dead_letters.write(errors, version)
    tables.error_counts.write(error_counts(errors), version)


def write_keyed(tables: IngestTables, events: DataFrame, rules: CampaignRules, version: str,
                fail_on_oversize: bool = False) -> None:
    """Eligible events become five cells each; oversized keys go to quarantine, or stop the write."""
    from pyspark import StorageLevel

    keyed = with_event_key(rules.eligible(events)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitting, oversized = split_oversized_keys(keyed)
        cells = wide_rows(keyed if fail_on_oversize else fitting, ("seq", "arrival_ts"), fail_on_oversize).select(
            "row_key", "family", "qualifier", "value", F.col("arrival_ts").alias("version_ts"), "seq")
        tables.cells.write(cells, version)
        tables.quarantine.write(quarantine_rows(oversized), version)
    finally:
        keyed.unpersist()


def place_for_archive(decoded: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Window, folder, shard and file name of every message (needs companyId and event_ts)."""
    placed = with_destination(with_daily_window(decoded))
    return name_archive_files(placed.withColumn("shard", shard_of(F.col("seq"), shards)), shards)


def name_archive_files(placed: DataFrame, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """The archive file of each row with a folder, window and shard."""
    return placed.withColumn("file_name", archive_file_name(F.col("destination"), F.col("window_start"),
                                                            F.col("window_end"), F.col("shard"), shards))


def archive_slice(writer_id: str, batch_id: int) -> str:
    return f"{writer_id}/{batch_id}"


def write_archive_batch(tables: IngestTables, decoded: DataFrame, writer_id: str, batch_id: int,
                        shards: int = DEFAULT_SHARDS) -> str:
    """Archive a batch; returns the version of its files."""
    return write_archive(place_for_archive(decoded, shards), tables.archive_root, archive_slice(writer_id, batch_id))


def decoded_batch(batch: DataFrame, with_archive_fields: bool = False) -> DataFrame:
    return decode_purchases(batch, with_archive_fields=with_archive_fields)


def split_batch(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(errors, events); events keep their raw ``value`` for the quarantine."""
    errors, _ = split_errors(decoded, keep=("seq", "arrival_ts"))
    events = decoded.filter(F.col("error_code").isNull()).select("seq", "arrival_ts", "value", *EVENT_COLUMNS)
    return errors, events
