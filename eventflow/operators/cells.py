"""Wide-column cells: encoding events as keyed rows, the cell log and its compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.keys import (
    KEY_TOO_LARGE,
    MAX_ROW_KEY_BYTES,
    checked_row_key,
    composite_key,
    key_byte_length,
    key_prefix,
    row_key_bytes,
)
from eventflow.functions.time import epoch_millis, supported_micros
from eventflow.schemas import KEYED_STORE_TABLE

RAW_FAMILY = "raw"
# Cell qualifiers of a purchase event's wide row, with the event column each holds.
EVENT_CELLS = [
    ("eventTimestamp", "epoch_ms_text"),
    ("userAccount", "userAccountId"),
    ("itemId", "itemId"),
    ("sku", "sku"),
    ("couponCode", "couponCode"),
]


def with_event_key(events: DataFrame) -> DataFrame:
    """Add ``epoch_ms``, ``epoch_ms_text``, ``key_text`` ('<epochMillis>:<itemId>') and ``key_bytes``."""
    ms = epoch_millis(F.col("ts"))
    return (events.withColumn("epoch_ms", ms)
            .withColumn("epoch_ms_text", ms.cast("string"))
            .withColumn("key_text", composite_key(F.col("epoch_ms_text"), F.col("itemId")))
            .withColumn("key_bytes", key_byte_length(F.col("key_text"))))


def make_cells(df: DataFrame, key: Column, cells: Sequence[tuple[str, str]], family: str = RAW_FAMILY,
               keep: Sequence[str] = ()) -> DataFrame:
    """Long-form set-cell writes: one row per (row, chosen column) with a non-null value.

    ``cells`` pairs a qualifier with the column holding its value.  Qualifiers
    and values are UTF-8 bytes; no cell carries a timestamp.
    """
    structs = [
        F.struct(F.lit(family).alias("family"), F.lit(qualifier).cast("binary").alias("qualifier"),
                 F.col(column).cast("string").cast("binary").alias("value"))
        for qualifier, column in cells
    ]
    return (df.select(*keep, key.alias("row_key"), F.inline(F.array(*structs)))
            .filter(F.col("value").isNotNull()))


def split_oversized_keys(keyed_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fitting, oversized) by the store's 4096-byte key limit; exactly 4096 fits."""
    fits = F.col("key_bytes") <= MAX_ROW_KEY_BYTES
    return keyed_events.filter(fits), keyed_events.filter(~fits)


def wide_rows(keyed_events: DataFrame, keep: Sequence[str] = ("seq",), fail_on_oversize: bool = False) -> DataFrame:
    """Five raw cells per event under the key '<epochMillis>:<itemId>'.

    Callers set oversized keys aside first with :func:`split_oversized_keys`;
    with ``fail_on_oversize`` an oversized key instead stops the job.
    """
    key = checked_row_key(F.col("key_text")) if fail_on_oversize else row_key_bytes(F.col("key_text"))
    return make_cells(keyed_events, key, EVENT_CELLS, RAW_FAMILY, keep)


def quarantine_rows(oversized: DataFrame, raw_col: str = "value") -> DataFrame:
    """Dead-letter rows for events whose key exceeds the limit."""
    return oversized.select("seq", "arrival_ts", F.col("key_bytes").cast("int").alias("key_bytes"),
                            F.lit(KEY_TOO_LARGE).alias("code"), F.col(raw_col).alias("raw"))


def route_wide_rows(cells: DataFrame, table: str = KEYED_STORE_TABLE) -> DataFrame:
    """Address every wide-row cell to one keyed-store table."""
    return cells.select(F.lit(table).alias("table_name"), *cells.columns)


def current_cells(log: DataFrame, order: Sequence[Column] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Latest value of every (row_key, family, qualifier) in a cell log.

    The winner has the greatest ``version_ts``; further ``order`` columns break
    ties; ``carry`` names more columns to keep from the winner.  ``max`` over a
    struct is an associative aggregate: each task pre-aggregates before the
    shuffle (a hot key cannot pile up in one task), and compacting part of a
    log first gives the same answer.
    """
    order = list(order or [])
    winner = F.max(F.struct(F.col("version_ts").alias("v"), *[c.alias(f"o{i}") for i, c in enumerate(order)],
                            F.col("value").alias("value"), *[F.col(c).alias(f"c_{c}") for c in carry]))
    return (log.groupBy("row_key", "family", "qualifier").agg(winner.alias("w"))
            .select("row_key", "family", "qualifier", F.col("w.value").alias("value"),
                    F.col("w.v").alias("version_ts"), *[F.col(f"w.c_{c}").alias(c) for c in carry]))


def events_from_cells(log: DataFrame) -> DataFrame:
    """One flat event per row key from the latest version of each of its event cells.

    Every column follows its own cell, so a key that two buyers wrote gives one
    row.  Absent cells give null; a time that is no decimal number, or outside
    years 1 to 9999, gives null too.  ``written_ts`` is the newest version among
    the event cells.
    """
    def latest(qualifier: str) -> Column:
        cell = F.struct(F.col("version_ts").alias("version"), F.col("value").cast("string").alias("text"))
        return F.max(F.when(F.col("qualifier") == F.lit(qualifier.encode()), cell)).alias(qualifier)

    names = [qualifier for qualifier, _ in EVENT_CELLS]
    rows = log.where(F.col("family") == RAW_FAMILY).groupBy("row_key").agg(*[latest(name) for name in names])
    time = F.col("eventTimestamp.text")
    micros = F.when(time.rlike(r"^-?[0-9]+\z"), time.try_cast("decimal(30,0)") * 1000)
    return rows.select(
        "row_key",
        F.timestamp_micros(supported_micros(micros).cast("long")).alias("eventDateTime"),
        F.col("userAccount.text").alias("userAccountId"),
        *[F.col(f"{name}.text").alias(name) for name in ("itemId", "sku", "couponCode")],
        F.greatest(*[F.col(f"{name}.version") for name in names]).alias("written_ts"),
    )


def looked_up(purchases: DataFrame, log: DataFrame) -> DataFrame:
    """Whether the store holds each purchase's key: adds ``in_store``, ``stored_user`` and ``written_ts``.

    Keys are compared as bytes.  Only cells with a wanted key are put together to events, so the cost
    beyond one read of the log follows the purchases.  Purchases with one key all get its stored values.
    ``purchases`` is read twice, so give a stored table.
    """
    wanted = log.join(purchases.select("row_key"), "row_key", "left_semi")
    stored = events_from_cells(wanted).select(
        "row_key", F.lit(True).alias("found"), F.col("userAccountId").alias("stored_user"), "written_ts")
    return purchases.join(stored, "row_key", "left").withColumn(
        "in_store", F.coalesce("found", F.lit(False))).drop("found")


def key_collisions(keyed_events: DataFrame) -> DataFrame:
    """Keys written by two or more distinct events (a later write hides an earlier buyer).

    Two aggregations, both pre-aggregated per task: distinct events per key
    with their copy counts, then events and writes per key.
    """
    event = F.struct("ts", "itemId", "sku", "userAccountId", "couponCode")
    per_event = keyed_events.groupBy("key_text", event.alias("event")).agg(F.count(F.lit(1)).alias("w"))
    return (per_event.groupBy("key_text")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("w").alias("writes"))
            .filter(F.col("events") >= 2))


def cells_in_time_range(cells: DataFrame, lo_ms: int, hi_ms: int) -> DataFrame:
    """Cells whose row key starts with a decimal millisecond time m, lo <= m < hi.

    Leading zeros and a minus sign are part of a number; keys without ':' or
    with a non-numeric prefix never match.
    """
    prefix = key_prefix(F.col("row_key"))
    m = F.when(prefix.rlike(r"^-?[0-9]+\z"), prefix.try_cast("decimal(38,0)"))
    exact = (m >= F.lit(lo_ms)) & (m < F.lit(hi_ms))
    lo_text, last_text = str(lo_ms), str(hi_ms - 1)
    if lo_ms > 0 and len(lo_text) == len(last_text):
        # A byte range that holds every matching key: same-length digit
        # prefixes sort like numbers, and keys with leading zeros start with
        # '0'.  Plain range predicates reach the Parquet reader, whose
        # statistics skip row groups of a key-sorted store.
        key = F.col("row_key")
        within = (key >= F.lit(lo_text.encode())) & (key < F.lit(str(hi_ms).encode()))
        zero_led = (key >= F.lit(b"0")) & (key < F.lit(b"1"))
        return cells.filter(within | zero_led).filter(exact)
    return cells.filter(exact)


def key_ranges(keys: DataFrame, ranges: int = 16) -> DataFrame:
    """Cut keys into at most so many ranges of about equal size: (range_no, from_key, to_key, cells).

    ``keys`` holds counted keys as :func:`counted_keys` gives them, stored.  A range begins at from_key and ends before
    to_key, which are null at the outer ends.  It has at most its even share of the rows and those of its last key.
    """
    parts = keys.groupBy("part").agg(F.sum("cells").alias("size"))  # one row for each task that sorted keys
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("before") + F.coalesce(F.sum("cells").over(within), F.lit(0))
    placed = keys.join(F.broadcast(before), "part").withColumn("at", at)
    total = keys.agg(F.sum("cells")).scalar()
    cut = placed.groupBy(F.call_function("div", F.col("at") * ranges, total).alias("cut")).agg(
        F.min("row_key").alias("first"), F.sum("cells").alias("cells"))
    by_cut = Window.orderBy("cut")  # a row for each range
    number = F.row_number().over(by_cut) - 1
    return cut.select(number.alias("range_no"), F.when(number > 0, F.col("first")).alias("from_key"),
                      F.lead("first").over(by_cut).alias("to_key"), "cells")


def counted_keys(cells: DataFrame) -> DataFrame:
    """Row keys with their numbers of cells, sorted over all tasks; ``part`` numbers the tasks in the order of the keys."""
    counts = cells.groupBy("row_key").agg(F.count("*").alias("cells"))
    return counts.repartitionByRange("row_key").withColumn("part", F.spark_partition_id())
