"""Queries of the keyed wide-column store: campaign rules, cells and the cell log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.cells import (
    cells_in_time_range,
    counted_keys,
    current_cells,
    events_from_cells,
    key_collisions,
    key_ranges,
    looked_up,
    make_cells,
    quarantine_rows,
    route_wide_rows,
    split_oversized_keys,
    wide_rows,
    with_event_key,
)
from eventflow.operators.decode import decode_purchases, split_errors
from eventflow.operators.feed import dedupe_redelivered
from eventflow.operators.buyers import BuyerSummaries
from eventflow.operators.purchases import (
    CampaignRules,
    campaign_results as results_of,
    double_purchases as chains_of,
    eligible_events,
    in_campaign,
    is_limited_time,
)
from eventflow.plans.feed import dead_letter_replay, valid_events
from eventflow.schemas import QUARANTINE_SCHEMA
from eventflow.sinks.tables import PathTable
from eventflow.sources.feed import read_messages, read_table
from eventflow.streaming.outputs import IngestTables, write_keyed
from eventflow.workspace import new_run_folder

# Time range of the key-range scan example: 2025-02-20 UTC in epoch milliseconds.
SCAN_LO_MS = 1740009600000
SCAN_HI_MS = 1740096000000


def campaign_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_terms")


def limited_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "limited_items")


def stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_cells")


def campaign_rules(spark: SparkSession, folder: str) -> CampaignRules:
    return CampaignRules(campaign_terms(spark, folder), limited_items(spark, folder))


def events_in_campaign(spark: SparkSession, folder: str) -> DataFrame:
    flagged = in_campaign(valid_events(spark, folder), campaign_terms(spark, folder))
    return flagged.select("seq", "ts", "in_campaign")


def events_limited_time(spark: SparkSession, folder: str) -> DataFrame:
    flagged = is_limited_time(valid_events(spark, folder), limited_items(spark, folder))
    return flagged.select("seq", "itemId", "is_limited")


def campaign_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Stored purchases that campaigns can claim: redelivered messages count once, limited-time items not at all."""
    _, events = split_errors(decode_purchases(dedupe_redelivered(read_messages(spark, folder))))
    flagged = is_limited_time(events, limited_items(spark, folder))
    stored = new_run_folder(spark, "campaign-purchases")
    flagged.where("not is_limited").select("ts", "userAccountId", "couponCode").write.parquet(stored)
    return spark.read.parquet(stored)


def campaign_results(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign brought."""
    return results_of(campaign_purchases(spark, folder), campaign_terms(spark, folder))


def campaign_shared_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers any two campaigns share, from daily summaries; the purchases come in two loads."""
    purchases = campaign_purchases(spark, folder)
    terms = campaign_terms(spark, folder)
    summaries = BuyerSummaries(spark, new_run_folder(spark, "buyer-summaries"))
    later = F.col("ts") >= purchases.agg(F.percentile_approx("ts", 0.5)).scalar()
    for load, part in (("earlier", purchases.where(~later)), ("later", purchases.where(later))):
        summaries.add(load, part, terms)
    return summaries.shared(terms.select("campaign_id").distinct())


def double_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of the same item by the same buyer within a minute, though they came as messages of their own."""
    _, events = split_errors(decode_purchases(dedupe_redelivered(read_messages(spark, folder))))
    return chains_of(events)


def store_key_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen ranges of store keys with about as many cells each, for loading or exporting the store in parallel."""
    keys = new_run_folder(spark, "counted-keys")
    counted_keys(stored_cells(spark, folder)).write.parquet(keys)
    return key_ranges(spark.read.parquet(keys))


def eligible(spark: SparkSession, folder: str) -> DataFrame:
    return eligible_events(valid_events(spark, folder), campaign_terms(spark, folder), limited_items(spark, folder))


def event_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Four chosen event columns as raw cells under the unchecked store key."""
    keyed = with_event_key(valid_events(spark, folder))
    cells = [(c, c) for c in ("userAccountId", "itemId", "sku", "couponCode")]
    return make_cells(keyed, F.col("key_text").cast("binary"), cells, "raw", keep=("seq",))


def eligible_keyed(spark: SparkSession, folder: str) -> DataFrame:
    return with_event_key(eligible(spark, folder))


def eligible_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    fitting, _ = split_oversized_keys(eligible_keyed(spark, folder))
    return wide_rows(fitting).select("seq", "row_key", "family", "qualifier", "value")


def routed_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    return route_wide_rows(eligible_wide_rows(spark, folder))


def oversized_keys_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the oversized-key events to a quarantine table and read it back."""
    table = PathTable(spark, new_run_folder(spark, "quarantine"), "quarantine", QUARANTINE_SCHEMA)
    _, oversized = split_oversized_keys(with_event_key(eligible_with_raw(spark, folder)))
    table.append(quarantine_rows(oversized))
    return table.read()


def eligible_with_raw(spark: SparkSession, folder: str) -> DataFrame:
    from eventflow.plans.feed import decoded_messages

    decoded = decoded_messages(spark, folder)
    events = decoded.filter(F.col("error_code").isNull()).select(
        "seq", "arrival_ts", "value", "ts", "itemId", "sku", "userAccountId", "couponCode")
    return eligible_events(events, campaign_terms(spark, folder), limited_items(spark, folder))


def write_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Append the eligible events' cells to a cell log (replayed twice) and read the log."""
    from eventflow.plans.feed import decoded_messages

    tables = IngestTables(spark, new_run_folder(spark, "cell-log"))
    decoded = decoded_messages(spark, folder)
    events = decoded.filter(F.col("error_code").isNull()).select(
        "seq", "arrival_ts", "value", "ts", "itemId", "sku", "userAccountId", "couponCode")
    rules = campaign_rules(spark, folder)
    for _ in range(2):  # the same batch delivered twice adds nothing
        with tables.batch("batch-load", 0) as version:
            write_keyed(tables, events, rules, version)
    return tables.cells.read().select("row_key", "family", "qualifier", "value", "version_ts", "seq")


def current_stored_cells(spark: SparkSession, folder: str) -> DataFrame:
    return current_cells(stored_cells(spark, folder))


def colliding_keys(spark: SparkSession, folder: str) -> DataFrame:
    fitting, _ = split_oversized_keys(eligible_keyed(spark, folder))
    return key_collisions(fitting)


def scan_cells_key_range(spark: SparkSession, folder: str, lo_ms: int = SCAN_LO_MS, hi_ms: int = SCAN_HI_MS) -> DataFrame:
    """Current cells whose key time prefix lies in [lo, hi); the filter runs before compaction."""
    in_range = cells_in_time_range(stored_cells(spark, folder), lo_ms, hi_ms)
    return current_cells(in_range).select(
        F.col("row_key").cast("string").alias("row_key"), "family",
        F.col("qualifier").cast("string").alias("qualifier"), F.col("value").cast("string").alias("value"),
        "version_ts")


def recovered_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Whose purchase, if any, the store holds under the key of each purchase that now decodes from the dead letters."""
    replayed = dead_letter_replay(spark, folder).where("new_code is null").dropDuplicates(["seq"])
    fitting, _ = split_oversized_keys(with_event_key(replayed))
    stored = new_run_folder(spark, "recovered-purchases")
    fitting.select("seq", F.col("key_text").cast("binary").alias("row_key"), "userAccountId").write.parquet(stored)
    found = looked_up(spark.read.parquet(stored), stored_cells(spark, folder))
    return found.select("seq", "row_key", "userAccountId", "in_store", "stored_user", "written_ts")


def store_events(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases read back from the store's cells, one flat row per row key."""
    return events_from_cells(stored_cells(spark, folder))
