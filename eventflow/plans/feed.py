"""Queries over the message feed: decoding, projections and routing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.keys import KEY_TOO_LARGE, MAX_ROW_KEY_BYTES
from eventflow.operators.cells import with_event_key
from eventflow.operators.decode import (
    BAD_TIMESTAMP,
    EVENT_COLUMNS,
    MALFORMED_JSON,
    MISSING_FIELD,
    decode_purchases,
    extract_archive_fields,
    keep_defined,
    split_errors,
)
from eventflow.operators.feed import dedupe_redelivered, error_counts_by_hour, redelivery_by_day
from eventflow.operators.profile import profile_fields
from eventflow.operators.purchases import (
    coupon_usage_by_day,
    declared_routes,
    purchased_items,
    route_event_rows,
    split_by_table,
    used_coupons,
)
from eventflow.schemas import (
    DEAD_LETTER_SCHEMA,
    PURCHASED_ITEM_SCHEMA,
    PURCHASED_ITEM_TABLE,
    USED_COUPON_SCHEMA,
    USED_COUPON_TABLE,
)
from eventflow.sinks.tables import PathTable
from eventflow.sources.feed import read_messages, table_as_stream
from eventflow.streaming.jobs import run_until_caught_up
from eventflow.workspace import new_run_folder


def decoded_messages(spark: SparkSession, folder: str, with_archive_fields: bool = False) -> DataFrame:
    return decode_purchases(read_messages(spark, folder), with_archive_fields=with_archive_fields)


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Success side of the decode split: seq, arrival_ts and the five event columns."""
    _, events = split_errors(decoded_messages(spark, folder))
    return events


def decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    errors, _ = split_errors(decoded_messages(spark, folder))
    return errors.select("seq", "arrival_ts", "code", "message", "raw")


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_messages(spark, folder).select("seq", "arrival_ts", *EVENT_COLUMNS, "error_code")


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Decode kept dead letters again: the old code, the new one (null if the row now succeeds) and the event."""
    letters = spark.read.parquet(f"{folder}/dead_letters.parquet").select("seq", F.col("code").alias("old_code"), "raw")
    decoded = decode_purchases(letters, value_col="raw")
    return decoded.select("seq", "old_code", F.col("error_code").alias("new_code"), *EVENT_COLUMNS)


def record_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Append the decode errors to a dead-letter table; return the errors per code that this run saw."""
    dead_letters = PathTable(spark, new_run_folder(spark, "record-errors"), "dead_letters", DEAD_LETTER_SCHEMA)
    errors, _ = split_errors(decoded_messages(spark, folder))
    return spark.createDataFrame(append_counted(dead_letters, errors), "code STRING, errors BIGINT")


def append_counted(dead_letters: PathTable, errors: DataFrame) -> list[tuple[str, int]]:
    """Append errors and count them by code in the same pass; codes that don't occur are left out."""
    seen = Observation()
    codes = [MALFORMED_JSON, MISSING_FIELD, BAD_TIMESTAMP]
    dead_letters.append(errors.observe(seen, *[F.count_if(F.col("code") == code).alias(code) for code in codes]))
    return [(code, count) for code, count in seen.get.items() if count]


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the unchecked payloads carry, with their types and since when."""
    return profile_fields(read_messages(spark, folder))


def extract_company_id(spark: SparkSession, folder: str) -> DataFrame:
    return extract_archive_fields(read_messages(spark, folder)).select("seq", "companyId")


def extract_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return extract_archive_fields(read_messages(spark, folder)).select("seq", "event_ts")


def messages_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose optional company id is defined."""
    return keep_defined(extract_company_id(spark, folder), "companyId")


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_redelivered(read_messages(spark, folder))


def error_counts_by_code_hour(spark: SparkSession, folder: str) -> DataFrame:
    return error_counts_by_hour(decoded_messages(spark, folder))


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a table through a checkpointed query, then read the table."""
    run = new_run_folder(spark, "message-stream")
    out = f"{run}/messages"

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.select("value", "arrival_ts", "seq").withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))

    for _ in range(2):  # run to the end of the feed, then restart from the checkpoint
        run_until_caught_up(table_as_stream(spark, folder), land, f"{run}/checkpoint")
    return spark.read.schema("value STRING, arrival_ts TIMESTAMP, seq BIGINT, batch_id BIGINT").parquet(out) \
        .select("value", "arrival_ts", "seq")


def epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_event_key(valid_events(spark, folder))
    return keyed.select("seq", "ts", "epoch_ms", "epoch_ms_text",
                        F.timestamp_millis(F.col("epoch_ms")).alias("eventDateTime"))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    return with_event_key(valid_events(spark, folder)).select("seq", "key_text")


def row_key(spark: SparkSession, folder: str) -> DataFrame:
    keyed = with_event_key(valid_events(spark, folder))
    fits = F.col("key_bytes") <= MAX_ROW_KEY_BYTES
    return keyed.select("seq", F.col("key_bytes").cast("int").alias("key_bytes"),
                        F.when(fits, F.col("key_text").cast("binary")).alias("row_key"),
                        F.when(~fits, F.lit(KEY_TOO_LARGE)).alias("error_code"))


def purchased_item_rows(spark: SparkSession, folder: str) -> DataFrame:
    return purchased_items(valid_events(spark, folder))


def used_coupon_rows(spark: SparkSession, folder: str) -> DataFrame:
    return used_coupons(valid_events(spark, folder))


def routed_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return route_event_rows(valid_events(spark, folder))


def split_routed_by_table(spark: SparkSession, folder: str, declared=(PURCHASED_ITEM_TABLE, "refunds.stream")) -> DataFrame:
    """Routed rows of the declared tables, each with its destination."""
    return declared_routes(routed_event_rows(spark, folder), declared).select(
        "destination", "eventDateTime", "userAccountId", "itemId", "sku")


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the purchased-item rows to an absent table, which creates it, and read it back."""
    table = PathTable(spark, new_run_folder(spark, "append-table"), PURCHASED_ITEM_TABLE, PURCHASED_ITEM_SCHEMA)
    table.append(purchased_item_rows(spark, folder))
    return table.read()


def append_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the routed rows to both declared tables, each with its own schema, in one run."""
    warehouse = new_run_folder(spark, "append-tables")
    specs = {PURCHASED_ITEM_TABLE: PURCHASED_ITEM_SCHEMA, USED_COUPON_TABLE: USED_COUPON_SCHEMA}
    routed = routed_event_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)  # decoded once for all tables
    columns = {name: [f.name for f in schema.fields] for name, schema in specs.items()}
    parts = split_by_table(routed, list(specs), columns)
    tables = {name: PathTable(spark, warehouse, name, schema) for name, schema in specs.items()}
    for name, table in tables.items():
        table.append(parts[name])
    routed.unpersist()
    out = None
    for name, table in tables.items():
        frame = table.read()
        frame = frame.select(F.lit(name).alias("table"),
                             *[(F.col(c) if c in frame.columns else F.lit(None).cast("string")).alias(c)
                               for c in ["eventDateTime", "userAccountId", "itemId", "sku", "couponCode"]])
        out = frame if out is None else out.unionByName(frame)
    return out


def coupon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon uses and distinct users per UTC event day, from the used-coupon rows."""
    return coupon_usage_by_day(used_coupon_rows(spark, folder))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redeliveries and twice-landed rows of the feed per UTC day of first arrival."""
    return redelivery_by_day(read_messages(spark, folder))
