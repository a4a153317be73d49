"""Feed hygiene: redelivery collapse and decode-quality monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import hour_start


def dedupe_redelivered(messages: DataFrame, id_col: str = "message_id", order_col: str = "seq") -> DataFrame:
    """One row per broker message id: the copy with the smallest sequence.

    ``min`` over a struct led by the sequence is pre-aggregated in every task,
    so a message id repeated many times never gathers in one place.  Rows with
    equal sequence are identical, so ties do not matter.
    """
    others = [c for c in messages.columns if c not in (id_col, order_col)]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("__first")
    return (messages.groupBy(id_col).agg(first)
            .select(id_col, *[F.col(f"__first.{c}").alias(c) for c in [order_col] + others]))


def error_counts_by_hour(decoded: DataFrame, arrival_col: str = "arrival_ts") -> DataFrame:
    """Errors per (arrival hour, code) next to the hour's message count.

    One aggregation over (hour, code) - the null code counts the good rows - and
    a window over the small aggregated result gives the hour totals.
    """
    counts = decoded.groupBy(hour_start(F.col(arrival_col)).alias("hour_start"), F.col("error_code").alias("code")) \
        .agg(F.count(F.lit(1)).alias("errors"))
    total = F.sum("errors").over(Window.partitionBy("hour_start"))
    return (counts.withColumn("messages", total)
            .filter(F.col("code").isNotNull())
            .select("hour_start", "code", "errors", "messages",
                    (F.col("errors") / F.col("messages")).cast("double").alias("error_share")))


def error_counts(errors: DataFrame, code_col: str = "code") -> DataFrame:
    """Number of error rows per code (codes without rows are absent)."""
    return errors.groupBy(F.col(code_col).alias("code")).agg(F.count(F.lit(1)).alias("errors"))


def redelivery_by_day(messages: DataFrame, id_col: str = "message_id") -> DataFrame:
    """Delivery health of an at-least-once feed, per UTC day of first arrival.

    Per day: broker messages first seen that day, deliveries (rows, copies
    included), messages delivered more than once (distinct sequences), rows
    landed twice (repeated sequences) and the largest gap between the first
    and the last delivery of one message.  Both aggregations are
    pre-aggregated per task, so a message id repeated many times stays cheap.
    """
    from eventflow.functions.time import day_window_start

    per_delivery = messages.groupBy(id_col, "seq").agg(F.count(F.lit(1)).alias("copies"),
                                                       F.min("arrival_ts").alias("arrival_ts"))
    per_message = per_delivery.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("copies").alias("rows"),
        F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"))
    lag = F.unix_millis(F.col("last_arrival")) - F.unix_millis(F.col("first_arrival"))
    return (per_message.groupBy(day_window_start(F.col("first_arrival")).alias("day_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("rows").cast("long").alias("rows"),
                 F.sum(F.when(F.col("deliveries") > 1, 1).otherwise(0)).cast("long").alias("redelivered"),
                 F.sum(F.col("rows") - F.col("deliveries")).cast("long").alias("landed_twice"),
                 F.max(lag).alias("max_redelivery_lag_ms")))
