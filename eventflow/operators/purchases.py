"""Business rules and table projections of purchase events."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS_PER_DAY, millis_timestamp
from eventflow.schemas import PURCHASED_ITEM_TABLE, USED_COUPON_TABLE

YEAR = 365 * MICROS_PER_DAY


class CampaignRules:
    """Campaign terms and limited items, applied to event frames in one lazy plan.

    Both lists become join sides with at most one match for each event: the
    terms as disjoint intervals within UTC days, long ones within years of 365 days, the
    items as distinct ids.  Spark decides from their bytes whether to broadcast them.
    """

    def __init__(self, terms: DataFrame, limited: DataFrame, start_col: str = "start_ts", end_col: str = "end_ts",
                 id_col: str = "item_id"):
        spans = terms.select(F.unix_micros(F.col(start_col)).alias("start_us"), F.unix_micros(F.col(end_col)).alias("end_us"))
        # Open-ended terms reduce to one bound: the earliest start among them.
        self.open_start = spans.filter(F.col("end_us").isNull()).agg(F.min("start_us"))
        spans = spans.filter(F.col("end_us") > F.col("start_us"))
        long = F.col("end_us") - F.col("start_us") > YEAR
        self.terms = [(MICROS_PER_DAY, _disjoint(spans.filter(~long), MICROS_PER_DAY)), (YEAR, _disjoint(spans.filter(long), YEAR))]
        self.ids = limited.select(F.col(id_col).alias("__limited_id")).where(F.col("__limited_id").isNotNull()).distinct()

    def in_campaign(self, events: DataFrame, ts_col: str = "ts", out_col: str = "in_campaign") -> DataFrame:
        us = F.unix_micros(F.col(ts_col))
        joined, flag = events, F.coalesce(us >= self.open_start.scalar(), F.lit(False))
        for width, terms in self.terms:
            part, start, end = [f"__{name}_{width}" for name in ("part", "start", "end")]
            terms = terms.toDF(part, start, end)
            joined = joined.join(terms, (_part(us, width) == F.col(part)) & (us >= F.col(start)) & (us < F.col(end)), "left")
            flag = flag | F.col(part).isNotNull()
        return joined.select(*[events[c] for c in events.columns], flag.alias(out_col))

    def is_limited(self, events: DataFrame, item_col: str = "itemId", out_col: str = "is_limited") -> DataFrame:
        joined = events.join(self.ids, events[item_col] == self.ids["__limited_id"], "left")
        return joined.select(*[events[c] for c in events.columns], F.col("__limited_id").isNotNull().alias(out_col))

    def eligible(self, events: DataFrame, ts_col: str = "ts", item_col: str = "itemId") -> DataFrame:
        flagged = self.in_campaign(events, ts_col, "__in_campaign")
        in_term = flagged.filter(F.col("__in_campaign")).drop("__in_campaign")
        return in_term.join(self.ids, in_term[item_col] == self.ids["__limited_id"], "left_anti")


def _part(us: Column, width: int) -> Column:
    """Number of the stretch of ``width`` microseconds, counted from 1970, that holds an instant."""
    return F.call_function("div", us - F.pmod(us, F.lit(width)), F.lit(width))


def _disjoint(spans: DataFrame, width: int) -> DataFrame:
    """Terms cut where stretches of ``width`` begin and merged within each, so that an instant lies in at most one row."""
    begin = F.col("part") * F.lit(width)
    parts = F.explode(F.sequence(_part(F.col("start_us"), width), _part(F.col("end_us") - 1, width)))
    cut = spans.select(parts.alias("part"), "start_us", "end_us").select(
        "part",
        F.greatest("start_us", begin).alias("start"),
        F.least("end_us", begin + F.lit(width)).alias("end"),
    ).distinct()
    in_order = Window.partitionBy("part").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = cut.withColumn("apart", F.when(F.col("start") <= reached, 0).otherwise(1))
    return (apart.withColumn("island", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("part", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island"))


def in_campaign(events: DataFrame, terms: DataFrame, ts_col: str = "ts", out_col: str = "in_campaign",
                start_col: str = "start_ts", end_col: str = "end_ts") -> DataFrame:
    """Add ``in_campaign``: true when some term has start <= ts < end (null end = open).

    Terms with end <= start match nothing; overlapping or repeated terms never
    duplicate an event, and no terms makes every event false.
    """
    empty_items = terms.sparkSession.createDataFrame([], "item_id STRING")
    return CampaignRules(terms, empty_items, start_col, end_col).in_campaign(events, ts_col, out_col)


def is_limited_time(events: DataFrame, limited: DataFrame, item_col: str = "itemId", out_col: str = "is_limited",
                    id_col: str = "item_id") -> DataFrame:
    """Add ``is_limited``: the item id equals a listed id exactly (bytes, case and spaces matter).

    The list is reduced to distinct ids first, so repeated entries never
    duplicate an event.
    """
    no_terms = limited.sparkSession.createDataFrame([], "start_ts TIMESTAMP, end_ts TIMESTAMP")
    return CampaignRules(no_terms, limited, id_col=id_col).is_limited(events, item_col, out_col)


def eligible_events(events: DataFrame, terms: DataFrame, limited: DataFrame, ts_col: str = "ts",
                    item_col: str = "itemId") -> DataFrame:
    """Events in a campaign term and not for a limited-time item; nothing is deduplicated."""
    return CampaignRules(terms, limited).eligible(events, ts_col, item_col)


def purchases_of_campaigns(purchases: DataFrame, terms: DataFrame) -> DataFrame:
    """A row for each purchase and campaign whose term holds it: purchases' columns and ``campaign_id``.

    Terms meet purchases by UTC day, those of over a year by year, open-ended ones up to the last purchase.
    ``purchases`` is read three times, so pass a stored table.
    """
    start, end, ts = (F.unix_micros(c) for c in ("start_ts", "end_ts", "ts"))
    last = purchases.agg(F.max(ts)).scalar()
    listed = terms.select("campaign_id", start.alias("start_us"), F.coalesce(end, last + 1).alias("end_us")).distinct()
    listed = listed.where("start_us < end_us")
    long = F.col("end_us") - F.col("start_us") > YEAR
    found = []
    for width, some in ((MICROS_PER_DAY, listed.where(~long)), (YEAR, listed.where(long))):
        parts = F.explode(F.sequence(_part(F.col("start_us"), width), _part(F.col("end_us") - 1, width)))
        within = purchases.withColumn("__part", _part(ts, width)).join(some.withColumn("__part", parts), "__part")
        found.append(within.where((ts >= F.col("start_us")) & (ts < F.col("end_us"))).select(*purchases.columns, "campaign_id"))
    return found[0].unionByName(found[1])


def campaign_results(purchases: DataFrame, terms: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and coupon uses of each campaign; campaigns without any stay with zeros.

    A purchase counts in every campaign whose term holds it. Pass stored purchases, as they are read several times.
    """
    counts = purchases_of_campaigns(purchases, terms).groupBy("campaign_id").agg(
        F.count("*").alias("purchases"), F.count_distinct("userAccountId").alias("buyers"),
        F.count_if(F.col("couponCode") != "").alias("coupon_purchases"))
    names = terms.select("campaign_id", "name").distinct()
    return names.join(counts, "campaign_id", "left").fillna(0, ["purchases", "buyers", "coupon_purchases"])


def double_purchases(events: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Chains of purchases of one item by one buyer, each at most ``gap_seconds`` after the one before.

    Returns chains of two purchases or more: (userAccountId, itemId, first_ts, last_ts, purchases).
    """
    chain = F.session_window("ts", f"{gap_seconds} seconds")  # a purchase exactly at a session's end still belongs to it
    chains = events.groupBy("userAccountId", "itemId", chain).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("purchases"))
    return chains.where("purchases > 1").drop("session_window")


def purchased_items(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Purchased-item table rows: time floored to the millisecond, user, item id, SKU."""
    return events.select(
        *keep, millis_timestamp(F.col("ts")).alias("eventDateTime"), "userAccountId", "itemId", "sku")


def used_coupons(events: DataFrame) -> DataFrame:
    """Used-coupon table rows, one per event, empty coupon codes included."""
    return events.select(millis_timestamp(F.col("ts")).alias("eventDateTime"), "userAccountId", "couponCode")


def table_address(table: str, project: str | None = None) -> str:
    """'[project:]dataset.table'."""
    return f"{project}:{table}" if project else table


def route_event_rows(events: DataFrame, project: str | None = None, item_table: str = PURCHASED_ITEM_TABLE,
                     coupon_table: str = USED_COUPON_TABLE) -> DataFrame:
    """Two routed rows per event in one pass: a purchased-item row and a used-coupon row.

    Columns a destination does not have are null.
    """
    at = millis_timestamp(F.col("ts"))
    null = F.lit(None).cast("string")
    item_row = F.struct(F.lit(table_address(item_table, project)).alias("destination"), at.alias("eventDateTime"),
                        F.col("userAccountId").alias("userAccountId"), F.col("itemId").alias("itemId"),
                        F.col("sku").alias("sku"), null.alias("couponCode"))
    coupon_row = F.struct(F.lit(table_address(coupon_table, project)).alias("destination"), at.alias("eventDateTime"),
                          F.col("userAccountId").alias("userAccountId"), null.alias("itemId"), null.alias("sku"),
                          F.col("couponCode").alias("couponCode"))
    return events.select(F.inline(F.array(item_row, coupon_row)))


def declared_routes(routed: DataFrame, declared: Sequence[str], destination_col: str = "destination") -> DataFrame:
    """Routed rows of declared destinations; the others are dropped."""
    return routed.filter(F.col(destination_col).isin(list(declared)))


def split_by_table(routed: DataFrame, declared: Sequence[str], columns: dict[str, Sequence[str]] | None = None,
                   destination_col: str = "destination") -> dict[str, DataFrame]:
    """One frame per declared destination; rows for undeclared destinations are dropped.

    ``columns`` optionally names each destination's own columns.  A declared
    destination with no rows gets an empty frame.
    """
    out: dict[str, DataFrame] = {}
    for name in declared:
        part = routed.filter(F.col(destination_col) == F.lit(name))
        if columns and name in columns:
            part = part.select(destination_col, *columns[name])
        out[name] = part
    return out


def merge_routed(*inputs: tuple[str, DataFrame]) -> DataFrame:
    """Multiset union of routed rows, tagged with their ``source`` label.

    Shared destinations concatenate, one-sided destinations stay and
    duplicates stay; an empty input is the identity.
    """
    tagged = [df.select(F.lit(label).alias("source"), *df.columns) for label, df in inputs]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def coupon_usage_by_day(coupon_rows: DataFrame) -> DataFrame:
    """Uses and distinct users per UTC event day and coupon code.

    Input: used-coupon rows.  The empty code (a purchase without a coupon) is
    its own row.  Distinct users come from a two-step aggregation, so a very
    common code is combined in every task before the shuffle.
    """
    from eventflow.functions.time import day_window_start

    day = day_window_start(F.col("eventDateTime")).alias("day_start")
    per_user = coupon_rows.groupBy(day, "couponCode", "userAccountId").agg(F.count(F.lit(1)).alias("uses"))
    return per_user.groupBy("day_start", "couponCode").agg(
        F.sum("uses").cast("long").alias("uses"), F.count(F.lit(1)).alias("users"))
