"""Buyers that campaigns share, estimated from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import day_window_start
from eventflow.operators.purchases import purchases_of_campaigns
from eventflow.sinks.versions import SlicedTable

# A summary holds at most two to this power buyers' hashes; sets up to that size are exact.
SUMMARY_SIZE = 16
SUMMARY_SCHEMA = T.StructType([T.StructField("campaign_id", T.LongType()), T.StructField("day", T.TimestampType()),
                               T.StructField("buyers", T.BinaryType())])


class BuyerSummaries:
    """A sketch of the buyers of each campaign and UTC event day.

    Sketches merge without loss, so late purchases and new days are added as further rows and old
    purchases are never read again. The standard error of a count is 0.4 % of all buyers involved.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.days = SlicedTable(spark, warehouse, "campaign_buyers", SUMMARY_SCHEMA)

    def add(self, load_id: str, purchases: DataFrame, terms: DataFrame) -> None:
        """Summarise stored purchases (ts, userAccountId); adding a load again replaces it."""
        buyer = F.concat(F.lit("id:"), F.col("userAccountId"))  # sketches leave out empty texts
        bought = purchases_of_campaigns(purchases.select("ts", "userAccountId"), terms)
        days = bought.groupBy("campaign_id", day_window_start(F.col("ts")).alias("day"))
        self.days.replace(load_id, days.agg(F.theta_sketch_agg(buyer, SUMMARY_SIZE).alias("buyers")))

    def shared(self, campaigns: DataFrame) -> DataFrame:
        """(campaign_a, campaign_b, shared_buyers) for each two of the given campaign_id values."""
        whole = self.days.read().groupBy("campaign_id").agg(F.theta_union_agg("buyers", SUMMARY_SIZE).alias("buyers"))
        every = campaigns.distinct().withColumn("every", campaigns.agg(F.collect_set("campaign_id")).scalar())
        pairs = every.select(F.col("campaign_id").alias("campaign_a"), F.explode("every").alias("campaign_b"))
        pairs = pairs.where("campaign_a < campaign_b")
        first, second = whole.toDF("campaign_a", "buyers_a"), whole.toDF("campaign_b", "buyers_b")
        both = F.theta_sketch_estimate(F.theta_intersection("buyers_a", "buyers_b"))
        met = pairs.join(first, "campaign_a", "left").join(second, "campaign_b", "left")
        return met.select("campaign_a", "campaign_b", F.coalesce(both, F.lit(0)).cast("long").alias("shared_buyers"))
