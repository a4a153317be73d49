"""Running purchase counts for each hour and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.time import hour_start
from eventflow.operators.decode import decode_purchases
from eventflow.sinks.versions import SlicedTable

SALES_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("itemId", T.StringType()),
                             T.StructField("purchases", T.LongType())])
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HourlySales:
    """Purchases of each item in each hour of the event's time, each message counted once.

    The stream keeps every (hour, item, message id) it has counted in Spark's state store, for ever: an event may be
    late by any time, and a redelivery may come at any time. The state lies in RocksDB, on the executors' disks with copies
    in the checkpoint, and is spread by the whole key, so a popular item doesn't burden one task. Each batch writes
    what it adds as a slice of its own, which a replay replaces; readers add the slices up.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.added = SlicedTable(spark, warehouse, "hourly_item_sales", SALES_SCHEMA)

    def start(self, messages: DataFrame, checkpoint: str, **trigger) -> StreamingQuery:
        """Start or resume counting; trigger is that of ``DataStreamWriter.trigger``."""
        events = decode_purchases(messages).where("error_code is null")
        once = events.select(hour_start(F.col("ts")).alias("hour_start"), "itemId", "message_id").dropDuplicates()

        def add(batch: DataFrame, batch_id: int) -> None:
            self.added.replace(str(batch_id), batch.groupBy("hour_start", "itemId").agg(F.count("*").alias("purchases")))

        writer = once.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger)
        before = self.spark.conf.get(STATE_STORE)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)  # the query keeps the settings it starts with
        try:
            return writer.start()
        finally:
            self.spark.conf.set(STATE_STORE, before)

    def read(self) -> DataFrame:
        """The counts so far: (hour_start, itemId, purchases)."""
        return self.added.read().groupBy("hour_start", "itemId").agg(F.sum("purchases").alias("purchases"))
