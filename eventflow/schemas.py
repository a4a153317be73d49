"""Fixed schemas of the feed, the landed files and every output table.

Nothing is inferred from data: every reader and every table is declared here.
"""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_ts", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("value", T.StringType()),
])

PURCHASED_ITEM_SCHEMA = T.StructType([
    T.StructField("eventDateTime", T.TimestampType()),
    T.StructField("userAccountId", T.StringType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("sku", T.StringType()),
])

USED_COUPON_SCHEMA = T.StructType([
    T.StructField("eventDateTime", T.TimestampType()),
    T.StructField("userAccountId", T.StringType()),
    T.StructField("couponCode", T.StringType()),
])

ROUTED_ROW_SCHEMA = T.StructType([
    T.StructField("destination", T.StringType()),
    T.StructField("eventDateTime", T.TimestampType()),
    T.StructField("userAccountId", T.StringType()),
    T.StructField("itemId", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("couponCode", T.StringType()),
])

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.BinaryType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version_ts", T.TimestampType()),
])

# A cell in the log also carries the feed sequence of its write (null for
# cells loaded from an existing store) so equal versions order deterministically.
CELL_LOG_SCHEMA = T.StructType(CELL_SCHEMA.fields + [T.StructField("seq", T.LongType())])

DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("raw", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("key_bytes", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("raw", T.StringType()),
])

# Table names of the two analytics tables, as dataset.table.
PURCHASED_ITEM_TABLE = "purchasedItem.stream"
USED_COUPON_TABLE = "usedCoupon.stream"
# Default name of the keyed wide-column table.
KEYED_STORE_TABLE = "purchaseEvent"
