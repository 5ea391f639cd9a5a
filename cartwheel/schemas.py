"""Canonical schemas of the shop's tables and of derived tables."""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

EVENTS = StructType([
    StructField("timestamp", LongType()),      # epoch milliseconds, UTC
    StructField("visitorid", LongType()),
    StructField("event", StringType()),        # view, addtocart, transaction (raw text)
    StructField("itemid", LongType()),
    StructField("transactionid", LongType()),  # null unless a purchase
])

ITEM_PROPERTIES = StructType([
    StructField("timestamp", LongType()),
    StructField("itemid", LongType()),
    StructField("property", StringType()),     # categoryid, available or a number as text
    StructField("value", StringType()),
])

CATEGORY_TREE = StructType([
    StructField("categoryid", LongType()),
    StructField("parentid", LongType()),       # null for a root
])

EVENT_FEED = StructType([
    StructField("feed_partition", IntegerType()),
    StructField("feed_offset", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("record_key", StringType()),
    StructField("record_value", StringType()),  # one CSV line, no header
])

ANCESTORS = StructType([
    StructField("categoryid", LongType()),
    StructField("ancestorid", LongType()),
])

RATINGS = StructType([
    StructField("visitorid", LongType()),
    StructField("itemid", LongType()),
    StructField("rating", DoubleType()),
])

FACTORS = StructType([
    StructField("side", StringType()),
    StructField("id", LongType()),
    StructField("features", ArrayType(FloatType())),
])

# Field order of a raw feed record.
FEED_FIELDS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]


def ddl(schema: StructType) -> str:
    """DDL string of a schema, as readers and ``from_json``-style APIs take it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
