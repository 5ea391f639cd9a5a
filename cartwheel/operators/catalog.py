"""Item property history: profiles, category lookups and recency weights.

Property names and values are compared as exact text.  Category values are
raw text; they name a category only when they read as a decimal integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import records, timefmt
from cartwheel.functions.timefmt import utc_date
from cartwheel.operators import asof
from cartwheel.operators.activity import type_counts
from cartwheel.session import cut_lineage

CATEGORY_PROPERTY = "categoryid"
AVAILABLE_PROPERTY = "available"
DAY_MS = 86_400_000


def with_readable_time(props: DataFrame) -> DataFrame:
    """Adds ``ts``, the UTC time as yyyy-MM-dd HH:mm:ss, keeping ``timestamp``."""
    return props.withColumn("ts", timefmt.utc_datetime_text(F.col("timestamp")))


def distinct_item_properties(props: DataFrame) -> DataFrame:
    """Distinct (itemid, property, value), ignoring time; null is a value."""
    return props.select("itemid", "property", "value").distinct()


def property_overview(props: DataFrame) -> DataFrame:
    """Rows, distinct triples, distinct items and distinct property names.

    Grouping by the triple first (null values group together) both counts the
    triples and shrinks the input of the two distinct counts."""
    triples = props.groupBy("itemid", "property", "value").agg(F.count(F.lit(1)).alias("n"))
    return triples.agg(
        F.sum("n").cast("bigint").alias("property_rows"),
        F.count(F.lit(1)).alias("property_triples"),
        F.count_distinct("itemid").alias("property_items"),
        F.count_distinct("property").alias("property_names"),
    )


def properties_per_item(props: DataFrame) -> DataFrame:
    """Distinct property names per item, ordered by item."""
    return (props.groupBy("itemid").agg(F.count_distinct("property").alias("properties"))
            .orderBy("itemid"))


def item_categories(props: DataFrame) -> DataFrame:
    """Every row whose property is exactly ``categoryid``: (itemid, value)."""
    return props.where(F.col("property") == F.lit(CATEGORY_PROPERTY)).select("itemid", "value")


def active_item_categories(events: DataFrame, props: DataFrame) -> DataFrame:
    """Distinct (itemid, value) of category rows of items seen in events.

    Events are reduced to their distinct items map-side before the semi join,
    and the final distinct reuses the join's partitioning on itemid."""
    active = events.select("itemid").distinct()
    return item_categories(props).join(active, "itemid", "left_semi").distinct()


def items_in_categories(item_cats: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows of ``item_cats`` whose value reads as one of ``categories``'
    categoryid; null or non-integer values never match."""
    cats = categories.select(F.col("categoryid").alias("_cid")).distinct()
    parsed = item_cats.withColumn("_cid", records.strict_long(F.col("value")))
    return parsed.join(cats, "_cid", "left_semi").select("itemid", "value")


def category_candidates(props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Category rows whose value names a known category, with its root:
    (itemid, timestamp, categoryid, ancestorid), repeats kept."""
    cats = (props.where(F.col("property") == F.lit(CATEGORY_PROPERTY))
            .select("itemid", "timestamp", records.strict_long(F.col("value")).alias("categoryid"))
            .where(F.col("categoryid").isNotNull()))
    return cats.join(ancestors, "categoryid").select("itemid", "timestamp", "categoryid", "ancestorid")


def event_root_categories(events: DataFrame, props: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Each event paired with every category row of its item, at any time, and
    that category's root: (itemid, timestamp, ancestorid); repeats multiply."""
    rows = category_candidates(props, ancestors).select("itemid", "ancestorid")
    return events.select("itemid", "timestamp").join(rows, "itemid").select("itemid", "timestamp", "ancestorid")


def event_categories_asof(events: DataFrame, props: DataFrame, ancestors: DataFrame,
                          bucket_ms: int = asof.WEEK_MS) -> DataFrame:
    """Each event with the item's category in force at its time (the latest
    valid category row at or before it, the smallest id on ties) and its root;
    both null when there is none.  Repeated events stay repeated."""
    # one candidate per (item, time): the smallest category recorded then
    cands = (category_candidates(props, ancestors).groupBy("itemid", "timestamp")
             .agg(F.min("categoryid").alias("categoryid")))
    cands = cut_lineage(cands.join(ancestors, "categoryid"))
    latest = asof.latest_at_or_before(events, cands, keys=["itemid"], probe_time="timestamp",
                                      candidate_time="timestamp", inclusive=True, bucket_ms=bucket_ms)
    in_force = latest.join(
        cands.select("itemid", F.col("timestamp").alias("latest"), "categoryid", "ancestorid"),
        ["itemid", "latest"]).drop("latest")
    return (events.join(in_force, ["itemid", "timestamp"], "left")
            .select("timestamp", "visitorid", "event", "itemid", "categoryid", "ancestorid"))


def property_recency_weights(events: DataFrame, props: DataFrame,
                             excluded: tuple[str, ...] = (CATEGORY_PROPERTY, AVAILABLE_PROPERTY),
                             unit_ms: int = DAY_MS, bucket_ms: int = asof.WEEK_MS) -> DataFrame:
    """For each distinct (event time, item, visitor) and each property of the
    item recorded strictly earlier, weight = unit / (event time - latest earlier
    property time): the closer the last change, the larger the weight."""
    history = props.where(~F.col("property").isin(*excluded)).select("itemid", "property", "timestamp")
    latest = asof.latest_at_or_before(events, history, keys=["itemid"], probe_time="timestamp",
                                      candidate_time="timestamp", groups=["property"],
                                      inclusive=False, bucket_ms=bucket_ms, columns=["visitorid"])
    return latest.select("timestamp", "itemid", "visitorid", "property",
                         (F.lit(float(unit_ms)) / (F.col("timestamp") - F.col("latest")).cast("double"))
                         .alias("weight"))


def activity_by_root_category(events_with_roots: DataFrame) -> DataFrame:
    """Per root category (null for events without one): events, counts by type
    and distinct visitors and items."""
    return events_with_roots.groupBy("ancestorid").agg(
        F.count(F.lit(1)).alias("events"), *type_counts(),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct("itemid").alias("items"))


def daily_activity_by_root_category(events_with_roots: DataFrame) -> DataFrame:
    """Per root category (null for none) and UTC day: events, counts by type
    and distinct visitors and items."""
    return events_with_roots.groupBy("ancestorid", utc_date(F.col("timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), *type_counts(),
        F.count_distinct("visitorid").alias("visitors"),
        F.count_distinct("itemid").alias("items"))
