"""Versions of item properties: runs of equal values with the time they hold.

A series is one property of one item.  A window over each series would put a very long
one into one task, so rows are range-partitioned by series and time, which cuts it into
slices.  Runs are found within the slices; a small table with one row per slice of the
cut series says how each slice joins the one before and the one after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators import asof
from cartwheel.operators.activity import type_counts
from cartwheel.operators.catalog import AVAILABLE_PROPERTY
from cartwheel.session import cut_lineage

SERIES = ["itemid", "property"]
OUT_OF_STOCK = "0"


def one_value_per_time(props: DataFrame) -> DataFrame:
    """(itemid, property, timestamp, value): the smallest text where a series has several at once,
    null only where it has nothing else."""
    return props.groupBy(*SERIES, "timestamp").agg(F.min("value").alias("value"))


def item_property_versions(props: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """(itemid, property, value, valid_from, valid_to), one row for each run of equal values.

    A version holds from ``valid_from`` up to, not including, ``valid_to``, which is null
    for the last one.  Null is a value like others.  Repeated rows and row order don't matter."""
    values, keys = one_value_per_time(props), [*SERIES, "timestamp"]
    ranged = values.repartitionByRange(num_partitions, *keys) if num_partitions else values.repartitionByRange(*keys)
    sliced = cut_lineage(ranged.withColumn("_slice", F.spark_partition_id()))
    in_slice = Window.partitionBy(*SERIES, "_slice").orderBy("timestamp")
    by_slice = Window.partitionBy(*SERIES).orderBy("_slice")

    lasts = sliced.groupBy(*SERIES, "_slice").agg(F.max_by(F.struct("value"), "timestamp").alias("_last"))
    lasts = lasts.withColumn("_last", F.lag("_last").over(by_slice)).where("_last IS NOT NULL")
    before = F.coalesce(F.lag(F.struct("value")).over(in_slice), "_last")
    changes = cut_lineage(sliced.join(lasts, [*SERIES, "_slice"], "left").withColumn("_before", before)
                          .where(~F.col("_before").eqNullSafe(F.struct("value"))).drop("_before", "_last"))

    starts = changes.groupBy(*SERIES, "_slice").agg(F.min("timestamp").alias("_next"))
    starts = starts.withColumn("_next", F.lead("_next").over(by_slice)).where("_next IS NOT NULL")
    until = F.coalesce(F.lead("timestamp").over(in_slice), "_next")
    return changes.join(starts, [*SERIES, "_slice"], "left").select(
        *SERIES, "value", F.col("timestamp").alias("valid_from"), until.alias("valid_to"))


def out_of_stock_demand(events: DataFrame, props: DataFrame) -> DataFrame:
    """Per item: the events, by type, and distinct visitors that came while it was not available.

    An item is unavailable while its latest ``available`` value is exactly 0.  Items without
    such a value count as available.  Repeated events count each time."""
    stock = cut_lineage(one_value_per_time(props.where(F.col("property") == F.lit(AVAILABLE_PROPERTY))))
    latest = asof.latest_at_or_before(events, stock, ["itemid"], "timestamp", "timestamp")
    empty = stock.where(F.col("value") == F.lit(OUT_OF_STOCK)).select("itemid", F.col("timestamp").alias("latest"))
    unmet = latest.join(empty, ["itemid", "latest"], "left_semi")
    return events.join(unmet, ["itemid", "timestamp"], "left_semi").groupBy("itemid").agg(
        F.count(F.lit(1)).alias("events"), *type_counts(), F.count_distinct("visitorid").alias("visitors"))
