"""Visitor sessions: a visitor's events split wherever more than a gap (30
minutes by default) passes between consecutive events.

A window over each visitor would put a crawler-like visitor, with a large
share of all events, into one task.  Instead events are range-partitioned on
(visitor, time), which splits a busy visitor over several partitions, and the
partition numbers are checkpointed.  Gaps are found within each (visitor,
partition) slice, a bounded group, and a small table with one row per slice
supplies each slice's previous event time and its count of earlier sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.activity import TRANSACTION
from cartwheel.session import cut_lineage

DEFAULT_GAP_MS = 30 * 60 * 1000


def visitor_sessions(events: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                     num_partitions: int | None = None) -> DataFrame:
    """One row per session: visitorid, session (0 for a visitor's first),
    start_time, end_time, events, distinct items and transactions."""
    rows = events.select("visitorid", "timestamp", "itemid", "event")
    keys = ["visitorid", "timestamp"]
    ranged = rows.repartitionByRange(num_partitions, *keys) if num_partitions else rows.repartitionByRange(*keys)
    sliced = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))

    # per slice: its last time, and the last time of the visitor's previous slice
    slices = sliced.groupBy("visitorid", "_part").agg(F.min("timestamp").alias("_first"),
                                                     F.max("timestamp").alias("_last"))
    by_part = Window.partitionBy("visitorid").orderBy("_part")
    slices = slices.withColumn("_before", F.lag("_last").over(by_part))

    in_slice = Window.partitionBy("visitorid", "_part").orderBy("timestamp")
    previous = F.coalesce(F.lag("timestamp").over(in_slice), F.col("_before"))
    flagged = (sliced.join(slices.select("visitorid", "_part", "_before"), ["visitorid", "_part"])
               .withColumn("_start", (previous.isNull()
                                      | (F.col("timestamp") - previous > F.lit(gap_ms))).cast("int")))
    flagged = flagged.withColumn(
        "_local", F.sum("_start").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    # sessions started in the visitor's earlier slices
    starts = flagged.groupBy("visitorid", "_part").agg(F.sum("_start").alias("_n"))
    starts = starts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = flagged.join(starts.select("visitorid", "_part", "_offset"), ["visitorid", "_part"]) \
        .withColumn("session", (F.col("_offset") + F.col("_local") - 1).cast("int"))

    return numbered.groupBy("visitorid", "session").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.count_distinct("itemid").alias("items"),
        F.count_if(F.col("event") == F.lit(TRANSACTION)).alias("transactions"))
