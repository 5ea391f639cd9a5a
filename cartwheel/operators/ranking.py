"""Position of each row within its group under a total order, without
gathering a group into one task.

A window partitioned by the group would send a hot group (one visitor with a
large share of the pairs) to a single task.  Instead rows are range-partitioned
on (group, order), which splits a hot group over several partitions, numbered
in sort order, and checkpointed so the numbering is fixed.  A small table of
(group, partition) spans then gives each partition's offset within its group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def positions_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                            num_partitions: int | None = None) -> DataFrame:
    """Adds ``position`` (0 for the first row of its group) and ``group_size``.

    ``groups`` plus ``order`` must order the rows totally (no two rows equal
    on all of them); ``order`` may use ``F.desc``."""
    keys = [F.col(g) for g in groups] + list(order)
    # without an explicit count, adaptive execution sizes the range partitions
    # to the data; merged partitions are contiguous ranges, so order holds
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    numbered = (ranged.sortWithinPartitions(*keys)
                .withColumn("_row", F.monotonically_increasing_id()))
    numbered = cut_lineage(numbered).withColumn("_part", F.shiftright(F.col("_row"), 33))
    spans = numbered.groupBy(*groups, "_part").agg(F.min("_row").alias("_first"),
                                                     F.count(F.lit(1)).alias("_n"))
    # one row per partition a group touches: at most ``parts`` rows per group
    by_part = Window.partitionBy(*groups).orderBy("_part")
    spans = spans.select(
        *groups, "_part", "_first",
        F.coalesce(F.sum("_n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("group_size"))
    return (numbered.join(spans, [*groups, "_part"])
            .withColumn("position", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_row", "_part", "_first", "_before"))
