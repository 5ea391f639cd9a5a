"""Backward as-of lookup: for each (key, time), the latest candidate row of the
same key at or before that time.

Spark has no as-of join.  Joining every probe to every earlier candidate of
its key and keeping the maximum fans out by the length of the key's whole
history, and grouping a key's history into one array or window puts a hot key
into one task.  Here time is cut into fixed buckets instead:

1. the last candidate of every (key, bucket) is carried forward to the later
   probe buckets of that key, up to the next bucket that has candidates;
2. within a bucket each candidate is in force until the next one of its group,
   and probes meet the candidate in force at their time.

No probe has two rows to choose from, so the result, often far larger than the
input, streams out of the join without another shuffle.  A probe meets only the candidates of its own bucket and one carried row per
group, never a whole history, and carried rows are made only for buckets that
have probes.  The result is exact for any bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK_MS = 7 * 86_400_000


def latest_at_or_before(probes: DataFrame, candidates: DataFrame, keys: Sequence[str],
                        probe_time: str, candidate_time: str, groups: Sequence[str] = (),
                        inclusive: bool = True, bucket_ms: int = WEEK_MS,
                        columns: Sequence[str] = ()) -> DataFrame:
    """For every distinct (keys, columns, probe_time) of ``probes`` and every ``groups``
    value among the key's candidates, the latest candidate time at or before
    (``inclusive``) or strictly before the probe time, as column ``latest``.

    Probes with no candidate are absent.  Join the candidates back on
    (keys, groups, latest) to fetch their other columns.  Probes and candidates
    are read twice each, so checkpoint them first if they are costly to compute.
    """
    keys, groups, columns = list(keys), list(groups), list(columns)
    width = F.lit(bucket_ms)

    probe = (probes.select(*keys, *columns, F.col(probe_time).alias("_t")).where("_t IS NOT NULL")
             .withColumn("_b", F.floor(F.col("_t") / width)))
    cand = (candidates.select(*keys, *groups, F.col(candidate_time).alias("_c")).where("_c IS NOT NULL")
            .withColumn("_b", F.floor(F.col("_c") / width)))

    # The probe buckets of a key are numbered.  A bucket's last candidate holds
    # from the first one after it up to that of the next candidate bucket, so it
    # is written out for just those numbers.
    last = cand.groupBy(*keys, *groups, "_b").agg(F.max("_c").alias("_c"))
    probe_buckets = probe.select(*keys, "_b").distinct()
    of_key = Window.partitionBy(*keys)
    is_probe = F.col("_c").isNull()
    placed = last.unionByName(probe_buckets, allowMissingColumns=True).withColumns({
        "_passed": F.count_if(is_probe).over(of_key.orderBy("_b")), "_all": F.count_if(is_probe).over(of_key)})
    until = F.lead("_passed").over(Window.partitionBy(*keys, *groups).orderBy("_b"))
    valid = placed.where(~is_probe).withColumn("_until", F.coalesce(until, "_all")).where("_until > _passed")
    numbered = probe_buckets.groupBy(*keys).agg(F.sort_array(F.collect_list("_b")).alias("_buckets"))
    reached = F.slice("_buckets", (F.col("_passed") + 1).cast("int"), (F.col("_until") - F.col("_passed")).cast("int"))
    carried = valid.join(numbered, keys).select(*keys, F.explode(reached).alias("_b"), *groups, "_c")

    # the candidates of a bucket plus, per group, the last one of an earlier bucket
    # (always before them); of equal ones, only the last has any time in force.
    # The window and the join both use this one shuffle.
    reach = cand.select(*keys, "_b", *groups, "_c").unionByName(carried).repartition(*keys, "_b")
    following = F.lead("_c").over(Window.partitionBy(*keys, "_b", *groups).orderBy("_c"))
    reach = reach.withColumn("_next", following)
    if inclusive:
        in_force = (F.col("_c") <= F.col("_t")) & (F.col("_next").isNull() | (F.col("_t") < F.col("_next")))
    else:
        in_force = (F.col("_c") < F.col("_t")) & (F.col("_next").isNull() | (F.col("_t") <= F.col("_next")))
    return (probe.distinct().join(reach, [*keys, "_b"]).where(in_force)
            .select(*keys, *columns, F.col("_t").alias(probe_time), *groups, F.col("_c").alias("latest")))
