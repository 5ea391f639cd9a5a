"""A stored visitor-item rating table kept current by merging new events.

The table is Parquet, partitioned by a hash bucket of the pair.  A merge
aggregates the new events into pair deltas, reads only the buckets they touch
(partition pruning), adds the deltas, and rewrites just those buckets with
dynamic partition overwrite.  Ratings are stored as exact decimals so that
merged sums equal a single aggregation over all events.

Every row also says how many buckets the table has and which merges its bucket
holds; both are the same all over a bucket, so they take next to no space.  A
repeated merge skips the buckets that have it, also after one that was cut off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import weights
from cartwheel.session import cut_lineage

PAIRS_PER_BUCKET = 1_000_000
# One fixed type for stored sums, so merged and untouched buckets agree.
STORED_TYPE = "decimal(38,10)"


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("visitorid"), F.col("itemid")), F.lit(buckets)).cast("int")


def _pair_sums(events: DataFrame) -> DataFrame:
    weight = weights.event_weight_exact(F.col("event"))
    return events.groupBy("visitorid", "itemid").agg(
        F.sum(weight).cast(STORED_TYPE).alias("rating_exact"))


def _clustered(df: DataFrame) -> DataFrame:
    """Range-partition by (bucket, pair): each writing task covers a contiguous
    slice of one or two buckets, so tasks stay evenly sized however large a
    bucket is, and the table gets about one file per task rather than one per
    task and bucket.  Adaptive execution sizes the partitions to the data."""
    return df.repartitionByRange("bucket", "visitorid", "itemid")


def create_rating_table(events: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write the ratings of ``events`` as a new table at ``path``.

    Without a count, the table gets a bucket for every million pairs."""
    pairs = cut_lineage(_pair_sums(events))
    buckets = buckets or 1 + pairs.count() // PAIRS_PER_BUCKET
    stored = pairs.withColumns({"buckets": F.lit(buckets), "merges": F.array().cast("array<string>"),
                                "bucket": _bucket(buckets)})
    _clustered(stored).write.mode("errorifexists").partitionBy("bucket").parquet(path)


def merge_events(spark: SparkSession, events: DataFrame, path: str, merge_id: str) -> None:
    """Add the weights of ``events`` to the stored table: existing pairs are
    updated, new pairs inserted, untouched buckets left as they are.

    ``merge_id`` names these events; merging them again under that name changes nothing."""
    stored = spark.read.parquet(path)
    first = stored.select("buckets").first()
    buckets = first.buckets if first else 1
    delta = cut_lineage(_pair_sums(events).withColumn("bucket", _bucket(buckets)))
    # One row per bucket.  An aggregate of arrays would sort the whole table for it.
    merged_before = stored.select("bucket", "merges").distinct()
    touched = delta.select("bucket").distinct().join(merged_before, "bucket", "left")
    touched = cut_lineage(touched.where(~F.coalesce(F.array_contains("merges", merge_id), F.lit(False))))
    # A bucket that was empty until now holds this merge alone.
    merges = F.concat(F.coalesce("merges", F.array().cast("array<string>")), F.array(F.lit(merge_id)))
    # One small row per bucket is broadcast, so that no task gets whole buckets.
    pairs = stored.select(*delta.columns).unionByName(delta).join(F.broadcast(touched.select("bucket")), "bucket", "left_semi")
    sums = pairs.groupBy("bucket", "visitorid", "itemid").agg(F.sum("rating_exact").cast(STORED_TYPE).alias("rating_exact"))
    merged = sums.join(F.broadcast(touched.select("bucket", merges.alias("merges"))), "bucket").withColumn("buckets", F.lit(buckets))
    # The merged buckets are materialised first: a job may not overwrite the
    # files it is still reading.
    merged = cut_lineage(merged.select("visitorid", "itemid", "rating_exact", "buckets", "merges", "bucket"))
    (_clustered(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def read_rating_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        "visitorid", "itemid", F.col("rating_exact").cast("double").alias("rating"))
