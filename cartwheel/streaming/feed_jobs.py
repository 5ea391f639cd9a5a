"""Landing and running counts over the raw event feed.

Landing, action counts and visitor funnel deduplicate feed positions: a replayed record
(same partition and offset) is dropped, however late the replay, while the same
record sent again at another offset counts again.  No watermark limits this, since it
would also drop new records that arrive late.  The state holds every position seen;
the library's session keeps it on disk, in the RocksDB state store.

Sinks are written with ``foreachBatch`` into one folder per micro-batch id.
A batch replayed after a failure rewrites its own folder, and the stream's
checkpoint holds the source offsets and the state, so a restart neither loses
nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from cartwheel import schemas
from cartwheel.functions.timefmt import MS_PER_HOUR, utc_date
from cartwheel.operators import feed as feed_ops
from cartwheel.operators.activity import type_counts


def _dedup(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(feed_ops.POSITION)


def _start(df: DataFrame, write_batch, checkpoint_dir: str, mode: str,
           available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def land_event_feed(stream: DataFrame, events_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append valid records, typed and with their feed position, to the events
    table and invalid ones, with position and reason, to the quarantine table.

    The events table is partitioned by micro-batch and by the event's UTC date,
    so a reader filtering on ``event_date`` lists only the matching folders;
    late records land in the folder of their own date."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_ops.parse_records(batch).persist()
        try:
            (feed_ops.valid_events(parsed, keep_position=True)
             .withColumn("event_date", utc_date(F.col("timestamp")))
             .write.mode("overwrite").partitionBy("event_date")
             .parquet(f"{events_dir}/batch={batch_id}"))
            (parsed.where(F.col("reason") != F.lit(feed_ops.VALID))
             .select(*feed_ops.POSITION, "record_value", "reason")
             .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))
        finally:
            parsed.unpersist()

    return _start(_dedup(stream), write_batch, checkpoint_dir, "append",
                  available_now, processing_time)


def _valid_stream(stream: DataFrame) -> DataFrame:
    return feed_ops.valid_events(feed_ops.parse_records(_dedup(stream)))


def _write_updates(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write_batch


def run_action_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Running totals of valid records by exact event type; each micro-batch
    writes the updated totals, the state lives in the checkpoint."""
    counts = _valid_stream(stream).agg(
        F.count(F.lit(1)).alias("total_actions"), *type_counts())
    return _start(counts, _write_updates(out_dir), checkpoint_dir, "update",
                  available_now, processing_time)


def run_visitor_funnel(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Running per-visitor counts; each micro-batch writes only the visitors
    it changed, and the state lives in the checkpoint."""
    counts = _valid_stream(stream).groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("total"), *type_counts())
    return _start(counts, _write_updates(out_dir), checkpoint_dir, "update",
                  available_now, processing_time)


def run_hourly_item_visitors(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Running distinct visitors per hour and item; each micro-batch writes only the items it changed.

    A visitor counts once per hour and item, so replays and records sent again change
    nothing.  Late records count in the hour of their own timestamp.  Hours are numbered
    from 1970-01-01 00:00 UTC, earlier ones below 0."""
    hour = F.expr(f"timestamp div {MS_PER_HOUR} - CAST(timestamp % {MS_PER_HOUR} < 0 AS INT)")
    seen = feed_ops.valid_events(feed_ops.parse_records(stream)).select(hour.alias("hour"), "itemid", "visitorid")
    counts = seen.dropDuplicates(["hour", "itemid", "visitorid"]).groupBy("hour", "itemid").agg(
        F.count(F.lit(1)).alias("visitors"))
    return _start(counts, _write_updates(out_dir), checkpoint_dir, "update",
                  available_now, processing_time)


def read_hourly_top_items(spark: SparkSession, out_dir: str, n: int = 10) -> DataFrame:
    """(hour, position, itemid, visitors): the n items with the most visitors in each hour, ties by item."""
    # Counts only grow, so the largest one written is the latest.
    latest = spark.read.parquet(out_dir).groupBy("hour", "itemid").agg(F.max("visitors").alias("visitors"))
    # Spark keeps each task's first n rows of an hour before it gathers the hour.
    best = Window.partitionBy("hour").orderBy(F.desc("visitors"), "itemid")
    return latest.withColumn("position", F.row_number().over(best)).where(F.col("position") <= n).select(
        "hour", "position", "itemid", "visitors")


def read_landed_events(spark: SparkSession, events_dir: str, with_date: bool = False) -> DataFrame:
    """The landed events; ``with_date`` keeps the ``event_date`` partition column
    for pruned reads."""
    schema = StructType([*(f for f in schemas.EVENT_FEED if f.name in feed_ops.POSITION), *schemas.EVENTS,
                         StructField("event_date", DateType()), StructField("batch", LongType())])
    landed = spark.read.schema(schema).parquet(events_dir).drop("batch")
    return landed if with_date else landed.drop("event_date")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).drop("batch")


def read_latest_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals written by the latest micro-batch."""
    written = spark.read.parquet(out_dir)
    latest = written.agg(F.max_by(F.struct(*[c for c in written.columns if c != "batch"]),
                                  F.col("batch")).alias("t"))
    return latest.select("t.*")


def read_latest_per_key(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Per key, the row written by the latest micro-batch that changed it."""
    written = spark.read.parquet(out_dir)
    values = [c for c in written.columns if c not in ("batch", key)]
    latest = written.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("t"))
    return latest.select(key, *[F.col(f"t.{c}").alias(c) for c in values])
