"""Parquet tables of one dataset folder.

A dataset folder holds one ``<name>.parquet`` per table.  Readers project and
cast to the canonical schemas so that every operator sees the same types;
the projection keeps column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel import schemas
from cartwheel.session import spread_shuffles

PROPERTY_PARTS = ("item_properties_part1", "item_properties_part2")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spread_shuffles(spark.read.parquet(table_path(tables_dir, "visitor_events"))), schemas.EVENTS)


def read_item_properties(spark: SparkSession, tables_dir: str,
                         parts: tuple[str, ...] = PROPERTY_PARTS) -> DataFrame:
    """Both property files as one table; a single scan of several paths keeps
    every row, repeats within or across files included."""
    paths = [table_path(tables_dir, p) for p in parts]
    return conform(spread_shuffles(spark.read.parquet(*paths)), schemas.ITEM_PROPERTIES)


def read_category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(tables_dir, "category_tree")),
                   schemas.CATEGORY_TREE)


def read_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(spread_shuffles(spark.read.parquet(table_path(tables_dir, "event_feed"))), schemas.EVENT_FEED)


def stream_event_feed(spark: SparkSession, source_dir: str, pattern: str = "event_feed*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream: every Parquet file of ``source_dir`` whose name
    matches ``pattern``, or that lies in a folder of such a name, picked up as it appears."""
    reader = spark.readStream.schema(schemas.EVENT_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")


def stream_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The raw feed read from a Kafka topic, in the feed's columns: the record's
    partition, offset, broker timestamp, key and value as text.

    Needs the ``spark-sql-kafka-0-10`` module on the classpath.  Offsets are
    tracked by the consuming query's checkpoint."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").cast("int").alias("feed_partition"),
        F.col("offset").cast("bigint").alias("feed_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("record_value"))
