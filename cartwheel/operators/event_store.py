"""A stored event history without repeats, divided by day, that new events are merged into.

The store is Parquet with one folder per UTC date.  A merge reads only the days that the new
events fall on and appends the events not there yet, so repeating it, or a merge that was
cut off, adds nothing twice.  Events are equal if all their columns are, nulls included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwheel import schemas
from cartwheel.functions.timefmt import utc_date
from cartwheel.session import cut_lineage

# The folder of times outside the years 1 to 9999.
UNDATED = "undated"
_COLUMNS = schemas.EVENTS.fieldNames()


def _dated(events: DataFrame) -> DataFrame:
    date = F.coalesce(utc_date(F.col("timestamp")).cast("string"), F.lit(UNDATED))
    return events.select(*_COLUMNS, date.alias("event_date"))


def _write(events: DataFrame, path: str, mode: str) -> None:
    """Tasks get even, contiguous slices of the days, so a busy day is written by several."""
    (events.repartitionByRange("event_date", "timestamp", "visitorid")
     .write.mode(mode).partitionBy("event_date").parquet(path))


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*schemas.EVENTS.fields, StructField("event_date", StringType())])
    return spark.read.schema(schema).parquet(path)


def create_event_store(events: DataFrame, path: str) -> None:
    """Write the distinct events as a new store; ``path`` must not exist."""
    _write(cut_lineage(_dated(events).distinct()), path, "errorifexists")


def merge_events(spark: SparkSession, events: DataFrame, path: str) -> None:
    """Add the events that the store doesn't have yet."""
    new = cut_lineage(_dated(events).distinct())
    first, last = new.agg(F.min("event_date"), F.max("event_date")).first()
    if first is None:
        return
    # Folders of other days are never listed as input.
    stored = _read(spark, path).where(F.col("event_date").between(first, last))
    marked = new.withColumn("_stored", F.lit(0)).unionByName(stored.withColumn("_stored", F.lit(1)))
    missing = marked.groupBy("event_date", *_COLUMNS).agg(F.max("_stored").alias("_stored")).where("_stored = 0")
    _write(cut_lineage(missing.drop("_stored")), path, "append")


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path).select(*_COLUMNS)
