"""Avro folders, as the topic-landing jobs stored events.

Spark's Avro source ships as a separate module (``org.apache.spark:spark-avro``);
it must be on the classpath, e.g. with ``--packages``.  Without it these
functions raise ``AvroUnavailable``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class AvroUnavailable(RuntimeError):
    """The spark-avro module is not on the classpath."""


def _guard(error: AnalysisException) -> None:
    if "avro" in str(error).lower() and "data source" in str(error).lower():
        raise AvroUnavailable(
            "the Avro data source is not installed; add org.apache.spark:spark-avro") from error
    raise error


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    try:
        df.write.mode(mode).format("avro").save(path)
    except AnalysisException as error:
        _guard(error)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an Avro folder; with ``schema``, columns are selected and cast to it."""
    try:
        df = spark.read.format("avro").load(path)
    except AnalysisException as error:
        _guard(error)
        raise
    if schema is not None:
        from cartwheel.sources.tables import conform
        df = conform(df, schema)
    return df
