"""CSV readers in three typing styles, and a single-file CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options for fields that follow RFC 4180 quoting: a doubled quote inside a
# quoted field stands for one quote.
_QUOTING = {"quote": '"', "escape": '"'}


def read_csv_as_text(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Every column as a string, names from the header line."""
    return spark.read.options(**_QUOTING).csv(path, header=header)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   null_value: str = "NA", header: bool = True) -> DataFrame:
    """Columns typed by ``schema``; ``null_value`` and empty fields read as null."""
    return (spark.read.schema(schema).options(**_QUOTING)
            .csv(path, header=header, sep=sep, nullValue=null_value))


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Types inferred by an extra pass over the data; for exploration only."""
    return spark.read.options(**_QUOTING).csv(path, header=header, inferSchema=True)


def export_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as one CSV file with a header into the folder ``path``.

    One file means one writing task, so this is meant for small results such
    as dimension tables.  ``mode`` is ``errorifexists`` (fail when the folder
    exists) or ``overwrite`` (replace earlier output)."""
    df.coalesce(1).write.mode(mode).options(**_QUOTING).csv(path, header=True)
