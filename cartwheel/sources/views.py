"""Naming tables for ad hoc SQL, with optional caching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame], cache: bool = False) -> None:
    """Create or replace a temporary view per table; cache them when asked."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        if cache:
            spark.catalog.cacheTable(name)


def release_views(spark: SparkSession, names: list[str]) -> None:
    """Uncache and drop the named views."""
    for name in names:
        if spark.catalog.tableExists(name):
            spark.catalog.uncacheTable(name)
            spark.catalog.dropTempView(name)
