"""Small hand-made tables covering the semantic corner cases.

T is Monday 2024-01-01 00:00 UTC in epoch milliseconds and D one day.
The rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas

T = 1_704_067_200_000
D = 86_400_000

EVENT_ROWS = [
    (T, 1, "view", 10, None),
    (T + D, 1, "view", 10, None),
    (T + D, 1, "addtocart", 10, None),
    (T + 2 * D, 1, "transaction", 10, 500),
    (T + 2 * D, 2, "transaction", 20, 501),
    (T + 6 * D, 3, "view", 20, None),
    (T + 6 * D, 3, "share", 30, None),
]

PROPERTY_ROWS = [
    (T - 2 * D, 10, "categoryid", "4"),
    (T - D, 10, "categoryid", "4"),
    (T - D, 10, "available", "1"),
    (T - 2 * D, 10, "790", "n5"),
    (T + D, 10, "790", "n6"),
    (T - D, 20, "categoryid", "2"),
    (T + 3 * D, 20, "888", "x"),
]

TREE_ROWS = [(1, None), (2, None), (3, 1), (4, 3), (5, 2)]

# (visitorid, itemid, rating, prediction), ties included
SCORED_ROWS = [(1, 10, 1.0, 0.9), (1, 20, 0.3, 0.5), (1, 30, 0.7, 0.5), (2, 10, 2.0, 0.1)]


def events(spark: SparkSession, rows=EVENT_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.EVENTS)


def properties(spark: SparkSession, rows=PROPERTY_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.ITEM_PROPERTIES)


def tree(spark: SparkSession, rows=TREE_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, schemas.CATEGORY_TREE)


def scored(spark: SparkSession, rows=SCORED_ROWS) -> DataFrame:
    return spark.createDataFrame(rows, "visitorid bigint, itemid bigint, rating double, prediction double")
