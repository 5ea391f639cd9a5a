"""Implicit ratings and their holdout and fold splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import rating_store, ratings as ops
from cartwheel.session import fresh_dir
from cartwheel.sources.tables import read_events

# Events before this time (2024-06-03 00:00 UTC) build the stored rating
# table; later ones are merged into it.
UPSERT_CUTOFF_MS = 1_717_372_800_000


def event_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its implicit rating weight."""
    return ops.event_ratings(read_events(spark, tables_dir))


def visitor_item_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed event weights of every visitor-item pair."""
    return ops.visitor_item_ratings(read_events(spark, tables_dir))


def typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with 32-bit ids; fails on ids that do not fit."""
    return ops.typed_ratings(visitor_item_ratings(spark, tables_dir))


def ratings_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first n ratings by visitor, then item."""
    return ops.ratings_preview(visitor_item_ratings(spark, tables_dir), n)


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 holdout of the rating pairs."""
    return ops.train_test_split(visitor_item_ratings(spark, tables_dir), seed=seed)


def kfold_assign(spark: SparkSession, tables_dir: str, k: int = 5,
                 seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """Training pairs of the holdout, each assigned one of k folds."""
    train = train_test_split(spark, tables_dir, seed).where(F.col("split") == F.lit("train"))
    return ops.kfold_assign(train.drop("split"), k, seed)


def fold_train_validation(spark: SparkSession, tables_dir: str, fold: int = 0, k: int = 5,
                          seed: int = ops.DEFAULT_SEED) -> DataFrame:
    """The folded training pairs with their role for one fold."""
    return ops.fold_train_validation(kfold_assign(spark, tables_dir, k, seed), fold)


def visitor_item_ratings_upsert(spark: SparkSession, tables_dir: str,
                                cutoff_ms: int = UPSERT_CUTOFF_MS,
                                table_dir: str | None = None) -> DataFrame:
    """Store the ratings of events before the cutoff, merge the later events
    into the stored table, and return the table after the merge."""
    path = table_dir or fresh_dir(spark, "visitor_item_ratings")
    events = read_events(spark, tables_dir)
    rating_store.create_rating_table(events.where(F.col("timestamp") < F.lit(cutoff_ms)), path)
    rating_store.merge_events(spark, events.where(F.col("timestamp") >= F.lit(cutoff_ms)), path,
                              merge_id=f"from {cutoff_ms}")
    return rating_store.read_rating_table(spark, path)


# Reference SQL (DuckDB) for the exact jobs above; decimal literals make the
# sums exact, as in the jobs.

_WEIGHT_SQL = "CASE WHEN event = 'view' THEN 0.3 WHEN event = 'addtocart' THEN 0.7 ELSE 1.0 END"

EVENT_RATINGS_SQL = f"""
SELECT timestamp, visitorid, event, itemid, transactionid, CAST({_WEIGHT_SQL} AS DOUBLE) AS event_rating
FROM visitor_events
"""

VISITOR_ITEM_RATINGS_SQL = f"""
SELECT visitorid, itemid, CAST(SUM({_WEIGHT_SQL}) AS DOUBLE) AS rating
FROM visitor_events GROUP BY visitorid, itemid
"""

TYPED_RATINGS_SQL = f"""
SELECT CAST(visitorid AS INTEGER) AS visitorid, CAST(itemid AS INTEGER) AS itemid, rating
FROM ({VISITOR_ITEM_RATINGS_SQL})
"""

RATINGS_PREVIEW_SQL = f"SELECT * FROM ({VISITOR_ITEM_RATINGS_SQL}) ORDER BY visitorid, itemid LIMIT 20"

VISITOR_ITEM_RATINGS_UPSERT_SQL = VISITOR_ITEM_RATINGS_SQL
