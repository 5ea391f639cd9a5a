"""Implicit ratings from events, and reproducible holdout and fold splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ids, weights
from cartwheel.operators.preview import preview

HOLDOUT_SALT = "holdout"
FOLD_SALT = "fold"
DEFAULT_SEED = 20_180_601


def event_ratings(events: DataFrame, view: float = weights.VIEW_WEIGHT,
                  addtocart: float = weights.ADDTOCART_WEIGHT,
                  default: float = weights.DEFAULT_WEIGHT) -> DataFrame:
    """Every event with ``event_rating``, its weight by exact event text."""
    return events.withColumn("event_rating",
                             weights.event_weight(F.col("event"), view, addtocart, default))


def visitor_item_ratings(events: DataFrame, view: float = weights.VIEW_WEIGHT,
                         addtocart: float = weights.ADDTOCART_WEIGHT,
                         default: float = weights.DEFAULT_WEIGHT) -> DataFrame:
    """Sum of event weights per (visitorid, itemid), repeats adding up.

    Weights are summed as exact decimals (partially, map-side) and converted
    to double once, so the rating does not depend on the order of addition."""
    weight = weights.event_weight_exact(F.col("event"), view, addtocart, default)
    return (events.groupBy("visitorid", "itemid").agg(F.sum(weight).alias("_rating"))
            .select("visitorid", "itemid", F.col("_rating").cast("double").alias("rating")))


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with 32-bit ids, as the factor model needs; the job fails on an
    id that does not fit rather than wrapping or dropping it."""
    return ratings.select(ids.checked_int(F.col("visitorid"), "visitorid").alias("visitorid"),
                          ids.checked_int(F.col("itemid"), "itemid").alias("itemid"),
                          F.col("rating").cast("double").alias("rating"))


def train_test_split(ratings: DataFrame, split_weights: tuple[float, float] = (0.8, 0.2),
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``split``: each pair independently goes to test with probability
    test / (train + test), drawn from a hash of the seed and the pair."""
    train_w, test_w = split_weights
    if train_w < 0 or test_w < 0 or train_w + test_w <= 0:
        raise ValueError("split weights must be non-negative and not both zero")
    draw = ids.seeded_unit(seed, HOLDOUT_SALT, F.col("visitorid"), F.col("itemid"))
    return ratings.withColumn(
        "split", F.when(draw < F.lit(test_w / (train_w + test_w)), F.lit("test")).otherwise(F.lit("train")))


def kfold_assign(train: DataFrame, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1, uniform and independent of the holdout draw."""
    if k < 2:
        raise ValueError("k-fold cross-validation needs k >= 2")
    return train.withColumn(
        "fold", ids.seeded_bucket(seed, FOLD_SALT, k, F.col("visitorid"), F.col("itemid")))


def fold_train_validation(folded: DataFrame, fold: int = 0) -> DataFrame:
    """Adds ``role``: validation for the given fold, train for the others."""
    return folded.withColumn(
        "role", F.when(F.col("fold") == F.lit(fold), F.lit("validation")).otherwise(F.lit("train")))


def ratings_preview(ratings: DataFrame, n: int = 20) -> DataFrame:
    """The first n ratings by visitorid, then itemid."""
    return preview(ratings, n, ["visitorid", "itemid"])
