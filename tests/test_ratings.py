"""Ratings, id narrowing and seeded splits."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import ratings as ops
from cartwheel.plans.ratings import visitor_item_ratings
from tests import fixtures as fx


def test_weights_and_sums(spark):
    rows = fx.EVENT_ROWS + [(fx.T, 9, None, 1, None), (fx.T, 9, "", 1, None), (fx.T, 9, "View", 1, None)]
    er = {r.event: r.event_rating for r in ops.event_ratings(fx.events(spark, rows)).collect()}
    assert er == {"view": 0.3, "addtocart": 0.7, "transaction": 1.0, "share": 1.0, None: 1.0,
                  "": 1.0, "View": 1.0}
    got = {(r.visitorid, r.itemid): r.rating for r in ops.visitor_item_ratings(fx.events(spark)).collect()}
    assert got == {(1, 10): 2.3, (2, 20): 1.0, (3, 20): 0.3, (3, 30): 1.0}


def test_weights_are_parameters(spark):
    got = ops.visitor_item_ratings(fx.events(spark), view=1.0, addtocart=2.0, default=5.0)
    assert {(r.visitorid, r.itemid): r.rating for r in got.collect()}[(1, 10)] == 9.0


def test_typed_ratings_fail_on_wide_ids(spark):
    ratings = spark.createDataFrame([(2_147_483_648, 1, 1.0)], "visitorid bigint, itemid bigint, rating double")
    with pytest.raises(Exception, match="outside 32 bits"):
        ops.typed_ratings(ratings).collect()
    ok = spark.createDataFrame([(-2_147_483_648, 2_147_483_647, 1.0)], "visitorid bigint, itemid bigint, rating double")
    assert tuple(ops.typed_ratings(ok).first()) == (-2_147_483_648, 2_147_483_647, 1.0)


def test_split_share_and_stability(spark, sf001):
    ratings = visitor_item_ratings(spark, sf001)
    split = ops.train_test_split(ratings, seed=7)
    n = split.count()
    assert n >= 10_000
    test_share = split.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 0.01
    again = ops.train_test_split(ratings.repartition(3, "itemid").orderBy(F.rand(1)), seed=7)
    assert split.exceptAll(again).count() == 0
    other = ops.train_test_split(ratings, seed=8)
    assert split.join(other, ["visitorid", "itemid"]).where(split.split != other.split).count() > 0


def test_folds_are_uniform_disjoint_and_independent(spark, sf001):
    ratings = visitor_item_ratings(spark, sf001)
    train = ops.train_test_split(ratings, seed=7).where(F.col("split") == "train").drop("split")
    folded = ops.kfold_assign(train, 5, seed=7)
    n = folded.count()
    assert n == train.count() and folded.select("visitorid", "itemid").distinct().count() == n
    for r in folded.groupBy("fold").count().collect():
        assert abs(r["count"] / n - 0.2) <= 0.01
    roles = ops.fold_train_validation(folded, 2)
    assert roles.where((F.col("role") == "validation") != (F.col("fold") == 2)).count() == 0
    with pytest.raises(ValueError):
        ops.kfold_assign(train, 1)


def test_preview(spark):
    rows = ops.ratings_preview(ops.visitor_item_ratings(fx.events(spark)), 3).collect()
    assert [(r.visitorid, r.itemid) for r in rows] == [(1, 10), (2, 20), (3, 20)]


def test_generic_preview(spark):
    from cartwheel.operators.preview import preview
    rows = preview(fx.events(spark), 2, ["visitorid", "timestamp"]).collect()
    assert [(r.visitorid, r.timestamp) for r in rows] == [(1, fx.T), (1, fx.T + fx.D)]
    assert preview(fx.events(spark), 3).count() == 3
