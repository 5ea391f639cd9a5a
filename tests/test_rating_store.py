"""The stored rating table and its merge."""

import os

from pyspark.sql import functions as F

from cartwheel.operators import rating_store, ratings
from cartwheel.session import cut_lineage
from tests import fixtures as fx


def test_merge_updates_and_inserts(spark, scratch):
    events = fx.events(spark)
    path = os.path.join(scratch, "ratings")
    cutoff = fx.T + 2 * fx.D
    rating_store.create_rating_table(events.where(F.col("timestamp") < cutoff), path, buckets=4)
    rating_store.merge_events(spark, events.where(F.col("timestamp") >= cutoff), path, "late")
    got = {(r.visitorid, r.itemid): r.rating for r in rating_store.read_rating_table(spark, path).collect()}
    assert got == {(1, 10): 2.3, (2, 20): 1.0, (3, 20): 0.3, (3, 30): 1.0}


def test_merge_equals_one_aggregation(spark, sf0001, scratch):
    from cartwheel.sources.tables import read_events
    events = read_events(spark, sf0001)
    path = os.path.join(scratch, "ratings")
    rating_store.create_rating_table(events.where(F.col("timestamp") < 1_717_372_800_000), path)
    rating_store.merge_events(spark, events.where(F.col("timestamp") >= 1_717_372_800_000), path, "late")
    merged = rating_store.read_rating_table(spark, path)
    whole = ratings.visitor_item_ratings(events)
    assert merged.count() == whole.count()
    assert merged.exceptAll(whole).count() == 0


def test_repeated_merge_changes_nothing(spark, scratch):
    events, path = fx.events(spark), os.path.join(scratch, "ratings")
    rating_store.create_rating_table(events.where("visitorid = 1"), path, buckets=3)
    for _ in range(2):
        rating_store.merge_events(spark, events, path, "all")
    once = {(r.visitorid, r.itemid): r.rating for r in rating_store.read_rating_table(spark, path).collect()}
    assert once == {(1, 10): 4.6, (2, 20): 1.0, (3, 20): 0.3, (3, 30): 1.0}
    rating_store.merge_events(spark, events.where("visitorid = 2"), path, "more")
    again = {(r.visitorid, r.itemid): r.rating for r in rating_store.read_rating_table(spark, path).collect()}
    assert again == once | {(2, 20): 2.0}


def test_merge_sends_no_whole_bucket_to_one_task(spark, scratch, monkeypatch):
    plans = []

    def noting(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    events, path = fx.events(spark), os.path.join(scratch, "ratings")
    rating_store.create_rating_table(events, path, buckets=3)
    monkeypatch.setattr(rating_store, "cut_lineage", noting)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        rating_store.merge_events(spark, events, path, "again")
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
