"""Percentile ranks and the ranking metric."""

import pytest
from pyspark.sql import functions as F
from cartwheel.operators.ranking import positions_within_groups


def test_positions_split_hot_group_over_partitions(spark):
    # one visitor holds most pairs; positions must still run 0..n-1 in order
    rows = [(1, i, float(i % 17)) for i in range(3000)] + [(v, 1, 0.5) for v in range(2, 50)]
    df = spark.createDataFrame(rows, "visitorid bigint, itemid bigint, prediction double")
    got = positions_within_groups(df, ["visitorid"], [F.desc("prediction"), F.asc("itemid")], num_partitions=8)
    hot = sorted(((r.prediction, r.itemid, r.position, r.group_size) for r in got.where("visitorid = 1").collect()),
                 key=lambda r: (-r[0], r[1]))
    assert [r[2] for r in hot] == list(range(3000)) and {r[3] for r in hot} == {3000}
    assert got.where("visitorid > 1").where("position != 0 or group_size != 1").count() == 0
