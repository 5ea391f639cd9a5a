"""Property versions and unmet demand, on rows made up for these tests."""

import random

from cartwheel.operators import versions
from tests import fixtures as fx


def expected(rows):
    series = {}
    for timestamp, itemid, prop, value in rows:
        series.setdefault((itemid, prop), {}).setdefault(timestamp, set()).add(value)
    for (itemid, prop), times in series.items():
        runs = []
        for timestamp in sorted(times):
            value = min((v for v in times[timestamp] if v is not None), default=None)
            if not runs or runs[-1][1] != value:
                runs.append((timestamp, value))
        for (start, value), (end, _) in zip(runs, [*runs[1:], (None, None)]):
            yield itemid, prop, value, start, end


def test_long_series_over_many_tasks(spark):
    pick = random.Random(2)
    # One series with most of the rows, with long runs, nulls and several values at a time.
    rows = [(fx.T + t // 2, 1, "790", pick.choice(["a", "a", None, "é", "B"]) if t % 400 < 200 else "same") for t in range(6000)]
    rows += [(fx.T + pick.randrange(50), pick.randrange(40), pick.choice(["790", "Available", "available"]), pick.choice("01"))
             for _ in range(2000)]
    got = versions.item_property_versions(fx.properties(spark, rows + rows[::3]).repartition(7), num_partitions=12)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows)))


def test_demand_while_out_of_stock(spark):
    rows = [(fx.T, 1, "available", "1"), (fx.T + 10, 1, "available", "0"), (fx.T + 20, 1, "available", None),
            (fx.T + 30, 1, "available", "0"), (fx.T + 10, 2, "Available", "0"), (fx.T + 10, 3, "available", "0"),
            (fx.T + 10, 3, "available", "1")]
    events = [(fx.T + t, visitor, event, item, None) for t, visitor, event, item in [
        (9, 1, "view", 1), (10, 1, "view", 1), (10, 1, "view", 1), (19, 2, "View", 1), (20, 3, "view", 1),
        (99, 2, "transaction", 1), (15, 1, "view", 2), (11, 1, "addtocart", 3), (5, 1, "addtocart", 3)]]
    got = versions.out_of_stock_demand(fx.events(spark, events), fx.properties(spark, rows)).collect()
    # Two values at one time: the smaller one, 0, holds.
    assert sorted(map(tuple, got)) == [(1, 4, 2, 0, 1, 2), (3, 1, 0, 1, 0, 1)]
