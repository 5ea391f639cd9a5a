"""Property history lookups against hand-made rows and brute force."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import catalog as ops
from cartwheel.operators import taxonomy
from tests import fixtures as fx


def _ancestors(spark):
    return taxonomy.category_root_ancestors(fx.tree(spark))


def test_property_overview(spark):
    row = ops.property_overview(fx.properties(spark)).first()
    assert tuple(row) == (7, 6, 2, 4)


def test_active_and_root_category_items(spark):
    aic = ops.active_item_categories(fx.events(spark), fx.properties(spark))
    assert sorted(map(tuple, aic.collect())) == [(10, "4"), (20, "2")]
    roots = taxonomy.root_categories(fx.tree(spark))
    assert [tuple(r) for r in ops.items_in_categories(aic, roots).collect()] == [(20, "2")]


def test_non_integer_category_values_never_match(spark):
    props = fx.properties(spark, [(fx.T, 10, "categoryid", v) for v in ("", "unknown", None, "1.0", " 1")])
    cats = ops.item_categories(props)
    assert cats.count() == 5
    assert ops.items_in_categories(cats, taxonomy.root_categories(fx.tree(spark))).count() == 0


def test_event_root_categories_multiply(spark):
    rows = ops.event_root_categories(fx.events(spark), fx.properties(spark), _ancestors(spark)).collect()
    per_root = {}
    for r in rows:
        per_root[r.ancestorid] = per_root.get(r.ancestorid, 0) + 1
    assert per_root == {1: 8, 2: 2}


def test_recency_weights(spark):
    rows = ops.property_recency_weights(fx.events(spark), fx.properties(spark)).collect()
    got = {(r.itemid, r.property, r.timestamp, r.visitorid): r.weight for r in rows}
    assert got[(10, "790", fx.T, 1)] == pytest.approx(0.5)
    assert got[(10, "790", fx.T + fx.D, 1)] == pytest.approx(1 / 3)
    assert got[(10, "790", fx.T + 2 * fx.D, 1)] == pytest.approx(1.0)
    assert got[(20, "888", fx.T + 6 * fx.D, 3)] == pytest.approx(1 / 3)
    assert len(got) == 4


def _brute_force_asof(events, cands):
    out = []
    for e in events:
        best = None
        for c in cands:
            if c[0] == e[3] and c[1] <= e[0]:
                key = (c[1], -c[2])
                if best is None or key > best[0]:
                    best = (key, c[2])
        out.append((e[0], e[3], best[1] if best else None))
    return sorted(out, key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1))


@pytest.mark.parametrize("bucket_ms", [fx.D, 7 * fx.D, 1000 * fx.D])
def test_category_asof_matches_brute_force(spark, bucket_ms):
    # made-up history: changes, ties at one time, events before any category
    events = [(fx.T + k * fx.D // 2, 1, "view", item, None) for k in range(-6, 30) for item in (10, 20, 30)]
    events += events[:5]
    props = [(fx.T + d * fx.D, item, "categoryid", str(cat)) for d, item, cat in [
        (-1, 10, 4), (2, 10, 5), (2, 10, 3), (9, 10, 1), (0, 20, 2), (0, 20, 99), (5, 20, "x"),
        (11, 20, 5)]]
    got = ops.event_categories_asof(fx.events(spark, events), fx.properties(spark, props),
                                    _ancestors(spark), bucket_ms=bucket_ms)
    assert got.count() == len(events)
    valid = [(i, t, int(c)) for t, i, _, c in props if c.isdigit() and int(c) <= 5]
    want = _brute_force_asof(events, valid)
    have = sorted(((r.timestamp, r.itemid, r.categoryid) for r in got.collect()),
                  key=lambda r: (r[0], r[1], r[2] if r[2] is not None else -1))
    assert have == want


@pytest.mark.parametrize("bucket_ms", [fx.D, 7 * fx.D])
def test_recency_weights_match_theta_join(spark, sf0001, bucket_ms):
    from cartwheel.sources.tables import read_events, read_item_properties
    ev, props = read_events(spark, sf0001), read_item_properties(spark, sf0001)
    got = ops.property_recency_weights(ev, props, bucket_ms=bucket_ms)
    e = ev.select("timestamp", "itemid", "visitorid").distinct().alias("e")
    p = props.where(~F.col("property").isin("categoryid", "available")).alias("p")
    brute = (e.join(p, (F.col("e.itemid") == F.col("p.itemid")) & (F.col("p.timestamp") < F.col("e.timestamp")))
             .groupBy("e.timestamp", "e.itemid", "e.visitorid", "p.property")
             .agg(F.max(86400000.0 / (F.col("e.timestamp") - F.col("p.timestamp"))).alias("weight")))
    assert got.count() == brute.count()
    assert got.exceptAll(brute.select(got.columns)).count() == 0


def test_recency_weights_stream_out_of_the_join(spark):
    weights = ops.property_recency_weights(fx.events(spark), fx.properties(spark))
    plan = weights._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Join")]
    assert "Exchange" not in above and "Aggregate" not in above
