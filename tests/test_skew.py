"""Results stay exact when one visitor and one item hold a third of the rows.

The rows are made up for the test: a crawler-like visitor 1 viewing item 7
over and over, next to many ordinary visitors."""

from __future__ import annotations

import bisect
import random

import pandas as pd
import pytest

from cartwheel.operators import activity, catalog, ratings, taxonomy
from tests import fixtures as fx


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(12_000):
        rows.append((fx.T + rng.randrange(0, 60 * fx.D), 1, "view", 7 if i % 3 else rng.randrange(1, 400), None))
    for i in range(24_000):
        v = rng.randrange(2, 3_000)
        item = 7 if rng.random() < 0.2 else rng.randrange(1, 400)
        event = rng.choice(["view", "view", "addtocart", "transaction", "View", None])
        rows.append((fx.T + rng.randrange(0, 60 * fx.D), v, event, item, None))
    return rows


def test_funnel_and_ratings_under_skew(spark, skewed):
    ev = fx.events(spark, skewed).repartition(8)
    pdf = pd.DataFrame(skewed, columns=["timestamp", "visitorid", "event", "itemid", "transactionid"])
    funnel = {r.visitorid: (r.total, r.views) for r in activity.visitor_action_counts(ev).collect()}
    want = pdf.groupby("visitorid").agg(total=("event", "size"),
                                        views=("event", lambda s: int((s == "view").sum())))
    assert funnel == {v: (int(t), int(w)) for v, (t, w) in want.iterrows()}
    got = {(r.visitorid, r.itemid): r.rating for r in ratings.visitor_item_ratings(ev).collect()}
    weight = pdf["event"].map({"view": 3, "addtocart": 7}).fillna(10)
    want_r = (weight.groupby([pdf.visitorid, pdf.itemid]).sum() / 10).to_dict()
    assert got == pytest.approx(want_r)


def test_asof_under_skew(spark, skewed):
    ev = fx.events(spark, skewed)
    props = fx.properties(spark, [(fx.T + d * fx.D, 7, "categoryid", str(c)) for d, c in
                                  [(-3, 4), (10, 5), (10, 3), (25, 1), (40, 2)]])
    anc = taxonomy.category_root_ancestors(fx.tree(spark))
    got = catalog.event_categories_asof(ev, props, anc, bucket_ms=3 * fx.D)
    assert got.count() == len(skewed)
    changes = [(fx.T - 3 * fx.D, 4), (fx.T + 10 * fx.D, 3), (fx.T + 25 * fx.D, 1), (fx.T + 40 * fx.D, 2)]

    def expected(t, item):
        if item != 7:
            return None
        in_force = [c for ts, c in changes if ts <= t]
        return in_force[-1] if in_force else None

    wrong = [r for r in got.collect() if r.categoryid != expected(r.timestamp, r.itemid)]
    assert not wrong


def test_asof_with_many_changes_in_one_week(spark):
    changes = [(fx.T + k * 7 * 60_000, 1 + k % 5) for k in range(500)]
    times = [fx.T - 1 + i * 90_000 for i in range(3_000)]
    ev = fx.events(spark, [(t, i, "view", 7, None) for i, t in enumerate(times)])
    props = fx.properties(spark, [(t, 7, "categoryid", str(c)) for t, c in changes])
    got = catalog.event_categories_asof(ev, props, taxonomy.category_root_ancestors(fx.tree(spark)))
    found = {r.timestamp: r.categoryid for r in got.collect()}
    starts = [t for t, _ in changes]
    places = [bisect.bisect_right(starts, t) for t in times]
    assert found == {t: changes[p - 1][1] if p else None for t, p in zip(times, places)}


def test_sessions_split_a_busy_visitor_correctly(spark, skewed):
    from cartwheel.operators.sessions import visitor_sessions
    ev = fx.events(spark, skewed)
    got = visitor_sessions(ev, num_partitions=8).toPandas()
    pdf = pd.DataFrame(skewed, columns=["timestamp", "visitorid", "event", "itemid", "transactionid"])
    pdf = pdf.sort_values(["visitorid", "timestamp"])
    gap = pdf.groupby("visitorid")["timestamp"].diff()
    pdf["session"] = (gap.isna() | (gap > 30 * 60 * 1000)).astype(int).groupby(pdf["visitorid"]).cumsum() - 1
    want = pdf.groupby(["visitorid", "session"]).agg(
        start_time=("timestamp", "min"), end_time=("timestamp", "max"), events=("timestamp", "size"),
        items=("itemid", "nunique"), transactions=("event", lambda s: int((s == "transaction").sum()))
    ).reset_index()
    merged = got.merge(want, on=["visitorid", "session"], suffixes=("", "_want"))
    assert len(merged) == len(want) == len(got)
    for col in ("start_time", "end_time", "events", "items", "transactions"):
        assert (merged[col] == merged[f"{col}_want"]).all(), col
    assert got[got.visitorid == 1].session.max() > 10


def test_session_gap_is_strict(spark):
    from cartwheel.operators.sessions import visitor_sessions
    gap = 30 * 60 * 1000
    rows = [(fx.T, 1, "view", 1, None), (fx.T + gap, 1, "view", 2, None), (fx.T + 2 * gap + 1, 1, "view", 1, None)]
    got = sorted((r.session, r.events) for r in visitor_sessions(fx.events(spark, rows)).collect())
    assert got == [(0, 2), (1, 1)]
