"""Purchases, carts and the event store, on rows made up for these tests."""

import os
from collections import Counter
from itertools import permutations

from cartwheel.operators import event_store, purchases
from tests import fixtures as fx


def test_buyer_of_many_items_is_cut_into_blocks(spark):
    baskets = {1: range(90), 2: [3, 4, 5], 3: [4, 5], 4: [200]}
    rows = [(fx.T + i, v, "transaction", i, None) for v, items in baskets.items() for i in items for _ in range(2)]
    rows += [(fx.T, 5, "view", 4, None), (fx.T, 5, "Transaction", 5, None)]
    got = purchases.also_bought(fx.events(spark, rows), block=8).collect()
    common = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    buyers = Counter(i for items in baskets.values() for i in items)
    assert {(r.itemid, r.other_itemid): r.common_buyers for r in got} == common and len(got) == len(common)
    for r in got:
        assert r.buyers == buyers[r.itemid] and r.confidence == r.common_buyers / r.buyers
        assert abs(r.lift - r.confidence / (buyers[r.other_itemid] / 4)) < 1e-12


def test_carts_cleared_by_later_purchases_only(spark):
    rows = [(0, 1, "addtocart", 1), (5, 1, "transaction", 1), (0, 1, "addtocart", 2), (0, 1, "transaction", 2),
            (5, 1, "transaction", 3), (6, 1, "addtocart", 3), (7, 1, "addtocart", 3), (1, 2, "addtocart", 1), (9, 2, "view", 1)]
    got = purchases.abandoned_carts(fx.events(spark, [(t, v, e, i, None) for t, v, e, i in rows])).collect()
    assert sorted(map(tuple, got)) == [(1, 3, 7), (2, 1, 1)]


def test_journeys_end_with_the_order(spark):
    day = fx.D
    rows = [(0, 1, "view", 1, None), (0, 1, "view", 1, None), (0, 1, "view", 1, 5), (day, 1, "addtocart", 1, None),
            (2 * day, 1, "view", 1, None), (2 * day, 1, "transaction", 1, 7), (2 * day + 1, 1, "view", 1, None),
            (2 * day - 1, 1, "transaction", 2, 7), (3 * day, 1, "addtocart", 2, None), (4 * day, 1, "transaction", 1, 8),
            (-5, 2, "view", 1, None), (9, 2, "transaction", 1, 7), (9, 2, "transaction", 3, None), (1, 1, "View", 1, None)]
    got = purchases.order_journeys(fx.events(spark, rows * 2)).collect()
    assert sorted(map(tuple, got)) == [(7, 1, 2 * day, 2, 0, 3, 1), (7, 2, 9, 1, -5, 1, 0), (8, 1, 4 * day, 1, 0, 4, 1)]
    assert purchases.order_journeys(fx.events(spark, rows[:4])).count() == 0


def test_propensity_ignores_later_events_and_needs_buyers(spark):
    day = fx.D
    rows = [(fx.T + d * day, v, "view", 1, None) for v in range(60) for d in (0, 29)]
    eager = [(fx.T + d * day, v, "addtocart", 1, None) for v in range(0, 60, 3) for d in (0, 29)]
    bought = [(fx.T + 3 * day, v, "transaction", 1, None) for v in range(0, 60, 3)]
    times = (fx.T + day, fx.T + 30 * day)
    got = {r.visitorid: r for r in purchases.purchase_propensity(fx.events(spark, rows + eager + bought), *times).collect()}
    assert len(got) == 60 and not any(r.bought for r in got.values())
    assert min(got[v].score for v in range(0, 60, 3)) > max(got[v].score for v in range(60) if v % 3)
    late = [(fx.T + 40 * day, v, "transaction", 1, None) for v in (1, 999)]
    again = {r.visitorid: r for r in purchases.purchase_propensity(fx.events(spark, rows + eager + bought + late), *times).collect()}
    assert [v for v, r in again.items() if r.bought] == [1]
    assert all(abs(r.score - got[v].score) < 1e-9 for v, r in again.items())
    nobody = purchases.purchase_propensity(fx.events(spark, rows), *times).collect()
    assert len(nobody) == 60 and {r.score for r in nobody} == {0.0}


def test_store_takes_each_event_once(spark, scratch):
    path = os.path.join(scratch, "events")
    far = [(2 ** 63 - 1, 1, None, 1, None), (-2 ** 63, 1, "view", 1, 7)]
    events, late = fx.events(spark, fx.EVENT_ROWS * 2), fx.events(spark, fx.EVENT_ROWS[:3] + far + far)
    event_store.create_event_store(events, path)
    for _ in range(2):
        event_store.merge_events(spark, late, path)
        got = event_store.read_event_store(spark, path).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, fx.EVENT_ROWS + far))
    event_store.merge_events(spark, late.limit(0), path)
    assert event_store.read_event_store(spark, path).count() == len(fx.EVENT_ROWS) + 2
