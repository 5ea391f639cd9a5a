"""Activity statistics on hand-made events."""

import pytest

from cartwheel.operators import activity as ops
from tests import fixtures as fx


def test_action_counts_match_exact_text(spark):
    extra = fx.EVENT_ROWS + [(fx.T, 4, "View", 1, None), (fx.T, 4, "view ", 1, None),
                             (fx.T, 4, None, 1, None)]
    row = ops.action_counts(fx.events(spark, extra)).first()
    assert tuple(row) == (10, 3, 1, 2)


def test_funnel_ratios_and_order(spark):
    rows = ops.visitor_funnel(fx.events(spark)).collect()
    assert [r.visitorid for r in rows] == [1, 2, 3]
    by_id = {r.visitorid: r for r in rows}
    assert (by_id[1].transactions_to_total, by_id[1].transactions_to_addtocart) == (0.25, 1.0)
    assert (by_id[2].transactions_to_total, by_id[2].transactions_to_addtocart) == (1.0, None)
    assert (by_id[3].transactions_to_total, by_id[3].transactions_to_addtocart) == (0.0, None)


def test_filters_and_top_buyers(spark):
    funnel = ops.visitor_action_counts(fx.events(spark))
    assert [r.visitorid for r in ops.high_conversion_visitors(funnel, 0.5).collect()] == [2]
    assert ops.frequent_buyers(funnel, 0).count() == 2
    assert [r.visitorid for r in ops.top_buyers(funnel, 2).collect()] == [1, 2]


def test_summary_spread_zscores_histogram(spark):
    counts = ops.events_per_visitor(fx.events(spark))
    s = ops.visitor_activity_summary(counts).first()
    assert s.mean_events == pytest.approx(7 / 3) and s.max_events == 4
    assert (s.visitors_above_1, s.visitors_above_10) == (2, 0)
    sp = ops.visitor_activity_spread(counts).first()
    assert sp.sd_events == pytest.approx(1.527525, abs=1e-6) and sp.median_events == 2.0
    z = {r.visitorid: r.standard_units for r in ops.visitor_activity_zscores(counts).collect()}
    assert z[1] == pytest.approx(1.091089, abs=1e-6)
    assert z[2] == pytest.approx(-0.872872, abs=1e-6)
    assert z[3] == pytest.approx(-0.218218, abs=1e-6)
    bins = {r.bin_center: r.visitors for r in
            ops.visitor_activity_histogram(ops.visitor_activity_zscores(counts)).collect()}
    assert bins == {1.0: 1, -1.0: 1, 0.0: 1}


def test_histogram_bins_are_closed_on_the_right(spark):
    z = spark.createDataFrame([(1, 1, 0.25), (2, 1, 0.2501), (3, 1, -0.25), (4, 1, None)],
                              "visitorid bigint, counted_events bigint, standard_units double")
    bins = {r.bin_center: r.visitors for r in ops.visitor_activity_histogram(z).collect()}
    assert bins == {0.0: 1, 0.5: 1, -0.5: 1}


def test_equal_counts_give_null_zscores(spark):
    rows = [(fx.T, v, "view", 1, None) for v in (1, 2, 3)]
    counts = ops.events_per_visitor(fx.events(spark, rows))
    assert {r.standard_units for r in ops.visitor_activity_zscores(counts).collect()} == {None}


def test_single_visitor_has_no_sd(spark):
    counts = ops.events_per_visitor(fx.events(spark, fx.EVENT_ROWS[:2]))
    row = ops.visitor_activity_spread(counts).first()
    assert row.sd_events is None and row.median_events == 2.0


def test_weekdays_and_days(spark):
    wd = [(r.weekday, r.day_name, r.events) for r in ops.events_per_weekday(fx.events(spark)).collect()]
    assert wd == [(1, "Monday", 1), (2, "Tuesday", 2), (3, "Wednesday", 2), (7, "Sunday", 2)]
    days = ops.daily_event_counts(fx.events(spark)).collect()
    assert sum(r.events for r in days) == 7 and len(days) == 4


def test_events_with_date_cuts_to_seconds_in_utc(spark):
    rows = [(fx.T + 1999, 1, "view", 1, None), (fx.T - 1, 1, "view", 1, None)]
    dates = sorted(r.date for r in ops.events_with_date(fx.events(spark, rows)).collect())
    assert dates == ["2023-12-31 23:59:59", "2024-01-01 00:00:01"]


def test_approximate_counts_are_close(spark, sf001):
    from cartwheel.sources.tables import read_events
    ev = read_events(spark, sf001)
    exact = ops.event_overview(ev).first()
    approx = ops.event_overview_approx(ev).first()
    assert approx.events == exact.events
    assert abs(approx.visitors - exact.visitors) <= 0.05 * exact.visitors
    assert abs(approx.items - exact.items) <= 0.05 * exact.items


def test_approximate_quantiles_are_within_rank_error(spark, sf001):
    from cartwheel.sources.tables import read_events
    counts = ops.events_per_visitor(read_events(spark, sf001))
    values = sorted(r.counted_events for r in counts.collect())
    n = len(values)
    for r in ops.visitor_activity_quantiles_approx(counts).collect():
        low = sum(v < r.counted_events for v in values)
        high = sum(v <= r.counted_events for v in values)
        target = r.q * n
        assert low - 0.01 * n <= target <= high + 0.01 * n, (r.q, r.counted_events)
