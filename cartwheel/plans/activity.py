"""Clickstream activity jobs over ``visitor_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import activity as ops
from cartwheel.operators import purchases
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import read_events

# 2024-06-03 and 2024-07-01 00:00 UTC: when purchase propensity is learned and scored.
LEARN_AT_MS, SCORE_AT_MS = 1_717_372_800_000, 1_719_792_000_000


def _visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per visitor, materialised once for jobs that read them several
    times (one row per visitor, far smaller than the events)."""
    return cut_lineage(ops.events_per_visitor(read_events(spark, tables_dir)))


def event_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the clickstream: events, distinct visitors, distinct items."""
    return ops.event_overview(read_events(spark, tables_dir))


def event_overview_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact event count with sketched distinct visitor and item counts."""
    return ops.event_overview_approx(read_events(spark, tables_dir))


def action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total actions and views, add-to-carts and transactions."""
    return ops.action_counts(read_events(spark, tables_dir))


def visitor_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-visitor action counts and conversion ratios, biggest buyers first."""
    return ops.visitor_funnel(read_events(spark, tables_dir))


def high_conversion_visitors(spark: SparkSession, tables_dir: str, min_ratio: float = 0.5) -> DataFrame:
    """Visitors whose transactions are more than ``min_ratio`` of their actions."""
    return ops.high_conversion_visitors(ops.visitor_action_counts(read_events(spark, tables_dir)),
                                        min_ratio)


def frequent_buyers(spark: SparkSession, tables_dir: str, min_transactions: int = 10) -> DataFrame:
    """Visitors with more than ``min_transactions`` transactions."""
    return ops.frequent_buyers(ops.visitor_action_counts(read_events(spark, tables_dir)),
                               min_transactions)


def top_buyers(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n visitors with the most transactions."""
    return ops.top_buyers(ops.visitor_action_counts(read_events(spark, tables_dir)), n)


def item_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: events by type, visitors and view-to-cart and cart-to-purchase ratios."""
    return ops.item_funnel(read_events(spark, tables_dir))


def events_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of each visitor."""
    return ops.events_per_visitor(read_events(spark, tables_dir))


def visitor_activity_summary(spark: SparkSession, tables_dir: str,
                             above: tuple[int, int] = (1, 10)) -> DataFrame:
    """Mean and largest events per visitor, and visitors above two thresholds."""
    return ops.visitor_activity_summary(ops.events_per_visitor(read_events(spark, tables_dir)), above)


def visitor_activity_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation and exact median of events per visitor."""
    return ops.visitor_activity_spread(ops.events_per_visitor(read_events(spark, tables_dir)))


def visitor_activity_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's event count in standard units."""
    return ops.visitor_activity_zscores(_visitor_counts(spark, tables_dir))


def visitor_activity_histogram(spark: SparkSession, tables_dir: str, width: float = 0.5) -> DataFrame:
    """Visitors per half-standard-unit bin of their event counts."""
    counts = _visitor_counts(spark, tables_dir)
    return ops.visitor_activity_histogram(ops.visitor_activity_zscores(counts), width)


def visitor_activity_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of events per visitor."""
    return ops.visitor_activity_quantiles_approx(ops.events_per_visitor(read_events(spark, tables_dir)))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visitor's sessions (split at gaps over 30 minutes) with their span,
    events, distinct items and transactions."""
    from cartwheel.operators.sessions import visitor_sessions as sessions
    return sessions(read_events(spark, tables_dir))


def events_per_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC weekday, Monday first."""
    return ops.events_per_weekday(read_events(spark, tables_dir))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by type and distinct visitors per UTC day."""
    return ops.daily_event_counts(read_events(spark, tables_dir))


def active_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items that appear in events."""
    return ops.active_items(read_events(spark, tables_dir))


def events_with_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a readable UTC date-time in place of epoch milliseconds."""
    return ops.events_with_date(read_events(spark, tables_dir))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of new visitors, and how many of each come back in later weeks."""
    return ops.visitor_retention(read_events(spark, tables_dir))


def also_bought(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that the same visitors bought, with confidence and lift."""
    return purchases.also_bought(read_events(spark, tables_dir))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that visitors put in the cart last and did not buy afterwards."""
    return purchases.abandoned_carts(read_events(spark, tables_dir))


def order_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with what it held and how the visitor came to it."""
    return purchases.order_journeys(read_events(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str, learn_at_ms: int = LEARN_AT_MS,
                        score_at_ms: int = SCORE_AT_MS) -> DataFrame:
    """How likely each known visitor is to buy in the four weeks from the scoring time."""
    return purchases.purchase_propensity(read_events(spark, tables_dir), learn_at_ms, score_at_ms)


# Reference SQL (DuckDB) stating what the exact jobs above return, over views
# named like the tables.  The tests compare each job with its statement.

_TYPE_COUNTS_SQL = """COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions"""

EVENT_OVERVIEW_SQL = """
SELECT COUNT(*) AS events, COUNT(DISTINCT visitorid) AS visitors, COUNT(DISTINCT itemid) AS items
FROM visitor_events
"""

ACTION_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_actions, {_TYPE_COUNTS_SQL}
FROM visitor_events
"""

_VISITOR_COUNTS_SQL = f"""
SELECT visitorid, total, views, addtocart, transactions,
       transactions / total AS transactions_to_total,
       transactions / NULLIF(addtocart, 0) AS transactions_to_addtocart
FROM (SELECT visitorid, COUNT(*) AS total, {_TYPE_COUNTS_SQL}
      FROM visitor_events GROUP BY visitorid)
"""

VISITOR_FUNNEL_SQL = f"{_VISITOR_COUNTS_SQL} ORDER BY transactions DESC, visitorid"

HIGH_CONVERSION_VISITORS_SQL = f"SELECT * FROM ({_VISITOR_COUNTS_SQL}) WHERE transactions_to_total > 0.5"

FREQUENT_BUYERS_SQL = f"SELECT * FROM ({_VISITOR_COUNTS_SQL}) WHERE transactions > 10"

TOP_BUYERS_SQL = f"{_VISITOR_COUNTS_SQL} ORDER BY transactions DESC, visitorid LIMIT 20"

ITEM_FUNNEL_SQL = f"""
SELECT itemid, events, views, addtocart, transactions, visitors,
       addtocart / NULLIF(views, 0) AS view_to_cart,
       transactions / NULLIF(addtocart, 0) AS cart_to_purchase
FROM (SELECT itemid, COUNT(*) AS events, {_TYPE_COUNTS_SQL}, COUNT(DISTINCT visitorid) AS visitors
      FROM visitor_events GROUP BY itemid)
"""

EVENTS_PER_VISITOR_SQL = """
SELECT visitorid, COUNT(*) AS counted_events FROM visitor_events GROUP BY visitorid
"""

VISITOR_ACTIVITY_SUMMARY_SQL = f"""
SELECT AVG(counted_events) AS mean_events, MAX(counted_events) AS max_events,
       COUNT(CASE WHEN counted_events > 1 THEN 1 END) AS visitors_above_1,
       COUNT(CASE WHEN counted_events > 10 THEN 1 END) AS visitors_above_10
FROM ({EVENTS_PER_VISITOR_SQL})
"""

VISITOR_ACTIVITY_SPREAD_SQL = f"""
SELECT STDDEV_SAMP(counted_events) AS sd_events,
       QUANTILE_CONT(counted_events, 0.5) AS median_events
FROM ({EVENTS_PER_VISITOR_SQL})
"""

VISITOR_ACTIVITY_ZSCORES_SQL = f"""
SELECT visitorid, counted_events,
       (counted_events - AVG(counted_events) OVER ())
         / NULLIF(STDDEV_SAMP(counted_events) OVER (), 0) AS standard_units
FROM ({EVENTS_PER_VISITOR_SQL})
"""

VISITOR_ACTIVITY_HISTOGRAM_SQL = f"""
SELECT CAST(CAST(CEIL(standard_units / 0.5 - 0.5) AS BIGINT) AS DOUBLE) * 0.5 AS bin_center,
       COUNT(*) AS visitors
FROM ({VISITOR_ACTIVITY_ZSCORES_SQL}) WHERE standard_units IS NOT NULL
GROUP BY 1
"""

VISITOR_SESSIONS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN LAG(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) IS NULL
                   OR timestamp - LAG(timestamp) OVER (PARTITION BY visitorid ORDER BY timestamp) > 1800000
                 THEN 1 ELSE 0 END AS s
  FROM visitor_events),
n AS (SELECT *, SUM(s) OVER (PARTITION BY visitorid ORDER BY timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS session FROM g)
SELECT visitorid, CAST(session AS INTEGER) AS session, MIN(timestamp) AS start_time,
       MAX(timestamp) AS end_time, COUNT(*) AS events, COUNT(DISTINCT itemid) AS items,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions
FROM n GROUP BY visitorid, session
"""

EVENTS_PER_WEEKDAY_SQL = """
SELECT CAST(ISODOW(EPOCH_MS(timestamp)) AS INTEGER) AS weekday,
       DAYNAME(EPOCH_MS(timestamp)) AS day_name, COUNT(*) AS events
FROM visitor_events GROUP BY 1, 2 ORDER BY 1
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(EPOCH_MS(timestamp) AS DATE) AS event_date, COUNT(*) AS events, {_TYPE_COUNTS_SQL},
       COUNT(DISTINCT visitorid) AS visitors
FROM visitor_events GROUP BY 1
"""

ACTIVE_ITEMS_SQL = "SELECT DISTINCT itemid FROM visitor_events"

EVENTS_WITH_DATE_SQL = """
SELECT visitorid, event, itemid, transactionid,
       STRFTIME(EPOCH_MS(timestamp), '%Y-%m-%d %H:%M:%S') AS date
FROM visitor_events
"""

VISITOR_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT visitorid, CAST(DATE_TRUNC('week', EPOCH_MS(timestamp)) AS DATE) AS week FROM visitor_events),
c AS (SELECT visitorid, week, MIN(week) OVER (PARTITION BY visitorid) AS cohort_week FROM w)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, COUNT(*) AS visitors,
       COUNT(*) / MAX(COUNT(*)) OVER (PARTITION BY cohort_week) AS share
FROM c GROUP BY cohort_week, week
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT visitorid, itemid FROM visitor_events WHERE event = 'transaction'),
n AS (SELECT itemid, COUNT(*) AS buyers FROM b GROUP BY itemid),
p AS (SELECT x.itemid, y.itemid AS other_itemid, COUNT(*) AS common_buyers
      FROM b x JOIN b y ON x.visitorid = y.visitorid AND x.itemid <> y.itemid GROUP BY ALL)
SELECT p.itemid, other_itemid, n.buyers, common_buyers, common_buyers / n.buyers AS confidence,
       (common_buyers / n.buyers) / (o.buyers / (SELECT COUNT(DISTINCT visitorid) FROM b)) AS lift
FROM p JOIN n ON n.itemid = p.itemid JOIN n o ON o.itemid = other_itemid
"""

ABANDONED_CARTS_SQL = """
SELECT visitorid, itemid, MAX(timestamp) FILTER (event = 'addtocart') AS added_at
FROM visitor_events GROUP BY visitorid, itemid
HAVING added_at IS NOT NULL AND COALESCE(MAX(timestamp) FILTER (event = 'transaction') < added_at, TRUE)
"""

ORDER_JOURNEYS_SQL = """
WITH b AS (SELECT * FROM visitor_events WHERE event = 'transaction' AND transactionid IS NOT NULL),
o AS (SELECT transactionid, visitorid, MAX(timestamp) AS ordered_at FROM b GROUP BY ALL),
l AS (SELECT DISTINCT transactionid, visitorid, itemid FROM b),
e AS (SELECT DISTINCT timestamp, visitorid, event, itemid, transactionid AS t FROM visitor_events)
SELECT transactionid, visitorid, ordered_at, COUNT(DISTINCT itemid) AS items, MIN(timestamp) AS first_event_at,
       COUNT(*) FILTER (event = 'view') AS views,
       COUNT(DISTINCT itemid) FILTER (event = 'addtocart') AS carted_items
FROM o JOIN l USING (transactionid, visitorid) JOIN e USING (visitorid, itemid)
WHERE timestamp <= ordered_at GROUP BY transactionid, visitorid, ordered_at
"""
