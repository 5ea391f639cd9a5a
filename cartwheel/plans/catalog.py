"""Item property history and category lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import catalog as ops
from cartwheel.operators import taxonomy, versions
from cartwheel.sources.tables import read_category_tree, read_events, read_item_properties


def property_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both property files as one history with a readable UTC time ``ts``."""
    return ops.with_readable_time(read_item_properties(spark, tables_dir))


def distinct_item_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (item, property, value) triples, ignoring time."""
    return ops.distinct_item_properties(read_item_properties(spark, tables_dir))


def property_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct triples, items and property names of the history."""
    return ops.property_overview(read_item_properties(spark, tables_dir))


def properties_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct property names per item."""
    return ops.properties_per_item(read_item_properties(spark, tables_dir))


def item_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded category value of every item, as raw text."""
    return ops.item_categories(read_item_properties(spark, tables_dir))


def active_item_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct category values of items seen in events."""
    return ops.active_item_categories(read_events(spark, tables_dir),
                                      read_item_properties(spark, tables_dir))


def items_in_root_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active items recorded directly under a root category."""
    tree = read_category_tree(spark, tables_dir)
    return ops.items_in_categories(active_item_categories(spark, tables_dir),
                                   taxonomy.root_categories(tree))


def _ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return taxonomy.category_root_ancestors(read_category_tree(spark, tables_dir))


def event_root_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with the root of every category its item ever had."""
    return ops.event_root_categories(read_events(spark, tables_dir),
                                     read_item_properties(spark, tables_dir),
                                     _ancestors(spark, tables_dir))


def event_root_categories_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event with its item's category and root category at event time."""
    return ops.event_categories_asof(read_events(spark, tables_dir),
                                     read_item_properties(spark, tables_dir),
                                     _ancestors(spark, tables_dir))


def root_category_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, counts by type, visitors and items per root category at event time."""
    return ops.activity_by_root_category(event_root_categories_asof(spark, tables_dir))


def root_category_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by type, visitors and items per root category at event time and UTC day."""
    return ops.daily_activity_by_root_category(event_root_categories_asof(spark, tables_dir))


def property_recency_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event and item property, how recently the property last changed."""
    return ops.property_recency_weights(read_events(spark, tables_dir),
                                        read_item_properties(spark, tables_dir))


def item_property_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value an item property had, with the time from which to which it held."""
    return versions.item_property_versions(read_item_properties(spark, tables_dir))


def out_of_stock_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and visitors that came for items while they were not available."""
    return versions.out_of_stock_demand(read_events(spark, tables_dir), read_item_properties(spark, tables_dir))


# Reference SQL (DuckDB) for the exact jobs above.

_PROPERTIES_SQL = "(SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2)"

_DECIMAL_SQL = "CASE WHEN REGEXP_FULL_MATCH(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END"

# Root ancestor of every category, walking up one edge per step.
ANCESTORS_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT categoryid, parentid FROM category_tree),
walk(categoryid, current, parent) AS (
  SELECT categoryid, categoryid, parentid FROM edges
  UNION ALL
  SELECT w.categoryid, e.categoryid, e.parentid FROM walk w JOIN edges e ON e.categoryid = w.parent)
SELECT categoryid, current AS ancestorid FROM walk WHERE parent IS NULL
"""

PROPERTY_HISTORY_LOAD_SQL = f"""
SELECT timestamp, itemid, property, value,
       STRFTIME(EPOCH_MS(timestamp), '%Y-%m-%d %H:%M:%S') AS ts
FROM {_PROPERTIES_SQL}
"""

DISTINCT_ITEM_PROPERTIES_SQL = f"SELECT DISTINCT itemid, property, value FROM {_PROPERTIES_SQL}"

PROPERTY_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS property_rows,
       (SELECT COUNT(*) FROM ({DISTINCT_ITEM_PROPERTIES_SQL})) AS property_triples,
       COUNT(DISTINCT itemid) AS property_items, COUNT(DISTINCT property) AS property_names
FROM {_PROPERTIES_SQL}
"""

PROPERTIES_PER_ITEM_SQL = f"""
SELECT itemid, COUNT(DISTINCT property) AS properties FROM {_PROPERTIES_SQL}
GROUP BY itemid ORDER BY itemid
"""

ITEM_CATEGORIES_SQL = f"SELECT itemid, value FROM {_PROPERTIES_SQL} WHERE property = 'categoryid'"

ACTIVE_ITEM_CATEGORIES_SQL = f"""
SELECT DISTINCT itemid, value FROM {_PROPERTIES_SQL}
WHERE property = 'categoryid' AND itemid IN (SELECT itemid FROM visitor_events)
"""

ITEMS_IN_ROOT_CATEGORIES_SQL = f"""
SELECT itemid, value FROM ({ACTIVE_ITEM_CATEGORIES_SQL})
WHERE {_DECIMAL_SQL} IN (SELECT categoryid FROM category_tree WHERE parentid IS NULL)
"""

EVENT_ROOT_CATEGORIES_SQL = f"""
SELECT e.itemid, e.timestamp, a.ancestorid
FROM visitor_events e
JOIN (SELECT itemid, {_DECIMAL_SQL} AS categoryid FROM {_PROPERTIES_SQL}
      WHERE property = 'categoryid') p ON p.itemid = e.itemid
JOIN ({ANCESTORS_SQL}) a ON a.categoryid = p.categoryid
"""

EVENT_ROOT_CATEGORIES_ASOF_SQL = f"""
WITH a AS ({ANCESTORS_SQL}),
c AS (SELECT p.itemid, p.timestamp, MIN(p.categoryid) AS categoryid
      FROM (SELECT itemid, timestamp, {_DECIMAL_SQL} AS categoryid FROM {_PROPERTIES_SQL}
            WHERE property = 'categoryid') p
      JOIN a ON a.categoryid = p.categoryid
      GROUP BY p.itemid, p.timestamp)
SELECT e.timestamp, e.visitorid, e.event, e.itemid, c.categoryid, a.ancestorid
FROM visitor_events e
ASOF LEFT JOIN c ON c.itemid = e.itemid AND e.timestamp >= c.timestamp
LEFT JOIN a ON a.categoryid = c.categoryid
"""

ROOT_CATEGORY_ACTIVITY_SQL = f"""
SELECT ancestorid, COUNT(*) AS events,
       COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions,
       COUNT(DISTINCT visitorid) AS visitors, COUNT(DISTINCT itemid) AS items
FROM ({EVENT_ROOT_CATEGORIES_ASOF_SQL}) GROUP BY ancestorid
"""

ROOT_CATEGORY_DAILY_ACTIVITY_SQL = f"""
SELECT ancestorid, CAST(EPOCH_MS(timestamp) AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions,
       COUNT(DISTINCT visitorid) AS visitors, COUNT(DISTINCT itemid) AS items
FROM ({EVENT_ROOT_CATEGORIES_ASOF_SQL}) GROUP BY 1, 2
"""

# The plain theta join: every earlier row of the item's other properties.
PROPERTY_RECENCY_WEIGHTS_SQL = f"""
SELECT e.timestamp, e.itemid, e.visitorid, p.property,
       MAX(CAST(86400000 AS DOUBLE) / CAST(e.timestamp - p.timestamp AS DOUBLE)) AS weight
FROM (SELECT DISTINCT timestamp, itemid, visitorid FROM visitor_events) e
JOIN {_PROPERTIES_SQL} p ON p.itemid = e.itemid AND p.timestamp < e.timestamp
WHERE p.property NOT IN ('categoryid', 'available')
GROUP BY 1, 2, 3, 4
"""

ITEM_PROPERTY_VERSIONS_SQL = f"""
WITH v AS (SELECT itemid, property, timestamp, MIN(value) AS value FROM {_PROPERTIES_SQL} GROUP BY ALL),
c AS (SELECT *, LAG(value) OVER series AS before, ROW_NUMBER() OVER series AS n FROM v
      WINDOW series AS (PARTITION BY itemid, property ORDER BY timestamp))
SELECT itemid, property, value, timestamp AS valid_from,
       LEAD(timestamp) OVER (PARTITION BY itemid, property ORDER BY timestamp) AS valid_to
FROM c WHERE n = 1 OR value IS DISTINCT FROM before
"""

OUT_OF_STOCK_DEMAND_SQL = f"""
SELECT e.itemid, COUNT(*) AS events,
       COUNT(CASE WHEN event = 'view' THEN 1 END) AS views,
       COUNT(CASE WHEN event = 'addtocart' THEN 1 END) AS addtocart,
       COUNT(CASE WHEN event = 'transaction' THEN 1 END) AS transactions,
       COUNT(DISTINCT visitorid) AS visitors
FROM visitor_events e
JOIN ({ITEM_PROPERTY_VERSIONS_SQL}) v ON v.itemid = e.itemid AND v.property = 'available' AND v.value = '0'
 AND e.timestamp >= v.valid_from AND (v.valid_to IS NULL OR e.timestamp < v.valid_to)
GROUP BY e.itemid
"""
