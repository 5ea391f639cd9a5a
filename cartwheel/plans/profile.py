"""The exploratory profile of all three tables in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import activity, catalog, taxonomy
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import read_category_tree, read_events, read_item_properties


def clickstream_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event overview, activity summary and spread, property overview and
    category counts side by side.

    The events are read twice: once for the row and item counts, once for the
    per-visitor counts, which are materialised (one row per visitor) and feed
    the visitor statistics.  Each part is a one-row aggregate entering as a
    scalar subquery, so nothing is joined."""
    events = read_events(spark, tables_dir)
    counts = cut_lineage(activity.events_per_visitor(events))
    visitors = counts.agg(F.count(F.lit(1)).alias("visitors"))
    parts = [
        visitors,
        activity.visitor_activity_summary(counts),
        activity.visitor_activity_spread(counts),
        catalog.property_overview(read_item_properties(spark, tables_dir)),
        taxonomy.category_overview(read_category_tree(spark, tables_dir)).drop("distinct_edges"),
    ]
    scalars = [part.select(F.struct(*part.columns)).scalar().alias(f"_p{i}") for i, part in enumerate(parts)]
    row = events.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("itemid").alias("items"))
    columns = {c: F.col(f"_p{i}.{c}") for i, part in enumerate(parts) for c in part.columns}
    columns.update(events=F.col("events"), items=F.col("items"))
    order = ["events", "visitors", "items"] + [c for part in parts[1:] for c in part.columns]
    return row.select("*", *scalars).select(*[columns[c].alias(c) for c in order])


# Reference SQL (DuckDB) of the profile row.
CLICKSTREAM_PROFILE_REPORT_SQL = """
WITH ev AS (SELECT COUNT(*) AS events, COUNT(DISTINCT visitorid) AS visitors,
                   COUNT(DISTINCT itemid) AS items FROM visitor_events),
pv AS (SELECT visitorid, COUNT(*) AS n FROM visitor_events GROUP BY visitorid),
act AS (SELECT AVG(n) AS mean_events, MAX(n) AS max_events,
               COUNT(CASE WHEN n > 1 THEN 1 END) AS visitors_above_1,
               COUNT(CASE WHEN n > 10 THEN 1 END) AS visitors_above_10,
               STDDEV_SAMP(n) AS sd_events, QUANTILE_CONT(n, 0.5) AS median_events FROM pv),
props AS (SELECT * FROM item_properties_part1 UNION ALL SELECT * FROM item_properties_part2),
po AS (SELECT COUNT(*) AS property_rows,
              (SELECT COUNT(*) FROM (SELECT DISTINCT itemid, property, value FROM props)) AS property_triples,
              COUNT(DISTINCT itemid) AS property_items, COUNT(DISTINCT property) AS property_names
       FROM props),
co AS (SELECT COUNT(*) AS category_rows, COUNT(DISTINCT categoryid) AS categories,
              COUNT(CASE WHEN parentid IS NULL THEN 1 END) AS root_rows FROM category_tree)
SELECT events, visitors, items, mean_events, max_events, visitors_above_1, visitors_above_10,
       sd_events, median_events, property_rows, property_triples, property_items, property_names,
       category_rows, categories, root_rows
FROM ev, act, po, co
"""
