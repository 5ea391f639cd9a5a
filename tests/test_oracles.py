"""Every exact job against its reference SQL on the sf0.01 dataset."""

from __future__ import annotations

import pytest

from cartwheel.plans import activity, catalog, feed, profile, ratings, taxonomy
from tests.oracle import assert_same, duck

CASES = [
    (activity.event_overview, activity.EVENT_OVERVIEW_SQL, False),
    (activity.action_counts, activity.ACTION_COUNTS_SQL, False),
    (activity.visitor_funnel, activity.VISITOR_FUNNEL_SQL, True),
    (activity.high_conversion_visitors, activity.HIGH_CONVERSION_VISITORS_SQL, False),
    (activity.frequent_buyers, activity.FREQUENT_BUYERS_SQL, False),
    (activity.top_buyers, activity.TOP_BUYERS_SQL, True),
    (activity.events_per_visitor, activity.EVENTS_PER_VISITOR_SQL, False),
    (activity.item_funnel, activity.ITEM_FUNNEL_SQL, False),
    (activity.visitor_activity_summary, activity.VISITOR_ACTIVITY_SUMMARY_SQL, False),
    (activity.visitor_activity_spread, activity.VISITOR_ACTIVITY_SPREAD_SQL, False),
    (activity.visitor_activity_zscores, activity.VISITOR_ACTIVITY_ZSCORES_SQL, False),
    (activity.visitor_activity_histogram, activity.VISITOR_ACTIVITY_HISTOGRAM_SQL, False),
    (activity.visitor_sessions, activity.VISITOR_SESSIONS_SQL, False),
    (activity.events_per_weekday, activity.EVENTS_PER_WEEKDAY_SQL, True),
    (activity.daily_event_counts, activity.DAILY_EVENT_COUNTS_SQL, False),
    (activity.active_items, activity.ACTIVE_ITEMS_SQL, False),
    (activity.visitor_retention, activity.VISITOR_RETENTION_SQL, False),
    (activity.also_bought, activity.ALSO_BOUGHT_SQL, False),
    (activity.abandoned_carts, activity.ABANDONED_CARTS_SQL, False),
    (activity.order_journeys, activity.ORDER_JOURNEYS_SQL, False),
    (catalog.item_property_versions, catalog.ITEM_PROPERTY_VERSIONS_SQL, False),
    (catalog.out_of_stock_demand, catalog.OUT_OF_STOCK_DEMAND_SQL, False),
    (feed.event_history_store, feed.EVENT_HISTORY_STORE_SQL, False),
    (activity.events_with_date, activity.EVENTS_WITH_DATE_SQL, False),
    (catalog.property_history_load, catalog.PROPERTY_HISTORY_LOAD_SQL, False),
    (catalog.distinct_item_properties, catalog.DISTINCT_ITEM_PROPERTIES_SQL, False),
    (catalog.property_overview, catalog.PROPERTY_OVERVIEW_SQL, False),
    (catalog.properties_per_item, catalog.PROPERTIES_PER_ITEM_SQL, True),
    (catalog.item_categories, catalog.ITEM_CATEGORIES_SQL, False),
    (catalog.active_item_categories, catalog.ACTIVE_ITEM_CATEGORIES_SQL, False),
    (catalog.items_in_root_categories, catalog.ITEMS_IN_ROOT_CATEGORIES_SQL, False),
    (catalog.event_root_categories, catalog.EVENT_ROOT_CATEGORIES_SQL, False),
    (catalog.event_root_categories_asof, catalog.EVENT_ROOT_CATEGORIES_ASOF_SQL, False),
    (catalog.root_category_activity, catalog.ROOT_CATEGORY_ACTIVITY_SQL, False),
    (catalog.root_category_daily_activity, catalog.ROOT_CATEGORY_DAILY_ACTIVITY_SQL, False),
    (catalog.property_recency_weights, catalog.PROPERTY_RECENCY_WEIGHTS_SQL, False),
    (taxonomy.root_categories, taxonomy.ROOT_CATEGORIES_SQL, False),
    (taxonomy.category_root_ancestors, taxonomy.CATEGORY_ROOT_ANCESTORS_SQL, False),
    (taxonomy.root_ancestor_count, taxonomy.ROOT_ANCESTOR_COUNT_SQL, False),
    (taxonomy.category_overview, taxonomy.CATEGORY_OVERVIEW_SQL, False),
    (taxonomy.categories_by_parent, taxonomy.CATEGORIES_BY_PARENT_SQL, True),
    (taxonomy.parent_categories, taxonomy.PARENT_CATEGORIES_SQL, False),
    (taxonomy.category_paths, taxonomy.CATEGORY_PATHS_SQL, False),
    (taxonomy.category_tree_validation, taxonomy.CATEGORY_TREE_VALIDATION_SQL, False),
    (ratings.event_ratings, ratings.EVENT_RATINGS_SQL, False),
    (ratings.visitor_item_ratings, ratings.VISITOR_ITEM_RATINGS_SQL, False),
    (ratings.typed_ratings, ratings.TYPED_RATINGS_SQL, False),
    (ratings.ratings_preview, ratings.RATINGS_PREVIEW_SQL, True),
    (ratings.visitor_item_ratings_upsert, ratings.VISITOR_ITEM_RATINGS_UPSERT_SQL, False),
    (feed.event_feed_parse, feed.EVENT_FEED_PARSE_SQL, False),
    (feed.event_feed_text_scan, feed.EVENT_FEED_TEXT_SCAN_SQL, False),
    (feed.event_feed_quality_report, feed.EVENT_FEED_QUALITY_REPORT_SQL, False),
    (feed.event_stream_landing, feed.EVENT_STREAM_LANDING_SQL, False),
    (feed.action_counts_stream, feed.ACTION_COUNTS_STREAM_SQL, False),
    (feed.visitor_funnel_stream, feed.VISITOR_FUNNEL_STREAM_SQL, False),
    (feed.hourly_top_items_stream, feed.HOURLY_TOP_ITEMS_STREAM_SQL, False),
    (profile.clickstream_profile_report, profile.CLICKSTREAM_PROFILE_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), duck(sf001), sql, ordered=ordered, rel=1e-9)


# Jobs that resolve the category forest; on the odd tables it has conflicting
# parents, so they must fail there rather than return rows.
TREE_JOBS = {catalog.event_root_categories, catalog.event_root_categories_asof,
             catalog.root_category_activity, catalog.root_category_daily_activity,
             taxonomy.category_root_ancestors,
             taxonomy.root_ancestor_count, taxonomy.category_paths}


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, job, sql, ordered):
    from tests.conftest import data_root
    from cartwheel.operators.taxonomy import CategoryTreeError
    odd = f"{data_root()}/odd"
    if job in TREE_JOBS:
        with pytest.raises(CategoryTreeError):
            job(spark, odd).collect()
        return
    assert_same(job(spark, odd), duck(odd), sql, ordered=ordered, rel=1e-9)
