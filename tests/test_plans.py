"""Plan shape of every job: no Python UDFs, no cartesian or nested-loop joins,
no window over a whole table, and filters reaching the Parquet scans."""

from __future__ import annotations

import re

import pytest

from cartwheel.plans import activity, catalog, feed, profile, ratings, taxonomy

JOBS = [
    activity.event_overview, activity.event_overview_approx, activity.action_counts,
    activity.visitor_funnel, activity.high_conversion_visitors, activity.frequent_buyers,
    activity.top_buyers, activity.events_per_visitor, activity.item_funnel,
    activity.visitor_activity_summary, activity.visitor_activity_spread,
    activity.visitor_activity_zscores, activity.visitor_activity_histogram,
    activity.visitor_activity_quantiles_approx, activity.visitor_sessions, activity.events_per_weekday,
    activity.daily_event_counts, activity.active_items, activity.visitor_retention, activity.also_bought,
    activity.abandoned_carts, catalog.item_property_versions, catalog.out_of_stock_demand, activity.events_with_date,
    catalog.property_history_load, catalog.distinct_item_properties, catalog.property_overview,
    catalog.properties_per_item, catalog.item_categories, catalog.active_item_categories,
    catalog.items_in_root_categories, catalog.event_root_categories,
    catalog.event_root_categories_asof, catalog.root_category_activity,
    catalog.root_category_daily_activity,
    catalog.property_recency_weights, taxonomy.root_ancestor_count, taxonomy.category_overview,
    taxonomy.categories_by_parent, taxonomy.parent_categories, taxonomy.category_paths,
    taxonomy.category_tree_validation, ratings.event_ratings, ratings.visitor_item_ratings,
    ratings.typed_ratings, ratings.ratings_preview, ratings.train_test_split, ratings.kfold_assign,
    ratings.fold_train_validation, feed.event_feed_parse, feed.event_feed_text_scan,
    feed.event_feed_quality_report, profile.clickstream_profile_report,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf0001, job):
    plan = _physical(job(spark, sf0001))
    for name in FORBIDDEN:
        assert name not in plan, name
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without partition keys"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _physical(catalog.item_categories(spark, sf0001))
    assert "PushedFilters: [IsNotNull(property), EqualTo(property,categoryid)]" in plan
    assert "ReadSchema: struct<itemid:bigint,property:string,value:string>" in plan
    plan = _physical(activity.events_per_visitor(spark, sf0001))
    assert "ReadSchema: struct<visitorid:bigint>" in plan
