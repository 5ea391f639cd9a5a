"""Clickstream activity statistics.

Every statistic is one grouped aggregation with map-side partial aggregation,
so even a visitor or day holding a large share of the rows is reduced inside
each task before the shuffle.  Event types are matched by exact text: ``View``
or ``view `` count only toward totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import timefmt

VIEW, ADDTOCART, TRANSACTION = "view", "addtocart", "transaction"


def _rows() -> Column:
    return F.count(F.lit(1))


def _of_type(event_type: str) -> Column:
    return F.count_if(F.col("event") == F.lit(event_type))


def type_counts() -> list[Column]:
    """views, addtocart and transactions by exact event text."""
    return [_of_type(VIEW).alias("views"), _of_type(ADDTOCART).alias("addtocart"),
            _of_type(TRANSACTION).alias("transactions")]


def event_overview(events: DataFrame) -> DataFrame:
    """Rows, distinct visitors and distinct items, all exact."""
    return events.agg(_rows().alias("events"),
                      F.count_distinct("visitorid").alias("visitors"),
                      F.count_distinct("itemid").alias("items"))


def event_overview_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count; HyperLogLog++ estimates of distinct visitors and items.
    The sketches merge map-side, so the cost is one pass and no key shuffle."""
    return events.agg(_rows().alias("events"),
                      F.approx_count_distinct("visitorid", rsd).alias("visitors"),
                      F.approx_count_distinct("itemid", rsd).alias("items"))


def action_counts(events: DataFrame) -> DataFrame:
    """Total actions (null event included) and counts by exact type."""
    return events.agg(_rows().alias("total_actions"), *type_counts())


def visitor_action_counts(events: DataFrame) -> DataFrame:
    """Per visitor: total rows, counts by type and the two conversion ratios.

    transactions_to_addtocart is null when the visitor never added to the cart
    (a purchase can skip the cart)."""
    counts = events.groupBy("visitorid").agg(_rows().alias("total"), *type_counts())
    return counts.select(
        "visitorid", "total", "views", "addtocart", "transactions",
        F.try_divide(F.col("transactions"), F.col("total")).alias("transactions_to_total"),
        F.try_divide(F.col("transactions"), F.col("addtocart")).alias("transactions_to_addtocart"),
    )


def visitor_funnel(events: DataFrame) -> DataFrame:
    """Per-visitor counts ordered by transactions descending, then visitorid."""
    return visitor_action_counts(events).orderBy(F.desc("transactions"), F.asc("visitorid"))


def high_conversion_visitors(funnel: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Visitors whose transactions exceed ``min_ratio`` of all their actions."""
    return funnel.where(F.col("transactions_to_total") > F.lit(min_ratio))


def frequent_buyers(funnel: DataFrame, min_transactions: int = 10) -> DataFrame:
    """Visitors with more than ``min_transactions`` transactions."""
    return funnel.where(F.col("transactions") > F.lit(min_transactions))


def top_buyers(funnel: DataFrame, n: int = 20) -> DataFrame:
    """The n visitors with most transactions, smaller visitorid first on ties.
    Planned as a per-task top-n followed by a final merge."""
    return funnel.orderBy(F.desc("transactions"), F.asc("visitorid")).limit(n)


def item_funnel(events: DataFrame) -> DataFrame:
    """Per item: events, counts by type, distinct visitors and two conversion
    ratios, add-to-carts per view and transactions per add-to-cart (null when
    the denominator is 0)."""
    counts = events.groupBy("itemid").agg(_rows().alias("events"), *type_counts(),
                                          F.count_distinct("visitorid").alias("visitors"))
    return counts.select(
        "itemid", "events", "views", "addtocart", "transactions", "visitors",
        F.try_divide(F.col("addtocart"), F.col("views")).alias("view_to_cart"),
        F.try_divide(F.col("transactions"), F.col("addtocart")).alias("cart_to_purchase"))


def events_per_visitor(events: DataFrame) -> DataFrame:
    return events.groupBy("visitorid").agg(_rows().alias("counted_events"))


def visitor_activity_summary(counts: DataFrame, above: tuple[int, int] = (1, 10)) -> DataFrame:
    """Mean and largest events per visitor and visitors above two thresholds."""
    low, high = above
    return counts.agg(
        F.avg("counted_events").alias("mean_events"),
        F.max("counted_events").alias("max_events"),
        F.count_if(F.col("counted_events") > F.lit(low)).alias("visitors_above_1"),
        F.count_if(F.col("counted_events") > F.lit(high)).alias("visitors_above_10"),
    )


def visitor_activity_spread(counts: DataFrame) -> DataFrame:
    """Sample standard deviation and exact median of events per visitor.

    The counts are first reduced to a histogram (count value -> visitors), whose
    size is the number of distinct count values, not of visitors; the exact
    median is then taken with frequencies over that small table."""
    histogram = counts.groupBy("counted_events").agg(_rows().alias("visitors"))
    return histogram.agg(
        _weighted_sample_sd("counted_events", "visitors").alias("sd_events"),
        F.expr("percentile(counted_events, 0.5, visitors)").alias("median_events"),
    )


def _weighted_sample_sd(value: str, weight: str) -> Column:
    """Sample standard deviation of values given with integer frequencies.

    Sums of squares are exact integers (decimal), so the result does not depend
    on the order of aggregation."""
    v = F.col(value).cast("decimal(38,0)")
    w = F.col(weight).cast("decimal(38,0)")
    n = F.sum(w)
    s1 = F.sum(v * w)
    s2 = F.sum(v * v * w)
    numerator = (s2 * n - s1 * s1).cast("double")
    denominator = (n * (n - F.lit(1))).cast("double")
    return F.when(n > F.lit(1), F.sqrt(F.greatest(numerator / denominator, F.lit(0.0))))


def visitor_activity_zscores(counts: DataFrame) -> DataFrame:
    """Each visitor's count in standard units, (n - mean) / sd.

    Mean and sd come from one one-row aggregate over the count histogram, used
    as a scalar subquery, so the visitors are not joined or shuffled again.
    Null when sd is 0 or undefined."""
    histogram = counts.groupBy("counted_events").agg(_rows().alias("visitors"))
    stats = histogram.agg(
        (F.sum(F.col("counted_events") * F.col("visitors")) / F.sum("visitors")).alias("mean"),
        _weighted_sample_sd("counted_events", "visitors").alias("sd"))
    moments = stats.select(F.struct("mean", "sd")).scalar()
    mean, sd = moments.getField("mean"), moments.getField("sd")
    return counts.select(
        "visitorid", "counted_events",
        F.when(sd > F.lit(0.0), (F.col("counted_events") - mean) / sd).alias("standard_units"),
    )


def visitor_activity_histogram(zscores: DataFrame, width: float = 0.5) -> DataFrame:
    """Visitors per z-score bin; a bin with centre c holds (c - w/2, c + w/2]."""
    index = F.ceil(F.col("standard_units") / F.lit(width) - F.lit(0.5))
    return (zscores.where(F.col("standard_units").isNotNull())
            .groupBy(index.alias("bin"))
            .agg(_rows().alias("visitors"))
            .select((F.col("bin") * F.lit(width)).cast("double").alias("bin_center"), "visitors"))


def visitor_activity_quantiles_approx(counts: DataFrame,
                                      probabilities: tuple[float, ...] = (0.25, 0.5, 0.75, 0.9, 0.99),
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of events per visitor (rank error about 1/accuracy)."""
    quantiles = F.percentile_approx("counted_events", list(probabilities), accuracy)
    return counts.agg(quantiles.alias("values")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("q"),
                              F.col("values").alias("counted_events"))))


def events_per_weekday(events: DataFrame) -> DataFrame:
    """Events per UTC weekday, Monday = 1, with the English day name."""
    return (events.groupBy(timefmt.iso_weekday(F.col("timestamp")).alias("weekday"))
            .agg(_rows().alias("events"))
            .select("weekday", timefmt.weekday_name(F.col("weekday")).alias("day_name"), "events")
            .orderBy("weekday"))


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per UTC calendar day: events, counts by type and distinct visitors."""
    return (events.groupBy(timefmt.utc_date(F.col("timestamp")).alias("event_date"))
            .agg(_rows().alias("events"), *type_counts(),
                 F.count_distinct("visitorid").alias("visitors")))


def active_items(events: DataFrame) -> DataFrame:
    """Distinct items seen in events."""
    return events.select("itemid").distinct()


def events_with_date(events: DataFrame) -> DataFrame:
    """Events with ``date`` (UTC, whole seconds) in place of the epoch time."""
    return events.select("visitorid", "event", "itemid", "transactionid",
                         timefmt.utc_datetime_text(F.col("timestamp")).alias("date"))


def visitor_retention(events: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, visitors, share): how many of the visitors first seen in a week
    come back in each later one.

    A visitor's weeks are few, so they are gathered in one row; ``share`` is of the cohort."""
    weeks = events.groupBy("visitorid").agg(F.collect_set(timefmt.monday(F.col("timestamp"))).alias("weeks"))
    cohort = F.array_min("weeks")
    later = F.transform("weeks", lambda week: ((week - cohort) / 7).try_cast("int"))
    counts = (weeks.select(cohort.alias("cohort"), F.explode(later).alias("weeks_later"))
              .groupBy("cohort", "weeks_later").agg(F.count(F.lit(1)).alias("visitors")))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.select(timefmt.day_date(F.col("cohort")).alias("cohort_week"), "weeks_later",
                         "visitors", (F.col("visitors") / everyone).alias("share"))
