"""What visitors bought together, how they came to it, what they left in the cart, and who is likely to buy next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.timefmt import MS_PER_DAY
from cartwheel.operators.activity import ADDTOCART, TRANSACTION, VIEW
from cartwheel.session import cut_lineage

BUYING_DAYS = 28
# Items of one buyer that meet each other in one group of the pair join.
BUYER_BLOCK = 1_000


def also_bought(events: DataFrame, block: int = BUYER_BLOCK) -> DataFrame:
    """Ordered pairs of items with common buyers: (itemid, other_itemid, buyers, common_buyers,
    confidence, lift).

    The items of a buyer are cut into blocks of about ``block``, and each pair of blocks is a
    group of its own, so a buyer of very many items is spread over many tasks."""
    bought = cut_lineage(events.where(F.col("event") == F.lit(TRANSACTION)).select("visitorid", "itemid").distinct())
    blocks = bought.groupBy("visitorid").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("_blocks"))
    placed = bought.join(blocks, "visitorid").withColumn(
        "_own", F.pmod(F.xxhash64("itemid"), "_blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    first = placed.select("visitorid", F.col("itemid").alias("a"), F.col("_own").alias("_x"), others.alias("_y"))
    second = placed.select("visitorid", F.col("itemid").alias("b"), F.col("_own").alias("_y"), others.alias("_x"))
    common = (first.join(second, ["visitorid", "_x", "_y"]).where("a < b")
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_buyers")))

    buyers = cut_lineage(bought.groupBy("itemid").agg(F.count(F.lit(1)).alias("buyers")))
    counted = (common.join(buyers.withColumnsRenamed({"itemid": "a", "buyers": "of_a"}), "a")
               .join(buyers.withColumnsRenamed({"itemid": "b", "buyers": "of_b"}), "b"))
    lift = F.col("common_buyers") * blocks.agg(F.count(F.lit(1))).scalar() / (F.col("of_a").cast("double") * F.col("of_b"))
    both = F.explode(F.array(F.struct(F.col("a").alias("itemid"), F.col("b").alias("other_itemid"), F.col("of_a").alias("buyers")),
                             F.struct(F.col("b").alias("itemid"), F.col("a").alias("other_itemid"), F.col("of_b").alias("buyers"))))
    return counted.select(both.alias("p"), "common_buyers", lift.alias("lift")).select(
        "p.*", "common_buyers", (F.col("common_buyers") / F.col("p.buyers")).alias("confidence"), "lift")


def _last(event: str) -> Column:
    return F.max(F.when(F.col("event") == F.lit(event), F.col("timestamp")))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """(visitorid, itemid, added_at): items put in the cart and not bought then or later."""
    last = events.where(F.col("event").isin(ADDTOCART, TRANSACTION)).groupBy("visitorid", "itemid").agg(
        _last(ADDTOCART).alias("added_at"), _last(TRANSACTION).alias("_bought_at"))
    return last.where("added_at IS NOT NULL AND (_bought_at IS NULL OR _bought_at < added_at)").drop("_bought_at")


def order_journeys(events: DataFrame) -> DataFrame:
    """(transactionid, visitorid, ordered_at, items, first_event_at, views, carted_items) for every order.

    The journey is what the visitor did with the order's items until its last purchase.
    Repeated views count once.  Orders never meet events one by one: views are counted up
    within each day of a visitor and item, and days are added up, so a machine that views
    one item all the time is spread over its days."""
    pair = ["visitorid", "itemid"]
    bought = events.where((F.col("event") == F.lit(TRANSACTION)) & F.col("transactionid").isNotNull())
    orders = bought.groupBy("transactionid", "visitorid").agg(F.max("timestamp").alias("ordered_at"))
    lines = cut_lineage(bought.select("transactionid", *pair).distinct().join(orders, ["transactionid", "visitorid"]))

    touched = events.join(lines.select(*pair).distinct(), pair, "left_semi")
    contacts = touched.groupBy(*pair).agg(
        F.min("timestamp").alias("first_event_at"),
        F.min(F.when(F.col("event") == F.lit(ADDTOCART), F.col("timestamp"))).alias("_carted_at"))

    views = touched.where(F.col("event") == F.lit(VIEW)).select(*pair, "timestamp", "transactionid").distinct()
    views = views.groupBy(*pair, "timestamp").agg(F.count(F.lit(1)).alias("_views"))
    points = lines.withColumn("timestamp", F.col("ordered_at")).withColumn("_views", F.lit(0)).unionByName(
        views, allowMissingColumns=True).withColumn("_day", F.floor(F.col("timestamp") / F.lit(MS_PER_DAY)))
    days = points.groupBy(*pair, "_day").agg(F.sum("_views").alias("_in_day"))
    earlier = Window.partitionBy(*pair).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*pair, "_day", F.coalesce(F.sum("_in_day").over(earlier), F.lit(0)).alias("_before"))
    # The default frame takes in views at the very time of the order.
    same_day = Window.partitionBy(*pair, "_day").orderBy("timestamp")
    counted = points.withColumn("_until", F.sum("_views").over(same_day)).where("transactionid IS NOT NULL")

    return counted.join(days, [*pair, "_day"]).join(contacts, pair).groupBy("transactionid", "visitorid").agg(
        F.max("ordered_at").alias("ordered_at"), F.count(F.lit(1)).alias("items"),
        F.min("first_event_at").alias("first_event_at"), F.sum(F.col("_before") + F.col("_until")).alias("views"),
        F.count_if(F.col("_carted_at") <= F.col("ordered_at")).alias("carted_items"))


def _traits(events: DataFrame, at_ms: int) -> DataFrame:
    """Traits of every visitor with an event before a time, from those events alone."""
    age = (F.lit(at_ms) - F.col("timestamp")) / F.lit(float(MS_PER_DAY))
    traits = {"since_last": F.min(age), "since_first": F.max(age)}
    for event in (VIEW, ADDTOCART, TRANSACTION):
        of_type = F.col("event") == F.lit(event)
        traits[f"{event}_ever"] = F.count_if(of_type)
        for days in (7, BUYING_DAYS):
            traits[f"{event}_{days}"] = F.count_if(of_type & (age <= F.lit(days)))
    # A visitor without such an event had it, as it were, a thousand days ago.
    traits["since_cart"] = F.coalesce(F.min(F.when(F.col("event") == F.lit(ADDTOCART), age)), F.lit(1000.0))
    traits["since_purchase"] = F.coalesce(F.min(F.when(F.col("event") == F.lit(TRANSACTION), age)), F.lit(1000.0))
    return events.where(F.col("timestamp") < F.lit(at_ms)).groupBy("visitorid").agg(
        *[F.log1p(value).alias(name) for name, value in traits.items()])


def _with_bought(events: DataFrame, at_ms: int) -> DataFrame:
    """The traits at a time, and whether the visitor buys in the four weeks from then."""
    buyers = events.where((F.col("event") == F.lit(TRANSACTION)) & (F.col("timestamp") >= F.lit(at_ms))
                          & (F.col("timestamp") < F.lit(at_ms + BUYING_DAYS * MS_PER_DAY)))
    buyers = buyers.select("visitorid", F.lit(True).alias("_buys")).distinct()
    joined = _traits(events, at_ms).join(buyers, "visitorid", "left")
    return joined.withColumn("bought", F.coalesce("_buys", F.lit(False))).drop("_buys")


def purchase_propensity(events: DataFrame, learn_at_ms: int, score_at_ms: int) -> DataFrame:
    """(visitorid, score, bought) for every visitor with an event before the scoring time.

    A logistic regression learns from who bought in the four weeks after the learning time.
    Where nobody or everybody did, all scores are equal.  Events from the scoring time on
    only tell whether the visitor ``bought``."""
    known = cut_lineage(_with_bought(events, learn_at_ms))
    visitors = _with_bought(events, score_at_ms)
    share = known.agg(F.avg(F.col("bought").cast("double"))).first()[0] or 0.0
    if share in (0.0, 1.0):
        return visitors.select("visitorid", F.lit(share).alias("score"), "bought")
    names = [c for c in known.columns if c not in ("visitorid", "bought")]
    assembler = VectorAssembler(inputCols=names, outputCol="traits")
    label = F.col("bought").cast("double").alias("label")
    model = LogisticRegression(featuresCol="traits", regParam=1e-3, maxIter=50).fit(
        assembler.transform(known).select("traits", label))
    scored = model.transform(assembler.transform(visitors))
    return scored.select("visitorid", vector_to_array("probability")[1].alias("score"), "bought")
