"""Mixing the sources of a corpus to target weights.

Every source's documents are put in a fixed random order and read as one stream of
words.  The mixture is a schedule of slots.  Slot ``k`` takes the point
``frac(k * golden ratio)``, and the cumulative weights say which source owns that
point, so that any stretch of the schedule holds every source in nearly its share.
The slots of a source, in order, take equal blocks of its stream.  A stream that
is used up starts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLOT_WORDS = 1024
_RATIO = 0.6180339887498949
_SPREAD = 256


def count_words(text: Column | str) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.coalesce(F.when(F.isnotnull(text), F.size(words)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for a table of (source, source_size).

    Sources in order of their names, null last, weigh 5, 2, 1, 5, ...  Together they
    get as many words as there are.  No source gets more than three times its size;
    what it can't take goes to the others by weight.  The sources with the least size
    for their weight reach that limit first, which running sums over them show.
    """
    order = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(WEIGHTS)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place + 1)
    sized = sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").cast("binary").asc_nulls_last())
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    levels = sized.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # Past the first source that is not full, levels only fall.
    share = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(share * F.col("weight"))
    return levels.select("source", "source_size", F.least(target, "most").alias("target"))


def _streams(sized: DataFrame) -> DataFrame:
    """(doc_id, source, size, start): each document's place in its source's shuffled stream.

    Running sums go first over ``_SPREAD`` ranges of the shuffling hash, then within
    each, so that no task holds a whole source.
    """
    sized = sized.where("size > 0").withColumn("shuffled", F.xxhash64(F.lit("mix"), "doc_id"))
    sized = sized.withColumn("part", F.shiftrightunsigned("shuffled", 56))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                         F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("source", "part").orderBy("shuffled", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sized = sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = sized.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    return joined.select("doc_id", "source", "size", (F.col("start") + F.col("part_start")).alias("start"))


def _slots(targets: DataFrame, n_slots: int) -> DataFrame:
    """(slot, source, turn, turns): the source of every slot, and the slot's rank in its source."""
    order = Window.orderBy("source_order")
    total = F.sum("target").over(Window.partitionBy())
    bounds = targets.where("target > 0").withColumn(
        "source_order", F.row_number().over(Window.orderBy(F.col("source").cast("binary").asc_nulls_last())))
    bounds = bounds.withColumn("high", F.sum("target").over(order) / total)
    bounds = bounds.withColumn("low", F.lag("high", 1, 0.0).over(order))
    bounds = bounds.agg(F.sort_array(F.collect_list(F.struct("source_order", "low", "high", "source"))).alias("owners"))
    slots = targets.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), ((F.col("id") * F.lit(_RATIO)) % 1.0).alias("point"),
        F.floor(F.col("id") / 4096).alias("part"))
    slots = slots.withColumn("owners", bounds.scalar())
    owner = F.coalesce(F.get(F.filter("owners", lambda o: (o.low <= F.col("point")) & (F.col("point") < o.high)), F.lit(0)),
                       F.element_at("owners", -1))
    slots = slots.select("slot", "part", owner.alias("owner"))
    # A source too small for any slot gets one of its own at the end.
    everyone = bounds.select(F.explode("owners").alias("owner"))
    absent = everyone.join(slots.select("owner.source_order").distinct(), F.col("owner.source_order") == F.col("source_order"), "left_anti")
    slots = slots.unionByName(absent.select(F.lit(n_slots).cast("long").alias("slot"),
                                            F.lit(n_slots // 4096 + 1).cast("long").alias("part"), "owner"))
    slots = slots.select("slot", "part", "owner.source_order", "owner.source")
    parts = slots.groupBy("source_order", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source_order").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
                               "turns": F.sum("n").over(Window.partitionBy("source_order"))})
    rank = F.row_number().over(Window.partitionBy("source_order", "part").orderBy("slot")) - 1
    ranked = slots.withColumn("rank", rank).join(parts, ["source_order", "part"])
    return ranked.select("slot", "source", (F.col("rank") + F.col("before")).alias("turn"), "turns")


def mixture(sized: DataFrame, targets: DataFrame, slot_words: int = SLOT_WORDS) -> DataFrame:
    """(slot, doc_id, first_word, n_words): the pieces of documents that each slot takes.

    ``sized`` has doc_id, source and size, ``targets`` a row for each source.  Slots
    in order give the mixture; a piece starts at word ``first_word`` of its document.
    A source's slots share its target evenly.  Without words there are no pieces.
    """
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    if not total:
        return sized.select(F.lit(0).cast("long").alias("slot"), "doc_id", F.lit(0).cast("long").alias("first_word"),
                            F.lit(0).cast("long").alias("n_words")).limit(0)
    of_source = targets.select(F.col("source").alias("s"), "source_size", "target")
    slots = _slots(targets, max(1, round(total / slot_words)))
    slots = slots.join(of_source, F.col("source").eqNullSafe(F.col("s")))
    edge = F.floor(F.col("target") * F.col("turn") / F.col("turns"))
    next_edge = F.floor(F.col("target") * (F.col("turn") + 1) / F.col("turns"))
    # A document's stretch of the stream comes once in each pass; both sides are cut into
    # cells of a slot's length, and only stretches in the same cell meet.
    blocks = slots.select("slot", F.col("source").alias("s"), edge.alias("from"), next_edge.alias("to")).where("from < to")
    blocks = blocks.withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") / slot_words), F.floor((F.col("to") - 1) / slot_words))))
    passes = _streams(sized).join(of_source, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    passes = passes.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
    passes = passes.withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size")).where("begin < target")
    passes = passes.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("begin") / slot_words), F.floor((F.col("begin") + F.col("size") - 1) / slot_words))))
    met = passes.join(blocks, F.col("source").eqNullSafe(F.col("s")) & (passes["cell"] == blocks["cell"]))
    # A piece that spans cells is counted by the part in each of them.
    low = F.greatest("begin", "from", passes["cell"] * slot_words)
    high = F.least(F.col("begin") + F.col("size"), F.col("to"), (passes["cell"] + 1) * slot_words)
    return met.where(low < high).select("slot", "doc_id", (low - F.col("begin")).alias("first_word"),
                                        (high - low).alias("n_words"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``size`` counts its words, ``taken`` the words the mixture takes from it, repeats
    included: none of an empty or null text, at most three times its size of others.
    """
    return mixed_sizes(documents.select("doc_id", "source", count_words("text").alias("size")))


def mixed_sizes(sized: DataFrame) -> DataFrame:
    """The same for documents given as (doc_id, source, size); ``doc_id`` may have any type but must be unique."""
    sized = cut_lineage(sized)
    targets = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))
    taken = mixture(sized, targets).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    of_source = targets.withColumnRenamed("source", "s")
    joined = sized.join(of_source, F.col("source").eqNullSafe(F.col("s"))).join(taken, "doc_id", "left")
    return joined.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture of all sources takes."""
    return mixed_documents(spark.read.parquet(table_path(tables_dir, "documents")))
