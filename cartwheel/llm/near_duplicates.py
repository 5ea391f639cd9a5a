"""Groups of near-duplicate documents, by an exact similarity join on word n-grams.

Two documents link when the Jaccard similarity of their sets of word n-grams
(shingles) reaches a threshold.  Shingles are put in one global order, rare ones
first, and each document is indexed under a prefix of its own set.  Similar
documents must share shingles there: at least one for the shortest valid prefix,
and k for a prefix k - 1 longer.  Each document chooses its own length by estimated
cost: where the prefix holds common shingles, a longer one that asks for more shared
shingles leaves fewer pairs to verify.

Equal sets count as one.  Sets first meet the most typical one among those that share
their shingles, and sets that already belong together are never compared, so a large
group of near copies costs a few comparisons for each copy, not one for each pair.

Documents may share passages without being alike.  Each set therefore has a parity
sketch: one bit for each residue of its shingle hashes, telling whether an odd number of
them fall there.  A shingle that only one of two sets has flips one bit, so sketches that
differ in more bits than similar sets may differ in shingles rule a pair out before it
becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.hashed_words import mix, shingle_hashes, word_hashes
from cartwheel.session import cut_lineage, release_shuffles
from cartwheel.sources.tables import table_path

_COUNTERS = 1 << 16
_FLAGS = 1 << 20
_MAX_SHARED = 8
#: Reading one more indexed shingle against verifying one candidate pair.
_VERIFY_COST = 20.0
#: Documents that share a rare shingle by chance.
_CHANCE = 2.0
#: Shingles are looked up in so many turns, each of which frees its shuffle before the next.
_TURNS = 4
#: 64-bit words of a parity sketch.
_SKETCH_WORDS = 8


def _count_shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """One row for each counter: how many texts of this task have a shingle that falls there."""
    counts = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for _, hashes, bounds in word_hashes(batch.column(0)):
            sets = shingle_hashes(hashes, bounds, words)
            counts += np.bincount((np.concatenate(sets) % _COUNTERS).astype(np.int64), minlength=_COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def shingle_counters(documents: DataFrame, words: int) -> np.ndarray:
    """A fixed number of counters that rank shingles by how many documents have them."""
    counts = documents.select("text").mapInArrow(partial(_count_shingles, words=words), "counter long, n long")
    counters = np.zeros(_COUNTERS, np.int64)
    for row in counts.groupBy("counter").agg(F.sum("n").alias("n")).toLocalIterator():
        counters[row.counter] = row.n
    return counters


def _prefix(hashes: np.ndarray, counters: np.ndarray, usual: float, percent: int) -> tuple[int, np.ndarray]:
    """How many shingles a partner must share with the prefix, and the prefix itself."""
    shortest = len(hashes) - -(-percent * len(hashes) // 100) + 1
    frequency = counters[(hashes % _COUNTERS).astype(np.int64)]
    order = np.argsort(frequency, kind="stable")[:shortest + _MAX_SHARED - 1]
    others = np.cumsum(np.maximum(frequency[order] - usual, 0))[shortest - 1:]
    shared = np.arange(1, len(others) + 1)
    best = int(np.argmin(others + _VERIFY_COST * (others + _CHANCE) / shared + shared))
    return best + 1, hashes[order[:shortest + best]]


def _parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each residue of the hashes: whether an odd number of them fall there."""
    bits = 64 * _SKETCH_WORDS
    odd = np.bincount((mix(hashes) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch], words: int, percent: int,
           counters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_shingles, set_id, shared, prefix, sketch); a set's last three come once in each task."""
    seen: set[int] = set()
    usual = counters.mean() + 4 * np.sqrt(counters.mean())
    for batch in batches:
        for row, hashes, bounds in word_hashes(batch.column(1)):
            sizes, ids, shared, prefixes, sketches = [], [], [], [], []
            for own in shingle_hashes(hashes, bounds, words):
                sizes.append(len(own))
                set_id = _set_id(own) if len(own) else None
                ids.append(set_id)
                if set_id is None or set_id in seen:
                    shared.append(None)
                    prefixes.append(None)
                    sketches.append(None)
                    continue
                seen.add(set_id)
                k, prefix = _prefix(own, counters, usual, percent)
                shared.append(k)
                prefixes.append(prefix.astype(np.int64))
                sketches.append(_parity_sketch(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(shared, pa.int32()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "shared", "prefix", "sketch"])


def _set_id(shingles: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int((mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))).astype(np.int64))


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int, flags: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(set_id, shingles) of the sets whose flag is up, once in each task."""
    seen: set[int] = set()
    for batch in batches:
        for _, hashes, bounds in word_hashes(batch.column(0)):
            ids, sets = [], []
            for own in shingle_hashes(hashes, bounds, words):
                set_id = _set_id(own) if len(own) else None
                if set_id is not None and flags[set_id % _FLAGS] and set_id not in seen:
                    seen.add(set_id)
                    ids.append(set_id)
                    sets.append(own.astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             ["set_id", "shingles"])


def _sets_of(wanted: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """(set_id, shingles) of the wanted sets.

    Texts are read again rather than shuffled.  A fixed number of flags tells which of
    them may be wanted; a join drops those that only share a flag.  The sets stay dealt
    out by ``set_id``, so joins with them needn't move them again.
    """
    flags = np.zeros(_FLAGS, bool)
    for row in wanted.select(F.pmod("set_id", F.lit(_FLAGS)).alias("flag")).distinct().toLocalIterator():
        flags[row.flag] = True
    sets = documents.select("text").mapInArrow(
        partial(_shingle_sets, words=words, flags=flags), "set_id long, shingles array<long>")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = sets.repartition(partitions, "set_id").dropDuplicates(["set_id"])
    return sets.join(wanted.repartition(partitions, "set_id"), "set_id", "left_semi")


def _similar_sizes(a: str, b: str, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _sketches_allow(percent: int) -> Column:
    """Whether the sketches of a and b differ in no more bits than similar sets may in shingles."""
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(_SKETCH_WORDS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose shingle sets reach the threshold."""
    joined = pairs.join(sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("a")), "src")
    joined = joined.join(sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("b")), "dst")
    both = F.size(F.array_intersect("a", "b"))
    joined = joined.select("src", "dst", both.alias("both"), (F.size("a") + F.size("b")).alias("sum"))
    return joined.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("src", "dst")


def _with_group(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the shingles that still hold sets of different groups."""
    groups = groups.withColumnsRenamed({"node": "set_id", "component": "group"})
    grouped = postings.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b"))
    return grouped.join(mixed.where("a <> b").select("shingle"), "shingle")


def _shared_postings(prefixes: DataFrame, turn: int, percent: int) -> DataFrame:
    """A row for each set and prefix shingle of this turn that two sets have which are alike in size."""
    postings = prefixes.select("set_id", F.col("n_shingles").cast("int").alias("n_shingles"), "shared",
                               F.size("prefix").alias("length"), F.explode("prefix").alias("shingle"))
    postings = postings.where(F.pmod("shingle", F.lit(_TURNS)) == turn).repartition("shingle")
    common = postings.groupBy("shingle").agg(
        F.min("set_id").alias("a"), F.max("set_id").alias("b"), F.count("*").alias("n"), F.min("shared").alias("least"),
        F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    common = common.where((F.col("a") != F.col("b")) & ((F.col("n") > 2) | _similar_sizes("smallest", "largest", percent)))
    return postings.join(common.select("shingle", "least"), "shingle").dropDuplicates(["shingle", "set_id"])


def similar_set_links(index: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) between sets that join all sets which similarity connects."""
    prefixes = index.where("prefix IS NOT NULL")
    postings = None
    for turn in range(_TURNS):
        shared = cut_lineage(_shared_postings(prefixes, turn, percent))
        release_shuffles(documents.sparkSession)
        postings = shared if postings is None else postings.unionByName(shared)
    # A set counts if it shares as many shingles as the least demanding of those it meets asks for.
    # The fewer of its shingles are its own, the more typical it is.
    wanted = postings.groupBy("set_id").agg(F.count("*").alias("n"), F.min("least").alias("least"),
                                            (F.count("*") / F.first("length")).cast("float").alias("typical"))
    postings = cut_lineage(postings.drop("least", "length").join(wanted.where("n >= least").select("set_id", "typical"), "set_id"))

    def verified(pairs: DataFrame) -> DataFrame:
        # Each call reads the texts of its own pairs; keeping all sets would take more disk than the texts.
        pairs = cut_lineage(pairs)
        release_shuffles(documents.sparkSession)
        wanted = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
        return cut_lineage(_verified(pairs, _sets_of(wanted, documents, words), percent))

    # Each shared shingle has the most typical of its sets as leader; a set meets the leader it shares most with.
    leaders = postings.groupBy("shingle").agg(F.min(F.struct(
        (-F.col("typical")).alias("rank"), F.xxhash64("set_id").alias("chance"), F.col("set_id").alias("leader"),
        F.col("n_shingles").alias("leader_size"))).alias("first"))
    pairs = postings.join(leaders, "shingle").select("set_id", "n_shingles", "first.*")
    pairs = pairs.where((F.col("set_id") != F.col("leader")) & _similar_sizes("n_shingles", "leader_size", percent))
    pairs = pairs.groupBy(F.col("set_id").alias("src"), F.col("leader").alias("dst")).agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("src").agg(F.max(F.struct("n", "dst")).alias("best")).select("src", "best.dst")
    sketches = prefixes.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    for side, end in (("a", "src"), ("b", "dst")):
        pairs = pairs.join(sketches.toDF(end, f"n_shingles_{side}", f"sketch_{side}"), end)
    links = verified(pairs.where(_sketches_allow(percent)).select("src", "dst"))

    # What is left: sets of different groups that share as many shingles as either asks for.
    left = _with_group(postings, connected_components(links)).join(sketches.drop("n_shingles"), "set_id")
    a, b = (left.select("shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "group", "n_shingles", "shared", "sketch")])
            for side in "ab")
    pairs = a.join(b, "shingle").where(
        (F.col("set_id_a") < F.col("set_id_b")) & (F.col("group_a") != F.col("group_b"))
        & _similar_sizes("n_shingles_a", "n_shingles_b", percent) & _sketches_allow(percent))
    pairs = pairs.groupBy(F.col("set_id_a").alias("src"), F.col("set_id_b").alias("dst")).agg(
        F.count("*").alias("n"), F.min(F.least("shared_a", "shared_b")).alias("needed"))
    return links.unionByName(verified(pairs.where("n >= needed").select("src", "dst")))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when their sets of ``words``-word shingles overlap by at least
    ``percent`` of their union.  Words are parted by ASCII white space and A-Z count
    as a-z.  A text with fewer words is one shingle; an empty or null text has none
    and links with nothing.  ``component_id`` is the smallest doc_id that links lead
    to, the document's own included.  ``doc_id`` must be unique.
    """
    counters = shingle_counters(documents, words)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = cut_lineage(texts.mapInArrow(
        partial(_index, words=words, percent=percent, counters=counters),
        "doc_id long, n_shingles long, set_id long, shared int, prefix array<long>, sketch array<long>"))
    links = similar_set_links(index, texts, words, percent)
    groups = connected_components(links).withColumnsRenamed({"node": "set_id"})
    members = index.select("doc_id", "n_shingles", "set_id").join(groups, "set_id", "left")
    members = members.withColumn("component", F.coalesce("component", "set_id"))
    smallest = members.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group: 4-word shingles, 85 % of the union in common."""
    return near_duplicate_groups(spark.read.parquet(table_path(tables_dir, "documents")), words=4, percent=85)
