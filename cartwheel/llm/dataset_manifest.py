"""A Merkle tree over a document table, with a proof for every document.

Each document is a leaf, hashed from its columns.  The leaves of one language, ordered
by id, form a tree whose nodes have eight children; the languages' roots form one more
tree.  The last root fixes the whole table: a document belongs to it if the leaf and its
siblings, level by level, hash to that root.

Leaves are cut into aligned blocks of 512.  A block keeps each of its levels as one
string of hexadecimal digests, so parents are hashes of fixed-width substrings, and a
node's siblings are the substrings beside it.  The roots of the blocks are the leaves
of the next round, which is 512 times smaller.  No tree is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.ranking import positions_within_groups
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_CHILDREN = 8
_BLOCK = _CHILDREN ** 3
_DIGEST = 64
_RUN = _CHILDREN * _DIGEST
_PATH = "array<struct<left: string, right: string>>"
_ASCII_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each with its length in bytes; null counts as ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s.left, s.right)), ""), 256)


def root_from_leaf(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of a path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s.left, node, s.right), 256))


def _parents(level: str) -> Column:
    """The next level of a block: a digest for each run of eight."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(F.col(level), i * _RUN + 1, F.lit(_RUN)), 256)), "")


def _siblings(level: str, number: Column) -> Column:
    """The digests left and right of a node within its run of eight."""
    place = number % _CHILDREN
    run = F.substring(F.col(level), (number - place) * _DIGEST + 1, F.lit(_RUN))
    return F.struct(F.substring(run, F.lit(1), place * _DIGEST).alias("left"),
                    F.substring(run, (place + 1) * _DIGEST + 1, F.lit(_RUN)).alias("right"))


def _climb(nodes: DataFrame, beyond: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, pos, row, path, top) for nodes (tree, size, pos, digest, row).

    ``beyond`` gets the root of every tree as (tree, pos, digest) and returns what lies
    above it: (tree, pos, path, top).
    """
    members = F.array_sort(F.collect_list(F.struct("pos", "digest", "row")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("pos") / _BLOCK).alias("block")).agg(members.alias("members"))
    blocks = blocks.withColumn("level0", F.array_join("members.digest", ""))
    # A tree stops growing at the level that has a single node.
    for low, high, above in (("level0", "level1", 1), ("level1", "level2", 8), ("level2", "level3", 64)):
        blocks = blocks.withColumn(high, F.when(F.col("size") > above, _parents(low)))
    blocks = cut_lineage(blocks)
    roots = blocks.select("tree", F.ceil(F.col("size") / _BLOCK).alias("size"), F.col("block").alias("pos"),
                          F.coalesce("level3", "level2", "level1", "level0").alias("digest"), F.lit(None).alias("row"))
    largest = roots.agg(F.max("size")).first()[0]
    if largest and largest > 1:
        higher = _climb(roots, beyond).drop("row")
    else:
        higher = beyond(roots.select("tree", "pos", "digest"))

    def member(m: Column, i: Column) -> Column:
        levels = [F.when(F.col("size") > above, _siblings(level, F.floor(i / width).cast("int")))
                  for level, above, width in (("level0", 1, 1), ("level1", 8, 8), ("level2", 64, 64))]
        own = F.filter(F.array(*levels), lambda s: s.isNotNull())
        return F.struct(m.pos.alias("pos"), m.row.alias("row"), F.concat(own, F.col("path")).alias("path"))

    higher = higher.withColumnsRenamed({"pos": "block"})
    return blocks.join(higher, ["tree", "block"]).select(
        "tree", "top", F.explode(F.transform("members", member)).alias("m")).select("tree", "m.*", "top")


def _over_languages(subroots: DataFrame) -> DataFrame:
    """The tree above the languages' roots, ordered by language."""
    numbered = positions_within_groups(subroots.withColumn("all", F.lit(0)), ["all"], [F.col("tree")])
    nodes = numbered.select(F.lit("").alias("tree"), F.col("group_size").alias("size"), F.col("position").alias("pos"),
                            "digest", F.struct("tree", "digest").alias("row"))
    path = F.array().cast(_PATH).alias("path")
    climbed = _climb(nodes, lambda roots: roots.select("tree", "pos", path, F.col("digest").alias("top")))
    return climbed.select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("pos"), "path",
                          F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"))


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """The leaves with all their columns, and each one's ``subroot``, ``root`` and ``path``.

    ``leaves`` has at least ``lang``, ``doc_id`` and ``leaf`` (see ``leaf_digest``).
    ``path`` lists the digests left and right of the leaf and of each node above it.  A null
    language is a language of its own, before all others.  Missing and repeated ids are
    leaves like others, ordered by their digests.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = leaves.select(tree.alias("tree"), F.col("doc_id").alias("id"), F.col("leaf").alias("digest"),
                           F.struct("*").alias("row"))
    numbered = positions_within_groups(cut_lineage(leaves), ["tree"], [F.col("id"), F.col("digest")])
    nodes = numbered.select("tree", F.col("group_size").alias("size"), F.col("position").alias("pos"), "digest", "row")
    return _climb(nodes, _over_languages).select("row.*", "top.*", "path")


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, checked again after tampering with a third of the texts.

    Tampering puts A-Z into lower case where 3 divides the CRC-32 of the id.  ``verified``
    says whether the document, as it is then, still hashes to the root.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    values = {name: F.col(name) for name in LEAF_COLUMNS}
    lowered = F.translate("text", _ASCII_CAPITALS, _ASCII_CAPITALS.lower())
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_digest(*(values | {"text": lowered}).values()))
    leaves = documents.select("doc_id", "lang", leaf_digest(*values.values()).alias("leaf"), tampered.alias("tampered"))
    proofs = inclusion_proofs(leaves)
    folded = root_from_leaf(F.coalesce("tampered", "leaf"), F.col("path"))
    checked = proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                            folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
