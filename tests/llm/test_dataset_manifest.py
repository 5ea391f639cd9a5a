"""The dataset manifest against a plain Merkle tree, on rows made up for these tests."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import dataset_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, path int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[1], row[2], row[3], text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of some nodes, and the siblings left and right of each one up to it."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                sides = "".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])
                for i in members[k]:
                    paths[i].append(sides)
        members = [sum((members[k] for k in run), []) for run in runs]
        nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    trees = {lang: tree([leaf(r, r[4]) for r in own[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    for lang, top in zip(langs, tops):
        for row, path in zip(own[lang], trees[lang][1]):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for left, right in path + top:
                folded = digest(left + folded + right)
            siblings = digest("".join(left + right for left, right in path + top))
            yield row[0], leaf(row, row[4]), trees[lang][0], root, siblings, folded, folded == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 1, "": 9, "en": 700, "dé": 65, "de": 8}], ids=["one leaf", "many"])
def test_manifest_equals_plain_tree(spark, scratch, sizes):
    texts = ["Some Text", None, "", "ÀB\nc", "x" * 100_000]
    rows, doc_id = [], -5
    for lang, n in sizes.items():
        for i in range(n):
            rows.append((doc_id, None if i % 7 == 3 else f"s{i}", lang, i or None, texts[i % len(texts)], "clash", 1))
            doc_id += 3
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = dataset_manifest.verified_manifest(spark, scratch)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(manifest(rows))


def test_missing_and_repeated_ids_are_leaves_too(spark):
    leaves = spark.createDataFrame([(i, "en", digest(str(k))) for k, i in enumerate([None, None, 4, 4, 5])],
                                   "doc_id long, lang string, leaf string")
    proofs = dataset_manifest.inclusion_proofs(leaves)
    folded = dataset_manifest.root_from_leaf(F.col("leaf"), F.col("path"))
    rows = proofs.select("*", folded.alias("folded")).collect()
    assert len(rows) == 5 and {r.folded for r in rows} == {rows[0].root}


def test_empty_table_has_no_proofs(spark):
    assert dataset_manifest.inclusion_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string")).count() == 0
