"""Words grouped with their more frequent spelling, one edit away.

One inserted, deleted or replaced letter changes a word's letter counts by a squared
distance of at most two.  Words are therefore cut into blocks of equal length and letter
mix, and only blocks that one edit can lead between are compared: a matrix product of
their letter counts gives all squared distances at once, and the few pairs at most two
apart are verified letter by letter.  No other pair ever becomes a row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

MIN_LETTERS = 7
MIN_OCCURRENCES = 2
#: How many times more frequent a word's form must be.
FORM_RATIO = 10
#: One of so many places drops a letter, where a query asks for made-up misspellings.
DROP_ONE_IN = 31

# Letters of four about equally frequent groups; any other letter is in none of them.
_GROUPS = ("ehu", "cnt", "bdior")
_BLOCK_LETTERS = 1 << 16
_TILE = 1 << 11
_FLUSH_WORDS = 200_000
_LOWER = {c: c + 32 for c in range(65, 91)}


def _count_words(batches: Iterator[pa.RecordBatch], drop_one_in: int) -> Iterator[pa.RecordBatch]:
    """Words of at least ``MIN_LETTERS`` letters with their occurrences in some of the texts."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")
    counts: Counter[str] = Counter()

    def flush() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                           ["word", "n"])
        counts.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = Counter(runs.findall((text.as_py() or "").translate(_LOWER)))
            if not drop_one_in:
                counts.update(found)
                continue
            start = zlib.crc32(f"{doc_id}:".encode())
            for word, n in found.items():
                place = zlib.crc32(word.encode(), start)
                if place % drop_one_in == 0:
                    gap = place % len(word)
                    word = word[:gap] + word[gap + 1:]
                counts[word] += n
            if len(counts) > _FLUSH_WORDS:
                yield flush()
    yield flush()


def word_counts(documents: DataFrame, drop_one_in: int = 0) -> DataFrame:
    """(word, n) for all words of at least seven letters that occur at least twice.

    Words are runs of Latin letters with A-Z in lower case; null texts have none.  With
    ``drop_one_in``, one of so many pairs of document and word loses a letter, chosen
    by checksum, to plant misspellings.
    """
    counts = documents.select("doc_id", "text").mapInArrow(partial(_count_words, drop_one_in=drop_one_in), "word string, n long")
    counts = counts.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= MIN_OCCURRENCES)


def _letters_of(group: str) -> Column:
    return F.length("word") - F.length(F.translate("word", group, ""))


def _blocks(words: DataFrame) -> DataFrame:
    """(block, part, words, counts): words of equal length and letter mix, in parts of bounded size."""
    mix = F.array(F.length("word"), *[_letters_of(g) for g in _GROUPS])
    placed = words.select("word", "n", mix.alias("block"))
    sizes = placed.groupBy("block").agg(F.sum(F.length("word")).alias("letters"))
    parts = sizes.select("block", F.ceil(F.col("letters") / _BLOCK_LETTERS).alias("parts"))
    placed = placed.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    return placed.groupBy("block", "part").agg(F.collect_list(F.struct("word", "n")).alias("words"))


def _one_edit_away() -> list[list[int]]:
    """Changes of a block's letter mix that one edit makes, one direction of each, no change included.

    The first number is the length, the next ones are the letter groups; letters of no group don't count.
    """
    groups = len(_GROUPS)
    single = [[int(i == k) for i in range(groups)] for k in range(groups)] + [[0] * groups]
    grown = [[1, *own] for own in single]
    swapped = {tuple(a - b for a, b in zip(x, y)) for x in single for y in single}
    return grown + [[0, *own] for own in sorted(swapped) if own >= (0,) * groups]


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """A row of 32 counts for each word; accented letters share columns with others, which only shortens distances."""
    rows = np.arange(len(letters))[:, None] * 32
    return np.bincount((rows + letters % 32).ravel(), minlength=32 * len(letters)).reshape(-1, 32).astype(np.float32)


def _verified(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a`` and ``b``, row by row, are one edit apart; ``b`` may be one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return same_start + same_end >= a.shape[1]


def _near_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``a`` and ``b`` that are one edit apart, each pair once."""
    counts_a, counts_b = _letter_counts(a), _letter_counts(b)
    squares_a, squares_b = (c ** 2 @ np.ones((32, 1), np.float32) for c in (counts_a, counts_b))
    # 2ab - a^2 - b^2 + 2 is negative where the squared distance is over two.
    left = np.hstack((2 * counts_a, 2 - squares_a, np.ones_like(squares_a)))
    right = np.hstack((counts_b, np.ones_like(squares_b), -squares_b)).T
    for row in range(0, len(a), _TILE):
        for column in range(row if same else 0, len(b), _TILE):
            close = np.flatnonzero(left[row:row + _TILE] @ right[:, column:column + _TILE] >= 0)
            i, j = np.divmod(close, min(_TILE, len(b) - column))
            i, j = i + row, j + column
            if same:
                i, j = i[i < j], j[i < j]
            for part in range(0, len(i), 1 << 18):
                x, y = i[part:part + (1 << 18)], j[part:part + (1 << 18)]
                found = _verified(a[x], b[y])
                yield x[found], y[found]


def _best_near(words: np.ndarray, counts: np.ndarray, near: np.ndarray, near_words: np.ndarray,
               near_counts: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """(word, n, n_near, near_n, near): each word's near words counted, with the most frequent one."""
    order = np.lexsort((near_words[near], -near_counts[near], at))
    at, near = at[order], near[order]
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
    best = near[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(words[at[first]], pa.string()), pa.array(counts[at[first]], pa.int64()),
         pa.array(np.diff(np.append(first, len(at))), pa.int64()), pa.array(near_counts[best], pa.int64()),
         pa.array(near_words[best], pa.string())], ["word", "n", "n_near", "near_n", "near"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words between the two blocks of each row (a, b, same); ``b`` null stands for ``a`` itself."""
    for batch in batches:
        for a, b in zip(batch.column(0), batch.column(1)):
            sides = []
            for block in (a, b) if b.is_valid else (a,):
                words = np.array(block.values.field("word").to_pylist())
                letters = words.view(np.uint32).reshape(len(words), -1).astype(np.uint8)
                sides.append((words, np.array(block.values.field("n")), letters))
            (words_a, counts_a, letters_a), (words_b, counts_b, letters_b) = sides[0], sides[-1]
            pairs = list(_near_pairs(letters_a, letters_b, same=not b.is_valid))
            i, j = (np.concatenate([p[k] for p in pairs]) if pairs else np.zeros(0, int) for k in (0, 1))
            if len(i):
                yield _best_near(words_a, counts_a, j, words_b, counts_b, i)
                yield _best_near(words_b, counts_b, i, words_a, counts_a, j)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for the words (word, n) that have others one edit away.

    ``near`` is the most frequent of those, the first in code-point order on ties.
    ``word`` must be unique and made of Latin letters.
    """
    blocks = cut_lineage(_blocks(words))
    steps = F.array(*[F.array(*map(F.lit, step)) for step in _one_edit_away()])
    a = blocks.select("block", F.col("part").alias("part_a"), F.col("words").alias("a"), F.explode(steps).alias("step"))
    a = a.select("part_a", "a", F.zip_with("block", "step", lambda x, y: x + y).alias("block"), (F.array_max("step") == 0).alias("same"))
    pairs = a.join(blocks.withColumnsRenamed({"words": "b"}), "block").where("NOT same OR part_a <= part")
    itself = F.col("same") & (F.col("part_a") == F.col("part"))
    found = pairs.select("a", F.when(~itself, F.col("b")).alias("b")).mapInArrow(
        _compare, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def spelling_groups(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words (word, n).

    ``form`` is the most frequent word one edit away, if it is at least ten times as
    frequent.  ``root`` is where the forms lead to in the end, the word itself without
    one.  An empty table gives no rows.
    """
    words = cut_lineage(words)
    joined = words.join(near_words(words), "word", "left")
    frequent = F.col("near_n") >= FORM_RATIO * F.col("n")
    formed = cut_lineage(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                       F.when(frequent, F.col("near")).alias("form"),
                                       F.when(frequent, F.col("near_n")).alias("form_n")))
    # Each step is ten times as frequent as the last, so few rounds reach every root.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(roots.join(further, "root", "left"))
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further IS NOT NULL").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of all documents with their more frequent spellings, after dropping some letters."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return spelling_groups(word_counts(documents, DROP_ONE_IN))
