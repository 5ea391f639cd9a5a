"""Scoring texts by masked pseudo-likelihood.

A small network sees the two words on each side of every word and predicts the word
between them.  The sum of the log-probabilities is the text's score: fluent text that
resembles the corpus scores high for its length, random text low.

The network predicts words by a softmax of two steps, first a group of words and then
the word in it.  Its vocabulary grows with the cube root of the corpus.  All rarer words
are one more outcome, shared out by how often each occurs in the whole corpus; those
counts stay a Spark table.  Every task trains on all its texts from the same start, the
word frequencies, and the parameters are averaged by words seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.hashed_words import word_hashes
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

N_DIMENSIONS, N_HIDDEN = 8, 16
OFFSETS = (-2, -1, 1, 2)
#: Words that the network knows for each unit of the cube root of the corpus's length.
_VOCABULARY_RATE = 16
_LEARNING_RATE = 0.1
#: Batches start small, so that short corpora train too, and grow to so many words for each group.
_FIRST_BATCH, _BATCH_RATE = 256, 192
_SCORED_AT_ONCE = 1 << 15
_PIECE = 1 << 12


@dataclass(frozen=True)
class Vocabulary:
    """The words that the network predicts; place 0 stands for all others."""

    #: Word hashes in ascending order, and the place of each.
    words: np.ndarray
    places: np.ndarray
    #: Occurrences by place, filled with zeros to a square number.
    counts: np.ndarray

    @property
    def width(self) -> int:
        """The number of groups, and of places in each."""
        return int(round(len(self.counts) ** 0.5))

    def places_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.places[at], 0)


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` has (word, n) for every word of the corpus, by 64-bit hash."""

    counts: DataFrame
    vocabulary: Vocabulary
    parameters: list[np.ndarray]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, hashes, _ in word_hashes(batch.column(0)):
            words, counts = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts."""
    counts = documents.select("text").mapInArrow(_count_words, "word long, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> Vocabulary:
    """The most frequent words, as many as the length of the corpus gives reason for."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    size = int(np.ceil(_VOCABULARY_RATE * total ** (1 / 3)))
    top = counts.orderBy(F.desc("n"), "word").limit(size).collect()
    known = np.array([r.n for r in top], np.int64)
    width = int(np.ceil((len(top) + 1) ** 0.5))
    by_place = np.zeros(width * width, np.int64)
    by_place[:len(top) + 1] = [total - known.sum(), *known]
    words = np.array([r.word for r in top], np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], order + 1, by_place)


def initial_parameters(vocabulary: Vocabulary, seed: int = 11) -> list[np.ndarray]:
    """A network that predicts every word by its frequency, whatever is around it."""
    random, width = np.random.default_rng(seed), vocabulary.width
    # Places without a word get next to no probability.
    counts = np.maximum(vocabulary.counts, 1e-6).reshape(width, width)
    parameters = [
        random.normal(0, 0.3, (width * width + 1, N_DIMENSIONS)),
        random.normal(0, 0.15, (len(OFFSETS) * N_DIMENSIONS, N_HIDDEN)), np.zeros(N_HIDDEN),
        np.zeros((N_HIDDEN, width)), np.log(counts.sum(axis=1) / counts.sum()),
        np.zeros((width, N_HIDDEN, width)), np.log(counts / counts.sum(axis=1, keepdims=True))]
    return [p.astype(np.float32) for p in parameters]


def _contexts(words: np.ndarray, bounds: np.ndarray, outside: int) -> np.ndarray:
    """The words around each word; past the ends of its text, a place of its own."""
    at = np.arange(len(words))
    first = np.repeat(bounds[:-1], np.diff(bounds))
    last = np.repeat(bounds[1:], np.diff(bounds))
    columns = []
    for offset in OFFSETS:
        other = at + offset
        inside = (other >= first) & (other < last)
        columns.append(np.where(inside, words[np.clip(other, 0, max(0, len(words) - 1))], outside))
    return np.stack(columns, axis=1)


def _exponentials(scores: np.ndarray) -> tuple[np.ndarray, float]:
    """The exponentials' sum by row, and what was taken off all scores; ``scores`` becomes the exponentials."""
    top = scores.max()
    scores -= top
    np.exp(scores, out=scores)
    return np.maximum(scores @ np.ones(scores.shape[1], np.float32), 1e-30), top


def _chosen_logs(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen outcome's probability in each row."""
    logs = scores[np.arange(len(chosen)), chosen]
    total, top = _exponentials(scores)
    return logs - top - np.log(total)


def _errors(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All probabilities less what happened."""
    total, _ = _exponentials(scores)
    scores /= total[:, None]
    scores[np.arange(len(chosen)), chosen] -= 1
    return scores


def _runs(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group that occurs in sorted ``groups``, with the rows that it has."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for group, start, end in zip(groups[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(groups)]):
        yield group, slice(start, end)


def log_probabilities(parameters: list[np.ndarray], contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The logarithm of each word's probability between the words around it."""
    embed, inner, inner_bias, outer, outer_bias, members, member_bias = parameters
    order = np.argsort(words)
    groups, places = np.divmod(words[order], len(outer_bias))
    hidden = np.tanh(embed[contexts[order]].reshape(len(contexts), -1) @ inner + inner_bias)
    logs = _chosen_logs(hidden @ outer + outer_bias, groups)
    for group, rows in _runs(groups):
        logs[rows] += _chosen_logs(hidden[rows] @ members[group] + member_bias[group], places[rows])
    result = np.empty(len(words))
    result[order] = logs
    return result


def _descend(parameter: np.ndarray, squares: np.ndarray, gradient: np.ndarray) -> None:
    """A step that gets smaller where steps were large before, so that rare words learn too."""
    squares += gradient * gradient
    parameter -= _LEARNING_RATE * gradient / np.sqrt(squares)


def train_step(parameters: list[np.ndarray], squares: list[np.ndarray], contexts: np.ndarray,
               words: np.ndarray) -> None:
    """One step of gradient descent on the negative log-probability of the words."""
    embed, inner, inner_bias, outer, outer_bias, members, member_bias = parameters
    order = np.argsort(words)
    contexts = contexts[order]
    groups, places = np.divmod(words[order], len(outer_bias))
    inputs = embed[contexts].reshape(len(contexts), -1)
    hidden = np.tanh(inputs @ inner + inner_bias)
    error = _errors(hidden @ outer + outer_bias, groups)
    back = error @ outer.T
    _descend(outer, squares[3], hidden.T @ error)
    _descend(outer_bias, squares[4], error.sum(axis=0))
    for group, rows in _runs(groups):
        error = _errors(hidden[rows] @ members[group] + member_bias[group], places[rows])
        back[rows] += error @ members[group].T
        _descend(members[group], squares[5][group], hidden[rows].T @ error)
        _descend(member_bias[group], squares[6][group], error.sum(axis=0))
    back *= 1 - hidden * hidden
    into = (back @ inner.T).reshape(-1, N_DIMENSIONS)
    _descend(inner, squares[1], inputs.T @ back)
    _descend(inner_bias, squares[2], back.sum(axis=0))
    around = contexts.ravel()
    _descend(embed, squares[0], np.stack(
        [np.bincount(around, into[:, d], len(embed)) for d in range(N_DIMENSIONS)], axis=1).astype(np.float32))


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The parameters that this task's texts lead to, times its words, in pieces."""
    parameters, seen = initial_parameters(vocabulary), 0
    squares = [np.ones_like(p) for p in parameters]
    for batch in batches:
        for _, hashes, bounds in word_hashes(batch.column(0)):
            words = vocabulary.places_of(hashes)
            contexts = _contexts(words, bounds, len(vocabulary.counts))
            at = 0
            while at < len(words):
                size = min(max(_FIRST_BATCH, (seen + at) // 16), _BATCH_RATE * vocabulary.width)
                train_step(parameters, squares, contexts[at:at + size], words[at:at + size])
                at += size
            seen += len(words)
    if seen:
        flat = np.concatenate([p.ravel() for p in parameters]).astype(np.float64) * seen
        pieces = [flat[at:at + _PIECE] for at in range(0, len(flat), _PIECE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(pieces)), pa.int64()), pa.array(pieces, pa.list_(pa.float64())),
             pa.array([seen] * len(pieces), pa.int64())], ["piece", "part", "seen"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each piece over all tasks; only the sums are held."""
    sums: dict[int, np.ndarray] = {}
    seen: dict[int, int] = {}
    for batch in batches:
        for piece, part, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            sums[piece] = sums.get(piece, 0) + part.values.to_numpy()
            seen[piece] = seen.get(piece, 0) + n
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int64()), pa.array(list(sums.values()), pa.list_(pa.float64())),
         pa.array(list(seen.values()), pa.int64())], ["piece", "part", "seen"])


def fit(documents: DataFrame) -> LanguageModel:
    """The model of all texts.  Without words, it gives every word the same probability."""
    counts = cut_lineage(word_counts(documents))
    vocabulary = frequent_words(counts)
    schema = "piece long, part array<double>, seen long"
    trained = documents.select("text").mapInArrow(partial(_train, vocabulary=vocabulary), schema)
    rows = trained.repartition("piece").mapInArrow(_add_up, schema).collect()
    parameters = initial_parameters(vocabulary)
    if rows:
        flat = np.concatenate([np.array(r.part) / r.seen for r in sorted(rows, key=lambda r: r.piece)])
        ends = np.cumsum([p.size for p in parameters])[:-1]
        parameters = [new.reshape(p.shape).astype(np.float32) for new, p in zip(np.split(flat, ends), parameters)]
    return LanguageModel(counts, vocabulary, parameters)


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary,
           parameters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(doc_id, n_words, known, rare): the score as if rare words occurred once, and those words."""
    once = np.log(max(1, vocabulary.counts[0]))
    for batch in batches:
        for row, hashes, bounds in word_hashes(batch.column(1)):
            words = vocabulary.places_of(hashes)
            contexts = _contexts(words, bounds, len(vocabulary.counts))
            logs = np.zeros(len(words))
            for at in range(0, len(words), _SCORED_AT_ONCE):
                part = slice(at, at + _SCORED_AT_ONCE)
                logs[part] = log_probabilities(parameters, contexts[part], words[part])
            rare = np.flatnonzero(words == 0)
            logs[rare] -= once
            total = np.concatenate(([0.0], np.cumsum(logs)))
            sizes = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(sizes)), pa.array(sizes.astype(np.int64)),
                 pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)),
                                          pa.array(hashes[rare].view(np.int64)))],
                ["doc_id", "n_words", "known", "rare"])


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) for every row.

    A word that the corpus lacks counts like one that it has once.  A text without
    words scores 0 and has no mean.  Ids may be null or repeated.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(
        partial(_score, vocabulary=model.vocabulary, parameters=model.parameters),
        f"doc_id {kind}, n_words long, known double, rare array<long>")
    # Stored once, so that row numbers stay the same in both uses.
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
    # No rare word is common enough to make a hot key: those are in the vocabulary.
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        model.counts.where("n > 1").hint("shuffle_hash"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log("n")).alias("often"))
    likelihood = F.col("known") + F.coalesce("often", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", likelihood.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, likelihood / F.col("n_words")).alias("mean_log_likelihood"))


def text_likelihoods(documents: DataFrame) -> DataFrame:
    """Every document's score, as in ``score``, under the model of all of them."""
    return score(documents, fit(documents))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all of them."""
    return text_likelihoods(spark.read.parquet(table_path(tables_dir, "documents")))
