"""Toxicity scores from subword embeddings.

A text is the bag of its words' character n-grams (over UTF-8 bytes, word edges
included).  The mean of their embeddings goes through a linear softmax, and both
are trained together.  A misspelling that was never seen shares most n-grams with
the word it hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import table_path

NGRAM_SIZES = range(3, 8)
N_BUCKETS = 1 << 17
N_DIMENSIONS = 8
_SLICE = 1 << 20

# Letters in lower case, digits and non-ASCII bytes make up words; the rest is an edge.
_SYMBOL = np.zeros(256, np.uint32)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalnum():
        _SYMBOL[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte


def _ngrams(data: bytes, n_starts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: where n-grams start (below ``n_starts``), and their buckets."""
    symbols = _SYMBOL[np.frombuffer(data + bytes(NGRAM_SIZES[-1]), np.uint8)]
    n = min(n_starts, len(data))
    code, inside = symbols[:n].copy(), np.ones(n, bool)
    for size in range(2, NGRAM_SIZES[-1] + 1):
        if size > 2:
            inside &= symbols[size - 2:size - 2 + n] != 0
        code = code * np.uint32(0x01000193) + symbols[size - 1:size - 1 + n] + np.uint32(size)
        if size in NGRAM_SIZES:
            starts = np.flatnonzero(inside)
            found = code[starts]
            yield starts, ((found ^ (found >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(15)) % N_BUCKETS


@dataclass
class SubwordClassifier:
    """``gram_logits`` holds each n-gram's embedding times the softmax weights."""

    gram_logits: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of toxicity of each text; without words, that of the bias alone.

        Texts are read in slices, so memory does not grow with their length.
        """
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        held, held_bytes = [], 0
        for row, text in enumerate([*texts, None]):
            data = b"\0" + text.encode("utf-8", "replace") + b"\0" if text else b""
            if held and (held_bytes + len(data) > _SLICE or row == len(texts)):
                starts = np.cumsum([0, *(len(d) for _, d in held)])[:-1]
                rows = [r for r, _ in held]
                self._add(b"".join(d for _, d in held), held_bytes, starts, rows, total, count)
                held, held_bytes = [], 0
            if len(data) > _SLICE:
                for at in range(0, len(data), _SLICE):
                    piece = data[at:at + _SLICE + NGRAM_SIZES[-1]]
                    self._add(piece, _SLICE, np.zeros(1, int), [row], total, count)
            elif data:
                held.append((row, data))
                held_bytes += len(data)
        logits = self.bias + total / np.maximum(count, 1)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def _add(self, data, n_starts, text_starts, rows, total, count) -> None:
        sums = np.zeros(min(n_starts, len(data)), np.float32)
        counts = np.zeros(len(sums), np.float32)
        for starts, buckets in _ngrams(data, n_starts):
            sums[starts] += self.gram_logits[buckets]
            counts[starts] += 1
        total[rows] += np.add.reduceat(sums, text_starts, dtype=np.float64)
        count[rows] += np.add.reduceat(counts, text_starts, dtype=np.float64)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram buckets, their shares in the text's mean, bounds of each text)."""
    ids, shares, bounds = [], [], [0]
    for text in texts:
        data = b"\0" + text.encode("utf-8", "replace") + b"\0"
        found, counts = np.unique(np.concatenate([b for _, b in _ngrams(data, len(data))]), return_counts=True)
        ids.append(found.astype(np.int32))
        shares.append((counts / max(1, counts.sum())).astype(np.float32))
        bounds.append(bounds[-1] + len(found))
    return np.concatenate(ids), np.concatenate(shares), np.array(bounds)


def train(texts: list[str], toxic: np.ndarray, steps: int = 400, batch: int = 128,
          min_texts: int = 3, seed: int = 7) -> SubwordClassifier:
    """Fit embeddings and softmax together with AdaGrad on the logistic loss.

    Toxic words are few even in toxic texts, so a mean over n-grams is a small
    number; inputs are scaled up by a constant, which the result takes back in.
    Few texts are read more often, for about as many ``steps``.
    N-grams of fewer than ``min_texts`` texts get no embedding: they could only
    memorise single texts.  With texts of one kind or none, every score is that
    kind's (none: clean).
    """
    toxic = np.asarray(toxic, np.float32)
    share = toxic.mean() if len(toxic) else 0.0
    if share in (0, 1):
        return SubwordClassifier(np.zeros(N_BUCKETS, np.float32), 3.0 if share else -3.0)
    random = np.random.default_rng(seed)
    ids, shares, bounds = _bags(texts)
    texts_with = np.bincount(ids, minlength=N_BUCKETS)
    kept = texts_with[ids] >= min_texts
    bounds = np.concatenate(([0], np.cumsum(kept, dtype=np.int32)))[bounds]
    names = np.flatnonzero(texts_with >= min_texts)
    place = np.zeros(N_BUCKETS, np.int32)
    place[names] = np.arange(len(names))
    ids = place[ids[kept]]
    scale = 100.0
    shares = shares[kept] * np.float32(scale)
    del kept
    embed = random.normal(0, 0.01, (len(names), N_DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.5, N_DIMENSIONS).astype(np.float32), 0.0
    embed_seen, weights_seen, bias_seen = np.full(len(names), 1e-6), np.full(N_DIMENSIONS, 1e-6), 1e-6
    rows_with_words = np.flatnonzero(np.diff(bounds))
    epochs = -(-steps // max(1, -(-len(rows_with_words) // batch)))
    for epoch in range(epochs):
        order, step = random.permutation(rows_with_words), 0.2 * (1 - epoch / epochs)
        for rows in np.array_split(order, max(1, -(-len(order) // batch))) if len(order) else []:
            sizes = bounds[rows + 1] - bounds[rows]
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(bounds[rows] - ends + sizes, sizes)
            some, part = ids[at], shares[at]
            means = np.add.reduceat(embed[some] * part[:, None], ends - sizes, axis=0)
            error = 1 / (1 + np.exp(-np.clip(means @ weights + bias, -30, 30))) - toxic[rows]
            error /= len(rows)
            pull = np.bincount(some, part * np.repeat(error, sizes), len(names))
            by_weights = error @ means
            embed_seen += pull ** 2
            weights_seen += by_weights ** 2
            bias_seen += error.sum() ** 2
            # Halfway to one common step, so that n-grams that point one way every time lead.
            pace = np.sqrt(embed_seen * embed_seen.max())
            embed -= np.outer(step * 3 * pull / np.sqrt(pace), weights).astype(np.float32)
            weights -= (step * by_weights / np.sqrt(weights_seen)).astype(np.float32)
            bias -= step * error.sum() / np.sqrt(bias_seen)
    gram_logits = np.zeros(N_BUCKETS, np.float32)
    gram_logits[names] = scale * (embed @ weights)
    return SubwordClassifier(gram_logits, float(bias))


def is_held_out(doc_id: str) -> Column:
    """A fixed fifth of all documents, whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _train_on_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = [(text, toxic) for batch in batches for text, toxic in zip(batch.text, batch.toxic)]
    model = train([text for text, _ in rows], np.array([toxic for _, toxic in rows]))
    yield pd.DataFrame({"gram_logits": [model.gram_logits.tobytes()], "bias": [model.bias]})


def fit(documents: DataFrame, labels: DataFrame, toxic_sample: int = 1000, clean_sample: int = 2000) -> SubwordClassifier:
    """Train on a bounded sample of the labelled documents that are not held out.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null:
    unlabelled).  One task trains on at most ``toxic_sample`` toxic and ``clean_sample``
    clean texts: those of each kind whose hashed ids come first, so reruns train the same
    model.  Null texts and labels without a document are left out.  Without any labelled
    text, every text counts as clean.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out("doc_id")).select("doc_id", "toxic").distinct()
    sample = None
    for kind, most in ((1, toxic_sample), (0, clean_sample)):
        some = usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = some if sample is None else sample.unionByName(some)
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    rows = texts.join(F.broadcast(sample), "doc_id").repartition(1).sortWithinPartitions("doc_id", "toxic")
    trained = rows.mapInPandas(_train_on_rows, "gram_logits binary, bias double").first()
    if trained is None:
        return train([], np.zeros(0))
    return SubwordClassifier(np.frombuffer(trained.gram_logits, np.float32), trained.bias)


def toxicity_score(model: SubwordClassifier, text: Column | str) -> Column:
    """Probability of toxicity of the whole text; null and empty texts get a score too."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t or None for t in texts]), dtype="float64")
    return score(text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1: toxic)."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    scored = documents.select("doc_id", is_held_out("doc_id").alias("held_out"),
                              toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
