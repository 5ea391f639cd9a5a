"""Languages of each document, as a mixture inferred from character trigrams.

Every language has a trigram model, counted over all texts known to be in it.  A
document is a mixture: each word comes from one of its languages, with the likelihood
that the language's model gives its trigrams.  Expectation-maximisation estimates the
proportions.  The set of languages grows by the next likeliest one as long as the
likelihood gains more than a penalty for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import table_path

#: Hash buckets of trigrams.  Alphabets are finite, so this needn't grow with the corpus.
_BUCKETS = 1 << 16
_CHUNK_BYTES = 1 << 20
_SMOOTHING = 0.5
_STEPS = 30
_STEADY = 1e-3
#: Log-likelihood that one more language must gain, for each doubling of the words.
_PENALTY = 2.0
#: What a text without a known language is in.
UNKNOWN = "und"

# Letters by byte: A-Z as a-z; bytes of other alphabets stand for themselves; the rest are blanks.
_LETTER = np.zeros(256, np.uint32)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


@dataclass(frozen=True)
class Trigrams:
    """Trigram buckets of the letters of some texts, word by word and text by text."""

    buckets: np.ndarray
    words: np.ndarray
    """First letter of each word."""
    texts: np.ndarray
    """First word of each text, and the number of words."""


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> Trigrams:
    """``offsets`` has the start of each text in ``data``, and its end."""
    letters = np.zeros(len(data) + len(offsets) + 1, np.uint32)
    # A blank before each text keeps its words apart from its neighbours'.
    letters[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = _LETTER[data]
    at = np.flatnonzero(letters)
    code = letters[at - 1] | letters[at] << np.uint32(8) | letters[at + 1] << np.uint32(16)
    starts = np.flatnonzero(letters[at - 1] == 0)
    firsts = np.searchsorted(at[starts], offsets + np.arange(len(offsets)))
    return Trigrams((code * np.uint32(0x9E3779B1)) >> np.uint32(16), starts, firsts)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, int, Trigrams]]:
    """Runs of whole texts of about a megabyte; null texts have no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, _trigrams(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
        for row, end, found in _chunks(batch.column(0)):
            ends = np.append(found.words, len(found.buckets))[found.texts]
            lang = np.repeat(codes[row:end], np.diff(ends)).astype(np.int64)
            both = np.bincount(lang * _BUCKETS + found.buckets, minlength=len(names) * _BUCKETS).reshape(-1, _BUCKETS)
            for name, own in zip(names, both):
                counts[name] = counts[name] + own if name in counts else own
    for name, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                         ["lang", "bucket", "n"])


@dataclass(frozen=True)
class LanguageModels:
    languages: list[str]
    scores: np.ndarray
    """Log-probability of each trigram bucket in each language."""


def fit(texts: DataFrame) -> LanguageModels:
    """Trigram models from all rows (text, lang); rows without a language teach nothing.

    The driver gets one number for each language and bucket, whatever the corpus size.
    """
    known = texts.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    counts = known.mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    names = table["lang"].to_numpy()
    languages = sorted(set(names))
    totals = np.full((_BUCKETS, len(languages)), _SMOOTHING)
    totals[table["bucket"].to_numpy(), np.searchsorted(languages, names) if languages else []] += table["n"].to_numpy()
    return LanguageModels(languages, np.log(totals / totals.sum(0)).astype(np.float32))


def _mixtures(likelihoods: np.ndarray, words: np.ndarray, sizes: np.ndarray,
              allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and its log-likelihood.

    ``words`` has the first row in ``likelihoods`` of each text, ``sizes`` the number of
    its words, at least one.
    """
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(_STEPS):
        joint = likelihoods * np.repeat(shares, sizes, 0)
        each = np.maximum(joint.sum(1), 1e-300)
        updated = np.add.reduceat(joint / each[:, None], words) / sizes[:, None]
        change = np.abs(updated - shares).max(initial=0)
        shares = updated
        if change < _STEADY:
            break
    return shares, np.add.reduceat(np.log(each), words)


def _select_languages(found: Trigrams, models: LanguageModels) -> np.ndarray:
    """The proportions of the chosen languages in each text; all zero without a word."""
    chosen = np.zeros((len(found.texts) - 1, len(models.languages)))
    sizes = np.diff(found.texts)
    rows = np.flatnonzero(sizes)
    if not len(rows) or not models.languages:
        return chosen
    words, sizes = found.texts[rows], sizes[rows]
    logs = np.add.reduceat(models.scores[found.buckets], found.words).astype(np.float64)
    likelihoods = np.exp(logs - logs.max(1, keepdims=True))
    full, _ = _mixtures(likelihoods, words, sizes, np.ones((len(rows), len(models.languages))))
    rank = np.argsort(np.argsort(-full, 1, kind="stable"), 1)
    best, left = np.full(len(rows), -np.inf), np.arange(len(rows))
    for n in range(1, len(models.languages) + 1):
        # The words of the texts that may still take one more language.
        own = np.repeat(np.isin(np.arange(len(rows)), left), sizes)
        starts = np.concatenate(([0], np.cumsum(sizes[left])[:-1]))
        shares, total = _mixtures(likelihoods[own], starts, sizes[left], (rank[left] < n).astype(float))
        total -= n * _PENALTY * np.log2(sizes[left] + 1)
        better = total > best[left]
        left = left[better]
        if not len(left):
            break
        best[left] = total[better]
        chosen[rows[left]] = shares[better]
    return chosen


def _predict(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for row, end, found in _chunks(texts):
            predicted, scores, languages = [], [], []
            for text, shares in zip(texts.slice(row, end - row), _select_languages(found, models)):
                # Bytes beyond ASCII may be signs, so a letter has to be seen.
                known = shares.any() and any(c.isalpha() for c in text.as_py())
                order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0] if known else []
                languages.append([{"lang": models.languages[k], "share": float(shares[k])} for k in order])
                predicted.append(models.languages[order[0]] if order else UNKNOWN)
                scores.append(min(1.0, float(shares[order[0]])) if order else 0.0)
            yield pa.RecordBatch.from_arrays(
                [ids.slice(row, end - row), pa.array(predicted, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(languages, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                ["doc_id", "lang_pred", "score", "languages"])


def document_mixtures(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for every document.

    ``languages`` lists the chosen languages with their shares of the words, largest
    first; ``lang_pred`` is the first and ``score`` its share.  A text that is null or has
    no letter is ``und``, with score 0, and so is every text if no language was learned.
    Repeated rows are judged alike.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        partial(_predict, models=models),
        f"doc_id {kind}, lang_pred string, score double, languages array<struct<lang: string, share: double>>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the models never saw: ids whose CRC-32 leaves 2
    when divided by 4.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    models = fit(documents.where(~held_out))
    return document_mixtures(documents, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
