"""Text quality by weak supervision.

Simple rules look at a text and vote good, bad or nothing.  None is trusted by itself.
How often each is right is estimated by expectation-maximisation from where the rules
agree and disagree over the whole corpus, and these accuracies turn a text's votes
into a probability that it is good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_ROUNDS = 25

# What each rule looks at, and the bounds that mean good and bad: (good, bad).  A value
# up to the first (or from it on, where it is the larger one) votes good, one beyond the
# second votes bad, and the rule abstains in between.
RULES = {
    "symbols_per_word": (0.02, 0.1),
    "repeated_share": (0.1, 0.3),
    "repeated_lines": (0.05, 0.3),
    "capitals_share": (0.15, 0.5),
    "marks_per_word": (0.3, 0.6),
    "sentence_share": (0.03, 0.01),
    "letters_share": (0.9, 0.75),
}


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Windows are sorted by hash, which puts equal ones side by side, so the work for a
    text of n words is that of sorting n numbers.
    """
    n = F.size(words)
    windows = F.transform(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("hash"), i.alias("at")))
    ordered = F.sort_array(windows)
    return F.when(n >= 3, ordered)


def text_measures(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...) of whole texts.

    Words are parted by ASCII white space.  A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    base = documents.select("doc_id", text.alias("text"))
    base = base.select("doc_id", "text", lines.alias("lines"),
                       F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"))
    base = base.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - _count(F.col("text"), _SPACE)).cast("long").alias("word_chars"),
        _count(F.col("text"), _SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), _repeated_words(F.col("words")).alias("windows"))
    same = lambda i, j: F.get("windows", i)["hash"].eqNullSafe(F.get("windows", j)["hash"])
    last = F.size("windows") - 1
    repeated = F.filter("windows", lambda w, i: F.when(i > 0, same(i, i - 1)).otherwise(False)
                        | F.when(i < last, same(i, i + 1)).otherwise(False))
    base = base.withColumn("repeated", F.transform(repeated, lambda w: w["at"]))
    covered = F.array_distinct(F.concat("repeated", F.transform("repeated", lambda i: i + 1),
                                        F.transform("repeated", lambda i: i + 2)))
    return base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"), "n_lines",
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count("text", F.lit(r"\p{L}")).alias("letters"),
        F.regexp_count("text", F.lit(r"[.!?](?=\s|$)")).alias("sentence_ends"),
        F.regexp_count("text", F.lit(r"[\p{P}\p{S}]")).alias("marks"))


def _votes(measures: DataFrame) -> DataFrame:
    """The measures with ``votes``, one of 1 (good), -1 (bad) and 0 for each rule."""
    n = F.greatest("n_words", F.lit(1))
    values = {
        "symbols_per_word": F.col("n_symbols") / n,
        "repeated_share": F.col("n_repeat_words") / n,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals_share": F.col("capitals") / F.greatest("letters", F.lit(1)),
        "marks_per_word": F.col("marks") / n,
        "sentence_share": F.col("sentence_ends") / n,
        "letters_share": F.col("letters") / F.greatest("word_chars", F.lit(1)),
    }
    votes = []
    for rule, (good, bad) in RULES.items():
        value = values[rule]
        is_good, is_bad = (value <= good, value > bad) if good < bad else (value >= good, value < bad)
        votes.append(F.when(is_good, 1).when(is_bad, -1).otherwise(0))
    return measures.withColumn("votes", F.when(F.col("n_words") > 0, F.array(*votes)).otherwise(
        F.array(*[F.lit(0)] * len(votes))))


def _posterior(prior: float, accuracies: list[tuple[float, float]]) -> Column:
    """Probability of good, given votes whose rules are right so often on good and on bad texts."""
    odds = F.log(F.lit(prior / (1 - prior)))
    for k, (on_good, on_bad) in enumerate(accuracies):
        odds = odds + F.when(F.get("votes", F.lit(k)) == 1, F.log(F.lit(on_good / (1 - on_bad)))).when(
            F.get("votes", F.lit(k)) == -1, F.log(F.lit((1 - on_good) / on_bad))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_accuracies(votes: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts and, for each rule, how often its votes are right on good and bad ones.

    ``votes`` has a column of that name.  Texts count by pattern of votes, of which
    there are at most three to the number of rules, so each round is a small
    aggregation.  Rules start as mostly right, which settles which side is good.
    Rules that never vote keep their start.
    """
    patterns = cut_lineage(votes.groupBy("votes").agg(F.count("*").alias("n")))
    n_rules = len(RULES)
    prior, accuracies = 0.7, [(0.9, 0.7)] * n_rules
    for _ in range(_ROUNDS):
        weighed = patterns.select("votes", (F.col("n") * _posterior(prior, accuracies)).alias("good"), "n")
        weighed = weighed.withColumn("bad", F.col("n") - F.col("good"))
        sums = [F.sum("good").alias("good"), F.sum("bad").alias("bad")]
        for k in range(n_rules):
            for side in ("good", "bad"):
                for vote in (1, -1):
                    sums.append(F.sum(F.when(F.get("votes", F.lit(k)) == vote, F.col(side)).otherwise(0.0)))
        good, bad, *counts = [x or 0.0 for x in weighed.agg(*sums).first()]
        if not good + bad:
            break
        new = []
        for k in range(n_rules):
            good_up, good_down, bad_up, bad_down = counts[4 * k:4 * k + 4]
            # A few imagined votes keep rules that seldom vote near their start.
            new.append((min(0.999, (good_up + 9) / (good_up + good_down + 10)),
                        min(0.999, (bad_down + 7) / (bad_up + bad_down + 10))))
        new_prior = min(0.99, max(0.01, good / (good + bad)))
        moved = max(abs(a - b) for x, y in zip([(prior, 0), *accuracies], [(new_prior, 0), *new]) for a, b in zip(x, y))
        prior, accuracies = new_prior, new
        if moved < 1e-4:
            break
    return prior, accuracies


def text_quality(documents: DataFrame) -> DataFrame:
    """Every document's measures, base check, probability of being good, and verdict.

    Texts of fewer than 50 words, and those more than half of whose words stand in
    repeated three-word windows, fail the base check and are not kept.  Others are
    kept from a probability of one half on.  Empty and null texts fail.
    """
    voted = cut_lineage(_votes(text_measures(documents)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    prior, accuracies = estimate_accuracies(voted)
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (_posterior(prior, accuracies) >= 0.5)).alias("kept"),
        _posterior(prior, accuracies).alias("p_good"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    return text_quality(spark.read.parquet(table_path(tables_dir, "documents")))
