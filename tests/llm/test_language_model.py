import random

import numpy as np
import pytest

from cartwheel.llm import language_model

SCHEMA = "doc_id long, text string, word long, row string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up sentences whose words follow each other, and a few rare words."""
    pick = random.Random(3)
    cycle = [f"w{i}" for i in range(40)]
    texts = []
    for i in range(300):
        start = pick.randrange(40)
        texts.append(" ".join([*(cycle[(start + k) % 40] for k in range(200)), *(f"x{pick.randrange(3000)}" for _ in range(20))]))
    return spark.createDataFrame([(i, t, i, "r") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return language_model.fit(corpus)


def test_probabilities_add_up_to_one(model):
    places = np.flatnonzero(model.vocabulary.counts)
    around = np.tile([[1, 2, 3, 4]], (len(places), 1))
    total = np.exp(language_model.log_probabilities(model.parameters, around, places)).sum()
    assert total == pytest.approx(1, abs=1e-3)


def test_gradient_step_raises_the_probability(model):
    parameters = language_model.initial_parameters(model.vocabulary)
    squares = [np.ones_like(p) for p in parameters]
    around, words = np.tile([[1, 2, 3, 4], [5, 6, 7, 8]], (50, 1)), np.tile([9, 30], 50)
    before = language_model.log_probabilities(parameters, around, words).mean()
    for _ in range(20):
        language_model.train_step(parameters, squares, around, words)
    assert language_model.log_probabilities(parameters, around, words).mean() > before + 1


def test_order_and_rarity_count(spark, corpus, model):
    counts = {r.word: r.n for r in model.counts.collect()}
    known = set(model.vocabulary.words.view(np.int64).tolist())
    assert len(counts) > len(known) > 40 and max(n for w, n in counts.items() if w not in known) > 1
    ordered = [f"w{i % 40}" for i in range(200)]
    mixed = random.Random(1).sample(ordered, 200)
    by_hash = {}
    for i in range(3000):
        _, hashes, _ = next(language_model.word_hashes(language_model.pa.array([f"x{i}"])))
        by_hash[int(hashes.view(np.int64)[0])] = f"x{i}"
    rare = max((n, by_hash[w]) for w, n in counts.items() if w not in known)[1]
    texts = [" ".join(ordered), " ".join(mixed), f"w1 w2 {rare} w4 w5", "w1 w2 neverseen w4 w5", None, "", " \n"]
    rows = spark.createDataFrame([(None if i == 4 else 7 if i > 4 else i, t, 1, "r") for i, t in enumerate(texts)], SCHEMA)
    found = language_model.score(rows, model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(texts)
    # Well below the entropy of 40 equally frequent words, which is 3.7.
    assert by_id[0].mean_log_likelihood > -2 > -3 > by_id[1].mean_log_likelihood
    assert by_id[2].log_likelihood > by_id[3].log_likelihood
    assert by_id[None].n_words == 0 and by_id[None].mean_log_likelihood is None and by_id[None].log_likelihood == 0


def test_repeated_rows_score_alike(corpus, model):
    rows = language_model.score(corpus.where("doc_id < 5").unionByName(corpus.where("doc_id < 5")), model).collect()
    assert len(rows) == 10 and len({(r.doc_id, round(r.log_likelihood, 6)) for r in rows}) == 5
