"""Near-duplicate vectors against all pairs."""

import numpy as np

from cartwheel.llm import vector_graph


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(1)
    centers = random.normal(size=(60, 16))
    rows = [(i, (centers[i % 60] + random.normal(size=16) * (0.05 if i % 2 else 0.6)).tolist(), i % 2) for i in range(900)]
    rows += [(900, rows[1][1], 1), (901, [2 * x for x in rows[1][1]], 1), (902, rows[1][1], None), (903, None, 1),
             (904, [0.0] * 16, 1), (905, [float("nan")] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_graph.near_duplicate_vectors(vectors)
    links = {r.vec_id: r.n_links for r in found.collect()}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:902]}
    labels = {i: label for i, _, label in rows}
    truth = {i: sum(labels[i] == labels[j] and units[i] @ units[j] >= 0.98 for j in units if j != i) if i in units else 0
             for i in links}
    assert all(links[i] <= truth[i] for i in links) and sum(links.values()) >= 0.95 * sum(truth.values())
    assert vector_graph.audited_recall(vectors, found) >= 0.9


def true_links(units):
    return (units @ units.T >= 0.98).sum(axis=1) - 1


def test_all_links_between_changed_copies_count(spark):
    random = np.random.default_rng(2)
    original = random.normal(size=64)
    original /= np.linalg.norm(original)
    copies = original + random.normal(size=(200, 64)) * 0.0163
    rows = np.concatenate(([original], copies, random.normal(size=(500, 64))))
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vector_graph.near_duplicate_vectors(vectors).collect()}
    expected = true_links(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    assert expected.sum() > 30_000 and found == dict(enumerate(expected))


def test_crowd_is_joined_by_few_links(spark):
    random = np.random.default_rng(3)
    crowd = np.ones(16) + random.normal(size=(1500, 16)) * 0.1
    units = crowd / np.linalg.norm(crowd, axis=1, keepdims=True)
    points = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(units)], "vec_id long, label int, unit array<double>")
    links = vector_graph.similar_vectors(points, 0.98).collect()
    assert true_links(units).sum() > 500_000 and len(links) < 10 * len(units)
    assert {i for link in links for i in link} == set(range(len(units)))
