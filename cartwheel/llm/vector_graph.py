"""Near-duplicate vectors by search in a flat neighbour graph.

Vectors of one label are cut into overlapping shards around sampled pivots, each vector
going to its nearest few.  Every shard builds a graph whose neighbour lists are pruned
so that short ways lead everywhere, and a vector's lists from all its shards are joined.
A greedy search from the shard's medoid then finds each vector's surroundings, and goes
on through the graph for as long as it meets vectors within the wanted similarity.
A crowd of similar vectors that no pivots part is cut into blocks instead, and every
block is compared with every other in a task of its own.

The pruned lists lead to every vector of a group, but not along every link.  So both
only say which vectors belong together, in a few links for each; all links are then
counted by comparing each group's vectors with each other, in double precision and
block by block.

Vectors of one direction count as one, so copies are never compared with each other.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.session import cut_lineage
from cartwheel.sources.tables import table_path

SHARD_ROWS = 800
_PIVOTS, _OVERLAP = 32, 3
_DEGREE, _BEAM, _CANDIDATES = 16, 12, 48
_CHUNK_ROWS = 5000
#: Groups are compared in blocks of about this many vectors; small groups share a task up to as many.
_BLOCK_ROWS = 500
#: Pivots at least this similar stand for the same crowd.
_SAME_CROWD = 0.85


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit) of the vectors that can link at all."""
    usable = F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x)))
    rows = rows.withColumn("largest", largest).where("largest > 0")
    rows = rows.withColumn("scaled", F.transform("embedding", lambda x: x / F.col("largest")))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return rows.withColumn("norm", norm).select("vec_id", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))


def _nearest_pivots(points: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
    if points.empty or pivots.empty:
        return pd.DataFrame({"vec_id": [], "shard": [], "pivot": []})
    pivots = pivots.sort_values("vec_id", ignore_index=True)
    x = np.stack(pivots.unit)
    apart: list[int] = []
    for i in range(len(x)):
        if not apart or (x[apart] @ x[i]).max() < _SAME_CROWD:
            apart.append(i)
    pivots, close = pivots.iloc[apart], np.stack(points.unit) @ x[apart].T
    nearest = np.argsort(-close, axis=1, kind="stable")[:, :min(_OVERLAP, -(-len(apart) // 2))]
    return pd.DataFrame({"vec_id": np.repeat(points.vec_id.to_numpy(), nearest.shape[1]), "shard": points.shard.iloc[0],
                         "pivot": pivots.vec_id.to_numpy()[nearest.ravel()]})


def shards(points: DataFrame) -> DataFrame:
    """(shard, vec_id, n): overlapping shards of ``n`` vectors, ``SHARD_ROWS`` or fewer but for crowds.

    A shard that is too large is cut around about ``_PIVOTS`` of its own vectors, as
    often as needed.  Pivots keep apart from each other, so a crowd of similar vectors
    stays in one shard of any size, which has to be compared in blocks.
    """
    members = points.select(F.xxhash64("label").alias("shard"), "vec_id", F.lit(None).cast("long").alias("before"))
    done = None
    while True:
        sizes = members.groupBy("shard").agg(F.count("*").alias("n"))
        sized = cut_lineage(members.join(sizes, "shard"))
        is_done = (F.col("n") <= SHARD_ROWS) | (F.coalesce(F.col("n") / F.col("before"), F.lit(0.0)) > 0.8)
        small = sized.where(is_done).select("shard", "vec_id", "n")
        done = small if done is None else done.unionByName(small)
        large = sized.where(~is_done)
        if large.isEmpty():
            return done
        draw = F.pmod(F.xxhash64("shard", "vec_id"), F.lit(1 << 30)) / float(1 << 30)
        chunks = F.ceil(F.col("n") / _CHUNK_ROWS)
        rows = large.join(points.select("vec_id", "unit"), "vec_id")
        pivots = rows.where(draw * F.col("n") < _PIVOTS).select(
            "vec_id", "shard", "unit", F.explode(F.sequence(F.lit(0), chunks - 1))).toDF(
                "vec_id", "shard", "unit", "chunk")
        rows = rows.select("vec_id", "shard", "unit", F.pmod(F.xxhash64("vec_id"), chunks).alias("chunk"))
        cut = rows.groupBy("shard", "chunk").cogroup(pivots.groupBy("shard", "chunk")).applyInPandas(
            _nearest_pivots, "vec_id long, shard long, pivot long")
        before = sizes.withColumnsRenamed({"n": "before"})
        members = cut.join(before, "shard").select(F.xxhash64("shard", "pivot").alias("shard"), "vec_id", "before")


def _prune(x: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
    """At most ``_DEGREE`` of each vector's candidates (-1: none), none much closer to a chosen one."""
    rows = np.arange(len(x))[:, None]
    absent = (candidates < 0) | (candidates == rows)
    far = np.where(absent, np.inf, 1 - np.einsum("nd,ncd->nc", x, x[candidates]))
    chosen = np.full((len(x), _DEGREE), -1)
    for k in range(_DEGREE):
        best = np.argmin(far, axis=1)
        found = np.isfinite(far[rows[:, 0], best])
        if not found.any():
            break
        node = candidates[rows[:, 0], best]
        chosen[found, k] = node[found]
        between = 1 - np.einsum("nd,ncd->nc", x[node], x[candidates])
        far[(alpha * between <= far) | (candidates == node[:, None])] = np.inf
    return chosen


def _search(x: np.ndarray, queries: np.ndarray, graph: np.ndarray, start: int, radius: float) -> np.ndarray:
    """Similarity of each query (row) to the vectors it met on its way through the graph; -2: not met.

    A search starts from the medoid and, as the query is in the graph itself, from there.
    It first expands the nearest vector it has not expanded, until ``_BEAM``
    nearer ones are known.  Then it expands all it met within the radius, and what it
    meets there in turn.
    """
    met = np.full((len(queries), len(x)), -2.0, np.float32)
    met[:, start] = x[queries] @ x[start]
    met[np.arange(len(queries)), queries] = 1
    unexpanded = met.copy()

    def meet(row: np.ndarray, node: np.ndarray) -> None:
        new = np.zeros(met.shape, bool)
        neighbours = graph[node]
        at, column = np.nonzero(neighbours >= 0)
        new[row[at], neighbours[at, column]] = True
        row, to = np.nonzero(new & (met == -2))
        met[row, to] = unexpanded[row, to] = np.einsum("nd,nd->n", x[queries[row]], x[to])

    active = np.arange(len(queries))
    while len(active):
        best = np.argmax(unexpanded[active], axis=1)
        value = unexpanded[active, best]
        go = (value > -2) & ((met[active] > value[:, None]).sum(axis=1) < _BEAM)
        active, best = active[go], best[go]
        unexpanded[active, best] = -2
        meet(active, best)
    while True:
        row, node = np.nonzero(unexpanded >= radius)
        if not len(row):
            return met
        unexpanded[row, node] = -2
        meet(row, node)


def _query_chunks(n: int) -> list[np.ndarray]:
    """Rows in runs whose similarities to all ``n`` vectors take a few megabytes."""
    return np.array_split(np.arange(n), -(-n * n // 250_000))


def _medoid(x: np.ndarray) -> int:
    return int(np.argmax(x @ x.mean(axis=0)))


def _build(points: pd.DataFrame) -> pd.DataFrame:
    """The neighbour lists of one shard: (vec_id, neighbours)."""
    points = points.sort_values("vec_id", ignore_index=True)
    x, n = np.stack(points.unit).astype(np.float32), len(points)
    graph = np.random.default_rng(5).integers(0, n, (n, _DEGREE))
    for alpha in (1.0, 1.2):
        found = []
        for queries in _query_chunks(n):
            met = _search(x, queries, graph, _medoid(x), 2.0)
            best = np.argpartition(-met, min(_CANDIDATES, n - 1), axis=1)[:, :_CANDIDATES]
            found.append(np.where(np.take_along_axis(met, best, axis=1) > -2, best, -1))
        found = np.concatenate(found)
        graph = _prune(x, np.concatenate((found, graph), axis=1), alpha)
        source, place = np.nonzero(graph >= 0)
        target = graph[source, place]
        order = np.lexsort((-np.einsum("nd,nd->n", x[source], x[target]), target))
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, _CANDIDATES), -1)
        kept = rank < _CANDIDATES
        back[target[kept], rank[kept]] = source[kept]
        graph = _prune(x, np.concatenate((graph, back), axis=1), alpha)
    ids = points.vec_id.to_numpy()
    return pd.DataFrame({"vec_id": ids, "neighbours": [ids[g[g >= 0]] for g in graph]})


def _few_links(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links (src, dst) enough to join all vectors that the symmetric matrix joins."""
    left, pairs = np.ones(len(ids), bool), [np.zeros((2, 0), np.int64)]
    for root in range(len(ids)):
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            node = waiting.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            waiting += new.tolist()
            pairs.append(np.stack((np.full(len(new), node), new)))
    source, target = np.concatenate(pairs, axis=1)
    return pd.DataFrame({"src": ids[source], "dst": ids[target]})


def _links(points: pd.DataFrame, lists: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Verified links that join what searches in one shard's part of the joined graph find."""
    if points.empty:
        return pd.DataFrame({"src": [], "dst": []})
    points = points.sort_values("vec_id", ignore_index=True)
    exact, ids = np.stack(points.unit), points.vec_id.to_numpy()
    source = np.repeat(np.searchsorted(ids, lists.vec_id.to_numpy()), lists.neighbours.map(len).to_numpy())
    target = np.concatenate([*lists.neighbours, np.zeros(0, np.int64)]).astype(np.int64)
    place = np.minimum(np.searchsorted(ids, target), len(ids) - 1)
    inside = ids[place] == target
    source, place = source[inside], place[inside]
    order = np.argsort(source, kind="stable")
    source, place = source[order], place[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    graph = np.full((len(ids), int(rank.max(initial=0)) + 1), -1)
    graph[source, rank] = place
    x = exact.astype(np.float32)
    linked = np.zeros((len(x), len(x)), bool)
    for queries in _query_chunks(len(x)):
        a, b = np.nonzero(_search(x, queries, graph, _medoid(x), threshold - 1e-4) >= threshold - 1e-4)
        a = queries[a]
        linked[a, b] = np.einsum("nd,nd->n", exact[a], exact[b]) >= threshold
    return _few_links(ids, linked | linked.T)


def _links_of_blocks(points: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links that join all similar vectors of a pair of blocks."""
    units = np.stack(points.unit)
    return _few_links(points.vec_id.to_numpy(), units @ units.T >= threshold)


def _paired_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """Each row once for every block of its group, with the pair of blocks (low, high) to compare."""
    rows = rows.withColumn("blocks", blocks.cast("long"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def similar_vectors(points: DataFrame, threshold: float) -> DataFrame:
    """Links (src, dst) between the points (vec_id, label, unit): enough to join each group, fewer than all."""
    members = cut_lineage(shards(points))
    placed = members.join(points.select("vec_id", "unit"), "vec_id")
    crowds = _paired_blocks(placed.where(F.col("n") > SHARD_ROWS), F.ceil(F.col("n") / _BLOCK_ROWS))
    in_crowds = crowds.groupBy("shard", "low", "high").applyInPandas(
        partial(_links_of_blocks, threshold=threshold), "src long, dst long")
    members, placed = (rows.where(F.col("n") <= SHARD_ROWS).drop("n") for rows in (members, placed))
    built = placed.groupBy("shard").applyInPandas(_build, "vec_id long, neighbours array<long>")
    joined = built.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    lists = members.join(joined, "vec_id").toDF("vec_id", "shard", "neighbours")
    in_shards = placed.groupBy("shard").cogroup(lists.groupBy("shard")).applyInPandas(
        partial(_links, threshold=threshold), "src long, dst long")
    return in_shards.unionByName(in_crowds).distinct()


def _count_links(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """How many vectors of the other block, or of the only one, each vector links with in its group."""
    found = []
    for _, group in rows.groupby("component"):
        units, block = np.stack(group.unit), group.block.to_numpy()
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if group.low.iloc[0] != group.high.iloc[0]:
            linked &= block[:, None] != block
        found.append(pd.DataFrame({"vec_id": group.vec_id, "others": linked @ group.copies.to_numpy()}))
    return pd.concat(found)


def links_in_groups(points: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, others): the number of vectors that each point of the groups (vec_id, component) links with."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    rows = points.select("vec_id", "unit", "copies").join(groups, "vec_id").join(sizes, "component")
    tasks = 1 + groups.count() // _BLOCK_ROWS
    task = F.when(F.col("n") > _BLOCK_ROWS, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks)))
    rows = _paired_blocks(rows.withColumn("task", task), F.ceil(F.col("n") / _BLOCK_ROWS)).drop("n")
    counted = rows.groupBy("task", "low", "high").applyInPandas(
        partial(_count_links, threshold=threshold), "vec_id long, others long")
    return counted.groupBy("vec_id").agg(F.sum("others").alias("others"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector.

    Vectors of equal label link at a cosine of ``threshold`` or more.  Vectors without
    a label and those that are null, zero or hold anything but finite numbers link with
    nothing.  ``component_id`` is the smallest vec_id that links lead to, and that
    vector is the one kept.  ``vec_id`` must be unique.
    """
    units = cut_lineage(_unit_vectors(vectors).withColumn("direction", F.col("unit").cast("array<float>")))
    points = cut_lineage(units.groupBy("label", "direction").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.min_by("unit", "vec_id").alias("unit")))
    links = cut_lineage(similar_vectors(points, threshold))
    groups = cut_lineage(connected_components(links).withColumnsRenamed({"node": "vec_id"}))
    others = links_in_groups(points, groups, threshold)
    points = points.join(others, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "direction", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    found = units.select("vec_id", "label", "direction").join(points, ["label", "direction"]).drop("label", "direction")
    rows = vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _count_similar(queries: pd.DataFrame, points: pd.DataFrame, threshold: float) -> pd.DataFrame:
    if queries.empty or points.empty:
        return pd.DataFrame({"vec_id": [], "n": []})
    close = np.stack(queries.unit) @ np.stack(points.unit).T >= threshold
    same = queries.vec_id.to_numpy()[:, None] == points.vec_id.to_numpy()
    return pd.DataFrame({"vec_id": queries.vec_id, "n": (close & ~same).sum(axis=1)})


def audited_recall(vectors: DataFrame, found: DataFrame, threshold: float = 0.98) -> float:
    """The share of true links found, for the vectors whose id is divisible by 100.

    They are compared with all vectors, block by block.  Without links it is 1.
    """
    units = _unit_vectors(vectors)
    sizes = units.groupBy("label").agg(F.ceil(F.count("*") / _CHUNK_ROWS).alias("blocks"))
    units = cut_lineage(units.join(sizes, "label"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    queries = units.where("vec_id % 100 = 0").select("vec_id", "label", "unit", block.alias("part"),
                                                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    parts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part")
    points = units.select("vec_id", "label", "unit", block, parts).toDF("vec_id", "label", "unit", "block", "part")
    keys = ["label", "part", "block"]
    truth = queries.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInPandas(
        partial(_count_similar, threshold=threshold), "vec_id long, n long")
    truth = truth.groupBy("vec_id").agg(F.sum("n").alias("n"))
    row = truth.join(found, "vec_id").agg(F.sum("n").alias("n"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return row.found / row.n if row.n else 1.0


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, with the audited recall of their links."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    found = cut_lineage(near_duplicate_vectors(vectors))
    return found.withColumn("recall", F.lit(audited_recall(vectors, found)))
