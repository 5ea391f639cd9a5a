"""The category forest: profiles, validation and resolution to roots.

Resolution walks every category up to its root by pointer jumping: each round
joins the table of (category, current ancestor) with itself, so the distance
covered doubles and a chain of length d needs about log2(d) + 1 rounds, each
a distributed join.  Rounds are checkpointed to the shared folder, which cuts
the lineage and lets a lost executor's work be reread instead of recomputed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import cut_lineage

CONFLICTING_PARENT = "conflicting_parent"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"


class CategoryTreeError(ValueError):
    """The category forest does not resolve to roots."""


def distinct_edges(tree: DataFrame) -> DataFrame:
    return tree.select("categoryid", "parentid").distinct()


def root_categories(tree: DataFrame) -> DataFrame:
    """Distinct categories having a row with a null parent."""
    return tree.where(F.col("parentid").isNull()).select("categoryid").distinct()


def parent_categories(tree: DataFrame) -> DataFrame:
    """Distinct parent ids, null included."""
    return tree.select("parentid").distinct()


def categories_by_parent(tree: DataFrame) -> DataFrame:
    """Distinct non-root edges ordered by parent, then category."""
    return (tree.where(F.col("parentid").isNotNull()).select("parentid", "categoryid").distinct()
            .orderBy("parentid", "categoryid"))


def category_overview(tree: DataFrame) -> DataFrame:
    """Rows, distinct categories, null-parent rows and distinct edges (a null
    parent counts as a value).  Grouping by the edge first gives the edge count
    and shrinks the rest."""
    edges = tree.groupBy("categoryid", "parentid").agg(F.count(F.lit(1)).alias("n"))
    return edges.agg(
        F.sum("n").cast("bigint").alias("category_rows"),
        F.count_distinct("categoryid").alias("categories"),
        F.sum(F.when(F.col("parentid").isNull(), F.col("n")).otherwise(F.lit(0))).cast("bigint")
        .alias("root_rows"),
        F.count(F.lit(1)).alias("distinct_edges"),
    )


def _successors(tree: DataFrame) -> DataFrame:
    """One row per category: ``next`` is its only parent, or null when the walk
    stops there (a root, several different parents, or a parent that is no
    category).  ``stop`` records why the walk stops, if it does."""
    edges = distinct_edges(tree)
    per_category = edges.groupBy("categoryid").agg(
        F.count(F.lit(1)).alias("_parents"), F.first("parentid", ignorenulls=True).alias("_parent"))
    known = edges.select(F.col("categoryid").alias("_parent")).distinct() \
        .withColumn("_known", F.lit(True))
    nodes = per_category.join(known, "_parent", "left")
    stop = (F.when(F.col("_parents") > 1, F.lit(CONFLICTING_PARENT))
            .when(F.col("_parent").isNull(), F.lit("root"))
            .when(F.col("_known").isNull(), F.lit(MISSING_PARENT)))
    return nodes.select("categoryid", F.when(stop.isNull(), F.col("_parent")).alias("next"),
                        stop.alias("stop"))


@dataclass
class _Walk:
    state: DataFrame   # categoryid, ancestor, done[, depth, below]
    rows: int


def _walk_up(successors: DataFrame, with_paths: bool = False) -> _Walk:
    """Follow ``next`` from every category by pointer jumping.

    ``ancestor`` ends as the first category where the walk stops, with
    ``done`` true, or, for categories on or leading into a loop, as some
    category on the loop with ``done`` false.  With ``with_paths``, ``depth``
    counts the steps taken and ``below`` lists the categories passed, from just
    under ``ancestor`` down to the category itself."""
    done = F.col("next").isNull()
    cols = [F.col("categoryid"), F.coalesce(F.col("next"), F.col("categoryid")).alias("ancestor"),
            done.alias("done")]
    if with_paths:
        cols += [F.when(done, F.lit(0)).otherwise(F.lit(1)).alias("depth"),
                 F.when(done, F.array().cast("array<bigint>"))
                 .otherwise(F.array(F.col("categoryid"))).alias("below")]
    state = cut_lineage(successors.select(*cols))
    rows = state.count()
    rounds = max(1, math.ceil(math.log2(max(rows, 2)))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("categoryid").alias("ancestor"),
                           F.col("ancestor").alias("_ancestor"), F.col("done").alias("_done"),
                           *([F.col("depth").alias("_depth"), F.col("below").alias("_below")]
                             if with_paths else []))
        moved = state.join(hop, "ancestor", "left")
        keep = F.col("done")
        new_cols = [F.col("categoryid"),
                    F.when(keep, F.col("ancestor")).otherwise(F.col("_ancestor")).alias("ancestor"),
                    F.when(keep, F.col("done")).otherwise(F.col("_done")).alias("done")]
        if with_paths:
            new_cols += [
                F.when(keep, F.col("depth")).otherwise(F.col("depth") + F.col("_depth")).alias("depth"),
                F.when(keep, F.col("below")).otherwise(F.concat(F.col("_below"), F.col("below")))
                .alias("below")]
        state = cut_lineage(moved.select(*new_cols))
    return _Walk(state, rows)


def tree_problems(tree: DataFrame) -> DataFrame:
    """(categoryid, problem) for every reason the forest fails to resolve:
    conflicting_parent, missing_parent and cycle.  Empty for a clean forest."""
    succ = cut_lineage(_successors(tree))
    conflicting = succ.where(F.col("stop") == F.lit(CONFLICTING_PARENT))
    # Each of a category's parents counts, so one with several may also miss some.
    edges = distinct_edges(tree).where(F.col("parentid").isNotNull())
    known = tree.select(F.col("categoryid").alias("parentid")).distinct()
    missing = edges.join(known, "parentid", "left_anti")
    flagged = conflicting.select("categoryid", F.lit(CONFLICTING_PARENT).alias("problem")).unionByName(
        missing.select("categoryid", F.lit(MISSING_PARENT).alias("problem")).distinct())
    walk = _walk_up(succ)
    # After at least as many steps as there are categories, a walk that never
    # stopped stands on a loop, and every loop member is reached this way.
    on_loop = (walk.state.where(~F.col("done")).select(F.col("ancestor").alias("categoryid"))
               .distinct().withColumn("problem", F.lit(CYCLE)))
    return flagged.unionByName(on_loop)


def _require_clean(tree: DataFrame) -> DataFrame:
    succ = cut_lineage(_successors(tree))
    bad = succ.where(F.col("stop").isin(CONFLICTING_PARENT, MISSING_PARENT))
    sample = bad.limit(5).collect()
    if sample:
        listed = ", ".join(f"{r.categoryid} ({r.stop})" for r in sample)
        raise CategoryTreeError(f"category tree does not resolve: {listed}")
    return succ


def _resolve(tree: DataFrame, with_paths: bool) -> DataFrame:
    walk = _walk_up(_require_clean(tree), with_paths=with_paths)
    looping = walk.state.where(~F.col("done")).limit(5).collect()
    if looping:
        listed = ", ".join(str(r.categoryid) for r in looping)
        raise CategoryTreeError(f"category tree has a cycle through or above: {listed}")
    return walk.state


def category_root_ancestors(tree: DataFrame) -> DataFrame:
    """(categoryid, ancestorid) for every distinct category; a root is its own
    ancestor.  Raises CategoryTreeError when a parent is missing, a category
    has two parents or a chain loops.  The result is checkpointed."""
    state = _resolve(tree, with_paths=False)
    return state.select("categoryid", F.col("ancestor").alias("ancestorid"))


def category_paths(tree: DataFrame) -> DataFrame:
    """Per category: its root, its depth below the root and the ids from the
    root down to itself."""
    state = _resolve(tree, with_paths=True)
    return state.select("categoryid", F.col("ancestor").alias("ancestorid"),
                        F.col("depth").cast("int").alias("depth"),
                        F.concat(F.array(F.col("ancestor")), F.col("below")).alias("path"))


def root_ancestor_count(ancestors: DataFrame) -> DataFrame:
    return ancestors.agg(F.count_distinct("ancestorid").alias("ancestors"))
