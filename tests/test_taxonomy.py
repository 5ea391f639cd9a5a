"""Category forest resolution and validation."""

import os

import pytest

from cartwheel.operators import taxonomy as ops
from cartwheel.plans import taxonomy as jobs
from tests import fixtures as fx


def test_roots_and_ancestors(spark):
    tree = fx.tree(spark, fx.TREE_ROWS + fx.TREE_ROWS[:2])
    anc = dict(map(tuple, ops.category_root_ancestors(tree).collect()))
    assert anc == {1: 1, 3: 1, 4: 1, 2: 2, 5: 2}
    assert sorted(r.categoryid for r in ops.root_categories(tree).collect()) == [1, 2]
    assert ops.root_ancestor_count(ops.category_root_ancestors(tree)).first().ancestors == 2


def test_paths(spark):
    paths = {r.categoryid: (r.ancestorid, r.depth, r.path) for r in ops.category_paths(fx.tree(spark)).collect()}
    assert paths[4] == (1, 2, [1, 3, 4])
    assert paths[1] == (1, 0, [1])
    assert paths[5] == (2, 1, [2, 5])


def test_long_chain_resolves(spark):
    rows = [(0, None)] + [(i, i - 1) for i in range(1, 200)]
    paths = {r.categoryid: r for r in ops.category_paths(fx.tree(spark, rows)).collect()}
    assert paths[199].ancestorid == 0 and paths[199].depth == 199
    assert paths[199].path == list(range(200))


@pytest.mark.parametrize("rows,problem", [
    ([(1, None), (6, 99)], {(6, "missing_parent")}),
    ([(1, None), (7, 8), (8, 7), (9, 7)], {(7, "cycle"), (8, "cycle")}),
    ([(1, None), (2, None), (3, 1), (3, 2)], {(3, "conflicting_parent")}),
    ([(1, None), (4, 4)], {(4, "cycle")}),
    ([(1, None), (3, None), (3, 1)], {(3, "conflicting_parent")}),
])
def test_malformed_trees_raise_and_are_listed(spark, rows, problem):
    tree = fx.tree(spark, rows)
    assert {tuple(r) for r in ops.tree_problems(tree).collect()} == problem
    with pytest.raises(ops.CategoryTreeError):
        ops.category_root_ancestors(tree).collect()


def test_clean_tree_has_no_problems(spark):
    assert ops.tree_problems(fx.tree(spark)).count() == 0


def test_overview_counts_null_parent_edges(spark):
    tree = fx.tree(spark, fx.TREE_ROWS + [(1, None), (3, 1)])
    assert tuple(ops.category_overview(tree).first()) == (7, 5, 3, 5)
    assert sorted((r.parentid is None, r.parentid or 0) for r in ops.parent_categories(tree).collect()) == \
        [(False, 1), (False, 2), (False, 3), (True, 0)]
    assert [tuple(r) for r in ops.categories_by_parent(tree).collect()] == [(1, 3), (2, 5), (3, 4)]


def test_exports_write_one_csv_and_refuse_existing_folder(spark, scratch):
    tree = fx.tree(spark)
    out = os.path.join(scratch, "ancestors")
    assert jobs.export_root_ancestors(tree, out) == 2
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    with pytest.raises(Exception):
        jobs.export_root_ancestors(tree, out)
    roots = os.path.join(scratch, "roots")
    assert jobs.export_root_categories(tree, roots) == 2
    assert jobs.export_root_categories(tree, roots) == 2  # replaces earlier output
    assert len([f for f in os.listdir(roots) if f.endswith(".csv")]) == 1


def test_failed_resolution_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "bad")
    with pytest.raises(ops.CategoryTreeError):
        jobs.export_root_ancestors(fx.tree(spark, [(1, None), (6, 99)]), out)
    assert not os.path.exists(out)


def test_category_may_have_several_problems(spark):
    rows = spark.createDataFrame([(1, None), (2, 1), (2, 999)], "categoryid long, parentid long")
    found = {tuple(r) for r in ops.tree_problems(rows).collect()}
    assert found == {(2, "conflicting_parent"), (2, "missing_parent")}
