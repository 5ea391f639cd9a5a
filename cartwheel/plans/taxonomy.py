"""Category forest jobs over ``category_tree``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel import schemas
from cartwheel.operators import taxonomy as ops
from cartwheel.session import fresh_dir
from cartwheel.sources.csv_io import export_single_csv, read_csv_typed
from cartwheel.sources.tables import read_category_tree

log = logging.getLogger(__name__)


def export_root_categories(tree: DataFrame, path: str) -> int:
    """Write the root categories as one CSV file into ``path``, replacing
    earlier output, and return how many there are."""
    roots = ops.root_categories(tree).orderBy("categoryid")
    export_single_csv(roots, path, mode="overwrite")
    count = tree.sparkSession.read.csv(path, header=True).count()
    log.info("root categories: %d", count)
    return count


def export_root_ancestors(tree: DataFrame, path: str) -> int:
    """Resolve every category to its root, write the result as one CSV file
    into the new folder ``path`` (failing if it exists) and return the number
    of distinct roots.  Raises CategoryTreeError, writing nothing, when the
    forest does not resolve."""
    ancestors = ops.category_root_ancestors(tree)
    export_single_csv(ancestors.orderBy("categoryid"), path, mode="errorifexists")
    count = ops.root_ancestor_count(ancestors).first().ancestors
    log.info("distinct root ancestors: %d", count)
    return count


def root_categories(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Categories without a parent, exported as one CSV file and read back."""
    path = out_dir or fresh_dir(spark, "root_categories")
    export_root_categories(read_category_tree(spark, tables_dir), path)
    return read_csv_typed(spark, path, StructType([schemas.CATEGORY_TREE["categoryid"]]), null_value="")


def category_root_ancestors(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Root ancestor of every category, exported as one CSV file and read back."""
    path = out_dir or fresh_dir(spark, "category_root_ancestors")
    export_root_ancestors(read_category_tree(spark, tables_dir), path)
    return read_csv_typed(spark, path, schemas.ANCESTORS, null_value="")


def root_ancestor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct roots the forest resolves to."""
    return ops.root_ancestor_count(ops.category_root_ancestors(read_category_tree(spark, tables_dir)))


def category_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct categories, root rows and distinct edges of the tree."""
    return ops.category_overview(read_category_tree(spark, tables_dir))


def categories_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child categories grouped (ordered) by their parent."""
    return ops.categories_by_parent(read_category_tree(spark, tables_dir))


def parent_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parent ids, null included."""
    return ops.parent_categories(read_category_tree(spark, tables_dir))


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's root, depth and path of ids from the root."""
    return ops.category_paths(read_category_tree(spark, tables_dir))


def category_tree_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that keep the forest from resolving, with the problem."""
    return ops.tree_problems(read_category_tree(spark, tables_dir)).select(
        F.col("categoryid").cast("bigint"), F.col("problem"))


# Reference SQL (DuckDB) for the exact jobs above.

_EDGES_SQL = "(SELECT DISTINCT categoryid, parentid FROM category_tree)"

CATEGORY_ROOT_ANCESTORS_SQL = f"""
WITH RECURSIVE walk(categoryid, current, parent) AS (
  SELECT categoryid, categoryid, parentid FROM {_EDGES_SQL}
  UNION ALL
  SELECT w.categoryid, e.categoryid, e.parentid FROM walk w JOIN {_EDGES_SQL} e ON e.categoryid = w.parent)
SELECT categoryid, current AS ancestorid FROM walk WHERE parent IS NULL
"""

ROOT_CATEGORIES_SQL = "SELECT DISTINCT categoryid FROM category_tree WHERE parentid IS NULL"

ROOT_ANCESTOR_COUNT_SQL = f"SELECT COUNT(DISTINCT ancestorid) AS ancestors FROM ({CATEGORY_ROOT_ANCESTORS_SQL})"

CATEGORY_OVERVIEW_SQL = f"""
SELECT COUNT(*) AS category_rows, COUNT(DISTINCT categoryid) AS categories,
       COUNT(CASE WHEN parentid IS NULL THEN 1 END) AS root_rows,
       (SELECT COUNT(*) FROM {_EDGES_SQL}) AS distinct_edges
FROM category_tree
"""

CATEGORIES_BY_PARENT_SQL = """
SELECT DISTINCT parentid, categoryid FROM category_tree WHERE parentid IS NOT NULL ORDER BY 1, 2
"""

PARENT_CATEGORIES_SQL = "SELECT DISTINCT parentid FROM category_tree"

CATEGORY_PATHS_SQL = f"""
WITH RECURSIVE walk(categoryid, current, parent, depth, path) AS (
  SELECT categoryid, categoryid, parentid, 0, [categoryid] FROM {_EDGES_SQL}
  UNION ALL
  SELECT w.categoryid, e.categoryid, e.parentid, w.depth + 1, LIST_PREPEND(e.categoryid, w.path)
  FROM walk w JOIN {_EDGES_SQL} e ON e.categoryid = w.parent)
SELECT categoryid, current AS ancestorid, CAST(depth AS INTEGER) AS depth, path
FROM walk WHERE parent IS NULL
"""

# A walk continues only through categories with exactly one distinct parent;
# set semantics (UNION) make the recursion stop on loops.
CATEGORY_TREE_VALIDATION_SQL = f"""
WITH RECURSIVE per AS (
  SELECT categoryid, COUNT(*) AS parents, MAX(parentid) AS parentid FROM {_EDGES_SQL} GROUP BY categoryid),
step AS (SELECT categoryid, parentid FROM per WHERE parents = 1 AND parentid IS NOT NULL),
reach(start, current) AS (
  SELECT categoryid, parentid FROM step
  UNION
  SELECT r.start, s.parentid FROM reach r JOIN step s ON s.categoryid = r.current)
SELECT categoryid, 'conflicting_parent' AS problem FROM per WHERE parents > 1
UNION ALL
SELECT DISTINCT categoryid, 'missing_parent' FROM {_EDGES_SQL}
WHERE parentid IS NOT NULL AND parentid NOT IN (SELECT categoryid FROM category_tree)
UNION ALL
SELECT DISTINCT start, 'cycle' FROM reach WHERE start = current
"""
