"""A quick look at the first rows of any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first n rows by ``order_by`` (a per-task top-n and one merge), or
    any n rows when no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
