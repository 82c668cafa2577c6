"""Whole-frame figures (totals, bounds, counts of months) next to every row.

A one-row aggregate is attached as scalar subqueries rather than joined:
Spark runs the aggregate once (subqueries over the same plan are merged),
inlines the values into the row expressions and plans no join at all, so
the big side is never shuffled or paired for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row aggregate ``one_row`` appended."""
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
