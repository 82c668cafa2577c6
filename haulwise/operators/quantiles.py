"""Exact order statistics at scale: cumulative counts, quantiles and ranks.

The building block is :func:`cumulative_counts`. Rows are first reduced to
value counts per group, then range-partitioned on (group, value) so that
even a group holding a third of all rows is spread over many tasks. Each
task computes running counts inside its slice; the slice totals per group
(at most one row per partition and group) give the offset of every slice.
No window ever holds a whole large group, and nothing is collected.

Quantiles use linear interpolation between order statistics at position
``(n - 1) * q``, the convention of NumPy and pandas.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.operators.scalars import attach_scalars
from haulwise.session import computed_once


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null group is a group).

    Without keys, ``right`` is a whole-frame aggregate (exactly one row); its
    values are attached as scalar subqueries instead of a join.
    """
    if not keys:
        return attach_scalars(left, right)
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys..., value, c) for non-null values; partial aggregation before the shuffle."""
    return df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def slice_boundaries(local: DataFrame, keys: Sequence[str], fields: dict[str, Column]) -> DataFrame:
    """Per slice (``_pid``), the first and last key of the slice with ``fields`` of that key there.

    ``local`` is range-partitioned on (keys, ...) with the slice number in
    ``_pid``; ``fields`` must be constant for a (slice, key). Only these keys
    can continue in a neighbouring slice: a key found in two slices is the
    last key of the first and the first key of the second. The result has at
    most two rows per slice, a bound set by the slice count, not by the data,
    which makes it safe to broadcast. Keys come back in a struct column ``k``
    (a constant when there are no keys).
    """
    k = F.struct(*keys) if keys else F.struct(F.lit(0).alias("_all"))
    entry = F.struct(k.alias("k"), *[c.alias(name) for name, c in fields.items()])
    ends = local.groupBy("_pid").agg(F.min_by(entry, k).alias("lo"), F.max_by(entry, k).alias("hi"))
    both = ends.select("_pid", F.explode(F.array("lo", "hi")).alias("e")).select("_pid", "e.*")
    return both.dropDuplicates(["_pid", "k"])


def _attach_boundaries(local: DataFrame, bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join the (at most two per slice) boundary rows onto every row by slice and key."""
    b = bounds.select(F.col("_pid").alias("_b_pid"), *[F.col("k")[c].alias(f"_b_{c}") for c in keys],
                      *[c for c in bounds.columns if c not in ("_pid", "k")])
    cond = reduce(lambda a, c: a & local[c].eqNullSafe(b[f"_b_{c}"]), keys, local["_pid"] == b["_b_pid"])
    return local.join(F.broadcast(b), cond, "left").drop("_b_pid", *[f"_b_{c}" for c in keys])


def cumulative_counts(counts: DataFrame, keys: Sequence[str], value: str, count: str = "c",
                      partitions: int | None = None) -> DataFrame:
    """Add ``cum`` (rows with value <= this value in the group) and ``n`` (group size).

    ``counts`` holds one row per (keys, value) with a row count. The result
    keeps those rows. Ordering is by ``value`` ascending within the group.

    The rows are range-partitioned on (keys, value), so a group holding a
    third of all rows is spread over many slices. Running sums are taken
    inside each slice; a group that continues across slices gets its offset
    and total from the slice boundary table (see ``slice_boundaries``), and
    every other group is whole in its slice.
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(parts, *keys, value).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *keys).orderBy(value)
    local = computed_once(ranged.select(
        "*", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_t")))
    bounds = slice_boundaries(local, keys, {"_bt": F.col("_t")})
    by_key = Window.partitionBy("k").orderBy("_pid")
    bounds = bounds.select("_pid", "k",
                           F.coalesce(F.sum("_bt").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                                      F.lit(0)).alias("_off"),
                           F.sum("_bt").over(Window.partitionBy("k")).alias("_n"))
    joined = _attach_boundaries(local, bounds, keys)
    return joined.select(*counts.columns, (F.coalesce("_off", F.lit(0)) + F.col("_cum")).alias("cum"),
                         F.coalesce("_n", "_t").alias("n"))


def _order_stat(i: Column, value: str) -> Column:
    """The value at 0-based order position ``i``: the smallest value whose cum exceeds i."""
    return F.min(F.when(F.col("cum") > i, F.col(value)))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float],
                    partitions: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    ``probs`` maps output column names to probabilities. Groups whose values
    are all null are absent. Returns (keys..., n, <names>...).
    """
    cc = cumulative_counts(value_counts(df, keys, value), keys, value, partitions=partitions)
    aggs = [F.first("n").alias("n")]
    for name, q in probs.items():
        pos = (F.col("n") - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [_order_stat(lo, value).alias(f"_{name}_lo"), _order_stat(hi, value).alias(f"_{name}_hi"),
                 F.first(pos - lo).alias(f"_{name}_f")]
    grouped = cc.groupBy(*keys).agg(*aggs) if keys else cc.agg(*aggs)
    out = [*keys, "n"]
    for name in probs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        grouped = grouped.withColumn(name, lo.cast("double") + frac * (hi.cast("double") - lo.cast("double")))
        out.append(name)
    return grouped.select(*out)


def average_ranks(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Value counts with their average rank (1-based, ties share the mean rank).

    Returns (keys..., value, c, n, rank). Join back on (keys, value) to rank rows.
    """
    cc = cumulative_counts(value_counts(df, keys, value), keys, value, partitions=partitions)
    return cc.withColumn("rank", F.col("cum") - F.col("c") + (F.col("c") + 1) / 2.0)


def dense_rank_desc(df: DataFrame, order_cols: Sequence[str], name: str = "rank") -> DataFrame:
    """Dense rank (1 = largest) over the whole frame by ``order_cols`` descending.

    The distinct ordering tuples are ranked, not the rows, then joined back;
    the distinct set is far smaller than the rows, and the join is by value.
    """
    distinct = df.select(*order_cols).distinct()
    cc = cumulative_counts(distinct.select(F.struct(*order_cols).alias("_k")).withColumn("c", F.lit(1)),
                           [], "_k")
    ranked = cc.select(*[F.col(f"_k.{c}").alias(c) for c in order_cols],
                       (F.col("n") - F.col("cum") + 1).cast("int").alias(name))
    return _null_safe_join(df, ranked, list(order_cols))
