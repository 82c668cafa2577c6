"""Window-based operators: latest row per key, runs of equal values,
first and last non-null values, running totals.

Each operator declares one window specification per pass so Spark sorts
once per partitioning; callers pre-filter and pre-aggregate so the rows
entering a window are as few as possible.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.session import computed_once


def _cols(names: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the row with the largest ``order`` per ``keys``.

    Written as ``row_number() = 1`` so Catalyst plans a WindowGroupLimit that
    drops losing rows before the shuffle's sort completes.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def runs_of_equal_values(df: DataFrame, part: Sequence[str], order: Sequence[str],
                         value: str, run_col: str = "run_no", partitions: int | None = None) -> DataFrame:
    """Number maximal stretches of equal ``value`` per ``part`` in ``order`` (gaps and islands).

    A run starts where the value differs from the previous row's (nulls
    compare equal); ``run_col`` counts runs from 1. ``order`` must be unique
    within ``part``.

    The rows are range-partitioned on (part, order), so one key holding a
    third of all rows is cut into many contiguous slices. Each slice numbers
    its runs locally. Only a slice's first and last key can continue in a
    neighbouring slice, so a table of at most two rows per slice (see
    ``slice_boundaries``) says whether a slice's first row continues the
    previous slice's last run and how many runs precede the slice; it is
    broadcast back, and keys whole in one slice need no correction.
    """
    from haulwise.operators.quantiles import _attach_boundaries, slice_boundaries

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, ords = list(part), _cols(order)
    ranged = df.repartitionByRange(n, *keys, *ords).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *keys).orderBy(*ords)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = F.lag(value).over(w).eqNullSafe(F.col(value)) & (F.row_number().over(w) > 1)
    started = ranged.withColumn("_start", F.when(same, 0).otherwise(1))
    local = computed_once(started.select(
        "*", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.first(value).over(whole).alias("_first"), F.last(value).over(whole).alias("_last"),
        F.sum("_start").over(whole).alias("_starts")))
    bounds = slice_boundaries(local, keys, {"_bf": F.col("_first"), "_bl": F.col("_last"),
                                            "_bs": F.col("_starts")})
    by_key = Window.partitionBy("k").orderBy("_pid")
    continues = F.lag("_pid").over(by_key).isNotNull() & F.lag("_bl").over(by_key).eqNullSafe(F.col("_bf"))
    bounds = (bounds.withColumn("_fix", F.when(continues, -1).otherwise(0))
              .select("_pid", "k", "_fix", F.coalesce(F.sum(F.col("_bs") + F.col("_fix")).over(
                  by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")))
    numbered = _attach_boundaries(local, bounds, keys)
    run = F.coalesce("_off", F.lit(0)) + F.coalesce("_fix", F.lit(0)) + F.col("_cum")
    return numbered.select(*df.columns, run.cast("int").alias(run_col))


def first_last_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                        columns: Sequence[str]) -> DataFrame:
    """Per key, the first and last non-null value of each column in ``order``.

    Computed as an aggregate with ``min_by``/``max_by`` on the ordering
    struct over non-null rows, so it partially aggregates before the shuffle
    and a heavy key does not end up sorted in one task.
    """
    order_struct = F.struct(*_cols(order))
    aggs = []
    for c in columns:
        keyed = F.when(F.col(c).isNotNull(), order_struct)
        aggs.append(F.min_by(F.col(c), keyed).alias(f"first_{c}"))
        aggs.append(F.max_by(F.col(c), keyed).alias(f"last_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def running_totals(df: DataFrame, part: Sequence[str], order: Sequence, columns: dict[str, str]) -> DataFrame:
    """Add cumulative sums ``{new_name: source_column}`` per ``part`` in ``order``.

    Rows that are equal in ``order`` get different sums, in any order. As in
    ``runs_of_equal_values``, a large key is cut into slices, and what it has in
    earlier slices is added from a table of at most two rows per slice.
    """
    from haulwise.operators.quantiles import _attach_boundaries, slice_boundaries

    keys, ords = list(part), _cols(order)
    w = Window.partitionBy("_pid", *keys).orderBy(*ords)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranged = df.repartitionByRange(*keys, *ords).withColumn("_pid", F.spark_partition_id())
    local = computed_once(ranged.select(
        "*", *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(new) for new, c in columns.items()],
        *[F.sum(c).over(whole).alias(f"_all_{new}") for new, c in columns.items()]))
    bounds = slice_boundaries(local, keys, {f"_before_{new}": F.col(f"_all_{new}") for new in columns})
    earlier = Window.partitionBy("k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    bounds = bounds.select("_pid", "k", *[F.sum(f"_before_{new}").over(earlier).alias(f"_before_{new}") for new in columns])
    return _attach_boundaries(local, bounds, keys).select(
        *df.columns, *[(F.col(new) + F.coalesce(f"_before_{new}", F.lit(0))).alias(new) for new in columns])


def neighbour_values(df: DataFrame, part: Sequence[str], order: Sequence, columns: Sequence[str],
                     direction: str = "previous", prefix: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add the value of each of ``columns`` on the previous (or next) row of the same ``part``.

    The result column is ``<prefix><column>`` (prefix ``prev_`` or ``next_``),
    null on a key's first (or last) row. ``order`` should be unique within
    ``part`` for a deterministic result; ``part`` sorts ascending with nulls
    first, as a range partitioning does.

    Rows are range-partitioned on (part, order), so a key holding a third of
    all rows is cut into many contiguous slices; lag or lead runs inside each
    slice. Only the key at a slice's boundary can continue in the adjacent
    non-empty slice, so each slice contributes one donor row (its last row
    for ``previous``, its first for ``next``) and one receiving key (its first
    key, or its last). Those tables hold at most one row per slice, a bound
    set by ``partitions`` rather than by the data, so the carried values are
    lined up in one small task and broadcast back to the rows. The windowed
    rows are computed once (see ``computed_once``), so pass only the columns
    needed.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    back = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if back else "next_")
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, ords = list(part), _cols(order)
    step, other = (F.lag, F.lead) if back else (F.lead, F.lag)
    ranged = df.repartitionByRange(n, *keys, *ords).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *keys).orderBy(*ords)
    local = computed_once(ranged.select("*", step(F.lit(1)).over(w).isNull().alias("_edge"),
                                        other(F.lit(1)).over(w).isNull().alias("_far"),
                                        *[step(c).over(w).alias(f"{prefix}{c}") for c in columns]))
    key = F.struct(*keys)
    # previous: the slice's last row gives, its first key receives; next: the reverse.
    give, take = (F.max_by, F.min) if back else (F.min_by, F.max)
    donors = local.filter(F.col("_far")).groupBy("_pid").agg(
        give(F.struct(key.alias("k"), F.struct(*columns).alias("v")), key).alias("d"))
    receivers = local.filter(F.col("_edge")).groupBy("_pid").agg(take(key).alias("r"))
    slices = receivers.join(donors, "_pid").select("_pid", "r", step("d").over(Window.orderBy("_pid")).alias("d"))
    same = reduce(lambda a, b: a & b, [F.col("d.k")[k].eqNullSafe(F.col("r")[k]) for k in keys])
    carry = slices.filter(same).select(F.col("_pid").alias("_c_pid"),
                                       *[F.col("r")[k].alias(f"_c_{k}") for k in keys],
                                       *[F.col("d.v")[c].alias(f"_v_{c}") for c in columns])
    cond = reduce(lambda a, b: a & b, [local[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys],
                  (local["_pid"] == carry["_c_pid"]) & local["_edge"])
    joined = local.join(F.broadcast(carry), cond, "left")
    filled = [F.when(F.col("_edge"), F.col(f"_v_{c}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
              for c in columns]
    return joined.select(*df.columns, *filled)
