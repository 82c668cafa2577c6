"""Least-squares polynomial fits per key, for daily series of any length.

Each key's time axis is scaled to [-1, 1] and the polynomial is written in
Chebyshev polynomials T_0..T_d, which keeps degree 7 or 8 well conditioned
where raw calendar ordinals would not be. Because T_j T_k = (T_{j+k} +
T_{|j-k|}) / 2, the normal equations need only the sums of T_0..T_2d and of
y T_0..y T_d: one grouped aggregate over the series, combined map-side. The
resulting (d + 1) x (d + 1) system of each key is solved inside a task with
NumPy, one key per row, and predictions are plain column expressions, so a
fit extrapolates to any date without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from haulwise.operators.quantiles import _null_safe_join


def chebyshev(m: int, s: Column) -> Column:
    """T_m(s), continued outside [-1, 1] by its hyperbolic form."""
    if m == 0:
        return F.lit(1.0)
    if m == 1:
        return s
    k = F.lit(float(m))
    return (F.when(F.abs(s) <= 1, F.cos(k * F.acos(s)))
            .when(s > 1, F.cosh(k * F.acosh(s)))
            .otherwise(F.lit((-1.0) ** m) * F.cosh(k * F.acosh(-s))))


def _attach(df: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join the per-key table ``small`` to ``df``; without keys it is one row, broadcast on a constant."""
    if keys:
        return _null_safe_join(df, small, list(keys), how)
    one = F.broadcast(small.withColumn("_k", F.lit(0)))
    return df.withColumn("_k", F.lit(0)).join(one, "_k", how).drop("_k")


def _scaled(t: Column) -> Column:
    lo, hi = F.col("_lo"), F.col("_hi")
    return F.when(hi > lo, 2 * (t - lo) / (hi - lo) - 1).otherwise(F.lit(0.0))


def fit_polynomial(series: DataFrame, keys: Sequence[str], t: str, y: str, degree: int) -> DataFrame:
    """Per key, the least-squares polynomial of ``degree`` in ``t`` through ``y``.

    Rows with a null ``t`` or ``y`` are left out. Returns (keys..., _lo, _hi,
    c0..c<degree>): the span of t and the Chebyshev coefficients. Keys with
    fewer distinct t than coefficients get the minimum-norm solution, which
    still passes through every point.
    """
    keys = list(keys)
    rows = series.filter(F.col(t).isNotNull() & F.col(y).isNotNull()).select(
        *keys, F.col(t).cast("double").alias("_t"), F.col(y).cast("double").alias("_y"))
    bounds = (rows.groupBy(*keys) if keys else rows).agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    s = _scaled(F.col("_t"))
    withs = _attach(rows, bounds, keys).withColumn("_s", s)
    moments = [F.sum(chebyshev(m, F.col("_s"))).alias(f"_S{m}") for m in range(2 * degree + 1)]
    moments += [F.sum(F.col("_y") * chebyshev(j, F.col("_s"))).alias(f"_B{j}") for j in range(degree + 1)]
    moments += [F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi")]
    sums = withs.groupBy(*keys).agg(*moments) if keys else withs.agg(*moments)

    key_fields = [sums.schema[k] for k in keys]
    out_schema = StructType(key_fields + [StructField("_lo", DoubleType()), StructField("_hi", DoubleType())]
                            + [StructField(f"c{j}", DoubleType()) for j in range(degree + 1)])
    d = degree

    def solve(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            out = pdf[keys + ["_lo", "_hi"]].copy()
            coefs = np.zeros((len(pdf), d + 1))
            for i, rec in enumerate(pdf.to_dict("records")):
                S = [rec[f"_S{m}"] for m in range(2 * d + 1)]
                gram = np.array([[(S[j + k] + S[abs(j - k)]) / 2 for k in range(d + 1)] for j in range(d + 1)])
                rhs = np.array([rec[f"_B{j}"] for j in range(d + 1)])
                coefs[i] = np.linalg.lstsq(gram, rhs, rcond=None)[0]
            for j in range(d + 1):
                out[f"c{j}"] = coefs[:, j]
            yield pd.DataFrame(out)

    return sums.mapInPandas(solve, out_schema)


def polynomial_value(fit: DataFrame, df: DataFrame, keys: Sequence[str], points: dict[str, Column]) -> DataFrame:
    """``df`` with one column per entry of ``points``: the key's fitted polynomial at that t.

    Points may lie inside or beyond the fitted span.
    """
    coefs = [c for c in fit.columns if c.startswith("c") and c[1:].isdigit()]
    joined = _attach(df, fit, keys, "left")
    for out, t in points.items():
        s = _scaled(t.cast("double"))
        joined = joined.withColumn(out, sum((F.col(c) * chebyshev(int(c[1:]), s) for c in coefs), F.lit(0.0)))
    return joined.drop("_lo", "_hi", *coefs)
