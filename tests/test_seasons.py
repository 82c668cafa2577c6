"""Seasonal densities against the same products in long decimal arithmetic, where nothing vanishes."""

import datetime as dt
from decimal import Decimal, localcontext

import pytest

from haulwise.plans.seasons import build_seasonal_posterior


def _density(z, grid):
    n = len(z)
    if n < 2 or min(z) == max(z):
        return [Decimal(1) / len(grid)] * len(grid)
    mean = sum(z) / n
    width = (sum((v - mean) ** 2 for v in z) / (n - 1)).sqrt() * Decimal(n) ** Decimal("-0.2")
    sums = [sum((-((g - v) / width) ** 2 / 2).exp() for v in z) for g in grid]
    return [s / sum(sums) for s in sums]


def _expected(days, weekday, month):
    with localcontext() as context:
        context.prec = 40
        z = [Decimal(v) for _, v in days]
        grid = [min(z) + (max(z) - min(z)) * k / 499 for k in range(500)]
        product = [Decimal(1)] * 500
        for fits in (lambda d: True, lambda d: d.isoweekday() == weekday, lambda d: d.month == month,
                     lambda d: d.isoweekday() == weekday and d.month == month):
            part = _density([Decimal(v) for d, v in days if fits(d)], grid)
            product = [a * b for a, b in zip(product, part)]
        share = [p / sum(product) for p in product]
        mean = sum(p * g for p, g in zip(share, grid))
        deviation = sum(p * (g - mean) ** 2 for p, g in zip(share, grid)).sqrt()
        return float(mean), float(deviation), float(grid[share.index(max(share))])


def test_products_of_densities(spark):
    # Mondays lie close together at one end, January's days at the other: their product is far below any double.
    days = [(dt.date(2025, 1, 7), 50.0), (dt.date(2025, 1, 8), 51.0), (dt.date(2025, 1, 9), 49.5),
            (dt.date(2025, 3, 3), -40.0), (dt.date(2025, 3, 10), -41.0), (dt.date(2025, 5, 6), 1.5)]
    rows = [("SP", d, k, z) for k, (d, z) in enumerate(days)]
    rows += [("RJ", d, 4, z) for d, z in days] + [("MG", d, k, z) for k, (d, z) in enumerate(days[:2])] + [(None, days[0][0], 1, 1.0)]
    trend = spark.createDataFrame(rows, "state string, date date, y long, z double")
    found = {(r.weekday, r.month): r for r in build_seasonal_posterior(trend).collect()}
    assert len(found) == 84 and {r.state for r in found.values()} == {"SP"}
    for season in ((1, 1), (1, 3), (2, 5), (7, 12)):
        r = found[season]
        assert (r.mean, r.deviation, r.mode) == pytest.approx(_expected(days, *season), rel=1e-6, abs=1e-9)


def test_no_days(spark):
    assert build_seasonal_posterior(spark.createDataFrame([], "state string, date date, y long, z double")).count() == 0
