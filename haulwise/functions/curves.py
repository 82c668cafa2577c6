"""Values read off a curve that is given by points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interpolate(points: str, x: str) -> Column:
    """The value at ``x`` on the straight lines through ``points``, an array of structs (x, y) sorted by x.

    Outside the points the first or last line goes on. One point gives its own
    value everywhere, no point null.
    """
    at, n = F.col(x), F.size(points)
    below = F.size(F.filter(points, lambda p: p["x"] <= at))
    left = F.greatest(F.lit(1), F.least(below, n - 1))
    a, b = F.try_element_at(F.col(points), left), F.try_element_at(F.col(points), F.least(left + 1, n))
    slope = F.coalesce(F.try_divide(b["y"] - a["y"], b["x"] - a["x"]), F.lit(0.0))
    return F.when(n > 0, a["y"] + slope * (at - a["x"]))
