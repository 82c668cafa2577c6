"""The nearest points on the globe, for very many places at once.

Comparing every place with every point grows with the product of both. Instead, the
points are counted in a pyramid of nested cells. Each place goes down the pyramid and
keeps, at every level, only the cells that may still hold one of its nearest points: a
few dozen, however many points there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions.geo import EARTH_RADIUS_KM, haversine_km
from haulwise.operators.windows import running_totals
from haulwise.session import computed_once

CELL_DEGREES = [32 / 4 ** level for level in range(8)]  # powers of two, so that cells nest exactly; the last are 200 m wide
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180
PLACES_PER_TASK = 1_000
ROUNDING_KM = 0.002  # callers may round distances to metres and break ties by id


def usable_coordinates(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """True where both coordinates are present and on the globe."""
    return F.coalesce(F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180), F.lit(False))


def _cell(degrees: float) -> dict[str, Column]:
    return {"y": F.floor(F.col("latitude") / degrees), "x": F.floor(F.col("longitude") / degrees)}


def _still_possible(pairs: DataFrame, latitude: Column, longitude: Column, degrees: float) -> DataFrame:
    """Those of ``pairs`` (numbered place, cell or spot with ``n`` points) that may hold one of the ``need`` nearest points.

    No point of a cell is farther from its centre than half its diagonal, ``reach``. So ``need`` points
    lie ``within`` the distance at which the centres have that many, plus ``reach``. What the level
    above already knows to be farther is dropped before the rows of a place are brought together.
    """
    reach = degrees / math.sqrt(2) * KM_PER_DEGREE
    possible = F.col("within").isNull() | (F.col("km") <= F.col("within") + reach + ROUNDING_KM)
    of_place = Window.partitionBy("place_id")
    counted = (pairs.withColumn("km", haversine_km(F.col("from_latitude"), F.col("from_longitude"), latitude, longitude)).filter(possible)
               .withColumn("nearer", F.sum("n").over(of_place.orderBy("km"))))
    limit = F.min(F.when(F.col("nearer") >= F.col("need"), F.col("km"))).over(of_place)
    return counted.withColumn("within", F.least("within", limit + reach)).filter(possible)


def nearest_points(places: DataFrame, points: DataFrame) -> DataFrame:
    """(place, id, km): for each place at least its ``need`` nearest ids, or all if there are fewer.

    ``places`` has ``place`` (a struct with latitude and longitude, unique), ``part`` and ``need``;
    ``points`` has ``part``, ``id``, latitude and longitude. Only points of the same part count. An id
    may have several points; ``km`` is the distance to the nearest. Of equal distances, to the metre,
    small ids come first. A few ids beyond the nearest may follow, so rank the result. Coordinates
    must be usable. Many ids at one spot are never gathered: they are numbered there, and a place
    reads only the first ``need`` of them.
    """
    # An id counts once, at one of its points: its nearest one is no farther. Repeated points are left out.
    of_id = Window.partitionBy("part", "id").orderBy("latitude", "longitude")
    spot = F.struct("latitude", "longitude")
    marked = (points.filter("id is not null").withColumns({"previous": F.lag(spot).over(of_id), "number": F.row_number().over(of_id)})
              .filter(~F.col("previous").eqNullSafe(spot))
              .select("part", "latitude", "longitude", "id", (F.col("number") == 1).cast("long").alias("n"), F.lit(1).alias("one")))
    numbered = computed_once(running_totals(marked, ["part", "latitude", "longitude"], ["id"], {"number": "one"}))
    spots = computed_once(numbered.groupBy("part", "latitude", "longitude").agg(F.sum("n").alias("n"), F.count("*").alias("ids")))

    places = computed_once(places.select(F.monotonically_increasing_id().alias("place_id"), "place", "part", "need"))
    tasks = places.count() // PLACES_PER_TASK + 1
    # Each place meets dozens of cells at every level, so only what the search needs goes along.
    searched = ["place_id", "from_latitude", "from_longitude", "part", "need", "within"]
    found = places.select("*", F.col("place.latitude").alias("from_latitude"), F.col("place.longitude").alias("from_longitude"),
                          F.lit(None).cast("double").alias("within")).select(searched)
    inside = ["part"]
    for above, degrees in zip([None, *CELL_DEGREES], CELL_DEGREES):
        cells = spots.groupBy("part", *[c.alias(name) for name, c in _cell(degrees).items()]).agg(F.sum("n").alias("n"))
        if above:
            cells = cells.withColumns({"above_y": F.floor(F.col("y") / 4), "above_x": F.floor(F.col("x") / 4)})
        pairs = found.join(cells, inside)
        if not above:  # Rows are few here, but each place meets dozens of cells at every level below.
            pairs = pairs.repartition(tasks, "place_id")
        near = _still_possible(pairs, (F.col("y") + 0.5) * degrees, (F.col("x") + 0.5) * degrees, degrees)
        found = near.select(*searched, F.col("y").alias("above_y"), F.col("x").alias("above_x"))
        inside = ["part", "above_y", "above_x"]
    in_cells = spots.withColumns({f"above_{name}": c for name, c in _cell(CELL_DEGREES[-1]).items()})
    near = _still_possible(found.join(in_cells, inside), F.col("latitude"), F.col("longitude"), 0)

    # Numbers with equally many binary digits share a key, so a place meets at most twice as many ids as it needs.
    digits = F.explode(F.sequence(F.lit(1), F.length(F.bin(F.least("need", "ids")))))
    wanted = near.select("place_id", "part", "need", "latitude", "longitude", "km", digits.alias("digits"))
    return (wanted.join(numbered.withColumn("digits", F.length(F.bin("number"))), ["part", "latitude", "longitude", "digits"])
            .filter("number <= need").select("place_id", "id", "km").join(places.select("place_id", "place"), "place_id")
            .groupBy("place_id", "place", "id").agg(F.min("km").alias("km")).drop("place_id"))
