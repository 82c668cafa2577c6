"""The nearest points against a comparison of every place with every point."""

import math
import random

from pyspark.sql import functions as F

from haulwise.operators import nearest
from haulwise.operators.nearest import nearest_points
from haulwise.plans.shortlist import able_drivers


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(math.radians(v) for v in p) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _coordinates(draw):
    """Half of them close together, the rest anywhere, poles and the date line included."""
    if draw.random() < 0.5:
        return -23.5 + draw.gauss(0, 0.05), -46.6 + draw.gauss(0, 0.05)
    return draw.choice([draw.uniform(-90, 90), 90.0, -90.0]), draw.choice([draw.uniform(-180, 180), 180.0, -179.99])


def test_nearest_points_equal_full_comparison(spark):
    draw = random.Random(7)
    points = [(draw.choice("ab"), draw.randrange(300), *_coordinates(draw)) for _ in range(600)]
    points += [("a", i, -23.5, -46.6) for i in range(1000, 1400)]  # many at one spot
    points += [("c", 1, 0.0, 0.0), ("c", 1, 0.0, 0.0), ("c", 2, 0.0, 1.0)]  # fewer than needed, one repeated
    places = [((i, *_coordinates(draw)), part, draw.choice([1, 3, 10]))
              for i, part in enumerate(draw.choices("abcd", k=60))] + [((99, -23.5, -46.6), "a", 9)]
    found = nearest_points(
        spark.createDataFrame(places, "place struct<name:int,latitude:double,longitude:double>, part string, need int"),
        spark.createDataFrame(points, "part string, id int, latitude double, longitude double")).collect()
    for (name, *at), part, need in places:
        best = {}
        for of, i, *where in points:
            if of == part:
                best[i] = min(best.get(i, math.inf), _km(at, where))
        expected = sorted((round(km, 3), i) for i, km in best.items())[:need]
        got = sorted((round(r.km, 3), r.id) for r in found if r.place.name == name)
        assert got[:need] == expected


def test_no_points_or_no_places(spark):
    places = spark.createDataFrame([((1, 0.0, 0.0), "a", 3)], "place struct<name:int,latitude:double,longitude:double>, part string, need int")
    points = spark.createDataFrame([("a", 1, 0.0, 0.0)], "part string, id int, latitude double, longitude double")
    assert nearest_points(places, points.limit(0)).count() == 0
    assert nearest_points(places.limit(0), points).count() == 0


def test_points_without_id_or_part_count_for_nobody(spark):
    places = spark.createDataFrame([((1, 0.0, 0.0), "a", 2), ((2, 0.0, 0.0), None, 2)],
                                   "place struct<name:int,latitude:double,longitude:double>, part string, need int")
    points = spark.createDataFrame([("a", None, 0.0, 0.0), (None, 1, 0.0, 0.0), ("a", 2, 0.0, 1.0), ("a", 2, 0.0, 1.0), ("a", 3, 0.0, 2.0)],
                                   "part string, id int, latitude double, longitude double")
    assert sorted((r.place.name, r.id) for r in nearest_points(places, points).collect()) == [(1, 2), (1, 3)]


def test_cells_known_to_be_too_far_are_dropped_before_they_are_shuffled(spark):
    cells = spark.range(9).selectExpr("id % 3 AS place_id", "0D AS from_latitude", "0D AS from_longitude", "1L AS need", "1L AS n",
                                      "300D AS within", "id * 1D AS latitude", "0D AS longitude")
    near = nearest._still_possible(cells, F.col("latitude"), F.col("longitude"), 0)
    _, below_shuffle = near._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(place_id")
    assert "Filter" in below_shuffle
    assert sorted((r.place_id, r.latitude) for r in near.collect()) == [(0, 0.0), (1, 1.0), (2, 2.0)]


def test_places_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PLACES_PER_TASK", 3)
    places = spark.range(40).selectExpr("struct(id, id * 1D AS latitude, id * 2D AS longitude) AS place", "1 AS part", "2L AS need")
    points = spark.range(60).selectExpr("1 AS part", "id", "id * 1D AS latitude", "id * 2D AS longitude")
    found = nearest_points(places, points).selectExpr("place.id AS place", "id", "km").collect()
    assert {(r.place, r.id) for r in found if r.km == 0} == {(i, i) for i in range(40)}


def test_able_drivers_hold_all_courses_and_are_not_dealt_by_course(spark):
    demands = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["b"],), (["c"],), ([],)], "demanded array<string>")
    drivers = spark.createDataFrame([(1,), (2,), (3,)], "driver_id long")
    taken = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "a"), (9, "b")], "driver_id long, course string")
    found = able_drivers(demands, drivers, taken)
    assert sorted((*r.demanded, r.driver_id) for r in found.collect() if r.demanded) == [("a", "b", 1), ("b", 1), ("b", 2)]
    assert sorted(r.driver_id for r in found.collect() if not r.demanded) == [1, 2, 3]
    assert "hashpartitioning(course" not in found._jdf.queryExecution().executedPlan().toString()


def test_able_drivers_keep_the_number_of_their_set_and_are_shuffled_by_driver_only(spark):
    demands = spark.createDataFrame([(["a", "b"], 7), ([], 8)], "demanded array<string>, part long")
    drivers = spark.createDataFrame([(1,), (2,), (None,)], "driver_id long")
    taken = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (2, None)], "driver_id long, course string")
    found = able_drivers(demands, drivers.filter("driver_id is not null"), taken)
    assert sorted((r.part, r.driver_id) for r in found.collect()) == [(7, 1), (8, 1), (8, 2)]
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()
