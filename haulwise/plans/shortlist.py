"""The drivers to ask first for each open contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.operators.nearest import nearest_points, usable_coordinates
from haulwise.operators.schema import conform
from haulwise.plans.matching import named_courses
from haulwise.session import computed_once
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

OPEN, ACTIVE, HOME = 100, 1, 0


def able_drivers(demands: DataFrame, drivers: DataFrame, taken: DataFrame) -> DataFrame:
    """Each distinct row of ``demands`` with the driver_id of each driver who holds all courses of its set ``demanded``.

    Sets are few, as there are few courses, so drivers are matched with sets and not with contracts.
    A driver meets only the sets whose first course is among the driver's own, and the empty set.
    """
    none = F.lit("")
    sets = demands.distinct().withColumn("course", F.coalesce(F.get("demanded", 0), none))
    held = taken.groupBy("driver_id").agg(F.collect_set("course").alias("held"))
    drivers = drivers.join(held, "driver_id", "left").withColumn("held", F.coalesce("held", F.array().cast("array<string>")))
    return (drivers.withColumn("course", F.explode(F.array_union("held", F.array(none)))).join(F.broadcast(sets), "course")
            .filter(F.size(F.array_except("demanded", "held")) == 0).select(*demands.columns, "driver_id"))


def build_driver_shortlist(freights: DataFrame, company_addresses: DataFrame, drivers: DataFrame, driver_addresses: DataFrame,
                           attributes: DataFrame, marks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest drivers who may take each open contract, by distance from its origin to their nearest home.

    A driver may take it if active, with a home on the map and all demanded courses, and not blocked
    by the carrier. Contracts whose origin is not on the map have no rows.
    """
    named = named_courses(attributes)
    courses = (named.filter("freight_id is not null").groupBy(F.col("freight_id").alias("contract_id"))
               .agg(F.sort_array(F.collect_set("course")).alias("demanded")))
    taken = named.filter("driver_id is not null").select("driver_id", "course")
    blocked = marks.filter("mark = 'block' and deleted_at is null and driver_id is not null").select("company_id", "driver_id").distinct()
    origins = company_addresses.filter(usable_coordinates()).select(F.col("id").alias("origin"), "latitude", "longitude").distinct()
    contracts = computed_once(
        freights.filter(F.col("status") == OPEN).select(F.col("id").alias("contract_id"), "company_id", "origin").distinct()
        .join(origins, "origin").join(courses, "contract_id", "left")
        .withColumn("demanded", F.coalesce("demanded", F.array().cast("array<string>")))
        .select("contract_id", "company_id", "latitude", "longitude", "demanded"))
    # Every able driver is listed for each set of courses, so a number stands for the set.
    sets = computed_once(contracts.select("demanded").distinct().select("demanded", F.monotonically_increasing_id().alias("part")))
    contracts = contracts.join(sets, "demanded").select("contract_id", F.struct("company_id", "latitude", "longitude", "part").alias("place"))

    # Contracts of one carrier from one address with the same demands share a list.
    # As many more drivers are looked up as the carrier has blocked, so that enough remain.
    blocks = blocked.groupBy("company_id").agg(F.count("*").alias("blocks"))
    places = (contracts.select("place", F.col("place.company_id").alias("company_id"), "place.part").distinct()
              .join(blocks, "company_id", "left").select("place", "part", (F.lit(k) + F.coalesce("blocks", F.lit(0))).alias("need")))
    active = drivers.filter(F.col("status") == ACTIVE).select(F.col("id").alias("driver_id")).distinct()
    homes = driver_addresses.filter((F.col("type") == HOME) & usable_coordinates()).select("driver_id", "latitude", "longitude")
    points = able_drivers(sets, active, taken).join(homes, "driver_id").select(
        "part", F.col("driver_id").alias("id"), "latitude", "longitude")

    near = nearest_points(places, points).select(
        "place", F.col("place.company_id").alias("company_id"), F.col("id").alias("driver_id"), F.round("km", 3).alias("km"))
    order = Window.partitionBy("place").orderBy("km", "driver_id")
    ranked = (near.join(blocked, ["company_id", "driver_id"], "left_anti")
              .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    return contracts.join(ranked, "place").select("contract_id", "rank", "driver_id", "km")


def driver_shortlist_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the ten nearest drivers who may take each open contract as table ``driver_shortlist``."""
    t = Tables(spark, base)
    found = build_driver_shortlist(t.freights, t.company_addresses, t.drivers, t.driver_addresses,
                                   t.matching_attributes, t.company_driver_marks)
    overwrite_table(conform(found, "contract_id bigint, rank int, driver_id bigint, km double"), "driver_shortlist")
    return spark.table("driver_shortlist")


DRIVER_SHORTLIST_SQL = """
WITH a AS (SELECT freight_id, driver_id, lower(trim(course)) AS course FROM matching_attributes WHERE trim(course) <> ''),
demanded AS (SELECT DISTINCT freight_id, course FROM a WHERE freight_id IS NOT NULL),
homes AS (
  SELECT DISTINCT driver_id, latitude, longitude FROM driver_addresses
  WHERE type = 0 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND driver_id IN (SELECT id FROM drivers WHERE status = 1)),
origins AS (
  SELECT DISTINCT f.id, f.company_id, o.latitude, o.longitude FROM freights f JOIN company_addresses o ON o.id = f.origin
  WHERE f.status = 100 AND o.latitude BETWEEN -90 AND 90 AND o.longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT o.id AS contract_id, o.company_id, h.driver_id,
         round(min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(h.latitude - o.latitude) / 2), 2)
           + cos(radians(o.latitude)) * cos(radians(h.latitude)) * pow(sin(radians(h.longitude - o.longitude) / 2), 2))))), 3) AS km
  FROM origins o CROSS JOIN homes h GROUP BY ALL),
able AS (
  SELECT * FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM company_driver_marks m
                    WHERE m.company_id = p.company_id AND m.driver_id = p.driver_id AND m.mark = 'block' AND m.deleted_at IS NULL)
    AND NOT EXISTS (SELECT 1 FROM demanded d WHERE d.freight_id = p.contract_id
                    AND NOT EXISTS (SELECT 1 FROM a WHERE a.driver_id = p.driver_id AND a.course = d.course)))
SELECT contract_id, CAST(row_number() OVER (PARTITION BY contract_id ORDER BY km, driver_id) AS INTEGER) AS rank, driver_id, km
FROM able QUALIFY rank <= 10
"""
