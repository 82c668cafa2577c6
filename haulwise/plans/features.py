"""Features of completed contracts by name instead of code, their categories as
sparse indicators, and the dated log of what carriers did to drivers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators.quantiles import cumulative_counts
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.session import computed_once
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

AS_OF = dt.datetime(2026, 1, 1)
SINCE = dt.datetime(2024, 1, 1)
CATEGORIES = ["course", "type", "vehicle", "trailer", "load"]


def _at(moment: dt.datetime) -> Column:
    return F.lit(moment).cast("timestamp_ntz")


def _names_by_owner(attributes: DataFrame, owner: str, name: str) -> DataFrame:
    """Per owner, the distinct names in lower case, sorted; owners without any are absent."""
    named = attributes.select(owner, F.lower(F.trim(name)).alias("name")).filter(f"{owner} is not null and name <> ''")
    return named.groupBy(owner).agg(F.array_sort(F.collect_set("name")).alias(f"{name}s"))


def _canonical(codes: DataFrame, kind: str, code: str) -> DataFrame:
    """(code, name of the canonical vehicle or trailer that the code refers to)."""
    names = codes.select(F.col("id").alias("reference"), kind)
    refers = codes.select(F.col("id").alias(code), F.col(f"{kind}_reference_id").alias("reference"))
    return refers.join(names, "reference").select(code, kind)


def build_categories(freights: DataFrame, attributes: DataFrame, codes: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Completed contracts since 2024 that ended before ``as_of``, with demanded courses and names in place of codes."""
    done = freights.filter((F.col("status") == 300) & (F.col("created_at") >= _at(SINCE)) & (F.col("end_at") < _at(as_of))
                           & (F.col("contract_days") > 0))
    return (done.withColumn("contract_id", F.col("id"))
            .join(_names_by_owner(attributes, "freight_id", "course").withColumnRenamed("freight_id", "contract_id"),
                  "contract_id", "left")
            .join(_canonical(codes, "vehicle", "vehicle_id"), "vehicle_id", "left")
            .join(_canonical(codes, "trailer", "supply_id"), "supply_id", "left")
            .join(codes.select(F.col("id").alias("load_id"), "load"), "load_id", "left"))


def build_named_contracts(freights: DataFrame, addresses: DataFrame, attributes: DataFrame, codes: DataFrame,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """The contracts of ``build_categories`` with the carrier's truck models, the price per day and the place.

    ``contract_days`` counts half days, so the price per day is rounded in whole
    numbers: a double would put some exact halves on the wrong side.
    """
    cents = F.expr("sign(price) * ((4 * abs(price) + cast(2 * contract_days AS bigint)) "
                   "div (2 * cast(2 * contract_days AS bigint)))")
    return (build_categories(freights, attributes, codes, as_of)
            .join(_names_by_owner(attributes.filter("truck_deleted_at is null"), "company_id", "truck_model"),
                  "company_id", "left")
            .join(addresses.select(F.col("id").alias("origin"), "latitude", "longitude"), "origin", "left")
            .withColumn("price_day", cents / 100))


def contract_features_job(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF,
                          table: str = "contract_features") -> DataFrame:
    """Publish courses, truck models, vehicle, trailer, load, daily price and place of completed contracts."""
    t = Tables(spark, base)
    named = (build_named_contracts(t.freights, t.company_addresses, t.matching_attributes, t.freight_codes, as_of)
             .withColumn("courses", F.array_join("courses", ", ")))
    overwrite_table(conform(named, "contract_id bigint, type int, courses string, truck_models array<string>, "
                                   "vehicle string, trailer string, load string, created_at timestamp_ntz, "
                                   "start_at timestamp_ntz, end_at timestamp_ntz, contract_days double, "
                                   "price_day double, latitude double, longitude double"), table)
    return spark.table(table)


NAMED_CONTRACTS_SQL = """
SELECT f.id AS contract_id, f.type, c.courses, m.truck_models, v.vehicle, t.trailer, l.load, f.created_at, f.start_at,
       f.end_at, f.contract_days,
       sign(f.price) * ((4 * abs(f.price) + CAST(2 * f.contract_days AS BIGINT))
                        // (2 * CAST(2 * f.contract_days AS BIGINT))) / 100 AS price_day, a.latitude, a.longitude
FROM freights f
LEFT JOIN (SELECT freight_id, list_sort(list(DISTINCT lower(trim(course)))) AS courses FROM matching_attributes
           WHERE trim(course) <> '' GROUP BY freight_id) c ON c.freight_id = f.id
LEFT JOIN (SELECT company_id, list_sort(list(DISTINCT lower(trim(truck_model)))) AS truck_models FROM matching_attributes
           WHERE trim(truck_model) <> '' AND truck_deleted_at IS NULL GROUP BY company_id) m ON m.company_id = f.company_id
LEFT JOIN freight_codes vc ON vc.id = f.vehicle_id LEFT JOIN freight_codes v ON v.id = vc.vehicle_reference_id
LEFT JOIN freight_codes tc ON tc.id = f.supply_id LEFT JOIN freight_codes t ON t.id = tc.trailer_reference_id
LEFT JOIN freight_codes l ON l.id = f.load_id
LEFT JOIN company_addresses a ON a.id = f.origin
WHERE f.status = 300 AND f.created_at >= TIMESTAMP '2024-01-01' AND f.end_at < TIMESTAMP '2026-01-01' AND f.contract_days > 0
"""
CONTRACT_FEATURES_SQL = f"SELECT * REPLACE (array_to_string(courses, ', ') AS courses) FROM ({NAMED_CONTRACTS_SQL})"


def build_vocabulary(pairs: DataFrame) -> DataFrame:
    """(number, category, value) of the distinct pairs, from 0 in order of category, then value."""
    entries = pairs.select("pair").filter("pair is not null").distinct().select("pair", F.lit(0).alias("all"), F.lit(1).alias("c"))
    name = F.element_at(F.array(*map(F.lit, CATEGORIES)), F.col("pair.category") + 1)
    return cumulative_counts(entries, ["all"], "pair").select(
        (F.col("cum") - 1).cast("int").alias("number"), name.alias("category"), F.col("pair.value").alias("value"))


def contract_indicators(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF,
                        vocabulary: str = "contract_vocabulary") -> DataFrame:
    """Courses, type, vehicle, trailer and load of completed contracts as positions in a published vocabulary."""
    def pair(category: int, value: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), value.alias("value"))

    courses = F.transform(F.coalesce("courses", F.array().cast("array<string>")), lambda course: pair(0, course))
    single = F.array(*[pair(k, F.col(name).cast("string")) for k, name in enumerate(CATEGORIES) if k])
    held = F.filter(F.concat(courses, single), lambda p: p["value"].isNotNull())
    t = Tables(spark, base)
    contracts = build_categories(t.freights, t.matching_attributes, t.freight_codes, as_of)
    pairs = computed_once(contracts.select("contract_id", F.explode_outer(held).alias("pair")))
    overwrite_table(build_vocabulary(pairs), vocabulary)
    words = spark.table(vocabulary)
    named = pairs.select("contract_id", F.element_at(F.array(*map(F.lit, CATEGORIES)), F.col("pair.category") + 1).alias("category"),
                         F.col("pair.value").alias("value"))
    rows = named.join(words, ["category", "value"], "left").groupBy("contract_id").agg(
        F.array_sort(F.collect_set("number")).alias("positions"))
    return conform(attach_scalars(rows, words.agg(F.count("*").alias("size"))), "contract_id bigint, size int, positions array<int>")


CONTRACT_INDICATORS_SQL = f"""
WITH n AS ({NAMED_CONTRACTS_SQL}),
p AS (SELECT contract_id, 0 AS category, unnest(courses) AS value FROM n
      UNION ALL SELECT contract_id, 1, CAST(type AS VARCHAR) FROM n UNION ALL SELECT contract_id, 2, vehicle FROM n
      UNION ALL SELECT contract_id, 3, trailer FROM n UNION ALL SELECT contract_id, 4, load FROM n),
v AS (SELECT category, value, row_number() OVER (ORDER BY category, value) - 1 AS number
      FROM (SELECT DISTINCT category, value FROM p WHERE value IS NOT NULL))
SELECT n.contract_id, (SELECT count(*) FROM v) AS size,
       coalesce(list_sort(list(DISTINCT v.number) FILTER (WHERE v.number IS NOT NULL)), []) AS positions
FROM n LEFT JOIN p ON p.contract_id = n.contract_id LEFT JOIN v ON v.category = p.category AND v.value = p.value
GROUP BY n.contract_id
"""


def build_carrier_action_log(freights: DataFrame, ratings: DataFrame, bonuses: DataFrame, marks: DataFrame,
                             since: dt.datetime = SINCE) -> DataFrame:
    """One dated row per selection, like, dislike, bonus, and newest favourite or block of a pair."""
    recent = F.col("created_at") >= _at(since)
    columns = ["contract_id", "driver_id", "company_id", "created_at", "action"]
    contracts = freights.select(F.col("id").alias("contract_id"), "driver_id", "company_id", "created_at")
    selected = contracts.filter(recent & F.col("driver_id").isNotNull()).withColumn("action", F.lit("selecionado"))
    opinion = F.when(F.col("rating") == 5, "Like").when(F.col("rating") < 4, "Dislike")
    rated = (ratings.filter(recent & (F.col("rater") == "company")).distinct()
             .withColumn("action", opinion).withColumnRenamed("freight_id", "contract_id").filter("action is not null"))
    paid = (bonuses.filter(recent).select("contract_id", "created_at")
            .join(contracts.drop("created_at"), "contract_id", "left").withColumn("action", F.lit("Bonus")))
    label = F.when(F.col("mark") == "favorite", "favoritado").when(F.col("mark") == "block", "bloqueado")
    marked = (marks.filter(recent & F.col("driver_id").isNotNull()).withColumn("action", label).filter("action is not null")
              .groupBy("company_id", "driver_id", "action").agg(F.max("created_at").alias("created_at"))
              .withColumn("contract_id", F.lit(None).cast("bigint")))
    return selected.select(columns).union(rated.select(columns)).union(paid.select(columns)).union(marked.select(columns))


def carrier_action_log_job(spark: SparkSession, base: str, since: dt.datetime = SINCE,
                           table: str = "carrier_action_log") -> DataFrame:
    """Publish the dated log of what carriers did to drivers, which the recommender learns from."""
    t = Tables(spark, base)
    log = build_carrier_action_log(t.freights, t.ratings, t.bonuses, t.company_driver_marks, since)
    overwrite_table(conform(log, "contract_id bigint, driver_id bigint, company_id bigint, created_at timestamp_ntz, "
                                 "action string"), table)
    return spark.table(table)


CARRIER_ACTION_LOG_SQL = """
SELECT * FROM (
  SELECT id AS contract_id, driver_id, company_id, created_at, 'selecionado' AS action FROM freights WHERE driver_id IS NOT NULL
  UNION ALL
  SELECT freight_id, driver_id, company_id, created_at, CASE WHEN rating = 5 THEN 'Like' ELSE 'Dislike' END
  FROM (SELECT DISTINCT * FROM ratings) WHERE rater = 'company' AND (rating = 5 OR rating < 4)
  UNION ALL
  SELECT b.contract_id, f.driver_id, f.company_id, b.created_at, 'Bonus'
  FROM driver_contract_bonuses b LEFT JOIN freights f ON f.id = b.contract_id
  UNION ALL
  SELECT NULL, driver_id, company_id, max(created_at), CASE mark WHEN 'favorite' THEN 'favoritado' ELSE 'bloqueado' END
  FROM company_driver_marks WHERE driver_id IS NOT NULL AND mark IN ('favorite', 'block') GROUP BY company_id, driver_id, mark
) WHERE created_at >= TIMESTAMP '2024-01-01'
"""
