"""Driver-carrier matching: feature tables, pair actions, signed feedback
and the recommender trained on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions.text import blank_to_null, tier_label, trim_upper
from haulwise.functions.time import completed_months, completed_years
from haulwise.operators.ml import best_items, kmeans_named_tiers
from haulwise.operators.quantiles import dense_rank_desc
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.session import computed_once
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
SINCE = dt.date(2024, 1, 1)
LIKE, DISLIKE_BELOW = 5, 4  # a rating of 5 is a like, below 4 a dislike


def _ts(d: dt.date):
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def build_experience_years(drivers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Outside work experience in calendar months touched by the job span, and years to one decimal."""
    s, e = F.col("experience_started_at"), F.col("experience_ended_at")
    lo = _ts(as_of.replace(year=as_of.year - 70))
    valid = (s < e) & (s >= lo) & (e >= lo) & (s < _ts(as_of)) & (e < _ts(as_of))
    months = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s)) + 1
    m = F.coalesce(F.when(valid, months), F.lit(0))
    return drivers.select(F.col("id").alias("driver_id"), m.alias("months"), F.round(m / 12.0, 1).alias("years"))


def experience_years(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's outside work experience in months and years."""
    return conform(build_experience_years(Tables(spark, base).drivers), "driver_id bigint, months int, years double")


EXPERIENCE_YEARS_SQL = """
WITH v AS (
  SELECT id, CASE WHEN experience_started_at < experience_ended_at
                   AND experience_started_at >= TIMESTAMP '1956-01-01' AND experience_ended_at >= TIMESTAMP '1956-01-01'
                   AND experience_started_at < TIMESTAMP '2026-01-01' AND experience_ended_at < TIMESTAMP '2026-01-01'
              THEN (year(experience_ended_at) * 12 + month(experience_ended_at))
                   - (year(experience_started_at) * 12 + month(experience_started_at)) + 1 ELSE 0 END AS m
  FROM drivers)
SELECT id AS driver_id, CAST(m AS INTEGER) AS months, round(m / 12.0, 1) AS years FROM v
"""


def _rating_counts(ratings: DataFrame, rater: str, since: dt.date) -> DataFrame:
    r = ratings.filter((F.col("rater") == rater) & (F.col("created_at") >= _ts(since)))
    return r.groupBy("driver_id", "company_id").agg(
        F.count_distinct(F.when(F.col("rating") == LIKE, F.col("freight_id"))).alias("likes"),
        F.count_distinct(F.when(F.col("rating") < DISLIKE_BELOW, F.col("freight_id"))).alias("dislikes"))


def build_driver_actions(visits: DataFrame, freights: DataFrame, ratings: DataFrame,
                         since: dt.date = SINCE) -> DataFrame:
    """Per (driver, carrier): contracts visited and applied to since a date, and likes and dislikes given."""
    owner = freights.select(F.col("id").alias("freight_id"), "company_id")
    seen = (visits.filter(F.col("created_at") >= _ts(since)).join(owner, "freight_id")
            .groupBy("driver_id", "company_id").agg(
                F.count_distinct("freight_id").alias("visited"),
                F.count_distinct(F.when(F.col("candidate_at").isNotNull(), F.col("freight_id"))).alias("applied")))
    out = seen.join(_rating_counts(ratings, "driver", since), ["driver_id", "company_id"], "full").na.fill(
        0, ["visited", "applied", "likes", "dislikes"])
    return out.filter((F.col("visited") + F.col("applied") + F.col("likes") + F.col("dislikes")) > 0)


DRIVER_ACTIONS_COLUMNS = ("driver_id bigint, company_id bigint, visited bigint, applied bigint, likes bigint, "
                          "dislikes bigint")


def driver_actions(spark: SparkSession, base: str) -> DataFrame:
    """Per driver and carrier: visits, applications, likes and dislikes since 2024."""
    t = Tables(spark, base)
    return conform(build_driver_actions(t.driver_freight_history, t.freights, t.ratings), DRIVER_ACTIONS_COLUMNS)


DRIVER_ACTIONS_SQL = """
WITH v AS (
  SELECT h.driver_id, f.company_id, count(DISTINCT h.freight_id) AS visited,
         count(DISTINCT h.freight_id) FILTER (WHERE h.candidate_at IS NOT NULL) AS applied
  FROM driver_freight_history h JOIN freights f ON f.id = h.freight_id
  WHERE h.created_at >= TIMESTAMP '2024-01-01' GROUP BY 1, 2
), r AS (
  SELECT driver_id, company_id, count(DISTINCT freight_id) FILTER (WHERE rating = 5) AS likes,
         count(DISTINCT freight_id) FILTER (WHERE rating < 4) AS dislikes
  FROM ratings WHERE rater = 'driver' AND created_at >= TIMESTAMP '2024-01-01' GROUP BY 1, 2
)
SELECT coalesce(v.driver_id, r.driver_id) AS driver_id, coalesce(v.company_id, r.company_id) AS company_id,
       coalesce(visited, 0) AS visited, coalesce(applied, 0) AS applied, coalesce(likes, 0) AS likes,
       coalesce(dislikes, 0) AS dislikes
FROM v FULL JOIN r ON r.driver_id = v.driver_id AND r.company_id = v.company_id
WHERE coalesce(visited, 0) + coalesce(applied, 0) + coalesce(likes, 0) + coalesce(dislikes, 0) > 0
"""


def build_carrier_actions(freights: DataFrame, ratings: DataFrame, since: dt.date = SINCE) -> DataFrame:
    """Per (carrier, driver): drivers selected since a date, and likes and dislikes the carrier gave."""
    sel = (freights.filter(F.col("driver_id").isNotNull() & (F.col("created_at") >= _ts(since)))
           .groupBy("company_id", "driver_id").agg(F.count(F.lit(1)).alias("selected")))
    out = sel.join(_rating_counts(ratings, "company", since), ["company_id", "driver_id"], "full").na.fill(
        0, ["selected", "likes", "dislikes"])
    return out.filter((F.col("selected") + F.col("likes") + F.col("dislikes")) > 0)


def carrier_actions(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier and driver: selections, likes and dislikes since 2024."""
    t = Tables(spark, base)
    return conform(build_carrier_actions(t.freights, t.ratings),
                   "company_id bigint, driver_id bigint, selected bigint, likes bigint, dislikes bigint")


CARRIER_ACTIONS_SQL = """
WITH s AS (SELECT company_id, driver_id, count(*) AS selected FROM freights
           WHERE driver_id IS NOT NULL AND created_at >= TIMESTAMP '2024-01-01' GROUP BY 1, 2),
r AS (SELECT company_id, driver_id, count(DISTINCT freight_id) FILTER (WHERE rating = 5) AS likes,
             count(DISTINCT freight_id) FILTER (WHERE rating < 4) AS dislikes
      FROM ratings WHERE rater = 'company' AND created_at >= TIMESTAMP '2024-01-01' GROUP BY 1, 2)
SELECT coalesce(s.company_id, r.company_id) AS company_id, coalesce(s.driver_id, r.driver_id) AS driver_id,
       coalesce(selected, 0) AS selected, coalesce(likes, 0) AS likes, coalesce(dislikes, 0) AS dislikes
FROM s FULL JOIN r ON r.company_id = s.company_id AND r.driver_id = s.driver_id
WHERE coalesce(selected, 0) + coalesce(likes, 0) + coalesce(dislikes, 0) > 0
"""


def build_pair_affinity(freights: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per carrier-driver pair with a contract: contracts, completions, dates and mean mutual ratings."""
    pairs = freights.filter(F.col("driver_id").isNotNull())
    base = pairs.groupBy("company_id", "driver_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.count(F.when(F.col("status") == 300, 1)).alias("completed"),
        F.min("start_at").alias("first_at"), F.max("start_at").alias("last_at"))
    owner = pairs.select(F.col("id").alias("freight_id"), F.col("company_id").alias("pc"), F.col("driver_id").alias("pd"))
    rated = (ratings.filter(F.col("rating").isNotNull()).distinct().join(owner, "freight_id")
             .groupBy(F.col("pc").alias("company_id"), F.col("pd").alias("driver_id")).agg(
                 F.avg(F.when(F.col("rater") == "company", F.col("rating"))).alias("mean_company_rating"),
                 F.avg(F.when(F.col("rater") == "driver", F.col("rating"))).alias("mean_driver_rating")))
    return base.join(rated, ["company_id", "driver_id"], "left")


def pair_affinity(spark: SparkSession, base: str) -> DataFrame:
    """Per carrier-driver pair with a contract: contract counts, dates and mean mutual rating."""
    t = Tables(spark, base)
    return conform(build_pair_affinity(t.freights, t.ratings),
                   "company_id bigint, driver_id bigint, contracts bigint, completed bigint, first_at timestamp_ntz, "
                   "last_at timestamp_ntz, mean_company_rating double, mean_driver_rating double")


PAIR_AFFINITY_SQL = """
WITH p AS (SELECT company_id, driver_id, count(*) AS contracts, count(*) FILTER (WHERE status = 300) AS completed,
                  min(start_at) AS first_at, max(start_at) AS last_at FROM freights WHERE driver_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT f.company_id, f.driver_id, avg(r.rating) FILTER (WHERE r.rater = 'company') AS mean_company_rating,
             avg(r.rating) FILTER (WHERE r.rater = 'driver') AS mean_driver_rating
      FROM (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL) r
      JOIN freights f ON f.id = r.freight_id WHERE f.driver_id IS NOT NULL GROUP BY 1, 2)
SELECT p.*, r.mean_company_rating, r.mean_driver_rating
FROM p LEFT JOIN r ON r.company_id = p.company_id AND r.driver_id = p.driver_id
"""


def build_signed_feedback(ratings: DataFrame) -> DataFrame:
    """Drivers' signed feedback on carriers: +1 per rating >= 4, -1 per rating <= 2."""
    r = ratings.filter((F.col("rater") == "driver") & F.col("rating").isNotNull()).distinct()
    sign = F.when(F.col("rating") >= 4, 1).when(F.col("rating") <= 2, -1).otherwise(0)
    return (r.groupBy("driver_id", "company_id").agg(F.sum(sign).alias("score"), F.count(F.lit(1)).alias("n"))
            .select("driver_id", "company_id", "score", F.abs("score").alias("confidence"), "n",
                    (F.col("score") / F.col("n")).alias("mean")))


SIGNED_FEEDBACK_COLUMNS = "driver_id bigint, company_id bigint, score bigint, confidence bigint, n bigint, mean double"


def signed_feedback(spark: SparkSession, base: str) -> DataFrame:
    """Signed feedback of drivers on carriers with confidence and counts."""
    return conform(build_signed_feedback(Tables(spark, base).ratings), SIGNED_FEEDBACK_COLUMNS)


SIGNED_FEEDBACK_SQL = """
SELECT driver_id, company_id, sum(s) AS score, abs(sum(s)) AS confidence, count(*) AS n, sum(s) / count(*) AS mean
FROM (SELECT DISTINCT * FROM ratings WHERE rater = 'driver' AND rating IS NOT NULL) r,
     LATERAL (SELECT CASE WHEN r.rating >= 4 THEN 1 WHEN r.rating <= 2 THEN -1 ELSE 0 END AS s)
GROUP BY driver_id, company_id
"""


def _index(df: DataFrame, col: str, out: str) -> DataFrame:
    """Dense 32-bit index of the distinct values of ``col`` (ALS needs int ids)."""
    return dense_rank_desc(df.select(col).distinct(), [col], out).withColumn(out, F.col(out) - 1)


def build_recommendations(feedback: DataFrame, k: int = 10, seed: int = 42, rank: int = 8,
                          max_iter: int = 15, reg: float = 0.05, alpha: float = 2.0) -> DataFrame:
    """Top-k carriers per driver from implicit-feedback ALS on signed scores.

    The signed score is the signal: positive means preference 1, negative
    preference 0, and |score| weighs the observation. Every carrier in the
    feedback is a candidate, seen carriers included; ranks 1..k have no ties
    (equal scores fall back to the carrier id).
    """
    from pyspark.ml.recommendation import ALS

    users = _index(feedback, "driver_id", "u")
    items = _index(feedback, "company_id", "i")
    train = (feedback.join(users, "driver_id").join(items, "company_id")
             .select("u", "i", F.col("score").cast("float").alias("r")))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank, maxIter=max_iter,
                regParam=reg, alpha=alpha, seed=seed, coldStartStrategy="drop", nonnegative=False).fit(train)
    drivers = model.userFactors.join(users, F.col("id") == F.col("u")).select(F.col("driver_id").alias("id"), "features")
    carriers = model.itemFactors.join(items, F.col("id") == F.col("i")).select(F.col("company_id").alias("id"), "features")
    return best_items(drivers, carriers, k).select(
        F.col("user").alias("driver_id"), "rank", F.col("item").alias("company_id"), "score")


def recommend(spark: SparkSession, base: str) -> DataFrame:
    """Top ten carriers per driver learned from signed feedback."""
    fb = build_signed_feedback(Tables(spark, base).ratings)
    return conform(build_recommendations(fb), "driver_id bigint, rank int, company_id bigint, score double")


BACKTEST_CUTOFF = dt.date(2025, 7, 1)


def build_recommender_backtest(ratings: DataFrame, cutoff: dt.date = BACKTEST_CUTOFF, k: int = 10) -> DataFrame:
    """How many later likes the learned recommendations foresee, against recommending the most liked carriers.

    Both models see only ratings before ``cutoff``. They are tested on the pairs of
    a driver and a carrier, each known by then, that have a positive score in the
    ratings since.
    """
    past = computed_once(build_signed_feedback(ratings.filter(F.col("created_at") < _ts(cutoff))).select("driver_id", "company_id", "score"))
    future = build_signed_feedback(ratings.filter(F.col("created_at") >= _ts(cutoff)))
    pairs = computed_once(future.filter("score > 0").select("driver_id", "company_id")
                          .join(past.select("driver_id").distinct(), "driver_id", "left_semi")
                          .join(past.select("company_id").distinct(), "company_id", "left_semi"))
    liked = past.groupBy("company_id").agg(F.sum("score").alias("likes")).orderBy(F.desc("likes"), "company_id").limit(k)
    popular = pairs.join(F.broadcast(liked), "company_id", "left_semi")
    learned = pairs.limit(0) if past.isEmpty() else pairs.join(build_recommendations(past, k), ["driver_id", "company_id"], "left_semi")
    hits = [df.agg(F.count("*").alias("hits")).select(F.lit(name).alias("model"), "hits") for name, df in (("popular", popular), ("learned", learned))]
    tested = pairs.agg(F.count_distinct("driver_id").alias("drivers"), F.count("*").alias("pairs"))
    return attach_scalars(hits[0].union(hits[1]), tested).withColumn("hit_rate", F.try_divide("hits", "pairs"))


def recommender_backtest_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of later likes among the ten carriers recommended before, learned and by popularity."""
    return conform(build_recommender_backtest(Tables(spark, base).ratings),
                   "model string, drivers bigint, pairs bigint, hits bigint, hit_rate double")


def build_kmeans_tiers(freights: DataFrame, seed: int = 7) -> DataFrame:
    """Three driver tiers from completed-contract count and mean price, named low, mid and high."""
    per = (freights.filter((F.col("status") == 300) & F.col("price").isNotNull() & F.col("driver_id").isNotNull())
           .groupBy("driver_id").agg(F.count(F.lit(1)).cast("double").alias("contracts"),
                                     F.avg(F.col("price") / 100).alias("mean_value")))
    return kmeans_named_tiers(per, ["contracts", "mean_value"], ["low", "mid", "high"], seed=seed)


def kmeans_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Drivers in three tiers clustered on completed-contract count and mean price."""
    return conform(build_kmeans_tiers(Tables(spark, base).freights),
                   "driver_id bigint, contracts bigint, mean_value double, tier string")


HOME = 0


def named_courses(attributes: DataFrame) -> DataFrame:
    """``attributes`` that name a course, trimmed and in lower case."""
    return attributes.withColumn("course", F.lower(F.trim("course"))).filter("course <> ''")


def build_driver_features(drivers: DataFrame, addresses: DataFrame, freights: DataFrame, attributes: DataFrame,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """One row per named driver: demographics, status, home, score, tier, experience, active months and courses.

    Home is the driver's type-0 address with the smallest (latitude,
    longitude), nulls last; active months are completed months from the
    first to the last start of a completed contract.
    """
    named = drivers.filter(blank_to_null("name").isNotNull())
    pick = F.struct(F.col("latitude").isNull(), "latitude", F.col("longitude").isNull(), "longitude")
    home = (addresses.filter(F.col("type") == HOME).groupBy("driver_id")
            .agg(F.min_by(F.struct(F.trim("city").alias("city"), trim_upper("state").alias("state"),
                                   "latitude", "longitude"), pick).alias("h")))
    work = (freights.filter((F.col("status") == 300) & F.col("driver_id").isNotNull())
            .groupBy("driver_id").agg(F.min("start_at").alias("f"), F.max("start_at").alias("l"),
                                      F.count(F.lit(1)).alias("completed")))
    exp = build_experience_years(named, as_of)
    courses = (named_courses(attributes).filter("driver_id is not null").groupBy("driver_id")
               .agg(F.sort_array(F.collect_set("course")).alias("courses")))
    return (named.select(F.col("id").alias("driver_id"), F.lower(F.trim("gender")).alias("gender"),
                         F.lower(F.trim("marital_status")).alias("marital_status"),
                         F.lower(F.trim("schooling")).alias("schooling"),
                         F.upper(blank_to_null("cnh_category")).alias("cnh"),
                         completed_years(F.col("birthday").cast("timestamp_ntz"), _ts(as_of)).alias("age"),
                         "status", "situation_enum", "score", tier_label("tier").alias("tier"))
            .join(home, "driver_id", "left").join(exp, "driver_id", "left").join(work, "driver_id", "left")
            .join(courses, "driver_id", "left")
            .select("driver_id", "gender", "marital_status", "schooling", "cnh", "age", "status", "situation_enum",
                    F.col("h.city").alias("home_city"), F.col("h.state").alias("home_state"),
                    F.col("h.latitude").alias("home_lat"), F.col("h.longitude").alias("home_lon"),
                    "score", "tier", F.col("months").alias("experience_months"),
                    F.col("years").alias("experience_years"), F.coalesce("completed", F.lit(0)).alias("completed"),
                    F.coalesce(completed_months("f", "l"), F.lit(0)).alias("active_months"),
                    F.coalesce("courses", F.array().cast("array<string>")).alias("courses")))


DRIVER_FEATURES_COLUMNS = ("driver_id bigint, gender string, marital_status string, schooling string, cnh string, "
                           "age int, status int, situation_enum int, home_city string, home_state string, "
                           "home_lat double, home_lon double, score double, tier string, experience_months int, "
                           "experience_years double, completed bigint, active_months int, courses array<string>")


def driver_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per named driver for the matching recommender."""
    t = Tables(spark, base)
    return conform(build_driver_features(t.drivers, t.driver_addresses, t.freights, t.matching_attributes), DRIVER_FEATURES_COLUMNS)


def build_carrier_features(companies: DataFrame, freights: DataFrame, since: dt.date = SINCE,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Carriers created since a date: fleet, status, contracts, recent activity and product adoption."""
    recent = (F.col("created_at") >= _ts(as_of - dt.timedelta(days=90))) & (F.col("created_at") < _ts(as_of))
    per = freights.groupBy("company_id").agg(F.count(F.lit(1)).alias("contracts"),
                                             F.max(F.when(recent, True).otherwise(False)).alias("active"))
    c = companies.filter(F.col("created_at") >= _ts(since)).withColumnRenamed("id", "company_id")
    return (c.join(per, "company_id", "left")
            .select("company_id", "qtd_trucks", "client_status", F.coalesce("contracts", F.lit(0)).alias("contracts"),
                    F.coalesce("active", F.lit(False)).alias("active"),
                    F.col("analyst_success_id").isNotNull().alias("has_analyst"), "content_at", "telemetry_at"))


CARRIER_FEATURES_COLUMNS = ("company_id bigint, qtd_trucks int, client_status int, contracts bigint, active boolean, "
                            "has_analyst boolean, content_at timestamp_ntz, telemetry_at timestamp_ntz")


def carrier_features(spark: SparkSession, base: str) -> DataFrame:
    """Carriers created since 2024 with fleet, status, analyst flag and product adoption dates."""
    t = Tables(spark, base)
    return conform(build_carrier_features(t.companies, t.freights), CARRIER_FEATURES_COLUMNS)


CARRIER_FEATURES_SQL = """
WITH p AS (SELECT company_id, count(*) AS contracts,
                  bool_or(created_at >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY AND created_at < TIMESTAMP '2026-01-01')
                    AS active FROM freights GROUP BY company_id)
SELECT c.id AS company_id, c.qtd_trucks, c.client_status, coalesce(p.contracts, 0) AS contracts,
       coalesce(p.active, false) AS active, c.analyst_success_id IS NOT NULL AS has_analyst, c.content_at, c.telemetry_at
FROM companies c LEFT JOIN p ON p.company_id = c.id WHERE c.created_at >= TIMESTAMP '2024-01-01'
"""


def build_contract_features(freights: DataFrame, addresses: DataFrame, since: dt.date = SINCE,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Completed, ended contracts since a date with positive days: codes, daily price and origin."""
    done = freights.filter((F.col("status") == 300) & F.col("end_at").isNotNull() & (F.col("end_at") < _ts(as_of))
                           & (F.col("created_at") >= _ts(since)) & (F.col("contract_days") > 0))
    origin = addresses.select(F.col("id").alias("origin"), F.trim("city").alias("city"),
                              trim_upper("state").alias("state"), "latitude", "longitude")
    code = {c: F.coalesce(F.col(c).cast("string"), F.lit("not informed")) for c in ("vehicle_id", "supply_id", "load_id")}
    return done.join(origin, "origin", "left").select(
        F.col("id").alias("contract_id"), "company_id", "driver_id", "type", code["vehicle_id"].alias("vehicle"),
        code["supply_id"].alias("trailer"), code["load_id"].alias("load"), "contract_days",
        F.round(F.col("price") / 100 / F.col("contract_days"), 2).alias("daily_price"), "city", "state",
        "latitude", "longitude", "start_at")


def build_pair_actions(driver_acts: DataFrame, carrier_acts: DataFrame) -> DataFrame:
    """Driver and carrier actions of every pair side by side, zero where a side did nothing."""
    d = driver_acts.select("driver_id", "company_id", "visited", "applied", F.col("likes").alias("driver_likes"),
                           F.col("dislikes").alias("driver_dislikes"))
    c = carrier_acts.select("driver_id", "company_id", "selected", F.col("likes").alias("carrier_likes"),
                            F.col("dislikes").alias("carrier_dislikes"))
    return d.join(c, ["driver_id", "company_id"], "full").na.fill(0)


def matching_features_job(spark: SparkSession, base: str, prefix: str = "matching") -> DataFrame:
    """Publish the driver, carrier, contract and pair-action tables the recommender reads.

    Returns one row per published table with its row count.
    """
    t = Tables(spark, base)
    tables = {
        f"{prefix}_drivers": conform(build_driver_features(t.drivers, t.driver_addresses, t.freights, t.matching_attributes),
                                     DRIVER_FEATURES_COLUMNS),
        f"{prefix}_carriers": conform(build_carrier_features(t.companies, t.freights), CARRIER_FEATURES_COLUMNS),
        f"{prefix}_contracts": build_contract_features(t.freights, t.company_addresses),
        f"{prefix}_pair_actions": build_pair_actions(
            build_driver_actions(t.driver_freight_history, t.freights, t.ratings),
            build_carrier_actions(t.freights, t.ratings)),
    }
    counts = []
    for name, df in tables.items():
        overwrite_table(df, name)
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                                                  "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def build_course_match(attributes: DataFrame, freights: DataFrame) -> DataFrame:
    """Per contract with a driver and demanded courses: how many the driver has taken, and the missing ones.

    Courses are compared trimmed and in lower case; repeated ones count once.
    """
    named = named_courses(attributes)
    demanded = named.filter("freight_id is not null").select(F.col("freight_id").alias("contract_id"), "course").distinct()
    taken = named.filter("driver_id is not null").select("driver_id", "course", F.lit(True).alias("taken")).distinct()
    drivers = freights.filter("driver_id is not null").select(F.col("id").alias("contract_id"), "driver_id")
    return (demanded.join(drivers, "contract_id").join(taken, ["driver_id", "course"], "left")
            .groupBy("contract_id", "driver_id").agg(
                F.count("*").alias("demanded"), F.count("taken").alias("held"),
                F.sort_array(F.collect_list(F.when(F.col("taken").isNull(), F.col("course")))).alias("missing")))


def course_match(spark: SparkSession, base: str) -> DataFrame:
    """Courses that contracts demand against the courses that their drivers have taken."""
    t = Tables(spark, base)
    return conform(build_course_match(t.matching_attributes, t.freights),
                   "contract_id bigint, driver_id bigint, demanded bigint, held bigint, missing array<string>")


COURSE_MATCH_SQL = """
WITH a AS (SELECT freight_id, driver_id, lower(trim(course)) AS course FROM matching_attributes WHERE trim(course) <> ''),
d AS (SELECT DISTINCT freight_id, course FROM a WHERE freight_id IS NOT NULL),
h AS (SELECT DISTINCT driver_id, course FROM a WHERE driver_id IS NOT NULL)
SELECT f.id AS contract_id, f.driver_id, count(*) AS demanded, count(h.course) AS held,
       coalesce(list(d.course ORDER BY d.course) FILTER (WHERE h.course IS NULL), []) AS missing
FROM d JOIN freights f ON f.id = d.freight_id AND f.driver_id IS NOT NULL
LEFT JOIN h ON h.driver_id = f.driver_id AND h.course = d.course
GROUP BY f.id, f.driver_id
"""
