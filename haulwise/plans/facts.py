"""Fact tables: contracts, applications, reimbursements, cancellations,
checks, calendars and labels, the shared inputs of the studies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions.geo import haversine_km
from haulwise.functions.text import blank_to_null, label_from, trim_upper
from haulwise.functions.time import iso_weekday, plausible_year, ten_day_start
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.sources.tables import Tables

# Contract type and status labels used by the reports.
CONTRACT_TYPE_LABELS = {1: "Diária", 2: "Coleta/Entrega", 3: "Ajudante", 4: "Viagem"}
CONTRACT_STATUS_LABELS = {100: "application", 200: "selected", 300: "completed", 900: "cancelled"}

CANCELLED, COMPLETED = 900, 300
CARRIER_CANCELLED = 1


def dedup_change_log(histories: DataFrame) -> DataFrame:
    """One row per change-log id; re-ingested copies share the id and the values."""
    return histories.dropDuplicates(["id"])


def build_contract_facts(freights: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per freight with origin city and state and the volume-study dimensions."""
    origin = addresses.select(F.col("id").alias("origin"), F.trim("city").alias("city"),
                              trim_upper("state").alias("state"))
    return freights.join(origin, "origin", "left").select(
        F.col("id").alias("contract_id"), "created_at", "start_at", "city", "state", "type",
        F.col("contract_days").alias("days"), (F.col("price") / 100).alias("value"),
        F.coalesce(F.col("vehicle_id").cast("string"), F.lit("not informed")).alias("vehicle"),
        F.coalesce(F.col("supply_id").cast("string"), F.lit("not informed")).alias("trailer"),
    )


CONTRACT_FACTS_COLUMNS = ("contract_id bigint, created_at timestamp_ntz, start_at timestamp_ntz, city string, "
                          "state string, type int, days double, value double, vehicle string, trailer string")


def contract_facts(spark: SparkSession, base: str) -> DataFrame:
    """Contracts with origin city and state, type, days, value, vehicle and trailer codes."""
    t = Tables(spark, base)
    return conform(build_contract_facts(t.freights, t.company_addresses), CONTRACT_FACTS_COLUMNS)


CONTRACT_FACTS_SQL = """
SELECT f.id AS contract_id, f.created_at, f.start_at, trim(a.city) AS city,
       CASE WHEN length(trim(a.state)) > 0 THEN upper(trim(a.state)) END AS state,
       f.type, f.contract_days AS days, f.price / 100 AS value,
       coalesce(CAST(f.vehicle_id AS VARCHAR), 'not informed') AS vehicle,
       coalesce(CAST(f.supply_id AS VARCHAR), 'not informed') AS trailer
FROM freights f LEFT JOIN company_addresses a ON a.id = f.origin
"""


def build_application_facts(visits: DataFrame, facts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct applications joined to the contract's facts and the driver's licence class."""
    apps = (visits.filter(F.col("candidate_at").isNotNull())
            .select(F.col("freight_id").alias("contract_id"), "driver_id", "candidate_at").distinct())
    lic = drivers.select(F.col("id").alias("driver_id"), F.upper(blank_to_null("cnh_category")).alias("cnh"))
    return (apps.join(facts.select("contract_id", "city", "state", "type", "vehicle"), "contract_id")
            .join(lic, "driver_id"))


APPLICATION_FACTS_COLUMNS = ("contract_id bigint, driver_id bigint, candidate_at timestamp_ntz, city string, "
                             "state string, type int, vehicle string, cnh string")


def application_facts(spark: SparkSession, base: str) -> DataFrame:
    """Applications to contracts with the contract's dimensions and the driver's licence class."""
    t = Tables(spark, base)
    facts = build_contract_facts(t.freights, t.company_addresses)
    return conform(build_application_facts(t.driver_freight_history, facts, t.drivers), APPLICATION_FACTS_COLUMNS)


APPLICATION_FACTS_SQL = f"""
WITH facts AS ({CONTRACT_FACTS_SQL}),
apps AS (SELECT DISTINCT freight_id AS contract_id, driver_id, candidate_at
         FROM driver_freight_history WHERE candidate_at IS NOT NULL)
SELECT a.contract_id, a.driver_id, a.candidate_at, c.city, c.state, c.type, c.vehicle,
       CASE WHEN length(trim(d.cnh_category)) > 0 THEN upper(trim(d.cnh_category)) END AS cnh
FROM apps a JOIN facts c ON c.contract_id = a.contract_id JOIN drivers d ON d.id = a.driver_id
"""


def build_reimbursement_facts(reimbursements: DataFrame, freights: DataFrame) -> DataFrame:
    """Decided reimbursements with contract value, days, weekday, carrier and driver.

    ``updated_at`` (the last change of the claim) is carried along when present.
    """
    contract = freights.select(F.col("id").alias("freight_id"), "company_id",
                               F.col("driver_id"), "price", "contract_days")
    return (reimbursements.filter(F.col("decided_at").isNotNull())
            .join(contract, "freight_id")
            .select("id", F.col("freight_id").alias("contract_id"), "company_id", "driver_id",
                    (F.col("amount") / 100).alias("amount"), (F.col("price") / 100).alias("contract_value"),
                    "contract_days", iso_weekday("created_at").alias("weekday"),
                    F.coalesce("type", F.lit("")).alias("type"),
                    F.coalesce("description", F.lit("")).alias("description"),
                    "created_at", "decided_at",
                    *[c for c in ("updated_at",) if c in reimbursements.columns]))


def build_bonus_facts(bonuses: DataFrame, freights: DataFrame, drivers: DataFrame, companies: DataFrame) -> DataFrame:
    """Every bonus with its contract's value, days, weekday, driver and carrier; what is missing is null."""
    contract = freights.select(F.col("id").alias("contract_id"), (F.col("price") / 100).alias("contract_value"),
                               "contract_days", "day_of_week", "driver_id", "company_id")
    return (bonuses.select(F.col("id").alias("bonus_id"), "contract_id", (F.col("price") / 100).alias("value"), "updated_at")
            .join(contract, "contract_id", "left")
            .join(drivers.select(F.col("id").alias("driver_id"), F.col("name").alias("driver_name")), "driver_id", "left")
            .join(companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name")), "company_id", "left"))


def bonus_facts(spark: SparkSession, base: str) -> DataFrame:
    """Bonuses paid to drivers, in the context of their contracts."""
    t = Tables(spark, base)
    return conform(build_bonus_facts(t.bonuses, t.freights, t.drivers, t.companies),
                   "bonus_id bigint, contract_id bigint, value double, updated_at timestamp_ntz, contract_value double, "
                   "contract_days double, day_of_week string, driver_id bigint, driver_name string, company_name string")


BONUS_FACTS_SQL = """
SELECT b.id AS bonus_id, b.contract_id, b.price / 100 AS value, b.updated_at, f.price / 100 AS contract_value,
       f.contract_days, f.day_of_week, f.driver_id, d.name AS driver_name, c.name AS company_name
FROM driver_contract_bonuses b LEFT JOIN freights f ON f.id = b.contract_id
LEFT JOIN drivers d ON d.id = f.driver_id LEFT JOIN companies c ON c.id = f.company_id
"""


REIMBURSEMENT_FACTS_COLUMNS = ("id bigint, contract_id bigint, company_id bigint, driver_id bigint, amount double, "
                               "contract_value double, contract_days double, weekday int, type string, "
                               "description string, created_at timestamp_ntz, decided_at timestamp_ntz")


def reimbursement_facts(spark: SparkSession, base: str) -> DataFrame:
    """Decided reimbursements with contract value, days, weekday, carrier and driver."""
    t = Tables(spark, base)
    return conform(build_reimbursement_facts(t.reimbursements, t.freights), REIMBURSEMENT_FACTS_COLUMNS)


REIMBURSEMENT_FACTS_SQL = """
SELECT r.id, r.freight_id AS contract_id, f.company_id, f.driver_id, r.amount / 100 AS amount,
       f.price / 100 AS contract_value, f.contract_days, CAST(isodow(r.created_at) AS INTEGER) AS weekday,
       coalesce(r.type, '') AS type, coalesce(r.description, '') AS description, r.created_at, r.decided_at
FROM reimbursements r JOIN freights f ON f.id = r.freight_id
WHERE r.decided_at IS NOT NULL
"""


def build_cancellation_facts(freights: DataFrame, histories: DataFrame, addresses: DataFrame) -> DataFrame:
    """Carrier cancellations, one row per logged change to cancelled."""
    cancelled = (freights.filter((F.col("status") == CANCELLED) & (F.col("reason") == CARRIER_CANCELLED))
                 .select(F.col("id").alias("freight_id"), "type", "origin"))
    changes = (dedup_change_log(histories.filter((F.col("key") == "status") & (F.col("new_value") == "900")))
               .select("freight_id", F.col("id").alias("history_id"), F.col("created_at").alias("cancelled_at")))
    origin = addresses.select(F.col("id").alias("origin"), F.trim("city").alias("city"),
                              F.trim("state").alias("state"))
    return (cancelled.join(changes, "freight_id").join(origin, "origin", "left")
            .withColumnRenamed("freight_id", "contract_id"))


CANCELLATION_FACTS_COLUMNS = ("contract_id bigint, history_id bigint, type int, city string, state string, "
                              "cancelled_at timestamp_ntz")


def cancellation_facts(spark: SparkSession, base: str) -> DataFrame:
    """Contracts cancelled by the carrier, one row per logged change to cancelled."""
    t = Tables(spark, base)
    return conform(build_cancellation_facts(t.freights, t.freight_histories, t.company_addresses),
                   CANCELLATION_FACTS_COLUMNS)


CANCELLATION_FACTS_SQL = """
WITH h AS (SELECT DISTINCT id, freight_id, created_at FROM freight_histories
           WHERE key = 'status' AND new_value = '900')
SELECT f.id AS contract_id, h.id AS history_id, f.type, trim(a.city) AS city, trim(a.state) AS state,
       h.created_at AS cancelled_at
FROM freights f JOIN h ON h.freight_id = f.id LEFT JOIN company_addresses a ON a.id = f.origin
WHERE f.status = 900 AND f.reason = 1
"""


def build_calendar_features(freights: DataFrame) -> DataFrame:
    """Calendar attributes of each contract's start time."""
    s = F.col("start_at")
    hour = F.hour(s)
    return freights.select(
        F.col("id").alias("contract_id"), F.to_date(s).alias("date"), hour.alias("hour"),
        F.dayofmonth(s).alias("day"), F.month(s).alias("month"), F.year(s).alias("year"),
        iso_weekday(s).alias("weekday"), F.dayofyear(s).alias("day_of_year"), F.quarter(s).alias("quarter"),
        F.when(F.month(s) <= 6, 1).otherwise(2).alias("semester"),
        F.when(hour.between(5, 11), "morning").when(hour.between(12, 17), "afternoon")
        .otherwise("night").alias("period"),
        ten_day_start(s).alias("ten_day"),
    )


CALENDAR_FEATURES_COLUMNS = ("contract_id bigint, date date, hour int, day int, month int, year int, weekday int, "
                             "day_of_year int, quarter int, semester int, period string, ten_day date")


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar attributes of each contract's start time, with day period and semester."""
    return conform(build_calendar_features(Tables(spark, base).freights), CALENDAR_FEATURES_COLUMNS)


CALENDAR_FEATURES_SQL = """
SELECT id AS contract_id, CAST(start_at AS DATE) AS date, CAST(hour(start_at) AS INTEGER) AS hour,
       CAST(day(start_at) AS INTEGER) AS day, CAST(month(start_at) AS INTEGER) AS month,
       CAST(year(start_at) AS INTEGER) AS year, CAST(isodow(start_at) AS INTEGER) AS weekday,
       CAST(dayofyear(start_at) AS INTEGER) AS day_of_year, CAST(quarter(start_at) AS INTEGER) AS quarter,
       CASE WHEN month(start_at) <= 6 THEN 1 ELSE 2 END AS semester,
       CASE WHEN hour(start_at) BETWEEN 5 AND 11 THEN 'morning'
            WHEN hour(start_at) BETWEEN 12 AND 17 THEN 'afternoon' ELSE 'night' END AS period,
       make_date(year(start_at), month(start_at),
                 CASE WHEN day(start_at) <= 10 THEN 1 WHEN day(start_at) <= 20 THEN 11 ELSE 21 END) AS ten_day
FROM freights
"""


def build_enum_labels(freights: DataFrame, type_labels: dict | None = None,
                      status_labels: dict | None = None) -> DataFrame:
    """Attach labels to type and status codes from lookups given as parameters."""
    type_labels = CONTRACT_TYPE_LABELS if type_labels is None else type_labels
    status_labels = CONTRACT_STATUS_LABELS if status_labels is None else status_labels
    return freights.select(F.col("id").alias("contract_id"),
                           label_from(type_labels, "type").alias("type_label"),
                           label_from(status_labels, "status").alias("status_label"))


def register_label_functions(spark: SparkSession, type_labels: dict | None = None, status_labels: dict | None = None) -> None:
    """Let SQL of this session call ``freights_type(type)`` and ``freights_status(status)`` for a code's label.

    They are SQL functions: Spark puts their text into the plan of each query.
    """
    for name, labels in (("freights_type", type_labels or CONTRACT_TYPE_LABELS), ("freights_status", status_labels or CONTRACT_STATUS_LABELS)):
        cases = " ".join(f"WHEN {int(code)} THEN '{label.replace(chr(39), chr(92) + chr(39))}'" for code, label in labels.items())
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(code INT) RETURNS STRING RETURN CASE code {cases} END")


def enum_labels(spark: SparkSession, base: str) -> DataFrame:
    """Contract type and status labels from lookup parameters."""
    return conform(build_enum_labels(Tables(spark, base).freights),
                   "contract_id bigint, type_label string, status_label string")


ENUM_LABELS_SQL = """
SELECT id AS contract_id,
       CASE type WHEN 1 THEN 'Diária' WHEN 2 THEN 'Coleta/Entrega' WHEN 3 THEN 'Ajudante' WHEN 4 THEN 'Viagem' END
         AS type_label,
       CASE status WHEN 100 THEN 'application' WHEN 200 THEN 'selected' WHEN 300 THEN 'completed'
                   WHEN 900 THEN 'cancelled' END AS status_label
FROM freights
"""


HOME = 0  # address type of a driver's home
CHECK_STAGES = {1: "initial", 2: "final"}


def build_checklist_distances(reviews: DataFrame, freights: DataFrame, company_addresses: DataFrame,
                              driver_addresses: DataFrame) -> DataFrame:
    """Vehicle checks with their distance in km to the contract origin and the driver's home.

    The home is chosen per driver by an aggregate (smallest latitude, then
    longitude, nulls last), so each check joins at most one home row.
    """
    origin = (freights.select(F.col("id").alias("freight_id"), "origin")
              .join(company_addresses.select(F.col("id").alias("origin"), F.col("latitude").alias("o_lat"),
                                             F.col("longitude").alias("o_lon")), "origin", "left"))
    homes = driver_addresses.filter(F.col("type") == HOME).select("driver_id", "latitude", "longitude").distinct()
    pick = F.struct(F.col("latitude").isNull(), F.col("latitude"), F.col("longitude").isNull(), F.col("longitude"))
    home = homes.groupBy("driver_id").agg(F.min_by(F.struct("latitude", "longitude"), pick).alias("h"))
    return (
        reviews.join(origin, "freight_id", "left").join(home, "driver_id", "left")
        .select("id", F.col("freight_id").alias("contract_id"), "driver_id",
                label_from(CHECK_STAGES, "type").alias("stage"),
                haversine_km(F.col("latitude"), F.col("longitude"), F.col("o_lat"), F.col("o_lon")).alias("km_origin"),
                haversine_km(F.col("latitude"), F.col("longitude"), F.col("h.latitude"),
                             F.col("h.longitude")).alias("km_home"))
    )


def checklist_distances(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle checks with distance to the contract's origin and to the driver's home."""
    t = Tables(spark, base)
    return conform(build_checklist_distances(t.vehicle_reviews, t.freights, t.company_addresses, t.driver_addresses),
                   "id bigint, contract_id bigint, driver_id bigint, stage string, km_origin double, km_home double")


_HAVERSINE = ("CASE WHEN {a1} IS NOT NULL AND {a2} IS NOT NULL AND {b1} IS NOT NULL AND {b2} IS NOT NULL THEN "
              "2 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians({b1} - {a1}) / 2), 2) + cos(radians({a1})) "
              "* cos(radians({b1})) * pow(sin(radians({b2} - {a2}) / 2), 2), 0.0), 1.0))) END")

CHECKLIST_DISTANCES_SQL = f"""
WITH homes AS (SELECT DISTINCT driver_id, latitude, longitude FROM driver_addresses WHERE type = 0),
home AS (
  SELECT driver_id, latitude AS h_lat, longitude AS h_lon FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY latitude NULLS LAST, longitude NULLS LAST) AS rn
    FROM homes) WHERE rn = 1
)
SELECT v.id, v.freight_id AS contract_id, v.driver_id,
       CASE v.type WHEN 1 THEN 'initial' WHEN 2 THEN 'final' END AS stage,
       {_HAVERSINE.format(a1='v.latitude', a2='v.longitude', b1='a.latitude', b2='a.longitude')} AS km_origin,
       {_HAVERSINE.format(a1='v.latitude', a2='v.longitude', b1='h.h_lat', b2='h.h_lon')} AS km_home
FROM vehicle_reviews v
LEFT JOIN freights f ON f.id = v.freight_id
LEFT JOIN company_addresses a ON a.id = f.origin
LEFT JOIN home h ON h.driver_id = v.driver_id
"""


def build_state_type_pivot(freights: DataFrame, addresses: DataFrame, types=(1, 2, 3, 4)) -> DataFrame:
    """Contracts per origin state and type as a zero-filled crosstab with totals and shares."""
    state = addresses.select(F.col("id").alias("origin"), trim_upper("state").alias("state"))
    per = (freights.select("origin", "type").join(state, "origin", "left")
           .withColumn("state", F.coalesce("state", F.lit("unknown"))))
    wide = per.groupBy("state").pivot("type", list(types)).count().na.fill(0)
    totals = per.groupBy("state").agg(F.count(F.lit(1)).alias("total"))
    long = wide.unpivot("state", [str(t) for t in types], "type", "contracts")
    return (long.join(totals, "state")
            .select("state", F.col("type").cast("int").alias("type"), "contracts", "total",
                    (100.0 * F.col("contracts") / F.col("total")).alias("pct")))


def state_type_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Contracts per origin state and type, zero filled, with row totals and percentages."""
    t = Tables(spark, base)
    return conform(build_state_type_pivot(t.freights, t.company_addresses),
                   "state string, type int, contracts bigint, total bigint, pct double")


STATE_TYPE_PIVOT_SQL = """
WITH per AS (
  SELECT coalesce(CASE WHEN length(trim(a.state)) > 0 THEN upper(trim(a.state)) END, 'unknown') AS state, f.type
  FROM freights f LEFT JOIN company_addresses a ON a.id = f.origin
), states AS (SELECT state, count(*) AS total FROM per GROUP BY state),
types AS (SELECT unnest([1, 2, 3, 4]) AS type)
SELECT s.state, CAST(t.type AS INTEGER) AS type,
       (SELECT count(*) FROM per p WHERE p.state = s.state AND p.type = t.type) AS contracts, s.total,
       100.0 * (SELECT count(*) FROM per p WHERE p.state = s.state AND p.type = t.type) / s.total AS pct
FROM states s CROSS JOIN types t
"""


def build_claim_type_list(reimbursements: DataFrame) -> DataFrame:
    """Per contract, its distinct claim types (trimmed, lower case) sorted and comma-joined."""
    kinds = F.array_sort(F.collect_set(F.lower(F.trim("type"))))
    return (reimbursements.groupBy(F.col("freight_id").alias("contract_id"))
            .agg(kinds.alias("k"))
            .select("contract_id", F.when(F.size("k") > 0, F.array_join("k", ", ")).alias("types")))


def claim_type_list(spark: SparkSession, base: str) -> DataFrame:
    """Per contract, its distinct reimbursement types as one ordered comma-joined text."""
    return conform(build_claim_type_list(Tables(spark, base).reimbursements), "contract_id bigint, types string")


CLAIM_TYPE_LIST_SQL = """
SELECT freight_id AS contract_id,
       CASE WHEN count(type) > 0
            THEN array_to_string(list_sort(list(DISTINCT lower(trim(type))) FILTER (WHERE type IS NOT NULL)), ', ')
       END AS types
FROM reimbursements GROUP BY freight_id
"""


def build_date_spine(freights: DataFrame) -> DataFrame:
    """One row per day from the first to the last plausible contract start, with start counts."""
    starts = freights.filter(plausible_year("start_at")).select(F.to_date("start_at").alias("date"))
    bounds = starts.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    counts = starts.groupBy("date").agg(F.count(F.lit(1)).alias("contracts"))
    return (spine.join(counts, "date", "left")
            .select("date", iso_weekday("date").alias("weekday"), F.month("date").alias("month"),
                    F.year("date").alias("year"), F.coalesce("contracts", F.lit(0)).alias("contracts")))


def date_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every day between the first and last contract start with weekday, month, year and starts."""
    return conform(build_date_spine(Tables(spark, base).freights),
                   "date date, weekday int, month int, year int, contracts bigint")


DATE_SPINE_SQL = """
WITH s AS (SELECT CAST(start_at AS DATE) AS date FROM freights WHERE year(start_at) BETWEEN 1677 AND 2262),
spine AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM s),
c AS (SELECT date, count(*) AS contracts FROM s GROUP BY date)
SELECT spine.date, CAST(isodow(spine.date) AS INTEGER) AS weekday, CAST(month(spine.date) AS INTEGER) AS month,
       CAST(year(spine.date) AS INTEGER) AS year, coalesce(c.contracts, 0) AS contracts
FROM spine LEFT JOIN c ON c.date = spine.date
"""


def build_compare_distributions(freights: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Share of contracts per type in the last 365 days against the 365 days before."""
    end = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    mid = F.lit(dt.datetime.combine(as_of - dt.timedelta(days=365), dt.time())).cast("timestamp_ntz")
    start = F.lit(dt.datetime.combine(as_of - dt.timedelta(days=730), dt.time())).cast("timestamp_ntz")
    c = F.col("created_at")
    tagged = freights.select("type", F.when((c >= mid) & (c < end), "a").when((c >= start) & (c < mid), "b")
                             .alias("w")).filter(F.col("w").isNotNull())
    per = tagged.groupBy("type").agg(F.count(F.when(F.col("w") == "a", 1)).alias("na"),
                                     F.count(F.when(F.col("w") == "b", 1)).alias("nb"))
    sizes = tagged.agg(F.count(F.when(F.col("w") == "a", 1)).alias("sa"),
                       F.count(F.when(F.col("w") == "b", 1)).alias("sb"))
    pct_a = F.coalesce(100.0 * F.col("na") / F.nullif(F.col("sa"), F.lit(0)), F.lit(0.0))
    pct_b = F.coalesce(100.0 * F.col("nb") / F.nullif(F.col("sb"), F.lit(0)), F.lit(0.0))
    return (attach_scalars(per, sizes).select("type", pct_a.alias("pct_a"), pct_b.alias("pct_b"))
            .withColumn("diff", F.col("pct_a") - F.col("pct_b")))


def compare_distributions(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of contracts per type in the last year against the year before."""
    return conform(build_compare_distributions(Tables(spark, base).freights),
                   "type int, pct_a double, pct_b double, diff double")


COMPARE_DISTRIBUTIONS_SQL = """
WITH t AS (
  SELECT type, CASE WHEN created_at >= TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AND created_at < TIMESTAMP '2026-01-01'
                    THEN 'a'
                    WHEN created_at >= TIMESTAMP '2026-01-01' - INTERVAL 730 DAY
                     AND created_at < TIMESTAMP '2026-01-01' - INTERVAL 365 DAY THEN 'b' END AS w
  FROM freights
), t2 AS (SELECT * FROM t WHERE w IS NOT NULL),
s AS (SELECT count(*) FILTER (WHERE w = 'a') AS sa, count(*) FILTER (WHERE w = 'b') AS sb FROM t2)
SELECT type, coalesce(100.0 * count(*) FILTER (WHERE w = 'a') / nullif(any_value(sa), 0), 0.0) AS pct_a,
       coalesce(100.0 * count(*) FILTER (WHERE w = 'b') / nullif(any_value(sb), 0), 0.0) AS pct_b,
       coalesce(100.0 * count(*) FILTER (WHERE w = 'a') / nullif(any_value(sa), 0), 0.0)
       - coalesce(100.0 * count(*) FILTER (WHERE w = 'b') / nullif(any_value(sb), 0), 0.0) AS diff
FROM t2, s GROUP BY type
"""
