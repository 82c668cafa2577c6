"""Advances and repeat work.

Which drivers keep working for the same carrier, how long those stretches
last, how much of a contract's value is paid out in advance and how much is
still owed, and when contract days are added or removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.functions.time import completed_months, completed_years, hours_between
from haulwise.functions.text import tier_label
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.operators.windows import runs_of_equal_values
from haulwise.sources.tables import Tables

DAILY = 1  # contract type code of daily contracts
ADVANCE, PAID = 1, 2  # payment order type and status codes


def driver_runs(freights: DataFrame) -> DataFrame:
    """All runs (length >= 1) of a driver's daily contracts with one carrier.

    Per driver, daily freights with a driver are ordered by (start_at, id); a
    run is a maximal stretch with the same company_id (time gaps do not break
    it). One window sort per driver, then a grouped aggregate per run.
    """
    daily = (freights.filter((F.col("type") == DAILY) & F.col("driver_id").isNotNull())
             .select("id", "driver_id", "company_id", "start_at", "end_at", "contract_days"))
    numbered = runs_of_equal_values(daily, ["driver_id"], ["start_at", "id"], "company_id")
    pos = F.struct("start_at", "id")
    return numbered.groupBy("driver_id", "run_no").agg(
        F.first("company_id").alias("company_id"),
        F.count(F.lit(1)).cast("int").alias("contracts"),
        F.min_by("start_at", pos).alias("first_start"),
        F.max_by("end_at", pos).alias("last_end"),
        F.sum("contract_days").alias("days"),
    )


def build_consecutive_runs(freights: DataFrame) -> DataFrame:
    """Runs of two or more consecutive daily contracts of a driver with one carrier."""
    return driver_runs(freights).filter("contracts >= 2")


def consecutive_runs(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of a driver's daily contracts with the same carrier (length >= 2)."""
    return conform(build_consecutive_runs(Tables(spark, base).freights), CONSECUTIVE_RUNS_COLUMNS)


CONSECUTIVE_RUNS_COLUMNS = ("driver_id bigint, run_no int, company_id bigint, contracts int, "
                            "first_start timestamp_ntz, last_end timestamp_ntz, days double")


CONSECUTIVE_RUNS_SQL = """
WITH daily AS (
  SELECT id, driver_id, company_id, start_at, end_at, contract_days,
         CASE WHEN lag(company_id) OVER w IS NOT DISTINCT FROM company_id
              AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS brk
  FROM freights WHERE type = 1 AND driver_id IS NOT NULL
  WINDOW w AS (PARTITION BY driver_id ORDER BY start_at, id)
), numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY driver_id ORDER BY start_at, id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM daily
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, run_no ORDER BY start_at, id) AS rn_first,
            row_number() OVER (PARTITION BY driver_id, run_no ORDER BY start_at DESC, id DESC) AS rn_last
  FROM numbered
)
SELECT driver_id, CAST(run_no AS INTEGER) AS run_no, any_value(company_id) AS company_id,
       CAST(count(*) AS INTEGER) AS contracts,
       max(CASE WHEN rn_first = 1 THEN start_at END) AS first_start,
       max(CASE WHEN rn_last = 1 THEN end_at END) AS last_end,
       sum(contract_days) AS days
FROM ranked GROUP BY driver_id, run_no HAVING count(*) >= 2
"""


def build_duration_profile(freights: DataFrame) -> DataFrame:
    """One-row profile of run lengths and completed daily contract lengths."""
    runs = build_consecutive_runs(freights).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.when(F.col("days") / F.col("contracts") > 7, 1.0).otherwise(0.0)).alias("run_share_over_7"),
        F.avg(F.when(F.col("days") / F.col("contracts") > 15, 1.0).otherwise(0.0)).alias("run_share_over_15"),
        F.coalesce(F.sum("contracts"), F.lit(0)).cast("bigint").alias("contracts_in_runs"),
    )
    daily = freights.filter(F.col("type") == DAILY)
    days = F.col("contract_days")
    done = F.col("status") == 300
    measured = done & days.isNotNull()
    shares = daily.agg(
        F.count(F.when(F.col("driver_id").isNotNull(), 1)).alias("contracts"),
        F.try_divide(F.count(F.when(measured & (days < 7), 1)), F.count(F.when(measured, 1))).alias("share_under_7"),
        F.try_divide(F.count(F.when(measured & days.between(7, 15), 1)), F.count(F.when(measured, 1))).alias("share_7_15"),
        F.try_divide(F.count(F.when(measured & (days > 15), 1)), F.count(F.when(measured, 1))).alias("share_over_15"),
    )
    return attach_scalars(runs, shares).select(
        "runs", "run_share_over_7", "run_share_over_15", "contracts_in_runs", "contracts",
        "share_under_7", "share_7_15", "share_over_15")


def duration_profile(spark: SparkSession, base: str) -> DataFrame:
    """Shares of runs averaging over 7 and 15 days per contract, and of completed lengths."""
    return conform(build_duration_profile(Tables(spark, base).freights), DURATION_PROFILE_COLUMNS)


DURATION_PROFILE_COLUMNS = ("runs bigint, run_share_over_7 double, run_share_over_15 double, "
                            "contracts_in_runs bigint, contracts bigint, share_under_7 double, "
                            "share_7_15 double, share_over_15 double")


DURATION_PROFILE_SQL = f"""
WITH runs AS ({CONSECUTIVE_RUNS_SQL}),
r AS (
  SELECT count(*) AS runs,
         avg(CASE WHEN days / contracts > 7 THEN 1.0 ELSE 0.0 END) AS run_share_over_7,
         avg(CASE WHEN days / contracts > 15 THEN 1.0 ELSE 0.0 END) AS run_share_over_15,
         CAST(coalesce(sum(contracts), 0) AS BIGINT) AS contracts_in_runs
  FROM runs
), s AS (
  SELECT count(*) FILTER (WHERE driver_id IS NOT NULL) AS contracts,
         count(*) FILTER (WHERE status = 300 AND contract_days < 7)
           / count(*) FILTER (WHERE status = 300 AND contract_days IS NOT NULL) AS share_under_7,
         count(*) FILTER (WHERE status = 300 AND contract_days BETWEEN 7 AND 15)
           / count(*) FILTER (WHERE status = 300 AND contract_days IS NOT NULL) AS share_7_15,
         count(*) FILTER (WHERE status = 300 AND contract_days > 15)
           / count(*) FILTER (WHERE status = 300 AND contract_days IS NOT NULL) AS share_over_15
  FROM freights WHERE type = 1
)
SELECT runs, run_share_over_7, run_share_over_15, contracts_in_runs, contracts,
       share_under_7, share_7_15, share_over_15 FROM r, s
"""


def build_advance_facts(payments: DataFrame, freights: DataFrame, drivers: DataFrame,
                        as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Paid advances with their share of the contract value and driver context.

    The driver's first freight start is pre-aggregated per driver before the
    join, so no freight row is joined more than once.
    """
    advances = (payments.filter((F.col("type") == ADVANCE) & (F.col("status") == PAID))
                .select(F.col("freight_id").alias("contract_id"), "driver_id", "amount", "created_at")
                .distinct())
    first_start = (freights.filter(F.col("driver_id").isNotNull())
                   .groupBy("driver_id").agg(F.min("start_at").alias("first_start")))
    prices = freights.select(F.col("id").alias("contract_id"), "price")
    people = drivers.select(F.col("id").alias("driver_id"), "birthday", "tier")
    as_of_ts = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    return (
        advances.join(prices, "contract_id")
        .join(people, "driver_id")
        .join(first_start, "driver_id", "left")
        .select(
            "contract_id", "driver_id", "amount", "created_at",
            F.when(F.col("price") != 0, F.col("amount") / F.col("price")).alias("share"),
            completed_years(F.col("birthday").cast("timestamp_ntz"), as_of_ts).alias("age"),
            tier_label("tier").alias("tier"),
            completed_months("first_start", "created_at").alias("months_since_first"),
        )
    )


def advance_facts(spark: SparkSession, base: str) -> DataFrame:
    """Paid advances with share of contract value, driver age, tier and tenure in months."""
    t = Tables(spark, base)
    return conform(build_advance_facts(t.payment_orders, t.freights, t.drivers), ADVANCE_FACTS_COLUMNS)


ADVANCE_FACTS_COLUMNS = ("contract_id bigint, driver_id bigint, amount bigint, created_at timestamp_ntz, "
                         "share double, age int, tier string, months_since_first int")


ADVANCE_FACTS_SQL = """
WITH adv AS (
  SELECT DISTINCT freight_id AS contract_id, driver_id, amount, created_at
  FROM freights_payment_orders WHERE type = 1 AND status = 2
), firsts AS (
  SELECT driver_id, min(start_at) AS first_start FROM freights WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT a.contract_id, a.driver_id, a.amount, a.created_at,
       CASE WHEN f.price <> 0 THEN a.amount / f.price END AS share,
       CAST(date_part('year', age(TIMESTAMP '2026-01-01', CAST(d.birthday AS TIMESTAMP))) AS INTEGER) AS age,
       CASE WHEN length(trim(d.tier)) > 0
            THEN upper(substr(trim(d.tier), 1, 1)) || lower(substr(trim(d.tier), 2)) END AS tier,
       CAST(date_part('year', age(a.created_at, fs.first_start)) * 12
            + date_part('month', age(a.created_at, fs.first_start)) AS INTEGER) AS months_since_first
FROM adv a JOIN freights f ON f.id = a.contract_id
JOIN drivers d ON d.id = a.driver_id
LEFT JOIN firsts fs ON fs.driver_id = a.driver_id
"""


def build_receivable_balance(payments: DataFrame, freights: DataFrame) -> DataFrame:
    """Share of contract value still owed after paid orders, for contracts with a paid advance."""
    paid_orders = payments.filter(F.col("status") == PAID).distinct()
    per_contract = paid_orders.groupBy("freight_id").agg(
        F.sum("amount").alias("paid"),
        F.max(F.when(F.col("type") == ADVANCE, True).otherwise(False)).alias("has_advance"),
    ).filter("has_advance")
    balance = (F.col("price") - F.col("paid")) / F.col("price")
    rounded = F.round(F.col("balance"), 1)
    band = (F.when(rounded <= 0.5, rounded).when(rounded <= 0.6, 0.6)
            .when(rounded <= 0.8, 0.8).otherwise(1.0))
    return (
        per_contract.join(freights.filter(F.col("price") > 0).select(F.col("id").alias("freight_id"), "price"),
                          "freight_id")
        .withColumn("balance", balance)
        .select(F.col("freight_id").alias("contract_id"), "price", F.col("paid").cast("bigint").alias("paid"),
                "balance", band.alias("band"), (F.col("balance") >= 0.5).alias("high"))
    )


def receivable_balance(spark: SparkSession, base: str) -> DataFrame:
    """Per contract with a paid advance, the share still owed and its band."""
    t = Tables(spark, base)
    return conform(build_receivable_balance(t.payment_orders, t.freights), RECEIVABLE_BALANCE_COLUMNS)


RECEIVABLE_BALANCE_COLUMNS = ("contract_id bigint, price bigint, paid bigint, balance double, band double, "
                              "high boolean")


RECEIVABLE_BALANCE_SQL = """
WITH paid AS (SELECT DISTINCT * FROM freights_payment_orders WHERE status = 2),
per AS (
  SELECT freight_id, sum(amount) AS paid, bool_or(type = 1) AS has_advance FROM paid GROUP BY freight_id
), b AS (
  SELECT p.freight_id AS contract_id, f.price, CAST(p.paid AS BIGINT) AS paid,
         (f.price - p.paid) / f.price AS balance
  FROM per p JOIN freights f ON f.id = p.freight_id WHERE p.has_advance AND f.price > 0
)
SELECT contract_id, price, paid, balance,
       CASE WHEN round(balance, 1) <= 0.5 THEN round(balance, 1)
            WHEN round(balance, 1) <= 0.6 THEN 0.6
            WHEN round(balance, 1) <= 0.8 THEN 0.8 ELSE 1.0 END AS band,
       balance >= 0.5 AS high
FROM b
"""


def build_day_adjustments(extra_days: DataFrame, freights: DataFrame) -> DataFrame:
    """Day additions and removals on daily contracts, offset from the contract end."""
    daily = (freights.filter((F.col("type") == DAILY) & F.col("end_at").isNotNull())
             .select(F.col("id").alias("freight_id"), "end_at"))
    return extra_days.join(daily, "freight_id").select(
        F.col("freight_id").alias("contract_id"),
        F.when(F.col("type") == 0, "add").when(F.col("type") == 1, "remove").alias("kind"),
        "status", "days", "created_at",
        hours_between("end_at", "created_at").alias("offset_hours"),
        (F.col("created_at") > F.col("end_at")).alias("late"),
    )


def day_adjustments(spark: SparkSession, base: str) -> DataFrame:
    """Day additions and removals on daily contracts and whether they came after the end."""
    t = Tables(spark, base)
    return conform(build_day_adjustments(t.extra_days, t.freights), DAY_ADJUSTMENTS_COLUMNS)


DAY_ADJUSTMENTS_COLUMNS = ("contract_id bigint, kind string, status int, days double, "
                           "created_at timestamp_ntz, offset_hours double, late boolean")


DAY_ADJUSTMENTS_SQL = """
SELECT e.freight_id AS contract_id,
       CASE WHEN e.type = 0 THEN 'add' WHEN e.type = 1 THEN 'remove' END AS kind,
       e.status, e.days, e.created_at,
       date_diff('microsecond', f.end_at, e.created_at) / 3.6e9 AS offset_hours,
       e.created_at > f.end_at AS late
FROM freight_extra_days e JOIN freights f ON f.id = e.freight_id
WHERE f.type = 1 AND f.end_at IS NOT NULL
"""
