"""Demand and supply volume: daily series per state, exponential trends with
a spread, seasonal forecasts, backtests, analog projections and a daily
count regressor.

Every series is computed for all states in one plan: fits are aggregates
(``regr_slope``/``regr_intercept``) grouped by state, not loops over states.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.functions.text import trim_upper
from haulwise.functions.time import iso_weekday, plausible_year
from haulwise.operators.polyfit import fit_polynomial, polynomial_value
from haulwise.operators.reshape import json_fields
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.plans.seasons import build_seasonal_posterior
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
HORIZON_DAYS = 365
FIT_DATES = 365  # the trend is fitted on this many most recent observed dates
EPS = 1e-6


def contracts_by_state(freights: DataFrame, addresses: DataFrame) -> DataFrame:
    """(state, created_at) of contracts with a plausible creation year and a known origin state."""
    origin = addresses.select(F.col("id").alias("origin"), trim_upper("state").alias("state"))
    return (freights.filter(plausible_year("created_at")).select("id", "origin", "created_at")
            .join(origin, "origin").filter(F.col("state").isNotNull()).select("id", "state", "created_at"))


def build_daily_volume(freights: DataFrame, visits: DataFrame, addresses: DataFrame) -> DataFrame:
    """Daily contracts and applications per state over a complete calendar, zero on empty days."""
    f = freights.filter(plausible_year("created_at"))
    bounds = f.agg(F.min(F.to_date("created_at")).alias("lo"), F.max(F.to_date("created_at")).alias("hi"))
    origin = addresses.select(F.col("id").alias("origin"), trim_upper("state").alias("state"))
    fs = f.select(F.col("id").alias("freight_id"), "origin", "created_at").join(origin, "origin")
    states = fs.select("state").filter(F.col("state").isNotNull()).distinct()
    grid = attach_scalars(states, bounds).select("state", F.explode(F.sequence("lo", "hi")).alias("date"))
    contracts = fs.groupBy("state", F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("contracts"))
    freight_state = freights.select(F.col("id").alias("freight_id"), "origin").join(origin, "origin")
    apps = (visits.filter(F.col("candidate_at").isNotNull()).distinct()
            .join(freight_state.select("freight_id", "state"), "freight_id")
            .groupBy("state", F.to_date("candidate_at").alias("date")).agg(F.count(F.lit(1)).alias("applications")))
    out = grid.join(contracts, ["state", "date"], "left").join(apps, ["state", "date"], "left").na.fill(
        0, ["contracts", "applications"])
    return out.select("state", "date", iso_weekday("date").alias("weekday"), "contracts", "applications",
                      F.when(F.col("contracts") > 0, F.col("applications") / F.col("contracts")).alias("ratio"))


def daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of contracts and applications per state over a complete calendar."""
    t = Tables(spark, base)
    return conform(build_daily_volume(t.freights, t.driver_freight_history, t.company_addresses),
                   "state string, date date, weekday int, contracts bigint, applications bigint, ratio double")


DAILY_VOLUME_SQL = """
WITH f AS (SELECT * FROM freights WHERE year(created_at) BETWEEN 1677 AND 2262),
o AS (SELECT id AS origin, CASE WHEN length(trim(state)) > 0 THEN upper(trim(state)) END AS state FROM company_addresses),
fs AS (SELECT f.id, o.state, CAST(f.created_at AS DATE) AS date FROM f JOIN o ON o.origin = f.origin),
b AS (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM f),
g AS (SELECT s.state, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS DATE) AS date
      FROM (SELECT DISTINCT state FROM fs WHERE state IS NOT NULL) s, b),
c AS (SELECT state, date, count(*) AS n FROM fs GROUP BY ALL),
a AS (SELECT o.state, CAST(h.candidate_at AS DATE) AS date, count(*) AS n
      FROM (SELECT DISTINCT * FROM driver_freight_history WHERE candidate_at IS NOT NULL) h
      JOIN freights fr ON fr.id = h.freight_id JOIN o ON o.origin = fr.origin GROUP BY ALL)
SELECT g.state, g.date, CAST(isodow(g.date) AS INTEGER) AS weekday, coalesce(c.n, 0) AS contracts,
       coalesce(a.n, 0) AS applications, CASE WHEN coalesce(c.n, 0) > 0 THEN coalesce(a.n, 0) / c.n END AS ratio
FROM g LEFT JOIN c ON c.state = g.state AND c.date = g.date LEFT JOIN a ON a.state = g.state AND a.date = g.date
"""


def observed_series(events: DataFrame, key: str, ts: str, last_n: int = FIT_DATES) -> DataFrame:
    """(key, date, y, t): counts on the last ``last_n`` observed dates of each key, t from the key's first."""
    daily = events.groupBy(key, F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("y"))
    recent = Window.partitionBy(key).orderBy(F.col("date").desc())
    kept = daily.withColumn("_r", F.row_number().over(recent)).filter(F.col("_r") <= last_n).drop("_r")
    return kept.withColumn("t", F.datediff("date", F.min("date").over(Window.partitionBy(key))))


def fit_trend_with_spread(series: DataFrame, key: str) -> DataFrame:
    """Per key: exponential trend ln y = a + b t and spread ln(|y - trend| + eps) = c + d t.

    Returns (key, a, b, c, d, first) where ``first`` is the date of t = 0.
    Both fits are least-squares aggregates; a single observed date gives a
    flat trend through it.
    """
    first = series.groupBy(key).agg(F.min("date").alias("first"),
                                    F.coalesce(F.regr_slope(F.log("y"), "t"), F.lit(0.0)).alias("b"),
                                    F.avg(F.log("y")).alias("_ly"), F.avg("t").alias("_t"))
    first = first.withColumn("a", F.col("_ly") - F.col("b") * F.col("_t")).drop("_ly", "_t")
    resid = (series.join(first, key)
             .withColumn("r", F.log(F.abs(F.col("y") - F.exp(F.col("a") + F.col("b") * F.col("t"))) + EPS)))
    spread = resid.groupBy(key).agg(F.coalesce(F.regr_slope("r", "t"), F.lit(0.0)).alias("d"),
                                    F.avg("r").alias("_r"), F.avg("t").alias("_t"))
    spread = spread.withColumn("c", F.col("_r") - F.col("d") * F.col("_t")).drop("_r", "_t")
    return first.join(spread, key)


def build_trend_with_spread(freights: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per state and observed date: trend, spread and z = (y - trend) / spread."""
    series = observed_series(contracts_by_state(freights, addresses), "state", "created_at")
    fit = fit_trend_with_spread(series, "state")
    trend = F.exp(F.col("a") + F.col("b") * F.col("t"))
    spread = F.exp(F.col("c") + F.col("d") * F.col("t"))
    return (series.join(fit, "state").withColumn("trend", trend).withColumn("spread", spread)
            .withColumn("z", (F.col("y") - F.col("trend")) / F.col("spread")))


def trend_with_spread(spark: SparkSession, base: str) -> DataFrame:
    """Exponential trend of daily contract volume per state, with an exponential spread of the residuals."""
    t = Tables(spark, base)
    return conform(build_trend_with_spread(t.freights, t.company_addresses),
                   "state string, date date, t int, y bigint, trend double, spread double, z double")


TREND_WITH_SPREAD_SQL = """
WITH o AS (SELECT id AS origin, upper(trim(state)) AS state FROM company_addresses WHERE length(trim(state)) > 0),
d AS (SELECT o.state, CAST(f.created_at AS DATE) AS date, count(*) AS y FROM freights f JOIN o ON o.origin = f.origin
      WHERE year(f.created_at) BETWEEN 1677 AND 2262 GROUP BY ALL),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY date DESC) AS r FROM d) WHERE r <= 365),
s AS (SELECT state, date, y, CAST(date - min(date) OVER (PARTITION BY state) AS INTEGER) AS t FROM k),
f1 AS (SELECT state, coalesce(regr_slope(ln(y), t), 0.0) AS b, avg(ln(y)) AS ly, avg(t) AS mt FROM s GROUP BY state),
f2 AS (SELECT s.*, f1.b, f1.ly - f1.b * f1.mt AS a FROM s JOIN f1 USING (state)),
r AS (SELECT *, ln(abs(y - exp(a + b * t)) + 1e-6) AS res FROM f2),
f3 AS (SELECT state, coalesce(regr_slope(res, t), 0.0) AS d, avg(res) AS mr, avg(t) AS mt FROM r GROUP BY state)
SELECT r.state, r.date, r.t, r.y, exp(r.a + r.b * r.t) AS trend, exp(f3.mr - f3.d * f3.mt + f3.d * r.t) AS spread,
       (r.y - exp(r.a + r.b * r.t)) / exp(f3.mr - f3.d * f3.mt + f3.d * r.t) AS z
FROM r JOIN f3 USING (state)
"""


def seasonal_posterior(spark: SparkSession, base: str) -> DataFrame:
    """Mean, deviation and mode of the detrended daily volume per state, weekday and month."""
    t = Tables(spark, base)
    return build_seasonal_posterior(build_trend_with_spread(t.freights, t.company_addresses))


def build_forecast(events: DataFrame, key: str, ts: str, start: dt.date, days: int = HORIZON_DAYS,
                   history_end: dt.date | None = None) -> DataFrame:
    """Daily forecast per key for ``days`` days from ``start``.

    Fits the trend and spread on the last observed dates before
    ``history_end`` (all history when None). The season of a date, from the
    multiplied densities of its weekday and month, moves the prediction off the
    trend: predicted = trend + mean * spread. The error joins the season's
    deviation and the spread: spread * sqrt(1 + deviation^2). A state with too
    few days for seasons has the trend and its spread alone.
    """
    hist = events if history_end is None else events.filter(F.col(ts) < F.lit(history_end))
    series = observed_series(hist, key, ts)
    fit = fit_trend_with_spread(series, key)
    zs = (series.join(fit, key)
          .withColumn("z", (F.col("y") - F.exp(F.col("a") + F.col("b") * F.col("t")))
                      / F.exp(F.col("c") + F.col("d") * F.col("t"))))
    seasons = build_seasonal_posterior(zs.withColumnRenamed(key, "state")).withColumnRenamed("state", key)
    dates = fit.select(key, "a", "b", "c", "d", "first",
                       F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), days - 1))).alias("date"))
    t = F.datediff("date", "first")
    trend = F.exp(F.col("a") + F.col("b") * t)
    spread = F.exp(F.col("c") + F.col("d") * t)
    predicted = F.col("trend") + F.coalesce("mean", F.lit(0.0)) * F.col("spread")
    out = (dates.withColumn("weekday", iso_weekday("date")).withColumn("month", F.month("date"))
           .join(seasons, [key, "weekday", "month"], "left")
           .withColumn("trend", trend).withColumn("spread", spread)
           .withColumn("predicted", F.greatest(predicted, F.lit(0.0)))
           .withColumn("error", F.col("spread") * F.sqrt(1 + F.pow(F.coalesce("deviation", F.lit(0.0)), 2))))
    return out.select(key, "date", "trend", "spread", "predicted", "error")


def _actuals(events: DataFrame, key: str, ts: str) -> DataFrame:
    return events.groupBy(key, F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("actual"))


def build_volume_forecast(freights: DataFrame, addresses: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Next year's daily contract volume per state with error, and actuals where known."""
    events = contracts_by_state(freights, addresses)
    fc = build_forecast(events, "state", "created_at", as_of)
    return fc.join(_actuals(events, "state", "created_at"), ["state", "date"], "left")


VOLUME_FORECAST_COLUMNS = ("state string, date date, trend double, spread double, predicted double, error double, "
                           "actual bigint")


def volume_forecast_job(spark: SparkSession, base: str, table: str = "volume_forecast") -> DataFrame:
    """Forecast next year's daily contract volume per state with error, and publish it."""
    t = Tables(spark, base)
    overwrite_table(conform(build_volume_forecast(t.freights, t.company_addresses), VOLUME_FORECAST_COLUMNS), table)
    return spark.table(table)


def applications_by_state(visits: DataFrame, freights: DataFrame, addresses: DataFrame) -> DataFrame:
    """(state, candidate_at) of distinct applications on contracts of each origin state."""
    origin = addresses.select(F.col("id").alias("origin"), trim_upper("state").alias("state"))
    fstate = freights.select(F.col("id").alias("freight_id"), "origin").join(origin, "origin")
    return (visits.filter(F.col("candidate_at").isNotNull() & plausible_year("candidate_at"))
            .select("freight_id", "driver_id", "candidate_at").distinct()
            .join(fstate.select("freight_id", "state"), "freight_id").filter(F.col("state").isNotNull())
            .select("state", "candidate_at"))


def build_supply_demand(freights: DataFrame, visits: DataFrame, addresses: DataFrame,
                        as_of: dt.date = AS_OF) -> DataFrame:
    """Forecast applications (supply) and contracts (demand) per state and their ratio with propagated error."""
    demand = build_forecast(contracts_by_state(freights, addresses), "state", "created_at", as_of)
    supply = build_forecast(applications_by_state(visits, freights, addresses), "state", "candidate_at", as_of)
    d = demand.select("state", "date", F.col("predicted").alias("contracts"), F.col("error").alias("contracts_error"))
    s = supply.select("state", "date", F.col("predicted").alias("applications"),
                      F.col("error").alias("applications_error"))
    ratio = F.col("applications") / F.nullif(F.col("contracts"), F.lit(0.0))
    rel = F.sqrt(F.pow(F.col("applications_error") / F.nullif(F.col("applications"), F.lit(0.0)), 2)
                 + F.pow(F.col("contracts_error") / F.nullif(F.col("contracts"), F.lit(0.0)), 2))
    return (d.join(s, ["state", "date"], "full").withColumn("ratio", ratio)
            .withColumn("ratio_error", F.col("ratio") * rel))


SUPPLY_DEMAND_COLUMNS = ("state string, date date, contracts double, contracts_error double, applications double, "
                         "applications_error double, ratio double, ratio_error double")


def supply_demand_forecast_job(spark: SparkSession, base: str, table: str = "supply_demand_forecast") -> DataFrame:
    """Forecast daily applications and contracts per state and their ratio with error, and publish it."""
    t = Tables(spark, base)
    df = build_supply_demand(t.freights, t.driver_freight_history, t.company_addresses)
    overwrite_table(conform(df, SUPPLY_DEMAND_COLUMNS), table)
    return spark.table(table)


def build_forecast_backtest(freights: DataFrame, addresses: DataFrame, holdout: int = 365) -> DataFrame:
    """Fit without the last ``holdout`` days, project over them and line up against actual daily volume."""
    events = contracts_by_state(freights, addresses)
    last = events.agg(F.max(F.to_date("created_at")).alias("hi")).first()["hi"]
    cut = last - dt.timedelta(days=holdout - 1)
    fc = build_forecast(events, "state", "created_at", cut, days=holdout, history_end=cut)
    actual = _actuals(events.filter(F.col("created_at") >= F.lit(cut)), "state", "created_at")
    return (fc.join(actual, ["state", "date"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
            .withColumn("abs_error", F.abs(F.col("predicted") - F.col("actual"))))


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Projected against actual daily contract volume per state over the last year, fitted without it."""
    t = Tables(spark, base)
    return conform(build_forecast_backtest(t.freights, t.company_addresses),
                   "state string, date date, predicted double, error double, actual bigint, abs_error double")


def build_analog_projection(freights: DataFrame, addresses: DataFrame, as_of: dt.date = AS_OF,
                            days: int = HORIZON_DAYS, history_days: int = 365,
                            extra: Sequence[str] = ()) -> DataFrame:
    """Weighted past contracts standing in for each future date of the same month and weekday.

    The pool of a (month, weekday) is every contract created in the last
    ``history_days`` before ``as_of`` on such a day. The target date's
    expected volume is the pool's mean per calendar day of that kind, and
    each pooled contract gets weight expected / pool size, so a target
    date's weights sum to its expected volume. Each contract pairs with at
    most the handful of target dates sharing its month and weekday.
    ``extra`` names further contract columns to carry (``city`` of the
    origin, ``vehicle_id``).
    """
    lo = as_of - dt.timedelta(days=history_days)
    facts = (freights.filter((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(as_of)))
             .join(addresses.select(F.col("id").alias("origin"), trim_upper("state").alias("state"),
                                    F.trim("city").alias("city")), "origin", "left")
             .select(F.col("id").alias("contract_id"), "state", "type", "contract_days", *extra,
                     F.month("created_at").alias("month"), F.dayofweek("created_at").alias("weekday")))
    spark = freights.sparkSession
    hist_days = (spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(as_of - dt.timedelta(days=1))))
                                       .alias("d"))
                 .groupBy(F.month("d").alias("month"), F.dayofweek("d").alias("weekday"))
                 .agg(F.count(F.lit(1)).alias("calendar_days")))
    pools = facts.groupBy("month", "weekday").agg(F.count(F.lit(1)).alias("pool")).join(hist_days, ["month", "weekday"])
    targets = (spark.range(1).select(F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days - 1))))
                                     .alias("target_date"))
               .select("target_date", F.month("target_date").alias("month"), F.dayofweek("target_date").alias("weekday")))
    weighted = (targets.join(pools, ["month", "weekday"])
                .withColumn("expected", F.col("pool") / F.col("calendar_days"))
                .withColumn("weight", F.col("expected") / F.col("pool")))
    return (facts.join(weighted.select("month", "weekday", "target_date", "expected", "weight"), ["month", "weekday"])
            .select("target_date", "contract_id", "state", "type", "contract_days", "weight", "expected", *extra))


def analog_projection(spark: SparkSession, base: str) -> DataFrame:
    """Future dates paired with weighted past contracts of the same month and weekday."""
    t = Tables(spark, base)
    return conform(build_analog_projection(t.freights, t.company_addresses),
                   "target_date date, contract_id bigint, state string, type int, contract_days double, "
                   "weight double, expected double")


def sampled_analogs(projection: DataFrame, per_date: int) -> DataFrame:
    """``per_date`` past contracts for each target date, whose weights still add up to its expected volume.

    The contracts with the least hash of date and id are taken, so every run takes
    the same ones, and each task passes on no more than ``per_date`` of a date. A
    date with fewer contracts keeps them all.
    """
    chosen = Window.partitionBy("target_date").orderBy(F.xxhash64("target_date", "contract_id"), "contract_id")
    kept = projection.withColumn("place", F.row_number().over(chosen)).filter(F.col("place") <= per_date).drop("place")
    return kept.withColumn("weight", F.col("expected") / F.count("*").over(Window.partitionBy("target_date")))


def analog_sample(spark: SparkSession, base: str, per_date: int = 100) -> DataFrame:
    """A hundred weighted past contracts for each future date, a light stand-in for all of its analogs."""
    t = Tables(spark, base)
    return conform(sampled_analogs(build_analog_projection(t.freights, t.company_addresses), per_date),
                   "target_date date, contract_id bigint, state string, type int, contract_days double, weight double, expected double")


# Brazil's federative units grouped into the five official macro-regions.
MACRO_REGIONS = {
    "Norte": ["AC", "AM", "AP", "PA", "RO", "RR", "TO"],
    "Nordeste": ["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"],
    "Centro-Oeste": ["DF", "GO", "MS", "MT"],
    "Sudeste": ["ES", "MG", "RJ", "SP"],
    "Sul": ["PR", "RS", "SC"],
}

ROW_ATTRIBUTES = ["month", "day_of_week", "region", "state", "city", "freights_type", "vehicle"]


def region_of(state: Column) -> Column:
    """Macro-region of a two-letter state code; null for anything else."""
    out = F.lit(None).cast("string")
    for region, states in MACRO_REGIONS.items():
        out = F.when(state.isin(*states), F.lit(region)).otherwise(out)
    return out


def build_weighted_rows(projection: DataFrame) -> DataFrame:
    """(date, weight, data_json): projected contracts with their attributes in one JSON object text.

    The attributes are the target date's month and weekday name, the origin's
    region, state and city, the contract type and the vehicle code, all as
    text, so any reader can filter or group simulated volume by them and sum
    ``weight``. Null attributes are left out of the object.
    """
    attrs = F.struct(F.month("target_date").cast("string").alias("month"),
                     F.date_format("target_date", "EEEE").alias("day_of_week"),
                     region_of(F.col("state")).alias("region"), F.col("state"), F.col("city"),
                     F.col("type").cast("string").alias("freights_type"),
                     F.col("vehicle_id").cast("string").alias("vehicle"))
    return projection.select(F.col("target_date").alias("date"), "weight", F.to_json(attrs).alias("data_json"))


def simulated_contract_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Simulated future contracts as weighted rows, with the seven attributes read back from their JSON."""
    t = Tables(spark, base)
    rows = build_weighted_rows(build_analog_projection(t.freights, t.company_addresses,
                                                       extra=("city", "vehicle_id")))
    return conform(json_fields(rows, "data_json", ROW_ATTRIBUTES, keep=("date", "weight")),
                   "date date, weight double, " + ", ".join(f"{c} string" for c in ROW_ATTRIBUTES))


def build_curve_weighted_volume(freights: DataFrame, shift_days: int = 364) -> DataFrame:
    """Contracts shifted forward 364 days (same weekday), weighted by the hour-of-week demand curve.

    The curve is each (weekday, hour) cell's share of all contracts, so
    weights sum to one over history. Per shifted date: contracts, summed
    weight and weight times contract days.
    """
    cell = [F.dayofweek("created_at").alias("weekday"), F.hour("created_at").alias("hour")]
    f = freights.filter(plausible_year("created_at"))
    total = f.agg(F.count(F.lit(1)).alias("total"))
    curve = (attach_scalars(f.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")), total)
             .select("weekday", "hour", (F.col("n") / F.col("total")).alias("w")))
    rows = f.select(*cell, F.to_date(F.col("created_at") + F.expr(f"INTERVAL {shift_days} DAYS")).alias("date"),
                    "contract_days")
    return (rows.join(curve, ["weekday", "hour"])
            .groupBy("date").agg(F.count(F.lit(1)).alias("contracts"), F.sum("w").alias("weight"),
                                 F.sum(F.col("w") * F.coalesce("contract_days", F.lit(0.0))).alias("weighted_days")))


def curve_weighted_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per date one year ahead: shifted contracts, their hourly-curve weight and weighted days."""
    return conform(build_curve_weighted_volume(Tables(spark, base).freights),
                   "date date, contracts bigint, weight double, weighted_days double")


def build_volume_regressor(freights: DataFrame, seed: int = 42) -> DataFrame:
    """Daily contract count from day index, month and weekday; holdout errors.

    Days are split 80/20 by a seeded hash of the date, so the split does not
    depend on partitioning. A gradient-boosted tree model competes with the
    training mean on a validation fold, every fifth training day in hash order;
    the winner is refitted on all training days and scored on the holdout. A
    single training day leaves nothing to learn but the mean.
    Predictions are clipped at zero.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    f = freights.filter(plausible_year("created_at"))
    counts = f.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("actual"))
    bounds = counts.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select("lo", F.explode(F.sequence("lo", "hi")).alias("date"))
    series = (days.join(counts, "date", "left").na.fill(0, ["actual"])
              .select("date", "actual", F.datediff("date", "lo").cast("double").alias("day_index"),
                      F.month("date").cast("double").alias("month"),
                      F.dayofweek("date").cast("double").alias("weekday"),
                      (F.abs(F.xxhash64(F.col("date").cast("string"), F.lit(seed))) % 100).alias("bucket")))
    vec = VectorAssembler(inputCols=["day_index", "month", "weekday"], outputCol="features")
    data = vec.transform(series).withColumn("label", F.col("actual").cast("double"))
    train, test = data.filter(F.col("bucket") < 80), data.filter(F.col("bucket") >= 80)

    def gbt():
        return GBTRegressor(maxDepth=3, maxIter=40, stepSize=0.1, seed=seed, subsamplingRate=0.8)

    # One row per calendar day, so a single task can number them.
    fold = (F.row_number().over(Window.orderBy("bucket", "date")) - 1) % 5
    folds = train.withColumn("fold", fold)
    fit_part, val_part = folds.filter("fold > 0"), folds.filter("fold = 0")
    fit_mean = fit_part.agg(F.avg("label")).first()[0] or 0.0
    learns = train.count() > 1
    val = learns and gbt().fit(fit_part).transform(val_part).agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("m"),
                                            F.avg(F.abs(F.lit(fit_mean) - F.col("label"))).alias("b")).first()
    train_mean = train.agg(F.avg("label")).first()[0] or 0.0
    if learns and val["m"] < val["b"]:
        scored = gbt().fit(train).transform(test)
    else:
        scored = test.withColumn("prediction", F.lit(train_mean))
    scored = scored.withColumn("predicted", F.greatest(F.col("prediction"), F.lit(0.0)))
    err = scored.agg(F.avg(F.pow(F.col("predicted") - F.col("label"), 2)).alias("mse"),
                     F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("mae"))
    return attach_scalars(scored.select("date", "actual", "predicted"), err)


def volume_regressor(spark: SparkSession, base: str) -> DataFrame:
    """Daily contract count learned from day index, month and weekday, with holdout errors."""
    return conform(build_volume_regressor(Tables(spark, base).freights),
                   "date date, actual bigint, predicted double, mse double, mae double")


POLY_DEGREE = 7
PROJECTION_DAYS = 364  # 52 weeks, so a copied contract keeps its weekday
DAY_ZERO = dt.date(2000, 1, 1)


def _day_index(date: F.Column) -> F.Column:
    return F.datediff(date, F.lit(DAY_ZERO)).cast("double")


def build_polynomial_trend(freights: DataFrame, addresses: DataFrame, degree: int = POLY_DEGREE) -> DataFrame:
    """Per state, a least-squares polynomial of ``degree`` through the daily contract counts.

    The fit uses the dates with at least one contract, as the counts are
    observed; every such date gets its count and the fitted value.
    """
    daily = (contracts_by_state(freights, addresses)
             .groupBy("state", F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("contracts"))
             .withColumn("t", _day_index(F.col("date"))))
    fit = fit_polynomial(daily, ["state"], "t", "contracts", degree)
    return polynomial_value(fit, daily, ["state"], {"fitted": F.col("t")}).drop("t")


def polynomial_trend(spark: SparkSession, base: str) -> DataFrame:
    """Daily contracts per state with a degree-7 polynomial trend through them."""
    t = Tables(spark, base)
    return conform(build_polynomial_trend(t.freights, t.company_addresses),
                   "state string, date date, contracts bigint, fitted double")


def build_polynomial_projection(freights: DataFrame, degree: int = POLY_DEGREE,
                                days: int = PROJECTION_DAYS) -> DataFrame:
    """Next period's daily volume as last period's contracts, re-weighted by a polynomial trend.

    A polynomial of ``degree`` is fitted to the daily contract counts. Every
    contract created in the last ``days`` before the newest one is copied
    ``days`` later with weight trend(new date) / trend(newest date); the
    history keeps weight 1. Per date: history rows, projected rows, their
    summed weight and the trend.
    """
    f = freights.filter(plausible_year("created_at")).select("created_at")
    daily = (f.groupBy(F.to_date("created_at").alias("date")).agg(F.count(F.lit(1)).alias("contracts"))
             .withColumn("t", _day_index(F.col("date"))))
    fit = fit_polynomial(daily, [], "t", "contracts", degree)
    newest = f.agg(F.max("created_at").alias("_newest"))
    shift = F.make_dt_interval(F.lit(days))
    recent = (attach_scalars(f, newest).filter(F.col("created_at") >= F.col("_newest") - shift)
              .select(F.to_date(F.col("created_at") + shift).alias("date"), F.to_date("_newest").alias("_last")))
    copies = polynomial_value(fit, recent, [], {"_trend": _day_index(F.col("date")),
                                                "_base": _day_index(F.col("_last"))})
    copies = copies.select("date", F.lit(0).alias("h"), F.lit(1).alias("p"),
                           F.try_divide(F.col("_trend"), F.col("_base")).alias("w"))
    history = f.select(F.to_date("created_at").alias("date"), F.lit(1).alias("h"), F.lit(0).alias("p"),
                       F.lit(1.0).alias("w"))
    per_day = history.unionByName(copies).groupBy("date").agg(
        F.sum("h").alias("history"), F.sum("p").alias("projected"), F.sum("w").alias("weight"))
    return polynomial_value(fit, per_day, [], {"trend": _day_index(F.col("date"))})


def polynomial_projection(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume of the next 52 weeks projected from the last 52 under a degree-7 trend."""
    return conform(build_polynomial_projection(Tables(spark, base).freights),
                   "date date, history bigint, projected bigint, weight double, trend double")
