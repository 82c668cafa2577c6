"""Reimbursement fraud rules, risk scores, alerts and reliability indexes.

Nine rules flag a decided claim: four look at the claim alone, three at the
claims the same carrier and driver filed that day on the same contract terms,
and two compare that day group with the pair's previous group. The risk of a
claim is the share of rules it trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.operators.quantiles import _null_safe_join, dense_rank_desc, group_quantiles
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.operators.windows import neighbour_values
from haulwise.sources.sinks import append_table, overwrite_table
from haulwise.sources.tables import Tables
from haulwise.plans.facts import build_reimbursement_facts

RULES = [f"r{i}" for i in range(1, 10)]
DAY_GROUP = ["day", "company_id", "driver_id", "contract_value", "contract_days"]
PAIR = ["company_id", "driver_id"]

FRAUD_RISK_COLUMNS = ("claim_id bigint, contract_id bigint, company_id bigint, driver_id bigint, r1 boolean, "
                      "r2 boolean, r3 boolean, r4 boolean, r5 boolean, r6 boolean, r7 boolean, r8 boolean, "
                      "r9 boolean, risk double")


def _cents(name: str):
    """An amount of money as whole cents, for exact comparisons."""
    return F.round(100 * F.col(name)).cast("long")


def _true(c) -> F.Column:
    return F.coalesce(c, F.lit(False))


def _changed(cur, prev) -> F.Column:
    """A change by 30 % or more of ``prev``, in whole numbers; false for a null input or a zero ``prev``."""
    return _true((prev != 0) & (10 * F.abs(cur - prev) >= 3 * F.abs(prev)))


def score_claims(claims: DataFrame) -> DataFrame:
    """Add the nine rule flags and the risk to claims from reimbursement facts.

    Day groups are aggregated once (partial aggregation before the shuffle),
    compared with the pair's previous group (range-partitioned slices, so a
    pair with a third of all groups is still split over many tasks), and
    joined back to the claims on all five group keys, nulls matching.
    """
    amount, value = F.col("amount"), F.col("contract_value")
    c = claims.withColumn("day", F.to_date("created_at")).select(
        F.col("id").alias("claim_id"), "contract_id", "company_id", "driver_id", "amount", "contract_value",
        "contract_days", "day",
        _true(amount >= 0.5 * value).alias("r1"),
        _true(amount > 3000).alias("r2"),
        _true(F.timestamp_diff("MICROSECOND", "created_at", "decided_at") < 15 * 60 * 1_000_000).alias("r6"),
        _true((F.hour("created_at") >= 21) & (amount > 300)).alias("r7"),
    )
    groups = c.groupBy(*DAY_GROUP).agg(
        F.count(F.lit(1)).alias("g_count"),
        F.count(F.when(amount > 500, 1)).alias("g_over_500"),
        F.count(F.when(amount > 1000, 1)).alias("g_over_1000"),
        F.sum("amount").alias("g_sum"),
    )
    order = [F.col("day"), F.col("contract_value").asc_nulls_last(), F.col("contract_days").asc_nulls_last()]
    groups = groups.withColumn("cents", _cents("g_sum")).withColumn("days", F.nullif(F.col("contract_days"), F.lit(0)))
    groups = neighbour_values(groups, PAIR, order, ["g_count", "cents", "days"], "previous", "prev_")
    # Amounts per day are compared without dividing: cents and half days are exact.
    per_day, prev_per_day = F.col("cents") * F.col("prev_days"), F.col("prev_cents") * F.col("days")
    groups = (groups.select(*DAY_GROUP,
                      (F.col("g_over_500") >= 3).alias("r3"),
                      (F.col("g_over_1000") >= 2).alias("r4"),
                      _true(10 * _cents("g_sum") > 7 * _cents("contract_value")).alias("r5"),
                      (_changed(F.col("g_count"), F.col("prev_g_count"))
                       & _changed(F.col("cents"), F.col("prev_cents"))).alias("r8"),
                      _changed(per_day, prev_per_day).alias("r9")))
    scored = _null_safe_join(c, groups, DAY_GROUP)
    risk = sum(F.col(r).cast("int") for r in RULES) / 9.0
    return scored.withColumn("risk", risk)


def build_fraud_risk(reimbursements: DataFrame, freights: DataFrame) -> DataFrame:
    """Rule flags and risk for every decided claim, one row per claim."""
    return conform(score_claims(build_reimbursement_facts(reimbursements, freights)), FRAUD_RISK_COLUMNS)


def fraud_risk_job(spark: SparkSession, base: str, table: str = "fraud_risk") -> DataFrame:
    """Score every decided reimbursement and replace the published risk table as a whole."""
    t = Tables(spark, base)
    overwrite_table(build_fraud_risk(t.reimbursements, t.freights), table)
    return spark.table(table)


FRAUD_RISK_SQL = """
WITH c AS (
  SELECT r.id AS claim_id, r.freight_id AS contract_id, f.company_id, f.driver_id,
         r.amount / 100 AS amount, f.price / 100 AS contract_value, f.contract_days,
         CAST(r.created_at AS DATE) AS day, r.created_at, r.decided_at
  FROM reimbursements r JOIN freights f ON f.id = r.freight_id WHERE r.decided_at IS NOT NULL
), g AS (
  SELECT day, company_id, driver_id, contract_value, contract_days, count(*) AS n,
         count(*) FILTER (WHERE amount > 500) AS n500, count(*) FILTER (WHERE amount > 1000) AS n1000,
         sum(amount) AS s, CAST(round(100 * sum(amount)) AS BIGINT) AS q, nullif(contract_days, 0) AS d
  FROM c GROUP BY day, company_id, driver_id, contract_value, contract_days
), g2 AS (
  SELECT *, lag(n) OVER w AS pn, lag(q) OVER w AS pq, lag(d) OVER w AS pd FROM g
  WINDOW w AS (PARTITION BY company_id, driver_id ORDER BY day, contract_value NULLS LAST, contract_days NULLS LAST)
), s AS (
  SELECT c.claim_id, c.contract_id, c.company_id, c.driver_id,
    coalesce(c.amount >= 0.5 * c.contract_value, false) AS r1,
    coalesce(c.amount > 3000, false) AS r2,
    g2.n500 >= 3 AS r3, g2.n1000 >= 2 AS r4,
    coalesce(10 * CAST(round(100 * g2.s) AS BIGINT) > 7 * CAST(round(100 * c.contract_value) AS BIGINT), false) AS r5,
    date_diff('microsecond', c.created_at, c.decided_at) < 900000000 AS r6,
    coalesce(hour(c.created_at) >= 21 AND c.amount > 300, false) AS r7,
    coalesce(10 * abs(g2.n - g2.pn) >= 3 * g2.pn AND 10 * abs(g2.q - g2.pq) >= 3 * g2.pq AND g2.pq <> 0, false) AS r8,
    coalesce(10 * abs(g2.q * g2.pd - g2.pq * g2.d) >= 3 * g2.pq * g2.d AND g2.pq <> 0, false) AS r9
  FROM c JOIN g2 ON g2.day = c.day AND g2.company_id IS NOT DISTINCT FROM c.company_id
    AND g2.driver_id IS NOT DISTINCT FROM c.driver_id
    AND g2.contract_value IS NOT DISTINCT FROM c.contract_value
    AND g2.contract_days IS NOT DISTINCT FROM c.contract_days
)
SELECT *, (r1::INT + r2::INT + r3::INT + r4::INT + r5::INT + r6::INT + r7::INT + r8::INT + r9::INT) / 9.0 AS risk
FROM s
"""


def build_fraud_alerts(scored: DataFrame, min_alerts: int = 2) -> DataFrame:
    """Carrier-driver pairs by the number of distinct rules fired on their claims."""
    per_pair = scored.filter(F.col("driver_id").isNotNull()).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("claims"),
        sum(F.max(F.col(r).cast("int")) for r in RULES).alias("alerts"),
        F.max("risk").alias("max_risk"),
        F.sum("amount").alias("total_amount"),
    ).filter(F.col("alerts") >= min_alerts)
    return dense_rank_desc(per_pair, ["alerts", "claims"])


def fraud_alert_report(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with at least two distinct fraud rules fired, ranked worst first."""
    t = Tables(spark, base)
    claims = build_reimbursement_facts(t.reimbursements, t.freights)
    return conform(build_fraud_alerts(score_claims(claims)),
                   "company_id bigint, driver_id bigint, claims bigint, alerts int, max_risk double, "
                   "total_amount double, rank int")


FRAUD_ALERT_REPORT_SQL = f"""
WITH s AS ({FRAUD_RISK_SQL}),
p AS (
  SELECT s.company_id, s.driver_id, count(*) AS claims,
         CAST(max(r1::INT) + max(r2::INT) + max(r3::INT) + max(r4::INT) + max(r5::INT) + max(r6::INT)
              + max(r7::INT) + max(r8::INT) + max(r9::INT) AS INTEGER) AS alerts,
         max(risk) AS max_risk, sum(r.amount / 100) AS total_amount
  FROM s JOIN reimbursements r ON r.id = s.claim_id
  WHERE s.driver_id IS NOT NULL GROUP BY s.company_id, s.driver_id
)
SELECT company_id, driver_id, claims, alerts, max_risk, total_amount,
       CAST(dense_rank() OVER (ORDER BY alerts DESC, claims DESC) AS INTEGER) AS rank
FROM p WHERE alerts >= 2
"""


def build_score_rows(scored: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Score-table rows: integer reliability = trunc(1000 * (1 - risk)), stamped with the run time."""
    stamp = F.lit(run_at).cast("timestamp_ntz")
    return scored.select(
        "company_id", "driver_id", F.col("claim_id").alias("origin_id"),
        F.lit("reimbursement").alias("origin_type"),
        F.floor(1000 * (1 - F.col("risk")) + F.lit(1e-9)).cast("int").alias("reliability_score"),
        stamp.alias("created_at"), stamp.alias("updated_at"))


SCORE_TABLE_COLUMNS = "company_id bigint, driver_id bigint, origin_id bigint, origin_type string, reliability_score int"


def score_append_sink(spark: SparkSession, base: str, table: str = "fraud_reliability_scores") -> DataFrame:
    """Append per-claim reliability from the fraud risk to the score table; returns this run's rows."""
    t = Tables(spark, base)
    run_at = dt.datetime.now()
    scored = score_claims(build_reimbursement_facts(t.reimbursements, t.freights))
    append_table(build_score_rows(scored, run_at), table)
    stamp = F.lit(run_at).cast("timestamp_ntz")
    return conform(spark.table(table).filter(F.col("created_at") == stamp), SCORE_TABLE_COLUMNS)


SCORE_APPEND_SINK_SQL = f"""
SELECT company_id, driver_id, claim_id AS origin_id, 'reimbursement' AS origin_type,
       CAST(floor(1000 * (1 - risk) + 1e-9) AS INTEGER) AS reliability_score
FROM ({FRAUD_RISK_SQL})
"""


# Grades A..F cut at these quantiles of the graded value (A = lowest).
GRADE_QUANTILES = [0.0, 1 / 6, 1 / 3, 1 / 2, 2 / 3, 0.999, 1.0]
GRADES = "ABCDEF"


def grade_by_quantiles(df: DataFrame, value: str, out: str, keys: tuple = ()) -> DataFrame:
    """Grade ``value`` A..F by the quantile edges of its own distribution.

    Bins are right-closed with the lowest edge included, so a value's grade
    is the number of inner edges strictly below it; equal edges give the
    lower grade. Null values get a null grade.
    """
    probs = {f"e{i}": q for i, q in enumerate(GRADE_QUANTILES)}
    edges = group_quantiles(df, list(keys), value, probs).drop("n")
    v = F.col(value)
    below = sum(F.when(v > F.col(f"e{i}"), 1).otherwise(0) for i in range(1, 6))
    letter = F.when(v.isNotNull(), F.substring(F.lit(GRADES), below + 1, 1))
    return _null_safe_join(df, edges, list(keys), "left").withColumn(out, letter).drop(*probs)


def build_quantile_grade(freights: DataFrame) -> DataFrame:
    """Grade each contract A..F by its value per day among all contracts."""
    x = F.col("price") / 100 / F.col("contract_days")
    valued = freights.select(F.col("id").alias("contract_id"),
                             F.when(F.col("contract_days") > 0, x).alias("x"))
    return grade_by_quantiles(valued, "x", "grade")


def quantile_grade(spark: SparkSession, base: str) -> DataFrame:
    """Grade A (lowest) to F of each contract's value per day among all contracts."""
    return conform(build_quantile_grade(Tables(spark, base).freights), "contract_id bigint, x double, grade string")


QUANTILE_GRADE_SQL = """
WITH v AS (SELECT id AS contract_id, CASE WHEN contract_days > 0 THEN price / 100 / contract_days END AS x
           FROM freights),
e AS (SELECT quantile_cont(x, [0.0, 1/6, 1/3, 1/2, 2/3, 0.999, 1.0]) AS q FROM v)
SELECT contract_id, x,
       CASE WHEN x IS NOT NULL THEN substr('ABCDEF', 1 + (x > q[2])::INT + (x > q[3])::INT + (x > q[4])::INT
                                          + (x > q[5])::INT + (x > q[6])::INT, 1) END AS grade
FROM v, e
"""


def build_group_outlier_flag(reimbursements: DataFrame, freights: DataFrame, p: float = 0.99) -> DataFrame:
    """Flag claims whose amount is strictly above their carrier's p-quantile."""
    claims = reimbursements.join(freights.select(F.col("id").alias("freight_id"), "company_id"), "freight_id")
    p99 = group_quantiles(claims, ["company_id"], "amount", {"p99": p}).drop("n")
    return (claims.join(p99, "company_id", "left")
            .select("id", "company_id", "amount", "p99",
                    F.coalesce(F.col("amount") > F.col("p99"), F.lit(False)).alias("outlier")))


def group_outlier_flag(spark: SparkSession, base: str) -> DataFrame:
    """Reimbursements above their carrier's 99th percentile of amounts."""
    t = Tables(spark, base)
    return conform(build_group_outlier_flag(t.reimbursements, t.freights),
                   "id bigint, company_id bigint, amount bigint, p99 double, outlier boolean")


GROUP_OUTLIER_FLAG_SQL = """
WITH c AS (SELECT r.id, f.company_id, r.amount FROM reimbursements r JOIN freights f ON f.id = r.freight_id),
q AS (SELECT company_id, quantile_cont(amount, 0.99) AS p99 FROM c GROUP BY company_id)
SELECT c.id, c.company_id, c.amount, q.p99, coalesce(c.amount > q.p99, false) AS outlier
FROM c LEFT JOIN q ON q.company_id = c.company_id
"""


def build_iqr_filter(reimbursements: DataFrame, k: float = 1.5) -> DataFrame:
    """Keep claims within ``k`` interquartile ranges of their type's quartiles, ends included."""
    typed = reimbursements.select("id", F.lower(F.trim("type")).alias("type"), "amount")
    qs = group_quantiles(typed, ["type"], "amount", {"q1": 0.25, "q3": 0.75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    return (_null_safe_join(typed, qs, ["type"])
            .filter(F.col("amount").between(F.col("q1") - k * iqr, F.col("q3") + k * iqr)))


def iqr_filter(spark: SparkSession, base: str) -> DataFrame:
    """Reimbursement amounts within 1.5 interquartile ranges of the quartiles, per claim type."""
    return conform(build_iqr_filter(Tables(spark, base).reimbursements),
                   "id bigint, type string, amount bigint, q1 double, q3 double")


IQR_FILTER_SQL = """
WITH t AS (SELECT id, lower(trim(type)) AS type, amount FROM reimbursements),
q AS (SELECT type, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
      FROM t WHERE amount IS NOT NULL GROUP BY type)
SELECT t.id, t.type, t.amount, q.q1, q.q3
FROM t JOIN q ON q.type IS NOT DISTINCT FROM t.type
WHERE t.amount BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""


def build_dense_rank_index(freights: DataFrame) -> DataFrame:
    """Zero-based dense rank of carriers by contract count (descending) scaled to 0..1000."""
    per = freights.groupBy("company_id").agg(F.count(F.lit(1)).alias("contracts"))
    ranked = dense_rank_desc(per, ["contracts"], "r").withColumn("r", F.col("r") - 1)
    top = ranked.agg(F.max("r").alias("m"))
    index = F.when(F.col("m") > 0, F.floor(1000 * F.col("r") / F.col("m"))).otherwise(0)
    return attach_scalars(ranked, top).select("company_id", "contracts", index.cast("int").alias("index"))


def dense_rank_index(spark: SparkSession, base: str) -> DataFrame:
    """Carriers' zero-based dense rank by contract count, scaled to 0..1000."""
    return conform(build_dense_rank_index(Tables(spark, base).freights),
                   "company_id bigint, contracts bigint, index int")


DENSE_RANK_INDEX_SQL = """
WITH p AS (SELECT company_id, count(*) AS contracts FROM freights GROUP BY company_id),
r AS (SELECT *, dense_rank() OVER (ORDER BY contracts DESC) - 1 AS r FROM p),
m AS (SELECT max(r) AS m FROM r)
SELECT company_id, contracts, CAST(CASE WHEN m > 0 THEN floor(1000 * r / m) ELSE 0 END AS INTEGER) AS index
FROM r, m
"""


FLAG_KEYS = ["weekday", "desc_key", "company_id", "driver_id"]


def build_reliability_grades(claims: DataFrame) -> DataFrame:
    """Reliability index 0 (most suspect) .. 1000 from a six-letter grade code per claim.

    x = ln(amount^2 / (contract_value * contract_days + 1) + 10) weighs a claim
    against the contract it belongs to. The code joins the grade of x, the
    grade of the amount, and F/A flags for x above the 99th percentile of
    the claim's weekday, description, carrier and driver. Codes are ranked
    descending (the most F-heavy first); the zero-based dense rank scaled to
    0..1000 is the index, and a single distinct code scores 1000. Claims
    where x cannot be computed get grade A and no flags.

    Both grades come from one quantile pass over a stacked (measure, value)
    frame, and the four percentile flags from one pass over stacked
    (key name, key value) groups, so the claims are shuffled a fixed number
    of times whatever the number of grades and flags.
    """
    x = F.log(F.pow(F.col("amount"), 2) / (F.col("contract_value") * F.col("contract_days") + 1) + 10)
    base = claims.select(
        "id", "company_id", "driver_id", "amount", "weekday",
        F.sha2(F.col("description"), 256).alias("desc_key"),
        F.when(~F.isnan(x), x).alias("x"))
    probs = {f"e{i}": q for i, q in enumerate(GRADE_QUANTILES)}
    measures = base.select("id", F.explode(F.array(
        F.struct(F.lit("gx").alias("m"), F.col("x").alias("v")),
        F.struct(F.lit("ga").alias("m"), F.col("amount").cast("double").alias("v")))).alias("s")).select("id", "s.*")
    edges = group_quantiles(measures, ["m"], "v", probs).drop("n")
    below = sum(F.when(F.col("v") > F.col(f"e{i}"), 1).otherwise(0) for i in range(1, 6))
    letters = (measures.join(edges, "m", "left")
               .withColumn("letter", F.when(F.col("v").isNotNull(), F.substring(F.lit(GRADES), below + 1, 1))))
    keyed = base.select("id", "x", F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(k).cast("string").alias("kv")) for k in FLAG_KEYS])).alias("s")) \
        .select("id", "x", "s.*")
    p99 = group_quantiles(keyed, ["k", "kv"], "x", {"p99": 0.99}).drop("n")
    flags = _null_safe_join(keyed, p99, ["k", "kv"], "left").withColumn(
        "letter", F.when(F.col("x") > F.col("p99"), "F").otherwise("A"))
    parts = (letters.select("id", F.col("m").alias("part"), "letter")
             .unionByName(flags.select("id", F.col("k").alias("part"), "letter")))
    order = ["gx", "ga", *FLAG_KEYS]
    per = parts.groupBy("id").agg(*[F.max(F.when(F.col("part") == p, F.col("letter"))).alias(p) for p in order])
    code = F.concat(*[F.coalesce(F.col(p), F.lit("A")) for p in order])
    coded = base.select("id", "company_id", "driver_id").join(per.select("id", code.alias("code")), "id")
    ranked = dense_rank_desc(coded, ["code"], "r").withColumn("r", F.col("r") - 1)
    top = ranked.agg(F.max("r").alias("m"))
    score = F.when(F.col("m") > 0, F.floor(1000 * F.col("r") / F.col("m"))).otherwise(1000)
    return attach_scalars(ranked, top).select(F.col("id").alias("claim_id"), "company_id", "driver_id", "code",
                                              score.cast("int").alias("reliability_score"))


def reliability_score_job(spark: SparkSession, base: str, table: str = "grade_reliability_scores") -> DataFrame:
    """Grade every decided claim into a 0..1000 reliability index and append it to the score table."""
    t = Tables(spark, base)
    run_at = dt.datetime.now()
    graded = build_reliability_grades(build_reimbursement_facts(t.reimbursements, t.freights))
    stamp = F.lit(run_at).cast("timestamp_ntz")
    rows = graded.select("company_id", "driver_id", F.col("claim_id").alias("origin_id"),
                         F.lit("reimbursement").alias("origin_type"), "code", "reliability_score",
                         stamp.alias("created_at"), stamp.alias("updated_at"))
    append_table(rows, table)
    return spark.table(table).filter(F.col("created_at") == stamp).drop("created_at", "updated_at")


# Whole days are counted from this date when measuring the gaps between a
# carrier's decided claims.
FLOW_EPOCH = dt.date(2000, 1, 1)


def _finite_or_zero(c: F.Column) -> F.Column:
    """The value, or 0 where it is null, NaN or infinite."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)).otherwise(c)


def build_reliability_flow(claims: DataFrame) -> DataFrame:
    """Reliability index 0 (most suspect) .. 1000 from the flow of money per carrier and per claim.

    A carrier's intensity is mean(amount)^2 / (mean(contract value) * mean gap
    in whole days between its claims); a claim's intensity is amount^2 /
    (contract value * contract days). Each energy is its intensity squared
    times the claim count of the carrier, or of the driver for the claim's
    term. The score is ln of the mean of both energies, min-max scaled over
    all claims and flipped so that 1000 is the most reliable; a single
    distinct score gives 1000. Missing amounts and values count as 0, and any
    term that cannot be computed (a zero divisor, ln 0) becomes 0.

    The mean gap of sorted days is (last - first) / (n - 1), so carriers need
    only plain aggregates (combined map-side, whatever a carrier's size), and
    the two per-entity tables are joined back by key; the extremes are
    scalar subqueries.
    """
    epoch = F.lit(dt.datetime.combine(FLOW_EPOCH, dt.time())).cast("timestamp_ntz")
    c = claims.select(
        F.col("id").alias("claim_id"), "company_id", "driver_id", "contract_days",
        F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.col("contract_value"), F.lit(0.0)).alias("contract_value"),
        F.floor(F.timestamp_diff("MICROSECOND", epoch, F.col("updated_at")) / F.lit(86_400_000_000)).alias("day"))
    carriers = c.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("carrier_claims"), F.avg("amount").alias("mean_amount"),
        F.avg("contract_value").alias("mean_value"),
        F.try_divide(F.max("day") - F.min("day"), F.count("day") - 1).alias("mean_gap"))
    carrier_i = _finite_or_zero(F.try_divide(F.pow("mean_amount", 2), F.col("mean_value") * F.col("mean_gap")))
    carriers = carriers.select("company_id", "carrier_claims", carrier_i.alias("carrier_intensity"))
    drivers = c.groupBy("driver_id").agg(F.count(F.lit(1)).alias("driver_claims"))
    claim_i = _finite_or_zero(F.try_divide(F.pow("amount", 2), F.col("contract_value") * F.col("contract_days")))
    joined = _null_safe_join(c.join(carriers, "company_id"), drivers, ["driver_id"])
    carrier_e = _finite_or_zero(F.pow("carrier_intensity", 2) * F.col("carrier_claims"))
    claim_e = _finite_or_zero(F.pow(F.col("claim_intensity"), 2) * F.col("driver_claims"))
    mean_e = (carrier_e + claim_e) / 2
    scored = (joined.withColumn("claim_intensity", claim_i)
              .select("claim_id", "company_id", "driver_id", "carrier_intensity", "claim_intensity",
                      ((F.col("carrier_intensity") + F.col("claim_intensity")) / 2).alias("intensity"),
                      F.when(mean_e > 0, _finite_or_zero(F.ln(mean_e))).otherwise(F.lit(0.0)).alias("energy")))
    extremes = scored.agg(F.min("energy").alias("lo"), F.max("energy").alias("hi"))
    span = F.col("hi") - F.col("lo")
    index = F.when(span > 0, 1000 - 1000 * (F.col("energy") - F.col("lo")) / span).otherwise(F.lit(1000.0))
    return attach_scalars(scored, extremes).withColumn("flow_index", index).drop("lo", "hi")


RELIABILITY_FLOW_COLUMNS = ("claim_id bigint, company_id bigint, driver_id bigint, carrier_intensity double, "
                            "claim_intensity double, intensity double, energy double, flow_index double")


def reliability_flow_score(spark: SparkSession, base: str) -> DataFrame:
    """Score every decided claim 0..1000 on the flow of money of its carrier and of the claim itself."""
    t = Tables(spark, base)
    return conform(build_reliability_flow(build_reimbursement_facts(t.reimbursements, t.freights)),
                   RELIABILITY_FLOW_COLUMNS)


RELIABILITY_FLOW_SQL = """
WITH c AS (
  SELECT r.id AS claim_id, f.company_id, f.driver_id, f.contract_days,
         coalesce(r.amount / 100, 0.0) AS amount, coalesce(f.price / 100, 0.0) AS contract_value,
         floor(epoch(r.updated_at - TIMESTAMP '2000-01-01') / 86400) AS day
  FROM reimbursements r JOIN freights f ON f.id = r.freight_id WHERE r.decided_at IS NOT NULL),
k AS (
  SELECT company_id, count(*) AS carrier_claims, avg(amount) AS mean_amount, avg(contract_value) AS mean_value,
         CASE WHEN count(day) > 1 THEN (max(day) - min(day)) / (count(day) - 1) END AS mean_gap
  FROM c GROUP BY company_id),
ki AS (
  SELECT company_id, carrier_claims,
         CASE WHEN mean_value * mean_gap <> 0 THEN mean_amount * mean_amount / (mean_value * mean_gap) ELSE 0.0 END
           AS carrier_intensity
  FROM k),
d AS (SELECT driver_id, count(*) AS driver_claims FROM c GROUP BY driver_id),
s AS (
  SELECT c.claim_id, c.company_id, c.driver_id, ki.carrier_intensity, ki.carrier_claims, d.driver_claims,
         CASE WHEN c.contract_value * c.contract_days <> 0
              THEN c.amount * c.amount / (c.contract_value * c.contract_days) ELSE 0.0 END AS claim_intensity
  FROM c JOIN ki ON ki.company_id = c.company_id JOIN d ON d.driver_id IS NOT DISTINCT FROM c.driver_id),
e AS (
  SELECT claim_id, company_id, driver_id, carrier_intensity, claim_intensity,
         (carrier_intensity + claim_intensity) / 2 AS intensity,
         (carrier_intensity * carrier_intensity * carrier_claims
          + claim_intensity * claim_intensity * driver_claims) / 2 AS mean_e
  FROM s),
g AS (SELECT *, CASE WHEN mean_e > 0 THEN ln(mean_e) ELSE 0.0 END AS energy FROM e)
SELECT claim_id, company_id, driver_id, carrier_intensity, claim_intensity, intensity, energy,
       CASE WHEN max(energy) OVER () > min(energy) OVER ()
            THEN 1000 - 1000 * (energy - min(energy) OVER ()) / (max(energy) OVER () - min(energy) OVER ())
            ELSE 1000.0 END AS flow_index
FROM g
"""
