"""Contract lifecycle from the change log: typed changes, timelines,
postponements and the outcomes that follow them.

The change log stores every value as text. It is read once, copies
re-ingested under the same id are collapsed, and values are typed per key;
everything downstream works on typed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.functions.time import hours_between, parse_log_long, parse_log_timestamp, plausible_year
from haulwise.operators.scalars import attach_scalars
from haulwise.operators.schema import conform
from haulwise.operators.windows import running_totals
from haulwise.plans.facts import dedup_change_log
from haulwise.session import computed_once
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

INT_KEYS = ("status", "driver_id", "price")
TIME_KEYS = ("start_at", "end_at")

# Lifecycle events in stage order; the order breaks ties between events at the same time.
EVENT_ORDER = ["freight_created", "has_driver", "start_at_change", "canceled", "freight_completed"]

# SQL spelling of the change-log timestamp parser, for the DuckDB statements below.
TS_SQL = ("(CASE WHEN regexp_matches(trim({v}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}}){{0,2}}Z?$') "
          "THEN TRY_CAST(regexp_extract(trim({v}), '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
          "regexp_extract(trim({v}), '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?)', 1) "
          "AS TIMESTAMP) END)")


def _ts(v: str) -> str:
    return TS_SQL.format(v=v)


def typed_changes(histories: DataFrame) -> DataFrame:
    """Change log with typed values and a parse flag, one row per history id.

    ``ok`` is false when a non-null old or new value does not parse for its
    key (such rows belong in quarantine).
    """
    key = F.col("key")
    is_int, is_time = key.isin(*INT_KEYS), key.isin(*TIME_KEYS)
    h = dedup_change_log(histories)
    typed = h.select(
        "*",
        F.when(is_int, parse_log_long("old_value")).alias("old_int"),
        F.when(is_int, parse_log_long("new_value")).alias("new_int"),
        F.when(is_time, parse_log_timestamp("old_value")).alias("old_at"),
        F.when(is_time, parse_log_timestamp("new_value")).alias("new_at"),
    )

    def parsed(raw: str, as_int: str, as_at: str):
        return (F.col(raw).isNull() | (is_int & F.col(as_int).isNotNull()) | (is_time & F.col(as_at).isNotNull())
                | ~(is_int | is_time))

    return typed.withColumn("ok", parsed("old_value", "old_int", "old_at") & parsed("new_value", "new_int", "new_at"))


CHANGE_LOG_COLUMNS = ("id bigint, freight_id bigint, key string, old_int bigint, new_int bigint, "
                      "old_at timestamp_ntz, new_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")


def change_log_ingest(spark: SparkSession, base: str, table: str = "freight_changes",
                      quarantine: str = "freight_changes_quarantine") -> DataFrame:
    """Load the change log once per row with typed values; unparseable rows go to quarantine.

    Both tables are replaced as a whole, so a rerun gives the same tables.
    """
    typed = computed_once(typed_changes(Tables(spark, base).freight_histories))
    overwrite_table(typed.filter(~F.col("ok")).select("id", "freight_id", "key", "old_value", "new_value",
                                                      "created_at", "updated_at"), quarantine)
    overwrite_table(conform(typed.filter("ok"), CHANGE_LOG_COLUMNS), table)
    return spark.table(table)


CHANGE_LOG_INGEST_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM freight_histories),
t AS (
  SELECT *,
    CASE WHEN key IN ('status', 'driver_id', 'price') AND regexp_matches(trim(old_value), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(old_value) AS BIGINT) END AS old_int,
    CASE WHEN key IN ('status', 'driver_id', 'price') AND regexp_matches(trim(new_value), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(new_value) AS BIGINT) END AS new_int,
    CASE WHEN key IN ('start_at', 'end_at') THEN {_ts('old_value')} END AS old_at,
    CASE WHEN key IN ('start_at', 'end_at') THEN {_ts('new_value')} END AS new_at
  FROM h
)
SELECT id, freight_id, key, old_int, new_int, old_at, new_at, created_at, updated_at FROM t
WHERE (old_value IS NULL OR key NOT IN ('status', 'driver_id', 'price', 'start_at', 'end_at')
       OR old_int IS NOT NULL OR old_at IS NOT NULL)
  AND (new_value IS NULL OR key NOT IN ('status', 'driver_id', 'price', 'start_at', 'end_at')
       OR new_int IS NOT NULL OR new_at IS NOT NULL)
"""


def build_latest_change(histories: DataFrame) -> DataFrame:
    """Newest change-log row per (contract, key); ties go to the largest id.

    A max over a struct ordered (created_at, id, ...) is an ordinary
    aggregate, so it combines map-side and a busy contract is not sorted in
    one task; identical copies collapse by construction.
    """
    latest = F.max(F.struct("created_at", "id", "old_value", "new_value")).alias("m")
    return histories.groupBy("freight_id", "key").agg(latest).select(
        "freight_id", "key", "m.id", "m.old_value", "m.new_value", "m.created_at")


def latest_change_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The newest change-log row per contract and changed field."""
    return conform(build_latest_change(Tables(spark, base).freight_histories),
                   "freight_id bigint, key string, id bigint, old_value string, new_value string, "
                   "created_at timestamp_ntz")


LATEST_CHANGE_PER_KEY_SQL = """
SELECT freight_id, key, id, old_value, new_value, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY freight_id, key ORDER BY created_at DESC, id DESC) AS rn
  FROM (SELECT DISTINCT * FROM freight_histories)) WHERE rn = 1
"""


def build_timeline(freights: DataFrame, histories: DataFrame) -> DataFrame:
    """Lifecycle events per contract with hours since creation.

    Columns: contract_id, type, event_name, history_id, event_at, hours,
    stage (position in EVENT_ORDER) and later (for start changes, whether
    the new start is later than the old one).
    """
    f = freights.select(F.col("id").alias("freight_id"), "type", "created_at", "start_at")
    status = F.when(F.col("key") == "status", F.col("new_value"))
    event = (F.when(F.col("key") == "start_at", "start_at_change").when(status == "200", "has_driver")
             .when(status == "900", "canceled").when(status == "300", "freight_completed"))
    changes = histories.withColumn("event_name", event).filter(F.col("event_name").isNotNull())
    # One aggregate takes the first driver of a contract, and of other events one row per change-log id.
    later = F.when(F.col("key") == "start_at", parse_log_timestamp("new_value") > parse_log_timestamp("old_value"))
    logged = (changes.groupBy("freight_id", "event_name", F.when(F.col("event_name") != "has_driver", F.col("id")).alias("change"))
              .agg(F.min(F.struct("created_at", "id", later.alias("later"))).alias("m"))
              .select("freight_id", "event_name", F.col("m.id").alias("history_id"),
                      F.col("m.created_at").alias("event_at"), "m.later"))
    joined = logged.join(f, "freight_id").withColumn(
        "event_at", F.when(F.col("event_name") == "freight_completed", F.col("start_at")).otherwise(F.col("event_at")))
    created = f.select("freight_id", F.lit("freight_created").alias("event_name"),
                       F.lit(None).cast("bigint").alias("history_id"), F.col("created_at").alias("event_at"),
                       F.lit(None).cast("boolean").alias("later"), "type", "created_at", "start_at")
    events = joined.unionByName(created)
    stage = F.array_position(F.array(*[F.lit(e) for e in EVENT_ORDER]), F.col("event_name")).cast("int")
    return events.select(F.col("freight_id").alias("contract_id"), "type", "event_name", "history_id", "event_at",
                         hours_between("created_at", "event_at").alias("hours"), stage.alias("stage"), "later")


TIMELINE_COLUMNS = ("contract_id bigint, type int, event_name string, history_id bigint, event_at timestamp_ntz, "
                    "hours double")


def contract_timeline_job(spark: SparkSession, base: str, table: str = "contract_timeline") -> DataFrame:
    """Ordered lifecycle events per contract rebuilt from the change log, written as a table."""
    t = Tables(spark, base)
    overwrite_table(conform(build_timeline(t.freights, t.freight_histories), TIMELINE_COLUMNS), table)
    return spark.table(table)


TIMELINE_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM freight_histories),
ev AS (
  SELECT freight_id, 'has_driver' AS event_name, arg_min(id, (created_at, id)) AS history_id,
         min(created_at) AS event_at, NULL::BOOLEAN AS later
  FROM h WHERE key = 'status' AND new_value = '200' GROUP BY freight_id
  UNION ALL
  SELECT freight_id, 'start_at_change', id, created_at, {_ts('new_value')} > {_ts('old_value')}
  FROM h WHERE key = 'start_at'
  UNION ALL
  SELECT freight_id, 'canceled', id, created_at, NULL FROM h WHERE key = 'status' AND new_value = '900'
  UNION ALL
  SELECT freight_id, 'freight_completed', id, NULL, NULL FROM h WHERE key = 'status' AND new_value = '300'
), j AS (
  SELECT f.id AS contract_id, f.type, e.event_name, e.history_id,
         CASE WHEN e.event_name = 'freight_completed' THEN f.start_at ELSE e.event_at END AS event_at,
         f.created_at, e.later
  FROM ev e JOIN freights f ON f.id = e.freight_id
  UNION ALL
  SELECT id, type, 'freight_created', NULL, created_at, created_at, NULL FROM freights
)
SELECT contract_id, type, event_name, history_id, event_at,
       date_diff('microsecond', created_at, event_at) / 3.6e9 AS hours,
       CASE event_name WHEN 'freight_created' THEN 1 WHEN 'has_driver' THEN 2 WHEN 'start_at_change' THEN 3
                       WHEN 'canceled' THEN 4 ELSE 5 END AS stage, later
FROM j
"""

CONTRACT_TIMELINE_JOB_SQL = f"""
SELECT contract_id, type, event_name, history_id, event_at, hours FROM ({TIMELINE_SQL})
"""


def build_postponements(histories: DataFrame, freights: DataFrame, visits: DataFrame) -> DataFrame:
    """Per contract whose start was moved later: moves, hours added, completion and prior applications."""
    h = dedup_change_log(histories.filter(F.col("key") == "start_at"))
    new_at, old_at = parse_log_timestamp("new_value"), parse_log_timestamp("old_value")
    moves = (h.select("freight_id", "created_at", new_at.alias("new_at"), old_at.alias("old_at"))
             .filter(F.col("new_at") > F.col("old_at"))
             .withColumn("hours", hours_between("old_at", "new_at")))
    per = moves.groupBy("freight_id").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("hours").alias("total_hours"), F.avg("hours").alias("mean_hours"),
        F.min("created_at").alias("first_move_at"))
    contracts = freights.select(F.col("id").alias("freight_id"), "type", (F.col("status") == 300).alias("completed"))
    rolled = per.join(contracts, "freight_id")
    applied = visits.select(F.col("freight_id").alias("applied_to"), "candidate_at")
    before = (F.col("applied_to") == F.col("freight_id")) & (F.col("candidate_at") < F.col("first_move_at"))
    columns = ["type", "moves", "total_hours", "mean_hours", "first_move_at", "completed"]
    return (rolled.join(applied, before, "left")
            .groupBy("freight_id", *columns).agg(F.count("candidate_at").alias("applications"))
            .select(F.col("freight_id").alias("contract_id"), *columns, "applications"))


POSTPONEMENT_COLUMNS = ("contract_id bigint, type int, moves bigint, total_hours double, mean_hours double, "
                        "first_move_at timestamp_ntz, completed boolean, applications bigint")


def postponements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return conform(build_postponements(t.freight_histories, t.freights, t.driver_freight_history),
                   POSTPONEMENT_COLUMNS)


def postponement_job(spark: SparkSession, base: str, table: str = "postponements") -> DataFrame:
    """Per contract with a start moved later: moves, hours added and completion, written as a table."""
    overwrite_table(postponements(spark, base), table)
    return spark.table(table)


POSTPONEMENT_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM freight_histories WHERE key = 'start_at'),
m AS (SELECT freight_id, created_at, {_ts('new_value')} AS new_at, {_ts('old_value')} AS old_at FROM h),
mv AS (SELECT *, date_diff('microsecond', old_at, new_at) / 3.6e9 AS hours FROM m WHERE new_at > old_at),
per AS (SELECT freight_id, count(*) AS moves, sum(hours) AS total_hours, avg(hours) AS mean_hours,
               min(created_at) AS first_move_at FROM mv GROUP BY freight_id)
SELECT p.freight_id AS contract_id, f.type, p.moves, p.total_hours, p.mean_hours, p.first_move_at,
       f.status = 300 AS completed,
       (SELECT count(*) FROM driver_freight_history d WHERE d.freight_id = p.freight_id
          AND d.candidate_at IS NOT NULL AND d.candidate_at < p.first_move_at) AS applications
FROM per p JOIN freights f ON f.id = p.freight_id
"""


def build_postponement_facts(histories: DataFrame, freights: DataFrame) -> DataFrame:
    """Every move of a start to a later time, with what was logged before the old start.

    Moves and status changes of a contract are put in one order: a move at its
    old start, a change when it was logged. Running counts along that order give
    each move its applications and selections, without pairing moves with changes.
    """
    h = dedup_change_log(histories.filter(F.col("key").isin("start_at", "status")))
    old_at, new_at = (F.when(F.col("key") == "start_at", parse_log_timestamp(c)) for c in ("old_value", "new_value"))
    opened, selected = ((F.col("key") == "status") & (F.col("new_value") == code) for code in ("100", "200"))
    events = h.select("freight_id", "id", F.col("created_at").alias("moved_at"), old_at.alias("old_start"), new_at.alias("new_start"),
                      opened.cast("long").alias("opened"), selected.cast("long").alias("selected")).filter(
        (F.col("new_start") > F.col("old_start")) | (F.col("opened") + F.col("selected") > 0))
    is_change = F.col("old_start").isNull()
    placed = events.withColumn("at", F.coalesce("old_start", "moved_at")).withColumn("is_change", is_change)
    # At the same time the move comes first: only earlier changes count.
    counted = running_totals(placed, ["freight_id"], ["at", "is_change", "id"], {"applications": "opened", "selections": "selected"})
    moves = counted.filter(~F.col("is_change"))
    contracts = freights.select(F.col("id").alias("freight_id"), "type", "driver_id", (F.col("status") == 300).alias("completed"))
    return moves.join(contracts, "freight_id", "left").select(
        F.col("id").alias("history_id"), F.col("freight_id").alias("contract_id"), "type", "driver_id", "moved_at", "old_start", "new_start",
        hours_between("old_start", "new_start").alias("hours"), F.coalesce("completed", F.lit(False)).alias("completed"),
        "applications", "selections")


def postponement_facts(spark: SparkSession, base: str) -> DataFrame:
    """Every postponement with the hours added and the applications and selections logged before the old start."""
    t = Tables(spark, base)
    return conform(build_postponement_facts(t.freight_histories, t.freights),
                   "history_id bigint, contract_id bigint, type int, driver_id bigint, moved_at timestamp_ntz, "
                   "old_start timestamp_ntz, new_start timestamp_ntz, hours double, completed boolean, applications bigint, "
                   "selections bigint")


POSTPONEMENT_FACTS_SQL = f"""
WITH h AS (SELECT DISTINCT * FROM freight_histories),
m AS (SELECT id, freight_id, created_at, {_ts('old_value')} AS old_start, {_ts('new_value')} AS new_start FROM h WHERE key = 'start_at')
SELECT m.id AS history_id, m.freight_id AS contract_id, f.type, f.driver_id, m.created_at AS moved_at, old_start, new_start,
       date_diff('microsecond', old_start, new_start) / 3.6e9 AS hours, coalesce(f.status = 300, false) AS completed,
       (SELECT count(*) FROM h WHERE h.freight_id = m.freight_id AND key = 'status' AND new_value = '100'
          AND h.created_at < old_start) AS applications,
       (SELECT count(*) FROM h WHERE h.freight_id = m.freight_id AND key = 'status' AND new_value = '200'
          AND h.created_at < old_start) AS selections
FROM m LEFT JOIN freights f ON f.id = m.freight_id WHERE new_start > old_start
"""


def build_completion_by_segment(post: DataFrame) -> DataFrame:
    """Completion rate of postponed contracts by type, application band and mean-delay band."""
    apps, mean = F.col("applications"), F.col("mean_hours")
    app_band = F.when(apps == 0, "0").when(apps <= 2, "1-2").when(apps <= 5, "3-5").otherwise("6+")
    delay_band = F.when(mean <= 24, "<=24").when(mean <= 48, "<=48").when(mean <= 72, "<=72").otherwise(">72")
    return (post.groupBy("type", app_band.alias("app_band"), delay_band.alias("delay_band"))
            .agg(F.count(F.lit(1)).alias("contracts"), F.count(F.when(F.col("completed"), 1)).alias("completed"))
            .withColumn("rate", F.col("completed") / F.col("contracts")))


def completion_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Completion rate of postponed contracts by type, application band and delay band."""
    return conform(build_completion_by_segment(postponements(spark, base)),
                   "type int, app_band string, delay_band string, contracts bigint, completed bigint, rate double")


COMPLETION_BY_SEGMENT_SQL = f"""
WITH p AS ({POSTPONEMENT_SQL})
SELECT type,
  CASE WHEN applications = 0 THEN '0' WHEN applications <= 2 THEN '1-2' WHEN applications <= 5 THEN '3-5'
       ELSE '6+' END AS app_band,
  CASE WHEN mean_hours <= 24 THEN '<=24' WHEN mean_hours <= 48 THEN '<=48' WHEN mean_hours <= 72 THEN '<=72'
       ELSE '>72' END AS delay_band,
  count(*) AS contracts, count(*) FILTER (WHERE completed) AS completed,
  count(*) FILTER (WHERE completed) / count(*) AS rate
FROM p GROUP BY ALL
"""


def build_completion_curve(post: DataFrame) -> DataFrame:
    """Cumulative completion of postponed contracts by 24-hour band of total delay, per type.

    Counts are aggregated per (type, band) first; the band spine of each type
    comes from ``sequence`` over its largest band, and running sums run over
    the band rows of a type, not over contracts.
    """
    band = F.greatest(F.ceil(F.col("total_hours") / 24), F.lit(1)).cast("int")
    per = post.groupBy("type", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("completed"), 1)).alias("done"))
    spine = (per.groupBy("type").agg(F.max("band").alias("top"))
             .select("type", F.explode(F.sequence(F.lit(1), F.col("top"))).alias("band")))
    w = Window.partitionBy("type").orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    curve = (spine.join(per, ["type", "band"], "left")
             .withColumn("contracts_upto", F.sum(F.coalesce("n", F.lit(0))).over(w))
             .withColumn("done_upto", F.sum(F.coalesce("done", F.lit(0))).over(w))
             .withColumn("rate_upto", F.col("done_upto") / F.nullif(F.col("contracts_upto"), F.lit(0))))
    return curve.withColumn("mean_rate", F.avg("rate_upto").over(Window.partitionBy("type")))


def completion_curve(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative completion rate of postponed contracts by 24-hour delay band, per type."""
    return conform(build_completion_curve(postponements(spark, base)),
                   "type int, band int, contracts_upto bigint, rate_upto double, mean_rate double")


COMPLETION_CURVE_SQL = f"""
WITH p AS ({POSTPONEMENT_SQL}),
b AS (SELECT type, greatest(CAST(ceil(total_hours / 24) AS INTEGER), 1) AS band, completed FROM p),
spine AS (SELECT type, CAST(unnest(range(1, top + 1)) AS INTEGER) AS band
           FROM (SELECT type, max(band) AS top FROM b GROUP BY type)),
c AS (
  SELECT s.type, s.band,
         (SELECT count(*) FROM b WHERE b.type = s.type AND b.band <= s.band) AS contracts_upto,
         (SELECT count(*) FILTER (WHERE completed) FROM b WHERE b.type = s.type AND b.band <= s.band) AS done_upto
  FROM spine s
)
SELECT type, band, contracts_upto, done_upto / nullif(contracts_upto, 0) AS rate_upto,
       avg(done_upto / nullif(contracts_upto, 0)) OVER (PARTITION BY type) AS mean_rate
FROM c
"""


def build_postponement_funnel(post: DataFrame, histories: DataFrame) -> DataFrame:
    """Average monthly postponed contracts by type, prior applications and prior selection."""
    selections = (histories.filter((F.col("key") == "status") & (F.col("new_value") == "200"))
                  .groupBy(F.col("freight_id").alias("contract_id")).agg(F.min("created_at").alias("selected_at")))
    kinds = ["type", "had_application", "had_selection"]
    monthly = computed_once(
        post.join(selections, "contract_id", "left")
        .select("type", (F.col("applications") > 0).alias("had_application"),
                F.coalesce(F.col("selected_at") < F.col("first_move_at"), F.lit(False)).alias("had_selection"),
                F.trunc(F.to_date("first_move_at"), "month").alias("month"))
        .groupBy(*kinds, "month").agg(F.count(F.lit(1)).alias("contracts")))
    months = monthly.agg(F.count_distinct("month").alias("months"))
    per = monthly.groupBy(*kinds).agg(F.sum("contracts").alias("contracts"))
    return attach_scalars(per, months).withColumn("monthly_mean", F.col("contracts") / F.col("months"))


def postponement_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Average monthly postponed contracts by type and by prior applications and selection."""
    t = Tables(spark, base)
    return conform(build_postponement_funnel(postponements(spark, base), t.freight_histories),
                   "type int, had_application boolean, had_selection boolean, contracts bigint, monthly_mean double")


POSTPONEMENT_FUNNEL_SQL = f"""
WITH p AS ({POSTPONEMENT_SQL}),
r AS (
  SELECT p.contract_id, p.type, p.applications > 0 AS had_application,
         EXISTS (SELECT 1 FROM freight_histories h WHERE h.freight_id = p.contract_id AND h.key = 'status'
                 AND h.new_value = '200' AND h.created_at < p.first_move_at) AS had_selection,
         date_trunc('month', p.first_move_at) AS month
  FROM p
), m AS (SELECT count(DISTINCT month) AS months FROM r)
SELECT type, had_application, had_selection, count(*) AS contracts, count(*) / any_value(months) AS monthly_mean
FROM r, m GROUP BY type, had_application, had_selection
"""


def _last_event(events: DataFrame) -> DataFrame:
    """The last event per contract: largest event_at, ties to the later stage."""
    return (events.groupBy("contract_id", "type")
            .agg(F.max(F.struct(F.col("event_at"), F.col("stage"), F.col("event_name"))).alias("m"))
            .select("contract_id", "type", F.col("m.event_name").alias("event_name")))


def build_final_state_shares(events: DataFrame) -> DataFrame:
    """Distribution of each contract's last lifecycle event by contract type."""
    last = _last_event(events.filter(F.col("event_at").isNotNull()))
    per = last.groupBy("type", "event_name").agg(F.count(F.lit(1)).alias("contracts"))
    w = Window.partitionBy("type")
    return per.withColumn("share", F.col("contracts") / F.sum("contracts").over(w))


def final_state_shares(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of each contract's last lifecycle event, by type."""
    t = Tables(spark, base)
    return conform(build_final_state_shares(build_timeline(t.freights, t.freight_histories)),
                   "type int, event_name string, contracts bigint, share double")


FINAL_STATE_SHARES_SQL = f"""
WITH e AS ({TIMELINE_SQL}),
l AS (
  SELECT contract_id, type, event_name FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY event_at DESC, stage DESC) AS rn
    FROM e WHERE event_at IS NOT NULL) WHERE rn = 1
), c AS (SELECT type, event_name, count(*) AS contracts FROM l GROUP BY type, event_name)
SELECT type, event_name, contracts, contracts / sum(contracts) OVER (PARTITION BY type) AS share FROM c
"""

# Horizons in hours: every half hour up to 6 h, every hour up to a day, every day up to two weeks.
STATE_HORIZONS = sorted({x / 2 for x in range(1, 13)} | {float(h) for h in range(1, 25)}
                        | {float(h) for h in range(24, 337, 24)})


def build_state_at_horizons(events: DataFrame, horizons=None) -> DataFrame:
    """Distribution of contracts' latest event by each horizon of hours since creation.

    Each event is the latest of its contract from its own hours until the
    next event's hours, and is emitted for the horizons in between: at most one
    row per contract and horizon. A contract has a handful of events, so a plain
    window over each contract finds the next one.
    """
    hs = horizons or STATE_HORIZONS
    ev = events.filter(F.col("hours").isNotNull()).select("contract_id", "type", "event_name", "event_at", "stage",
                                                         "hours")
    until = F.lead("hours").over(Window.partitionBy("contract_id").orderBy("event_at", "stage"))
    within = F.filter(F.array(*[F.lit(float(h)) for h in hs]),
                      lambda h: (h >= F.col("hours")) & (F.col("until").isNull() | (h < F.col("until"))))
    joined = ev.withColumn("until", until).select("type", "event_name", F.explode(within).alias("horizon"))
    per = joined.groupBy("type", "horizon", "event_name").agg(F.count(F.lit(1)).alias("contracts"))
    return per.withColumn("share", F.col("contracts") / F.sum("contracts").over(Window.partitionBy("type", "horizon")))


def state_at_horizons(spark: SparkSession, base: str) -> DataFrame:
    """Per horizon of hours since creation, the distribution of contracts' latest event."""
    t = Tables(spark, base)
    return conform(build_state_at_horizons(build_timeline(t.freights, t.freight_histories)),
                   "type int, horizon double, event_name string, contracts bigint, share double")


STATE_AT_HORIZONS_SQL = f"""
WITH e AS ({TIMELINE_SQL}),
hz AS (SELECT DISTINCT h FROM (
  SELECT unnest(range(1, 13)) / 2.0 AS h UNION ALL SELECT unnest(range(1, 25)) * 1.0
  UNION ALL SELECT unnest(range(24, 337, 24)) * 1.0)),
l AS (
  SELECT contract_id, type, h, event_name FROM (
    SELECT e.*, hz.h, row_number() OVER (PARTITION BY contract_id, hz.h ORDER BY event_at DESC, stage DESC) AS rn
    FROM e JOIN hz ON e.hours <= hz.h) WHERE rn = 1
), c AS (SELECT type, h AS horizon, event_name, count(*) AS contracts FROM l GROUP BY ALL)
SELECT type, horizon, event_name, contracts, contracts / sum(contracts) OVER (PARTITION BY type, horizon) AS share
FROM c
"""

INCIDENCE_HORIZONS = list(range(24, 697, 24))
OUTCOMES = {"completed": "freight_completed", "postponed": "start_at_change", "cancelled": "canceled"}


def build_cumulative_incidence(events: DataFrame, freights: DataFrame) -> DataFrame:
    """Percent of a type's contracts with each outcome within each 24-hour horizon.

    A contract counts from the first horizon at or after its earliest event
    of the outcome; counts per first horizon are summed cumulatively over
    the 29 horizons of a (type, outcome).
    """
    outcome = (F.when(F.col("event_name") == "freight_completed", "completed")
               .when((F.col("event_name") == "start_at_change") & F.coalesce("later", F.lit(False)), "postponed")
               .when(F.col("event_name") == "canceled", "cancelled"))
    first = (events.select("contract_id", "type", outcome.alias("outcome"), "hours")
             .filter(F.col("outcome").isNotNull() & F.col("hours").isNotNull())
             .groupBy("contract_id", "type", "outcome").agg(F.min("hours").alias("h"))
             .withColumn("horizon", F.greatest(F.ceil(F.col("h") / 24), F.lit(1)).cast("int") * 24)
             .filter(F.col("horizon") <= INCIDENCE_HORIZONS[-1])
             .groupBy("type", "outcome", "horizon").agg(F.count(F.lit(1)).alias("n")))
    totals = freights.groupBy("type").agg(F.count(F.lit(1)).alias("total"))
    grid = totals.select("type", "total", F.explode(F.array(*[F.lit(o) for o in OUTCOMES])).alias("outcome"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(h) for h in INCIDENCE_HORIZONS])).alias("horizon"))
    w = Window.partitionBy("type", "outcome").orderBy("horizon").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(first, ["type", "outcome", "horizon"], "left")
            .withColumn("upto", F.sum(F.coalesce("n", F.lit(0))).over(w))
            .withColumn("pct", 100.0 * F.col("upto") / F.col("total")))


def cumulative_incidence(spark: SparkSession, base: str) -> DataFrame:
    """Percent of contracts completed, postponed or cancelled within each 24-hour horizon."""
    t = Tables(spark, base)
    return conform(build_cumulative_incidence(build_timeline(t.freights, t.freight_histories), t.freights),
                   "type int, horizon int, outcome string, pct double")


CUMULATIVE_INCIDENCE_SQL = f"""
WITH e AS ({TIMELINE_SQL}),
o AS (
  SELECT contract_id, type, hours,
         CASE WHEN event_name = 'freight_completed' THEN 'completed'
              WHEN event_name = 'start_at_change' AND coalesce(later, false) THEN 'postponed'
              WHEN event_name = 'canceled' THEN 'cancelled' END AS outcome
  FROM e
), t AS (SELECT type, count(*) AS total FROM freights GROUP BY type),
g AS (SELECT t.type, t.total, o2.outcome, h.horizon FROM t,
        (SELECT unnest(['completed', 'postponed', 'cancelled']) AS outcome) o2,
        (SELECT CAST(unnest(range(24, 697, 24)) AS INTEGER) AS horizon) h)
SELECT g.type, g.horizon, g.outcome,
       100.0 * (SELECT count(DISTINCT contract_id) FROM o WHERE o.type = g.type AND o.outcome = g.outcome
                AND o.hours <= g.horizon) / g.total AS pct
FROM g
"""


def _later_moves(histories: DataFrame) -> DataFrame:
    h = dedup_change_log(histories.filter(F.col("key") == "start_at"))
    new_at, old_at = parse_log_timestamp("new_value"), parse_log_timestamp("old_value")
    return (h.select("id", "freight_id", new_at.alias("new_at"), old_at.alias("old_at"))
            .filter(F.col("new_at") > F.col("old_at")))


def build_cancellation_by_postponements(freights: DataFrame, histories: DataFrame) -> DataFrame:
    """Cancellation rate of contracts by the number of times their start moved later."""
    moves = _later_moves(histories).groupBy("freight_id").agg(F.count(F.lit(1)).alias("moves"))
    per = (freights.select(F.col("id").alias("freight_id"), (F.col("status") == 900).alias("cancelled"))
           .join(moves, "freight_id", "left").withColumn("moves", F.coalesce("moves", F.lit(0))))
    return (per.groupBy("moves").agg(F.count(F.lit(1)).alias("contracts"),
                                     F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"))
            .withColumn("rate", F.col("cancelled") / F.col("contracts")))


def cancellation_by_postponements(spark: SparkSession, base: str) -> DataFrame:
    """Cancellation rate of contracts by how many times their start was moved later."""
    t = Tables(spark, base)
    return conform(build_cancellation_by_postponements(t.freights, t.freight_histories),
                   "moves bigint, contracts bigint, cancelled bigint, rate double")


_LATER_MOVES_SQL = f"""
SELECT id, freight_id, new_at, old_at FROM (
  SELECT id, freight_id, {_ts('new_value')} AS new_at, {_ts('old_value')} AS old_at
  FROM (SELECT DISTINCT * FROM freight_histories WHERE key = 'start_at')) WHERE new_at > old_at
"""

CANCELLATION_BY_POSTPONEMENTS_SQL = f"""
WITH m AS (SELECT freight_id, count(*) AS moves FROM ({_LATER_MOVES_SQL}) GROUP BY freight_id),
p AS (SELECT f.id, f.status = 900 AS cancelled, coalesce(m.moves, 0) AS moves
      FROM freights f LEFT JOIN m ON m.freight_id = f.id)
SELECT moves, count(*) AS contracts, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS rate
FROM p GROUP BY moves
"""

DELAY_BANDS = ["<=6", "<=12", "<=18", "<=24", ">24"]


def build_delay_band_outcomes(freights: DataFrame, histories: DataFrame) -> DataFrame:
    """Per band of a single postponement's delay: postponements, contracts and share cancelled."""
    hrs = hours_between("old_at", "new_at")
    band = (F.when(hrs <= 6, "<=6").when(hrs <= 12, "<=12").when(hrs <= 18, "<=18")
            .when(hrs <= 24, "<=24").otherwise(">24"))
    status = freights.select(F.col("id").alias("freight_id"), (F.col("status") == 900).alias("is_cancelled"))
    moves = _later_moves(histories).select("freight_id", band.alias("band")).join(status, "freight_id", "left")
    per = moves.groupBy("band").agg(
        F.count(F.lit(1)).alias("postponements"),
        F.count_distinct("freight_id").alias("contracts"),
        F.count_distinct(F.when(F.col("is_cancelled"), F.col("freight_id"))).alias("cancelled"))
    bands = freights.sparkSession.createDataFrame([(b,) for b in DELAY_BANDS], "band string")
    return (bands.join(per, "band", "left").na.fill(0, ["postponements", "contracts", "cancelled"])
            .withColumn("rate", F.when(F.col("contracts") > 0, F.col("cancelled") / F.col("contracts"))
                        .otherwise(0.0)))


def delay_band_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per band of a postponement's delay, the postponements and the share of contracts cancelled."""
    t = Tables(spark, base)
    return conform(build_delay_band_outcomes(t.freights, t.freight_histories),
                   "band string, postponements bigint, contracts bigint, cancelled bigint, rate double")


DELAY_BAND_OUTCOMES_SQL = f"""
WITH m AS (
  SELECT freight_id, date_diff('microsecond', old_at, new_at) / 3.6e9 AS hrs FROM ({_LATER_MOVES_SQL})
), b AS (
  SELECT m.freight_id, f.status = 900 AS is_cancelled,
         CASE WHEN hrs <= 6 THEN '<=6' WHEN hrs <= 12 THEN '<=12' WHEN hrs <= 18 THEN '<=18'
              WHEN hrs <= 24 THEN '<=24' ELSE '>24' END AS band
  FROM m LEFT JOIN freights f ON f.id = m.freight_id
), per AS (
  SELECT band, count(*) AS postponements, count(DISTINCT freight_id) AS contracts,
         count(DISTINCT freight_id) FILTER (WHERE is_cancelled) AS cancelled FROM b GROUP BY band
)
SELECT x.band, coalesce(postponements, 0) AS postponements, coalesce(contracts, 0) AS contracts,
       coalesce(cancelled, 0) AS cancelled,
       CASE WHEN coalesce(contracts, 0) > 0 THEN cancelled / contracts ELSE 0.0 END AS rate
FROM (SELECT unnest(['<=6', '<=12', '<=18', '<=24', '>24']) AS band) x LEFT JOIN per ON per.band = x.band
"""


def bad_date_flag(freights: DataFrame) -> F.Column:
    def bad(c):
        return F.col(c).isNotNull() & ~plausible_year(c)
    return bad("created_at") | bad("start_at") | bad("end_at")


def quarantine_bad_dates(spark: SparkSession, base: str, table: str = "freights_bad_dates") -> DataFrame:
    """Freights with plausible dates; those with a year outside 1677..2262 are written to quarantine."""
    f = Tables(spark, base).freights
    overwrite_table(f.filter(bad_date_flag(f)), table)
    return conform(f.filter(~bad_date_flag(f)),
                   "id bigint, company_id bigint, driver_id bigint, status int, start_at timestamp_ntz, "
                   "end_at timestamp_ntz")


QUARANTINE_BAD_DATES_SQL = """
SELECT id, company_id, driver_id, status, start_at, end_at FROM freights
WHERE year(created_at) BETWEEN 1677 AND 2262 AND year(start_at) BETWEEN 1677 AND 2262
  AND (end_at IS NULL OR year(end_at) BETWEEN 1677 AND 2262)
"""


#: Fields of a contract whose past states are kept, with the typed value of a change and the contract's own column type.
VERSIONED = {"status": ("int", "bigint"), "driver_id": ("int", "bigint"), "price": ("int", "bigint"),
             "start_at": ("at", "timestamp_ntz"), "end_at": ("at", "timestamp_ntz")}


def build_contract_versions(freights: DataFrame, changes: DataFrame) -> DataFrame:
    """Every past state of each contract with its period of validity, from typed ``changes``.

    A field has the new value of its latest change so far; before its first change,
    that change's old value; without any change, the contract's own value. States
    that follow each other and agree in all fields are one version. Values travel in
    structs, so that a change to null is told from no change.
    """
    own = freights.select(F.col("id").alias("freight_id"), F.col("created_at").alias("since"),
                          *[F.struct(F.col(f).cast(t).alias("v")).alias(f"own_{f}") for f, (_, t) in VERSIONED.items()])
    order = F.struct("created_at", "id")
    logged = changes.filter(F.col("key").isin(*VERSIONED)).join(own.select("freight_id", "since"), "freight_id")
    moments = logged.groupBy("freight_id", F.greatest("created_at", "since").alias("at")).agg(*[
        a for f, (kind, _) in VERSIONED.items() for a in (
            F.max_by(F.struct(F.col(f"new_{kind}").alias("v")), F.when(F.col("key") == f, order)).alias(f"new_{f}"),
            F.min_by(F.struct(F.col(f"old_{kind}").alias("v")), F.when(F.col("key") == f, order)).alias(f"old_{f}"))])
    begun = own.select("freight_id", F.col("since").alias("at")).join(moments, ["freight_id", "at"], "left")
    later = moments.join(own.select("freight_id", F.col("since").alias("at")), ["freight_id", "at"], "left_anti")
    # A contract's few changes are sorted in one task; contracts are spread over all.
    history = Window.partitionBy("freight_id").orderBy("at")
    whole = history.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    states = begun.unionByName(later).join(own.drop("since"), "freight_id").select("freight_id", "at", *[
        F.coalesce(F.last(f"new_{f}", ignorenulls=True).over(history), F.first(f"old_{f}", ignorenulls=True).over(whole), f"own_{f}")["v"].alias(f)
        for f in VERSIONED])
    state = F.struct(*VERSIONED)
    versions = states.withColumn("same", F.lag(state).over(history).eqNullSafe(state)).filter("not same")
    return versions.select(F.col("freight_id").alias("contract_id"), F.row_number().over(history).alias("version"), F.col("at").alias("valid_from"),
                           F.lead("at").over(history).alias("valid_to"), *VERSIONED)


def contract_versions_job(spark: SparkSession, base: str, table: str = "contract_versions") -> DataFrame:
    """Publish every past state of each contract with its period of validity."""
    t = Tables(spark, base)
    versions = build_contract_versions(t.freights, typed_changes(t.freight_histories).filter("ok"))
    overwrite_table(conform(versions, "contract_id bigint, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                      + ", ".join(f"{f} {t}" for f, (_, t) in VERSIONED.items())), table)
    return spark.table(table)
