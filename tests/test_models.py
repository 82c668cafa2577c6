"""Forecasts, tiers, segments, grades and features on rows that the tests build, against results worked out apart."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from haulwise.plans import facts, fraud, matching, volume
from haulwise.sources.catalog import sql_catalog, warehouse_scan
from haulwise.sources.sinks import overwrite_table

ADDRESSES = "id long, state string, city string"
FREIGHTS = "id long, origin long, created_at timestamp_ntz, type int, contract_days double"


def contracts(per_day, first, days):
    """One row per contract of state SP, ``per_day(date)`` on each date."""
    dates = [first + dt.timedelta(days=k) for k in range(days)]
    stamps = [dt.datetime.combine(d, dt.time(9)) for d in dates for _ in range(per_day(d))]
    return [(k, 1, s, 1, 2.0) for k, s in enumerate(stamps)]


def test_forecast_follows_the_weekday(spark):
    rows = contracts(lambda d: 20 if d.isoweekday() == 1 else 4 + d.toordinal() % 2, dt.date(2025, 1, 1), 365)
    addresses = spark.createDataFrame([(1, " sp", "x")], ADDRESSES)
    found = volume.build_volume_forecast(spark.createDataFrame(rows, FREIGHTS), addresses).collect()
    assert len(found) == 365 and {r.state for r in found} == {"SP"}
    for r in found:
        assert r.predicted == pytest.approx(20 if r.date.isoweekday() == 1 else 4.5, abs=1.5) and r.error >= r.spread


def test_ratio_of_constant_supply_and_demand(spark):
    rows = contracts(lambda d: 2, dt.date(2025, 1, 1), 365)
    visits = [(k, driver, s, s) for k, _, s, _, _ in rows for driver in (1, 2, 3)]
    found = volume.build_supply_demand(
        spark.createDataFrame(rows, FREIGHTS), spark.createDataFrame(visits, "freight_id long, driver_id long, candidate_at timestamp_ntz, created_at timestamp_ntz"),
        spark.createDataFrame([(1, "SP", "x")], ADDRESSES)).collect()
    assert len(found) == 365
    assert all((r.contracts, r.applications, r.ratio) == pytest.approx((2, 6, 3), rel=1e-4) for r in found)


def test_backtest_does_not_see_the_year_that_it_projects(spark):
    rows = contracts(lambda d: 3 if d < dt.date(2025, 1, 1) else 9, dt.date(2024, 1, 1), 731)
    found = volume.build_forecast_backtest(spark.createDataFrame(rows, FREIGHTS), spark.createDataFrame([(1, "SP", "x")], ADDRESSES)).collect()
    assert len(found) == 365 and min(r.date for r in found) == dt.date(2025, 1, 1)
    assert all((r.predicted, r.actual, r.abs_error) == pytest.approx((3, 9, 6), rel=1e-4) for r in found)


def test_samples_of_analogs_keep_the_expected_volume(spark):
    rows = contracts(lambda d: 1 + d.day % 3, dt.date(2025, 1, 1), 365)
    whole = volume.build_analog_projection(spark.createDataFrame(rows, FREIGHTS), spark.createDataFrame([(1, "SP", "x")], ADDRESSES))
    expected = {r.target_date: (r["n"], r.volume) for r in whole.groupBy("target_date").agg(F.count("*").alias("n"), F.sum("weight").alias("volume")).collect()}
    sampled = volume.sampled_analogs(whole, 5)
    for r in sampled.groupBy("target_date").agg(F.count_distinct("contract_id").alias("n"), F.sum("weight").alias("volume")).collect():
        assert r["n"] == min(5, expected[r.target_date][0]) and r.volume == pytest.approx(expected[r.target_date][1])
    pairs = sampled.select("target_date", "contract_id")
    assert sorted(pairs.collect()) == sorted(volume.sampled_analogs(whole.repartition(7), 5).select("target_date", "contract_id").collect())


def test_grades_of_claims(spark):
    pick = random.Random(3)
    rows = [(k, pick.randrange(1, 4), pick.randrange(1, 6), float(pick.randrange(10, 4000)), pick.randrange(1, 8), pick.choice(["", "toll", "fuel"]),
             float(pick.randrange(100, 9000)), pick.choice([1.0, 2.5, 7.0])) for k in range(60)]
    claims = spark.createDataFrame(rows, "id long, company_id long, driver_id long, amount double, weekday int, description string, "
                                         "contract_value double, contract_days double")
    x = {r[0]: math.log(r[3] ** 2 / (r[6] * r[7] + 1) + 10) for r in rows}

    def grade(value, values):
        return "ABCDEF"[sum(value > np.quantile(values, q) for q in fraud.GRADE_QUANTILES[1:6])]

    codes = {}
    for r in rows:
        code = grade(x[r[0]], list(x.values())) + grade(r[3], [o[3] for o in rows])
        for key in (4, 5, 1, 2):
            code += "F" if x[r[0]] > np.quantile([x[o[0]] for o in rows if o[key] == r[key]], 0.99) else "A"
        codes[r[0]] = code
    order = sorted(set(codes.values()), reverse=True)
    expected = {k: (c, 1000 * order.index(c) // (len(order) - 1)) for k, c in codes.items()}
    assert {r.claim_id: (r.code, r.reliability_score) for r in fraud.build_reliability_grades(claims).collect()} == expected


def test_changes_of_exactly_thirty_percent_count(spark):
    start = dt.datetime(2025, 3, 3, 9)
    pairs = [(1001 * 10, 1001 * 13), (1001 * 10, 1001 * 13 - 1), (70, 49), (70, 50)]  # cents on two days, for one pair each
    rows = [(2 * k + later, k, 1, k, cents / 100, 500.0, 2.0, start + dt.timedelta(days=later), start + dt.timedelta(days=later + 1))
            for k, days in enumerate(pairs) for later, cents in enumerate(days)]
    claims = spark.createDataFrame(rows, "id long, contract_id long, company_id long, driver_id long, amount double, contract_value double, "
                                         "contract_days double, created_at timestamp_ntz, decided_at timestamp_ntz")
    assert [r.r9 for r in fraud.score_claims(claims).filter("claim_id % 2 = 1").orderBy("claim_id").collect()] == [True, False, True, False]


def test_features_of_a_driver(spark):
    day = dt.datetime(2025, 1, 10)
    drivers = spark.createDataFrame([(1, "Ana Lima", dt.date(1990, 1, 2), " F ", None, None, "e", 1, 2, "ouro ", 4.5, day, day), (2, " ", *[None] * 11)],
                                    "id long, name string, birthday date, gender string, marital_status string, schooling string, cnh_category string, status int, "
                                    "situation_enum int, tier string, score double, experience_started_at timestamp_ntz, experience_ended_at timestamp_ntz")
    addresses = spark.createDataFrame([(1, 0, " Lins", "sp", 2.0, 1.0), (1, 0, "Bauru", "SP", 1.0, 1.0), (1, 1, "Rio", "RJ", 0.0, 0.0)],
                                      "driver_id long, type int, city string, state string, latitude double, longitude double")
    freights = spark.createDataFrame([(1, 300, day), (1, 300, dt.datetime(2025, 3, 9)), (1, 900, dt.datetime(2025, 9, 9))], "driver_id long, status int, start_at timestamp_ntz")
    attributes = spark.createDataFrame([(1, " MOPP"), (1, "mopp"), (1, "Direção"), (1, None), (2, "x"), (None, "y")], "driver_id long, course string")
    (found,) = matching.build_driver_features(drivers, addresses, freights, attributes).collect()
    assert (found.driver_id, found.gender, found.cnh, found.age, found.home_city, found.home_state, found.tier) == (1, "f", "E", 35, "Bauru", "SP", "Ouro")
    assert (found.experience_months, found.completed, found.active_months, found.courses) == (0, 2, 1, ["direção", "mopp"])


def test_warehouse_comes_before_the_second_source(spark):
    overwrite_table(spark.range(3), "stored_contracts")
    found = warehouse_scan(spark, ["stored_contracts", "absent_contracts"], lambda name: spark.range(7))
    assert {name: df.count() for name, df in found.items()} == {"stored_contracts": 3, "absent_contracts": 7}


def test_sql_files_may_call_label_functions(spark, tmp_path):
    (tmp_path / "labels.sql").write_text("SELECT id, freights_type(id) AS type, freights_status(100 * id) AS status FROM range(1, 6)")
    facts.register_label_functions(spark)
    assert [tuple(r) for r in sql_catalog(spark, str(tmp_path))["labels"].orderBy("id").collect()] == [
        (1, "Diária", "application"), (2, "Coleta/Entrega", "selected"), (3, "Ajudante", "completed"), (4, "Viagem", None), (5, None, None)]
    facts.register_label_functions(spark, {1: "driver's day"})
    assert spark.sql("SELECT freights_type(1)").first()[0] == "driver's day"


def test_drivers_without_likes_get_the_first_carriers(spark):
    draw = random.Random(5)
    likes = [(d, c, 1) for d in range(100, 160) for c in range(20, 50) if draw.random() < 0.3]
    feedback = spark.createDataFrame([*likes, (9, 30, -1)], "driver_id long, company_id long, score long")
    found = matching.build_recommendations(feedback).filter("driver_id = 9").orderBy("rank").collect()
    assert [(r.company_id, r.score) for r in found] == [(c, 0.0) for c in range(20, 30)]
