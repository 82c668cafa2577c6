"""Queries without SQL statements, checked against brute force or by their properties,
and edge cases with hand-derived answers. Rows built here are made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from haulwise.functions.text import cpf_check_ok, normalize_phone
from haulwise.operators.quantiles import average_ranks, cumulative_counts, group_quantiles, value_counts
from haulwise.plans import fraud, matching, volume
from haulwise.sources.tables import read_table


def test_group_quantiles_match_numpy_with_nulls_and_repeats(spark):
    rng = np.random.default_rng(3)
    rows = [(int(g), None if rng.random() < 0.1 else float(rng.integers(0, 20)))
            for g in rng.integers(0, 4, 600)]
    rows += [(9, 5.0)] * 7 + [(None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: (r["a"], r["b"], r["c"]) for r in
           group_quantiles(df, ["g"], "v", {"a": 0.25, "b": 0.5, "c": 0.99}).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, grp in pdf.groupby("g", dropna=False):
        key = None if pd.isna(g) else int(g)
        vals = grp["v"].dropna().to_numpy()
        want = np.quantile(vals, [0.25, 0.5, 0.99])
        assert np.allclose(got[key], want)


def test_cumulative_counts_do_not_depend_on_partitions(spark):
    df = spark.createDataFrame([(i % 3, float(i % 17)) for i in range(500)], "g int, v double")
    vc = value_counts(df, ["g"], "v")
    a = sorted(tuple(r) for r in cumulative_counts(vc, ["g"], "v", partitions=2).collect())
    b = sorted(tuple(r) for r in cumulative_counts(vc, ["g"], "v", partitions=13).collect())
    assert a == b


def test_average_ranks_match_pandas(spark):
    vals = [3.0, 1.0, 2.0, 2.0, 5.0, 3.0, 3.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["v"]: r["rank"] for r in average_ranks(df, [], "v").collect()}
    want = dict(zip(vals, pd.Series(vals).rank()))
    assert got == pytest.approx(want)


def test_iqr_example(spark):
    df = spark.createDataFrame([(i, "x", a) for i, a in enumerate([1, 2, 4, 10])], "id long, type string, amount long")
    rows = fraud.build_iqr_filter(df).collect()
    assert len(rows) == 4 and rows[0]["q1"] == 1.75 and rows[0]["q3"] == 5.5


def test_text_examples(spark):
    # Made-up phone numbers and tax ids.
    df = spark.createDataFrame([("+55 (11) 91234-5678", "111.444.777-35"), ("1112345678", "111.444.777-36"),
                                ("123", "11111111111"), (None, None)], "p string, c string")
    got = df.select(normalize_phone("p").alias("n"), cpf_check_ok("c").alias("ok")).collect()
    assert [r["n"] for r in got] == ["(11)91234-5678", "(11)91234-5678", None, None]
    assert [r["ok"] for r in got] == [True, False, False, False]


def test_fraud_first_group_and_zero_divisor(spark):
    # Made-up claims: one pair, two days; the first day trips R3/R4/R5, the second has zero days.
    fr = spark.createDataFrame([(1, 7, 8, 100000, 10.0), (2, 7, 8, 100000, 0.0)],
                               "id long, company_id long, driver_id long, price long, contract_days double")
    t = dt.datetime(2024, 1, 1, 10)
    claims = [(i, 1, 120000, t, t + dt.timedelta(hours=1)) for i in range(1, 4)]
    claims += [(10, 2, 1000, t + dt.timedelta(days=1), t + dt.timedelta(days=1, hours=1))]
    rb = spark.createDataFrame(claims, "id long, freight_id long, amount long, created_at timestamp_ntz, "
                                       "decided_at timestamp_ntz").withColumn("type", F.lit(None).cast("string")) \
        .withColumn("description", F.lit(None).cast("string"))
    rows = {r["claim_id"]: r for r in fraud.build_fraud_risk(rb, fr).collect()}
    assert rows[1]["r3"] and rows[1]["r4"] and rows[1]["r5"] and not rows[1]["r8"] and not rows[1]["r9"]
    assert not rows[10]["r9"]
    assert rows[1]["risk"] == pytest.approx(sum(rows[1][f"r{i}"] for i in range(1, 10)) / 9)


def test_kmeans_tiers_properties(spark, sf001):
    df = matching.kmeans_tiers(spark, sf001).toPandas()
    assert df.driver_id.is_unique and set(df.tier) == {"low", "mid", "high"}
    cols = ["contracts", "mean_value"]
    z = (df[cols] - df[cols].mean()) / df[cols].std(ddof=1)
    centres = z.groupby(df.tier).mean()
    nearest = z.apply(lambda r: ((centres - r) ** 2).sum(axis=1).idxmin(), axis=1)
    assert (nearest == df.tier).mean() > 0.99
    sums = df.groupby("tier")[cols].mean().sum(axis=1)
    assert sums["low"] < sums["mid"] < sums["high"]


def test_recommend_properties(spark, sf001):
    rec = matching.recommend(spark, sf001).toPandas()
    fb = matching.signed_feedback(spark, sf001).toPandas()
    assert not rec.duplicated(["driver_id", "rank"]).any()
    assert not rec.duplicated(["driver_id", "company_id"]).any()
    assert set(rec.driver_id) == set(fb.driver_id)
    assert np.isfinite(rec.score).all()
    for _, g in rec.groupby("driver_id"):
        assert list(g.sort_values("rank").score) == sorted(g.score, reverse=True)
    rank_of = {(r.driver_id, r.company_id): r.rank for r in rec.itertuples()}
    wins = total = 0
    for d, g in fb.groupby("driver_id"):
        pos = [rank_of.get((d, c), 11) for c in g[g.score > 0].company_id]
        neg = [rank_of.get((d, c), 11) for c in g[g.score < 0].company_id]
        for p in pos:
            for q in neg:
                total += 1
                wins += p < q
    assert total == 0 or wins > total / 2


def test_volume_regressor_properties(spark, sf001):
    df = volume.volume_regressor(spark, sf001).toPandas()
    assert df.date.is_unique and len(df) > 0
    assert np.isfinite(df.predicted).all() and (df.predicted >= 0).all()
    fr = pd.read_parquet(os.path.join(sf001, "freights.parquet"), columns=["created_at"])
    daily = fr.created_at.dt.date.value_counts()
    span = pd.date_range(min(daily.index), max(daily.index)).date
    series = pd.Series(0, index=span).add(daily, fill_value=0)
    train_mean = series.drop(df.date, errors="ignore").mean()
    assert df.mae.iloc[0] <= (df.actual - train_mean).abs().mean() + 1e-9


def test_volume_forecast_shape(spark, sf001):
    df = volume.build_volume_forecast(read_table(spark, sf001, "freights"),
                                      read_table(spark, sf001, "company_addresses")).toPandas()
    assert (df.groupby("state").size() == 365).all()
    assert (df.predicted >= 0).all() and (df.error > 0).all()


@pytest.mark.parametrize("parts", [1, 3, 8, 17])
def test_runs_do_not_depend_on_slices(spark, sf001, parts):
    from haulwise.operators.windows import runs_of_equal_values
    from pyspark.sql import Window

    fr = read_table(spark, sf001, "freights").filter("type = 1 AND driver_id IS NOT NULL") \
        .select("id", "driver_id", "company_id", "start_at")
    got = runs_of_equal_values(fr, ["driver_id"], ["start_at", "id"], "company_id", partitions=parts)
    w = Window.partitionBy("driver_id").orderBy("start_at", "id")
    start = F.when(F.lag("company_id").over(w).eqNullSafe(F.col("company_id")), 0).otherwise(1)
    want = fr.withColumn("_s", start).withColumn(
        "run_no", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("_s")
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


def _flow_brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    """The flow score step by step in pandas: sorted day gaps, group means, inf and NaN to 0."""
    df = pdf.copy()
    df["day"] = (df["updated_at"] - pd.Timestamp("2000-01-01")).dt.days.astype(float)
    df[["amount", "contract_value"]] = df[["amount", "contract_value"]].fillna(0.0)
    df = df.sort_values(["company_id", "day"])
    df["gap"] = df.groupby("company_id")["day"].diff()
    carrier = df.groupby("company_id").agg(mean_gap=("gap", "mean"), mean_amount=("amount", "mean"),
                                           mean_value=("contract_value", "mean"), n=("claim_id", "size"))
    carrier["mean_gap"] = carrier["mean_gap"].fillna(0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        carrier["ci"] = carrier["mean_amount"] ** 2 / (carrier["mean_value"] * carrier["mean_gap"])
        df["di"] = df["amount"] ** 2 / (df["contract_value"] * df["contract_days"])
    df["dn"] = df.groupby(df["driver_id"].fillna(-1))["claim_id"].transform("size")
    df = df.join(carrier[["ci", "n"]], on="company_id")
    df[["ci", "di"]] = df[["ci", "di"]].replace([np.inf, -np.inf], np.nan).fillna(0.0)
    e = (df["ci"] ** 2 * df["n"] + df["di"] ** 2 * df["dn"]) / 2
    with np.errstate(divide="ignore"):
        df["energy"] = np.log(e).replace([np.inf, -np.inf], np.nan).fillna(0.0)
    lo, hi = df["energy"].min(), df["energy"].max()
    df["flow_index"] = 1000 - 1000 * (df["energy"] - lo) / (hi - lo) if hi > lo else 1000.0
    return df.set_index("claim_id")


def test_reliability_flow_matches_brute_force_with_odd_rows(spark):
    t0 = dt.datetime(2024, 3, 1, 10)
    rows = [
        # claim_id, company, driver, amount, contract value, days, updated_at
        (1, 10, 100, 120.0, 900.0, 3.0, t0),
        (2, 10, 100, 80.0, 900.0, 3.0, t0 + dt.timedelta(days=4, hours=20)),
        (3, 10, 101, None, 500.0, 2.0, t0 + dt.timedelta(days=9)),
        (4, 10, None, 300.0, 700.0, 0.0, t0 + dt.timedelta(days=9, hours=1)),
        (5, 20, 102, 50.0, None, 1.0, t0),                   # lone claim of its carrier
        (6, 30, 103, 40.0, 400.0, None, t0),                 # two claims on the same day
        (7, 30, 103, 60.0, 400.0, 4.0, t0 + dt.timedelta(hours=3)),
        (8, 40, None, 1000.0, 2000.0, 5.0, t0 - dt.timedelta(days=30)),
        (9, 40, 100, 10.0, 2000.0, 5.0, t0 + dt.timedelta(days=60)),
    ]
    schema = ("id long, company_id long, driver_id long, amount double, contract_value double, "
              "contract_days double, updated_at timestamp_ntz")
    got = {r["claim_id"]: r for r in fraud.build_reliability_flow(spark.createDataFrame(rows, schema)).collect()}
    pdf = pd.DataFrame(rows, columns=["claim_id", "company_id", "driver_id", "amount", "contract_value",
                                      "contract_days", "updated_at"])
    want = _flow_brute_force(pdf)
    assert set(got) == set(want.index)
    for cid, r in got.items():
        assert math.isclose(r["carrier_intensity"], want.loc[cid, "ci"], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["claim_intensity"], want.loc[cid, "di"], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["energy"], want.loc[cid, "energy"], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["flow_index"], want.loc[cid, "flow_index"], rel_tol=1e-9, abs_tol=1e-6)
    assert min(r["flow_index"] for r in got.values()) == 0.0
    assert max(r["flow_index"] for r in got.values()) == 1000.0


def test_polynomial_fit_matches_numpy_polyfit_with_extrapolation(spark):
    from haulwise.operators.polyfit import fit_polynomial, polynomial_value

    rng = np.random.default_rng(11)
    rows = []
    for key, n in (("a", 40), ("b", 25)):
        for t in rng.choice(np.arange(700, 1200), n, replace=False):
            rows.append((key, float(t), float(5 + 0.01 * t + rng.normal()) if rng.random() > 0.05 else None))
    rows += [("c", 900.0, 4.0), ("c", None, 3.0)]  # one usable point; a row without t
    df = spark.createDataFrame(rows, "k string, t double, y double")
    fit = fit_polynomial(df, ["k"], "t", "y", 3)
    probe = spark.createDataFrame([(k, t) for k in "abc" for t in (650.0, 800.0, 1100.0, 1300.0)], "k string, t double")
    got = {(r["k"], r["t"]): r["v"] for r in polynomial_value(fit, probe, ["k"], {"v": F.col("t")}).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "y"]).dropna()
    for key in "ab":
        part = pdf[pdf.k == key]
        poly = np.poly1d(np.polyfit(part.t.to_numpy(), part.y.to_numpy(), 3))
        for t in (650.0, 800.0, 1100.0, 1300.0):
            assert math.isclose(got[(key, t)], poly(t), rel_tol=1e-6, abs_tol=1e-6)
    assert all(math.isclose(got[("c", t)], 4.0) for t in (650.0, 800.0, 1100.0, 1300.0))


def test_polynomial_projection_weights_copies_by_the_trend(spark):
    base = dt.datetime(2024, 1, 1, 9)
    # Made-up contracts: counts grow linearly with the day, so a degree-1 trend is exact.
    rows = [(i * 100 + j, base + dt.timedelta(days=i)) for i in range(10) for j in range(i + 1)]
    freights = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    out = {r["date"]: r for r in volume.build_polynomial_projection(freights, degree=1, days=4).collect()}
    last = (base + dt.timedelta(days=9)).date()
    for i in range(10):
        day = (base + dt.timedelta(days=i)).date()
        assert out[day]["history"] == i + 1
        assert math.isclose(out[day]["trend"], i + 1, rel_tol=1e-9)
    for i in range(5, 10):  # copied days 5..9 land on days 9..13
        day = (base + dt.timedelta(days=i + 4)).date()
        want_w = (i + 1) * (i + 4 + 1) / 10
        copies = i + 1
        hist = 10 if day == last else 0
        assert out[day]["projected"] == copies
        assert math.isclose(out[day]["weight"], hist + want_w, rel_tol=1e-9)


def test_console_text_and_fenced_blocks(spark):
    from haulwise.functions.text import clean_console_text, fenced_blocks

    # Made-up console output and chat turns.
    console = {
        "\x1b[31mred\x1b[0m\n\n  \nok\r\nend  ": "red\nok\nend  ",
        "\x1b7saved\x1b8\x1b[2K\x1b(B\x1b[1;32mgreen\x1b[m  \nlast": "savedgreen  \nlast",
        "\x1b]0;a title\x07shown \x1b]8;;http://x\x1b\\link": "shown link",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in console], "t string")
    assert {r.t: r.c for r in df.select("t", clean_console_text("t").alias("c")).collect()} == console
    turns = {
        "Here:\n```Python\nprint(1)\n```\nthen\n~~~python title=x\na\n```\nb\n~~~~\n": ["print(1)\n", "a\n```\nb\n"],
        "````python\n```\n````": ["```\n"],
        "```python\n```": [""],
        "```python\nunclosed": ["unclosed"],
        "in ```python\nx``` line, ```pythonic\ny\n```": [],
    }
    df = spark.createDataFrame([(k,) for k in turns], "t string")
    assert {r.t: r.p for r in df.select("t", fenced_blocks("t", "python").alias("p")).collect()} == turns


def test_code_blocks_numbered_per_turn_and_language(spark):
    from haulwise.plans import assistant

    # Made-up chat turns.
    turns = spark.createDataFrame([
        (1, 0, "user", "please count rows"),
        (1, 1, "assistant", "```sql\nSELECT count(*) FROM t\n```\nor\n```python\nlen(df)\n```\nor\n```SQL\nSELECT 2\n```"),
        (2, 0, "assistant", None),
    ], "conv_id long, turn long, role string, text string")
    rows = sorted((r["conv_id"], r["turn"], r["lang"], r["block_no"], r["code"])
                  for r in assistant.build_code_blocks(turns).collect())
    assert rows == [(1, 1, "python", 1, "len(df)\n"), (1, 1, "sql", 1, "SELECT count(*) FROM t\n"),
                    (1, 1, "sql", 2, "SELECT 2\n")]


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_values_match_lag_and_lead_with_a_hot_key(spark, direction):
    from pyspark.sql import Window

    from haulwise.operators.windows import neighbour_values

    rng = np.random.default_rng(5)
    rows = [(0, int(i), float(rng.integers(0, 5)), None if rng.random() < 0.1 else int(rng.integers(0, 9)))
            for i in range(3000)]  # one key holding most rows
    rows += [(int(k), int(i), float(i), int(i)) for k in range(1, 40) for i in range(int(rng.integers(1, 6)))]
    rows += [(None, 1, 1.0, 1), (None, 2, None, 2)]
    df = spark.createDataFrame(rows, "k int, t int, v double, u int")
    order = [F.col("t").asc_nulls_last()]
    got = neighbour_values(df, ["k"], order, ["v", "u"], direction, partitions=16)
    w = Window.partitionBy("k").orderBy("t")
    step = F.lag if direction == "previous" else F.lead
    p = "prev_" if direction == "previous" else "next_"
    want = df.select("*", step("v").over(w).alias(f"{p}v"), step("u").over(w).alias(f"{p}u"))
    assert sorted(got.select("k", "t", "v", "u", f"{p}v", f"{p}u").collect(), key=str) == \
        sorted(want.collect(), key=str)
    assert got.count() == len(rows)


def test_neighbour_values_agree_with_lead_on_shuffled_input(spark, sf001):
    from pyspark.sql import Window

    from haulwise.operators.windows import neighbour_values
    from haulwise.plans import lifecycle
    from haulwise.sources.tables import Tables

    t = Tables(spark, sf001)
    ev = lifecycle.build_timeline(t.freights, t.freight_histories).filter(F.col("hours").isNotNull())
    got = neighbour_values(ev, ["contract_id"], ["event_at", "stage"], ["hours"], "next")
    want = ev.withColumn("next_hours", F.lead("hours").over(Window.partitionBy("contract_id").orderBy("event_at", "stage")))
    cols = ["contract_id", "event_name", "event_at", "stage", "hours", "next_hours"]
    assert got.count() == want.count()
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0


@pytest.mark.parametrize("keys", [["g"], []])
def test_cumulative_counts_with_a_hot_group_match_pandas(spark, keys):
    rng = np.random.default_rng(11)
    rows = [(0, float(rng.integers(0, 400))) for _ in range(2000)]  # one group holding most rows
    rows += [(int(g), float(rng.integers(0, 5))) for g in rng.integers(1, 30, 200)]
    rows += [(None, 2.0), (None, 2.0), (None, 7.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = sorted((tuple(r) for r in cumulative_counts(value_counts(df, keys, "v"), keys, "v", partitions=16).collect()),
                 key=str)
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    if keys:
        vc = pdf.groupby(["g", "v"], dropna=False).size().rename("c").reset_index()
        vc["cum"] = vc.groupby("g", dropna=False)["c"].cumsum()
        vc["n"] = vc.groupby("g", dropna=False)["c"].transform("sum")
        want = sorted(((None if pd.isna(g) else int(g), v, c, cum, n) for g, v, c, cum, n in vc.itertuples(index=False)),
                      key=str)
    else:
        vc = pdf.groupby("v").size().rename("c").reset_index()
        vc["cum"] = vc["c"].cumsum()
        want = sorted(((v, c, cum, len(pdf)) for v, c, cum in vc.itertuples(index=False)), key=str)
    assert got == want


def test_runs_with_a_hot_key_and_null_keys_match_a_window(spark):
    from pyspark.sql import Window

    from haulwise.operators.windows import runs_of_equal_values

    rng = np.random.default_rng(12)
    rows = [(0, i, None if rng.random() < 0.1 else int(rng.integers(0, 3))) for i in range(3000)]
    rows += [(int(k), i, int(rng.integers(0, 2))) for k in range(1, 25) for i in range(int(rng.integers(1, 8)))]
    rows += [(None, 1, 1), (None, 2, 1), (None, 3, 2)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = runs_of_equal_values(df, ["k"], ["t"], "v", partitions=16)
    w = Window.partitionBy("k").orderBy("t")
    start = F.when(F.lag("v").over(w).eqNullSafe(F.col("v")), 0).otherwise(1)
    want = df.withColumn("_s", start).withColumn(
        "run_no", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).drop("_s")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_weighted_rows_round_trip_their_attributes(spark):
    import datetime as dt

    from haulwise.operators.reshape import json_fields
    from haulwise.plans.volume import ROW_ATTRIBUTES, build_weighted_rows

    # Made-up projected contracts: odd city texts, unknown and null states, null vehicle.
    rows = [(dt.date(2025, 1, 6), 0.5, "SP", "São Paulo", 1, 7),
            (dt.date(2025, 2, 1), 1.25, "BA", 'Feira "de" Santana\\', 2, None),
            (dt.date(2025, 3, 9), 2.0, "XX", None, 4, 3),
            (dt.date(2025, 3, 9), 2.0, None, "  ", 3, 3)]
    proj = spark.createDataFrame(rows, "target_date date, weight double, state string, city string, type int, "
                                       "vehicle_id long")
    got = sorted(json_fields(build_weighted_rows(proj), "data_json", ROW_ATTRIBUTES, keep=("date", "weight"))
                 .collect(), key=str)
    want = sorted([
        (dt.date(2025, 1, 6), 0.5, "1", "Monday", "Sudeste", "SP", "São Paulo", "1", "7"),
        (dt.date(2025, 2, 1), 1.25, "2", "Saturday", "Nordeste", "BA", 'Feira "de" Santana\\', "2", None),
        (dt.date(2025, 3, 9), 2.0, "3", "Sunday", None, "XX", None, "4", "3"),
        (dt.date(2025, 3, 9), 2.0, "3", "Sunday", None, None, "  ", "3", "3")], key=str)
    assert [tuple(r) for r in got] == want


def test_json_fields_give_nulls_for_missing_keys_and_bad_text(spark):
    from haulwise.operators.reshape import json_fields

    df = spark.createDataFrame([(1, '{"a": "x", "b": 2}'), (2, '{"b": null}'), (3, "not json"), (4, None)],
                               "id int, j string")
    got = {r["id"]: (r["a"], r["b"]) for r in json_fields(df, "j", ["a", "b"], keep=("id",)).collect()}
    assert got == {1: ("x", "2"), 2: (None, None), 3: (None, None), 4: (None, None)}
