"""Monthly sketches, exact rank tests, property profiles, running totals and table versions against full computations."""

import datetime as dt
import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from haulwise.operators.windows import running_totals
from haulwise.plans import  summaries
from haulwise.sources.sinks import overwrite_table


def test_months_share_and_lose_drivers(spark):
    first, second, third = range(0, 300_000), range(200_000, 400_000), range(5, 9)
    rows = [spark.range(m[0], m[-1] + 1).select(F.col("id").alias("driver_id"), F.lit(dt.datetime(2024, n, 3)).cast("timestamp_ntz").alias("created_at"))
            for n, m in ((1, first), (2, second), (5, third))]
    freights = rows[0].union(rows[1]).union(rows[2]).union(rows[2]).union(rows[2].select(F.lit(None), "created_at"))
    found = {(r.first_month.month, r.second_month.month): r for r in summaries.build_driver_overlap(summaries.build_driver_months(freights)).collect()}
    assert set(found) == {(1, 2), (1, 5), (2, 5)}
    months = {1: set(first), 2: set(second), 5: set(third)}
    for (a, b), r in found.items():
        a, b = months[a], months[b]
        allowed = 0.02 * len(a | b)
        assert abs(r.shared - len(a & b)) <= allowed and abs(r.lost - len(a - b)) <= allowed and abs(r.gained - len(b - a)) <= allowed


def test_driver_overlap_of_the_tables(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/freights.parquet").filter("driver_id is not null").select("driver_id", F.trunc("created_at", "month").alias("m")).distinct()
    months = {}
    for r in rows.collect():
        months.setdefault(r.m, set()).add(r.driver_id)
    expected = {(a, b, len(months[a] & months[b]), len(months[a] - months[b]), len(months[b] - months[a]))
                for a, b in itertools.combinations(sorted(months), 2)}
    assert {tuple(r) for r in summaries.driver_month_overlap(spark, sf001).collect()} == expected  # small months are held whole


def test_price_quartiles_of_trailing_years(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/freights.parquet").filter("contract_days > 0 and price is not null").selectExpr(
        "type", "year(created_at) * 12 + month(created_at) as m", "price / 100 / contract_days as x").collect()
    found = summaries.price_benchmark_job(spark, sf001).collect()
    assert {(r.type, r.month.year * 12 + r.month.month) for r in found} == {(r.type, r.m) for r in rows}
    for r in found:
        m = r.month.year * 12 + r.month.month
        span = [x.x for x in rows if x.type == r.type and m - 12 < x.m <= m]
        assert r.contracts == len(span)
        for q, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert sum(x < value for x in span) <= (q + 0.01) * len(span) and sum(x <= value for x in span) >= (q - 0.01) * len(span)


def profile(rows):
    """The same profile from Python's own JSON reader."""
    def refuse(text):
        raise ValueError(text)

    def walk(value, path):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        yield path, kind
        for name, inner in value.items() if kind == "object" else []:
            yield from walk(inner, f"{path}.{name}")
        for inner in value if kind == "array" else []:
            yield from walk(inner, f"{path}[*]")

    events_with, values = Counter(), Counter()
    for event_type, props in rows:
        if props is not None:
            try:
                found = Counter(walk(json.loads(props, parse_constant=refuse), "$"))
            except ValueError:
                found = {("$", "invalid"): 1}
            for key, n in found.items():
                events_with[event_type, *key] += 1
                values[event_type, *key] += n
    return {(*key, n, values[key]) for key, n in events_with.items()}


def test_running_totals_of_keys_in_many_slices(spark):
    rows = [(None if k % 5 == 0 else k % 2, k, k % 11) for k in range(4000)]
    found = running_totals(spark.createDataFrame(rows, "k int, o long, v long").repartition(5), ["k"], ["o"], {"total": "v"}).collect()
    totals, expected = Counter(), {}
    for key, order, value in rows:
        totals[key] += value
        expected[order] = totals[key]
    assert len(found) == 4000 and all(r.total == expected[r.o] for r in found)


def test_a_failed_job_leaves_the_published_table(spark):
    overwrite_table(spark.range(5), "published_numbers")
    before = spark.table("published_numbers")
    fails = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        overwrite_table(fails, "published_numbers")
    assert spark.table("published_numbers").count() == 5
    overwrite_table(spark.table("published_numbers").selectExpr("id + 1 as next", "'x' as name"), "published_numbers")
    assert spark.table("published_numbers").columns == ["next", "name"] and before.count() == 5
