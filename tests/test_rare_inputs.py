"""Valid inputs that are rare: empty groups, odd file names, line breaks in cells, changed columns, amounts on a bound."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T


def test_curves_go_on_beyond_their_points(spark):
    from haulwise.functions.curves import interpolate

    rows = [([(0.2, 1.0), (0.4, 2.0), (1.0, 5.0)], x) for x in (0.0, 0.2, 0.3, 0.7, 1.2)] + [([(0.5, 3.0)], 0.9), ([], 0.1)]
    df = spark.createDataFrame(rows, "p array<struct<x double, y double>>, x double")
    got = [r.y for r in df.select(interpolate("p", "x").alias("y")).collect()]
    assert got[:-1] == pytest.approx([0.0, 1.0, 1.5, 3.5, 6.0, 3.0]) and got[-1] is None


def test_sql_files_with_any_name(spark, tmp_path):
    from haulwise.sources.catalog import sql_catalog

    (tmp_path / "B - timeline.sql").write_text("SELECT 1 AS one")
    assert sql_catalog(spark, str(tmp_path))["B - timeline"].first().one == 1
    assert spark.table("B_timeline").count() == 1


def test_csv_keeps_line_breaks(spark, tmp_path):
    from haulwise.sources.csv_io import read_csv, write_csv

    df = spark.createDataFrame([(1, "two\nlines; one cell"), (2, "plain"), (3, None)], "id long, note string")
    write_csv(df, str(tmp_path / "out"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    assert sorted(read_csv(spark, str(tmp_path / "out"), schema).collect()) == sorted(df.collect())


def test_a_replaced_table_has_the_new_columns(spark):
    from haulwise.sources.sinks import overwrite_table

    overwrite_table(spark.range(3).toDF("old"), "replaced_twice")
    overwrite_table(spark.range(2).select(F.col("id").alias("new"), F.lit("x").alias("more")), "replaced_twice")
    table = spark.table("replaced_twice")
    assert table.columns == ["new", "more"] and table.count() == 2


def test_two_score_runs_stay_apart(spark, sf0001):
    from haulwise.plans.fraud import score_append_sink

    first = score_append_sink(spark, sf0001, "scores_of_two_runs").count()
    assert score_append_sink(spark, sf0001, "scores_of_two_runs").count() == first
    assert spark.table("scores_of_two_runs").count() == 2 * first


def test_schema_summary_shows_the_files_columns(spark, sf0001, tmp_path):
    from haulwise.plans.facts import Tables
    from haulwise.sources.catalog import schema_summary

    tables = Tables(spark, sf0001)
    tables.freights.withColumn("added", F.lit(1)).write.parquet(str(tmp_path / "freights.parquet"))
    tables.drivers.write.parquet(str(tmp_path / "drivers.parquet"))
    tables.companies.write.parquet(str(tmp_path / "companies.parquet"))
    assert "added int" in {r.table: r for r in schema_summary(spark, str(tmp_path)).collect()}["freights"].columns
