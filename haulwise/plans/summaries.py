"""Small summaries of each month that answer questions about any months.

A month is summarised once by a sketch: a sample of hashed drivers, or of prices,
whose error is known. Sketches of several months combine without another look at
the contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.operators.schema import conform
from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables

#: Two to this power is how many drivers a month's sketch holds. Counts over two months
#: are off by 0.4 % of their drivers in one case of three, and below 2 % in practically all.
DRIVER_SKETCH = 16
#: Size of a price sketch; ranks are off by about 0.1 % of the prices.
PRICE_SKETCH = 2000
TRAILING_MONTHS = 12


def build_driver_months(freights: DataFrame) -> DataFrame:
    """(month, drivers): a sketch of the drivers with a contract created in each calendar month."""
    working = freights.filter(F.col("driver_id").isNotNull())
    return working.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.theta_sketch_agg("driver_id", DRIVER_SKETCH).alias("drivers"))


def build_driver_overlap(months: DataFrame) -> DataFrame:
    """How many drivers two months share, lost or gained, for every two of ``months`` (month, drivers)."""
    # One row per calendar month, so that their numbering fits into one task.
    numbered = months.select("month", F.row_number().over(Window.orderBy("month")).alias("number"), F.count("*").over(Window.partitionBy()).alias("last"))
    pairs = numbered.filter("number < last").select(
        F.col("month").alias("first_month"), F.explode(F.sequence(F.col("number") + 1, F.col("last").cast("int"))).alias("number"))
    pairs = pairs.join(numbered.select("number", F.col("month").alias("second_month")), "number")
    both = (pairs.join(months.select(F.col("month").alias("first_month"), F.col("drivers").alias("a")), "first_month")
            .join(months.select(F.col("month").alias("second_month"), F.col("drivers").alias("b")), "second_month"))
    sets = {"shared": F.theta_intersection("a", "b"), "lost": F.theta_difference("a", "b"), "gained": F.theta_difference("b", "a")}
    return both.select("first_month", "second_month", *[F.round(F.theta_sketch_estimate(s)).alias(name) for name, s in sets.items()])


def driver_month_overlap(spark: SparkSession, base: str, table: str = "driver_months") -> DataFrame:
    """Drivers that any two months share, or that only one of them has, from one published sketch per month."""
    overwrite_table(build_driver_months(Tables(spark, base).freights), table)
    return conform(build_driver_overlap(spark.table(table)),
                   "first_month date, second_month date, shared bigint, lost bigint, gained bigint")


def build_price_months(freights: DataFrame) -> DataFrame:
    """(type, month, contracts, prices): a sketch of the prices per contract day of each type and calendar month."""
    priced = freights.filter((F.col("contract_days") > 0) & F.col("price").isNotNull())
    daily = F.col("price") / 100 / F.col("contract_days")
    return priced.groupBy("type", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count("*").alias("contracts"), F.kll_sketch_agg_double(daily, PRICE_SKETCH).alias("prices"))


def build_price_benchmark(months: DataFrame, trailing: int = TRAILING_MONTHS) -> DataFrame:
    """Quartiles of the prices of each month of ``months`` and those before it, ``trailing`` months in all."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(trailing - 1)))
    spread = months.select("type", "month", "contracts", "prices", ahead.alias("ahead")).select(
        "type", F.add_months("month", F.col("ahead")).alias("month"), "contracts", "prices")
    spans = spread.join(months.select("type", "month"), ["type", "month"], "left_semi").groupBy("type", "month").agg(
        F.sum("contracts").alias("contracts"), F.kll_merge_agg_double("prices", PRICE_SKETCH).alias("prices"))
    return spans.select("type", "month", "contracts", *[
        F.kll_sketch_get_quantile_double("prices", F.lit(q / 100)).alias(f"q{q}") for q in (25, 50, 75)])


def price_benchmark_job(spark: SparkSession, base: str, table: str = "price_months") -> DataFrame:
    """Price quartiles per contract type and trailing year, from one published sketch per type and month."""
    overwrite_table(build_price_months(Tables(spark, base).freights), table)
    return conform(build_price_benchmark(spark.table(table)), "type int, month date, contracts bigint, q25 double, q50 double, q75 double")
