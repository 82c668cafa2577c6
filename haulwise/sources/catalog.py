"""Folders of SQL files run as named views, schema summaries, samples and
study publishing."""

from __future__ import annotations

import hashlib
import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.sources.sinks import overwrite_table
from haulwise.sources.tables import Tables


def sql_catalog(spark: SparkSession, folder: str, suffixes: tuple[str, ...] = (".sql",)) -> dict[str, DataFrame]:
    """Run every SQL file of ``folder`` and register each result as a view.

    The results are keyed by file stem; the view's name has an underscore for
    whatever a name cannot hold (``B - timeline.sql`` is the view ``B_timeline``).
    The file texts are read with Spark (so the folder may be any Hadoop
    file system); only the statements reach the driver, never data. Each
    view is lazy. A file that fails to parse or resolve raises.
    """
    files = (spark.read.option("wholetext", True).text(folder)
             .select(F.input_file_name().alias("path"), F.col("value").alias("sql")).collect())
    out = {}
    for row in sorted(files, key=lambda r: r["path"]):
        name, ext = os.path.splitext(os.path.basename(unquote(row["path"])))
        if ext not in suffixes:
            continue
        df = spark.sql(row["sql"])
        df.createOrReplaceTempView(re.sub(r"\W+", "_", name))
        out[name] = df
    return out


def catalog_counts(catalog: dict[str, DataFrame]) -> DataFrame:
    """One row per registered view with its row count, as one union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
             for name, df in sorted(catalog.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_schema_summary(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table: 'name type' of each column in order, column count and nullable count."""
    spark = next(iter(frames.values())).sparkSession
    rows = []
    for name, df in frames.items():
        fields = df.schema.fields
        rows.append((name, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields), len(fields),
                     sum(1 for f in fields if f.nullable)))
    return spark.createDataFrame(rows, "table string, columns string, n int, nullable int")


def schema_summary(spark: SparkSession, base: str) -> DataFrame:
    """Columns in order with type and nullability of the freights, drivers and companies tables."""
    names = ("freights", "drivers", "companies")
    return build_schema_summary({name: spark.read.parquet(f"{base}/{name}.parquet") for name in names})


SCHEMA_SUMMARY_SQL = """
SELECT table_name AS "table",
       string_agg(column_name || ' ' || CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                  WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                  WHEN 'DATE' THEN 'date' ELSE lower(data_type) END, ', ' ORDER BY ordinal_position) AS columns,
       CAST(count(*) AS INTEGER) AS n, CAST(count(*) FILTER (WHERE is_nullable = 'YES') AS INTEGER) AS nullable
FROM information_schema.columns WHERE table_name IN ('freights', 'drivers', 'companies') GROUP BY table_name
"""


def build_sample_rows(df: DataFrame, n: int = 1000, seed: str = "sample", key: str = "id") -> DataFrame:
    """Exactly ``n`` rows without replacement, reproducible from ``seed``.

    Rows are ordered by md5(seed || key) then key and the first n kept; the
    sort is a take-ordered, so each task keeps only its own first n.
    """
    h = F.md5(F.concat(F.lit(seed), F.col(key).cast("string")))
    return df.orderBy(h, F.col(key)).limit(n)


def sample_rows(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible sample of 1000 contract ids drawn without replacement."""
    return build_sample_rows(Tables(spark, base).freights).select("id")


SAMPLE_ROWS_SQL = "SELECT id FROM freights ORDER BY md5('sample' || CAST(id AS VARCHAR)), id LIMIT 1000"


def study_hash(study: str) -> int:
    """Short numeric tag of a study: first 8 hex digits of md5(study) as an integer, mod 100000."""
    return int(hashlib.md5(study.encode("utf-8")).hexdigest()[:8], 16) % 100000


def publish_study(study: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Write each frame to table '<tag>_<name>', replacing older versions; rows per written table."""
    spark = next(iter(frames.values())).sparkSession
    tag = study_hash(study)
    parts = []
    for name, df in frames.items():
        table = f"{tag}_{name}"
        overwrite_table(df, table)
        parts.append(spark.table(f"`{table}`").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def study_publish_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the fraud study's contract table under its hashed study prefix."""
    return publish_study("fraud_study", {"contracts": Tables(spark, base).freights})


def warehouse_scan(spark: SparkSession, names: list[str], fallback) -> dict[str, DataFrame]:
    """Read named data sets from the warehouse catalog, falling back per name when the read fails.

    ``fallback(name)`` returns a DataFrame from the second source (a
    relational database through :func:`haulwise.sources.jdbc.jdbc_scan`, or
    files). The first source whose schema resolves wins.
    """
    out = {}
    for name in names:
        try:
            df = spark.table(name)
            df.schema
        except Exception:
            df = fallback(name)
        out[name] = df
    return out


def warehouse_scan_freights(spark: SparkSession, base: str) -> DataFrame:
    """Contracts from the warehouse table 'freights', or from the source folder when it is absent."""
    tables = Tables(spark, base)
    return warehouse_scan(spark, ["freights"], tables.table)["freights"]


STUDY_PUBLISH_JOB_SQL = (f"SELECT '{study_hash('fraud_study')}_contracts' AS table_name, count(*) AS rows "
                         "FROM freights")
