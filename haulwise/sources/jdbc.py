"""Relational database reads, split over the cluster by a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table, or a query given as ``(SELECT ...) alias``, from a database.

    With ``partition_column`` the bounds come from one MIN/MAX query, and the
    read is split into ``num_partitions`` ranges that executors fetch in
    parallel; without it the read is a single task.
    """
    props = dict(properties or {})
    if not partition_column:
        return spark.read.jdbc(url, table_or_query, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table_or_query} b) q",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table_or_query, properties=props)
    return spark.read.jdbc(url, table_or_query, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions, properties=props)
