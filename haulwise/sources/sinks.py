"""Sinks: replace or append published tables, the last step of every job.

Published data lie under the session's warehouse directory
(``spark.sql.warehouse.dir``, a shared location on a cluster). A table that
only grows is one folder, registered as an external table; writing by path
keeps it whole even when a new session's catalog has not seen it yet. A table
that is replaced has a folder for each version, and its name is a view of the
newest one. The view changes in one step after the new version is complete:
readers see the old rows or the new ones, and a job that fails leaves the old
version in place. Old versions are kept for readers that are still at work;
delete them by the age that your readers need.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(spark: SparkSession, table: str) -> str:
    """Folder of a published table under the warehouse directory."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}"


def _register(spark: SparkSession, table: str, path: str, fmt: str) -> None:
    """Name the files at ``path`` in the catalog, with the schema that they have."""
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(f"`{table}`")
    else:
        spark.sql(f"CREATE TABLE `{table}` USING {fmt} LOCATION '{path}'")


def overwrite_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace ``table`` as a whole with ``df``, columns included. ``df`` may read the table itself."""
    spark = df.sparkSession
    version = f"{table_path(spark, table)}/version-{uuid.uuid4().hex}"
    df.write.format(fmt).save(version)
    if spark.catalog.tableExists(table) and spark.catalog.getTable(f"`{table}`").tableType != "VIEW":
        spark.sql(f"DROP TABLE `{table}`")  # registered by path before; its files stay
    spark.sql(f"CREATE OR REPLACE VIEW `{table}` AS SELECT * FROM {fmt}.`{version}`")


def append_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Append ``df`` to ``table``, creating it on first use; earlier batches stay."""
    spark = df.sparkSession
    path = table_path(spark, table)
    df.write.mode("append").format(fmt).save(path)
    _register(spark, table, path, fmt)
