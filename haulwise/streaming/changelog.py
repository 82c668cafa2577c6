"""Incremental change-log ingest with Structured Streaming.

New change-log files land in a folder. Each micro-batch keeps one row per
id, drops ids already ingested (an anti join against the typed and
quarantine tables, so late re-ingested copies never count twice and a
retried batch changes nothing), types the values per key and appends typed
and quarantined rows. No row is dropped for arriving late. Progress lives
in the checkpoint folder, so a restarted query picks up where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.plans.lifecycle import CHANGE_LOG_COLUMNS, typed_changes
from haulwise.operators.schema import conform
from haulwise.sources.sinks import append_table
from haulwise.sources.tables import SCHEMAS

QUARANTINE_COLUMNS = ("id bigint, freight_id bigint, key string, old_value string, new_value string, "
                      "created_at timestamp_ntz, updated_at timestamp_ntz")


def change_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming DataFrame of the change-log files landing in ``folder``."""
    return spark.readStream.schema(SCHEMAS["freight_histories"]).parquet(folder)


def _ingest_batch(table: str, quarantine: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch
        for done in (table, quarantine):
            if spark.catalog.tableExists(done):
                fresh = fresh.join(spark.table(done).select("id"), "id", "left_anti")
        typed = typed_changes(fresh).persist()
        try:
            append_table(conform(typed.filter("ok"), CHANGE_LOG_COLUMNS), table)
            append_table(conform(typed.filter(~F.col("ok")), QUARANTINE_COLUMNS), quarantine)
        finally:
            typed.unpersist()
    return run


def start_change_log_ingest(spark: SparkSession, folder: str, table: str = "freight_changes_stream",
                            quarantine: str = "freight_changes_stream_quarantine", name: str = "change_log_ingest",
                            available_now: bool = True):
    """Start the ingest; with ``available_now`` it processes what is there and stops.

    Its progress is kept under ``spark.checkpoint.dir``, where a later session finds it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    writer = (change_log_stream(spark, folder).writeStream.foreachBatch(_ingest_batch(table, quarantine))
              .option("checkpointLocation", f"{base.rstrip('/')}/{name}").queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
