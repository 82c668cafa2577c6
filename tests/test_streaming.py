"""Incremental change-log ingest: two arrivals, one carrying a repeated copy,
give the same typed table as the batch ingest of all rows."""

import os
import tempfile

from pyspark.sql import functions as F

from haulwise.plans.lifecycle import CHANGE_LOG_COLUMNS, typed_changes
from haulwise.operators.schema import conform
from haulwise.sources.tables import SCHEMAS
from haulwise.streaming.changelog import start_change_log_ingest


def test_stream_matches_batch(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    log = spark.read.schema(SCHEMAS["freight_histories"]).parquet(os.path.join(sf001, "freight_histories.parquet"))
    first = log.filter(F.col("id") % 2 == 0)
    second = log.filter(F.col("id") % 2 == 1).unionByName(first.limit(20))
    first.write.parquet(os.path.join(landing, "part1"))
    q = start_change_log_ingest(spark, os.path.join(landing, "*"), table="t_stream", quarantine="t_stream_q",
                                name="t_stream")
    q.awaitTermination(300)
    second.write.parquet(os.path.join(landing, "part2"))
    q = start_change_log_ingest(spark, os.path.join(landing, "*"), table="t_stream", quarantine="t_stream_q",
                                name="t_stream")
    q.awaitTermination(300)
    got = spark.table("t_stream")
    want = conform(typed_changes(log).filter("ok"), CHANGE_LOG_COLUMNS)
    assert got.count() == want.count()
    assert got.select("id").distinct().count() == got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    bad = spark.table("t_stream_q")
    assert bad.count() == typed_changes(log).filter(~F.col("ok")).count()
