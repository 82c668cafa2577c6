"""Session helpers: a local session for tests and examples, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "haulwise", cores: str = "*", partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files that all executors reach.

    It is the one the cluster names in ``spark.checkpoint.dir``. A session on
    one machine without that setting gets a temporary folder; a cluster without
    it gets an error, because executors cannot reach the driver's own disk.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.match(r"local(\[|$)", context.master):
                raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="haulwise-checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed a single time into the shared folder, its lineage cut.

    Needed where a plan reads the same rows more than once and each read must
    see the very same rows (a range exchange samples its bounds anew for each
    read), and in loops whose plan would grow. The files survive the loss of
    an executor.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)
