"""Upload folders: one folder per person with uploaded files and an identity
JSON named '<person>_identification.json' holding fullName and cpf."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulwise.session import computed_once

IDENTITY_SUFFIX = "_identification.json"
IDENTITY_SCHEMA = T.StructType([T.StructField("fullName", T.StringType()), T.StructField("cpf", T.StringType())])
FOLDERS_PER_TASK = 2_000
ROWS_PER_BATCH = 10_000


def _files(spark: SparkSession, address: str) -> DataFrame:
    """(path, bytes, text) of every file under ``address``; only identity files have their text.

    Tasks list the folders, level by level, so the driver never holds the names of all files.
    Names that begin with a dot or an underscore are left out, as Spark's readers do.
    """
    schema = pa.schema({"path": pa.string(), "bytes": pa.int64(), "text": pa.string()})

    def entries(store: fs.FileSystem, folder: str) -> Iterator[tuple[str, int | None, str | None]]:
        for found in store.get_file_info(fs.FileSelector(folder)):
            if found.base_name.startswith((".", "_")):
                continue
            text = None
            if found.is_file and found.base_name.endswith(IDENTITY_SUFFIX):
                with store.open_input_stream(found.path) as stream:
                    text = stream.read().decode("utf-8", "replace")
            yield found.path, found.size if found.is_file else None, text

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, rows = fs.FileSystem.from_uri(address)[0], []
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                for row in entries(store, folder):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.record_batch([*zip(*rows)], schema=schema)
                        rows = []
        if rows:
            yield pa.record_batch([*zip(*rows)], schema=schema)

    level, folders, found = spark.createDataFrame([(fs.FileSystem.from_uri(address)[1],)], "path string"), 1, []
    while folders:
        listed = computed_once(level.repartition(-(-folders // FOLDERS_PER_TASK)).mapInArrow(read, "path string, bytes long, text string"))
        found.append(listed.filter("bytes is not null"))
        level = listed.filter("bytes is null").select("path")
        folders = level.count()
    return reduce(DataFrame.union, found)


def _files_by_source(spark: SparkSession, root: str) -> DataFrame:
    """The same as ``_files`` for stores that only Spark's readers can open; the driver lists all files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    sizes = files.load(root).select("path", F.col("length").alias("bytes"))
    texts = files.option("pathGlobFilter", f"*{IDENTITY_SUFFIX}").load(root).select("path", F.decode("content", F.lit("UTF-8")).alias("text"))
    return sizes.join(texts, "path", "left").select("path", "bytes", "text")


def upload_manifest(spark: SparkSession, root: str) -> DataFrame:
    """(person, name, file, bytes) for every uploaded file under ``root``.

    Only identity files are opened; of the others just the size is read. The
    person is the name of the file's folder, at any depth; the name comes from
    that folder's identity file.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    address = re.sub(r"^file:/+", "file:///", path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString())
    try:
        fs.FileSystem.from_uri(address)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        files = _files_by_source(spark, root)
    else:
        files = _files(spark, address)
    parts = F.split(F.col("path"), "/")
    files = files.select(F.element_at(parts, -2).alias("person"), F.element_at(parts, -1).alias("file"), "bytes", "text")
    is_identity = F.col("file").endswith(IDENTITY_SUFFIX)
    ids = (files.filter(is_identity).select("person", F.explode(F.from_json("text", T.ArrayType(IDENTITY_SCHEMA))).alias("identity"))
           .select("person", F.trim("identity.fullName").alias("name")))
    return files.filter(~is_identity).join(ids, "person", "left").select("person", "name", "file", "bytes")
