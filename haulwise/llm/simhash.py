"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``2 * h`` bits of each other have a common variant within
``h`` bits of both: they meet in the middle. So every distinct fingerprint emits
all its variants within half the radius, the variants are shuffled, and whatever
shares one is linked. No bucket grows with the data: it holds distinct
fingerprints within ``h`` bits of one variant, at most 65 for ``h = 1``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from haulwise.llm.components import connected_components
from haulwise.session import computed_once

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words than ``shingle`` has its whole sequence as one shingle; one
    without words, or null, has fingerprint zero. A bit is one if it is set in
    over half of the shingles' hashes, repeated shingles counted.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the signed 64-bit integer with the same bits."""
    def of_batch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": values.view(np.int64)})

    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    return narrow.mapInPandas(of_batch, "id long, fingerprint long")


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Of the fingerprints that share a variant, neighbours in sort order are
    linked: any two of them are within the radius, and the chain connects all.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides go half of the way")
    masks = [sum(1 << bit for bit in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    flips = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    variants = (prints.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
                .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant")))
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    links = variants.select(F.col("fingerprint").alias("a"), before.alias("b")).filter("b is not null").distinct()
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, least, component_id) for all distinct fingerprints of ``prints`` (id, fingerprint).

    ``least`` is the smallest id with the fingerprint, ``component_id`` the smallest in
    its group. A null id names neither unless there is no other.
    """
    groups = connected_components(near_fingerprints(prints, max_bits))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    rooted = least.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    # Of the fingerprints that share the smallest id, one is first.
    order = F.struct(F.col("least").isNull(), "least", "fingerprint")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.min_by("fingerprint", order).alias("first"))
    return rooted.join(named, "root").select("fingerprint", "least", "component_id", (F.col("fingerprint") == F.col("first")).alias("is_first"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that a document reaches over links,
    itself included. Documents without words share fingerprint zero and so are
    linked. Repeated rows stay; a null id belongs to a group but never names one
    unless all ids of the group are null. An empty table gives no rows.
    """
    prints = computed_once(fingerprints(docs, shingle, id_column, text))
    named = fingerprint_groups(prints, max_bits)
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id, null last.

    Of rows that share this id, the one with the least hash stays, and of equal rows one.
    """
    printed = F.pandas_udf(lambda texts: pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)), "long")
    # Two hashes stand for a row, so that only these and not the texts are grouped.
    names = {"_row1": F.xxhash64(id_column, text), "_row2": F.xxhash64(text, id_column)}
    prints = computed_once(docs.select(F.col(id_column).cast("long").alias("id"), printed(text).alias("fingerprint"),
                                       *[column.alias(name) for name, column in names.items()]))
    first = fingerprint_groups(prints, max_bits).filter("is_first").select("fingerprint")
    order = F.struct(F.col("id").isNull(), "id", *names)
    kept = prints.join(first, "fingerprint", "left_semi").groupBy("fingerprint").agg(F.min_by(F.struct(*names), order).alias("row")).select("row.*")
    return docs.withColumns(names).join(kept, list(names), "left_semi").dropDuplicates(list(names)).drop(*names)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint in hexadecimal, component_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
