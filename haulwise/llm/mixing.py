"""Mix the sources of a corpus to target weights by systematic sampling.

Every document of a source is expected equally often: target size over source
size. The expected copies are summed up along the source's documents in order of
size, a random offset is added once per source, and a document is emitted once for
every whole number that its stretch of the sum crosses. Documents of like size
follow each other, so the words taken come near the target too.

The running sum is taken in slices of a range partitioning (see
``operators.quantiles.cumulative_counts``), so a source that holds most of the
corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulwise.operators.quantiles import cumulative_counts

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for every source of ``sizes`` (source, size).

    Sources weigh ``weights`` in order of their names by code point, null last,
    repeating. Together they get ``share`` of all sizes, each at most ``most`` times
    its own; what a source cannot take goes to the others by weight. That comes to
    one level for all: a source gets its weight times the level, or its most.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    # One row per source from here on, however many documents there are.
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (order % len(weights) + 1).cast("int"))
    bounded = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    below, above = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    # The level if the sources with less room than this one are full and no other is.
    level = (total - F.coalesce(F.sum("most").over(below), F.lit(0.0))) / F.sum("weight").over(above)
    levels = bounded.withColumn("level", F.when(level <= F.col("most") / F.col("weight"), level))
    target = F.least("most", F.coalesce(F.col("weight") * F.max("level").over(everything), F.col("most")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_plan(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 42,
             id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How often each row of ``docs`` enters the mix: id, source, size, source_size, target, copies.

    ``size`` is the number of words, 0 for a null text. Null is a source of its own.
    ``copies`` is 0 to ``most`` (rounded up); a source without words is not copied.
    The same rows and ``seed`` give the same plan; rows alike in id and size are
    interchangeable. An empty table gives no rows.
    """
    sized = docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    along = sized.select("source", F.struct("size", F.xxhash64("id").alias("mixed"), "id").alias("place"), F.lit(1).alias("c"))
    ranked = cumulative_counts(along, ["source"], "place").select("source", "place.id", "place.size", "cum")
    targets = source_targets(ranked, weights, share, most)
    # Steps of 2**-20: exact next to whole numbers of copies.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target", offset.alias("offset"),
                             F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    crossed = (F.floor(F.col("cum") * F.col("rate") + F.col("offset"))
               - F.floor((F.col("cum") - 1) * F.col("rate") + F.col("offset")))
    return ranked.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_column), "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0, seed: int = 42,
                  id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs`` with their own columns, each as often as ``mix_plan`` says.

    Rows that share an id share the largest number of copies among them.
    """
    plan = mix_plan(docs, weights, share, most, seed, id_column, text, source).filter("copies > 0")
    copies = plan.groupBy(F.col(id_column).alias("id")).agg(F.max("copies").alias("copies"))
    mixed = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("key")).join(copies, F.col("key").eqNullSafe(F.col("id")))
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken (in words)."""
    plan = mix_plan(spark.read.parquet(f"{folder}/documents.parquet"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
