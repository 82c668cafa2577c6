"""From raw documents to token sequences for training, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame. All but
the last return documents with the columns that they got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from haulwise.llm import decontamination, mixing, quality, simhash, tokens
from haulwise.session import shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality scorer, trained on these very documents, accepts."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in their target shares, some of them twice."""
    return mixing.mix_documents(docs, mixing.SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in files, and where each document is in them."""
    return tokens.token_spans(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written once and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
