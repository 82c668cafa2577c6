"""Toxicity of texts by a chain of classifiers.

The categories are predicted one after the other. Each link of the chain is a linear
model over words and word beginnings that also sees the probabilities of the
categories before it. In training these come from models that have not seen the row
(out-of-fold predictions), so that later links meet probabilities as uncertain as
those that they get on new texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.linear import SparseRows, fit_logistic, sigmoid
from haulwise.session import computed_once

#: Labelled rows to train on, at most (in expectation: they are drawn one by one).
TRAINING_ROWS = 20_000
FEATURES_KEPT = 2000
FOLDS = 3
TOKEN = re.compile(r"\w+|[^\w\s]+")


def features(text: str | None, among: set[int] | None = None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct words, marks and word beginnings of ``text``, if given only those ``among`` some."""
    words = set(TOKEN.findall((text or "").lower()))
    words |= {w[:k] + "*" for k in (4, 5) for w in words if len(w) > k}
    hashes = set(map(crc32, map(str.encode, words)))
    if among is not None:
        hashes &= among
    return np.sort(np.fromiter(hashes, np.uint32, len(hashes)))


class Link(NamedTuple):
    """One category's model: weights of hashed features (sorted), of earlier categories, and the intercept last."""

    hashes: np.ndarray
    weights: np.ndarray
    dense: np.ndarray

    def probability(self, found: Sequence[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        """The category's probability for each row; ``earlier`` has a column per earlier category."""
        known = []
        for row in found:  # searching for a row's few features beats comparing all of the model's
            first, end = (np.searchsorted(self.hashes, row, side) for side in ("left", "right"))
            known.append(self.weights[first[first < end]].sum())
        return sigmoid(np.array(known, float) + np.column_stack([earlier, np.ones(len(found))]) @ self.dense)


def fit_link(found: Sequence[np.ndarray], labels: np.ndarray, earlier: np.ndarray) -> Link:
    """A model of ``labels`` on the features that the positive rows have more often than chance.

    Without rows of both kinds, the model is the constant that the labels show, or zero.
    """
    positive = labels.sum()
    if not 0 < positive < len(labels):
        constant = 30.0 if positive else -30.0
        return Link(np.zeros(0, np.uint32), np.zeros(0), np.append(np.zeros(earlier.shape[1]), constant))
    hashes, column, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    with_label = np.bincount(column, labels[row], minlength=len(hashes))
    expected = counts * positive / len(labels)
    surprise = np.where((with_label > expected) & (counts > 2), (with_label - expected) ** 2 / expected, 0)
    kept = np.sort(np.argsort(-surprise, kind="stable")[:FEATURES_KEPT])
    hashes = hashes[kept]
    rows = SparseRows([np.flatnonzero(np.isin(hashes, f, assume_unique=True)) for f in found], len(hashes))
    weights, dense = fit_logistic(rows, labels, extra=earlier, lasso=1e-5)
    return Link(hashes[weights != 0], weights[weights != 0], dense)


def fit_chain(found: Sequence[np.ndarray], labels: np.ndarray, folds: int = FOLDS) -> list[Link]:
    """One link per column of ``labels`` (0 or 1), in order."""
    chain, earlier = [], np.zeros((len(found), 0))
    fold = np.arange(len(found)) % folds
    for k in range(labels.shape[1]):
        chain.append(fit_link(found, labels[:, k], earlier))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(found))
            for f in range(folds):
                rest, held = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                link = fit_link([found[i] for i in rest], labels[rest, k], earlier[rest])
                unseen[held] = link.probability([found[i] for i in held], earlier[held])
            earlier = np.column_stack([earlier, unseen])
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id",
                text: str = "text", training_rows: int = TRAINING_ROWS) -> list[Link]:
    """A chain trained on at most about ``training_rows`` labelled documents.

    ``labels`` has the id and a 0/1 column per category; rows with a null are left out.
    Only features that some category has more often than chance reach the driver.
    """
    labels = labels.dropna(subset=[id_column, *categories]).select(
        F.col(id_column).alias("id"), F.array(*[F.col(c).cast("double") for c in categories]).alias("known"))
    share = min(1.0, training_rows / max(1, labels.count()))
    hashed = F.pandas_udf(lambda texts: texts.map(features), "array<long>")
    # The sample's size is bounded, so it can go to every task.
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(labels.sample(share, seed=1)), "id")
    sample = computed_once(chosen.select("id", hashed("text").alias("found"), "known"))
    telling = sample.select(F.array(*map(F.lit, _telling_features(sample, len(categories)))).cast("array<long>").alias("kept"), "*")
    rows = telling.select("id", F.array_intersect("found", "kept").alias("found"), "known").toPandas().sort_values("id", kind="stable")
    known = np.array(rows["known"].tolist(), float).reshape(len(rows), len(categories))
    return fit_chain([np.sort(np.asarray(f, np.uint32)) for f in rows["found"]], known)


def _telling_features(sample: DataFrame, categories: int) -> list[int]:
    """The features whose count among a category's rows is furthest above chance, for all categories."""
    with_label = [F.sum(F.col("known")[k]) for k in range(categories)]
    rows = sample.agg(F.count("*"), *with_label).first()
    counts = sample.select(F.explode("found").alias("feature"), "known").groupBy("feature").agg(
        F.count("*").alias("n"), *[s.alias(f"n{k}") for k, s in enumerate(with_label)]).filter("n > 2")
    found = set()
    for k in range(categories):
        expected = F.col("n") * F.lit((rows[k + 1] or 0) / max(1, rows[0]))
        above = counts.filter(F.col(f"n{k}") > expected).orderBy(((F.col(f"n{k}") - expected) ** 2 / expected).desc(), "feature")
        found |= {r["feature"] for r in above.limit(FEATURES_KEPT).collect()}
    return sorted(found)


def category_probabilities(text: Column | str, chain: Sequence[Link]) -> Column:
    """An array with the probability of each category of ``chain``, for any text; null counts as empty."""
    weighed = {h for link in chain for h in link.hashes.tolist()}

    def score(texts: pd.Series) -> pd.Series:
        out = []
        for part in range(0, len(texts), 256):
            found = [features(t, weighed) for t in texts.iloc[part:part + 256]]
            earlier = np.zeros((len(found), 0))
            for link in chain:
                earlier = np.column_stack([earlier, link.probability(found, earlier)])
            out += list(earlier)
        return pd.Series(out, dtype=object)

    return F.pandas_udf(score, "array<double>")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: doc_id, toxic, toxic_probability, junk_probability.

    The labels know two kinds of unwanted text. The chain predicts junk (low quality)
    first and toxic second. A document is toxic from a probability of one half.
    """
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    chain = train_chain(docs, labels, ["junk", "toxic"])
    scored = docs.select("doc_id", category_probabilities("text", chain).alias("p"))
    return scored.select("doc_id", (F.col("p")[1] >= 0.5).alias("toxic"), F.col("p")[1].alias("toxic_probability"),
                         F.col("p")[0].alias("junk_probability"))
