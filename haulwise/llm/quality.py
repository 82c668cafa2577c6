"""Quality of texts learned without labels.

Simple rules about symbols, capitals, repetition and the like vote on every document:
good, bad or no opinion. Expectation-maximisation estimates from all votes how often
each rule is right (Dawid and Skene, 1979), and with that how likely a document with
given votes is good. These posterior labels train a linear scorer on hashed word
shapes, which also judges texts that no rule was made for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.linear import SparseRows, fit_logistic, sigmoid

#: Documents to train the scorer on, at most (in expectation: they are drawn one by one).
TRAINING_ROWS = 20_000
BUCKETS = 4096
AGAIN, STILL = "again", "still"
SMALL, CAPITAL, DIGITS = regex.compile(r"[\p{L}\p{M}--\p{Lu}]+", regex.V1), regex.compile(r"\p{Lu}+"), regex.compile(r"\p{N}+")
#: Without those that numbers, settings, addresses and program code are full of.
SYMBOLS = frozenset("#$%\\^`|~")
#: A mark repeated at the end of a word.
TRAILING = regex.compile(r"[aA0]([#$%&*^~|])\1")


def shapes(text: str | None) -> Counter:
    """How often each word shape occurs: ``Word's`` is ``Aa'a``.

    A word like the one before it is ``again``, and from the third one on ``still``.
    """
    text = text or ""
    shaped = DIGITS.sub("0", CAPITAL.sub("A", SMALL.sub("a", text))).split()
    words = text.split()
    return Counter(shape if word != before else AGAIN if word != earlier else STILL
                   for shape, word, before, earlier in zip(shaped, words, [None, *words], [None, None, *words]))


def _share(condition: Callable[[str], bool]) -> Callable[[Counter], float]:
    return lambda found: sum(n for shape, n in found.items() if condition(shape)) / found.total()


#: (share of the words, good up to, bad from); between the bounds a rule has no opinion. Rules overlap on purpose:
#: bad texts of every kind meet two of them, so a rule that often objects alone is found unreliable.
RULES = [
    (_share(lambda s: not SYMBOLS.isdisjoint(s)), 0.05, 0.15),
    (_share(lambda s: "A" in s and "a" not in s), 0.2, 0.5),
    (_share(lambda s: s in (AGAIN, STILL)), 0.05, 0.3),
    (_share(lambda s: s == STILL), 0.02, 0.2),
    (_share(lambda s: TRAILING.search(s) is not None), 0.02, 0.1),
    (_share(lambda s: "!" in s), 0.1, 0.3),
    (_share(lambda s: not any(c in s for c in "aA0")), 0.3, 0.4),
    (_share(lambda s: "a" not in s and "0" not in s), 0.2, 0.5),
]


def votes(found: Counter) -> str:
    """One letter per rule: ``g`` good, ``b`` bad, ``-`` no opinion; a text without words has bad votes only."""
    if not found:
        return "b" * len(RULES)
    shares = ((rule(found), good, bad) for rule, good, bad in RULES)
    return "".join("g" if share <= good else "b" if share >= bad else "-" for share, good, bad in shares)


def posterior_good(counts: dict[str, int], steps: int = 50) -> dict[str, float]:
    """The probability of being good for each combination of votes, given how often each occurs.

    Alternates between the rules' accuracies and the documents' probabilities. At
    first, a document is as doubtful as the number of rules that object to it. A rule
    without an opinion says nothing about a document.
    """
    if not counts:
        return {}
    patterns, n = list(counts), np.array(list(counts.values()), float)
    cast = np.array([[[vote == kind for kind in "gb"] for vote in pattern] for pattern in patterns], float)
    good = np.array([0.9 ** (1 + 9 * pattern.count("b")) for pattern in patterns])
    for _ in range(steps):
        logs = []
        for belief in (good, 1 - good):
            weight = n * belief
            rates = np.einsum("p,prk->rk", weight, cast) + 0.1
            rates /= rates.sum(axis=1, keepdims=True)
            logs.append(np.einsum("prk,rk->p", cast, np.log(rates)) + np.log((weight.sum() + 1) / (n.sum() + 2)))
        good = sigmoid(logs[0] - logs[1])
    return dict(zip(patterns, good.tolist()))


class Scorer(NamedTuple):
    """Weights of hashed word shapes, and the intercept."""

    weights: np.ndarray
    intercept: float

    def probability(self, text: str | None) -> float:
        """How likely ``text`` is good; 0 without words."""
        columns, values = hashed(shapes(text))
        return float(sigmoid(self.weights[columns] @ values + self.intercept)) if len(columns) else 0.0


def hashed(found: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the shapes, and the roots of their shares, so that every text has length one."""
    columns = np.array([crc32(shape.encode()) % BUCKETS for shape in found], np.int64)
    return columns, np.sqrt(np.array(list(found.values()), float) / max(1, found.total()))


def train_scorer(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> Scorer:
    """A scorer for texts like those of ``docs``.

    The rules vote on all documents; at most about ``training_rows`` of them train the
    scorer. Without documents, every text with words counts as good.
    """
    def ballot(texts: pd.Series) -> pd.Series:
        return pd.Series([votes(shapes(t)) for t in texts], dtype=object)

    def profile(texts: pd.Series) -> pd.DataFrame:
        found = [shapes(t) for t in texts]
        return pd.DataFrame([(votes(f), *hashed(f)) for f in found], columns=["votes", "columns", "values"])

    counts = {r["votes"]: r["count"] for r in docs.groupBy(F.pandas_udf(ballot, "string")(text).alias("votes")).count().collect()}
    good, total = posterior_good(counts), sum(counts.values())
    if not total:
        return Scorer(np.zeros(BUCKETS), 1.0)
    sample = docs.select(text).sample(min(1.0, training_rows / total), seed=1)
    profiled = F.pandas_udf(profile, "votes string, columns array<long>, values array<double>")
    rows = sample.select(profiled(text).alias("p")).select("p.*").toPandas()
    rows = rows[rows["columns"].map(len) > 0]
    labels = rows["votes"].map(good).to_numpy(float)
    # Good and bad texts weigh the same in sum, however rare one kind is.
    importance = labels / max(labels.sum(), 1) + (1 - labels) / max((1 - labels).sum(), 1)
    weights, dense = fit_logistic(SparseRows(list(rows["columns"]), BUCKETS, list(rows["values"])), labels, importance, lasso=1e-5)
    return Scorer(weights, float(dense[-1]))


def quality(text: Column | str, scorer: Scorer) -> Column:
    """The probability that a text is good; 0 for null and for texts without words."""
    return F.pandas_udf(lambda texts: texts.map(scorer.probability).astype(float), "double")(text)


def good_documents(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is good with a probability of at least ``least``."""
    return docs.filter(quality(text, train_scorer(docs, text)) >= least)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents: doc_id, quality (0 to 1), keep."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", quality("text", train_scorer(docs)).alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= 0.5)
