"""Documents that hold passages of a benchmark, found by greedy string tiling.

Test items and documents are compared as sequences of words. Runs of words that
both share are the seeds. For every document and item with common seeds, the
longest match that overlaps no earlier one is marked, again and again, with matches
found by running Karp-Rabin hashes (Wise, 1993). The share of the item that the
tiles cover does not depend on their order, so a passage that was taken apart and put
together anew is caught as well.

The items are the side that does not grow with the corpus. They are read in blocks of
bounded size, and every block goes to all tasks and is compared with all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST = 5
COVERAGE = 0.8
#: So many words of an item are a passage of it, however long the item is.
PASSAGE = 40
BLOCK_CHARACTERS = 20_000_000
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def running_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash (modulo 2**64) of every run of ``length`` ids."""
    if len(ids) < length:
        return np.zeros(0, np.uint64)
    values, found = ids.astype(np.uint64), np.zeros(len(ids) - length + 1, np.uint64)
    for k in range(length):
        found = found * BASE + values[k:len(values) - length + 1 + k]
    return found


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Tiles (start in item, start in text, length) that cover ``item`` greedily, longest first.

    Both are sequences of positive word ids; id 0 matches nothing. Tiles overlap in
    neither sequence and are at least ``shortest`` words long. Of matches of one length,
    the first in the item, then in the text, is taken.
    """
    item, text = item.copy(), text.copy()
    found, length = [], _longest_common(item, text, shortest)
    while length >= shortest:
        places = defaultdict(list)
        for at, h in enumerate(running_hashes(text, length).tolist()):
            places[h].append(at)
        for at, h in enumerate(running_hashes(item, length).tolist()):
            run = item[at:at + length]
            for there in places.get(h, ()):
                # Marked words are 0 on both sides, so a match without zeros is free.
                if run.all() and np.array_equal(run, text[there:there + length]):
                    found.append((at, there, length))
                    item[at:at + length] = text[there:there + length] = 0
                    break
        length = min(length - 1, _longest_common(item, text, shortest))
    return found


def _longest_common(item: np.ndarray, text: np.ndarray, shortest: int) -> int:
    """The length of the longest unmarked match, by halving: each run of a match is a match."""
    low, high = shortest - 1, min(len(item), len(text))
    while low < high:
        length = (low + high + 1) // 2
        free = [h[np.lib.stride_tricks.sliding_window_view(s, length).all(axis=1)]
                for s, h in ((s, running_hashes(s, length)) for s in (item, text))]
        low, high = (length, high) if np.isin(*free).any() else (low, length - 1)
    return low


class ItemBlock:
    """A block of benchmark items, prepared for comparison with many texts."""

    def __init__(self, items: Iterable[tuple[object, str]], shortest: int = SHORTEST):
        self.shortest, self.ids, self.items = shortest, {}, []
        self.seeds: dict[int, set[int]] = defaultdict(set)
        for key, text in items:
            words = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in _words(text)], np.int64)
            self.items.append((key, words))
            for seed in running_hashes(words, shortest).tolist():
                self.seeds[seed].add(len(self.items) - 1)
        self.sorted = np.sort(np.fromiter(self.seeds, np.uint64, len(self.seeds)))

    def compare(self, text: str | None) -> Iterator[tuple[object, int, float]]:
        """(key, number and share of the item's words covered by tiles) of every item that shares a seed with ``text``."""
        words = np.array([self.ids.get(w, 0) for w in _words(text)], np.int64)
        shared: dict[int, set[int]] = defaultdict(set)
        hashes = running_hashes(words, self.shortest)
        for at in np.flatnonzero(self._known(hashes)).tolist():
            for k in self.seeds[int(hashes[at])]:
                shared[k].update(range(at, at + self.shortest))
        for k, places in shared.items():
            key, item = self.items[k]
            places = np.array(sorted(places))
            # Only words inside seeds can be in a tile; a 0 stands for whatever was between them.
            part = np.insert(words[places], np.flatnonzero(np.diff(places) > 1) + 1, 0)
            covered = sum(length for _, _, length in tiles(item, part, self.shortest))
            yield key, covered, covered / len(item)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.zeros(len(hashes), bool)
        at = np.searchsorted(self.sorted, hashes)
        return self.sorted[np.minimum(at, len(self.sorted) - 1)] == hashes


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = SHORTEST,
                       id_column: str = "doc_id", text: str = "text", item_column: str = "item_id",
                       item_text: str = "text", passage: int = PASSAGE) -> DataFrame:
    """(id, item, coverage) where tiles cover at least ``coverage`` of the item's words, or ``passage`` words.

    Words are runs of letters, digits and underscores in lower case. Items of fewer
    than ``shortest`` words, and null texts, match nothing. Each row of ``docs`` counts by itself, repeated rows too. Without
    items or documents there are no rows.
    """
    kinds = (docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString())
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    out = f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, coverage double"

    def comparison(block: list[tuple[object, str]]) -> DataFrame:
        shared = narrow.sparkSession.sparkContext.broadcast(block)

        def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = ItemBlock(shared.value, shortest)
            for batch in batches:
                rows = [(key, item, share) for key, value in zip(batch["id"], batch["text"])
                        for item, covered, share in items.compare(value) if share >= coverage or covered >= passage]
                yield pd.DataFrame(rows, columns=[id_column, item_column, "coverage"])

        return narrow.mapInPandas(compare, out)

    found = None
    for block in _blocks(benchmark.select(item_column, item_text)):
        part = comparison(block)
        found = part if found is None else found.union(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], out)


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of about ``BLOCK_CHARACTERS``, read one partition after the other."""
    block, size = [], 0
    for key, text in items.toLocalIterator():
        if text:
            block.append((key, text))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, shortest: int = SHORTEST,
                      passage: int = PASSAGE, text: str = "text", item_text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold an item of ``benchmark``; each row is judged by its own text."""
    def clean(shared: Broadcast) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
        def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            items = ItemBlock(shared.value, shortest)
            for texts in batches:
                yield pd.Series([not any(share >= coverage or covered >= passage for _, covered, share in items.compare(t)) for t in texts], dtype=bool)
        return judge

    for block in _blocks(benchmark.select(F.lit(0), item_text)):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = docs.filter(F.pandas_udf(clean(shared), "boolean")(text))
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with benchmark passages: doc_id, item_id, and how much of the item is covered."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark)
