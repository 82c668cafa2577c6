"""Group the spelling variants of a corpus' words under their most frequent form.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Cut a word in two: one half is then untouched in the other word. So
each word is looked up in a bidirectional FM-index of the vocabulary: either half
is matched exactly, and the match is extended across the other half, where it may
meet one error. No pairs of words are compared.

The vocabulary is dealt out by halves, so that a word and all its near words share
an index. A half that very many words have fills several indexes, and the words
that look for it ask all of them.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.session import computed_once

LETTERS = re.compile("[a-zÀ-ÿ]+")
#: Words of one index; its rank tables take a few kB for each.
INDEX_WORDS = 10_000
#: One of so many words loses a character, chosen by the checksum of document and word.
MISSPELT = 97
COUNTED_AT_ONCE = 500_000


def misspelt(word: str, start: int) -> str:
    """``word`` without one character if its checksum, begun with ``start``, says so."""
    h = zlib.crc32(word.encode(), start)
    cut = h % len(word)
    return word if h % MISSPELT else word[:cut] + word[cut + 1:]


def vocabulary(docs: DataFrame, least_length: int = 5, least_count: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(word, n) of all words of at least ``least_length`` characters and ``least_count`` occurrences.

    A-Z are lower-cased; words are runs of a-z and U+00C0 to U+00FF, some of them
    ``misspelt``. A null text has no words. Repeated rows count each time.
    """
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, value in zip(batch["id"], batch["text"]):
                start = zlib.crc32(f"{doc_id}:".encode())
                # Only ASCII letters change case in bytes.
                for word, n in Counter(LETTERS.findall((value or "").encode().lower().decode())).items():
                    if len(word) >= least_length:
                        total[misspelt(word, start)] += n
                if len(total) > COUNTED_AT_ONCE:
                    yield pd.DataFrame(total.items(), columns=["word", "n"])
                    total.clear()
        yield pd.DataFrame(total.items(), columns=["word", "n"])

    narrow = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text"))
    words = narrow.mapInPandas(count, "word string, n long").filter(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


class WordIndex:
    """A bidirectional FM-index of words, each between two delimiters.

    A match is an interval of suffix ranks in the text and one in the reversed
    text, of the same size. Extending it on one side narrows the interval there;
    how many smaller characters stand beside the match gives the other one. All
    methods take and return arrays, one entry per match.
    """

    def __init__(self, words: list[str], letters: set[str]):
        """Index distinct ``words``; ``letters`` are all characters that they or later questions have."""
        self.alphabet = np.array(sorted(ord(c) for c in letters | {"\n"}), np.uint32)
        codes = self.encode(["\n".join(["", *words, ""])])[0]
        self.size = len(codes)
        self.first = np.searchsorted(np.sort(codes), np.arange(len(self.alphabet)))
        self.ranks = []
        for text in (codes, codes[::-1]):
            order = self._suffix_order(text)
            if not self.ranks:  # which word follows the delimiter at each rank
                self.word_at = (np.cumsum(codes == 0) - 1)[order]
            # ranks[i, c]: how many characters below c stand before the first i suffixes
            ranks = np.zeros((self.size + 1, len(self.alphabet) + 1), np.int32)
            ranks[np.arange(1, self.size + 1), text[order - 1] + 1] = 1
            np.cumsum(ranks, axis=0, out=ranks)
            self.ranks.append(np.cumsum(ranks, axis=1, out=ranks))

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Ranks of all rotations by doubling the compared length."""
        rank, length = text.astype(np.int64), 1
        while True:
            key = rank * (len(text) + 1) + np.roll(rank, -length)
            order = np.argsort(key, kind="stable")
            new = np.empty(len(text), np.int64)
            new[order] = np.cumsum(np.r_[False, np.diff(key[order]) != 0])
            if length >= len(text) or new[order[-1]] == len(text) - 1:
                return order
            rank, length = new, 2 * length

    def encode(self, texts: list[str]) -> np.ndarray:
        """Character codes of texts of one length, a row for each."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        return np.searchsorted(self.alphabet, points).reshape(len(texts), -1)

    def everything(self, count: int) -> np.ndarray:
        """``count`` empty matches: rank in the text, rank in the reversed text, size."""
        return np.tile(np.array([0, 0, self.size]), (count, 1))

    def extend(self, match: np.ndarray, side: int, code: np.ndarray) -> np.ndarray:
        """Extend each match by its ``code``, to the left (side 0) or to the right (side 1)."""
        ranks, low, high = self.ranks[side], match[:, side], match[:, side] + match[:, 2]
        below, upto = ranks[low, code], ranks[low, code + 1]
        new = np.empty_like(match)
        new[:, side] = self.first[code] + upto - below
        new[:, 1 - side] = match[:, 1 - side] + ranks[high, code] - below
        new[:, 2] = ranks[high, code + 1] - ranks[high, code] - upto + below
        return new

    def extend_by_any(self, match: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All extensions that occur, delimiters excepted: the match each came from, its code, the new match."""
        ranks, low = self.ranks[side], match[:, side]
        source, code = np.nonzero(np.diff(ranks[low + match[:, 2]] - ranks[low], axis=1)[:, 1:])
        return source, code + 1, self.extend(match[source], side, code + 1)


def near_words(index: WordIndex, words: list[str], side: int) -> np.ndarray:
    """Pairs (place in ``words``, place in the index) of words one error apart, which lies on ``side`` of the middle.

    The half on the other side is matched exactly, from the middle outwards. A
    pair may come more than once.
    """
    found = [np.empty((0, 2), np.int64)]
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        codes = index.encode([f"\n{words[k]}\n" for k in rows])
        middle = 1 + length // 2
        left, right = range(middle - 1, -1, -1), range(middle, length + 2)
        exact, free = (left, right) if side else (right, left)
        match, asked = index.everything(len(rows)), np.arange(len(rows))
        for k in exact:
            match = index.extend(match, 1 - side, codes[:, k])
        wrong, wrong_asked = match[:0], asked[:0]  # matches that have met their error
        for k in free:
            source, code, more = index.extend_by_any(match, side)
            # One character too many, and then the one at k.
            wrong, wrong_asked = np.vstack([wrong, more]), np.r_[wrong_asked, asked[source]]
            wrong = index.extend(wrong, side, codes[wrong_asked, k])
            if 0 < k <= length:
                # Another character in place of the one at k, or none.
                other = code != codes[asked[source], k]
                wrong = np.vstack([wrong, more[other], match])
                wrong_asked = np.r_[wrong_asked, asked[source][other], asked]
            alive = wrong[:, 2] > 0
            wrong, wrong_asked = wrong[alive], wrong_asked[alive]
            match = index.extend(match, side, codes[asked, k])
            alive = match[:, 2] > 0
            match, asked = match[alive], asked[alive]
        found.append(np.column_stack([rows[wrong_asked], index.word_at[wrong[:, 0]]]))
    return np.concatenate(found)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two near words of ``words`` (word, n), in both directions.

    Words must be distinct and have two characters or more.
    """
    # A near word may be longer or shorter by one, and is cut accordingly. So each
    # word is indexed under two halves on either side, and asks for its own.
    length = F.length("word")
    halves = [F.struct(F.lit(side).alias("side"), (F.left if side else F.right)("word", size).alias("half"), (size == own).alias("asks"))
              for side, own, sizes in ((1, F.floor(length / 2), (F.floor((length - 1) / 2), F.floor((length + 1) / 2))),
                                       (0, F.ceil(length / 2), (F.floor(length / 2), F.floor(length / 2) + 1)))
              for size in sizes]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    # At most one row for every INDEX_WORDS rows of the table.
    frequent = rows.groupBy("side", "half").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("parts")).filter("parts > 1")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1)))
    everywhere = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)).cast("long") - 1)
    spread = rows.join(F.broadcast(frequent), ["side", "half"], "left").select(
        "*", own.alias("own"), F.explode(F.when(F.col("asks"), everywhere).otherwise(F.array(own))).alias("part"))
    indexes = max(1, 4 * words.count() // INDEX_WORDS)
    dealt = spread.select("side", F.pmod(F.xxhash64("half", "part"), F.lit(indexes)).alias("index"), "word", "n", "asks",
                          (F.col("part") == F.col("own")).alias("held"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        held = group[group["held"]].drop_duplicates("word")
        asking = group.loc[group["asks"], "word"].drop_duplicates().tolist()
        index = WordIndex(held["word"].tolist(), set().union(*group["word"]))
        pairs = np.unique(near_words(index, asking, int(group["side"].iloc[0])), axis=0)
        near = held.iloc[pairs[:, 1]]
        return pd.DataFrame({"word": np.array(asking, object)[pairs[:, 0]], "near": near["word"].to_numpy(), "near_n": near["n"].to_numpy()})

    return dealt.groupBy("side", "index").applyInPandas(search, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word of ``words`` (word, n) with its form, the near word that it is probably a variant of.

    The form is the most frequent near word (the first in code-point order among
    equals) if it is at least ``times`` as frequent, else null. ``root`` is where
    the forms lead in the end: the word itself if it has none. No words: no rows.
    """
    words = computed_once(words)
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    formed = computed_once(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")))
    # Each step doubles the way that is behind a word; a way doubles the frequency with every word on it.
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not steps.filter("moved").isEmpty():
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = computed_once(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary of all documents, each word with its near words, form and root."""
    return spelling_variants(vocabulary(spark.read.parquet(f"{folder}/documents.parquet")))
