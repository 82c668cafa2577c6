"""Repeated passages, spelling variants and conversation trees against brute-force versions on small tables.

The texts and conversations are made up for these tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from haulwise.llm import conversations, repeats, spelling

DOCS = "doc_id long, text string, batch int, part string, word string, n int, kept string"


def letters(pick, count):
    return "".join(pick.choices("abcdefgh é漢\n", k=count))


def documents():
    pick = random.Random(4)
    passages = [letters(pick, n) for n in (49, 50, 51, 75, 120, 400)]
    texts = ["".join(pick.choice([letters(pick, pick.randrange(60)), pick.choice(passages)]) for _ in range(pick.randrange(6))) for _ in range(150)]
    texts += ["-" * 300, "x" + "-" * 120, "= " * 80, " =" * 80, None, "", "a" * 49, "a" * 50, "a" * 51, texts[0], letters(pick, 90_000), passages[5] * 40]
    ids = [*range(len(texts) - 2), None, None]
    rows = [(i, t, 1, "p", "w", 2, "k") for i, t in zip(ids, texts)]
    return [*rows, rows[3], (5, passages[4], 1, "p", "w", 2, "k")]


def without_earlier(rows):
    """(id, text) -> removed bytes' places and the rest, by looking up every string of 50 bytes."""
    order = lambda i: float("inf") if i is None else i
    rows, first, found = [(i, (t or "").encode()) for i, t, *_ in rows], {}, []
    for i, text in rows:
        for p in range(len(text) - 49):
            first[text[p:p + 50]] = min(order(i), first.get(text[p:p + 50], order(i)))
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 49):
            if first[text[p:p + 50]] < order(i):
                gone[p:p + 50] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int))).tolist()
        found.append((i, len(text), list(zip(edges[::2], edges[1::2])), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    return sorted(found, key=repr)


@pytest.mark.parametrize("batch_bytes", [1 << 23, 20_000])
def test_repeated_passages_match_brute_force(spark, batch_bytes):
    rows = documents()
    found = repeats.without_repeats(spark.createDataFrame(rows, DOCS), batch_bytes=batch_bytes).collect()
    assert sorted([(r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found], key=repr) == without_earlier(rows)


def test_no_documents_repeat_nothing(spark):
    assert repeats.without_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_merged_shards_agree_with_sorted_strings():
    pick = np.random.default_rng(1)
    shards = [pick.integers(97, 99, n).astype(np.uint8) for n in (400, 300, 37, 500)]
    shards[3][:200] = shards[0][100:300]
    found = repeats.merged_intervals(shards)
    strings = [np.resize(np.roll(s, -k), repeats.LETTERS).tobytes() for s in shards for k in range(len(s))]
    assert found.tolist() == np.unique(strings, return_inverse=True)[1].tolist()


def variants(counts):
    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found, form = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if near(word, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
        found[word] = [form[word], None, n, len(others), counts.get(form[word])]
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word][1] = root
    return {w: tuple(v) for w, v in found.items()}


@pytest.mark.parametrize("index_words", [10_000, 60])
def test_spelling_variants_match_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    pick = random.Random(2)
    words = {"".join(pick.choices("abé", k=pick.randrange(5, 9))) for _ in range(500)} | {"aaaaa", "aaaaaa", "zzzzzzz", "ÿÿÿÿÿ"}
    counts = {w: pick.choice([3, 3, 4, 6, 9, 30, 100, 400]) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(found) == len(counts) and {r.word: tuple(r)[1:] for r in found} == variants(counts)


def test_vocabulary_counts_whole_texts(spark):
    texts = ["Stone stone STONE stöne", None, "", "stones, stone-stones stones ÉTÉÉÉ étééé étééé étééé", "long " + "stone " * 30_000, "x" * 70_000]
    rows = [(i, t, 1, "p", "w", 2, "k") for i, t in enumerate(texts)] * 3
    expected = Counter()
    for i, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{i}:{word}".encode())
            expected[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    found = spelling.vocabulary(spark.createDataFrame(rows, DOCS))
    assert {r.word: r.n for r in found.collect()} == {w: n for w, n in expected.items() if len(w) >= 5 and n >= 3}
    assert spelling.spelling_variants(found.limit(0)).count() == 0


def tree(rows):
    own = {}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            own.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    built = {c: tuple(own.get(c - c % 20, [])[:(h := zlib.crc32(str(c).encode()) % 4)] + turns[h:]) for c, turns in own.items()}
    members, children = {}, {}
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    saved, leaves, found = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in below)
        leaves[node] = sum(leaves[k] for k in below) or 1
        ends = ",".join(str(c) for c in sorted(members[node]) if len(built[c]) == len(node))
        found[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node],
                                                hashlib.sha256(ends.encode()).hexdigest())
    return found


def test_conversation_tree_matches_brute_force(spark):
    pick = random.Random(7)
    said = ["good day", "what  is\tit", "", None, "a stone", "no"]
    rows = [(c, pick.choice([None, 0, 1, 2, 3]), pick.choice(["user", "assistant", None]), pick.choice(said), "n", 5)
            for c in range(400) if c % 60 for _ in range(pick.randrange(1, 6))]
    rows += [(c, t, "user", "the same", "n", 5) for c in range(1000, 1600) for t in range(4)] + [(None, 1, "user", "lost", "n", 5)]
    rows += [(700, t, "user", f"turn {t % 7}", "n", 5) for t in range(3000)] + rows[:9]
    schema = "conv_id long, turn long, role string, text string, node string, depth int"
    turns = conversations.numbered_turns(spark.createDataFrame(rows, schema))
    found = conversations.prefix_tree(*conversations.with_shared_openings(turns)).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == tree(rows) and len(found) == len(tree(rows))
    nothing = conversations.numbered_turns(spark.createDataFrame([], schema))
    assert conversations.prefix_tree(*conversations.with_shared_openings(nothing)).count() == 0
