"""Remove passages that an earlier document already has.

A passage counts if it has ``WINDOW`` bytes or more. What repeats is read off a
Burrows-Wheeler transform of the places where texts might agree:

1. Every window has an anchor, the 25 bytes in it with the least hash. Equal windows
   have equal anchors. Short hashes of the anchors tell which of them more than one
   document has; only their windows go on.
2. These are dealt by their anchors, so that equal windows meet, wherever they come
   from. A run of windows with one anchor travels as a single string, once per batch
   of documents. The strings are cut into shards, and each shard gets its own transform.
3. The transforms are merged by refining their interleave: suffixes known to be in
   order by some characters are put in order by some more before these. That needs
   only the characters in the transforms, not the suffixes. Suffixes that still agree
   after a whole window are an interval of equal windows.
4. Each batch learns which of its windows an earlier document has.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 50
ANCHOR = 25
SPAN = WINDOW - ANCHOR  # a window has its anchor after 0 to SPAN bytes
#: Bytes of text that one task takes at once.
BATCH_BYTES = 8 << 20
#: Characters of one transform; three ranks of that size fit into 63 bits.
SHARD = 1 << 21
#: Characters that stand for an anchor in its strings. The first is no byte of any UTF-8 text.
MARK, MARKS, DIGITS = 0xF5, 11, 4
#: Windows in this form.
LETTERS = SPAN + DIGITS
ODD = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63)]
LAST = np.iinfo(np.int64).max
LOW = np.uint64((1 << 24) - 1)


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one integer each."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).copy()


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from every place on."""
    w, n = _words(data), len(data) - ANCHOR + 1
    h = w[:n] * ODD[0] + w[8:8 + n] * ODD[1]
    h ^= h >> np.uint64(29)
    h += w[16:16 + n] * ODD[2]
    h ^= h >> np.uint64(32)
    h += w[17:17 + n] * ODD[3]
    h *= ODD[4]
    return h ^ (h >> np.uint64(31))


def anchored_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: its hash, first window, number of windows, bytes before the anchor.

    ``data`` holds texts one after the other, which begin at ``starts``. No window
    crosses from one into the next.
    """
    ends = np.r_[starts[1:], len(data)]
    long = ends - starts >= WINDOW
    inside = np.zeros(len(data) + 1, np.int8)  # 1 where a window begins that ends in the same text
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, ends[long] - WINDOW + 1, -1)
    np.cumsum(inside, out=inside)
    parts = [tuple(np.empty(0, t) for t in ("u8", "i8", "i8", "i8"))]
    step = 1 << 16
    for low in range(0, len(data) - WINDOW + 1, step):
        hashes = _anchor_hashes(data[low:low + step + WINDOW - 1])
        # The least hash wins, and the first of equal ones: the low bits hold the place.
        least = (hashes & ~LOW) | np.arange(len(hashes), dtype=np.uint64)
        for width in (1, 2, 4, 8, SPAN + 1 - 16):
            least = np.minimum(least[:-width], least[width:])
        fits = inside[low:low + len(least)]
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1])])
        windows = np.diff(np.r_[first, len(least)])
        first, windows = first[fits[first] > 0], windows[fits[first] > 0]
        anchor = (least[first] & LOW).astype(np.int64)
        parts.append((hashes[anchor], first + low, windows, anchor - first))
    return tuple(np.concatenate(p) for p in zip(*parts))


def first_alike(data: np.ndarray, at: np.ndarray, size: np.ndarray, also: np.ndarray) -> np.ndarray:
    """For each string of ``size`` bytes ``at`` a place of ``data``, the first equal one with equal ``also``.

    Strings have eight bytes or more. A short hash finds equal strings, and all their bytes are then compared.
    """
    if not len(at):
        return np.empty(0, np.int64)
    words, hashes = _words(data), also.astype(np.uint64)
    offsets = range(0, int(size.max()), 8)
    for offset in offsets:
        hashes = (hashes ^ words[at + np.minimum(offset, size - 8)]) * ODD[0]
        hashes ^= hashes >> np.uint64(32)
    order = np.sort(((hashes * ODD[1]) & ~LOW) | np.arange(len(at), dtype=np.uint64))
    place = (order & LOW).astype(np.int64)
    new = np.r_[True, (order[1:] ^ order[:-1]) > LOW]
    first = np.empty(len(at), np.int64)
    first[place] = place[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    copy = np.flatnonzero(first != np.arange(len(at)))
    original = first[copy]
    equal = (size[copy] == size[original]) & (also[copy] == also[original])
    for offset in offsets:
        near = np.minimum(offset, size[copy] - 8)
        equal &= words[at[copy] + near] == words[np.minimum(at[original] + near, len(words) - 1)]
    first[copy[~equal]] = copy[~equal]
    return first


def _pieces(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of all strings of ``size`` bytes ``at`` places of ``data``, one after the other."""
    before = np.cumsum(size) - size
    return data[np.repeat(at - before, size) + np.arange(size.sum())]


def _names(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Short names of anchors: the part that compares them, and 32 bits that it knows them by."""
    part = (hashes >> np.uint64(24)) % np.uint64(parts)
    return (part << np.uint64(32)) | ((hashes >> np.uint64(24)) // np.uint64(parts) & np.uint64(0xFFFFFFFF))


def _by_part(names: np.ndarray) -> dict[int, np.ndarray]:
    """Sorted ``names`` as the 32 bits of each part."""
    parts, low = np.unique(names >> np.uint64(32), return_index=True)
    return dict(zip(parts.tolist(), np.split(names.astype("<u4"), low[1:])))


class Batch:
    """The texts of a batch of documents, one after the other, and the runs of their windows."""

    def __init__(self, docs: pa.Table):
        # All readings of a batch must see the same order, and a first document before its copies.
        self.docs = docs.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        texts = self.docs["text"].chunk(0) if self.docs.num_rows else pa.array([b""], pa.binary())[:0]
        starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
        self.starts = starts - starts[0]
        self.ids = self.docs["id"].combine_chunks().fill_null(LAST).to_numpy()
        self.key, self.at, self.windows, self.left = anchored_runs(self.data, self.starts[:-1])
        self.doc = np.searchsorted(self.starts, self.at, side="right") - 1

    def names(self, parts: int) -> dict[int, np.ndarray]:
        """The names of all anchors by part, those of several documents twice."""
        held = np.unique((self.key & ~LOW) | self.doc.astype(np.uint64)) & ~LOW
        again = np.r_[False, held[1:] == held[:-1]]
        several = np.unique(held[again])
        return _by_part(np.sort(_names(np.r_[held[~again], several], parts)))

    def keep_shared(self, parts: int, shared: dict[int, bytes]) -> None:
        """Keep the runs whose anchors are ``shared``, and list the distinct ones by part."""
        names = np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(v, "<u4") | np.uint64(p << 32) for p, v in sorted(shared.items())]])
        own = _names(self.key, parts)
        found = np.searchsorted(names, own)
        kept = np.append(names, np.uint64(LAST))[found] == own
        self.key, self.at, self.windows, self.left, self.doc = (c[kept] for c in (self.key, self.at, self.windows, self.left, self.doc))
        self.first = first_alike(self.data, self.at, self.windows + WINDOW - 1, self.left)
        distinct = np.flatnonzero(self.first == np.arange(len(self.first)))
        part = (own[kept][distinct] >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        self.distinct, part = distinct[order], part[order]
        self.bounds = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.array([0])
        self.parts = part[self.bounds[:-1]]


def _shared_names(parts: pa.Table) -> pa.Table:
    """For each batch, which of its anchors of one part more than one document has."""
    asked = [np.frombuffer(d, "<u4") for d in parts["names"].to_pylist()]
    names, counts = np.unique(np.concatenate(asked), return_counts=True)
    shared = np.append(counts > 1, False)
    replies = [np.unique(a[shared[np.searchsorted(names, a)]]).tobytes() for a in asked]
    return parts.set_column(2, "names", pa.array(replies, pa.binary()))


def _packed_runs(batch: Batch) -> list[bytes]:
    """For each part of the batch, its runs: hashes, first documents, windows, bytes before the anchor, and text without it."""
    packed = []
    for low, high in zip(batch.bounds, batch.bounds[1:]):
        runs = batch.distinct[low:high]
        at, left, windows = batch.at[runs], batch.left[runs], batch.windows[runs]
        sides = np.column_stack([at, at + left + ANCHOR]).ravel()
        sizes = np.column_stack([left, windows + SPAN - 1 - left]).ravel()
        columns = [batch.key[runs], np.diff(batch.ids[batch.doc[runs]], prepend=0), windows.astype(np.uint8), left.astype(np.uint8),
                   _pieces(batch.data, sides, sizes)]
        packed.append(zstandard.compress(b"".join([np.int64(len(runs)).tobytes(), *[c.tobytes() for c in columns]]), 1))
    return packed


def _unpacked_runs(packed: bytes) -> tuple[np.ndarray, ...]:
    data = zstandard.decompress(packed)
    n, place, columns = int.from_bytes(data[:8], "little"), 8, []
    for kind in ("<u8", "<i8", "u1", "u1"):
        columns.append(np.frombuffer(data, kind, n, place))
        place += columns[-1].nbytes
    key, first, windows, left = columns
    return key, np.cumsum(first), windows.astype(np.int64), left.astype(np.int64), np.frombuffer(data, np.uint8, offset=place)


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """The places of a circular text of at most ``SHARD`` letters, ordered by the ``LETTERS`` letters from there on."""
    place = np.arange(len(letters), dtype=np.uint64)
    rank = np.zeros(len(letters), np.uint64)
    for k in range(5):
        rank = (rank << np.uint64(8)) | np.roll(letters, -k)
    order = np.sort((rank << np.uint64(21)) | place)
    for known, ahead in ((5, 5), (10, 10), (20, LETTERS - 20)):
        sorted_places = order & np.uint64(SHARD - 1)
        rank = np.empty(len(letters), np.uint64)
        rank[sorted_places] = np.cumsum(np.r_[False, (order[1:] ^ order[:-1]) >= SHARD])
        order = np.sort((rank << np.uint64(42)) | (np.roll(rank, -ahead) << np.uint64(21)) | place)
    return (order & np.uint64(SHARD - 1)).astype(np.int64)


def merged_intervals(shards: list[np.ndarray]) -> np.ndarray:
    """For each place of the shards' texts, one after the other, the number of its interval.

    Places are in one interval if the same ``LETTERS`` letters follow. The shards'
    suffixes are sorted apart; what is refined here is only how they interleave.
    """
    orders = [suffix_order(s) for s in shards]
    one = np.concatenate([s[o - 1] for s, o in zip(shards, orders)]).astype(np.uint64)
    four = np.concatenate([sum(s[o - k].astype(np.uint64) << np.uint64(8 * (k - 1)) for k in (1, 2, 3, 4)) for s, o in zip(shards, orders)])
    shard = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), [len(s) for s in shards])
    place = np.arange(len(shard), dtype=np.uint64)
    interval = np.zeros(len(shard), np.int32)
    for before in [one] + [four] * (LETTERS // 4):
        # In the merged order, a shard's suffixes keep the order that they have in the shard.
        letters = np.empty_like(before)
        letters[np.argsort(shard, kind="stable")] = before
        letters = np.sort((letters << np.uint64(32)) | place)
        source = (letters & np.uint64(0xFFFFFFFF)).astype(np.int64)
        letters >>= np.uint64(32)
        interval = interval[source]
        interval = np.cumsum(np.r_[False, (letters[1:] != letters[:-1]) | (interval[1:] != interval[:-1])], dtype=np.int32)
        shard = shard[source]
    places = np.concatenate([o + low for o, low in zip(orders, np.cumsum([0, *map(len, shards[:-1])]))])
    found = np.empty_like(interval)
    found[places] = interval[np.argsort(shard, kind="stable")]
    return found


def _repeated_windows(parts: pa.Table) -> pa.Table:
    """Which windows of the batches' runs an earlier document has, for all runs whose anchors fall to one part.

    Returns, for each batch, triples (number of the run, first and last such window).
    """
    batches = [_unpacked_runs(p) for p in parts["data"].to_pylist()]
    key, first, windows, left, text = (np.concatenate(c) for c in zip(*batches))
    size = windows + SPAN - 1
    at = np.cumsum(size) - size
    # Runs in the order of their first documents, without anchors that one document has for itself.
    group = np.unique(key, return_inverse=True)[1]
    order = np.argsort(first, kind="stable")
    earliest, latest = np.empty((2, group.max() + 1), np.int64)
    latest[group[order]], earliest[group[order[::-1]]] = first[order], first[order[::-1]]
    order = order[(earliest < latest)[group[order]]]
    alike = first_alike(text, at[order], size[order], (group[order] << 8) | left[order])
    distinct = np.flatnonzero(alike == np.arange(len(alike)))
    runs = order[distinct]

    # Each anchor becomes a few letters of its own between the bytes on its sides.
    mark = np.column_stack([MARK + (group >> 24), group >> 16 & 255, group >> 8 & 255, group & 255]).astype(np.uint8)
    source = np.concatenate([text, mark[runs].ravel()])
    pieces = np.column_stack([at[runs], len(text) + DIGITS * np.arange(len(runs)), at[runs] + left[runs]]).ravel()
    sizes = np.column_stack([left[runs], np.full(len(runs), DIGITS), size[runs] - left[runs]]).ravel()
    letters = _pieces(source, pieces, sizes)
    begins = np.cumsum(size[runs] + DIGITS) - size[runs] - DIGITS
    cuts = begins[np.flatnonzero(np.diff(begins // (SHARD // 2), prepend=-1))]
    interval = merged_intervals(np.split(letters, cuts[1:])) if len(runs) else np.empty(0, np.int32)

    # Runs stand in the order of their first documents, so writing backwards leaves the earliest one of an interval.
    count = windows[runs]
    window = _pieces(np.arange(len(letters)), begins, count)
    holder = np.repeat(first[runs], count)
    document = np.full(len(letters) + 1, LAST)
    document[interval[window[::-1]]] = holder[::-1]
    place = np.empty(len(alike), np.int64)
    place[distinct] = begins
    count = windows[order]
    run = np.repeat(order, count)
    number = _pieces(np.arange(SPAN + 1), np.zeros(len(order), np.int64), count)
    seen = document[interval[np.repeat(place[alike], count) + number]] < first[run]
    begin = seen & ~(np.r_[False, seen[:-1]] & (number > 0))
    end = seen & ~(np.r_[seen[1:], False] & np.r_[number[1:] > 0, False])
    found = np.column_stack([run[begin], number[begin], number[end]])
    found = found[np.argsort(found[:, 0], kind="stable")]
    bounds = np.cumsum([0, *[len(b[0]) for b in batches]])
    rows = np.searchsorted(found[:, 0], bounds)
    replies = [(found[low:high] - [start, 0, 0]).astype("<i4").tobytes() for low, high, start in zip(rows, rows[1:], bounds)]
    return parts.set_column(3, "data", pa.array(replies, pa.binary()))


def _without_seen(batch: Batch, replies: dict[int, bytes]) -> pa.Table:
    """Documents of a batch without the windows that earlier documents have."""
    low = dict(zip(batch.parts.tolist(), batch.bounds.tolist()))
    seen = [np.frombuffer(s, "<i4").reshape(-1, 3) + [low[p], 0, 0] for p, s in replies.items()]
    seen = np.concatenate([np.empty((0, 3), np.int64), *seen])
    # What is known of a run holds wherever it stands in the batch.
    seen[:, 0] = batch.distinct[seen[:, 0]]
    seen = seen[np.argsort(seen[:, 0], kind="stable")]
    begin, end = np.searchsorted(seen[:, 0], batch.first), np.searchsorted(seen[:, 0], batch.first, side="right")
    run = np.repeat(np.arange(len(begin)), end - begin)
    spans = seen[_pieces(np.arange(len(seen)), begin, end - begin)]
    # And a later document of the batch has the whole run from the first one.
    later = batch.ids[batch.doc] > batch.ids[batch.doc[batch.first]]
    starts = np.r_[batch.at[run] + spans[:, 1], batch.at[later]]
    stops = np.r_[batch.at[run] + spans[:, 2] + WINDOW, batch.at[later] + batch.windows[later] + WINDOW - 1]
    covered = np.zeros(len(batch.data) + 1, np.int32)
    np.add.at(covered, starts, 1)
    np.add.at(covered, stops, -1)
    gone = np.cumsum(covered, out=covered)[:-1] > 0

    edge = np.zeros(len(gone) + 1, bool)
    edge[batch.starts] = True
    begin = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]]))
    end = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False])) + 1
    doc_start = batch.starts[np.searchsorted(batch.starts, begin, side="right") - 1]
    span = pa.StructArray.from_arrays([pa.array(begin - doc_start), pa.array(end - doc_start)], ["start", "end"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, batch.starts), pa.int32()), span)
    kept = batch.data[~gone]
    offsets = batch.starts - np.r_[0, np.cumsum(gone)][batch.starts]
    texts = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(kept)])
    return pa.table({"id": batch.docs["id"], "n_bytes": np.diff(batch.starts), "spans": spans, "kept": texts})


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Every text without the bytes that a repeated string covers.

    A string of ``WINDOW`` bytes repeats if it also stands in a document with a
    smaller id. Strings may overlap, and all are judged on the texts as they came.
    Returns the id, n_bytes, ``spans`` (the maximal removed runs of bytes, end
    exclusive) and ``kept``, the remaining bytes, which may have lost part of a
    character. A null text counts as empty. A null id counts as greater than all
    others. Rows that repeat an id all stay, and take nothing from each other. An
    empty table gives no rows.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // batch_bytes
    dealt = rows.withColumn("batch", F.pmod(F.xxhash64("id", "text"), F.lit(parts)))

    def message(group: pa.Table, names: dict[int, bytes], data: dict[int, bytes]) -> pa.Table:
        return pa.table({"batch": pa.array([group["batch"][0].as_py()] * len(names), pa.int64()), "part": pa.array(names, pa.int64()),
                         "names": pa.array(names.values(), pa.binary()), "data": pa.array([data.get(p) for p in names], pa.binary())})

    def read(group: pa.Table, replies: pa.Table) -> tuple[Batch, dict[int, bytes], dict[int, bytes]]:
        part = replies["part"].to_pylist()
        names, data = (dict(zip(part, replies[c].to_pylist())) for c in ("names", "data"))
        batch = Batch(group)
        batch.keep_shared(parts, names)
        return batch, names, data

    def ask(group: pa.Table) -> pa.Table:
        return message(group, {p: v.tobytes() for p, v in Batch(group).names(parts).items()}, {})

    def send(group: pa.Table, replies: pa.Table) -> pa.Table:
        batch, names, _ = read(group, replies)
        packed = dict(zip(batch.parts.tolist(), _packed_runs(batch)))
        return message(group, {p: names[p] for p in packed}, packed)

    def remove(group: pa.Table, replies: pa.Table) -> pa.Table:
        batch, _, data = read(group, replies)
        return _without_seen(batch, data)

    # One job from end to end, so that the texts are dealt to batches once and read there three times.
    form, batches = "batch long, part long, names binary, data binary", dealt.groupBy("batch")
    shared = batches.applyInArrow(ask, form).groupBy("part").applyInArrow(_shared_names, form)
    seen = batches.cogroup(shared.groupBy("batch")).applyInArrow(send, form).groupBy("part").applyInArrow(_repeated_windows, form)
    kept = batches.cogroup(seen.groupBy("batch")).applyInArrow(
        remove, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return kept.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to earlier ones: bytes, removed bytes, removed runs, and a hash of the rest."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
