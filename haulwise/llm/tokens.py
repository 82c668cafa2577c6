"""Token ids of a corpus as equal-length sequences in Arrow files.

Each shard is a file in Arrow's random-access format whose record batches hold
fixed-size lists: ``input_ids`` and a ``mask`` that is false on the padding at
the shard's end. A reader maps the file and takes any sequence without copying
or decoding. A second small file lists the shard's documents with their place.

Shards follow each other in ascending order of document id. Every task writes
under a name of its own, and the list of shards names only the files of tasks
that succeeded, so a task that runs again after an executor is lost does no harm.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulwise.session import shared_folder

WORDS_KEPT = 1_500_000
#: Where a space does not start a word.
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
SEQUENCES_PER_BATCH = 256


class Encoder:
    """Encodes texts with a tokenizer file, each word only once where that gives the same ids.

    A byte-level tokenizer never joins the space before a word with what stands
    before that space. So a text can be cut there, and the ids of its words put
    together. Other tokenizers get whole texts. At most ``WORDS_KEPT`` words are
    remembered; then the memory starts anew.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        splitter = self.tokenizer.pre_tokenizer
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            type(splitter).__name__ == "ByteLevel" and splitter.use_regex and not splitter.add_prefix_space
            and self.tokenizer.normalizer is None and self.tokenizer.truncation is None and self.tokenizer.padding is None
            and not any(" " in t.content or t.lstrip or t.rstrip or t.single_word for t in added))
        self.after_space = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, k in self.tokenizer.get_vocab().items():
            self.after_space[k] = token.startswith("\u0120")  # how byte-level vocabularies write a space
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian integers of ``dtype``."""
        if not self.by_word:
            return self._ids(text).tobytes()
        first, *words = re.split(r" (?=\S)", text) if SPACE_BEFORE_SPACE.search(text) else text.split(" ")
        if new := set(words).difference(self.words):
            if len(self.words) > WORDS_KEPT:
                self.words.clear()
                new = set(words)
            self._learn(list(new))
        return self._ids(first).tobytes() + b"".join(map(self.words.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` in one go; each begins at an id that starts with a space."""
        ids = self._ids("".join([" " + w for w in words]))
        starts = np.flatnonzero(self.after_space[ids])
        if len(starts) == len(words):
            data, cuts = ids.tobytes(), [*(starts * self.dtype.itemsize).tolist(), None]
            self.words.update(zip(words, [data[i:j] for i, j in zip(cuts, cuts[1:])]))
        else:  # some word has spaces inside
            self.words.update((w, self._ids(" " + w).tobytes()) for w in words)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, which are encoded one after the other."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


class SequenceFile:
    """Random access to the sequences of one shard, without copying them."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(inner) if local else store.open_input_file(inner))
        self.length = self.reader.schema.field("input_ids").type.list_size

    def batch(self, k: int) -> pa.RecordBatch:
        """Sequences ``k * SEQUENCES_PER_BATCH`` and following."""
        return self.reader.get_batch(k)

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of sequence ``k``."""
        batch, row = self.batch(k // SEQUENCES_PER_BATCH), k % SEQUENCES_PER_BATCH
        ids, mask = (batch.column(name)[row].values for name in ("input_ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> Iterator[np.ndarray]:
        """Ids ``start`` to ``start + count`` of the shard, in pieces that lie in one batch each."""
        size = self.length * SEQUENCES_PER_BATCH
        while count > 0:
            k, at = divmod(start, size)
            piece = self.batch(k).column("input_ids").values.to_numpy()[at:at + count]
            yield piece
            start, count = start + len(piece), count - len(piece)


class _SequenceWriter:
    """Packs ids into fixed-size lists and writes a batch whenever one is full."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        store, inner = fs.FileSystem.from_uri(path)
        self.length, self.dtype, self.rest = length, dtype, bytearray()
        self.full = SEQUENCES_PER_BATCH * length * dtype.itemsize
        self.schema = pa.schema({"input_ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink = store.open_output_stream(inner)
        self.writer = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: bytes) -> None:
        self.rest += ids
        while len(self.rest) >= self.full:
            self._write(bytes(self.rest[:self.full]))
            del self.rest[:self.full]

    def _write(self, ids: bytes) -> None:
        ids = np.frombuffer(ids, self.dtype)
        padding = -len(ids) % self.length
        mask = np.arange(len(ids) + padding) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                 for values in (np.pad(ids, (0, padding)), mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.rest:
            self._write(bytes(self.rest))
        self.writer.close()
        self.sink.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, length: int = 2048, end_id: int = 0,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, end it with ``end_id`` and write all ids to shards in ``folder``.

    ``folder`` is an address that the driver and all executors can write to, and
    ``tokenizer`` the path of a tokenizer file on each machine. Returns the list of
    shards, which is kept in ``folder`` too: shard, path, start (ids in all shards
    before it) and n_tokens. A null text counts as empty: it has its end id only.
    Rows that repeat an id are all written. No rows: no shards.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, places, start = _encoder(tokenizer), None, [], 0
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}"
        for batch in batches:
            if batch.num_rows and writer is None:
                writer = _SequenceWriter(f"{path}.arrow", encoder.dtype, length)
            end, lengths = np.array([end_id], encoder.dtype).tobytes(), []
            for value in batch.column("text"):
                ids = encoder.encode(value.as_py() or "") + end
                writer.add(ids)
                lengths.append(len(ids) // encoder.dtype.itemsize)
            starts = start + np.cumsum([0, *lengths])
            start = int(starts[-1])
            places.append(pa.record_batch({"id": batch.column("id"), "start": starts[:-1], "n_tokens": pa.array(lengths, pa.int64())}))
        if writer is not None:
            writer.close()
            store, inner = fs.FileSystem.from_uri(f"{path}.documents")
            with store.open_output_stream(inner) as sink, pa.ipc.new_file(sink, places[0].schema) as file:
                for part in places:
                    file.write_batch(part)
            yield pa.record_batch({"shard": pa.array([shard], pa.int64()), "path": [path], "n_tokens": pa.array([start], pa.int64())})

    spark = docs.sparkSession
    folder = _address(spark, folder)
    ordered = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    listing = f"{folder}/shards-{uuid.uuid4().hex}.parquet"
    ordered.mapInArrow(write, "shard long, path string, n_tokens long").write.parquet(listing)
    # One row per shard: a few bytes for tens of megabytes of text.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(listing).select(
        "shard", "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_documents(shards: DataFrame, id_type: str = "long", id_column: str = "doc_id") -> DataFrame:
    """The documents of ``shards`` as their files hold them.

    Returns id, start (ids of all documents before it), n_tokens (with the end id)
    and ids_crc32, the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                sequences = SequenceFile(f"{shard['path']}.arrow")
                store, inner = fs.FileSystem.from_uri(f"{shard['path']}.documents")
                for places in pa.ipc.open_file(store.open_input_file(inner)).read_all().to_batches():
                    sums = []
                    for start, count in zip(places["start"].to_pylist(), places["n_tokens"].to_pylist()):
                        crc = 0
                        for piece in sequences.ids(start, count):
                            crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                        sums.append(crc)
                    starts = places["start"].to_numpy() + shard["start"]
                    yield pa.record_batch({id_column: places["id"], "start": starts, "n_tokens": places["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())})

    spread = shards.repartition(max(1, shards.count()))
    return spread.mapInArrow(read, f"`{id_column}` {id_type}, start long, n_tokens long, ids_crc32 long")


def _address(spark: SparkSession, folder: str) -> str:
    """``folder`` as a full address, created if it is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(path)
    return re.sub(r"^file:/+", "file:///", store.makeQualified(path).toString())


def tokenized_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token sequences and read them back: doc_id, start, n_tokens, ids_crc32."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_spans(docs, tokenizer)


def token_spans(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` into a new part of the shared folder and list them from the files."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = f"{shared_folder(docs.sparkSession)}/sequences-{uuid.uuid4().hex}"
    return read_documents(write_sequences(docs, out, tokenizer))
