"""The prefix tree of conversations: what they share from their first turn on.

Training on conversations that begin alike computes the shared turns again for
each. The tree shows where they part, and how much a shared computation saves.

Identical conversations are first collapsed into one weighted sequence. A
sequence that is a proper prefix of another one is no leaf; an anti-join finds
the leaves. The weighted prefixes of all sequences, summed, are the nodes. A node
is known by its depth and a sum of hashes of its turns, so that no list of turns
is ever built and conversations may be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators.windows import running_totals
from haulwise.session import computed_once

#: Conversations whose ids agree without their last bits are listed together, at most 256.
ID_BITS = 8
SUMS = ["s1", "s2", "s3", "s4"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, words) of every turn: its place from 1, two hashes of role and text, its words.

    Turns are ordered by ``turn``, null first, those of one number by role and
    text. A null role or text counts as empty. Repeated rows are turns of their
    own. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    filled = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    placed = running_totals(filled, ["conv_id"], ["turn", "role", "text"], {"place": "one"})
    return placed.select("conv_id", "place", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                         F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))


def with_shared_openings(turns: DataFrame, block: int = 20, most: int = 3) -> tuple[DataFrame, DataFrame]:
    """Rebuild conversations so that those of a block share their first turns.

    Conversation c takes its first h turns from the first conversation of its
    block of ``block`` ids, where h is 0 to ``most`` and depends on c; its own
    turns follow, without its first h. Returns the turns and all conversation
    ids, which include those left without a turn.
    """
    kept = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).alias("h")
    first = turns.filter(F.col("place") <= most).filter(F.pmod("conv_id", F.lit(block)) == 0)
    openings = first.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("opening"))
    ids = turns.filter("place = 1").select("conv_id", kept, (F.col("conv_id") - F.pmod("conv_id", F.lit(block))).alias("base"))
    taken = ids.join(openings.withColumnRenamed("conv_id", "base"), "base", "left").select(
        "conv_id", "h", F.slice(F.coalesce("opening", F.array().cast("array<struct<place:bigint,a:bigint,b:bigint,words:bigint>>")), F.lit(1), F.col("h").cast("int")).alias("taken"))
    taken = computed_once(taken)
    own = turns.join(taken.select("conv_id", "h", F.size("taken").alias("n")), "conv_id").filter("place > h").select(
        "conv_id", (F.col("place") - F.col("h") + F.col("n")).alias("place"), "a", "b", "words")
    return taken.select("conv_id", F.inline("taken")).union(own), taken.select("conv_id")


def prefix_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has the columns of ``numbered_turns``, ``ids`` every ``conv_id``
    once. A node stands for the first ``depth`` turns of conversation ``conv_id``,
    the smallest of its ``n_convs`` members. ``saved_tokens`` is what its subtree
    saves if each shared turn is computed once, in words. ``ends_sha256`` is the
    hash of the ids of the members that end here. No conversations: no rows.
    """
    term = [F.xxhash64("place", "a", "b"), F.xxhash64("b", "place", "a")]
    parts = [F.shiftrightunsigned(t, 32) if high else t.bitwiseAND(F.lit(0xFFFFFFFF)) for t in term for high in (0, 1)]
    hashed = turns.select("conv_id", "place", "words", *[p.alias(f"t{k}") for k, p in enumerate(parts, 1)])
    summed = running_totals(hashed, ["conv_id"], ["place"], dict(zip(SUMS, ["t1", "t2", "t3", "t4"])))
    paths = summed.select("conv_id", F.col("place").alias("depth"), "words", F.concat_ws(" ", "place", *SUMS).alias("node"),
                          F.concat_ws(" ", F.col("place") - 1, *[F.col(s) - F.col(f"t{k}") for k, s in enumerate(SUMS, 1)]).alias("parent"))
    zero = F.lit(0).cast("long")
    paths = paths.union(ids.select("conv_id", zero, zero, F.lit("0 0 0 0 0"), F.lit(None).cast("string")))

    # Whole sequences: one row for all conversations that are alike, and the ids of these.
    whole = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("end"))
    whole = computed_once(whole)
    sequences = whole.groupBy("end").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    inner = paths.filter("parent is not null").select(F.col("parent").alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighed = sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    prefixes = computed_once(paths.join(weighed, "conv_id"))

    nodes = computed_once(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("words").alias("words"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    saved = _subtree_sums(nodes, prefixes)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, ["conv_id", "depth"]).join(children, "node", "left").join(_ends(whole), "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _subtree_sums(nodes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(conv_id, depth, saved_tokens): ``saved`` of each node and all below it.

    The nodes named after one conversation are the lower end of its path. So a
    node's subtree is the rest of that path, and the whole such path of every
    other sequence that passes through the node.
    """
    upwards = running_totals(nodes.select("conv_id", "depth", (-F.col("depth")).alias("up"), "saved"), ["conv_id"], ["up"], {"below": "saved"})
    owned = upwards.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max_by("below", "up").alias("total"))
    passing = prefixes.select("conv_id", "depth", "node").join(owned, "conv_id").filter("depth < top").groupBy("node").agg(F.sum("total").alias("passing"))
    named = nodes.select("node", "conv_id", "depth").join(passing, "node", "left").drop("node")
    return named.join(upwards.select("conv_id", "depth", "below"), ["conv_id", "depth"]).select(
        "conv_id", "depth", (F.col("below") + F.coalesce("passing", F.lit(0))).alias("saved_tokens"))


def _ends(whole: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the comma-joined ids of the conversations that end at a node.

    The ids are sorted and joined in small groups all over the cluster. Only the
    finished text of a node passes through one task, piece by piece.
    """
    pieces = whole.groupBy(F.col("end").alias("node"), F.shiftright("conv_id", ID_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = digest = None
        for batch in batches:
            done = []
            for this, ids in zip(batch["node"], batch["ids"]):
                if this == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = this, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece")
    return ordered.select("node", "ids").mapInPandas(hashed, "node string, ends_sha256 string")


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of all conversations, rebuilt so that neighbours share their openings."""
    turns = computed_once(numbered_turns(spark.read.parquet(f"{folder}/conversations.parquet")))
    return prefix_tree(*with_shared_openings(turns))
