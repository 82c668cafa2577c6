"""Near-duplicate vectors, found with a pruned neighbour graph.

The vectors are dealt to overlapping shards around centres. Each shard builds a graph:
every vector gets near neighbours that are robustly pruned, so that they lie in
different directions (Subramanya et al., 2019), and a few far ones. The lists that a
vector gets in its shards are united. A search goes greedily from a shard's medoids
towards each vector and, once within range, expands everything in range. Links are
verified in double precision. Their recall is audited against all vectors for a sample
of queries, and the shards overlap more until it suffices. Where links are too rare for
that, they overlap more until hardly any vector gets its first link by it.

No list of pairs leaves a task: a shard reports how many links each vector has and the
smallest vector that it reaches there, so the output grows with the vectors even where
thousands are alike. Equal vectors are one vector with a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm.components import connected_components
from haulwise.session import computed_once

#: Vectors that the centres are fitted on, at most (in expectation).
CENTRE_SAMPLE = 20_000
SHARD_ROWS = 2000
NEAR, FAR, DEGREE, BEAM, MEDOIDS = 48, 16, 24, 8, 8
RECALL = 0.95
#: Queries that an audit begins with, those that should have links, and the most that are drawn for it (in expectation).
AUDITED, AUDITED_LINKED, AUDITED_MOST = 500, 100, 8000
SLACK = 1e-5


def _unit(vectors: Iterable, kind: type = np.float64) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(kind)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors (spherical k-means); centres that lose all vectors stay."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:count]].copy()
    for _ in range(rounds if count > 1 else 0):
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def build_graph(vectors: np.ndarray, alpha: float = 1.2) -> tuple[np.ndarray, np.ndarray]:
    """Edges (from, to) of a graph of unit vectors, sorted and without repeats.

    Each vector is joined with up to ``DEGREE`` near ones, in both directions, and
    leads to some far ones. A near candidate is dropped when a neighbour already taken
    is nearer to it, by the factor ``alpha``, than the vector itself is.
    """
    n, random = len(vectors), np.random.default_rng(1)
    near, graph = min(NEAR, n - 1), np.full((n, DEGREE), -1)
    if near < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, n, 256):
        own = np.arange(start, min(start + 256, n))
        rows = np.arange(len(own))
        alike = vectors[own] @ vectors.T
        alike[rows, own] = -np.inf
        nearest = np.argpartition(-alike, near - 1, axis=1)[:, :near]
        nearest = np.take_along_axis(nearest, np.argsort(-np.take_along_axis(alike, nearest, 1), axis=1), 1)
        away = 1 - np.take_along_axis(alike, nearest, 1)
        between = 1 - np.einsum("pid,pjd->pij", vectors[nearest], vectors[nearest])
        left, taken = np.ones(nearest.shape, bool), np.zeros(len(own), int)
        for k in range(near):
            takes = left[:, k] & (taken < DEGREE)
            graph[own[takes], taken[takes]] = nearest[takes, k]
            taken += takes
            left &= ~(takes[:, None] & (alpha * between[:, k] <= away))
    a, place = np.nonzero(graph >= 0)
    b, far = graph[a, place], random.integers(0, n, (n, FAR))
    edges = np.concatenate([a * n + b, b * n + a, (np.arange(n)[:, None] * n + far).ravel()])
    return np.divmod(np.unique(edges), n)


def search_range(vectors: np.ndarray, first: np.ndarray, neighbours: np.ndarray, starts: np.ndarray, queries: np.ndarray,
                 least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) numbers of the vectors found with a cosine of about ``least`` or more.

    Node ``k`` leads to ``neighbours[first[k]:first[k + 1]]``.
    """
    n, sought = len(vectors), vectors[queries]
    alike = np.full((len(queries), n), -9.0, np.float32)
    alike[:, starts] = sought @ vectors[starts].T
    expanded = np.zeros(alike.shape, bool)

    def expand(rows: np.ndarray, nodes: np.ndarray) -> None:
        expanded[rows, nodes] = True
        for part in range(0, len(rows), 4096):
            begin, end = (first[nodes[part:part + 4096] + k] for k in (0, 1))
            degree = end - begin
            places = np.arange(degree.sum()) + np.repeat(begin - np.cumsum(degree) + degree, degree)
            pairs = np.repeat(rows[part:part + 4096], degree) * n + neighbours[places]
            pairs = np.unique(pairs[alike.ravel()[pairs] < -8])
            row, node = np.divmod(pairs, n)
            alike[row, node] = np.einsum("ij,ij->i", sought[row], vectors[node])

    beam = min(BEAM, n)
    while True:
        best = np.argpartition(-alike, beam - 1, axis=1)[:, :beam]
        rows, places = np.nonzero(~np.take_along_axis(expanded, best, 1) & (np.take_along_axis(alike, best, 1) > -8))
        if not len(rows):
            break
        expand(rows, best[rows, places])
    while True:
        rows, nodes = np.nonzero((alike >= least) & ~expanded)
        if not len(rows):
            return np.nonzero(alike >= least)
        expand(rows, nodes)


def _medoids(vectors: np.ndarray) -> np.ndarray:
    """The vector nearest to the mean, then those farthest from all taken before."""
    found = [int((vectors @ vectors.mean(0)).argmax())]
    nearest = vectors @ vectors[found[0]]
    while len(found) < min(MEDOIDS, len(vectors)):
        found.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[found[-1]])
    return np.unique(found)


def _search_shard(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of a shard's vectors: id, n_links, n_near (without copies), root (the smallest id reached within the shard)."""
    rows = rows.sort_values("id", ignore_index=True)
    exact, ids, copies = _unit(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
    vectors, shard = exact.astype(np.float32), rows["shard"][0]
    shards = np.array(rows["shards"].tolist())
    neighbours = np.concatenate(rows["neighbours"].tolist())
    places = np.searchsorted(ids, neighbours).clip(max=len(ids) - 1)
    here = ids[places] == neighbours  # others are searched in the shards that hold them
    owners = np.repeat(np.arange(len(ids)), rows["neighbours"].map(len))[here]
    first, neighbours = np.searchsorted(owners, np.arange(len(ids) + 1)), places[here]
    starts, root = _medoids(vectors), np.arange(len(rows))
    links, near = np.zeros((2, len(rows)), np.int64)
    for start in range(0, len(rows), 256):
        queries = np.arange(start, min(start + 256, len(rows)))
        q, v = search_range(vectors, first, neighbours, starts, queries, least - SLACK)
        q = queries[q]
        for part in range(0, len(q), 65536):
            a, b = q[part:part + 65536], v[part:part + 65536]
            linked = (np.einsum("ij,ij->i", exact[a], exact[b]) >= least) & (a != b)
            a, b = a[linked], b[linked]
            np.minimum.at(root, a, b)
            # A pair that several shards hold counts in the first of them.
            common = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(2), shards[a], np.iinfo(np.int64).max)
            counts = common.min(1, initial=np.iinfo(np.int64).max) == shard
            np.add.at(links, a[counts], copies[b[counts]])
            np.add.at(near, a[counts], 1)
    return pd.DataFrame({"id": ids, "n_links": links, "n_near": near, "root": ids[root]})


def _in_shards(vectors: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """A row per vector and shard, for the ``overlap`` shards with the nearest centres."""
    def nearest(values: pd.Series) -> pd.Series:
        alike = _unit(values) @ centres.T
        return pd.Series(list(np.argpartition(-alike, overlap - 1, axis=1)[:, :overlap].astype(np.int64)))

    placed = vectors.withColumn("shards", F.pandas_udf(nearest, "array<long>")("vector"))
    return placed.withColumn("shard", F.explode("shards"))


def link_vectors(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float) -> DataFrame:
    """(id, n_links, n_near, root) per row of ``vectors`` (id, vector, copies) and shard."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        ids, (owners, neighbours) = rows["id"].to_numpy(), build_graph(_unit(rows["vector"], np.float32))
        return pd.DataFrame({"id": ids, "neighbours": np.split(ids[neighbours], np.searchsorted(owners, np.arange(1, len(ids))))})

    members = _in_shards(vectors, centres, overlap)
    lists = members.select("shard", "id", "vector").groupBy("shard").applyInPandas(build, "id long, neighbours array<long>")
    graph = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
    return members.join(graph, "id").groupBy("shard").applyInPandas(
        lambda rows: _search_shard(rows, least), "id long, n_links long, n_near long, root long")


def count_links(vectors: DataFrame, queries: DataFrame, least: float) -> dict[int, int]:
    """How many other ``vectors`` each query is linked with, by comparing all. ``queries`` is small."""
    rows = queries.select("id", "vector").toPandas()
    if rows.empty:
        return {}
    ids, sought = rows["id"].to_numpy(), _unit(rows["vector"])

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(ids), np.int64)
        for batch in batches:
            size = max(1, 2_000_000 // max(1, len(ids)))
            for part in (batch.iloc[start:start + size] for start in range(0, len(batch), size)):
                linked = sought @ _unit(part["vector"]).T >= least
                found += (linked & (ids[:, None] != part["id"].to_numpy())).sum(1)
        yield pd.DataFrame({"id": ids, "n": found})

    counted = vectors.select("id", "vector").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {r["id"]: r["n"] for r in counted.collect()}


def near_vectors(rows: DataFrame, least: float = 0.95, id_column: str = "vec_id", vector: str = "embedding",
                 recall: float = RECALL) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``rows``.

    Two vectors are linked when their cosine is at least ``least``. ``n_links``
    counts the others that a vector is linked with, ``component_id`` is the smallest
    id that it reaches over links, itself included, and ``kept`` marks the row that
    gives the component its name. Vectors that are null, zero, or hold a null or a
    number that is not finite are linked with nothing. Ids are unique integers; all
    usable vectors have the same length. An empty table gives no rows.
    """
    squares = F.aggregate(F.col("vector"), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    narrow = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    usable = narrow.filter(squares.isNotNull() & ~F.isnan(squares) & (squares > 0) & (squares < float("inf")))
    same = computed_once(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    n = same.count()
    linked = _audited_links(same, n, least, recall) if n else same.selectExpr("id", "0L as n_links", "id as root")
    groups = connected_components(linked, "id", "root").withColumnRenamed("node", "id")
    links = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    found = same.join(links, "id").join(groups, "id", "left").select(
        "vector", (F.col("n_links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return narrow.join(found, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def _audited_links(vectors: DataFrame, n: int, least: float, recall: float) -> DataFrame:
    """Links of shards that overlap enough for an audited ``recall``."""
    sample = _unit(vectors.select("vector").sample(min(1.0, CENTRE_SAMPLE / n), seed=1).toPandas()["vector"])
    centres = fit_centres(sample, max(1, min(len(sample), round(n / SHARD_ROWS)))) if len(sample) else np.ones((1, 1))
    true = _audit_queries(vectors, n, least)
    overlap, linked_before = min(2, len(centres)), None
    while True:
        linked = computed_once(link_vectors(vectors, centres, overlap, least))
        if overlap == len(centres):
            return linked
        if len(true) >= AUDITED_LINKED:
            found = linked.filter(F.col("id").isin(list(true))).groupBy("id").agg(F.sum("n_near").alias("n")).collect()
            enough = np.sum([r["n"] / true[r["id"]] for r in found]) >= recall * len(true)
        else:
            with_links = linked.filter("n_near > 0").select("id").distinct().count()
            enough = linked_before is not None and linked_before >= recall * with_links
            linked_before = with_links
        if enough:
            return linked
        overlap = min(2 * overlap, len(centres))


def _audit_queries(vectors: DataFrame, n: int, least: float) -> dict[int, int]:
    """Random vectors that are linked with others, and with how many; few or none if links are rare."""
    drawn = AUDITED
    while True:
        queries = computed_once(vectors.sample(min(1.0, drawn / n), seed=2))
        true = {key: count for key, count in count_links(vectors, queries, least).items() if count}
        if len(true) >= AUDITED_LINKED or drawn >= min(n, AUDITED_MOST):
            return true
        drawn = min(4 * drawn, AUDITED_MOST)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: vec_id, n_links, component_id, kept."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least=0.95)
