"""Approximate nearest neighbours through balanced posting lists.

Centroids fitted on a bounded sample divide the vectors into lists.  A vector near a boundary is
kept in every list whose centroid is almost as near as its own.  Centroids are found by a greedy search over
a graph of their neighbours, held in memory, and a query reads only the lists whose centroid is not
much further away than the nearest one, but always as many as hold enough vectors.  Lists are kept balanced by dealing long ones out over
several pieces, all of which are read.  Distances of candidates are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.llm.storage import stored

SAMPLE_ROWS = 20_000
#: Sampled vectors per centroid.
LIST_SAMPLE = 64
ROUNDS = 8
GRAPH_NEIGHBOURS = 24
#: Centroids per start of a search.
ENTRY_SHARE = 8
BOUNDARY_RATIO = 1.05
MOST_LISTS = 4
QUERY_RATIO = 1.6
QUERY_LISTS = 128
PIECE_ROWS = 2_000
NEAREST = 10


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(id, v) of the vectors that can be compared.

    NULL, empty and zero vectors and those with NULL or non-finite components are left out.
    """
    v = F.col(column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & fine)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1))


class CentroidGraph(NamedTuple):
    """Centroids with the spread of their lists and their links, by which each can be reached from every other.

    Searches start at ``entries``, which lie far apart, so that separate groups of centroids have their own.
    """

    centroids: np.ndarray
    spread: np.ndarray
    neighbours: list[np.ndarray]
    entries: np.ndarray

    def search(self, vector: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found and their distances, nearest first."""
        distance = lambda at: np.sqrt(((self.centroids[at] - vector) ** 2).sum(1))
        seen = set(self.entries.tolist())
        queue = list(zip(distance(self.entries).tolist(), self.entries.tolist()))
        heapq.heapify(queue)
        best = [(-d, c) for d, c in heapq.nsmallest(width, queue)]
        heapq.heapify(best)
        while queue:
            d, at = heapq.heappop(queue)
            if len(best) == width and d > -best[0][0]:
                break
            new = [c for c in self.neighbours[at].tolist() if c not in seen]
            seen.update(new)
            if new:
                for near, c in zip(distance(np.array(new)).tolist(), new):
                    if len(best) < width or near < -best[0][0]:
                        heapq.heappush(queue, (near, c))
                        (heapq.heappush if len(best) < width else heapq.heapreplace)(best, (-near, c))
        found = sorted((-d, c) for d, c in best)
        return np.array([c for _, c in found]), np.array([d for d, _ in found])


def _parts(linked: np.ndarray) -> np.ndarray:
    """The number of the connected part that each node of a symmetric matrix of links is in."""
    part = np.full(len(linked), -1)
    for start in range(len(linked)):
        if part[start] < 0:
            number, reached = part.max() + 1, np.array([start])
            while len(reached):
                part[reached] = number
                reached = np.flatnonzero(linked[reached].any(0) & (part < 0))
    return part


def _neighbours(far: np.ndarray) -> list[np.ndarray]:
    """Links of each centroid with its nearest others, both ways, and the shortest links between parts that these leave."""
    k = len(far)
    linked = np.zeros((k, k), bool)
    apart = far + np.diag(np.full(k, np.inf))
    np.put_along_axis(linked, np.argsort(apart, axis=1)[:, : min(GRAPH_NEIGHBOURS, k - 1)], True, axis=1)
    linked |= linked.T
    while (part := _parts(linked)).any():
        for number in range(part.max() + 1):
            inside, outside = np.flatnonzero(part == number), np.flatnonzero(part != number)
            a, b = divmod(far[np.ix_(inside, outside)].argmin(), len(outside))
            linked[inside[a], outside[b]] = linked[outside[b], inside[a]] = True
    return [np.flatnonzero(row) for row in linked]


def _entries(far: np.ndarray) -> np.ndarray:
    """Centroids of which each is the one furthest from those before it."""
    chosen = [0]
    nearest = far[0].copy()
    while len(chosen) < max(min(len(far), 8), len(far) // ENTRY_SHARE) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, far[chosen[-1]])
    return np.array(chosen)


def fit_graph(sample: np.ndarray) -> CentroidGraph:
    """Centroids of a sample by k-means that moves idle centroids into the largest lists, and their graph.

    Vectors that are equal up to rounding count once, so that a frequent one gets one centroid.
    """
    draw = np.random.default_rng(0)
    scale = np.abs(sample).max()
    sample = sample[np.unique(np.round(sample / scale, 3), axis=0, return_index=True)[1]]
    k = max(1, len(sample) // LIST_SAMPLE)
    centres = sample[draw.choice(len(sample), k, replace=False)].copy()
    for _ in range(ROUNDS):
        own = _squared(sample, centres).argmin(1)
        sizes = np.bincount(own, minlength=k)
        order = np.argsort(own, kind="stable")
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        filled = np.flatnonzero(sizes)
        centres[filled] = np.add.reduceat(sample[order], starts[filled], axis=0) / sizes[filled, None]
        idle, crowded = np.flatnonzero(sizes * 8 < len(sample) / k), np.argsort(-sizes)
        for at, source in zip(idle, crowded):
            centres[at] = sample[order[starts[source] + draw.integers(sizes[source])]]
    far = _squared(sample, centres)
    own = far.argmin(1)
    spread = np.sqrt(np.bincount(own, weights=far.min(1), minlength=k) / np.maximum(1, np.bincount(own, minlength=k)))
    far = _squared(centres, centres)
    return CentroidGraph(centres, spread, _neighbours(far), _entries(far))


def _assign(graph):
    """The lists of each vector: its nearest centroid's, marked as its own, and those almost as near."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = graph.value.centroids
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                rows = batch.slice(first, 4096)
                far = np.sqrt(_squared(_matrix(rows.column("v"), rows.num_rows), centroids))
                most = min(MOST_LISTS, far.shape[1])
                near = np.argpartition(far, most - 1, axis=1)[:, :most]
                far = np.take_along_axis(far, near, 1)
                row, at = np.nonzero(far <= BOUNDARY_RATIO * far.min(1)[:, None])
                yield pa.RecordBatch.from_pydict({
                    "list": pa.array(near[row, at], pa.int32()),
                    "own": pa.array(at == far.argmin(1)[row]),
                    "id": rows.column("id").take(pa.array(row)),
                    "v": rows.column("v").take(pa.array(row)),
                })

    return run


def _select_lists(graph, held: np.ndarray, nearest: int):
    """The lists that each query reads.

    The first ones are those that together hold ``nearest`` ids besides the query's; ``held`` has the ids of
    each list that no other counts.  The others are not much further away than these, or than
    the nearest list is wide, which matters for a query that sits on its centroid.
    """

    def lists_of(vector: np.ndarray) -> np.ndarray:
        width = QUERY_LISTS
        while True:
            at, far = graph.value.search(vector, width)
            last = np.searchsorted(np.cumsum(held[at]), nearest + 1)
            if last < len(at) or width >= len(held):
                break
            width *= 2
        reach = max(far[min(last, len(at) - 1)], graph.value.spread[at[0]])
        return at[far <= QUERY_RATIO * reach + 1e-12]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [lists_of(vector) for vector in _matrix(batch.column("v"), batch.num_rows)] if batch.num_rows else []
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "v": batch.column("v"), "lists": pa.array(lists, pa.list_(pa.int32()))})

    return run


def _search_piece(nearest: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            ids, vectors = rows["id"].to_numpy(), _matrix(rows["v"].combine_chunks(), rows.num_rows)
            for query, vector in zip(queries["id"].to_numpy(), _matrix(queries["v"].combine_chunks(), queries.num_rows)):
                score = np.sqrt(np.square(vectors - vector).sum(1))
                own = np.flatnonzero(ids != query)
                if len(own) > nearest:
                    limit = np.partition(score[own], nearest - 1)[nearest - 1]
                    own = own[score[own] <= limit]
                own = own[np.lexsort((ids[own], score[own]))][:nearest]
                found["query_id"].append(np.full(len(own), query))
                found["vec_id"].append(ids[own])
                found["score"].append(score[own])
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({k: pa.array(np.concatenate(found[k]) if found[k] else [], kind) for k, kind in kinds.items()})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for each query.

    Both inputs have columns ``id`` and ``v`` as :func:`usable` makes them, of one dimension.
    Scores are Euclidean distances in double precision; ties go to the smaller id, a query never finds its own id,
    and rows that repeat an id count once, with their nearest vector.  The centroids are fitted on
    ``sample_rows`` vectors; larger corpora want more of both, which keeps lists short.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("id", "v")).limit(sample_rows).select("v").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = spark.sparkContext.broadcast(fit_graph(_matrix(sample["v"].combine_chunks(), sample.num_rows)))

    kind = vectors.schema["v"].dataType.simpleString()
    postings = stored(vectors.mapInArrow(_assign(graph), f"list int, own boolean, id long, v {kind}"), "postings")
    held = np.zeros(len(graph.value.centroids), np.int64)
    for row in postings.where("own").groupBy("id").agg(F.min("list").alias("list")).groupBy("list").count().collect():  # one row per centroid
        held[row["list"]] = row["count"]
    pieces = postings.groupBy("list").agg(F.ceil(F.count("*") / PIECE_ROWS).cast("int").alias("pieces"))
    dealt = postings.join(F.broadcast(pieces), "list").withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int"))  # one row per centroid
    asked = (
        queries.mapInArrow(_select_lists(graph, held, nearest), f"id long, v {kind}, lists array<int>")
        .select("id", "v", F.explode("lists").alias("list"))
        .join(F.broadcast(pieces), "list")
        .select("id", "v", "list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    )
    found = asked.groupBy("list", "piece").cogroup(dealt.select("id", "v", "list", "piece").groupBy("list", "piece")).applyInArrow(_search_piece(nearest), "query_id long, vec_id long, score double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
