"""Approximate nearest vectors by cosine, from a pruned proximity graph for each shard.

Vectors are dealt into shards. In each, a graph is built by inserting vectors in
growing batches: a greedy search from the entry proposes neighbours, and pruning
drops one if a kept neighbour is much closer to it than the new vector is, so
that edges point in different directions. A query walks every shard's graph with
a beam and the best of all shards are kept.

Equal vectors are one node with the few smallest ids that an answer can name,
so a vector copied a million times neither fills a shard nor hides others.
Vectors of one direction but different lengths share a place in their shard's
graph, since edges among them would lead nowhere else; all of them are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import Workspace, quoted

#: Vectors in a shard; edges of a node; width of the beam; how much closer a kept neighbour must be.
SHARD_ROWS = 20_000
DEGREE = 32
BEAM = 64
RELAX = 1.2
_BATCH = 256
#: Unit vectors whose projections lie this close together on all of so many lines have one direction.
_SAME, _LINES = 1e-5, 8


class Graph:
    """A proximity graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relax: float = RELAX):
        self.vectors = vectors.astype(np.float32)
        self.degree, self.beam, self.relax = degree, beam, relax
        count = len(vectors)
        self.edges = np.full((count, degree), -1, np.int32)
        self.entry = int(np.argmax(self.vectors @ self.vectors.mean(axis=0))) if count else 0
        order = np.random.default_rng(0).permutation(count)
        order = np.concatenate([[self.entry], order[order != self.entry]]).astype(np.int64) if count else order
        done = 1
        while done < count:
            batch = order[done : done + min(done, _BATCH)]
            found, _ = self.search(self.vectors[batch], beam)
            # Vectors of one batch do not see each other in the search.
            peers = np.broadcast_to(batch, (len(batch), len(batch)))
            near = np.argsort(-(self.vectors[batch] @ self.vectors[batch].T), axis=1)[:, : degree // 2 + 1]
            self.edges[batch] = self._prune(batch, np.concatenate([found, np.take_along_axis(peers, near, 1)], axis=1))
            self._link_back(batch)
            done += len(batch)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``degree`` of each row's candidates, nearest first, none much nearer to a kept one than to the node."""
        candidates = np.sort(candidates, axis=1)
        twice = np.zeros(candidates.shape, bool)
        twice[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
        alive = (candidates >= 0) & (candidates != nodes[:, None]) & ~twice
        points = self.vectors[candidates]
        far = np.where(alive, 2 - 2 * np.einsum("bcd,bd->bc", points, self.vectors[nodes]), np.inf)
        kept, rows = np.full((len(nodes), self.degree), -1, np.int32), np.arange(len(nodes))
        for slot in range(self.degree):
            best = far.argmin(axis=1)
            some = np.isfinite(far[rows, best])
            if not some.any():
                break
            kept[some, slot] = candidates[rows, best][some]
            between = 2 - 2 * np.einsum("bcd,bd->bc", points, points[rows, best])
            far[self.relax * between <= far] = np.inf
            far[rows, best] = np.inf
        return kept

    def _link_back(self, nodes: np.ndarray) -> None:
        """Give the neighbours of ``nodes`` an edge back, and prune those with too many."""
        to, source = self.edges[nodes].ravel(), np.repeat(nodes, self.degree)
        to, source = to[to >= 0], source[to >= 0]
        order = np.argsort(to, kind="stable")
        to, source = to[order], source[order]
        targets, first, sizes = np.unique(to, return_index=True, return_counts=True)
        for start in range(0, len(targets), _BATCH):
            part = slice(start, start + _BATCH)
            new = np.full((len(targets[part]), sizes[part].max()), -1, np.int64)
            for i, (at, size) in enumerate(zip(first[part], sizes[part], strict=True)):
                new[i, :size] = source[at : at + size]
            joined = np.concatenate([self.edges[targets[part]], new], axis=1)
            self.edges[targets[part]] = self._prune(targets[part].astype(np.int64), joined)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes met by a greedy walk for each query, and their cosines; -1 where there are fewer."""
        queries = queries.astype(np.float32)
        count, rows = len(queries), np.arange(len(queries))[:, None]
        nodes = np.full((count, beam), -1, np.int64)
        near = np.full((count, beam), -np.inf, np.float32)
        open_ = np.zeros((count, beam), bool)
        seen = np.zeros((count, len(self.vectors)), bool)
        nodes[:, 0], open_[:, 0], seen[:, self.entry] = self.entry, True, True
        near[:, 0] = queries @ self.vectors[self.entry]
        active = np.arange(count)
        while len(active):
            at = np.where(open_[active], near[active], -np.inf).argmax(axis=1)
            open_[active, at] = False
            new = self.edges[nodes[active, at]].astype(np.int64)
            fresh = (new >= 0) & ~seen[active[:, None], new]
            seen[active[:, None], np.where(new >= 0, new, self.entry)] = True
            cosines = np.where(fresh, np.einsum("bcd,bd->bc", self.vectors[new], queries[active]), -np.inf)
            all_nodes = np.concatenate([nodes[active], np.where(fresh, new, -1)], axis=1)
            all_near = np.concatenate([near[active], cosines.astype(np.float32)], axis=1)
            all_open = np.concatenate([open_[active], fresh], axis=1)
            top = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            nodes[active], near[active], open_[active] = (
                np.take_along_axis(x, top, 1) for x in (all_nodes, all_near, all_open)
            )
            active = active[open_[active].any(axis=1)]
        order = np.argsort(-near, axis=1)
        return nodes[rows, order], near[rows, order]


class Directions:
    """Unit vectors grouped by direction, up to the rounding of their components."""

    def __init__(self, vectors: np.ndarray):
        group = np.zeros(len(vectors), np.int64)
        lines = np.random.default_rng(0).normal(size=(_LINES, vectors.shape[1]))
        for place in lines @ vectors.T:
            # Cut where there is a gap, so that rounding never parts two neighbours.
            order = np.lexsort((place, group))
            cuts = (np.diff(group[order]) != 0) | (np.diff(place[order]) > _SAME)
            group[order] = np.concatenate([[0], np.cumsum(cuts)])
        self.order = np.argsort(group, kind="stable")
        self.start = np.searchsorted(group[self.order], np.arange(group.max() + 2))
        #: One vector of each group.
        self.first = self.order[self.start[:-1]]

    def members(self, groups: np.ndarray) -> np.ndarray:
        """The vectors of some groups."""
        sizes = self.start[groups + 1] - self.start[groups]
        return self.order[np.repeat(self.start[groups] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _best(ids: list[list[int]], scores: np.ndarray, name: int, k: int) -> list[tuple[int, float]]:
    """The ``k`` ids other than ``name`` with the highest scores; each id has that of its nearest vector."""
    best: dict[int, float] = {}
    least = -np.inf
    for at in np.argsort(-scores):
        score = float(scores[at])
        if score < least:
            break
        for i in ids[at]:
            if i != name:
                best.setdefault(i, score)
        if len(best) >= k:
            least = score
    return sorted(best.items(), key=lambda found: (-found[1], found[0]))[:k]


def _search_shards(k: int, beam: int):
    """Build the graph of each shard in a sorted partition and search it for the queries that follow."""

    def unit(rows: list) -> np.ndarray:
        vectors = np.array(rows, np.float64)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, vectors, ids, graph = None, [], [], None
        for batch in batches:
            for row_shard, part in _runs(batch, "shard"):
                if row_shard != shard:
                    shard, vectors, ids, graph = row_shard, [], [], None
                is_query = np.array(part.column("is_query").to_pylist(), bool)
                members = part.filter(pa.array(~is_query))
                vectors += members.column("vector").to_pylist()
                ids += members.column("ids").to_pylist()
                asked = part.filter(pa.array(is_query))
                if not asked.num_rows or not vectors:
                    continue
                if graph is None:
                    exact = unit(vectors)
                    directions = Directions(exact)
                    graph = Graph(exact[directions.first], beam=beam)
                for start in range(0, asked.num_rows, _BATCH):
                    some = asked.slice(start, _BATCH)
                    names = [group[0] for group in some.column("ids").to_pylist()]
                    wanted = unit(some.column("vector").to_pylist())
                    found, _ = graph.search(wanted, beam)
                    answers = []
                    for name, query, groups in zip(names, wanted, found, strict=True):
                        nodes = directions.members(groups[groups >= 0])
                        best = _best([ids[n] for n in nodes], exact[nodes] @ query, name, k)
                        answers += [(name, i, score) for i, score in best]
                    if answers:
                        columns = zip(*answers, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                            names=["query_id", "vec_id", "score"],
                        )

    return run


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The parts of a batch with one value of ``column``."""
    values = batch.column(column).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield int(values[start]), batch.slice(start, end - start)


def nearest_vectors(
    vectors: DataFrame,
    is_query,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 5,
    beam: int = BEAM,
    shard_rows: int = SHARD_ROWS,
    least_shards: int = 8,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row where ``is_query``: query_id, rank, vec_id, score.

    ``score`` is the cosine in double precision; equal scores are ordered by
    id. Null vectors, zero vectors and those with a null or non-finite
    component or a null id take no part. Ids are integers; vectors have one
    length. Repeated rows count once, and an id with several vectors is found
    by the nearest of them. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "nearest")
    value = F.col(quoted(vector_col)).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = work.stage(
        vectors.where(F.col(quoted(id_col)).isNotNull() & finite & F.exists(value, lambda x: x != 0)).select(
            F.col(quoted(id_col)).cast("long").alias("id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
        ),
        "vectors",
    )
    # One more than k, since a query is no answer to itself. The limit holds before the shuffle, too.
    same = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = work.stage(
        rows.select("vector", "id")
        .distinct()
        .withColumn("copy", same)
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "nodes",
    )
    shards = max(least_shards, -(-nodes.count() // shard_rows))
    members = nodes.select(
        F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "ids", "vector"
    )
    queries = rows.where("asked").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), F.array("id").alias("ids"), "vector"
    )
    found = (
        members.unionByName(queries)
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(_search_shards(k, beam), "query_id long, vec_id long, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
