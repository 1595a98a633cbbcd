"""Approximate nearest neighbours by inner product.

The vectors are dealt out in shards. Each shard builds a hierarchical navigable
small-world graph, kept as one flat array of neighbours for each level, and
answers every query; the answers of all shards are merged.

A further component gives all vectors of a shard the same length, so that the
largest inner product is also the nearest direction, and the graph finds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.llm.blocks import runs
from kilowatt.llm.vectors import as_matrix, usable_vectors

#: Vectors of a shard, at most about so many; a table has at least a shard for each core.
SHARD_ROWS = 100_000
#: Queries that a shard answers at a time.
QUERY_ROWS = 20_000


class SmallWorld:
    """A hierarchical navigable small-world graph over the rows of ``x``, which have equal lengths.

    Rows are in order of their level, highest first, so that each level covers
    the first rows; ``levels`` has a (rows, links) array of neighbours for each,
    padded with -1.
    """

    def __init__(self, x: np.ndarray, links: int = 24, beam: int = 64):
        self.x, self.links, self.beam = x.astype(np.float32), links, beam
        sizes = [len(x)]
        while sizes[-1] > 8 * links:
            sizes.append(sizes[-1] // links)
        self.levels: list[np.ndarray] = []
        for size in reversed(sizes):
            self._build(size)

    def _build(self, size: int) -> None:
        """Add the level below: nodes join in batches, linking with what the graph so far and their batch have near."""
        graph = np.full((size, self.links), -1, np.int32)
        start = 0
        while start < size:
            end = min(size, max(2 * start, 4 * self.links), start + 512)
            new = np.arange(start, end)
            own = self.x[new] @ self.x[new].T
            np.fill_diagonal(own, -np.inf)
            within = np.argsort(-own, axis=1)[:, : 2 * self.links].astype(np.int32) + start
            if start:
                entry = self._entry(self.x[new])
                entry[entry >= start] = 0  # not yet in this level
                found = self._search(self.x[new], graph, start, entry, self.beam)[0]
                within = np.hstack([found, within[:, : self.links]])
            graph[new] = self._diverse(new, within)
            self._link_back(graph, new)
            start = end
        self.levels.append(graph)

    def _link_back(self, graph: np.ndarray, new: np.ndarray) -> None:
        source = np.repeat(new, self.links)
        target = graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        incoming = np.full((len(nodes), min(counts.max(initial=0), 2 * self.links)), -1, np.int32)
        fits = place < incoming.shape[1]
        incoming[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), 512):
            part = nodes[at : at + 512]
            graph[part] = self._diverse(part, np.hstack([graph[part], incoming[at : at + 512]]))

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Of each node's candidates, nearest first, those that are nearer to it than to any chosen before.

        Remaining places go to the nearest of the others.
        """
        candidates = np.sort(candidates, axis=1)
        repeated = np.zeros(candidates.shape, bool)
        repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
        bad = repeated | (candidates < 0) | (candidates == nodes[:, None])
        vectors = self.x[candidates]
        near = np.where(bad, -np.inf, np.einsum("nd,ncd->nc", self.x[nodes], vectors))
        order = np.argsort(-near, axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        candidates = np.take_along_axis(candidates, order, 1)
        vectors = self.x[candidates]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            closest = np.where(chosen, between[:, c], -np.inf).max(axis=1)
            chosen[:, c] = (near[:, c] > closest) & (near[:, c] > -np.inf)
        rank = np.argsort(np.where(near == -np.inf, 2, ~chosen), axis=1, kind="stable")[:, : self.links]
        kept = np.where(np.take_along_axis(near, rank, 1) == -np.inf, -1, np.take_along_axis(candidates, rank, 1))
        return np.pad(kept, ((0, 0), (0, self.links - kept.shape[1])), constant_values=-1)

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        """A node near each query, from the levels built so far."""
        entry = np.zeros(len(queries), np.int32)
        for graph in self.levels:
            entry = self._search(queries, graph, len(graph), entry, 4)[0][:, 0]
        return entry

    def _search(self, queries: np.ndarray, graph: np.ndarray, size: int, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Beam search of all queries side by side: nodes and inner products, nearest first, padded with -1."""
        rows = np.arange(len(queries))
        nodes = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        nodes[:, 0], near[:, 0] = entry, np.einsum("nd,nd->n", queries, self.x[entry])
        spread = near == -np.inf  # nodes whose neighbours have been looked at, and padding
        seen = np.zeros((len(queries), size), bool)
        seen[rows, entry] = True
        active = rows
        while len(active):
            step = np.argsort(spread[active], axis=1, kind="stable")[:, :2]  # the two nearest that are still to spread
            use = ~np.take_along_axis(spread[active], step, 1)
            spread[active[:, None], step] = True
            fresh = np.where(use[:, :, None], graph[np.take_along_axis(nodes[active], step, 1)], -1).reshape(len(active), -1)
            ok = (fresh >= 0) & ~seen[active[:, None], fresh]
            seen[active[:, None], np.where(ok, fresh, nodes[active, :1])] = True
            score = np.where(ok, np.einsum("nd,ncd->nc", queries[active], self.x[fresh]), -np.inf)
            # A node that both lists have comes twice; the later one goes.
            half = fresh.shape[1] // 2
            score[:, half:][(fresh[:, half:, None] == fresh[:, None, :half]).any(axis=2)] = -np.inf
            all_near = np.hstack([near[active], score])
            order = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[active] = np.take_along_axis(all_near, order, 1)
            nodes[active] = np.take_along_axis(np.hstack([nodes[active], fresh]), order, 1)
            spread[active] = np.take_along_axis(np.hstack([spread[active], np.zeros_like(ok)]), order, 1) | (near[active] == -np.inf)
            active = active[~spread[active].all(axis=1)]
        return np.where(near == -np.inf, -1, nodes), near

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """The nearest nodes found of each query, nearest first, padded with -1."""
        queries = queries.astype(np.float32)
        graph = self.levels.pop()
        entry = self._entry(queries)
        self.levels.append(graph)
        return self._search(queries, graph, len(graph), entry, beam)[0]


def _shard_index(run: pa.Table, neighbours: int):
    """The shard's distinct vectors with up to ``neighbours`` + 1 smallest ids of each, and their graph."""
    ids, vectors = run.column("vec_id").to_numpy(), as_matrix(run.column("vector"))
    order = np.lexsort((ids, *vectors.T))
    ids, vectors = ids[order], vectors[order]
    starts = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
    mixed = np.random.default_rng(2).permutation(len(starts))  # the first rows make the upper levels
    ends = np.concatenate([starts[1:], [len(ids)]])
    copies = [ids[a : min(b, a + neighbours + 1)] for a, b in zip(starts[mixed], ends[mixed], strict=True)]
    x = vectors[starts[mixed]]
    squares = (x * x).sum(axis=1)
    return copies, x, SmallWorld(np.hstack([x, np.sqrt(squares.max() - squares)[:, None]]))


def _answer(neighbours: int, beam: int):
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, copies, x, graph = None, [], None, None
        for run in runs(batches, "part"):
            part = run.column("part")[0].as_py()
            if part & 0xFFFFFFFF == 0:
                shard, (copies, x, graph) = part >> 32, _shard_index(run, neighbours)
                continue
            if shard != part >> 32:
                continue  # a shard without vectors
            asked, queries = run.column("vec_id").to_numpy(), as_matrix(run.column("vector"))
            for start in range(0, len(asked), 256):
                some = queries[start : start + 256]
                found = graph.search(np.hstack([some, np.zeros((len(some), 1))]), beam)
                scores = np.einsum("nd,ncd->nc", some, x[found])
                out = []
                for query, nodes, row in zip(asked[start : start + 256].tolist(), found.tolist(), scores.tolist(), strict=True):
                    near = [(-s, i) for n, s in zip(nodes, row, strict=True) if n >= 0 for i in copies[n].tolist() if i != query]
                    out += [(query, i, -s) for s, i in sorted(near)[:neighbours]]
                if out:
                    columns = zip(*out, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return answer


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    neighbours: int = 20,
    beam: int = 96,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``neighbours`` nearest vectors found of each query, nearest first.

    Queries are the rows for which ``is_query``, a condition on vec_id, holds;
    candidates are all rows but the query's own. The score is the inner product
    of the original vectors in double precision, and ties go to the smaller id.
    Vectors that are null, zero or hold null or non-finite components take no
    part. All usable vectors must have the same length.
    """
    vectors = usable_vectors(embeddings, id_col, vector_col)
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(embeddings.sparkSession.sparkContext.defaultParallelism, -(-rows // SHARD_ROWS))
    chunks = max(1, -(-queries // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long")
    chunk = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(chunks)) + 1
    asked = vectors.where(is_query).select("vec_id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), chunk.alias("chunk"))
    both = vectors.select("vec_id", "vector", shard.alias("shard"), F.lit(0).alias("chunk")).unionByName(asked)
    found = (
        both.select("vec_id", "vector", "shard", (F.col("shard").cast("long") * (1 << 32) + F.col("chunk")).alias("part"))
        .repartition(shards, "shard")
        .sortWithinPartitions("part")
        .select("vec_id", "vector", "part")
        .mapInArrow(_answer(neighbours, beam), "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
