"""Near-duplicate embeddings by small-world graphs, one per shard.

Vectors of one label are dealt into shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, and the vectors of every shard of the label are
looked up in it.  A query walks the graph with a beam of best vectors found so far; a beam
that holds nothing but links is widened, as more may follow.  Some queries of each lookup
are also answered by comparing all vectors: until the audited queries miss no link, the
whole lookup is repeated with wider beams.  Every link is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.components import connected_components
from basketcast.llm.vectors import in_blocks, members, usable
from basketcast.session import materialize

SIMILARITY = 0.93
SHARD_ROWS = 8_192
NEIGHBOURS = 16
BEAM = 48
AUDITED = 64
_QUERIES_AT_ONCE = 512


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors.astype(np.float32)
        size, rng = len(vectors), np.random.default_rng(seed)
        height = (-np.log(rng.random(size)) / np.log(2 * NEIGHBOURS)).astype(int)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for level in range(int(height.max(initial=0)), -1, -1):
            nodes = np.flatnonzero(height >= level)
            self.layers.append((nodes, self._layer(nodes, rng)))

    def _layer(self, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Neighbour lists over ``nodes``; unused places hold -1.  Nodes enter in growing
        batches: each finds its neighbours in the graph so far and within its batch."""
        links = np.full((len(self.vectors), 2 * NEIGHBOURS), -1, dtype=np.int32)
        nodes, done = rng.permutation(nodes), 0
        while done < nodes.size:
            batch = nodes[done : done + min(max(done, 64), _QUERIES_AT_ONCE)]
            near = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(near, -2)
            own = np.argsort(-near, axis=1)[:, :NEIGHBOURS]
            found, score = batch[own], np.take_along_axis(near, own, axis=1)
            if done:
                start = nodes[np.minimum(np.arange(4) * done // 4, done - 1)]
                more, more_score = self._walk(self.vectors[batch], links, np.tile(start, (batch.size, 1)), 2 * NEIGHBOURS)
                found, score = np.concatenate([found, more], axis=1), np.concatenate([score, more_score], axis=1)
            best = np.argsort(-score, axis=1)[:, :NEIGHBOURS]
            found, score = np.take_along_axis(found, best, axis=1), np.take_along_axis(score, best, axis=1)
            links[batch, : found.shape[1]] = np.where(score > -2, found, -1)
            self._link_back(links, batch, found, score)
            done += batch.size
        return links

    def _link_back(self, links: np.ndarray, batch: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        """The new nodes join their neighbours' lists: in a free place, or in place of an
        earlier neighbour chosen by turns, which keeps far links alive in dense regions."""
        pairs = [(n, b) for b, row, s in zip(batch.tolist(), found.tolist(), score.tolist()) for n, x in zip(row, s) if x > -2]
        for node, new in pairs:
            row = links[node]
            free = np.flatnonzero(row < 0)
            row[free[0] if free.size else NEIGHBOURS + new % NEIGHBOURS] = new

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` nodes found from ``start``, for all queries step by step."""
        count, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True
        ids = np.full((count, beam), -1, dtype=np.int64)
        score = np.full((count, beam), -2.0, dtype=np.float32)
        opened = np.ones((count, beam), dtype=bool)
        new, at_once = start, max(2, beam // 16)
        active = np.arange(count)
        while active.size:
            new = np.sort(new, axis=1)
            fresh = ~seen[active[:, None], new] & np.c_[np.ones(len(new), bool), new[:, 1:] != new[:, :-1]]
            seen[active[:, None], new] = True
            seen[:, -1] = True
            found = np.where(fresh, np.einsum("qd,qnd->qn", queries[active], self.vectors[new]), -2).astype(np.float32)
            all_ids = np.concatenate([ids[active], new], axis=1)
            all_score = np.concatenate([score[active], found], axis=1)
            all_opened = np.concatenate([opened[active], ~fresh], axis=1)
            best = np.argsort(-all_score, axis=1, kind="stable")[:, :beam]
            line = rows[: active.size]
            ids[active], score[active], opened[active] = all_ids[line, best], all_score[line, best], all_opened[line, best]
            active = active[~opened[active].all(axis=1)]
            if active.size:
                turn = np.argsort(opened[active], axis=1, kind="stable")[:, :at_once]
                line = active[:, None]
                chosen = np.where(opened[line, turn], -1, ids[line, turn])
                opened[line, turn] = True
                new = np.where(chosen[:, :, None] < 0, -1, links[chosen]).reshape(active.size, -1)
        return ids, score

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(node, similarity) of the best vectors for each query; -1 where there is none."""
        queries = queries.astype(np.float32)
        start = np.tile(self.layers[0][0][:4], (len(queries), 1))
        for _, links in self.layers[:-1]:
            start = self._walk(queries, links, start, 4)[0]
        return self._walk(queries, self.layers[-1][1], start, beam)


def _found_links(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float, beam: int) -> list[np.ndarray]:
    """The nodes linked to each query; beams full of links are widened."""
    result: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(queries)
    waiting = np.arange(len(queries))
    while waiting.size:
        if 4 * beam >= len(exact):
            for i in waiting:
                result[i] = np.flatnonzero(exact @ queries[i] >= least)
            break
        full = []
        for first in range(0, waiting.size, max(1, _QUERIES_AT_ONCE * BEAM // beam)):
            part = waiting[first : first + max(1, _QUERIES_AT_ONCE * BEAM // beam)]
            ids, score = graph.search(queries[part], beam)
            for i, row, near in zip(part.tolist(), ids, score >= least - 1e-4):
                chosen = row[near]
                result[i] = chosen[exact[chosen] @ queries[i] >= least]
                if near.all():
                    full.append(i)
        waiting, beam = np.array(full, dtype=np.int64), 4 * beam
    return result


def audited_links(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """Links of all queries, with beams wide enough for the audited ones to miss none."""
    beam = BEAM
    audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    wanted = (queries[audited] @ exact.T >= least).sum(axis=1)
    while True:
        found = _found_links(graph, exact, queries, least, beam)
        if 4 * beam >= len(exact) or all(found[i].size >= n for i, n in zip(audited.tolist(), wanted.tolist())):
            return found
        beam *= 2


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[object, ...] = (None,)
        for batch in batches:
            for label, length, block, shard, query in zip(*(batch.column(n) for n in ("label", "length", "block", "members", "queries"))):
                key = label.as_py(), length.as_py(), block.as_py()
                if held[0] != key:
                    ids, table = members(shard)
                    exact = table / np.linalg.norm(table, axis=1, keepdims=True)
                    held = key, ids, exact, SmallWorld(exact)
                _, ids, exact, graph = held
                query_ids, table = members(query)
                links = audited_links(graph, exact, table / np.linalg.norm(table, axis=1, keepdims=True), least)
                yield _summary(ids, query_ids, links)

    return run


def _summary(ids: np.ndarray, query_ids: np.ndarray, links: list[np.ndarray]) -> pa.RecordBatch:
    """(id, n, other): the number of links of each query, and edges that connect exactly
    what the links connect, at most one for each vector."""
    group = np.arange(ids.size)
    count, other = np.zeros(query_ids.size, dtype=np.int64), query_ids.copy()
    for i, near in enumerate(links):
        count[i] = near.size - np.count_nonzero(ids[near] == query_ids[i])
        if near.size:
            other[i] = ids[near[0]]
            groups = np.unique(group[near])
            if groups.size > 1:
                group[np.isin(group, groups)] = groups[0]
    joined = np.flatnonzero(group != np.arange(ids.size))
    columns = np.r_[query_ids, ids[joined]], np.r_[count, np.zeros(joined.size, dtype=np.int64)], np.r_[other, ids[group[joined]]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "n", "other"])


def embedding_components(vectors: DataFrame, least: float = SIMILARITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links and component of every row of (vec_id, embedding, label).

    Only vectors of equal label and length are compared.  Vectors that can't be compared,
    and those without a label, have no links and are their own component.  Repeated rows
    count as vectors of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.monotonically_increasing_id().alias("id"), "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    rows = materialize(rows, spark, "vectors")
    compared = rows.where(F.col("label").isNotNull() & usable("vector")).withColumn("length", F.size("vector"))
    shards = materialize(in_blocks(compared.select("id", "vector", "label", "length"), ["label", "length"], shard_rows), spark, "shards")
    # Queries travel to every shard of their label; a shard stays in one place, and as the
    # join sorts by shard, its graph is built once for all of them.
    keys = ["label", "length", "block"]
    places = shards.groupBy("label", "length").agg(F.collect_list("block").alias("blocks"))
    queries = shards.select("label", "length", F.col("members").alias("queries")).join(places, ["label", "length"])
    queries = queries.select("label", "length", F.explode("blocks").alias("block"), "queries")
    pairs = shards.hint("merge").join(queries, keys).select(*keys, "members", "queries")
    found = pairs.mapInArrow(_compare(least), "id long, n long, other long")
    found = materialize(found, spark, "vector_links")
    roots = connected_components(found.select("id", "other"))
    counts = found.groupBy(F.col("id").alias("_id")).agg(F.sum("n").alias("n_links"))
    whole = rows.drop("vector").join(counts, F.col("id") == F.col("_id"), "left").drop("_id")
    whole = whole.join(roots.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
    whole = whole.withColumn("_root", F.coalesce("component", "id"))
    least_id = whole.groupBy(F.col("_root").alias("_of")).agg(F.min("vec_id").alias("component_id"))
    joined = whole.join(least_id, F.col("_root") == F.col("_of"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", kept.alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return embedding_components(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
