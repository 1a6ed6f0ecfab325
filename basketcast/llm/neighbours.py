"""Approximate nearest neighbours with learned partitions.

On a bounded sample, a graph joins each vector to its nearest ones; the graph is cut into
parts of equal size with few edges between them, and a small neural classifier learns
which part a vector belongs to.  The classifier then deals all vectors into parts and
sends each query to its most probable ones, where it is compared with every vector.  How
many parts a query visits is decided on the sample: as many as the wanted recall takes.
It visits more where those hold too few vectors for a full answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.vectors import in_blocks, members, usable
from basketcast.session import materialize

#: Most vectors that the partition is learned from.
SAMPLE_ROWS = 4_096
#: Fewest and most parts; between them a part has about so many vectors.
PARTS, MOST_PARTS = 16, 256
PART_ROWS = 100_000
RECALL = 0.97
NEAREST = 10
BLOCK_ROWS = 4_096
HIDDEN = 64


@dataclass(frozen=True)
class Router:
    """Probability of each part for a vector, and how many parts a query visits."""

    center: np.ndarray
    scale: float
    weights: tuple[np.ndarray, ...]
    visits: int

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.maximum((vectors - self.center) / self.scale @ first + first_bias, 0) @ second + second_bias


def nearest_rows(vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest other rows of each row, nearest first."""
    lengths = (vectors**2).sum(axis=1)
    distance = lengths[:, None] + lengths - 2 * vectors @ vectors.T
    np.fill_diagonal(distance, np.inf)
    return np.argsort(distance, axis=1, kind="stable")[:, :count]


def balanced_parts(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """A part for every node of a neighbour graph: halves of equal size, cut again and
    again along the slowest wave over the graph, which crosses few edges."""
    part = np.zeros(len(near), dtype=int)
    for _ in range(parts.bit_length() - 1):
        new = part.copy()
        for p in range(part.max() + 1):
            nodes = np.flatnonzero(part == p)
            inside = (part[near[nodes]] == p).astype(float)
            place = np.zeros(len(near), dtype=int)
            place[nodes] = np.arange(nodes.size)
            wave = rng.normal(size=nodes.size)
            for _ in range(60):
                there = inside * wave[place[near[nodes]]]
                back = np.bincount(place[near[nodes]].ravel(), (inside * wave[:, None]).ravel(), nodes.size)
                wave = wave + (there.sum(axis=1) + back) / near.shape[1]
                wave -= wave.mean()
                wave /= np.abs(wave).max() or 1.0
            new[nodes] = 2 * p
            new[nodes[np.argsort(wave, kind="stable")[nodes.size // 2 :]]] = 2 * p + 1
        part = new
    return part


def train_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL, seed: int = 5) -> Router:
    """Learns parts and classifier from sample vectors, and audits how many to visit."""
    rng = np.random.default_rng(seed)
    center, scale = vectors.mean(axis=0), float(vectors.std()) or 1.0
    count, size = len(vectors), vectors.shape[1]
    while parts > 1 and count < 8 * parts:
        parts //= 2
    near = nearest_rows(vectors, min(NEAREST, count - 1))
    part = balanced_parts(near, parts, rng) if near.size else np.zeros(count, dtype=int)
    weights = [rng.normal(0, (2 / size) ** 0.5, (size, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, parts)), np.zeros(parts)]
    speed = [np.zeros_like(w) for w in weights]
    inputs = (vectors - center) / scale
    for epoch in range(40):
        for rows in np.array_split(rng.permutation(count), max(1, count // 64)):
            x = inputs[rows]
            hidden = np.maximum(x @ weights[0] + weights[1], 0)
            chance = hidden @ weights[2] + weights[3]
            chance = np.exp(chance - chance.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - np.eye(parts)[part[rows]]) / rows.size
            inner = (error @ weights[2].T) * (hidden > 0)
            for w, v, gradient in zip(weights, speed, (x.T @ inner, inner.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                v *= 0.9
                v -= 0.02 * (1 - epoch / 40) * (gradient + 1e-3 * w)
                w += v
    order = np.argsort(-Router(center, scale, tuple(weights), 1).scores(vectors), axis=1, kind="stable")
    rank_of = np.argsort(order, axis=1)
    visited = rank_of[np.arange(count)[:, None], order[:, 0][near]] if near.size else np.zeros((1, 1))
    visits = next((m for m in range(1, parts + 1) if (visited < m).mean() >= recall), parts)
    return Router(center, scale, tuple(weights), visits)


def _with_parts(rows: DataFrame, router: Router, visits: int, sizes: np.ndarray | None = None, least: int = 0) -> DataFrame:
    """``rows`` once for each of their ``visits`` most probable parts, and for as many more
    as it takes to meet ``least`` vectors, given the ``sizes`` of the parts."""
    shared = rows.sparkSession.sparkContext.broadcast((router, sizes))

    def route(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        router, sizes = shared.value
        for batch in batches:
            order = np.argsort(-router.scores(np.stack(batch.to_list())), axis=1, kind="stable") if len(batch) else []
            if sizes is None:
                yield pd.Series([row[:visits] for row in order], dtype=object)
            else:
                yield pd.Series([row[: max(visits, int(np.searchsorted(np.cumsum(sizes[row]), least)) + 1)] for row in order], dtype=object)

    route.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return rows.withColumn("part", F.explode(F.pandas_udf(route, "array<int>")("vector")))


def _rerank(count: int):
    """The nearest members of a block for each query of another, by exact distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, asked in zip(batch.column("members"), batch.column("queries")):
                (ids, table), (query_ids, queries) = members(block), members(asked)
                lengths, found = (table**2).sum(axis=1), []
                for query_id, query in zip(query_ids, queries):
                    rough = lengths - 2 * table @ query
                    rough[ids == query_id] = np.inf
                    if ids.size > count:
                        last = np.partition(rough, count)[count]
                        at = np.flatnonzero(rough <= last + 1e-9 * (1 + abs(last) + lengths.max()))
                    else:
                        at = np.arange(ids.size)
                    at = at[ids[at] != query_id]
                    distance = np.sqrt(((table[at] - query) ** 2).sum(axis=1))
                    best = np.lexsort((ids[at], distance))[:count]
                    found.append((np.full(best.size, query_id), ids[at][best], distance[best]))
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEAREST, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` nearest found for each query.

    Both tables have (vec_id, embedding); vectors of one length are expected.  Rows with a
    null id or a vector that can't be compared take no part, and repeated ids count once.
    A query's own id is no answer to it.  Ties go to the smaller id.
    """
    spark = vectors.sparkSession

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable("vector")).dropDuplicates(["id"])

    rows = materialize(clean(vectors), spark, "vectors")
    count_all = rows.count()
    if not count_all:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Thinned out where the rows lie, so that no task is sent a sample of every other.
    share = min(1.0, 1.5 * SAMPLE_ROWS / count_all)
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40)))
    sample = chosen.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    wanted_parts = min(MOST_PARTS, max(PARTS, 1 << (count_all // PART_ROWS).bit_length()))
    router = train_router(np.stack(sample.vector.to_list()), wanted_parts)
    dealt = materialize(_with_parts(rows, router, 1), spark, "vector_parts")
    sizes = np.zeros(router.weights[-1].size, dtype=np.int64)
    for part, size in dealt.groupBy("part").count().collect():
        sizes[part] = size
    parts = in_blocks(dealt, ["part"], block_rows)
    # One more than the answers, as a query may meet itself.
    asked = in_blocks(_with_parts(clean(queries), router, router.visits, sizes, count + 1), ["part"], block_rows)
    asked = asked.select("part", F.col("block").alias("query_block"), F.col("members").alias("queries"))
    pairs = parts.join(asked, "part").repartition("part", "block", "query_block")
    found = pairs.select("members", "queries").mapInArrow(_rerank(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
