"""Operators on embeddings against brute force, with vectors that can't be compared."""

from __future__ import annotations

import numpy as np

from basketcast.llm.embedding_links import embedding_components
from basketcast.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, rows):
    odd = [(9001, None, 1), (9002, [0.0] * 8, 1), (9003, [float("nan")] * 8, 1), (9004, [1.0] * 8, None), (9005, [None] * 8, 1)]
    return spark.createDataFrame([*rows, *odd], SCHEMA)


def test_links_equal_all_pairs_across_shards(spark):
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.normal(size=(30, 8)), 10, axis=0)
    vectors = (centres + rng.normal(scale=0.25, size=centres.shape)).astype(np.float32)
    labels = np.arange(300) // 10 % 3
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    df = table(spark, [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))])
    for shard_rows in (8192, 40):
        found = {r.vec_id: r for r in embedding_components(df, shard_rows=shard_rows).collect()}
        assert len(found) == 305
        assert [found[i].n_links for i in range(300)] == (near.sum(axis=1) - 1).tolist()
        assert all(found[i].component_id == found[int(j)].component_id for i in range(300) for j in np.flatnonzero(near[i]))
        assert all(found[i].n_links == 0 and found[i].kept for i in range(9001, 9006))
    assert embedding_components(df.limit(0)).count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[1] = vectors[2] = vectors[0]
    df = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)])
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), block_rows=100).collect()
    first = {r["rank"]: r for r in found if r.query_id == 0}
    assert [first[1].vec_id, first[2].vec_id] == [1, 2] and first[1].score == 0.0
    hits = 0
    others = np.vstack([vectors, np.ones((1, 8))]).astype(float)
    ids = np.r_[np.arange(600), 9004]
    for q in range(0, 600, 20):
        distance = np.sqrt(((others - others[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
    assert hits >= 0.9 * 300
    assert nearest_neighbours(df.limit(0), df).count() == 0


def test_every_query_gets_ten_answers(spark):
    """Small uneven clusters: the likeliest parts hold fewer vectors than are asked for."""
    rng = np.random.default_rng(3)
    sizes = [90, 40, 20, 20, 10, 8, 6, 4, 1, 1]
    vectors = np.concatenate([rng.normal(10 * i, 0.1, (n, 8)) for i, n in enumerate(sizes)])
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_neighbours(df, df).groupBy("query_id").count().collect()
    assert len(found) == 200 and all(r["count"] == 10 for r in found)
    assert all(r["count"] == 6 for r in nearest_neighbours(df.limit(7), df.limit(7)).groupBy("query_id").count().collect())


def test_links_in_a_large_label_and_of_mixed_lengths(spark):
    """Thousands of vectors in one label are searched through graphs; other lengths share
    its name, shard number and number of rows."""
    rng = np.random.default_rng(4)
    near = np.repeat(rng.normal(size=(1500, 16)), 2, axis=0) + rng.normal(scale=0.05, size=(3000, 16))
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    short = rng.normal(size=(3000, 4))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(near)] + [(10_000 + i, v.tolist(), 1) for i, v in enumerate(short)]
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embedding_components(df, shard_rows=1500).collect()}
    assert len(found) == 6000 and [found[i] for i in range(3000)] == links.tolist()
