"""Hard negatives for contrastive training, found with bounds along a tree of anchors.

An anchor's positives are the rows of its own label that score highest against it, and its
hard negatives the best rows of other labels whose score lies in a window below that of a
positive.  Anchors are a stated set of queries; they are held against all rows, block by
block.

Within a block, anchors are joined by a minimum spanning tree.  A candidate's score
against an anchor differs from its score against the parent anchor by at most the length of
the edge between them times the candidate's norm.  That bounds each candidate's score from
both sides, and only candidates whose bounds reach into a wanted window are scored.  Scores
are exact, so the bounds decide what work is done and never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import materialize

POSITIVES = 5
NEGATIVES = 3
#: Least and greatest share of the positive's score that a hard negative has, in percent.
LOWEST, HIGHEST = 50, 95
BLOCK_ROWS = 4_096
BLOCK_ANCHORS = 512
_LARGEST = float(2**63 - 1024)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, parent, edge length) of a minimum spanning tree, parents first; the root's
    parent is -1."""
    count = len(vectors)
    nodes, near, distance = np.empty(count, np.int32), np.full(count, -1, np.int32), np.full(count, np.inf)
    waiting = np.arange(count)
    for step in range(count):
        at = int(distance[waiting].argmin())
        node = nodes[step] = waiting[at]
        waiting = np.delete(waiting, at)
        reach = np.linalg.norm(vectors[waiting] - vectors[node], axis=1)
        closer = waiting[reach < distance[waiting]]
        distance[closer], near[closer] = reach[reach < distance[waiting]], node
    distance[nodes[:1]] = 0.0
    return nodes, near[nodes], distance[nodes]


def bounded_scores(
    anchors: np.ndarray, tree: tuple[np.ndarray, ...], table: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates, exact scores) for the candidates that ``wanted`` picks by their
    least and greatest possible scores."""
    lengths = np.linalg.norm(table, axis=1)
    middle = np.empty((len(anchors), len(table)))
    spread = np.zeros_like(middle)
    for node, parent, edge in zip(*(column.tolist() for column in tree)):
        at = None
        if parent >= 0:
            middle[node] = middle[parent]
            spread[node] = (spread[parent] + edge * lengths) * (1 + 1e-9)
            at = np.flatnonzero(wanted(node, middle[node] - spread[node], middle[node] + spread[node]))
        if at is None or 2 * at.size > len(table):
            # One product over the whole block is cheaper than picking most of its rows.
            middle[node], spread[node] = table @ anchors[node], 0.0
            at = np.flatnonzero(wanted(node, middle[node], middle[node]))
        else:
            middle[node, at], spread[node, at] = table[at] @ anchors[node], 0.0
        yield node, at, middle[node, at]


def best_first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    at = np.arange(scores.size)
    if scores.size > count:
        at = np.flatnonzero(scores >= np.partition(scores, scores.size - count)[scores.size - count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _table(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], dict[str, pa.Array], tuple]]:
    """The columns of an anchor block and of a candidate block, and the anchors' tree."""
    for batch in batches:
        for anchors, members, tree in zip(*(batch.column(c) for c in ("anchors", "members", "tree"))):
            sides = [{f.name: side.values.field(f.name) for f in side.values.type} for side in (anchors, members)]
            yield *sides, tuple(x.values.to_numpy(zero_copy_only=False) for x in (tree["node"], tree["parent"], tree["edge"]))


def _longs(scores: list[np.ndarray]) -> pa.Array:
    return pa.array(np.clip(np.concatenate([np.zeros(0), *scores]), -_LARGEST, _LARGEST).astype(np.int64))


def _batch(ids: list[list[np.ndarray]], scores: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in ids]
    return pa.RecordBatch.from_arrays([*columns, _longs(scores)], names)


def _positives(count: int):
    """The best rows of each anchor's label in a block of that label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, members, tree in _block_pairs(batches):
            own, ids = anchors["id"].to_numpy(), members["id"].to_numpy()

            def wanted(anchor: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                other = ids != own[anchor]
                sure = least[other]
                return other if sure.size <= count else other & ~(most < np.partition(sure, sure.size - count)[sure.size - count])

            found = []
            for anchor, at, scores in bounded_scores(_table(anchors["vector"]), tree, _table(members["vector"]), wanted):
                best = best_first(scores, ids[at], count)
                found.append((np.full(best.size, own[anchor]), ids[at][best], scores[best]))
            anchor_ids, positive_ids, scores = ([f[i] for f in found] for i in range(3))
            yield _batch([anchor_ids, positive_ids], scores, ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(count: int, lowest: int, highest: int):
    """The best rows of other labels in a block, for each window that an anchor asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, members, tree in _block_pairs(batches):
            own, ids = anchors["id"].to_numpy(), members["id"].to_numpy()
            coded = members["label"].dictionary_encode()
            labels = coded.indices.to_numpy()
            own_labels = pc.fill_null(pc.index_in(anchors["label"], value_set=coded.dictionary), -1).to_numpy()
            asked = [np.unique(np.array(a, dtype=np.float64)) for a in anchors["asked"].to_pylist()]

            def wanted(anchor: int, least: np.ndarray, most: np.ndarray) -> np.ndarray:
                windows = asked[anchor]
                reached = np.zeros(ids.size, dtype=bool)
                for score in windows[windows >= 0]:
                    reached |= ~(100 * most < lowest * score - 0.5) & ~(100 * least > highest * score + 0.5)
                return reached & (labels != own_labels[anchor])

            found = []
            for anchor, at, scores in bounded_scores(_table(anchors["vector"]), tree, _table(members["vector"]), wanted):
                for score in asked[anchor]:
                    inside = np.flatnonzero((lowest * score <= 100 * scores) & (100 * scores <= highest * score))
                    best = inside[best_first(scores[inside], ids[at][inside], count)]
                    found.append((np.full(best.size, own[anchor]), np.full(best.size, score), ids[at][best], scores[best]))
            anchor_ids, asked_for, negative_ids, scores = ([f[i] for f in found] for i in range(4))
            batch = _batch([anchor_ids, negative_ids], scores, ["anchor_id", "negative_id", "negative_score"])
            yield batch.append_column("positive_score", _longs(asked_for))

    return run


def _trees(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        trees = [spanning_tree(np.stack(vectors)) for vectors in batch]
        yield pd.DataFrame(trees, columns=["node", "parent", "edge"])


_trees.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}


def _blocks(rows: DataFrame, group: list[str], columns: list[str], size: int, number: str, members: str) -> DataFrame:
    """(group, number, members, how many blocks the group has): rows in arrays of about ``size``."""
    counts = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(f"{number}s"))
    dealt = rows.join(counts, group).withColumn(number, F.pmod(F.xxhash64("id"), f"{number}s").cast("int"))
    return dealt.groupBy(*group, f"{number}s", number).agg(F.collect_list(F.struct(*columns)).alias(members))


def _pairs(rows: DataFrame, anchors: DataFrame, group: list[str], columns: list[str], block_rows: int) -> DataFrame:
    """Every anchor block beside every candidate block of its group.

    Each block is sent once for every block it meets, so that each pair is a key of its
    own and a large group spreads over as many tasks as it has pairs.
    """
    spark = rows.sparkSession
    members = materialize(_blocks(rows, group, ["id", "vector", *columns], block_rows, "block", "members"), spark, "candidate_blocks")
    asking = [c for c in ("asked",) if c in anchors.columns]
    blocks = _blocks(anchors, group, ["id", "vector", *columns, *asking], BLOCK_ANCHORS, "asking", "anchors")
    tree = F.pandas_udf(_trees, "node array<int>, parent array<int>, edge array<double>")("anchors.vector")
    blocks = materialize(blocks.withColumn("tree", tree), spark, "anchor_blocks")
    met = blocks.join(members.select(*group, "blocks").distinct(), group).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    meets = members.join(blocks.select(*group, "askings").distinct(), group).withColumn("asking", F.explode(F.expr("sequence(0, askings - 1)")))
    keys = [*group, "block", "asking"]
    return meets.select(*keys, "members").join(met.select(*keys, "anchors", "tree"), keys).select("anchors", "members", "tree")


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    scale: float = 256.0,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Hard negatives for every positive of every row of ``vectors`` for which ``anchor`` holds.

    ``vectors`` has vec_id, embedding and label; components become ``floor(scale * x)``, and
    a score is the inner product of two such vectors (exact up to 2**53).  Higher scores
    come first, ties by smaller id.  A hard negative of a positive scores from ``lowest`` to
    ``highest`` percent of the positive's score; so positives below zero have none.

    Rows take no part if id, label or vector is null or a component is null or not finite.
    Only vectors of one length are compared; of rows with the same id one counts.  Returns
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    spark = vectors.sparkSession
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector"), anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(~bad & (F.size("vector") > 0), F.lit(False)))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    rows = materialize(rows.withColumn("vector", whole).withColumn("length", F.size("vector")), spark, "scored_vectors")
    anchors = rows.where("anchor")

    of_label = _pairs(rows, anchors, ["label", "length"], [], block_rows)
    near = of_label.mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = materialize(near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place"), spark, "positives")

    asked = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("asked"))
    pairs = _pairs(rows, anchors.join(asked, "id"), ["length"], ["label"], block_rows)
    found = pairs.mapInArrow(_negatives(negatives, lowest, highest), "anchor_id long, negative_id long, negative_score long, positive_score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return near.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
