"""Merkle trees over a dataset, as append logs that answer proofs by position.

Every row is a leaf.  The leaves of a tree are cut into aligned segments, each built by one
task that appends a node to its log the moment the node is complete: a leaf at once, a
parent right after the last of its children.  Where a node stands in such a postorder log
follows from the number of leaves before its end, so the siblings that prove a leaf are
read by address, without links or an index.  Segment tops are the leaves of the next, much
shorter round of segments, until one top is left for each tree.  The tops of all trees are
the leaves of one last tree, whose top is the root of the dataset.

A proof is a list of steps from leaf to root.  A step is the digests of one run of siblings
in order, with a gap for the node that is being proved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.operators.ranking import positions
from basketcast.session import materialize

#: Children of a node, levels that one task builds, and so leaves in its segment.
ARITY = 8
LEVELS = 3
SEGMENT = ARITY**LEVELS
DIGEST = 64
GAP = "-"


def row_digest(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as byte count, colon and text, or a dash for null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that follows from a leaf's digest and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.replace(step, F.lit(GAP), node), 256))


def siblings(proof: Column | str = "proof") -> Column:
    """All digests of a proof in one text, from leaf to root and left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(GAP), F.lit(""))


def height(size: int) -> int:
    """Levels above the leaves of a tree, as far as one segment builds them."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // ARITY), levels + 1
    return levels


def position(leaves: int, level: int, index: int) -> int:
    """Where the log of a segment holds node ``index`` of a level.

    The node is complete with its last leaf; before that leaf stand the earlier leaves and
    one node for each whole subtree among them, and between the two the lower levels.
    """
    last = min((index + 1) * ARITY**level, leaves) - 1
    return last + sum(last // ARITY**k for k in range(1, LEVELS + 1)) + level


def append_log(leaves: Sequence[str], levels: int) -> str:
    """The digests of all nodes of a segment in the order in which they are complete."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels)]
    for done, node in enumerate(leaves, 1):
        log.append(node)
        for run in runs:
            run.append(node)
            if len(run) < ARITY and done < len(leaves):
                break
            node = hashlib.sha256("".join(run).encode()).hexdigest()
            log.append(node)
            run.clear()
    return "".join(log)


def segment_steps(log: str, leaves: int, levels: int, above: Sequence[str]) -> list[list[str]]:
    """The proof of each leaf of a segment, given the steps ``above`` its top."""
    steps: list[list[str]] = []
    for level in range(levels):
        count, of_level = -(-leaves // ARITY**level), []
        for first in range(0, count, ARITY):
            places = [DIGEST * position(leaves, level, i) for i in range(first, min(first + ARITY, count))]
            run = [log[p : p + DIGEST] for p in places]
            of_level += ["".join(run[:i]) + GAP + "".join(run[i + 1 :]) for i in range(len(run))]
        steps.append(of_level)
    above = list(above)
    return [[of_level[leaf // ARITY**level] for level, of_level in enumerate(steps)] + above for leaf in range(leaves)]


def _logs(digests: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for leaves, sizes in digests:
        yield pd.Series([append_log(row, height(size)) for row, size in zip(leaves, sizes)], dtype=object)


def _proofs(rows: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for batch in rows:
        for log, leaves, size, above in zip(*batch):
            # One segment at a time: its proofs are much longer than its log.
            yield pd.Series([segment_steps(log, leaves, height(size), above)], dtype=object)


_logs.__annotations__ = {"digests": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
_proofs.__annotations__ = {"rows": Iterator[tuple[pd.Series, ...]], "return": Iterator[pd.Series]}


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their place in their tree and the size of that tree."""
    spark = leaves.sparkSession
    unique = leaves.withColumn("_row", F.monotonically_increasing_id())
    placed = positions(unique, [*order, "_row"], ["tree"], out="place").drop("_row")
    sizes = materialize(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size")), spark, "tree_sizes")
    return placed.join(sizes, "tree")


def _build(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The logs of every round, and (tree, digest) of the tops of all trees.

    ``nodes`` has tree, size, place, digest and a struct of what else belongs to a leaf.
    """
    spark, rounds, tops = nodes.sparkSession, [], []
    while True:
        found = nodes.groupBy("tree", "size", F.expr(f"place div {SEGMENT}").alias("segment")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "kept"))).alias("nodes")
        )
        log = F.pandas_udf(_logs, "string")("nodes.digest", "size")
        rounds.append(materialize(found.withColumn("log", log), spark, "tree_logs"))
        upper = rounds[-1].select(
            "tree", F.ceil(F.col("size") / SEGMENT).alias("size"), F.col("segment").alias("place"), F.expr(f"right(log, {DIGEST})").alias("digest")
        )
        tops.append(upper.where("size = 1").select("tree", "digest"))
        nodes = upper.where("size > 1").withColumn("kept", F.lit(None).cast("string"))
        if nodes.isEmpty():
            break
    whole = tops[0]
    for more in tops[1:]:
        whole = whole.union(more)
    return rounds, whole


def _prove(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf's node, tree and proof.  ``above``: (tree, above), the steps over its top."""
    known = above.select("tree", F.lit(0).cast("long").alias("segment"), "above")
    for i, logs in reversed(list(enumerate(rounds))):
        # A tree's top segment takes the steps over the tree, the others those of their top.
        steps = F.pandas_udf(_proofs, "array<array<string>>")("log", F.size("nodes"), "size", "above")
        both = F.arrays_zip(F.col("nodes").alias("node"), steps.alias("proof"))
        found = logs.join(known, ["tree", "segment"]).select("tree", F.explode(both).alias("leaf")).select("tree", "leaf.node", "leaf.proof")
        if i:
            lower = found.select("tree", F.col("node.place").alias("segment"), F.col("proof").alias("above"))
            ended = above.join(rounds[i].select("tree").distinct(), "tree", "left_anti")
            known = lower.union(ended.select("tree", F.lit(0).cast("long"), "above"))
    return found


def prove_rows(rows: DataFrame, tree: str, key: str, digest: str, keep: Sequence[str] = ()) -> DataFrame:
    """Every row with its subroot, the root and its proof.

    Rows with equal ``tree`` form one tree, in the order of ``key`` (a number; nulls first,
    equal keys by digest).  Trees are ordered by the bytes of their name, null first.
    Returns ``key``, ``digest`` and the columns of ``keep`` under their names, then
    ``subroot``, ``root`` and ``proof``.  Repeated rows are leaves of their own; other
    columns of ``rows`` play no part, and no rows give no rows.
    """
    kept = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate((key, *keep))])
    leaves = rows.select(
        # Marked, so that a null name and an empty one stay apart.
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).isNotNull().alias("_has_key"),
        F.coalesce(F.col(key), F.lit(0)).alias("_key"),
        F.col(digest).alias("digest"),
        kept.alias("kept"),
    )
    logs, tops = _build(_numbered(leaves, ["_has_key", "_key", "digest"]))
    trees = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct(F.col("tree").alias("name")).alias("kept"))
    top_logs, roots = _build(_numbered(trees, ["name"]))
    none = F.array().cast("array<string>")
    subroots = _prove(top_logs, roots.select("tree", none.alias("above"))).join(roots.select("tree", F.col("digest").alias("root")), "tree")
    subroots = subroots.select(F.col("node.kept.name").alias("tree"), F.col("node.digest").alias("subroot"), "root", F.col("proof").alias("above"))
    subroots = materialize(subroots, rows.sparkSession, "subroots")
    proved = _prove(logs, subroots.select("tree", "above")).join(subroots.drop("above"), "tree")
    names = [F.col(f"node.kept.c{i}").alias(c) for i, c in enumerate((key, *keep))]
    return proved.select(*names, F.col("node.digest").alias(digest), "subroot", "root", "proof")
