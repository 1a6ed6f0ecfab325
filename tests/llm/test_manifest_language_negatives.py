"""Merkle proofs, languages and hard negatives, against plain versions of the same results.
All rows here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import language_id, merkle
from basketcast.llm.hard_negatives import bounded_scores, hard_negatives, spanning_tree


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top and, for each leaf, the runs of siblings with a gap for the proved node."""
    steps, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            steps[i].append("".join("-" if k == at % 8 else x for k, x in enumerate(run)))
            own[i] = at // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], steps


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 511, 512])
def test_log_positions_address_every_node(leaves):
    names = [digest(str(i)) for i in range(leaves)]
    top, steps = plain_tree(names)
    levels = merkle.height(leaves)
    log = merkle.append_log(names, levels)
    assert log[-64:] == top and merkle.segment_steps(log, leaves, levels, []) == steps
    places = [merkle.position(leaves, h, i) for h in range(levels + 1) for i in range(-(-leaves // 8**h))]
    assert sorted(places) == list(range(len(log) // 64))


def test_proofs_of_large_small_and_null_trees(spark):
    # Sizes on both sides of a segment's 512 leaves, a repeated row, a null key and a null tree.
    rows = [(i, tree, f"{tree}{i}", "extra") for tree, n in (("b", 1100), ("", 1), (None, 9), ("é", 513)) for i in range(n)]
    rows += [rows[5], (None, "b", "no key", "extra")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, place string")
    leaf = merkle.row_digest("doc_id", "lang", "text")
    proved = merkle.prove_rows(docs.withColumn("leaf", leaf), "lang", "doc_id", "leaf", keep=["text", "place"])
    found = proved.withColumn("again", merkle.folded("leaf")).withColumn("wrong", merkle.folded(F.sha2("text", 256))).collect()

    def field(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    trees: dict = {}
    for i, tree, text, _ in rows:
        trees.setdefault(tree, []).append((i is not None, i or 0, digest(field(i) + field(tree) + field(text))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    tops = {t: plain_tree([leaf for *_, leaf in sorted(trees[t])]) for t in names}
    root, above = plain_tree([tops[t][0] for t in names])
    wanted = sorted(
        (leaf, tops[t][0], root, steps + upper) for t, upper in zip(names, above) for (*_, leaf), steps in zip(sorted(trees[t]), tops[t][1])
    )
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == wanted
    assert all(r.again == root and r.wrong != root and r.place == "extra" for r in found)


def test_no_rows_have_no_proofs(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove_rows(empty, "lang", "doc_id", "leaf").collect() == []


def made_up_text(rng: random.Random, language: str, words: int) -> str:
    parts = {"north": ["sku", "vik", "ørn", "hald"], "south": ["ola", "remi", "ciá", "tano"]}[language]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, x, rng.choice([4, 40, 400])), x, "extra") for i, x in enumerate(["north", "south"] * 150)]
    odd = [(1000, None, "north", "x"), (1001, " 12 !? ", "south", "x"), (1002, "", None, "x"), (None, "sku ørn vik", None, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, _rows string")
    network = language_id.learn(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language_id.with_language(docs, network).collect()}
    held_out = [r for i, r in found.items() if i is not None and 200 <= i < 1000]
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97 and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3 and found[None].lang_pred == "north"
    assert found[0]._rows == "extra"


def test_language_counts_every_window():
    """A text in one language with a start in another: most of the windows decide."""
    rng = random.Random(4)
    texts = [made_up_text(rng, x, 60) for x in ["north", "south"] * 100]
    network = language_id.train(texts, ["north", "south"] * 100)
    mixed = made_up_text(rng, "north", 100) + " " + made_up_text(rng, "south", 300_000)
    best, chance = network.predict([mixed, texts[0], "", None])
    assert network.languages[best[0]] == "south" and network.languages[best[1]] == "north" and chance[0] > 0.9


def test_language_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.learn(docs) is None
    assert language_id.with_language(docs, None).first()[-2:] == ("und", 0.0)
    assert language_id.with_language(docs.limit(0), language_id.train(["a", "b"], ["x", "y"])).collect() == []


def plain_negatives(rows, is_anchor):
    rows = {i: (i, label, np.floor(256 * np.array(v)).astype(np.int64)) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for i, label, vector in rows.values():
        if is_anchor(i):
            ranked = sorted((-int(vector @ v), j, other) for j, other, v in rows.values() if j != i and v.size == vector.size)
            for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
                inside = [(s, j) for s, j, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p]
                found |= {(i, positive, k, j, -p, -s) for k, (s, j) in enumerate(inside[:3], 1)}
    return found


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[k % 6] + rng.normal(0, 0.3, 8)).round(2).tolist() for k in range(300)]
    rows = [(i, v, "ab"[i % 2] if i % 3 else "c") for i, v in enumerate(vectors)]
    rows += [(1000 + i, vectors[0], "abc"[i % 3]) for i in range(30)]  # ties
    rows += [(2000, None, "a"), (2001, [1.0, None], "a"), (2002, [float("nan")] * 8, "a"), (2003, vectors[1], None), (2004, [0.0] * 8, "b"), (2010, [1.0, 2.0], "z"), (2005, [], "a"), rows[7]]
    table = spark.createDataFrame([(*r, "extra") for r in rows], "vec_id long, embedding array<double>, label string, row string")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=50)
    wanted = plain_negatives(rows, lambda i: i % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(wanted) > 300 and set(got) == wanted and len(got) == len(wanted)
    assert hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_tree_bounds_hold_and_save_work():
    rng = np.random.default_rng(6)
    anchors, table = 1 + rng.normal(0, 0.01, (40, 16)), rng.normal(size=(500, 16))
    tree, exact, scored = spanning_tree(anchors), anchors @ table.T, 0

    def wanted(anchor, least, most):
        assert (least <= exact[anchor] + 1e-9).all() and (exact[anchor] <= most + 1e-9).all()
        return most >= 6

    for anchor, at, scores in bounded_scores(anchors, tree, table, wanted):
        assert set(np.flatnonzero(exact[anchor] >= 6)) <= set(at.tolist()) and np.allclose(scores, exact[anchor][at])
        scored += at.size
    assert scored < exact.size / 4
