"""Class balancing, stratified splits and cross-validation folds.

Random choices are orderings by a seeded hash of the row key: ``md5`` of the seed and
the key columns.  The choice is therefore the same on every run and every partitioning,
and a plain SQL ``row_number() over (partition by class order by md5(...))`` picks the
same rows.  "The first n rows of each class" is a filter: one pass finds the hash at which
the n-th row ends, and every row below that hash is taken where it stands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.operators.features import LABEL
from basketcast.operators.ranking import positions

KEY = ["customer_id", "product_id", "order_month"]
HASH = "_h"
# Sorts after every hash.
_AFTER_ALL = "g"
# How far from its expected place a row is looked for, in standard deviations.
SPREAD = 8.0


def seeded_hash(seed: int, key: Sequence[str] = KEY) -> Column:
    """Hex md5 of ``seed|k1|k2|...``; a null key part is written as an empty field."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]
    return F.md5(F.concat_ws("|", *parts))


def _hash_at(share: float) -> str:
    """The text below which about this share of all hashes lies."""
    return "" if share <= 0 else _AFTER_ALL if share >= 1 else format(int(share * 16**12), "012x")


def _ends(
    df: DataFrame, seed: int, take: dict[int, int], sizes: dict[int, int], label: str, key: Sequence[str], spread: float = SPREAD
) -> dict[int, str]:
    """For each class, the hash of the row that follows its first ``take[class]`` rows.

    Hashes are spread evenly, so the class sizes tell about where that row lies.  Rows
    before and after that narrow range are only counted, and those inside are ranked:
    some hundred thousand of a billion.
    """
    place = F.col(HASH)
    for c, n in take.items():
        slack = spread * math.sqrt(n * (sizes[c] - n) / sizes[c] + 1)
        low, high = _hash_at((n - slack) / sizes[c]), _hash_at((n + slack) / sizes[c])
        inside = F.when(F.col(HASH) < low, "").when(F.col(HASH) >= high, _AFTER_ALL).otherwise(F.col(HASH))
        place = F.when(F.col(label) == c, inside).otherwise(place)
    hashed = df.where(F.col(label).isin(list(take))).select(label, seeded_hash(seed, key).alias(HASH))
    counts = hashed.select(label, place.alias(HASH)).groupBy(label, HASH).agg(F.count(F.lit(1)).alias("_rows"))
    running = counts.withColumn("_upto", F.sum("_rows").over(Window.partitionBy(label).orderBy(HASH)))
    wanted = F.create_map(*[F.lit(x) for pair in take.items() for x in pair])[F.col(label)]
    found = running.where((F.col("_upto") > wanted) & (F.col("_upto") - F.col("_rows") <= wanted)).select(label, HASH).collect()
    ends = {c: end for c, end in found if end not in ("", _AFTER_ALL)}
    missed = {c: n for c, n in take.items() if c not in ends}
    # Only where many rows share a key can the row lie outside.
    return ends | (_ends(df, seed, missed, sizes, label, key, 8 * spread) if missed else {})


def first_by_hash(
    df: DataFrame, seed: int, take: dict[int, int], sizes: dict[int, int], label: str = LABEL, key: Sequence[str] = KEY
) -> Column:
    """Whether a row is among the first ``take[class]`` rows of its class in seeded-hash
    order.  Classes that ``take`` doesn't name have no such rows; ``sizes`` has the rows of
    each class.

    One hash per class reaches the driver, and a class that is taken whole is not hashed.
    ``key`` must be unique in ``df``.
    """
    part = {c: n for c, n in take.items() if n < sizes[c]}
    chosen = F.col(label).isin([c for c in take if c not in part])
    for c, end in (_ends(df, seed, part, sizes, label, key) if part else {}).items():
        chosen |= (F.col(label) == c) & (seeded_hash(seed, key) < end)
    return chosen


def class_sizes(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Rows per class; two numbers reach the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def undersample(features: DataFrame, seed: int = 42, label: str = LABEL, key: Sequence[str] = KEY) -> DataFrame:
    """Exactly min(positives, negatives) rows of each class, without replacement.

    The minority class is kept whole; the majority keeps its first rows in seeded-hash
    order.  With one class empty the result is empty.
    """
    sizes = class_sizes(features, label)
    pos, neg = sizes.get(1, 0), sizes.get(0, 0)
    keep = min(pos, neg)
    if keep == 0:
        return features.limit(0)
    return features.where(first_by_hash(features, seed, {0: keep, 1: keep}, sizes, label, key))


def approx_undersample(
    features: DataFrame, seed: int = 42, label: str = LABEL, key: Sequence[str] = KEY
) -> DataFrame:
    """Keep every minority row and each majority row independently with probability
    minority / majority, drawn from a seeded hash of the row key (reproducible on
    any partitioning; no ranking, no shuffle)."""
    sizes = class_sizes(features, label)
    pos, neg = sizes.get(1, 0), sizes.get(0, 0)
    if min(pos, neg) == 0:
        return features.limit(0)
    majority = 1 if pos > neg else 0
    p = min(pos, neg) / max(pos, neg)
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key]
    uniform = F.pmod(F.xxhash64(*parts), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return features.where((F.col(label) != majority) | (uniform < F.lit(p)))


def stratified_split(
    balanced: DataFrame, seed: int = 156, test_fraction: float = 0.2, label: str = LABEL, key: Sequence[str] = KEY
) -> DataFrame:
    """Add ``is_test``: in each class of n rows, exactly ceil(n * test_fraction) rows
    (the first in seeded-hash order) are test rows."""
    sizes = class_sizes(balanced, label)
    if not sizes:
        return balanced.withColumn("is_test", F.lit(False))
    test_counts = {c: math.ceil(round(n * test_fraction, 9)) for c, n in sizes.items()}
    return balanced.withColumn("is_test", first_by_hash(balanced, seed, test_counts, sizes, label, key))


def cv_folds(train: DataFrame, folds: int = 5, seed: int = 2024, label: str = LABEL, key: Sequence[str] = KEY) -> DataFrame:
    """Add ``fold`` in 0..folds-1: within each class, rank in seeded-hash order modulo
    ``folds``, so fold sizes differ by at most one per class."""
    hashed = train.withColumn(HASH, F.unhex(seeded_hash(seed, key)))
    ranked = positions(hashed, [HASH, *key], [label], out="_rank", drop=[HASH])
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def class_weight(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Training negatives, positives and their ratio (null without positives)."""
    train = split.where(~F.col("is_test"))
    return train.agg(
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("negatives"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
    ).select(
        F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
        F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
        F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double")).alias("pos_weight"),
    )
