"""Ids as categories, for any number of ids: each becomes the purchase rate seen with it.

An id's rate in a training row is taken from the rows of the other folds only, so that no
row's own label, nor that of its fold, enters its features.  Rows to be scored take the
rate over all training rows.  Ids count as equal or different; their order means nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.features import LABEL
from basketcast.session import materialize

#: Rate column and the ids that it groups by.
CATEGORIES = {
    "customer_rate": ("customer_id",),
    "product_rate": ("product_id",),
    "pair_rate": ("customer_id", "product_id"),
}
# Stands for "never seen in training"; rates are never below 0.
UNSEEN = -1.0


def fold_rates(train: DataFrame, ids: Sequence[str], folds: int, rate: str) -> DataFrame:
    """Each id with its rate outside every fold: (ids, array of ``folds`` + 1 rates).

    Place k + 1 leaves fold k out and the last place leaves nothing out.  One aggregate
    with partial sums on the map side, so an id with a large share of the rows gathers nowhere.
    """
    counted = [*[F.col("fold") != k for k in range(folds)], F.lit(True)]
    rates = [F.avg(F.when(rows, F.col(LABEL))) for rows in counted]
    return train.groupBy(*ids).agg(F.array(*rates).alias(rate))


def with_category_rates(rows: DataFrame, folds: int) -> DataFrame:
    """``rows`` (training rows with ``fold``, others with a null fold) with the three rates.

    A rate is null where no other training row has the id.  Rates are written before they
    are joined: Spark then knows their size, and if it shuffles the rows, it can divide
    those of a frequent id among several tasks, which it can't do above an aggregate.
    """
    train = rows.where(F.col("fold").isNotNull())
    for rate, ids in CATEGORIES.items():
        rates = materialize(fold_rates(train, ids, folds, "_rates"), rows.sparkSession, rate)
        place = F.coalesce(F.col("fold"), F.lit(folds)) + 1
        rows = rows.join(rates, list(ids), "left").withColumn(rate, F.element_at("_rates", place)).drop("_rates")
    return rows
