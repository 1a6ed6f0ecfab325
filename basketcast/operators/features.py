"""Lag, rolling, seasonal and encoded-id features of the panel.

The two history features are windows over a pair's months.  A panel built pair-first
is already hash-partitioned by the pair, so these windows add a sort within each
partition but no further shuffle, and both share that one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import month_cos, month_sin, pair_key
from basketcast.operators.panel import PAIR

# Model inputs in training order.
FEATURES = [
    "customer_code",
    "product_code",
    "month_sin",
    "month_cos",
    "pair_code",
    "prev_month_purchase",
    "rolling_3month",
]
LABEL = "has_purchased"

FEATURE_TABLE_COLUMNS = ["customer_id", "product_id", "order_month", LABEL, *FEATURES]


def _pair_window():
    return Window.partitionBy(*PAIR).orderBy("order_month")


def prev_month_purchase():
    """Label of the previous month of the pair; 0 in January (no wrap to December)."""
    return F.lag(F.col(LABEL).cast("double"), 1, 0.0).over(_pair_window())


def rolling_3month(include_current: bool = True):
    """Mean label over the three months ending at the current one, or, leak-free,
    the three months before it (0 when there is none, i.e. in January).

    With the current month included the feature contains the label itself: in January
    it equals the label.  That is the default because the served model was trained
    that way; ``include_current=False`` gives the forecasting version.
    """
    if include_current:
        frame = _pair_window().rowsBetween(-2, 0)
        return F.avg(F.col(LABEL).cast("double")).over(frame)
    frame = _pair_window().rowsBetween(-3, -1)
    return F.coalesce(F.avg(F.col(LABEL).cast("double")).over(frame), F.lit(0.0))


def add_lag(panel: DataFrame) -> DataFrame:
    return panel.withColumn("prev_month_purchase", prev_month_purchase())


def add_rolling(panel: DataFrame, include_current: bool = True) -> DataFrame:
    return panel.withColumn("rolling_3month", rolling_3month(include_current))


def add_month_cycle(df: DataFrame, month: str = "order_month") -> DataFrame:
    return df.withColumn("month_sin", month_sin(F.col(month))).withColumn("month_cos", month_cos(F.col(month)))


def add_pair_key(df: DataFrame) -> DataFrame:
    return df.withColumn("pair_key", pair_key(F.col("customer_id"), F.col("product_id")))


def history_features(panel: DataFrame, include_current: bool = True) -> DataFrame:
    """Panel rows with ``prev_month_purchase`` and ``rolling_3month``, one sort for both."""
    return panel.select(
        *panel.columns,
        prev_month_purchase().alias("prev_month_purchase"),
        rolling_3month(include_current).alias("rolling_3month"),
    )


def month_set_features(
    pairs: DataFrame, include_current: bool = True, months: str = "months", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Twelve labelled rows per pair with both history features, from the pair's set
    of purchase months; columns named in ``keep`` are carried along.

    The set holds everything the two windows would look at, so the features are
    plain arithmetic on each exploded row: no shuffle, no sort.  On a complete panel
    this equals :func:`history_features`.
    """
    from basketcast.operators.panel import all_months

    rows = pairs.select(
        *PAIR, *keep, F.col(months).alias("_months"), F.explode(all_months()).alias("order_month")
    )
    m = F.col("order_month")

    def bought(offset: int):
        back = m - F.lit(offset)
        return F.when(back >= 1, F.array_contains(F.col("_months"), back).cast("int")).otherwise(F.lit(0))

    if include_current:
        rolling = (bought(0) + bought(1) + bought(2)).cast("double") / F.least(m, F.lit(3)).cast("double")
    else:
        rolling = F.when(
            m > 1, (bought(1) + bought(2) + bought(3)).cast("double") / F.least(m - 1, F.lit(3)).cast("double")
        ).otherwise(F.lit(0.0))
    return rows.select(
        *PAIR,
        *keep,
        "order_month",
        bought(0).alias(LABEL),
        bought(1).cast("double").alias("prev_month_purchase"),
        rolling.alias("rolling_3month"),
    )


def feature_table(pairs: DataFrame, encoders, include_current: bool = True) -> DataFrame:
    """The seven model features and the label for every month of every pair of
    ``pairs`` (pair with its month set); ids kept beside codes.

    Codes are joined per pair, before the twelve months are expanded, so the
    dictionary joins see twelve times fewer rows.
    """
    from basketcast.operators.encoding import encode

    return coded_feature_table(encode(pairs.select(*PAIR, "months"), encoders), include_current)


def coded_feature_table(coded: DataFrame, include_current: bool = True) -> DataFrame:
    """What :func:`feature_table` gives, from pairs that have their three codes already."""
    rows = month_set_features(coded, include_current, keep=("customer_code", "product_code", "pair_code"))
    return add_month_cycle(rows).select(*FEATURE_TABLE_COLUMNS)
