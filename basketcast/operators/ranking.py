"""Global positions and running totals without a single-task window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one task.
Here rows are dealt into sorted ranges, one task each, and written once together with
their place in the range.  A row's position is then its place plus the number of rows in
the ranges before its own.  The number of ranges follows from the number of rows, so a
range has about the same size however large the table is.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.session import materialize

# Rows sorted by one task; a session can override it with this setting.
DEFAULT_ROWS_PER_RANGE = 200_000
ROWS_PER_RANGE_CONF = "spark.basketcast.rowsPerRange"
RANGE = "_range"
PLACE = "_place"
# monotonically_increasing_id() holds the partition above this many bits of row number.
_PLACE_BITS = 33


def _in_ranges(
    df: DataFrame, cols: Sequence[str], rows_per_range: int | None, max_rows: int | None, drop: Sequence[str] = ()
) -> DataFrame:
    """``df``, written in sorted ranges of ``cols``, with the number of each row's range
    and its place in it."""
    spark = df.sparkSession
    most = rows_per_range or int(spark.conf.get(ROWS_PER_RANGE_CONF, str(DEFAULT_ROWS_PER_RANGE)))
    ranges = max(1, math.ceil((df.count() if max_rows is None else max_rows) / most))
    ordered = df.repartitionByRange(ranges, *cols).sortWithinPartitions(*cols)
    written = materialize(ordered.withColumn(PLACE, F.monotonically_increasing_id()).drop(*drop), spark, "ranges")
    return written.withColumn(RANGE, F.shiftright(PLACE, _PLACE_BITS)).withColumn(
        PLACE, F.col(PLACE).bitwiseAND((1 << _PLACE_BITS) - 1)
    )


def _before(ranged: DataFrame, **sums: Column) -> DataFrame:
    """Totals over all earlier ranges, one row per range."""
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(RANGE).agg(*[total.alias(name) for name, total in sums.items()])
    return totals.select(RANGE, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])


def positions(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    rows_per_range: int | None = None,
    out: str = "position",
    max_rows: int | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its group when sorted by
    ``order_cols`` ascending.

    Rows must be unique in ``group_cols + order_cols`` and these columns non-null; then
    the numbering does not depend on partitioning.  ``max_rows``, an upper bound on the
    rows known to the caller, saves counting them.  Columns in ``drop`` serve the order
    only: they are neither written nor returned.
    """
    group_cols = list(group_cols)
    ranged = _in_ranges(df, [*group_cols, *order_cols], rows_per_range, max_rows, drop)
    # One number per range reaches the driver, and a range holds many rows.
    sizes = dict(ranged.groupBy(RANGE).count().collect())
    starts = list(itertools.accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    start = F.element_at(F.lit(starts).cast("array<bigint>"), F.col(RANGE).cast("int") + 1)
    numbered = ranged.withColumn(out, start + F.col(PLACE)).drop(RANGE, PLACE)
    if group_cols:
        # Written first, so that Spark knows its size when it chooses the join.
        first = numbered.groupBy(*group_cols).agg(F.min(out).alias("_first"))
        first = materialize(first, df.sparkSession, "group_starts")
        numbered = numbered.join(first, group_cols).withColumn(out, F.col(out) - F.col("_first")).drop("_first")
    return numbered.select(*[c for c in df.columns if c not in drop], out)


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sums: Sequence[str],
    rows_per_range: int | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>`` for each column in ``sums``: the total of ``c`` over all rows
    whose ``order_cols`` sort at or before this row's (ascending).

    Rows must be unique in ``order_cols``.  Each range keeps its own running window, and
    the totals of the ranges before it are added.
    """
    ranged = _in_ranges(df, order_cols, rows_per_range, None)
    offsets = _before(ranged, **{f"_o_{c}": F.sum(c) for c in sums})
    within = Window.partitionBy(RANGE).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select("*", *[F.sum(c).over(within).alias(f"_r_{c}") for c in sums])
    return running.join(F.broadcast(offsets), RANGE).select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_r_{c}")).alias(f"{prefix}{c}") for c in sums]
    )
