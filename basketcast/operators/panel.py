"""The labelled customer x product x month panel.

The dense panel is every customer by every product by month 1..12.  Training only
uses pairs bought at least once (the active panel), so the active panel is built
pair-first: purchases are grouped per pair into their set of months (at most twelve
values, however many orders the pair has), and each pair is expanded to its twelve
labelled months.  That costs one shuffle on the pair and never materialises the
grid, which at realistic sizes is billions of rows to keep a few percent.

The dense grid itself is still offered for callers who ask for it; it is a Cartesian
product by definition and is only ever built when requested.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import MONTHS_PER_YEAR, month_label

PAIR = ["customer_id", "product_id"]
MONTHS_COL = "months"
# Customer-product cells that one task runs through, and products that are looked up together.
CELLS_PER_TASK = 50_000_000
PRODUCTS_PER_SHELF = 1_000


def all_months() -> F.Column:
    """The months of the year, 1..12, as an array to explode."""
    return F.sequence(F.lit(1), F.lit(MONTHS_PER_YEAR))


def pair_months(purchases: DataFrame) -> DataFrame:
    """One row per bought pair with the set of months it bought in.

    ``collect_set`` is bounded by twelve values per pair and aggregates partially on
    the map side, so a customer or product with a huge share of the orders adds rows
    to many small groups, not one large one.
    """
    return purchases.groupBy(*PAIR).agg(F.array_sort(F.collect_set("order_month")).alias(MONTHS_COL))


def bought_months(orders: DataFrame, details: DataFrame, periods: dict[str, Column] | None = None) -> DataFrame:
    """What :func:`pair_months` gives for the lines of dated ``orders`` (one row per order).

    The months of a pair travel as bits of one number, so repeated lines and orders fold
    into it before the shuffle, which is on the whole pair: no customer or product gathers
    in one task.  ``periods`` asks for several sets at once: each is named and takes the
    orders that fulfil its condition.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.month("order_date"))
    bits = {name: F.when(within, bit).otherwise(0) for name, within in (periods or {MONTHS_COL: F.lit(True)}).items()}
    lines = orders.select("order_id", "customer_id", *[b.alias(name) for name, b in bits.items()])
    pairs = lines.join(details.select("order_id", "product_id"), "order_id").groupBy(*PAIR).agg(*[F.bit_or(name).alias(name) for name in bits])
    return pairs.select(*PAIR, *[_months_of(name).alias(name) for name in bits])


def _months_of(bits: str) -> Column:
    return F.filter(all_months(), lambda m: F.getbit(bits, m) == 1)


def expand_months(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Twelve labelled rows per pair from its month set (null set: never bought);
    columns named in ``keep`` are carried along."""
    label = F.coalesce(F.array_contains(F.col(MONTHS_COL), F.col("order_month")), F.lit(False))
    return pairs.select(*PAIR, *keep, F.explode(all_months()).alias("order_month"), MONTHS_COL).select(
        *PAIR, *keep, "order_month", label.cast("int").alias("has_purchased")
    )


def active_panel(known: DataFrame) -> DataFrame:
    """Twelve labelled months for every pair with at least one known purchase."""
    return expand_months(pair_months(known))


def _grid_tasks(customers: DataFrame, n_products: int) -> int:
    """Tasks for the grid, which is far larger than the tables that it is made of."""
    return max(1, math.ceil(customers.count() * n_products / CELLS_PER_TASK))


def candidate_grid(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer x every product x month 1..12 (a Cartesian product by definition)."""
    return pair_grid(customers, products).select(*PAIR, F.explode(all_months()).alias("order_month"))


def pair_grid(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every customer x every product (a Cartesian product by definition).

    Every task gets the product ids and runs through them for each of its customers, so
    the grid is neither shuffled nor kept.
    """
    ids = customers.select("customer_id").repartition(_grid_tasks(customers, products.count()))
    return ids.crossJoin(F.broadcast(products.select("product_id")))


def labelled_pairs(customers: DataFrame, products: DataFrame, known: DataFrame) -> DataFrame:
    """Every customer x every product with the pair's set of purchase months, null if it
    was never bought.

    A join of the grid to the purchases would shuffle every cell.  Products are put on
    shelves instead: what a customer bought from one shelf is joined to the customer, and
    looked up when the shelf's products are run through.  ``known`` are purchases, or bought
    pairs that have their month sets already.
    """
    n_products = products.count()
    shelves = max(1, math.ceil(n_products / PRODUCTS_PER_SHELF))
    shelf = F.pmod(F.xxhash64("product_id"), F.lit(shelves)).cast("int").alias("_shelf")
    pairs = known if MONTHS_COL in known.columns else pair_months(known)
    bought = (
        pairs.groupBy("customer_id", shelf)
        .agg(F.map_from_entries(F.collect_list(F.struct("product_id", MONTHS_COL))).alias("_bought"))
    )
    visits = customers.select("customer_id", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("_shelf"))
    visits = visits.repartition(_grid_tasks(customers, n_products), "customer_id", "_shelf").join(bought, ["customer_id", "_shelf"], "left")
    cells = visits.join(F.broadcast(products.select("product_id", shelf)), "_shelf")
    return cells.select(*PAIR, F.try_element_at("_bought", F.col("product_id")).alias(MONTHS_COL))


def dense_panel(customers: DataFrame, products: DataFrame, known: DataFrame) -> DataFrame:
    """Label every candidate cell with whether the pair bought in that month."""
    return expand_months(labelled_pairs(customers, products, known)).select(
        *PAIR, "order_month", month_label(F.col("order_month")).alias("month_label"), "has_purchased"
    )


def with_pair_total(panel: DataFrame) -> DataFrame:
    """Attach each pair's sum of ``has_purchased`` to every row of a panel."""
    w = Window.partitionBy(*PAIR)
    return panel.withColumn("pair_total", F.sum("has_purchased").over(w).cast("long"))


def active_from_dense(panel: DataFrame) -> DataFrame:
    """Keep the pairs of a labelled panel that bought in at least one month."""
    return with_pair_total(panel).where(F.col("pair_total") > 0).drop("pair_total")


def class_counts(panel: DataFrame) -> DataFrame:
    """Rows per class of ``has_purchased``; both classes always present."""
    counts = panel.groupBy("has_purchased").agg(F.count(F.lit(1)).alias("n"))
    classes = panel.sparkSession.createDataFrame([(0,), (1,)], "has_purchased int")
    return classes.join(F.broadcast(counts), "has_purchased", "left").select(
        "has_purchased", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def panel_counts(customers: DataFrame, products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dense and active panel sizes in closed form, without building either panel, from the
    bought pairs with their month sets.

    dense rows = customers x products x 12; positives = known purchase months;
    active pairs = distinct pairs among them; active rows = 12 x active pairs.
    """
    # Each input contributes to its own counter; one global sum adds them up, so the
    # three inputs meet in a single aggregate instead of a join of one-row tables.
    def contribution(df: DataFrame, c: int, p: int, m, a: int) -> DataFrame:
        return df.select(
            F.lit(c).cast("long").alias("n_customers"),
            F.lit(p).cast("long").alias("n_products"),
            (m if isinstance(m, F.Column) else F.lit(m)).cast("long").alias("positives"),
            F.lit(a).cast("long").alias("active_pairs"),
        )

    rows = (
        contribution(customers, 1, 0, 0, 0)
        .unionByName(contribution(products, 0, 1, 0, 0))
        .unionByName(contribution(pairs, 0, 0, F.size(MONTHS_COL), 1))
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_customers", "n_products", "positives", "active_pairs")])
    )
    dense = F.col("n_customers") * F.col("n_products") * MONTHS_PER_YEAR
    return rows.select(
        dense.cast("long").alias("dense_rows"),
        F.col("positives"),
        (dense - F.col("positives")).cast("long").alias("dense_negatives"),
        F.col("active_pairs").cast("long").alias("active_pairs"),
        (F.col("active_pairs") * MONTHS_PER_YEAR).cast("long").alias("active_rows"),
        (F.col("active_pairs") * MONTHS_PER_YEAR - F.col("positives")).cast("long").alias("active_negatives"),
    )


def dense_class_counts(customers: DataFrame, products: DataFrame, pairs: DataFrame) -> DataFrame:
    """Class counts of the dense panel in closed form: negatives = cells - positives."""
    c = panel_counts(customers, products, pairs)
    return c.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("has_purchased"), F.col("dense_negatives").alias("n")),
                F.struct(F.lit(1).alias("has_purchased"), F.col("positives").alias("n")),
            )
        ).alias("c")
    ).select("c.has_purchased", "c.n")


def pair_purchase_counts(customers: DataFrame, products: DataFrame, known: DataFrame) -> DataFrame:
    """Purchase months of every customer x product pair, zeros included."""
    months = F.col(MONTHS_COL)
    return labelled_pairs(customers, products, known).select(
        *PAIR, F.when(months.isNull(), F.lit(0)).otherwise(F.size(months)).cast("long").alias("months")
    )


def approx_active_counts(known: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated active pairs and positives from HyperLogLog sketches.

    Each task sketches its purchases and only the fixed-size sketches are merged.
    """
    return known.agg(
        F.approx_count_distinct(F.struct(*PAIR), relative_sd).cast("long").alias("active_pairs"),
        F.approx_count_distinct(F.struct(*PAIR, "order_month"), relative_sd).cast("long").alias("positives"),
    )
