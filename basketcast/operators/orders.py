"""Order versions, order lines and purchase months.

The order extract can repeat a row or carry corrections: the current version of an
order is its row with the greatest ``entered_at``.  Picking it is an aggregation on
``order_id`` with a partial (map-side) step: each order has only a few versions, so no
group is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.sources.tables import ORDER_HEADERS


def current_orders(headers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: the version with the greatest ``entered_at``.

    Rows equal in ``order_id`` and ``entered_at`` are copies, so taking the maximum of
    the struct (``entered_at`` first) is deterministic.  A later version replaces an
    earlier one even where it holds nulls.  ``columns`` limits the carried columns so
    that the scan reads only what the caller needs.
    """
    names = columns or [f.name for f in ORDER_HEADERS.fields]
    rest = [c for c in names if c not in ("order_id", "entered_at")]
    latest = F.max(F.struct("entered_at", *rest)).alias("v")
    out = headers.groupBy("order_id").agg(latest)
    carried = {c: F.col(f"v.{c}").alias(c) for c in [*rest, "entered_at"]}
    return out.select(*[F.col("order_id") if c == "order_id" else carried[c] for c in names])


def upsert_orders(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of order rows into a current-orders table.

    The result does not depend on the order or batching of merges, nor on merging the
    same rows twice, because it is the per-order maximum by ``entered_at`` over the
    union; rows older than the stored version lose.
    """
    names = [f.name for f in ORDER_HEADERS.fields]
    return current_orders(current.select(*names).unionByName(changes.select(*names)))


def order_lines_joined(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Current orders inner-joined to their lines; repeated line rows are kept."""
    orders = current_orders(headers, ["order_id", "customer_id", "order_date", "entered_at"])
    lines = details.select("order_id", "product_id", "quantity", "unit_price")
    return orders.join(lines, "order_id").select(
        "order_id", "customer_id", "order_date", "product_id", "quantity", "unit_price"
    )


def purchase_months(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id, month of year) of every dated purchase.

    Years collapse and quantity is ignored.  Lines are reduced to distinct
    (order_id, product_id) before the join, which shrinks the shuffled side when an
    order repeats a product or a line is delivered twice.
    """
    lines = details.select("order_id", "product_id").distinct()
    return (
        dated_orders(headers).join(lines, "order_id")
        .select(
            "customer_id",
            "product_id",
            F.month("order_date").cast("int").alias("order_month"),
        )
        .distinct()
    )


def dated_orders(headers: DataFrame) -> DataFrame:
    """(order_id, customer_id, order_date) of current orders that have a date."""
    orders = current_orders(headers, ["order_id", "customer_id", "order_date", "entered_at"])
    return orders.where(F.col("order_date").isNotNull()).drop("entered_at")


def of_known(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows (purchases or pairs) whose customer and product exist, matched exactly as stored.

    Semi-joins keep the dimensions out of the output; Spark broadcasts a dimension
    side only when its measured size is under the broadcast threshold.
    """
    return rows.join(customers.select("customer_id"), "customer_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi"
    ).select(*rows.columns)


def unmatched_order_lines(
    headers: DataFrame, details: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Order lines that cannot reach the training panel, with the first reason.

    Reasons, in order: no_order, no_date, no_customer, unknown_customer, no_product,
    unknown_product.  Every check is a left join on a key, so no line is dropped or
    duplicated (dimension keys are unique).
    """
    orders = current_orders(headers, ["order_id", "customer_id", "order_date", "entered_at"]).select(
        "order_id",
        F.lit(True).alias("has_order"),
        "customer_id",
        "order_date",
    )
    known_customers = customers.select("customer_id", F.lit(True).alias("known_customer"))
    known_products = products.select("product_id", F.lit(True).alias("known_product"))
    lines = details.select("order_id", "product_id", "quantity")
    joined = (
        lines.join(orders, "order_id", "left")
        .join(known_customers, "customer_id", "left")
        .join(known_products, "product_id", "left")
    )
    reason = (
        F.when(F.col("has_order").isNull(), "no_order")
        .when(F.col("order_date").isNull(), "no_date")
        .when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("known_customer").isNull(), "unknown_customer")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.col("known_product").isNull(), "unknown_product")
    )
    return (
        joined.select("order_id", "product_id", "quantity", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
