"""Sales reporting over order lines.

Lines are the distinct rows of the order-line table (a line delivered twice counts
once).  All sums are partial aggregations, so a best-selling product that carries a
large share of the lines is pre-summed on every executor before the shuffle.
Revenue is summed as an exact decimal and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def distinct_lines(details: DataFrame) -> DataFrame:
    return details.select(*LINE_COLUMNS).distinct()


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units per product name over lines that join a product.

    Units are pre-summed per product id before the join, so the join sees one row per
    product instead of one per line; names are exact text, and equal names of
    different products merge.
    """
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = per_product.join(products.select("product_id", "product_name"), "product_id")
    return named.groupBy("product_name").agg(F.sum("units").cast("long").alias("units"))


def best_seller(sales: DataFrame) -> DataFrame:
    """The name with the greatest units; ties to the smaller name, null units last.

    A single global ``min`` over an ordering struct (a partial aggregation) instead of
    a sort of all names.  One row, none when ``sales`` is empty.
    """
    order = F.struct(
        F.col("units").isNull().alias("_null"),
        (-F.col("units")).alias("_neg_units"),
        F.col("product_name").alias("product_name"),
        F.col("units").alias("units"),
    )
    top = sales.agg(F.min(order).alias("t"), F.count(F.lit(1)).alias("_n"))
    return top.where(F.col("_n") > 0).select("t.product_name", "t.units")


def top_products(sales: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-selling names (a top-k report; ties by name)."""
    return sales.orderBy(F.col("units").desc_nulls_last(), F.col("product_name").asc()).limit(k)


def sales_totals(lines: DataFrame) -> DataFrame:
    """Exact decimal revenue (quantity x unit price, no discount) and total units."""
    revenue = F.sum(F.col("quantity").cast("decimal(20,0)") * F.col("unit_price"))
    return lines.agg(
        revenue.cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )


def sales_by_name(lines: DataFrame, products: DataFrame, pre_aggregate: bool = True) -> DataFrame:
    """Units and exact revenue per product name over all lines; lines of unknown or
    missing products form the null-name group, which counts toward totals only.

    With ``pre_aggregate`` the lines are first summed per product id, so the join and
    the name grouping see one row per product (a streaming query, which allows one
    aggregation, passes False).
    """
    revenue = F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")
    if pre_aggregate:
        lines = lines.groupBy("product_id").agg(F.sum("quantity").alias("quantity"), F.sum(revenue).alias("revenue"))
        revenue = F.col("revenue")
    named = lines.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.groupBy("product_name").agg(F.sum("quantity").alias("units"), F.sum(revenue).alias("revenue"))


def summary_from_names(per_name: DataFrame) -> DataFrame:
    """The one-row summary from :func:`sales_by_name`, in a single aggregate: totals
    over every group, and the best seller as the minimum of an ordering struct in
    which the null-name group and null units sort last.  No row when no line names a
    product."""
    best = F.min(
        F.struct(
            F.col("product_name").isNull().alias("_no_name"),
            F.col("units").isNull().alias("_no_units"),
            (-F.col("units")).alias("_neg_units"),
            F.col("product_name").alias("product_name"),
            F.col("units").alias("units"),
        )
    )
    one = per_name.agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        best.alias("best"),
    )
    return one.where(F.col("best.product_name").isNotNull()).select(
        F.col("revenue").cast("double").alias("total_sales_amount"),
        F.col("units").alias("total_items_sold"),
        F.col("best.product_name").alias("most_sold_product"),
        F.col("best.units").cast("long").alias("most_sold_quantity"),
    )


def sales_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row: total revenue and units over all lines, and the best seller with its
    units; no row when no line joins a product.  The distinct lines are shuffled once:
    totals and best seller come from the same per-name aggregate."""
    return summary_from_names(sales_by_name(lines, products))
