"""Sales reports: units per product name, the best seller, totals and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import sales
from basketcast.sources.tables import Shop

_LINES = "lines AS (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_details)"
_PER_NAME = (
    "per_name AS (SELECT p.product_name, CAST(SUM(l.quantity) AS BIGINT) AS units "
    "FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_name)"
)
_TOP = "top AS (SELECT product_name, units FROM per_name ORDER BY units DESC NULLS LAST, product_name ASC LIMIT 1)"

PRODUCT_SALES_SQL = f"WITH {_LINES}, {_PER_NAME} SELECT product_name, units FROM per_name"
TOP_PRODUCT_SQL = f"WITH {_LINES}, {_PER_NAME}, {_TOP} SELECT product_name, units FROM top"
SALES_TOTALS_SQL = (
    f"WITH {_LINES} SELECT CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS revenue, "
    "CAST(SUM(quantity) AS BIGINT) AS units FROM lines"
)
SALES_SUMMARY_SQL = (
    f"WITH {_LINES}, {_PER_NAME}, {_TOP}, "
    "totals AS (SELECT SUM(quantity * unit_price) AS revenue, SUM(quantity) AS units FROM lines) "
    "SELECT CAST(t.revenue AS DOUBLE) AS total_sales_amount, CAST(t.units AS BIGINT) AS total_items_sold, "
    "top.product_name AS most_sold_product, CAST(top.units AS BIGINT) AS most_sold_quantity "
    "FROM totals t, top"
)


def _lines(spark: SparkSession, base_dir: str):
    shop = Shop(spark, base_dir)
    return sales.distinct_lines(shop.order_details), shop.products


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold per exact product name, over distinct lines that join a product."""
    lines, products = _lines(spark, base_dir)
    return sales.product_sales(lines, products)


def top_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-selling product name by units (ties to the smaller name)."""
    lines, products = _lines(spark, base_dir)
    return sales.best_seller(sales.product_sales(lines, products))


def sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact decimal revenue and total units over all distinct lines."""
    lines, _ = _lines(spark, base_dir)
    return sales.sales_totals(lines)


def sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row sales summary of the shop."""
    lines, products = _lines(spark, base_dir)
    return sales.sales_summary(lines, products)
