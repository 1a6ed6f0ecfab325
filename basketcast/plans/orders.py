"""Order jobs: the current-orders table, joined lines, purchase months and the lines
that never reach the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators import orders
from basketcast.session import new_folder
from basketcast.sources.snapshots import SnapshotTable
from basketcast.sources.tables import ORDER_HEADERS, Shop

HEADER_COLUMNS = [f.name for f in ORDER_HEADERS.fields]

CURRENT_ORDERS_CTE = (
    "cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY order_id ORDER BY entered_at DESC) AS rn FROM order_headers) WHERE rn = 1)"
)
PURCHASE_MONTHS_CTE = (
    "pm AS (SELECT DISTINCT c.customer_id, d.product_id, CAST(month(c.order_date) AS INTEGER) AS order_month "
    "FROM cur c JOIN order_details d ON c.order_id = d.order_id WHERE c.order_date IS NOT NULL)"
)

ORDER_UPSERT_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT {', '.join(HEADER_COLUMNS)} FROM cur"
ORDER_LINES_JOINED_SQL = (
    f"WITH {CURRENT_ORDERS_CTE} SELECT c.order_id, c.customer_id, c.order_date, d.product_id, d.quantity, "
    "d.unit_price FROM cur c JOIN order_details d ON c.order_id = d.order_id"
)
PURCHASE_MONTHS_SQL = f"WITH {CURRENT_ORDERS_CTE}, {PURCHASE_MONTHS_CTE} SELECT * FROM pm"
UNMATCHED_ORDER_LINES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT d.order_id, d.product_id, d.quantity,
  CASE WHEN c.order_id IS NULL THEN 'no_order'
       WHEN c.order_date IS NULL THEN 'no_date'
       WHEN c.customer_id IS NULL THEN 'no_customer'
       WHEN c.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
       WHEN d.product_id IS NULL THEN 'no_product'
       WHEN d.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
  END AS reason
FROM order_details d LEFT JOIN cur c ON d.order_id = c.order_id
WHERE reason IS NOT NULL
"""


def upsert_into(table: SnapshotTable, changes: DataFrame, number: int | None = None) -> DataFrame:
    """Merge ``changes`` into the keyed table and commit a new snapshot.

    Committing under the same ``number`` again (a replay) writes the same snapshot.
    """
    before = None if number is None else number
    merged = orders.upsert_orders(table.read(before=before), changes)
    committed = table.commit(merged, number)
    return table.spark.read.schema(table.schema).parquet(table.snapshot_path(committed))


def order_upsert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the order extract into the persistent current-orders table in ``folder``: one
    row per order, the version with the greatest ``entered_at``.  By default the table is
    a new one in the workspace."""
    table = SnapshotTable(spark, folder or new_folder(spark, "tables", "current_orders"), ORDER_HEADERS)
    return upsert_into(table, Shop(spark, base_dir).order_headers)


def order_lines_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders inner-joined to their lines."""
    shop = Shop(spark, base_dir)
    return orders.order_lines_joined(shop.order_headers, shop.order_details)


def purchase_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (customer, product, month of year) of every dated purchase."""
    shop = Shop(spark, base_dir)
    return orders.purchase_months(shop.order_headers, shop.order_details)


def unmatched_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines that add nothing to the panel, with the first reason."""
    shop = Shop(spark, base_dir)
    return orders.unmatched_order_lines(shop.order_headers, shop.order_details, shop.customers, shop.products)
