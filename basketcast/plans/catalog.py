"""Catalogue listings: products and categories as rows and as JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.session import new_folder
from basketcast.sources.files import write_json_records
from basketcast.sources.tables import CATEGORIES, PRODUCTS, Shop

PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]
CATEGORY_COLUMNS = [f.name for f in CATEGORIES.fields]

LIST_PRODUCTS_SQL = f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM products"
LIST_CATEGORIES_SQL = f"SELECT {', '.join(CATEGORY_COLUMNS)} FROM categories"
# Text fields are compared as parsed JSON, so key order and spacing do not matter.
JSON_RECORDS_SQL = (
    "SELECT product_id, CAST(json_object("
    + ", ".join(f"'{c}', {c}" for c in PRODUCT_COLUMNS)
    + ") AS VARCHAR) AS record FROM products"
)


def list_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product row with its ten columns unchanged; also written as JSON records
    (one object per line, null fields kept) to a new workspace folder."""
    rows = Shop(spark, base_dir).products.select(*PRODUCT_COLUMNS)
    write_json_records(rows, new_folder(spark, "listings", "products"))
    return rows


def list_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category row, picture bytes included; also written as JSON records."""
    rows = Shop(spark, base_dir).categories.select(*CATEGORY_COLUMNS)
    write_json_records(rows, new_folder(spark, "listings", "categories"))
    return rows


def json_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON object text per product, keyed by the column names; nulls kept."""
    products = Shop(spark, base_dir).products
    record = F.to_json(F.struct(*PRODUCT_COLUMNS), {"ignoreNullFields": "false"})
    return products.select("product_id", record.alias("record"))
