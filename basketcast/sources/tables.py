"""Table schemas and readers.

Every table is read with an explicit schema so that a file with drifted types fails
loudly instead of silently changing the meaning of a column.  Readers take the folder
holding one ``<name>.parquet`` per table; nothing here names a particular folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("picture", T.BinaryType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("supplier_id", T.IntegerType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("quantity_per_unit", T.StringType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("units_in_stock", T.IntegerType()),
        T.StructField("units_on_order", T.IntegerType()),
        T.StructField("reorder_level", T.IntegerType()),
        T.StructField("discontinued", T.BooleanType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "customer_id",
            "company_name",
            "contact_name",
            "contact_title",
            "address",
            "city",
            "region",
            "postal_code",
            "country",
            "phone",
            "fax",
        )
    ]
)

ORDER_HEADERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("required_date", T.DateType()),
        T.StructField("shipped_date", T.DateType()),
        T.StructField("ship_via", T.IntegerType()),
        T.StructField("freight", T.DecimalType(10, 2)),
        T.StructField("ship_name", T.StringType()),
        T.StructField("ship_address", T.StringType()),
        T.StructField("ship_city", T.StringType()),
        T.StructField("ship_region", T.StringType()),
        T.StructField("ship_postal_code", T.StringType()),
        T.StructField("ship_country", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

ORDER_DETAILS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("quantity", T.LongType()),
        T.StructField("discount", T.FloatType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The scoring history: one labelled row per active pair and month.
PANEL = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_month", T.IntegerType()),
        T.StructField("has_purchased", T.IntegerType()),
    ]
)

SCHEMAS = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_details": ORDER_DETAILS,
    "score_requests": SCORE_REQUESTS,
    "request_log": REQUEST_LOG,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of the shop with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Shop:
    """Lazy accessors for the tables of one shop folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def order_headers(self) -> DataFrame:
        return self.table("order_headers")

    @property
    def order_details(self) -> DataFrame:
        return self.table("order_details")

    @property
    def score_requests(self) -> DataFrame:
        return self.table("score_requests")

    @property
    def request_log(self) -> DataFrame:
        return self.table("request_log")
