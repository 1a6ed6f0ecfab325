"""Purchase months kept current while order headers and lines arrive.

Headers and lines arrive as two streams, unioned into one so that each micro-batch
sees both kinds.  Every customer, product and month has a support: the number of orders
whose current version (the latest ``entered_at``) stands for it.  A batch adds its headers
and lines to two logs, looks up what those logs hold of the same orders, and writes by how
much each support changes.  Nothing else is read in full or written again.

So a line that arrives before its header counts once the header arrives; old or repeated
rows change nothing; and a correction that moves an order to another month or customer
takes its support from the old month, which goes when no other order supports it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcast.session import new_folder
from basketcast.sources.batch_log import BatchLog
from basketcast.sources.tables import ORDER_DETAILS, ORDER_HEADERS
from basketcast.streaming.common import run_available, table_stream

ORDER_STATE = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)
LINE_KEYS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("product_id", T.LongType())])
MONTHS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_month", T.IntegerType()),
    ]
)
CHANGES = T.StructType([*MONTHS.fields, T.StructField("change", T.LongType())])


class OrderMonthState:
    """The logs of headers, lines and changes of support under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = BatchLog(spark, f"{folder}/order_versions", ORDER_STATE)
        self.lines = BatchLog(spark, f"{folder}/line_keys", LINE_KEYS)
        self.changes = BatchLog(spark, f"{folder}/purchase_months", CHANGES)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("order_id").isNotNull()).persist()
        try:
            self.orders.write(batch.where(F.col("kind") == "header"), batch_id)
            self.lines.write(batch.where(F.col("kind") == "line").distinct(), batch_id)
            ids = batch.select("order_id")
            least, most = ids.agg(F.min("order_id"), F.max("order_id")).first()
            versions, lines = (_of_orders(log.read(), ids, least, most, batch_id) for log in (self.orders, self.lines))
            self.changes.write(support_changes(versions, lines, batch_id), batch_id)
        finally:
            batch.unpersist()

    def read_months(self) -> DataFrame:
        """The customers, products and months that current orders support."""
        support = self.changes.read().groupBy(*MONTHS.fieldNames()).agg(F.sum("change").alias("support"))
        return support.where(F.col("support") > 0).select(*MONTHS.fieldNames())


def _of_orders(log: DataFrame, ids: DataFrame, least: int | None, most: int | None, batch_id: int) -> DataFrame:
    """The rows of a batch, and those of earlier ones for the same orders.  The range of ids
    lets the scan skip files by their statistics: ids of new orders follow those of old ones."""
    earlier = log.where((F.col("batch") < batch_id) & F.col("order_id").between(least, most))
    return log.where(F.col("batch") == batch_id).unionByName(earlier.join(ids, "order_id", "left_semi"))


def support_changes(versions: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
    """By how much a batch changes the support of each customer, product and month, from all
    versions and lines up to it of the orders that it names."""
    version = F.struct("entered_at", "customer_id", "order_date")
    before = F.max(F.when(F.col("batch") < batch_id, version)).alias("before")
    of_order = versions.groupBy("order_id").agg(before, F.max(version).alias("after"))
    of_line = lines.groupBy("order_id", "product_id").agg(F.min("batch").alias("since"))

    def supported(name: str, change: Column) -> Column:
        month = F.month(f"{name}.order_date").cast("int").alias("order_month")
        return F.struct(F.col(f"{name}.customer_id").alias("customer_id"), month, change.cast("long").alias("change"))

    lost = supported("before", F.when(F.col("since") < batch_id, -1).otherwise(0))
    both = of_order.join(of_line, "order_id").select("product_id", F.explode(F.array(lost, supported("after", F.lit(1)))).alias("m"))
    changes = both.where(F.col("m.order_month").isNotNull()).select("m.customer_id", "product_id", "m.order_month", "m.change")
    return changes.groupBy(*MONTHS.fieldNames()).agg(F.sum("change").alias("change")).where(F.col("change") != 0)


def arrivals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of both kinds of rows, with the columns of either kind."""
    h = headers.select(
        F.lit("header").alias("kind"),
        "order_id",
        "customer_id",
        "order_date",
        "entered_at",
        F.lit(None).cast("long").alias("product_id"),
    )
    ln = lines.select(
        F.lit("line").alias("kind"),
        "order_id",
        F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("timestamp").alias("entered_at"),
        "product_id",
    )
    return h.unionByName(ln)


def start_order_months(headers: DataFrame, lines: DataFrame, state: OrderMonthState, checkpoint: str) -> None:
    writer = arrivals(headers, lines).writeStream.foreachBatch(state.merge)
    run_available(writer, checkpoint)


def order_stream_purchase_months(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the order headers and lines of ``base_dir`` and return the maintained
    purchase-months table after the last batch.  A later call with the same ``folder``
    goes on from its checkpoint."""
    folder = folder or new_folder(spark, "streams", "purchase_months")
    state = OrderMonthState(spark, folder)
    headers = table_stream(spark, base_dir, "order_headers", ORDER_HEADERS)
    lines = table_stream(spark, base_dir, "order_details", ORDER_DETAILS)
    start_order_months(headers, lines, state, f"{folder}/checkpoint")
    return state.read_months()
