"""The sales summary kept current while order lines arrive.

Lines are deduplicated by Spark's streaming state (an exact repeat counts once even
when its copies arrive in different batches), joined to the static catalogue, and
summed per product name in a streaming aggregation.  After every micro-batch the
complete per-name table, one row per name, is turned into the summary row and
published as a snapshot numbered by the batch id, so a replayed batch rewrites the
same snapshot.  Restarts resume from the checkpoint without loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketcast.operators import sales
from basketcast.session import new_folder
from basketcast.sources.snapshots import SnapshotTable
from basketcast.sources.tables import ORDER_DETAILS, Shop
from basketcast.streaming.common import run_available, table_stream

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_sales_amount", T.DoubleType()),
        T.StructField("total_items_sold", T.LongType()),
        T.StructField("most_sold_product", T.StringType()),
        T.StructField("most_sold_quantity", T.LongType()),
    ]
)


def start_summary(lines: DataFrame, products: DataFrame, output: SnapshotTable, checkpoint: str) -> None:
    """Run the summary over every available line, publishing after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        output.commit(sales.summary_from_names(batch), number=batch_id)

    # Exact repeats count once even across batches: deduplication keeps the seen lines
    # in the stream's state.
    distinct = lines.dropDuplicates(sales.LINE_COLUMNS)
    per_name = sales.sales_by_name(distinct, products, pre_aggregate=False)
    writer = per_name.writeStream.outputMode("complete").foreachBatch(publish)
    run_available(writer, checkpoint)


def sales_summary_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the order lines of ``base_dir`` through the summary and return the
    summary published after the last batch.  A later call with the same ``folder`` goes
    on from its checkpoint."""
    folder = folder or new_folder(spark, "streams", "sales_summary")
    output = SnapshotTable(spark, f"{folder}/summary", SUMMARY_SCHEMA)
    lines = table_stream(spark, base_dir, "order_details", ORDER_DETAILS)
    start_summary(lines, Shop(spark, base_dir).products, output, f"{folder}/checkpoint")
    return output.read()
