"""Partitioned reads of relational tables over JDBC.

A whole-table JDBC read is one query on one connection, so one task pulls every row.
Giving a numeric partition column with its bounds splits the read into
``num_partitions`` range queries that executors run in parallel; the bounds only
shape the ranges and never filter rows.  Connection settings are always the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a table name or a parenthesised query with an alias).

    With ``partition_column``, its bounds are read first with one small aggregate
    query pushed to the database, then the table is read as parallel range queries.
    """
    options = dict(properties or {})
    options["fetchsize"] = str(fetch_size)
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("dbtable", table).load()
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    bounds = reader.option("dbtable", bounds_query).load().select(F.col("lo"), F.col("hi")).collect()[0]
    if bounds["lo"] is None:
        return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(num_partitions))
        .load()
    )
