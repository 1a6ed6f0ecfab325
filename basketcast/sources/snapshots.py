"""A keyed table kept as numbered Parquet snapshots.

Each commit writes a complete new snapshot folder and then appends one row to the
table's commit log; readers take the newest logged snapshot, so a half-written
snapshot is never read.  Committing under an explicit number (for example a stream's
batch id) overwrites that same snapshot on a replay, which makes a replayed commit
idempotent.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = T.StructType([T.StructField("snapshot", T.LongType()), T.StructField("committed_at", T.DoubleType())])


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except AnalysisException:
            return None

    def latest(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("snapshot")).collect()[0][0]
        return None if row is None else int(row)

    def snapshot_path(self, number: int) -> str:
        return f"{self.path}/snapshot={number}"

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (below ``before`` if given), or an empty table."""
        log = self._log()
        number = None
        if log is not None:
            if before is not None:
                log = log.where(F.col("snapshot") < before)
            row = log.agg(F.max("snapshot")).collect()[0][0]
            number = None if row is None else int(row)
        if number is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.snapshot_path(number))

    def commit(self, df: DataFrame, number: int | None = None) -> int:
        if number is None:
            latest = self.latest()
            number = 0 if latest is None else latest + 1
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.snapshot_path(number))
        self.spark.createDataFrame([(number, time.time())], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_log"
        )
        return number
