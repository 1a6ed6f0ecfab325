"""File sinks and sources: JSON records, CSV scoring history and published versions.

A published version is one folder holding everything scoring needs, written together:
the fitted model, the three encoders, the scoring history and the feature options.
A small registry table in the workspace lists versions with the input they were built
from, so a scoring job loads the latest one instead of retraining.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketcast.session import workspace
from basketcast.sources.tables import PANEL

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("fingerprint", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("created_at", T.DoubleType()),
        T.StructField("options", T.StringType()),
    ]
)


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row and line, with null fields written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


# An unquoted empty field means null and a quoted one ("") the empty text; the reader
# maps null to this character, which text fields do not contain, so that "" stays "".
_NULL_MARK = "\u0000"


# Line breaks in text are written as these marks, so that a row stays one line.
_MARKS = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))

# Rows in one file.  A compressed file is read by one task, so its size is bounded.
_ROWS_PER_FILE = 5_000_000


def _replaced(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    texts = {name: F.col(name) for name, kind in df.dtypes if kind == "string"}
    for old, new in pairs:
        texts = {name: F.replace(text, F.lit(old), F.lit(new)) for name, text in texts.items()}
    return df.withColumns(texts) if texts else df


def write_csv(df: DataFrame, path: str) -> None:
    """Gzipped CSV text with a header row, overwriting what was there.  Values keep their
    leading and trailing spaces (Spark's writer trims them unless told not to), and
    empty text is written quoted so that it is not read back as null.  Line breaks and
    percent signs in text are percent-encoded."""
    (
        _replaced(df, _MARKS).write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """A Parquet table in its smallest form, overwriting what was there."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_history_csv(panel: DataFrame, path: str) -> None:
    """The scoring history as CSV text with a header row, overwriting what was there."""
    write_csv(panel.select(*PANEL.fieldNames()), path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV scoring history back with its declared schema (no inference)."""
    written = (
        spark.read.schema(PANEL)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARK)
        .csv(path)
    )
    return _replaced(written, [(mark, text) for text, mark in reversed(_MARKS)])


def _registry_path(spark: SparkSession) -> str:
    return f"{workspace(spark)}/registry"


def register_version(spark: SparkSession, fingerprint: str, version: str, options: dict) -> None:
    """Record a completed version; written last, so a listed version is complete."""
    row = [(fingerprint, version, time.time(), json.dumps(options, sort_keys=True))]
    spark.createDataFrame(row, REGISTRY_SCHEMA).coalesce(1).write.mode("append").parquet(_registry_path(spark))


def _latest(spark: SparkSession, fingerprint: str) -> Row | None:
    try:
        reg = spark.read.schema(REGISTRY_SCHEMA).parquet(_registry_path(spark))
    except AnalysisException:
        return None
    return reg.where(F.col("fingerprint") == fingerprint).orderBy(F.col("created_at").desc()).first()


def latest_version(spark: SparkSession, fingerprint: str) -> str | None:
    """Folder of the newest version registered under a fingerprint."""
    row = _latest(spark, fingerprint)
    return row["version"] if row else None


def latest_options(spark: SparkSession, fingerprint: str) -> dict | None:
    """Options of the newest version registered under a fingerprint."""
    row = _latest(spark, fingerprint)
    return json.loads(row["options"]) if row else None
