"""Stream sources and the run-to-completion helper shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder``: every new file is new rows.

    ``file_name`` restricts the stream to files of that name (a folder holding one
    file per table); ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """A stream of one table of a shop folder, stored either as a single
    ``<name>.parquet`` file in the folder or as a ``<name>.parquet`` folder of files."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return read_stream(spark, path, schema)
    return read_stream(spark, base_dir, schema, file_name=f"{name}.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run with the same
    checkpoint resumes after the last committed batch.

    State is kept on the executors' disks, so it may outgrow their memory; a checkpoint
    keeps the kind of store that it began with.
    """
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
