"""Session settings and the shared workspace where jobs publish artefacts.

Published versions (model, encoders, history), stream checkpoints and materialised
tables go under the folder the cluster names in ``spark.checkpoint.dir``: on a cluster
that is shared storage every executor can reach.  A local session without that
setting gets a fresh scratch folder, which is only acceptable because a local
session has a single machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs are planned for: adaptive execution re-plans joins from runtime
# sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName("basketcast")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """The shared folder for artefacts and checkpoints of this session."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a shared folder: jobs publish artefacts there"
            )
        root = tempfile.mkdtemp(prefix="basketcast-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the workspace (created lazily by writers)."""
    return "/".join([workspace(spark), *parts, uuid.uuid4().hex])


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """While it is open, what a query shuffled leaves the disks when that query ends.

    Otherwise shuffled rows stay until the driver next collects garbage, so that a job of
    many steps holds those of all its steps at once.
    """
    before = spark.conf.get(FREE_SHUFFLES_KEY, None)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES_KEY)
        else:
            spark.conf.set(FREE_SHUFFLES_KEY, before)


def materialize(df: DataFrame, spark: SparkSession, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the workspace and read it back, cutting its lineage.

    A lost executor then re-reads the written table instead of recomputing the whole
    upstream plan, and later stages see exact row counts.  ``zstd`` as ``compression`` makes
    long tables smaller.
    """
    path = new_folder(spark, "tables", name)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)
