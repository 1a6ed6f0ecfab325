"""Bounded blocks of vectors, for comparing large groups block by block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: str) -> Column:
    """Whether a vector can be compared: not null, empty or zero, all components finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(column, lambda x: x != 0), F.lit(False))


def in_blocks(rows: DataFrame, group: list[str], size: int) -> DataFrame:
    """(group, block, members): ``rows`` (id, vector, group columns) in arrays of about
    ``size``.  A large group has many blocks, chosen by a hash of the id, so that none
    grows with the data."""
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("_blocks"))
    dealt = rows.join(counts, group).withColumn("block", F.pmod(F.xxhash64("id"), "_blocks").cast("int"))
    return dealt.groupBy(*group, "block").agg(F.collect_list(F.struct("id", "vector")).alias("members"))


def members(value: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors (one row each) of a block, in the order of the ids."""
    ids, vectors = value.values.flatten()
    ids = ids.to_numpy(zero_copy_only=False)
    table = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(ids.size, -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], table[order]
