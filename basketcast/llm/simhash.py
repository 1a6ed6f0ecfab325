"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is cut into segments.  If two fingerprints differ in at most
``bits`` bits, the differing bits can't exceed every segment's share, so in at least one
segment they differ by no more than that segment's radius.  Each fingerprint is entered
into the tables under every value within the radius (a small Hamming ball); fingerprints
that meet in a table cell are compared in full.

Only distinct fingerprints are indexed, so copies cost nothing.  A cell returns links
enough to connect what belongs together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.components import connected_components
from basketcast.session import materialize

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
SEGMENTS = (22, 21, 21)
#: Most fingerprints compared in one group; larger cells are dealt out in pairs of blocks.
CELL_ROWS = 20_000
_SHINGLES_AT_ONCE = 1 << 17
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]]
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count].tolist(), (ends[-count:] - 1).tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros((8, 8), dtype=np.int64)
    for first in range(0, count, _SHINGLES_AT_ONCE):
        part = slice(first, first + _SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], dtype=np.uint64)
        octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        ones += np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * ones > count).ravel(), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, column: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each whole ``text`` as a signed 64-bit number."""

    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    prints.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(column, F.pandas_udf(prints, "long")("text"))


def segment_radii(segments: int, bits: int) -> list[int]:
    """How far each segment may be off so that no pair within ``bits`` bits is missed:
    the first ``bits % segments + 1`` segments up to the quotient, the others one less."""
    share, rest = divmod(bits, segments)
    return [share if i <= rest else share - 1 for i in range(segments)]


def _ball(size: int, radius: int) -> list[int]:
    """Every pattern of at most ``radius`` set bits among ``size``."""
    found = {0} if radius >= 0 else set()
    for _ in range(radius):
        found |= {x ^ (1 << i) for x in found for i in range(size)}
    return sorted(found)


def table_cells(prints: DataFrame, bits: int = MOST_BITS, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """(cell, fingerprint): each fingerprint under all table keys that it is near to."""
    keys, shift = [], 0
    for i, (size, radius) in enumerate(zip(segments, segment_radii(len(segments), bits))):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << size) - 1)
        keys += [value.bitwiseXOR(flip + (i << 56)) for flip in _ball(size, radius)]
        shift += size
    return prints.select(F.explode(F.array(*keys)).alias("cell"), "fingerprint")


def _deal(cells: DataFrame, most: int) -> DataFrame:
    """``cells`` with a ``part``: groups of a cell that together compare all its rows.

    A cell of at most ``most`` rows is one part.  A larger one is cut into blocks by hash
    and each two blocks meet in a part, so no group exceeds about ``most`` rows.
    """
    large = cells.groupBy("cell").agg(F.count("*").alias("_rows")).where(F.col("_rows") > most)
    large = materialize(large.withColumnRenamed("cell", "_cell"), cells.sparkSession, "large_cells")
    if large.isEmpty():
        return cells.withColumn("part", F.lit(0).cast("long"))
    blocks = F.ceil(F.coalesce("_rows", F.lit(1)) * 2 / most)
    dealt = cells.join(large, F.col("cell") == F.col("_cell"), "left").withColumn("_blocks", blocks)
    dealt = dealt.withColumn("_own", F.pmod(F.xxhash64("fingerprint"), "_blocks"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    part = F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other")
    return dealt.select("cell", "fingerprint", part.alias("part"))


def near_links(prints: DataFrame, bits: int = MOST_BITS, segments: tuple[int, ...] = SEGMENTS, most: int = CELL_ROWS) -> DataFrame:
    """(a, b): links between distinct fingerprints at most ``bits`` apart, enough to
    connect all that are linked.  ``prints`` has one row per fingerprint."""
    dealt = _deal(table_cells(prints, bits, segments), most)
    grouped = dealt.repartition("cell", "part").sortWithinPartitions("cell", "part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, part, values in _whole_groups(batches):
            a, b = _links(cell, part, values, bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return grouped.select("cell", "part", "fingerprint").mapInArrow(compare, "a long, b long").distinct()


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted rows in arrays that end where a group ends."""
    held = [np.zeros((3, 0), dtype=np.int64)]
    for batch in batches:
        now = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        if not now.shape[1]:
            continue
        ends = np.flatnonzero((now[0] != now[0, -1]) | (now[1] != now[1, -1]))
        last = ends[-1] + 1 if ends.size else 0
        before = next((h for h in reversed(held) if h.shape[1]), None)
        if last or (before is not None and (before[:2, -1] != now[:2, 0]).any()):
            cell, part, values = np.concatenate([*held, now[:, :last]], axis=1)
            yield cell, part, values.view(np.uint64)
            held = []
        held.append(now[:, last:])
    cell, part, values = np.concatenate(held, axis=1)
    yield cell, part, values.view(np.uint64)


def _links(cell: np.ndarray, part: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each group: all pairs of small groups at once, trees in large ones."""
    if not cell.size:
        return values, values
    starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (part[1:] != part[:-1])])
    sizes = np.diff(np.r_[starts, cell.size])
    found = [_tree(values[s : s + n], bits) for s, n in zip(starts[sizes > 64], sizes[sizes > 64])]
    small = np.repeat(sizes <= 64, sizes)
    group, values = np.repeat(np.arange(starts.size), sizes)[small], values[small]
    for k in range(1, 64):
        same = np.flatnonzero(group[k:] == group[:-k])
        if not same.size:
            break
        a, b = values[same], values[same + k]
        near = np.bitwise_count(a ^ b) <= bits
        found.append((a[near], b[near]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (values[:0], values[:0])


def _tree(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a group's near fingerprints.  What is connected is compared with
    the rest only, so one cluster of near copies takes few steps."""
    a, b, rest, waiting = [], [], values, []
    while rest.size:
        if waiting:
            now = waiting.pop()
        else:
            now, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ now) <= bits
        if near.any():
            b.append(rest[near])
            a.append(np.full(b[-1].size, now))
            waiting.extend(b[-1])
            rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (values[:0], values[:0])


def near_duplicates(prints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """(fingerprint, component_id) for rows (doc_id, fingerprint).

    component_id: the smallest doc_id among all documents that links connect, equal
    fingerprints included; null where none of them has an id.
    """
    spark = prints.sparkSession
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), spark, "fingerprints")
    roots = connected_components(near_links(first.select("fingerprint"), bits))
    rooted = first.join(roots, F.col("fingerprint") == F.col("id"), "left")
    rooted = rooted.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("_root"))
    rooted = materialize(rooted, spark, "fingerprint_roots")
    least = rooted.groupBy(F.col("_root").alias("_of")).agg(F.min("first").alias("component_id"))
    return rooted.join(least, F.col("_root") == F.col("_of")).select("fingerprint", "component_id", "_root")


def simhash_components(docs: DataFrame) -> DataFrame:
    """Fingerprint (hexadecimal) and component of every document."""
    prints = materialize(with_fingerprint(docs.select("doc_id", "text")).drop("text"), docs.sparkSession, "simhash")
    found = near_duplicates(prints).withColumnRenamed("fingerprint", "_print").drop("_root")
    joined = prints.join(found, F.col("fingerprint") == F.col("_print"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document (smallest doc_id) of each component.

    Repeated rows count as copies.  Of documents without an id, one stays in a component
    where none has an id.
    """
    spark, columns = docs.sparkSession, docs.columns
    packed = docs.select(F.struct("*").alias("_row"), "doc_id", "text")
    printed = materialize(with_fingerprint(packed).drop("text"), spark, "simhash_documents")
    found = near_duplicates(printed.select("doc_id", "fingerprint"))
    # The one row of each component that stays: its first id, and of that id one text.
    first = printed.select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")).distinct()
    first = first.join(found, F.col("_print") == F.col("fingerprint")).where(F.col("_id").eqNullSafe(F.col("component_id")))
    first = first.groupBy("_root", "_id").agg(F.min("_print").alias("_print")).drop("_root")
    kept = printed.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("fingerprint") == F.col("_print")))
    kept = kept.dropDuplicates(["doc_id", "fingerprint"])
    return kept.select(*[F.col("_row")[c].alias(c) for c in columns])


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return simhash_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
