"""Passages that repeat, exactly or nearly, in other documents.

A passage is at least 50 words; two passages match when their five-word shingles have a
Jaccard similarity of 0.8 or more.

For each of several hash functions the Cartesian tree over a text's shingle hashes has one
node for every run of shingles that shares a minimum.  The nodes wide enough to hold a
passage are the text's compact windows: together they stand for the min-hash of every
possible passage, in a few rows per hundred words.  Windows with equal minima are linked
to the first document among them.  Where such windows of at least two hash functions
overlap, the document and those it was linked to are compared word by word.

The first document with a minimum need not have the passage around it.  So where all hash
functions find shared minima and no match was found, each run of 50 words is looked up as a
whole, and the document is compared with the first one that has it too.

A passage can also be edited again and again, until it resembles a later version but no
longer the first.  Each comparison therefore notes the few shingles by which a text departs
from the earlier one amid shared words.  Where it found no match, the document is compared
with the first one that departs in the same way.

A minimum that very many documents share never gathers in one task: each batch of texts
links its own documents to its first one and passes on only that.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.session import materialize

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
HASHES = 5
_WIDTH = PASSAGE_WORDS - SHINGLE_WORDS + 1
_BLOCK = 1 << 20
_SEEDS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(HASHES)], dtype=np.uint64)
_LINK = "rank long, key long, span long, hash int, to_rank long, to_key long, to_span long"
_PAIR = "key long, to_key long, rank long, to_rank long, first long, last long, to_first long, to_last long, kind long"
#: Kinds of pairs: two documents; or a document with itself, for the parts where every hash
#: function finds minima that other documents have too, or that earlier ones have.
_PAIRED, _SHARED, _PRECEDED = range(3)
_FOUND = "key long, rank long, to_rank long, first_word long, n_words long, edit long, matched boolean"
_FOUND_NAMES = [column.split()[0] for column in _FOUND.split(", ")]
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def word_codes(text: str | None) -> np.ndarray:
    """A 16-bit code for every word, whatever its case.  Fifty of them in a row never
    agree by chance."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)).astype(np.uint16)


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run of five words."""
    count = codes.size - SHINGLE_WORDS + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    wide, h = codes.astype(np.uint64), np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        h ^= wide[k : k + count]
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def compact_windows(shingles: np.ndarray, width: int = _WIDTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(minimum, first, last) of the wide nodes of each hash function's Cartesian tree.

    The last three bits of a minimum name its hash function.
    """
    for start in range(0, max(1, shingles.size - width + 1), _BLOCK - width + 1):
        block = shingles[start : start + _BLOCK]
        if block.size < width:
            continue
        # One row for each hash function.
        h = (block ^ _SEEDS[:, None]) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(33)
        least, size = (h & ~np.uint64(_BLOCK - 1)) | np.arange(block.size, dtype=np.uint64), 1
        while 2 * size <= width:
            least, size = np.minimum(least[:, :-size], least[:, size:]), 2 * size
        if size < width:
            least = np.minimum(least[:, : size - width], least[:, width - size :])
        tops = (least & np.uint64(_BLOCK - 1)).astype(np.int64)
        minima = np.take_along_axis(h, tops, axis=1)
        new = np.ones(minima.shape, dtype=bool)
        np.not_equal(minima[:, 1:], minima[:, :-1], out=new[:, 1:])
        for i in range(HASHES):
            own = minima[i][new[i]]
            first, last = _extents(own.tolist(), tops[i][new[i]].tolist(), block.size)
            yield (own & ~np.uint64(7)) | np.uint64(i), first + start, last + start


def _extents(minima: list[int], tops: list[int], size: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each minimum reaches: to the next smaller one on either side."""
    first, last, open_nodes = [0] * len(tops), [size - 1] * len(tops), []
    for j, least in enumerate(minima):
        while open_nodes and minima[open_nodes[-1]] > least:
            last[open_nodes.pop()] = tops[j] - 1
        if open_nodes:
            first[j] = tops[open_nodes[-1]] + 1
        open_nodes.append(j)
    return np.array(first), np.array(last)


def _to_first(value: np.ndarray, rank: np.ndarray, key: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, ...]:
    """For sorted windows: which belong to the first document with their minimum; its rank
    and key; and the part of it that its windows with that minimum cover."""
    if not value.size:
        return np.zeros(0, dtype=bool), rank, key, span
    head = np.r_[True, value[1:] != value[:-1]]
    group, starts = np.cumsum(head) - 1, np.flatnonzero(head)
    own = key == key[starts][group]
    first = np.minimum.reduceat(np.where(own, span >> 32, 1 << 31), starts)
    last = np.maximum.reduceat(np.where(own, span & 0xFFFFFFFF, 0), starts)
    return own, rank[starts][group], key[starts][group], ((first << 32) | last)[group]


def _batch_windows(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Windows of a batch's texts.  Those of the first document with a minimum stay open, the
    others are linked to it."""
    ranks, keys = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("rank", "key"))
    parts = []
    for rank, key, codes in zip(ranks, keys, batch.column("codes")):
        for value, first, last in compact_windows(shingle_hashes(np.frombuffer(codes.as_py(), np.uint16))):
            row = np.empty((4, value.size), dtype=np.int64)
            row[0], row[1], row[2], row[3] = value.view(np.int64), rank, key, (first << 32) | last
            parts.append(row)
    value, rank, key, span = np.concatenate(parts, axis=1) if parts else np.zeros((4, 0), dtype=np.int64)
    order = np.lexsort((key, rank, value))
    value, rank, key, span = value[order], rank[order], key[order], span[order]
    opened, *to = _to_first(value, rank, key, span)
    followed = np.isin(value, value[~opened])
    # Only links name another document; what is zero takes next to no room.
    links = {f"to_{name}": np.where(opened, 0, column) for name, column in zip(("rank", "key", "span"), to)}
    return {"value": value, "rank": rank, "key": key, "span": span, "open": opened, "followed": followed} | links


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 2_000):
            rows = _batch_windows(whole.slice(start, 2_000))
            yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in rows.items()})


def _link_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from sorted windows to the first document with the same minimum, and the links
    that the batches made already.  Windows of that first document are linked to itself."""
    before = np.zeros((4, 0), dtype=np.int64)
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        opened = rows["open"].astype(bool)
        value, *window = (np.r_[b, rows[n][opened]] for b, n in zip(before, ("value", "rank", "key", "span")))
        own, *to = _to_first(value, *window)
        held = before.shape[1]
        # What follows the last minimum is not known yet.
        followed = np.isin(value, np.r_[value[~own], value[-1:]])[held:]
        if value.size:
            before = np.array([[value[-1]], *([column[-1]] for column in to)])
        for name, column in zip(("to_rank", "to_key", "to_span"), to):
            rows[name] = rows[name].copy()
            rows[name][opened] = column[held:]
        linked = (rows["key"] != rows["to_key"]) | rows["followed"].astype(bool)
        linked[opened] |= followed
        out = {name: rows[name][linked] for name in ("rank", "key", "span")}
        out |= {"hash": (rows["value"][linked] & 7).astype(np.int32)} | {n: rows[n][linked] for n in ("to_rank", "to_key", "to_span")}
        yield pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in out.items()})


def candidate_pairs(sequences: DataFrame) -> DataFrame:
    """(key, to_key, rank, to_rank, and the parts to compare): documents and the earlier ones (``to_key``) that share
    minima with them, where two hash functions or more find some in overlapping windows.
    The hash functions may have found different earlier documents.
    ``kind`` tells them from the parts of single documents."""
    schema = "value long, rank long, key long, span long, open boolean, followed boolean, to_rank long, to_key long, to_span long"
    windows = sequences.select("rank", "key", "codes").mapInArrow(_windows, schema)
    dealt = windows.repartition(F.when(F.col("open"), F.col("value")).otherwise(F.col("key")))
    links = dealt.sortWithinPartitions("value", "rank", "key").mapInArrow(_link_equal, _LINK)
    marks = F.collect_set(F.struct("span", "hash", "to_rank", "to_key", "to_span")).alias("marks")
    of_document = links.groupBy("key", "rank").agg(marks)
    return of_document.mapInArrow(_supported, _PAIR)


def _supported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partners of each document whose windows overlap one of another hash function,
    and the part of either text that those windows cover: no passage with the shared
    minimum reaches beyond it."""
    for batch in batches:
        rows = []
        lengths = batch.column("marks").value_lengths().to_numpy(zero_copy_only=False)
        span, hashes, to_rank, to_key, to_span = (f.to_numpy(zero_copy_only=False) for f in batch.column("marks").flatten().flatten())
        start = 0
        for key, rank, size in zip(batch.column("key").to_pylist(), batch.column("rank").to_pylist(), lengths.tolist()):
            part = np.arange(start, start + size)
            start += size
            for kind in (_SHARED, _PRECEDED):
                first, last, own = span[part] >> 32, span[part] & 0xFFFFFFFF, hashes[part].astype(np.int64)
                ends = _common_parts(first, last, own)
                if ends[0].size:
                    rows.append(_pair_rows(key, key, rank, rank, *ends, *ends, kind))
                part = part[to_key[part] != key]
            if not part.size:
                continue
            # Apart by more than any window, those of different hash functions don't overlap.
            apart = own * (int(last.max()) + 1)
            same = _overlaps(first + apart, last + apart)
            part = part[_overlaps(first, last) > same]
            if not part.size:
                continue
            part = part[np.argsort(to_key[part], kind="stable")]
            head = np.flatnonzero(np.r_[True, to_key[part][1:] != to_key[part][:-1]])
            top = part[head]
            ends = [f(x, head) for s in (span[part], to_span[part]) for f, x in ((np.minimum.reduceat, s >> 32), (np.maximum.reduceat, s & 0xFFFFFFFF))]
            rows.append(_pair_rows(key, to_key[top], rank, to_rank[top], *ends, _PAIRED))
        columns = np.concatenate(rows, axis=1) if rows else np.zeros((9, 0), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _PAIR.split(", ")])


def _pair_rows(key: int, to_key: np.ndarray | int, rank: int, to_rank: np.ndarray | int, *rest: np.ndarray | int) -> np.ndarray:
    """The columns of ``_PAIR`` as one array; single numbers hold for all rows."""
    rows = np.empty((9, rest[0].size), dtype=np.int64)
    for row, values in zip(rows, (key, to_key, rank, to_rank, *rest)):
        row[:] = values
    return rows


def _common_parts(first: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last) of the parts wide enough for a passage that windows of every hash function cover."""
    if np.count_nonzero(np.bincount(hashes, minlength=HASHES)) < HASHES:
        return first[:0], last[:0]
    size = int(last.max()) + 2
    steps = np.bincount(hashes * size + first, minlength=HASHES * size) - np.bincount(hashes * size + last + 1, minlength=HASHES * size)
    starts, ends = _stretches((np.cumsum(steps).reshape(HASHES, size) > 0).all(axis=0))
    wide = ends - starts >= _WIDTH
    return starts[wide], ends[wide] - 1


def _overlaps(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many of the intervals (first, last) each of them overlaps, itself included."""
    return np.searchsorted(np.sort(first), last, side="right") - np.searchsorted(np.sort(last), first, side="left")


def _run_hashes(shingles: np.ndarray, width: int = _WIDTH) -> np.ndarray:
    """One hash for each run of ``width`` shingles."""
    if shingles.size < width:
        return np.zeros(0, dtype=np.uint64)
    runs, size = shingles, 1
    while size < width:
        step = min(size, width - size)
        runs = (runs[:-step] ^ (runs[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + runs[step:]
        runs, size = runs ^ (runs >> np.uint64(32)), size + step
    return runs


def _distinct(places: np.ndarray, before: np.ndarray, width: int, size: int) -> np.ndarray:
    """How many different shingles of ``places`` each run of ``width`` has, from runs that end
    with the first of ``size`` shingles to those that start with the last.  ``before`` is
    where each shingle stood last."""
    starts, ends = np.maximum(before + width, places), places + width
    return np.cumsum(np.bincount(starts, minlength=size + width) - np.bincount(ends, minlength=size + width))


def _stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the runs of true values; an end is the place after the last one."""
    padded = np.zeros(mask.size + 2, dtype=bool)
    padded[1:-1] = mask
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def _stood_before(values: np.ndarray, never: int) -> np.ndarray:
    """Where each value stood last; ``never`` for its first place."""
    order = np.argsort(values, kind="stable")
    again = values[order[1:]] == values[order[:-1]]
    before = np.full(values.size, never)
    before[order[1:][again]] = order[:-1][again]
    return before


def matching_spans(later: np.ndarray, earlier: np.ndarray) -> list[tuple[int, int]]:
    """(first word, words) of the passages of ``later`` that also stand in ``earlier``."""
    return compare_codes(later, earlier)[0]


def compare_codes(later: np.ndarray, earlier: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """The passages of ``later`` that also stand in ``earlier``, as (first word, words); and
    the places and hashes of its edits: shingles that ``earlier`` lacks, in gaps between
    shared ones that are too short for a passage.

    Each stretch of shared shingles is held against every place of the earlier text.  One
    that is similar to none is parted at its widest gap; of an unbroken one, the passages
    that stand word for word in the earlier text remain.
    """
    a, b = shingle_hashes(later), shingle_hashes(earlier)
    if a.size < _WIDTH or b.size < _WIDTH:
        return [], np.zeros(0, dtype=np.int64), a[:0]
    ordered = np.sort(b)
    place = np.minimum(np.searchsorted(ordered, a), b.size - 1)
    found = ordered[place] == a
    starts, ends = _stretches(found)
    runs, spans = list(zip(starts.tolist(), ends.tolist())), []
    amid = ~found
    for start, end in [(0, runs[0][0]), (runs[-1][1], a.size)] if runs else [(0, a.size)]:
        amid[start:end] = False
    for i in np.flatnonzero(starts[1:] - ends[:-1] >= _WIDTH).tolist():
        amid[ends[i] : starts[i + 1]] = False
    edits = np.flatnonzero(amid)
    before = every = of_earlier = same = None
    waiting = [runs] if runs else []
    while waiting:
        group = waiting.pop()
        first, last = group[0][0], group[-1][1]
        if last - first < _WIDTH:
            continue
        mine = np.sort(a[first:last])
        n_mine = 1 + np.count_nonzero(mine[1:] != mine[:-1])
        shared = np.zeros(b.size, dtype=bool)
        shared[place[first:last][found[first:last]]] = True
        similar = False
        if np.count_nonzero(shared) >= SIMILARITY * n_mine:
            if before is None:
                before, every, of_earlier = _stood_before(b, -a.size - 1), np.arange(b.size), np.searchsorted(ordered, b)
            places = np.flatnonzero(shared[of_earlier])
            both = _distinct(places, before[places], last - first, b.size)
            other = _distinct(every, before, last - first, b.size)
            similar = bool((both >= SIMILARITY * (n_mine + other - both)).any())
        if similar:
            spans.append((first, last - first + SHINGLE_WORDS - 1))
        elif len(group) > 1:
            cut = int(np.argmax([y[0] - x[1] for x, y in zip(group, group[1:])])) + 1
            waiting += [group[:cut], group[cut:]]
        else:
            same = np.isin(_run_hashes(a), _run_hashes(b)) if same is None else same
            exact = zip(*(x.tolist() for x in _stretches(same[first : last - _WIDTH + 1])))
            spans += [(first + x, y - x + PASSAGE_WORDS - 1) for x, y in exact]
    return sorted(spans), edits, a[edits]


def _verify(batches: Iterator[pa.RecordBatch], with_edits: bool = True) -> Iterator[pa.RecordBatch]:
    """The matching passages of each pair of texts.  Rows with an ``edit`` are shingles by which the
    later text departs from the earlier one, with the part compared and whether it matched there."""
    for batch in batches:
        codes, to_codes = (batch.column(n).to_pylist() for n in ("codes", "to_codes"))
        pair, places, sizes, shingles, matched = [], [], [], [], []
        for i in range(batch.num_rows):
            later, earlier = (np.frombuffer(c, np.uint16) for c in (codes[i], to_codes[i]))
            spans, at, edits = compare_codes(later, earlier)
            if not with_edits:
                at, edits = at[:0], edits[:0]
            within = np.zeros(later.size, dtype=bool)
            for first, count in spans:
                within[first : first + count] = True
            pair += [i] * (len(spans) + at.size)
            places += [first for first, _ in spans] + [0] * at.size
            sizes += [count for _, count in spans] + [later.size] * at.size
            shingles += [None] * len(spans) + edits.view(np.int64).tolist()
            matched += [True] * len(spans) + within[at].tolist()
        of_pair = pa.array(pair, pa.int64())
        key, rank, to_rank, start = (batch.column(n).take(of_pair) for n in ("key", "rank", "to_rank", "first"))
        first_word = pa.array(start.to_numpy(zero_copy_only=False) + np.array(places, dtype=np.int64))
        found = [key, rank, to_rank, first_word, pa.array(sizes, pa.int64()), pa.array(shingles, pa.int64()), pa.array(matched, pa.bool_())]
        yield pa.RecordBatch.from_arrays(found, _FOUND_NAMES)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for id and text together, and a rank (documents without an id
    come last)."""
    return docs.withColumns({"key": F.xxhash64("doc_id", "text"), "rank": F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long")})


def _passages(compared: DataFrame) -> DataFrame:
    return compared.where(F.col("edit").isNull()).drop("edit", "matched")


def _part(codes: str, first: str, last: str) -> Column:
    """The codes of the words in the shingles from first to last."""
    words = F.col(last) - F.col(first) + SHINGLE_WORDS
    return F.col(codes).substr((2 * F.col(first) + 1).cast("int"), (2 * words).cast("int"))


def _compared(pairs: DataFrame, texts: DataFrame, with_edits: bool = True) -> DataFrame:
    """The matching passages of each pair and, if wanted, the edits between its texts."""
    texts = texts.select(F.col("key").alias("_key"), "codes")
    both = pairs.join(texts, F.col("key") == F.col("_key")).select(
        "to_key", "key", "rank", "to_rank", "first", "to_first", "to_last", _part("codes", "first", "last").alias("part")
    )
    both = both.join(texts, F.col("to_key") == F.col("_key")).select(
        "key", "rank", "to_rank", "first", F.col("part").alias("codes"), _part("codes", "to_first", "to_last").alias("to_codes")
    )
    return both.mapInArrow(partial(_verify, with_edits=with_edits), _FOUND)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of 50 words in the given parts that is not within a known passage."""
    for batch in batches:
        for key, rank, start, codes, known in zip(*(batch.column(n).to_pylist() for n in ("key", "rank", "first", "codes", "known"))):
            value = _run_hashes(shingle_hashes(np.frombuffer(codes, np.uint16)))
            new = np.ones(value.size, dtype=bool)
            for span in known or ():
                first = span["first_word"] - start
                new[max(0, first) : max(0, first + span["n_words"] - PASSAGE_WORDS + 1)] = False
            at = np.flatnonzero(new)
            columns = (value[at].view(np.int64), np.full(at.size, rank), np.full(at.size, key), at + start)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "rank", "key", "first"])


def _pairs_by_runs(pairs: DataFrame, texts: DataFrame, found: DataFrame) -> DataFrame:
    """Documents with runs of 50 words outside the passages ``found``, and the first document
    that has the same run."""
    schema = "value long, rank long, key long, first long"
    known = found.groupBy(F.col("key").alias("_known")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("known"))
    coded = pairs.join(texts.select(F.col("key").alias("_key"), "codes"), F.col("key") == F.col("_key"))
    coded = coded.select("kind", "key", "rank", "first", _part("codes", "first", "last").alias("codes"))
    open_parts = coded.where(F.col("kind") == _PRECEDED).join(known, F.col("key") == F.col("_known"), "left")
    new = materialize(open_parts.mapInArrow(_runs, schema), pairs.sparkSession, "new_runs")
    runs = coded.where(F.col("kind") == _SHARED).withColumn("known", F.lit(None).cast("array<struct<first_word:long,n_words:long>>")).mapInArrow(_runs, schema)
    holders = runs.groupBy(F.col("value").alias("_value")).agg(F.min(F.struct("rank", "key", "first")).alias("to"))
    links = new.join(holders, F.col("value") == F.col("_value")).where(F.col("key") != F.col("to.key"))
    ends = {"first": F.min("first"), "last": F.max("first") + _WIDTH - 1, "to_first": F.min("to.first"), "to_last": F.max("to.first") + _WIDTH - 1}
    of_two = links.groupBy("key", F.col("to.key").alias("to_key"), "rank", F.col("to.rank").alias("to_rank"))
    return of_two.agg(*[column.alias(name) for name, column in ends.items()])


def _pairs_by_edits(compared: DataFrame) -> DataFrame:
    """Documents with edits where no match was found, and the first document with the same edit."""
    edits = compared.where(F.col("edit").isNotNull()).withColumn("last", F.col("first_word") + F.col("n_words") - SHINGLE_WORDS)
    holder = F.min(F.struct("rank", "key", F.col("first_word").alias("first"), "last")).alias("to")
    holders = edits.groupBy(F.col("edit").alias("_edit")).agg(holder)
    links = edits.where(~F.col("matched")).join(holders, F.col("edit") == F.col("_edit")).where(F.col("key") != F.col("to.key"))
    of_two = links.groupBy("key", F.col("to.key").alias("to_key"), "rank", F.col("to.rank").alias("to_rank"))
    ends = {"first": F.min("first_word"), "last": F.max("last"), "to_first": F.min("to.first"), "to_last": F.max("to.last")}
    return of_two.agg(*[column.alias(name) for name, column in ends.items()])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, rank, to_rank, first_word, n_words): passages of a document that an earlier
    one (``to_rank``, smaller or equal id) has too.

    Rows that repeat both id and text are one document.  Null and short texts have none.
    """

    def codes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([word_codes(t).tobytes() for t in batch], dtype=object)

    codes.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    coded = _keyed(docs.select("doc_id", "text")).select("key", "rank", F.pandas_udf(codes, "binary")("text").alias("codes"))
    coded = materialize(coded, docs.sparkSession, "word_codes").where(F.octet_length("codes") >= 2 * PASSAGE_WORDS)
    pairs = materialize(candidate_pairs(coded), docs.sparkSession, "passage_pairs")
    compared = materialize(_compared(pairs.where(F.col("kind") == _PAIRED), coded), docs.sparkSession, "passages")
    found = _passages(compared)
    more = _pairs_by_runs(pairs.where(F.col("kind") != _PAIRED), coded, found).unionByName(_pairs_by_edits(compared))
    more = materialize(more, docs.sparkSession, "passage_pairs")
    return found.union(_passages(_compared(more, coded, with_edits=False))).distinct()


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given runs of words."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in _WORD.finditer(data)]
    parts, end = [], 0
    for first, count in sorted(spans):
        start, stop = places[first][0], places[first + count - 1][1]
        parts.append(data[end : max(start, end)])
        end = max(end, stop)
    return b"".join([*parts, data[end:]]).decode("utf-8", "surrogatepass").strip()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in the first document that has it.

    All rows stay, some with a shorter text; ``n_chars`` follows the text if there is one.
    """
    columns = docs.columns
    spans = repeated_spans(docs).groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))

    def cut(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, found in rows:
            yield pd.Series(
                [t if s is None else without_spans(t, [(x["first_word"], x["n_words"]) for x in s]) for t, s in zip(texts, found)],
                dtype=object,
            )

    cut.__annotations__ = {"rows": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    packed = docs.select(F.struct("*").alias("_row"), "text", F.xxhash64("doc_id", "text").alias("_of"))
    joined = packed.join(spans, F.col("_of") == F.col("_key"), "left")
    shorter = joined.select("_row", F.pandas_udf(cut, "string")("text", "_spans").alias("_text"))
    new = {"text": F.col("_text"), "n_chars": F.length("_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return shorter.select(*[new.get(c, F.col("_row")[c]).alias(c) for c in columns])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one: where it starts, how long
    it is, and the earlier document.  Documents without such passages have no row."""
    found = repeated_spans(spark.read.parquet(f"{base_dir}/documents.parquet"))
    known = F.col("rank") < (1 << 63) - 1
    other = F.when(F.col("to_rank") < (1 << 63) - 1, F.col("to_rank"))
    return found.select(F.when(known, F.col("rank")).alias("doc_id"), other.alias("earlier_doc_id"), "first_word", "n_words")
