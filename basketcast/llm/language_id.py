"""Language of whole texts, by a convolutional network over their bytes.

A text is cut into windows of fixed length.  Each byte has a small vector; filters of
several widths slide over the window, the strongest response of each filter is kept, and a
softmax reads those into one chance per language.  A text's chance is the mean over all its
windows, weighed by how many bytes they hold.  Byte vectors, filters and softmax are trained
together on passages of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm.classifiers import fold
from basketcast.session import materialize

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 16
DIM = 8
#: Passages that the network learns from, at most, and how many a text gives.
TRAINING_PASSAGES = 12_000
PASSAGES_PER_TEXT = 3
EPOCHS = 6
UNKNOWN = "und"
_AT_ONCE = 64
_BUFFER = 1 << 22


@dataclass
class ByteNetwork:
    """Byte vectors, filters (all as wide as the widest, zero beyond their width), softmax."""

    languages: tuple[str, ...]
    bytes: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    softmax: np.ndarray
    softmax_bias: np.ndarray

    def unrolled(self, windows: np.ndarray) -> np.ndarray:
        """The vectors under a filter at each place of each window, side by side."""
        widest = max(WIDTHS)
        padded = np.pad(windows, ((0, 0), (0, widest - 1)))
        vectors = self.bytes[padded].reshape(len(windows), -1)
        return np.lib.stride_tricks.sliding_window_view(vectors, widest * DIM, axis=1)[:, ::DIM].reshape(-1, widest * DIM)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of each filter, where it is, and what was unrolled."""
        under = self.unrolled(windows)
        response = (under @ self.filters).reshape(len(windows), WINDOW, -1)
        place = response.argmax(axis=1)
        best = np.take_along_axis(response, place[:, None], axis=1)[:, 0]
        return np.maximum(best + self.filter_bias, 0), place, under

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """One chance per window and language."""
        result = np.empty((len(windows), len(self.languages)))
        for first in range(0, len(windows), _AT_ONCE):
            part = windows[first : first + _AT_ONCE]
            response = (self.unrolled(part) @ self.filters).reshape(len(part), WINDOW, -1).max(axis=1)
            result[first : first + _AT_ONCE] = _softmax(np.maximum(response + self.filter_bias, 0) @ self.softmax + self.softmax_bias)
        return result

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its chance) of each whole text."""
        total, waiting, size = np.zeros((len(texts), len(self.languages))), [], 0
        for i, text in enumerate(texts):
            waiting.append((i, _encoded(text)))
            size += len(waiting[-1][1])
            if size >= _BUFFER or i + 1 == len(texts):
                owners, lengths = np.array([j for j, _ in waiting]), np.array([len(data) for _, data in waiting])
                counts = np.maximum(1, -(-lengths // WINDOW))
                windows = np.frombuffer(b"".join(data.ljust(n * WINDOW, b"\0") for (_, data), n in zip(waiting, counts.tolist())), np.uint8)
                ends = np.cumsum(counts)
                weight = np.full(ends[-1], float(WINDOW))
                weight[ends - 1] = np.maximum(1, lengths - (counts - 1) * WINDOW)
                chance = self.chances(windows.reshape(-1, WINDOW)) * weight[:, None]
                total[owners] = np.add.reduceat(chance, ends - counts) / np.add.reduceat(weight, ends - counts)[:, None]
                waiting, size = [], 0
        best = total.argmax(axis=1) if len(texts) else np.zeros(0, dtype=int)
        return best, np.clip(total[np.arange(len(texts)), best], 0, 1)


def _encoded(text: str | None) -> bytes:
    return (text or "").lower().encode("utf-8", "replace")


def _softmax(logits: np.ndarray) -> np.ndarray:
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def train(texts: Sequence[str], languages: Sequence[str], epochs: int = EPOCHS, seed: int = 11) -> ByteNetwork:
    """Stochastic gradient descent (Adam) over all weights; a passage counts up to one window."""
    names = sorted(set(languages))
    wanted = np.array([names.index(x) for x in languages])
    windows = np.frombuffer(b"".join(_encoded(t)[:WINDOW].ljust(WINDOW, b"\0") for t in texts), np.uint8).reshape(-1, WINDOW)
    rng, widest = np.random.default_rng(seed), max(WIDTHS)
    widths = np.repeat(WIDTHS, FILTERS)
    inside = (np.arange(widest)[:, None] < widths).repeat(DIM, axis=0)
    network = ByteNetwork(
        tuple(names),
        rng.normal(0, 0.5, (256, DIM)).astype(np.float32),
        (rng.normal(0, 1, inside.shape) * inside / np.sqrt(widths * DIM)).astype(np.float32),
        np.zeros(widths.size, np.float32),
        rng.normal(0, 0.1, (widths.size, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    weights = [network.bytes, network.filters, network.filter_bias, network.softmax, network.softmax_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    steps, last = 0, epochs * -(-len(windows) // _AT_ONCE)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), -(-len(windows) // _AT_ONCE)):
            part = windows[rows]
            best, place, under = network.pooled(part)
            error = _softmax(best @ network.softmax + network.softmax_bias)
            error[np.arange(rows.size), wanted[rows]] -= 1
            error /= rows.size
            back = (error @ network.softmax.T) * (best > 0)
            # Only the strongest place of a filter passes its error on.
            chosen = under.reshape(rows.size, WINDOW, -1)[np.arange(rows.size)[:, None], place]
            to_filters = np.einsum("bf,bfk->kf", back, chosen) * inside
            to_vectors = (back[:, :, None] * network.filters.T).reshape(-1, DIM)
            seen = np.pad(part, ((0, 0), (0, widest - 1)))[np.arange(rows.size)[:, None, None], place[:, :, None] + np.arange(widest)].ravel()
            to_bytes = np.stack([np.bincount(seen, to_vectors[:, k], 256) for k in range(DIM)], axis=1)
            steps += 1
            rate = 0.01 * (1 - (steps - 1) / last) * np.sqrt(1 - 0.999**steps) / (1 - 0.9**steps)
            for w, (mean, square), gradient in zip(weights, moments, (to_bytes, to_filters, back.sum(axis=0), best.T @ error, error.sum(axis=0))):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                w -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return network


def training_passages(docs: DataFrame, passages: int = TRAINING_PASSAGES) -> pd.DataFrame:
    """(text, lang): at most ``passages`` passages of one window, about as many per language.

    They start at places chosen by a hash in texts chosen by a hash, so a driver with little
    memory can hold them however long the texts are.  Rows without language or text give none.
    """
    known = docs.where(F.col("lang").isNotNull() & has_letter("text")).select("doc_id", "text", "lang")
    sizes = docs.where(F.col("lang").isNotNull()).groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_rows"))
    # Written first: Spark then sees how small it is and leaves the texts where they are.
    sizes = materialize(sizes, docs.sparkSession, "language_sizes")
    languages = max(1, sizes.count())
    share = 1.2 * passages / PASSAGES_PER_TEXT / languages / F.col("_rows")
    chosen = known.join(sizes, F.col("lang") == F.col("_lang")).where(_chance("doc_id") < share)
    cuts = chosen.withColumn("_cut", F.explode(F.array(*[F.lit(i) for i in range(PASSAGES_PER_TEXT)])))
    start = F.floor(_chance("doc_id", "_cut") * F.greatest(F.lit(1), F.length("text") - WINDOW + 1)) + 1
    cuts = cuts.select(F.col("text").substr(start.cast("int"), F.lit(WINDOW)).alias("text"), "lang", F.xxhash64("doc_id", "_cut").alias("_order"))
    return cuts.orderBy("_order", "lang", "text").limit(passages).drop("_order").toPandas()


def _chance(*columns: str) -> Column:
    """A number from 0 to 1 by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns, F.lit("passage")), F.lit(1 << 40)) / float(1 << 40)


def has_letter(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, network: ByteNetwork | None, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole ``text`` and its chance.

    Texts that are null or hold no letter are ``und`` with chance 0, as are all texts when
    there was nothing to learn from (no network).  Columns of these two names are replaced.
    """
    if network is None:
        return docs.withColumn(language, F.lit(UNKNOWN)).withColumn(score, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(shared.value.languages, dtype=object)
        for texts in batches:
            best, chance = shared.value.predict(texts.to_list())
            yield pd.DataFrame({"language": names[best], "score": chance})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(predict, "language string, score double").asNondeterministic()
    scored = docs.withColumn("_found", F.struct(has_letter("text").alias("known"), found("text").alias("of")))
    known = F.col("_found.known")
    return (
        scored.withColumn(language, F.when(known, F.col("_found.of.language")).otherwise(F.lit(UNKNOWN)))
        .withColumn(score, F.when(known, F.col("_found.of.score")).otherwise(F.lit(0.0)))
        .drop("_found")
    )


def learn(docs: DataFrame) -> ByteNetwork | None:
    """A network trained on labelled documents; none if no document has text and language."""
    sample = training_passages(docs)
    return None if sample.empty else train(list(sample.text), list(sample.lang))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    network = learn(docs.where(fold("doc_id", 3) != 1))
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return with_language(docs.select("doc_id", "text"), network).select("doc_id", held_out, "lang_pred", "score")
