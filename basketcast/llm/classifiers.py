"""Text classifiers over a corpus: toxicity and quality.

Both learn from a bounded sample of labelled rows and then score every whole text in
parallel.  The model that travels to the tasks is one number per embedding row, a fixed
size that does not depend on the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.llm import subwords

#: Most labelled rows that a classifier learns from, and the longest text among them.
TRAINING_ROWS = 3_000
TRAINING_CHARS = 200_000
#: Words in a passage that can make a whole text toxic.
TOXIC_WINDOW = 2


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = TRAINING_ROWS) -> pd.DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without a label, id or text are left out, as are texts over ``TRAINING_CHARS``.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(rows)
    )
    texts = docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
    sample = texts.join(chosen, F.col("doc_id") == F.col("_id")).orderBy(F.xxhash64("_id"), "text", "_label")
    return sample.select("text", F.col("_label").alias("label")).limit(rows).toPandas()


def train_toxicity(sample: pd.DataFrame) -> subwords.SubwordModel:
    """A text is as toxic as its most toxic pair of words."""
    return subwords.train(list(sample.text), list(sample.label), window=TOXIC_WINDOW, lower=True, usual=0.1)


def train_quality(sample: pd.DataFrame) -> subwords.SubwordModel:
    """Case and repeated words count, and every word of the text weighs the same."""
    return subwords.train(
        list(sample.text), list(sample.label), window=None, lower=False, repeats=True, rate=40.0, least_steps=8_000, usual=0.9
    )


def text_score(model: subwords.SubwordModel, text: str | None, window: int | None) -> float:
    """The chance of label 1, from 0 to 1.  A text without words gets the model's bias."""
    values = model.word_logits(text)
    if not values.size:
        return subwords.sigmoid(model.bias)
    evidence = subwords.passage_means(values, window).max() if window else values.mean()
    return subwords.sigmoid(evidence + model.bias)


def with_score(docs: DataFrame, model: subwords.SubwordModel, window: int | None, column: str = "score") -> DataFrame:
    """``docs`` with the model's score of every whole text; nulls score like empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([text_score(shared.value, t, window) for t in batch], dtype=float))
        shared.value.forget()

    scores.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(column, F.pandas_udf(scores, "double")("text"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out fifth."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = train_toxicity(labelled_sample(docs, labels.where(fold("doc_id", 5) != 0), "toxic"))
    return _report(docs, model, TOXIC_WINDOW, F.coalesce(fold("doc_id", 5) == 0, F.lit(False)), 0.5)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows outside the held-out quarter."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return _report(docs, quality_model(spark, base_dir), None, F.coalesce(fold("doc_id", 4) == 2, F.lit(False)), 0.7)


def quality_model(spark: SparkSession, base_dir: str) -> subwords.SubwordModel:
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return train_quality(labelled_sample(docs, labels.where(fold("doc_id", 4) != 2), "quality"))


def keep_good(docs: DataFrame, model: subwords.SubwordModel, least: float = 0.7) -> DataFrame:
    """The documents whose quality score is at least ``least``, with their columns as given."""
    return with_score(docs, model, None, "_quality_score").where(F.col("_quality_score") >= least).drop("_quality_score")


def _report(docs: DataFrame, model: subwords.SubwordModel, window: int | None, held_out: Column, cut: float) -> DataFrame:
    scored = with_score(docs.select("doc_id", "text"), model, window)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))
