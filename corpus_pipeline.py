"""From raw documents to token ids for training.

Documents of poor quality go, one document of each near-duplicate group stays, passages
that repeat across documents stay once, sources are mixed to their target weights, and the
result is encoded.  Each stage reads what the one before it wrote, so a lost executor
costs the running stage's tasks and nothing earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm import bpe, classifiers, mixing, passages, simhash
from basketcast.session import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on ``labels``, rejects."""
    return classifiers.keep_good(docs, classifiers.quality_model(spark, base_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-equal SimHash fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has too."""
    return passages.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Samples and repeats documents until each source has its share of the words."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document in the mix, and the text they decode to."""
    return bpe.with_round_trip(docs.select("doc_id", "source", "text")).drop("text")


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), spark, name.replace(" ", "_"))
    return docs
