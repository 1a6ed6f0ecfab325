"""Mixing sources of text to target weights.

Every document has a hash that depends on its id alone.  Words are summed by source and
hash bucket; running sums over the buckets show in which one a source's budget runs out.
Only the documents of that one bucket are then looked at again in finer buckets, until the
threshold lies between two hashes.  A document is in the mix when its hash lies below its
source's threshold: a filter, without sorting documents.  Raising a budget only adds
documents, so mixes of different sizes are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.operators.ranking import positions
from basketcast.session import materialize

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a source may be repeated at most.
MOST_REPEATS = 3
#: Bits of the 63-bit hash that one round of buckets looks at.
LEVEL_BITS = (15, 16)
#: A threshold above every hash.
ALL = (1 << 63) - 1
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_hash() -> Column:
    """A hash from 0 to 2^63 - 1.  Rows that repeat an id and its text share it."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row a source.

    The targets share the total of all sizes by weight.  A source's target stops at
    ``most`` times its size; what it can't take goes to the others by weight, until no
    target is above its source's limit.
    """
    named = sizes.select("*", F.col("source").isNull().alias("_last"), F.coalesce("source", F.lit("")).alias("_name"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = positions(named, ["_last", "_name"], out="_rank")
    table = materialize(ranked.select("source", "source_size", weight.alias("_weight")), sizes.sparkSession, "mix_sources")
    limit = F.col("source_size") * most
    left, level, full = None, 0.0, -1
    while True:
        capped = F.col("_weight") * level >= limit
        now = table.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, limit).otherwise(0)).alias("given"),
            F.sum(F.when(capped, 0.0).otherwise(F.col("_weight"))).alias("open"),
            F.count_if(capped).alias("full"),
        ).first()
        left = (now.total or 0) - (now.given or 0)
        if now.full == full or not now.open or left <= 0:
            break
        full, level = now.full, left / now.open
    target = F.least(F.col("_weight") * level, limit.cast("double"))
    return table.select("source", "source_size", target.alias("target"))


def _first_bucket_over(rows: DataFrame, budgets: DataFrame, bucket: Column) -> DataFrame:
    """The bucket of each source in which its budget runs out, with the sums around it.

    One window holds the buckets of one source, whose number the bits of a level bound.
    """
    sums = rows.groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_sum"))
    order = Window.partitionBy("source").orderBy("_bucket")
    running = sums.withColumn("_upto", F.sum("_sum").over(order)).withColumnRenamed("source", "_source")
    found = budgets.join(running, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("_upto") > F.col("_left")) & (F.col("_upto") - F.col("_sum") <= F.col("_left"))
    )
    return found.drop("_source")


def _thresholds(rows: DataFrame, budgets: DataFrame, nearest: bool) -> DataFrame:
    """(source, threshold, left): the hashes below ``threshold`` spend each source's
    budget (``_left``) but for ``left``.

    ``nearest`` may spend a little more than the budget where that is nearer to it.
    Sources whose rows don't use up their budget are not in the result.
    """
    rows, shift = rows.select("source", "size", "_hash"), 63
    for bits in LEVEL_BITS:
        shift -= bits
        cut = _first_bucket_over(rows, budgets, F.shiftright("_hash", shift)).select(
            "source", (F.col("_left") - F.col("_upto") + F.col("_sum")).alias("_left"), F.col("_bucket").alias("_prefix")
        )
        budgets = materialize(cut, rows.sparkSession, "mix_budgets")
        bounds = budgets.select(F.col("source").alias("_source"), "_prefix")
        inside = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("_hash", shift) == F.col("_prefix"))
        rows = rows.join(bounds, inside, "left_semi")
    last = _first_bucket_over(rows, budgets, F.col("_hash"))
    left = F.col("_left") - F.col("_upto") + F.col("_sum")
    over = (F.col("_upto") - F.col("_left") < left) & F.lit(nearest)
    return last.select(F.col("source").alias("_source"), (F.col("_bucket") + over.cast("long")).alias("_cut"), left.alias("left"))


def mix_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with how often each source is taken whole (``repeats``) and which of
    its documents are taken once more: those with a hash below ``threshold``, and then,
    for what the next document would overshoot, those of at most ``small`` words with a
    hash below ``small_threshold``.
    """
    spark = sized.sparkSession
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("repeats", repeats.cast("int"))
    budgets = plan.select("source", (F.col("target") - F.col("repeats") * F.col("source_size")).alias("_left"))
    cuts = _thresholds(sized, budgets, nearest=False)
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        *plan.columns, F.coalesce("_cut", F.lit(ALL)).alias("threshold"), F.coalesce("left", F.lit(0.0)).alias("_left")
    )
    plan = materialize(plan.withColumn("small", F.floor(F.col("_left") / 2)), spark, "mix_plan")
    others = _with_plan(sized, plan.select("source", "threshold", "small"))
    others = others.where((F.col("_hash") >= F.col("threshold")) & (F.col("size") <= F.col("small")))
    cuts = _thresholds(others, plan.select("source", "_left"), nearest=True)
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
    plan = plan.withColumn("small_threshold", F.coalesce("_cut", F.lit(ALL))).drop("_source", "_cut", "left", "_left")
    return materialize(plan, spark, "mix_plan")


def copies() -> Column:
    """How often the mix takes a document, from a plan's columns, its size and its hash."""
    small = (F.col("size") <= F.col("small")) & (F.col("_hash") < F.col("small_threshold"))
    return F.col("repeats") + ((F.col("_hash") < F.col("threshold")) | small).cast("int")


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    named = plan.withColumnRenamed("source", "_source")
    return docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _sized(docs: DataFrame) -> DataFrame:
    """One narrow row per document, written once: every later step reads only these."""
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), mix_hash().alias("_hash"))
    return materialize(rows, docs.sparkSession, "mix_sizes")


def _plan(sized: DataFrame) -> DataFrame:
    return mix_plan(sized, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))))


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document.  Null texts have size 0; null is a source."""
    sized = _sized(docs)
    mixed = _with_plan(sized, _plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: rows of ``docs``, some left out and some repeated."""
    columns = docs.columns
    plan = _plan(_sized(docs))
    whole = docs.select(F.struct("*").alias("_row"), "source", word_count("text").alias("size"), mix_hash().alias("_hash"))
    taken = _with_plan(whole, plan).select("_row", copies().alias("_copies")).where("_copies > 0")
    repeated = taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*[F.col("_row")[c].alias(c) for c in columns])


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mix of all documents, one row each."""
    return mix_report(spark.read.parquet(f"{base_dir}/documents.parquet"))
