"""Evaluation of a binary classifier from (label, score) or (label, prediction) rows.

Curves are built from one row per distinct score, with running counts from
:func:`basketcast.operators.ranking.running_totals`, so neither the rows nor the
distinct scores ever meet in one task.  Areas are global sums over those rows:

* ROC AUC: sum over scores of neg_i * (2 * cum_pos_i - pos_i) / (2 * P * N), the
  trapezoid rule, which counts tied scores half;
* average precision: sum over scores of (pos_i / P) * cum_pos_i / cum_all_i, the step
  sum without interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.operators.ranking import positions, running_totals


def score_counts(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: positives and negatives with that score, and the
    ascending sort key of the descending threshold order.  Rows without a score or a
    label cannot be placed on the curve and are left out."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("threshold"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
        )
        .withColumn("_desc", -F.col("threshold"))
    )


def curve_points(df: DataFrame, label: str = "label", score: str = "score") -> tuple[DataFrame, int, int]:
    """Distinct thresholds with running counts in descending threshold order, plus the
    class totals (two numbers collected to the driver)."""
    from basketcast.session import workspace

    workspace(df.sparkSession)
    # One row per distinct score: small, and read several times below, so its lineage
    # is cut once with a reliable checkpoint.
    counts = score_counts(df, label, score).checkpoint(eager=True)
    totals = counts.agg(F.sum("pos"), F.sum("neg")).collect()[0]
    p, n = int(totals[0] or 0), int(totals[1] or 0)
    return running_totals(counts, ["_desc"], ["pos", "neg"]), p, n


def _rate(cum: str, total: int):
    return F.col(cum) / F.lit(total) if total > 0 else F.lit(None).cast("double")


def roc_curve(df: DataFrame, label: str = "label", score: str = "score", drop_intermediate: bool = False) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus the origin with a null threshold.

    ``fpr`` = negatives scoring >= threshold / all negatives, ``tpr`` likewise for
    positives; null when that class is empty.  ``drop_intermediate`` removes interior
    points whose count increments equal the next point's (collinear points).
    """
    points, p, n = curve_points(df, label, score)
    if drop_intermediate:
        points = _drop_collinear(points)
    spark = df.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    if p == 0:
        origin = origin.withColumn("tpr", F.lit(None).cast("double"))
    if n == 0:
        origin = origin.withColumn("fpr", F.lit(None).cast("double"))
    curve = points.select("threshold", _rate("cum_neg", n).alias("fpr"), _rate("cum_pos", p).alias("tpr"))
    return curve.unionByName(origin)


def _drop_collinear(points: DataFrame) -> DataFrame:
    """Keep the first and last point and every point whose increments differ from the
    next point's.  The next point is found by an equi-join on position + 1."""
    numbered = positions(points, ["_desc"], out="_i")
    last = numbered.count() - 1
    nxt = numbered.select(
        (F.col("_i") - 1).alias("_i"), F.col("pos").alias("_next_pos"), F.col("neg").alias("_next_neg")
    )
    joined = numbered.join(nxt, "_i", "left")
    keep = (
        (F.col("_i") == 0)
        | (F.col("_i") == last)
        | (F.col("pos") != F.col("_next_pos"))
        | (F.col("neg") != F.col("_next_neg"))
    )
    return joined.where(keep).drop("_i", "_next_pos", "_next_neg")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: trapezoid area under the ROC curve; null when a class is empty."""
    points, p, n = curve_points(df, label, score)
    if p == 0 or n == 0:
        return df.sparkSession.createDataFrame([(None,)], "auc double")
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("cum_pos") - F.col("pos")).cast("double"))
    return points.agg((area / F.lit(2.0 * p * n)).alias("auc"))


def average_precision(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: step-wise area under the precision-recall curve; null without positives."""
    points, p, _ = curve_points(df, label, score)
    if p == 0:
        return df.sparkSession.createDataFrame([(None,)], "ap double")
    step = F.col("pos").cast("double") / F.lit(float(p)) * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return points.agg(F.sum(step).alias("ap"))


def roc_auc_binned(df: DataFrame, label: str = "label", score: str = "score", bins: int = 1000) -> DataFrame:
    """One row: ROC AUC from MLlib's evaluator with a curve of at most ``bins`` points."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = df.select(F.col(label).cast("double").alias("label"), F.col(score).cast("double").alias("raw"))
    classes = rows.agg(F.sum("label"), F.count(F.lit(1))).collect()[0]
    positives, total = int(classes[0] or 0), int(classes[1])
    if positives == 0 or positives == total:
        return df.sparkSession.createDataFrame([(None,)], "auc double")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="raw", labelCol="label", metricName="areaUnderROC", numBins=bins
    )
    return df.sparkSession.createDataFrame([(float(evaluator.evaluate(rows)),)], "auc double")


def confusion_matrix(df: DataFrame, actual: str = "label", predicted: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n), empty cells as 0."""
    counts = df.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = df.sparkSession.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    return cells.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def _confusion_row(cm: DataFrame) -> DataFrame:
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0)).cast("long")

    return cm.agg(cell(1, 1).alias("tp"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(0, 0).alias("tn"))


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy and the macro and
    weighted averages; a division by zero gives 0."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def f1(p, r):
        return _safe_div(2 * p * r, p + r)

    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = tp + fp + fn + tn
    acc = _safe_div(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("label"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("long").alias("support"),
        )

    def weighted(a, b):
        return _safe_div(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1(p0, r0), f1(p1, r1)), total),
    )
    return _confusion_row(cm).select(F.explode(rows).alias("r")).select("r.*")


def binary_summary(cm: DataFrame) -> DataFrame:
    """One row: tp, fp, fn, tn with precision, recall and accuracy (0 for 0/0)."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return _confusion_row(cm).select(
        "tp",
        "fp",
        "fn",
        "tn",
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )
