"""Evaluation of predictions: confusion counts, weighted F1, accuracy, ROC AUC.

All metrics are computed from aggregates: the confusion table has one row
per (label, prediction) pair, so the metric arithmetic runs on a handful of
rows whatever the number of scored posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count("*").alias("rows")
    )


def weighted_f1(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each value of ``by``: rows, f1 (support-weighted F1) and accuracy, from confusion counts.

    f1 = sum over true labels l of n_l / N * 2TP_l / (2TP_l + FP_l + FN_l),
    a zero denominator giving 0; this is MLlib's ``weightedFMeasure``.
    """
    c = confusion
    rows = F.col("rows")
    hit = F.when(F.col("label") == F.col("prediction"), rows).otherwise(F.lit(0))
    # Each confusion cell counts toward its true label (n, tp) and its
    # predicted label (predicted); one aggregation gives all three per label.
    parts = c.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("label").alias("l"), rows.alias("n"), hit.alias("tp"), F.lit(0).cast("bigint").alias("predicted")),
                F.struct(F.col("prediction").alias("l"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("tp"), rows.alias("predicted")),
            )
        ).alias("p"),
    ).select(*by, "p.*")
    j = parts.groupBy(*by, "l").agg(F.sum("n").alias("n"), F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"))
    fp = F.col("predicted") - F.col("tp")
    fn = F.col("n") - F.col("tp")
    denom = 2 * F.col("tp") + fp + fn
    f1_l = F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom)
    total = j.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") * f1_l).alias("weighted"),
        F.sum("tp").alias("correct"),
    )
    return total.select(
        *by,
        "rows",
        F.when(F.col("rows") > 0, F.col("weighted") / F.col("rows")).alias("f1"),
        F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).alias("accuracy"),
    )


def binary_auc(scored: DataFrame, score: str, positive: F.Column) -> DataFrame:
    """One row: positives, negatives and the area under the ROC curve.

    ``positive`` is a boolean Column marking the positive rows. The area is
    the chance that a random positive scores above a random negative, ties
    counting one half. MLlib computes it exactly (``numBins=0``) with a
    distributed sort of the scores, so no single task sees all rows.
    """
    data = scored.select(F.col(score).cast("double").alias("score"), positive.cast("double").alias("y"))
    # Two passes read it (class counts, then the evaluator): keep the two
    # columns rather than re-scoring; lost blocks are recomputed from lineage.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    counts = data.agg(
        F.count(F.when(F.col("y") == 1, 1)).alias("positives"), F.count(F.when(F.col("y") == 0, 1)).alias("negatives")
    ).first()
    pos, neg = int(counts["positives"]), int(counts["negatives"])
    auc = None
    if pos and neg:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(data))
    data.unpersist()
    return scored.sparkSession.createDataFrame([(pos, neg, auc)], "positives bigint, negatives bigint, auc double")
