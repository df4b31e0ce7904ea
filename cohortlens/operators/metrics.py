"""Classification metrics from one count of (label, prediction) pairs.

The scored rows are aggregated once into a confusion table of at most
``classes**2`` rows; every metric is derived from that small table with
DataFrame expressions, so scoring runs once instead of once per metric.
Class ``k`` weighs by its share of true labels; precision and F1 of a class
that is never predicted are 0, as in MLlib's evaluator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per present (label, prediction) pair."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).count()


def metrics_from_confusion(confusion: DataFrame) -> DataFrame:
    """One row: rows, accuracy, weighted_precision, weighted_recall, weighted_f1."""
    by_true = confusion.groupBy(F.col("label").alias("k")).agg(
        F.sum("count").alias("n_true"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(F.lit(0))).alias("tp"),
    )
    by_pred = confusion.groupBy(F.col("prediction").alias("k")).agg(F.sum("count").alias("n_pred"))
    per_class = by_true.join(by_pred, "k", "left")
    n_true = F.col("n_true").cast(T.DoubleType())
    tp = F.col("tp").cast(T.DoubleType())
    precision = F.when(F.col("n_pred") > 0, tp / F.col("n_pred")).otherwise(F.lit(0.0))
    recall = tp / n_true
    f1 = F.when(precision + recall > 0, F.lit(2.0) * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    per_class = per_class.select(
        n_true.alias("n_true"), tp.alias("tp"), precision.alias("p"), recall.alias("r"), f1.alias("f1")
    )
    total = F.sum("n_true")
    return per_class.agg(
        F.coalesce(total, F.lit(0.0)).cast(T.LongType()).alias("rows"),
        F.try_divide(F.sum("tp"), total).alias("accuracy"),
        F.try_divide(F.sum(F.col("n_true") * F.col("p")), total).alias("weighted_precision"),
        F.try_divide(F.sum(F.col("n_true") * F.col("r")), total).alias("weighted_recall"),
        F.try_divide(F.sum(F.col("n_true") * F.col("f1")), total).alias("weighted_f1"),
    )


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and the class-weighted precision, recall and F1 of scored rows."""
    return metrics_from_confusion(confusion_counts(scored, label, prediction))


def ranked_pairs_right(scored: DataFrame, group: str, label: str = "label", probability: str = "probability") -> DataFrame:
    """Per ``group``, the ``share`` of pairs of a positive and a negative row in which the positive one has the higher probability.

    Equal probabilities count half; without such pairs the share is null.  Rows
    are counted per probability first; one task walks a group's different probabilities in order.
    """
    counted = scored.groupBy(group, probability).agg(F.count_if(F.col(label) == 1).cast("double").alias("positives"), F.count_if(F.col(label) != 1).cast("double").alias("negatives"))
    below = F.sum("negatives").over(Window.partitionBy(group).orderBy(probability)) - F.col("negatives") / 2
    right = counted.withColumn("right", F.col("positives") * below)
    return right.groupBy(group).agg(F.try_divide(F.sum("right"), F.sum("positives") * F.sum("negatives")).alias("share"))
