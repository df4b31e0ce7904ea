"""Feature preparation: label indices, feature arrays, keyed split and quantile buckets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import binary_label, keyed_split_part, null_if_nan
from cohortlens.operators.records import complete_condition

BUCKET_PROBABILITIES_5 = [0.2, 0.4, 0.6, 0.8]
#: Training rows that one task holds in memory while a forest grows.
PART_ROWS = 500_000


def label_index(df: DataFrame, outcome: str) -> DataFrame:
    """One row per non-null outcome value: ``outcome, row_count, label``.

    Labels number the values 0.0, 1.0, ... by descending frequency, equal
    counts in ascending code-point order, the same order MLlib's
    ``StringIndexer`` uses with ``frequencyDesc``.  The numbering window runs
    over the distinct values only.
    """
    counted = df.where(F.col(outcome).isNotNull()).groupBy(outcome).agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.orderBy(F.col("row_count").desc(), F.col(outcome).asc())
    return counted.select(
        outcome, "row_count", (F.row_number().over(order) - 1).cast(T.DoubleType()).alias("label")
    )


def feature_array(cols: Sequence[str]) -> Column:
    """The given columns as one ordered ``array<double>``."""
    return F.array(*[F.col(c).cast(T.DoubleType()) for c in cols])


def labelled_frame(
    df: DataFrame,
    features: Sequence[str],
    outcome: str = "target",
    positive: str = "Graduate",
    key: str = "student_id",
    keep: Sequence[str] = ("student_id", "submitted_at"),
    train_percent: int = 80,
    seed: int = 1234,
) -> DataFrame:
    """Rows with every feature present (not null, not NaN), the features as
    doubles, a binary ``label`` and the keyed ``part`` ('train' or 'test')."""
    complete = df.where(complete_condition(df, features))
    return complete.select(
        *keep,
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in features],
        binary_label(outcome, positive).alias("label"),
        keyed_split_part(key, train_percent, seed).alias("part"),
    )


def in_even_parts(frame: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The frame's rows dealt evenly into partitions of up to about ``part_rows``; a smaller frame stays as it is.

    A scan packs files by their size, so a few narrow columns of wide files come in very long partitions.
    """
    parts = math.ceil(frame.count() / part_rows)
    return frame.repartition(max(parts, frame.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else frame


def train_part(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("part") == "train")


def test_part(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("part") == "test")


def quantile_cuts(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float] = BUCKET_PROBABILITIES_5,
    relative_error: float = 0.001,
) -> dict[str, list[float]]:
    """Inner cut points per column at the given probabilities, sorted, equal cuts merged.

    Each column uses its own non-null, non-NaN values.  With a positive
    ``relative_error`` one pass of ``percentile_approx`` (a fixed-size sketch
    per column) gives cuts whose rank is within ``relative_error * n`` of
    ``p * n``.  With ``relative_error=0`` the cuts are exact: the smallest
    value ``v`` with at least ``p * n`` values ``<= v``, found from per-value
    counts and a running sum per column, which spills to disk instead of
    holding values in memory.  Only the cuts reach the driver.
    """
    probabilities = list(probabilities)
    if relative_error > 0:
        accuracy = max(1, int(round(1.0 / relative_error)))
        row = df.agg(
            *[F.percentile_approx(null_if_nan(c), probabilities, accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
        ).head()
        raw = {c: list(row[f"q{i}"] or []) for i, c in enumerate(cols)}
    else:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), null_if_nan(c).alias("value")) for c in cols])
        values = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
        counted = values.groupBy("feature", "value").count()
        running = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = counted.select(
            "feature",
            "value",
            F.sum("count").over(running).alias("cum"),
            F.sum("count").over(Window.partitionBy("feature")).alias("n"),
        )
        rows = ranked.groupBy("feature").agg(
            *[
                F.min(F.when(F.col("cum") >= F.lit(p) * F.col("n"), F.col("value"))).alias(f"p{i}")
                for i, p in enumerate(probabilities)
            ]
        ).collect()
        found = {r["feature"]: [r[f"p{i}"] for i in range(len(probabilities))] for r in rows}
        raw = {c: found.get(c, []) for c in cols}
    return {c: sorted({float(v) for v in vs if v is not None}) for c, vs in raw.items()}


def bucket_splits(cuts: Sequence[float]) -> list[float]:
    """Bucket boundaries: -inf, the inner cuts, +inf."""
    return [float("-inf"), *cuts, float("inf")]


def bucket_table(df: DataFrame, cuts: Mapping[str, Sequence[float]]) -> DataFrame:
    """One row per feature and bucket: ``feature, bucket, lower`` (inclusive), ``upper`` (exclusive)."""
    rows = []
    for feature, inner in cuts.items():
        splits = bucket_splits(inner)
        rows += [(feature, b, splits[b], splits[b + 1]) for b in range(len(splits) - 1)]
    return df.sparkSession.createDataFrame(rows, "feature string, bucket int, lower double, upper double")


def bucketizer(cuts: Mapping[str, Sequence[float]], suffix: str = "_bucket") -> Bucketizer:
    """A multi-column ``Bucketizer`` for fitted cuts; a value on a cut goes to the upper bucket."""
    cols = list(cuts)
    return Bucketizer(
        splitsArray=[bucket_splits(cuts[c]) for c in cols],
        inputCols=cols,
        outputCols=[f"{c}{suffix}" for c in cols],
    )


def split_parts(
    df: DataFrame, train_fraction: float = 0.8, seed: int = 1234, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Training and test parts.

    With a ``key`` the split is the keyed hash split (stable under any row
    order or partitioning, all rows of a key together).  Without one it is
    Spark's ``randomSplit``, whose parts depend on the input's partitioning.
    """
    if key is not None:
        part = keyed_split_part(key, int(round(train_fraction * 100)), seed)
        return df.where(part == "train"), df.where(part == "test")
    train, test = df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
    return train, test
