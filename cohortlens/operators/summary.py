"""Five-number summaries (min, quartiles, max) per group, for box plots.

Quartiles interpolate linearly: with a group's n values sorted as
``x0 .. x(n-1)``, quantile p is the value at position ``p * (n - 1)``,
interpolated between its two neighbours.

Three methods:

* ``"counts"`` (default, exact): rows are reduced to one count per group,
  measure and distinct value (map-side combined), then a running sum in
  value order locates the two neighbours of each position.  The sort behind
  the running sum spills to disk, so a group that holds a large share of the
  rows, with many distinct values, still fits.
* ``"percentile"`` (exact): Spark's ``percentile`` aggregate in one pass.  It
  keeps an in-memory counter per distinct value of a group, which suits
  measures of bounded cardinality (grades, yearly rates).
* ``"approx"``: ``percentile_approx`` with a fixed-size sketch per group and a
  rank error of ``1 / accuracy``.  Min and max stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import null_if_nan

QUARTILES = [0.25, 0.5, 0.75]
_NAMES = ["q1", "median", "q3"]


def _by_percentile(df: DataFrame, key: str, measures: Sequence[str], exact: bool, accuracy: int) -> DataFrame:
    aggs = []
    for i, m in enumerate(measures):
        v = null_if_nan(m)
        q = F.percentile(v, QUARTILES) if exact else F.percentile_approx(v, QUARTILES, accuracy)
        aggs += [F.min(v).alias(f"min_{i}"), q.alias(f"q_{i}"), F.max(v).alias(f"max_{i}")]
    wide = df.groupBy(key).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"min_{i}").alias("min"),
                *[F.col(f"q_{i}")[j].cast("double").alias(n) for j, n in enumerate(_NAMES)],
                F.col(f"max_{i}").alias("max"),
            )
            for i, m in enumerate(measures)
        ]
    )
    return wide.select(key, F.inline(rows))


def _by_counts(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), null_if_nan(m).alias("value")) for m in measures])
    long = df.select(F.col(key), F.explode(pairs).alias("p")).select(key, "p.measure", "p.value")
    counted = long.groupBy(key, "measure", "value").agg(F.count(F.lit(1)).alias("_rows"))
    present = F.when(F.col("value").isNotNull(), F.col("_rows")).otherwise(F.lit(0))
    group = Window.partitionBy(key, "measure")
    running = group.orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        key,
        "measure",
        "value",
        F.sum(present).over(running).alias("_cum"),
        F.sum(present).over(group).alias("_n"),
    )
    aggs = [F.min("value").alias("min"), F.max("value").alias("max")]
    for p, name in zip(QUARTILES, _NAMES):
        pos = F.lit(p) * (F.col("_n") - F.lit(1)).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") > lo, F.col("value"))).alias(f"{name}_lo"),
            F.min(F.when(F.col("_cum") > hi, F.col("value"))).alias(f"{name}_hi"),
            F.first(pos - lo).alias(f"{name}_frac"),
        ]
    per_group = ranked.groupBy(key, "measure").agg(*aggs)
    quartiles = [
        (F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_frac")).alias(n) for n in _NAMES
    ]
    return per_group.select(key, "measure", "min", *quartiles, "max")


def five_number_summary(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    exact: bool = True,
    accuracy: int = 10000,
    method: str | None = None,
) -> DataFrame:
    """Per key and measure: ``key, measure, min, q1, median, q3, max`` over non-null, non-NaN values.

    A group without a value gives nulls.  ``method`` is ``"counts"``,
    ``"percentile"`` or ``"approx"``; by default ``"counts"`` when ``exact``
    and ``"approx"`` otherwise.
    """
    method = method or ("counts" if exact else "approx")
    if method == "counts":
        return _by_counts(df, key, measures)
    if method in ("percentile", "approx"):
        return _by_percentile(df, key, measures, method == "percentile", accuracy)
    raise ValueError(f"unknown summary method {method!r}")
