"""Grouped counts, shares, event rates and outcome pivots.

Each operator is one hash aggregation: Spark combines rows map-side before
the shuffle, so a key that holds a third of all rows costs one partial row per
input partition, not a third of the data in one task.  Shares use a window
over the *grouped* rows only, whose number is bounded by the key's distinct
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import null_if_nan, percent_of


def _sort_cols(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the given keys, nulls first."""
    return df.orderBy(*_sort_cols(keys))


def value_counts(df: DataFrame, keys: Sequence[str], sort: bool = True) -> DataFrame:
    """Rows per distinct combination of ``keys`` (null is a value), as ``keys..., count``."""
    counted = df.groupBy(*keys).count()
    return sort_report(counted, keys) if sort else counted


def with_position(report: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small report 1..n in the given order.

    The numbering window has no partition key, so it must only be used on
    reports whose size is bounded (grouped results, top-n previews).
    """
    numbered = report.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return numbered.select(name, *[c for c in report.columns])


def share(df: DataFrame, key: str) -> DataFrame:
    """Count and percentage of all rows per value of ``key`` (null is a value)."""
    counted = df.groupBy(key).count()
    total = F.sum("count").over(Window.partitionBy())
    return counted.select(key, "count", percent_of(F.col("count"), total).alias("percentage"))


def event_rate(
    df: DataFrame,
    key: str | Column,
    outcome: str,
    event: str,
    event_name: str = "event",
    key_name: str | None = None,
) -> DataFrame:
    """Per key: rows, rows whose outcome equals ``event`` exactly, the event
    rate (multiplied before dividing) and both complements.

    Columns: ``key, total_count, <e>_count, <e>_rate, non_<e>_count, non_<e>_rate``.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    key_name = key_name or (key if isinstance(key, str) else "key")
    grouped = df.groupBy(key_col.alias(key_name)).agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col(outcome) == F.lit(event)).alias(f"{event_name}_count"),
    )
    rate = percent_of(F.col(f"{event_name}_count"), F.col("total_count"))
    return grouped.select(
        key_name,
        "total_count",
        f"{event_name}_count",
        rate.alias(f"{event_name}_rate"),
        (F.col("total_count") - F.col(f"{event_name}_count")).alias(f"non_{event_name}_count"),
        (F.lit(100.0) - rate).alias(f"non_{event_name}_rate"),
    )


def outcome_pivot(
    df: DataFrame,
    key: str,
    outcome: str,
    values: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Per key, one zero-filled count per listed outcome value.

    The values are passed in, so no extra job is needed to discover them, and
    an outcome missing from a key is 0 rather than null.  Outcomes not listed
    (and null) fall in no cell.
    """
    names = list(names) if names is not None else list(values)
    return df.groupBy(key).agg(
        *[F.count_if(F.col(outcome) == F.lit(v)).alias(n) for v, n in zip(values, names)]
    )


def pivot_rate(event: str | Column, over: Sequence[str | Column]) -> Column:
    """The event cell as a percentage of the sum of the ``over`` cells; null when that sum is 0."""
    cells = [F.col(c) if isinstance(c, str) else c for c in over]
    denominator = cells[0]
    for c in cells[1:]:
        denominator = denominator + c
    return percent_of(F.col(event) if isinstance(event, str) else event, denominator)


def group_mean(df: DataFrame, key: str, measure: str, key_name: str | None = None, mean_name: str = "mean") -> DataFrame:
    """Arithmetic mean of a measure per key over its non-null, non-NaN values."""
    return df.groupBy(F.col(key).alias(key_name or key)).agg(F.avg(null_if_nan(measure)).alias(mean_name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column as stored (null is a value)."""
    return df.select(col).distinct()


def preview(df: DataFrame, n: int, order_by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n, so no full sort
    of the input happens.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    if cols is not None:
        top = top.select(*cols)
    return with_position(top, order)
