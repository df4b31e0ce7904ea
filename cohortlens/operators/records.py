"""Row-level operators: projections, filters, type selection and keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import null_if_nan

NUMERIC_TYPES = (T.IntegerType, T.DoubleType, T.FloatType)


def project(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns, renaming them when given a ``{source: alias}`` mapping."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(alias) for src, alias in cols.items()])
    return df.select(*cols)


def numeric_columns(df: DataFrame, types: tuple[type, ...] = NUMERIC_TYPES) -> DataFrame:
    """Keep the columns whose type is exactly one of ``types`` (int, double, float by default), in order.

    ``bigint`` and ``decimal`` columns are left out by default.
    """
    return df.select(*[f.name for f in df.schema.fields if type(f.dataType) in types])


def numeric_column_names(df: DataFrame, types: tuple[type, ...] = NUMERIC_TYPES) -> list[str]:
    """Names of the columns :func:`numeric_columns` keeps."""
    return [f.name for f in df.schema.fields if type(f.dataType) in types]


def complete_condition(df: DataFrame, cols: Sequence[str]):
    """A predicate that is true when none of ``cols`` is null or NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & null_if_nan(c).isNotNull()
        else:
            cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame, cols: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where none of ``cols`` is null or NaN, projected to ``keep`` (default ``cols``)."""
    return df.where(complete_condition(df, cols)).select(*(keep if keep is not None else cols))


def outcome_slice(df: DataFrame, outcome: str, value: str) -> DataFrame:
    """Rows whose outcome equals ``value`` exactly; the filter reaches the Parquet scan."""
    return df.where(F.col(outcome) == F.lit(value))


def latest_records(df: DataFrame, key: str, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``, with all columns or only ``columns``.

    Implemented as a grouped ``max_by``, so each map task first reduces its own
    rows per key.  A key that holds a large share of the input therefore
    reaches the shuffle as one row per partition; there is no window that would
    sort all of a hot key's rows in one task.  Rows that tie on ``(key,
    order_col)`` must be identical, which makes the choice among them
    irrelevant and the operator idempotent.

    A null ``order_col`` counts as earliest.  A row without a key matches no
    other and is kept as it is.
    """
    cols = list(columns) if columns is not None else df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(order_col))
    merged = df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_latest")).select(*[F.col(f"_latest.{c}").alias(c) for c in cols])
    return merged.unionByName(df.where(F.col(key).isNull()).select(*cols))
