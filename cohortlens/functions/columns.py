"""Column expressions.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c: str | Column) -> Column:
    """The value as a double, with NaN turned into null."""
    c = _col(c).cast(T.DoubleType())
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column) -> Column:
    """True when the value is null or NaN."""
    return null_if_nan(c).isNull()


def binary_label(outcome: str | Column, positive: str = "Graduate") -> Column:
    """1.0 when the outcome equals ``positive`` exactly, else 0.0 (null included)."""
    return F.when(_col(outcome) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def integer_bin(c: str | Column, mode: str = "floor") -> Column:
    """Integer bin of a measure: rounded down (``floor``) or to nearest (``round``).

    A null or NaN value has a null bin.
    """
    value = null_if_nan(c)
    if mode == "floor":
        binned = F.floor(value)
    elif mode == "round":
        binned = F.round(value, 0)
    else:
        raise ValueError(f"unknown binning mode {mode!r}")
    return F.when(value.isNull(), F.lit(None)).otherwise(binned.cast(T.IntegerType()))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``part * 100 / whole`` in double, multiplied first; null when ``whole`` is 0 or null."""
    part, whole = _col(part), _col(whole)
    return F.when(whole != 0, (part.cast(T.DoubleType()) * F.lit(100.0)) / whole.cast(T.DoubleType()))


def flag_caption(c: str | Column, yes: str, no: str) -> Column:
    """``yes`` when the flag is non-zero, otherwise ``no``; a missing flag reads as no."""
    return F.when(_col(c) != 0, F.lit(yes)).otherwise(F.lit(no))


def threshold_rule(c: str | Column, threshold: float) -> Column:
    """1.0 when the measure is at least ``threshold``; 0.0 otherwise, also for null or NaN.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    value = null_if_nan(c)
    return F.when(value.isNotNull() & (value >= F.lit(float(threshold))), F.lit(1.0)).otherwise(F.lit(0.0))


def keyed_split_bucket(key: str | Column, seed: int = 1234) -> Column:
    """A stable number in 0..99 for a key: the first 8 hex digits of
    ``md5('<seed>:<key>')`` read in base 16, modulo 100.

    It depends on the key only, so every record of a student lands in the same
    part whatever the row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast(T.StringType())))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast(T.LongType()) % F.lit(100)


def keyed_split_part(key: str | Column, train_percent: int = 80, seed: int = 1234) -> Column:
    """'train' when the key's bucket is below ``train_percent``, else 'test'."""
    return F.when(keyed_split_bucket(key, seed) < F.lit(train_percent), F.lit("train")).otherwise(F.lit("test"))


def utc_date(c: str | Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast(T.IntegerType()))
