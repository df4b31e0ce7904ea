"""Column expressions shared by reports, features and models."""

from cohortlens.functions.columns import (
    binary_label,
    flag_caption,
    integer_bin,
    is_missing,
    keyed_split_bucket,
    keyed_split_part,
    null_if_nan,
    percent_of,
    threshold_rule,
    utc_date,
)

__all__ = [
    "binary_label",
    "flag_caption",
    "integer_bin",
    "is_missing",
    "keyed_split_bucket",
    "keyed_split_part",
    "null_if_nan",
    "percent_of",
    "threshold_rule",
    "utc_date",
]
