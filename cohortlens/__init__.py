"""cohortlens: explain and predict a categorical study outcome with Spark.

The package reads student outcome records (Parquet tables or raw
semicolon-delimited intake files), computes descriptive reports as lazy
DataFrames, prepares model features, trains and evaluates MLlib classifiers
and writes the results as JSON or Parquet.  Every operator takes a DataFrame
and column names, so the same code runs on a laptop and on a cluster; the
student-specific names and constants live in :mod:`cohortlens.plans`.
"""

__version__ = "0.1.0"
