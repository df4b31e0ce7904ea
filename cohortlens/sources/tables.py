"""Read the student tables with their declared schemas.

A declared schema skips the inference scan, fixes the column types across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.schema import CURRENT_STUDENTS_SCHEMA, ENROLMENT_LINES_SCHEMA, ENROLMENTS_SCHEMA


def read_enrolments(spark: SparkSession, path: str) -> DataFrame:
    """Outcome records, one row per submitted record (40 columns)."""
    return spark.read.schema(ENROLMENTS_SCHEMA).parquet(path)


def read_current_students(spark: SparkSession, path: str) -> DataFrame:
    """Students still studying: the enrolment profile without an outcome."""
    return spark.read.schema(CURRENT_STUDENTS_SCHEMA).parquet(path)


def read_enrolment_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw intake files as (file_name, line_no, line) rows."""
    return spark.read.schema(ENROLMENT_LINES_SCHEMA).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
