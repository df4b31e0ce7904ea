"""JSON report sink and scan.

Reports are written as JSON objects, one per line, by every task in
parallel; a rerun replaces the folder.  Null fields are omitted and doubles
are written in their shortest round-trip form, so reading back with the
report's schema returns the same rows.

A report can also be stored as one JSON array in a single file, the form a
dashboard fetches.  One task writes that file, from a sort that spills to disk,
so it never holds the report in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(df: DataFrame, path: str) -> None:
    """Write JSON objects, one per row, replacing earlier output at ``path``."""
    df.write.mode("overwrite").json(path)


def count_written(spark: SparkSession, path: str) -> int:
    """Number of JSON objects in a folder written by :func:`write_report` (one per line)."""
    return spark.read.text(path).count()


def write_report_array(df: DataFrame, path: str) -> int:
    """Write a report as one file that holds a JSON array, replacing earlier output.

    Each line holds one object, in the order of the objects' text.  Returns the
    number of elements written.
    """
    objects = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))
    order = Window.orderBy("json")
    opening = F.when(F.row_number().over(order) == 1, F.lit("[")).otherwise(F.lit(""))
    closing = F.when(F.lead("json").over(order).isNull(), F.lit("]")).otherwise(F.lit(","))
    lines = objects.select(F.concat(opening, "json", closing).alias("value"))
    lines.coalesce(1).write.mode("overwrite").text(path)
    n = df.sparkSession.read.text(path).count()
    if not n:
        df.sparkSession.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return n


def read_report(spark: SparkSession, path: str, schema: T.StructType | str, array: bool = False) -> DataFrame:
    """Read a JSON report with a given schema; ``array=True`` reads files holding one JSON array.

    An omitted field reads as null.
    """
    return spark.read.schema(schema).json(path, multiLine=array)
