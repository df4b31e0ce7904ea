"""Exact ranks of a measure over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_below(values: DataFrame, column: str) -> DataFrame:
    """Each different value of ``column`` with its ``count`` and how many rows lie ``below`` it.

    Values are counted first, so a frequent one is a single row, and then dealt
    over tasks by range.  Only the number of rows per range is added up in one place.
    """
    ranged = values.groupBy(column).count().repartitionByRange(column)
    # Sampled ranges can differ from run to run, so what follows reads stored ones.
    dealt = ranged.withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("range").agg(F.sum("count").alias("rows"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("rows").over(before(Window.orderBy("range"))), F.lit(0)).alias("start"))
    inside = F.coalesce(F.sum("count").over(before(Window.partitionBy("range").orderBy(column))), F.lit(0))
    return dealt.join(F.broadcast(starts), "range").select(column, "count", (F.col("start") + inside).alias("below"))
