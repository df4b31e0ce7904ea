"""Monthly record counts that stay final once a month is closed, and the records that came too late for them.

A month closes when a record from at least 90 days after its end has arrived.
Each micro-batch counts its records per month, adds those of open months to
their counts, writes those of closed months to a table of their own, and then
publishes the months that its newest record closes.

Every micro-batch writes folders named after its number and starts from those of
the one before.  A batch that is repeated after a stop replaces what it wrote
before, so no record is lost or counted twice.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions.columns import utc_date
from cohortlens.schema import ENROLMENTS_SCHEMA
from cohortlens.streaming.common import is_directory, parquet_stream

CHECKPOINT, PROGRESS, PUBLISHED, LATE = "checkpoint", "progress", "published", "late"
DAYS_OPEN = 90
#: A backlog is read in up to so many micro-batches, however many files it has.
BACKLOG_BATCHES = 8
PROGRESS_SCHEMA = "month date, published_count bigint, late_count bigint, closed boolean, newest date"


def _progress(spark: SparkSession, output_dir: str, batch_id: int) -> DataFrame:
    """What was counted up to a micro-batch: per month its counts, whether it is closed, and the newest day seen."""
    path = f"{output_dir}/{PROGRESS}/batch={batch_id}"
    return spark.read.schema(PROGRESS_SCHEMA).parquet(path) if batch_id >= 0 else spark.createDataFrame([], PROGRESS_SCHEMA)


def start_late_arrivals_stream(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream; it writes ``published``, ``late`` and ``progress`` below the output folder.

    Records without a submission time belong to no month and are left out.
    """
    stream = parquet_stream(spark, source, ENROLMENTS_SCHEMA, max_files_per_trigger).where("submitted_at is not null")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _progress(session, output_dir, batch_id - 1)
        dated = batch.withColumn("month", F.trunc(utc_date("submitted_at"), "month"))
        closed = F.broadcast(before.where("closed").select("month"))  # one row per month
        dated.join(closed, "month", "left_semi").write.mode("overwrite").parquet(f"{output_dir}/{LATE}/batch={batch_id}")

        arrived = dated.groupBy("month").agg(F.count("*").alias("arrived"), F.max(utc_date("submitted_at")).alias("newest_here"))
        both = before.join(arrived, "month", "full").select(
            "month",
            *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("published_count", "late_count", "arrived")),
            F.coalesce("closed", F.lit(False)).alias("closed"),
            F.greatest("newest", "newest_here").alias("newest"),
        )
        newest = both.select(F.max("newest")).scalar()
        counted = both.select(
            "month",
            (F.col("published_count") + F.when(F.col("closed"), 0).otherwise(F.col("arrived"))).alias("published_count"),
            (F.col("late_count") + F.when(F.col("closed"), F.col("arrived")).otherwise(0)).alias("late_count"),
            (F.col("closed") | (F.date_add(F.last_day("month"), 1 + DAYS_OPEN) <= newest)).alias("closed"),
            newest.alias("newest"),
        )
        counted.coalesce(1).write.mode("overwrite").parquet(f"{output_dir}/{PROGRESS}/batch={batch_id}")
        after = _progress(session, output_dir, batch_id).where("closed")
        after.join(closed, "month", "left_anti").select("month", "published_count").write.mode("overwrite").parquet(f"{output_dir}/{PUBLISHED}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{output_dir}/{CHECKPOINT}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """The months closed so far with their final counts; ``batch`` is the micro-batch that closed them."""
    return spark.read.schema("month date, published_count bigint, batch long").parquet(f"{output_dir}/{PUBLISHED}")


def read_late_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """The records that arrived after their month was closed."""
    return spark.read.parquet(f"{output_dir}/{LATE}").drop("month", "batch")


def read_month_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per month: all records, those in its published (or still open) count, and the late ones."""
    if not is_directory(spark, f"{output_dir}/{PROGRESS}"):
        return spark.createDataFrame([], "month date, row_count bigint, published_count bigint, late_count bigint")
    stored = spark.read.schema(f"{PROGRESS_SCHEMA}, batch long").parquet(f"{output_dir}/{PROGRESS}")
    last = stored.where(F.col("batch") == stored.select(F.max("batch")).scalar())
    return last.select("month", (F.col("published_count") + F.col("late_count")).alias("row_count"), "published_count", "late_count")


def late_arrivals_stream(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read everything available and return the counts per month.

    Without ``max_files_per_trigger``, every micro-batch takes an equal share of
    the files, so months close on the way and a folder of many files needs no more batches.
    """
    if not max_files_per_trigger:
        files = len(spark.read.schema(ENROLMENTS_SCHEMA).parquet(source).inputFiles())
        max_files_per_trigger = max(1, math.ceil(files / BACKLOG_BATCHES))
    start_late_arrivals_stream(spark, source, output_dir, max_files_per_trigger).awaitTermination()
    return read_month_counts(spark, output_dir)
