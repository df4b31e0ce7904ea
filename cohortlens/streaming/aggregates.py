"""Running outcome shares and dropout rates over a stream of enrolment records.

The grouped counts live in Spark's state store, one entry per group, and are
checkpointed with the stream's offsets.  After each micro-batch the complete
set of counts is turned into the report (shares and rates need the totals of
all groups) and written over the result folder.  Every record counts: there
is no watermark, so late and repeated rows are never dropped.  A restart
resumes from the checkpoint; because each write holds the full current
result, re-running an interrupted batch simply writes it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import percent_of
from cohortlens.schema import ENROLMENTS_SCHEMA
from cohortlens.streaming.common import parquet_stream

RESULT = "result"
CHECKPOINT = "checkpoint"


def _run_complete(
    counts: DataFrame, finish: Callable[[DataFrame], DataFrame], output_dir: str, available_now: bool = True
):
    def write(batch: DataFrame, epoch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{output_dir}/{RESULT}")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{output_dir}/{CHECKPOINT}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _share(batch: DataFrame) -> DataFrame:
    total = F.sum("count").over(Window.partitionBy())
    return batch.select("target", "count", percent_of(F.col("count"), total).alias("percentage"))


def _dropout_rates(batch: DataFrame) -> DataFrame:
    return batch.select(
        "age",
        "total_count",
        "dropout_count",
        percent_of(F.col("dropout_count"), F.col("total_count")).alias("dropout_rate"),
        (F.col("total_count") - F.col("dropout_count")).alias("non_dropout_count"),
    )


def start_outcome_share_stream(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the running outcome-share job; returns the ``StreamingQuery``."""
    stream = parquet_stream(spark, source, ENROLMENTS_SCHEMA, max_files_per_trigger)
    counts = stream.groupBy("target").agg(F.count(F.lit(1)).alias("count"))
    return _run_complete(counts, _share, output_dir, available_now)


def start_dropout_by_age_stream(
    spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True
):
    """Start the running dropout-by-age job; returns the ``StreamingQuery``."""
    stream = parquet_stream(spark, source, ENROLMENTS_SCHEMA, max_files_per_trigger)
    counts = stream.groupBy("age").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("target") == F.lit("Dropout")).alias("dropout_count"),
    )
    return _run_complete(counts, _dropout_rates, output_dir, available_now)


def read_outcome_share(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("target string, count bigint, percentage double").parquet(f"{output_dir}/{RESULT}")


def read_dropout_by_age(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(
        "age int, total_count bigint, dropout_count bigint, dropout_rate double, non_dropout_count bigint"
    ).parquet(f"{output_dir}/{RESULT}")


def outcome_share_stream(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Run the outcome-share stream over everything available and return its result table."""
    start_outcome_share_stream(spark, source, output_dir).awaitTermination()
    return read_outcome_share(spark, output_dir)


def dropout_by_age_stream(spark: SparkSession, source: str, output_dir: str) -> DataFrame:
    """Run the dropout-by-age stream over everything available and return its result table."""
    start_dropout_by_age_stream(spark, source, output_dir).awaitTermination()
    return read_dropout_by_age(spark, output_dir)
