"""Merge a stream of enrolment records into a table keyed by student.

The table is the stream's own keyed state: a grouped ``max_by`` keeps each
student's latest record, Spark saves the state with every micro-batch, and the
state store reads it back as a table.  Keeping the later record is idempotent
and independent of order, and the checkpoint records which files were read, so
a restart neither loses nor repeats a record.

A large table needs a state store that spills to disk: set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.  The
number of state partitions is ``spark.sql.shuffle.partitions`` of the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.schema import ENROLMENT_NAMES, ENROLMENTS_SCHEMA
from cohortlens.sources.intake import accepted_rows, classify_lines, rejected_lines
from cohortlens.sources.tables import read_enrolment_lines
from cohortlens.streaming.common import parquet_stream

KEY, ORDER = "student_id", "submitted_at"
CHECKPOINT = "checkpoint"


def start_student_record_upsert(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps the latest record per student below ``<output>/checkpoint``.

    A null ``submitted_at`` counts as earliest.  Records without a student number can't be keyed and are left out.
    """
    stream = parquet_stream(spark, source, ENROLMENTS_SCHEMA, max_files_per_trigger).where(F.col(KEY).isNotNull())
    latest = stream.groupBy(KEY).agg(F.max_by(F.struct(*ENROLMENT_NAMES), F.struct(ORDER)).alias("record"))
    writer = latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{output_dir}/{CHECKPOINT}")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_keyed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The keyed table as of the last finished micro-batch, one row per student."""
    state = spark.read.format("statestore").load(f"{output_dir}/{CHECKPOINT}")
    # The state's first field is the record that max_by keeps; its name is Spark's own.
    return state.select("value.*").toDF("record", *state.schema["value"].dataType.names[1:]).select("record.*").toDF(*ENROLMENT_NAMES)


def student_record_upsert(spark: SparkSession, source: str, output_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge everything available and return the keyed table."""
    start_student_record_upsert(spark, source, output_dir, max_files_per_trigger).awaitTermination()
    return read_keyed_table(spark, output_dir)


def intake_upsert_job(spark: SparkSession, enrolments_path: str, lines_paths: list[str], output_dir: str) -> DataFrame:
    """One current student table from the record stream and delivered intake lines.

    Writes ``<output>/quarantine`` (rejected lines with their reason) and
    ``<output>/current``, and returns the latter.  A student's record with the
    latest ``submitted_at`` wins, a null time being earliest.  On equal times the
    stream's record wins, then the source listed first, the first file name and
    the first line.  Intake rows without a student number stay as they are.
    """
    streamed = student_record_upsert(spark, enrolments_path, output_dir)
    judged = None
    for i, path in enumerate(lines_paths):
        part = classify_lines(read_enrolment_lines(spark, path)).withColumn("source", F.lit(i + 1))
        judged = part if judged is None else judged.unionByName(part)
    judged.write.mode("overwrite").parquet(f"{output_dir}/classified")
    stored = spark.read.parquet(f"{output_dir}/classified")
    rejected_lines(stored).write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    place = ["source", "file_name", "line_no"]
    accepted = stored.where("reason is null").select(*ENROLMENT_NAMES, *place)
    records = accepted.unionByName(streamed.withColumns({"source": F.lit(0), "file_name": F.lit(""), "line_no": F.lit(0).cast("long")}))
    age = F.coalesce(-F.unix_micros(ORDER), F.lit(2**63 - 1))
    first = F.min_by(F.struct(*ENROLMENT_NAMES), F.struct(age.alias("age"), *place))
    keyed = records.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(first.alias("record")).select("record.*")
    keyed.unionByName(accepted_rows(stored).where(F.col(KEY).isNull())).write.mode("overwrite").parquet(f"{output_dir}/current")
    return spark.read.schema(ENROLMENTS_SCHEMA).parquet(f"{output_dir}/current")

