"""Streaming jobs: the final tables equal the batch reports, also across a stop and restart."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import catalog, reports
from cohortlens.schema import ENROLMENT_NAMES
from cohortlens.sources import intake
from cohortlens.streaming import aggregates, upsert
from tests.helpers import assert_frames_match


@pytest.fixture()
def arriving(spark, odd_dir, scratch):
    """The odd enrolments split into an early and a late delivery of several files each."""
    e = catalog.enrolments(spark, odd_dir)
    bucket = F.abs(F.xxhash64("student_id", "submitted_at")) % 3
    early, late = e.where(bucket != 0), e.where(bucket == 0)
    source = f"{scratch}/incoming"
    early.repartition(3).write.parquet(source)
    return e, late, source, f"{scratch}/job"


def _deliver(late, source):
    late.repartition(2).write.mode("append").parquet(source)


def test_outcome_share_stream_restarts(spark, arriving):
    e, late, source, out = arriving
    aggregates.start_outcome_share_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    partial = aggregates.read_outcome_share(spark, out).toPandas()
    assert partial["count"].sum() < e.count()
    _deliver(late, source)
    aggregates.start_outcome_share_stream(spark, source, out, max_files_per_trigger=1).awaitTermination()
    assert_frames_match(aggregates.read_outcome_share(spark, out).toPandas(), reports.outcome_share(e).toPandas())


def test_dropout_by_age_stream_restarts(spark, arriving):
    e, late, source, out = arriving
    aggregates.start_dropout_by_age_stream(spark, source, out).awaitTermination()
    _deliver(late, source)
    aggregates.start_dropout_by_age_stream(spark, source, out).awaitTermination()
    assert_frames_match(aggregates.read_dropout_by_age(spark, out).toPandas(), reports.dropout_by_age(e).toPandas())


@pytest.mark.parametrize("markers", ["true", "false"])
def test_upsert_stream_restarts(spark, arriving, markers):
    e, late, source, out = arriving
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", markers)
    try:
        upsert.student_record_upsert(spark, source, out, max_files_per_trigger=1)
        _deliver(late, source)
        got = upsert.student_record_upsert(spark, source, out, max_files_per_trigger=1)
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    want = reports.latest_student_records(e)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_intake_rows_merge_into_the_student_table(spark, small_dir, scratch):
    lines = [f"{small_dir}/{name}.parquet" for name in ("enrolment_lines", "correction_lines")]
    got = upsert.intake_upsert_job(spark, f"{small_dir}/enrolments.parquet", lines, scratch).toPandas()
    rows = [catalog.enrolments(spark, small_dir).withColumns({"source": F.lit(0), "file_name": F.lit(""), "line_no": F.lit(0)}).toPandas()]
    for i, path in enumerate(lines):
        rows.append(intake.classify_lines(spark.read.parquet(path)).where("reason is null").drop("line", "reason").withColumn("source", F.lit(i + 1)).toPandas())
    every = pd.concat([r[[*ENROLMENT_NAMES, "source", "file_name", "line_no"]] for r in rows])
    ordered = every.sort_values(["source", "file_name", "line_no"]).sort_values("submitted_at", ascending=False, kind="stable", na_position="last")
    keyed = ordered[ordered["student_id"].notna()].drop_duplicates("student_id")
    want = pd.concat([keyed, every[every["student_id"].isna()]])[ENROLMENT_NAMES]
    assert_frames_match(got, want)
    assert not spark.read.parquet(f"{scratch}/quarantine").isEmpty()


def test_stream_queries_over_a_table_file(spark, small_dir):
    e = catalog.enrolments(spark, small_dir)
    assert_frames_match(catalog.outcome_share_stream(spark, small_dir).toPandas(), reports.outcome_share(e).toPandas())
    assert_frames_match(catalog.dropout_by_age_stream(spark, small_dir).toPandas(), reports.dropout_by_age(e).toPandas())
    got = catalog.student_record_upsert(spark, small_dir)
    want = reports.latest_student_records(e)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
