"""JSON report sink and scan round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cohortlens.plans import catalog, reports
from cohortlens.sources.reports_io import count_written, read_report, write_report, write_report_array
from tests.helpers import assert_frames_match


def test_json_objects_round_trip_and_overwrite(spark, odd_dir, scratch):
    report = reports.outcome_share(catalog.enrolments(spark, odd_dir))
    write_report(report, scratch)
    write_report(report, scratch)
    back = read_report(spark, scratch, "target string, count bigint, percentage double")
    assert_frames_match(back.toPandas(), report.toPandas(), rel=0.0)
    assert count_written(spark, scratch) == report.count()
    text = [json.loads(r["value"]) for r in spark.read.text(scratch).collect()]
    assert any("target" not in obj for obj in text)


def test_json_array_round_trip(spark, odd_dir, scratch):
    report = reports.dropout_by_age(catalog.enrolments(spark, odd_dir))
    n = write_report_array(report, scratch)
    schema = "age int, total_count bigint, dropout_count bigint, dropout_rate double, non_dropout_count bigint"
    back = read_report(spark, scratch, schema, array=True)
    assert back.count() == n == report.count()
    assert_frames_match(back.toPandas(), report.toPandas(), rel=0.0)
    assert len(json.loads("".join(r["value"] for r in spark.read.text(scratch).collect()))) == n


def test_array_writer_takes_row_level_and_empty_reports(spark, small_dir, scratch):
    pairs = catalog.grade_pairs(spark, small_dir)
    assert write_report_array(pairs, scratch) == pairs.count()
    assert read_report(spark, scratch, pairs.schema, array=True).exceptAll(pairs).isEmpty()
    assert write_report_array(pairs.limit(0), scratch) == 0
    assert [r["value"] for r in spark.read.text(scratch).collect()] == ["[]"]


def test_reports_from_delimited_files_equal_those_from_the_table(spark, odd_dir, scratch):
    from cohortlens.plans import jobs

    options = {"nullValue": "\\N", "emptyValue": "", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    e = catalog.enrolments(spark, odd_dir)
    e.write.options(header=True, sep=";", **options).csv(f"{scratch}/files")
    got = jobs.delimited_reports_job(spark, f"{scratch}/files", f"{scratch}/out", **options)
    for name in ("previous_grade_counts", "gender_outcome_counts", "sem1_grade_counts", "marital_outcome_counts"):
        want = jobs.DESCRIPTIVE_REPORTS[name](e)
        part = got.where(F.col("report") == name)
        assert part.count() == want.count()
        assert part.agg(F.sum("count")).first()[0] == e.count()
    want = reports.gender_outcome_counts(e).select(F.col("gender").cast("double"), "target", "count")
    assert got.where("report = 'gender_outcome_counts'").select("value", "target", "count").exceptAll(want).isEmpty()


def test_descriptive_job_index_matches_reports(spark, small_dir, scratch):
    from cohortlens.plans import jobs

    index = {r["report"]: r["rows"] for r in jobs.descriptive_reports_job(spark, f"{small_dir}/enrolments.parquet", scratch).collect()}
    e = catalog.enrolments(spark, small_dir)
    assert index["grade_pairs"] == e.count()
    assert index["feature_correlations"] == 666
    assert index["gender_outcome_counts"] == reports.gender_outcome_counts(e).count()
    again = {r["report"]: r["rows"] for r in jobs.descriptive_reports_job(spark, f"{small_dir}/enrolments.parquet", scratch).collect()}
    assert again == index


def test_dashboard_job_writes_thirteen_feeds(spark, small_dir, scratch):
    from cohortlens.plans import jobs

    index = {r["report"]: r["rows"] for r in jobs.dashboard_data_job(spark, f"{small_dir}/enrolments.parquet", scratch).collect()}
    assert len(index) == 13
    e = catalog.enrolments(spark, small_dir)
    for name, build in jobs.DASHBOARD_FEEDS.items():
        assert index[name] == build(e).count()


def test_job_indexes_match_reference_sql(spark, odd_dir, scratch):
    from cohortlens.plans import jobs
    from tests.helpers import duckdb_over

    con = duckdb_over(odd_dir)
    got = jobs.descriptive_reports_job(spark, f"{odd_dir}/enrolments.parquet", f"{scratch}/d").toPandas()
    assert_frames_match(got, con.sql(jobs.DESCRIPTIVE_INDEX_SQL).df())
    got = jobs.dashboard_data_job(spark, f"{odd_dir}/enrolments.parquet", f"{scratch}/b").toPandas()
    assert_frames_match(got, con.sql(jobs.DASHBOARD_INDEX_SQL).df())


def test_latest_dashboard_counts_each_student_once(spark, odd_dir, scratch):
    from cohortlens.plans import jobs
    from tests.helpers import duckdb_over

    got = jobs.latest_dashboard_data_job(spark, f"{odd_dir}/enrolments.parquet", scratch).toPandas()
    assert_frames_match(got, duckdb_over(odd_dir).sql(jobs.LATEST_DASHBOARD_INDEX_SQL).df())
    share = read_report(spark, f"{scratch}/outcome_share", "target string, count bigint, percentage double")
    students = catalog.enrolments(spark, odd_dir).select("student_id").distinct().count()
    assert sum(r["count"] for r in share.collect()) == students
