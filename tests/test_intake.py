"""Intake lines: parsing, validation, type inference and the load job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.schema import ENROLMENT_NAMES, INTAKE_HEADER
from cohortlens.sources import intake

# A well-formed data line; every line below is made up for these tests.
GOOD = (
    "41;2021-07-13 15:37:20;2020;1;8;1;4833;1;1;138.3;1;1;6;1;8;112.7;1;0;0;1;1;0;20;0;0;6;6;3;11.0;0;0;6;7;5;"
    "11.0;0;11.6;0.2;-2.3;Dropout"
)


def _with(field: int, value: str) -> str:
    parts = GOOD.split(";")
    parts[field] = value
    return ";".join(parts)


LINES = [
    (1, "﻿" + INTAKE_HEADER + "\r"),
    (2, GOOD),
    (3, GOOD + "\r"),
    (4, ""),
    (5, "   "),
    (6, INTAKE_HEADER),
    (7, _with(39, '"Graduate"')),
    (8, _with(15, "115,9")),
    (9, _with(22, "n/a")),
    (10, _with(22, "")),
    (11, ";".join(GOOD.split(";")[:20])),
    (12, GOOD + ";"),
    (13, "#" + "x;" * 3000),
    (14, _with(39, " graduate ")),
    (15, _with(1, "2021-02-30 10:00:00")),
    (16, _with(0, "99999999999999999999")),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f1.csv", n, t) for n, t in LINES], "file_name string, line_no bigint, line string")


def test_scan_skips_headers_and_blank_lines(lines):
    got = {r["line_no"]: r for r in intake.scan_lines(lines).collect()}
    assert sorted(got) == [2, 3, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16]
    assert list(intake.scan_lines(lines).columns) == ["file_name", "line_no", *ENROLMENT_NAMES]


def test_scan_types_and_nulls(lines):
    got = {r["line_no"]: r for r in intake.scan_lines(lines).collect()}
    assert got[2]["student_id"] == 41 and got[2]["admission_grade"] == 112.7 and got[2]["target"] == "Dropout"
    assert got[2]["submitted_at"] == dt.datetime(2021, 7, 13, 15, 37, 20)
    assert got[3]["target"] == "Dropout"
    assert got[7]["target"] == "Graduate"
    assert got[8]["admission_grade"] is None
    assert got[9]["age"] is None and got[10]["age"] is None
    assert got[11]["gender"] is None and got[11]["target"] is None and got[11]["fees_up_to_date"] == 1
    assert got[12]["target"] == "Dropout"
    assert got[14]["target"] == " graduate "
    assert got[15]["submitted_at"] is None
    assert got[16]["student_id"] is None


def test_validation_reasons(lines):
    got = {r["line_no"]: r["reason"] for r in intake.quarantined_lines(lines).collect()}
    assert got == {8: "bad_value", 9: "bad_value", 11: "field_count", 12: "field_count", 13: "field_count", 15: "bad_value", 16: "bad_value"}
    kept = intake.classify_lines(lines).where(F.col("reason").isNull())
    assert sorted(r["line_no"] for r in kept.collect()) == [2, 3, 7, 10, 14]


def test_quarantine_keeps_line_as_stored(lines):
    row = intake.quarantined_lines(lines).where("line_no = 13").head()
    assert row["line"] == "#" + "x;" * 3000


def test_inference_falls_back_to_string(lines):
    got = {r["position"]: (r["column"], r["inferred_type"]) for r in intake.infer_schema(lines).collect()}
    assert len(got) == 40
    # Line 16's student number overflows 64 bits and line 15's date does not exist.
    assert got[1] == ("Student id", "double")
    assert got[2] == ("Submitted at", "string")
    assert got[3] == ("Cohort year", "int")
    assert got[16] == ("Admission grade", "string")
    assert got[23] == ("Age at enrollment", "string")
    assert got[37] == ("Unemployment rate", "double")
    assert got[40] == ("Target", "string")


def test_inference_prefers_narrowest_type(spark):
    header = "a;b;c;d;e"
    rows = [("f", 1, header), ("f", 2, "1;3000000000;1.5;;x"), ("f", 3, "2;4;1e3;;2021-01-01 00:00:00")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = [r["inferred_type"] for r in intake.infer_schema(lines, header).collect()]
    assert got == ["int", "bigint", "double", "string", "string"]


def test_load_job_partitions_lines_and_replaces_output(spark, lines, scratch):
    path = f"{scratch}/lines"
    lines.write.parquet(path)
    out = f"{scratch}/out"
    first = intake.intake_load_job(spark, path, out).collect()
    second = intake.intake_load_job(spark, path, out).collect()
    assert first == second
    (r,) = second
    assert (r["data_lines"], r["loaded_rows"], r["quarantined_rows"]) == (12, 5, 7)
    loaded = spark.read.parquet(f"{out}/enrolments")
    assert loaded.columns == ENROLMENT_NAMES and loaded.count() == 5
    assert spark.read.parquet(f"{out}/quarantine").count() == 7


def test_load_job_lists_files_without_data(spark, scratch):
    # A made-up delivery: one file with a record, one with only its header.
    rows = [("a.csv", 1, INTAKE_HEADER), ("a.csv", 2, GOOD), ("b.csv", 1, INTAKE_HEADER)]
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.parquet(f"{scratch}/lines")
    got = {tuple(r) for r in intake.intake_load_job(spark, f"{scratch}/lines", f"{scratch}/out").collect()}
    assert got == {("a.csv", 1, 1, 0), ("b.csv", 0, 0, 0)}


def test_validation_writes_both_tables(spark, lines, scratch):
    rejected = intake.validate_intake(lines, scratch)
    assert sorted(r["line_no"] for r in rejected.collect()) == [8, 9, 11, 12, 13, 15, 16]
    assert spark.read.parquet(f"{scratch}/enrolments").count() + rejected.count() == intake.scan_lines(lines).count()


def test_real_intake_partition(spark, sf_dir, scratch):
    from tests.helpers import assert_frames_match, duckdb_over

    loaded = intake.intake_load_job(spark, f"{sf_dir}/enrolment_lines.parquet", scratch)
    assert_frames_match(loaded.toPandas(), duckdb_over(sf_dir).sql(intake.INTAKE_FILE_COUNTS_SQL).df())
    r = loaded.collect()
    for row in r:
        assert row["data_lines"] == row["loaded_rows"] + row["quarantined_rows"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "build,sql",
    [
        (intake.scan_lines, intake.SCAN_LINES_SQL),
        (intake.quarantined_lines, intake.QUARANTINED_LINES_SQL),
        (intake.infer_schema, intake.INFER_SCHEMA_SQL),
    ],
    ids=["scan", "quarantine", "inference"],
)
def test_intake_matches_reference_sql(spark, data_root, folder, build, sql):
    from tests.helpers import assert_frames_match, duckdb_over

    base = f"{data_root}/{folder}"
    got = build(spark.read.parquet(f"{base}/enrolment_lines.parquet")).toPandas()
    assert_frames_match(got, duckdb_over(base).sql(sql).df())


def test_intake_dashboard_job_matches_reference_sql(spark, odd_dir, scratch):
    from cohortlens.plans import jobs
    from tests.helpers import assert_frames_match, duckdb_over

    got = jobs.intake_dashboard_job(spark, f"{odd_dir}/enrolment_lines.parquet", scratch).toPandas()
    assert_frames_match(got, duckdb_over(odd_dir).sql(jobs.INTAKE_DASHBOARD_INDEX_SQL).df())
    assert spark.read.parquet(f"{scratch}/intake/quarantine").count() > 0
