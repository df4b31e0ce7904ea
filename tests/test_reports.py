"""Descriptive reports: reference SQL at two scales, a hand-checked edge table and invariants."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import records
from cohortlens.plans import catalog, reports
from tests.helpers import assert_frames_match, duckdb_over, enrolment_rows

# (report query over a data folder, reference SQL over the enrolments view)
REPORTS_WITH_SQL = [
    (catalog.previous_grade_counts, reports.PREVIOUS_GRADE_COUNTS_SQL),
    (catalog.gender_outcome_counts, reports.GENDER_OUTCOME_COUNTS_SQL),
    (catalog.sem1_grade_counts, reports.SEM1_GRADE_COUNTS_SQL),
    (catalog.marital_outcome_counts, reports.MARITAL_OUTCOME_COUNTS_SQL),
    (catalog.sorted_marital_report, reports.SORTED_MARITAL_REPORT_SQL),
    (catalog.feature_correlations, reports.FEATURE_CORRELATIONS_SQL),
    (catalog.feature_correlations_complete_rows, reports.FEATURE_CORRELATIONS_COMPLETE_ROWS_SQL),
    (catalog.grade_pairs, reports.GRADE_PAIRS_SQL),
    (catalog.outcome_share, reports.OUTCOME_SHARE_SQL),
    (catalog.dropout_by_admission_grade, reports.DROPOUT_BY_ADMISSION_GRADE_SQL),
    (catalog.dropout_by_age, reports.DROPOUT_BY_AGE_SQL),
    (catalog.dropout_by_mother_qualification, reports.DROPOUT_BY_MOTHER_QUALIFICATION_SQL),
    (catalog.dropout_by_father_qualification, reports.DROPOUT_BY_FATHER_QUALIFICATION_SQL),
    (catalog.non_dropout_by_age, reports.NON_DROPOUT_BY_AGE_SQL),
    (catalog.dropout_by_scholarship, reports.DROPOUT_BY_SCHOLARSHIP_SQL),
    (catalog.scholarship_pivot_rates, reports.SCHOLARSHIP_PIVOT_RATES_SQL),
    (catalog.outcomes_by_mother_occupation, reports.OUTCOMES_BY_MOTHER_OCCUPATION_SQL),
    (catalog.outcomes_by_father_occupation, reports.OUTCOMES_BY_FATHER_OCCUPATION_SQL),
    (catalog.mean_grade_by_units, reports.MEAN_GRADE_BY_UNITS_SQL),
    (catalog.semester_grade_box, reports.SEMESTER_GRADE_BOX_SQL),
    (catalog.unemployment_box, reports.UNEMPLOYMENT_BOX_SQL),
    (catalog.inflation_box, reports.INFLATION_BOX_SQL),
    (catalog.gdp_box, reports.GDP_BOX_SQL),
    (catalog.distinct_outcomes, reports.DISTINCT_OUTCOMES_SQL),
    (catalog.outcome_measures, reports.OUTCOME_MEASURES_SQL),
    (catalog.scholarship_captions, reports.SCHOLARSHIP_CAPTIONS_SQL),
    (catalog.numeric_profile, reports.NUMERIC_PROFILE_SQL),
    (catalog.complete_age_grade_outcome, reports.COMPLETE_AGE_GRADE_OUTCOME_SQL),
    (catalog.dropout_records, reports.DROPOUT_RECORDS_SQL),
    (catalog.graduation_labels, reports.GRADUATION_LABELS_SQL),
    (catalog.features_as_double, reports.FEATURES_AS_DOUBLE_SQL),
    (catalog.admission_grade_bins, reports.ADMISSION_GRADE_BINS_SQL),
    (catalog.first_records, reports.FIRST_RECORDS_SQL),
    (catalog.latest_student_records, reports.LATEST_STUDENT_RECORDS_SQL),
    (catalog.keyed_split, reports.KEYED_SPLIT_SQL),
    (catalog.dropout_by_course, reports.DROPOUT_BY_COURSE_SQL),
    (catalog.dropout_by_cohort_year, reports.DROPOUT_BY_COHORT_YEAR_SQL),
    (catalog.latest_outcome_share, reports.LATEST_OUTCOME_SHARE_SQL),
    (catalog.rule_confusion_counts, reports.RULE_CONFUSION_COUNTS_SQL),
    (catalog.rule_metrics, reports.RULE_METRICS_SQL),
    (catalog.rule_accuracy, reports.RULE_ACCURACY_SQL),
    (catalog.rule_weighted_precision, reports.RULE_WEIGHTED_PRECISION_SQL),
    (catalog.rule_weighted_recall, reports.RULE_WEIGHTED_RECALL_SQL),
    (catalog.rule_weighted_f1, reports.RULE_WEIGHTED_F1_SQL),
]


@pytest.mark.parametrize("query,sql", REPORTS_WITH_SQL, ids=[q.__name__ for q, _ in REPORTS_WITH_SQL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    got = query(spark, base).toPandas()
    expected = duckdb_over(base).sql(sql).df()
    assert_frames_match(got, expected, rel=1e-9)


def test_sorted_reports_come_back_in_key_order(spark, sf_dir):
    rows = catalog.marital_outcome_counts(spark, sf_dir).collect()
    keys = [(r["marital_status"] is not None, r["marital_status"] or 0, r["target"] is not None, r["target"] or "") for r in rows]
    assert keys == sorted(keys)
    positions = [r["position"] for r in catalog.sorted_marital_report(spark, sf_dir).collect()]
    assert positions == list(range(1, len(positions) + 1))


# --- The hand-checked edge table ---------------------------------------------------------------

EDGE_COLUMNS = ["student_id", "gender", "admission_grade", "age", "sem1_grade", "sem2_grade", "scholarship", "mother_occupation", "target"]
EDGE_ROWS = [
    (1, 0, 120.0, 18, 12.0, 13.0, 1, 4, "Graduate"),
    (2, 0, 120.9, 18, 14.0, 15.0, 1, 4, "Graduate"),
    (3, 1, 121.5, 19, 0.0, 0.0, 0, 4, "Dropout"),
    (4, 1, 95.0, 30, 10.0, 0.0, 0, 9, "Dropout"),
    (5, 0, 190.0, 19, 13.0, 12.0, 0, 9, "Graduate"),
    (6, 1, 121.0, 18, 11.0, 11.0, 0, 122, "Enrolled"),
    (7, 0, None, 20, 17.0, 16.0, 1, 9, "Graduate"),
    (8, 1, 120.5, None, 12.0, 10.0, None, 4, None),
]


@pytest.fixture(scope="module")
def edge(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [dict(zip(EDGE_COLUMNS, r), submitted_at=when) for r in EDGE_ROWS]
    return enrolment_rows(spark, rows)


def test_edge_dropout_by_admission_grade(edge):
    got = {r[0]: tuple(r[1:4]) for r in reports.dropout_by_admission_grade(edge).collect()}
    assert got == {None: (1, 0, 0.0), 95: (1, 1, 100.0), 120: (3, 0, 0.0), 121: (2, 1, 50.0), 190: (1, 0, 0.0)}


def test_edge_dropout_by_scholarship_leaves_out_enrolled(edge):
    got = {r["scholarship"]: r for r in reports.dropout_by_scholarship(edge).collect()}
    assert (got[0]["dropout"], got[0]["enrolled"], got[0]["graduate"]) == (2, 1, 1)
    assert got[0]["dropout_rate"] == pytest.approx(66.666667, abs=1e-6)
    assert (got[1]["dropout"], got[1]["enrolled"], got[1]["graduate"], got[1]["dropout_rate"]) == (0, 0, 3, 0.0)
    assert (got[None]["dropout"], got[None]["enrolled"], got[None]["graduate"]) == (0, 0, 0)
    assert got[None]["dropout_rate"] is None


def test_edge_occupation_cells_are_zero_filled(edge):
    got = {r[0]: tuple(r[1:4]) for r in reports.outcomes_by_mother_occupation(edge).collect()}
    assert got == {4: (1, 0, 2), 9: (1, 0, 2), 122: (0, 1, 0)}


def test_edge_semester_box(edge):
    got = {
        r["target"]: (r["min"], r["q1"], r["median"], r["q3"], r["max"])
        for r in reports.semester_grade_box(edge).where(F.col("measure") == "sem1_grade").collect()
    }
    assert got["Dropout"] == (0.0, 2.5, 5.0, 7.5, 10.0)
    assert got["Graduate"] == (12.0, 12.75, 13.5, 14.75, 17.0)
    assert got["Enrolled"] == (11.0,) * 5
    assert got[None] == (12.0,) * 5


def test_edge_drop_incomplete_and_label(edge):
    assert reports.complete_age_grade_outcome(edge).count() == 6
    labels = {r["student_id"]: r["label"] for r in reports.graduation_labels(edge).collect()}
    assert [k for k, v in sorted(labels.items()) if v == 1.0] == [1, 2, 5, 7]


def test_nan_is_not_a_passing_grade_and_bins_null(spark):
    # Made-up rows: a NaN grade must not count as >= 12, and bins to null.
    rows = enrolment_rows(
        spark,
        [
            {"student_id": 1, "submitted_at": dt.datetime(2024, 1, 1), "sem2_grade": float("nan"), "admission_grade": float("nan"), "target": "Graduate"},
            {"student_id": 2, "submitted_at": dt.datetime(2024, 1, 1), "sem2_grade": 12.0, "admission_grade": 127.9, "target": "Graduate"},
        ],
    )
    preds = [r["prediction"] for r in reports.rule_scored(rows).collect()]
    assert sorted(preds) == [0.0, 1.0]
    bins = {r["student_id"]: r["admission_grade_bin"] for r in reports.admission_grade_bins(rows).collect()}
    assert bins == {1: None, 2: 127}


# --- Invariants at scale ------------------------------------------------------------------------

def test_counts_and_shares_add_up(spark, sf_dir):
    total = catalog.enrolments(spark, sf_dir).count()
    share = catalog.outcome_share(spark, sf_dir).collect()
    assert sum(r["count"] for r in share) == total
    assert sum(r["percentage"] for r in share) == pytest.approx(100.0, abs=1e-9)
    for q in [catalog.dropout_by_age, catalog.dropout_by_admission_grade, catalog.dropout_by_mother_qualification]:
        rows = q(spark, sf_dir).collect()
        assert sum(r["total_count"] for r in rows) == total
        assert all(0.0 <= r["dropout_rate"] <= 100.0 for r in rows)
    for q in [catalog.gender_outcome_counts, catalog.marital_outcome_counts, catalog.previous_grade_counts]:
        assert sum(r["count"] for r in q(spark, sf_dir).collect()) == total


def test_pivot_cells_bounded_by_group_rows(spark, sf_dir):
    per_code = {r["mother_occupation"]: r["count"] for r in catalog.enrolments(spark, sf_dir).groupBy("mother_occupation").count().collect()}
    for r in catalog.outcomes_by_mother_occupation(spark, sf_dir).collect():
        assert r["dropout"] + r["enrolled"] + r["graduate"] <= per_code[r["mother_occupation"]]
    for r in catalog.scholarship_pivot_rates(spark, sf_dir).collect():
        if r["dropout_rate_all"] is not None:
            assert r["dropout_rate_completed"] >= r["dropout_rate_all"]


def test_box_summaries_are_ordered(spark, sf_dir):
    for q in [catalog.semester_grade_box, catalog.semester_grade_box_approx, catalog.gdp_box]:
        for r in q(spark, sf_dir).collect():
            if r["min"] is not None:
                assert r["min"] <= r["q1"] <= r["median"] <= r["q3"] <= r["max"]


def test_approximate_quartiles_within_rank_bound(spark, sf_dir):
    e = catalog.enrolments(spark, sf_dir)
    approx = catalog.semester_grade_box_approx(spark, sf_dir).collect()
    values = e.select("target", "sem1_grade", "sem2_grade").toPandas()
    for r in approx:
        col = values[r["measure"]]
        group = values["target"].isna() if r["target"] is None else values["target"] == r["target"]
        v = col[group].dropna().sort_values().to_numpy()
        if len(v) == 0:
            continue
        assert r["min"] == v[0] and r["max"] == v[-1]
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            lo, hi = (v < q).sum(), (v <= q).sum()
            assert q in set(v)
            assert lo - 1e-4 * len(v) - 1 <= p * len(v) <= hi + 1e-4 * len(v) + 1


def test_correlations_have_one_row_per_pair_and_stay_in_range(spark, sf_dir):
    rows = catalog.feature_correlations(spark, sf_dir).collect()
    assert len(rows) == 37 * 36 // 2
    assert all(r["correlation"] is None or -1.0 <= r["correlation"] <= 1.0 for r in rows)


def test_distinct_outcomes_match_share_rows(spark, odd_dir):
    assert catalog.distinct_outcomes(spark, odd_dir).count() == catalog.outcome_share(spark, odd_dir).count()


def test_preview_positions(spark, odd_dir):
    rows = catalog.first_records(spark, odd_dir).collect()
    assert [r["position"] for r in rows] == list(range(1, 21))
    keys = [(r["student_id"], r["submitted_at"]) for r in rows]
    assert keys == sorted(keys)


def test_latest_records_one_per_student_and_idempotent(spark, odd_dir):
    e = catalog.enrolments(spark, odd_dir)
    latest = reports.latest_student_records(e)
    assert latest.count() == e.select("student_id").distinct().count()
    again = reports.latest_student_records(latest)
    assert latest.exceptAll(again).count() == 0 and again.exceptAll(latest).count() == 0
    assert latest.exceptAll(e).count() == 0


def test_latest_records_with_one_hot_student(spark):
    # Made-up rows: one student holds most of the records, with exact repeats.
    base = dt.datetime(2024, 1, 1)
    rows = [{"student_id": 7, "submitted_at": base + dt.timedelta(days=i % 50), "age": i % 50} for i in range(3000)]
    rows += [{"student_id": 100 + i, "submitted_at": base, "age": 20} for i in range(50)]
    df = enrolment_rows(spark, rows).repartition(6)
    got = {r["student_id"]: r for r in reports.latest_student_records(df).collect()}
    assert len(got) == 51
    assert got[7]["submitted_at"] == base + dt.timedelta(days=49) and got[7]["age"] == 49


def test_rule_metrics_laws(spark, odd_dir):
    m = catalog.rule_metrics(spark, odd_dir).head()
    assert m["weighted_recall"] == pytest.approx(m["accuracy"], abs=1e-12)
    for k in ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]:
        assert 0.0 <= m[k] <= 1.0
    assert not math.isclose(
        m["weighted_f1"], 2 * m["weighted_precision"] * m["weighted_recall"] / (m["weighted_precision"] + m["weighted_recall"])
    )


def test_exact_summary_methods_agree(spark, odd_dir):
    from cohortlens.operators.summary import five_number_summary

    e = catalog.enrolments(spark, odd_dir)
    measures = ["sem1_grade", "sem2_grade", "admission_grade", "gdp"]
    a = five_number_summary(e, "target", measures, method="counts").toPandas()
    b = five_number_summary(e, "target", measures, method="percentile").toPandas()
    assert_frames_match(a, b, rel=1e-12)


def test_summary_of_a_group_without_values(spark):
    from cohortlens.operators.summary import five_number_summary

    # Made-up rows: group "b" has only a null and a NaN.
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("b", float("nan"))], "k string, x double")
    got = {r["k"]: r for r in five_number_summary(df, "k", ["x"]).collect()}
    assert (got["a"]["min"], got["a"]["q1"], got["a"]["median"], got["a"]["q3"], got["a"]["max"]) == (1.0, 1.5, 2.0, 2.5, 3.0)
    assert all(got["b"][c] is None for c in ["min", "q1", "median", "q3", "max"])


def test_value_counts_group_nan_once_and_sort_nulls_first_nan_last(spark):
    # Made-up rows: two NaN grades, a null grade and two numbers.
    when = dt.datetime(2024, 1, 1)
    grades = [float("nan"), 12.5, None, float("nan"), 10.0]
    df = enrolment_rows(spark, [{"student_id": i, "submitted_at": when, "previous_grade": g} for i, g in enumerate(grades)])
    rows = reports.previous_grade_counts(df).collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 2]
    assert rows[0]["previous_grade"] is None and rows[1]["previous_grade"] == 10.0 and math.isnan(rows[3]["previous_grade"])


def test_outcome_variants_are_their_own_values(spark):
    # Made-up outcomes with case and spacing variants.
    when = dt.datetime(2024, 1, 1)
    outcomes = ["Graduate", "graduate", "Graduate ", None, "Dropout", "Dropout"]
    df = enrolment_rows(spark, [{"student_id": i, "submitted_at": when, "target": t} for i, t in enumerate(outcomes)])
    share = {r["target"]: r["count"] for r in reports.outcome_share(df).collect()}
    assert share == {"Graduate": 1, "graduate": 1, "Graduate ": 1, None: 1, "Dropout": 2}
    labels = [r["label"] for r in reports.graduation_labels(df).orderBy("student_id").collect()]
    assert labels == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    cells = reports.dropout_by_scholarship(df).head()
    assert (cells["dropout"], cells["enrolled"], cells["graduate"], cells["total"]) == (2, 0, 1, 3)


def test_latest_records_without_key_or_time(spark):
    # Made-up rows: two without a student, one student without any time, one with and without.
    rows = [(None, 1, "a"), (None, 2, "b"), (1, None, "c"), (2, None, "d"), (2, 5, "e")]
    df = spark.createDataFrame(rows, "student_id int, submitted_at int, target string")
    got = {tuple(r) for r in records.latest_records(df, "student_id", "submitted_at").collect()}
    assert got == {(None, 1, "a"), (None, 2, "b"), (1, None, "c"), (2, 5, "e")}


def test_latest_outcome_share_reads_three_columns(spark, sf_dir):
    plan = catalog.latest_outcome_share(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<student_id:bigint,submitted_at:timestamp,target:string>" in plan


def test_model_frames_start_no_job(spark, sf_dir):
    from cohortlens.plans import modeling

    latest = reports.latest_student_records(catalog.enrolments(spark, sf_dir))
    spark.sparkContext.setJobGroup("frames", "building model frames")
    modeling.graduation_frame(latest)
    modeling.multiclass_frame(latest)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("frames")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
