"""Plan shapes that keep hot keys cheap: partial aggregation before every shuffle."""

from __future__ import annotations

import pytest

from cohortlens.plans import catalog, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build,partial",
    [
        (reports.dropout_by_age, "partial_count"),
        (reports.dropout_by_course, "partial_count"),
        (reports.outcomes_by_mother_occupation, "partial_count"),
        (reports.outcome_share, "partial_count"),
        (reports.latest_student_records, "partial_max_by"),
        (reports.mean_grade_by_units, "partial_avg"),
    ],
    ids=["dropout_by_age", "dropout_by_course", "occupation_pivot", "outcome_share", "latest_records", "mean_grade"],
)
def test_grouped_reports_combine_map_side(spark, sf_dir, build, partial):
    assert partial in _plan(build(catalog.enrolments(spark, sf_dir)))


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    plan = catalog.dropout_records(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(target), EqualTo(target,Dropout)]" in plan
    pruned = _plan(catalog.dropout_by_age(spark, sf_dir))
    assert "ReadSchema: struct<age:int,target:string>" in pruned


def test_preview_is_a_top_n(spark, sf_dir):
    assert "TakeOrderedAndProject" in _plan(catalog.first_records(spark, sf_dir))


def test_no_python_in_report_plans(spark, sf_dir):
    for build in [reports.dropout_by_admission_grade, reports.semester_grade_box, reports.rule_metrics]:
        plan = _plan(build(catalog.enrolments(spark, sf_dir)))
        assert "Python" not in plan and "ArrowEval" not in plan
