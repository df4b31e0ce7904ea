"""Audit reports against their reference SQL and by hand; backtest and tuning by their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import keyed_split_bucket
from cohortlens.models import classifiers as clf
from cohortlens.models import features as feat
from cohortlens.operators.metrics import classification_metrics
from cohortlens.plans import audits, catalog, jobs, modeling
from cohortlens.schema import CURRENT_STUDENTS_SCHEMA, ENROLMENTS_SCHEMA
from tests.helpers import assert_frames_match, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (catalog.outcome_associations, audits.OUTCOME_ASSOCIATIONS_SQL),
        (catalog.record_changes, audits.RECORD_CHANGES_SQL),
        (catalog.scoring_drift_report, audits.SCORING_DRIFT_SQL),
    ],
    ids=["outcome_associations", "record_changes", "scoring_drift"],
)
def test_audits_match_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    assert_frames_match(query(spark, base).toPandas(), duckdb_over(base).sql(sql).df(), rel=1e-9)


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def test_associations_by_hand(spark):
    rows = [{"gender": g, "course": 5, "target": t} for g, t in [(0, "Dropout"), (1, "Graduate")] * 3 + [(7, "graduate"), (None, "Enrolled")]]
    got = {r["column"]: r for r in audits.outcome_associations(_table(spark, ENROLMENTS_SCHEMA, rows)).collect()}
    assert len(got) == 30
    assert tuple(got["gender"])[1:] == (6, 2, pytest.approx(6.0), pytest.approx(1.0))
    assert tuple(got["course"])[1:] == (7, 1, None, None) and tuple(got["age"])[1:] == (0, 0, None, None)
    assert audits.outcome_associations(_table(spark, ENROLMENTS_SCHEMA, [])).count() == 30


def test_drift_by_hand(spark):
    past = _table(spark, ENROLMENTS_SCHEMA, [{"age": 18, "gdp": 1.0}, {"age": 20, "gdp": math.nan}, {"age": 20}, {}])
    current = _table(spark, CURRENT_STUDENTS_SCHEMA, [{"age": 18, "gdp": 2.0}, {"age": 18}])
    got = {r["column"]: tuple(r)[1:] for r in audits.scoring_drift_report(past, current).collect()}
    assert len(got) == 37
    assert got["age"] == (0.25, 0.0, pytest.approx(58 / 3), 18.0, pytest.approx(2 / 3))
    assert got["gdp"] == (0.75, 0.5, 1.0, 2.0, 1.0) and got["gender"] == (1.0, 1.0, None, None, None)
    alone = {r["column"]: tuple(r)[1:] for r in audits.scoring_drift_report(past, current.limit(0)).collect()}
    assert alone["age"] == (0.25, None, pytest.approx(58 / 3), None, None)


def test_backtest_learns_from_earlier_years_only(spark, sf_dir, scratch):
    path = f"{sf_dir}/enrolments.parquet"
    rows = sorted(jobs.cohort_backtest_job(spark, path, scratch).collect())
    frame = modeling.graduation_frame(catalog.enrolments(spark, sf_dir).where("cohort_year is not null"))
    assert sum(r["test_rows"] for r in rows) + rows[0]["train_rows"] == frame.count()
    for before, row in zip(rows, rows[1:]):
        assert row["train_rows"] == before["train_rows"] + before["test_rows"]
    assert all(r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-12) for r in rows)
    assert all(r["accuracy"] > r["baseline_accuracy"] - 0.02 for r in rows)
    # Other outcomes in the last year change neither its forest nor any earlier row.
    last = rows[-1]["cohort_year"]
    flipped = catalog.enrolments(spark, sf_dir).withColumn("target", F.when(F.col("cohort_year") == last, F.when(F.col("target") == "Graduate", "Dropout").otherwise("Graduate")).otherwise(F.col("target")))
    again = sorted(modeling.cohort_backtest(flipped).collect())
    assert [tuple(r)[:4] for r in again[:-1]] == [tuple(r)[:4] for r in rows[:-1]]
    assert again[-1]["accuracy"] == pytest.approx(1 - rows[-1]["accuracy"], abs=0.02)


def test_tuning_chooses_by_folds_and_saves_the_model(spark, sf_dir, scratch):
    rows = {r["regularization"]: r for r in jobs.logistic_tuning_job(spark, f"{sf_dir}/enrolments.parquet", scratch).collect()}
    assert sorted(rows) == [0.01, 0.03, 0.1, 0.3]
    chosen = max(rows, key=lambda reg: (rows[reg]["mean_accuracy"], reg))
    assert [reg for reg, r in rows.items() if r["chosen"]] == [chosen]
    assert [reg for reg, r in rows.items() if r["test_accuracy"] is not None] == [chosen]
    frame = modeling.graduation_frame(catalog.enrolments(spark, sf_dir)).persist()
    scored = clf.load_model(f"{scratch}/model").transform(feat.test_part(frame))
    assert classification_metrics(scored).head()["accuracy"] == rows[chosen]["test_accuracy"]
    # Longer fits don't lower the objective by more than a millionth.
    train = feat.train_part(frame).where(keyed_split_bucket("student_id") % 3 != 0)
    for reg in rows:
        fits = [modeling.fit_converged_logistic(train, reg), clf.fit_logistic(train, modeling.FEATURES, max_iter=5000, reg=reg, tolerance=1e-14)]
        reached = [clf.logistic_objective(train, {r["term"]: r["coefficient"] for r in clf.logistic_coefficients(m, modeling.FEATURES, spark).collect()}, modeling.FEATURES, reg, 0.8) for m in fits]
        assert reached[0] <= reached[1] * (1 + 1e-6)
    frame.unpersist()
