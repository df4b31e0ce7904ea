"""Histories, risks, cleaning, calibration, the dropout warning and late arrivals: by hand, by SQL and by their laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.functions.columns import utc_date
from cohortlens.models import classifiers as clf
from cohortlens.operators.metrics import ranked_pairs_right
from cohortlens.operators.ranking import counts_below
from cohortlens.plans import audits, catalog, histories, jobs, modeling, risks
from cohortlens.sources.tables import table_path
from cohortlens.streaming import late_arrivals
from tests.helpers import assert_frames_match, duckdb_over, enrolment_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (catalog.outcome_survival, histories.OUTCOME_SURVIVAL_SQL),
        (catalog.records_as_of, histories.RECORDS_AS_OF_SQL),
        (catalog.registry_cleaning_job, histories.CLEAN_RECORDS_SQL),
        (catalog.dropout_rollup, risks.DROPOUT_ROLLUP_SQL),
        (catalog.risk_patterns, risks.RISK_PATTERNS_SQL),
    ],
    ids=["outcome_survival", "records_as_of", "registry_cleaning", "dropout_rollup", "risk_patterns"],
)
def test_reports_match_reference_sql(spark, data_root, folder, query, sql):
    base = f"{data_root}/{folder}"
    got = query(spark, base)
    if "term_end" in got.columns:
        got = got.withColumn("term_end", F.col("term_end").cast("timestamp"))
    assert_frames_match(got.toPandas(), duckdb_over(base).sql(sql).df())


def _record(student, day, target, **columns):
    return {"student_id": student, "submitted_at": dt.datetime.fromisoformat(day), "target": target, "course": 1, "cohort_year": 2020} | columns


def test_survival_by_hand(spark):
    rows = [
        _record(1, "2020-10-05", "Dropout"),
        _record(1, "2021-03-05", " dropout"),  # a later correction leaves the month of the first report
        _record(2, "2020-11-01", "Enrolled"),
        _record(3, "2020-09-30", "Enrolled"),
        _record(3, "2020-12-31", "Graduate"),
        _record(4, "2020-12-01", "Dropout"),
        _record(5, "2020-12-01", "unknown"),
        _record(6, "2020-08-31", "Dropout"),  # before the cohort started
        _record(7, "2021-01-01", "Enrolled"),
    ]
    got = [tuple(r) for r in histories.outcome_survival(enrolment_rows(spark, rows)).orderBy("month").collect()]
    assert got == [(1, 1, 5, 1, 0, 0.8, 0.2, 0.0), (1, 3, 3, 1, 1, pytest.approx(0.8 / 3), pytest.approx(0.2 + 0.8 / 3), pytest.approx(0.8 / 3))]
    assert histories.outcome_survival(enrolment_rows(spark, [])).isEmpty()


def test_records_as_of_by_hand(spark):
    rows = [
        _record(1, "2020-02-29 23:59:59", "Enrolled"),  # on a term's last day
        _record(1, "2021-03-01", None),
        _record(1, "2021-03-01", None),
        _record(1, "2021-04-01", "Dropout"),
        _record(2, "2021-09-01", "graduate"),
        _record(3, "2022-02-28", "Graduate"),
    ]
    got = {(r["student_id"], str(r["term_end"])): r["target"] for r in histories.records_as_of(enrolment_rows(spark, rows)).collect()}
    assert got == {
        (1, "2020-02-29"): "Enrolled", (1, "2020-08-31"): "Enrolled", (1, "2021-02-28"): "Enrolled", (1, "2021-08-31"): "Dropout", (1, "2022-02-28"): "Dropout",
        (2, "2022-02-28"): "graduate", (3, "2022-02-28"): "Graduate",
    }


def test_dates_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.createDataFrame([(-1,), (0,), (86_399,), (86_400,)], "s long").select(utc_date(F.timestamp_seconds("s")).alias("day"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert [str(r["day"]) for r in rows.collect()] == ["1969-12-31", "1970-01-01", "1970-01-01", "1970-01-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_counts_below_equal_a_sorted_walk(spark):
    values = np.random.default_rng(1).integers(0, 50, 1000)
    got = counts_below(spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7), "x").collect()
    assert {r["x"]: (r["count"], r["below"]) for r in got} == {float(v): ((values == v).sum(), (values < v).sum()) for v in set(values)}


def test_a_planted_scholarship_effect_is_recovered(spark, scratch):
    random = np.random.default_rng(2)
    rows = []
    for i in range(6000):
        age, grade = int(random.integers(17, 60)), float(random.integers(95, 190))
        holds = random.random() < 1 / (1 + math.exp((age - 35) / 8))  # the young hold scholarships and drop out less
        drops = random.random() < 0.2 + 0.01 * (age - 17) - 0.15 * holds
        rows.append(_record(i, "2021-01-01", "Dropout" if drops else "Graduate", age=age, gender=i % 2, displaced=i // 2 % 2, previous_grade=grade, admission_grade=grade / 2 + 50, scholarship=int(holds)))
    enrolment_rows(spark, rows).write.parquet(f"{scratch}/in")
    got = {r["stratum"]: r for r in jobs.scholarship_effect_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    whole = got.pop(0)
    assert sorted(got) == [1, 2, 3, 4, 5] and sum(r["students"] for r in got.values()) == whole["students"] == 6000
    plain = whole["holder_dropout_rate"] - whole["other_dropout_rate"]
    assert whole["difference"] == pytest.approx(-15, abs=4) and plain < -25
    balance = {(r["stratum"], r["scholarship"]): r["age"] for r in spark.read.json(f"{scratch}/out/balance").collect()}
    assert all(abs(balance[s, 0] - balance[s, 1]) < 3 for s in range(2, 5))


def test_propensities_are_at_the_maximum(spark, sf_dir):
    students = risks.comparable_students(catalog.enrolments(spark, sf_dir)).persist()
    model = risks.fit_propensity(students)
    got = risks.with_strata(students, model).toPandas()
    students.unpersist()
    x = got[risks.BACKGROUND].to_numpy()
    x = np.c_[np.ones(len(x)), (x - x.mean(0)) / x.std(0)]
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x, x.T @ (got["label"] - p))
    assert np.abs(p - got["propensity"]).max() < 1e-6
    below = np.searchsorted(np.sort(got["propensity"]), got["propensity"])
    assert (got["stratum"] == 1 + 5 * below // len(got)).all()


def test_calibrated_probabilities_can_be_taken_at_their_word(spark, sf_dir, scratch):
    paths = [table_path(sf_dir, name) for name in ("enrolments", "current_students")]
    got = jobs.calibrated_scores_job(spark, *paths, scratch).toPandas().sort_values("raw_probability")
    assert got["probability"].is_monotonic_increasing
    assert (got.groupby("raw_probability")["probability"].nunique() == 1).all()
    error = lambda column: ((got[column] - got["label"]) ** 2).mean()
    assert abs(got["probability"].mean() - got["label"].mean()) < 0.04 and error("probability") < error("raw_probability")
    loaded = clf.load_model(f"{scratch}/model").transform(modeling.graduation_frame(catalog.enrolments(spark, sf_dir)).where("part = 'test'"))
    assert sorted(r["calibrated"] for r in loaded.select("calibrated").collect()) == sorted(got["probability"])
    current = spark.read.parquet(f"{scratch}/current")
    assert current.count() == spark.read.parquet(paths[1]).count()


def test_ranked_pairs_by_hand(spark):
    rows = [("a", 1.0, 0.9), ("a", 0.0, 0.9), ("a", 0.0, 0.1), ("a", 1.0, 0.05), ("b", 1.0, 0.5)]
    got = dict(map(tuple, ranked_pairs_right(spark.createDataFrame(rows, "part string, label double, probability double"), "part").collect()))
    assert got == {"a": 1.5 / 4, "b": None}


def test_fairness_adds_up_to_the_model_metrics(spark, sf_dir, scratch):
    path = table_path(sf_dir, "enrolments")
    rows = jobs.prediction_fairness_job(spark, path, f"{scratch}/a").toPandas()
    whole = jobs.binary_logistic_job(spark, path, f"{scratch}/b").first()
    for _, group in rows.groupby("column"):
        assert group["test_rows"].sum() == whole["test_rows"]
        assert np.average(group["accuracy"], weights=group["test_rows"]) == pytest.approx(whole["accuracy"])
        assert np.allclose(group["predicted_graduates"], group["graduates"] * (1 - group["missed_share"].fillna(0)) + (group["test_rows"] - group["graduates"]) * group["false_share"].fillna(0))


def _write_arrivals(spark, folder, days):
    rows = [_record(i, day, "Enrolled") for i, day in enumerate(days)]
    enrolment_rows(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_closed_months_stay_final_and_late_records_are_kept(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    _write_arrivals(spark, source, ["2021-01-05", "2021-01-31 23:59:59", "2021-02-01"])
    _write_arrivals(spark, source, ["2021-05-01", "2021-01-06"])  # 89 days after January: still open
    late_arrivals.start_late_arrivals_stream(spark, source, out, 1).awaitTermination()
    assert late_arrivals.read_published(spark, out).isEmpty()
    _write_arrivals(spark, source, ["2021-05-02"])  # closes January
    late_arrivals.start_late_arrivals_stream(spark, source, out, 1).awaitTermination()
    published = [tuple(r)[:2] for r in late_arrivals.read_published(spark, out).collect()]
    _write_arrivals(spark, source, ["2021-01-07", "2021-02-02"])
    counts = {str(r["month"]): tuple(r)[1:] for r in late_arrivals.late_arrivals_stream(spark, source, out, 1).collect()}
    assert published == [(dt.date(2021, 1, 1), 3)] == [tuple(r)[:2] for r in late_arrivals.read_published(spark, out).collect()]
    assert counts == {"2021-01-01": (4, 3, 1), "2021-02-01": (2, 2, 0), "2021-05-01": (2, 2, 0)}
    assert [str(r["submitted_at"]) for r in late_arrivals.read_late_records(spark, out).collect()] == ["2021-01-07 00:00:00"]


def test_many_files_are_read_in_few_micro_batches(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    rows = [_record(i, f"2021-{1 + i % 12:02}-01", "Enrolled") for i in range(60)]
    enrolment_rows(spark, rows).repartition(20).write.parquet(source)
    counts = late_arrivals.late_arrivals_stream(spark, source, out).collect()
    assert len(counts) == 12 and all(r["row_count"] == 5 == r["published_count"] + r["late_count"] for r in counts)
    batches = spark.read.parquet(f"{out}/{late_arrivals.PROGRESS}").select("batch").distinct().count()
    assert 1 < batches <= late_arrivals.BACKLOG_BATCHES


def test_associations_of_billions_of_rows_do_not_overflow(spark):
    plan = audits.outcome_associations(enrolment_rows(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert "cast(n#" in plan and "as double) * cast(all_n0#" in plan


def test_naive_bayes_counts_absent_classes(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "label double, b double")
    got = clf.naive_bayes_parameters(rows, {"age": "b"}).first()
    assert got["log_prior"] == pytest.approx(math.log(3 / 4))
