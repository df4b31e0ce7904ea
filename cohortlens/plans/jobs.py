"""Standalone jobs: descriptive reports, dashboard feeds, model training and scoring.

Each job takes input and output locations, reads the enrolment records with
their declared schema, writes its results below the output folder
(replacing earlier output) and returns a small DataFrame that reads those
results back.  Run one from the command line::

    python -m cohortlens.plans.jobs binary-logistic --enrolments IN.parquet --output OUT
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.models import classifiers as clf
from cohortlens.models import features as feat
from cohortlens.models.calibration import CALIBRATED
from cohortlens.operators.cleaning import clean_values, distinct_records, repairs
from cohortlens.operators.metrics import classification_metrics
from cohortlens.operators.records import complete_condition, latest_records
from cohortlens.plans import dropout_warning, modeling, reports, risks
from cohortlens.plans.concurrency import run_concurrently
from cohortlens.schema import ENROLMENTS_SCHEMA
from cohortlens.sources.delimited import read_delimited
from cohortlens.sources.intake import ACCEPTED_ROWS_SQL, intake_load_job
from cohortlens.sources.reports_io import count_written, read_report, write_report
from cohortlens.sources.tables import read_current_students, read_enrolments


@contextmanager
def kept(df: DataFrame):
    """Persist a DataFrame that a job reads several times, and release it afterwards.

    Used for the narrow feature frames of the model jobs: fitting makes
    several passes and scoring one more.  Lost blocks are recomputed from
    the lineage, so an executor loss costs time, not correctness.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


METRICS_SCHEMA = (
    "test_rows bigint, accuracy double, weighted_precision double, weighted_recall double, weighted_f1 double"
)
INDEX_SCHEMA = "report string, rows bigint"

DESCRIPTIVE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "previous_grade_counts": reports.previous_grade_counts,
    "gender_outcome_counts": reports.gender_outcome_counts,
    "feature_correlations": reports.feature_correlations,
    "sem1_grade_counts": reports.sem1_grade_counts,
    "marital_outcome_counts": reports.marital_outcome_counts,
    "grade_pairs": reports.grade_pairs,
}

DASHBOARD_FEEDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "outcome_share": reports.outcome_share,
    "dropout_by_admission_grade": reports.dropout_by_admission_grade,
    "semester_grade_box": reports.semester_grade_box,
    "dropout_by_scholarship": reports.dropout_by_scholarship,
    "dropout_by_age": reports.dropout_by_age,
    "dropout_by_mother_qualification": reports.dropout_by_mother_qualification,
    "dropout_by_father_qualification": reports.dropout_by_father_qualification,
    "outcomes_by_mother_occupation": reports.outcomes_by_mother_occupation,
    "outcomes_by_father_occupation": reports.outcomes_by_father_occupation,
    "mean_grade_by_units": reports.mean_grade_by_units,
    "unemployment_box": reports.unemployment_box,
    "inflation_box": reports.inflation_box,
    "gdp_box": reports.gdp_box,
}


#: The columns that the dashboard feeds read.
FEED_COLUMNS = [
    "target", "admission_grade", "sem1_grade", "sem2_grade", "scholarship", "age", "mother_qualification", "father_qualification",
    "mother_occupation", "father_occupation", "sem1_enrolled", "unemployment_rate", "inflation_rate", "gdp",
]


def _write_reports(
    spark: SparkSession, enrolments: DataFrame, output_dir: str, catalog, latest_only: bool = False
) -> DataFrame:
    if latest_only:
        # Each report re-reads its own columns; the latest records are
        # written once so the reports share one deduplication.
        latest_path = f"{output_dir}/_latest_records"
        latest_records(enrolments, "student_id", "submitted_at", columns=FEED_COLUMNS).write.mode("overwrite").parquet(latest_path)
        enrolments = read_enrolments(spark, latest_path)
    def write_one(name: str, build: Callable[[DataFrame], DataFrame]) -> tuple[str, int]:
        path = f"{output_dir}/{name}"
        report = build(enrolments)
        write_report(report, path)
        return name, count_written(spark, path)

    index = run_concurrently([lambda n=n, b=b: write_one(n, b) for n, b in catalog.items()])
    return spark.createDataFrame(index, INDEX_SCHEMA)


def descriptive_reports_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Write the six descriptive reports as JSON folders; one index row per report."""
    return _write_reports(spark, read_enrolments(spark, enrolments_path), output_dir, DESCRIPTIVE_REPORTS)


def delimited_reports_job(spark: SparkSession, files_path: str, output_dir: str, **options: str | bool) -> DataFrame:
    """Write the six descriptive reports from ``;``-delimited files with a header.

    Returns the four reports that count groups, in one table: ``report``,
    ``value`` (the grade or code), ``target`` and ``count``.  ``options`` go to the file reader.
    """
    _write_reports(spark, read_delimited(spark, files_path, ENROLMENTS_SCHEMA, **options), output_dir, DESCRIPTIVE_REPORTS)
    parts = None
    for name, column in (("previous_grade_counts", "previous_grade"), ("gender_outcome_counts", "gender"), ("sem1_grade_counts", "sem1_grade"), ("marital_outcome_counts", "marital_status")):
        stored = read_report(spark, f"{output_dir}/{name}", f"{column} double, target string, count bigint")
        part = stored.select(F.lit(name).alias("report"), F.col(column).alias("value"), "target", "count")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def dashboard_data_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Write the thirteen dashboard chart feeds as JSON folders; one index row per feed."""
    return _write_reports(spark, read_enrolments(spark, enrolments_path), output_dir, DASHBOARD_FEEDS)


def latest_dashboard_data_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """The thirteen dashboard feeds over each student's latest record only.

    Corrections and resubmissions are collapsed first (latest ``submitted_at``
    per student), so every student counts once in every chart.
    """
    return _write_reports(spark, read_enrolments(spark, enrolments_path), output_dir, DASHBOARD_FEEDS, latest_only=True)


def _train_save_evaluate(spark: SparkSession, enrolments_path: str, output_dir: str, name: str) -> DataFrame:
    with kept(modeling.graduation_frame(read_enrolments(spark, enrolments_path))) as frame:
        model = modeling.fit_named(name, frame)
        clf.save_model(model, f"{output_dir}/model")
        write_report(modeling.held_out_metrics(model, frame), f"{output_dir}/metrics")
    return read_report(spark, f"{output_dir}/metrics", METRICS_SCHEMA)


def binary_logistic_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Elastic-net logistic regression for graduation: fit, save, score the test part, four metrics."""
    return _train_save_evaluate(spark, enrolments_path, output_dir, "logistic_regression")


def decision_tree_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Depth-5 decision tree for graduation: fit, save, score the test part, four metrics."""
    return _train_save_evaluate(spark, enrolments_path, output_dir, "decision_tree")


def random_forest_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """20-tree random forest for graduation: fit, save, score the test part, four metrics."""
    return _train_save_evaluate(spark, enrolments_path, output_dir, "random_forest")


def naive_bayes_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Quintile buckets and naive Bayes for graduation: fit, save with the cuts, four metrics."""
    return _train_save_evaluate(spark, enrolments_path, output_dir, "naive_bayes")


def multiclass_logistic_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Three-class (one class per stored outcome) logistic regression on age and admission grade."""
    with kept(modeling.multiclass_frame(read_enrolments(spark, enrolments_path))) as frame:
        model = modeling.fit_multiclass(frame)
        clf.save_model(model, f"{output_dir}/model")
        scored = model.transform(feat.test_part(frame))
        metrics = classification_metrics(scored).selectExpr("rows AS test_rows", "accuracy")
        write_report(metrics, f"{output_dir}/metrics")
    return read_report(spark, f"{output_dir}/metrics", "test_rows bigint, accuracy double")


def logistic_model_export_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Fit the graduation logistic pipeline, save it and publish its coefficient table."""
    frame = modeling.graduation_frame(read_enrolments(spark, enrolments_path))
    model = modeling.fit_binary_logistic(frame)
    clf.save_model(model, f"{output_dir}/model")
    write_report(clf.logistic_coefficients(model, modeling.FEATURES, spark), f"{output_dir}/coefficients")
    return read_report(spark, f"{output_dir}/coefficients", "term string, coefficient double")


def score_current_students_job(
    spark: SparkSession, enrolments_path: str, current_students_path: str, output_dir: str
) -> DataFrame:
    """Train and save the graduation model, load it back and score every current student.

    Students with a missing feature get a null probability and prediction.
    """
    frame = modeling.graduation_frame(read_enrolments(spark, enrolments_path))
    clf.save_model(modeling.fit_binary_logistic(frame), f"{output_dir}/model")
    model = clf.load_model(f"{output_dir}/model")
    current = read_current_students(spark, current_students_path)
    complete = complete_condition(current, modeling.FEATURES)
    cast = current.select(
        "student_id", *[F.col(c).cast("double").alias(c) for c in modeling.FEATURES], complete.alias("_complete")
    )
    model.stages[0].setHandleInvalid("keep")
    scored = model.transform(cast)
    predictions = scored.select(
        "student_id",
        F.when(F.col("_complete"), clf.positive_probability()).alias("probability"),
        F.when(F.col("_complete"), F.col("prediction")).alias("prediction"),
    )
    predictions.write.mode("overwrite").parquet(f"{output_dir}/predictions")
    return spark.read.schema("student_id bigint, probability double, prediction double").parquet(
        f"{output_dir}/predictions"
    )


def model_save_load_check(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Fit naive Bayes with its buckets on the training part, save it twice, load it and
    compare the two models' scores on the test part in one pass.

    Both models are applied to the same rows one after the other, so no join
    or row identifier is needed to line the scores up.
    """
    with kept(modeling.graduation_frame(read_enrolments(spark, enrolments_path))) as frame:
        train = feat.train_part(frame)
        cuts = feat.quantile_cuts(train, modeling.FEATURES, relative_error=modeling.BUCKET_RELATIVE_ERROR)
        fitted = clf.fit_naive_bayes(train, cuts, smoothing=modeling.NAIVE_BAYES_SMOOTHING)
        path = f"{output_dir}/model"
        clf.save_model(fitted, path)
        clf.save_model(fitted, path)
        loaded = clf.load_model(path)
        first = fitted.transform(feat.test_part(frame)).select(
            *modeling.FEATURES,
            F.col("prediction").alias("p1"),
            vector_to_array(F.col("probability")).alias("q1"),
        )
        both = loaded.transform(first).select(
            "p1", "q1", F.col("prediction").alias("p2"), vector_to_array(F.col("probability")).alias("q2")
        )
        differs = (F.col("p1") != F.col("p2")) | F.exists(
            F.arrays_zip("q1", "q2"), lambda z: F.abs(z["q1"] - z["q2"]) > F.lit(1e-12)
        )
        result = both.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.count_if(differs).alias("differing_rows"),
        ).select("test_rows", "differing_rows", F.lit(True).alias("reloaded"))
        write_report(result, f"{output_dir}/check")
    return read_report(spark, f"{output_dir}/check", "test_rows bigint, differing_rows bigint, reloaded boolean")


def cohort_backtest_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Predict each cohort year with a random forest trained on the years before it; one metrics row per year."""
    write_report(modeling.cohort_backtest(read_enrolments(spark, enrolments_path)), f"{output_dir}/backtest")
    return read_report(spark, f"{output_dir}/backtest", modeling.BACKTEST_SCHEMA)


def logistic_tuning_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Choose the logistic model's regularization by cross-validation, then save and test the chosen model."""
    with kept(modeling.tuning_frame(read_enrolments(spark, enrolments_path))) as frame:
        accuracies = modeling.cross_validated_accuracies(frame)
        chosen = max(accuracies, key=lambda reg: (accuracies[reg], reg))
        model = modeling.fit_converged_logistic(feat.train_part(frame), chosen)
        clf.save_model(model, f"{output_dir}/model")
        tested = modeling.held_out_metrics(model, frame).head()["accuracy"]
    rows = [(reg, mean, reg == chosen, tested if reg == chosen else None) for reg, mean in accuracies.items()]
    schema = "regularization double, mean_accuracy double, chosen boolean, test_accuracy double"
    write_report(spark.createDataFrame(rows, schema), f"{output_dir}/candidates")
    return read_report(spark, f"{output_dir}/candidates", schema)


def intake_dashboard_job(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Load delivered intake files and refresh the dashboard feeds from them.

    The intake load writes the typed and quarantine tables below
    ``<output>/intake``; the thirteen feeds are then written below
    ``<output>/dashboard`` over each student's latest accepted record.
    Returns one index row per feed.
    """
    intake_load_job(spark, lines_path, f"{output_dir}/intake")
    return latest_dashboard_data_job(spark, f"{output_dir}/intake/enrolments", f"{output_dir}/dashboard")


def registry_cleaning_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Write one clean row per submitted record below ``clean``, and every repaired value below ``repairs``."""
    distinct_records(read_enrolments(spark, enrolments_path)).write.mode("overwrite").parquet(f"{output_dir}/distinct")
    records = read_enrolments(spark, f"{output_dir}/distinct")
    clean_values(records).write.mode("overwrite").parquet(f"{output_dir}/clean")
    repairs(records).write.mode("overwrite").parquet(f"{output_dir}/repairs")
    return read_enrolments(spark, f"{output_dir}/clean")


def scholarship_effect_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Compare dropout with and without a scholarship among comparable students; ``balance`` shows how alike they are."""
    with kept(risks.comparable_students(read_enrolments(spark, enrolments_path))) as students:
        stratified = risks.with_strata(students, risks.fit_propensity(students))
    write_report(risks.scholarship_balance(stratified), f"{output_dir}/balance")
    write_report(risks.scholarship_effect(stratified), f"{output_dir}/effect")
    return read_report(spark, f"{output_dir}/effect", "stratum int, students bigint, holders bigint, holder_dropout_rate double, other_dropout_rate double, difference double")


def prediction_fairness_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Fit the graduation logistic model and write how often it errs within each group of test students."""
    records = feat.labelled_frame(read_enrolments(spark, enrolments_path), modeling.FEATURES, modeling.OUTCOME, keep=modeling.GROUPS)
    with kept(records) as frame:
        write_report(modeling.prediction_fairness(modeling.fit_binary_logistic(frame), frame), f"{output_dir}/fairness")
    return read_report(spark, f"{output_dir}/fairness", modeling.FAIRNESS_SCHEMA)


def calibrated_scores_job(spark: SparkSession, enrolments_path: str, current_students_path: str, output_dir: str) -> DataFrame:
    """Save the graduation model with its calibration, score every current student, and return the scored test rows.

    Current students with a missing feature get a null probability.
    """
    with kept(modeling.graduation_frame(read_enrolments(spark, enrolments_path))) as frame:
        model = modeling.fit_calibrated_logistic(frame)
        clf.save_model(model, f"{output_dir}/model")
        probabilities = [clf.positive_probability().alias("raw_probability"), F.col(CALIBRATED).alias("probability")]
        model.transform(feat.test_part(frame)).select(*modeling.KEEP, "label", *probabilities).write.mode("overwrite").parquet(f"{output_dir}/test")
    current = read_current_students(spark, current_students_path)
    complete = complete_condition(current, modeling.FEATURES)
    filled = [F.when(complete, F.col(c)).otherwise(0).cast("double").alias(c) for c in modeling.FEATURES]
    scored = model.transform(current.select("student_id", complete.alias("complete"), *filled))
    scored.select("student_id", F.when(F.col("complete"), F.col(CALIBRATED)).alias("probability")).write.mode("overwrite").parquet(f"{output_dir}/current")
    return spark.read.parquet(f"{output_dir}/test")


def dropout_warning_job(spark: SparkSession, enrolments_path: str, current_students_path: str, output_dir: str) -> DataFrame:
    """Save the dropout warning model and write the probabilities of test students and current students."""
    with kept(dropout_warning.finished_students(read_enrolments(spark, enrolments_path))) as students:
        model = dropout_warning.fit_dropout_warning(students)
        clf.save_model(model, f"{output_dir}/model")
        scored = dropout_warning.dropout_warnings(model, students, read_current_students(spark, current_students_path))
        scored.write.mode("overwrite").partitionBy("part").parquet(f"{output_dir}/warnings")
    return spark.read.schema("student_id bigint, label double, probability double, part string").parquet(f"{output_dir}/warnings").select("part", "student_id", "label", "probability")


def feature_importance_job(spark: SparkSession, enrolments_path: str, output_dir: str) -> DataFrame:
    """Write how much the dropout warning rests on each column."""
    with kept(dropout_warning.finished_students(read_enrolments(spark, enrolments_path))) as students:
        model = dropout_warning.fit_dropout_warning(students)
        write_report(dropout_warning.feature_importance(model, students), f"{output_dir}/importance")
    return read_report(spark, f"{output_dir}/importance", dropout_warning.IMPORTANCE_SCHEMA)


JOBS = {
    "descriptive-reports": descriptive_reports_job,
    "dashboard-data": dashboard_data_job,
    "latest-dashboard-data": latest_dashboard_data_job,
    "binary-logistic": binary_logistic_job,
    "multiclass-logistic": multiclass_logistic_job,
    "decision-tree": decision_tree_job,
    "random-forest": random_forest_job,
    "naive-bayes": naive_bayes_job,
    "logistic-export": logistic_model_export_job,
    "model-save-load": model_save_load_check,
    "cohort-backtest": cohort_backtest_job,
    "logistic-tuning": logistic_tuning_job,
    "registry-cleaning": registry_cleaning_job,
    "scholarship-effect": scholarship_effect_job,
    "prediction-fairness": prediction_fairness_job,
    "feature-importance": feature_importance_job,
}
# Jobs that also read the current students.
SCORING_JOBS = {
    "score-current-students": score_current_students_job,
    "calibrated-scores": calibrated_scores_job,
    "dropout-warning": dropout_warning_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*JOBS, *SCORING_JOBS, "intake-load", "intake-dashboard", "delimited-reports"]))
    parser.add_argument("--enrolments", help="enrolments Parquet path")
    parser.add_argument("--current-students", help="current_students Parquet path")
    parser.add_argument("--lines", help="enrolment_lines Parquet path (intake-load)")
    parser.add_argument("--files", help="folder of ;-delimited files with a header (delimited-reports)")
    parser.add_argument("--output", required=True, help="output folder; earlier output is replaced")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortlens {args.job}").getOrCreate()
    if args.job in SCORING_JOBS:
        result = SCORING_JOBS[args.job](spark, args.enrolments, args.current_students, args.output)
    elif args.job == "intake-load":
        result = intake_load_job(spark, args.lines, args.output)
    elif args.job == "delimited-reports":
        result = delimited_reports_job(spark, args.files, args.output)
    elif args.job == "intake-dashboard":
        result = intake_dashboard_job(spark, args.lines, args.output)
    else:
        result = JOBS[args.job](spark, args.enrolments, args.output)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())


# --- Reference SQL for the report indexes (DuckDB, over a view named enrolments) -----------------

def _distinct_count_sql(report: str, expr: str, times: int = 1) -> str:
    return f"SELECT '{report}' AS report, CAST({times} * count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT {expr} FROM enrolments)"


DESCRIPTIVE_INDEX_SQL = "\nUNION ALL\n".join(
    [
        _distinct_count_sql("previous_grade_counts", "previous_grade"),
        _distinct_count_sql("gender_outcome_counts", "gender, target"),
        f"SELECT 'feature_correlations' AS report, CAST({len(reports.NUMERIC_NAMES) * (len(reports.NUMERIC_NAMES) - 1) // 2} AS BIGINT) AS rows",
        _distinct_count_sql("sem1_grade_counts", "sem1_grade"),
        _distinct_count_sql("marital_outcome_counts", "marital_status, target"),
        "SELECT 'grade_pairs' AS report, CAST(count(*) AS BIGINT) AS rows FROM enrolments",
    ]
)

_BIN_SQL = (
    "CASE WHEN admission_grade IS NULL OR isnan(admission_grade) THEN NULL "
    "ELSE CAST(floor(admission_grade) AS INTEGER) END"
)

DASHBOARD_INDEX_SQL = "\nUNION ALL\n".join(
    [
        _distinct_count_sql("outcome_share", "target"),
        _distinct_count_sql("dropout_by_admission_grade", _BIN_SQL),
        _distinct_count_sql("semester_grade_box", "target", times=2),
        _distinct_count_sql("dropout_by_scholarship", "scholarship"),
        _distinct_count_sql("dropout_by_age", "age"),
        _distinct_count_sql("dropout_by_mother_qualification", "mother_qualification"),
        _distinct_count_sql("dropout_by_father_qualification", "father_qualification"),
        _distinct_count_sql("outcomes_by_mother_occupation", "mother_occupation"),
        _distinct_count_sql("outcomes_by_father_occupation", "father_occupation"),
        _distinct_count_sql("mean_grade_by_units", "sem1_enrolled"),
        _distinct_count_sql("unemployment_box", "target"),
        _distinct_count_sql("inflation_box", "target"),
        _distinct_count_sql("gdp_box", "target"),
    ]
)

LATEST_DASHBOARD_INDEX_SQL = (
    "WITH enrolments AS (SELECT * FROM enrolments "
    "QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1)\n" + DASHBOARD_INDEX_SQL
)

INTAKE_DASHBOARD_INDEX_SQL = (
    "WITH enrolments AS (SELECT * FROM ("
    + ACCEPTED_ROWS_SQL
    + ") QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1)\n"
    + DASHBOARD_INDEX_SQL
)
