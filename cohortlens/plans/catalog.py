"""Runnable queries over a data folder.

Every function here takes a session and a folder holding one
``<table>.parquet`` per table (``enrolments``, ``current_students``,
``enrolment_lines``) and returns a DataFrame.  They read the tables with
their declared schemas and hand them to the reports, feature and model
presets, so the work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import audits, histories, jobs, modeling, reports, risks
from cohortlens.session import scratch_path
from cohortlens.sources import intake
from cohortlens.sources.reports_io import read_report, write_report, write_report_array
from cohortlens.sources.tables import read_current_students, read_enrolment_lines, read_enrolments, table_path
from cohortlens.streaming import aggregates, late_arrivals, upsert


def enrolments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enrolments table of a data folder."""
    return read_enrolments(spark, table_path(base_dir, "enrolments"))


def _report(fn):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(enrolments(spark, base_dir))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


previous_grade_counts = _report(reports.previous_grade_counts)
gender_outcome_counts = _report(reports.gender_outcome_counts)
sem1_grade_counts = _report(reports.sem1_grade_counts)
marital_outcome_counts = _report(reports.marital_outcome_counts)
sorted_marital_report = _report(reports.sorted_marital_report)
feature_correlations = _report(reports.feature_correlations)
feature_correlations_complete_rows = _report(reports.feature_correlations_complete_rows)
grade_pairs = _report(reports.grade_pairs)
outcome_share = _report(reports.outcome_share)
dropout_by_admission_grade = _report(reports.dropout_by_admission_grade)
dropout_by_age = _report(reports.dropout_by_age)
dropout_by_mother_qualification = _report(reports.dropout_by_mother_qualification)
dropout_by_father_qualification = _report(reports.dropout_by_father_qualification)
non_dropout_by_age = _report(reports.non_dropout_by_age)
dropout_by_scholarship = _report(reports.dropout_by_scholarship)
scholarship_pivot_rates = _report(reports.scholarship_pivot_rates)
outcomes_by_mother_occupation = _report(reports.outcomes_by_mother_occupation)
outcomes_by_father_occupation = _report(reports.outcomes_by_father_occupation)
mean_grade_by_units = _report(reports.mean_grade_by_units)
semester_grade_box = _report(reports.semester_grade_box)
semester_grade_box_approx = _report(reports.semester_grade_box_approx)
unemployment_box = _report(reports.unemployment_box)
inflation_box = _report(reports.inflation_box)
gdp_box = _report(reports.gdp_box)
distinct_outcomes = _report(reports.distinct_outcomes)
outcome_measures = _report(reports.outcome_measures)
scholarship_captions = _report(reports.scholarship_captions)
numeric_profile = _report(reports.numeric_profile)
complete_age_grade_outcome = _report(reports.complete_age_grade_outcome)
dropout_records = _report(reports.dropout_records)
graduation_labels = _report(reports.graduation_labels)
features_as_double = _report(reports.features_as_double)
admission_grade_bins = _report(reports.admission_grade_bins)
first_records = _report(reports.first_records)
latest_student_records = _report(reports.latest_student_records)
keyed_split = _report(reports.keyed_split)
dropout_by_course = _report(reports.dropout_by_course)
dropout_by_cohort_year = _report(reports.dropout_by_cohort_year)
latest_outcome_share = _report(reports.latest_outcome_share)
rule_confusion_counts = _report(reports.rule_confusion_counts)
rule_metrics = _report(reports.rule_metrics)
outcome_associations = _report(audits.outcome_associations)
record_changes = _report(audits.record_changes)
outcome_survival = _report(histories.outcome_survival)
records_as_of = _report(histories.records_as_of)
dropout_rollup = _report(risks.dropout_rollup)
risk_patterns = _report(risks.risk_patterns)


def scoring_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the current students' columns differ from those of the enrolments."""
    current = read_current_students(spark, table_path(base_dir, "current_students"))
    return audits.scoring_drift_report(enrolments(spark, base_dir), current)


def rule_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and accuracy of the rule-based graduation prediction."""
    return rule_metrics(spark, base_dir).select("rows", "accuracy")


def rule_weighted_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted precision of the rule-based graduation prediction."""
    return rule_metrics(spark, base_dir).select("weighted_precision")


def rule_weighted_recall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted recall of the rule-based graduation prediction."""
    return rule_metrics(spark, base_dir).select("weighted_recall")


def rule_weighted_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted F1 of the rule-based graduation prediction."""
    return rule_metrics(spark, base_dir).select("weighted_f1")


# --- Features and models ----------------------------------------------------------------------

index_labels = _report(modeling.index_labels)
assembled_features = _report(modeling.assembled_features)
quantile_bucket_table = _report(modeling.quantile_bucket_table)
logistic_binary_coefficients = _report(modeling.logistic_binary_coefficients)
logistic_multiclass_coefficients = _report(modeling.logistic_multiclass_coefficients)
naive_bayes_closed_form = _report(modeling.naive_bayes_closed_form)
naive_bayes_batch_score = _report(modeling.naive_bayes_batch_score)
assembled_model_scores = _report(modeling.assembled_model_scores)
compare_models = _report(modeling.compare_models)
compare_models_on_latest_records = _report(modeling.compare_models_on_latest_records)


# --- Jobs that write below the session's checkpoint folder ------------------------------------

def _enrolments_path(base_dir: str) -> str:
    return table_path(base_dir, "enrolments")


def _job(fn, name: str):
    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(spark, _enrolments_path(base_dir), scratch_path(spark, name))

    run.__name__ = name
    run.__doc__ = fn.__doc__
    return run


descriptive_reports_job = _job(jobs.descriptive_reports_job, "descriptive_reports_job")
dashboard_data_job = _job(jobs.dashboard_data_job, "dashboard_data_job")
latest_dashboard_data_job = _job(jobs.latest_dashboard_data_job, "latest_dashboard_data_job")
binary_logistic_job = _job(jobs.binary_logistic_job, "binary_logistic_job")
multiclass_logistic_job = _job(jobs.multiclass_logistic_job, "multiclass_logistic_job")
decision_tree_job = _job(jobs.decision_tree_job, "decision_tree_job")
random_forest_job = _job(jobs.random_forest_job, "random_forest_job")
naive_bayes_job = _job(jobs.naive_bayes_job, "naive_bayes_job")
logistic_model_export_job = _job(jobs.logistic_model_export_job, "logistic_model_export_job")
cohort_backtest_job = _job(jobs.cohort_backtest_job, "cohort_backtest_job")
logistic_tuning_job = _job(jobs.logistic_tuning_job, "logistic_tuning_job")
registry_cleaning_job = _job(jobs.registry_cleaning_job, "registry_cleaning_job")
scholarship_effect_job = _job(jobs.scholarship_effect_job, "scholarship_effect_job")
prediction_fairness_job = _job(jobs.prediction_fairness_job, "prediction_fairness_job")
feature_importance_job = _job(jobs.feature_importance_job, "feature_importance_job")
model_save_load_check = _job(jobs.model_save_load_check, "model_save_load_check")


def score_current_students_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, save and reload the graduation model, then score every current student."""
    return jobs.score_current_students_job(
        spark, _enrolments_path(base_dir), table_path(base_dir, "current_students"), scratch_path(spark, "score_current")
    )


def calibrated_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw and calibrated graduation probabilities of the test students; current students are scored too."""
    return jobs.calibrated_scores_job(
        spark, _enrolments_path(base_dir), table_path(base_dir, "current_students"), scratch_path(spark, "calibrated_scores")
    )


def dropout_warning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each test student and each current student is to drop out."""
    return jobs.dropout_warning_job(
        spark, _enrolments_path(base_dir), table_path(base_dir, "current_students"), scratch_path(spark, "dropout_warning")
    )


# --- Report sink and scan round trips ---------------------------------------------------------

def outcome_share_json_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the outcome-share report as JSON objects twice to one folder and read it back."""
    path = scratch_path(spark, "outcome_share_json")
    report = reports.outcome_share(enrolments(spark, base_dir))
    write_report(report, path)
    write_report(report, path)
    return read_report(spark, path, "target string, count bigint, percentage double")


def dropout_by_age_json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the dropout-by-age report as one JSON array and read the array back with its schema."""
    path = scratch_path(spark, "dropout_by_age_array")
    write_report_array(reports.dropout_by_age(enrolments(spark, base_dir)), path)
    schema = "age int, total_count bigint, dropout_count bigint, dropout_rate double, non_dropout_count bigint"
    return read_report(spark, path, schema, array=True)


# --- Intake -----------------------------------------------------------------------------------

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_enrolment_lines(spark, table_path(base_dir, "enrolment_lines"))


def scan_intake_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intake data line as a typed enrolment row; unparseable fields are null."""
    return intake.scan_lines(_lines(spark, base_dir))


def quarantined_intake_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part the intake lines into a typed and a quarantine table; the latter, with reasons."""
    return intake.validate_intake(_lines(spark, base_dir), scratch_path(spark, "intake_validation"))


def infer_intake_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type a read with inferred types would give each intake column."""
    return intake.infer_schema(_lines(spark, base_dir))


def intake_dashboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the intake lines and write the dashboard feeds over the latest accepted records."""
    return jobs.intake_dashboard_job(spark, table_path(base_dir, "enrolment_lines"), scratch_path(spark, "intake_dashboard"))


def intake_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the intake lines into typed and quarantine tables; counts per file."""
    return intake.intake_load_job(spark, table_path(base_dir, "enrolment_lines"), scratch_path(spark, "intake_load"))


# --- Streams ----------------------------------------------------------------------------------

def outcome_share_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome counts and shares maintained by a restartable stream over the enrolments."""
    return aggregates.outcome_share_stream(spark, _enrolments_path(base_dir), scratch_path(spark, "outcome_share_stream"))


def dropout_by_age_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dropout counts and rates by age maintained by a restartable stream over the enrolments."""
    return aggregates.dropout_by_age_stream(spark, _enrolments_path(base_dir), scratch_path(spark, "dropout_by_age_stream"))


def student_record_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed student table after merging the enrolment stream, latest record per student."""
    return upsert.student_record_upsert(spark, _enrolments_path(base_dir), scratch_path(spark, "student_upsert"))


def intake_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current student table from the enrolment stream and both tables of intake lines."""
    lines = [table_path(base_dir, name) for name in ("enrolment_lines", "correction_lines")]
    return upsert.intake_upsert_job(spark, _enrolments_path(base_dir), lines, scratch_path(spark, "intake_upsert"))
