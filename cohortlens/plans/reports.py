"""The descriptive reports over enrolment records, with their reference SQL.

Each report is a function of the enrolments DataFrame built from the generic
operators in :mod:`cohortlens.operators`.  Beside most reports sits a SQL text
that states the same result for an independent engine (DuckDB) over a view
named ``enrolments``; the test suite compares the two.

Outcomes compare exactly as stored: 'graduate' or 'Dropout ' are values of
their own, and null is a value wherever a report groups by the outcome.
Rates are ``count * 100.0 / total``, multiplied before dividing, in double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    binary_label,
    flag_caption,
    integer_bin,
    keyed_split_part,
    null_if_nan,
    percent_of,
    threshold_rule,
)
from cohortlens.operators import counts, records, summary
from cohortlens.operators.correlation import pairwise_correlation
from cohortlens.operators.metrics import classification_metrics, confusion_counts as _confusion
from cohortlens.schema import ENROLMENT_NAMES

OUTCOME = "target"
DROPOUT, ENROLLED, GRADUATE = "Dropout", "Enrolled", "Graduate"
OUTCOMES = [DROPOUT, ENROLLED, GRADUATE]
OUTCOME_CELLS = ["dropout", "enrolled", "graduate"]

# Captions the dashboard shows for the scholarship flag: "has a scholarship"
# for a non-zero flag and "no scholarship" otherwise.
SCHOLARSHIP_YES = "有奖学金"
SCHOLARSHIP_NO = "无奖学金"

# The rule-based graduation prediction used to exercise the metrics without
# a model: predict graduation when the second-semester grade is at least 12.
RULE_MEASURE = "sem2_grade"
RULE_THRESHOLD = 12.0

NUMERIC_NAMES = ENROLMENT_NAMES[2:-1]


# --- Distributions written by the descriptive job -------------------------------------------

def previous_grade_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per exact previous-qualification grade, ascending, null first, NaN last."""
    return counts.value_counts(enrolments, ["previous_grade"])


PREVIOUS_GRADE_COUNTS_SQL = """
SELECT previous_grade, count(*) AS count
FROM enrolments GROUP BY previous_grade ORDER BY previous_grade ASC NULLS FIRST
"""


def gender_outcome_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per gender and outcome, long form; absent combinations have no row."""
    return counts.value_counts(enrolments, ["gender", OUTCOME])


GENDER_OUTCOME_COUNTS_SQL = """
SELECT gender, target, count(*) AS count
FROM enrolments GROUP BY gender, target ORDER BY gender ASC NULLS FIRST, target ASC NULLS FIRST
"""


def sem1_grade_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per exact first-semester grade, ascending, unbinned."""
    return counts.value_counts(enrolments, ["sem1_grade"])


SEM1_GRADE_COUNTS_SQL = """
SELECT sem1_grade, count(*) AS count
FROM enrolments GROUP BY sem1_grade ORDER BY sem1_grade ASC NULLS FIRST
"""


def marital_outcome_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per marital status and outcome, long form."""
    return counts.value_counts(enrolments, ["marital_status", OUTCOME])


MARITAL_OUTCOME_COUNTS_SQL = """
SELECT marital_status, target, count(*) AS count
FROM enrolments GROUP BY marital_status, target
ORDER BY marital_status ASC NULLS FIRST, target ASC NULLS FIRST
"""


def sorted_marital_report(enrolments: DataFrame) -> DataFrame:
    """Marital status by outcome counts in key order with each row's position from 1."""
    report = counts.value_counts(enrolments, ["marital_status", OUTCOME], sort=False)
    order = [F.col("marital_status").asc_nulls_first(), F.col(OUTCOME).asc_nulls_first()]
    return counts.with_position(report, order).orderBy("position")


SORTED_MARITAL_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY marital_status ASC NULLS FIRST, target ASC NULLS FIRST) AS INTEGER) AS position,
       marital_status, target, count(*) AS count
FROM enrolments GROUP BY marital_status, target ORDER BY position
"""


def feature_correlations(enrolments: DataFrame) -> DataFrame:
    """Pearson r for every pair of int/double columns, reading null and NaN as 0."""
    return pairwise_correlation(enrolments, nulls="zero")


def feature_correlations_complete_rows(enrolments: DataFrame) -> DataFrame:
    """Pearson r for every pair of int/double columns over rows where both are present."""
    return pairwise_correlation(enrolments, nulls="drop")


def _correlation_sql(zero_fill: bool) -> str:
    def value(c: str) -> str:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        return f"coalesce({v}, 0.0)" if zero_fill else v

    cols = ",\n       ".join(f"{value(c)} AS c{i}" for i, c in enumerate(NUMERIC_NAMES))
    names = ", ".join(f"({i}, '{c}')" for i, c in enumerate(NUMERIC_NAMES))
    return f"""
WITH v AS (
  SELECT row_number() OVER () AS rid,
       {cols}
  FROM enrolments
), long AS (
  UNPIVOT v ON COLUMNS(* EXCLUDE (rid)) INTO NAME col VALUE val
), pos AS (
  SELECT rid, CAST(substr(col, 2) AS INTEGER) AS i, val FROM long
), names(i, name) AS (VALUES {names}),
pairs AS (
  SELECT a.i AS i, b.i AS j FROM names a JOIN names b ON a.i < b.i
), r AS (
  SELECT a.i, b.i AS j, corr(a.val, b.val) AS c, count(*) AS n,
         min(a.val) AS lo_x, max(a.val) AS hi_x, min(b.val) AS lo_y, max(b.val) AS hi_y
  FROM pos a JOIN pos b ON a.rid = b.rid AND a.i < b.i
  GROUP BY a.i, b.i
)
SELECT n1.name AS feature1, n2.name AS feature2,
       CASE WHEN r.n < 2 OR r.lo_x = r.hi_x OR r.lo_y = r.hi_y OR isnan(r.c) THEN NULL
            ELSE greatest(-1.0, least(1.0, r.c)) END AS correlation
FROM pairs p
JOIN names n1 ON n1.i = p.i JOIN names n2 ON n2.i = p.j
LEFT JOIN r ON r.i = p.i AND r.j = p.j
ORDER BY p.i, p.j
"""


FEATURE_CORRELATIONS_SQL = _correlation_sql(zero_fill=True)
FEATURE_CORRELATIONS_COMPLETE_ROWS_SQL = _correlation_sql(zero_fill=False)


def grade_pairs(enrolments: DataFrame) -> DataFrame:
    """Admission grade, first-semester grade and outcome of every row (scatter chart feed)."""
    return records.project(enrolments, ["admission_grade", "sem1_grade", OUTCOME])


GRADE_PAIRS_SQL = "SELECT admission_grade, sem1_grade, target FROM enrolments"


# --- Dashboard feeds ---------------------------------------------------------------------------

def outcome_share(enrolments: DataFrame) -> DataFrame:
    """Count and percentage of all rows per stored outcome value."""
    return counts.share(enrolments, OUTCOME)


OUTCOME_SHARE_SQL = """
SELECT target, count(*) AS count,
       CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM enrolments GROUP BY target
"""


def _dropout_rate_by(enrolments: DataFrame, key: str) -> DataFrame:
    return counts.event_rate(enrolments, key, OUTCOME, DROPOUT, event_name="dropout")


def dropout_by_admission_grade(enrolments: DataFrame) -> DataFrame:
    """Per integer admission-grade bin (rounded down): rows, dropouts, rate and its complement."""
    rates = counts.event_rate(
        enrolments, integer_bin("admission_grade"), OUTCOME, DROPOUT, "dropout", key_name="admission_grade_bin"
    )
    return rates.select("admission_grade_bin", "total_count", "dropout_count", "dropout_rate", "non_dropout_rate")


_RATE_SQL = """
SELECT {key_expr} AS {key_name},
       count(*) AS total_count,
       count(*) FILTER (WHERE target = 'Dropout') AS dropout_count,
       CAST(count(*) FILTER (WHERE target = 'Dropout') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS dropout_rate,
       {last}
FROM enrolments GROUP BY 1
"""

DROPOUT_BY_ADMISSION_GRADE_SQL = _RATE_SQL.format(
    key_expr="CASE WHEN admission_grade IS NULL OR isnan(admission_grade) THEN NULL "
    "ELSE CAST(floor(admission_grade) AS INTEGER) END",
    key_name="admission_grade_bin",
    last="100.0 - CAST(count(*) FILTER (WHERE target = 'Dropout') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) "
    "AS non_dropout_rate",
)


def _dropout_report(enrolments: DataFrame, key: str) -> DataFrame:
    return _dropout_rate_by(enrolments, key).select(key, "total_count", "dropout_count", "dropout_rate", "non_dropout_count")


def dropout_by_age(enrolments: DataFrame) -> DataFrame:
    """Per age at enrolment: rows, dropouts, dropout rate and non-dropouts."""
    return _dropout_report(enrolments, "age")


def dropout_by_mother_qualification(enrolments: DataFrame) -> DataFrame:
    """Per mother's qualification code: rows, dropouts, dropout rate and non-dropouts."""
    return _dropout_report(enrolments, "mother_qualification")


def dropout_by_father_qualification(enrolments: DataFrame) -> DataFrame:
    """Per father's qualification code: rows, dropouts, dropout rate and non-dropouts."""
    return _dropout_report(enrolments, "father_qualification")


def _dropout_sql(key: str) -> str:
    return _RATE_SQL.format(
        key_expr=key,
        key_name=key,
        last="count(*) - count(*) FILTER (WHERE target = 'Dropout') AS non_dropout_count",
    )


DROPOUT_BY_AGE_SQL = _dropout_sql("age")
DROPOUT_BY_MOTHER_QUALIFICATION_SQL = _dropout_sql("mother_qualification")
DROPOUT_BY_FATHER_QUALIFICATION_SQL = _dropout_sql("father_qualification")


def non_dropout_by_age(enrolments: DataFrame) -> DataFrame:
    """Per age: rows that are not dropouts and their percentage, as the charts caption graduation."""
    return _dropout_rate_by(enrolments, "age").select("age", "non_dropout_count", "non_dropout_rate")


NON_DROPOUT_BY_AGE_SQL = """
SELECT age,
       count(*) - count(*) FILTER (WHERE target = 'Dropout') AS non_dropout_count,
       100.0 - CAST(count(*) FILTER (WHERE target = 'Dropout') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE)
         AS non_dropout_rate
FROM enrolments GROUP BY age
"""


def _outcome_cells(enrolments: DataFrame, key: str) -> DataFrame:
    return counts.outcome_pivot(enrolments, key, OUTCOME, OUTCOMES, OUTCOME_CELLS)


def dropout_by_scholarship(enrolments: DataFrame) -> DataFrame:
    """Outcome counts per scholarship flag; the rate's denominator leaves out enrolled students."""
    cells = _outcome_cells(enrolments, "scholarship")
    total = F.col("dropout") + F.col("graduate")
    return cells.select(
        "scholarship", *OUTCOME_CELLS, total.alias("total"), percent_of(F.col("dropout"), total).alias("dropout_rate")
    )


_CELLS_SQL = """
count(*) FILTER (WHERE target = 'Dropout') AS dropout,
count(*) FILTER (WHERE target = 'Enrolled') AS enrolled,
count(*) FILTER (WHERE target = 'Graduate') AS graduate"""

DROPOUT_BY_SCHOLARSHIP_SQL = f"""
WITH c AS (SELECT scholarship, {_CELLS_SQL} FROM enrolments GROUP BY scholarship)
SELECT scholarship, dropout, enrolled, graduate, dropout + graduate AS total,
       CASE WHEN dropout + graduate = 0 THEN NULL
            ELSE CAST(dropout AS DOUBLE) * 100.0 / CAST(dropout + graduate AS DOUBLE) END AS dropout_rate
FROM c
"""


def scholarship_pivot_rates(enrolments: DataFrame) -> DataFrame:
    """Dropout rate per scholarship flag over all three outcomes and over dropouts plus graduates."""
    cells = _outcome_cells(enrolments, "scholarship")
    return cells.select(
        "scholarship",
        *OUTCOME_CELLS,
        counts.pivot_rate("dropout", OUTCOME_CELLS).alias("dropout_rate_all"),
        counts.pivot_rate("dropout", ["dropout", "graduate"]).alias("dropout_rate_completed"),
    )


SCHOLARSHIP_PIVOT_RATES_SQL = f"""
WITH c AS (SELECT scholarship, {_CELLS_SQL} FROM enrolments GROUP BY scholarship)
SELECT scholarship, dropout, enrolled, graduate,
       CASE WHEN dropout + enrolled + graduate = 0 THEN NULL
            ELSE CAST(dropout AS DOUBLE) * 100.0 / CAST(dropout + enrolled + graduate AS DOUBLE) END AS dropout_rate_all,
       CASE WHEN dropout + graduate = 0 THEN NULL
            ELSE CAST(dropout AS DOUBLE) * 100.0 / CAST(dropout + graduate AS DOUBLE) END AS dropout_rate_completed
FROM c
"""


def _occupation_report(enrolments: DataFrame, key: str) -> DataFrame:
    cells = _outcome_cells(enrolments, key)
    return cells.select(key, *OUTCOME_CELLS, counts.pivot_rate("dropout", OUTCOME_CELLS).alias("dropout_rate"))


def outcomes_by_mother_occupation(enrolments: DataFrame) -> DataFrame:
    """Per mother's occupation: zero-filled outcome counts and the dropout share of all three."""
    return _occupation_report(enrolments, "mother_occupation")


def outcomes_by_father_occupation(enrolments: DataFrame) -> DataFrame:
    """Per father's occupation: zero-filled outcome counts and the dropout share of all three."""
    return _occupation_report(enrolments, "father_occupation")


def _occupation_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, {_CELLS_SQL} FROM enrolments GROUP BY {key})
SELECT {key}, dropout, enrolled, graduate,
       CASE WHEN dropout + enrolled + graduate = 0 THEN NULL
            ELSE CAST(dropout AS DOUBLE) * 100.0 / CAST(dropout + enrolled + graduate AS DOUBLE) END AS dropout_rate
FROM c
"""


OUTCOMES_BY_MOTHER_OCCUPATION_SQL = _occupation_sql("mother_occupation")
OUTCOMES_BY_FATHER_OCCUPATION_SQL = _occupation_sql("father_occupation")


def mean_grade_by_units(enrolments: DataFrame) -> DataFrame:
    """Mean first-semester grade per number of first-semester units taken."""
    return counts.group_mean(enrolments, "sem1_enrolled", "sem1_grade", key_name="units", mean_name="average_grade")


MEAN_GRADE_BY_UNITS_SQL = """
SELECT sem1_enrolled AS units, avg(sem1_grade) FILTER (WHERE NOT isnan(sem1_grade)) AS average_grade
FROM enrolments GROUP BY sem1_enrolled
"""


def semester_grade_box(enrolments: DataFrame) -> DataFrame:
    """Exact five-number summary of each semester's grade per outcome, long form."""
    return summary.five_number_summary(enrolments, OUTCOME, ["sem1_grade", "sem2_grade"])


def semester_grade_box_approx(enrolments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Five-number summary with quartiles of rank error at most ``1 / accuracy``; min and max exact."""
    return summary.five_number_summary(enrolments, OUTCOME, ["sem1_grade", "sem2_grade"], exact=False, accuracy=accuracy)


def _single_box(enrolments: DataFrame, measure: str) -> DataFrame:
    return summary.five_number_summary(enrolments, OUTCOME, [measure]).drop("measure")


def unemployment_box(enrolments: DataFrame) -> DataFrame:
    """Five-number summary of the unemployment rate per outcome."""
    return _single_box(enrolments, "unemployment_rate")


def inflation_box(enrolments: DataFrame) -> DataFrame:
    """Five-number summary of the inflation rate per outcome."""
    return _single_box(enrolments, "inflation_rate")


def gdp_box(enrolments: DataFrame) -> DataFrame:
    """Five-number summary of GDP growth per outcome."""
    return _single_box(enrolments, "gdp")


def _box_select(measure: str) -> str:
    f = f"FILTER (WHERE NOT isnan({measure}))"
    return (
        f"min({measure}) {f} AS min, quantile_cont({measure}, 0.25) {f} AS q1, "
        f"quantile_cont({measure}, 0.5) {f} AS median, quantile_cont({measure}, 0.75) {f} AS q3, "
        f"max({measure}) {f} AS max"
    )


SEMESTER_GRADE_BOX_SQL = f"""
SELECT target, 'sem1_grade' AS measure, {_box_select('sem1_grade')} FROM enrolments GROUP BY target
UNION ALL
SELECT target, 'sem2_grade' AS measure, {_box_select('sem2_grade')} FROM enrolments GROUP BY target
"""
UNEMPLOYMENT_BOX_SQL = f"SELECT target, {_box_select('unemployment_rate')} FROM enrolments GROUP BY target"
INFLATION_BOX_SQL = f"SELECT target, {_box_select('inflation_rate')} FROM enrolments GROUP BY target"
GDP_BOX_SQL = f"SELECT target, {_box_select('gdp')} FROM enrolments GROUP BY target"


def distinct_outcomes(enrolments: DataFrame) -> DataFrame:
    """Distinct outcome values as stored."""
    return counts.distinct_values(enrolments, OUTCOME)


DISTINCT_OUTCOMES_SQL = "SELECT DISTINCT target FROM enrolments"


def outcome_measures(enrolments: DataFrame) -> DataFrame:
    """Row-level outcome, both semester grades and the three economic measures (box plot feeds)."""
    return records.project(
        enrolments, [OUTCOME, "sem1_grade", "sem2_grade", "unemployment_rate", "inflation_rate", "gdp"]
    )


OUTCOME_MEASURES_SQL = "SELECT target, sem1_grade, sem2_grade, unemployment_rate, inflation_rate, gdp FROM enrolments"


def scholarship_captions(enrolments: DataFrame) -> DataFrame:
    """Caption of each distinct scholarship flag, as the dashboard labels it."""
    return counts.distinct_values(enrolments, "scholarship").select(
        "scholarship", flag_caption("scholarship", SCHOLARSHIP_YES, SCHOLARSHIP_NO).alias("caption")
    )


SCHOLARSHIP_CAPTIONS_SQL = f"""
SELECT scholarship, CASE WHEN scholarship <> 0 THEN '{SCHOLARSHIP_YES}' ELSE '{SCHOLARSHIP_NO}' END AS caption
FROM (SELECT DISTINCT scholarship FROM enrolments)
"""


# --- Row-level helpers -------------------------------------------------------------------------

def numeric_profile(enrolments: DataFrame) -> DataFrame:
    """Only the int, double and float columns, in table order."""
    return records.numeric_columns(enrolments)


NUMERIC_PROFILE_SQL = "SELECT " + ", ".join(NUMERIC_NAMES) + " FROM enrolments"


def complete_age_grade_outcome(enrolments: DataFrame) -> DataFrame:
    """Age, admission grade and outcome of the rows where all three are present and the grade is not NaN."""
    return records.drop_incomplete(enrolments, ["age", "admission_grade", OUTCOME])


COMPLETE_AGE_GRADE_OUTCOME_SQL = """
SELECT age, admission_grade, target FROM enrolments
WHERE age IS NOT NULL AND admission_grade IS NOT NULL AND NOT isnan(admission_grade) AND target IS NOT NULL
"""


def dropout_records(enrolments: DataFrame) -> DataFrame:
    """All rows whose outcome is exactly 'Dropout'."""
    return records.outcome_slice(enrolments, OUTCOME, DROPOUT)


DROPOUT_RECORDS_SQL = "SELECT * FROM enrolments WHERE target = 'Dropout'"


def graduation_labels(enrolments: DataFrame) -> DataFrame:
    """1.0 when the outcome is exactly 'Graduate', else 0.0, per row."""
    return enrolments.select("student_id", "submitted_at", OUTCOME, binary_label(OUTCOME, GRADUATE).alias("label"))


GRADUATION_LABELS_SQL = """
SELECT student_id, submitted_at, target, CASE WHEN target = 'Graduate' THEN 1.0 ELSE 0.0 END AS label FROM enrolments
"""

MODEL_FEATURES = ["admission_grade", "age", "sem1_grade", "sem2_grade"]


def features_as_double(enrolments: DataFrame) -> DataFrame:
    """The four model features of every row converted to double."""
    return enrolments.select("student_id", "submitted_at", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])


FEATURES_AS_DOUBLE_SQL = (
    "SELECT student_id, submitted_at, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_FEATURES)
    + " FROM enrolments"
)


def admission_grade_bins(enrolments: DataFrame) -> DataFrame:
    """The admission grade rounded down to an integer bin, per row."""
    return enrolments.select(
        "student_id", "submitted_at", "admission_grade", integer_bin("admission_grade").alias("admission_grade_bin")
    )


ADMISSION_GRADE_BINS_SQL = """
SELECT student_id, submitted_at, admission_grade,
       CASE WHEN admission_grade IS NULL OR isnan(admission_grade) THEN NULL
            ELSE CAST(floor(admission_grade) AS INTEGER) END AS admission_grade_bin
FROM enrolments
"""


def first_records(enrolments: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` records by student and submission time, numbered from 1."""
    cols = ["student_id", "submitted_at", "course", "age", "admission_grade", OUTCOME]
    return counts.preview(enrolments, n, ["student_id", "submitted_at"], cols)


FIRST_RECORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY student_id, submitted_at) AS INTEGER) AS position,
       student_id, submitted_at, course, age, admission_grade, target
FROM enrolments ORDER BY student_id, submitted_at LIMIT 20
"""


def latest_student_records(enrolments: DataFrame) -> DataFrame:
    """Each student's record with the greatest submission time."""
    return records.latest_records(enrolments, "student_id", "submitted_at")


LATEST_STUDENT_RECORDS_SQL = """
SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1
"""


def keyed_split(enrolments: DataFrame, train_percent: int = 80, seed: int = 1234) -> DataFrame:
    """'train' or 'test' per row from a hash of the student number."""
    return enrolments.select("student_id", "submitted_at", keyed_split_part("student_id", train_percent, seed).alias("part"))


KEYED_SPLIT_SQL = """
SELECT student_id, submitted_at,
       CASE WHEN CAST(('0x' || substr(md5('1234:' || CAST(student_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80
            THEN 'test' ELSE 'train' END AS part
FROM enrolments
"""


# --- Metrics of the rule-based prediction -----------------------------------------------------

def rule_scored(enrolments: DataFrame) -> DataFrame:
    """Label and the rule-based prediction (second-semester grade at least 12) of every row."""
    return enrolments.select(
        binary_label(OUTCOME, GRADUATE).alias("label"),
        threshold_rule(RULE_MEASURE, RULE_THRESHOLD).alias("prediction"),
    )


def rule_confusion_counts(enrolments: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair of the rule-based prediction."""
    return _confusion(rule_scored(enrolments))


def rule_metrics(enrolments: DataFrame) -> DataFrame:
    """rows, accuracy and the three class-weighted metrics of the rule-based prediction."""
    return classification_metrics(rule_scored(enrolments))


_RULE_CTE = """
WITH s AS (
  SELECT CASE WHEN target = 'Graduate' THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN sem2_grade IS NOT NULL AND NOT isnan(sem2_grade) AND sem2_grade >= 12.0 THEN 1.0 ELSE 0.0 END
           AS prediction
  FROM enrolments
), c AS (SELECT label, prediction, count(*) AS n FROM s GROUP BY label, prediction),
k AS (
  SELECT l.label AS k,
         CAST(l.n_true AS DOUBLE) AS n_true,
         CAST(coalesce(l.tp, 0) AS DOUBLE) AS tp,
         CAST(coalesce(p.n_pred, 0) AS DOUBLE) AS n_pred
  FROM (SELECT label, sum(n) AS n_true, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM c GROUP BY label) l
  LEFT JOIN (SELECT prediction, sum(n) AS n_pred FROM c GROUP BY prediction) p ON p.prediction = l.label
), m AS (
  SELECT n_true, tp,
         CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS p,
         tp / n_true AS r
  FROM k
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m),
agg AS (
  SELECT CAST(sum(n_true) AS BIGINT) AS rows,
         sum(tp) / sum(n_true) AS accuracy,
         sum(n_true * p) / sum(n_true) AS weighted_precision,
         sum(n_true * r) / sum(n_true) AS weighted_recall,
         sum(n_true * f1) / sum(n_true) AS weighted_f1
  FROM f
)
"""

RULE_CONFUSION_COUNTS_SQL = """
SELECT label, prediction, count(*) AS count FROM (
  SELECT CASE WHEN target = 'Graduate' THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN sem2_grade IS NOT NULL AND NOT isnan(sem2_grade) AND sem2_grade >= 12.0 THEN 1.0 ELSE 0.0 END
           AS prediction
  FROM enrolments) GROUP BY label, prediction
"""
RULE_METRICS_SQL = _RULE_CTE + "SELECT rows, accuracy, weighted_precision, weighted_recall, weighted_f1 FROM agg"
RULE_ACCURACY_SQL = _RULE_CTE + "SELECT rows, accuracy FROM agg"
RULE_WEIGHTED_PRECISION_SQL = _RULE_CTE + "SELECT weighted_precision FROM agg"
RULE_WEIGHTED_RECALL_SQL = _RULE_CTE + "SELECT weighted_recall FROM agg"
RULE_WEIGHTED_F1_SQL = _RULE_CTE + "SELECT weighted_f1 FROM agg"


# --- Further cuts of the same records -------------------------------------------------------

def dropout_by_course(enrolments: DataFrame) -> DataFrame:
    """Per degree course: rows, dropouts, dropout rate and non-dropouts.

    Courses are very uneven in size (one holds about a tenth of all records);
    the partial aggregation keeps a large course from landing in one task.
    """
    return _dropout_report(enrolments, "course")


DROPOUT_BY_COURSE_SQL = _dropout_sql("course")


def dropout_by_cohort_year(enrolments: DataFrame) -> DataFrame:
    """Per cohort year: rows, dropouts, dropout rate and that year's mean economic measures."""
    measures = ["unemployment_rate", "inflation_rate", "gdp"]
    grouped = enrolments.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col(OUTCOME) == F.lit(DROPOUT)).alias("dropout_count"),
        *[F.avg(null_if_nan(m)).alias(m) for m in measures],
    )
    return grouped.select(
        "cohort_year",
        "total_count",
        "dropout_count",
        percent_of(F.col("dropout_count"), F.col("total_count")).alias("dropout_rate"),
        *measures,
    )


DROPOUT_BY_COHORT_YEAR_SQL = """
SELECT cohort_year,
       count(*) AS total_count,
       count(*) FILTER (WHERE target = 'Dropout') AS dropout_count,
       CAST(count(*) FILTER (WHERE target = 'Dropout') AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS dropout_rate,
       avg(unemployment_rate) FILTER (WHERE NOT isnan(unemployment_rate)) AS unemployment_rate,
       avg(inflation_rate) FILTER (WHERE NOT isnan(inflation_rate)) AS inflation_rate,
       avg(gdp) FILTER (WHERE NOT isnan(gdp)) AS gdp
FROM enrolments GROUP BY cohort_year
"""


def latest_outcome_share(enrolments: DataFrame) -> DataFrame:
    """Count and percentage per outcome over each student's latest record only.

    Corrections and resubmissions are collapsed first, so a student counts once.
    """
    return counts.share(records.latest_records(enrolments, "student_id", "submitted_at", columns=[OUTCOME]), OUTCOME)


LATEST_OUTCOME_SHARE_SQL = """
WITH latest AS (
  SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1
)
SELECT target, count(*) AS count,
       CAST(count(*) AS DOUBLE) * 100.0 / CAST(sum(count(*)) OVER () AS DOUBLE) AS percentage
FROM latest GROUP BY target
"""
