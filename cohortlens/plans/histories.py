"""Reports over students' histories: how long they study, and what was known at the end of each term.

Each student's records are reduced before they meet: to a few values for the
survival report, to one record per term for the lookup.  A student with very
many records therefore reaches the shuffle as a few rows per input partition.
Beside each report sits a SQL text that states the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import utc_date
from cohortlens.operators.cleaning import clean_values
from cohortlens.schema import ENROLMENT_COLUMNS

# Cohorts start in September; terms end with February and August.
FIRST_MONTH, TERM_END_MONTH, MONTHS_PER_TERM = 9, 2, 6


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def outcome_survival(enrolments: DataFrame) -> DataFrame:
    """Per course and month of study: who is left, who dropped out or graduated, and the shares these add up to.

    Months count from September of the cohort year.  A student without an
    outcome yet counts among those at risk for as long as they were observed.
    ``studying`` is the product of the shares that went on each month (the
    Kaplan-Meier estimate); ``dropped_out`` and ``graduated`` add up each month's part
    of those who were still studying, so the three sum to 1.  Outcomes are
    cleaned first; students whose latest record has none are left out, and so
    are ends before the cohort's start.
    """
    records = clean_values(enrolments.select("student_id", "submitted_at", "cohort_year", "course", "target")).where("student_id is not null")
    first_with = lambda outcome: F.min(F.when(F.col("target") == outcome, F.col("submitted_at")))
    students = records.groupBy("student_id").agg(
        F.max_by(F.struct("course", "cohort_year", "target"), F.struct("submitted_at")).alias("latest"),
        F.max("submitted_at").alias("last_seen"),
        first_with("Dropout").alias("dropout_at"),
        first_with("Graduate").alias("graduate_at"),
    )
    outcome = F.col("latest.target")
    end = F.when(outcome == "Dropout", F.col("dropout_at")).when(outcome == "Graduate", F.col("graduate_at")).when(outcome == "Enrolled", F.col("last_seen"))
    month = _month_number(utc_date(end)) - (F.col("latest.cohort_year") * 12 + FIRST_MONTH)
    counted = (
        students.select(F.col("latest.course").alias("course"), month.cast("int").alias("month"), outcome.alias("outcome"))
        .where("month >= 0")
        .groupBy("course", "month")
        .agg(F.count("*").alias("ends"), F.count_if(F.col("outcome") == "Dropout").alias("dropouts"), F.count_if(F.col("outcome") == "Graduate").alias("graduates"))
    )
    course = Window.partitionBy("course").orderBy("month")
    later = course.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = course.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counted.withColumn("at_risk", F.sum("ends").over(later)).where("dropouts + graduates > 0")
    curve = at_risk.withColumn("studying", F.product(1 - (F.col("dropouts") + F.col("graduates")) / F.col("at_risk")).over(upto))
    before = curve.withColumn("before", F.lag("studying", 1, 1.0).over(course))
    share = lambda ended: F.sum(F.col(ended) / F.col("at_risk") * F.col("before")).over(upto)
    return before.select("course", "month", "at_risk", "dropouts", "graduates", "studying", share("dropouts").alias("dropped_out"), share("graduates").alias("graduated"))


def _term(date: Column) -> Column:
    """The number of the first term that ends on or after a date."""
    return F.ceil((_month_number(date) - TERM_END_MONTH) / MONTHS_PER_TERM).cast("int")


def _term_end(term: Column) -> Column:
    month = term * MONTHS_PER_TERM + TERM_END_MONTH - 1
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def records_as_of(enrolments: DataFrame) -> DataFrame:
    """Each student's record as it stood at the end of every term, from their first record to the table's last day.

    Only the last record of each term can be the one that stood at its end, so a
    student is reduced to one record per term; it then stands until the term of
    their next one.  Nothing is joined over a range of times.  All dates are in
    UTC; outcomes are as stored.  Records without a student number or a time are
    left out.
    """
    records = enrolments.where("student_id is not null and submitted_at is not null").select("student_id", "submitted_at", "target")
    last_day = records.select(F.max(utc_date("submitted_at"))).scalar()
    per_term = records.groupBy("student_id", _term(utc_date("submitted_at")).alias("term")).agg(F.max("submitted_at").alias("submitted_at"), F.max_by("target", "submitted_at").alias("target"))
    next_term = F.lead("term").over(Window.partitionBy("student_id").orderBy("term"))
    standing = per_term.select("*", F.coalesce(next_term - 1, _term(last_day)).alias("last_term"))
    terms = standing.select("student_id", F.explode(F.sequence("term", "last_term")).alias("term"), "submitted_at", "target")
    return terms.select("student_id", _term_end(F.col("term")).alias("term_end"), "submitted_at", "target").where(F.col("term_end") <= last_day)


# --- Reference SQL (DuckDB, over a view named enrolments) ---------------------------------------

CLEAN_TARGET_SQL = (
    "CASE lower(regexp_replace(target, '^[\\s\\p{Z}\\x{85}\\v]+|[\\s\\p{Z}\\x{85}\\v]+$', '', 'g')) "
    "WHEN 'dropout' THEN 'Dropout' WHEN 'enrolled' THEN 'Enrolled' WHEN 'graduate' THEN 'Graduate' END"
)

_DOUBLES = [name for name, dtype in ENROLMENT_COLUMNS if isinstance(dtype, T.DoubleType)]

CLEAN_RECORDS_SQL = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _DOUBLES)},
                  CASE WHEN age BETWEEN 17 AND 70 THEN age END AS age, {CLEAN_TARGET_SQL} AS target)
FROM enrolments QUALIFY row_number() OVER (PARTITION BY student_id, submitted_at) = 1
"""

OUTCOME_SURVIVAL_SQL = f"""
WITH r AS (SELECT student_id, submitted_at, cohort_year, course, {CLEAN_TARGET_SQL} AS t FROM enrolments),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1),
ends AS (
  SELECT l.course, l.t, (year(e) * 12 + month(e) - l.cohort_year * 12 - 9)::INT AS month
  FROM (SELECT l.*, CASE l.t WHEN 'Enrolled' THEN l.submitted_at ELSE (SELECT min(r.submitted_at) FROM r WHERE r.student_id = l.student_id AND r.t = l.t) END AS e FROM latest l WHERE l.t IS NOT NULL) l
), kept AS (SELECT * FROM ends WHERE month >= 0),
months AS (SELECT course, month, count(*) FILTER (WHERE t = 'Dropout') AS dropouts, count(*) FILTER (WHERE t = 'Graduate') AS graduates FROM kept GROUP BY ALL HAVING dropouts + graduates > 0),
risk AS (SELECT m.*, (SELECT count(*) FROM kept k WHERE k.course = m.course AND k.month >= m.month) AS at_risk FROM months m),
curve AS (SELECT *, product(1 - (dropouts + graduates) / at_risk) OVER (PARTITION BY course ORDER BY month) AS studying FROM risk),
parts AS (SELECT *, lag(studying, 1, 1.0) OVER (PARTITION BY course ORDER BY month) AS before FROM curve)
SELECT course, month, at_risk, dropouts, graduates, studying,
       sum(dropouts / at_risk * before) OVER w AS dropped_out, sum(graduates / at_risk * before) OVER w AS graduated
FROM parts WINDOW w AS (PARTITION BY course ORDER BY month)
"""

RECORDS_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT student_id, submitted_at, target FROM enrolments),
terms AS (
  SELECT last_day(make_date(y, m, 1)) AS term_end
  FROM (SELECT unnest(range(1990, 2100)) AS y), (VALUES (2), (8)) months(m)
  WHERE last_day(make_date(y, m, 1)) <= (SELECT max(submitted_at)::DATE FROM r)
)
SELECT student_id, term_end, max(submitted_at) AS submitted_at, max_by(struct_pack(t := target), submitted_at).t AS target
FROM terms JOIN r ON submitted_at::DATE <= term_end GROUP BY student_id, term_end
"""
