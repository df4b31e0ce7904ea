"""Where dropout adds up: subtotals, combinations of circumstances, and what a scholarship changes.

Beside a report that SQL can state sits a SQL text with the same result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import percent_of
from cohortlens.models import classifiers as clf
from cohortlens.operators.cleaning import clean_values
from cohortlens.operators.ranking import counts_below
from cohortlens.operators.records import complete_condition, latest_records
from cohortlens.plans.histories import CLEAN_TARGET_SQL

ROLLUP_COLUMNS = ["course", "cohort_year", "scholarship"]

# Coded columns that are known at enrolment or from the fee account, in table order.
CIRCUMSTANCES = [
    "marital_status", "application_mode", "application_order", "course", "daytime_attendance", "previous_qualification", "nationality",
    "mother_qualification", "father_qualification", "mother_occupation", "father_occupation", "displaced", "special_needs", "debtor",
    "fees_up_to_date", "gender", "scholarship", "international",
]
PATTERN_SCHEMA = "pattern array<string>, students bigint, dropouts bigint, dropout_rate double, rate_without double"

# What decides how likely a student is to hold a scholarship, and the groups of equally likely ones.
BACKGROUND = ["age", "gender", "displaced", "previous_grade", "admission_grade"]
STRATA = 5


def dropout_rollup(enrolments: DataFrame) -> DataFrame:
    """Dropout counts and rates for every combination of course, cohort year and scholarship, with all subtotals.

    ``grouped_by`` names the columns that a row is about, so a missing
    scholarship stays apart from a subtotal over all scholarships.  Rows are counted once,
    at the finest level; the subtotals add up those counts.
    """
    finest = enrolments.groupBy(*ROLLUP_COLUMNS).agg(F.count("*").alias("rows"), F.count_if(F.col("target") == "Dropout").alias("dropouts"))
    names = F.array_compact(F.array(*(F.when(F.grouping(c) == 0, F.lit(c)) for c in ROLLUP_COLUMNS)))
    totals = finest.cube(*ROLLUP_COLUMNS).agg(F.array_join(names, ",").alias("grouped_by"), F.sum("rows").alias("total_count"), F.sum("dropouts").alias("dropout_count"))
    return totals.select("grouped_by", *ROLLUP_COLUMNS, "total_count", "dropout_count", percent_of("dropout_count", "total_count").alias("dropout_rate"))


def _latest_clean(enrolments: DataFrame, columns: list[str]) -> DataFrame:
    """The chosen columns of each student's latest record, cleaned."""
    return latest_records(clean_values(enrolments.select("student_id", "submitted_at", *columns)), "student_id", "submitted_at", columns)


# --- Combinations of circumstances --------------------------------------------------------------

def _count_extensions(columns: list[str], conditions: list[tuple[int, int]], patterns: list[tuple[int, ...]]):
    """Students and dropouts who meet a pattern and one more condition, summed up per task.

    A pattern is a tuple of places in ``conditions``, which are (column, value).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(patterns), len(conditions)), np.int64)
        for batch in batches:
            codes = [batch[c].to_numpy(zero_copy_only=False) for c in columns]  # null becomes NaN, which equals nothing
            met = np.stack([codes[c] == value for c, value in conditions], 1).astype(np.float32)
            for some in range(0, len(patterns), 256):
                part = patterns[some : some + 256]
                all_met = np.stack([met[:, list(pattern)].all(1) for pattern in part]).astype(np.float32)
                totals[0, some : some + 256] += (all_met @ met).astype(np.int64)
                totals[1, some : some + 256] += ((all_met * batch["dropout"].to_numpy()) @ met).astype(np.int64)
        pattern, condition = np.nonzero(totals[0])
        yield pa.record_batch([pattern, condition, totals[0, pattern, condition], totals[1, pattern, condition]], ["pattern", "condition", "students", "dropouts"])

    return run


def risk_patterns(enrolments: DataFrame, most_conditions: int = 3, one_in: int = 20) -> DataFrame:
    """Combinations of up to three circumstances that many students share, with their dropout rates.

    A condition is ``column=value`` for one of the coded columns known early; a
    missing value meets none.  A pattern is listed if at least one in twenty
    students meets it.  ``rate_without`` is the highest dropout rate that is left
    when one condition is taken away, so a pattern well above it adds a risk of its own.

    A pattern is common only if its parts are: each pass over the students
    extends the common patterns of the pass before by one common condition.  At most twenty
    values of a column can be common, so the number of patterns is bounded
    whatever the size of the table, and the driver holds only their counts.
    """
    spark = enrolments.sparkSession
    latest = _latest_clean(enrolments, [*CIRCUMSTANCES, "target"])
    students = latest.select(*CIRCUMSTANCES, F.coalesce(F.col("target") == "Dropout", F.lit(False)).cast("float").alias("dropout")).persist()
    try:
        n, dropouts = students.agg(F.count("*"), F.coalesce(F.sum("dropout"), F.lit(0.0)).cast("long")).first()
        values = students.select("dropout", F.posexplode(F.array(*CIRCUMSTANCES)).alias("column", "value")).where("value is not null")
        single = values.groupBy("column", "value").agg(F.count("*").alias("students"), F.sum("dropout").cast("long").alias("dropouts"))
        common = single.where(F.col("students") * one_in >= n).orderBy("column", "value").collect()
        conditions = [(row["column"], row["value"]) for row in common]
        found = {(): (n, dropouts)} | {(i,): (row["students"], row["dropouts"]) for i, row in enumerate(common)}
        patterns = [(i,) for i in range(len(common))]
        for _ in range(most_conditions - 1):
            if not patterns:
                break
            counted = students.mapInArrow(_count_extensions(CIRCUMSTANCES, conditions, patterns), "pattern long, condition long, students long, dropouts long")
            summed = counted.groupBy("pattern", "condition").agg(F.sum("students").alias("students"), F.sum("dropouts").alias("dropouts"))
            longer = {}
            for at, i, met, dropped in summed.where(F.col("students") * one_in >= n).collect():
                if conditions[i][0] > conditions[patterns[at][-1]][0]:  # conditions stay in table order, on different columns
                    longer[(*patterns[at], i)] = (met, dropped)
            found |= longer
            patterns = sorted(longer)
    finally:
        students.unpersist()
    rate = {pattern: dropped * 100.0 / met for pattern, (met, dropped) in found.items() if met}
    text = [f"{CIRCUMSTANCES[column]}={value}" for column, value in conditions]
    rows = [
        ([text[i] for i in pattern], *found[pattern], rate[pattern], max(rate[part] for part in itertools.combinations(pattern, len(pattern) - 1)))
        for pattern in found if pattern
    ]
    return spark.createDataFrame(rows, PATTERN_SCHEMA)


# --- Scholarships among comparable students ------------------------------------------------------

def comparable_students(enrolments: DataFrame) -> DataFrame:
    """Students with a final outcome and a complete background: the background, ``label`` (holds a scholarship) and ``dropout``."""
    students = _latest_clean(enrolments, [*BACKGROUND, "scholarship", "target"])
    kept = students.where(F.col("target").isin("Dropout", "Graduate") & F.col("scholarship").isin(0, 1) & complete_condition(students, BACKGROUND))
    return kept.select(*(F.col(c).cast("double").alias(c) for c in BACKGROUND), F.col("scholarship").cast("double").alias("label"), (F.col("target") == "Dropout").cast("int").alias("dropout"))


def fit_propensity(students: DataFrame) -> PipelineModel:
    """How likely a student is to hold a scholarship: logistic regression without penalty, fitted to the maximum."""
    return clf.fit_logistic(students, BACKGROUND, max_iter=1000, reg=0.0, elastic_net=0.0, tolerance=1e-14)


def with_strata(students: DataFrame, model: PipelineModel) -> DataFrame:
    """The students with their ``propensity`` and ``stratum``: 1 to 5, by how many have a smaller propensity."""
    scored = model.transform(students).select(*students.columns, clf.positive_probability().alias("propensity")).checkpoint()
    ranked, n = counts_below(scored.select("propensity"), "propensity"), scored.count()
    cuts = ranked.agg(*(F.min(F.when(F.col("below") * STRATA >= i * n, F.col("propensity"))) for i in range(1, STRATA))).first()
    above = (F.coalesce((F.col("propensity") >= cut).cast("int"), F.lit(0)) for cut in map(F.lit, cuts))
    return scored.withColumn("stratum", sum(above, F.lit(1)))


def scholarship_balance(stratified: DataFrame) -> DataFrame:
    """Mean background per stratum for holders and others; where they are alike, dropout can be compared."""
    return stratified.groupBy("stratum", F.col("label").cast("int").alias("scholarship")).agg(F.count("*").alias("students"), *(F.avg(c).alias(c) for c in BACKGROUND))


def scholarship_effect(stratified: DataFrame) -> DataFrame:
    """Dropout rates of holders and others per stratum; stratum 0 covers all, with the strata's mean difference."""
    holds, drops = F.col("label") == 1, F.col("dropout") == 1
    counted = stratified.groupBy("stratum").agg(
        F.count("*").alias("students"), F.count_if(holds).alias("holders"), F.count_if(holds & drops).alias("holder_dropouts"), F.count_if(~holds & drops).alias("other_dropouts")
    )
    holder_rate = percent_of("holder_dropouts", "holders")
    other_rate = percent_of("other_dropouts", F.col("students") - F.col("holders"))
    rates = [holder_rate.alias("holder_dropout_rate"), other_rate.alias("other_dropout_rate")]
    strata = counted.select("stratum", "students", "holders", *rates, (holder_rate - other_rate).alias("difference"))
    weight = F.when(F.col("difference").isNotNull(), F.col("students"))
    mean = strata.agg(F.try_divide(F.sum(F.col("difference") * weight), F.sum(weight)).alias("difference"))
    whole = counted.agg(*(F.sum(c).alias(c) for c in counted.columns[1:])).where("students > 0")
    return strata.unionByName(whole.select(F.lit(0).alias("stratum"), "students", "holders", *rates, mean.scalar().alias("difference")))


# --- Reference SQL (DuckDB, over a view named enrolments) ---------------------------------------

DROPOUT_ROLLUP_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(course) = 0 THEN 'course' END, CASE WHEN grouping(cohort_year) = 0 THEN 'cohort_year' END,
                 CASE WHEN grouping(scholarship) = 0 THEN 'scholarship' END) AS grouped_by,
       course, cohort_year, scholarship, count(*) AS total_count, count(*) FILTER (WHERE target = 'Dropout') AS dropout_count,
       count(*) FILTER (WHERE target = 'Dropout') * 100.0::DOUBLE / count(*) AS dropout_rate
FROM enrolments GROUP BY CUBE (course, cohort_year, scholarship)
"""

_CONDITIONS_SQL = " UNION ALL ".join(f"SELECT id, dropout, {i} AS i, '{c}=' || {c} AS condition FROM students WHERE {c} IS NOT NULL" for i, c in enumerate(CIRCUMSTANCES))

RISK_PATTERNS_SQL = f"""
WITH latest AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY submitted_at DESC) = 1),
students AS (SELECT *, student_id AS id, coalesce({CLEAN_TARGET_SQL} = 'Dropout', false)::INT AS dropout FROM latest),
everyone AS (SELECT count(*) AS n, sum(dropout) * 100.0::DOUBLE / count(*) AS rate FROM students),
met AS ({_CONDITIONS_SQL}),
common AS (SELECT * FROM met WHERE condition IN (SELECT condition FROM met GROUP BY condition HAVING count(*) * 20 >= (SELECT n FROM everyone))),
patterns AS (
  SELECT [condition] AS pattern, count(*) AS students, sum(dropout) AS dropouts FROM common GROUP BY ALL
  UNION ALL SELECT [a.condition, b.condition], count(*), sum(a.dropout) FROM common a JOIN common b ON a.id = b.id AND a.i < b.i GROUP BY ALL
  UNION ALL SELECT [a.condition, b.condition, c.condition], count(*), sum(a.dropout)
  FROM common a JOIN common b ON a.id = b.id AND a.i < b.i JOIN common c ON a.id = c.id AND b.i < c.i GROUP BY ALL
), rated AS (SELECT pattern, students, dropouts::BIGINT AS dropouts, dropouts * 100.0::DOUBLE / students AS dropout_rate FROM patterns WHERE students * 20 >= (SELECT n FROM everyone)),
parts AS (SELECT pattern, unnest(list_transform(range(len(pattern)), lambda i: list_concat(pattern[:i], pattern[i + 2:]))) AS part FROM rated)
SELECT r.*, CASE WHEN len(r.pattern) = 1 THEN (SELECT rate FROM everyone) ELSE w.rate END AS rate_without
FROM rated r LEFT JOIN (SELECT p.pattern, max(q.dropout_rate) AS rate FROM parts p JOIN rated q ON p.part = q.pattern GROUP BY p.pattern) w ON r.pattern = w.pattern
"""
