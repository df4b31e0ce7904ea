"""Reports that audit the records: what goes with the outcome, what corrections changed, how far current students drift.

Each compares many columns at once.  The columns are put below each other as
(column, value) rows and counted per value first, so the later steps see only
distinct values.  Beside each report sits a SQL text that states the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import null_if_nan
from cohortlens.plans.reports import NUMERIC_NAMES, OUTCOME, OUTCOMES
from cohortlens.schema import ENROLMENT_COLUMNS, ENROLMENT_NAMES

CODED_NAMES = [name for name, dtype in ENROLMENT_COLUMNS if isinstance(dtype, T.IntegerType)]
CHANGEABLE_NAMES = ENROLMENT_NAMES[2:]


def _named(spark: SparkSession, names: Sequence[str], found: DataFrame) -> DataFrame:
    """``found`` with the name of each column ``place``; columns without a row get nulls."""
    named = spark.range(1).select(F.posexplode(F.array(*map(F.lit, names))).alias("place", "column"))
    return named.join(found, "place", "left")


def outcome_associations(enrolments: DataFrame) -> DataFrame:
    """Per coded column: rows, categories, Pearson's chi-square with the outcome, and Cramér's V.

    Codes are categories without order; null is none.  Only the three exact
    outcomes count.  A column with fewer than two categories or outcomes has
    null statistics.
    """
    known = enrolments.where(F.col(OUTCOME).isin(OUTCOMES))
    values = known.select(OUTCOME, F.posexplode(F.array(*CODED_NAMES)).alias("place", "value")).where("value is not null")
    cells = [f"n{i}" for i in range(len(OUTCOMES))]
    counted = values.groupBy("place", "value").agg(*[F.count_if(F.col(OUTCOME) == x).alias(n) for n, x in zip(cells, OUTCOMES)])
    column = Window.partitionBy("place")
    in_category = sum((F.col(n) for n in cells), F.lit(0))
    totals = counted.select("*", in_category.alias("n"), F.sum(in_category).over(column).alias("all"), *[F.sum(n).over(column).alias(f"all_{n}") for n in cells])

    def deviation(n: str):
        expected = F.col("n").cast("double") * F.col(f"all_{n}") / F.col("all")
        return F.when(expected > 0, (F.col(n) - expected) ** 2 / expected).otherwise(0.0)

    outcomes = sum((F.when(F.max(f"all_{n}") > 0, 1).otherwise(0) for n in cells), F.lit(0))
    tested = totals.groupBy("place").agg(
        F.sum("n").alias("row_count"),
        F.count("*").alias("categories"),
        F.least(F.count("*"), outcomes).alias("m"),
        F.sum(sum((deviation(n) for n in cells), F.lit(0.0))).alias("chi_square"),
    )
    return _named(enrolments.sparkSession, CODED_NAMES, tested).select(
        "column",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
        F.when(F.col("m") > 1, F.col("chi_square")).alias("chi_square"),
        F.when(F.col("m") > 1, F.sqrt(F.col("chi_square") / (F.col("row_count") * (F.col("m") - 1)))).alias("cramers_v"),
    )


def record_changes(enrolments: DataFrame) -> DataFrame:
    """What each record changed against its student's record before it.

    Rows of one student and time are copies and count once.  A student's first
    record has no row.  Nulls are equal, and so are NaNs.  A missing time
    counts as earliest; records without a student number are left out.

    Few students have records of different times.  They are found from two
    columns first, so only their records are compared in full.
    """
    time = F.col("submitted_at")
    several = F.coalesce(F.min(time) < F.max(time), F.lit(False)) | ((F.count(time) > 0) & (F.count(time) < F.count("*")))
    corrected = enrolments.groupBy("student_id").agg(several.alias("several")).where("several").select("student_id")
    records = enrolments.join(corrected, "student_id", "left_semi").dropDuplicates(["student_id", "submitted_at"])
    by_time = Window.partitionBy("student_id").orderBy("submitted_at")
    compared = records.withColumn("before", F.lag(F.struct("submitted_at", *CHANGEABLE_NAMES)).over(by_time)).where("before is not null")
    changes = [F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CHANGEABLE_NAMES]
    return compared.select(
        "student_id",
        "submitted_at",
        F.col("before.submitted_at").alias("previous_submitted_at"),
        F.col(f"before.{OUTCOME}").alias("previous_target"),
        OUTCOME,
        F.array_compact(F.array(*changes)).alias("changed_columns"),
    )


def scoring_drift_report(enrolments: DataFrame, current_students: DataFrame) -> DataFrame:
    """Per shared column: missing shares, means and the largest distance of the two distributions.

    The distance is that of Kolmogorov and Smirnov, over the values that are
    neither null nor NaN.  A table without values has null means and distances.
    One task walks a column's distinct values in order; its sort spills to disk.
    """
    numbers = F.posexplode(F.array(*[null_if_nan(c) for c in NUMERIC_NAMES])).alias("place", "value")
    both = enrolments.select(F.lit(1).alias("past"), numbers).unionByName(current_students.select(F.lit(0).alias("past"), numbers))
    counted = both.groupBy("place", "value").agg(F.sum("past").alias("past"), F.sum(1 - F.col("past")).alias("current"))
    sides, known = ("past", "current"), F.col("value").isNotNull()
    column = Window.partitionBy("place")
    upto = column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    present = {side: F.when(known, F.col(side)).otherwise(0) for side in sides}
    part = {side: F.try_divide(F.sum(present[side]).over(upto), F.sum(present[side]).over(column)) for side in sides}
    compared = counted.withColumn("apart", F.abs(part["past"] - part["current"]))
    missing = [F.try_divide(F.sum(F.when(~known, F.col(side)).otherwise(0)), F.sum(side)).alias(f"{side}_missing") for side in sides]
    means = [F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(present[side])).alias(f"{side}_mean") for side in sides]
    found = compared.groupBy("place").agg(*missing, *means, F.max("apart").alias("distance"))
    return _named(enrolments.sparkSession, NUMERIC_NAMES, found).drop("place")


# --- Reference SQL (DuckDB, over views named enrolments and current_students) -------------------

def _below_each_other(names: Sequence[str], select: str) -> str:
    return " UNION ALL ".join(select.format(c=c) for c in names)


OUTCOME_ASSOCIATIONS_SQL = f"""
WITH kept AS (SELECT * FROM enrolments WHERE target IN ('Dropout', 'Enrolled', 'Graduate')),
cells AS ({_below_each_other(CODED_NAMES, "SELECT '{c}' AS name, {c} AS v, target AS t, count(*) AS o FROM kept WHERE {c} IS NOT NULL GROUP BY {c}, target")}),
names AS ({_below_each_other(CODED_NAMES, "SELECT '{c}' AS name")}),
by_value AS (SELECT name, v, sum(o)::DOUBLE AS r FROM cells GROUP BY name, v),
by_outcome AS (SELECT name, t, sum(o)::DOUBLE AS k FROM cells GROUP BY name, t),
totals AS (SELECT name, sum(o) AS n, count(DISTINCT v) AS categories, least(count(DISTINCT v), count(DISTINCT t)) AS m FROM cells GROUP BY name),
tested AS (
  SELECT name, sum((coalesce(o, 0) - r * k / n) ** 2 / (r * k / n)) AS chi
  FROM by_value JOIN by_outcome USING (name) JOIN totals USING (name) LEFT JOIN cells USING (name, v, t) GROUP BY name
)
SELECT name AS "column", coalesce(n, 0)::BIGINT AS row_count, coalesce(categories, 0)::BIGINT AS categories,
       CASE WHEN m > 1 THEN chi END AS chi_square, CASE WHEN m > 1 THEN sqrt(chi / (n * (m - 1))) END AS cramers_v
FROM names LEFT JOIN totals USING (name) LEFT JOIN tested USING (name)
"""

RECORD_CHANGES_SQL = f"""
WITH once AS (SELECT * FROM enrolments QUALIFY row_number() OVER (PARTITION BY student_id, submitted_at) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY submitted_at) AS i FROM once)
SELECT b.student_id, b.submitted_at, a.submitted_at AS previous_submitted_at, a.target AS previous_target, b.target,
       list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in CHANGEABLE_NAMES)}], lambda x: x IS NOT NULL) AS changed_columns
FROM numbered a JOIN numbered b ON a.student_id = b.student_id AND a.i + 1 = b.i
"""

_NUMBER_SQL = "SELECT '{{c}}' AS name, {past} AS past, CASE WHEN NOT isnan({{c}}::DOUBLE) THEN {{c}}::DOUBLE END AS v FROM {table}"

SCORING_DRIFT_SQL = f"""
WITH numbers AS (
  {_below_each_other(NUMERIC_NAMES, _NUMBER_SQL.format(past="true", table="enrolments"))}
  UNION ALL {_below_each_other(NUMERIC_NAMES, _NUMBER_SQL.format(past="false", table="current_students"))}
), counted AS (
  SELECT name, v, count(*) FILTER (WHERE past) AS p, count(*) FILTER (WHERE NOT past) AS c FROM numbers WHERE v IS NOT NULL GROUP BY name, v
), parts AS (
  SELECT name, sum(p) OVER w / sum(p) OVER (PARTITION BY name) - sum(c) OVER w / sum(c) OVER (PARTITION BY name) AS apart
  FROM counted WINDOW w AS (PARTITION BY name ORDER BY v)
), distances AS (SELECT name, max(abs(apart)) AS distance FROM parts GROUP BY name)
SELECT name AS "column",
       avg((v IS NULL)::INT) FILTER (WHERE past) AS past_missing, avg((v IS NULL)::INT) FILTER (WHERE NOT past) AS current_missing,
       avg(v) FILTER (WHERE past) AS past_mean, avg(v) FILTER (WHERE NOT past) AS current_mean, any_value(distance) AS distance
FROM numbers LEFT JOIN distances USING (name) GROUP BY name
"""
