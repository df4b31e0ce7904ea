"""Graduation model presets: features, split, the four classifiers and their tables.

"The four features" are admission grade, age, first- and second-semester
grade, in that order.  The label is 1.0 only when the outcome is exactly
'Graduate'.  Rows with a null or NaN feature are left out.  Students are
split by a keyed hash of their number (80% train), so the split does not
depend on row order or partitioning and all records of a student share a part.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import keyed_split_bucket, keyed_split_part
from cohortlens.models import classifiers as clf
from cohortlens.models import features as feat
from cohortlens.models.calibration import calibrate
from cohortlens.operators.metrics import classification_metrics
from cohortlens.operators.records import complete_condition, latest_records
from cohortlens.plans.concurrency import run_concurrently
from cohortlens.plans.reports import MODEL_FEATURES, OUTCOME

FEATURES = MODEL_FEATURES
KEEP = ["student_id", "submitted_at"]
MULTICLASS_FEATURES = ["age", "admission_grade"]

# Model settings of the four classifiers.
LOGISTIC = dict(max_iter=10, reg=0.3, elastic_net=0.8)
MULTICLASS_LOGISTIC = dict(max_iter=100, reg=0.01)
TREE = dict(max_depth=5, max_bins=32, seed=1234)
FOREST = dict(num_trees=20, max_depth=5, max_bins=32, seed=1234, feature_subset="sqrt")
NAIVE_BAYES_SMOOTHING = 1.0
BUCKET_RELATIVE_ERROR = 0.001
# Regularizations that tuning compares, and the folds it parts the training students into.
CANDIDATE_REGULARIZATIONS, FOLDS = [0.3, 0.1, 0.03, 0.01], 3

BACKTEST_SCHEMA = (
    "cohort_year int, train_rows bigint, test_rows bigint, baseline_accuracy double, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double"
)


def graduation_frame(enrolments: DataFrame) -> DataFrame:
    """Complete rows with the four features as doubles, ``label`` and ``part``."""
    return feat.labelled_frame(enrolments, FEATURES, OUTCOME, keep=KEEP)


def index_labels(enrolments: DataFrame) -> DataFrame:
    """Class index of each stored outcome value by descending frequency."""
    return feat.label_index(enrolments, OUTCOME)


def assembled_features(enrolments: DataFrame) -> DataFrame:
    """Each complete row's four features as one ordered array, with its label."""
    frame = graduation_frame(enrolments)
    return frame.select(*KEEP, feat.feature_array(FEATURES).alias("features"), "label")


def quantile_bucket_table(enrolments: DataFrame) -> DataFrame:
    """Approximate equal-frequency buckets (at most five) of each feature over all rows."""
    cuts = feat.quantile_cuts(enrolments, FEATURES, relative_error=BUCKET_RELATIVE_ERROR)
    return feat.bucket_table(enrolments, cuts)


def fit_binary_logistic(frame: DataFrame) -> PipelineModel:
    return clf.fit_logistic(feat.train_part(frame), FEATURES, **LOGISTIC)


def logistic_binary_coefficients(enrolments: DataFrame) -> DataFrame:
    """Elastic-net logistic regression coefficients on the original feature scale."""
    model = fit_binary_logistic(graduation_frame(enrolments))
    return clf.logistic_coefficients(model, FEATURES, enrolments.sparkSession)


def multiclass_frame(enrolments: DataFrame) -> DataFrame:
    """Rows with age, admission grade and outcome present, with the keyed part."""
    kept = enrolments.where(complete_condition(enrolments, MULTICLASS_FEATURES + [OUTCOME]))
    return kept.select(
        *KEEP,
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in MULTICLASS_FEATURES],
        OUTCOME,
        keyed_split_part("student_id").alias("part"),
    )


def fit_multiclass(frame: DataFrame) -> PipelineModel:
    return clf.fit_multiclass_logistic(frame, feat.train_part(frame), MULTICLASS_FEATURES, OUTCOME, **MULTICLASS_LOGISTIC)


def logistic_multiclass_coefficients(enrolments: DataFrame) -> DataFrame:
    """Multinomial coefficients per outcome class and term, on the original scale."""
    model = fit_multiclass(multiclass_frame(enrolments))
    return clf.multiclass_coefficients(model, MULTICLASS_FEATURES, enrolments.sparkSession, OUTCOME)


def exact_cuts(frame: DataFrame) -> dict[str, list[float]]:
    """Exact quintile cuts of the four features over all complete rows."""
    return feat.quantile_cuts(frame, FEATURES, relative_error=0.0)


def naive_bayes_closed_form(enrolments: DataFrame) -> DataFrame:
    """Naive Bayes log priors and log likelihoods per class and feature, from exact bucket cuts."""
    frame = graduation_frame(enrolments)
    buckets = feat.bucketizer(exact_cuts(frame))
    bucketed = buckets.transform(feat.train_part(frame))
    cols = dict(zip(buckets.getInputCols(), buckets.getOutputCols()))
    return clf.naive_bayes_parameters(bucketed, cols, smoothing=NAIVE_BAYES_SMOOTHING)


def naive_bayes_batch_score(enrolments: DataFrame) -> DataFrame:
    """Test rows scored by naive Bayes on exact buckets: label, prediction, class probabilities."""
    frame = graduation_frame(enrolments)
    model = clf.fit_naive_bayes(feat.train_part(frame), exact_cuts(frame), smoothing=NAIVE_BAYES_SMOOTHING)
    return clf.score(model, feat.test_part(frame), KEEP + ["label"]).select(
        *KEEP, "label", "prediction", "probability"
    )


def assembled_model_scores(enrolments: DataFrame) -> DataFrame:
    """Test rows scored by the logistic pipeline fitted on raw training rows."""
    frame = graduation_frame(enrolments)
    model = fit_binary_logistic(frame)
    scored = model.transform(feat.test_part(frame))
    return scored.select(*KEEP, "label", clf.positive_probability().alias("probability"), "prediction")


def fit_named(name: str, frame: DataFrame) -> PipelineModel:
    """Fit one of the four graduation classifiers on the training part."""
    train = feat.train_part(frame)
    if name == "logistic_regression":
        return clf.fit_logistic(train, FEATURES, **LOGISTIC)
    if name == "decision_tree":
        return clf.fit_tree(train, FEATURES, **TREE)
    if name == "random_forest":
        return clf.fit_forest(train, FEATURES, **FOREST)
    if name == "naive_bayes":
        cuts = feat.quantile_cuts(frame, FEATURES, relative_error=BUCKET_RELATIVE_ERROR)
        return clf.fit_naive_bayes(train, cuts, smoothing=NAIVE_BAYES_SMOOTHING)
    raise ValueError(f"unknown model {name!r}")


MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "naive_bayes"]


def held_out_metrics(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """test_rows and the four metrics of a model on the test part."""
    scored = model.transform(feat.test_part(frame))
    return classification_metrics(scored).withColumnRenamed("rows", "test_rows")


def compare_models_on_latest_records(enrolments: DataFrame) -> DataFrame:
    """The four classifiers compared on each student's latest record only.

    With one record per student, an earlier record cannot train a model that
    is then tested on its correction.
    """
    return compare_models(latest_records(enrolments, "student_id", "submitted_at", columns=[*KEEP, *FEATURES, OUTCOME]))


def compare_models(enrolments: DataFrame) -> DataFrame:
    """The four classifiers on the same split and features, one metrics row each.

    The complete-feature frame is persisted once because every model reads
    it for fitting and scoring.
    """
    spark = enrolments.sparkSession
    frame = graduation_frame(enrolments).persist()

    def evaluate(name: str) -> tuple:
        m = held_out_metrics(fit_named(name, frame), frame).head()
        return (name, m["test_rows"], m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"])

    try:
        frame.count()
        rows = run_concurrently([lambda n=n: evaluate(n) for n in MODEL_NAMES])
    finally:
        frame.unpersist()
    return spark.createDataFrame(
        rows,
        "model string, test_rows bigint, accuracy double, weighted_precision double, "
        "weighted_recall double, weighted_f1 double",
    )


def cohort_backtest(enrolments: DataFrame) -> DataFrame:
    """Each cohort year predicted by a random forest trained on all earlier years.

    ``baseline_accuracy`` is what predicting the training rows' commoner label
    (0.0 on a tie) would reach.  The first year has nothing to learn from and
    no row.  The driver sees one count per year and label.
    """
    spark = enrolments.sparkSession
    frame = feat.in_even_parts(feat.labelled_frame(enrolments, FEATURES, OUTCOME, keep=["cohort_year"]).drop("part")).persist()

    def evaluate(year: int) -> tuple:
        train, test = F.col("cohort_year") < year, F.col("cohort_year") == year
        model = clf.fit_forest(frame.where(train), FEATURES, **FOREST)
        m = classification_metrics(model.transform(frame.where(test))).head()
        before = [sum(n for (y, x), n in counts.items() if y < year and x == label) for label in (0.0, 1.0)]
        common = counts.get((year, 1.0 if before[1] > before[0] else 0.0), 0)
        return (year, sum(before), m["rows"], common / m["rows"], m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"])

    try:
        grouped = frame.where("cohort_year is not null").groupBy("cohort_year", "label").count().collect()
        counts = {(r["cohort_year"], r["label"]): r["count"] for r in grouped}
        years = sorted({year for year, _ in counts})
        rows = run_concurrently([lambda y=y: evaluate(y) for y in years[1:]])
    finally:
        frame.unpersist()
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


def tuning_frame(enrolments: DataFrame) -> DataFrame:
    """The graduation frame with each student's ``fold``."""
    return graduation_frame(enrolments).withColumn("fold", keyed_split_bucket("student_id") % FOLDS).drop(*KEEP)


def fit_converged_logistic(train: DataFrame, reg: float) -> PipelineModel:
    """The graduation logistic regression with another regularization, fitted to the minimum."""
    return clf.fit_logistic(train, FEATURES, max_iter=1000, reg=reg, elastic_net=LOGISTIC["elastic_net"], tolerance=1e-10)


def cross_validated_accuracies(frame: DataFrame) -> dict[float, float]:
    """Mean accuracy of each candidate regularization over the folds of the training part."""
    train = feat.train_part(frame)

    def evaluate(reg: float, fold: int) -> float:
        model = fit_converged_logistic(train.where(F.col("fold") != fold), reg)
        return classification_metrics(model.transform(train.where(F.col("fold") == fold))).head()["accuracy"]

    tasks = [(reg, fold) for reg in CANDIDATE_REGULARIZATIONS for fold in range(FOLDS)]
    found = run_concurrently([lambda t=t: evaluate(*t) for t in tasks])
    return {reg: sum(found[i * FOLDS : (i + 1) * FOLDS]) / FOLDS for i, reg in enumerate(CANDIDATE_REGULARIZATIONS)}


# Students below the first mark of their split number train a calibrated model, those below the second calibrate it.
TRAIN_BELOW, CALIBRATE_BELOW = 60, 80


def fit_calibrated_logistic(frame: DataFrame) -> PipelineModel:
    """The graduation logistic regression and its calibration, fitted on different students of the training part."""
    use = keyed_split_bucket("student_id")
    model = clf.fit_logistic(frame.where(use < TRAIN_BELOW), FEATURES, **LOGISTIC)
    return calibrate(model, frame.where((use >= TRAIN_BELOW) & (use < CALIBRATE_BELOW)))


GROUPS = ["gender", "marital_status", "nationality", "displaced", "special_needs", "scholarship"]
FAIRNESS_SCHEMA = (
    "column string, value int, test_rows bigint, graduates bigint, predicted_graduates bigint, accuracy double, missed_share double, false_share double"
)


def prediction_fairness(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """How often a graduation model errs within each group of students; a missing code is a group too."""
    scored = model.transform(feat.test_part(frame)).select("label", "prediction", F.posexplode(F.array(*GROUPS)).alias("place", "value"))
    graduate, predicted = F.col("label") == 1, F.col("prediction") == 1
    counted = scored.groupBy("place", "value").agg(
        F.count("*").alias("test_rows"),
        F.count_if(graduate).alias("graduates"),
        F.count_if(predicted).alias("predicted_graduates"),
        F.count_if(graduate & ~predicted).alias("missed"),
        F.count_if(~graduate & predicted).alias("falsely"),
    )
    return counted.select(
        F.get(F.array(*map(F.lit, GROUPS)), F.col("place")).alias("column"), "value", "test_rows", "graduates", "predicted_graduates",
        (1 - (F.col("missed") + F.col("falsely")) / F.col("test_rows")).alias("accuracy"),
        F.try_divide("missed", "graduates").alias("missed_share"),
        F.try_divide("falsely", F.col("test_rows") - F.col("graduates")).alias("false_share"),
    )


# --- Reference SQL (DuckDB, over a view named enrolments) --------------------------------------

_COMPLETE_SQL = (
    "admission_grade IS NOT NULL AND NOT isnan(admission_grade) AND age IS NOT NULL "
    "AND sem1_grade IS NOT NULL AND NOT isnan(sem1_grade) AND sem2_grade IS NOT NULL AND NOT isnan(sem2_grade)"
)
_PART_SQL = (
    "CASE WHEN CAST(('0x' || substr(md5('1234:' || CAST(student_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80 "
    "THEN 'test' ELSE 'train' END"
)

INDEX_LABELS_SQL = """
SELECT target, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, target ASC) - 1 AS DOUBLE) AS label
FROM enrolments WHERE target IS NOT NULL GROUP BY target
"""

ASSEMBLED_FEATURES_SQL = f"""
SELECT student_id, submitted_at,
       [CAST(admission_grade AS DOUBLE), CAST(age AS DOUBLE), CAST(sem1_grade AS DOUBLE), CAST(sem2_grade AS DOUBLE)]
         AS features,
       CASE WHEN target = 'Graduate' THEN 1.0 ELSE 0.0 END AS label
FROM enrolments WHERE {_COMPLETE_SQL}
"""

_NB_FEATURE_UNION = " UNION ALL ".join(f"SELECT '{f}' AS feature, {f} AS v FROM c" for f in FEATURES)
_NB_BUCKETS = ",\n         ".join(
    f"(SELECT count(*) FROM cuts WHERE cuts.feature = '{f}' AND cuts.cut <= c.{f}) AS b{j}" for j, f in enumerate(FEATURES)
)
_NB_PREFIX = f"""
WITH c AS (
  SELECT student_id, submitted_at,
         CAST(admission_grade AS DOUBLE) AS admission_grade, CAST(age AS DOUBLE) AS age,
         CAST(sem1_grade AS DOUBLE) AS sem1_grade, CAST(sem2_grade AS DOUBLE) AS sem2_grade,
         CASE WHEN target = 'Graduate' THEN 1.0 ELSE 0.0 END AS label,
         {_PART_SQL} AS part
  FROM enrolments WHERE {_COMPLETE_SQL}
), long AS ({_NB_FEATURE_UNION}),
cnt AS (SELECT feature, v, count(*) AS k FROM long GROUP BY feature, v),
cum AS (
  SELECT feature, v, sum(k) OVER (PARTITION BY feature ORDER BY v) AS cum, sum(k) OVER (PARTITION BY feature) AS n
  FROM cnt
), ps(p) AS (VALUES (0.2), (0.4), (0.6), (0.8)),
cuts AS (
  SELECT DISTINCT feature, cut FROM (
    SELECT feature, p, min(v) FILTER (WHERE CAST(cum AS DOUBLE) >= CAST(p AS DOUBLE) * CAST(n AS DOUBLE)) AS cut
    FROM cum, ps GROUP BY feature, p)
), bucketed AS (
  SELECT student_id, submitted_at, label, part,
         {_NB_BUCKETS}
  FROM c
), s AS (
  SELECT label, count(*) AS n_c, {", ".join(f"CAST(sum(b{j}) AS DOUBLE) AS s{j}" for j in range(len(FEATURES)))}
  FROM bucketed WHERE part = 'train' GROUP BY label
), t AS (
  SELECT *, ln((n_c + 1.0) / (sum(n_c) OVER () + 2)) AS log_prior,
         {" + ".join(f"s{j}" for j in range(len(FEATURES)))} AS s_all
  FROM s
), params AS (
  {" UNION ALL ".join(f"SELECT label, '{f}' AS feature, {j} AS j, log_prior, ln((s{j} + 1.0) / (s_all + {float(len(FEATURES))})) AS log_likelihood FROM t" for j, f in enumerate(FEATURES))}
)"""

NAIVE_BAYES_CLOSED_FORM_SQL = _NB_PREFIX + "\nSELECT label, feature, log_prior, log_likelihood FROM params\n"

_NB_PARAMS_ROW = ",\n         ".join(
    [f"max(log_prior) FILTER (WHERE label = {k}.0) AS pr{k}" for k in (0, 1)]
    + [f"max(log_likelihood) FILTER (WHERE label = {k}.0 AND j = {j}) AS l{k}{j}" for k in (0, 1) for j in range(len(FEATURES))]
)


def _nb_score_sql(k: int) -> str:
    terms = " + ".join(f"(SELECT l{k}{j} FROM pv) * b{j}" for j in range(len(FEATURES)))
    return f"(SELECT pr{k} FROM pv) + {terms}"


NAIVE_BAYES_BATCH_SCORE_SQL = (
    _NB_PREFIX
    + f""", pv AS (
  SELECT {_NB_PARAMS_ROW}
  FROM params
), w AS (
  SELECT student_id, submitted_at, label, {_nb_score_sql(0)} AS s0, {_nb_score_sql(1)} AS s1
  FROM bucketed WHERE part = 'test'
)
SELECT student_id, submitted_at, label,
       CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction,
       [1.0 / (1.0 + exp(s1 - s0)), 1.0 / (1.0 + exp(s0 - s1))] AS probability
FROM w
"""
)

# The save-and-reload check passes when every test row with complete features
# is scored and none differs between the fitted and the reloaded model.
SAVE_LOAD_CHECK_SQL = f"""
SELECT count(*) AS test_rows, CAST(0 AS BIGINT) AS differing_rows, true AS reloaded
FROM enrolments WHERE {_COMPLETE_SQL} AND {_PART_SQL} = 'test'
"""
