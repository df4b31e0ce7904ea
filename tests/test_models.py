"""Features, metrics and models: small exact cases, closed forms and invariants."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cohortlens.functions.columns import keyed_split_part
from cohortlens.models import classifiers as clf
from cohortlens.models import features as feat
from cohortlens.operators.metrics import classification_metrics
from cohortlens.plans import catalog, modeling, reports
from tests.helpers import duckdb_over


@pytest.fixture(scope="module")
def frame(spark, sf_dir):
    f = modeling.graduation_frame(catalog.enrolments(spark, sf_dir)).persist()
    yield f
    f.unpersist()


def test_label_index_orders_by_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "target string")
    got = [(r["target"], r["label"]) for r in feat.label_index(df, "target").orderBy("label").collect()]
    assert got == [("c", 0.0), ("a", 1.0), ("b", 2.0)]


def test_long_partitions_are_dealt_evenly(spark):
    sizes = lambda df: [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    n = spark.sparkContext.defaultParallelism
    long = spark.range(0, 1000 * n, 1, 1)
    assert sizes(long) == [1000 * n]
    dealt = sizes(feat.in_even_parts(long, 500))
    assert sum(dealt) == 1000 * n and max(dealt) < 600
    assert sizes(feat.in_even_parts(long, 1000 * n)) == [1000 * n]


def test_label_index_equals_string_indexer(spark, odd_dir):
    from pyspark.ml.feature import StringIndexer

    e = catalog.enrolments(spark, odd_dir).where(F.col("target").isNotNull())
    labels = StringIndexer(inputCol="target", outputCol="l", stringOrderType="frequencyDesc").fit(e).labels
    got = [r["target"] for r in feat.label_index(e, "target").orderBy("label").collect()]
    assert got == list(labels)


def test_exact_cuts_merge_ties(spark):
    df = spark.createDataFrame([(0.0,)] * 70 + [(float(v),) for v in range(70, 100)], "x double")
    cuts = feat.quantile_cuts(df, ["x"], relative_error=0.0)
    assert feat.bucket_splits(cuts["x"]) == [float("-inf"), 0.0, 79.0, float("inf")]
    buckets = feat.bucketizer(cuts).transform(df).groupBy("x_bucket").count().collect()
    assert {r["x_bucket"]: r["count"] for r in buckets} == {1.0: 79, 2.0: 21}


def test_exact_cuts_equal_brute_force(spark, odd_dir):
    e = catalog.enrolments(spark, odd_dir)
    cuts = feat.quantile_cuts(e, modeling.FEATURES, relative_error=0.0)
    pdf = e.select(*modeling.FEATURES).toPandas()
    for c in modeling.FEATURES:
        v = np.sort(pdf[c].astype(float).dropna().to_numpy())
        n = len(v)
        want = sorted({float(v[np.searchsorted(np.arange(1, n + 1), p * n)]) for p in feat.BUCKET_PROBABILITIES_5})
        assert cuts[c] == want


def test_approximate_cuts_within_rank_error(spark, sf_dir):
    e = catalog.enrolments(spark, sf_dir)
    table = catalog.quantile_bucket_table(spark, sf_dir).collect()
    pdf = e.select(*modeling.FEATURES).toPandas()
    for c in modeling.FEATURES:
        rows = sorted([r for r in table if r["feature"] == c], key=lambda r: r["bucket"])
        assert rows[0]["lower"] == float("-inf") and rows[-1]["upper"] == float("inf")
        assert all(a["upper"] == b["lower"] for a, b in zip(rows, rows[1:]))
        assert len(rows) <= 5
        v = np.sort(pdf[c].astype(float).dropna().to_numpy())
        n = len(v)
        for r in rows[1:]:
            cut = r["lower"]
            lo, hi = (v < cut).sum(), (v <= cut).sum()
            assert any(lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1 for p in feat.BUCKET_PROBABILITIES_5)


def test_keyed_split_ignores_partitioning(spark, sf_dir):
    e = catalog.enrolments(spark, sf_dir).select("student_id")
    a = e.select("student_id", keyed_split_part("student_id").alias("p"))
    b = e.repartition(13).select("student_id", keyed_split_part("student_id").alias("p"))
    assert a.exceptAll(b).count() == 0
    per_student = a.groupBy("student_id").agg(F.countDistinct("p").alias("k"))
    assert per_student.where("k > 1").count() == 0
    share = a.distinct().where("p = 'train'").count() / a.select("student_id").distinct().count()
    assert 0.77 < share < 0.83


def test_metrics_small_case_and_mllib(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    m = classification_metrics(df).head()
    assert m["rows"] == 6
    assert m["accuracy"] == pytest.approx(2 / 3)
    assert m["weighted_precision"] == pytest.approx(5 / 9)
    assert m["weighted_recall"] == pytest.approx(2 / 3)
    assert m["weighted_f1"] == pytest.approx(0.6)
    for metric, name in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall"), ("f1", "weighted_f1")]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
        assert m[name] == pytest.approx(ev.evaluate(df), abs=1e-12)


def test_naive_bayes_closed_form_equals_mllib(spark, frame):
    cuts = modeling.exact_cuts(frame)
    model = clf.fit_naive_bayes(feat.train_part(frame), cuts)
    nb = model.stages[-1]
    pi, theta = nb.pi.toArray(), nb.theta.toArray()
    got = clf.naive_bayes_parameters(
        feat.bucketizer(cuts).transform(feat.train_part(frame)),
        {c: f"{c}_bucket" for c in modeling.FEATURES},
    ).collect()
    for r in got:
        k = int(r["label"])
        j = modeling.FEATURES.index(r["feature"])
        assert r["log_prior"] == pytest.approx(pi[k], abs=1e-12)
        assert r["log_likelihood"] == pytest.approx(theta[k][j], abs=1e-12)


def test_naive_bayes_scores_follow_closed_form(spark, sf_dir):
    e = catalog.enrolments(spark, sf_dir)
    params = modeling.naive_bayes_closed_form(e).collect()
    prior = {r["label"]: r["log_prior"] for r in params}
    like = {(r["label"], r["feature"]): r["log_likelihood"] for r in params}
    frame = modeling.graduation_frame(e)
    cuts = modeling.exact_cuts(frame)
    scored = modeling.naive_bayes_batch_score(e).toPandas()
    test = feat.bucketizer(cuts).transform(feat.test_part(frame)).toPandas()
    assert len(scored) == len(test)
    x = test[[f"{c}_bucket" for c in modeling.FEATURES]].to_numpy()
    s = np.stack([prior[k] + sum(like[(k, c)] * x[:, j] for j, c in enumerate(modeling.FEATURES)) for k in (0.0, 1.0)], axis=1)
    p1 = 1 / (1 + np.exp(s[:, 0] - s[:, 1]))
    got = scored.sort_values(["student_id", "submitted_at"]).reset_index(drop=True)
    want = test.assign(p1=p1, pred=np.where(s[:, 1] > s[:, 0], 1.0, 0.0)).sort_values(["student_id", "submitted_at"]).reset_index(drop=True)
    assert np.allclose(got["probability"].map(lambda v: v[1]).to_numpy(), want["p1"].to_numpy(), atol=1e-9)
    assert (got["prediction"].to_numpy() == want["pred"].to_numpy()).all()
    assert np.allclose(got["probability"].map(sum).to_numpy(), 1.0)


def test_logistic_objective_near_optimum(spark, frame):
    train = feat.train_part(frame)
    fitted = {r["term"]: r["coefficient"] for r in clf.logistic_coefficients(modeling.fit_binary_logistic(frame), modeling.FEATURES, spark).collect()}
    long = clf.fit_logistic(train, modeling.FEATURES, max_iter=300, reg=0.3, elastic_net=0.8)
    best = {r["term"]: r["coefficient"] for r in clf.logistic_coefficients(long, modeling.FEATURES, spark).collect()}
    f_fit = clf.logistic_objective(train, fitted, modeling.FEATURES, 0.3, 0.8)
    f_best = clf.logistic_objective(train, best, modeling.FEATURES, 0.3, 0.8)
    assert f_fit <= f_best * 1.01


def test_portable_table_scores_like_the_model(spark, frame):
    model = modeling.fit_binary_logistic(frame)
    table = clf.logistic_coefficients(model, modeling.FEATURES, spark)
    test = feat.test_part(frame)
    by_model = model.transform(test).select("student_id", "submitted_at", clf.positive_probability().alias("p"))
    by_table = clf.score_from_table(test, table, modeling.FEATURES, ["student_id", "submitted_at"])
    a = by_model.toPandas().sort_values(["student_id", "submitted_at", "p"]).reset_index(drop=True)
    b = by_table.toPandas().sort_values(["student_id", "submitted_at", "probability"]).reset_index(drop=True)
    assert np.allclose(a["p"], b["probability"], atol=1e-9)
    assert ((b["prediction"] == 1.0) == (b["z"] > 0)).all()


def test_assembled_pipeline_equals_separate_steps(spark, frame):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train, test = feat.train_part(frame), feat.test_part(frame)
    pipe = modeling.fit_binary_logistic(frame)
    va = VectorAssembler(inputCols=modeling.FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(va.transform(train))
    a = pipe.transform(test).select("student_id", "submitted_at", clf.positive_probability().alias("p")).toPandas()
    b = lr.transform(va.transform(test)).select("student_id", "submitted_at", clf.positive_probability().alias("p")).toPandas()
    a = a.sort_values(["student_id", "submitted_at", "p"]).reset_index(drop=True)
    b = b.sort_values(["student_id", "submitted_at", "p"]).reset_index(drop=True)
    assert np.allclose(a["p"], b["p"], atol=1e-12)


def test_trees_respect_presets_and_probabilities_sum_to_one(spark, frame):
    tree = modeling.fit_named("decision_tree", frame)
    assert tree.stages[-1].depth <= 5
    forest = modeling.fit_named("random_forest", frame)
    assert forest.stages[-1].getNumTrees == 20
    assert all(t.depth <= 5 for t in forest.stages[-1].trees)
    scored = clf.score(forest, feat.test_part(frame), ["label"])
    sums = scored.select(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b).alias("s")).toPandas()["s"]
    assert np.allclose(sums, 1.0)


def test_model_comparison_laws(spark, sf_dir, frame):
    rows = catalog.compare_models(spark, sf_dir).collect()
    assert [r["model"] for r in rows] == modeling.MODEL_NAMES
    assert len({r["test_rows"] for r in rows}) == 1
    test = feat.test_part(frame)
    majority = max(test.where("label = 1.0").count(), test.where("label = 0.0").count()) / test.count()
    for r in rows:
        assert r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-12)
        assert r["accuracy"] >= majority - 0.01


def test_multiclass_job_beats_majority(spark, sf_dir, scratch):
    from cohortlens.plans import jobs

    frame = modeling.multiclass_frame(catalog.enrolments(spark, sf_dir))
    test = feat.test_part(frame)
    top = test.groupBy("target").count().orderBy(F.desc("count")).head()["count"] / test.count()
    m = jobs.multiclass_logistic_job(spark, f"{sf_dir}/enrolments.parquet", scratch).head()
    assert m["test_rows"] == test.count()
    assert m["accuracy"] >= top - 0.01
    coefs = modeling.logistic_multiclass_coefficients(catalog.enrolments(spark, sf_dir)).collect()
    labels = {r["label"] for r in coefs}
    assert labels == {float(i) for i in range(len(labels))}


def test_save_load_round_trip(spark, sf_dir, scratch):
    from cohortlens.plans import jobs

    r = jobs.model_save_load_check(spark, f"{sf_dir}/enrolments.parquet", scratch).head()
    assert r["reloaded"] is True and r["differing_rows"] == 0 and r["test_rows"] > 0


def test_score_current_students(spark, sf_dir, scratch):
    from cohortlens.plans import jobs

    got = jobs.score_current_students_job(
        spark, f"{sf_dir}/enrolments.parquet", f"{sf_dir}/current_students.parquet", scratch
    ).toPandas()
    current = spark.read.parquet(f"{sf_dir}/current_students.parquet").toPandas()
    assert len(got) == len(current) and got["student_id"].is_unique
    missing = current[modeling.FEATURES].isna().any(axis=1)
    by_id = got.set_index("student_id")
    assert by_id.loc[current.loc[missing, "student_id"], "probability"].isna().all()
    ok = by_id.loc[current.loc[~missing, "student_id"]]
    assert ok["probability"].between(0, 1).all()
    assert ((ok["prediction"] == 1.0) == (ok["probability"] > 0.5)).all()


def test_assembled_features_have_four_values(spark, odd_dir):
    rows = catalog.assembled_features(spark, odd_dir).toPandas()
    assert rows["features"].map(lambda v: len(v) == 4 and not any(x is None or math.isnan(x) for x in v)).all()


def test_keyed_split_sql_and_assembled_counts(spark, sf_dir):
    con = duckdb_over(sf_dir)
    want = con.sql(
        "SELECT count(*) AS n FROM enrolments WHERE admission_grade IS NOT NULL AND NOT isnan(admission_grade) "
        "AND age IS NOT NULL AND sem1_grade IS NOT NULL AND NOT isnan(sem1_grade) "
        "AND sem2_grade IS NOT NULL AND NOT isnan(sem2_grade)"
    ).df()
    assert catalog.assembled_features(spark, sf_dir).count() == int(want["n"][0])


def test_split_parts_keyed_and_random(spark, frame):
    train, test = feat.split_parts(frame, key="student_id")
    assert train.count() + test.count() == frame.count()
    assert train.select("student_id").intersect(test.select("student_id")).count() == 0
    r_train, r_test = feat.split_parts(frame)
    assert r_train.count() + r_test.count() == frame.count()


def _multinomial_objective(model, train, reg):
    indexer, assembler, lr = model.stages[0], model.stages[1], model.stages[2]
    d = assembler.transform(indexer.transform(train)).select("features", "label").toPandas()
    x = np.stack(d["features"].map(lambda v: v.toArray()).to_numpy())
    y = d["label"].to_numpy().astype(int)
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    loss = -(z[np.arange(len(y)), y] - np.log(np.exp(z).sum(axis=1))).mean()
    return loss + 0.5 * reg * ((w * x.std(axis=0, ddof=1)) ** 2).sum()


def test_multinomial_objective_near_optimum(spark, sf_dir):
    frame = modeling.multiclass_frame(catalog.enrolments(spark, sf_dir)).persist()
    try:
        train = feat.train_part(frame)
        preset = modeling.fit_multiclass(frame)
        longer = clf.fit_multiclass_logistic(frame, train, modeling.MULTICLASS_FEATURES, "target", max_iter=400, reg=0.01)
        assert _multinomial_objective(preset, train, 0.01) <= _multinomial_objective(longer, train, 0.01) * 1.01
    finally:
        frame.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (catalog.index_labels, modeling.INDEX_LABELS_SQL),
        (catalog.assembled_features, modeling.ASSEMBLED_FEATURES_SQL),
        (catalog.naive_bayes_closed_form, modeling.NAIVE_BAYES_CLOSED_FORM_SQL),
        (catalog.naive_bayes_batch_score, modeling.NAIVE_BAYES_BATCH_SCORE_SQL),
    ],
    ids=["index_labels", "assembled_features", "naive_bayes", "batch_score"],
)
def test_model_queries_match_reference_sql(spark, data_root, folder, query, sql):
    from tests.helpers import assert_frames_match

    base = f"{data_root}/{folder}"
    assert_frames_match(query(spark, base).toPandas(), duckdb_over(base).sql(sql).df(), rel=1e-9)


def test_model_comparison_on_latest_records(spark, odd_dir):
    rows = catalog.compare_models_on_latest_records(spark, odd_dir).collect()
    latest = reports.latest_student_records(catalog.enrolments(spark, odd_dir))
    students = modeling.graduation_frame(latest)
    test = feat.test_part(students)
    assert {r["test_rows"] for r in rows} == {test.count()}
    for r in rows:
        assert r["weighted_recall"] == pytest.approx(r["accuracy"], abs=1e-12)
