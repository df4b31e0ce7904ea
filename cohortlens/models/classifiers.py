"""MLlib classifiers as whole pipelines, plus scoring and model tables.

Every ``fit_*`` returns a ``PipelineModel`` that starts from raw feature
columns, so a saved model carries its own preprocessing (feature assembly,
bucket cuts, label names) and scores new rows without extra code.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import null_if_nan
from cohortlens.models.features import bucketizer


def _assembler(features: Sequence[str], handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid=handle_invalid)


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    max_iter: int = 10,
    reg: float = 0.3,
    elastic_net: float = 0.8,
    family: str = "auto",
    standardize: bool = True,
    tolerance: float = 1e-6,
) -> PipelineModel:
    """Feature assembly and logistic regression fitted as one model."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=max_iter,
        regParam=reg,
        elasticNetParam=elastic_net,
        family=family,
        standardization=standardize,
        tol=tolerance,
        fitIntercept=True,
    )
    return Pipeline(stages=[_assembler(features), lr]).fit(train)


def fit_multiclass_logistic(
    kept: DataFrame,
    train: DataFrame,
    features: Sequence[str],
    outcome: str,
    max_iter: int = 100,
    reg: float = 0.01,
) -> PipelineModel:
    """Outcome names indexed by frequency over ``kept``, then a multinomial
    logistic regression fitted on ``train``.

    The model keeps the label names: it adds ``label`` from the outcome text
    and ``predicted_outcome`` from the predicted index.
    """
    indexer = StringIndexer(inputCol=outcome, outputCol="label", stringOrderType="frequencyDesc").fit(kept)
    assembler = _assembler(features)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial"
    )
    lr_model = lr.fit(assembler.transform(indexer.transform(train)))
    names = IndexToString(inputCol="prediction", outputCol="predicted_outcome", labels=indexer.labels)
    return PipelineModel(stages=[indexer, assembler, lr_model, names])


def fit_tree(
    train: DataFrame, features: Sequence[str], label: str = "label", max_depth: int = 5, max_bins: int = 32, seed: int = 1234
) -> PipelineModel:
    """Feature assembly and one gini classification tree."""
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol=label, maxDepth=max_depth, maxBins=max_bins, impurity="gini", seed=seed
    )
    return Pipeline(stages=[_assembler(features), tree]).fit(train)


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    num_trees: int = 20,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 1234,
    feature_subset: str = "sqrt",
) -> PipelineModel:
    """Feature assembly and a random forest of bootstrapped gini trees."""
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        featureSubsetStrategy=feature_subset,
        bootstrap=True,
        seed=seed,
    )
    return Pipeline(stages=[_assembler(features), forest]).fit(train)


def fit_naive_bayes(
    train: DataFrame,
    cuts: Mapping[str, Sequence[float]],
    label: str = "label",
    smoothing: float = 1.0,
) -> PipelineModel:
    """Quantile buckets (from fitted ``cuts``) and multinomial naive Bayes.

    The bucket indices 0..4 are the model inputs and are used as counts.  The
    cuts are passed in, so they may be fitted on all rows or on the training
    part only.
    """
    buckets = bucketizer(cuts)
    assembler = _assembler(buckets.getOutputCols())
    nb = NaiveBayes(featuresCol="features", labelCol=label, modelType="multinomial", smoothing=smoothing)
    nb_model = nb.fit(assembler.transform(buckets.transform(train)))
    return PipelineModel(stages=[buckets, assembler, nb_model])


def save_model(model: PipelineModel, path: str) -> None:
    """Write a whole pipeline model, replacing earlier output."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline model written by :func:`save_model`."""
    return PipelineModel.load(path)


def positive_probability(probability: str = "probability", index: int = 1) -> Column:
    """Probability of class ``index`` from an MLlib probability vector."""
    return vector_to_array(F.col(probability))[index]


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Apply a model: the kept columns, ``prediction`` and ``probability`` as ``array<double>``."""
    scored = model.transform(df)
    return scored.select(*keep, "prediction", vector_to_array(F.col("probability")).alias("probability"))


def logistic_coefficients(model: PipelineModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """The binary logistic model as a table ``term, coefficient`` on the original feature scale.

    The table has one row per feature plus the intercept, so it is bounded
    by the feature count.
    """
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def multiclass_coefficients(
    model: PipelineModel, features: Sequence[str], spark: SparkSession, outcome_name: str = "target"
) -> DataFrame:
    """The multinomial model as ``label, <outcome>, term, coefficient``, one row per class and term."""
    indexer, lr = model.stages[0], model.stages[2]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    rows = []
    for k, name in enumerate(indexer.labels):
        rows.append((float(k), name, "intercept", float(intercepts[k])))
        rows += [(float(k), name, f, float(matrix[k][j])) for j, f in enumerate(features)]
    return spark.createDataFrame(rows, f"label double, {outcome_name} string, term string, coefficient double")


def score_from_table(df: DataFrame, coefficients: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Score rows from a published ``term, coefficient`` table, without MLlib.

    ``z = intercept + sum(coefficient * feature)``, ``probability = 1 / (1 + exp(-z))``,
    ``prediction = 1.0`` when the probability exceeds 0.5.  A null or NaN
    feature gives null ``z``, probability and prediction.  The table is read
    once on the driver; it is bounded by the feature list it is checked
    against, and the scoring itself is a plain column expression.
    """
    table = {r["term"]: float(r["coefficient"]) for r in coefficients.collect()}
    unknown = set(table) - set(features) - {"intercept"}
    if unknown or len(table) > len(features) + 1:
        raise ValueError(f"coefficient table has terms outside the feature list: {sorted(unknown)}")
    z = F.lit(table.get("intercept", 0.0))
    for f in features:
        z = z + F.lit(table.get(f, 0.0)) * null_if_nan(f)
    z_col = F.when(z.isNotNull(), z)
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-z_col))
    prediction = F.when(probability.isNull(), F.lit(None).cast(T.DoubleType())).when(probability > 0.5, 1.0).otherwise(0.0)
    return df.select(*keep, z_col.alias("z"), probability.alias("probability"), prediction.alias("prediction"))


def naive_bayes_parameters(bucketed_train: DataFrame, bucket_cols: Mapping[str, str], label: str = "label", smoothing: float = 1.0, classes: int = 2) -> DataFrame:
    """Multinomial naive Bayes in closed form, per class and feature.

    With ``n_c`` rows in class c, ``N`` in all, ``K`` ``classes`` (present or not), ``d`` features
    and ``s_cj`` the sum of feature j over class c::

        log_prior      = ln((n_c + a) / (N + K a))
        log_likelihood = ln((s_cj + a) / (sum_j s_cj + d a))

    One grouped aggregation by label computes every sum; the closing window
    runs over the handful of class rows.
    """
    names = list(bucket_cols)
    sums = bucketed_train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(F.col(bucket_cols[n])).alias(f"s{i}") for i, n in enumerate(names)]
    )
    everything = Window.partitionBy()
    a = F.lit(float(smoothing))
    d = F.lit(float(len(names)))
    total = sum((F.col(f"s{i}") for i in range(len(names))), F.lit(0.0))
    with_prior = sums.select(
        label,
        *[F.col(f"s{i}").cast(T.DoubleType()).alias(f"s{i}") for i in range(len(names))],
        (F.log(F.col("n_c") + a) - F.log(F.sum("n_c").over(everything) + classes * a)).alias(
            "log_prior"
        ),
    )
    per_feature = F.array(
        *[
            F.struct(
                F.lit(n).alias("feature"),
                (F.log(F.col(f"s{i}") + a) - F.log(total + d * a)).alias("log_likelihood"),
            )
            for i, n in enumerate(names)
        ]
    )
    return with_prior.select(F.col(label).alias("label"), "log_prior", F.inline(per_feature)).select(
        "label", "feature", "log_prior", "log_likelihood"
    )


def logistic_objective(df: DataFrame, coefficients: Mapping[str, float], features: Sequence[str], reg: float, elastic_net: float, label: str = "label") -> float:
    """Mean log loss plus the elastic-net penalty on standardized coefficients.

    Used to check how close a fitted model is to the optimum; the penalty
    uses ``w_j * std_j`` as MLlib's standardized fit does.
    """
    z = F.lit(coefficients["intercept"])
    for f in features:
        z = z + F.lit(coefficients[f]) * F.col(f)
    loss = F.when(F.col(label) > 0.5, F.log1p(F.exp(-z))).otherwise(F.log1p(F.exp(z)))
    row = df.agg(F.avg(loss).alias("loss"), *[F.stddev_samp(f).alias(f"sd_{f}") for f in features]).head()
    penalty = 0.0
    for f in features:
        w = coefficients[f] * (row[f"sd_{f}"] or 0.0)
        penalty += elastic_net * abs(w) + (1 - elastic_net) / 2 * w * w
    return float(row["loss"]) + reg * penalty if not math.isnan(row["loss"]) else float("nan")
