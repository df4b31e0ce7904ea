"""Turn a classifier's scores into probabilities that can be taken at their word."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.models.classifiers import positive_probability

CALIBRATED = "calibrated"


def calibrate(model: PipelineModel, held_back: DataFrame, label: str = "label") -> PipelineModel:
    """The model with one more stage, which adds the column ``calibrated``.

    The stage is the never-falling function of the model's probability that lies
    closest to the labels of ``held_back``, rows that the model was not trained on.
    Rows of one probability are averaged first, so only different ones are ordered.
    """
    scored = model.transform(held_back).select(positive_probability().alias("raw"), F.col(label).cast("double").alias("label"))
    points = scored.groupBy("raw").agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    fitted = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(points)
    return PipelineModel([*model.stages, fitted.setFeaturesCol("probability").setFeatureIndex(1).setPredictionCol(CALIBRATED)])
