"""A learned overheat classifier over the continuous sensor values."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.sources.tables import MEASURES


def overheat_pipeline(features: list[str] = MEASURES, seed: int = 42) -> Pipeline:
    """Impute missing measures with training means, then gradient-boosted trees."""
    filled = [f"{c}__f" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4,
                      stepSize=0.2, seed=seed),
    ])


def train_classifier(labelled: DataFrame, features: list[str] = MEASURES, seed: int = 42) -> PipelineModel:
    data = labelled.withColumn("label", F.col("overheat").cast("double"))
    return overheat_pipeline(features, seed).fit(data)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Adds ``p_overheat``, the model's probability of overheat."""
    scored = model.transform(readings)
    return scored.withColumn("p_overheat", vector_to_array("probability")[1])


def area_under_roc(scored: DataFrame) -> float:
    data = scored.withColumn("label", F.col("overheat").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_overheat", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(data))
