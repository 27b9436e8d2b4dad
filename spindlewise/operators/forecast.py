"""Forecast of overheating at least an hour ahead, from a machine's past readings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import hour_bucket

SENSORS = ["spindle_temp", "vibration_rms", "coolant_flow", "power_kw"]
#: Hours before a case over which the sensors are averaged.
SPANS = (6, 24, 168)
FEATURES = [f"{s}_{h}h{kind}" for s in SENSORS for h in SPANS for kind in ("", "_missing")]


def with_history(cases: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the mean of each sensor over the hours before each case (``machine_id``, ``ts``).

    Readings count by whole hours that ended at least an hour before the case.
    They are summed per machine and hour first, so the windows hold at most one
    row for each hour of the calendar, however busy the machine.
    """
    hourly = readings.groupBy("machine_id", hour_bucket("ts").alias("hour")).agg(*[
        x for s in SENSORS for x in (F.sum(s).alias(f"{s}_sum"), F.count(s).alias(f"{s}_n"))])
    cases = cases.withColumn("hour", hour_bucket("ts") - 2)
    asked = cases.select("machine_id", "hour").distinct().withColumn("asked", F.lit(True))
    rows = hourly.join(asked, ["machine_id", "hour"], "full")
    means = []
    for hours in SPANS:
        span = Window.partitionBy("machine_id").orderBy("hour").rangeBetween(1 - hours, 0)
        for s in SENSORS:
            n = F.sum(f"{s}_n").over(span)
            means.append(F.when(n > 0, F.sum(f"{s}_sum").over(span) / n).alias(f"{s}_{hours}h"))
    history = rows.select("machine_id", "hour", "asked", *means).filter("asked").drop("asked")
    joined = cases.join(history, ["machine_id", "hour"]).drop("hour")
    names = [f"{s}_{h}h" for s in SENSORS for h in SPANS]
    return joined.withColumns({f"{n}_missing": F.col(n).isNull().cast("double") for n in names}).fillna(0.0, names)


def train_forecast(cases: DataFrame) -> PipelineModel:
    """Logistic regression of ``overheat`` on the features of :func:`with_history`."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="overheat", regParam=0.01),
    ]).fit(cases)


def forecast(model: PipelineModel, cases: DataFrame) -> DataFrame:
    """``machine_id``, ``ts`` and ``p_overheat`` of each case."""
    return model.transform(cases).select(
        "machine_id", "ts", F.round(vector_to_array("probability")[1], 6).alias("p_overheat"))
