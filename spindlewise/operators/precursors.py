"""How sensors depart from a machine's usual level in the hours before it overheats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.functions.time import MICROS_PER_HOUR, day_bucket, epoch_micros


def signals_before(readings: DataFrame, episodes: DataFrame, measures: list[str], hours: int = 24) -> DataFrame:
    """Mean standard score of each measure by whole hours before an episode ``started``.

    Scores are taken against the mean and sample deviation of all the machine's
    readings; a measure that never varies on a machine has none there. A reading
    counts once for each episode it precedes. The machine's usual levels travel
    with its episodes, which are far fewer than its readings.
    """
    finite = F.abs("value") < float("inf")  # neither NULL nor NaN
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("sensor"), F.col(m).alias("value")) for m in measures]))
    levels = readings.select("machine_id", values).filter(finite).groupBy("machine_id", "sensor").agg(
        F.avg("value").alias("level"), F.stddev_samp("value").alias("spread"), (F.min("value") < F.max("value")).alias("varies"))
    by_machine = levels.filter("varies").groupBy("machine_id").pivot("sensor", measures).agg(
        F.first("level").alias("_level"), F.first("spread").alias("_spread"))

    first_day = day_bucket(F.col("started") - F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(0), F.lit(0)))
    ahead = episodes.select("machine_id", "started").join(by_machine, "machine_id").withColumn(
        "_day", F.explode(F.sequence(first_day, day_bucket("started"))))
    hour = F.ceil((epoch_micros("started") - epoch_micros("ts")) / MICROS_PER_HOUR).cast("int")
    before = readings.withColumn("_day", day_bucket("ts")).join(ahead, ["machine_id", "_day"]).withColumn(
        "hours_before", hour).filter(F.col("hours_before").between(1, hours))
    compared = F.inline(F.array(*[F.struct(F.lit(m).alias("sensor"), F.col(m).alias("value"), F.col(f"{m}__level").alias("level"),
                                           F.col(f"{m}__spread").alias("spread")) for m in measures]))
    score = (F.col("value") - F.col("level")) / F.col("spread")
    return before.select("hours_before", compared).filter(finite & F.col("spread").isNotNull()).groupBy("sensor", "hours_before").agg(
        F.count("value").alias("readings"), F.avg(score).alias("mean_score"))
