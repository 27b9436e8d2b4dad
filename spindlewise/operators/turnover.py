"""Machines that report in a period, join or drop out, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}
#: Sketches hold up to 2**ENTRIES machines exactly; beyond, counts are off by about 1 percent.
ENTRIES = 14


def daily_machines(readings: DataFrame) -> DataFrame:
    """A mergeable sketch of the machines of each day."""
    return readings.groupBy(F.to_date("ts").alias("day")).agg(F.theta_sketch_agg("machine_id", ENTRIES).alias("machines"))


def fleet_turnover(days: DataFrame) -> DataFrame:
    """For each day, week and month: its machines, those that joined since the period before, and those gone.

    ``days`` are the sketches of :func:`daily_machines`. A period before without readings is empty.
    """
    starts = F.array(*[F.struct(F.lit(name).alias("period"), F.to_date(F.date_trunc(unit, "day")).alias("starts_on")) for name, unit in PERIODS.items()])
    now = days.select("machines", F.inline(starts)).groupBy("period", "starts_on").agg(F.theta_union_agg("machines", ENTRIES).alias("now"))
    after = F.when(F.col("period") == "day", F.date_add("starts_on", 1)).when(F.col("period") == "week", F.date_add("starts_on", 7)).otherwise(
        F.to_date(F.add_months("starts_on", 1)))
    before = now.select("period", after.alias("starts_on"), F.col("now").alias("before"))
    count = F.theta_sketch_estimate
    return now.join(before, ["period", "starts_on"], "left").select(
        "period", "starts_on", count("now").alias("machines"),
        F.coalesce(count(F.theta_difference("now", "before")), count("now")).alias("joined"),
        F.coalesce(count(F.theta_difference("before", "now")), F.lit(0).cast("long")).alias("gone"))
