"""Reports for planning maintenance: open repairs, alarm quality, sensor drift and time to the next overheat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import MICROS_PER_HOUR, epoch_micros
from spindlewise.operators import bayes
from spindlewise.operators.features import STATE_COLUMNS, state_number
from spindlewise.operators.ranking import with_global_row_number
from spindlewise.operators.sequence import with_next_later

# The maintenance action that repairs each hidden cause.
REPAIRS = {"Replace Bearing": bayes.BEARING, "Clean Filter": bayes.FILTER}


def open_repairs(diagnosed: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Machines and causes with overheats since the last successful repair, most overheats first.

    ``diagnosed`` has one row per overheat, with its cause and that cause's
    repair. A cause that was never repaired successfully has all of them open.
    """
    cause = F.coalesce(*[F.when(F.col("action") == action, c) for action, c in REPAIRS.items()])
    repaired = work_orders.filter("success").withColumn("cause", cause).filter("cause IS NOT NULL").groupBy(
        "machine_id", "cause").agg(F.max("performed_at").alias("last_repair"))
    still = diagnosed.join(repaired, ["machine_id", "cause"], "left").filter("last_repair IS NULL OR ts > last_repair")
    found = still.groupBy("machine_id", "cause", "last_repair", "procedure", "procedure_name", "cost").agg(
        F.count(F.lit(1)).alias("overheats"), F.max("ts").alias("last_overheat"))
    return with_global_row_number(found, [F.desc("overheats"), F.asc("machine_id"), F.asc("cause")]).select(
        "machine_id", "cause", "overheats", "last_overheat", "last_repair", "procedure", "procedure_name", "cost", "rank")


def risk_thresholds(labelled_states: DataFrame, net: bayes.Network = bayes.EXPERT_NETWORK) -> DataFrame:
    """For each combination of sensor states, how often it overheated, and what an
    alarm from its risk score on would catch.

    There are at most 27 combinations, so after counting they fit in one array.
    """
    counts = labelled_states.groupBy(*STATE_COLUMNS).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("overheat").cast("long").alias("overheats"))
    scored = bayes.with_posteriors(counts, net).select(*STATE_COLUMNS, "p_overheat", "readings", "overheats")
    rows = scored.agg(F.collect_list(F.struct(*scored.columns)).alias("all")).select("all", F.inline("all"))

    def total(name: str, of: Column) -> Column:
        return F.aggregate(of, F.lit(0).cast("long"), lambda so_far, x: so_far + x[name])

    alarmed = F.filter("all", lambda x: x["p_overheat"] >= F.col("p_overheat"))
    rows = rows.withColumns({"alarms": total("readings", alarmed), "caught": total("overheats", alarmed),
                             "_hot": total("overheats", F.col("all"))})
    return rows.select(
        *STATE_COLUMNS, "p_overheat", "readings", "overheats", (F.col("overheats") / F.col("readings")).alias("rate"),
        "alarms", "caught", (F.col("caught") / F.col("alarms")).alias("precision"),
        F.when(F.col("_hot") > 0, F.col("caught") / F.col("_hot")).alias("recall"))


def sensor_bands(readings: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Monthly share and overheat rate of each sensor's bands between its ``cuts``.

    ``readings`` carry ``overheat``, NULL where they have no label. Band 1 is the
    lowest; a value equal to a cut is above it. Missing values have no band.
    """
    bands = F.array(*[F.struct(F.lit(s).alias("sensor"), state_number(F.col(s), own).alias("band")) for s, own in cuts.items()])
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    counted = readings.select(month, "overheat", F.inline(bands)).filter("band IS NOT NULL").groupBy(
        "month", "sensor", "band").agg(
        F.count(F.lit(1)).alias("readings"), F.count("overheat").alias("labelled"), F.count_if(F.col("overheat") == 1).alias("overheats"))
    every_band = Window.partitionBy("month", "sensor").orderBy("band").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    share = F.col("readings") / F.sum("readings").over(every_band)
    return counted.select("month", "sensor", "band", "readings", share.alias("share"), "labelled", "overheats",
                          F.when(F.col("labelled") > 0, F.col("overheats") / F.col("labelled")).alias("rate"))


def overheat_free_share(work_orders: DataFrame, labelled: DataFrame, days: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Kaplan-Meier estimate, per maintenance action, of the share of machines
    without an overheat so many ``days`` later.

    A work order counts if its machine has labelled readings after it; without
    an overheat it is followed until the last of them.
    """
    hot = labelled.filter("overheat = 1").select("machine_id", F.col("ts").alias("at"), F.col("ts").alias("hot_at"))
    orders = work_orders.filter("performed_at IS NOT NULL").select(
        "machine_id", F.col("performed_at").alias("at"), "action", F.lit(True).alias("is_order"))
    followed = with_next_later(orders.unionByName(hot, allowMissingColumns=True), "machine_id", "at", F.col("hot_at"), "event_at")
    ends = labelled.groupBy("machine_id").agg(F.max("ts").alias("last_at"))
    cases = followed.filter("is_order").join(ends, "machine_id").filter("last_at > at").select(
        "action", F.col("event_at").isNotNull().cast("int").alias("event"),
        (epoch_micros(F.coalesce("event_at", "last_at")) - epoch_micros("at")).alias("time"))

    # Those still followed at a time are counted within its hour, then in the hours after it.
    longest = max(days) * 24
    hour = F.least(F.floor(F.col("time") / MICROS_PER_HOUR), F.lit(longest + 1)).alias("hour")
    times = cases.groupBy("action", hour, "time").agg(F.count(F.lit(1)).alias("orders"), F.sum("event").alias("events"))
    later = Window.partitionBy("action").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("action", "hour").agg(F.sum("orders").alias("_orders")).select(
        F.col("action").alias("_action"), F.col("hour").alias("_hour"), F.coalesce(F.sum("_orders").over(later), F.lit(0)).alias("_later"))
    within = Window.partitionBy("action", "hour").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
    times = times.filter(F.col("hour") <= longest).withColumn("_here", F.sum("orders").over(within))
    at_risk = times.join(hours, F.col("action").eqNullSafe(F.col("_action")) & (F.col("hour") == F.col("_hour")))
    stays = 1 - F.col("events") / (F.col("_here") + F.col("_later"))
    estimates = at_risk.groupBy("_action").agg(*[
        F.product(F.when(F.col("time") <= d * 24 * MICROS_PER_HOUR, stays)).alias(f"free_{d}d") for d in days])
    totals = cases.groupBy("action").agg(F.count(F.lit(1)).alias("work_orders"), F.sum("event").alias("events"))
    return totals.join(estimates, F.col("action").eqNullSafe(F.col("_action")), "left").select(
        "action", "work_orders", "events", *[F.coalesce(f"free_{d}d", F.lit(1.0)).alias(f"free_{d}d") for d in days])
