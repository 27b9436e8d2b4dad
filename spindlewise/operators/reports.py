"""Fleet reports over clean readings and labels.

Per-machine sequences are never windowed over a whole machine: one machine
may carry a large share of all readings. Windows run per (machine, hour) or
(machine, day) bucket, and what crosses a bucket edge is carried through a
small per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import MICROS_PER_HOUR, day_bucket, epoch_micros, hour_bucket, seconds_between
from spindlewise.operators.ranking import with_global_row_number


def fleet_daily_summary(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Per machine and day: sensor means and extremes, labelled and overheat counts."""
    joined = readings.join(labels.select("machine_id", "ts", "overheat"), ["machine_id", "ts"], "left")
    return joined.groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("spindle_temp").alias("mean_temp"),
        F.max("spindle_temp").alias("max_temp"),
        F.avg("vibration_rms").alias("mean_vibration"),
        F.min("coolant_flow").alias("min_coolant"),
        F.count("overheat").alias("labelled"),
        F.count_if(F.col("overheat") == 1).alias("overheats"),
    )


def overheat_rate_by_machine(labelled: DataFrame) -> DataFrame:
    """Machines ranked by overheat share (ties: more labels, then machine id).

    The rank is a distributed global row number over one row per machine.
    """
    per = labelled.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum("overheat").cast("long").alias("overheats"))
    per = per.withColumn("rate", F.col("overheats") / F.col("labelled"))
    order = [F.col("rate").desc(), F.col("labelled").desc(), F.col("machine_id").asc()]
    return with_global_row_number(per, order, "rank").select(
        "machine_id", "labelled", "overheats", "rate", "rank")


def overheat_rate_by_hour(labelled: DataFrame) -> DataFrame:
    """Overheat share and mean ambient temperature by hour of day (UTC)."""
    return labelled.groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.sum("overheat").cast("long").alias("overheats"),
        F.avg("ambient_temp").alias("mean_ambient"),
    ).withColumn("rate", F.col("overheats") / F.col("labelled")).select(
        "hour", "labelled", "overheats", "rate", "mean_ambient")


def overheat_rollup(labelled: DataFrame) -> DataFrame:
    """Labelled and overheat counts per (machine, month), per month and in total."""
    month = F.trunc(F.to_date("ts"), "month").alias("month")
    rolled = labelled.rollup(month, "machine_id").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum("overheat").cast("long").alias("overheats"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "machine_month").when(F.col("_g") == 1, "month").otherwise("total")
    return rolled.select(level.alias("level"), "machine_id", "month", "labelled", "overheats")


def late_arrival_report(validated: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per machine and day: readings (one per reading_id), late arrivals and worst delay."""
    rows = validated.dropDuplicates(["reading_id"])
    delay = seconds_between("ts", "received_at")
    return rows.groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > late_after_hours * 3600.0).alias("late"),
        F.max(delay).alias("max_delay_s"),
    )


def rolling_mean(readings: DataFrame, value: str = "spindle_temp", window_hours: int = 1,
                 mean_col: str = "mean_temp_1h", count_col: str = "n_1h") -> DataFrame:
    """Per reading: mean of ``value`` over its machine's readings in
    ``(ts - window, ts]`` and the number of readings in that window.

    Each reading is also copied into the following hour bucket(s), so the
    window of any reading lies inside its own (machine, hour) partition. There
    it is the hour's own readings so far plus the copies that have not expired
    yet. Both are frames that only grow, so the work is linear in the readings.
    """
    span = window_hours * MICROS_PER_HOUR
    base = readings.select("machine_id", "ts", value, hour_bucket("ts").alias("_h"),
                           epoch_micros("ts").alias("_m"))
    copies = base.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(window_hours)))).select(
        "machine_id", "ts", value, (F.col("_h") + F.col("_shift")).alias("_h"),
        (F.col("_shift") == 0).alias("_own"),
        F.when(F.col("_shift") == 0, F.col("_m")).otherwise(F.col("_m") + span).alias("_at"))
    hour = Window.partitionBy("machine_id", "_h")
    so_far = hour.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    unexpired = hour.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    own, copied = F.when(F.col("_own"), F.col(value)), F.when(~F.col("_own"), F.col(value))
    total = F.coalesce(F.sum(own).over(so_far), F.lit(0)) + F.coalesce(F.sum(copied).over(unexpired), F.lit(0))
    known = F.count(own).over(so_far) + F.count(copied).over(unexpired)
    return copies.select(
        "machine_id", "ts", value, "_own",
        F.when(known > 0, total / known).alias(mean_col),
        (F.count_if("_own").over(so_far) + F.count_if(~F.col("_own")).over(unexpired)).alias(count_col),
    ).filter("_own").drop("_own")


def sensor_outliers(readings: DataFrame, sensors: list[str], z_limit: float = 4.0) -> DataFrame:
    """Readings more than ``z_limit`` sample deviations from their machine's mean.

    Statistics are a partial aggregation per machine (one row each); joining
    them back is a broadcast when small, else a skew-split sort-merge join.
    """
    stats = readings.groupBy("machine_id").agg(*[
        x for s in sensors for x in (F.avg(s).alias(f"{s}__mean"), F.stddev_samp(s).alias(f"{s}__std"))])
    joined = readings.join(stats, "machine_id")
    entries = F.array(*[F.struct(
        F.lit(s).alias("sensor"), F.col(s).alias("value"),
        F.col(f"{s}__mean").alias("mean"), F.col(f"{s}__std").alias("std")) for s in sensors])
    long = joined.select("machine_id", "ts", F.inline(entries))
    return long.filter(
        F.col("value").isNotNull() & F.col("std").isNotNull() & (F.col("std") > 0)
        & (F.abs(F.col("value") - F.col("mean")) > z_limit * F.col("std"))
    ).withColumn("z", (F.col("value") - F.col("mean")) / F.col("std"))


def overheat_episodes(labelled: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of overheating readings per machine, split where consecutive
    overheats are more than ``gap_minutes`` apart.

    Readings are joined into runs per (machine, day) first, then these runs
    across midnight. So the window over a whole machine holds runs, which are
    few, as they start more than ``gap_minutes`` apart within a day. Readings
    without a machine or an instant are left out.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("started")
        close = F.coalesce(F.col("started") <= F.lag("ended").over(order) + gap, F.lit(False))
        return parts.withColumn("_first", F.when(~close, F.col("started"))).withColumn("_run", F.max("_first").over(order)).groupBy(
            *keys, "_run").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                               F.sum("readings").alias("readings"), F.max("max_temp").alias("max_temp"))

    hot = labelled.filter((F.col("overheat") == 1) & F.col("machine_id").isNotNull() & F.col("ts").isNotNull()).select(
        "machine_id", day_bucket("ts").alias("_day"), F.col("ts").alias("started"), F.col("ts").alias("ended"),
        F.lit(1).alias("readings"), F.col("spindle_temp").alias("max_temp"))
    return joined(joined(hot, "machine_id", "_day"), "machine_id").select("machine_id", "started", "ended", "readings", "max_temp")


def approx_sensor_quantiles(readings: DataFrame, sensors: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per machine and sensor: approximate p50, p95, p99 (mergeable sketches) and exact n."""
    entries = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])
    long = readings.select("machine_id", F.inline(entries)).filter(
        F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return long.groupBy("machine_id", "sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "machine_id", "sensor", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"))


def approx_active_machines(readings: DataFrame, labels: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per day: approximate distinct machines reporting, and of those overheating.

    HyperLogLog sketches merge across partitions; at small counts they hold
    the exact set of hashes, so small days come out exact.
    """
    joined = readings.select("machine_id", "ts").join(
        labels.select("machine_id", "ts", "overheat"), ["machine_id", "ts"], "left")
    hot = F.when(F.col("overheat") == 1, F.col("machine_id"))
    return joined.groupBy(F.to_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("machine_id", lg_k)).alias("machines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hot, lg_k)).alias("hot_machines"),
    )


# Symptom raised by each abnormal state: (state column, state, symptom id).
SYMPTOM_RULES = [
    ("vibration_state", "high", "SY01"),
    ("coolant_state", "low", "SY02"),
    ("temp_state", "high", "SY03"),
]


def symptom_alerts(states: DataFrame, symptoms: DataFrame, rules=SYMPTOM_RULES) -> DataFrame:
    """One named alert per abnormal sensor state of each reading."""
    raised = F.array_compact(F.array(*[
        F.when(F.col(col) == state, F.struct(F.lit(sid).alias("symptom_id"), F.lit(col).alias("state_column")))
        for col, state, sid in rules]))
    alerts = states.select("machine_id", "ts", F.inline(raised))
    # At most one name for each rule, so the table is tiny whatever the input.
    names = symptoms.filter(F.col("symptom_id").isin([sid for _, _, sid in rules])).select(
        "symptom_id", F.col("name").alias("symptom")).dropDuplicates(["symptom_id"])
    return alerts.join(F.broadcast(names), "symptom_id", "left").select(
        "machine_id", "ts", "symptom_id", "symptom", "state_column")


def alert_components(alerts: DataFrame, relations: DataFrame, hierarchy: DataFrame,
                     machine_prefix: str = "CNC Mill ") -> DataFrame:
    """Components an alert implicates: a cause of the alert's symptom (relation
    ``causesSymptom``) that ``affects`` a component under the alert's machine."""
    rel = relations.dropDuplicates()
    explains = rel.filter(F.col("pred") == "causesSymptom").select(
        F.col("subj").alias("cause"), F.col("obj").alias("symptom")).distinct()
    affects = rel.filter(F.col("pred") == "affects").select(
        F.col("subj").alias("cause"), F.col("obj").alias("component")).distinct()
    under = hierarchy.filter(F.col("ancestor").startswith(machine_prefix)).select(
        "component", F.expr(f"substring(ancestor, {len(machine_prefix) + 1})").alias("machine_id"))
    implicated = affects.join(under, "component").join(explains, "cause").distinct()
    return (
        alerts.join(implicated, ["symptom", "machine_id"])
        .select("machine_id", "ts", "symptom_id", "cause", "component")
        .distinct()
    )


def overheats_by_component(diagnosed: DataFrame, relations: DataFrame, hierarchy: DataFrame,
                           machine_prefix: str = "CNC Mill ") -> DataFrame:
    """Overheats per component of a machine: ``direct`` where the diagnosed cause
    ``affects`` the component itself, ``total`` with those of the parts below it.

    An overheat has one cause, so overheats are counted per machine and cause
    before they meet the components, and each cause counts once a component.
    """
    counts = diagnosed.groupBy("machine_id", "cause").agg(F.count(F.lit(1)).alias("overheats"))
    affects = relations.filter(F.col("pred") == "affects").select(
        F.col("subj").alias("cause"), F.col("obj").alias("component")).distinct()
    under = hierarchy.filter(F.col("ancestor").startswith(machine_prefix)).select(
        "component", F.expr(f"substring(ancestor, {len(machine_prefix) + 1})").alias("machine_id"))
    hit = affects.join(under, "component").join(counts, ["machine_id", "cause"]).withColumn("own", F.col("overheats"))
    above = hit.join(hierarchy.select("component", "ancestor"), "component").select(
        "machine_id", "cause", F.col("ancestor").alias("component"), "overheats", F.lit(0).cast("long").alias("own"))
    per_cause = hit.unionByName(above).groupBy("machine_id", "cause", "component").agg(
        F.max("own").alias("own"), F.max("overheats").alias("overheats"))
    return per_cause.groupBy("machine_id", "component").agg(F.sum("own").alias("direct"), F.sum("overheats").alias("total"))
