"""Sketch-based reports stay within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from spindlewise.operators import reports
from spindlewise.plans import inputs
from tests.conftest import data_dir


def test_approx_quantiles_within_rank_bound(spark):
    clean = inputs.readings(spark, data_dir())
    approx = {(r.machine_id, r.sensor): r for r in reports.approx_sensor_quantiles(
        clean, ["spindle_temp", "vibration_rms"]).collect()}
    pdf = clean.select("machine_id", "spindle_temp", "vibration_rms").toPandas()
    for (machine, sensor), row in approx.items():
        values = sorted(v for v in pdf.loc[pdf.machine_id == machine, sensor] if v == v)
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_active_machines_close_to_exact(spark):
    base = data_dir()
    clean, labels = inputs.readings(spark, base), inputs.labels(spark, base)
    approx = {r.day: (r.machines, r.hot_machines) for r in reports.approx_active_machines(clean, labels).collect()}
    joined = clean.join(labels, ["machine_id", "ts"], "left")
    exact = {r.day: (r.m, r.h) for r in joined.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct("machine_id").alias("m"),
        F.countDistinct(F.when(F.col("overheat") == 1, F.col("machine_id"))).alias("h")).collect()}
    assert set(approx) == set(exact)
    for day, (m, h) in exact.items():
        for got, want in zip(approx[day], (m, h)):
            assert got == want if want < 20 else abs(got - want) <= 0.05 * want


def test_active_machines_within_five_percent_for_large_fleets(spark):
    # Built fleet: day d has 1000 * (d + 1) machines reporting, every third one overheating.
    readings = spark.range(0, 4).selectExpr("id AS d").selectExpr(
        "d", "explode(sequence(0, 1000 * (d + 1) - 1)) AS m").selectExpr(
        "concat('MILL-', m) AS machine_id",
        "timestamp_ntz'2026-05-01 08:00:00' + make_dt_interval(CAST(d AS INT), 0, CAST(m % 600 AS INT), 0) AS ts",
        "m")
    labels = readings.filter("m % 3 = 0").selectExpr("machine_id", "ts", "1 AS overheat")
    got = {r.day.day: (r.machines, r.hot_machines)
           for r in reports.approx_active_machines(readings.drop("m"), labels).collect()}
    for d in range(4):
        machines = 1000 * (d + 1)
        hot = (machines + 2) // 3
        assert abs(got[1 + d][0] - machines) <= 0.05 * machines
        assert abs(got[1 + d][1] - hot) <= 0.05 * hot
