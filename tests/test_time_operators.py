"""As-of and range matches, rolling windows and episodes on hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from spindlewise.operators import reports
from spindlewise.operators.ingest import CLEAN_READING_COLUMNS

T = dt.datetime
READING_SCHEMA = ("machine_id string, ts timestamp_ntz, spindle_temp double, ambient_temp double, "
                  "vibration_rms double, coolant_flow double, feed_rate double, spindle_speed double, "
                  "load_pct double, power_kw double, tool_wear double, received_at timestamp_ntz, reading_id bigint")
ORDER_SCHEMA = ("work_order_id bigint, performed_at timestamp_ntz, machine_id string, action string, "
                "duration double, success boolean, technician string, notes string")


def _readings(spark, rows):
    full = [(m, ts, temp, 20.0, 1.0, 10.0, 1.0, 1.0, 1.0, 1.0, wear, ts, i)
            for i, (m, ts, temp, wear) in enumerate(rows)]
    return spark.createDataFrame(full, READING_SCHEMA).select(*CLEAN_READING_COLUMNS)


def _orders(spark, rows):
    return spark.createDataFrame([(i, ts, m, a, 1.0, True, None, None) for i, ts, m, a in rows], ORDER_SCHEMA)


@pytest.mark.parametrize("hours", [1, 3])
def test_rolling_mean_matches_brute_force(spark, hours):
    rng = random.Random(11)
    base = T(2026, 1, 1)
    rows = []
    for m in ("A", "B"):
        seconds = sorted(rng.sample(range(0, 5 * 3600), 120))
        for s in seconds:
            temp = None if rng.random() < 0.1 else float(rng.randint(40, 90))
            rows.append((m, base + dt.timedelta(seconds=s), temp, None))
    got = {(r.machine_id, r.ts): (r.mean_temp_1h, r.n_1h)
           for r in reports.rolling_mean(_readings(spark, rows), "spindle_temp", hours).collect()}
    for m, ts, _, _ in rows:
        window = [x for x in rows if x[0] == m and ts - dt.timedelta(hours=hours) < x[1] <= ts]
        temps = [x[2] for x in window if x[2] is not None]
        mean = sum(temps) / len(temps) if temps else None
        assert got[(m, ts)][1] == len(window)
        assert got[(m, ts)][0] == (pytest.approx(mean) if mean is not None else None)


def test_rolling_mean_of_a_high_frequency_sensor(spark):
    """200,000 readings within two hours, 36 ms apart: each window holds the last 100,000."""
    readings = spark.range(200_000).selectExpr(
        "'M' AS machine_id", "TIMESTAMP_NTZ'2026-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 0.036) AS ts",
        "CAST(id AS double) AS spindle_temp")
    got = reports.rolling_mean(readings).toPandas().sort_values("spindle_temp")
    last = got["spindle_temp"].to_numpy()
    first = (last - 99_999).clip(min=0)
    assert len(got) == 200_000
    assert (got["n_1h"].to_numpy() == last - first + 1).all()
    assert got["mean_temp_1h"].to_numpy() == pytest.approx((first + last) / 2)


def test_episodes_across_midnight_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    ts = T(2026, 1, 1, 22)
    for _ in range(200):
        ts += dt.timedelta(minutes=rng.choice([5, 10, 29, 30, 31, 60, 300]))
        rows.append(("M", ts, float(rng.randint(50, 120)), 1))
    rows.append(("M", T(2026, 1, 1, 23, 50), 10.0, 0))
    schema = "machine_id string, ts timestamp_ntz, spindle_temp double, overheat int"
    got = sorted((r.started, r.ended, r.readings, r.max_temp)
                 for r in reports.overheat_episodes(spark.createDataFrame(rows, schema)).collect())
    hot = sorted(r for r in rows if r[3] == 1)
    want, current = [], None
    for _, t, temp, _ in hot:
        if current is None or t - current[1] > dt.timedelta(minutes=30):
            current = [t, t, 0, temp]
            want.append(current)
        current[1], current[2], current[3] = t, current[2] + 1, max(current[3], temp)
    assert got == sorted(tuple(w) for w in want)


def test_episodes_read_their_input_once_and_leave_out_rows_without_a_key(spark):
    late, early = T(2026, 1, 1, 23, 50), T(2026, 1, 2, 0, 10)
    rows = [("M", late, 90.0, 1), ("M", late, 90.0, 1), ("M", early, None, 1), ("M", T(2026, 1, 2, 0, 41), None, 1),
            (None, late, 99.0, 1), ("M", None, 99.0, 1), ("M", T(2026, 1, 2, 0, 20), 99.0, None), ("N", early, 99.0, 0)]
    found = reports.overheat_episodes(spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, spindle_temp double, overheat int"))
    assert {tuple(r) for r in found.collect()} == {("M", late, early, 3, 90.0), ("M", T(2026, 1, 2, 0, 41), T(2026, 1, 2, 0, 41), 1, None)}
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
