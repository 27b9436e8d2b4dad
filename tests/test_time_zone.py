"""Results do not depend on the session time zone: all instants are wall-clock
UTC (TIMESTAMP_NTZ), and bucketing never passes through the session zone."""

from __future__ import annotations

import datetime as dt

import pytest

from spindlewise.functions.time import hour_start
from spindlewise.plans import jobs
from tests.compare import normalized
from tests.conftest import data_dir

TIME_BUCKETING = [
    "fleet_daily_summary", "overheat_rate_by_hour", "overheat_rollup", "approx_active_machines",
    "late_arrival_report", "maintenance_context", "maintenance_effect", "rolling_temperature_mean",
    "overheat_episodes", "parse_performed_at", "daily_machine_risk",
]
# Zones with a half-hour offset and with daylight-saving changes.
ZONES = ["Asia/Kolkata", "America/St_Johns"]


def _rows(spark, name, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return normalized([tuple(r) for r in getattr(jobs, name)(spark, data_dir("sf0.01")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("zone", ZONES)
@pytest.mark.parametrize("name", TIME_BUCKETING)
def test_job_ignores_session_time_zone(spark, name, zone):
    assert _rows(spark, name, zone) == _rows(spark, name, "UTC")


def test_hour_start_inside_a_daylight_saving_gap(spark):
    # 02:30 on 2026-03-08 does not exist in New York; as UTC wall clock it does.
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "ts timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(hour_start("ts").alias("h")).collect()[0]["h"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2026, 3, 8, 2, 0)
