"""Ingest: validation, quarantine and keep-latest on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from spindlewise.operators.ingest import (
    clean_labels,
    clean_readings,
    prefix_work_orders,
    validate_labels,
    validate_telemetry,
    validate_work_orders,
)
from spindlewise.sources.tables import SCHEMAS

T = dt.datetime


def _telemetry(spark, rows):
    full = [(r[0], r[1], r[2], r[3], 20.0, 1.0, 10.0, 1.0, 1.0, 1.0, 1.0, 0.5, r[4]) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["telemetry"])


def test_clean_readings_keep_latest_and_quarantine(spark):
    nan = float("nan")
    rows = [
        (1, T(2026, 1, 1, 0, 0), "MX-1", 50.0, T(2026, 1, 1, 0, 0, 5)),
        (1, T(2026, 1, 1, 0, 0), "MX-1", 50.0, T(2026, 1, 1, 0, 0, 5)),  # exact repeat
        (2, T(2026, 1, 1, 0, 0), "mx-1 ", 55.0, T(2026, 1, 1, 3, 0, 0)),  # later correction
        (3, T(2026, 1, 1, 0, 0), "MX-1", 60.0, T(2026, 1, 1, 2, 0, 0)),  # earlier correction
        (4, T(1970, 1, 1, 3, 0), "MX-1", 50.0, T(2026, 1, 1, 0, 0, 0)),  # reset clock
        (5, T(2026, 1, 2, 0, 0), "   ", 50.0, T(2026, 1, 2, 0, 0, 1)),  # no machine
        (6, T(2026, 1, 3, 0, 0), "MX-2", nan, T(2026, 1, 2, 0, 0, 0)),  # ts after arrival
        (7, T(2026, 1, 4, 0, 0), "MX-2", nan, T(2026, 1, 4, 0, 0, 1)),
    ]
    raw = _telemetry(spark, rows)
    clean = {(r.machine_id, r.ts): r for r in clean_readings(raw).collect()}
    assert set(clean) == {("MX-1", T(2026, 1, 1)), ("MX-2", T(2026, 1, 4))}
    assert clean[("MX-1", T(2026, 1, 1))].reading_id == 2
    assert clean[("MX-1", T(2026, 1, 1))].spindle_temp == 55.0
    assert clean[("MX-2", T(2026, 1, 4))].spindle_temp is None
    reasons = sorted(r.reason for r in validate_telemetry(raw).rejected.collect())
    assert reasons == ["empty machine_id", "ts after received_at", "ts before 2000"]


def test_same_arrival_breaks_ties_by_reading_id(spark):
    rows = [(10, T(2026, 1, 1), "MX-1", 1.0, T(2026, 1, 1, 1)), (11, T(2026, 1, 1), "MX-1", 2.0, T(2026, 1, 1, 1))]
    (row,) = clean_readings(_telemetry(spark, rows)).collect()
    assert row.reading_id == 11


def test_labels_relabel_and_tie(spark):
    rows = [
        (T(2026, 1, 1), "MX-1", "0", T(2026, 1, 1, 1)),
        (T(2026, 1, 1), "mx-1", "yes", T(2026, 1, 1, 2)),  # relabel wins
        (T(2026, 1, 2), "MX-1", "False", T(2026, 1, 2, 1)),
        (T(2026, 1, 2), "MX-1", " 1", T(2026, 1, 2, 1)),  # tie on labelled_at: 1 wins
        (T(2026, 1, 3), "MX-1", "OVERHEAT", T(2026, 1, 3, 1)),
        (T(2026, 1, 4), "MX-1", None, T(2026, 1, 4, 1)),
        (T(2026, 1, 5), "MX-1", "0.0", T(2026, 1, 5, 1)),
        (T(2026, 1, 5), "MX-1", "0.0", T(2026, 1, 5, 1)),  # exact repeat
    ]
    raw = spark.createDataFrame(rows, SCHEMAS["overheat_labels"])
    got = {(r.ts.day, r.overheat) for r in clean_labels(raw).collect()}
    assert got == {(1, 1), (2, 1), (5, 0)}
    assert validate_labels(raw).rejected.count() == 2


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["maintenance_log"])


def test_work_orders_typed_and_quarantined(spark):
    rows = [
        (1, "2026-02-03T04:05:06", " mx-1", "replace  bearing", "1.5", "True", "T-1", None),
        (1, "2026-02-03T04:05:06", " mx-1", "replace  bearing", "1.5", "True", "T-1", None),
        (2, "2026-02-03 09:35:06+05:30", "MX-1", "Tool Change", "", "yes", None, "notes"),
        (3, "03/02/2026 04:05", "MX-1", "Inspect", "1", "1", None, None),
        (4, "2026-02-03", "MX-2", "Inspect", "2h", "maybe", None, None),
        (5, "2026-02-04", "  ", "Inspect", "NA", None, None, None),
    ]
    split = validate_work_orders(_orders(spark, rows))
    good = {r.work_order_id: r for r in split.good.collect()}
    assert sorted(good) == [1, 2]
    assert good[1].machine_id == "MX-1" and good[1].action == "Replace Bearing" and good[1].duration == 1.5
    assert good[2].performed_at == T(2026, 2, 3, 4, 5, 6) and good[2].duration is None and good[2].success
    reasons = {r.work_order_id: r.reason for r in split.rejected.collect()}
    assert reasons == {3: "performed_at", 4: "duration,success", 5: "machine_id,duration"}


def test_prefix_load_stops_at_first_unreadable(spark):
    rows = [
        (1, "2026-01-01", "MX-1", "Inspect", "1", "True", None, None),
        (2, "2026-01-02", "MX-1", "Inspect", "", "True", None, None),  # empty duration stops here
        (3, "2026-01-03", "MX-1", "Inspect", "1", "True", None, None),
    ]
    assert [r.work_order_id for r in prefix_work_orders(_orders(spark, rows)).collect()] == [1]
    clean = rows[:1] + [rows[2]]
    assert sorted(r.work_order_id for r in prefix_work_orders(_orders(spark, clean)).collect()) == [1, 3]


def test_quarantine_report_counts_rejections(spark):
    from spindlewise.plans import jobs
    from tests.conftest import data_dir

    report = {(r.table_name, r.reason): r.rows for r in jobs.quarantine_report(spark, data_dir()).collect()}
    raw = read_table_for(spark, "telemetry")
    assert sum(v for (t, _), v in report.items() if t == "telemetry") == validate_telemetry(raw).rejected.count()
    assert all(v > 0 for v in report.values())


def read_table_for(spark, name):
    from spindlewise.sources.tables import read_table
    from tests.conftest import data_dir

    return read_table(spark, data_dir(), name)
