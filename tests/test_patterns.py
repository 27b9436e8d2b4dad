"""Overlapping overheats, signals before them, their components and mended references, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from spindlewise.operators import intervals, knowledge, mending, precursors, reports
from spindlewise.plans import jobs
from tests.conftest import data_dir

START = dt.datetime(2026, 1, 5, 20)
LABELLED = "machine_id string, ts timestamp_ntz, overheat int"


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


@pytest.mark.parametrize("machines", [1, 9])
def test_overlaps_and_peaks_match_every_pair(spark, machines):
    draw = random.Random(machines)
    rows = {(f"M{draw.randint(1, machines)}", _at(draw.randint(0, 120) / 2)): int(draw.random() < 0.5) for _ in range(60 * machines)}
    periods, open_since = [], {}
    for (machine, at), hot in sorted(rows.items()):
        if hot:
            open_since.setdefault(machine, at)
        elif machine in open_since:
            periods.append((machine, open_since.pop(machine), at))
    periods += [(machine, at, None) for machine, at in open_since.items()]
    end = [p[2] or dt.datetime.max for p in periods]
    want = set()
    for k, (machine, started, ended) in enumerate(periods):
        others = [j for j, p in enumerate(periods) if p[0] != machine and p[1] < end[k] and end[j] > started]
        instants = [started] + [periods[j][1] for j in others if periods[j][1] >= started]
        peak = max(1 + sum(periods[j][1] <= t < end[j] for j in others) for t in instants)
        want.add((machine, started, ended, len(others), peak))
    labelled = spark.createDataFrame([(*key, hot) for key, hot in rows.items()], LABELLED)
    got = [tuple(r) for r in intervals.with_overlaps(intervals.overheat_periods(labelled)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_no_labels_have_no_periods(spark):
    assert intervals.with_overlaps(intervals.overheat_periods(spark.createDataFrame([], LABELLED))).count() == 0


def test_signals_before_episodes_match_brute_force(spark):
    draw = random.Random(4)
    odd = [None, math.nan, math.inf]
    rows = [(m, _at(k / 4), draw.choice(odd) if draw.random() < 0.1 else draw.gauss(60, 5), 7.0 if m == "M1" else draw.random())
            for m in ("M1", "M2", "M3") for k in range(200)]
    starts = [("M1", _at(30)), ("M1", _at(33.25)), ("M2", _at(2)), ("M2", _at(49.9)), ("M4", _at(9))]
    want: dict = {}
    for column, sensor in ((2, "temp"), (3, "load")):
        for machine in ("M1", "M2"):
            own = [(r[1], r[column]) for r in rows if r[0] == machine and r[column] is not None and math.isfinite(r[column])]
            values = [v for _, v in own]
            if len(set(values)) < 2:
                continue
            level, spread = statistics.mean(values), statistics.stdev(values)
            for started in (s for m, s in starts if m == machine):
                for at, value in own:
                    for h in range(1, 25):
                        if started - dt.timedelta(hours=h) <= at < started - dt.timedelta(hours=h - 1):
                            want.setdefault((sensor, h), []).append((value - level) / spread)
    got = precursors.signals_before(
        spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, temp double, load double"),
        spark.createDataFrame(starts, "machine_id string, started timestamp_ntz"), ["temp", "load"]).collect()
    assert {(r.sensor, r.hours_before): r.readings for r in got} == {k: len(v) for k, v in want.items()}
    assert all(math.isclose(r.mean_score, statistics.mean(want[r.sensor, r.hours_before]), abs_tol=1e-9) for r in got)


def test_signals_count_repeats_and_readings_without_an_instant_set_the_level_only(spark):
    rows = [("M", _at(1), 1.0), ("M", _at(1), 1.0), ("M", _at(2), None), ("M", None, 4.0), (None, _at(1), 9.0), ("N", _at(1), 5.0)]
    starts = [("M", _at(1.5)), ("M", _at(1.5)), ("M", None), (None, _at(1.5)), ("N", _at(1.5))]
    got = precursors.signals_before(spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, temp double"),
                                    spark.createDataFrame(starts, "machine_id string, started timestamp_ntz"), ["temp"]).collect()
    assert [tuple(r) for r in got] == [("temp", 1, 4, pytest.approx(-1 / math.sqrt(3)))]


def test_signals_before_overheats_shuffle_all_measures_of_a_reading_once(spark):
    found = jobs.signals_before_overheat(spark, data_dir("sf0.001"))
    assert found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet [reading_id") == 2  # all measures, and the temperatures of labelled readings
    assert "ReusedExchange" in plan


def test_an_overheat_counts_once_for_a_component_and_those_above(spark):
    parts = [("Bearing", "Spindle"), ("Seal", "Spindle"), ("Spindle", "CNC Mill M1"), ("Pump", "CNC Mill M2"), ("Pump", "Frame"), ("Frame", "Pump")]
    hierarchy = knowledge.component_hierarchy(spark.createDataFrame(parts, "name string, parent_component string"))
    relations = spark.createDataFrame(
        [("Wear", "affects", "Bearing"), ("Wear", "affects", "Bearing"), ("Wear", "affects", "Seal"), ("Clog", "affects", "Spindle"),
         ("Clog", "affects", "Pump"), ("Clog", "Affects", "Seal"), ("Wear", "affects", None)], "subj string, pred string, obj string")
    hot = [("M1", "Wear")] * 3 + [("M1", "Clog")] * 2 + [("M2", "Clog"), ("M2", "Wear"), ("M3", "Clog")]
    got = reports.overheats_by_component(spark.createDataFrame(hot, "machine_id string, cause string"), relations, hierarchy)
    assert {tuple(r) for r in got.collect()} == {
        ("M1", "Bearing", 3, 3), ("M1", "Seal", 3, 3), ("M1", "Spindle", 2, 5), ("M1", "CNC Mill M1", 0, 5),
        ("M2", "Pump", 1, 1), ("M2", "Frame", 0, 1), ("M2", "CNC Mill M2", 0, 1)}


def test_only_references_without_an_alike_name_stay_dangling(spark):
    tables = {
        "causes": spark.createDataFrame([("BearingWear",), ("Bearing Wear",), ("Überlast",), ("--",), (None,)], "name string"),
        "symptoms": spark.createDataFrame([("High Vibration",)], "name string"),
        "components": spark.createDataFrame([("Mill 1", None), ("Pump", "mill-1"), ("Fan", "High Vibration"), ("Seal", "Pump")],
                                            "name string, parent_component string"),
        "procedures": spark.createDataFrame([("bearingwear",), ("ÜBERLAST ",), ("Uberlast",), ("pump",), ("...",), (None,)], "mitigates_cause string"),
        "relations": spark.createDataFrame([("High_Vibration", "PUMP"), ("bearing wear", None), ("Fan", "Gear")], "subj string, obj string"),
    }
    found = mending.with_corrections(knowledge.dangling_references(**tables), tables)
    assert {(r.ref_column, r.value): r.correction for r in found.collect()} == {
        ("mitigates_cause", "bearingwear"): "BearingWear", ("mitigates_cause", "ÜBERLAST "): "Überlast", ("mitigates_cause", "Uberlast"): None,
        ("mitigates_cause", "pump"): None, ("mitigates_cause", "..."): None, ("parent_component", "mill-1"): "Mill 1",
        ("parent_component", "High Vibration"): None, ("subj", "High_Vibration"): "High Vibration", ("subj", "bearing wear"): "BearingWear",
        ("obj", "PUMP"): "Pump", ("obj", "Gear"): None}
    mended = dict(tables)
    for name, column in (("procedures", "mitigates_cause"), ("components", "parent_component"), ("relations", "subj"), ("relations", "obj")):
        mended[name] = mending.corrected(mended[name], column, found)
        assert mended[name].count() == tables[name].count()
    left = {(r.ref_column, r.value) for r in knowledge.dangling_references(**mended).collect()}
    assert left == {(r.ref_column, r.value) for r in found.filter("correction IS NULL").collect()}
