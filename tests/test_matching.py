"""Labels matched to near readings, silences and fleet turnover, each against brute force."""

from __future__ import annotations

import datetime as dt
import random

from spindlewise.operators.matching import nearest_pairs
from spindlewise.operators.turnover import daily_machines, fleet_turnover
from spindlewise.plans import inputs, jobs
from spindlewise.streaming.silences import silences
from tests.conftest import data_dir

START = dt.datetime(2026, 1, 31)


def test_nearest_pairs_equal_greedy_matching(spark):
    rng = random.Random(4)
    # Half seconds, so that many distances are equal; one machine has long chains of neighbours.
    draw = lambda n, span: sorted({START + dt.timedelta(milliseconds=500 * rng.randrange(span)) for _ in range(n)})
    left, right = {"A": draw(60, 400), "B": draw(5, 40), "C": draw(3, 9)}, {"A": draw(90, 400), "B": draw(9, 40)}
    left["A"].append(START - dt.timedelta(seconds=3))
    want = set()
    for machine in left:
        pairs = sorted((abs(a - b), a, b) for a in left[machine] for b in right.get(machine, []) if abs(a - b) <= dt.timedelta(seconds=2))
        used = set()
        for _, a, b in pairs:
            if ("l", a) not in used and ("r", b) not in used:
                used |= {("l", a), ("r", b)}
                want.add((machine, a, b))
    table = lambda rows, name: spark.createDataFrame([(m, t) for m, times in rows.items() for t in times], f"m string, {name} timestamp_ntz")
    got = nearest_pairs(table(left, "left_ts"), table(right, "right_ts"), "m", 2).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20
    assert nearest_pairs(table({}, "left_ts"), table(right, "right_ts"), "m", 2).count() == 0


def test_turnover_equals_sets(spark):
    rng = random.Random(6)
    rows = [(f"M{rng.randrange(15)}", START + dt.timedelta(hours=rng.randrange(24 * 70))) for _ in range(250)]
    rows = [r for r in rows if r[1].date() != dt.date(2026, 2, 10)]
    sets = {}
    for machine, ts in rows:
        day = ts.date()
        for period, first in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            sets.setdefault((period, first), set()).add(machine)
    previous = {"day": lambda d: d - dt.timedelta(days=1), "week": lambda d: d - dt.timedelta(days=7), "month": lambda d: (d - dt.timedelta(days=1)).replace(day=1)}
    want = {(p, d, len(now), len(now - sets.get((p, previous[p](d)), set())), len(sets.get((p, previous[p](d)), set()) - now)) for (p, d), now in sets.items()}
    days = daily_machines(spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz"))
    assert {tuple(r) for r in fleet_turnover(days).collect()} == want


def test_only_stray_labels_are_matched(spark):
    base = data_dir("sf0.001")
    rows = jobs.match_stray_labels(spark, base).collect()
    readings = {(r.machine_id, r.ts) for r in inputs.readings(spark, base, []).collect()}
    labels = {(r.machine_id, r.ts) for r in inputs.labels(spark, base).collect()}
    assert {(r.machine_id, r.label_ts) for r in rows} == labels - readings
    matched = [(r.machine_id, r.reading_ts) for r in rows if r.reading_ts]
    assert matched and len(set(matched)) == len(matched) and set(matched) <= readings - labels
    assert all(abs(r.offset_s) <= 2 and (r.label_ts - r.reading_ts).total_seconds() == r.offset_s for r in rows if r.reading_ts)
