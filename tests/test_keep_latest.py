"""Keep-latest de-duplication equals a brute-force pick over built rows."""

from __future__ import annotations

import datetime as dt
import random

from spindlewise.operators.ingest import dedupe_readings, reading_columns, resolve_labels

T0 = dt.datetime(2026, 4, 1, 12, 0)


def _brute_force(rows, key_len, order_idx):
    """Per key, the row with the largest (order fields, then the other fields), NULL smallest."""
    def rank(row):
        return tuple((v is not None, v if v is not None else 0) for v in
                     [row[i] for i in order_idx] + [row[i] for i in range(key_len, len(row)) if i not in order_idx])
    best = {}
    for row in rows:
        k = row[:key_len]
        if k not in best or rank(row) > rank(best[k]):
            best[k] = row
    return sorted(best.values(), key=repr)


def test_latest_reading_per_machine_and_instant(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        machine = rng.choice(["M1", "M2", "M3"])
        ts = T0 + dt.timedelta(seconds=rng.randrange(20))
        received = ts + dt.timedelta(seconds=rng.choice([5, 5, 60]))
        temp = rng.choice([None, 70.0, 85.5])
        rows.append((machine, ts, temp, received, i))
    # One reading repeated many times, as a large group of copies would be.
    rows += [rows[0]] * 200
    df = spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, spindle_temp double, "
                                     "received_at timestamp_ntz, reading_id bigint")
    got = sorted((tuple(r) for r in dedupe_readings(df, ["spindle_temp"]).collect()), key=repr)
    assert got == _brute_force(rows, 2, [3, 4])
    assert reading_columns(["spindle_temp"]) == list(df.columns)


def test_latest_label_with_ties_on_labelled_at(spark):
    rows = [
        ("M1", T0, 0, T0 + dt.timedelta(hours=1)),
        ("M1", T0, 1, T0 + dt.timedelta(hours=1)),  # same instant: 1 wins
        ("M1", T0, 0, T0 + dt.timedelta(minutes=1)),
        ("M2", T0, 1, T0 + dt.timedelta(hours=2)),
        ("M2", T0, 0, T0 + dt.timedelta(hours=3)),  # later relabel wins
        ("M2", T0, 0, T0 + dt.timedelta(hours=3)),
    ]
    df = spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, overheat int, labelled_at timestamp_ntz")
    got = sorted(tuple(r) for r in resolve_labels(df).collect())
    assert got == [("M1", T0, 1, T0 + dt.timedelta(hours=1)), ("M2", T0, 0, T0 + dt.timedelta(hours=3))]
