"""The network with several states a sensor: enumeration, learning and whole comparisons."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlewise.operators import sensor_states as ss
from spindlewise.operators.features import state_number
from spindlewise.plans import jobs
from tests.conftest import data_dir

NETWORK = ss.StateNetwork(0.3, 0.2, np.array([[0.05, 0.6], [0.5, 0.9]]), np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]]),
                          np.array([[0.1, 0.9], [0.8, 0.2]]), np.array([[0.6, 0.3, 0.1], [0.1, 0.2, 0.7]]))


def enumerated(v, c, t):
    """Posteriors by summing over every assignment, also of the missing sensors."""
    total, parts = 0.0, np.zeros(3)
    for b, f, o, x, y, z in itertools.product((0, 1), (0, 1), (0, 1), range(3), range(2), range(3)):
        if (v and v != x + 1) or (c and c != y + 1) or (t and t != z + 1):
            continue
        p = ((NETWORK.bearing if b else 1 - NETWORK.bearing) * (NETWORK.filter if f else 1 - NETWORK.filter)
             * (NETWORK.overheat[b, f] if o else 1 - NETWORK.overheat[b, f]) * NETWORK.vibration[b, x] * NETWORK.coolant[f, y] * NETWORK.temp[o, z])
        total += p
        parts += p * np.array([b, f, o])
    return parts / total


def test_posteriors_equal_enumeration(spark):
    patterns = [(v or None, c or None, t or None) for v in range(4) for c in range(3) for t in range(4)]
    states = spark.createDataFrame(patterns, "vibration_state int, coolant_state int, temp_state int")
    rows = ss.with_state_posteriors(states, NETWORK).collect()
    assert len(rows) == len(patterns)
    for r in rows:
        assert (r.p_bearing, r.p_filter, r.p_overheat) == pytest.approx(enumerated(r.vibration_state, r.coolant_state, r.temp_state), abs=1e-12)


def test_states_between_cuts(spark):
    values = [(-5.0, 1), (1.0, 2), (1.5, 2), (2.0, 4), (2.5, 4), (float("inf"), 4), (float("nan"), None), (None, None)]
    df = spark.createDataFrame(values, "v double, want int").withColumn("got", state_number(F.col("v"), [1.0, 2.0, 2.0]))
    assert all(r.got == r.want for r in df.collect())
    assert spark.range(1).select(state_number(F.lit(3.0), [])).first()[0] == 1


def test_learning_recovers_what_the_sensors_show():
    rng = np.random.default_rng(0)
    b, f = rng.random(60_000) < NETWORK.bearing, rng.random(60_000) < NETWORK.filter
    o = (rng.random(60_000) < NETWORK.overheat[b.astype(int), f.astype(int)]).astype(int)
    draw = lambda table, parent: 1 + (rng.random(60_000)[:, None] > np.cumsum(table, axis=1)[parent.astype(int)][:, :-1]).sum(axis=1)
    data = np.stack([draw(NETWORK.vibration, b), draw(NETWORK.coolant, f), draw(NETWORK.temp, o), o], axis=1)
    data[rng.random(60_000) < 0.1, 0] = 0
    patterns, counts = np.unique(data, axis=0, return_counts=True)
    net, likelihood = ss.fit_states(patterns, counts.astype(float), [3, 2, 3])
    truth = float((counts * np.log(ss._joint(NETWORK, patterns).sum(axis=(1, 2, 3)))).sum())
    assert likelihood >= truth
    asked = patterns * [1, 1, 1, 0] - [0, 0, 0, 1]
    assert np.abs(ss.posteriors(net, asked)[:, 2] - ss.posteriors(NETWORK, asked)[:, 2]).max() < 0.05


def test_quality_of_grouped_predictions():
    loss, area = ss.prediction_quality(np.array([0.2, 0.2, 0.8, 0.8]), np.array([0, 1, 0, 1]), np.array([3.0, 1.0, 1.0, 3.0]))
    assert area == pytest.approx((3 * 3 + 3 * 1 * 0.5 + 1 * 3 * 0.5) / 16)
    assert loss == pytest.approx(-(6 * np.log(0.8) + 2 * np.log(0.2)) / 8)
    assert ss.prediction_quality(np.array([]), np.array([]), np.array([])) == (None, None)


def test_chosen_states_predict_later_readings(spark):
    rows = jobs.choose_sensor_states(spark, data_dir("sf0.01")).collect()
    assert [r.states for r in rows] == [2, 3, 4, 5] and all(len(r.temp_cuts) == r.states - 1 for r in rows)
    assert [r.states for r in rows if r.chosen] == [min(rows, key=lambda r: r.log_loss).states]
    assert all(r.auc >= 0.8 for r in rows if r.states >= 4)
