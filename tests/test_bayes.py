"""Exact inference and EM of the overheat network."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from spindlewise.operators import bayes

STATE_SCHEMA = "vibration_state string, coolant_state string, temp_state string, overheat int"

# (vibration, coolant, temp, overheat) -> P(B=1), P(F=1), P(O=1)
EXAMPLES = [
    ((None, None, None, None), (0.200000, 0.150000, 0.228100)),
    (("high", None, None, None), (0.680000, 0.150000, 0.482740)),
    ((None, None, None, 1), (0.572117, 0.493205, 1.0)),
    ((None, None, "high", 1), (0.572117, 0.493205, 1.0)),
    ((None, "low", None, 1), (0.287303, 0.945996, 1.0)),
    (("high", "normal", "high", None), (0.941149, 0.035293, 0.932941)),
    (("normal", "low", "high", None), (0.060852, 0.960974, 0.958771)),
    (("normal", "normal", "normal", None), (0.017963, 0.006301, 0.003075)),
]


def test_posteriors_match_enumeration(spark):
    df = spark.createDataFrame([e[0] for e in EXAMPLES], STATE_SCHEMA)
    rows = bayes.with_posteriors(df, bayes.EXPERT_NETWORK, overheat_col="overheat").collect()
    got = {(r.vibration_state, r.coolant_state, r.temp_state, r.overheat): (r.p_bearing, r.p_filter, r.p_overheat)
           for r in rows}
    for evidence, want in EXAMPLES:
        assert got[evidence] == pytest.approx(want, abs=5e-7)


def test_zero_probability_evidence_gives_null(spark):
    net = bayes.Network(0.2, 0.15, (0.1, 0.85), (0.05, 0.9),
                        {(0, 0): 0.0, (0, 1): 0.7, (1, 0): 0.6, (1, 1): 0.95}, (0.0, 1.0))
    df = spark.createDataFrame([("normal", "normal", "high", 0)], STATE_SCHEMA)
    (row,) = bayes.with_posteriors(df, net, overheat_col="overheat").collect()
    assert row.p_bearing is None and row.p_filter is None and row.p_overheat is None


def _brute_force(net, evidence):
    v, c, t, o = evidence
    num_b = num_f = num_o = z = 0.0
    for b, f, vv, cc, oo, tt in itertools.product((0, 1), repeat=6):
        if v is not None and vv != (v == "high"):
            continue
        if c is not None and cc != (c == "low"):
            continue
        if t is not None and tt != (t == "high"):
            continue
        if o is not None and oo != o:
            continue
        p = (net.bearing if b else 1 - net.bearing) * (net.filter if f else 1 - net.filter)
        p *= net.vibration_high[b] if vv else 1 - net.vibration_high[b]
        p *= net.coolant_low[f] if cc else 1 - net.coolant_low[f]
        p *= net.overheat[(b, f)] if oo else 1 - net.overheat[(b, f)]
        p *= net.temp_high[oo] if tt else 1 - net.temp_high[oo]
        z += p
        num_b += p * b
        num_f += p * f
        num_o += p * oo
    return num_b / z, num_f / z, num_o / z


def test_posteriors_match_brute_force_for_every_pattern(spark):
    rng = np.random.default_rng(1)
    net = bayes.random_network(rng)
    patterns = list(itertools.product([None, "normal", "high"], [None, "low", "normal"],
                                      [None, "normal", "high"], [None, 0, 1]))
    df = spark.createDataFrame(patterns, STATE_SCHEMA)
    for r in bayes.with_posteriors(df, net, overheat_col="overheat").collect():
        want = _brute_force(net, (r.vibration_state, r.coolant_state, r.temp_state, r.overheat))
        assert (r.p_bearing, r.p_filter, r.p_overheat) == pytest.approx(want, abs=1e-12)


def _planted_patterns(n=20000, seed=0):
    rng = np.random.default_rng(seed)
    net = bayes.EXPERT_NETWORK
    counts = {}
    for _ in range(n):
        b = rng.random() < net.bearing
        f = rng.random() < net.filter
        v = "high" if rng.random() < net.vibration_high[b] else "normal"
        c = "low" if rng.random() < net.coolant_low[f] else "normal"
        o = int(rng.random() < net.overheat[(int(b), int(f))])
        t = "high" if rng.random() < net.temp_high[o] else "normal"
        if rng.random() < 0.05:
            c = None
        key = (v, c, str(o), t)
        counts[key] = counts.get(key, 0) + 1
    return [(*k, n) for k, n in counts.items()]


def test_em_likelihood_never_falls_and_rows_sum_to_one():
    patterns = _planted_patterns()
    net, trace = bayes.run_em(bayes.random_network(np.random.default_rng(4)), patterns, rounds=200)
    assert all(b >= a - 1e-9 for a, b in zip(trace, trace[1:]))
    rows = bayes.network_rows(net)
    sums = {}
    for node, parents, _, p in rows:
        sums[(node, tuple(parents))] = sums.get((node, tuple(parents)), 0.0) + p
    assert all(abs(s - 1) < 1e-9 for s in sums.values())


def test_anchored_em_recovers_planted_priors():
    patterns = _planted_patterns(60000, seed=2)
    net, trace = bayes.run_em(bayes.ANCHORED_START, patterns, rounds=500, free=bayes.ANCHORED_FREE)
    assert net.bearing == pytest.approx(0.20, abs=0.02)
    assert net.filter == pytest.approx(0.15, abs=0.02)
    assert net.vibration_high == bayes.EXPERT_NETWORK.vibration_high


def test_fit_is_oriented_and_at_least_as_good_as_random_starts():
    patterns = _planted_patterns(30000, seed=3)
    net, trace = bayes.fit_network(patterns, starts=4)
    assert net.vibration_high[1] > net.vibration_high[0]
    assert net.coolant_low[1] > net.coolant_low[0]
    ll = bayes.log_likelihood(net, patterns)
    for seed in range(3):
        other, _ = bayes.run_em(bayes.random_network(np.random.default_rng(100 + seed)), patterns)
        assert ll >= bayes.log_likelihood(other, patterns) - 1e-6 * 30000
    back = bayes.network_from_rows(bayes.network_rows(net))
    assert back == net


def test_daily_machine_risk_agrees_with_scores(spark):
    from pyspark.sql import functions as F

    from spindlewise.plans import jobs
    from tests.conftest import data_dir

    risk = jobs.daily_machine_risk(spark, data_dir())
    scored = jobs.score_overheat_risk(spark, data_dir())
    assert risk.agg(F.sum("readings")).first()[0] == scored.count()
    assert risk.agg(F.sum("flagged")).first()[0] == scored.filter("flag").count()
