"""Exact quantiles against NumPy, including the passes that narrow the search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spindlewise.operators import quantiles


@pytest.mark.parametrize("final_rows", [100_000, 7])
def test_exact_quantiles_match_numpy(spark, monkeypatch, final_rows):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", final_rows)
    monkeypatch.setattr(quantiles, "STEPS", 20)
    rng = np.random.default_rng(7)
    data = {
        "skewed": np.concatenate([np.full(500, 3.0), rng.exponential(5, 700), [1e6, -1e6]]),
        "ints": rng.integers(0, 40, 1000).astype(float),
        "one": np.array([42.0]),
        "tiny": np.array([1.0, 2.0, 3.0, 10.0]),
    }
    rows = [(g, float(v)) for g, vals in data.items() for v in vals] + [("one", None), ("tiny", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]
    got = {(r.g, r.q): r.value for r in quantiles.exact_quantiles(df, "g", "v", qs).collect()}
    for g, vals in data.items():
        for q in qs:
            assert got[(g, q)] == pytest.approx(float(np.quantile(vals, q)), rel=1e-12, abs=1e-9), (g, q)
    assert got[("tiny", 0.25)] == 1.75 and got[("tiny", 0.5)] == 2.5 and got[("tiny", 0.75)] == 4.75


def test_infinite_values_and_ties_are_narrowed_too(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "FINAL_ROWS", 10)
    monkeypatch.setattr(quantiles, "STEPS", 20)
    values = [float("-inf")] * 30 + [1.0] * 400 + [1.5 + k / 1e6 for k in range(1000)] + [2.0] * 400 + [float("inf")] * 170
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    qs = [0.0, 0.01, 0.1, 0.3, 0.5, 0.65, 0.8, 0.95, 1.0]
    got = {r.q: r.value for r in quantiles.exact_quantiles(df, "g", "v", qs).collect()}
    for q in qs:
        low, high = (values[rank(q * 1999)] for rank in (math.floor, math.ceil))
        assert got[q] == pytest.approx(low if low == high else low + q * 1999 % 1 * (high - low), rel=1e-12)


@pytest.mark.parametrize("final_rows, counted", [(200, 0), (100, 2)])
def test_a_sketch_leaves_few_rows_between_its_bounds(spark, monkeypatch, final_rows, counted):
    """Each search is counted exactly at most once more, and only if more rows than wanted lie within the error of a sketch."""
    calls, settle = [], quantiles._Search.settle
    monkeypatch.setattr(quantiles, "FINAL_ROWS", final_rows)
    monkeypatch.setattr(quantiles._Search, "settle", lambda *args: calls.append(args) or settle(*args))
    df = spark.range(200_001, numPartitions=8).selectExpr("'a' AS g", "CAST(id * 77777 % 200001 AS double) AS v")
    got = {r.q: r.value for r in quantiles.exact_quantiles(df, "g", "v", [0.25, 0.5]).collect()}
    assert got == {0.25: 50_000.0, 0.5: 100_000.0}
    assert len(calls) == counted
