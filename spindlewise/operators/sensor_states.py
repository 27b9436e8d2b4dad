"""The overheat network for sensors with any number of states.

Same structure as :mod:`spindlewise.operators.bayes`, but each sensor is cut
into states 1, 2, ... at any cuts, such as its quantiles. With k states a
sensor, readings show at most 2 * (k + 1)**3 different patterns (a missing
value is one more state). Spark counts them; learning and inference work on the
patterns alone, and posteriors are joined back to the readings by pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.operators import bayes
from spindlewise.operators.features import state_number

#: The network's sensors: node name of each column.
SENSORS = {"vibration_rms": bayes.VIBRATION, "coolant_flow": bayes.COOLANT, "spindle_temp": bayes.TEMP}


@dataclass(frozen=True)
class StateNetwork:
    """``bearing`` and ``filter`` are chances of the two causes; ``overheat[b, f]``
    of an overheat given them; the rows of the others give each state's chance
    by the value of the node's parent."""

    bearing: float
    filter: float
    overheat: np.ndarray
    vibration: np.ndarray
    coolant: np.ndarray
    temp: np.ndarray


def with_states(readings: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Add the state of each sensor in ``cuts``; a missing value has none."""
    return readings.withColumns({SENSORS[s]: state_number(F.col(s), own) for s, own in cuts.items()})


def state_patterns(states: DataFrame, *by: str) -> DataFrame:
    """Number of readings (``readings``) for each combination of states, label and the columns ``by``."""
    return states.groupBy(*by, *SENSORS.values(), bayes.OVERHEAT).agg(F.count(F.lit(1)).alias("readings"))


def _chances(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Chance of each pattern's state by the parent's value; 1 where it is missing (0)."""
    return np.where(states[:, None] > 0, table[:, np.maximum(states - 1, 0)].T, 1.0)


def _joint(net: StateNetwork, patterns: np.ndarray) -> np.ndarray:
    """Chance of each pattern with each value of bearing, filter and overheat.

    Patterns hold the states of vibration, coolant and temperature (0: missing) and the label (-1: missing).
    """
    causes = np.outer([1 - net.bearing, net.bearing], [1 - net.filter, net.filter])
    prior = causes[:, :, None] * np.stack([1 - net.overheat, net.overheat], axis=2)
    label = (patterns[:, 3:] < 0) | (patterns[:, 3:] == np.arange(2))
    return (prior * _chances(net.vibration, patterns[:, 0])[:, :, None, None] * _chances(net.coolant, patterns[:, 1])[:, None, :, None]
            * (_chances(net.temp, patterns[:, 2]) * label)[:, None, None, :])


def posteriors(net: StateNetwork, patterns: np.ndarray) -> np.ndarray:
    """Chances of bearing wear, a clogged filter and an overheat for each pattern; NaN for an impossible one."""
    joint = _joint(net, patterns)
    with np.errstate(invalid="ignore"):
        joint = joint / joint.sum(axis=(1, 2, 3), keepdims=True)
    return np.stack([joint[:, 1].sum(axis=(1, 2)), joint[:, :, 1].sum(axis=(1, 2)), joint[:, :, :, 1].sum(axis=(1, 2))], axis=1)


def with_state_posteriors(states: DataFrame, net: StateNetwork) -> DataFrame:
    """Add ``p_bearing``, ``p_filter`` and ``p_overheat``, given the sensor states alone."""
    sizes = [t.shape[1] + 1 for t in (net.vibration, net.coolant, net.temp)]
    patterns = np.stack([*np.indices(sizes).reshape(3, -1), np.full(np.prod(sizes), -1)], axis=1)
    chances = posteriors(net, patterns)
    rows = [(*(int(s) or None for s in p[:3]), *(None if np.isnan(c) else float(c) for c in own)) for p, own in zip(patterns, chances, strict=True)]
    table = states.sparkSession.createDataFrame(rows, "_v int, _c int, _t int, p_bearing double, p_filter double, p_overheat double")
    same = [F.col(node).eqNullSafe(F.col(key)) for node, key in zip(SENSORS.values(), ("_v", "_c", "_t"), strict=True)]
    return states.join(F.broadcast(table), same, "left").drop("_v", "_c", "_t")


def _start(sizes: list[int], rng: np.random.Generator | None) -> StateNetwork:
    """A start that ties high vibration to bearings, low flow to filters and heat to overheats, or a random one."""
    def rising(size: int, down: bool = False) -> np.ndarray:
        up = np.arange(1.0, size + 1)
        rows = np.stack([up[::-1], up]) if rng is None else rng.uniform(0.05, 1, (2, size))
        rows = rows[::-1] if down and rng is None else rows
        return rows / rows.sum(axis=1, keepdims=True)

    overheat = np.array([[0.1, 0.5], [0.5, 0.9]]) if rng is None else rng.uniform(0.05, 0.95, (2, 2))
    bearing, clogged = (0.3, 0.2) if rng is None else rng.uniform(0.05, 0.95, 2)
    return StateNetwork(float(bearing), float(clogged), overheat, rising(sizes[0]), rising(sizes[1], down=True), rising(sizes[2]))


def _improved(net: StateNetwork, patterns: np.ndarray, readings: np.ndarray) -> tuple[StateNetwork, float]:
    """One round of expectation-maximization, and the log likelihood before it."""
    joint = _joint(net, patterns)
    total = joint.sum(axis=(1, 2, 3))
    weight = joint * (readings / np.where(total > 0, total, 1))[:, None, None, None]

    def table(old: np.ndarray, states: np.ndarray, parent: np.ndarray) -> np.ndarray:
        uses = np.stack([np.bincount(states, parent[:, v], old.shape[1] + 1)[1:] for v in (0, 1)])
        seen = uses.sum(axis=1, keepdims=True)
        return np.where(seen > 0, uses / np.where(seen > 0, seen, 1), old)

    causes = weight.sum(axis=(0, 3))
    hot = weight[:, :, :, 1].sum(axis=0)
    new = StateNetwork(
        float(causes[1].sum() / causes.sum()), float(causes[:, 1].sum() / causes.sum()), np.where(causes > 0, hot / np.where(causes > 0, causes, 1), net.overheat),
        table(net.vibration, patterns[:, 0], weight.sum(axis=(2, 3))), table(net.coolant, patterns[:, 1], weight.sum(axis=(1, 3))),
        table(net.temp, patterns[:, 2], weight.sum(axis=(1, 2))))
    with np.errstate(divide="ignore"):
        return new, float((readings * np.log(total)).sum())


def fit_states(patterns: np.ndarray, readings: np.ndarray, sizes: list[int], starts: int = 4, rounds: int = 2000, gain: float = 1e-9,
               seed: int = 7) -> tuple[StateNetwork, float]:
    """Maximum-likelihood tables with both causes hidden, and their log likelihood.

    The best of an informed start and some random ones; each stops when a round
    gains less than ``gain`` a reading.
    """
    rng, best = np.random.default_rng(seed), None
    for start in [_start(sizes, None)] + [_start(sizes, rng) for _ in range(starts)]:
        net, before = start, -np.inf
        for _ in range(rounds if readings.sum() else 0):
            better, likelihood = _improved(net, patterns, readings)
            if likelihood - before < gain * readings.sum():
                break
            net, before = better, likelihood
        if best is None or before > best[1]:
            best = net, before
    return best


def table_rows(net: StateNetwork) -> list[tuple]:
    """All tables as ``(node, parent_states, state, prob)``."""
    rows = [(node, [], str(v), float(p if v else 1 - p)) for node, p in ((bayes.BEARING, net.bearing), (bayes.FILTER, net.filter)) for v in (0, 1)]
    rows += [(bayes.OVERHEAT, [str(b), str(f)], str(o), float(net.overheat[b, f] if o else 1 - net.overheat[b, f]))
             for b in (0, 1) for f in (0, 1) for o in (0, 1)]
    for node, table in zip(SENSORS.values(), (net.vibration, net.coolant, net.temp), strict=True):
        rows += [(node, [str(v)], str(s + 1), float(table[v, s])) for v in (0, 1) for s in range(table.shape[1])]
    return rows


def prediction_quality(chance: np.ndarray, label: np.ndarray, readings: np.ndarray) -> tuple[float | None, float | None]:
    """Mean log loss and area under the ROC curve of grouped predictions; None where they are not defined."""
    if not readings.sum():
        return None, None
    chance = np.clip(chance, 1e-15, 1 - 1e-15)
    loss = -(readings * np.log(np.where(label == 1, chance, 1 - chance))).sum() / readings.sum()
    _, own = np.unique(chance, return_inverse=True)
    hot, cold = np.bincount(own, readings * (label == 1)), np.bincount(own, readings * (label == 0))
    pairs = hot.sum() * cold.sum()
    return float(loss), float((hot * (np.cumsum(cold) - cold / 2)).sum() / pairs) if pairs else None
