"""The six-node overheat network: exact inference and expectation-maximization.

Structure (two hidden root causes, four observed nodes)::

    vibration_state <- BearingWear -> overheat <- CloggedFilter -> coolant_state
                                          |
                                          v
                                      temp_state

Inference is exact. The joint of a reading's evidence is a sum over the eight
hidden assignments (BearingWear, CloggedFilter, overheat), each a product of
table entries, so every posterior is a closed-form column expression: it runs
inside whole-stage code generation with no join, UDF or shuffle. A NULL
state is unobserved and contributes a factor of 1.

Learning reduces any number of readings to the evidence patterns (at most
3^4 = 81 combinations of the four observed nodes, NULL included), counted by
one aggregation. EM then iterates on those counts, which are the sufficient
statistics of the data, so no iteration rescans the readings.
"""

from __future__ import annotations

import itertools
import warnings
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BEARING = "BearingWear"
FILTER = "CloggedFilter"
OVERHEAT = "overheat"
VIBRATION = "vibration_state"
COOLANT = "coolant_state"
TEMP = "temp_state"

# Observed states in the order (state for value 0, state for value 1).
VIBRATION_STATES = ("normal", "high")
COOLANT_STATES = ("normal", "low")
TEMP_STATES = ("normal", "high")

MAX_PATTERNS = 81


@dataclass(frozen=True)
class Network:
    """Conditional probability tables, each as the probability of state 1.

    ``vibration_high[b]`` = P(vibration high | BearingWear=b),
    ``coolant_low[f]`` = P(coolant low | CloggedFilter=f),
    ``overheat[(b, f)]`` = P(overheat=1 | b, f),
    ``temp_high[o]`` = P(temp high | overheat=o).
    """

    bearing: float
    filter: float
    vibration_high: tuple[float, float]
    coolant_low: tuple[float, float]
    overheat: dict = field(hash=False)
    temp_high: tuple[float, float]


# Expert tables of the network.
EXPERT_NETWORK = Network(
    bearing=0.20,
    filter=0.15,
    vibration_high=(0.10, 0.85),
    coolant_low=(0.05, 0.90),
    overheat={(0, 0): 0.02, (0, 1): 0.70, (1, 0): 0.60, (1, 1): 0.95},
    temp_high=(0.05, 0.95),
)


# ----------------------------------------------------------------- inference


def _factor(state: Column, one_state: str, p_one: float) -> Column:
    """Likelihood of an observed binary state; 1 when unobserved (NULL)."""
    return (
        F.when(state.isNull(), F.lit(1.0))
        .when(state == F.lit(one_state), F.lit(float(p_one)))
        .otherwise(F.lit(1.0 - float(p_one)))
    )


def with_posteriors(
    df: DataFrame,
    net: Network = EXPERT_NETWORK,
    overheat_col: str | None = None,
    prefix: str = "p_",
) -> DataFrame:
    """Add ``p_bearing``, ``p_filter`` and ``p_overheat`` given the evidence in
    the state columns (and ``overheat_col`` when given; NULL is unobserved).
    Evidence of probability zero gives NULL posteriors."""
    vib, cool, temp = F.col(VIBRATION), F.col(COOLANT), F.col(TEMP)
    tmp = {}
    for b in (0, 1):
        tmp[f"_lv{b}"] = _factor(vib, "high", net.vibration_high[b])
    for f in (0, 1):
        tmp[f"_lc{f}"] = _factor(cool, "low", net.coolant_low[f])
    for o in (0, 1):
        tmp[f"_lt{o}"] = _factor(temp, "high", net.temp_high[o])
        if overheat_col is None:
            tmp[f"_lo{o}"] = F.lit(1.0)
        else:
            obs = F.col(overheat_col).cast("string")
            tmp[f"_lo{o}"] = F.when(obs.isNull() | (obs == F.lit(str(o))), F.lit(1.0)).otherwise(F.lit(0.0))
    out = df.withColumns(tmp)
    terms = {}
    for b, f, o in itertools.product((0, 1), repeat=3):
        prior = (net.bearing if b else 1 - net.bearing) * (net.filter if f else 1 - net.filter)
        p_o = net.overheat[(b, f)] if o else 1 - net.overheat[(b, f)]
        terms[(b, f, o)] = (
            F.lit(float(prior * p_o))
            * F.col(f"_lv{b}") * F.col(f"_lc{f}") * F.col(f"_lt{o}") * F.col(f"_lo{o}")
        )
        out = out.withColumn(f"_j{b}{f}{o}", terms[(b, f, o)])
    j = {k: F.col(f"_j{k[0]}{k[1]}{k[2]}") for k in terms}
    z = sum(j.values())
    out = out.withColumn("_z", z)

    def post(pred) -> Column:
        num = sum(v for k, v in j.items() if pred(*k))
        return F.when(F.col("_z") > 0, num / F.col("_z"))

    out = out.withColumns({
        f"{prefix}bearing": post(lambda b, f, o: b == 1),
        f"{prefix}filter": post(lambda b, f, o: f == 1),
        f"{prefix}overheat": post(lambda b, f, o: o == 1),
    })
    return out.drop(*tmp.keys(), *[f"_j{k[0]}{k[1]}{k[2]}" for k in terms], "_z")


def likelier_cause(p_bearing: Column, p_filter: Column) -> tuple[Column, Column]:
    """The hidden cause with the larger posterior (ties to BearingWear) and its posterior."""
    cause = F.when(p_bearing.isNull() | p_filter.isNull(), F.lit(None).cast("string")).when(
        p_bearing >= p_filter, F.lit(BEARING)
    ).otherwise(F.lit(FILTER))
    prob = F.when(cause == BEARING, p_bearing).when(cause == FILTER, p_filter)
    return cause, prob


# ------------------------------------------------------------------ patterns


def evidence_patterns(labelled_states: DataFrame) -> DataFrame:
    """Count readings per combination of the observed nodes (NULL is a value)."""
    return (
        labelled_states.groupBy(
            VIBRATION, COOLANT, F.col(OVERHEAT).cast("string").alias(OVERHEAT), TEMP
        )
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def collect_patterns(patterns: DataFrame) -> list[tuple]:
    """Bring the pattern counts to the driver; they are bounded by the network."""
    rows = patterns.limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError("more evidence patterns than the network's states allow")
    return [(r[VIBRATION], r[COOLANT], r[OVERHEAT], r[TEMP], int(r["readings"])) for r in rows]


# ------------------------------------------------------------------------ EM

# All 64 assignments of (b, f, v, c, o, t); v=1 high, c=1 low, t=1 high.
_STATES = np.array(list(itertools.product((0, 1), repeat=6)))
_B, _F, _V, _C, _O, _T = (_STATES[:, i] for i in range(6))


def _code(value, one: str):
    if value is None:
        return None
    return 1 if str(value) == one else 0


def _evidence_mask(patterns: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    mask = np.ones((len(patterns), len(_STATES)))
    weights = np.zeros(len(patterns))
    for i, (v, c, o, t, n) in enumerate(patterns):
        for obs, col in ((_code(v, "high"), _V), (_code(c, "low"), _C), (_code(o, "1"), _O), (_code(t, "high"), _T)):
            if obs is not None:
                mask[i] *= col == obs
        weights[i] = n
    return mask, weights


def _joint(net: Network) -> np.ndarray:
    pb = np.where(_B == 1, net.bearing, 1 - net.bearing)
    pf = np.where(_F == 1, net.filter, 1 - net.filter)
    vh = np.array(net.vibration_high)[_B]
    pv = np.where(_V == 1, vh, 1 - vh)
    cl = np.array(net.coolant_low)[_F]
    pc = np.where(_C == 1, cl, 1 - cl)
    oh = np.array([[net.overheat[(0, 0)], net.overheat[(0, 1)]],
                   [net.overheat[(1, 0)], net.overheat[(1, 1)]]])[_B, _F]
    po = np.where(_O == 1, oh, 1 - oh)
    th = np.array(net.temp_high)[_O]
    pt = np.where(_T == 1, th, 1 - th)
    return pb * pf * pv * pc * po * pt


def _masked_log_likelihood(net: Network, mask: np.ndarray, weights: np.ndarray) -> float:
    evidence = mask @ _joint(net)
    with np.errstate(divide="ignore"):
        return float(np.sum(weights * np.log(evidence)))


def log_likelihood(net: Network, patterns: list[tuple]) -> float:
    """Natural-log likelihood of all pattern counts under ``net``."""
    return _masked_log_likelihood(net, *_evidence_mask(patterns))


FREE_ALL = frozenset({"bearing", "filter", "vibration_high", "coolant_low", "overheat", "temp_high"})


def em_step(net: Network, mask: np.ndarray, weights: np.ndarray, free=FREE_ALL) -> Network:
    """One EM round: expected counts under ``net``, then normalized counts."""
    joint = mask * _joint(net)
    z = joint.sum(axis=1, keepdims=True)
    post = np.divide(joint, z, out=np.zeros_like(joint), where=z > 0)
    expected = weights @ post  # expected count of each full assignment
    total = expected.sum()

    def ratio(num_sel, den_sel, old):
        den = expected[den_sel].sum()
        return float(expected[num_sel & den_sel].sum() / den) if den > 0 else old

    upd = {}
    if "bearing" in free:
        upd["bearing"] = float(expected[_B == 1].sum() / total) if total > 0 else net.bearing
    if "filter" in free:
        upd["filter"] = float(expected[_F == 1].sum() / total) if total > 0 else net.filter
    if "vibration_high" in free:
        upd["vibration_high"] = tuple(ratio(_V == 1, _B == b, net.vibration_high[b]) for b in (0, 1))
    if "coolant_low" in free:
        upd["coolant_low"] = tuple(ratio(_C == 1, _F == f, net.coolant_low[f]) for f in (0, 1))
    if "overheat" in free:
        upd["overheat"] = {
            (b, f): ratio(_O == 1, (_B == b) & (_F == f), net.overheat[(b, f)])
            for b, f in itertools.product((0, 1), repeat=2)
        }
    if "temp_high" in free:
        upd["temp_high"] = tuple(ratio(_T == 1, _O == o, net.temp_high[o]) for o in (0, 1))
    return replace(net, **upd)


def run_em(net: Network, patterns: list[tuple], rounds: int | None = None, free=FREE_ALL,
           tol: float = 1e-12, max_rounds: int = 5000) -> tuple[Network, list[float]]:
    """Iterate EM; a fixed number of ``rounds``, or until the gain per row is below ``tol``.

    Returns the final tables and the log-likelihood after every round.
    """
    mask, weights = _evidence_mask(patterns)
    n = max(weights.sum(), 1.0)
    trace: list[float] = []
    prev = _masked_log_likelihood(net, mask, weights)
    for i in range(rounds if rounds is not None else max_rounds):
        net = em_step(net, mask, weights, free)
        ll = _masked_log_likelihood(net, mask, weights)
        trace.append(ll)
        if rounds is None and (ll - prev) / n < tol:
            break
        prev = ll
    else:
        if rounds is None:
            warnings.warn(f"the network still changed after {max_rounds} rounds", stacklevel=2)
    return net, trace


def orient(net: Network) -> Network:
    """Fix the meaning of state 1 of each hidden cause: BearingWear=1 is the state
    with more high vibration, CloggedFilter=1 the one with more low coolant flow."""
    if net.vibration_high[1] < net.vibration_high[0]:
        net = replace(
            net,
            bearing=1 - net.bearing,
            vibration_high=net.vibration_high[::-1],
            overheat={(b, f): net.overheat[(1 - b, f)] for b, f in net.overheat},
        )
    if net.coolant_low[1] < net.coolant_low[0]:
        net = replace(
            net,
            filter=1 - net.filter,
            coolant_low=net.coolant_low[::-1],
            overheat={(b, f): net.overheat[(b, 1 - f)] for b, f in net.overheat},
        )
    return net


def random_network(rng: np.random.Generator) -> Network:
    def u() -> float:
        return float(rng.uniform(0.05, 0.95))

    return Network(u(), u(), (u(), u()), (u(), u()),
                   {k: u() for k in itertools.product((0, 1), repeat=2)}, (u(), u()))


# A start that already separates the causes: vibration tied to BearingWear,
# coolant flow to CloggedFilter, overheat more likely with either cause.
INFORMED_START = Network(
    bearing=0.3, filter=0.2, vibration_high=(0.2, 0.7), coolant_low=(0.1, 0.7),
    overheat={(0, 0): 0.1, (0, 1): 0.5, (1, 0): 0.5, (1, 1): 0.9}, temp_high=(0.2, 0.8),
)


def fit_network(patterns: list[tuple], starts: int = 10, seed: int = 7) -> tuple[Network, list[float]]:
    """Maximum-likelihood tables with both causes hidden: EM from an informed
    start and ``starts`` random ones; the best final likelihood wins."""
    rng = np.random.default_rng(seed)
    best = None
    for start in [INFORMED_START] + [random_network(rng) for _ in range(starts)]:
        net, trace = run_em(start, patterns)
        score = trace[-1] if trace else log_likelihood(net, patterns)
        if best is None or score > best[2] + 1e-12:
            best = (net, trace, score)
    return orient(best[0]), best[1]


# -------------------------------------------------------------- table forms


def network_rows(net: Network) -> list[tuple]:
    """All CPT entries as ``(node, parent_states, state, prob)``."""
    rows = []
    for name, p in ((BEARING, net.bearing), (FILTER, net.filter)):
        rows += [(name, [], "0", 1 - p), (name, [], "1", p)]
    for b in (0, 1):
        p = net.vibration_high[b]
        rows += [(VIBRATION, [str(b)], VIBRATION_STATES[0], 1 - p), (VIBRATION, [str(b)], VIBRATION_STATES[1], p)]
    for f in (0, 1):
        p = net.coolant_low[f]
        rows += [(COOLANT, [str(f)], "low", p), (COOLANT, [str(f)], "normal", 1 - p)]
    for (b, f), p in sorted(net.overheat.items()):
        rows += [(OVERHEAT, [str(b), str(f)], "0", 1 - p), (OVERHEAT, [str(b), str(f)], "1", p)]
    for o in (0, 1):
        p = net.temp_high[o]
        rows += [(TEMP, [str(o)], "normal", 1 - p), (TEMP, [str(o)], "high", p)]
    return rows


CPT_SCHEMA = "node string, parent_states array<string>, state string, prob double"


def network_from_rows(rows) -> Network:
    """Inverse of :func:`network_rows` (reads the probability of state 1)."""
    p = {(r[0], tuple(r[1]), r[2]): float(r[3]) for r in rows}
    return Network(
        bearing=p[(BEARING, (), "1")],
        filter=p[(FILTER, (), "1")],
        vibration_high=tuple(p[(VIBRATION, (str(b),), "high")] for b in (0, 1)),
        coolant_low=tuple(p[(COOLANT, (str(f),), "low")] for f in (0, 1)),
        overheat={(b, f): p[(OVERHEAT, (str(b), str(f)), "1")] for b, f in itertools.product((0, 1), repeat=2)},
        temp_high=tuple(p[(TEMP, (str(o),), "high")] for o in (0, 1)),
    )


def free_parameter_rows(net: Network) -> list[tuple]:
    """Rows ``(node, parents, prob)`` of the tables EM learns when the sensor
    tables are held fixed; ``parents`` reads like ``BearingWear=1,CloggedFilter=0``."""
    rows = [(BEARING, "", net.bearing), (FILTER, "", net.filter)]
    for (b, f), p in sorted(net.overheat.items()):
        rows.append((OVERHEAT, f"{BEARING}={b},{FILTER}={f}", p))
    for o in (0, 1):
        rows.append((TEMP, f"{OVERHEAT}={o}", net.temp_high[o]))
    return rows


ANCHORED_START = Network(
    bearing=0.3, filter=0.2, vibration_high=EXPERT_NETWORK.vibration_high,
    coolant_low=EXPERT_NETWORK.coolant_low,
    overheat={(0, 0): 0.1, (0, 1): 0.5, (1, 0): 0.5, (1, 1): 0.9}, temp_high=(0.2, 0.8),
)
ANCHORED_FREE = frozenset({"bearing", "filter", "overheat", "temp_high"})

