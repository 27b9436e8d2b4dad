"""Planning reports on small rows, against results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

from spindlewise.functions.terms import BASE_NAMESPACE as B
from spindlewise.operators import forecast, graph, knowledge, planning

START = dt.datetime(2026, 1, 5)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def test_only_overheats_after_the_last_successful_repair_are_open(spark):
    hot = [("M1", _at(h), "BearingWear", "P1", "Swap", None) for h in (1, 5, 9)]
    hot += [("M2", _at(h), "CloggedFilter", "P2", "Rinse", 3.0) for h in (1, 2)] + [("M3", _at(1), "BearingWear", "P1", "Swap", None)]
    diagnosed = spark.createDataFrame(hot, "machine_id string, ts timestamp_ntz, cause string, procedure string, procedure_name string, cost double")
    orders = spark.createDataFrame([
        ("M1", _at(5), "Replace Bearing", True), ("M1", _at(10), "Replace Bearing", False), ("M1", _at(10), "Clean Filter", True),
        ("M1", _at(10), "Replace Bearing", None), ("M3", _at(1), "Replace Bearing", True), ("M2", _at(10), None, True)],
        "machine_id string, performed_at timestamp_ntz, action string, success boolean")
    got = [tuple(r) for r in planning.open_repairs(diagnosed, orders).orderBy("rank").collect()]
    assert got == [("M2", "CloggedFilter", 2, _at(2), None, "P2", "Rinse", 3.0, 1),
                   ("M1", "BearingWear", 1, _at(9), _at(5), "P1", "Swap", None, 2)]


def test_alarm_counts_match_every_reading(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["high", "normal", None]), draw.choice(["low", "normal"]), draw.choice(["high", "normal"]), draw.randint(0, 1))
            for _ in range(300)]
    schema = "vibration_state string, coolant_state string, temp_state string, overheat int"
    got = planning.risk_thresholds(spark.createDataFrame(rows, schema)).collect()
    risk = {tuple(r)[:3]: r.p_overheat for r in got}
    assert set(risk) == {r[:3] for r in rows}
    for r in got:
        alarms = [x[3] for x in rows if risk[x[:3]] >= r.p_overheat]
        assert (r.alarms, r.caught) == (len(alarms), sum(alarms))
        assert math.isclose(r.recall, sum(alarms) / sum(x[3] for x in rows))
    assert planning.risk_thresholds(spark.createDataFrame([], schema)).count() == 0


def test_values_on_a_cut_belong_to_the_band_above(spark):
    values = [0.5, 1.0, 1.5, 2.0, 9.0, None, math.nan]
    rows = [(_at(k), v, label) for k, (v, label) in enumerate(zip(values, [1, 0, None, 1, 1, 1, 1], strict=True))]
    readings = spark.createDataFrame(rows, "ts timestamp_ntz, vibration_rms double, overheat int")
    got = {r.band: tuple(r)[3:] for r in planning.sensor_bands(readings, {"vibration_rms": [1.0, 2.0, 2.0]}).collect()}
    assert got == {1: (1, 0.2, 1, 1, 1.0), 2: (2, 0.4, 1, 0, 0.0), 4: (2, 0.4, 2, 2, 1.0)}


def test_overheat_free_share_matches_brute_force(spark):
    draw = random.Random(5)
    labelled = [(f"M{draw.randint(1, 12)}", _at(draw.randint(0, 2400) / 8), int(draw.random() < 0.2)) for _ in range(900)]
    labelled = [(m, t, hot) for (m, t), hot in {(m, t): hot for m, t, hot in labelled}.items()]
    orders = [(k, f"M{draw.randint(1, 14)}", _at(draw.randint(0, 2400) / 8), draw.choice(["Inspect", "Clean Filter", None])) for k in range(150)]
    cases: dict = {}
    for _, machine, at, action in orders:
        later = [(t, hot) for m, t, hot in labelled if m == machine and t > at]
        if later:
            events = [t for t, hot in later if hot]
            cases.setdefault(action, []).append(((min(events) if events else max(later)[0]) - at, bool(events)))
    got = planning.overheat_free_share(
        spark.createDataFrame(orders, "work_order_id long, machine_id string, performed_at timestamp_ntz, action string"),
        spark.createDataFrame(labelled, "machine_id string, ts timestamp_ntz, overheat int")).collect()
    assert {r.action for r in got} == set(cases)
    for r in got:
        own = cases[r.action]
        assert (r.work_orders, r.events) == (len(own), sum(e for _, e in own))
        for days, share in ((1, r.free_1d), (3, r.free_3d), (7, r.free_7d)):
            expected = 1.0
            for x in {t for t, e in own if e and t <= dt.timedelta(days=days)}:
                expected *= 1 - sum(e for t, e in own if t == x) / sum(t >= x for t, _ in own)
            assert math.isclose(share, expected, abs_tol=1e-12)


def test_forecast_features_ignore_the_last_hour(spark):
    cases = spark.createDataFrame([("M1", _at(10.5), 1), ("M2", _at(10.5), 0)], "machine_id string, ts timestamp_ntz, overheat int")

    def features(late: float):
        rows = [("M1", _at(7.5), 70.0), ("M1", _at(8.9), 80.0), ("M1", _at(9.6), late), ("M1", _at(11), late)]
        readings = spark.createDataFrame(rows, "machine_id string, ts timestamp_ntz, spindle_temp double").selectExpr(
            "*", *[f"CAST(NULL AS double) AS {s}" for s in forecast.SENSORS[1:]])
        return sorted(tuple(r) for r in forecast.with_history(cases, readings).select("machine_id", "overheat", *forecast.FEATURES).collect())

    first = features(90.0)
    assert first == features(500.0) and len(first) == 2
    assert first[0][2] == 75.0 and first[1][3] == 1.0  # the mean of M1's; M2 has no readings


EXPERT = {
    "causes": ("cause_id string, name string", [("K1", "Worn Belt")]),
    "symptoms": ("symptom_id string, name string", [("S1", "Noise")]),
    "relations": ("subj string, pred string, obj string", [("Worn Belt", "causesSymptom", "Noise"), ("Noise", "observedOn", "Mill")]),
    "procedures": ("procedure_id string, name string, mitigates_cause string, effort_h double, spare_parts_cost_eur double, risk_rating double",
                   [("P1", "Swap belt", "Worn Belt", 1.0, 20.0, 2.0), ("P2", "Oil", "Dry", None, 1.0, None)]),
    "components": ("component_id string, name string, parent_component string", [("C1", "Belt", "Mill"), ("C2", "Mill", None)]),
}


def test_graph_changes_rebuild_the_new_graph(spark):
    new = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in EXPERT.items()}
    old = new | {"components": new["components"].drop("parent_component"), "procedures": new["procedures"].drop("mitigates_cause")}
    new["causes"] = new["causes"].limit(0)
    before, after = ({tuple(r) for r in graph.build_graph(**g).collect()} for g in (old, new))
    changes = [tuple(r) for r in graph.graph_changes(graph.build_graph(**old), graph.build_graph(**new)).collect()]
    added, removed = ({c[1:] for c in changes if c[0] == kind} for kind in ("added", "removed"))
    assert len(changes) == len(added) + len(removed) and added == after - before and removed == before - after
    assert {t[1] for t in added} == {B + "partOf", B + "mitigates"} and len(removed) == 2


def test_a_cause_is_described_with_its_repairs(spark):
    triples = graph.build_graph(**{name: spark.createDataFrame(rows, schema) for name, (schema, rows) in EXPERT.items()})
    got = [tuple(r)[:3] for r in knowledge.describe_cause(triples, "Worn Belt").collect()]
    cause, repair = B + "Worn_Belt", B + "Swap_belt"
    assert sorted(got) == sorted([
        (cause, "rdf:type", B + "FailureCause"), (cause, "rdfs:label", "Worn Belt"), (cause, B + "causesSymptom", B + "Noise"),
        (repair, "rdf:type", B + "Procedure"), (repair, B + "mitigates", cause), (repair, B + "cost", "20.0"),
        (repair, B + "effort", "1.0"), (repair, B + "risk", "2")])
    assert knowledge.describe_cause(triples, "worn belt").count() == 0


def test_a_long_chain_of_parts_has_every_ancestor(spark):
    rows = [(str(k), f"c{k}", f"c{k + 1}") for k in range(37)]
    got = knowledge.component_hierarchy(spark.createDataFrame(rows, "component_id string, name string, parent_component string"))
    found = {(r.component, r.ancestor): r.depth for r in got.collect()}
    assert found == {(f"c{a}", f"c{b}"): b - a for a in range(37) for b in range(a + 1, 38)}
