"""Knowledge graph construction and graph queries."""

from __future__ import annotations

from spindlewise.functions.terms import BASE_NAMESPACE as B
from spindlewise.operators import graph, knowledge
from spindlewise.sources.tables import SCHEMAS


def _tables(spark, causes=(), symptoms=(), relations=(), procedures=(), components=()):
    return {
        "causes": spark.createDataFrame(list(causes), SCHEMAS["causes"]),
        "symptoms": spark.createDataFrame(list(symptoms), SCHEMAS["symptoms"]),
        "relations": spark.createDataFrame(list(relations), SCHEMAS["relations"]),
        "procedures": spark.createDataFrame(list(procedures), SCHEMAS["procedures"]),
        "components": spark.createDataFrame(list(components), SCHEMAS["components"]),
    }


def test_empty_inputs_give_the_class_triples(spark):
    triples = graph.build_graph(**_tables(spark)).collect()
    assert sorted(t.subject for t in triples) == sorted(B + c for c in graph.CLASSES)
    assert all(t.predicate == "rdf:type" and t.object == "owl:Class" for t in triples)


def test_graph_triples_and_duplicates(spark):
    t = _tables(
        spark,
        causes=[("K1", "BearingWear"), ("K2", None)],
        symptoms=[("S1", "High Vibration"), ("S2", "  High Vibration")],
        relations=[("BearingWear", "causesSymptom", "High Vibration"),
                   ("BearingWear", "causesSymptom", "High_Vibration"),
                   ("Fan Fault", "causesSymptom", None), ("X", None, "Y")],
        procedures=[("P1", "Swap bearing", "Spindle", "BearingWear", 1.5, 100.0, 3.0),
                    ("P2", "Swap bearing", "Spindle", None, None, 120.5, 2.5)],
        components=[("C1", "Mill 1", None, "machine"), ("C2", "Spindle 1", "Mill 1", "assembly"),
                    ("C2", "Spindle 1", "Mill 1", "assembly")],
    )
    triples = {tuple(r) for r in graph.build_graph(**t).collect()}
    swap = B + "Swap_bearing"
    assert (swap, B + "cost", "100.0", True, "xsd:float") in triples
    assert (swap, B + "cost", "120.5", True, "xsd:float") in triples
    assert (swap, B + "risk", "3", True, "xsd:integer") in triples
    assert (swap, B + "risk", "2.5", True, "xsd:float") in triples
    assert (swap, B + "mitigates", B + "BearingWear", False, None) in triples
    assert ("Unknown", "rdf:type", B + "FailureCause", False, None) in triples
    assert (B + "__High_Vibration", "rdfs:label", "  High Vibration", True, None) in triples
    assert (B + "Spindle_1", B + "partOf", B + "Mill_1", False, None) in triples
    relation = [x for x in triples if x[1] == B + "causesSymptom"]
    assert relation == [(B + "BearingWear", B + "causesSymptom", B + "High_Vibration", False, None)]
    count = graph.triple_count(graph.build_graph(**t)).first().triples
    doubled = {k: v.unionAll(v) for k, v in t.items()}
    assert graph.triple_count(graph.build_graph(**doubled)).first().triples == count == len(triples)


def test_hierarchy_with_cycle_terminates(spark):
    comps = spark.createDataFrame([
        ("1", "A", "B", None), ("2", "B", "A", None), ("3", "C", "D", None), ("4", "D", "E", None),
        ("5", "E", None, None), ("6", "F", "Ghost", None)], SCHEMAS["components"])
    got = {(r.component, r.ancestor): (r.depth, r.on_cycle) for r in knowledge.component_hierarchy(comps).collect()}
    assert got == {
        ("A", "B"): (1, True), ("A", "A"): (2, True), ("B", "A"): (1, True), ("B", "B"): (2, True),
        ("C", "D"): (1, False), ("C", "E"): (2, False), ("D", "E"): (1, False), ("F", "Ghost"): (1, False),
    }


def test_ranking_needs_few_combinations_of_a_procedure_with_many_values(spark):
    values = [("p", a, str(float(v))) for a in ("cost", "effort", "risk") for v in range(20)] + [("q", "cost", "0.5"), ("q", "risk", "7.0")]
    rows = [(p, B + a, v, True, "xsd:float") for p, a, v in values]
    rows += [(p, B + "mitigates", B + c, False, None) for p, c in (("p", "Wear"), ("p", "Heat"), ("q", "Wear"), ("r", "Heat"))]
    triples, causes = spark.createDataFrame(rows, graph.TRIPLE_SCHEMA), spark.createDataFrame([("1", "Wear"), ("2", "Heat")], "cause_id string, name string")
    every = knowledge.procedures_for_cause(triples, causes)
    for k in (1, 3, 25):
        some = knowledge.procedures_for_cause(triples, causes, best=k)
        assert sorted(knowledge.rank_procedures(some, k).collect()) == sorted(knowledge.rank_procedures(every, k).collect())
        assert some.count() == 2 * min(k, 20) ** 3 + 2


def test_rank_procedures_order_and_limit(spark):
    rows = [("c", "p1", None, 1.0, 1.0), ("c", "p2", 5.0, None, 1.0), ("c", "p3", 5.0, 2.0, None),
            ("c", "p4", 5.0, 2.0, 1.0), ("c", "p0", 5.0, 2.0, 1.0), ("d", "q", None, None, None)]
    df = spark.createDataFrame(rows, "cause string, procedure string, cost double, effort double, risk double")
    got = [(r.cause, r.rank, r.procedure) for r in knowledge.rank_procedures(df).orderBy("cause", "rank").collect()]
    assert got == [("c", 1, "p0"), ("c", 2, "p4"), ("c", 3, "p3"), ("d", 1, "q")]


def test_dangling_references(spark):
    t = _tables(spark, causes=[("K1", "BearingWear")], symptoms=[("S1", "High Vibration")],
                relations=[("BearingWear", "causesSymptom", "High Vibration"),
                           ("BearingWear", "affects", "Pump 9"), ("BearingWear", "affects", "Pump 9")],
                procedures=[("P1", "x", None, "bearingwear", 1.0, 1.0, 1.0)],
                components=[("C1", "Pump 1", "Frame 9", None)])
    got = {tuple(r) for r in knowledge.dangling_references(t["causes"], t["symptoms"], t["components"],
                                                           t["procedures"], t["relations"]).collect()}
    assert got == {("procedures", "mitigates_cause", "bearingwear", 1),
                   ("components", "parent_component", "Frame 9", 1),
                   ("relations", "obj", "Pump 9", 2)}
