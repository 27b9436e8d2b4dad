"""The knowledge graph as a distinct table of typed triples.

Schema: ``subject, predicate, object STRING, is_literal BOOLEAN, datatype STRING``.
Each entity table becomes triples by one projection that emits an array of
candidate triples per row and ``inline``s it (no shuffle), so a triple may
come several times; only the final set union needs a shuffle, for ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions.terms import (
    BASE_NAMESPACE,
    entity_uri,
    float_lexical,
    integer_lexical,
)

RDF_TYPE = "rdf:type"
RDFS_LABEL = "rdfs:label"
OWL_CLASS = "owl:Class"
XSD_FLOAT = "xsd:float"
XSD_INTEGER = "xsd:integer"

CLASSES = ["Component", "FailureCause", "Symptom", "Procedure"]

TRIPLE_COLUMNS = ["subject", "predicate", "object", "is_literal", "datatype"]
TRIPLE_SCHEMA = "subject string, predicate string, object string, is_literal boolean, datatype string"


def _triple(s: Column, p: Column | str, o: Column, literal: bool, datatype: Column | str | None = None,
            when: Column | None = None) -> Column:
    p_col = F.lit(p) if isinstance(p, str) else p
    dt = F.lit(datatype) if isinstance(datatype, str) else (datatype if datatype is not None else F.lit(None).cast("string"))
    t = F.struct(s.alias("subject"), p_col.alias("predicate"), o.alias("object"),
                 F.lit(literal).alias("is_literal"), dt.alias("datatype"))
    return t if when is None else F.when(when, t)


def _emit(df: DataFrame, triples: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array_compact(F.array(*triples)))).select(*TRIPLE_COLUMNS)


def _with_optional(df: DataFrame, name: str) -> DataFrame:
    """``df`` with text column ``name``, all NULL if the delivery lacks it."""
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast("string"))


def class_triples(spark: SparkSession, base: str = BASE_NAMESPACE) -> DataFrame:
    """``(class, rdf:type, owl:Class)`` for the four entity classes."""
    rows = [(base + c, RDF_TYPE, OWL_CLASS, False, None) for c in CLASSES]
    return spark.createDataFrame(rows, TRIPLE_SCHEMA)


def component_triples(components: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """Type, label and part-of link (parents are not resolved)."""
    s = entity_uri("name", base)
    return _emit(_with_optional(components, "parent_component"), [
        _triple(s, RDF_TYPE, F.lit(base + "Component"), False),
        _triple(s, RDFS_LABEL, F.col("name"), True, when=F.col("name").isNotNull()),
        _triple(s, base + "partOf", entity_uri("parent_component", base), False,
                when=F.col("parent_component").isNotNull()),
    ])


def _named_triples(df: DataFrame, cls: str, base: str) -> DataFrame:
    s = entity_uri("name", base)
    return _emit(df, [
        _triple(s, RDF_TYPE, F.lit(base + cls), False),
        _triple(s, RDFS_LABEL, F.col("name"), True, when=F.col("name").isNotNull()),
    ])


def cause_triples(causes: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    return _named_triples(causes, "FailureCause", base)


def symptom_triples(symptoms: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    return _named_triples(symptoms, "Symptom", base)


def relation_triples(relations: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """``(u(subj), base + pred, u(obj))`` for relations with pred and obj set;
    the predicate is used exactly as stored."""
    return (
        relations.filter(F.col("pred").isNotNull() & F.col("obj").isNotNull())
        .select(
            entity_uri("subj", base).alias("subject"),
            F.concat(F.lit(base), F.col("pred")).alias("predicate"),
            entity_uri("obj", base).alias("object"),
            F.lit(False).alias("is_literal"),
            F.lit(None).cast("string").alias("datatype"),
        )
    )


def risk_datatype(value: Column) -> Column:
    return F.when(value == F.floor(value), F.lit(XSD_INTEGER)).otherwise(F.lit(XSD_FLOAT))


def risk_lexical(value: Column) -> Column:
    return F.when(value == F.floor(value), integer_lexical(value)).otherwise(float_lexical(value))


# (attribute, column) pairs of a procedure's typed literals.
PROCEDURE_ATTRIBUTES = [("cost", "spare_parts_cost_eur"), ("effort", "effort_h"), ("risk", "risk_rating")]


def procedure_literals(procedures: DataFrame) -> DataFrame:
    """One row per procedure and non-NULL attribute: value, lexical form, datatype."""
    entries = []
    for attr, col in PROCEDURE_ATTRIBUTES:
        v = F.col(col)
        lexical = risk_lexical(v) if attr == "risk" else float_lexical(v)
        datatype = risk_datatype(v) if attr == "risk" else F.lit(XSD_FLOAT)
        entries.append(F.when(v.isNotNull(), F.struct(
            F.lit(attr).alias("attribute"), v.alias("value"),
            lexical.alias("lexical"), datatype.alias("datatype"))))
    return procedures.select("procedure_id", F.inline(F.array_compact(F.array(*entries))))


def procedure_triples(procedures: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """Type, cost/effort/risk literals and the mitigated cause of each procedure."""
    s = entity_uri("name", base)
    triples = [_triple(s, RDF_TYPE, F.lit(base + "Procedure"), False)]
    for attr, col in PROCEDURE_ATTRIBUTES:
        v = F.col(col)
        if attr == "risk":
            triples.append(_triple(s, base + attr, risk_lexical(v), True, risk_datatype(v), when=v.isNotNull()))
        else:
            triples.append(_triple(s, base + attr, float_lexical(v), True, XSD_FLOAT, when=v.isNotNull()))
    triples.append(_triple(s, base + "mitigates", entity_uri("mitigates_cause", base), False,
                           when=F.col("mitigates_cause").isNotNull()))
    return _emit(_with_optional(procedures, "mitigates_cause"), triples)


def build_graph(causes: DataFrame, symptoms: DataFrame, relations: DataFrame, procedures: DataFrame,
                components: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """Set union of all triples; a triple that recurs counts once."""
    spark = causes.sparkSession
    parts = [
        class_triples(spark, base),
        component_triples(components, base),
        cause_triples(causes, base),
        symptom_triples(symptoms, base),
        relation_triples(relations, base),
        procedure_triples(procedures, base),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.distinct()


def triple_count(triples: DataFrame) -> DataFrame:
    return triples.agg(F.count(F.lit(1)).alias("triples"))


def graph_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Triples that only one of two graphs has: ``added`` if the new one, ``removed`` if the old one."""
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    held = sides.groupBy(*TRIPLE_COLUMNS).agg(F.bool_and("_new").alias("_added"), F.bool_or("_new").alias("_kept"))
    return held.filter(F.col("_added") | ~F.col("_kept")).select(
        F.when(F.col("_added"), "added").otherwise("removed").alias("change"), *TRIPLE_COLUMNS)
