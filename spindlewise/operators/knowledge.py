"""Queries over the knowledge graph and the expert lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.terms import BASE_NAMESPACE, entity_uri
from spindlewise.operators.graph import CLASSES, RDF_TYPE, relation_triples
from spindlewise.session import cut_lineage
from spindlewise.sources.tables import file_order

# ------------------------------------------------------------ file-order lookups


def last_by_file_order(scan: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the values of its last row in file order (NULLs kept).

    ``scan`` must be a direct file scan, so the hidden row position is known.
    """
    last = F.max(F.struct(file_order().alias("_pos"), *[F.col(v) for v in values])).alias("_last")
    return scan.groupBy(key).agg(last).select(key, *[F.col(f"_last.{v}").alias(v) for v in values])


def latest_cause_names(causes_scan: DataFrame) -> DataFrame:
    """The cause lookup: a later row for an id overrides an earlier one."""
    return last_by_file_order(causes_scan, "cause_id", ["name"])


def last_relation_per_subject(relations_scan: DataFrame) -> DataFrame:
    """The relation lookup keeps only the last relation of each subject."""
    return last_by_file_order(relations_scan, "subj", ["pred", "obj"])


# ------------------------------------------------------------------ procedures


def mitigating_procedures(procedures: DataFrame) -> DataFrame:
    """Procedures that name a cause they mitigate (an empty name counts as set)."""
    return procedures.filter(F.col("mitigates_cause").isNotNull())


def repair_cost_by_cause(cause_names: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per named cause: number of mitigating procedures and their cost/effort ranges.

    Procedures are aggregated per mitigated name first (partial aggregation),
    so only one row per distinct name meets the small cause list.
    """
    per_name = procedures.filter(F.col("mitigates_cause").isNotNull()).groupBy("mitigates_cause").agg(
        F.count(F.lit(1)).alias("procedures"),
        F.min("spare_parts_cost_eur").alias("min_cost"),
        F.avg("spare_parts_cost_eur").alias("mean_cost"),
        F.max("spare_parts_cost_eur").alias("max_cost"),
        F.avg("effort_h").alias("mean_effort"),
    )
    names = cause_names.filter(F.col("name").isNotNull()).select(F.col("name").alias("cause")).distinct()
    return names.join(per_name, names.cause == per_name.mitigates_cause, "left").select(
        "cause",
        F.coalesce("procedures", F.lit(0)).cast("long").alias("procedures"),
        "min_cost", "mean_cost", "max_cost", "mean_effort",
    )


def procedures_for_cause(triples: DataFrame, causes: DataFrame, base: str = BASE_NAMESPACE, best: int | None = None) -> DataFrame:
    """Per cause name, the procedure nodes with a ``mitigates`` triple to its
    identifier, with every combination of their cost, effort and risk literals.

    ``triples`` is read several times, so it should be a saved table. A node
    with many values has very many combinations. A caller who wants the ``best``
    of each cause gets only those of a node's ``best`` smallest values, which
    hold its first combinations in the order of cost, effort and risk.
    """
    names = causes.filter(F.col("name").isNotNull()).select(
        F.col("name").alias("cause"), entity_uri("name", base).alias("_uri")).distinct()
    out = triples.filter(F.col("predicate") == base + "mitigates").select(
        F.col("subject").alias("procedure"), F.col("object").alias("_uri")).join(names, "_uri")
    for a in ("cost", "effort", "risk"):
        values = triples.filter((F.col("predicate") == base + a) & F.col("is_literal")).select(
            F.col("subject").alias("procedure"), F.col("object").cast("double").alias(a)).filter(F.col(a).isNotNull())
        if best is not None:
            place = F.dense_rank().over(Window.partitionBy("procedure").orderBy(a))
            values = values.withColumn("_place", place).filter(F.col("_place") <= best).drop("_place")
        out = out.join(values.distinct(), "procedure", "left")
    return out.select("cause", "procedure", "cost", "effort", "risk")


def describe_cause(triples: DataFrame, name: str, base: str = BASE_NAMESPACE) -> DataFrame:
    """All that the graph says about the cause called ``name``: triples from and
    to it, and every triple of each procedure that mitigates it.

    Names match by their identifier. One that the graph lacks gives no rows.
    """
    node = entity_uri(F.lit(name), base)
    links_here = (F.col("object") == node) & ~F.col("is_literal")
    repairs = triples.filter(links_here & (F.col("predicate") == base + "mitigates")).select("subject").distinct()
    about = triples.filter((F.col("subject") == node) | links_here)
    return about.unionByName(triples.join(repairs, "subject", "left_semi")).distinct()


#: Procedures that are kept for each cause.
BEST_PROCEDURES = 3


def rank_procedures(candidates: DataFrame, k: int = BEST_PROCEDURES) -> DataFrame:
    """Best ``k`` procedures per cause: cost, effort, risk ascending with NULLs
    last, then procedure. The ``row_number() <= k`` filter lets Spark keep a
    partial top-k per partition before the shuffle, so a cause with very many
    candidates never lands whole in one task."""
    w = Window.partitionBy("cause").orderBy(
        F.col("cost").asc_nulls_last(), F.col("effort").asc_nulls_last(),
        F.col("risk").asc_nulls_last(), F.col("procedure").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("cause", "rank", "procedure", "cost", "effort", "risk")
    )


# ------------------------------------------------------------------- hierarchy


def component_hierarchy(components: DataFrame) -> DataFrame:
    """Every (component, ancestor) pair through part-of links, with the shortest
    depth and whether the component lies on a cycle.

    Each round joins the paths found so far end to end, which doubles the depth
    covered, until no new pair appears; so cycles end the walk too.
    """
    found = cut_lineage(
        components.filter(F.col("name").isNotNull() & F.col("parent_component").isNotNull())
        .select(F.col("name").alias("component"), F.col("parent_component").alias("ancestor"), F.lit(1).alias("depth"))
        .distinct())
    pairs, before = found.count(), 0
    while pairs > before:
        onward = found.select(F.col("component").alias("ancestor"), F.col("ancestor").alias("_to"), F.col("depth").alias("_more"))
        longer = found.join(onward, "ancestor").select(
            "component", F.col("_to").alias("ancestor"), (F.col("depth") + F.col("_more")).alias("depth"))
        found = cut_lineage(found.unionByName(longer).groupBy("component", "ancestor").agg(F.min("depth").alias("depth")))
        pairs, before = found.count(), pairs
    cyclic = found.filter(F.col("component") == F.col("ancestor")).select(
        "component", F.lit(True).alias("on_cycle"))
    return found.join(cyclic, "component", "left").select(
        "component", "ancestor", F.col("depth").cast("int").alias("depth"),
        F.coalesce("on_cycle", F.lit(False)).alias("on_cycle"))


def resolve_component_parents(components: DataFrame) -> DataFrame:
    """Each component with the id of its parent, looked up by exact name."""
    rows = components.dropDuplicates(["component_id"])
    ids = rows.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("component_id").alias("parent_id"))
    out = rows.join(ids.withColumnRenamed("name", "parent_component"), "parent_component", "left")
    return out.select(
        "component_id", "name", "parent_component", "parent_id",
        F.coalesce("parent_id", "parent_component").alias("parent_resolved"),
        F.col("parent_id").isNotNull().alias("resolved"),
    )


# ------------------------------------------------------------ cause and effect


def cause_effects(triples: DataFrame, relations: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """Relation triples whose subject is typed FailureCause, with the class of
    the effect (smallest class name if several; NULL if untyped)."""
    types = triples.filter(F.col("predicate") == RDF_TYPE).filter(
        F.col("object").isin([base + c for c in CLASSES]))
    causes = types.filter(F.col("object") == base + "FailureCause").select(
        F.col("subject").alias("cause")).distinct()
    effect_class = types.groupBy(F.col("subject").alias("effect")).agg(
        F.min(F.expr(f"substring(object, {len(base) + 1})")).alias("effect_class"))
    edges = relation_triples(relations, base).select(
        F.col("subject").alias("cause"), "predicate", F.col("object").alias("effect")).distinct()
    return edges.join(causes, "cause", "left_semi").join(effect_class, "effect", "left").select(
        "cause", "predicate", "effect", "effect_class")


def symptom_causes_with_repairs(effects: DataFrame, ranked: DataFrame, base: str = BASE_NAMESPACE) -> DataFrame:
    """Each (symptom, cause, predicate) edge with the cause's rank-1 repair."""
    best = ranked.filter(F.col("rank") == 1).select(
        entity_uri("cause", base).alias("cause"), "procedure", "cost", "effort", "risk")
    best = best.groupBy("cause").agg(F.min(F.struct(
        F.col("cost").isNull(), "cost", F.col("effort").isNull(), "effort",
        F.col("risk").isNull(), "risk", "procedure")).alias("_b")).select(
        "cause", F.col("_b.procedure").alias("best_procedure"), F.col("_b.cost").alias("best_cost"))
    edges = effects.filter(F.col("effect_class") == "Symptom").select(
        F.col("effect").alias("symptom"), "cause", "predicate")
    return edges.join(best, "cause", "left").select("symptom", "cause", "predicate", "best_procedure", "best_cost")


# ---------------------------------------------------------------- validation


def entity_uris(causes: DataFrame, symptoms: DataFrame, components: DataFrame, procedures: DataFrame,
                base: str = BASE_NAMESPACE) -> DataFrame:
    """Every named entity (and referenced name) with its graph identifier."""
    sources = [
        (causes, "name", "cause"), (symptoms, "name", "symptom"), (components, "name", "component"),
        (components, "parent_component", "parent"), (procedures, "name", "procedure"),
        (procedures, "mitigates_cause", "mitigates"),
    ]
    parts = [df.select(F.lit(src).alias("source"), F.col(col).alias("text")).distinct() for df, col, src in sources]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.select("source", "text", entity_uri("text", base).alias("uri"))


def dangling_references(causes: DataFrame, symptoms: DataFrame, components: DataFrame, procedures: DataFrame,
                        relations: DataFrame) -> DataFrame:
    """References by name that match no entity, with how many rows carry each."""
    cause_names = causes.select(F.col("name").alias("value")).filter(F.col("value").isNotNull()).distinct()
    component_names = components.select(F.col("name").alias("value")).filter(F.col("value").isNotNull()).distinct()
    symptom_names = symptoms.select(F.col("name").alias("value")).filter(F.col("value").isNotNull()).distinct()
    all_names = cause_names.unionByName(component_names).unionByName(symptom_names).distinct()
    checks = [
        (procedures, "procedures", "mitigates_cause", cause_names),
        (components, "components", "parent_component", component_names),
        (relations, "relations", "subj", all_names),
        (relations, "relations", "obj", all_names),
    ]
    parts = []
    for df, table, column, names in checks:
        refs = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
        counted = refs.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counted.join(names, "value", "left_anti").select(
            F.lit(table).alias("ref_table"), F.lit(column).alias("ref_column"), "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
