"""The named jobs of the machine-health library.

Each function takes the Spark session and the folder holding the tables
(``<tables_dir>/<table>.parquet``) and returns a DataFrame. Jobs that save
tables write them below the session's ``spark.checkpoint.dir`` in a fresh
folder per run and return what they saved.
"""

from __future__ import annotations

import json
import logging
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.functions.parse import (
    parse_decimal,
    parse_flag_nonempty,
    parse_flag_strict,
    parse_iso_timestamp,
    timestamp_problem,
)
from spindlewise.functions.time import day_bucket, seconds_between
from spindlewise.operators import (
    bayes,
    forecast,
    graph,
    intervals,
    knowledge,
    maintenance,
    mending,
    planning,
    precursors,
    profile,
    reports,
    sensor_states,
    turnover,
)
from spindlewise.operators.classifier import area_under_roc, score, train_classifier
from spindlewise.operators.features import DEFAULT_CUTS
from spindlewise.operators.ingest import (
    CLEAN_READING_COLUMNS,
    WORK_ORDER_COLUMNS,
    dedupe_readings,
    prefix_work_orders,
    resolve_labels,
    validate_labels,
    validate_telemetry,
    validate_work_orders,
)
from spindlewise.operators.matching import nearest_pairs
from spindlewise.operators.quantiles import exact_quantiles
from spindlewise.operators.upsert import write_partitioned
from spindlewise.plans import inputs
from spindlewise.session import cut_lineage, new_run_dir
from spindlewise.sources.tables import MEASURES

log = logging.getLogger(__name__)

CLEAN_TABLE_SCHEMA = (
    "machine_id string, ts timestamp_ntz, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", received_at timestamp_ntz, reading_id bigint, day long"
)


def _report(spark: SparkSession, run_dir: str, name: str, values: dict) -> None:
    log.info("%s: %s", name, json.dumps(values))
    rows = [(k, float(v)) for k, v in values.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.mode(
        "errorifexists").parquet(f"{run_dir}/{name}")


# ------------------------------------------------------------------- ingest


def save_clean_readings(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by day bucket, the layout merges expect."""
    write_partitioned(clean.withColumn("day", day_bucket("ts")), path, "day", ["machine_id", "ts"])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path).select(*CLEAN_READING_COLUMNS)


def ingest_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Validate raw readings, quarantine bad ones, keep one per machine and instant;
    save both tables and report read/rejected/superseded/kept counts."""
    run = new_run_dir(spark, "ingest_telemetry")
    raw = inputs.table(spark, base, "telemetry")
    split = validate_telemetry(raw)
    split.rejected.write.parquet(f"{run}/quarantine")
    save_clean_readings(dedupe_readings(split.good), f"{run}/clean")
    clean = read_clean_table(spark, f"{run}/clean")
    read = raw.count()
    rejected = spark.read.parquet(f"{run}/quarantine").count()
    kept = clean.count()
    _report(spark, run, "report", {"read": read, "rejected": rejected,
                                   "superseded": read - rejected - kept, "kept": kept})
    return clean


def ingest_overheat_labels(spark: SparkSession, base: str) -> DataFrame:
    """Normalize label spellings, resolve relabels, quarantine unreadable labels."""
    run = new_run_dir(spark, "ingest_overheat_labels")
    split = validate_labels(inputs.table(spark, base, "overheat_labels"))
    split.rejected.write.parquet(f"{run}/quarantine")
    resolve_labels(split.good).write.parquet(f"{run}/labels")
    return spark.read.parquet(f"{run}/labels")


def ingest_maintenance_log(spark: SparkSession, base: str) -> DataFrame:
    """Typed work orders; rows with unreadable fields go to quarantine."""
    run = new_run_dir(spark, "ingest_maintenance_log")
    split = validate_work_orders(inputs.table(spark, base, "maintenance_log"))
    split.rejected.write.parquet(f"{run}/quarantine")
    split.good.write.parquet(f"{run}/work_orders")
    return spark.read.parquet(f"{run}/work_orders").select(*WORK_ORDER_COLUMNS)


def maintenance_prefix_load(spark: SparkSession, base: str) -> DataFrame:
    return prefix_work_orders(inputs.table(spark, base, "maintenance_log"))


def parse_performed_at(spark: SparkSession, base: str) -> DataFrame:
    raw = inputs.table(spark, base, "maintenance_log").dropDuplicates(["work_order_id"])
    return raw.select("work_order_id", F.col("performed_at").alias("raw"),
                      parse_iso_timestamp("performed_at").alias("parsed"),
                      timestamp_problem("performed_at").alias("reason"))


def parse_maintenance_values(spark: SparkSession, base: str) -> DataFrame:
    raw = inputs.table(spark, base, "maintenance_log").dropDuplicates(["work_order_id"])
    duration = parse_decimal("duration")
    present = F.col("duration").isNotNull() & (F.col("duration") != "")
    return raw.select("work_order_id", duration.alias("duration"),
                      (~(present & duration.isNull())).alias("duration_ok"),
                      parse_flag_strict("success").alias("success_strict"),
                      parse_flag_nonempty("success").alias("success_nonempty"))


def infer_maintenance_types(spark: SparkSession, base: str) -> DataFrame:
    raw = inputs.table(spark, base, "maintenance_log")
    return profile.infer_types(raw, list(raw.columns))


def profile_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return profile.profile_numeric(inputs.table(spark, base, "telemetry"), MEASURES + ["reading_id"])


def profile_maintenance_text(spark: SparkSession, base: str) -> DataFrame:
    cols = ["performed_at", "machine_id", "action", "duration", "success", "technician", "notes"]
    return profile.profile_text(inputs.table(spark, base, "maintenance_log"), cols)


def latest_cause_names(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.latest_cause_names(inputs.table(spark, base, "causes"))


def last_relation_per_subject(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.last_relation_per_subject(inputs.table(spark, base, "relations"))


# ------------------------------------------------------------------ network


def merge_labels(spark: SparkSession, base: str) -> DataFrame:
    return inputs.labelled(spark, base)


def discretize_readings(spark: SparkSession, base: str) -> DataFrame:
    return inputs.reading_states(spark, base).select(
        "machine_id", "ts", "vibration_state", "coolant_state", "temp_state")


def fit_discretization_cuts(spark: SparkSession, base: str) -> DataFrame:
    sensors = [c.sensor for c in DEFAULT_CUTS]
    clean = cut_lineage(inputs.readings(spark, base, sensors).select(*sensors))
    entries = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])
    long = clean.select(F.inline(entries))
    cuts = exact_quantiles(long, "sensor", "value", [0.1, 0.5, 0.9])
    return cuts.select("sensor", "q", F.col("value").alias("cut"))


def evidence_patterns(spark: SparkSession, base: str) -> DataFrame:
    return bayes.evidence_patterns(inputs.labelled_states(spark, base))


def overheat_posteriors(spark: SparkSession, base: str) -> DataFrame:
    states = inputs.labelled_states(spark, base)
    return bayes.with_posteriors(states, bayes.EXPERT_NETWORK, overheat_col="overheat").select(
        "machine_id", "ts", "p_bearing", "p_filter", "p_overheat")


def likeliest_cause(spark: SparkSession, base: str) -> DataFrame:
    post = overheat_posteriors(spark, base)
    cause, prob = bayes.likelier_cause(F.col("p_bearing"), F.col("p_filter"))
    return post.select("machine_id", "ts", cause.alias("cause"), prob.alias("probability"))


def score_overheat_risk(spark: SparkSession, base: str) -> DataFrame:
    """Overheat probability of every clean reading from its sensor states alone;
    the scored readings are saved."""
    run = new_run_dir(spark, "score_overheat_risk")
    states = inputs.reading_states(spark, base)
    scored = bayes.with_posteriors(states, bayes.EXPERT_NETWORK).select(
        "machine_id", "ts", "vibration_state", "coolant_state", "temp_state", "p_overheat",
        (F.col("p_overheat") >= 0.5).alias("flag"))
    scored.write.parquet(f"{run}/scored")
    return spark.read.parquet(f"{run}/scored")


def best_repairs(procedures: DataFrame, causes: list[str]) -> DataFrame:
    """Cheapest procedure (cost, effort, risk, id; NULLs last) per listed cause name."""
    order = F.struct(
        F.col("spare_parts_cost_eur").isNull(), "spare_parts_cost_eur", F.col("effort_h").isNull(), "effort_h",
        F.col("risk_rating").isNull(), "risk_rating", "procedure_id", "name")
    return procedures.filter(F.col("mitigates_cause").isin(causes)).groupBy(
        F.col("mitigates_cause").alias("cause")).agg(F.min(order).alias("_p")).select(
        "cause", F.col("_p.procedure_id").alias("procedure"), F.col("_p.name").alias("procedure_name"),
        F.col("_p.spare_parts_cost_eur").alias("cost"))


def diagnose_overheats(spark: SparkSession, base: str) -> DataFrame:
    """Likeliest hidden cause of each labelled overheat and its cheapest repair.

    The repair table has at most one row per network cause, so it is broadcast.
    """
    hot = inputs.labelled_states(spark, base).filter(F.col("overheat") == 1)
    post = bayes.with_posteriors(hot, bayes.EXPERT_NETWORK, overheat_col="overheat")
    cause, prob = bayes.likelier_cause(F.col("p_bearing"), F.col("p_filter"))
    diag = post.select("machine_id", "ts", cause.alias("cause"), prob.alias("probability"))
    repairs = best_repairs(inputs.table(spark, base, "procedures"), [bayes.BEARING, bayes.FILTER])
    return diag.join(F.broadcast(repairs), "cause", "left").select(
        "machine_id", "ts", "cause", "probability", "procedure", "procedure_name", "cost")


def cause_posterior_by_machine(spark: SparkSession, base: str) -> DataFrame:
    """Per machine and month: labelled overheats, the mean posterior of each hidden
    cause over them under the expert network, and how many each cause explains
    better, to point preventive work (bearings or coolant filters) at machines."""
    hot = inputs.labelled_states(spark, base).filter(F.col("overheat") == 1)
    post = bayes.with_posteriors(hot, bayes.EXPERT_NETWORK, overheat_col="overheat")
    cause, _ = bayes.likelier_cause(F.col("p_bearing"), F.col("p_filter"))
    return post.groupBy("machine_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("overheats"),
        F.avg("p_bearing").alias("mean_p_bearing"),
        F.avg("p_filter").alias("mean_p_filter"),
        F.count_if(cause == bayes.BEARING).alias("bearing_likelier"),
        F.count_if(cause == bayes.FILTER).alias("filter_likelier"),
    )


def anchored_network_fit(spark: SparkSession, base: str, rounds: int = 50) -> DataFrame:
    """EM for the cause priors, overheat and temperature tables, with the sensor
    tables held at expert values, from a fixed start for a fixed number of rounds."""
    patterns = bayes.collect_patterns(evidence_patterns(spark, base))
    net, trace = bayes.run_em(bayes.ANCHORED_START, patterns, rounds=rounds, free=bayes.ANCHORED_FREE)
    ll = trace[-1] if trace else bayes.log_likelihood(net, patterns)
    rows = [(node, parents, float(p), float(ll)) for node, parents, p in bayes.free_parameter_rows(net)]
    return spark.createDataFrame(rows, "node string, parents string, prob double, loglik double")


def fit_overheat_network(spark: SparkSession, labelled_states: DataFrame) -> tuple[bayes.Network, list[float]]:
    return bayes.fit_network(bayes.collect_patterns(bayes.evidence_patterns(labelled_states)))


def train_overheat_network(spark: SparkSession, base: str) -> DataFrame:
    """Learn all tables with both causes hidden; save them and the likelihood trace."""
    run = new_run_dir(spark, "train_overheat_network")
    net, trace = fit_overheat_network(spark, inputs.labelled_states(spark, base))
    cpt = spark.createDataFrame(bayes.network_rows(net), bayes.CPT_SCHEMA)
    cpt.coalesce(1).write.parquet(f"{run}/cpt")
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(trace)],
                          "iteration int, loglik double").coalesce(1).write.parquet(f"{run}/loglik")
    return spark.read.parquet(f"{run}/cpt")


def score_with_trained_network(spark: SparkSession, base: str) -> DataFrame:
    cpt = train_overheat_network(spark, base)
    net = bayes.network_from_rows(cpt.collect())
    states = inputs.reading_states(spark, base)
    post = bayes.with_posteriors(states, net)
    cause, prob = bayes.likelier_cause(F.col("p_bearing"), F.col("p_filter"))
    return post.select("machine_id", "ts", "p_overheat", cause.alias("cause"), prob.alias("probability"))


CLASSIFIER_SPLIT = "2026-04-01 00:00:00"


def choose_sensor_states(spark: SparkSession, base: str) -> DataFrame:
    """Compare the overheat network with two to five states a sensor on readings after those it learned from.

    Each number of states cuts the sensors into equal shares. The best one's
    cuts and tables are saved.
    """
    run, sensors, choices = new_run_dir(spark, "choose_sensor_states"), list(sensor_states.SENSORS), range(2, 6)
    later = F.col("ts") >= F.lit(CLASSIFIER_SPLIT).cast("timestamp_ntz")
    rows = cut_lineage(inputs.labelled(spark, base, sensors).select(*sensors, "overheat", later.alias("later")))
    values = rows.filter("NOT later").select(F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in sensors])))
    shares = sorted({i / k for k in choices for i in range(1, k)})
    at = {(r.sensor, r.q): round(r.value, 6) for r in exact_quantiles(values, "sensor", "value", shares).collect()}
    cuts = {k: {s: [at[s, i / k] for i in range(1, k) if (s, i / k) in at] for s in sensors} for k in choices}
    counted = [sensor_states.state_patterns(sensor_states.with_states(rows, cuts[k]), "later").withColumn("k", F.lit(k)) for k in choices]
    found = reduce(DataFrame.unionByName, counted).toPandas()  # at most 2 * (k + 1)**3 patterns for either part
    report, networks = [], {}
    for k in choices:
        own = found[found["k"] == k]
        patterns = own[[*sensor_states.SENSORS.values(), "overheat"]].fillna(0).to_numpy(np.int64)
        count, test = own["readings"].to_numpy(np.float64), own["later"].to_numpy(bool)
        networks[k], _ = sensor_states.fit_states(patterns[~test], count[~test], [k] * 3)
        asked = patterns[test].copy()
        for column in range(3):  # a state that was never seen in training says nothing
            asked[~np.isin(asked[:, column], patterns[~test][:, column]), column] = 0
        asked[:, 3] = -1
        loss, area = sensor_states.prediction_quality(sensor_states.posteriors(networks[k], asked)[:, 2], patterns[test][:, 3], count[test])
        report.append((k, *(cuts[k][s] for s in sensors), int(count[~test].sum()), int(count[test].sum()), loss, area))
    best = min(report, key=lambda r: (r[6] if r[6] is not None else float("inf"), r[0]))[0]
    spark.createDataFrame(list(cuts[best].items()), "sensor string, cuts array<double>").coalesce(1).write.parquet(f"{run}/cuts")
    spark.createDataFrame(sensor_states.table_rows(networks[best]), bayes.CPT_SCHEMA).coalesce(1).write.parquet(f"{run}/cpt")
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in report], "states int, vibration_cuts array<double>, coolant_cuts array<double>, temp_cuts array<double>, "
        "train_rows bigint, test_rows bigint, log_loss double, auc double, chosen boolean")


def train_overheat_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Train on readings before April 2026, score the rest; save the model and
    report the area under the ROC curve on the scored readings."""
    run = new_run_dir(spark, "train_overheat_classifier")
    # Training makes many passes over its input; they read the saved rows
    # instead of repeating the scan, de-duplication and join each time.
    data = cut_lineage(inputs.labelled(spark, base))
    split = F.lit(CLASSIFIER_SPLIT).cast("timestamp_ntz")
    model = train_classifier(data.filter(F.col("ts") < split))
    model.write().save(f"{run}/model")
    scored = score(model, data.filter(F.col("ts") >= split)).select("machine_id", "ts", "overheat", "p_overheat")
    scored.write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    _report(spark, run, "report", {"auc": area_under_roc(scored)})
    return scored.select("machine_id", "ts", "p_overheat")


def forecast_overheat(spark: SparkSession, base: str) -> DataFrame:
    """Learn before April 2026 how likely a machine is to overheat from its readings
    at least an hour earlier, then forecast the labelled readings since; saves the model."""
    run = new_run_dir(spark, "forecast_overheat")
    cases = inputs.labelled(spark, base, []).select("machine_id", "ts", "overheat")
    cases = cut_lineage(forecast.with_history(cases, inputs.readings(spark, base, forecast.SENSORS)))
    split = F.lit(CLASSIFIER_SPLIT).cast("timestamp_ntz")
    model = forecast.train_forecast(cases.filter(F.col("ts") < split))
    model.write().save(f"{run}/model")
    return forecast.forecast(model, cases.filter(F.col("ts") >= split))


# ---------------------------------------------------------------- graph


def _graph_inputs(spark: SparkSession, base: str) -> dict:
    return {n: inputs.table(spark, base, n) for n in ("causes", "symptoms", "relations", "procedures", "components")}


def knowledge_graph(spark: SparkSession, base: str) -> DataFrame:
    return graph.build_graph(**_graph_inputs(spark, base))


def build_knowledge_graph(spark: SparkSession, base: str) -> DataFrame:
    """Build the distinct triple set, save it and report its size."""
    run = new_run_dir(spark, "build_knowledge_graph")
    knowledge_graph(spark, base).write.parquet(f"{run}/triples")
    triples = spark.read.schema(graph.TRIPLE_SCHEMA).parquet(f"{run}/triples")
    _report(spark, run, "report", {"triples": triples.count()})
    return triples


def component_triples(spark: SparkSession, base: str) -> DataFrame:
    return graph.component_triples(inputs.table(spark, base, "components")).distinct()


def cause_triples(spark: SparkSession, base: str) -> DataFrame:
    return graph.cause_triples(inputs.table(spark, base, "causes")).distinct()


def symptom_triples(spark: SparkSession, base: str) -> DataFrame:
    return graph.symptom_triples(inputs.table(spark, base, "symptoms")).distinct()


def relation_triples(spark: SparkSession, base: str) -> DataFrame:
    return graph.relation_triples(inputs.table(spark, base, "relations")).distinct()


def procedure_triples(spark: SparkSession, base: str) -> DataFrame:
    return graph.procedure_triples(inputs.table(spark, base, "procedures")).distinct()


def procedure_literals(spark: SparkSession, base: str) -> DataFrame:
    return graph.procedure_literals(inputs.table(spark, base, "procedures"))


def triple_count(spark: SparkSession, base: str) -> DataFrame:
    return graph.triple_count(knowledge_graph(spark, base))


def entity_uris(spark: SparkSession, base: str) -> DataFrame:
    t = _graph_inputs(spark, base)
    return knowledge.entity_uris(t["causes"], t["symptoms"], t["components"], t["procedures"])


def procedures_for_cause(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.procedures_for_cause(build_knowledge_graph(spark, base), inputs.table(spark, base, "causes"))


def rank_procedures(spark: SparkSession, base: str) -> DataFrame:
    triples = build_knowledge_graph(spark, base)
    return knowledge.rank_procedures(knowledge.procedures_for_cause(
        triples, inputs.table(spark, base, "causes"), best=knowledge.BEST_PROCEDURES))


def describe_cause(spark: SparkSession, base: str, name: str = bayes.FILTER) -> DataFrame:
    """All that the knowledge graph says about one root cause and its repairs."""
    return knowledge.describe_cause(build_knowledge_graph(spark, base), name)


def mitigating_procedures(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.mitigating_procedures(inputs.table(spark, base, "procedures"))


def repair_cost_by_cause(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.repair_cost_by_cause(latest_cause_names(spark, base), inputs.table(spark, base, "procedures"))


def component_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.component_hierarchy(inputs.table(spark, base, "components"))


def resolve_component_parents(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.resolve_component_parents(inputs.table(spark, base, "components"))


def cause_effects(spark: SparkSession, base: str) -> DataFrame:
    return knowledge.cause_effects(build_knowledge_graph(spark, base), inputs.table(spark, base, "relations"))


def symptom_causes_with_repairs(spark: SparkSession, base: str) -> DataFrame:
    triples = build_knowledge_graph(spark, base)
    effects = knowledge.cause_effects(triples, inputs.table(spark, base, "relations"))
    ranked = knowledge.rank_procedures(knowledge.procedures_for_cause(
        triples, inputs.table(spark, base, "causes"), best=knowledge.BEST_PROCEDURES))
    return knowledge.symptom_causes_with_repairs(effects, ranked)


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """Validate the expert tables and save the findings as a data-quality table."""
    run = new_run_dir(spark, "dangling_references")
    t = _graph_inputs(spark, base)
    knowledge.dangling_references(t["causes"], t["symptoms"], t["components"], t["procedures"],
                                  t["relations"]).write.parquet(f"{run}/findings")
    return spark.read.parquet(f"{run}/findings")


def mend_references(spark: SparkSession, base: str) -> DataFrame:
    """Find the name that each dangling reference meant, and save the expert tables with it."""
    run, tables = new_run_dir(spark, "mend_references"), _graph_inputs(spark, base)
    mending.with_corrections(dangling_references(spark, base), tables).write.parquet(f"{run}/corrections")
    found = spark.read.parquet(f"{run}/corrections")
    for name, columns in {"procedures": ["mitigates_cause"], "components": ["parent_component"], "relations": ["subj", "obj"]}.items():
        reduce(lambda table, column: mending.corrected(table, column, found), columns, tables[name]).write.parquet(f"{run}/{name}")
    return found


# ----------------------------------------------------------- maintenance


def maintenance_context(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.maintenance_context(inputs.readings(spark, base, []), inputs.work_orders(spark, base))


def maintenance_effect(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.maintenance_effect(inputs.readings(spark, base, maintenance.SENSORS), inputs.work_orders(spark, base))


def maintenance_success(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.maintenance_success(inputs.work_orders(spark, base))


def repeat_bearing_replacements(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.repeat_bearing_replacements(inputs.work_orders(spark, base))


def tool_wear_at_change(spark: SparkSession, base: str) -> DataFrame:
    return maintenance.tool_wear_at_change(inputs.readings(spark, base, ["tool_wear"]), inputs.work_orders(spark, base))


# --------------------------------------------------------------- reports


def fleet_daily_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.fleet_daily_summary(
        inputs.readings(spark, base, ["spindle_temp", "vibration_rms", "coolant_flow"]), inputs.labels(spark, base))


def overheat_rate_by_machine(spark: SparkSession, base: str) -> DataFrame:
    return reports.overheat_rate_by_machine(inputs.labelled(spark, base, []))


def overheat_rate_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.overheat_rate_by_hour(inputs.labelled(spark, base, ["ambient_temp"]))


def overheat_rollup(spark: SparkSession, base: str) -> DataFrame:
    return reports.overheat_rollup(inputs.labelled(spark, base, []))


def overheat_episodes(spark: SparkSession, base: str) -> DataFrame:
    return reports.overheat_episodes(inputs.labelled(spark, base, ["spindle_temp"]))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.late_arrival_report(validate_telemetry(inputs.table(spark, base, "telemetry")).good)


def rolling_temperature_mean(spark: SparkSession, base: str) -> DataFrame:
    return reports.rolling_mean(inputs.readings(spark, base, ["spindle_temp"]), "spindle_temp", 1)


# Sensors of the outlier and dashboard quantile reports.
OUTLIER_SENSORS = ["spindle_temp", "vibration_rms"]


def sensor_outliers(spark: SparkSession, base: str) -> DataFrame:
    return reports.sensor_outliers(inputs.readings(spark, base, OUTLIER_SENSORS), OUTLIER_SENSORS)


def approx_sensor_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_sensor_quantiles(inputs.readings(spark, base, OUTLIER_SENSORS), OUTLIER_SENSORS)


def approx_active_machines(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_active_machines(inputs.readings(spark, base, []), inputs.labels(spark, base))


def symptom_alerts(spark: SparkSession, base: str) -> DataFrame:
    states = inputs.reading_states(spark, base)
    return reports.symptom_alerts(states, inputs.table(spark, base, "symptoms"))


def alert_components(spark: SparkSession, base: str) -> DataFrame:
    return reports.alert_components(symptom_alerts(spark, base), inputs.table(spark, base, "relations"),
                                    component_hierarchy(spark, base))


def overheats_by_component(spark: SparkSession, base: str) -> DataFrame:
    """Overheats that each component of a machine is implicated in, itself or through its parts."""
    # Saved, as grouping by the long expression of the cause would repeat it beyond what Spark compiles.
    diagnosed = cut_lineage(diagnose_overheats(spark, base).select("machine_id", "cause"))
    return reports.overheats_by_component(diagnosed, inputs.table(spark, base, "relations"), component_hierarchy(spark, base))


def concurrent_overheats(spark: SparkSession, base: str) -> DataFrame:
    """Every overheat period with the number of other machines' periods that overlap it."""
    return intervals.with_overlaps(intervals.overheat_periods(inputs.labelled(spark, base, [])))


def signals_before_overheat(spark: SparkSession, base: str) -> DataFrame:
    """How far each sensor is from its machine's usual level, hour by hour before an overheat."""
    # Every clean reading has a day. Saying so here lets both uses of the readings share one shuffle.
    readings = inputs.readings(spark, base).filter(day_bucket("ts").isNotNull())
    return precursors.signals_before(readings, overheat_episodes(spark, base), MEASURES)


# -------------------------------------------------------------- planning


def open_repairs(spark: SparkSession, base: str) -> DataFrame:
    return planning.open_repairs(diagnose_overheats(spark, base), inputs.work_orders(spark, base))


def risk_threshold_report(spark: SparkSession, base: str) -> DataFrame:
    return planning.risk_thresholds(inputs.labelled_states(spark, base))


def sensor_band_report(spark: SparkSession, base: str) -> DataFrame:
    """Bands between each network sensor's fitted cuts (three a sensor)."""
    cuts = {s: [] for s in inputs.NETWORK_SENSORS}
    for row in fit_discretization_cuts(spark, base).collect():
        cuts[row["sensor"]].append(round(row["cut"], 6))
    readings = inputs.readings(spark, base, inputs.NETWORK_SENSORS)
    labels = inputs.labels(spark, base).select("machine_id", "ts", "overheat")
    return planning.sensor_bands(readings.join(labels, ["machine_id", "ts"], "left"), cuts)


def overheat_free_after_maintenance(spark: SparkSession, base: str) -> DataFrame:
    return planning.overheat_free_share(inputs.work_orders(spark, base), inputs.labelled(spark, base, []))


def fleet_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Machines, newcomers and dropouts of each day, week and month, from saved daily summaries."""
    run = new_run_dir(spark, "fleet_turnover")
    turnover.daily_machines(inputs.readings(spark, base, [])).write.parquet(f"{run}/days")
    return turnover.fleet_turnover(spark.read.parquet(f"{run}/days"))


def match_stray_labels(spark: SparkSession, base: str) -> DataFrame:
    """Give labels that miss their reading by up to two seconds the one they were meant for.

    Saves the labelled readings together with those matched here.
    """
    run, key = new_run_dir(spark, "match_stray_labels"), ["machine_id", "ts"]
    labels = cut_lineage(inputs.labels(spark, base).select(*key, "overheat"))
    readings = inputs.readings(spark, base)
    stray = cut_lineage(labels.join(readings.select(*key), key, "left_anti"))
    free = readings.select(*key).join(labels, key, "left_anti")
    pairs = nearest_pairs(stray.withColumnRenamed("ts", "left_ts"), free.withColumnRenamed("ts", "right_ts"), "machine_id", seconds=2)
    found = stray.withColumnRenamed("ts", "left_ts").join(pairs, ["machine_id", "left_ts"], "left").select(
        "machine_id", F.col("left_ts").alias("label_ts"), "overheat", F.col("right_ts").alias("reading_ts"),
        seconds_between("right_ts", "left_ts").alias("offset_s"))
    found.write.parquet(f"{run}/matches")
    found = spark.read.parquet(f"{run}/matches")
    moved = found.filter("reading_ts IS NOT NULL").select("machine_id", F.col("reading_ts").alias("ts"), "overheat")
    readings.join(labels.unionByName(moved), key).write.parquet(f"{run}/labelled")
    return found


# ------------------------------------------------------------ late batches


def merge_reading_batch(spark: SparkSession, clean_table: str, batch_raw: DataFrame, quarantine_path: str) -> dict:
    """Merge a batch of raw readings into the saved clean table in place.

    Bad batch rows go to ``quarantine_path``; good rows replace a stored
    reading of the same (machine_id, ts) only when delivered later (then
    larger reading_id); new keys are inserted; nothing is deleted. Re-running
    the same batch leaves the table unchanged. The batch is read once and saved
    for the steps that need it.
    """
    from spindlewise.operators.upsert import merge_into

    split = validate_telemetry(cut_lineage(batch_raw))
    split.rejected.write.mode("overwrite").parquet(quarantine_path)
    days = [r[0] for r in split.good.select(day_bucket("ts")).distinct().collect()]
    updates = dedupe_readings(split.good).withColumn("day", day_bucket("ts"))
    merge_into(spark, clean_table, updates, ["machine_id", "ts"], ["received_at", "reading_id"],
               CLEAN_READING_COLUMNS, "day", CLEAN_TABLE_SCHEMA, days)
    return {"rejected": spark.read.parquet(quarantine_path).count()}


# ------------------------------------------------------------- data quality


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows each ingest rejects, per table and reason."""
    parts = [
        validate_telemetry(inputs.table(spark, base, "telemetry")).rejected.select(
            F.lit("telemetry").alias("table_name"), "reason"),
        validate_labels(inputs.table(spark, base, "overheat_labels")).rejected.select(
            F.lit("overheat_labels").alias("table_name"), "reason"),
        validate_work_orders(inputs.table(spark, base, "maintenance_log")).rejected.select(
            F.lit("maintenance_log").alias("table_name"), "reason"),
    ]
    rejected = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejected.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def daily_machine_risk(spark: SparkSession, base: str) -> DataFrame:
    """Per machine and day: mean and largest overheat probability from the sensor
    states under the expert network, and how many readings were flagged."""
    states = inputs.reading_states(spark, base)
    scored = bayes.with_posteriors(states, bayes.EXPERT_NETWORK)
    return scored.groupBy("machine_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("p_overheat").alias("mean_p_overheat"),
        F.max("p_overheat").alias("max_p_overheat"),
        F.count_if(F.col("p_overheat") >= 0.5).alias("flagged"),
    )
