"""Validation, normalization and de-duplication of the raw machine tables.

Every ingest splits its input into good rows and a quarantine set with a
reason, then keeps one row per natural key. The keep-one step ranks each key's
rows by the ordering fields (then the other columns) and keeps the first;
Spark applies that limit per task before the shuffle, and the result does not
depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.parse import (
    parse_decimal,
    parse_flag_strict,
    parse_iso_timestamp,
    parse_overheat,
)
from spindlewise.functions.text import normalize_action, normalize_machine_id
from spindlewise.sources.tables import MEASURES

CLEAN_READING_COLUMNS = ["machine_id", "ts", *MEASURES, "received_at", "reading_id"]

# Readings stamped before this instant come from a reset logger clock.
EARLIEST_VALID_TS = "2000-01-01 00:00:00"


@dataclass
class Split:
    """Good rows and quarantined rows (the latter carry a ``reason`` column)."""

    good: DataFrame
    rejected: DataFrame


def keep_latest(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    Rows equal in ``order`` are ranked by the remaining columns, so the pick
    never depends on row order and exact repeats collapse to one row. As a
    ``row_number() = 1`` filter, Spark keeps only the best row per key in each
    task before the shuffle, so a large group of copies shrinks on the map side.
    """
    payload = [c for c in columns if c not in keys and c not in order]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(
        *[F.col(c).desc_nulls_last() for c in order + payload]))
    return df.select(*columns).withColumn("_rank", rank).filter(F.col("_rank") == 1).select(*columns)


# ---------------------------------------------------------------- telemetry


def telemetry_problem() -> Column:
    """Reason a raw reading is rejected, or NULL when it is good."""
    mid = normalize_machine_id("machine_id")
    return (
        F.when(mid.isNull() | (mid == ""), F.lit("empty machine_id"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(F.col("ts") < F.lit(EARLIEST_VALID_TS).cast("timestamp_ntz"), F.lit("ts before 2000"))
        .when(F.col("received_at").isNull(), F.lit("missing received_at"))
        .when(F.col("ts") > F.col("received_at"), F.lit("ts after received_at"))
    )


def validate_telemetry(raw: DataFrame) -> Split:
    """Normalize machine ids, turn NaN measures into NULL and split off bad rows."""
    checked = raw.withColumn("reason", telemetry_problem())
    good = checked.filter(F.col("reason").isNull()).select(
        normalize_machine_id("machine_id").alias("machine_id"),
        "ts",
        *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MEASURES],
        "received_at",
        "reading_id",
    )
    rejected = checked.filter(F.col("reason").isNotNull())
    return Split(good, rejected)


def reading_columns(measures: list[str] = MEASURES) -> list[str]:
    """Columns of clean readings that carry only ``measures``."""
    return ["machine_id", "ts", *measures, "received_at", "reading_id"]


def dedupe_readings(good: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """One reading per (machine_id, ts): latest received_at, then largest reading_id.

    Only ``measures`` travel through the shuffle (and are read from the scan):
    Spark cannot prune fields out of the aggregated struct, so a job that
    needs fewer measures names them here. Rows equal in reading_id are copies,
    so the winner does not depend on the measures carried.
    """
    return keep_latest(good, ["machine_id", "ts"], ["received_at", "reading_id"], reading_columns(measures))


def clean_readings(raw: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """The clean readings: validated, normalized, one per machine and instant."""
    return dedupe_readings(validate_telemetry(raw).good, measures)


def telemetry_counts(raw: DataFrame, split: Split, clean: DataFrame) -> dict[str, int]:
    """Rows read, rejected, superseded (good but not kept) and kept."""
    read = raw.count()
    rejected = split.rejected.count()
    kept = clean.count()
    return {"read": read, "rejected": rejected, "superseded": read - rejected - kept, "kept": kept}


# ------------------------------------------------------------------ labels

LABEL_COLUMNS = ["machine_id", "ts", "overheat", "labelled_at"]


def validate_labels(raw: DataFrame) -> Split:
    """Normalize label spellings to 0/1; unreadable labels go to quarantine."""
    mid = normalize_machine_id("machine_id")
    value = parse_overheat("overheat")
    checked = raw.withColumn(
        "reason",
        F.when(mid.isNull() | (mid == ""), F.lit("empty machine_id"))
        .when(F.col("ts").isNull(), F.lit("missing ts"))
        .when(F.col("labelled_at").isNull(), F.lit("missing labelled_at"))
        .when(F.col("overheat").isNull() | (F.trim("overheat") == ""), F.lit("empty overheat"))
        .when(value.isNull(), F.lit("unreadable overheat")),
    )
    good = checked.filter(F.col("reason").isNull()).select(
        mid.alias("machine_id"), "ts", value.alias("overheat"), "labelled_at"
    )
    return Split(good, checked.filter(F.col("reason").isNotNull()))


def resolve_labels(good: DataFrame) -> DataFrame:
    """One label per (machine_id, ts): latest labelled_at; on a tie, 1 wins."""
    return keep_latest(good, ["machine_id", "ts"], ["labelled_at", "overheat"], LABEL_COLUMNS)


def clean_labels(raw: DataFrame) -> DataFrame:
    return resolve_labels(validate_labels(raw).good)


# ------------------------------------------------------------- work orders

WORK_ORDER_COLUMNS = [
    "work_order_id",
    "performed_at",
    "machine_id",
    "action",
    "duration",
    "success",
    "technician",
    "notes",
]


def parse_work_orders(raw: DataFrame) -> DataFrame:
    """Typed work-order fields next to the raw ones, plus the list of bad fields.

    Exact double entries share their work_order_id, so one row per id is kept.
    """
    distinct = raw.dropDuplicates(["work_order_id"])
    mid = normalize_machine_id("machine_id")
    performed = parse_iso_timestamp("performed_at")
    duration = parse_decimal("duration")
    success = parse_flag_strict("success")
    duration_present = F.col("duration").isNotNull() & (F.col("duration") != "")
    success_present = F.col("success").isNotNull() & (F.trim("success") != "")
    problems = F.array_compact(
        F.array(
            F.when(mid.isNull() | (mid == ""), F.lit("machine_id")),
            F.when(performed.isNull(), F.lit("performed_at")),
            F.when(duration_present & duration.isNull(), F.lit("duration")),
            F.when(success_present & success.isNull(), F.lit("success")),
        )
    )
    return distinct.select(
        F.col("work_order_id"),
        performed.alias("t_performed_at"),
        mid.alias("t_machine_id"),
        normalize_action("action").alias("t_action"),
        duration.alias("t_duration"),
        success.alias("t_success"),
        *[F.col(c) for c in WORK_ORDER_COLUMNS[1:]],
        problems.alias("problems"),
    )


def _typed(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "work_order_id",
        F.col("t_performed_at").alias("performed_at"),
        F.col("t_machine_id").alias("machine_id"),
        F.col("t_action").alias("action"),
        F.col("t_duration").alias("duration"),
        F.col("t_success").alias("success"),
        "technician",
        "notes",
    )


def validate_work_orders(raw: DataFrame) -> Split:
    """Typed work orders, and raw rows whose fields cannot be read (``reason``
    names the failing fields, comma-separated)."""
    parsed = parse_work_orders(raw)
    good = _typed(parsed.filter(F.size("problems") == 0))
    rejected = parsed.filter(F.size("problems") > 0).select(
        *WORK_ORDER_COLUMNS, F.array_join("problems", ",").alias("reason")
    )
    return Split(good, rejected)


def clean_work_orders(raw: DataFrame) -> DataFrame:
    return validate_work_orders(raw).good


def prefix_work_orders(raw: DataFrame) -> DataFrame:
    """What a stop-at-first-error loader keeps: work orders (in id order) before
    the first unreadable one, where an empty duration is also unreadable."""
    parsed = parse_work_orders(raw)
    duration_missing = F.col("duration").isNull() | (F.col("duration") == "")
    unreadable = (F.size("problems") > 0) | duration_missing
    first_bad = parsed.filter(unreadable).select(F.min("work_order_id")).scalar()
    kept = parsed.filter(F.coalesce(F.col("work_order_id") < first_bad, F.lit(True)))
    return _typed(kept)
