"""Shared inputs of the named jobs, derived from the raw tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spindlewise.operators.features import DEFAULT_CUTS, discretize, merge_labels
from spindlewise.operators.ingest import clean_labels, clean_readings, clean_work_orders
from spindlewise.sources.tables import MEASURES, read_table

# The sensors the overheat network observes.
NETWORK_SENSORS = [c.sensor for c in DEFAULT_CUTS]


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def readings(spark: SparkSession, base: str, measures: list[str] = MEASURES) -> DataFrame:
    """Clean readings: one validated reading per machine and instant, with
    only ``measures`` (the scan reads just those columns)."""
    return clean_readings(read_table(spark, base, "telemetry"), measures)


def labels(spark: SparkSession, base: str) -> DataFrame:
    """Resolved overheat labels: one 0/1 label per machine and instant."""
    return clean_labels(read_table(spark, base, "overheat_labels"))


def labelled(spark: SparkSession, base: str, measures: list[str] = MEASURES) -> DataFrame:
    """Clean readings with their label (inner join)."""
    return merge_labels(readings(spark, base, measures), labels(spark, base))


def labelled_states(spark: SparkSession, base: str) -> DataFrame:
    """Labelled readings of the network sensors with their binned states."""
    return discretize(labelled(spark, base, NETWORK_SENSORS))


def reading_states(spark: SparkSession, base: str) -> DataFrame:
    """Clean readings of the network sensors with their binned states."""
    return discretize(readings(spark, base, NETWORK_SENSORS))


def work_orders(spark: SparkSession, base: str) -> DataFrame:
    """Typed, validated work orders."""
    return clean_work_orders(read_table(spark, base, "maintenance_log"))
