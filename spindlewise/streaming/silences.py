"""Machines that stop reporting, found while readings stream in.

What is kept of a machine is where it did report: runs of readings without a
silence, each with its first and last instant. A late reading that falls
between two runs lengthens or joins them, or is a run of its own, so alerts are
withdrawn, shortened or split however late it comes. State grows with the
number of silences, not with the readings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import hour_bucket
from spindlewise.operators.ingest import validate_telemetry
from spindlewise.streaming.sinks import write_epoch

RUN_SCHEMA = "machine_id string, first timestamp_ntz, last timestamp_ntz, epoch long"
SILENCE = "INTERVAL '12' HOUR"


def reporting_spans(readings: DataFrame) -> DataFrame:
    """First and last instant of each machine's readings in every hour."""
    return readings.groupBy("machine_id", hour_bucket("ts").alias("_hour")).agg(F.min("ts").alias("first"), F.max("ts").alias("last")).drop("_hour")


def join_runs(spans: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Join spans of a machine that no silence parts; exactly ``silence`` is none."""
    in_time = Window.partitionBy("machine_id").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    parted = F.coalesce((F.col("first") > before + F.expr(silence)).cast("int"), F.lit(1))
    runs = spans.withColumn("_parted", parted).withColumn("_run", F.sum("_parted").over(in_time))
    return runs.groupBy("machine_id", "_run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def silences(runs: DataFrame, silence: str = SILENCE) -> DataFrame:
    """What lies between a machine's runs, and after its last one up to the latest instant of any machine."""
    latest = runs.agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("machine_id").orderBy("first"))
    found = runs.select("machine_id", F.col("last").alias("silent_since"), resumed.alias("resumed_at"))
    return found.filter(F.col("resumed_at").isNotNull() | (F.lit(latest).cast("timestamp_ntz") > F.col("silent_since") + F.expr(silence)))


def saved_runs(spark, folder: str, epoch: int | None = None) -> DataFrame:
    """The runs as of one micro-batch, by default the last."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(folder)
    if epoch is None:
        epoch = runs.agg(F.max("epoch")).first()[0]
    return runs.filter(F.col("epoch") == epoch).drop("epoch")


def silence_sink(runs_folder: str, changes_folder: str, silence: str = SILENCE) -> Callable[[DataFrame, int], None]:
    """Update the runs with each micro-batch and write the alerts that it raises and withdraws.

    Every batch starts from the runs of the one before, so a repeated batch writes the same again.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        spans = reporting_spans(validate_telemetry(batch).good)
        before = saved_runs(spark, runs_folder, epoch - 1) if epoch else spans.limit(0)
        write_epoch(join_runs(before.unionByName(spans), silence), runs_folder, epoch)
        old, new = silences(before, silence), silences(saved_runs(spark, runs_folder, epoch), silence)
        write_epoch(new.exceptAll(old).withColumn("change", F.lit("raised")).unionByName(
            old.exceptAll(new).withColumn("change", F.lit("withdrawn"))), changes_folder, epoch)
    return handle
