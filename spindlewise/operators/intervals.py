"""Periods of overheating, and how many machines overheat at the same time.

Overlaps are counted, never listed: where many machines overheat at once, the
pairs of periods would outgrow any table. All starts and ends are put in one
order over the whole fleet instead, with running totals of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import day_bucket
from spindlewise.operators.ranking import with_running_totals
from spindlewise.operators.sequence import with_next_later
from spindlewise.session import cut_lineage


def overheat_periods(labelled: DataFrame) -> DataFrame:
    """From each machine's first overheat after a normal reading (or after none) to its next normal reading.

    ``ended`` is NULL for a period that has not ended yet.
    """
    rows = labelled.select("machine_id", "ts", "overheat", day_bucket("ts").alias("_day"))
    rows = rows.withColumn("_before", F.lag("overheat").over(Window.partitionBy("machine_id", "_day").orderBy("ts")))
    days = rows.groupBy("machine_id", "_day").agg(F.max_by("overheat", "ts").alias("_last"))
    days = days.select("machine_id", "_day", F.lag("_last").over(Window.partitionBy("machine_id").orderBy("_day")).alias("_day_before"))
    changes = rows.join(days, ["machine_id", "_day"]).filter(
        F.col("overheat") != F.coalesce("_before", "_day_before", F.lit(0))).select("machine_id", "ts", "overheat")
    return with_next_later(changes, "machine_id", "ts", F.col("ts"), "ended").filter("overheat = 1").select(
        "machine_id", F.col("ts").alias("started"), "ended")


def with_overlaps(periods: DataFrame) -> DataFrame:
    """Add ``overlaps``, the periods of other machines that share an instant with
    this one, and ``peak``, the most machines overheating at one instant of it.

    A period holds its start but not its end, so ends sort before starts of the
    same instant. Those that overlap a period began before its end and had not
    ended by its start. For the peak, places in the order are grouped by powers
    of two, so that a period of any length is covered by a few groups.
    """
    edges = F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("is_start")),
                    F.struct(F.col("ended").alias("at"), F.lit(0).alias("is_start")))
    order = [F.asc_nulls_last("at"), F.asc("is_start"), F.asc("machine_id"), F.asc("started")]
    events = cut_lineage(with_running_totals(
        periods.select("*", F.inline(edges)), order, {"place": F.lit(1), "begun": F.col("is_start")}))

    first = F.max(F.when(F.col("is_start") == 1, F.col("place")))
    over_by_then = F.max(F.when(F.col("is_start") == 1, F.col("place") - F.col("begun")))
    begun_by_end = F.max(F.when(F.col("is_start") == 0, F.col("begun")))
    spans = events.groupBy("machine_id", "started", "ended").agg(
        first.alias("first"), F.max("place").alias("end"), (begun_by_end - over_by_then - 1).alias("overlaps"))

    places = events.agg(F.max("place")).first()[0] or 1
    groups = events.filter("is_start = 1").select(
        F.explode(F.sequence(F.lit(0), F.lit(places.bit_length()))).alias("level"), "place", "begun").groupBy(
        "level", F.expr("shiftright(place, level)").alias("group")).agg(F.max(F.expr("2 * begun - place")).alias("active"))
    cover = spans.select("machine_id", "started", "first", "end", F.explode(F.expr("sequence(0, length(bin(end - first)) - 1)")).alias("level"))
    cover = cover.withColumns({"low": F.expr("shiftright(first + shiftleft(1L, level) - 1, level)"), "high": F.expr("shiftright(end, level)")})
    cover = cover.filter("low < high").select("machine_id", "started", "level", F.explode(F.expr(
        "array_compact(array(if(low % 2 = 1, low, NULL), if(high % 2 = 1, high - 1, NULL)))")).alias("group"))
    peaks = cover.join(groups, ["level", "group"]).groupBy("machine_id", "started").agg(F.max("active").alias("peak"))
    return spans.join(peaks, ["machine_id", "started"]).select("machine_id", "started", "ended", "overlaps", "peak")
