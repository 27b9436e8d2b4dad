"""One-to-one matches of events that lie close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.functions.time import MICROS_PER_SECOND, epoch_micros
from spindlewise.session import cut_lineage


def nearest_pairs(left: DataFrame, right: DataFrame, key: str, seconds: int) -> DataFrame:
    """Match rows of ``left`` and ``right`` with the same ``key``, at most ``seconds`` apart, closest first.

    ``left`` has ``key`` and ``left_ts``, ``right`` has ``key`` and ``right_ts``,
    both without repeats. Of all pairs still possible the closest is matched,
    then the one with the earliest left and the earliest right row, until none
    is left. A pair that comes first for both of its rows is matched whatever
    happens elsewhere, so each round settles all of those at once.
    """
    width = seconds * MICROS_PER_SECOND
    near = left.withColumn("_us", epoch_micros("left_ts")).withColumn("_slot", F.explode(F.array(
        *[F.floor(F.col("_us") / width) + k for k in (-1, 0, 1)])))
    there = right.withColumn("_at", epoch_micros("right_ts")).withColumn("_slot", F.floor(F.col("_at") / width))
    pairs = near.join(there, [key, "_slot"]).withColumn("_apart", F.abs(F.col("_us") - F.col("_at"))).filter(F.col("_apart") <= width)
    pairs, matched = cut_lineage(pairs.select(key, "left_ts", "right_ts", "_apart")), []
    order = ["_apart", "left_ts", "right_ts"]
    first = [F.row_number().over(Window.partitionBy(key, side).orderBy(*order)) == 1 for side in ("left_ts", "right_ts")]
    while not pairs.isEmpty():
        ranked = pairs.withColumns({"_left_first": first[0], "_right_first": first[1]})
        found = cut_lineage(ranked.filter("_left_first AND _right_first").select(key, "left_ts", "right_ts"))
        matched.append(found)
        pairs = cut_lineage(pairs.join(found.select(key, "left_ts"), [key, "left_ts"], "left_anti").join(
            found.select(key, "right_ts"), [key, "right_ts"], "left_anti"))
    result = left.select(key, "left_ts").join(right.select(key, "right_ts"), key).limit(0) if not matched else matched[0]
    for more in matched[1:]:
        result = result.unionByName(more)
    return result
