"""Exact quantiles with linear interpolation, computed without one big group.

The usual exact aggregate keeps every distinct value of a column in one task.
Here mergeable sketches first give two values close below and above each wanted
rank, as close as the error of a sketch allows. If few enough rows lie between
them, these are counted by value and the rank is picked from the counts.
Otherwise one more pass counts exactly what lies below, at and between the two,
and another sketch narrows the search about a thousandfold. So two passes do for
some hundred million rows, no pass moves single values, but for the last few, and
the range of the values does not matter: infinite ones are values as any.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are moved only when at most about this many rows are left for a rank.
FINAL_ROWS = 100_000
#: The error of a sketch is one in so many rows.
ACCURACY = 10_000
#: Bounds lie one in so many rows below and above a rank: far enough for a sketch not to miss it.
STEPS = ACCURACY // 4


def _around(share: float) -> tuple[float, float]:
    return max(share - 1 / STEPS, 0.0), min(share + 1 / STEPS, 1.0)


def _sketch(shares: set[float]) -> Column:
    """Sketched values around each of these shares of a group's rows, and its least and largest, by share."""
    asked = sorted({0.0, 1.0}.union(*map(_around, shares)))
    return F.map_from_arrays(F.array(*map(F.lit, asked)), F.percentile_approx("v", asked, ACCURACY)).alias("sketch")


@dataclass
class _Search:
    """Bounds of the values at ranks ``rank`` and ``rank + 1``; they lie strictly inside unless ``closed``."""

    rank: int
    last: int
    low: float | None = None
    high: float | None = None
    below: int = 0
    between: int = 0
    closed: bool = False

    def approach(self, rows: int, share: float, sketch: dict[float, float]) -> bool:
        """Narrow to the values around ``share`` of the rows inside; returns whether many rows may be left between them."""
        few = rows < 4 * STEPS  # where a step is no more than some rows, ranks are too coarse
        start, end = (0.0, 1.0) if few else _around(share)
        self.low, self.high = sketch[start], sketch[end]
        return not few and (end - start) * rows > FINAL_ROWS

    def settle(self, below: int, at_low: int, between: int, at_high: int, least: float | None, most: float | None) -> None:
        """Use exact counts to close the bounds, or to go on strictly between them."""
        inside, above = below + at_low, below + at_low + between
        if not below <= self.rank <= self.last < above + at_high:
            raise ArithmeticError("a quantile sketch missed its rank")
        if self.last < inside:
            self.high = self.low
        elif self.rank >= above:
            self.low = self.high
        elif self.rank < inside:
            self.high = self.high if least is None else least
        elif self.last >= above:
            self.low = most
        elif between > FINAL_ROWS:
            self.below, self.between = inside, between
            return
        self.closed = True


def _bounded(values: DataFrame, searches: dict) -> DataFrame:
    """``values`` with the bounds of each search in their group."""
    rows = [(g, q, s.low, s.high) for (g, q), s in searches.items()]
    bounds = values.sparkSession.createDataFrame(rows, f"g {values.schema['g'].dataType.simpleString()}, q double, low double, high double")
    return values.join(F.broadcast(bounds), "g")


def exact_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float]) -> DataFrame:
    """Rows ``(group, q, value, n)`` with the q-quantile of ``value`` per ``group``
    (linear interpolation between closest ranks; NULL and NaN skipped).

    The number of groups must be small (it is a handful of sensor columns).
    ``df`` is read two to four times, so save it first if it is costly to make.
    """
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).filter("v IS NOT NULL AND NOT isnan(v)")
    size = F.count(F.lit(1)).alias("n")
    sizes, searches, wide = {}, {}, {}
    for row in values.groupBy("g").agg(size, _sketch(set(map(float, probabilities)))).collect():
        sizes[row.g] = row.n
        for q in probabilities:
            place = q * (row.n - 1)
            search = searches[row.g, float(q)] = _Search(math.floor(place), math.ceil(place))
            if search.approach(row.n, float(q), row.sketch):
                wide[row.g, float(q)] = search
    while wide:
        inside = (F.col("v") > F.col("low")) & (F.col("v") < F.col("high"))
        counts = _bounded(values, wide).groupBy("g", "q").agg(
            F.count_if(F.col("v") < F.col("low")), F.count_if(F.col("v") == F.col("low")), F.count_if(inside),
            F.count_if((F.col("v") == F.col("high")) & (F.col("low") < F.col("high"))), F.min(F.when(inside, F.col("v"))), F.max(F.when(inside, F.col("v"))))
        for g, q, *found in counts.collect():
            wide[g, q].settle(*found)
        shares = {k: (s.rank - s.below) / s.between for k, s in wide.items() if not s.closed}
        wide = {k: wide[k] for k in shares}
        if wide:
            rows = _bounded(values, wide).filter(inside).groupBy("g", "q").agg(size, _sketch(set(shares.values()))).collect()
            wide = {(r.g, r.q): wide[r.g, r.q] for r in rows if wide[r.g, r.q].approach(r.n, shares[r.g, r.q], r.sketch)}

    # All rows below the bounds count as one value, the null one.
    near = _bounded(values, searches).filter("v <= high").groupBy("g", "q", F.when(F.col("v") >= F.col("low"), F.col("v")).alias("v")).agg(size)
    up_to = Window.partitionBy("g", "q").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranks = values.sparkSession.createDataFrame([(g, q, s.rank, s.last) for (g, q), s in searches.items()],
                                                f"g {values.schema['g'].dataType.simpleString()}, q double, rank long, last long")
    at = lambda rank: F.min_by("v", F.when(F.col("up_to") > F.col(rank), F.col("up_to"))).alias(rank)
    found = near.withColumn("up_to", F.sum("n").over(up_to)).join(F.broadcast(ranks), ["g", "q"]).groupBy("g", "q").agg(at("rank"), at("last"))
    out = []
    for g, q, low, high in found.collect():
        if low is None or high is None:
            raise ArithmeticError("a quantile sketch missed its rank")
        part = q * (sizes[g] - 1) % 1
        out.append((g, q, low if low == high or not part else low + part * (high - low), sizes[g]))
    return df.sparkSession.createDataFrame(out, f"{group} {values.schema['g'].dataType.simpleString()}, q double, value double, n long")
