"""Even shards that keep equal texts together.

Texts are ordered by hash and gathered into a fixed number of atomic groups,
with equal texts always in the same one. A contiguous partition of those
groups into shards is sought whose largest shard is as small as possible: the
smallest feasible capacity is found by binary search, each capacity is checked
by filling shards greedily, and the cuts are then made within it.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved

#: Atomic groups; their sizes are all that reaches the driver.
GROUPS = 1 << 16


def _greedy_ends(sums: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Ends of greedily filled shards; ``sums`` holds 0 and the running sums of the sizes."""
    ends, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(sums, sums[at] + capacity, side="right")) - 1
        ends.append(at)
    return ends


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` runs so that the largest run is smallest.

    Returns the end of each run. Within that smallest capacity, each cut lies
    as near as it can to an even share of what is left.
    """
    sums = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    last = len(sizes)
    low, high = int(max(sizes, default=0)), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if _greedy_ends(sums, middle, shards)[-1] == last:
            high = middle
        else:
            low = middle + 1
    # The earliest each shard may end, so that the rest still fits.
    mirrored = sums[-1] - sums[::-1]
    earliest = [last - e for e in _greedy_ends(mirrored, low, shards)][::-1][1:] + [last]
    cuts, at = [], 0
    for k, first in enumerate(earliest):
        fits = int(np.searchsorted(sums, sums[at] + low, side="right")) - 1
        even = sums[at] + (sums[-1] - sums[at]) / (shards - k)
        near = int(np.searchsorted(sums, even))
        if near > at and even - sums[near - 1] < sums[min(near, last)] - even:
            near -= 1
        at = min(max(near, first, at), fits)
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """Give each document a shard and a gapless place in it; shards are near equal in bytes.

    Returns one row for each input row: ``doc_id``, ``size`` (UTF-8 bytes of
    the text plus 1), ``text_crc32``, ``law`` (always ``bytes``), ``shard``,
    ``slot`` (from 0 in each shard) and ``grown_shard`` (null: adding a shard
    deals all texts anew). Null texts count as empty. Equal texts share a
    shard, so a text with many copies can make its shard larger than the
    others. Null and repeated ids are kept. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("text_group"))
    rows = saved(rows, "shard_sizes")
    sizes, total = np.zeros(GROUPS, dtype=np.int64), 0
    for group, size, count in rows.groupBy("text_group").agg(F.sum("size"), F.count(F.lit(1))).collect():
        sizes[group] = size
        total += count
    shard = sum(((F.col("text_group") >= cut).cast("int") for cut in minimax_cuts(sizes, shards)[:-1]), F.lit(0))

    # Places are counted in small random sets of a shard, then shifted by the sets before.
    sets = isqrt(total) + 1
    rows = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(sets)))
    counts = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("count"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
