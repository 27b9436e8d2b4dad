"""Search for benchmark items inside documents, to keep them out of training data.

Containment search with size-partitioned MinHash sketches. Items are split by
their number of distinct word shingles into partitions that double in size.
The sketch of an item is the bottom of its hashed shingles, as many as an item
of that partition could miss at the wanted containment plus one. A document
that contains the item therefore holds at least one shingle of the sketch,
however long it is, so no match is lost. Documents that hit a sketch are then
checked on all shingles of the item, by text. An item too short for a shingle
is one run of its own length, looked up among the documents' runs of that length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import at_hand, saved

_SPACES = r"' \t\n\x0B\f\r'".replace(r"\x0B", "\\u000B").replace(r"\f", "\\u000C")


def _shingles(texts: DataFrame, key: str, width: int, whole: bool = False) -> DataFrame:
    """``key``, ``hash`` and ``shingle`` for each run of ``width`` words of ``text``; if ``whole``, of texts that are just one.

    The words pass through a generator, so they are split once for each text.
    """
    words = F.split(F.expr(f"trim(BOTH {_SPACES} FROM lower(text))"), r"[\x20\x09-\x0D]+")
    split = texts.select(key, F.explode(F.array(words)).alias("words"))
    split = split.filter((F.size("words") == width) & (F.col("words")[0] != "") if whole else F.size("words") >= width)
    placed = split.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - width)).alias("at"))
    run: list[Column] = [F.col("words")[F.col("at") + k] for k in range(width)]
    return placed.select(key, F.xxhash64(*run).alias("hash"), F.concat_ws(" ", *run).alias("shingle"))


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", width: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds >= ``percent`` % of the shingles.

    Returns ``doc_id``, ``item_id``, ``shared`` and ``item_shingles``, each pair
    once. Case and kind of white space do not matter. An item with
    fewer than ``width`` words is one shingle. Null and empty texts and rows
    without an id match nothing. Rows that share an id count as one document or
    item. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null")
    items = items.select(F.col(item_col).alias("item_id"), F.col("text")).filter("item_id is not null")

    parts = _shingles(items, "item_id", width).withColumn("width", F.lit(width))
    for short in range(1, width):
        parts = parts.unionByName(_shingles(items, "item_id", short, whole=True).withColumn("width", F.lit(short)))
    parts = parts.distinct()
    own = Window.partitionBy("item_id")
    parts = parts.withColumn("item_shingles", F.count(F.lit(1)).over(own))
    parts = parts.withColumn("partition_top", F.pow(F.lit(2.0), F.ceil(F.log2("item_shingles"))).cast("long"))
    sketch = F.col("partition_top") - F.ceil(F.col("partition_top") * percent / 100) + 1
    parts = saved(parts.withColumn("in_sketch", F.row_number().over(own.orderBy("hash", "shingle")) <= sketch),
                  "benchmark_shingles")
    widths = sorted(r.width for r in parts.select("width").distinct().collect()) or [width]
    runs = reduce(DataFrame.unionByName, [_shingles(docs, "doc_id", w) for w in widths])
    hits = runs.select("doc_id", "hash").join(
        at_hand(parts.filter("in_sketch").select("hash", "item_id")), "hash")
    candidates = saved(hits.select("doc_id", "item_id").distinct(), "benchmark_candidates")

    wanted = parts.join(candidates.select("item_id").distinct(), "item_id", "left_semi")
    found = runs.join(
        at_hand(wanted.select("hash", "shingle", "item_id", "item_shingles")), ["hash", "shingle"])
    found = found.groupBy("doc_id", "item_id", "hash", "shingle").agg(F.first("item_shingles").alias("item_shingles"))
    found = found.join(candidates, ["doc_id", "item_id"], "left_semi")
    counted = found.groupBy("doc_id", "item_id").agg(
        F.count(F.lit(1)).alias("shared"), F.first("item_shingles").alias("item_shingles"))
    return counted.filter(f"100 * shared >= {percent} * item_shingles")
