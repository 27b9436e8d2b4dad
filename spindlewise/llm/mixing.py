"""Mixing of sources to target weights.

Sources hang in a tree, such as domain, language and source. The token budget
runs from the root to the leaves: siblings share their parent's budget by
weight, but none gets more than its own texts can supply in the allowed
epochs. What one cannot use goes to its siblings first; since a parent's
supply is the sum of its children's, only what no sibling can use moves up to
the parent's siblings.

Each leaf then reads its documents in a seeded random order, again in each
epoch, until its budget is spent: whole epochs take every document, the last
one a prefix of the order.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved


def _node(levels: list[str], depth: int) -> Column:
    """Name of the node ``depth`` steps below the root; nulls are values of their own."""
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels[:depth]])) if depth else F.lit("[]")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 total: Column, max_epochs: float, smoothing: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (``levels`` and ``tokens``): the tokens each may spend."""
    listed = F.create_map(*[F.lit(x) for path, w in weights.items() for x in (_path_name(path), float(w))]) if weights else None
    budgets = leaves.agg(F.sum("tokens").alias("tokens")).select(F.lit("[]").alias("parent"), total.cast("double").alias("given"))
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(_node(levels, depth).alias("node"), _node(levels, depth - 1).alias("parent")).agg(
            F.sum("tokens").alias("tokens"))
        usual = F.pow(F.col("tokens").cast("double"), F.lit(smoothing))
        nodes = nodes.select("node", "parent", (F.col("tokens") * float(max_epochs)).alias("supply"),
                             (F.coalesce(F.try_element_at(listed, F.col("node")), usual) if weights else usual).alias("weight"))
        nodes = nodes.filter("weight > 0 and supply > 0").join(budgets, "parent")
        # Those with the least supply for their weight run dry first.
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.col("supply") / F.col("weight"), "node")
        spent = F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("supply")
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("dry", F.col("supply") * left <= F.col("weight") * (F.col("given") - spent))
        rest = F.col("given") - F.coalesce(F.sum(F.when(F.col("dry"), F.col("supply"))).over(siblings), F.lit(0.0))
        share = F.col("weight") / F.sum(F.when(~F.col("dry"), F.col("weight"))).over(siblings)
        budgets = nodes.select(F.col("node").alias("parent"), F.when(F.col("dry"), F.col("supply")).otherwise(rest * share).alias("given"))
    return leaves.withColumn("parent", _node(levels, len(levels))).join(budgets, "parent", "left").select(
        F.col("parent").alias("leaf"), *levels, "tokens", F.coalesce(F.floor(F.col("given") + 1e-6), F.lit(0)).alias("budget"))


def _path_name(path: tuple[str, ...]) -> str:
    import json
    return json.dumps(list(path), ensure_ascii=False, separators=(",", ":"))


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float] | None = None,
                id_col: str = "doc_id", text_col: str = "text", share: float = 1.0, max_epochs: float = 4.0,
                smoothing: float = 0.7, seed: int = 0) -> DataFrame:
    """Choose how often each document is read so that sources meet their target weights.

    ``levels`` names the tree's levels from the top and the column of each.
    ``weights`` gives a node's weight among its siblings, by its path of values;
    a node not listed has its tokens to the power ``smoothing``. The budget is
    ``share`` times all tokens (white-space words), and no leaf is read more
    than ``max_epochs`` times.

    Returns one row for each document that is read: ``doc_id``, the levels,
    ``n_tokens`` and ``copies``. Leaves never exceed their budget; each may fall
    short of it by less than one document. Null levels form a node of their own.
    Documents without words, or without an id, are never chosen. Repeated rows
    are separate documents. Other columns are not read.
    """
    names = list(levels)
    # A word begins at each non-space that follows a space or the start.
    tokens = F.regexp_count(F.col(text_col).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), *[c.alias(n) for n, c in levels.items()], F.coalesce(tokens, F.lit(0)).cast("long").alias("n_tokens"))
    rows = saved(rows.filter("n_tokens > 0"), "mix_documents")
    leaves = saved(leaf_budgets(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")), names, weights or {},
                                F.col("tokens") * float(share), max_epochs, smoothing), "mix_leaves")

    # Tokens before each document are counted in small random sets, then shifted by the sets before.
    sets = isqrt(rows.count()) + 1
    plan = leaves.select("leaf", F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("epochs"),
                         F.expr("budget % tokens").alias("last_tokens"))
    rows = rows.withColumn("leaf", _node(names, len(names))).join(plan, "leaf")
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "epochs", "doc_id"))
    rows = rows.withColumn("part", F.pmod("draw", F.lit(sets)))
    sums = rows.groupBy("leaf", "part").agg(F.sum("n_tokens").alias("sum"))
    before = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("leaf", "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    within = F.sum("n_tokens").over(Window.partitionBy("leaf", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("end", within).join(sums, ["leaf", "part"])
    chosen = (F.col("offset") + F.col("end") <= F.col("last_tokens")).cast("int")
    return rows.select("doc_id", *names, "n_tokens", (F.col("epochs") + chosen).alias("copies")).filter("copies > 0")
