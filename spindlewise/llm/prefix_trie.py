"""Trie of the openings that conversations share, with totals of every subtree.

A node stands for one sequence of first turns. It is found by a running hash
over each conversation's turns, so equal openings meet in one aggregation,
however long they are.

Subtree totals come from parallel tree contraction. Each round first rakes the
leaves, which hand their totals to their parents, and then compresses chains:
of two neighbours that each have just one child, the lower is folded into the
upper. A tree of any shape, also one very long conversation, is gone after a
number of rounds that grows with the logarithm of its size. Then the folded
nodes are unfolded in reverse order, each from the total of the node that was
below it. Every step is an aggregation or a join on unique nodes, so a node
with very many children is no burden to one task.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved

#: Nodes with this many children are looked up in a broadcast table: there is
#: at most one of them for that many nodes.
MANY_CHILDREN = 100_000


def _dealt(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their position from 1 among those of their ``key``, and the ``part`` they lie in.

    Parts are ranges of the order, so the rows of one busy key spread over tasks.
    """
    rows = saved(rows.repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()), "ordered_rows")
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(key, "part").agg(F.count(F.lit(1)).alias("n")).select(
        key, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))
    return rows.withColumn("place", place).join(earlier, [key, "part"]).withColumn(
        "place", F.col("earlier") + F.col("place")).drop("earlier")


def with_place(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add ``place``: the position, from 1, of each row among those of its ``key``; nulls come first."""
    return _dealt(rows, key, order).drop("part")


def _openings(turns: DataFrame) -> DataFrame:
    """The opening that ends at each turn, and the one before it, both named by 128 bits."""
    turns = _dealt(turns, "conv_id", ["turn", "x", "y"])
    turns = turns.select("conv_id", "part", "place", "size", F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y"))
    parts = turns.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("conv_id", "part", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "xy"])
    so_far = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"x_here": F.bit_xor("x").over(so_far), "y_here": F.bit_xor("y").over(so_far)})
    high, low = (F.col(f"{c}_here").bitwiseXOR(F.col(f"{c}_before")) for c in "xy")
    return turns.join(parts, ["conv_id", "part"]).select(
        "conv_id", F.col("place").alias("depth"), high.alias("high"), low.alias("low"),
        high.bitwiseXOR(F.col("x")).alias("high_above"), low.bitwiseXOR(F.col("y")).alias("low_above"), "size")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add each node's parent and the parent's smallest conversation."""
    parents = nodes.filter("n_children > 0").select(
        F.col("high").alias("high_above"), F.col("low").alias("low_above"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    busy, above = F.broadcast(parents.filter(F.col("siblings") >= MANY_CHILDREN)), ["high_above", "low_above"]
    return nodes.join(busy, above).unionByName(
        nodes.join(busy, above, "left_anti").join(parents.filter(F.col("siblings") < MANY_CHILDREN), above, "left"))


def subtree_sums(tree: DataFrame, sums: list[str]) -> DataFrame:
    """Sum up columns over each node's subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null at a root), ``depth`` and the long
    columns ``sums``. Returns ``node`` and the sums.
    """
    children = tree.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("children"), F.bit_xor("node").alias("only"))
    # ``only`` is the XOR of all children that are left: of a single one, its name.
    tree = tree.select("node", "parent", "depth", *sums).join(children, "node", "left").fillna(0, ["children"])
    tree = saved(tree, "trie_tree")
    bits = max(1, int(tree.agg(F.max("depth")).first()[0] or 0).bit_length())
    finished, folded = [], []
    for step in count():
        leaves = tree.filter("children = 0")
        finished.append(leaves.select("node", *sums))
        given = leaves.groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("fewer"), F.bit_xor("node").alias("gone"), *[F.sum(c).alias(f"{c}_more") for c in sums])
        tree = tree.filter("children > 0").join(given, "node", "left").fillna(0, ["fewer", "gone", *[f"{c}_more" for c in sums]])
        tree = saved(tree.select("node", "parent", "depth", *[(F.col(c) + F.col(f"{c}_more")).alias(c) for c in sums],
                                 (F.col("children") - F.col("fewer")).alias("children"),
                                 F.col("only").bitwiseXOR(F.col("gone")).alias("only")), "trie_raked")
        if tree.isEmpty():
            break
        # One bit of the depth tells neighbours apart; any two differ in some bit.
        chain = tree.filter("children = 1").withColumn("lower", F.shiftright("depth", step % bits).bitwiseAND(F.lit(1)) == 1)
        upper = chain.filter("not lower").select(F.col("only").alias("node"), F.col("node").alias("over"))
        pairs = saved(chain.filter("lower").join(upper, "node").select(
            "node", "over", F.col("only").alias("under"), *sums), "trie_folded")
        folded.append(pairs)
        nothing = F.lit(None).cast("long")
        news = pairs.select(F.col("over").alias("node"), nothing.alias("new_parent"), F.col("under").alias("new_only"),
                            *[F.col(c).alias(f"{c}_more") for c in sums])
        news = news.unionByName(pairs.select(F.col("under").alias("node"), F.col("over").alias("new_parent"), nothing.alias("new_only"),
                                             *[F.lit(0).cast("long").alias(f"{c}_more") for c in sums]))
        news = news.groupBy("node").agg(F.max("new_parent").alias("new_parent"), F.max("new_only").alias("new_only"),
                                        *[F.sum(f"{c}_more").alias(f"{c}_more") for c in sums])
        tree = tree.join(pairs.select("node"), "node", "left_anti").join(news, "node", "left")
        tree = saved(tree.select("node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "children",
                                 F.coalesce("new_only", "only").alias("only"),
                                 *[(F.col(c) + F.coalesce(f"{c}_more", F.lit(0))).alias(c) for c in sums]), "trie_compressed")
    totals = reduce(DataFrame.unionByName, finished)
    for pairs in reversed(folded):
        below = totals.select(F.col("node").alias("under"), *[F.col(c).alias(f"{c}_below") for c in sums])
        totals = totals.unionByName(saved(pairs.join(below, "under").select(
            "node", *[(F.col(c) + F.col(f"{c}_below")).alias(c) for c in sums]), "trie_unfolded"))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Trie of shared openings: its nodes, and the node at which each conversation ends.

    Turns are ordered by ``turn_col``, nulls first; turns with equal values
    come in a fixed order. Null roles and texts count as empty. Rows without an
    id are left out; repeated rows are turns of their own. ``conversations``
    lists ids, so that those without turns are members too. Without any
    conversation there is no root. Other columns are not read.

    Nodes have ``high`` and ``low`` (the node's name), ``conv_id`` (smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes``: what reusing shared turns saves in the
    subtree. Ends have ``conv_id``, ``high`` and ``low``.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    turns = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.xxhash64(F.lit(0), *said).alias("x"),
        F.xxhash64(F.lit(1), *said).alias("y"), F.octet_length(said[1]).cast("long").alias("size"))
    openings = saved(_openings(turns), "trie_openings")
    ids = openings.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(id_col).cast("long").alias("conv_id")).filter("conv_id is not null"))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    openings = openings.unionByName(ids.distinct().select(
        "conv_id", zero.alias("depth"), zero.alias("high"), zero.alias("low"), none.alias("high_above"), none.alias("low_above"), zero.alias("size")))

    nodes = openings.groupBy("high", "low").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "high_above", "low_above", "size")])
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "trie_nodes")
    children = nodes.groupBy(F.col("high_above").alias("high"), F.col("low_above").alias("low")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(_with_parents(nodes.join(children, ["high", "low"], "left").fillna(0, ["n_children"])), "trie_linked")

    own = nodes.select("node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_bytes"))
    nodes = nodes.join(subtree_sums(own, ["n_leaves", "saved_bytes"]), "node").select(
        "high", "low", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    last = F.max(F.struct("depth", "high", "low")).alias("last")
    return nodes, openings.groupBy("conv_id").agg(last).select("conv_id", "last.high", "last.low")
