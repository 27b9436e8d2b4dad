import hashlib
import random

from pyspark.sql.types import LongType, StringType, StructField, StructType

from spindlewise.llm.jobs import share_openings
from spindlewise.llm.prefix_trie import subtree_sums, with_place

TURNS = StructType([StructField("conv_id", LongType()), StructField("turn", LongType()), StructField("role", StringType()),
                    StructField("text", StringType()), StructField("node", StringType())])


def expected_nodes(talks):
    """Every prefix of every conversation, by brute force."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(path))
        rows.add((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                  sum(1 for p in members if p and p[:-1] == path), len(leaves),
                  sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_nodes_equal_brute_force(spark):
    # Turns made up for the test: few different ones, so that openings are shared.
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["a", "é", ""])) for _ in range(rng.choice([0, 1, 2, 5, 9]))] for c in range(40)}
    talks[50] = talks[51] = talks[7] = [("user", "same")] * 40
    talks[52] = talks[50][:33]
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "of nobody", "x"))
    found = share_openings(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == expected_nodes(talks)


def test_no_conversations_have_no_nodes(spark):
    assert share_openings(spark.createDataFrame([], TURNS)).count() == 0


def test_places_restart_for_each_key_and_nulls_come_first(spark):
    rows = spark.createDataFrame([(1, 5), (1, None), (1, 5), (2, 3)], "k long, t long")
    assert sorted(map(tuple, with_place(rows, "k", ["t"]).collect()), key=str) == sorted(
        [(1, None, 1), (1, 5, 2), (1, 5, 3), (2, 3, 1)], key=str)


def test_sums_of_long_chains_and_wide_nodes(spark):
    # A chain of 300 nodes, with a fan of 20 leaves below node 150.
    edges = [(k, k - 1 if k else None, k, 1) for k in range(300)] + [(1000 + k, 150, 151, 1) for k in range(20)]
    sums = {r.node: r.n for r in subtree_sums(spark.createDataFrame(edges, "node long, parent long, depth long, n long"), ["n"]).collect()}
    assert sums == {k: 300 - k + (20 if k <= 150 else 0) for k in range(300)} | {1000 + k: 1 for k in range(20)}
