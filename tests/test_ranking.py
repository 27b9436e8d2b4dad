"""The distributed global row number equals a plain sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from spindlewise.operators.ranking import with_global_row_number


def test_row_number_matches_sorted_positions(spark):
    # Many equal rates, a NULL rate and more partitions than distinct rates.
    rows = [(f"m{i:03d}", (i * 7) % 5 / 4.0 if i % 11 else None, i % 3) for i in range(120)]
    df = spark.createDataFrame(rows, "machine_id string, rate double, labelled int")
    order = [F.col("rate").desc(), F.col("labelled").desc(), F.col("machine_id").asc()]
    got = {r["machine_id"]: r["rank"] for r in with_global_row_number(df, order, partitions=16).collect()}

    def key(r):
        rate = r[1]
        return (rate is None, -(rate or 0.0), -r[2], r[0])

    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert got == want


def test_row_number_of_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "k string")
    assert with_global_row_number(empty, [F.col("k")]).count() == 0
    one = spark.createDataFrame([("a",)], "k string")
    assert [tuple(r) for r in with_global_row_number(one, [F.col("k")], partitions=4).collect()] == [("a", 1)]
