import random

import numpy as np
import pytest

from spindlewise.llm import top_products as search
from spindlewise.llm.jobs import search_embeddings
from spindlewise.llm.top_products import top_products

ROWS = "vec_id long, vector array<long>, score int, bucket int"  # the last two clash with internal names


def expected(vectors, queries, k):
    found = set()
    for own, q in {i: v for i, v, *_ in queries if i is not None and v and None not in v}.items():
        products = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v, *_ in vectors
                          if i is not None and i != own and v and None not in v and len(v) == len(q))
        found |= {(own, rank, i, -score) for rank, (score, i) in enumerate(products[:k], 1)}
    return found


def made_up_vectors():
    """Clusters, copies, a wide range of lengths, zeros, nulls and another size."""
    rng = random.Random(1)
    centres = [[rng.randint(-40, 40) for _ in range(8)] for _ in range(6)]
    rows = []
    for k in range(700):
        far = rng.choice([1, 1, 2, 9])
        rows.append((k, [far * (x + rng.randint(-3, 3)) for x in rng.choice(centres)], 1, 1))
    rows += [(1000 + k, [50, 1, 1, 1, 1, 1, 1, 1], 1, 1) for k in range(200)]
    rows += [(2000, [0] * 8, 1, 1), (2001, None, 1, 1), (2002, [1, None], 1, 1), (2003, [3, 4], 1, 1), (2004, [], 1, 1), (None, [1] * 8, 1, 1)]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_results_equal_brute_force(spark, monkeypatch, small):
    if small:  # many buckets, blocks and runs
        for name, value in {"LEADING": 30, "BUCKET_ROWS": 200, "QUERY_ROWS": 20, "RUN_ROWS": 40}.items():
            monkeypatch.setattr(search, name, value)
    rows = made_up_vectors()
    queries = rows[::15] + rows[-6:] + rows[:1]
    found = top_products(spark.createDataFrame(rows, ROWS), spark.createDataFrame(queries, ROWS), 10).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows, queries, 10)


def test_large_components_stay_exact(spark):
    rows = [(k, [10**9 + k, 3 * 10**8 - 7 * k], 1, 1) for k in range(50)]
    data = spark.createDataFrame(rows, ROWS)
    assert {tuple(r) for r in top_products(data, data, 5).collect()} == expected(rows, rows, 5)


def test_no_vectors(spark):
    none = spark.createDataFrame([], ROWS)
    assert top_products(none, none).count() == 0


def test_embeddings_are_compared_in_steps(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = [(k, v.tolist()) for k, v in enumerate(rng.normal(0, 0.3, (90, 6)))] + [(100, None), (120, [float("nan")] * 6), (140, [None] * 6), (160, [float("inf")] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch_dir}/embeddings.parquet")
    steps = [(k, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for k, v in rows[:90]]
    assert {tuple(r) for r in search_embeddings(spark, scratch_dir).collect()} == expected(steps, steps[::20], 20)
