"""Exact search for the vectors with the largest inner products with given queries.

A long vector can have a large product with any query, a short one only if it
points the same way. So vectors are grouped into buckets of similar length,
longest first. A query's products with the longest vectors of all set a bar
that its best ones must reach. From the bar and a bucket's length follows the
least cosine that a vector there needs:

* above 1, the bucket is passed over;
* high, one coordinate is enough to rule most vectors out: it must lie close
  to the query's, and the bucket keeps its vectors in the order of each
  coordinate (coordinate pruning);
* otherwise, vectors that are too short are left out (length pruning).

What remains is multiplied out. Buckets and queries meet in blocks of bounded
size, and each block returns a query's best few.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved

#: Longest vectors, known to all tasks, that set the first bar.
LEADING = 4096
#: Vectors and queries that meet in one piece of work.
BUCKET_ROWS = 32_768
QUERY_ROWS = 4096
#: Vectors of similar length for which one way of pruning is chosen.
RUN_ROWS = 1024
#: From this cosine on, coordinates are looked at.
STEEP = 0.8
_SAFE = 2.0**53  # up to here, sums of whole doubles are exact
_LIMIT = 2**63 - 1


def _table(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit integers; larger ones become the largest."""
    reach = _lengths(queries).max(initial=0) * _lengths(vectors).max(initial=0)
    if reach < _SAFE:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    exact = np.dot(queries.astype(object), vectors.T.astype(object))
    return np.clip(exact, -_LIMIT, _LIMIT).astype(np.int64)


def _best(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` largest wanted scores; columns are in the order that settles ties."""
    many = np.flatnonzero(wanted.sum(axis=1) > k)
    if len(many):
        order = np.argsort(np.where(wanted[many], -scores[many], _LIMIT), axis=1, kind="stable")[:, :k]
        wanted[many] = False
        wanted[many[:, None], order] = True
    return np.nonzero(wanted)


class Bucket:
    """Vectors of similar length, in the order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lengths = _lengths(self.vectors)
        self.longest = self.lengths.max()
        self.directions = self.order = self.sorted = None

    def near(self, queries: np.ndarray, cosines: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries, and the vectors that may have the cosine each needs, judged by the query's largest coordinate."""
        if self.order is None:
            self.directions = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
            self.order = np.argsort(self.directions, axis=0)
            self.sorted = np.take_along_axis(self.directions, self.order, axis=0)
        units = queries / _lengths(queries)[:, None]
        focus = np.abs(units).argmax(axis=1)
        angle, spread = np.arccos(np.clip(units[np.arange(len(units)), focus], -1, 1)), np.arccos(np.clip(cosines, -1, 1))
        low, high = np.cos(np.minimum(angle + spread, np.pi)) - 1e-6, np.cos(np.maximum(angle - spread, 0)) + 1e-6
        side = 2 * focus + (units[np.arange(len(units)), focus] > 0)
        for end_of_axis in np.unique(side):
            own, axis = np.flatnonzero(side == end_of_axis), end_of_axis // 2
            begin, end = np.searchsorted(self.sorted[:, axis], (low[own].min(), high[own].max()))
            if begin < end:
                yield own, np.sort(self.order[begin:end, axis])


def _search(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = []
        if queries.num_rows and vectors.num_rows:
            query_ids, wanted, bar = queries["query_id"].to_numpy(), _table(queries["vector"]), queries["bar"].to_numpy().copy()
            query_lengths = np.maximum(_lengths(wanted), 1e-300)
            ids, found = vectors["vec_id"].to_numpy(), _table(vectors["vector"])
            order = np.argsort(-_lengths(found), kind="stable")
            for begin in range(0, len(order), RUN_ROWS):
                part = order[begin : begin + RUN_ROWS]
                bucket = Bucket(ids[part], found[part])
                # Cosine that a vector of the bucket needs; the margin covers rounding.
                cosine = bar / query_lengths / max(bucket.longest, 1e-300) * (1 - 1e-9)
                open_, steep = np.flatnonzero(cosine <= 1), cosine[cosine <= 1] >= STEEP
                if not len(open_):
                    break
                work = [(open_[steep][own], some) for own, some in bucket.near(wanted[open_[steep]], cosine[open_[steep]])] if steep.any() else []
                flat = open_[~steep]
                if len(flat):
                    shortest = (bar[flat] / query_lengths[flat]).min() * (1 - 1e-9)
                    work.append((flat, np.flatnonzero(bucket.lengths >= shortest)))
                for own, some in work:
                    scores = _products(wanted[own], bucket.vectors[some])
                    q, v = _best(scores, (scores >= bar[own][:, None]) & (query_ids[own][:, None] != bucket.ids[some][None, :]), k)
                    rows.append((query_ids[own[q]], bucket.ids[some[v]], scores[q, v]))
                    # With k results from here, the least of them is a bar for the rest.
                    full = np.bincount(q, minlength=len(own)) == k
                    least = np.full(len(own), _LIMIT)
                    np.minimum.at(least, q, scores[q, v])
                    bar[own[full]] = np.maximum(bar[own[full]], least[full])
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
    return run


def _bars(k: int, leading, starts: np.ndarray):
    """Add to each query the bar its best ``k`` reach at least, and how many buckets are long enough for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = leading.value
        for batch in batches:
            bars = np.full(batch.num_rows, -_LIMIT)
            queries = _table(batch.column(1)) if batch.num_rows else np.empty((0, 0))
            for begin in range(0, len(queries), 1024):
                part = slice(begin, begin + 1024)
                scores = _products(queries[part], vectors)
                scores[batch.column(0).to_numpy()[part, None] == ids[None, :]] = -_LIMIT
                if len(ids) >= k:
                    bars[part] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            least = np.maximum(bars, 0) / np.maximum(_lengths(queries), 1e-300) * (1 - 1e-9)
            buckets = np.searchsorted(-starts, -least, side="right")
            yield pa.record_batch([*batch.columns, pa.array(bars, pa.int64()), pa.array(buckets, pa.int32())],
                                  names=["query_id", "vector", "bar", "buckets"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each of ``queries``.

    Vectors hold whole numbers of up to 64 bits. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores are ranked by ``vec_id``.
    Rows with the query's own id are no results of it. Rows without an id, and
    vectors that are null, empty or hold a null, take no part. Vectors are
    compared with those of the same size. Products beyond 64 bits count as the
    largest. Other columns are not read; a repeated row of ``vectors`` is a
    result of its own, a repeated query is answered once.
    """
    def sound(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias(name), F.col(vector_col).cast("array<long>").alias("vector"))
        return rows.filter(f"{name} is not null and size(vector) > 0 and forall(vector, x -> x is not null)")

    vectors, queries = sound(vectors, "vec_id"), sound(queries, "query_id")
    results = [_of_one_size(vectors.filter(F.size("vector") == n), queries.filter(F.size("vector") == n), k)
               for (n,) in queries.select(F.size("vector")).distinct().collect()]
    if not results:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.col("vec_id").alias("score")).limit(0)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _of_one_size(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors, spark = vectors.withColumn("length", length), vectors.sparkSession
    order = [F.desc("length"), F.col("vec_id")]
    buckets = ceil(vectors.count() / BUCKET_ROWS) or 1
    vectors = saved(vectors.repartitionByRange(buckets, *order).withColumn("bucket", F.spark_partition_id()), "length_buckets")
    longest = {r.bucket: r.longest for r in vectors.groupBy("bucket").agg(F.max("length").alias("longest")).collect()}
    starts = np.zeros(max(longest, default=-1) + 1)
    starts[list(longest)] = list(longest.values())
    starts = np.maximum.accumulate(starts[::-1])[::-1]  # a range may be empty
    leading = vectors.orderBy(*order).limit(LEADING).select("vec_id", "vector").toArrow()
    leading = leading["vec_id"].to_numpy(), _table(leading["vector"])
    blocks = ceil(queries.count() / QUERY_ROWS) or 1
    queries = queries.dropDuplicates(["query_id"]).mapInArrow(
        _bars(k, spark.sparkContext.broadcast(leading), starts), "query_id long, vector array<long>, bar long, buckets int")
    queries = queries.filter("buckets > 0").withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    queries = queries.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))
    vectors = vectors.select("vec_id", "vector", "bucket", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = queries.groupBy("bucket", "block").cogroup(vectors.groupBy("bucket", "block")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
