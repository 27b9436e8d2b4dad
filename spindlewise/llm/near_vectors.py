"""Near duplicates among embeddings.

Every vector is rotated at random; the signs of the result are its binary
code, and the share of its length that the code keeps is its correction
factor. With both, the inner product of another vector with the code gives an
unbiased estimate of their cosine and a bound on its error. Only pairs whose
bound reaches the wanted cosine are computed exactly.

Which pairs are estimated at all follows from the codes too: vectors meet if
they agree in one of several bands of code bits. The number of bits grows with
the number of vectors, and the number of bands is set so that a pair at the
wanted cosine meets with probability ``RECALL``. Equal vectors count once, and
large bands are split into blocks that are compared with each other.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.components import connected_components
from spindlewise.llm.storage import saved

RECALL = 0.999
#: Vectors of a label that share a band by chance, about.
BAND_ROWS = 256
#: Vectors compared with each other in one piece of work.
BLOCK_ROWS = 1024
#: Standard deviations within which an estimate is trusted.
CONFIDENCE = 4.0


def _rotation(size: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _band_keys(unit: np.ndarray, bits: int, bands: int) -> np.ndarray:
    """Code bits of each band; a new rotation follows when its signs are used up."""
    size = unit.shape[1]
    signs = [unit @ _rotation(size, seed) > 0 for seed in range(1, ceil(bits * bands / size) + 1)]
    signs = np.concatenate(signs, axis=1)[:, : bits * bands] if signs else np.zeros((len(unit), 0), bool)
    return (signs.reshape(len(unit), bands, bits) * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _compare(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of the unit vectors ``a`` and ``b`` have at least ``cosine``."""
    size = a.shape[1]
    turn = _rotation(size, 0)
    rotated, other = a @ turn, b @ turn
    code = np.where(rotated > 0, 1.0, -1.0) / np.sqrt(size)
    kept = (code * rotated).sum(axis=1, keepdims=True)  # correction factors
    estimate = (code @ other.T) / kept
    error = CONFIDENCE * np.sqrt(np.maximum(1 - kept * kept, 0)) / kept / np.sqrt(max(size - 1, 1))
    maybe = estimate + error >= cosine
    rows, columns = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
    links = np.zeros_like(maybe)
    links[np.ix_(rows, columns)] = a[rows] @ b[columns].T >= cosine
    return links & maybe


def _tree(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Few links between nodes that connect whatever ``links`` connects."""
    own, other = np.nonzero(links)
    low = {}
    out = []
    hub = np.full(links.shape[1], -1)
    for i, j in zip(own.tolist(), other.tolist(), strict=True):
        if hub[j] < 0:
            hub[j] = i
            out.append((int(rows[i]), int(columns[j])))
        elif (hub[j], i) not in low:
            low[(hub[j], i)] = True
            out.append((int(rows[hub[j]]), int(rows[i])))
    return out


def _block(cosine: float):
    """Compare the vectors of one band (or two of its blocks): for each node the
    copies it links to, and enough links to connect them (``other``)."""
    def run(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(node), -1)
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.int64).reshape(len(node), -1)
        band, left, right, own = table["band"][0].as_py(), table["left"][0].as_py(), table["right"][0].as_py(), table["block"].to_numpy()
        a = np.flatnonzero(own == left)
        b = a if left == right else np.flatnonzero(own == right)
        sums, edges = np.zeros(len(node), np.int64), []
        for x in (a[k : k + BLOCK_ROWS] for k in range(0, len(a), BLOCK_ROWS)):
            for y in (b[k : k + BLOCK_ROWS] for k in range(0, len(b), BLOCK_ROWS)):
                links = _compare(unit[x], unit[y], cosine)
                if left == right:
                    links &= node[x][:, None] < node[y][None, :]
                edges += _tree(links, node[x], node[y])
                for earlier in range(band):  # pairs that met in an earlier band are counted there
                    links &= keys[x, earlier][:, None] != keys[y, earlier][None, :]
                sums[x] += links @ copies[y]
                sums[y] += copies[x] @ links
        some = np.flatnonzero(sums)
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": np.concatenate((node[some], a)), "links": np.concatenate((sums[some], np.zeros(len(a), np.int64))),
                         "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(b, pa.int64())])})
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 cosine: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns one row for each input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable) and ``kept``
    (is it that one). Vectors that are null, empty, zero or hold a null or
    non-finite value, and those without a label, link with nothing; so do
    vectors of different lengths. Repeated rows are vectors of their own. Rows
    without an id are left out. Other columns are not read. A pair at exactly
    ``cosine`` is found with probability ``RECALL``, closer ones more surely.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                             F.col(label_col).alias("label")).filter("vec_id is not null")
    sound = ("label is not null and vector is not null and exists(vector, x -> x != 0) and "
             "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = vectors.withColumn("vector", F.when(F.coalesce(F.expr(sound), F.lit(False)), F.col("vector")))
    valid = vectors.filter("vector is not null")
    nodes = saved(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vector_nodes")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0

    bits = max(0, ceil(log2(max(largest, 1) / BAND_ROWS)))
    agree = (1 - acos(cosine) / pi) ** bits
    bands = 1 if bits == 0 else ceil(log(1 - RECALL) / log(1 - agree))

    def keyed(batches):
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)], np.int64)
            flat = batch.column(1).flatten().to_numpy()
            begins = np.concatenate(([0], np.cumsum(lengths)))
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                unit = _unit(flat[begins[rows][:, None] + np.arange(size)])
                keys = _band_keys(unit, bits, bands)
                yield pa.record_batch([
                    *(batch.column(c).take(pa.array(rows)) for c in (0, 2, 3)), pa.array(np.full(len(rows), size), pa.int32()),
                    pa.array([u.tobytes() for u in unit], pa.binary()), pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.array(list(keys), pa.list_(pa.int64()))], names=["label", "node", "copies", "size", "unit", "keys", "band_keys"])

    label_type = nodes.schema["label"].dataType.simpleString()
    coded = saved(nodes.select("label", "vector", "node", "copies").mapInArrow(
        keyed, f"label {label_type}, node long, copies long, size int, unit binary, keys binary, band_keys array<long>"), "vector_codes")
    bucket = ["label", "size", "band", "key"]
    members = coded.select("label", "size", "node", F.posexplode("band_keys").alias("band", "key"))
    crowds = members.groupBy(*bucket).count().filter("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int"))
    placed = coded.select("*", F.posexplode("band_keys").alias("band", "key")).drop("band_keys").join(crowds.drop("count"), bucket)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("left", F.least("block", "with")).withColumn("right", F.greatest("block", "with"))
    found = placed.groupBy(*bucket, "left", "right").applyInArrow(_block(cosine), "node long, links long, other long")
    found = saved(found, "vector_links")

    groups = connected_components(found.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    alone = vectors.filter("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return valid.join(nodes, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionByName(alone).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
