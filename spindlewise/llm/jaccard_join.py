"""Similarity join of documents on the Jaccard similarity of their word shingles.

A size-aware heavy-light join. All sets order their shingles alike, rare ones
first, so two sets that link must share shingles near the front of both:

* a *small* set is filed under every pair of shingles from its front part,
  since two links of that size share at least two there;
* a *large* set is filed under each single front shingle, and the inverted
  list of that shingle is scanned.

The boundary is the largest size at which filing the pairs costs no more than
scanning the lists, given the list lengths measured in the corpus. Sets whose
partners may lie on the other side of it are filed both ways.

Equal sets count once, with their number of copies. The pairs of a short list are
compared one by one. A long list is not expanded into its pairs: its sets meet
at the list's most central set, parted by size, and are compared in blocks,
which return how many links each set has and just enough of them to connect the
sets. A pair that meets several times is counted once. Every link is decided on
full shingle sets.

Sets are named by a 64-bit hash of their content.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.components import connected_components
from spindlewise.llm.storage import at_hand, saved
from spindlewise.llm.words import mix, slices, window_hashes

#: Shingles whose repeats a task counts together.
COUNT_WINDOW = 8_000_000
#: A shingle is heavy from this many repeats on; only the RANKED heaviest are put
#: last in the common order. Any order gives the same links.
HEAVY = 64
RANKED = 1_000_000
#: Lists with more sets than this are compared in blocks of about BLOCK sets and COLUMNS shingles.
LONG_LIST = 16
BLOCK = 512
COLUMNS = 4096

_MEMBERS = "doc_id long, node long, n long, lead_signatures array<long>, lead_places array<int>, " \
           "heavy_signatures array<long>, heavy_places array<int>, bins binary"


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, words in slices(texts, lower=True):
        hashes = words.shingles(width)
        for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
            if end - begin >= width:
                own = np.sort(hashes[begin : end - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > begin:  # a short text is one shingle of its own width
                yield window_hashes(words.hashes[begin:end], end - begin, seed=100 + int(end - begin))[:1]
            else:
                yield hashes[:0]


def _name(shingles: np.ndarray) -> int:
    """64-bit name of a set: the same for equal sets, in whatever order texts come."""
    size = np.uint64(len(shingles))
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) ^ mix(np.array([size]))[0]])).view(np.int64)[0])


def _front(n: int, percent: int, shared: int) -> int:
    """Shingles at the front among which two linked sets share ``shared``."""
    return n - -(-percent * n // 100) + shared


def _local_counts(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size, seen = [], 0, set()

        def flush():
            shingles = np.concatenate(kept)
            kept.clear()
            shingles.sort()
            # Only runs of equal shingles take more room than the shingles themselves.
            same = np.concatenate(([False], shingles[1:] == shingles[:-1], [False]))
            begin, end = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
            total = pa.array([None], pa.int64()), pa.array([len(shingles)], pa.int64())
            return pa.record_batch({
                "shingle": pa.concat_arrays([pa.array(shingles[begin].view(np.int64)), total[0]]),
                "uses": pa.concat_arrays([pa.array(end - begin + 1), total[1]])})

        for batch in batches:
            for own in _sets(batch.column(0), width):
                name = _name(own)
                if len(own) and name not in seen:
                    seen.add(name)
                    kept.append(own)
                    size += len(own)
                    if size >= COUNT_WINDOW:
                        yield flush()
                        kept, size, seen = [], 0, set()
        if kept:
            yield flush()
    return count


def _small_boundary(list_length: float, percent: int) -> int:
    """Largest set size whose pairs of front shingles are no more than the
    postings that scanning its single front shingles would meet."""
    size = 1
    while True:
        front = _front(size + 1, percent, 2)
        if front * (front - 1) / 2 > _front(size + 1, percent, 1) * list_length:
            return size
        size += 1


def _file(width: int, percent: int, boundary: int, heavy):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heavy_names, heavy_ranks = heavy.value

        def signatures(own: np.ndarray):
            """(signature, shingles passed over before it, is heavy)."""
            n = len(own)
            rank = np.zeros(n, dtype=np.int64)
            if len(heavy_names):
                at = np.minimum(np.searchsorted(heavy_names, own), len(heavy_names) - 1)
                rank = np.where(heavy_names[at] == own, heavy_ranks[at], 0)
            if n > boundary * percent // 100:  # may link with a large set
                order = np.argsort(rank, kind="stable")[: _front(n, percent, 1)]
                yield own[order], np.arange(len(order)), rank[order] > 0
            if 2 <= n <= boundary:
                order = np.argsort(rank, kind="stable")[: _front(n, percent, 2)]
                i, j = np.triu_indices(len(order), 1)
                yield (mix(own[order[i]] * np.uint64(3) + mix(own[order[j]])), j - 1, rank[order[i]] > 0)

        for batch in batches:
            ids = batch.column(0)
            begin, rows = 0, []

            def flush(end, rows=rows):
                columns = list(zip(*rows, strict=True))
                out = [ids.slice(begin, end - begin).cast(pa.int64())]
                out += [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64())]
                for c, kind in ((2, pa.int64()), (3, pa.int32()), (4, pa.int64()), (5, pa.int32())):
                    lengths = np.concatenate(([0], np.cumsum([len(x) for x in columns[c]]))).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(lengths, pa.array(np.concatenate(columns[c]), kind)))
                out.append(pa.array(columns[6], pa.binary()))
                return pa.record_batch(out, names=["doc_id", "node", "n", "lead_signatures", "lead_places",
                                                   "heavy_signatures", "heavy_places", "bins"])

            for k, own in enumerate(_sets(batch.column(1), width), 1):
                found = [np.concatenate(x) for x in zip(*signatures(own), strict=True)] or [own[:0]] * 3
                is_heavy = found[2].astype(bool)
                names, places = found[0].view(np.int64), found[1].astype(np.int32)
                rows.append((_name(own), len(own), names[~is_heavy], places[~is_heavy], names[is_heavy],
                             places[is_heavy], _bins(own)))
                if k - begin >= 1000:
                    yield flush(k)
                    begin = k
                    rows.clear()
            if rows:
                yield flush(len(ids))
    return file


def _bins(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 2**k equal ranges of hashes, about four in each."""
    bits = max(len(shingles) // 4, 1).bit_length()
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_link(percent: int):
    """Whether two sets can still reach the similarity, from how their shingles
    spread over ranges: the smaller count in each bounds what they share."""
    def possible(a: bytes, b: bytes, sizes: int) -> bool:
        x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
        if x.max() == 255 or y.max() == 255:
            return True
        few = min(len(x), len(y))
        shared = int(np.minimum(x.reshape(few, -1).sum(axis=1), y.reshape(few, -1).sum(axis=1)).sum())
        return 100 * shared >= percent * (sizes - shared)

    @F.pandas_udf("boolean")
    def test(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([possible(*row) for row in zip(a, b, sizes, strict=True)], dtype=bool)
    return test


def _set_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column(0), width))
            for k in range(0, len(sets), 500):
                part = sets[k : k + 500]
                yield pa.record_batch({
                    "node": pa.array([_name(s) for s in part], pa.int64()),
                    "shingles": pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))})
    return rows


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that suffice to connect all that ``linked``, a square table, connects."""
    unseen = np.ones(len(linked), bool)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for root in range(len(linked)):
        at_edge = [root] if unseen[root] else []
        unseen[root] = False
        while at_edge:
            member = at_edge.pop()
            new = np.flatnonzero(linked[member] & unseen)
            unseen[new] = False
            at_edge.extend(new)
            a.append(np.full(len(new), member))
            b.append(new)
    return np.concatenate(a), np.concatenate(b)


def _possible_block(percent: int):
    """Members of one block that may link with another of it, from how their shingles spread over ranges."""
    def run(table: pa.Table) -> pa.Table:
        n, block, lower = (table[c].to_numpy() for c in ("n", "block", "lower"))
        counts = [np.frombuffer(b, np.uint8).astype(np.uint16) for b in table["bins"].to_pylist()]
        few = min(map(len, counts))
        full = np.array([c.max() == 255 for c in counts])  # counts end there
        ranges = np.stack([c.reshape(few, -1).sum(axis=1) for c in counts]).astype(np.uint16)
        y, may = np.flatnonzero(block == table["right"][0].as_py()), np.zeros(len(n), bool)
        for k in np.flatnonzero(block == table["left"][0].as_py()):
            shared = np.minimum(ranges[k], ranges[y]).sum(axis=1, dtype=np.int64)
            fits = (100 * shared >= percent * (n[k] + n[y] - shared)) | full[k] | full[y]
            fits &= (y != k) & (lower[k] | lower[y])
            may[y[fits]] = True
            may[k] |= fits.any()
        return table.select(["hub", "cell", "node"]).filter(pa.array(may))
    return run


def _compare_block(percent: int):
    """Links of one block of sets that meet at a hub: for each set how many
    documents it links to, and (with ``other``) links that connect the sets.

    What two sets share is the product of their rows in a table of shingles.
    The same goes for hubs: a pair with a smaller hub in common is counted there.
    """
    def shared(lists: pa.ListArray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        n = np.diff(lists.offsets.to_numpy())
        _, value, uses = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        common = uses[value] > 1
        owner, column = np.repeat(np.arange(len(n)), n)[common], (np.cumsum(uses > 1) - 1)[value[common]]
        order, out = np.argsort(column, kind="stable"), np.zeros((len(x), len(y)), np.float32)
        owner, column = owner[order], column[order]
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            part = slice(*np.searchsorted(column, (begin, begin + COLUMNS)))
            held = np.zeros((len(n), COLUMNS), np.float32)
            held[owner[part], column[part] - begin] = 1
            out += held[x] @ held[y].T
        return out

    def run(table: pa.Table) -> pa.Table:
        node, n, copies, block, lower = (table[c].to_numpy() for c in ("node", "n", "copies", "block", "lower"))
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        x, y = np.flatnonzero(block == left), np.flatnonzero(block == right)
        both = shared(table["shingles"].combine_chunks(), x, y)
        links = 100 * both >= percent * (n[x][:, None] + n[y][None, :] - both)
        links &= (node[x][:, None] != node[y][None, :]) & (lower[x][:, None] | lower[y][None, :])
        linked = np.zeros((len(n), len(n)), bool)
        linked[np.ix_(x, y)] = links
        a, b = _forest(linked | linked.T)
        links &= shared(table["earlier"].combine_chunks(), x, y) == 0
        sums = np.zeros(len(n), np.int64)
        sums[x] += links @ copies[y]
        if left != right:
            sums[y] += copies[x] @ links
        some = np.flatnonzero(sums)
        return pa.table({"node": np.concatenate((node[some], node[a])), "links": np.concatenate((sums[some], np.zeros(len(a), np.int64))),
                         "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(node[b], pa.int64())])})
    return run


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents linked by shingle sets with Jaccard similarity >= ``percent`` / 100.

    Texts are lower-cased in A-Z; a set holds the distinct runs of ``width``
    words, or the whole text as one run if it is shorter. Returns one row for
    each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable by links) and ``n_links`` (other rows linked directly). Null and empty texts have no shingles and
    link with nothing. Rows without an id are left out. Repeated rows give
    repeated rows. Other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    texts = docs.select("text")

    counts = texts.mapInArrow(_local_counts(width), "shingle long, uses long")
    counts = saved(counts.groupBy("shingle").agg(F.sum("uses").alias("uses")), "shingle_counts")
    light = F.col("shingle").isNotNull() & (F.col("uses") < HEAVY)
    total, scanned = counts.agg(
        F.sum(F.when(F.col("shingle").isNull(), F.col("uses"))),
        F.sum(F.when(light, F.col("uses") * F.col("uses")))).first()
    boundary = _small_boundary(1 + (scanned or 0) / max(total or 0, 1), percent)
    heavy = counts.filter(F.col("shingle").isNotNull() & (F.col("uses") >= HEAVY))
    heavy = heavy.orderBy(F.desc("uses"), "shingle").limit(RANKED).toPandas()
    names = heavy["shingle"].to_numpy(np.int64).view(np.uint64)
    ranks = np.empty(len(names), dtype=np.int64)
    ranks[np.lexsort((names, heavy["uses"].to_numpy()))] = np.arange(1, len(names) + 1)
    order = np.argsort(names)
    shared = spark.sparkContext.broadcast((names[order], ranks[order]))

    members = saved(docs.mapInArrow(_file(width, percent, boundary, shared), _MEMBERS), "jaccard_members")
    nodes = members.filter("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), F.first("bins").alias("bins"))
    nodes = saved(nodes, "jaccard_nodes")
    # One document stands for all copies of a set.
    copied = members.select("doc_id", "node").join(nodes.filter("copies > 1").select("node", "first_id"), "node")
    copied = saved(copied.filter("doc_id != first_id").select("doc_id", "node").distinct(), "jaccard_copies")
    single = members.join(at_hand(copied), ["doc_id", "node"], "left_anti")

    def postings(kind: str) -> DataFrame:
        return single.select("node", "n", f"{kind}_places", F.posexplode(f"{kind}_signatures")).select(
            F.col("col").alias("signature"), "node", "n", F.element_at(f"{kind}_places", F.col("pos") + 1).alias("place"))

    # Lists of light signatures are short; only those with two different sets matter.
    alike = Window.partitionBy("signature")
    lists = postings("lead").withColumn("low", F.min("node").over(alike)).withColumn("high", F.max("node").over(alike))
    lists = lists.filter("low < high").drop("low", "high").unionByName(postings("heavy")).distinct()
    lists = saved(lists, "jaccard_lists")

    sizes = f"100 * least(n, m) >= {percent} * greatest(n, m)"
    # Before their first shared shingle, both sets have only shingles of their own.
    room = f"{100 + percent} * (place + place_m) <= {100 - percent} * (n + m)"

    def full_sets(wanted: DataFrame) -> DataFrame:
        """All shingles of the nodes in ``wanted``, from their texts."""
        wanted = saved(wanted.distinct().join(nodes, "node").select(F.col("first_id").alias("doc_id")), "jaccard_wanted")
        sets = docs.join(at_hand(wanted), "doc_id", "left_semi").select("text").mapInArrow(
            _set_rows(width), "node long, shingles array<long>")
        return saved(sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "jaccard_sets")

    def links(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` (a, b) that reach the similarity, by their full sets."""
        n = nodes.select("node", "n", "bins")
        pairs = pairs.join(n.toDF("a", "n", "x"), "a").join(n.toDF("b", "m", "y"), "b")
        pairs = saved(pairs.filter(_may_link(percent)("x", "y", F.col("n") + F.col("m"))).select("a", "b"), "jaccard_pairs")
        sets = full_sets(pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))))
        both = pairs.join(sets.toDF("a", "s"), "a").join(sets.toDF("b", "t"), "b")
        both = both.withColumn("shared", F.size(F.array_intersect("s", "t")))
        return saved(both.filter(f"100 * shared >= {percent} * (size(s) + size(t) - shared)").select("a", "b"), "jaccard_links")

    lead = lists.groupBy("node").agg(F.min("place").alias("lead"))
    central = lists.join(lead, "node").groupBy("signature").agg(
        F.min(F.struct("lead", "node")).getField("node").alias("hub"), F.count(F.lit(1)).alias("length"))
    central = saved(central.filter("length > 1"), "jaccard_hubs")

    # Long lists. Sets link only if their sizes lie in the same range or in neighbouring ones.
    crowds = saved(lists.join(central.filter(F.col("length") > LONG_LIST), "signature").select("hub", "node").distinct(), "jaccard_crowds")
    hubs = saved(crowds.groupBy("node").agg(F.collect_set("hub").alias("hubs")), "jaccard_node_hubs")
    band = F.floor(F.log(F.col("n").cast("double")) / log(100 / percent) + 1e-9).cast("int") if percent < 100 else F.col("n").cast("int")
    placed = crowds.join(nodes.select("node", "n", "copies"), "node").withColumn("band", band)
    placed = placed.select("*", F.inline(F.array(*[F.struct((F.col("band") - k).alias("cell"), F.lit(k == 0).alias("lower")) for k in (0, 1)])))
    blocks = placed.groupBy("hub", "cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"), F.count_if("lower").alias("own"))
    placed = placed.join(blocks.filter("own > 0 and size > 1").drop("own", "size"), ["hub", "cell"]).join(hubs, "node")
    placed = saved(placed.withColumn("earlier", F.filter("hubs", lambda h: h < F.col("hub"))).drop("hubs", "band"), "jaccard_placed")

    def in_blocks(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        rows = rows.withColumn("left", F.least("block", "with")).withColumn("right", F.greatest("block", "with"))
        return rows.groupBy("hub", "cell", "left", "right")

    possible = in_blocks(placed.drop("earlier").join(nodes.select("node", "bins"), "node")).applyInArrow(
        _possible_block(percent), "hub long, cell int, node long")
    placed = saved(placed.join(possible.distinct(), ["hub", "cell", "node"]), "jaccard_possible")
    placed = placed.join(full_sets(placed.select("node")), "node")
    crowded = saved(in_blocks(placed).applyInArrow(
        _compare_block(percent), "node long, links long, other long"), "jaccard_crowd_links")

    # Short lists, without the pairs that met in a long one.
    short = lists.join(central.filter(F.col("length") <= LONG_LIST).select("signature"), "signature")
    pairs = short.join(short.toDF("signature", "b", "m", "place_m"), "signature").filter("node < b").filter(sizes).filter(room)
    pairs = pairs.select(F.col("node").alias("a"), "b").distinct()
    pairs = pairs.join(hubs.toDF("a", "hubs_a"), "a", "left").join(hubs.toDF("b", "hubs_b"), "b", "left")
    found = links(pairs.filter(~F.coalesce(F.arrays_overlap("hubs_a", "hubs_b"), F.lit(False))).select("a", "b"))

    groups = connected_components(found.unionByName(crowded.filter("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))))
    ends = found.unionByName(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = ends.join(nodes.select(F.col("node").alias("b"), "copies"), "b").select(F.col("a").alias("node"), F.col("copies").alias("links"))
    counts = counts.unionByName(crowded.select("node", "links")).groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    placed = placed.join(firsts, "component").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return members.select("doc_id", "n", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(
        placed, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
