"""Mining of collocations: phrases that occur far more often than their parts would by chance.

Phrases are counted in two passes. The first keeps mergeable Misra-Gries
summaries of 64-bit phrase names: each task sums up its own texts, and the
summaries meet in hash partitions. A partition keeps about as many counters as
its phrases' mass divided by the wanted frequency, and never takes away so much
from them that a phrase of that frequency could vanish. The second pass counts
the survivors exactly, as text.

Which phrases survived is told to all tasks by a bit map of bounded size. It
may let others pass, whose exact counts then rule them out, but never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.bit_maps import bit_map
from spindlewise.llm.storage import saved
from spindlewise.llm.words import Words, mix, slices, window_hashes

#: Phrases whose repeats a task sums up together.
COUNT_WINDOW = 4_000_000

_FEED = 10
_flat = np.arange(256, dtype=np.uint8)
_flat[list(b".,;:!?\x0A\x0B\x0C\x0D")] = _FEED


def _with_breaks(texts: pa.Array) -> pa.Array:
    """``texts`` with a line feed for every mark that ends a piece."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets, data = texts.buffers()[1:]
    if data is None or not data.size:
        return texts
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(_flat[np.frombuffer(data, np.uint8)])], 0, texts.offset)


def _runs(words: Words, language: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names and first words of all runs of 1, 2, ... ``longest`` words that lie in one piece.

    ``language`` has a number for each text; equal phrases of different languages have different names.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    piece = np.cumsum(words.data == _FEED)[words.starts] + text
    for size in range(1, longest + 1):
        begins = np.flatnonzero(piece[size - 1 :] == piece[: max(len(piece) - size + 1, 0)])
        yield mix(window_hashes(words.hashes, size, seed=40 + size)[begins] + language[text[begins]]), begins


def _summed(names: np.ndarray, uses: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, with the sum of their uses."""
    if uses is None:
        names = np.sort(names)
    else:
        order = np.argsort(names)
        names, uses = names[order], uses[order]
    begins = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1]))) if len(names) else np.empty(0, np.int64)
    if uses is None:
        return names[begins], np.diff(np.append(begins, len(names)))
    return names[begins], np.add.reduceat(uses, begins) if len(begins) else uses


def _summaries(longest: int, buckets: int):
    """Uses of each phrase among a task's texts: a row for each bucket of names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0

        def flush() -> pa.RecordBatch:
            names, uses = _summed(np.concatenate(kept))
            kept.clear()
            # A bucket is a range of names, so its own are neighbours.
            ends = np.searchsorted(names >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(buckets))
            ends = pa.array(ends, pa.int32())
            return pa.record_batch([pa.array(np.arange(buckets, dtype=np.int32)), pa.ListArray.from_arrays(ends, pa.array(names.view(np.int64))),
                                    pa.ListArray.from_arrays(ends, pa.array(uses, pa.int32()))], names=["bucket", "phrases", "uses"])

        for batch in batches:
            language = batch.column(1).to_numpy().view(np.uint64)
            for begin, words in slices(_with_breaks(batch.column(0)), lower=True):
                for names, _ in _runs(words, language[begin:], longest):
                    kept.append(names)
                    size += len(names)
                if size >= COUNT_WINDOW:
                    yield flush()
                    size = 0
        if kept:
            yield flush()
    return run


class Summary:
    """Misra-Gries counters of one hash partition.

    ``lost`` is the most that any phrase's counter has lost; it stays below
    ``least``, so phrases with ``least`` uses always keep a counter.
    """

    def __init__(self, least: int):
        self.least, self.mass, self.lost = least, 0, 0
        self.names, self.uses = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, names: np.ndarray, uses: np.ndarray) -> None:
        self.mass += int(uses.sum())
        self.names, self.uses = _summed(np.concatenate((self.names, names)), np.concatenate((self.uses, uses)))
        capacity = self.mass // self.least + 1
        if len(self.uses) > capacity:
            # The largest counter beyond the capacity is taken from all.
            cut = int(np.partition(self.uses, len(self.uses) - capacity - 1)[len(self.uses) - capacity - 1])
            cut = min(cut, self.least - 1 - self.lost)
            self.lost += cut
            left = self.uses > cut
            self.names, self.uses = self.names[left], self.uses[left] - cut

    def frequent(self) -> np.ndarray:
        """All phrases that may have ``least`` uses."""
        return self.names[self.uses + self.lost >= self.least]


def _merged(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = Summary(least), [], 0

        def merge() -> None:
            summary.add(*(np.concatenate(c) for c in zip(*waiting, strict=True)))
            waiting.clear()

        for batch in batches:
            waiting.append((batch.column(1).flatten().to_numpy().view(np.uint64), batch.column(2).flatten().to_numpy()))
            size += len(waiting[-1][0])
            if size >= max(COUNT_WINDOW // 4, len(summary.names)):
                merge()
                size = 0
        if waiting:
            merge()
        yield pa.record_batch([pa.array(summary.frequent().view(np.int64))], names=["phrase"])
    return run


def _spelled(words: Words, ends: np.ndarray, begins: np.ndarray, size: int) -> pa.Array:
    """The runs of ``size`` words from ``begins`` on, in lower case and joined by single spaces."""
    at = (begins[:, None] + np.arange(size)).ravel()
    length = ends[at] + 1 - words.starts[at]
    inner = np.arange(len(at)) % size < size - 1
    stop = np.cumsum(length + inner)
    source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(words.starts[at] - (stop - length - inner), length + inner)
    text = words.data[np.minimum(source, len(words.data) - 1)]
    text = text + np.where((text >= 65) & (text <= 90), 32, 0).astype(np.uint8)
    text[stop[inner] - 1] = 32
    offsets = np.concatenate(([0], stop[size - 1 :: size])).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _exact_uses(longest: int, shared):
    """Uses of each surviving phrase among a task's texts, and (as a null phrase) of all words."""
    columns = ["lang", "phrase", "width", "uses"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        survivors = shared.value
        kept, size = [], 0

        def flush() -> pa.RecordBatch:
            names, langs, texts, widths, uses = zip(*kept, strict=True)
            kept.clear()
            _, first, own = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
            uses = np.bincount(own, np.concatenate(uses), len(first)).astype(np.int64)
            first = pa.array(first)
            return pa.record_batch([pa.concat_arrays(langs).take(first), pa.concat_arrays(texts).take(first),
                                    pa.concat_arrays(widths).take(first), pa.array(uses)], names=columns)

        for batch in batches:
            language = batch.column(1).to_numpy().view(np.uint64)
            for begin, words in slices(_with_breaks(batch.column(0)), lower=True):
                text, ends = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)), words.ends()
                n = len(words.first) - 1
                yield pa.record_batch([batch.column(2).slice(begin, n), pa.nulls(n, pa.string()), pa.array(np.ones(n, np.int32)),
                                       pa.array(np.diff(words.first), pa.int64())], names=columns)
                for width, (names, begins) in enumerate(_runs(words, language[begin:], longest), 1):
                    passed = np.flatnonzero(survivors.has(names))
                    found, first, uses = np.unique(names[passed], return_index=True, return_counts=True)
                    begins = begins[passed[first]]
                    kept.append((found, batch.column(2).take(pa.array(begin + text[begins])), _spelled(words, ends, begins, width),
                                 pa.array(np.full(len(begins), width, np.int32)), uses))
                    size += len(found)
                if size >= COUNT_WINDOW // 4:
                    yield flush()
                    size = 0
        if kept:
            yield flush()
    return run


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10) -> DataFrame:
    """Exact uses of every phrase of up to ``longest`` words that has at least ``least`` in its language.

    Returns ``lang``, ``phrase``, ``width`` (its words) and ``uses``, and for
    each language a row with a null phrase and the number of all its words.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    docs = docs.select(F.col(text_col).cast("string").alias("text"), F.xxhash64(lang).alias("language"), lang.alias("lang"))
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summaries = docs.select("text", "language").mapInArrow(_summaries(longest, buckets), "bucket int, phrases array<long>, uses array<int>")
    frequent = saved(summaries.repartition("bucket").mapInArrow(_merged(least), "phrase long"), "frequent_phrases")
    shared = docs.sparkSession.sparkContext.broadcast(bit_map(frequent, "phrase"))
    uses = docs.mapInArrow(_exact_uses(longest, shared), "lang string, phrase string, width int, uses long")
    uses = uses.groupBy("lang", "phrase", "width").agg(F.sum("uses").alias("uses"))
    return uses.filter((F.col("uses") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = 10,
                 covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased in A-Z and cut into pieces at line breaks and any of
    ``.,;:!?``; words are what spaces and tabs separate there. A phrase of 2 to
    ``longest`` words with ``a`` uses is cut in two where it holds together
    least; with ``l`` and ``r`` uses of its parts, ``score`` is a million times
    a * a / (l * r), rounded down. It is left out if a longer phrase contains
    it and has at least ``covered`` percent of its uses.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``. Null texts are empty, a null language
    is ``und``, repeated rows count again, and other columns are not read.
    """
    counts = saved(phrase_counts(docs, text_col, lang_col, longest, least), "phrase_counts")
    words, width = F.split("phrase", " "), F.col("width")
    phrases = counts.filter("phrase is not null and width > 1").withColumn("words", words)
    cuts = phrases.select("lang", "phrase", "words", "width", F.col("uses").alias("a"), F.explode(F.sequence(F.lit(1), width - 1)).alias("cut"))
    part = lambda begin, size: F.array_join(F.slice("words", begin, size), " ")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, width - F.col("cut"))}).drop("words", "width")
    known = counts.filter("phrase is not null")
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r")), ["lang", "right"])
    # Decimals hold the products exactly where 64 bits would not.
    exact = "(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    weakest = cuts.withColumn("score", F.expr(exact)).groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("x"))

    inside = F.flatten(F.transform(F.sequence(F.lit(2), width - 1), lambda size: F.transform(
        F.sequence(F.lit(1), width - size + 1), lambda begin: F.array_join(F.slice("words", begin, size), " "))))
    longer = phrases.filter("width > 2").select("lang", F.explode(inside).alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    kept = weakest.select("lang", "phrase", "x.*").join(longer, ["lang", "phrase"], "left")
    kept = kept.filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    sizes = counts.filter("phrase is null").select("lang", F.col("uses").alias("n"))
    return first.join(F.broadcast(sizes), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
