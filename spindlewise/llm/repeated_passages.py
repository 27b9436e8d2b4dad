"""Removal of passages that repeat across documents.

Level-wise doubling: windows of a few words are compared first. Those found in
several documents are extended to about twice their length and compared again,
and so on up to the wanted length or until none is left. Of the shorter windows
it is enough to look at one for each longer window, the one with the smallest
hash: equal longer windows choose the same one. The search ends at the wanted
length, since longer repeats cover no further word.

Which windows survived a level is told to all tasks by a bit map of bounded
size; the next level rules out what it lets pass by chance. At the last level a
task settles what repeats among texts that it has at hand and sends only the first
document with each window on, so a passage that fills a third of the corpus meets
in one place once per some megabytes of text, not once per document. Windows are compared by a 64-bit
hash of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.bit_maps import BitMap, bit_map
from spindlewise.llm.bundles import bundled, dealt, entries, gathered, partitions
from spindlewise.llm.rows import one_text_per_id
from spindlewise.llm.storage import BROADCAST_ROWS, saved
from spindlewise.llm.words import Words, slices

#: The first level has at most this many words.
FIRST_WORDS = 8


def _lengths(width: int) -> list[int]:
    """Window lengths of all levels, the last being ``width``."""
    lengths = [width]
    while lengths[0] > FIRST_WORDS:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _anchors(words: Words, width: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all full windows, and for each the half window chosen in it."""
    count = len(words.hashes)
    hashes = words.shingles(half)
    lengths = np.diff(words.first)
    text_end = np.repeat(words.first[1:], lengths)
    full = np.flatnonzero(np.arange(count) + width <= text_end)
    best, chosen = hashes[full], full.copy()
    for k in range(1, width - half + 1):
        other = hashes[full + k]
        better = other < best
        best[better] = other[better]
        chosen[better] = full[better] + k
    return full, chosen


def _window_hashes(words: Words, length: int) -> np.ndarray:
    return words.shingles(length, seed=length)


def _alive(words: Words, lengths: list[int], maps: list[BitMap]) -> np.ndarray:
    """For each word: may the window of the next level that starts there repeat?"""
    length = lengths[len(maps)]
    alive = np.zeros(len(words.hashes), bool)
    if not maps:
        alive[_anchors(words, length, length)[0]] = True
        return alive
    before = _alive(words, lengths, maps[:-1])
    full, chosen = _anchors(words, length, lengths[len(maps) - 1])
    full, chosen = full[before[chosen]], chosen[before[chosen]]
    alive[full[maps[-1].has(_window_hashes(words, lengths[len(maps) - 1])[chosen])]] = True
    return alive


def _owners(words: Words, places: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, places, side="right") - 1


def _groups(window: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the entries by window and document, and where each window begins in it."""
    order = np.lexsort((doc, window))
    window = window[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(len(window), 1), bool), window[1:] != window[:-1])))


def _ends(window: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each window with its first and last document."""
    order, begins = _groups(window, doc)
    return window[order[begins]], doc[order[begins]], doc[order[np.append(begins[1:], len(order))[: len(begins)] - 1]]


def _later(window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have their window in an earlier document too."""
    order, begins = _groups(window, doc)
    later = np.empty(len(order), bool)
    later[order] = doc[order] > np.repeat(doc[order[begins]], np.diff(np.append(begins, len(order))))
    return later


def _short_windows(lengths: list[int], shared, buckets: int):
    """One window for each longer one that may repeat, with its first and last document among some texts."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        maps = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, words in slices(batch.column(1), lower=False):
                chosen = np.unique(_anchors(words, lengths[len(maps) + 1], lengths[len(maps)])[1])
                if maps:
                    chosen = chosen[_alive(words, lengths, maps)[chosen]]
                yield _window_hashes(words, lengths[len(maps)])[chosen].view(np.int64), ids[begin + _owners(words, chosen)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in gathered(found(batches)):
            window, low, high = _ends(*some)
            yield bundled(window, {"window": window, "low": low, "high": high}, buckets)
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    window, low, high = entries(batches, ["window", "low", "high"])
    window, low, high = _ends(np.concatenate((window, window)), np.concatenate((low, high)))
    yield pa.record_batch([pa.array(window[low < high])], names=["window"])


def _full_windows(lengths: list[int], shared, buckets: int):
    """Windows of full length that may repeat, by window. Without windows come
    the places that are settled, by document: an earlier one of the same texts has them."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        maps = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, words in slices(batch.column(1), lower=False):
                at = np.flatnonzero(_alive(words, lengths, maps))
                text = _owners(words, at)
                yield _window_hashes(words, lengths[-1])[at].view(np.int64), ids[begin + text], (at - words.first[text]).astype(np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window, doc, place in gathered(found(batches)):
            settled = _later(window, doc)
            names = ["bucket", "doc_id", "place", "window"]
            yield bundled(window[~settled], {"doc_id": doc[~settled], "place": place[~settled], "window": window[~settled]}, buckets)
            known = bundled(doc[settled], {"doc_id": doc[settled], "place": place[settled]}, buckets)
            yield pa.record_batch([*known.columns, pa.nulls(known.num_rows, pa.list_(pa.int64()))], names=names)
    return run


def _later_places(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window, doc, place = entries(batches, ["window", "doc_id", "place"])
        later = _later(window, doc)
        yield bundled(doc[later], {"doc_id": doc[later], "place": place[later]}, buckets)
    return run


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc, place = entries(batches, ["doc_id", "place"])
    order = np.argsort(doc, kind="stable")
    ids, begins = np.unique(doc[order], return_index=True)
    places = pa.ListArray.from_arrays(pa.array(np.append(begins, len(order)), pa.int32()), pa.array(place[order], pa.int32()))
    yield pa.record_batch([pa.array(ids, pa.int64()), places], names=["doc_id", "places"])


def repeated_places(docs: DataFrame, width: int) -> DataFrame:
    """Where each document (``doc_id``) has windows that an earlier one has too: ``places``, counted in words."""
    lengths, maps, share = _lengths(width), [], docs.sparkSession.sparkContext.broadcast
    buckets = partitions(docs, "text")
    for _ in lengths[1:]:
        windows = docs.mapInArrow(_short_windows(lengths, share(maps), buckets), "bucket int, window array<long>, low array<long>, high array<long>")
        repeated = saved(dealt(windows, buckets).mapInArrow(_repeated, "window long"), "repeated_windows")
        maps = [*maps, bit_map(repeated, "window")]
    placed = "bucket int, doc_id array<long>, place array<int>"
    windows = saved(docs.mapInArrow(_full_windows(lengths, share(maps), buckets), f"{placed}, window array<long>"), "passage_windows")
    later = dealt(windows.filter("window is not null"), buckets).mapInArrow(_later_places(buckets), placed)
    places = windows.filter("window is null").drop("window").unionByName(later)
    return dealt(places, buckets).mapInArrow(_by_document, "doc_id long, places array<int>")


def _with_places(texts: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``texts`` that have ``places``, and the others.

    If the ids of the former fit on every executor, only their texts are moved.
    """
    places = saved(places, "passage_places")
    ids = places.select("doc_id")
    if ids.count() > BROADCAST_ROWS:
        both = saved(texts.join(places, "doc_id", "left"), "passages_placed")
        return both.filter("places is not null"), both.filter("places is null")
    some = texts.join(F.broadcast(ids), "doc_id", "left_semi").join(places, "doc_id")
    none = texts.join(F.broadcast(ids), "doc_id", "left_anti")
    return some, none.withColumn("places", F.lit(None).cast("array<int>"))


def _finished(words: Words, k: int, places: np.ndarray, width: int) -> tuple[bytes, int, int]:
    """Text ``k`` without the words that the windows at ``places`` cover, its words before, and how many went."""
    begin, end = int(words.first[k]), int(words.first[k + 1])
    count = end - begin
    text = words.data[words.offsets[k] : words.offsets[k + 1]]
    if not len(places):
        return text.tobytes(), count, 0
    steps = np.zeros(count + 1, dtype=np.int64)
    starts = np.unique(places)
    steps[starts] += 1
    np.subtract.at(steps, starts + width, 1)
    covered = np.cumsum(steps[:-1]) > 0
    # A word goes with the white space after it.
    bounds = np.concatenate((words.starts[begin:end], words.offsets[k + 1 : k + 2])) - words.offsets[k]
    kept = np.concatenate((np.ones(bounds[0], dtype=bool), np.repeat(~covered, np.diff(bounds))))
    return text[kept].tobytes(), count, int(covered.sum())


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(2).fill_null([])
            values, ends = places.flatten().to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(places).to_numpy())))
            for begin, words in slices(batch.column(1), lower=False):
                n = len(words.first) - 1
                done = [_finished(words, k, values[ends[begin + k] : ends[begin + k + 1]], width) for k in range(n)]
                yield pa.record_batch([batch.column(0).slice(begin, n)] + [
                    pa.array([d[0] for d in done], pa.binary()).cast(pa.string()),
                    pa.array([d[1] for d in done], pa.int64()), pa.array([d[2] for d in done], pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13) -> DataFrame:
    """Remove each word inside a run of ``width`` words that also starts in a document with a smaller id.

    Words are split at ASCII white space and compared as they are. Returns one
    row for each id: ``doc_id``, ``text`` (what is left, with its line breaks and
    spaces), ``n_words`` (before) and ``n_removed``. The first document with a
    passage keeps it, and repeats inside one document stay. Null texts become
    empty. Rows without an id are left out, and an id that
    comes several times keeps its smallest text. Other columns are not read.
    """
    docs = one_text_per_id(docs, id_col, text_col)
    result = "doc_id long, text string, n_words long, n_removed long"
    cut, whole = _with_places(docs, repeated_places(docs, width))
    return whole.unionByName(cut).mapInArrow(_cut(width), result)
