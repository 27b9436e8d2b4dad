"""Scoring of texts with a log-bilinear language model.

The model predicts a token's class from the two tokens before it: their
vectors are weighed and added, and compared with the vector of each class. A
frequent word is a class of its own; the others share classes by their last
letters, and count within their class by how often they occur. So every text,
also with unseen words, has a proper probability.

Word counts cover the whole training part. The vectors are trained with numpy
by noise-contrastive estimation: each task walks through all its texts from a
common start, and the results are averaged. The model is then normalised
exactly, for every pair of preceding classes, by batched matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.rows import one_text_per_id
from spindlewise.llm.storage import saved
from spindlewise.llm.words import Words, slices

OWN_CLASSES = 1000  # frequent words with a class of their own
ENDINGS = 128  # classes of the other words
DICTIONARY = 1 << 17  # frequent words whose counts every task knows; others are joined
DIMENSIONS = 24
NOISE = 32
BATCH = 2048
SCORED = 50_000  # tokens whose vectors are held at once

END = np.uint64(1)  # stands for the end of a text


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, an end after each text, and where texts begin."""
    n = len(words.first) - 1
    first = words.first + np.arange(n + 1)
    at = np.arange(len(words.starts)) + np.repeat(np.arange(n), np.diff(words.first))
    hashes = np.full(first[-1], END, dtype=np.uint64)
    hashes[at] = np.where(words.hashes == END, np.uint64(2), words.hashes)
    ending = np.zeros(first[-1], dtype=np.int64)
    if len(at):
        last = words.ends()
        letters = words.data | np.where((words.data >= 65) & (words.data <= 90), 32, 0).astype(np.uint8)
        ending[at] = (letters[last].astype(np.int64) * 31 + letters[np.maximum(last - 1, words.starts)]) % ENDINGS
    return hashes, ending, first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [tokens(words)[:2] for _, words in slices(batch.column(0), lower=True)]
        if parts:
            found, at, uses = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.concatenate([p[1] for p in parts])[at], pa.int32()), pa.array(uses, pa.int64())],
                                  names=["word", "ending", "uses"])


@dataclass
class Vocabulary:
    """Frequent words, sorted by hash, with their counts and classes (-1: by ending)."""

    words: np.ndarray
    uses: np.ndarray
    own: np.ndarray
    classes: int

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 outside the dictionary."""
        if not len(self.words):
            return self.classes + ending, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        own = np.where(known, self.own[at], -1)
        return np.where(own >= 0, own, self.classes + ending), np.where(known, self.uses[at], -1)


class LogBilinear:
    """Vectors of preceding (R) and predicted (T) classes, biases, and weights of the two places."""

    def __init__(self, share: np.ndarray, seed: int = 0):
        rng, n = np.random.default_rng(seed), len(share)
        self.share = share
        self.p = {"R": rng.normal(0, 0.1, (n + 1, DIMENSIONS)), "T": rng.normal(0, 0.1, (n, DIMENSIONS)),
                  "b": np.log(share), "c": np.full((2, DIMENSIONS), 0.5)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def train(self, before: np.ndarray, now: np.ndarray, state: dict[str, np.ndarray], rng: np.random.Generator) -> None:
        """One noise-contrastive step; noise words are shared by the batch."""
        p, noise = self.p, rng.choice(len(self.share), NOISE, p=self.share)
        left = [p["R"][before[0]], p["R"][before[1]]]
        q = left[0] * p["c"][0] + left[1] * p["c"][1]
        prior = np.log(NOISE * self.share)
        true = (q * p["T"][now]).sum(axis=1) + p["b"][now] - prior[now]
        false = q @ p["T"][noise].T + (p["b"] - prior)[noise]
        dt = -1 / (1 + np.exp(np.clip(true, -30, 30)))
        df = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
        dq = dt[:, None] * p["T"][now] + df @ p["T"][noise]

        def gathered(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
            return np.stack([np.bincount(rows, values[:, k], n) for k in range(values.shape[1])], axis=1)

        n = len(self.share)
        g = {"T": gathered(now, dt[:, None] * q, n) + gathered(noise, df.T @ q, n),
             "b": np.bincount(now, dt, n) + np.bincount(noise, df.sum(axis=0), n),
             "R": gathered(before[0], dq * p["c"][0], n + 1) + gathered(before[1], dq * p["c"][1], n + 1),
             "c": np.stack([(dq * left[0]).sum(axis=0), (dq * left[1]).sum(axis=0)])}
        for k, step in (("T", 0.1), ("b", 0.05), ("R", 0.1), ("c", 0.02)):
            state[k] += (g[k] ** 2).astype(np.float32)
            p[k] -= (step * g[k] / np.sqrt(state[k] + 1e-6)).astype(np.float32)

    def normalise(self) -> np.ndarray:
        """Log of the sum over all classes, for each pair of preceding classes."""
        p, n = self.p, len(self.share)
        out = np.empty((n + 1, n + 1), dtype=np.float32)
        near = p["R"] * p["c"][0]
        for k, far in enumerate(p["R"] * p["c"][1]):
            scores = (near + far) @ p["T"].T + p["b"]
            top = scores.max(axis=1, keepdims=True)
            out[:, k] = top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))
        return out


def _before(classes: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """Classes one and two tokens back; ``start`` before the text."""
    out = np.full((2, len(classes)), start)
    for k in (1, 2):
        out[k - 1, k:] = classes[:-k]
        for early in range(k):
            at = first[:-1] + early
            out[k - 1, at[at < first[1:]]] = start
    return out


def _fit(vocabulary, share: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rng, seen = LogBilinear(share), np.random.default_rng(1), 0
        state = {k: np.zeros_like(v) for k, v in model.p.items()}
        for batch in batches:
            for _, words in slices(batch.column(0), lower=True):
                hashes, ending, first = tokens(words)
                now, _ = vocabulary.value.look_up(hashes, ending)
                before = _before(now, first, len(share))
                order = rng.permutation(len(now))
                for k in range(0, len(now), BATCH):
                    rows = order[k : k + BATCH]
                    model.train(before[:, rows], now[rows], state, rng)
                seen += len(now)
        if seen:
            flat = np.concatenate([v.ravel() for v in model.p.values()]).astype(np.float64) * seen
            yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([flat.tobytes()], pa.binary())], names=["seen", "sums"])
    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, total = 0, None
    for batch in batches:
        for n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            seen += n
            values = np.frombuffer(sums, np.float64)
            total = values.copy() if total is None else total + values
    if seen:
        yield pa.record_batch([pa.array([seen], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["seen", "sums"])


def _score(shared, all_uses: int, distinct: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, sums, rest = shared.value
        p, start = model.p, len(model.share)
        for batch in batches:
            for begin, words in slices(batch.column(1), lower=True):
                hashes, ending, first = tokens(words)
                now, uses = vocabulary.look_up(hashes, ending)
                before, score = _before(now, first, start), np.empty(len(now))
                for k in range(0, len(now), SCORED):
                    (one, two), own = before[:, k : k + SCORED], now[k : k + SCORED]
                    q = p["R"][one] * p["c"][0] + p["R"][two] * p["c"][1]
                    score[k : k + SCORED] = ((q * p["T"][own]).sum(axis=1) + p["b"][own] - sums[one, two]) / np.log(10)
                known = np.where(uses >= 0, np.log10(np.maximum(uses, 0) + 0.5), 0.0)
                base = known - np.log10(all_uses + 0.5 * (distinct + 1))
                score = score + np.where(now >= vocabulary.classes, known - rest[np.maximum(now - vocabulary.classes, 0)], 0.0)
                ids, n = batch.column(0).slice(begin, len(first) - 1), len(first) - 1
                add = lambda x, at=first: pa.array(np.add.reduceat(x, at[:-1]))
                text = np.repeat(np.arange(n), np.diff(first))
                tail = np.flatnonzero(uses < 0)
                pairs, times = np.unique(np.stack([text[tail], hashes[tail].view(np.int64)]), axis=1, return_counts=True) if len(tail) else (np.empty((2, 0), np.int64), [])
                none = lambda kind, k=len(pairs[0]): pa.nulls(k, kind)
                yield pa.record_batch([
                    pa.concat_arrays([ids.cast(pa.int64()), ids.take(pa.array(pairs[0])).cast(pa.int64())]),
                    pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(pairs[1], pa.int64())]),
                    pa.concat_arrays([pa.array(np.diff(first), pa.int64()), pa.array(times, pa.int64())]),
                    pa.concat_arrays([add((uses > 0).astype(np.int64)), none(pa.int64())]),
                    pa.concat_arrays([add(base), none(pa.float64())]), pa.concat_arrays([add(score.astype(np.float64)), none(pa.float64())])],
                    names=["doc_id", "word", "n", "known", "base", "score"])
    return run


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fold: int = 1, folds: int = 5) -> DataFrame:
    """Log10 probability of each text under the model and under plain word counts.

    Learns from all texts outside the held-out ``fold``, given by the CRC-32 of
    the id's text. Tokens are the words, lower-cased in A-Z, and an end after
    each text. Returns one row for each id: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``. Null and empty texts have just the end. Rows
    without an id are left out, and an id that comes several times keeps its
    smallest text. Other columns are not read.
    """
    docs = one_text_per_id(docs, id_col, text_col)
    spark = docs.sparkSession
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    training = docs.filter(~held_out).select("text")

    counts = training.mapInArrow(_count, "word long, ending int, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses"), F.min("ending").alias("ending"))
    counts = saved(counts, "word_counts")
    all_uses, distinct = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("uses"), "word").limit(DICTIONARY).toPandas()
    words, uses = top["word"].to_numpy(np.int64).view(np.uint64), top["uses"].to_numpy(np.int64)
    own = np.where(np.arange(len(top)) < OWN_CLASSES, np.arange(len(top)), -1)
    order, classes = np.argsort(words), int((own >= 0).sum())
    vocabulary = Vocabulary(words[order], uses[order], own[order], classes)
    rest_uses, rest_words = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending, n, kinds in counts.groupBy("ending").agg(F.sum("uses"), F.count(F.lit(1))).collect():
        rest_uses[ending], rest_words[ending] = n, kinds
    np.subtract.at(rest_uses, top["ending"].to_numpy(np.int64)[:classes], uses[:classes])
    np.subtract.at(rest_words, top["ending"].to_numpy(np.int64)[:classes], 1)
    share = np.concatenate((uses[:classes], rest_uses)) + 0.5
    share /= share.sum()

    fitted = training.mapInArrow(_fit(spark.sparkContext.broadcast(vocabulary), share), "seen long, sums binary")
    fitted = fitted.repartition(8).mapInArrow(_add, "seen long, sums binary").collect()
    model = LogBilinear(share)
    if fitted:
        flat, at = sum(np.frombuffer(r.sums, np.float64) for r in fitted) / sum(r.seen for r in fitted), 0
        for k, v in model.p.items():
            model.p[k] = flat[at : at + v.size].reshape(v.shape).astype(np.float32)
            at += v.size
    rest = np.log10(rest_uses + 0.5 * (rest_words + 1))
    shared = spark.sparkContext.broadcast((vocabulary, model, model.normalise(), rest))
    scored = saved(docs.mapInArrow(_score(shared, all_uses, distinct),
                                   "doc_id long, word long, n long, known long, base double, score double"), "text_scores")

    rare = scored.filter("word is not null").select("doc_id", "word", "n").join(counts.select("word", "uses"), "word", "left")
    rare = rare.groupBy("doc_id").agg(F.sum(F.col("n") * F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("more"),
                                      F.sum(F.when(F.col("uses") > 0, F.col("n"))).alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.filter("word is null").join(rare, "doc_id", "left").select(
        "doc_id", held_out.alias("held_out"), F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(all_uses).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"))
