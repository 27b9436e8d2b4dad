"""Quality classifier for documents by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is
described by its characters and words and encoded by a small network; gated
attention weighs the passages, and the weighted sum of their codes gives the
document's score. So one bad passage can decide about a long document, and
nobody has to say which it was.

The network is trained with numpy on a bounded sample of labelled documents,
then scores every whole text in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.words import Words, slices

PASSAGE_WORDS = 100
#: Labelled documents that the network is fitted on, at most.
TRAINING_ROWS = 6000

# Each byte counts for one kind: upper, lower, digit, part of a non-ASCII
# letter, or the ASCII punctuation mark that it is.
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
_kind = np.zeros(256, dtype=np.int64)
_kind[65:91], _kind[97:123], _kind[48:58], _kind[128:] = 1, 2, 3, 4
_kind[_MARKS] = np.arange(5, 5 + len(_MARKS))
KINDS = 5 + len(_MARKS)
FEATURES = KINDS + 4


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each text's passages begin.

    A text without words has one passage of zeros.
    """
    lengths = np.diff(words.first)
    counts = np.maximum(-(-lengths // PASSAGE_WORDS), 1)
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((first[-1], FEATURES), dtype=np.float32)
    if len(words.starts):
        text = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(text)) - words.first[text]
        passage = first[text] + place // PASSAGE_WORDS
        size = np.bincount(passage, minlength=first[-1]).clip(1)
        owner = np.zeros(len(words.data), dtype=np.int64)
        owner[words.starts] = np.diff(np.concatenate(([0], passage)))
        owner = np.cumsum(owner)
        used = np.bincount(owner * KINDS + _kind[words.data], minlength=first[-1] * KINDS).reshape(-1, KINDS)
        letters = used[:, 1:].sum(axis=1).clip(1)
        out[:, 1:KINDS] = np.sqrt(used[:, 1:] / letters[:, None])
        out[:, 0] = letters / size / 10
        for k, back in enumerate((1, 2, 3)):
            same = np.zeros(len(text), dtype=bool)
            same[back:] = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
            out[:, KINDS + k] = np.bincount(passage, same, minlength=first[-1]) / size
        out[:, KINDS + 3] = np.log1p(size) / 5
        out[first[:-1][lengths == 0]] = 0
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionClassifier:
    """Passage encoder, gated attention and output, as plain arrays."""

    def __init__(self, width: int = 16, gates: int = 8, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.p = {"W": draw(0, 0.2, (FEATURES, width)), "c": np.zeros(width), "V": draw(0, 0.3, (width, gates)),
                  "U": draw(0, 0.3, (width, gates)), "a": draw(0, 0.3, gates), "o": draw(0, 0.3, width), "b": np.zeros(1)}
        self.shift, self.scale, self.constant = np.zeros(FEATURES), np.ones(FEATURES), None

    def _forward(self, x, first):
        p, bag = self.p, np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ p["W"] + p["c"])
        v, u = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (v * u) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, first[:-1])[bag])
        weight = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(weight[:, None] * h, first[:-1])
        return bag, h, v, u, weight, z, _sigmoid(z @ p["o"] + p["b"])

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(first) - 1, self.constant)
        return self._forward((x - self.shift) / self.scale, first)[-1]

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 256, seed: int = 1) -> None:
        """Adam on the log loss. Without both labels the score is constant."""
        if len(set(labels.tolist())) < 2:
            self.constant = float(labels.mean()) if len(labels) else 0.5
            return
        self.shift, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        x, rng, p = (x - self.shift) / self.scale, np.random.default_rng(seed), self.p
        m, s = ({k: np.zeros_like(a) for k, a in p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(labels), batch)
            size = first[rows + 1] - first[rows]
            own = np.concatenate(([0], np.cumsum(size)))
            xb = x[np.repeat(first[rows] - own[:-1], size) + np.arange(own[-1])]
            bag, h, v, u, weight, z, score = self._forward(xb, own)
            d = (score - labels[rows]) / batch
            g = {"o": z.T @ d, "b": d.sum(keepdims=True)}
            dz = d[:, None] * p["o"]
            dw = (h * dz[bag]).sum(axis=1)
            de = weight * (dw - np.add.reduceat(weight * dw, own[:-1])[bag])
            dv, du = de[:, None] * p["a"] * u * (1 - v * v), de[:, None] * p["a"] * v * u * (1 - u)
            g |= {"a": (v * u).T @ de, "V": h.T @ dv, "U": h.T @ du}
            dh = (weight[:, None] * dz[bag] + dv @ p["V"].T + du @ p["U"].T) * (1 - h * h)
            g |= {"W": xb.T @ dh, "c": dh.sum(axis=0)}
            for k in p:
                m[k] = 0.9 * m[k] + 0.1 * g[k]
                s[k] = 0.999 * s[k] + 0.001 * g[k] ** 2
                p[k] -= 0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.999**step)) + 1e-8) + 1e-5 * p[k]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, words in slices(batch.column(2), lower=True):
            x, first = passages(words)
            n = len(first) - 1
            yield pa.record_batch([batch.column(0).slice(begin, n), batch.column(1).slice(begin, n), pa.array(
                [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())],
                names=["doc_id", "label", "passages"])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", fold: int = 0, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document; higher means that label 1 is likelier.

    Learns from labelled documents outside the held-out ``fold``, given by the
    CRC-32 of the id's text; of more than ``TRAINING_ROWS``, those whose ids
    have the smallest hashes. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from ``threshold`` on), one row for each input row. Null
    and empty texts are scored as one empty passage. Null ids are kept and
    count as not held out. Null labels are left out; an id with several labels
    has the smallest. Without both labels to learn from, all scores are equal.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label")).dropna()
    known = known.filter(part != fold).groupBy("doc_id").agg(F.min("label").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    seen = docs.join(F.broadcast(known), "doc_id").select("doc_id", "label", "text").mapInArrow(
        _features, "doc_id long, label int, passages binary").toPandas().sort_values(["doc_id", "passages"])
    x = np.frombuffer(b"".join(seen["passages"]), np.float32).reshape(-1, FEATURES)
    first = np.concatenate(([0], np.cumsum([len(b) // (4 * FEATURES) for b in seen["passages"]]))).astype(np.int64)
    model = AttentionClassifier()
    model.fit(x, first, seen["label"].to_numpy(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, words in slices(batch.column(1), lower=True):
                scores = model.score(*passages(words))
                yield pa.record_batch([batch.column(0).slice(begin, len(scores)), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(part == fold, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
