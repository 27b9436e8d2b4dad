"""Words and word shingles of whole texts, hashed in bulk with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Texts arrive as Arrow arrays inside Spark tasks; every step below works on all
bytes of a slice at once, so no Python code runs per word. Slices are cut
between texts, which bounds memory by ``SLICE_BYTES`` or the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_SPACES = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]
_STEP = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))

_is_space = np.zeros(256, dtype=bool)
_is_space[_SPACES] = True


def _byte_codes(lower: bool, seed: int = 20) -> np.ndarray:
    """One random 64-bit code per byte; white space is 0, A-Z may share a-z's."""
    codes = np.random.Generator(np.random.PCG64(seed)).integers(1, 2**64, 256, dtype=np.uint64)
    codes[_SPACES] = 0
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {lower: _byte_codes(lower) for lower in (True, False)}
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for step in (_STEP, _STEP_INVERSE):
            table = np.full(size, step, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of some texts: hashes, byte spans, and where each text begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        self.data, self.offsets = data, offsets
        inside = ~_is_space[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = offsets[:-1]
        at = at[at < len(data)]
        begins[at] = inside[at]
        self.starts = np.flatnonzero(begins)
        #: Words of text ``i`` are ``first[i]`` up to ``first[i + 1]``.
        self.first = np.searchsorted(self.starts, offsets)
        if len(self.starts):
            power, inverse = _power_tables(len(data))
            sums = np.add.reduceat(_CODES[lower][data] * power[: len(data)], self.starts)
            self.hashes = mix(sums * inverse[self.starts])
        else:
            self.hashes = np.empty(0, dtype=np.uint64)

    def ends(self) -> np.ndarray:
        """Last byte of each word."""
        last = ~_is_space[self.data]
        last[:-1] &= ~last[1:]
        at = self.offsets[1:]
        at = at[at > 0] - 1
        last[at] = ~_is_space[self.data[at]]
        return np.flatnonzero(last)

    def shingles(self, width: int, seed: int = 7) -> np.ndarray:
        """Hash of the ``width`` words from each word on; those that run past
        the end of their text (or of the slice) are meaningless."""
        return window_hashes(self.hashes, width, seed)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 7) -> np.ndarray:
    """Hash of each run of ``width`` consecutive hashes, padded to full length."""
    factors = np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, width, dtype=np.uint64)
    out = np.zeros(len(hashes), dtype=np.uint64)
    for k, factor in enumerate(factors * np.uint64(2) + np.uint64(1)):
        out[: max(len(hashes) - k, 0)] += hashes[k:] * factor
    return mix(out)


def slices(texts: pa.Array, lower: bool) -> Iterator[tuple[int, Words]]:
    """``(index of the first text, its Words)`` for slices of ``texts``; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        own = offsets[begin : end + 1]
        yield begin, Words(data[own[0] : own[-1]], own - own[0], lower)
        begin = end
