"""Sets of 64-bit names as bit maps of bounded size, to be known to all tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A map has 2**MAP_BITS bits at most.
MAP_BITS = 29
PIECE_BITS = 20


@dataclass
class BitMap:
    """A bit for each value of a name's first ``bits`` bits.

    It never misses a name that it was made from, but lets some others pass,
    the more the fuller it is. So what it lets pass still has to be checked.
    """

    bits: int
    flags: np.ndarray

    def has(self, names: np.ndarray) -> np.ndarray:
        bit = names >> np.uint64(64 - self.bits)
        return (self.flags[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def bit_map(names: DataFrame, column: str, room: int = 32) -> BitMap:
    """Map of ``column`` of the saved table ``names``, with ``room`` bits a name as far as the bound allows."""
    bits = min(MAP_BITS, max(PIECE_BITS, (room * names.count()).bit_length() - 1))

    def piece(table: pa.Table) -> pa.Table:
        flags = np.zeros(1 << PIECE_BITS, bool)
        flags[table["bit"].to_numpy() & (len(flags) - 1)] = True
        return pa.table({"piece": table["piece"][:1], "flags": pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())})

    used = names.select(F.shiftrightunsigned(column, 64 - bits).alias("bit")).distinct()
    pieces = used.withColumn("piece", F.shiftright("bit", PIECE_BITS)).groupBy("piece").applyInArrow(piece, "piece long, flags binary")
    flags = np.zeros((1 << (bits - PIECE_BITS), (1 << PIECE_BITS) // 8), np.uint8)
    for row in pieces.collect():  # 2**MAP_BITS bits at most
        flags[row.piece] = np.frombuffer(row.flags, np.uint8)
    return BitMap(bits, flags.ravel())
