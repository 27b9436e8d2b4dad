"""Digests of long lists, one for each group of rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def digest_lists(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """SHA-256 of each group's values, ascending and joined by commas, as ``sha256``.

    ``keys`` and ``value`` are long columns without nulls. Sorting and joining
    are spread over ranges of all rows, whatever the size of a group; what is
    left for one task is to run the hash over a group's pieces, one at a time.
    """
    names = [*keys, value]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy() for k in range(len(keys))]
            change = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
            begins = np.concatenate(([0], np.flatnonzero(change) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.append(begins, batch.num_rows).astype(np.int32), batch.column(len(keys)).cast(pa.string()))
            yield pa.record_batch([c.take(pa.array(begins)) for c in batch.columns] + [pc.binary_join(lists, ",")], names=[*names, "piece"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state, done = None, None, []
        schema = pa.schema([(k, pa.int64()) for k in keys] + [("sha256", pa.string())])

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)
            done.clear()
            return batch

        for batch in batches:
            for *key, _, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != group:
                    if group is not None:
                        done.append((*group, state.hexdigest()))
                    group, state = key, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            if len(done) >= 10_000:
                yield flush()
        if group is not None:
            done.append((*group, state.hexdigest()))
            yield flush()

    shape = ", ".join(f"{k} long" for k in names)
    found = rows.select(*names).repartitionByRange(*names).sortWithinPartitions(*names).mapInArrow(pieces, f"{shape}, piece string")
    return found.repartition(*keys).sortWithinPartitions(*names).mapInArrow(digests, ", ".join(f"{k} long" for k in keys) + ", sha256 string")
