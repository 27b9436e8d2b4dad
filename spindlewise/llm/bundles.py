"""Many small entries as few rows: arrays, one row for each partition they go to.

Spark moves and spills such rows like any others, for a fraction of the cost of
a row for each entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task holds all entries of its partition, so this much text gets one of its own.
PARTITION_BYTES = 16_000_000

#: Entries that are put into bundles at a time.
MOST_ENTRIES = 500_000


def partitions(texts: DataFrame, column: str) -> int:
    """Partitions that entries about ``texts`` are dealt to: as many as Spark's own shuffles use, or more for much text."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))


def dealt(bundles: DataFrame, buckets: int) -> DataFrame:
    """``bundles`` with each bucket in a partition of its own."""
    return bundles.repartitionById(buckets, F.col("bucket"))


def gathered(parts: Iterable[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Consecutive ``parts`` joined until they have ``MOST_ENTRIES``, so that few of them are in memory."""
    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(part[0])
        if count >= MOST_ENTRIES:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, count = [], 0
    if count:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def bundled(keys: np.ndarray, columns: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Entries by the bucket of their key: ``bucket`` and a list for each of ``columns``."""
    bucket = (keys.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, begins = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(begins, len(order)), pa.int32())
    return pa.record_batch([pa.array(used)] + [pa.ListArray.from_arrays(ends, pa.array(c[order])) for c in columns.values()], names=["bucket", *columns])


def entries(batches: Iterable[pa.RecordBatch], names: list[str]) -> list[np.ndarray]:
    """All entries of the bundles in ``batches``."""
    parts = [[batch.column(n).flatten().to_numpy() for n in names] for batch in batches]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64) for _ in names]
