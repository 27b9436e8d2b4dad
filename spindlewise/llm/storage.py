"""Intermediate results in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.session import new_run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few plain columns that every executor can hold.
BROADCAST_ROWS = 1_000_000


def at_hand(df: DataFrame) -> DataFrame:
    """``df``, to be copied to every executor if it has at most ``BROADCAST_ROWS``.

    A larger table is joined as Spark sees fit. ``df`` is counted, so it should
    be a saved one.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
