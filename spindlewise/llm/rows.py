"""One text per document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_text_per_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs``, without null ids and with each id once.

    An id that comes several times keeps its smallest text. Texts are moved
    between machines only if some id does repeat.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    return docs.groupBy("doc_id").agg(F.min("text").alias("text"))


def one_row_per_id(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with each id once: of rows that share an id, the smallest stays.

    Rows without an id all stay. Rows are moved only if some id does repeat.
    """
    known = docs.filter(F.col(id_col).isNotNull())
    if known.groupBy(id_col).count().filter("count > 1").isEmpty():
        return docs
    first = known.groupBy(F.col(id_col).alias("_id")).agg(F.min(F.struct(*docs.columns)).alias("_row")).select("_row.*")
    return first.unionByName(docs.filter(F.col(id_col).isNull()))
