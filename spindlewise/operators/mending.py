"""Corrections for references that miss an entity's name only by case, spaces or punctuation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The columns in which each table's names may be referred to.
REFERRING_COLUMNS = {
    "causes": ["mitigates_cause", "subj", "obj"],
    "components": ["parent_component", "subj", "obj"],
    "symptoms": ["subj", "obj"],
}


def bare_name(name: Column | str) -> Column:
    """Lower-case letters (with their accents) and digits of a name."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{Nd}]", "")


def with_corrections(dangling: DataFrame, entities: dict[str, DataFrame]) -> DataFrame:
    """Add ``correction`` to dangling references: the entity name with the same bare name.

    Of several, the shortest is taken, then the smallest; NULL if there is none.
    """
    names = reduce(DataFrame.unionByName, [
        entities[table].select("name", F.explode(F.array(*map(F.lit, columns))).alias("ref_column"))
        for table, columns in REFERRING_COLUMNS.items()])
    best = names.withColumn("_bare", bare_name("name")).filter("_bare != ''").groupBy("ref_column", "_bare").agg(
        F.min(F.struct(F.char_length("name").alias("length"), "name")).alias("_best"))
    return dangling.withColumn("_bare", bare_name("value")).join(best, ["ref_column", "_bare"], "left").select(
        "ref_table", "ref_column", "value", "rows", F.col("_best.name").alias("correction"))


def corrected(table: DataFrame, column: str, found: DataFrame) -> DataFrame:
    """``table`` with the corrections of ``column`` applied; other values stay."""
    fixes = found.filter((F.col("ref_column") == column) & F.col("correction").isNotNull()).select(
        F.col("value").alias(column), F.col("correction").alias("_correction"))
    return table.join(fixes, column, "left").withColumn(column, F.coalesce("_correction", column)).select(table.columns)
