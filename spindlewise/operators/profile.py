"""Column profiles of raw tables: numeric summaries, text summaries, type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlewise.functions.parse import is_missing_token
from spindlewise.operators.quantiles import exact_quantiles


def _long_form(df: DataFrame, columns: list[str], cast: str) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value)``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def profile_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, quartiles, max; NULL and NaN skipped.

    Moments come from one partial aggregation; quartiles from the exact,
    bucket-narrowing quantile search (no column is held whole in one task).
    """
    spark = df.sparkSession
    long = _long_form(df, columns, "double").filter(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(long, "column_name", "value", [0.25, 0.5, 0.75])
    wide = quartiles.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("value"))
    wide = wide.toDF("column_name", "p25", "p50", "p75")
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(wide, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def profile_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-NULL count, distinct values, the most frequent value
    (ties to the smallest by code point) and its frequency."""
    spark = df.sparkSession
    long = _long_form(df, columns, "string").filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("_top"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(summary, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.value").alias("top"),
        (-F.col("_top.neg")).cast("long").alias("freq"))


INTEGER_TEXT = r"^[+-]?\d+\z"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
BOOLEAN_WORDS = ["True", "False", "true", "false", "TRUE", "FALSE"]


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """The narrowest type (bigint, double, boolean, string) that every present
    value of each column can be read as; a column with no present value is double.

    One pass of partial aggregates over all columns at once; timestamps stay string.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("string")
        present = ~is_missing_token(v)
        is_int = v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        aggs += [
            F.count_if(present).alias(f"{c}__present"),
            F.count_if(~present).alias(f"{c}__missing"),
            F.count_if(present & ~is_int).alias(f"{c}__not_int"),
            F.count_if(present & ~v.rlike(DECIMAL_TEXT)).alias(f"{c}__not_num"),
            F.count_if(present & ~v.isin(BOOLEAN_WORDS)).alias(f"{c}__not_bool"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"{c}__present") == 0, F.lit("double"))
            .when(F.col(f"{c}__not_int") == 0, F.lit("bigint"))
            .when(F.col(f"{c}__not_num") == 0, F.lit("double"))
            .when(F.col(f"{c}__not_bool") == 0, F.lit("boolean"))
            .otherwise(F.lit("string")).alias("inferred_type"),
            F.col(f"{c}__present").cast("long").alias("present"),
            F.col(f"{c}__missing").cast("long").alias("missing"),
        ) for c in columns])
    return one.select(F.inline(rows))
