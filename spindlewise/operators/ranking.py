"""Global ranking without a single-task window.

``row_number()`` over a window with no partition key sends every row to one
task. Here rows are range-partitioned on the ordering instead (equal keys
always share a partition), numbered inside each partition, and shifted by the
number of rows in the partitions before it. Only one count per partition
reaches a broadcast, so the work spreads over all tasks whatever the size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.session import cut_lineage


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "rank",
                           partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` should be a total order (end it with a key) so that positions
    are reproducible. The range-partitioned rows are saved to the reliable
    checkpoint folder, so both the per-partition counts and the numbering see
    the same partition of every row, even if a task is retried.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over at most ``n`` rows.
    offsets = sizes.select(
        "_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_local", "_offset")


def with_running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                        partitions: int | None = None) -> DataFrame:
    """Add, under each name, the sum of its value over all rows up to this one in ``order``.

    Works like ``with_global_row_number``, and ``order`` should be total here too.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.withColumns(values).repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()))
    sums = ranged.groupBy("_part").agg(*[F.sum(v).alias(f"_{v}") for v in values])
    before = Window.orderBy("_part")
    offsets = sums.select("_part", *[(F.sum(f"_{v}").over(before) - F.col(f"_{v}")).alias(f"_{v}") for v in values])
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(F.broadcast(offsets), "_part").withColumns(
        {v: F.sum(v).over(so_far) + F.col(f"_{v}") for v in values}).drop("_part", *[f"_{v}" for v in values])
