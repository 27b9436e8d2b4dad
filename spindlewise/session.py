"""Session-level helpers: where jobs keep their outputs and how lineage is cut."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, quarantine sets and stream checkpoints below it,
    so every executor (and a restarted driver) sees the same files.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local["):  # one machine, so its own folder will do
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def new_run_dir(spark: SparkSession, job: str, name: str | None = None) -> str:
    """The folder of one run of ``job`` below the workspace root: a fresh one, or that of the run called ``name``."""
    return f"{workspace_root(spark)}/spindlewise/{job}/{name or uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the workspace."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/spindlewise/_rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
