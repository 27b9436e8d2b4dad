"""Fixed schemas of the eight machine-health tables and a Parquet reader for them.

Every job binds a table to its declared schema instead of inferring one, so a
file with an unexpected type fails at the scan rather than deep in a query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = [
    "spindle_temp",
    "ambient_temp",
    "vibration_rms",
    "coolant_flow",
    "feed_rate",
    "spindle_speed",
    "load_pct",
    "power_kw",
    "tool_wear",
]

SCHEMAS: dict[str, str] = {
    "telemetry": (
        "reading_id BIGINT, ts TIMESTAMP_NTZ, machine_id STRING, "
        + ", ".join(f"{m} DOUBLE" for m in MEASURES)
        + ", received_at TIMESTAMP_NTZ"
    ),
    "overheat_labels": (
        "ts TIMESTAMP_NTZ, machine_id STRING, overheat STRING, labelled_at TIMESTAMP_NTZ"
    ),
    "maintenance_log": (
        "work_order_id BIGINT, performed_at STRING, machine_id STRING, action STRING, "
        "duration STRING, success STRING, technician STRING, notes STRING"
    ),
    "components": (
        "component_id STRING, name STRING, parent_component STRING, function STRING"
    ),
    "procedures": (
        "procedure_id STRING, name STRING, target STRING, mitigates_cause STRING, "
        "effort_h DOUBLE, spare_parts_cost_eur DOUBLE, risk_rating DOUBLE"
    ),
    "relations": "subj STRING, pred STRING, obj STRING",
    "causes": "cause_id STRING, name STRING",
    "symptoms": "symptom_id STRING, name STRING",
}

TABLES = sorted(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def file_order() -> Column:
    """Position of a row in its source: file path, then row index within the file.

    Parquet exposes the row index as hidden metadata, so the order survives
    file splitting; comparing this struct orders rows as they were written.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_file_order(df: DataFrame, name: str = "_order") -> DataFrame:
    """Attach the file-order struct of :func:`file_order` as column ``name``.

    Must be applied directly to a file scan, before any shuffle.
    """
    return df.withColumn(name, file_order())
