"""Results do not depend on how many shuffle partitions Spark uses, nor on
whether adaptive execution coalesces them."""

from __future__ import annotations

import pytest

from spindlewise.plans import jobs
from tests.compare import normalized
from tests.conftest import data_dir

# Jobs whose logic depends on row order, ties or bucket edges.
ORDER_SENSITIVE = [
    "merge_labels", "maintenance_context", "maintenance_effect", "repeat_bearing_replacements",
    "tool_wear_at_change", "overheat_episodes", "rolling_temperature_mean", "overheat_rate_by_machine",
    "rank_procedures", "latest_cause_names", "last_relation_per_subject", "component_hierarchy",
    "fit_discretization_cuts",
]


def _rows(spark, name, partitions, adaptive):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        return normalized([tuple(r) for r in getattr(jobs, name)(spark, data_dir("sf0.01")).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ORDER_SENSITIVE)
def test_result_ignores_partitioning(spark, name):
    assert _rows(spark, name, 3, "false") == _rows(spark, name, 29, "true")
