"""Physical plans of the jobs: no row-at-a-time Python, no Cartesian products,
and no window without a partition key (which would put a whole table in one task)."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from spindlewise.plans import jobs
from tests.conftest import data_dir

# Jobs that save tables and return what they saved (their plans are file scans).
SAVING = {
    "ingest_telemetry", "ingest_overheat_labels", "ingest_maintenance_log", "score_overheat_risk",
    "train_overheat_network", "score_with_trained_network", "train_overheat_classifier",
    "build_knowledge_graph", "choose_sensor_states", "match_stray_labels",
}

FORBIDDEN = ["BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _lazy_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in SAVING:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
            names.append(name)
    return sorted(names)


def _top_level_lists(text: str) -> list[str]:
    """Split ``[a], [b, [c]], [d]`` into its top-level bracketed groups."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch in "[(":
            if depth == 0 and ch == "[":
                start = i
            depth += 1
        elif ch in "])":
            depth -= 1
            if depth == 0 and ch == "]" and start is not None:
                groups.append(text[start:i + 1])
                start = None
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Input lists of Window nodes that have no partition expressions."""
    found = []
    for m in re.finditer(r"\(\d+\) Window\nInput \[\d+\]: (\[.*?\])\nArguments: (.*)", plan):
        if len(_top_level_lists(m.group(2))) < 3:
            found.append(m.group(1))
    return found


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_window_parser_tells_partitioned_from_global(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    both = df.withColumn("r", F.row_number().over(Window.orderBy("id"))).withColumn(
        "s", F.sum("id").over(Window.partitionBy("g").orderBy("id")))
    assert len(unpartitioned_windows(_plan(both))) == 1


@pytest.mark.parametrize("name", _lazy_jobs())
def test_job_plan_stays_distributed(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    # The only global window allowed runs over one row count per partition.
    for inputs in unpartitioned_windows(plan):
        assert re.fullmatch(r"\[_part#\d+, _rows#\d+L\]", inputs), f"{name}: global window over {inputs}"
