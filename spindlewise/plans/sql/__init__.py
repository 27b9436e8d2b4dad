"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is one SELECT over the raw tables, registered as
views under their table names. It may use the shared cleaned inputs of
``shared_inputs.sql`` (clean readings, resolved labels, typed work orders,
binned states), which :func:`reference_sql` puts in front as CTEs. Tests run
the SQL in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name != "shared_inputs.sql")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    shared = _read("shared_inputs").strip().rstrip(",")
    body = _read(name).strip()
    head = body.split(None, 2)
    if head[0].upper() == "WITH":
        recursive = head[1].upper() == "RECURSIVE"
        rest = head[2] if recursive else body.split(None, 1)[1]
        return ("WITH RECURSIVE " if recursive else "WITH ") + shared + ",\n" + rest
    return "WITH " + shared + "\n" + body
