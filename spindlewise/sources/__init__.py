"""Readers for the machine-health tables."""

from spindlewise.sources.tables import (
    SCHEMAS,
    TABLES,
    read_table,
    with_file_order,
)

__all__ = [
    "SCHEMAS",
    "TABLES",
    "read_table",
    "with_file_order",
]
