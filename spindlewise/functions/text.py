"""Text normalization of identifiers and hand-typed labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


WHITE_SPACE = " \t\n\x0b\f\r\u00a0"


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def normalize_machine_id(c: Column | str) -> Column:
    """Trim and upper-case a machine id, so case and padding never matter."""
    return F.upper(trimmed(c))


def normalize_action(c: Column | str) -> Column:
    """Canonical maintenance action: runs of white space (including no-break
    spaces) become one space, the ends are trimmed and each word is capitalized."""
    col = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(col, r"[\s\u00A0]+", " ")
    return F.initcap(F.trim(collapsed))
