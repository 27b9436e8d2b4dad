"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from spindlewise.functions.text import normalize_action, normalize_machine_id
from spindlewise.functions.parse import (
    MISSING_TOKENS,
    is_missing_token,
    parse_decimal,
    parse_flag_nonempty,
    parse_flag_strict,
    parse_iso_timestamp,
    parse_overheat,
    timestamp_problem,
)
from spindlewise.functions.terms import (
    BASE_NAMESPACE,
    entity_uri,
    float_lexical,
    shortest_decimal,
)
from spindlewise.functions.time import day_bucket, epoch_micros, seconds_between

__all__ = [
    "normalize_action",
    "normalize_machine_id",
    "MISSING_TOKENS",
    "is_missing_token",
    "parse_decimal",
    "parse_flag_nonempty",
    "parse_flag_strict",
    "parse_iso_timestamp",
    "parse_overheat",
    "timestamp_problem",
    "BASE_NAMESPACE",
    "entity_uri",
    "float_lexical",
    "shortest_decimal",
    "day_bucket",
    "epoch_micros",
    "seconds_between",
]
