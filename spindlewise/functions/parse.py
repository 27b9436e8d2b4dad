"""Strict parsers for hand-typed text: ISO timestamps, decimals, flags and labels.

Each parser returns NULL for text it cannot read, so callers can tell an absent
value (NULL or empty input) from an unreadable one and quarantine the latter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindlewise.functions.text import trimmed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Accepted ISO 8601 extended form: date, optionally T or one space and a time
# with an optional fraction of up to six digits and an optional Z or +HH:MM/-HH:MM.
ISO_TIMESTAMP = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO text to a UTC TIMESTAMP_NTZ; offsets are applied, a date alone is midnight.

    Anything outside the accepted form (or an impossible date or time) gives NULL.
    The pattern runs once for each text: Spark's cast reads whatever it accepts,
    apart from an offset, which always fills the last six characters.
    """
    text = _col(c)
    sign = F.substring(text, -6, 1)
    hours, minutes = F.substring(text, -5, 2).cast("int"), F.substring(text, -2, 2).cast("int")
    offset = (hours * 60 + minutes) * F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    wall = F.substr(text, F.lit(1), F.length(text) - 6).try_cast("timestamp_ntz")
    shifted = F.when((hours < 24) & (minutes < 60), F.timestamp_add("MINUTE", -offset, wall))
    has_offset = (F.length(text) > 19) & sign.isin("+", "-")
    return F.when(text.rlike(ISO_TIMESTAMP), F.when(has_offset, shifted).otherwise(text.try_cast("timestamp_ntz")))


def timestamp_problem(c: Column | str) -> Column:
    """Why :func:`parse_iso_timestamp` gave NULL: 'empty' or 'format'; NULL if parsed."""
    text = _col(c)
    return (
        F.when(text.isNull() | (text == ""), F.lit("empty"))
        .when(parse_iso_timestamp(text).isNull(), F.lit("format"))
    )


# A plain decimal: optional sign, digits with an optional dot and fraction.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def parse_decimal(c: Column | str) -> Column:
    """A plain decimal with a dot (``1.5``, ``-1``) to a double; other text gives NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


TRUE_WORDS = ["true", "yes", "1"]
FALSE_WORDS = ["false", "no", "0"]


def parse_flag_strict(c: Column | str) -> Column:
    """Trimmed, case-insensitive true/yes/1 or false/no/0; anything else is NULL."""
    word = F.lower(trimmed(c))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(
        word.isin(FALSE_WORDS), F.lit(False)
    )


def parse_flag_nonempty(c: Column | str) -> Column:
    """Lenient flag: any non-empty text is true (even 'False'); empty or NULL is false."""
    return F.coalesce(F.length(_col(c)) > 0, F.lit(False))


OVERHEAT_ONE = ["1", "1.0", "true", "yes"]
OVERHEAT_ZERO = ["0", "0.0", "false", "no"]


def parse_overheat(c: Column | str) -> Column:
    """Overheat label spelling to the integer 1 or 0; unreadable spellings give NULL."""
    word = F.lower(trimmed(c))
    return F.when(word.isin(OVERHEAT_ONE), F.lit(1)).when(word.isin(OVERHEAT_ZERO), F.lit(0))


# Cell texts that the common CSV readers treat as missing values.
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def is_missing_token(c: Column | str) -> Column:
    """True for NULL or one of :data:`MISSING_TOKENS`, compared without trimming."""
    text = _col(c)
    return text.isNull() | text.isin(MISSING_TOKENS)
