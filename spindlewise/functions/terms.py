"""Graph identifiers and literal text for the knowledge graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_NAMESPACE = "http://example.org/factory#"

# Identifier used when an entity has no name.
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_uri(c: Column | str, base: str = BASE_NAMESPACE) -> Column:
    """Graph identifier of a name: spaces become ``_``, the UTF-8 bytes are
    percent-encoded (upper-case hex) except ``A-Z a-z 0-9 _ . - ~ /``, and the
    namespace is prefixed. A NULL name gives the bare string ``Unknown``.

    ``url_encode`` is form encoding: it also keeps ``*`` and escapes ``~`` and
    ``/``, so those three are fixed up afterwards. Every ``%`` it emits starts
    an escape triplet, so the replacements cannot hit other text.
    """
    encoded = F.url_encode(F.replace(_col(c), F.lit(" "), F.lit("_")))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    encoded = F.replace(encoded, F.lit("%2F"), F.lit("/"))
    return F.coalesce(F.concat(F.lit(base), encoded), F.lit(UNKNOWN))


# With 17 significant digits, every double reads back as itself.
_MOST_DIGITS = 17


def shortest_decimal(c: Column | str, min_fraction_digits: int = 1) -> Column:
    """Shortest fixed-point text that reads back as the same double.

    Tries 1, 2, ... fraction digits and keeps the first that round-trips, so
    ``113.1`` stays ``113.1`` and ``2`` becomes ``2.0``. Pure JVM expressions,
    independent of the JVM's ``Double.toString`` formatting. Values near zero
    get as many zeros after the point as they need.
    """
    value = _col(c)
    candidates = []
    for digits in range(min_fraction_digits, _MOST_DIGITS + 1):
        text = F.format_string(f"%.{digits}f", value)
        candidates.append(F.when(text.try_cast("double") == value, text))
    scientific = []
    for digits in range(_MOST_DIGITS):
        text = F.format_string(f"%.{digits}e", value)
        scientific.append(F.when(text.try_cast("double") == value, text))
    parts = F.split(F.coalesce(*scientific), "e-")
    digits = F.rtrim(F.regexp_replace(parts[0], "[-.]", ""), F.lit("0"))
    zeros = F.repeat(F.lit("0"), F.try_element_at(parts, F.lit(2)).cast("int") - 1)
    small = F.concat(F.when(value < 0, "-").otherwise(""), F.lit("0."), zeros, digits)
    return F.when(value.isNotNull() & ~F.isnan(value), F.coalesce(*candidates, small))


def float_lexical(c: Column | str) -> Column:
    """Lexical form of an ``xsd:float`` literal."""
    return shortest_decimal(c, 1)


def integer_lexical(c: Column | str) -> Column:
    """Lexical form of a whole double as an ``xsd:integer`` literal (no point)."""
    return _col(c).cast("decimal(38,0)").cast("string")
