"""Parsers and literals at their edges: white space of any kind, and doubles near zero."""

from __future__ import annotations

from spindlewise.functions.parse import parse_decimal, parse_iso_timestamp, parse_overheat
from spindlewise.functions.terms import shortest_decimal
from spindlewise.functions.text import normalize_machine_id


def test_line_breaks_and_tabs(spark):
    df = spark.createDataFrame([("1.5\n", "2026-01-01\n", "\tmx-1\n", "\t1 ")], "a string, b string, c string, d string")
    row = df.select(parse_decimal("a"), parse_iso_timestamp("b"), normalize_machine_id("c"), parse_overheat("d")).first()
    assert tuple(row) == (None, None, "MX-1", 1)


def test_every_double_reads_back(spark):
    values = [0.012345678901234567, 1.2345678901234567e-5, 1e-20, -2.5e-300, 5e-324, 0.5, 113.1, 2.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    text = [r[0] for r in df.select(shortest_decimal("v")).collect()]
    assert [float(t) for t in text] == values and not any("e" in t.lower() for t in text)
    assert text[2] == "0.00000000000000000001" and text[5:8] == ["0.5", "113.1", "2.0"]
