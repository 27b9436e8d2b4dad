"""Column functions: parsers, normalization, graph identifiers and literals."""

from __future__ import annotations

import datetime as dt
import random
import urllib.parse

from pyspark.sql import functions as F

from spindlewise.functions.parse import (
    parse_decimal,
    parse_flag_nonempty,
    parse_flag_strict,
    parse_iso_timestamp,
    parse_overheat,
    timestamp_problem,
)
from spindlewise.functions.terms import BASE_NAMESPACE, entity_uri, float_lexical
from spindlewise.functions.text import normalize_action, normalize_machine_id


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_iso_timestamps(spark):
    texts = [
        "2024-01-02T03:04:05+02:00",
        "2024-01-02",
        "2024",
        "2026-02-03 09:35:06+05:30",
        "2026-01-03T02:38:57.250Z",
        "2026-01-01 15:53:49-05:00",
        "03/02/2026 04:05",
        "20260203T040506",
        "4842345-05-23",
        " 2026-01-01",
        "2026-02-30",
        "",
        None,
    ]
    got = _one(spark, texts, parse_iso_timestamp)
    assert got == [
        dt.datetime(2024, 1, 2, 1, 4, 5),
        dt.datetime(2024, 1, 2),
        None,
        dt.datetime(2026, 2, 3, 4, 5, 6),
        dt.datetime(2026, 1, 3, 2, 38, 57, 250000),
        dt.datetime(2026, 1, 1, 20, 53, 49),
        None, None, None, None, None, None, None,
    ]
    reasons = _one(spark, texts, timestamp_problem)
    assert reasons[:2] == [None, None]
    assert reasons[2] == "format" and reasons[-2:] == ["empty", "empty"]


def test_decimal_and_flags(spark):
    assert _one(spark, ["1.5", "-1", "1,5", "2h", "", None, "NA", "3"], parse_decimal) == [
        1.5, -1.0, None, None, None, None, None, 3.0]
    words = ["True", "False", "0", "", " yes ", "maybe", None]
    assert _one(spark, words, parse_flag_strict) == [True, False, False, None, True, None, None]
    assert _one(spark, words, parse_flag_nonempty) == [True, True, True, False, True, True, False]


def test_overheat_spellings(spark):
    words = ["1", "0", "True", "False", "yes", "no", " 1", "0.0", "1.0", "OVERHEAT", "", None]
    assert _one(spark, words, parse_overheat) == [1, 0, 1, 0, 1, 0, 1, 0, 1, None, None, None]


def test_text_normalization(spark):
    assert _one(spark, ["mx-0000013", "MX-0000013 ", " mx-7 "], normalize_machine_id) == [
        "MX-0000013", "MX-0000013", "MX-7"]
    actions = ["replace  bearing", "Tool Change", "Clean Filter ", "inspect", None]
    assert _one(spark, actions, normalize_action) == [
        "Replace Bearing", "Tool Change", "Clean Filter", "Inspect", None]


def _python_uri(text):
    if text is None:
        return "Unknown"
    return BASE_NAMESPACE + urllib.parse.quote(text.replace(" ", "_"), safe="/~")


def test_entity_uri_examples(spark):
    texts = ["a b/c~d*e", "Supplier#1", "é", None, "Überlast Antrieb", "Sensor drift ", "a+b%c", "tab\there"]
    got = _one(spark, texts, entity_uri)
    assert got[:5] == [
        BASE_NAMESPACE + "a_b/c~d%2Ae",
        BASE_NAMESPACE + "Supplier%231",
        BASE_NAMESPACE + "%C3%A9",
        "Unknown",
        BASE_NAMESPACE + "%C3%9Cberlast_Antrieb",
    ]
    assert got == [_python_uri(t) for t in texts]


def test_entity_uri_matches_percent_encoding_on_random_text(spark):
    rng = random.Random(3)
    alphabet = "aZ09 _.-~/*#%+&?=é中\t!'()"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    assert _one(spark, texts, entity_uri) == [_python_uri(t) for t in texts]


def test_float_lexical_is_shortest_round_trip(spark):
    rng = random.Random(5)
    values = [113.1, 2.0, 0.1, 229.17, 1e-3, 123456.789, 0.30000000000000004]
    values += [round(rng.uniform(0, 2000), rng.randint(0, 4)) for _ in range(300)]
    got = _one(spark, values, float_lexical, "double")
    assert got == [repr(v) for v in values]
