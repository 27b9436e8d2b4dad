"""Search for secrets with a trigram index.

Each rule is a regular expression. From it follows which runs of three
characters a match must contain, as a Boolean query. An inverted index of the
documents over the trigrams that some rule asks for is intersected by these
queries, and only the documents that remain are matched with the expression.
Rules without a mandatory trigram are matched with every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewise.llm.rows import one_text_per_id
from spindlewise.llm.storage import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern``, leftmost first and not
    overlapping, count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]

# Published token formats of common services, and PEM private keys.
SERVICE_RULES = [
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]

_MOST_STRINGS = 64


def _required(tree) -> tuple[list[set[str]], set[str] | None]:
    """What a match of a parsed pattern contains: sets of which one string each
    occurs, and all texts it can be, if those are few."""
    sets: list[set[str]] = []
    now: set[str] = {""}
    for op, value in tree:
        name, here = str(op), None
        if name == "LITERAL":
            here = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            here = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            inner, here = _required(value[3])
            sets += inner if here is None else []
        elif name == "BRANCH":
            options = [_required(x)[1] for x in value[1]]
            here = set().union(*options) if all(x is not None for x in options) else None
        elif name == "MAX_REPEAT":
            least, most, inner = value
            found, strings = _required(inner)
            if strings is not None and most == 1:
                here = strings | ({""} if least == 0 else set())
            elif least > 0:
                sets += found if strings is None else [strings]
        if here is not None and len(now) * len(here) <= _MOST_STRINGS:
            now = {a + b for a, b in product(now, here)}
        else:
            sets += [now] + ([here] if here else [])
            now = {""}
            tree = None
    return (sets + [now], None) if tree is None else (sets, now)


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams of the lower-cased text that every match of ``pattern`` needs.

    All of the outer list must hold; each holds if one of its lists has all its
    trigrams in the text. Empty if the pattern has no mandatory trigram.
    """
    sets, whole = _required(re._parser.parse(pattern))
    query = []
    for strings in sets + ([whole] if whole is not None else []):
        if min(map(len, strings)) >= 3:
            options = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
            query.append(sorted(sorted(o) for o in options if not any(other < o for other in options)))
    return query


def _holds(query: list[list[list[str]]], found: Column) -> Column:
    every = F.lit(True)
    for options in query:
        some = F.lit(False)
        for trigrams in options:
            some = some | (F.size(F.array_intersect(found, F.array(*map(F.lit, trigrams)))) == len(trigrams))
        every = every & some
    return every


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of ``rule`` in ``text`` as (start, order, label), in code points.

    The text between matches gives their places: a match starts after all gaps
    and matches before it.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("inner"),
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,inner:int>>").alias("out"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), F.coalesce(x["inner"], F.lit(-1)).alias("inner")))).alias("out"))

    kept = F.filter(F.aggregate(found, start, step, lambda s: s["out"]), lambda x: x["inner"] >= rule.least)
    return F.transform(kept, lambda x: F.struct(
        x["start"].alias("start"), F.lit(order).alias("order"),
        F.concat_ws(":", F.lit(rule.kind), x["start"].cast("string"), x["end"].cast("string")).alias("label")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda x: x["label"]), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more: list[Rule] | None = None) -> DataFrame:
    """Spans of secrets in each document.

    Returns one row for each id: ``doc_id``; ``n_assign``, ``n_access`` and
    ``n_hex``, the matches of the base rules; ``base_sha256``, the SHA-256 of
    their spans; and ``spans``, those of all rules (base and ``more``), as
    ``kind:start:end`` by start, joined by commas. Spans of different kinds may
    overlap. Null texts count as empty. Rows without an id are left out, and an
    id that comes several times keeps its smallest text. Other columns are not read.
    """
    rules = BASE_RULES + (SERVICE_RULES if more is None else more)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for options in q for o in options for t in o})
    docs = one_text_per_id(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit("")))

    # The generator keeps lower() from being repeated for each trigram.
    lowered = docs.select("doc_id", F.explode(F.array(F.lower("text"))).alias("low"))
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    postings = saved(lowered.select(F.explode(present).alias("trigram"), "doc_id"), "trigram_postings")
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("found"))
    asked = {kind: q for kind, q in queries.items() if q}
    candidates = found.select("doc_id", *[_holds(q, F.col("found")).alias(f"is_{kind}") for kind, q in asked.items()])
    candidates = candidates.filter(" or ".join(f"is_{kind}" for kind in asked))

    nothing = F.array().cast("array<struct<start:int,order:int,label:string>>")
    docs = docs.join(candidates, "doc_id", "left")
    spans = []
    for order, rule in enumerate(rules):
        hit = F.col(f"is_{rule.kind}") if rule.kind in asked else F.col("text").rlike(rule.pattern)
        spans.append(F.when(hit, _spans(F.col("text"), rule, order)).otherwise(nothing).alias(rule.kind))
    matched = docs.select("doc_id", F.explode(F.array(F.struct(*spans))).alias("s"))
    base = [F.col("s")[r.kind] for r in BASE_RULES]
    return matched.select(
        "doc_id", *[F.size(b).cast("long").alias(f"n_{r.kind}") for r, b in zip(BASE_RULES, base, strict=True)],
        F.sha2(_joined(F.concat(*base)), 256).alias("base_sha256"),
        _joined(F.concat(*[F.col("s")[r.kind] for r in rules])).alias("spans"))
