"""Licence of each file in a tree, from its own notices or the folder it lies in.

Notices are runs of words: wherever a file has the first two words of a
template, as many words from there on as the template has are compared with it
by the cosine of sparse TF-IDF vectors. Templates are full licence texts and the
usual headers; licence files are also compared with full texts as a whole. A file
without a notice of its own inherits the licence of the nearest folder above it
that has a licence file.

Line breaks and comment signs do not matter, and terms are weighed by the
templates alone, so what is found in a file does not depend on other files.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlewise.llm.storage import saved

TEXTS = Path(__file__).parent / "license_texts"
#: Long texts share so many common words that only a higher cosine tells one licence from another.
FULL_COSINE = 0.9
#: What a full text must have besides its title, where another licence is the same without it.
CLAUSES = {"BSD-3-Clause": ["endorse or promote products"]}

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b"

# Names by which notices refer to licences, by SPDX identifier. A run must have the words in braces.
_NAMES = {
    "Apache-1.1": ["{Apache} License, Version {1.1}", "{Apache} License {1.1}"],
    "Apache-2.0": ["{Apache} License, Version {2.0}", "{Apache} License {2.0}", "{Apache 2.0}", "{Apache} License v{2}"],
    "Artistic-2.0": ["{Artistic} License {2.0}"],
    "BSD-2-Clause": ["{BSD 2-Clause} License", "{2-Clause BSD} License", "{Simplified BSD} License"],
    "BSD-3-Clause": ["{BSD 3-Clause} License", "{3-Clause BSD} License", "{New BSD} License", "{BSD}-style License"],
    "BSL-1.0": ["{Boost} Software License, Version {1.0}"],
    "CC0-1.0": ["{CC0 1.0}", "Creative Commons {CC0 1.0} Universal"],
    "EPL-1.0": ["{Eclipse} Public License {v1.0}", "{Eclipse} Public License v. {1.0}", "{Eclipse} Public License {1.0}"],
    "EPL-2.0": ["{Eclipse} Public License {v2.0}", "{Eclipse} Public License v. {2.0}", "{Eclipse} Public License {2.0}"],
    "ISC": ["{ISC} License"],
    "MIT": ["{MIT} License"],
    "MPL-1.1": ["{Mozilla} Public License, Version {1.1}", "{Mozilla} Public License, v. {1.1}", "{MPL 1.1}"],
    "MPL-2.0": ["{Mozilla} Public License, Version {2.0}", "{Mozilla} Public License, v. {2.0}", "{MPL 2.0}"],
    "Unlicense": ["{Unlicense}"],
    "Zlib": ["{zlib} License"],
}
_GNU = {
    "GPL": (["General Public"], ["1", "2", "3"]),
    "LGPL": (["Lesser General Public", "Library General Public"], ["2", "2.1", "3"]),
    "AGPL": (["Affero General Public"], ["3"]),
    "GFDL": (["Free Documentation"], ["1.1", "1.2", "1.3"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _headers() -> list[tuple[str, str]]:
    """``(license, header)`` for the usual ways to apply a licence."""
    names = {license: list(own) for license, own in _NAMES.items()}
    for short, (kinds, versions) in _GNU.items():
        for v in versions:
            own = names[f"{short}-{v if '.' in v else v + '.0'}"] = [f"{{{short} v{v}}}", f"{{{short}v{v}}}", f"{{{short} {v}}}", f"{{{short}}} version {{{v}}}"]
            for kind in kinds:
                own += [f"GNU {{{kind}}} License, {{version {v}}}", f"GNU {{{kind}}} License {{v{v}}}", f"{{version {v}}} of the GNU {{{kind}}} License",
                        f"GNU {{{kind}}} License as published by the Free Software Foundation; either {{version {v}}} of the License"]
    for short, kind in _CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{short}-{v}"] = [f"{{CC {short} {v}}}", f"Creative Commons {{{kind} {v}}}"]
    found = [(license, f"under {name}") for license, own in names.items() for name in own]
    ids = sorted({*names, *(p.stem for p in TEXTS.glob("*.txt"))})
    found += [(license, f"{lead} {{{license}}}") for license in ids for lead in ("SPDX-License-Identifier:", "License:")]
    return found + [
        ("MIT", "{Permission is hereby granted, free of charge,} to any person obtaining a copy of this software"),
        ("BSD-3-Clause", "{Redistribution and use} in source and binary forms, with or without modification, are permitted")]


def _title(words: list[str]) -> str:
    """The first words of a full text, up to the year of its version if it begins with one."""
    years = [k for k, word in enumerate(words[:12]) if re.fullmatch(r"(19|20)\d\d", word)]
    return " ".join(words[: years[0] + 1 if years else 6])


# Between "under" and the name of a licence, these words tell nothing.
_FILLERS = r"\b(under) (?:(?:the|a|an|terms|and|conditions|of) )+"


def _words(text: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.split(F.regexp_replace(plain, _FILLERS, "$1 "), " ")


def _python_words(text: str) -> list[str]:
    plain = " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
    return re.sub(_FILLERS, r"\1 ", plain).split()


def _templates(notices: list[tuple[str, str]] | None) -> tuple[list[dict], dict[str, float], float]:
    """Templates with their term weights, the weight of each known term, and that of all others."""
    headers = _headers() if notices is None else notices
    texts = [] if notices is not None else [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    found = []
    for license, text in headers:
        needed = [" ".join(_python_words(x)) for x in re.findall(r"\{(.*?)\}", text)]
        found.append({"license": license, "full": False, "needed": needed, "words": _python_words(text)})
    for license, text in texts:
        words = _python_words(text)
        found.append({"license": license, "full": True, "needed": [_title(words), *CLAUSES.get(license, [])], "words": words})
    uses = Counter(t for x in found for t in set(x["words"]))
    idf = {t: 1 + log((len(found) + 1) / (n + 1)) for t, n in uses.items()}
    for k, x in enumerate(found):
        words = x.pop("words")
        weights = {t: n * idf[t] for t, n in Counter(words).items()}
        x |= {"k": k, "start": " ".join(words[:2]), "size": len(words), "length": sqrt(sum(w * w for w in weights.values())), "weights": weights}
    return found, idf, 1 + log(len(found) + 1)


def _table(files: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table for every executor."""
    return F.broadcast(files.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))))


def _own_licenses(files: DataFrame, notices: list[tuple[str, str]] | None, cosine: float) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of files with a notice of their own."""
    templates, idf, unknown = _templates(notices)
    starts = sorted({x["start"] for x in templates})
    firsts = sorted({s.split(" ")[0] for s in starts})
    about = _table(files, [{c: x[c] for c in ("k", "license", "full", "needed", "start", "size", "length")} for x in templates],
                   "k:int,license:string,full:boolean,needed:array<string>,start:string,size:int,length:double")
    weights = _table(files, [{"k": x["k"], "term": t, "own": w / x["length"]} for x in templates for t, w in x["weights"].items()],
                     "k:int,term:string,own:double")
    known = _table(files, [{"term": t, "idf": w} for t, w in idf.items()], "term:string,idf:double")

    texts = files.filter(F.col("text").rlike(rf"(?i)\b(?:{'|'.join(firsts)})\b")).select("path", _words(F.col("text")).alias("words"))
    start = lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(firsts) & start(i).isin(starts))
    runs = texts.withColumn("at", F.explode(places)).withColumn("start", start(F.col("at"))).join(about, "start")
    run = F.slice("words", F.col("at") + 1, F.col("size"))
    is_whole = F.col("full") & F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    runs = runs.select("path", "k", "license", "full", "length", "needed", "at", F.posexplode(F.array_compact(F.array(run, F.when(is_whole, F.col("words"))))).alias("whole", "run"))
    text = F.concat(F.lit(" "), F.array_join("run", " "), F.lit(" "))
    runs = runs.withColumn("text", text).filter(F.forall("needed", lambda x: F.contains(F.col("text"), F.concat(F.lit(" "), x, F.lit(" ")))))

    key = ["path", "k", "license", "full", "length", "at", "whole"]
    counted = runs.select(*key, F.explode("run").alias("term")).groupBy(*key, "term").count()
    weight = F.col("count") * F.coalesce("idf", F.lit(unknown))
    compared = counted.join(known, "term", "left").join(weights, ["k", "term"], "left").groupBy(*key).agg(
        (F.sum(weight * F.coalesce("own", F.lit(0.0))) / F.sqrt(F.sum(weight * weight))).alias("similarity"))
    compared = compared.withColumn("similarity", F.round("similarity", 9)).filter(
        F.col("similarity") >= F.when(F.col("full"), F.lit(max(cosine, FULL_COSINE))).otherwise(F.lit(cosine)))
    # The template that accounts for most of a file's words is the most exact one.
    best = F.min(F.struct((-F.round(F.col("similarity") * F.col("length"), 6)).alias("s"), "license", (-F.col("similarity")).alias("t")))
    return compared.groupBy("path").agg(best.alias("best")).select("path", "best.license", (-F.col("best.t")).alias("similarity"))


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: list[tuple[str, str]] | None = None, cosine: float = 0.75) -> DataFrame:
    """Licence of each file: ``path``, ``license``, ``evidence``, ``declared_in`` and ``similarity``.

    ``evidence`` is ``notice`` for a file's own notice (of several, the one with
    most weight in common with its template; on a tie, the first by name) and
    ``folder`` for an inherited licence, with the licence file in
    ``declared_in``. Both are null where no licence is known. ``notices`` are
    ``(license, text)`` pairs to look for instead of the usual ones; a run must
    have what stands in braces. Returns one row for each path; rows that share a
    path are one file, rows without a path are left out, and null texts are
    empty. Other columns are not read.
    """
    files = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    files = files.filter("path is not null")
    name = F.element_at(F.split("path", "/"), -1)
    own = _own_licenses(files, notices, cosine)
    own = saved(own, "license_notices")

    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    first = Window.partitionBy("above").orderBy(F.desc("similarity"), "path")
    declared = own.filter(name.rlike(LICENSE_FILE)).withColumn("above", folder).withColumn("rank", F.row_number().over(first))
    declared = declared.filter("rank = 1").select("above", F.struct("license", F.col("path").alias("declared_in"), "similarity").alias("given"))
    paths = files.select("path").distinct().withColumn("folder", folder)
    steps = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")).filter("depth > 0 or folder != ''")
    inherited = above.join(declared, "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given"))
    return paths.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path", F.coalesce("license", "given.license").alias("license"),
        F.when(F.col("license").isNotNull(), "notice").when(F.col("given").isNotNull(), "folder").alias("evidence"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.declared_in")).alias("declared_in"),
        F.coalesce("similarity", "given.similarity").alias("similarity"))
