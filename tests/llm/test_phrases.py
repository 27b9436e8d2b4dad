import random
import re
from collections import Counter

import numpy as np

from spindlewise.llm import phrases
from spindlewise.llm.phrases import Summary, collocations, phrase_counts

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
DOCS = "doc_id long, text string, lang string, phrase string, uses int"  # the last two clash with internal names


def made_up_documents():
    """Random words of few kinds with some fixed phrases, odd spaces, marks and cases."""
    rng = random.Random(3)
    vocabulary = [f"W{k}" for k in range(30)] + ["É", "é", "a-b", " x", "'"]
    rows = []
    for k in range(120):
        parts = []
        for _ in range(rng.randint(0, 60)):
            parts.append(rng.choice(["new york city", "New  York", "bona\tfide", "alpha beta gamma"]) if rng.random() < 0.3 else rng.choice(vocabulary))
            parts.append(rng.choice([" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "? !"]))
        rows.append((k, "".join(parts), rng.choice(["en", "de", None, "und"]), "x", 1))
    return rows + [(900, None, "en", "x", 1), (901, "", "fr", "x", 1), (None, "new york " * 5, "en", "x", 1), (902, "\t . ", "en", "x", 1)]


def counted(rows, longest):
    uses, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            uses.update((lang, tuple(words[k : k + n])) for n in range(1, longest + 1) for k in range(len(words) - n + 1))
    return uses, sizes


def expected(rows, longest=3, least=10, covered=50, top=2000):
    uses, sizes = counted(rows, longest)
    found = {}
    for (lang, phrase), a in uses.items():
        if len(phrase) < 2 or a < least:
            continue
        inside = lambda other, phrase=phrase: any(other[k : k + len(phrase)] == phrase for k in range(len(other) - len(phrase) + 1))
        if any(g == lang and len(o) > len(phrase) and f >= least and 100 * f >= covered * a and inside(o) for (g, o), f in uses.items()):
            continue
        score, _, left, right = min((1_000_000 * a * a // (uses[lang, phrase[:k]] * uses[lang, phrase[k:]]), k, uses[lang, phrase[:k]], uses[lang, phrase[k:]])
                                    for k in range(1, len(phrase)))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
            for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


def test_collocations_equal_brute_force(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r) for r in collocations(docs).collect()} == expected(rows)
    assert {tuple(r) for r in collocations(docs, longest=4, least=3, covered=80, top=20).collect()} == expected(rows, 4, 3, 80, 20)


def test_counts_hold_all_words_and_frequent_phrases(spark):
    rows = made_up_documents()
    found = {(r.lang, r.phrase): r.uses for r in phrase_counts(spark.createDataFrame(rows, DOCS)).collect()}
    uses, sizes = counted(rows, 3)
    assert found == {(g, " ".join(p)): n for (g, p), n in uses.items() if n >= 10} | {(g, None): n for g, n in sizes.items()}


def test_summary_keeps_every_frequent_name():
    rng = np.random.default_rng(0)
    drawn = np.concatenate((rng.integers(0, 100_000, 300_000), rng.zipf(1.3, 100_000) % 1000 + 200_000)).astype(np.uint64)
    rng.shuffle(drawn)
    summary = Summary(25)
    for part in np.array_split(drawn, 40):
        summary.add(*phrases._summed(part))
        assert summary.lost < 25
    names, uses = np.unique(drawn, return_counts=True)
    assert set(names[uses >= 25]) <= set(summary.frequent())
    assert summary.lost > 0 and len(summary.names) < len(names)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0
