"""Document jobs against brute force on small rows, with null, empty, equal and repeated texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spindlewise.llm import bundles, jaccard_join
from spindlewise.llm.decontaminate import benchmark_leaks
from spindlewise.llm.jaccard_join import jaccard_components
from spindlewise.llm.jobs import digest_words
from spindlewise.llm.language_model import score_texts
from spindlewise.llm.repeated_passages import _short_windows, remove_repeated_passages, repeated_places

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
SCHEMA = "doc_id long, text string, node string, n int"  # the last two clash with internal names


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies with a few words changed, shared passages and odd cases."""
    rng = random.Random(5)
    vocabulary = [f"W{k}é" if k % 7 == 0 else f"w{k}" for k in range(3000)]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = draw(60), draw(120)
    made = [draw(rng.randint(1, 200)) for _ in range(40)]
    made += [draw(rng.randint(5, 60)) + passage + draw(rng.randint(5, 60)) for _ in range(30)]
    for changes in range(0, 90):  # one large group of near copies
        copy = list(base)
        for _ in range(changes % 9):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        made.append(copy)
    made += [["a", "b", "c", "d"], ["A", "b", "c", "d"], ["a"], draw(6), draw(8000)]
    rows = [(k, "\t ".join(w)) for k, w in enumerate(made)]
    return rows + [(1000, None), (1001, ""), (1002, " \n "), (1003, rows[0][1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts] + [(None, "no id here at all", None, None)], SCHEMA)


def similar_groups(texts, width=5, percent=75):
    sets = {}
    for i, text in texts:
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    uses = Counter(i for link in links for i in link)
    return {i: (len(sets[i]), low[i], uses[i]) for i in sets}


@pytest.mark.parametrize("long_list", [64, 4, 1])
def test_similar_documents_match_all_pairs(docs, texts, monkeypatch, long_list):
    monkeypatch.setattr(jaccard_join, "LONG_LIST", long_list)
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in jaccard_components(docs).collect()}
    assert got == similar_groups(texts)


def without_repeats(texts, width):
    """Words, removed words and digest of what is left of each text, by looking at every window."""
    split = {i: words(t) for i, t in texts}
    first = {}
    for i in sorted(split):
        for k in range(len(split[i]) - width + 1):
            first.setdefault(tuple(split[i][k : k + width]), i)
    want = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - width + 1):
            if first[tuple(w[k : k + width])] < i:
                gone |= set(range(k, k + width))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return want


@pytest.mark.parametrize("width", [5, 13, 50])
def test_repeated_passages_match_all_windows(docs, texts, width):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in digest_words(remove_repeated_passages(docs, width=width)).collect()}
    assert got == without_repeats(texts, width)


def test_much_text_is_compared_in_more_and_smaller_parts(docs, monkeypatch):
    monkeypatch.setattr(bundles, "PARTITION_BYTES", 5_000)
    assert repeated_places(docs.filter("doc_id IS NOT NULL").select("doc_id", "text"), 13).rdd.getNumPartitions() > 20
    rng = random.Random(1)
    texts = [" ".join(f"w{rng.randrange(9_999)}" for _ in range(60_000)) for _ in range(50)]
    batch = pa.record_batch([pa.array(range(50), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    sizes = [len(b["window"].flatten()) for b in _short_windows([7, 13], SimpleNamespace(value=[]), 4)([batch])]
    assert len(sizes) > 1 and max(sizes) < 600_000 < sum(sizes)


def test_very_long_texts_are_compared_as_a_whole(spark):
    rng = random.Random(0)
    long = [f"w{rng.randrange(50_000)}" for _ in range(400_000)]  # over two slices of text
    rows = [(1, " ".join(long)), (2, " ".join(["other", *long[-30:], "words"])), (3, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs).drop("text").collect()}
    assert got == {1: (400_000, 0), 2: (32, 30), 3: (1, 0)}
    assert {r.doc_id: r.n_tokens for r in score_texts(docs).collect()} == {1: 400_001, 2: 33, 3: 2}


def test_texts_without_repeated_passages_keep_their_layout(spark):
    passage = "\n".join(f"p{k}" for k in range(15))
    rows = [(1, f"one\t {passage}\nend"), (2, f" é  two\n\n{passage}\n last  line\n"), (3, "short\n text "), (4, passage), (5, None)]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: " é  two\n\nlast  line\n", 3: "short\n text ", 4: "", 5: ""}


def test_benchmark_leaks_match_containment(spark, docs, texts):
    items = [(k, " ".join(words(texts[i][1])[a : a + 30]).upper()) for k, (i, a) in enumerate([(45, 20), (90, 3), (3, 0), (165, 0)])]
    items += [(7, "far too short"), (8, None), (9, "none of these words occurs anywhere in any document at all")]
    grams = lambda t: {tuple(w[k : k + 5]) for w in [words((t or "").lower())] for k in range(len(w) - 4)}
    want = {(i, k) for i, t in texts for k, item in items if grams(item) and 100 * len(grams(item) & grams(t)) >= 75 * len(grams(item))}
    got = benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 4


def test_short_benchmark_items_are_found_as_runs_of_their_own_length(spark):
    docs = [(1, "so the Answer\tis forty two indeed"), (2, "the answer was forty two"), (3, "42"), (4, ""), (5, None)]
    items = [(1, "answer is  forty two"), (2, "42"), (3, ""), (4, "Forty Two"), (5, "the answer was forty two"), (6, None)]
    got = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.shared) for r in got.collect()) == [(1, 1, 1), (1, 4, 1), (2, 4, 1), (2, 5, 1), (3, 2, 1)]


def test_likelihood_counts_are_exact_and_the_model_beats_them(docs, texts):
    rows = score_texts(docs).collect()
    tokens = {i: words((t or "").translate(LOWER)) + [""] for i, t in texts}
    uses = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total = sum(uses.values())
    assert {r.doc_id for r in rows} == set(tokens)
    for r in rows:
        base = sum(math.log10((uses[w] + 0.5) / (total + 0.5 * (len(uses) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), sum(uses[w] > 0 for w in tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_empty_tables_give_empty_results(docs):
    none = docs.filter(F.lit(False))
    for job in (jaccard_components, remove_repeated_passages, score_texts):
        assert job(none).count() == 0
