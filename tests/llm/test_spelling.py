"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from callweave.llm import spelling


def edits(word):
    """Each way to leave out or mask one letter; two different words that share one are one edit apart."""
    return {word} | {word[:k] + word[k + 1 :] for k in range(len(word))}, {(k, word[:k], word[k + 1 :]) for k in range(len(word))}


def plain(counts, ratio=5):
    """word -> (form, root, n, n_near, form_n) by meeting all words at their edits."""
    holders, near = defaultdict(set), defaultdict(set)
    for w in counts:
        shorter, masked = edits(w)
        for s in shorter - {w}:
            if s in counts:
                near[w].add(s)
                near[s].add(w)
        for m in masked:
            holders[m].add(w)
    for group in holders.values():
        for w in group:
            near[w] |= group - {w}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * n else None
    roots = {}
    for w in counts:
        root = w
        while forms[root] is not None:
            root = forms[root]
        roots[w] = root
    return {w: (forms[w], roots[w], n, len(near[w]), counts[forms[w]] if forms[w] else None) for w, n in counts.items()}


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_documents_equal_all_pairs(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in docs.select("text").collect())
    counts = Counter(w for text in lowered for w in re.findall("[a-zÀ-ÿ]+", text) if len(w) >= 6)
    assert result(spelling.spelling_variants(docs)) == plain({w: n for w, n in counts.items() if n >= 5})


@pytest.fixture(scope="module")
def made_up():
    """Words made up for the test: chains of variants, accents, endless words and words without a neighbour."""
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("aeinrstéz"), rng.integers(3, 8))) for _ in range(1500)}
    long = "ab" * 40
    words |= {long, long[1:], long + "c", "c" + long[1:], "x" * 100_000, "x" * 99_999, "x" * 39, "x" * 40, "x" * 41, "x" * 42, "×÷ÿ", "solitary"}
    return {w: int(n) for w, n in zip(sorted(words), 5 ** rng.integers(0, 6, len(words)))}


@pytest.mark.parametrize("shard_words", [20_000, 40])
def test_made_up_words_equal_all_pairs(spark, made_up, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 50)
    words = spark.createDataFrame(list(made_up.items()), "word string, n long")
    short = {w: n for w, n in made_up.items() if len(w) < 1000}
    found = result(spelling.group_variants(words))
    want = plain(short) | {w: (None, w, made_up[w], 1, None) for w in made_up if len(w) > 1000}
    a, b = sorted((w for w in made_up if len(w) > 1000), key=lambda w: made_up[w])
    if made_up[b] >= 5 * made_up[a]:
        want[a] = (b, b, made_up[a], 1, made_up[b])
    assert found == want


def test_odd_texts(documents, odd_pairs):
    found = result(spelling.spelling_variants(documents(odd_pairs), min_chars=1, min_count=1))
    assert found["one"][2] == 2 and "x" * 150_000 in found and not any(re.search("[A-Z]", w) for w in found)
    assert spelling.spelling_variants(documents([])).collect() == []
    assert spelling.spelling_variants(documents([(1, None), (2, "1 2 3")])).collect() == []
