"""Exact duplicates against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from callweave.llm import exact_dups


def plain(rows):
    """The expected row of each (id, text), for ids that occur once."""
    groups = defaultdict(list)
    digest = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest() for i, t in rows}
    for i, d in digest.items():
        groups[d].append(i)
    return {(i, min(groups[d]), len(groups[d]), i == min(groups[d]), d) for i, d in digest.items()}


@pytest.fixture(scope="module")
def rows(spark, medium):
    found = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]
    odd = ["", None, " ", "\t \n", "a b", "a  b", "a\tb", " a b", "a b", "A b", "é\x00", "x" * 100_000, "x" * 100_000]
    return found + [(1_000_000 + k, t) for k, t in enumerate(odd)] + [(2_000_000 + k, "one\r\nvery common text") for k in range(700)]


def test_groups_equal_a_plain_grouping(documents, rows):
    assert {tuple(r) for r in exact_dups.find_copies(documents(rows)).collect()} == plain(rows)


def test_a_full_filter_changes_no_result(documents, rows, monkeypatch):
    monkeypatch.setattr(exact_dups, "MOST_BLOCKS", 1)
    monkeypatch.setattr(exact_dups, "BLOCK_BITS", 64)
    assert {tuple(r) for r in exact_dups.find_copies(documents(rows)).collect()} == plain(rows)


def test_filtered_rows_are_those_kept(documents, rows):
    docs = documents(rows)
    out = exact_dups.drop_copies(docs)
    assert out.columns == docs.columns
    text = dict(rows)
    assert {(r.doc_id, r.text, r.row) for r in out.collect()} == {(i, text[i], "kept") for i, _, _, kept, _ in plain(rows) if kept}


def test_one_row_of_each_text_stays_among_repeated_and_missing_ids(documents, odd_pairs):
    docs = documents(odd_pairs + [(None, "no id"), (None, "no id"), (50, "no id"), (None, "alone")])
    kept = [r for r in exact_dups.find_copies(docs).collect() if r.kept]
    digests = [r.text_sha256 for r in kept]
    assert len(digests) == len(set(digests))
    assert sum(r.group_size for r in kept) == docs.count()
    assert {r.doc_id for r in kept if r.group_size == 3} >= {50}
    assert exact_dups.drop_copies(docs).count() == len(kept)


def test_empty_table(documents):
    docs = documents([])
    assert exact_dups.find_copies(docs).collect() == [] and exact_dups.drop_copies(docs).collect() == []
