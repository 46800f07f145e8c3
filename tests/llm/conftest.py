"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use themselves while they work.
CLASHING = ("row", "id", "fp", "doc", "found", "value", "key", "h", "n_tokens", "lines", "gone", "score")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) pairs, with further columns whose names may clash."""

    def build(pairs, extra=CLASHING):
        rows = [(i, t, None, None, len(t or "")) + tuple("kept" for _ in extra) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in extra))

    return build


@pytest.fixture(scope="session")
def odd_pairs():
    """Made-up odd rows: nulls, empty and repeated texts, repeated rows, one endless word, white space only."""
    words = " ".join(f"word{k % 97} and{k % 31}" for k in range(3000))
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, words), (4, words), (5, words + " more"), (6, "x" * 150_000),
        (7, "one two"), (8, "ONE Two"), (None, "a row without an id"), (None, None), (9, "a\x00b\x0bc d é ß \U0001f600"), (-10, "minus"),
    ]
