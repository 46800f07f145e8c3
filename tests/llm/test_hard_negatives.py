"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.llm import hard_negatives

NAN, INF = float("nan"), float("inf")


def plain(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    """Expected rows for (id, label, vector) rows with distinct ids."""
    rows = sorted((i, l, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, l, v in rows)
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    out = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            fits = [k for k in order if labels[k] != labels[a] and low * scores[p] <= 100 * scores[k] <= high * scores[p]]
            out |= {tuple(map(int, (ids[a], ids[p], r, ids[k], scores[p], scores[k]))) for r, k in enumerate(fits[:negatives], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, id string, score string").repartition(3)


@pytest.mark.parametrize("sample", [4096, 30])
def test_embeddings_equal_all_pairs(spark, medium, monkeypatch, sample):
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", sample)
    vectors = spark.read.parquet(f"{medium}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    found = {tuple(r) for r in hard_negatives.mine_negatives(vectors, F.col("vec_id") % 20 == 0).collect()}
    assert found == plain(rows, lambda i: i % 20 == 0)


def test_clusters_ties_and_few_partners(spark, monkeypatch):
    """Rows made up for the test: tight clusters, equal vectors, uneven norms, a label of its own, and anchors in several blocks."""
    monkeypatch.setattr(hard_negatives, "ANCHOR_NUMBERS", 40)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 9))
    rows = [(k - 50, int(k % 4), (centres[k % 6] * (1 + k % 3) + rng.normal(size=9) * 0.05).round(2).tolist()) for k in range(600)]
    rows += [(1000 + k, 1, rows[0][2]) for k in range(40)] + [(2000, 9, rows[1][2]), (2001, 2, [0.0] * 9)]
    found = {tuple(r) for r in hard_negatives.mine_negatives(table(spark, [r + ("a", "b") for r in rows]), F.col("vec_id") % 20 == 0).collect()}
    exact = [(i, l, np.array(v, dtype=np.float32)) for i, l, v in rows]
    assert found == plain(exact, lambda i: i % 20 == 0)


def test_rows_that_take_no_part(spark):
    good = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5]), (3, 2, [0.5, 0.5])]
    bad = [(4, None, [0.5, 0.5]), (5, 2, None), (6, 2, []), (7, 2, [None, 0.5]), (8, 2, [NAN, 0.5]), (9, 2, [INF, 0.5]), (10, 2, [0.5]), (None, 2, [0.5, 0.5]), (11, 2, [1e30, 0.0])]
    df = table(spark, [r + ("a", "b") for r in good + bad + good[2:3]])
    found = [tuple(r) for r in hard_negatives.mine_negatives(df, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 3, 65536, 32768)]
    assert hard_negatives.mine_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
    assert hard_negatives.mine_negatives(df, F.col("vec_id") == 77).collect() == []
