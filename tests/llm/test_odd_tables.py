"""Every operator takes odd rows, empty tables and clashing column names without failing or losing rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callweave.llm import byte_bpe, contamination, html_text, language_model, line_dups, neighbours, personal_data, shards, simhash_dups, toxicity

ALL_ROWS = {
    "near duplicates": simhash_dups.near_duplicates,
    "tokens": byte_bpe.encode_texts,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.Grammar({}, toxicity.PRIOR_WEIGHTS)),
    "shards": shards.shard_by_size,
    "shared lines": line_dups.drop_shared_lines,
    "personal data": personal_data.find_personal_data,
    "probabilities": lambda d: language_model.score_texts(d, F.col("doc_id") % 2 == 0),
    "main text": lambda d: html_text.extract_text(d, "text"),
}


@pytest.mark.parametrize("name", ALL_ROWS)
def test_all_rows_come_back(documents, odd_pairs, name):
    out = ALL_ROWS[name](documents(odd_pairs)).collect()
    key = lambda x: (x is None, x or 0)
    assert sorted((r["doc_id"] if "doc_id" in r else r[0] for r in out), key=key) == sorted((i for i, _ in odd_pairs), key=key)


@pytest.mark.parametrize("name", ALL_ROWS)
def test_empty_table(documents, name):
    assert ALL_ROWS[name](documents([])).collect() == []


def test_filters_keep_columns_and_rows_without_id(spark, documents, odd_pairs):
    docs = documents(odd_pairs)
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, None), (None, "x"), (2, "too short")], "item_id long, text string")
    for out in (simhash_dups.keep_one_of_each(docs), toxicity.drop_toxic(docs, labels), contamination.drop_contaminated(docs, items)):
        assert out.columns == docs.columns
        assert out.where("doc_id IS NULL").count() == 2
        assert {r.row for r in out.collect()} == {"kept"}
    for out in (simhash_dups.keep_one_of_each(docs.limit(0)), toxicity.drop_toxic(docs.limit(0), labels.limit(0)), contamination.drop_contaminated(docs.limit(0), items.limit(0))):
        assert out.columns == docs.columns and out.count() == 0


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 0.5), (2, 2, 0.5)]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
