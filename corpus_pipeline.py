"""Cleaning and tokenising of a document corpus, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; the next stage
works on all that is kept. Every stage but the last returns the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.llm.byte_bpe import decode_tokens, encode_texts
from callweave.llm.common import read_table, stored
from callweave.llm.contamination import drop_contaminated
from callweave.llm.line_dups import drop_shared_lines
from callweave.llm.simhash_dups import keep_one_of_each
from callweave.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_shared_lines(docs).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids and the bytes that these decode to."""
    return decode_tokens(encode_texts(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", with_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
