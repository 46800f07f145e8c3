"""Removal of lines that many documents share.

Lines are exploded with their position and hashed in normal form. The
distinct documents of each hash are counted, lines over the threshold are
dropped from all documents but the last one that holds them, and each text is
put together again from the lines that stay, in their old order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import ASCII_LOWER, ASCII_UPPER, WHITE_SPACE, packed, read_table, unpacked


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without white space at its ends, with A-Z in
    lower case. Keys of at least ``min_chars`` characters that occur in
    ``min_docs`` documents or more keep their lines only in the document with
    the largest id. A null text counts as one empty line and becomes an empty
    text. Rows without an id count towards no key and keep all lines. Repeated
    rows of one id count once and are treated alike. Columns named
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    columns = docs.columns
    rows = packed(docs)
    doc, text = F.col("row")[id_col], F.col("row")[text_col]
    # Two 64-bit hashes tell rows and keys apart at any realistic number of them.
    rows = rows.withColumns({"r1": F.xxhash64(doc, text), "r2": F.xxhash64(F.lit(1), doc, text)})
    lines = rows.where(doc.isNotNull()).select(
        "r1", "r2", doc.alias("doc"), F.posexplode(_lines(text)).alias("pos", "line")
    )
    key = F.translate(F.btrim("line", F.lit(WHITE_SPACE)), ASCII_UPPER, ASCII_LOWER)
    lines = lines.select("r1", "r2", "doc", "pos", key.alias("key"))
    long_enough = F.char_length("key") >= min_chars
    lines = lines.select(
        "r1", "r2", "doc", "pos",
        F.when(long_enough, F.xxhash64("key")).alias("k1"),
        F.when(long_enough, F.xxhash64(F.lit(1), "key")).alias("k2"),
    )
    shared = (
        lines.where("k1 IS NOT NULL")
        .groupBy("k1", "k2")
        .agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("k1", "k2", "keeper")
    )
    hits = lines.where("k1 IS NOT NULL").join(shared, ["k1", "k2"]).where("doc <> keeper")
    flags = hits.groupBy("r1", "r2").agg(F.array_sort(F.collect_set("pos")).alias("gone"))
    # The lines between two dropped ones form one slice, so the work follows the number of lines.
    found = rows.join(flags, ["r1", "r2"], "left").withColumn("lines", _lines(text))
    bounds = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size("lines")))
    runs = F.zip_with(
        F.slice(bounds, F.lit(1), F.size(bounds) - 1),
        F.slice(bounds, F.lit(2), F.size(bounds) - 1),
        lambda a, b: F.slice(F.col("lines"), a + 2, b - a - 1),
    )
    kept = F.when(F.col("gone").isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n"))
    return unpacked(
        found,
        columns,
        **{
            text_col: kept,
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long"),
        },
    )


def line_dedup_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts, dropped lines and a digest of the remaining text for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    kept = drop_shared_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
