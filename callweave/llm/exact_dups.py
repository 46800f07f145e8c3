"""Exact duplicates by two-pass Bloom filtering.

The first pass hashes every text to a few positions of a bit filter and keeps
the positions that two or more rows hit. The second pass tests every row
against it: a row with a position that nobody else hit has no copy and passes
straight through. Only the others are shuffled and grouped by their digest.

Everything is built from DataFrame functions. Texts themselves never move; a
shuffled row holds its id, a tag and a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, read_table, stored, unpacked

# Positions that a text hits; all of them lie in one block of the filter.
HITS = 2
BLOCK_BITS = 32_768
BITS_PER_ROW = 16
# The largest filter takes 32 MB. Beyond 16 million rows it fills up: more rows without a copy
# are then grouped too, and the result stays the same.
MOST_BLOCKS = 8192
# Groups with more than this share of all rows, a thousand at most, are joined by broadcast: no task receives a whole one.
HOT_SHARE = 1 / 1000


def normal_text(text: Column) -> Column:
    """``text`` with each run of white space as one space; null counts as empty."""
    # Single spaces, by far the most frequent runs, stay without a replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _digest(text: Column | str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(normal_text(text).cast("binary"), 256)).alias("digest")


def _filed(rows: DataFrame, blocks: int) -> DataFrame:
    """Adds the filter ``block`` and the ``hits`` within it of each ``digest``."""
    h = F.xxhash64("digest")
    hits = [F.shiftrightunsigned(h, 15 * k).bitwiseAND(BLOCK_BITS - 1).cast("int") for k in range(HITS)]
    return rows.withColumns({"block": F.pmod(F.xxhash64(F.lit(1), "digest"), F.lit(blocks)).cast("int"), "hits": F.array(*hits)})


def repeat_filter(filed: DataFrame) -> DataFrame:
    """``block`` and ``bits``: the positions that at least two rows hit."""
    hit = filed.select("block", F.explode(F.array_distinct("hits")).alias("hit"))
    # bitmap_construct_agg counts positions from 0 within a bitmap of 32,768 bits, the size of a block.
    return hit.groupBy("block", "hit").count().where("count > 1").groupBy("block").agg(F.bitmap_construct_agg(F.col("hit")).alias("bits"))


def _is_set(hit: Column) -> Column:
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(hit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, hit.bitwiseAND(7)) == 1


def _possibly_repeated(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with the column ``repeated``: false if no other row can have the same ``digest``."""
    filed = _filed(rows, min(MOST_BLOCKS, count * BITS_PER_ROW // BLOCK_BITS + 1))
    tested = filed.join(F.broadcast(repeat_filter(filed.select("block", "hits"))), "block", "left")
    repeated = F.col("bits").isNotNull()
    for k in range(HITS):
        repeated &= _is_set(F.col("hits")[k])
    return tested.withColumn("repeated", repeated).drop("block", "hits", "bits")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical once each run of white space is one
    space; a null text counts as empty. Of equal texts the row with the
    smallest id is kept, and exactly one row if that id repeats. Rows without
    an id come after all others. An empty table gives an empty result.
    """
    # The tag tells repeated rows apart; writing it down fixes it for all later steps.
    rows = stored(docs.select(F.col(id_col).alias("id"), _digest(text_col), F.monotonically_increasing_id().alias("tag")))
    count = rows.count()
    rows = stored(_possibly_repeated(rows, count))
    single = rows.where("NOT repeated").withColumns({"keep_id": F.col("id"), "keep_tag": F.col("tag"), "group_size": F.lit(1).cast("long")})
    shuffled = rows.where("repeated")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "tag"))
    groups = stored(
        shuffled.groupBy("digest")
        .agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("digest", F.col("first.id").alias("keep_id"), F.col("first.tag").alias("keep_tag"), "group_size")
    )
    crowded = F.col("group_size") > max(1.0, count * HOT_SHARE)
    crowds = F.broadcast(groups.where(crowded))
    others = shuffled.join(crowds.select("digest"), "digest", "left_anti").join(groups.where(~crowded), "digest")
    found = single.unionByName(others.unionByName(shuffled.join(crowds, "digest")), allowMissingColumns=True)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("tag") == F.col("keep_tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that ``find_copies`` drops, all columns unchanged.

    Only texts that may have a copy are shuffled, and copies within one
    partition meet before that.
    """
    digests = docs.select(_digest(text_col))
    rows = _possibly_repeated(packed(docs).withColumn("digest", _digest(F.col("row")[text_col])), digests.count())
    of_row = F.col("row")[id_col]
    first = F.min_by("row", F.struct(of_row.isNull().alias("no_id"), of_row.alias("id")))
    kept = rows.where("repeated").groupBy("digest").agg(first.alias("row")).select("row")
    return unpacked(rows.where("NOT repeated").select("row").unionByName(kept), docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another, and which of them stays."""
    return find_copies(read_table(spark, folder, "documents"))
