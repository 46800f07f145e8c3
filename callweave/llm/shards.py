"""Sharding of records into parts of nearly equal size by sampled splitters.

Records are ordered by the hash of their text, then by the hash of their id,
so equal texts lie side by side. A sample in which each record's chance
follows its size gives the quantile boundaries of many small ranges; ranges
that turn out overfull are split again. The exact sizes of the ranges then
place every record on one line of bytes, which is cut into equal shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.llm.common import prepare, read_table, stored

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 20
ROWS_PER_RANGE = 250_000


def _sample(records: DataFrame, total: int, wanted: int) -> list[tuple[int, int]]:
    """About ``wanted`` sort keys, each record's chance in proportion to its size."""
    chance = F.shiftrightunsigned(F.xxhash64("h", "i"), 11) / float(2**53)
    drawn = records.where(chance * total < F.col("size") * float(wanted))
    return sorted((r.h, r.i) for r in drawn.select("h", "i").collect())


def _quantiles(keys: list[tuple[int, int]], step: int) -> list[tuple[int, int]]:
    """Every ``step``-th key; a text hit only once is not cut, but starts a range as a whole."""
    cuts = sorted(set(keys[step::step]))
    hits: dict[int, int] = {}
    for h, _ in cuts:
        hits[h] = hits.get(h, 0) + 1
    return [(h, i if hits[h] > 1 else -(2**63)) for h, i in cuts]


def _with_ranges(records: DataFrame, cuts: list[tuple[int, int]]) -> DataFrame:
    """Adds ``range``: how many splitters lie at or before the record's key."""
    heads = np.array([h for h, _ in cuts], dtype=np.int64)
    tails = np.array([i for _, i in cuts], dtype=np.int64)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, i = batch.column("h").to_numpy(zero_copy_only=False), batch.column("i").to_numpy(zero_copy_only=False)
            at, end = np.searchsorted(heads, h, "left"), np.searchsorted(heads, h, "right")
            for head in np.unique(h[at < end]):
                rows = np.flatnonzero(h == head)
                first = at[rows[0]]
                at[rows] = first + np.searchsorted(tails[first : end[rows[0]]], i[rows], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int64))], [*batch.schema.names, "range"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema.fields)
    return records.mapInArrow(locate, f"{schema}, range long")


def shard_by_size(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 40) -> DataFrame:
    """One row per record with its size, shard and slot; shard sizes in bytes are nearly equal.

    Columns: the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``law`` ("bytes"), ``shard`` from 0, ``slot`` (gapless from 0 within the
    shard) and ``grown_shard`` (always null: under this law a further shard
    moves records between all shards). Records of equal text share a shard
    while they hold less than a hundredth of its size; larger groups are cut.
    A null text counts as empty, repeated rows are placed one by one, and an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    prepare(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("h"),
            F.xxhash64(F.col(id_col)).alias("i"),
        )
    )
    total, count = records.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    n_ranges = max(4 * shards, -(-count // ROWS_PER_RANGE))
    cuts = _quantiles(_sample(records, total, SAMPLES_PER_RANGE * n_ranges), SAMPLES_PER_RANGE)

    def loads(df: DataFrame) -> dict[int, int]:
        return {r["range"]: r["load"] for r in df.groupBy("range").agg(F.sum("size").alias("load")).collect()}

    ranged = _with_ranges(records, cuts)
    overfull = {r: load for r, load in loads(ranged).items() if load * n_ranges > 2 * total}
    if overfull:
        inside = ranged.where(F.col("range").isin(list(overfull)))
        wanted = 2 * SAMPLES_PER_RANGE * max(1, sum(overfull.values()) * n_ranges // total)
        cuts = sorted(set(cuts) | set(_sample(inside, sum(overfull.values()), wanted)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]))
        ranged = _with_ranges(records, cuts)

    before, starts = 0, []
    for r, load in sorted(loads(ranged).items()):
        starts.append((r, before))
        before += load
    starts = spark.createDataFrame(starts, "range long, start long")

    order = Window.partitionBy("range").orderBy("h", "i", "size")
    group = Window.partitionBy("range", "h")
    placed = (
        ranged.withColumns({"row": F.row_number().over(order), "past": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))})
        .withColumns({"group_size": F.sum("size").over(group), "group_start": F.min(F.col("past") - F.col("size")).over(group)})
        .join(starts, "range")
    )
    small = F.col("group_size") * shards * 100 <= total
    at = F.col("start") + F.when(small, F.col("group_start")).otherwise(F.col("past") - F.col("size"))
    # Decimal arithmetic keeps the product exact beyond 2^63.
    shard = F.floor(at.cast("decimal(28,0)") * shards / F.lit(max(total, 1)).cast("decimal(20,0)")).cast("int")
    placed = stored(placed.select("id", "size", "text_crc32", "range", "row", shard.alias("shard")))

    pieces = placed.groupBy("shard", "range").agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return placed.join(pieces, ["shard", "range"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("offset") + F.col("row") - F.col("first_row")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to forty shards of nearly equal size."""
    return shard_by_size(read_table(spark, folder, "documents"))
