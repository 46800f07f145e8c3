"""Chronological merge of a call's SIP and RTP packets.

The merge is the classic two-way merge: repeatedly emit the head of the
input whose head has the smaller time, SIP first on ties, each input in its
own order.  Inputs need not be sorted (clocks step back), so a plain sort
by time would be wrong.  The same order comes from a sort key: the running
maximum of each input's times in its own order.  A packet is emitted before
a packet of the other input exactly when its running maximum is smaller, or
equal with SIP as its source.

Most calls have few packets and are put in order whole, so their packets move
only once. A long trunk call can hold a large share of all packets and must not
sit in one task, so its order is found in parts:

* The running maximum is taken per block of ``SEQ_BLOCK`` consecutive
  packets of a capture; the maxima of earlier blocks come from a small
  per-block summary.
* The merged order is cut wherever a block of either input starts. Each part
  then holds packets of one block of each input at most, however the times
  are spread; a single packet with a time far ahead gives all later ones the
  same running maximum. A packet's ordinal is the number of packets in earlier
  parts plus its rank in its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

CALL = ["cdr_id", "filename"]

# Consecutive packets of a capture that are worked on together.
SEQ_BLOCK = 65536


def _block_starts(packets: DataFrame) -> DataFrame:
    """One row per block: the greatest time before it, its place among the starts of all blocks of the call, and the starts within it.

    ``_start`` is 1 for the first block in merged order, of whichever input.
    ``_within`` has the first running maxima of the other input's blocks that
    start before this input's next one.
    """
    capture = [*CALL, "source_rank"]
    blocks = packets.groupBy(*capture, "_blk").agg(F.max("ts_ns").alias("_max"), F.min_by("ts_ns", "seq").alias("_first"))
    earlier = Window.partitionBy(*capture).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_max").over(earlier))
    blocks = blocks.withColumn("_first", F.greatest("_first", "_before"))
    order = Window.partitionBy(*CALL).orderBy("_first", "source_rank", "_blk")
    blocks = blocks.withColumn("_start", F.row_number().over(order))
    # The block of the other input that is under way where this one starts.
    under_way = [F.last(F.when(F.col("source_rank") == rank, F.col("_blk")), ignorenulls=True).over(order) for rank in (1, 0)]
    within = blocks.select(
        *CALL, (1 - F.col("source_rank")).alias("source_rank"), F.when(F.col("source_rank") == 0, under_way[0]).otherwise(under_way[1]).alias("_blk"), "_first"
    )
    within = within.where("_blk IS NOT NULL").groupBy(*capture, "_blk").agg(F.collect_list("_first").alias("_within"))
    return blocks.join(within, [*capture, "_blk"], "left").select(*capture, "_blk", "_before", "_start", "_within")


def in_parts(packets: DataFrame) -> DataFrame:
    """Adds ``source_rank`` (SIP 0, RTP 1), ``merge_key`` (the running maximum) and ``_part``, the part of the merged order."""
    capture = [*CALL, "source_rank"]
    p = packets.withColumns({"source_rank": F.when(F.col("kind") == "sip", 0).otherwise(1), "_blk": F.floor(F.col("seq") / SEQ_BLOCK)})
    blocks = _block_starts(p)
    inner = Window.partitionBy(*capture, "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p = p.withColumn("merge_key", F.max("ts_ns").over(inner)).join(blocks, [*capture, "_blk"])
    p = p.withColumn("merge_key", F.greatest("merge_key", "_before"))
    # On equal times SIP goes first, so a SIP packet comes before an RTP block that starts with its time.
    reached = F.size(F.filter("_within", lambda first: first < F.col("merge_key") + F.col("source_rank")))
    passed = F.when(F.col("_within").isNull(), 0).otherwise(reached)
    return p.withColumn("_part", F.col("_start") + passed).drop("_blk", "_before", "_start", "_within")


def _order_whole(packets: DataFrame) -> DataFrame:
    """Merged order of calls that are short enough for one task each."""
    p = packets.withColumn("source_rank", F.when(F.col("kind") == "sip", 0).otherwise(1))
    # Both windows are parted by call alone, so the packets are shuffled once.
    along = Window.partitionBy(*CALL).orderBy("source_rank", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = [F.max(F.when(F.col("source_rank") == rank, F.col("ts_ns"))).over(along) for rank in (0, 1)]
    p = p.withColumn("merge_key", F.when(F.col("source_rank") == 0, running[0]).otherwise(running[1]))
    order = Window.partitionBy(*CALL).orderBy("merge_key", "source_rank", "seq")
    return p.withColumn("ordinal", F.row_number().over(order).cast("long"))


def _order_in_parts(packets: DataFrame) -> DataFrame:
    """Merged order of calls of any length."""
    keyed = in_parts(packets)
    inner = Window.partitionBy(*CALL, "_part").orderBy("merge_key", "source_rank", "seq")
    keyed = keyed.withColumn("_rank", F.row_number().over(inner))
    parts = keyed.groupBy(*CALL, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*CALL).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = keyed.join(parts, [*CALL, "_part"])
    return ranked.withColumn("ordinal", F.col("_offset") + F.col("_rank")).drop("_part", "_rank", "_offset")


def merge_order(packets: DataFrame, calls: DataFrame | None = None) -> DataFrame:
    """Packets in merged order, with ``ordinal`` from 1 per call; only those of ``calls`` (cdr_id, filename) if given.

    Long calls are told apart before the packets are matched with ``calls``,
    so each packet is shuffled with its data for one of the two ways only.
    """
    # At most one call for every SEQ_BLOCK packets, so the list is small enough to broadcast.
    long = F.broadcast(packets.where(F.col("seq") >= SEQ_BLOCK).select(*CALL).distinct())
    short_calls, long_calls = (packets.join(long, CALL, how) for how in ("left_anti", "left_semi"))
    if calls is not None:
        short_calls, long_calls = (p.join(calls.select(*CALL), CALL, "left_semi") for p in (short_calls, long_calls))
    return _order_whole(short_calls).unionByName(_order_in_parts(long_calls))


def drop_copies_of_sip(packets: DataFrame) -> DataFrame:
    """Remove RTP packets whose time and bytes equal those of a SIP packet of the same call.

    Repeats within one input are kept.  Packets are compared by time, length
    and the SHA-256 of their bytes.
    """
    sip = packets.where(F.col("kind") == "sip")
    sip_keys = sip.select(*CALL, "ts_ns", "incl_len", "data_sha256").distinct()
    rtp = packets.where(F.col("kind") == "rtp").join(sip_keys, [*CALL, "ts_ns", "incl_len", "data_sha256"], "left_anti")
    return sip.unionByName(rtp)


def merged_order_columns(ordered: DataFrame) -> DataFrame:
    return ordered.select("cdr_id", "filename", "ordinal", "kind", "seq", "ts_ns")
