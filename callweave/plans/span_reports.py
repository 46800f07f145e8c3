"""Operational reports over a whole span of rebuild outcomes.

These reports evaluate the rebuild's outcome rules over every sensor and
minute of a span (2026-03-02 08:00 to 10:00 by default) exactly as the
backfill does, including ``archive_missing`` for sensor minutes without
archives, but without writing capture files: a report needs the outcome
and the packet facts, not the files.  Packet counts of merged calls are the
SIP plus RTP records, which is what the merged capture holds.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callweave.config import SPAN_WINDOW, RunWindow, fresh_run_dir
from callweave.functions.columns import hour_of
from callweave.operators.extract import rtp_capture_summary, sip_capture_summary
from callweave.operators.merge import drop_copies_of_sip, merge_order
from callweave.plans.rebuild import OutcomePlan, plan_outcomes
from callweave.plans.selection import PACKET_OUTPUT, extraction_facts, legacy_merge_calls, legacy_merge_input
from callweave.sources.tables import load_tables


# Packets of one capture that a task writes together; longer captures are spread over several.
PACKETS_PER_TASK = 1_000_000
# Consecutive packets of one capture whose times are compared in one task.
PACKETS_PER_BLOCK = 65_536


@dataclass
class SpanOutcomes:
    plan: OutcomePlan
    outcomes: DataFrame  # one row per manifest row of the span, archive_missing included


def span_outcomes(
    spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW, packet_hashes: bool = False, digests: bool = False
) -> SpanOutcomes:
    """Outcomes of every manifest row of the span, decided as the backfill decides them."""
    t = load_tables(spark, folder)
    plan = plan_outcomes(t, window, fresh_run_dir(spark, "span"), "current", "status", None, False, packet_hashes, digests)
    d = plan.decisions
    packets = (
        F.when(F.col("status") == "merged", F.coalesce("sip_records", F.lit(0)) + F.coalesce("rtp_records", F.lit(0)))
        .when(F.col("status") == "sip_only", F.coalesce("sip_records", F.lit(0)))
        .cast("long")
    )
    cols = ["cdr_id", "filename", "id_sensor", "minute", "calldate", "has_rtp", "connect_duration"]
    decided = d.select(*cols, "status", packets.alias("packets"), "sip_size", "rtp_size", "rtp_status")
    return SpanOutcomes(plan, decided)


def outcome_counts_by_sensor_minute(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Outcome rows and their packets per sensor, minute and status."""
    o = span_outcomes(spark, folder, window).outcomes
    return o.groupBy("id_sensor", "minute", "status").agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum("packets"), F.lit(0)).cast("long").alias("packets")
    )


def sensor_media_coverage(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per sensor: calls, and how many had SIP found, RTP read cleanly and a merged capture."""
    o = span_outcomes(spark, folder, window).outcomes
    per_call = o.groupBy("id_sensor", "cdr_id").agg(
        F.max(F.coalesce(F.col("sip_size") > 0, F.lit(False)).cast("int")).alias("sip"),
        F.max(F.coalesce(F.col("rtp_status") == "ok", F.lit(False)).cast("int")).alias("rtp"),
        F.max((F.col("status") == "merged").cast("int")).alias("merged"),
    )
    agg = per_call.groupBy("id_sensor").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("sip").cast("long").alias("sip_found"),
        F.sum("rtp").cast("long").alias("rtp_ok"),
        F.sum("merged").cast("long").alias("merged"),
    )
    return agg.select(
        "id_sensor", "calls", "sip_found", "rtp_ok", "merged",
        *[(F.col(c) / F.col("calls")).alias(n) for c, n in [("sip_found", "sip_share"), ("rtp_ok", "rtp_share"), ("merged", "merged_share")]],
    )


def _merged_packets(s: SpanOutcomes) -> DataFrame:
    merged = s.outcomes.where(F.col("status") == "merged").select("cdr_id", "filename")
    return s.plan.extraction.packets.join(merged, ["cdr_id", "filename"], "left_semi")


def call_packet_summary(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per merged call: SIP and RTP packet counts, first and last packet time, data bytes."""
    s = span_outcomes(spark, folder, window)
    found = _merged_packets(s).groupBy("cdr_id", "filename").agg(
        F.count(F.when(F.col("kind") == "sip", 1)).alias("sip_packets"),
        F.count(F.when(F.col("kind") == "rtp", 1)).alias("rtp_packets"),
        F.min("ts_ns").alias("first_ts_ns"),
        F.max("ts_ns").alias("last_ts_ns"),
        F.sum("incl_len").cast("long").alias("data_bytes"),
    )
    merged = s.outcomes.where(F.col("status") == "merged").select("cdr_id", "filename")
    return merged.join(found, ["cdr_id", "filename"], "left").fillna(0, ["sip_packets", "rtp_packets", "data_bytes"])


def time_steps(packets: DataFrame, order: str, keys: list[str], more_than_ns: int, back: bool = False) -> DataFrame:
    """Per key: ``packets``, the ``steps`` in time of over ``more_than_ns`` from one packet to the next, and the ``largest``.

    ``back`` looks at steps back in time instead. Steps are taken within
    blocks of consecutive packets and then between the blocks, so one long
    capture spreads over several tasks and no packet is joined to another.
    """
    sign = -1 if back else 1
    blocks = packets.withColumn("block", F.floor(F.col(order) / PACKETS_PER_BLOCK))
    inside = Window.partitionBy(*keys, "block").orderBy(order)
    blocks = blocks.withColumn("step", sign * (F.col("ts_ns") - F.lag("ts_ns").over(inside))).groupBy(*keys, "block").agg(
        F.count(F.lit(1)).alias("packets"), F.count(F.when(F.col("step") > more_than_ns, 1)).alias("steps"), F.max("step").alias("largest"),
        F.min_by("ts_ns", order).alias("first"), F.max_by("ts_ns", order).alias("last"),
    )
    along = Window.partitionBy(*keys).orderBy("block")
    blocks = blocks.withColumn("step", sign * (F.col("first") - F.lag("last").over(along)))
    return blocks.groupBy(*keys).agg(
        F.sum("packets").alias("packets"),
        (F.sum("steps") + F.count(F.when(F.col("step") > more_than_ns, 1))).alias("steps"),
        F.greatest(F.max("largest"), F.max("step"), F.lit(0)).cast("long").alias("largest"),
    )


def packet_time_regressions(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per capture: packets, packets whose time steps back, and the largest step back."""
    keys = ["cdr_id", "filename", "kind"]
    steps = time_steps(span_outcomes(spark, folder, window).plan.extraction.packets, "seq", keys, 0, back=True)
    return steps.select(*keys, "packets", F.col("steps").alias("regressions"), F.col("largest").alias("max_step_back_ns"))


def top_captures_by_size(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """The 100 largest published captures by SIP plus RTP bytes (a top-k report)."""
    o = span_outcomes(spark, folder, window).outcomes.where(F.col("status").isin("merged", "sip_only"))
    sized = o.select(
        "cdr_id", "filename", "status",
        (F.coalesce("sip_size", F.lit(0)) + F.when(F.col("status") == "merged", F.coalesce("rtp_size", F.lit(0))).otherwise(0))
        .cast("long").alias("bytes"),
    )
    order = [F.col("bytes").desc(), F.col("cdr_id").asc(), F.col("filename").asc()]
    top = sized.orderBy(*order).limit(100)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "cdr_id", "filename", "status", "bytes")


def _rtp_ok_packets(s: SpanOutcomes) -> tuple[DataFrame, DataFrame]:
    ok = s.outcomes.where(F.col("rtp_status") == "ok").select("cdr_id", "filename", "connect_duration")
    rtp = s.plan.extraction.packets.where(F.col("kind") == "rtp")
    stats = rtp.groupBy("cdr_id", "filename").agg(
        F.count(F.lit(1)).alias("rtp_packets"), ((F.max("ts_ns") - F.min("ts_ns")) / 1e9).alias("span_s")
    )
    return ok, stats


def media_packet_rate(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per call with a clean RTP capture of two or more packets: packets per second of capture time."""
    ok, stats = _rtp_ok_packets(span_outcomes(spark, folder, window))
    rows = ok.join(stats, ["cdr_id", "filename"], "inner").where(F.col("rtp_packets") >= 2)
    rate = F.when(F.col("span_s") > 0, F.col("rtp_packets") / F.col("span_s"))
    return rows.select("cdr_id", "filename", "rtp_packets", "span_s", rate.alias("rate"))


def capture_duration_check(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per clean media call: RTP packet time span against the recorded connected seconds."""
    ok, stats = _rtp_ok_packets(span_outcomes(spark, folder, window))
    rows = ok.join(stats, ["cdr_id", "filename"], "left")
    n = F.coalesce("rtp_packets", F.lit(0)).cast("long")
    span = F.when(n > 0, F.col("span_s"))
    return rows.select(
        "cdr_id", "filename", "connect_duration", n.alias("rtp_packets"), span.alias("span_s"),
        (span - F.col("connect_duration")).alias("diff_s"),
    )


def archive_day_partition_write(
    spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW, table: str | None = None
) -> DataFrame:
    """Write the span's packets as a table partitioned by sensor and minute; count rows per partition.

    Only the partitions written are replaced (dynamic partition overwrite),
    so a rerun of the same span gives the same table and other spans stay.
    """
    s = span_outcomes(spark, folder, window, packet_hashes=True)
    calls = s.plan.extraction.manifest.select("cdr_id", "filename", "id_sensor", "minute")
    # The hashes are most of a row; as bytes they take half the room while the rows are shuffled.
    rows = s.plan.extraction.packets.select(*PACKET_OUTPUT).withColumn("data_sha256", F.unhex("data_sha256"))
    rows = rows.join(calls, ["cdr_id", "filename"], "inner")
    rows = rows.repartition("id_sensor", "minute", F.floor(F.col("seq") / PACKETS_PER_TASK))
    rows = rows.withColumns({"data_sha256": F.lower(F.hex("data_sha256")), "minute_key": F.date_format("minute", "yyyyMMddHHmm")})
    table = table or os.path.join(fresh_run_dir(spark, "packets"), "packets")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_sensor", "minute_key")
        .parquet(table)
    )
    written = spark.read.parquet(table)
    return written.groupBy(F.col("id_sensor").cast("int").alias("id_sensor"), "minute").agg(
        F.count(F.lit(1)).alias("packets")
    )


def sip_only_calls_report(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Answered calls that end without media, with the cause to chase."""
    o = span_outcomes(spark, folder, window).outcomes
    rows = o.where((F.col("connect_duration") > 0) & ~F.col("status").isin("merged", "superseded"))
    cause = F.when(F.col("status") == "sip_only", "no_positions").otherwise(F.col("status"))
    return rows.select("cdr_id", "filename", "connect_duration", cause.alias("cause"))


def captures_identical_bytes(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Non-empty SIP and clean RTP captures whose bytes are identical across distinct calls."""
    ex = span_outcomes(spark, folder, window, digests=True).plan.extraction
    sip = sip_capture_summary(ex).where(F.col("size_bytes") > 0).select(F.lit("sip").alias("kind"), "sha256", "cdr_id")
    rtp = rtp_capture_summary(ex).where(F.col("status") == "ok").select(F.lit("rtp").alias("kind"), "sha256", "cdr_id")
    caps = sip.unionByName(rtp).distinct()
    return (
        caps.groupBy("kind", "sha256")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.sort_array(F.collect_list("cdr_id")).alias("cdr_ids"))
        .where(F.col("n_calls") >= 2)
    )


def legacy_merge_drop_counts(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per older-rebuild merge: SIP and RTP packets parsed, RTP kept and RTP dropped as copies of SIP."""
    ex = extraction_facts(spark, folder, window, "legacy")
    kept = drop_copies_of_sip(legacy_merge_input(ex)).where(F.col("kind") == "rtp").groupBy("cdr_id", "filename").agg(
        F.count(F.lit(1)).alias("kept_rtp")
    )
    # The parser has counted the packets of each capture.
    counts = ex.captures.groupBy("cdr_id", "filename").agg(
        *[F.sum(F.when(F.col("kind") == kind, F.col("records"))).alias(f"{kind}_packets") for kind in ("sip", "rtp")]
    )
    rows = legacy_merge_calls(ex).join(counts, ["cdr_id", "filename"], "left").join(kept, ["cdr_id", "filename"], "left")
    rows = rows.fillna(0, ["sip_packets", "rtp_packets", "kept_rtp"])
    return rows.select("cdr_id", "filename", "sip_packets", "rtp_packets", "kept_rtp", (F.col("rtp_packets") - F.col("kept_rtp")).alias("dropped_rtp"))


def merged_capture_gaps(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per merged call: gaps of more than one second between consecutive merged packets, and the largest."""
    s = span_outcomes(spark, folder, window)
    merged = s.outcomes.where(F.col("status") == "merged").select("cdr_id", "filename")
    ordered = merge_order(s.plan.extraction.packets, merged).select("cdr_id", "filename", "ordinal", "ts_ns")
    stats = time_steps(ordered, "ordinal", ["cdr_id", "filename"], 1_000_000_000)
    return merged.join(stats, ["cdr_id", "filename"], "left").select(
        "cdr_id", "filename", F.coalesce("steps", F.lit(0)).cast("long").alias("gaps"),
        F.coalesce("largest", F.lit(0)).cast("long").alias("max_gap_ns"),
    )


def sensor_hour_outcome_rollup(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Outcome rows per (sensor, hour, status), with per-sensor and grand-total subtotals."""
    o = span_outcomes(spark, folder, window).outcomes.withColumn("hour", hour_of("calldate"))
    g = o.groupingSets([["id_sensor", "hour", "status"], ["id_sensor", "status"], ["status"]], "id_sensor", "hour", "status")
    agg = g.agg(
        F.count(F.lit(1)).alias("calls"), F.grouping("id_sensor").alias("g_sensor"), F.grouping("hour").alias("g_hour")
    )
    level = F.when(F.col("g_sensor") == 1, "total").when(F.col("g_hour") == 1, "sensor").otherwise("hour")
    return agg.select(level.alias("level"), "id_sensor", "hour", "status", "calls")


def approx_capture_size_quantiles(spark: SparkSession, folder: str, window: RunWindow = SPAN_WINDOW) -> DataFrame:
    """Per sensor: approximate median, 90th and 99th percentile of clean RTP capture sizes."""
    o = span_outcomes(spark, folder, window).outcomes.where(F.col("rtp_status") == "ok")
    q = F.percentile_approx("rtp_size", [0.5, 0.9, 0.99], 10000)
    agg = o.groupBy("id_sensor").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("id_sensor", "n", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
