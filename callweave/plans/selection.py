"""Call selection and capture extraction jobs over one window.

Each function takes a session and the folder of the input tables and
returns a lazy DataFrame; the default window is sensor 15 for the minute
2026-03-02 08:02, and ``window`` selects any sensors and range.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from callweave.config import DEFAULT_WINDOW, RunWindow, fresh_run_dir
from callweave.functions.columns import unsafe_name_reason
from callweave.operators import catalog as cat
from callweave.operators import manifest as man
from callweave.operators.extract import (
    extract,
    loose_lookup,
    rtp_capture_summary,
    rtp_position_checks,
    sip_capture_summary,
    sip_matches,
)
from callweave.operators.merge import drop_copies_of_sip, merge_order, merged_order_columns
from callweave.sources.tables import load_tables

PACKET_OUTPUT = ["cdr_id", "filename", "kind", "seq", "ts_ns", "incl_len", "orig_len", "link_type", "data_sha256"]
AUDIT_OUTPUT = ["cdr_id", "filename", "kind", "byte_order", "precision", "link_type", "records", "leftover_bytes", "valid"]


def call_manifest(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Calls of the window with name, coerced duration, sorted positions and media route flag."""
    return man.call_manifest(load_tables(spark, folder), window)


def call_manifest_legacy(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Older manifest: calls of the window with at least one position, without duration."""
    return man.call_manifest_legacy(load_tables(spark, folder), window)


def media_route_plan(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Route of each manifest row ('media' or 'sip_only') with its reason."""
    return man.media_route_plan(load_tables(spark, folder), window)


def media_route_plan_legacy(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Older routing of each manifest row: any position text means media."""
    return man.media_route_plan_legacy(load_tables(spark, folder), window)


def quarantine_split(manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined) manifest rows; quarantined rows carry their ``reason``."""
    tagged = manifest.withColumn("reason", unsafe_name_reason("filename"))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def invalid_record_quarantine(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Manifest rows whose names cannot safely name files, stored in their own table.

    The rows are written to a quarantine table in a fresh run folder and
    read back. ``runs.rebuild_with_quarantine`` also rebuilds the other rows.
    """
    manifest = man.call_manifest(load_tables(spark, folder), window)
    _, bad = quarantine_split(manifest)
    path = os.path.join(fresh_run_dir(spark, "quarantine"), "quarantined")
    bad.select("cdr_id", "filename", "reason", "connect_duration", "tar_positions").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("cdr_id", "filename", "reason")


def archive_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Capture archives of the spool listing by sensor, minute and kind."""
    return cat.archive_catalog(load_tables(spark, folder))


def missing_archive_check(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Archives the window's calls need but the spool listing lacks, with the calls affected."""
    return cat.missing_archive_check(load_tables(spark, folder), window)


def _window_manifest(spark: SparkSession, folder: str, window: RunWindow, profile: str = "current"):
    t = load_tables(spark, folder).within(window)
    return t, cat.with_archive_paths(man.build_manifest(t, window, profile, position_text=False), t)


def sip_member_match(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """SIP archive members fitting each manifest row's capture-name pattern."""
    t, m = _window_manifest(spark, folder, window)
    return sip_matches(m, t)


def stored_manifest(spark: SparkSession, folder: str, window: RunWindow, profile: str, run_dir: str) -> DataFrame:
    """The window's manifest written once to ``run_dir`` and read back.

    Extraction joins the manifest in several branches; reading a stored
    copy keeps the three call tables from being scanned and joined again in
    each of them.
    """
    t = load_tables(spark, folder)
    path = os.path.join(run_dir, "manifest")
    man.build_manifest(t, window, profile, position_text=False).write.parquet(path)
    return spark.read.parquet(path)


def extraction_facts(spark, folder, window, profile="current", kinds=("sip", "rtp"), keep_data=False, packet_hashes=False, digests=False):
    """Capture and packet facts of the window's calls, parsed once into a run folder.

    ``keep_data``, ``packet_hashes`` and ``digests`` are those of ``parse_captures``.
    """
    run_dir = fresh_run_dir(spark, "extract")
    t = load_tables(spark, folder).within(window)
    m = stored_manifest(spark, folder, window, profile, run_dir)
    return extract(m, t, run_dir, profile, keep_data, packet_hashes or profile == "legacy", digests, kinds)


def sip_capture_extract(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each manifest row's SIP capture: member count, size and SHA-256 of the reassembled bytes."""
    return sip_capture_summary(extraction_facts(spark, folder, window, kinds=("sip",), digests=True))


def rtp_position_check(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every distinct indexed position of the window's media calls checked against its archive."""
    t, m = _window_manifest(spark, folder, window)
    return rtp_position_checks(m, t).select("cdr_id", "filename", "pos", "check", "member_name")


def rtp_capture_extract(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Each media call's RTP capture read at its positions: status, members, size and SHA-256."""
    return rtp_capture_summary(extraction_facts(spark, folder, window, kinds=("rtp",), digests=True))


def loose_sip_lookup(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """The loose SIP file of each older-manifest row, or why there is none."""
    t, m = _window_manifest(spark, folder, window, "legacy")
    return loose_lookup(m, t).drop("content")


def capture_packets(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """One row per complete record of each extracted SIP and RTP capture."""
    return extraction_facts(spark, folder, window, packet_hashes=True).packets.select(*PACKET_OUTPUT)


def capture_header_audit(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Format, byte order, precision, link type, records and leftover bytes of every extracted capture."""
    return extraction_facts(spark, folder, window).captures.select(*AUDIT_OUTPUT)


def valid_pairs(ex) -> DataFrame:
    """cdr_id, filename of calls whose SIP and RTP captures are both valid."""
    caps = ex.captures.where(F.col("valid"))
    sip = caps.where(F.col("kind") == "sip").select("cdr_id", "filename")
    rtp = caps.where(F.col("kind") == "rtp").select("cdr_id", "filename")
    return sip.join(rtp, ["cdr_id", "filename"], "inner")


def merged_packet_order(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Packets of calls with two valid captures, in chronological merge order."""
    ex = extraction_facts(spark, folder, window)
    packets = ex.packets.join(valid_pairs(ex), ["cdr_id", "filename"], "left_semi")
    return merged_order_columns(merge_order(packets))


def legacy_merge_calls(ex) -> DataFrame:
    """Older-rebuild calls that merge: RTP ok, loose SIP present, both captures valid."""
    ok = ex.rtp_status.where(F.col("rtp_status") == "ok").select("cdr_id", "filename")
    present = ex.loose.where(F.col("state") == "present").select("cdr_id", "filename")
    return valid_pairs(ex).join(ok, ["cdr_id", "filename"], "left_semi").join(present, ["cdr_id", "filename"], "left_semi")


def legacy_merge_input(ex) -> DataFrame:
    """Packets of the calls that the older rebuild merges."""
    return ex.packets.join(legacy_merge_calls(ex), ["cdr_id", "filename"], "left_semi")


def merged_packet_order_legacy(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Older merge order: loose SIP and RTP interleaved, RTP copies of SIP packets dropped."""
    ex = extraction_facts(spark, folder, window, "legacy")
    return merged_order_columns(merge_order(drop_copies_of_sip(legacy_merge_input(ex))))


def capture_pairing(spark: SparkSession, folder: str, window: RunWindow = DEFAULT_WINDOW) -> DataFrame:
    """Which side (SIP or RTP) each media call lacks before merging."""
    ex = extraction_facts(spark, folder, window)
    sip = sip_capture_summary(ex).select("cdr_id", "filename", (F.col("n_members") > 0).alias("has_sip"))
    rtp = rtp_capture_summary(ex).select("cdr_id", "filename", (F.col("status") == "ok").alias("rtp_ok"))
    rows = rtp.join(sip, ["cdr_id", "filename"], "left").withColumn("has_sip", F.coalesce("has_sip", F.lit(False)))
    side = F.when(~F.col("rtp_ok"), "rtp").when(~F.col("has_sip"), "sip")
    return rows.select("cdr_id", "filename", "has_sip", "rtp_ok", side.alias("side_missing"), side.isNull().alias("mergeable"))
