"""Capture extraction: SIP from the compressed SIP archive, RTP by position,
SIP from loose files for the older rebuild.

Only names, positions and keys are joined until the very last step; member
bodies (the bulk of the data) are attached by an equi-join on
``(archive_path, pos)`` just before the capture stream, so each body is read
once and shuffled once, by capture.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from callweave.functions.columns import rtp_member_name
from callweave.operators.catalog import archive_catalog, with_archive_paths
from callweave.operators.matching import match_sip_members
from callweave.operators.streams import in_segments, parse_captures
from callweave.sources.tables import CallTables, store


def sip_matches(manifest: DataFrame, tables: CallTables) -> DataFrame:
    """cdr_id, filename, archive_path, pos, member_name of every fitting SIP member."""
    return match_sip_members(manifest.select("cdr_id", "filename", "sip_archive"), tables.sip_chunks)


def sip_pieces(matches: DataFrame, tables: CallTables) -> DataFrame:
    """The matched members with their bodies, in segments."""
    bodies = tables.sip_chunks.select("archive_path", "pos", "body")
    placed = in_segments(matches.select("cdr_id", "filename", F.lit("sip").alias("kind"), "archive_path", "pos"))
    return placed.join(bodies, ["archive_path", "pos"]).drop("archive_path")


def rtp_position_checks(manifest: DataFrame, tables: CallTables) -> DataFrame:
    """One row per media call and distinct position: cdr_id, filename, pos, check, member_name, archive_path."""
    media = manifest.where("has_rtp").select("cdr_id", "filename", F.col("rtp_archive").alias("archive_path"))
    # Positions come straight from the index table (not from the manifest's
    # per-call list), so a call with very many positions is spread over the
    # shuffle instead of being one array in one row.  Only the selected
    # calls' rows are kept before the de-duplication.
    positions = (
        tables.cdr_tar_part.select("cdr_id", "pos").join(media.select("cdr_id"), "cdr_id", "left_semi").distinct()
    )
    media = media.join(positions, "cdr_id", "inner")
    catalog = archive_catalog(tables).where(F.col("kind") == "rtp").select(
        "archive_path", F.lit(True).alias("archive_listed")
    )
    members = tables.rtp_chunks.select("archive_path", "pos", "member_name")
    joined = (
        media.join(catalog, "archive_path", "left")
        .join(members, ["archive_path", "pos"], "left")
        .groupBy("cdr_id", "filename", "archive_path", "pos")
        .agg(F.max("archive_listed").alias("archive_listed"), F.min("member_name").alias("member_name"))
    )
    name = F.col("filename")
    fits = (F.col("member_name") == rtp_member_name(name)) | (
        F.col("member_name") == rtp_member_name(F.translate(name, "[]", "__"))
    )
    check = (
        F.when(F.col("archive_listed").isNull(), "archive_missing")
        .when(F.col("member_name").isNull(), "no_member")
        .when(~fits, "name_mismatch")
        .otherwise("ok")
    )
    return joined.select("cdr_id", "filename", "pos", check.alias("check"), "member_name", "archive_path")


def rtp_call_status(checks: DataFrame) -> DataFrame:
    """cdr_id, filename, rtp_status ('ok' or 'rtp_failed') per media call."""
    return checks.groupBy("cdr_id", "filename").agg(
        F.when(F.bool_and(F.col("check") == "ok"), "ok").otherwise("rtp_failed").alias("rtp_status")
    )


def rtp_pieces(checks: DataFrame, status: DataFrame, tables: CallTables) -> DataFrame:
    """The members of captures whose every position is right, with their bodies, in segments."""
    ok = checks.join(status.where(F.col("rtp_status") == "ok"), ["cdr_id", "filename"], "left_semi")
    bodies = tables.rtp_chunks.select("archive_path", "pos", "body")
    placed = in_segments(ok.select("cdr_id", "filename", F.lit("rtp").alias("kind"), "archive_path", "pos"))
    return placed.join(bodies, ["archive_path", "pos"]).drop("archive_path")


def loose_lookup(manifest: DataFrame, tables: CallTables) -> DataFrame:
    """Loose SIP file of each manifest row: cdr_id, filename, state, size_bytes, sha256, content."""
    unsafe = (F.instr("filename", "/") > 0) | F.col("filename").isin(".", "..")
    rows = manifest.select("cdr_id", "filename", unsafe.alias("rejected"))
    loose = tables.loose_sip.select(
        F.col("file_name").alias("want"), "content", F.octet_length("content").alias("size_bytes")
    )
    wanted = rows.withColumn("want", F.when(~F.col("rejected"), F.concat("filename", F.lit(".pcap"))))
    joined = wanted.join(loose, "want", "left")
    state = (
        F.when(F.col("rejected"), "rejected")
        .when(F.col("content").isNull(), "absent")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("present")
    )
    found = F.col("content").isNotNull() & ~F.col("rejected")
    return joined.select(
        "cdr_id",
        "filename",
        state.alias("state"),
        F.when(found, F.col("size_bytes")).cast("long").alias("size_bytes"),
        F.when(found, F.sha2("content", 256)).alias("sha256"),
        F.when(found, F.col("content")).alias("content"),
    )


@dataclass
class Extraction:
    """All capture facts of one manifest: matches, checks, captures and packets."""

    manifest: DataFrame
    captures: DataFrame  # one row per parsed capture (kind 'sip' or 'rtp')
    packets: DataFrame  # one row per complete record
    rtp_checks: DataFrame
    rtp_status: DataFrame
    sip_matches: DataFrame | None = None
    loose: DataFrame | None = None


def extract(
    manifest: DataFrame,
    tables: CallTables,
    work_dir: str,
    profile: str = "current",
    keep_data: bool | int = True,
    packet_hashes: bool = True,
    digests: bool = False,
    kinds: tuple[str, ...] = ("sip", "rtp"),
) -> Extraction:
    """Read and parse every capture the manifest needs, once, into tables below ``work_dir``.

    ``manifest`` is the output of ``build_manifest``.  For the current
    profile SIP comes from the SIP archive members; for the legacy profile
    from loose SIP files.  RTP is read only for media calls whose every
    position checks out.  ``kinds`` limits the captures read to those a job
    needs; for the other options see ``parse_captures``.
    """
    m = with_archive_paths(manifest, tables)
    checks = rtp_position_checks(m, tables)
    if "rtp" in kinds:  # needed more than once
        checks = store(checks, os.path.join(work_dir, "rtp_checks"))
    status = rtp_call_status(checks)
    pieces = []
    if "rtp" in kinds:
        pieces.append(rtp_pieces(checks, status, tables))
    matches = loose = None
    if profile == "current":
        matches = sip_matches(m, tables)
        if "sip" in kinds:
            matches = store(matches, os.path.join(work_dir, "sip_matches"))
        sip = sip_pieces(matches, tables)
    else:
        loose = loose_lookup(m, tables)
        sip = loose.where(F.col("state").isin("present", "empty")).select(
            "cdr_id", "filename", F.lit("sip").alias("kind"), F.lit(0).cast("long").alias("pos"),
            F.lit(0).cast("long").alias("segment"), F.lit(1).cast("long").alias("parts"), F.col("content").alias("body"),
        )
        loose = loose.drop("content")
    if "sip" in kinds:
        pieces.append(sip)
    union = pieces[0] if len(pieces) == 1 else pieces[0].unionByName(pieces[1])
    parsed = parse_captures(union, os.path.join(work_dir, "parsed"), keep_data, packet_hashes, digests)
    return Extraction(m, parsed.captures, parsed.packets, checks, status, matches, loose)


def sip_capture_summary(ex: Extraction) -> DataFrame:
    """One row per manifest row: cdr_id, filename, n_members, size_bytes, sha256."""
    sip = ex.captures.where(F.col("kind") == "sip").select("cdr_id", "filename", "n_members", "size_bytes", "sha256")
    return ex.manifest.select("cdr_id", "filename").join(sip, ["cdr_id", "filename"], "left").select(
        "cdr_id", "filename", F.coalesce("n_members", F.lit(0)).cast("long").alias("n_members"), "size_bytes", "sha256"
    )


def rtp_capture_summary(ex: Extraction) -> DataFrame:
    """One row per media manifest row: cdr_id, filename, status, n_members, size_bytes, sha256."""
    rtp = ex.captures.where(F.col("kind") == "rtp").select("cdr_id", "filename", "n_members", "size_bytes", "sha256")
    media = ex.manifest.where("has_rtp").select("cdr_id", "filename")
    return (
        media.join(ex.rtp_status, ["cdr_id", "filename"], "left")
        .join(rtp, ["cdr_id", "filename"], "left")
        .select(
            "cdr_id",
            "filename",
            F.coalesce("rtp_status", F.lit("rtp_failed")).alias("status"),
            "n_members",
            "size_bytes",
            "sha256",
        )
    )
