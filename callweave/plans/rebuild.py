"""The rebuild job: manifest, extraction, classification, files and reports.

One run handles any number of sensors and minutes at once:

1. the manifest is computed and stored in the run folder (its duration is
   the run's query time);
2. archives the calls need are checked before anything is written; a
   backfill instead marks the calls of a sensor minute without archives as
   ``archive_missing``;
3. every capture is read and parsed once (``extract``);
4. each manifest row gets its outcome from joins over the capture facts,
   and the one published name per call is chosen with a window over the
   call's names;
5. merged calls are written as pcapng (current) or classic captures
   (legacy) in merged packet order, SIP-only and fallback calls as their SIP
   bytes unchanged;
6. the outcome table is written once to the run folder; reports and
   summaries read it instead of re-running the plan (which would write the
   files again).
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callweave.config import RunWindow
from callweave.functions.columns import output_path
from callweave.operators.catalog import missing_archives
from callweave.operators.extract import Extraction, extract, sip_pieces
from callweave.operators.manifest import build_manifest
from callweave.operators.merge import drop_copies_of_sip, merge_order
from callweave.operators.sinks import CaptureFolder, write_merged_captures, write_passthrough
from callweave.sources.tables import CallTables, store

# Statuses whose rows publish a file, per profile.
PUBLISHED = {"current": ("merged", "sip_only"), "legacy": ("merged", "sip_fallback")}
OUTCOME_COLUMNS = ["cdr_id", "filename", "status", "packets", "output_path"]


@dataclass
class OutcomePlan:
    """Outcomes decided before any file is written."""

    extraction: Extraction
    decisions: DataFrame  # one row per manifest row
    query_time: float
    started_at: float
    t0: float


@dataclass
class RebuildRun:
    spark: SparkSession
    outcomes: DataFrame  # stored outcome table, one row per manifest row
    run_dir: str
    out_dir: str
    profile: str
    started_at: float
    query_time: float
    elapsed_s: float

    def result(self) -> DataFrame:
        return self.outcomes.select(*OUTCOME_COLUMNS)


def classify(ex: Extraction, profile: str) -> DataFrame:
    """Outcome of every manifest row before files are written.

    Columns: manifest columns, capture facts, ``pre_status`` (the outcome
    before the one-name-per-call rule) and ``status``.
    """
    m = ex.manifest
    caps = ex.captures
    sip = caps.where(F.col("kind") == "sip").select(
        "cdr_id", "filename",
        F.col("n_members").alias("sip_members"), F.col("size_bytes").alias("sip_size"),
        F.col("valid").alias("sip_valid"), F.col("records").alias("sip_records"),
        F.col("elapsed_s").alias("sip_elapsed"), F.col("ended_at").alias("sip_ended_at"),
        F.col("started_at").alias("sip_started_at"), F.when(F.col("records") > 0, F.col("link_type")).alias("sip_link"),
    )
    rtp = caps.where(F.col("kind") == "rtp").select(
        "cdr_id", "filename",
        F.col("size_bytes").alias("rtp_size"),
        F.col("valid").alias("rtp_valid"), F.col("records").alias("rtp_records"),
        F.col("elapsed_s").alias("rtp_elapsed"), F.col("ended_at").alias("rtp_ended_at"),
        F.col("started_at").alias("rtp_started_at"), F.when(F.col("records") > 0, F.col("link_type")).alias("rtp_link"),
    )
    rows = (
        m.drop("sip_archive", "rtp_archive")
        .join(sip, ["cdr_id", "filename"], "left")
        .join(rtp, ["cdr_id", "filename"], "left")
        .join(ex.rtp_status, ["cdr_id", "filename"], "left")
    )
    rtp_ok = F.coalesce(F.col("rtp_status") == "ok", F.lit(False))
    sip_valid = F.coalesce("sip_valid", F.lit(False))
    rtp_valid = F.coalesce("rtp_valid", F.lit(False))
    if profile == "current":
        has_sip = F.coalesce(F.col("sip_members") > 0, F.lit(False))
        sip_nonempty = F.coalesce(F.col("sip_size") > 0, F.lit(False))
        status = (
            F.when(~F.col("has_rtp"), F.when(sip_nonempty, "sip_only").otherwise("sip_failed"))
            .when(~rtp_ok, "rtp_failed")
            .when(~has_sip, "sip_failed")
            .when(~(sip_valid & rtp_valid), "merge_failed")
            .otherwise("merged")
        )
    else:
        loose = ex.loose.select("cdr_id", "filename", F.col("state").alias("loose_state"))
        rows = rows.join(loose, ["cdr_id", "filename"], "left")
        sip_present = F.coalesce(F.col("loose_state").isin("present", "empty"), F.lit(False))
        status = (
            F.when(rtp_ok & sip_present & sip_valid & rtp_valid, "merged")
            .when(rtp_ok & sip_present, "merge_failed")
            .when(rtp_ok, "sip_failed")
            .when(sip_present, "sip_fallback")
            .otherwise("rtp_failed")
        )
    rows = rows.withColumn("pre_status", status)
    ready = F.col("pre_status").isin(*PUBLISHED[profile])
    # A call id has only a handful of names, so this window is small per key.
    best = F.max(F.when(ready, F.col("filename"))).over(Window.partitionBy("cdr_id"))
    return rows.withColumn(
        "status", F.when(ready & (F.col("filename") != best), "superseded").otherwise(F.col("pre_status"))
    )


def plan_outcomes(
    tables: CallTables,
    window: RunWindow,
    run_dir: str,
    profile: str = "current",
    on_missing: str = "raise",
    only_ids: DataFrame | None = None,
    keep_data: bool = True,
    packet_hashes: bool = False,
    digests: bool = False,
) -> OutcomePlan:
    """Manifest, archive check, extraction and classification of one run.

    ``on_missing='raise'`` stops when an archive the calls need is absent;
    ``'status'`` gives the calls of those sensor minutes the status
    ``archive_missing``, so they publish nothing.
    ``only_ids`` (a DataFrame with ``cdr_id``) restricts the run to those calls.
    Reports need no packet bytes (``keep_data=False``); ``packet_hashes`` and
    ``digests`` are those of ``parse_captures``.
    """
    if on_missing not in ("raise", "status"):
        raise ValueError(f"unknown on_missing {on_missing!r}")
    started_at = time.time()
    t0 = time.perf_counter()
    if only_ids is not None:
        tables = tables.with_table("cdr", tables.cdr.join(only_ids.select(F.col("cdr_id").alias("id")).distinct(), "id", "left_semi"))
    tables = tables.within(window)
    # Only the older run's success report lists the positions of a call.
    manifest = build_manifest(tables, window, profile, position_text=profile == "legacy")
    manifest = store(manifest, os.path.join(run_dir, "manifest"))
    query_time = time.perf_counter() - t0

    missing = None
    if profile == "current":
        missing = missing_archives(manifest, tables).select("id_sensor", "minute").distinct()
        if on_missing == "raise":
            first = missing.limit(3).collect()
            if first:
                listed = ", ".join(f"sensor {r.id_sensor} at {r.minute}" for r in first)
                raise FileNotFoundError(f"archives missing from the spool listing: {listed}")
            missing = None

    # Dropping RTP copies of SIP packets compares their hashes.
    packet_hashes |= profile == "legacy"
    ex = extract(manifest, tables, os.path.join(run_dir, "extract"), profile, keep_data, packet_hashes, digests)
    decided = classify(ex, profile)
    if missing is not None:
        # All names of a call share its sensor minute, so a blocked call has
        # no other name that could have been chosen instead.
        flagged = missing.withColumn("_blocked", F.lit(True))
        decided = (
            decided.join(flagged, ["id_sensor", "minute"], "left")
            .withColumn("status", F.when(F.col("_blocked").isNotNull(), "archive_missing").otherwise(F.col("status")))
            .drop("_blocked")
        )
    decisions = store(decided, os.path.join(run_dir, "decisions"))
    return OutcomePlan(ex, decisions, query_time, started_at, t0)


def merged_packets(plan: OutcomePlan, profile: str) -> DataFrame:
    """Packets of the calls to merge, in merged order (``ordinal``)."""
    merged = plan.decisions.where(F.col("status") == "merged").select("cdr_id", "filename")
    packets = plan.extraction.packets
    if profile == "legacy":
        return merge_order(drop_copies_of_sip(packets.join(merged, ["cdr_id", "filename"], "left_semi")))
    return merge_order(packets, merged)


def rebuild(
    tables: CallTables,
    window: RunWindow,
    out_dir: str,
    run_dir: str,
    profile: str = "current",
    on_missing: str = "raise",
    only_ids: DataFrame | None = None,
) -> RebuildRun:
    """Rebuild the captures of the window's calls into ``out_dir``.

    See ``plan_outcomes`` for ``on_missing`` and ``only_ids``.
    """
    CaptureFolder(out_dir).open()  # refuses a folder that cannot be written, before any work
    plan = plan_outcomes(tables, window, run_dir, profile, on_missing, only_ids)
    ex, decisions = plan.extraction, plan.decisions

    fmt = "pcapng" if profile == "current" else "classic"
    merged = decisions.where(F.col("status") == "merged")
    merged_writes = write_merged_captures(merged_packets(plan, profile), merged, out_dir, os.path.join(run_dir, "writes_merged"), fmt)

    passthrough = decisions.where(F.col("status").isin("sip_only", "sip_fallback")).select("cdr_id", "filename")
    if profile == "current":
        pieces = sip_pieces(ex.sip_matches.join(passthrough, ["cdr_id", "filename"], "left_semi"), tables)
    else:
        zero = F.lit(0).cast("long")
        loose = tables.loose_sip.select("file_name", zero.alias("segment"), zero.alias("pos"), F.col("content").alias("body"))
        pieces = passthrough.withColumn("file_name", F.concat("filename", F.lit(".pcap"))).join(
            loose, "file_name", "inner"
        )
    sip_writes = write_passthrough(pieces, out_dir, os.path.join(run_dir, "writes_sip"))

    writes = merged_writes.unionByName(sip_writes).select(
        "cdr_id", "filename", F.col("output_path").alias("written_path"), F.col("packets").alias("written_packets"),
        F.col("size_bytes").alias("written_size"), F.col("sha256").alias("written_sha256"),
        "read_back_ok", "write_s", "write_started_at", "write_ended_at",
    )
    rows = decisions.join(writes, ["cdr_id", "filename"], "left")
    published = F.col("status").isin("merged", "sip_only", "sip_fallback")
    failed_write = published & F.col("written_path").isNull()
    status = F.when(failed_write & (F.col("status") == "merged"), "merge_failed").when(
        failed_write, "sip_failed"
    ).otherwise(F.col("status"))
    rows = rows.withColumn("status", status)
    packets_col = (
        F.when(F.col("status") == "merged", F.col("written_packets"))
        .when(F.col("status").isin("sip_only", "sip_fallback"), F.coalesce("sip_records", F.lit(0)))
        .cast("long")
    )
    st = F.col("status")
    has_rtp = F.col("has_rtp")
    if profile == "current":
        sets_rtp = st.isin("merged", "merge_failed", "superseded") & has_rtp | ((st == "sip_failed") & has_rtp)
        sets_sip = st.isin("merged", "merge_failed", "superseded", "sip_only") | (st == "sip_failed")
    else:
        sets_rtp = st.isin("merged", "merge_failed", "sip_failed", "superseded")
        sets_sip = st.isin("merged", "merge_failed", "superseded", "sip_fallback")
    sets_merge = st == "merged"
    rtp_time = F.when(sets_rtp, F.coalesce("rtp_elapsed", F.lit(0.0))).otherwise(F.lit(0.0))
    sip_time = F.when(sets_sip, F.coalesce("sip_elapsed", F.lit(0.0))).otherwise(F.lit(0.0))
    merge_time = F.when(sets_merge, F.coalesce("write_s", F.lit(0.0))).otherwise(F.lit(0.0))
    outcomes = rows.select(
        "cdr_id", "filename", "status", packets_col.alias("packets"),
        F.when(F.col("written_path").isNotNull(), output_path(out_dir, "cdr_id")).alias("output_path"),
        "has_rtp", "connect_duration", "calldate", "id_sensor", "minute",
        *(["tar_positions"] if profile == "legacy" else []),
        "sip_members", "sip_size", "sip_records", "sip_valid", "rtp_status", "rtp_size", "rtp_records", "rtp_valid",
        "written_size", "written_sha256", "read_back_ok",
        F.lit(plan.query_time).alias("query_time"),
        rtp_time.alias("rtp_time"), sip_time.alias("sip_time"), merge_time.alias("merge_time"),
        (rtp_time + sip_time + merge_time).alias("total_time"),
        F.lit(plan.started_at).alias("run_started_at"),
        "rtp_started_at", "rtp_ended_at", "write_started_at", "write_ended_at",
    )
    outcomes = store(outcomes, os.path.join(run_dir, "outcomes"))
    elapsed = time.perf_counter() - plan.t0
    return RebuildRun(tables.spark, outcomes, run_dir, out_dir, profile, plan.started_at, plan.query_time, elapsed)
