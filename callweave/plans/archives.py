"""Jobs over whole archive files, for days without call records."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from callweave.config import fresh_run_dir
from callweave.functions.columns import unsafe_name_reason
from callweave.operators.catalog import archive_catalog
from callweave.operators.merge import merge_order
from callweave.operators.sinks import write_merged_captures, write_passthrough
from callweave.operators.streams import in_segments, parse_captures
from callweave.sources.archives import archive_members
from callweave.sources.tables import load_tables, store

CALL = ["cdr_id", "filename"]


def scanned_members(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """The members of ``archive_files``, read once into ``members``; damaged archives are listed in ``damaged``."""
    found = store(archive_members(load_tables(spark, folder).table("archive_files")), os.path.join(run_dir, "scan"))
    store(found.where("fault IS NOT NULL").select("archive_path", "fault"), os.path.join(run_dir, "damaged"))
    return found.where("fault IS NULL").drop("fault")


def archive_tar_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, size and SHA-256 of every member of the archive files."""
    members = scanned_members(spark, folder, fresh_run_dir(spark, "archive-scan"))
    size = F.octet_length("body").cast("long").alias("size_bytes")
    return members.select("archive_path", "pos", "member_name", size, F.sha2("body", 256).alias("sha256"))


def archive_capture_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Captures rebuilt from archive files alone: one outcome per sensor, minute and capture name.

    A capture is written to ``captures/<number>.pcap`` of the run folder; the
    table ``names`` there has the number of each. Members without a usable
    name are listed in ``set_aside``.
    """
    run_dir = fresh_run_dir(spark, "recovery")
    at = lambda name: os.path.join(run_dir, name)
    members = scanned_members(spark, folder, run_dir)
    tables = load_tables(spark, folder)
    paths = tables.table("archive_files").select(F.col("archive_path").alias("path"))
    members = members.join(archive_catalog(tables.with_table("archive_listing", paths)), "archive_path")

    name = F.translate(F.regexp_extract("member_name", r"(?s)^(.*)\.pcap", 1), "[]", "__")
    members = members.withColumn("filename", F.when(F.contains("member_name", F.lit(".pcap")), name))
    reason = F.when(F.col("member_name").isNull(), "utf8").when(F.col("filename").isNull(), "no_pcap")
    members = members.withColumn("reason", reason.otherwise(unsafe_name_reason("filename")))
    store(members.where("reason IS NOT NULL").select("archive_path", "pos", "member_name", "reason"), at("set_aside"))
    # Captures get a number in place of the call id that they lack.
    pieces = members.where("reason IS NULL").withColumn("cdr_id", F.xxhash64("id_sensor", "minute", "filename"))
    names = store(pieces.select(*CALL, "id_sensor", "minute").distinct(), at("names"))
    pieces = in_segments(pieces.select(*CALL, "kind", "pos", "body"))

    parsed = parse_captures(pieces, at("parsed"), packet_hashes=False)
    packets = parsed.packets
    captures = parsed.captures.withColumn("link", F.when(F.col("records") > 0, F.col("link_type")))
    sides = captures.where("size_bytes > 0").groupBy(*CALL).agg(
        *[F.max(F.when(F.col("kind") == k, F.col(c))).alias(f"{k}_{c}") for k in ("sip", "rtp") for c in ("valid", "records", "link")]
    )
    status = (
        F.when(F.col("rtp_valid").isNull(), "sip_only")
        .when(F.col("sip_valid").isNull(), "sip_failed")
        .when(~(F.col("sip_valid") & F.col("rtp_valid")), "merge_failed")
        .otherwise("merged")
    )
    sides = store(sides.withColumn("status", status), at("decisions"))
    merged, sip_only = (sides.where(F.col("status") == s) for s in ("merged", "sip_only"))
    ordered = merge_order(packets, merged)
    writes = write_merged_captures(ordered, merged, at("captures"), at("writes_merged"))
    alone = pieces.where("kind = 'sip'").join(sip_only, CALL, "left_semi")
    writes = writes.unionByName(write_passthrough(alone, at("captures"), at("writes_sip")))
    # A capture that could not be written is not published, whatever its bytes allowed.
    failed = F.when(F.col("status") == "merged", "merge_failed").when(F.col("status") == "sip_only", "sip_failed").otherwise(F.col("status"))
    sides = sides.join(writes.select(*CALL, "output_path"), CALL, "left")
    sides = sides.withColumn("status", F.when(F.col("output_path").isNull(), failed).otherwise(F.col("status")))
    records = F.coalesce("sip_records", F.lit(0))
    packets_column = F.when(F.col("status") == "sip_only", records).when(
        F.col("status") == "merged", records + F.coalesce("rtp_records", F.lit(0))
    )
    return sides.join(names, CALL).select(
        "id_sensor", "minute", F.col("filename").alias("capture_name"), "status", packets_column.cast("long").alias("packets")
    )
