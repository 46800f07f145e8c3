"""Repair of the RTP archive index by the archives' own member names.

One wrong position makes a call's media unusable, and a missing one cuts it
short. The members themselves say whose they are, so the index can be checked
and completed without the program that wrote it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callweave.config import fresh_run_dir
from callweave.functions.columns import rtp_member_name
from callweave.plans.audits import RTP_ARCHIVE_SQL, call_rtp_archives
from callweave.sources.tables import CallTables, load_tables, store

MEMBER = ["archive_path", "pos"]


def call_member_names(tables: CallTables) -> DataFrame:
    """``cdr_id`` and ``member_name``: the names that a call's members can have, one row or more per capture name."""
    forms = [rtp_member_name(name) for name in (F.col("fbasename"), F.translate("fbasename", "[]", "__"))]
    return tables.cdr_next.select(F.col("cdr_ID").alias("cdr_id"), F.explode(F.array_distinct(F.array(*forms))).alias("member_name"))


def checked_index(tables: CallTables) -> DataFrame:
    """``cdr_id``, ``pos``, ``archive_path`` and ``action`` ('keep', 'remove' or 'unchecked') of every index row."""
    held = tables.rtp_chunks.select("archive_path").distinct().withColumn("held", F.lit(True))
    names = call_member_names(tables).groupBy("cdr_id").agg(F.collect_set("member_name").alias("names"))
    calls = call_rtp_archives(tables).join(held, "archive_path", "left").join(names, "cdr_id", "left")
    # The names of a call travel with its positions, so a position and its member meet once.
    index = tables.cdr_tar_part.select("cdr_id", "pos").join(calls, "cdr_id", "left")
    met = index.join(tables.rtp_chunks.select(*MEMBER, "member_name"), MEMBER, "left")
    same_row = Window.partitionBy("cdr_id", "pos")
    fits = F.max(F.array_contains("names", F.col("member_name"))).over(same_row)
    known = F.max(F.col("held") & F.col("names").isNotNull()).over(same_row)
    action = F.when(fits, "keep").when(known, "remove").otherwise("unchecked")
    return met.select("cdr_id", "pos", "archive_path", action.alias("action")).distinct()


def index_actions(tables: CallTables, run_dir: str | None = None) -> DataFrame:
    """``cdr_id``, ``pos``, ``archive_path`` and ``action`` of every index row and every row the index lacks.

    'keep': a member of the call starts there; 'remove': none does; 'add': a
    member of exactly one call that no kept row points to; 'unchecked': the
    call, its sensor, its name or its whole archive is unknown. The checked
    rows are needed twice and stored in ``run_dir``, or in a new folder.
    """
    run_dir = run_dir or fresh_run_dir(tables.spark, "index-repair")
    checked = store(checked_index(tables), os.path.join(run_dir, "checked"))

    # Members that the index knows leave first; what remains is small unless the index is.
    members = tables.rtp_chunks.select(*MEMBER, "member_name")
    loose = members.join(checked.where("action = 'keep'"), MEMBER, "left_anti")
    wanted = call_member_names(tables).join(call_rtp_archives(tables), "cdr_id")
    owners = wanted.groupBy("archive_path", "member_name").agg(F.min("cdr_id").alias("cdr_id"), F.max("cdr_id").alias("last"))
    added = loose.join(owners.where("cdr_id = last"), ["archive_path", "member_name"])
    return checked.unionByName(added.select("cdr_id", "pos", "archive_path", F.lit("add").alias("action")).distinct())


def repaired_index(actions: DataFrame) -> DataFrame:
    """The index after the repair, in the form of ``cdr_tar_part``."""
    return actions.where("action <> 'remove'").select("cdr_id", "pos").distinct()


def archive_index_repair(spark: SparkSession, folder: str) -> DataFrame:
    """What the repair of the archive index does to each row; the repaired index is written to the run's ``cdr_tar_part.parquet``."""
    run_dir = fresh_run_dir(spark, "index-repair")
    actions = store(index_actions(load_tables(spark, folder), run_dir), os.path.join(run_dir, "actions"))
    store(repaired_index(actions), os.path.join(run_dir, "cdr_tar_part.parquet"))
    return actions


# Reference SQL (DuckDB) of the repair's actions.
ARCHIVE_INDEX_REPAIR_SQL = f"""
WITH calls AS (
  SELECT DISTINCT c.id AS cdr_id, {RTP_ARCHIVE_SQL} AS archive_path FROM cdr c JOIN sensors s ON s.id_sensor = c.id_sensor),
named AS (SELECT DISTINCT c.cdr_id, c.archive_path, n.fbasename FROM calls c JOIN cdr_next n ON n.cdr_ID = c.cdr_id),
fits AS (
  SELECT DISTINCT n.cdr_id, r.archive_path, r.pos FROM named n JOIN rtp_chunks r ON r.archive_path = n.archive_path
    AND r.member_name IN (n.fbasename || '.pcap', translate(n.fbasename, '[]', '__') || '.pcap')),
known AS (SELECT DISTINCT cdr_id FROM named WHERE archive_path IN (SELECT archive_path FROM rtp_chunks)),
checked AS (
  SELECT p.cdr_id, p.pos, c.archive_path,
         CASE WHEN p.cdr_id NOT IN (SELECT cdr_id FROM known) THEN 'unchecked'
              WHEN EXISTS (SELECT 1 FROM fits f WHERE f.cdr_id = p.cdr_id AND f.pos = p.pos) THEN 'keep' ELSE 'remove' END AS action
  FROM (SELECT DISTINCT cdr_id, pos FROM cdr_tar_part) p LEFT JOIN calls c ON c.cdr_id = p.cdr_id)
SELECT * FROM checked
UNION ALL
SELECT min(cdr_id), pos, archive_path, 'add' FROM fits f
WHERE NOT EXISTS (SELECT 1 FROM checked k WHERE k.action = 'keep' AND k.archive_path = f.archive_path AND k.pos = f.pos)
GROUP BY pos, archive_path HAVING count(DISTINCT cdr_id) = 1
"""
