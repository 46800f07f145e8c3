"""Rebuild runs: outcomes, written files, reruns and the resumable backfill."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import pathlib
import tempfile

import pytest

from callweave.config import SPAN_WINDOW, RunWindow
from callweave.sources.tables import load_tables
from callweave.operators.manifest import build_manifest


def sha_of(path):
    with open(path, "rb") as fh:
        return hashlib.sha256(fh.read()).hexdigest()


def test_member_scans_read_only_the_archives_of_the_window(spark, small):
    window = RunWindow(dt.datetime(2026, 3, 2, 8, 2), dt.datetime(2026, 3, 2, 8, 3), (15,))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # plans are printed in full
    for name in ("rtp_chunks", "sip_chunks"):
        members = load_tables(spark, small).within(window).table(name)
        paths = {r.archive_path for r in members.select("archive_path").distinct().collect()}
        assert all("/2026-03-02/08/02/" in p for p in paths)
        plan = members._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(archive_path" in plan and "LessThan(archive_path" in plan


def test_routes_without_gathering_positions(spark, small):
    for profile in ("current", "legacy"):
        whole, lean = (build_manifest(load_tables(spark, small), SPAN_WINDOW, profile, position_text=text) for text in (True, False))
        columns = ["cdr_id", "filename", "connect_duration", "has_rtp"]
        assert sorted(whole.select(*columns).collect()) == sorted(lean.select(*columns).collect())
        assert "collect_list" not in lean._jdf.queryExecution().toString()
