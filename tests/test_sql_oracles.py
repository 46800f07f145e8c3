"""Queries that plain SQL can state are compared with DuckDB on the same tables."""

from __future__ import annotations

import pytest

from callweave.operators import catalog, manifest
from callweave.plans import audits, index_repair, selection

from helpers import duck, rows_of

CASES = [
    ("call_manifest", selection.call_manifest, manifest.CALL_MANIFEST_SQL),
    ("call_manifest_legacy", selection.call_manifest_legacy, manifest.CALL_MANIFEST_LEGACY_SQL),
    ("media_route_plan", selection.media_route_plan, manifest.MEDIA_ROUTE_PLAN_SQL),
    ("media_route_plan_legacy", selection.media_route_plan_legacy, manifest.MEDIA_ROUTE_PLAN_LEGACY_SQL),
    ("invalid_record_quarantine", selection.invalid_record_quarantine, manifest.INVALID_RECORD_QUARANTINE_SQL),
    ("archive_catalog", selection.archive_catalog, catalog.ARCHIVE_CATALOG_SQL),
    ("missing_archive_check", selection.missing_archive_check, catalog.MISSING_ARCHIVE_CHECK_SQL),
    ("duration_coercion_audit", audits.duration_coercion_audit, audits.DURATION_COERCION_AUDIT_SQL),
    ("call_index_integrity", audits.call_index_integrity, audits.CALL_INDEX_INTEGRITY_SQL),
    ("index_orphans", audits.index_orphans, audits.INDEX_ORPHANS_SQL),
    ("position_misses", audits.position_misses, audits.POSITION_MISSES_SQL),
    ("unclaimed_rtp_members", audits.unclaimed_rtp_members, audits.UNCLAIMED_RTP_MEMBERS_SQL),
    ("duplicate_capture_names", audits.duplicate_capture_names, audits.DUPLICATE_CAPTURE_NAMES_SQL),
    ("late_cdr_rows", audits.late_cdr_rows, audits.LATE_CDR_ROWS_SQL),
    ("sensor_minute_call_counts", audits.sensor_minute_call_counts, audits.SENSOR_MINUTE_CALL_COUNTS_SQL),
    ("archive_member_stats", audits.archive_member_stats, audits.ARCHIVE_MEMBER_STATS_SQL),
    ("cdr_sensor_check", audits.cdr_sensor_check, audits.CDR_SENSOR_CHECK_SQL),
    ("unnamed_calls", audits.unnamed_calls, audits.UNNAMED_CALLS_SQL),
    ("largest_calls_by_positions", audits.largest_calls_by_positions, audits.LARGEST_CALLS_BY_POSITIONS_SQL),
    ("archive_index_repair", index_repair.archive_index_repair, index_repair.ARCHIVE_INDEX_REPAIR_SQL),
    ("unclaimed_loose_sip", audits.unclaimed_loose_sip, audits.UNCLAIMED_LOOSE_SIP_SQL),
    ("capture_name_templates", audits.capture_name_templates, audits.CAPTURE_NAME_TEMPLATES_SQL),
]


@pytest.mark.parametrize("folder_name", ["medium", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    got = job(spark, folder)
    columns = got.columns
    expected = duck(folder).execute(sql).df()
    assert list(expected.columns) == columns
    assert rows_of(got.collect(), columns) == rows_of(expected.to_dict("records"), columns)


def test_call_tables_ingest_copies_whole_tables(spark, odd):
    from callweave.plans import ingest

    rows = {r.table_name: r for r in ingest.call_tables_ingest(spark, odd).collect()}
    con = duck(odd)
    for name in ("cdr", "cdr_next", "cdr_tar_part"):
        n = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert rows[name].schema_ok and rows[name].rows_read == rows[name].rows_written == n


def test_schema_check_and_id_range_query(spark, small):
    from callweave.plans import ingest

    cdr = spark.read.parquet(f"{small}/cdr.parquet")
    assert ingest.schema_ok(cdr, "cdr")
    assert not ingest.schema_ok(cdr.withColumn("calldate", cdr.calldate.cast("timestamp")), "cdr")
    cdr.createOrReplaceTempView("cdr")
    low, high = spark.sql(f"SELECT * FROM {ingest.id_range_query('cdr')}").first()
    assert (low, high) == duck(small).execute("SELECT min(id), max(id) FROM cdr").fetchone()
