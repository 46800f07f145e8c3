"""Every outcome, and the reports made from them, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from callweave.config import SPAN_WINDOW
from callweave.plans import audits, index_repair, selection, span_reports
from callweave.sources.tables import load_tables

import plain_outcomes as plain
from test_extraction import direct_packets

PUBLISHED = ("merged", "sip_only")


def rows(df, *columns):
    found = [tuple(round(v, 6) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def calls(medium):
    return plain.current(medium)


@pytest.fixture(scope="module")
def older_calls(medium):
    return plain.legacy(medium)


@pytest.fixture(scope="module", autouse=True)
def one_extraction(spark, medium):
    """The reports of a span share one extraction; each would otherwise make its own."""
    found = span_reports.span_outcomes(spark, medium, packet_hashes=True, digests=True)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(span_reports, "span_outcomes", lambda *args, **options: found)
        patch.setattr(selection, "extraction_facts", lambda *args, **options: found.plan.extraction)
        yield


def test_statuses_of_the_span_and_their_counts(spark, medium, calls):
    found = span_reports.span_outcomes(spark, medium).outcomes
    assert rows(found, "cdr_id", "filename", "status", "packets") == {(*c.key, c.status, c.packets) for c in calls}
    assert {c.status for c in calls} >= {"merged", "sip_only", "sip_failed", "rtp_failed", "merge_failed", "archive_missing"}
    counts, packets = Counter(), Counter()
    for c in calls:
        counts[c.sensor, c.minute, c.status] += 1
        packets[c.sensor, c.minute, c.status] += c.packets or 0
    assert rows(span_reports.outcome_counts_by_sensor_minute(spark, medium), "id_sensor", "minute", "status", "calls", "packets") == {(*k, n, packets[k]) for k, n in counts.items()}
    rollup = Counter()
    for c in calls:
        for level, sensor, hour in (("hour", c.sensor, c.minute.replace(minute=0)), ("sensor", c.sensor, None), ("total", None, None)):
            rollup[level, sensor, hour, c.status] += 1
    assert rows(span_reports.sensor_hour_outcome_rollup(spark, medium), "level", "id_sensor", "hour", "status", "calls") == {(*k, n) for k, n in rollup.items()}


def test_media_coverage(spark, medium, calls):
    ids = defaultdict(lambda: [set() for _ in range(4)])
    for c in calls:
        for k, counted in enumerate((True, bool(c.sip), c.rtp is not None, c.status == "merged")):
            if counted:
                ids[c.sensor][k].add(c.cdr_id)
    want = {(s, *map(len, found), *(round(len(f) / len(found[0]), 6) for f in found[1:])) for s, found in ids.items()}
    columns = ["id_sensor", "calls", "sip_found", "rtp_ok", "merged", "sip_share", "rtp_share", "merged_share"]
    assert rows(span_reports.sensor_media_coverage(spark, medium), *columns) == want


def test_merged_packets_and_gaps(spark, medium, calls):
    merged = [c for c in calls if c.status == "merged"]
    summary, gaps = set(), set()
    for c in merged:
        kinds, packets = [k for k, _, _ in c.merged], [p for _, _, p in c.merged]
        times = [p[1] for p in packets]
        summary.add((*c.key, kinds.count("sip"), kinds.count("rtp"), min(times, default=None), max(times, default=None), sum(p[2] for p in packets)))
        steps = [b - a for a, b in zip(times, times[1:])]
        gaps.add((*c.key, sum(s > 1_000_000_000 for s in steps), max([0, *steps])))
    found = span_reports.call_packet_summary(spark, medium)
    assert rows(found, "cdr_id", "filename", "sip_packets", "rtp_packets", "first_ts_ns", "last_ts_ns", "data_bytes") == summary
    assert rows(span_reports.merged_capture_gaps(spark, medium), "cdr_id", "filename", "gaps", "max_gap_ns") == gaps


def test_merged_order(spark, medium, calls):
    want = set()
    for c in calls:
        if c.media and c.sip is not None and c.rtp is not None and plain.is_valid(c.sip) and plain.is_valid(c.rtp):
            plain._merge(c, False)
            want |= {(*c.key, n, kind, seq, p[1]) for n, (kind, seq, p) in enumerate(c.merged, 1)}
            c.packets = len(c.merged) if c.status == "merged" else None
    assert rows(selection.merged_packet_order(spark, medium), "cdr_id", "filename", "ordinal", "kind", "seq", "ts_ns") == want


def test_times_that_step_back(spark, medium, calls):
    want = set()
    for c in calls:
        for kind, data in (("sip", c.sip), ("rtp", c.rtp if c.media else None)):
            times = [p[1] for p in direct_packets(data or b"")]
            back = [a - b for a, b in zip(times, times[1:]) if b < a]
            if times:
                want.add((*c.key, kind, len(times), len(back), max(back, default=0)))
    found = span_reports.packet_time_regressions(spark, medium)
    assert rows(found, "cdr_id", "filename", "kind", "packets", "regressions", "max_step_back_ns") == want


def test_media_rates_and_durations(spark, medium, calls):
    rates, spans = set(), set()
    for c in calls:
        if not c.media or c.rtp is None:
            continue
        times = [p[1] for p in direct_packets(c.rtp)]
        span = (max(times) - min(times)) / 1e9 if times else None
        spans.add((*c.key, c.duration, len(times), span if span is None else round(span, 6), span if span is None else round(span - c.duration, 6)))
        if len(times) >= 2:
            rates.add((*c.key, len(times), round(span, 6), round(len(times) / span, 6) if span else None))
    assert rows(span_reports.media_packet_rate(spark, medium), "cdr_id", "filename", "rtp_packets", "span_s", "rate") == rates
    found = span_reports.capture_duration_check(spark, medium)
    assert rows(found, "cdr_id", "filename", "connect_duration", "rtp_packets", "span_s", "diff_s") == spans


def test_largest_captures(spark, medium, calls):
    sized = [(-len(c.sip) - (len(c.rtp) if c.status == "merged" else 0), *c.key, c.status) for c in calls if c.status in PUBLISHED]
    want = {(n, i, name, status, -size) for n, (size, i, name, status) in enumerate(sorted(sized)[:100], 1)}
    assert rows(span_reports.top_captures_by_size(spark, medium), "rank", "cdr_id", "filename", "status", "bytes") == want


def test_answered_calls_without_media(spark, medium, calls):
    want = {
        (*c.key, c.duration, "no_positions" if c.status == "sip_only" else c.status)
        for c in calls if c.duration > 0 and c.status not in ("merged", "superseded")
    }
    assert rows(span_reports.sip_only_calls_report(spark, medium), "cdr_id", "filename", "connect_duration", "cause") == want


def test_identical_captures(spark, medium, calls):
    ids = defaultdict(set)
    for c in calls:
        for kind, data in (("sip", c.sip or None), ("rtp", c.rtp if c.media else None)):
            if data is not None:
                ids[kind, plain.sha256(data)].add(c.cdr_id)
    want = {(*k, len(found), tuple(sorted(found))) for k, found in ids.items() if len(found) > 1}
    assert rows(span_reports.captures_identical_bytes(spark, medium), "kind", "sha256", "n_calls", "cdr_ids") == want


def test_headers_and_pairing(spark, medium, calls):
    found = selection.capture_header_audit(spark, medium).collect()
    captures = {(*c.key, kind): data for c in calls for kind, data in (("sip", c.sip), ("rtp", c.rtp if c.media else None)) if data is not None}
    assert {(r.cdr_id, r.filename, r.kind): (r.records, r.valid) for r in found} == {k: (len(direct_packets(d)), plain.is_valid(d)) for k, d in captures.items()}
    want = set()
    for c in calls:
        if c.media:
            side = "rtp" if c.rtp is None else "sip" if c.sip is None else None
            want.add((*c.key, c.sip is not None, c.rtp is not None, side, side is None))
    assert rows(selection.capture_pairing(spark, medium), "cdr_id", "filename", "has_sip", "rtp_ok", "side_missing", "mergeable") == want


def test_packet_table_by_sensor_and_minute(spark, medium, calls, tmp_path):
    want = Counter()
    for c in calls:
        want[c.sensor, c.minute] += sum(len(direct_packets(d or b"")) for d in (c.sip, c.rtp if c.media else None))
    table = str(tmp_path / "packets")
    for _ in range(2):  # a rerun gives the same table
        found = span_reports.archive_day_partition_write(spark, medium, table=table)
        assert rows(found, "id_sensor", "minute", "packets") == {(*k, n) for k, n in want.items() if n}


def test_a_repaired_index_needs_no_repair(spark, medium):
    tables = load_tables(spark, medium)
    actions = index_repair.index_actions(tables).cache()
    assert {r.action for r in actions.select("action").distinct().collect()} >= {"keep", "remove", "add"}
    repaired = tables.with_table("cdr_tar_part", index_repair.repaired_index(actions))
    again = index_repair.index_actions(repaired)
    assert {r.action for r in again.select("action").distinct().collect()} <= {"keep", "unchecked"}
    assert again.count() == index_repair.repaired_index(actions).count()


def test_members_that_no_call_or_several_calls_claim(spark, medium):
    matched, members = defaultdict(set), {(r.archive_path, r.pos): (r.member_name, len(r.body)) for r in spark.read.parquet(f"{medium}/sip_chunks.parquet").collect()}
    for r in selection.sip_member_match(spark, medium, SPAN_WINDOW).collect():
        matched[r.archive_path, r.pos].add(r.cdr_id)
    assert rows(audits.unclaimed_sip_members(spark, medium), "archive_path", "pos", "member_name", "size_bytes") == {(*k, *v) for k, v in members.items() if k not in matched}
    want = {(*k, members[k][0], len(ids), tuple(sorted(ids))) for k, ids in matched.items() if len(ids) > 1}
    assert rows(audits.sip_member_conflicts(spark, medium), "archive_path", "pos", "member_name", "n_calls", "cdr_ids") == want


def test_time_steps_across_blocks(spark, monkeypatch):
    """Made-up times in tiny blocks: steps between the blocks count like those within, and no packet is joined to another."""
    monkeypatch.setattr(span_reports, "PACKETS_PER_BLOCK", 3)
    rnd = random.Random(3)
    times = {k: [rnd.randint(0, 9) for _ in range(k)] for k in range(1, 15)}
    packets = spark.createDataFrame([(k, n, t) for k, ts in times.items() for n, t in enumerate(ts, 1)], "id long, seq long, ts_ns long")
    for back, least in ((False, 2), (True, 0)):
        steps = span_reports.time_steps(packets, "seq", ["id"], least, back)
        want = {k: [(a - b if back else b - a) for a, b in zip(ts, ts[1:])] for k, ts in times.items()}
        assert {tuple(r) for r in steps.collect()} == {(k, len(s) + 1, sum(x > least for x in s), max([0, *s])) for k, s in want.items()}
        assert "Join" not in steps._jdf.queryExecution().executedPlan().toString()
