"""Counts of dropped copies against a plain count of the packets."""

from __future__ import annotations

import re
from collections import Counter

from callweave.config import SPAN_WINDOW
from callweave.plans import selection, span_reports


def test_drop_counts_are_those_of_the_packets(spark, small, monkeypatch):
    extracted = selection.extraction_facts(spark, small, SPAN_WINDOW, "legacy")
    monkeypatch.setattr(span_reports, "extraction_facts", lambda *args: extracted)
    rows = selection.legacy_merge_input(extracted).select("kind", "cdr_id", "filename", "ts_ns", "data_sha256").collect()
    sip = {tuple(r[1:]) for r in rows if r.kind == "sip"}
    packets = Counter((r.cdr_id, r.filename, r.kind) for r in rows)
    packets.update((r.cdr_id, r.filename, "dropped") for r in rows if r.kind == "rtp" and tuple(r[1:]) in sip)
    found = span_reports.legacy_merge_drop_counts(spark, small)
    counted = found.collect()
    assert len(counted) == selection.legacy_merge_calls(extracted).count() > 0
    for r in counted:
        call = (r.cdr_id, r.filename)
        sip_packets, rtp_packets, dropped = (packets[(*call, what)] for what in ("sip", "rtp", "dropped"))
        assert (r.sip_packets, r.rtp_packets, r.kept_rtp, r.dropped_rtp) == (sip_packets, rtp_packets, rtp_packets - dropped, dropped)
    # Only the search for copies reads packets, once for each kind.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"= packet\)", plan)) == 2
