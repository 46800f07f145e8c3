"""The merge order against a direct two-way merge, on small made-up packet tables."""

from __future__ import annotations

import random

import pytest

from callweave.operators import merge
from callweave.operators.merge import drop_copies_of_sip, merge_order


def two_way_merge(sip, rtp):
    """Head of the input with the smaller time first, SIP first on ties."""
    i = j = 0
    out = []
    while i < len(sip) or j < len(rtp):
        if j >= len(rtp) or (i < len(sip) and sip[i] <= rtp[j]):
            out.append(("sip", i + 1))
            i += 1
        else:
            out.append(("rtp", j + 1))
            j += 1
    return out


def packets_frame(spark, calls):
    rows = []
    for cdr_id, (sip, rtp) in calls.items():
        for kind, times in (("sip", sip), ("rtp", rtp)):
            for seq, ts in enumerate(times, 1):
                rows.append((cdr_id, f"name-{cdr_id}", kind, seq, ts, 10, f"h{ts}"))
    return spark.createDataFrame(
        rows, "cdr_id bigint, filename string, kind string, seq bigint, ts_ns bigint, incl_len bigint, data_sha256 string"
    )


def test_merge_order_equals_two_way_merge(spark):
    rnd = random.Random(7)
    calls = {}
    for cdr_id in range(1, 41):
        n_sip, n_rtp = rnd.randint(0, 12), rnd.randint(0, 30)
        # Times repeat and step back on purpose, and span several seconds.
        calls[cdr_id] = (
            [rnd.choice([0, 1, 2]) * 1_000_000_000 + rnd.randint(0, 5) for _ in range(n_sip)],
            [rnd.choice([0, 1, 2]) * 1_000_000_000 + rnd.randint(0, 5) for _ in range(n_rtp)],
        )
    got = merge_order(packets_frame(spark, calls)).select("cdr_id", "ordinal", "kind", "seq").collect()
    by_call = {}
    for r in got:
        by_call.setdefault(r.cdr_id, []).append((r.ordinal, r.kind, r.seq))
    for cdr_id, (sip, rtp) in calls.items():
        expected = two_way_merge(sip, rtp)
        rows = sorted(by_call.get(cdr_id, []))
        assert [o for o, _, _ in rows] == list(range(1, len(expected) + 1))
        assert [(k, s) for _, k, s in rows] == expected


def test_drop_copies_keeps_repeats_within_one_input(spark):
    calls = {1: ([5, 5, 9], [5, 7, 7, 9])}
    kept = drop_copies_of_sip(packets_frame(spark, calls)).where("kind = 'rtp'").select("seq").collect()
    # RTP 5 and 9 equal SIP packets; both RTP 7 stay.
    assert sorted(r.seq for r in kept) == [2, 3]


@pytest.mark.parametrize("times", ["small", "one far ahead", "all equal", "apart", "rtp only"])
def test_merge_order_across_blocks(spark, monkeypatch, times):
    """Tiny blocks, so every call crosses many; no part may hold more than two of them."""
    monkeypatch.setattr(merge, "SEQ_BLOCK", 4)
    rnd = random.Random(11)

    def made_up(n, late):
        if times == "all equal":
            return [5] * n
        # Times repeat and step back.
        found = [rnd.randint(0, 12) + (100 if late and times == "apart" else 0) for _ in range(n)]
        if times == "one far ahead" and n:
            found[rnd.randrange(min(n, 6))] = 1000
        return found

    calls = {k: (made_up(0 if times == "rtp only" else rnd.randint(0, 25), False), made_up(rnd.randint(0, 60), True)) for k in range(1, 31)}
    packets = packets_frame(spark, calls)
    by_call = {}
    for r in merge.merge_order(packets).select("cdr_id", "ordinal", "kind", "seq").collect():
        by_call.setdefault(r.cdr_id, []).append((r.ordinal, r.kind, r.seq))
    for cdr_id, (sip, rtp) in calls.items():
        expected = two_way_merge(sip, rtp)
        assert sorted(by_call.get(cdr_id, [])) == [(n, k, s) for n, (k, s) in enumerate(expected, 1)]
    assert merge.in_parts(packets).groupBy("cdr_id", "_part").count().agg({"count": "max"}).first()[0] <= 8


def test_merge_order_of_some_calls(spark, monkeypatch):
    """Of the given calls alone, short and long ones; a long call that is not asked for changes nothing."""
    monkeypatch.setattr(merge, "SEQ_BLOCK", 4)
    calls = {1: ([1, 4], [2, 3]), 2: ([5], [5, 1]), 3: ([7, 2, 9], list(range(12))), 4: ([3], list(range(20)))}
    wanted = spark.createDataFrame([(1, "name-1"), (3, "name-3")], "cdr_id bigint, filename string")
    by_call = {}
    for r in merge.merge_order(packets_frame(spark, calls), wanted).select("cdr_id", "ordinal", "kind", "seq").collect():
        by_call.setdefault(r.cdr_id, []).append((r.ordinal, r.kind, r.seq))
    expected = {k: [(n, *packet) for n, packet in enumerate(two_way_merge(*calls[k]), 1)] for k in (1, 3)}
    assert {k: sorted(rows) for k, rows in by_call.items()} == expected
