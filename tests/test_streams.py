"""Captures read in segments against a plain record loop over the whole capture."""

from __future__ import annotations

import hashlib
import random
import struct

import pytest

from callweave.operators import streams

from test_extraction import direct_packets
from test_pcap import classic

KEY = "cdr_id long, filename string, kind string"


def made_up_captures():
    """Captures made up for the test, by number; many hold what is easily taken for a record."""
    rnd = random.Random(4)

    def records(n, longest=120, start=1_772_438_400):
        return [(start + k // 20, rnd.randrange(1_000_000), rnd.randbytes(rnd.randrange(longest))) for k in range(n)]

    inner = classic(records(40, 30))  # a capture inside the packets of another one
    own = {
        1: classic(records(400)), 2: classic(records(400), big=True), 3: classic(records(300), nano=True),
        4: classic(records(300))[:-7], 5: classic([(r[0], r[1], inner) for r in records(12)]),
        6: classic([(r[0], r[1], bytes(150)) for r in records(200)]), 7: classic(records(5, 3000)), 8: classic([]),
        9: b"no capture at all " * 90, 10: classic(records(100))[:20], 11: b"", 12: classic(records(300, start=5)),
        13: classic([(rnd.choice([1_772_438_400, 4_000_000_000]), 1, b"abc") for _ in range(300)]),
        14: classic(records(200)) + struct.pack("<IIII", 1_772_438_500, 0, 3_000_000_000, 60) + rnd.randbytes(9000),
        15: classic([(1_772_438_400, 0, rnd.randbytes(20_000)), *records(50)]),
    }
    return own


def members(spark, captures, size):
    """The captures cut into members of ``size`` bytes or, for 0, anywhere; positions have gaps and one member repeats."""
    rnd, rows = random.Random(8), []
    for number, data in captures.items():
        at, pos = 0, 7 * number
        while at < len(data) or (not data and pos == 7 * number):
            step = size or rnd.choice([0, 1, 3, 40, 200, 900])
            rows.append((number, f"c{number}", "rtp", pos, data[at : at + step]))
            at, pos = at + step, pos + rnd.randrange(1, 2000)
            if not data:
                break
        rows.append(rows[-1])
    rnd.shuffle(rows)
    return spark.createDataFrame(rows, KEY + ", pos long, body binary").repartition(3)


@pytest.mark.parametrize("size, per_segment", [(0, 25), (100, 10), (1, 2000), (64, 1), (500, 1_000_000)])
def test_segments_give_the_packets_of_the_whole_capture(spark, tmp_path, monkeypatch, size, per_segment):
    monkeypatch.setattr(streams, "SEGMENT_MEMBERS", per_segment)
    captures = made_up_captures() if size != 1 else {k: v for k, v in made_up_captures().items() if k in (1, 4, 10)}
    placed = streams.in_segments(members(spark, captures, size))
    if per_segment < 100:
        assert placed.where("cdr_id = 1").select("segment").distinct().count() > 5
    parsed = streams.parse_captures(placed, str(tmp_path), digests=True)
    found = {number: [] for number in captures}
    for r in parsed.packets.collect():
        found[r.cdr_id].append((r.seq, r.ts_ns, r.incl_len, r.orig_len, r.data_sha256))
        assert hashlib.sha256(r.data).hexdigest() == r.data_sha256 and r.link_type == 101
    for number, data in captures.items():
        assert sorted(found[number]) == direct_packets(data), number
    for r in parsed.captures.collect():
        data = captures[r.cdr_id]
        packets = direct_packets(data)
        known = data[:4] in (classic([])[:4], classic([], True)[:4], classic([], nano=True)[:4])
        left = max(len(data) - 24, 0) - sum(16 + p[2] for p in packets)
        assert (r.size_bytes, r.sha256, r.records, r.leftover_bytes) == (len(data), hashlib.sha256(data).hexdigest(), len(packets), left), r
        assert r.valid == (known and len(data) >= 24 and left == 0)
        assert (r.byte_order, r.precision) == ((None, None) if not known else ("big" if r.cdr_id == 2 else "little", "ns" if r.cdr_id == 3 else "us"))
    assert parsed.captures.count() == len(captures)


def test_only_wrong_guesses_are_read_again(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "SEGMENT_MEMBERS", 40)
    captures = made_up_captures()
    streams.parse_captures(streams.in_segments(members(spark, captures, 100)), str(tmp_path))
    joined = spark.read.parquet(str(tmp_path / "joined"))
    again = {r.cdr_id for r in joined.where("rec = 'broken'").collect()}
    assert {1, 2, 3, 4}.isdisjoint(again) and {r.cdr_id for r in joined.collect()} >= {1, 2, 3, 4}
