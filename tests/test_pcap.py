"""Capture reading and writing on hand-written bytes."""

from __future__ import annotations

import struct

import numpy as np
from hypothesis import given, settings, strategies as st

from callweave.functions import pcap
from callweave.functions.records import SECOND_NS, CaptureReader, read_records


def classic(records, big=False, nano=False, link=101):
    """A classic capture built by hand: header, then (sec, frac, data) records."""
    e = ">" if big else "<"
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    out = struct.pack(e + "IHHiIII", magic, 2, 4, 0, 0, 65535, link)
    for sec, frac, data in records:
        out += struct.pack(e + "IIII", sec, frac, len(data), len(data) + 4) + data
    return out


RECORDS = [(1772438400, 5, b"\x45abc"), (1772438401, 999999, b"\x45" * 40), (1772438399, 0, b"")]


def parse_all(pieces):
    """The reader and (ts_ns, orig_len, data) of every packet."""
    reader, out = CaptureReader(), []
    for piece in pieces:
        found = reader.read(piece)
        if found:
            ends = np.cumsum(found.incl_len)
            times = found.seconds * SECOND_NS + found.fraction * (1 if reader.precision == "ns" else 1000)
            out += zip(times.tolist(), found.orig_len.tolist(), (found.data[e - n : e] for e, n in zip(ends, found.incl_len)))
    return reader, out


def test_header_variants_and_times():
    for big in (False, True):
        for nano in (False, True):
            reader, packets = parse_all([classic(RECORDS, big, nano)])
            assert reader.byte_order == ("big" if big else "little")
            assert reader.precision == ("ns" if nano else "us")
            assert reader.link_type == 101 and reader.valid and reader.records == 3
            assert packets == [(s * SECOND_NS + f * (1 if nano else 1000), len(d) + 4, d) for s, f, d in RECORDS]


def test_truncated_last_record_is_left_over():
    reader, packets = parse_all([classic(RECORDS[:2])[:-10]])
    assert not reader.valid
    assert reader.leftover_bytes == 16 + 40 - 10
    assert len(packets) == reader.records == 1


def test_unknown_header_and_empty_capture():
    reader, packets = parse_all([b"\x00" * 64])
    assert packets == [] and not reader.valid and reader.byte_order is None and reader.precision is None
    reader, packets = parse_all([])
    assert packets == [] and not reader.valid
    reader, packets = parse_all([classic([])[:20]])
    assert not reader.valid and reader.leftover_bytes == 0


def test_bytes_behind_an_impossible_length_are_counted_only():
    reader, packets = parse_all([classic(RECORDS), struct.pack("<IIII", 1, 1, 2**31, 60), *[bytes(1000)] * 50])
    assert len(packets) == 3 and reader.leftover_bytes == 50_016 and len(reader.tail) == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=len(classic(RECORDS)) - 1), max_size=8))
def test_any_chunking_gives_the_same_packets(cuts):
    whole = classic(RECORDS, big=True)
    bounds = sorted(set(cuts))
    pieces = [whole[a:b] for a, b in zip([0, *bounds], [*bounds, len(whole)])]
    one, two = parse_all([whole]), parse_all(pieces)
    assert one[1] == two[1]
    assert one[0].valid and two[0].valid and two[0].size == len(whole)


PACKETS = [(0, 1_772_438_400_000_000_123, 10, b"\x45" * 7), (1, 1_772_438_400_000_000_001, 0, b""), (0, 5, 3, b"\x45\x00\x01\x02")]


def columns(packets):
    interface, ts, orig, data = zip(*packets)
    return np.array(interface), np.array(ts), np.array(orig), np.array([len(d) for d in data]), np.frombuffer(b"".join(data), np.uint8)


def read_pcapng(raw):
    """(interface, ts_ns, orig_len, data) of each packet block and the link types, read block by block."""
    packets, links, at = [], [], 0
    while at < len(raw):
        kind, total = struct.unpack_from("<II", raw, at)
        assert total % 4 == 0 and raw[at + total - 4 : at + total] == struct.pack("<I", total)
        if kind == 1:
            links.append(struct.unpack_from("<H", raw, at + 8)[0])
        elif kind == 6:
            interface, high, low, size, orig = struct.unpack_from("<IIIII", raw, at + 8)
            packets.append((interface, high << 32 | low, orig, raw[at + 28 : at + 28 + size]))
        at += total
    return packets, links


def test_pcapng_round_trip():
    raw = pcap.pcapng_header([101, 1]) + pcap.pcapng_records(*columns(PACKETS))
    assert read_pcapng(raw) == (PACKETS, [101, 1])
    assert raw[:4] == bytes.fromhex("0a0d0d0a")
    assert pcap.pcapng_records(*columns(PACKETS)) == b"".join(pcap.pcapng_records(*columns([p])) for p in PACKETS)


def test_classic_round_trip():
    reader, packets = parse_all([pcap.classic_header(101), pcap.classic_records(*columns(PACKETS)[1:])])
    assert reader.valid and reader.link_type == 101 and packets == [p[1:] for p in PACKETS]
    assert read_records(b"", 0, "<")[1:] == (0, False)
