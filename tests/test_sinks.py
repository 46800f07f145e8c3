"""Capture files: written from many tasks, published once, and refused where they cannot be written."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
import pytest
from pyarrow import fs

from callweave.config import RunWindow
from callweave.functions import pcap
from callweave.operators import sinks

from test_extraction import direct_packets
from test_pcap import read_pcapng

CALLS = "cdr_id long, filename string, sip_link long, rtp_link long"
PACKETS = "cdr_id long, filename string, source_rank int, ts_ns long, orig_len long, data binary, ordinal long"


def made_up_packets(spark, n):
    rows = [(1, "a", k % 2, 1_000 + k, 60, bytes([k % 256]) * (k % 50), k + 1) for k in range(n)]
    return spark.createDataFrame([*rows, (2, "b", 1, 5, 3, b"xyz", 1)], PACKETS).repartition(4)


@pytest.mark.parametrize("fmt", ["pcapng", "classic"])
def test_parts_join_to_the_file_of_one_task(spark, tmp_path, monkeypatch, fmt):
    calls = spark.createDataFrame([(1, "a", 101, 101), (2, "b", None, 101), (3, "no packets", None, None)], CALLS)
    files = {}
    for size in (7, 1_000_000):
        monkeypatch.setattr(sinks, "PART_PACKETS", size)
        out = tmp_path / f"out-{size}"
        rows = sinks.write_merged_captures(made_up_packets(spark, 300), calls, str(out), str(tmp_path / f"run-{size}"), fmt).collect()
        assert {r.cdr_id: (r.packets, r.read_back_ok, r.error) for r in rows} == {1: (300, True, None), 2: (1, True, None), 3: (0, True, None)}
        files[size] = {p.name: p.read_bytes() for p in out.iterdir()}
        assert {r.cdr_id: r.sha256 for r in rows} == {k: hashlib.sha256(files[size][f"{k}.pcap"]).hexdigest() for k in (1, 2, 3)}
        assert {r.size_bytes for r in rows} == {len(data) for data in files[size].values()}
    assert files[7] == files[1_000_000]
    assert spark.read.parquet(str(tmp_path / "run-7" / "parts")).where("cdr_id = 1").count() == 43
    raw = files[7]["1.pcap"]
    times = [p[1] for p in read_pcapng(raw)[0]] if fmt == "pcapng" else [p[1] for p in direct_packets(raw)]
    assert times == [1_000 + k for k in range(300)]


def test_short_calls_are_encoded_together(tmp_path, monkeypatch):
    calls, encoded = range(1, 51), []
    rows = [{"cdr_id": c, "filename": f"n{c}", "part": 0, "ordinal": k, "sip_link": 101, "rtp_link": 101} for c in calls for k in range(c % 4 + 1)]
    for r in rows:
        if r["ordinal"]:
            r |= {"source_rank": r["ordinal"] % 2, "ts_ns": 1_000 * r["cdr_id"] + r["ordinal"], "orig_len": 60, "data": b"x" * r["cdr_id"]}
    fields = [(n, pa.int64()) for n in ("cdr_id", "part", "ordinal", "sip_link", "rtp_link", "source_rank", "ts_ns", "orig_len")]
    table = pa.Table.from_pylist(rows, schema=pa.schema([*fields, ("filename", pa.string()), ("data", pa.binary())])).combine_chunks()
    monkeypatch.setattr(sinks, "pcapng_records", lambda *columns: encoded.append(1) or pcap.pcapng_records(*columns))
    batches = [*table.slice(0, 60).to_batches(), *table.slice(60).to_batches()]
    write = sinks._write_parts(sinks.CaptureFolder(str(tmp_path)), "staging", sinks._packet_encoder("pcapng"))
    parts = [p for found in write(iter(batches)) for p in found.to_pylist()]
    assert len(encoded) == 2 and [(p["cdr_id"], p["packets"]) for p in parts] == [(c, c % 4) for c in calls]
    for p in parts:
        with open(p["path"], "rb") as file:
            assert [packet[1] for packet in read_pcapng(file.read())[0]] == [1_000 * p["cdr_id"] + k for k in range(1, p["cdr_id"] % 4 + 1)]


def test_two_link_types_fit_one_format_only(spark, tmp_path):
    calls = spark.createDataFrame([(1, "a", 101, 1), (2, "b", None, 101)], CALLS)
    for fmt in ("pcapng", "classic"):
        out = tmp_path / fmt
        rows = {r.cdr_id: r for r in sinks.write_merged_captures(made_up_packets(spark, 9), calls, str(out), str(tmp_path / f"run-{fmt}"), fmt).collect()}
        assert rows[2].read_back_ok and rows[1].read_back_ok == (fmt == "pcapng") and (rows[1].output_path is None) == (fmt == "classic")
        assert sorted(os.listdir(out)) == (["1.pcap", "2.pcap"] if fmt == "pcapng" else ["2.pcap"])
    assert read_pcapng((tmp_path / "pcapng" / "1.pcap").read_bytes())[1] == [101, 1]


def test_members_are_joined_unchanged(spark, tmp_path):
    rows = [(1, "a", s, p, f"{p};".encode()) for s, p in [(0, 1), (0, 1), (0, 2), (1, 3), (2, 4)]] + [(2, "b", 0, 0, b"")]
    members = spark.createDataFrame(rows, "cdr_id long, filename string, segment long, pos long, body binary").repartition(3)
    # A URI with a file system behind it works like a path.
    found = {r.cdr_id: r for r in sinks.write_passthrough(members, f"file://{tmp_path}/out", str(tmp_path / "run")).collect()}
    assert (tmp_path / "out" / "1.pcap").read_bytes() == b"1;2;3;4;" and found[1].sha256 == hashlib.sha256(b"1;2;3;4;").hexdigest()
    assert (tmp_path / "out" / "2.pcap").read_bytes() == b"" and found[2].size_bytes == 0


@pytest.mark.parametrize("rename", [True, False])
@pytest.mark.parametrize("count", [1, 3])
def test_publishing_again_gives_the_same_file(tmp_path, rename, count):
    files, parts = fs.LocalFileSystem(), []
    for k in range(count):
        (tmp_path / f"part{k}").write_bytes(b"%d" % k)
        parts.append({"path": str(tmp_path / f"part{k}"), "sha256": hashlib.sha256(b"%d" % k).hexdigest()})
    final = tmp_path / "1.pcap"
    final.write_bytes(b"from an earlier run")
    for _ in range(2):  # a repeated task finds its part renamed already
        digest = sinks.publish(files, parts, str(final), str(tmp_path), rename)
        assert final.read_bytes() == b"012"[:count] and digest == hashlib.sha256(b"012"[:count]).hexdigest()
    if rename and count == 1:
        final.write_bytes(b"something else")
        with pytest.raises(OSError):
            sinks.publish(files, parts, str(final), str(tmp_path), rename)
