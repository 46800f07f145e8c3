"""SIP and RTP extraction and packet parsing against a direct Python version.

The direct version walks the member tables with plain Python: glob
matching with ``fnmatchcase``, concatenation in position order and a
simple record loop over the whole capture.
"""

from __future__ import annotations

import fnmatch
import hashlib
import os
import struct

import pandas as pd
import pytest

from callweave.config import SPAN_WINDOW
from callweave.plans import selection

MAGICS = {
    bytes.fromhex("d4c3b2a1"): ("<", 1000), bytes.fromhex("4d3cb2a1"): ("<", 1),
    bytes.fromhex("a1b2c3d4"): (">", 1000), bytes.fromhex("a1b23c4d"): (">", 1),
}


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def minute_path(root, ts, kind):
    d = ts.strftime("%Y-%m-%d/%H/%M")
    s = ts.strftime("%Y-%m-%d-%H-%M")
    return f"{root}/{d}/RTP/rtp_{s}.tar" if kind == "rtp" else f"{root}/{d}/SIP/sip_{s}.tar.gz"


def direct_manifest(folder):
    cdr = table(folder, "cdr")
    cdr = cdr[(cdr.calldate >= SPAN_WINDOW.start) & (cdr.calldate < SPAN_WINDOW.end) & cdr.id_sensor.notna()]
    names = table(folder, "cdr_next").drop_duplicates()
    m = cdr.merge(names, left_on="id", right_on="cdr_ID")[["id", "fbasename", "calldate", "id_sensor", "connect_duration"]]
    roots = dict(zip(table(folder, "sensors").id_sensor, table(folder, "sensors").spool_root))
    m["root"] = m.id_sensor.map(lambda s: roots.get(int(s)))
    return m


def duration(text):
    if text is None or not isinstance(text, str):
        return 0
    body = text[1:] if text.startswith("+") else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        return 0
    v = int(body)
    return v if v <= 4294967295 else 0


def direct_sip(folder):
    m = direct_manifest(folder)
    chunks = table(folder, "sip_chunks")
    by_archive = {k: g.sort_values("pos") for k, g in chunks.groupby("archive_path")}
    out = {}
    for r in m.itertuples():
        stem = r.fbasename.replace("[", "_").replace("]", "_")
        if stem.startswith("-"):
            stem = "*" + stem[1:]
        pattern = stem + ".pcap*"
        path = minute_path(r.root, r.calldate, "sip") if r.root else None
        g = by_archive.get(path)
        bodies = [] if g is None else [b for n, b in zip(g.member_name, g.body) if fnmatch.fnmatchcase(n, pattern)]
        blob = b"".join(bodies)
        out[(r.id, r.fbasename)] = (len(bodies), len(blob) if bodies else None, hashlib.sha256(blob).hexdigest() if bodies else None, blob)
    return out


def direct_rtp(folder, any_duration=False):
    m = direct_manifest(folder)
    parts = table(folder, "cdr_tar_part")
    pos = parts.groupby("cdr_id").pos.apply(lambda s: sorted(set(s))).to_dict()
    chunks = table(folder, "rtp_chunks")
    members = {(a, p): (n, b) for a, p, n, b in zip(chunks.archive_path, chunks.pos, chunks.member_name, chunks.body)}
    listing = set(table(folder, "archive_listing").path)
    out = {}
    for r in m.itertuples():
        if r.id not in pos or not (any_duration or duration(r.connect_duration) > 0):
            continue
        path = minute_path(r.root, r.calldate, "rtp") if r.root else None
        ok = path in listing
        bodies = []
        for p in pos[r.id]:
            hit = members.get((path, p))
            names = {r.fbasename + ".pcap", r.fbasename.replace("[", "_").replace("]", "_") + ".pcap"}
            if hit is None or hit[0] not in names:
                ok = False
            else:
                bodies.append(hit[1])
        blob = b"".join(bodies)
        out[(r.id, r.fbasename)] = ("ok", len(bodies), len(blob), hashlib.sha256(blob).hexdigest(), blob) if ok else ("rtp_failed", None, None, None, None)
    return out


def direct_packets(blob):
    if len(blob) < 24 or blob[:4] not in MAGICS:
        return []
    e, scale = MAGICS[blob[:4]]
    off, seq, out = 24, 0, []
    while off + 16 <= len(blob):
        sec, frac, incl, orig = struct.unpack_from(e + "IIII", blob, off)
        if off + 16 + incl > len(blob):
            break
        seq += 1
        out.append((seq, sec * 1_000_000_000 + frac * scale, incl, orig, hashlib.sha256(blob[off + 16 : off + 16 + incl]).hexdigest()))
        off += 16 + incl
    return out


@pytest.fixture(scope="module")
def expected(medium):
    return direct_sip(medium), direct_rtp(medium)


def test_sip_capture_extract(spark, medium, expected):
    sip, _ = expected
    got = {(r.cdr_id, r.filename): (r.n_members, r.size_bytes, r.sha256) for r in selection.sip_capture_extract(spark, medium, SPAN_WINDOW).collect()}
    assert got == {k: v[:3] for k, v in sip.items()}


def test_rtp_capture_extract(spark, medium, expected):
    _, rtp = expected
    got = {
        (r.cdr_id, r.filename): (r.status, r.n_members, r.size_bytes, r.sha256)
        for r in selection.rtp_capture_extract(spark, medium, SPAN_WINDOW).collect()
    }
    assert got == {k: v[:4] for k, v in rtp.items()}


def test_capture_packets(spark, medium, expected):
    sip, rtp = expected
    want = set()
    for key, v in sip.items():
        if v[0]:
            want |= {(key[0], key[1], "sip", *p) for p in direct_packets(v[3])}
    for key, v in rtp.items():
        if v[0] == "ok":
            want |= {(key[0], key[1], "rtp", *p) for p in direct_packets(v[4])}
    got = selection.capture_packets(spark, medium, SPAN_WINDOW).select(
        "cdr_id", "filename", "kind", "seq", "ts_ns", "incl_len", "orig_len", "data_sha256"
    ).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
