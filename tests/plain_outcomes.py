"""Outcomes of a rebuild worked out in plain Python, call by call, from the tables of a data folder."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from dataclasses import dataclass, field

from test_extraction import MAGICS, direct_manifest, direct_packets, direct_rtp, direct_sip, duration, minute_path, table
from test_merge import two_way_merge

READY = ("merged", "sip_only", "sip_fallback")


def is_valid(data: bytes) -> bool:
    return len(data) >= 24 and data[:4] in MAGICS and len(data) == 24 + sum(16 + p[2] for p in direct_packets(data))


@dataclass
class Call:
    cdr_id: int
    filename: str
    sensor: int
    calldate: object
    duration: int
    media: bool
    sip: bytes | None
    rtp: bytes | None  # None unless every position is right
    status: str = ""
    before: str = ""  # status before one name per call is chosen
    packets: int | None = None
    merged: list = field(default_factory=list)  # (kind, seq, packet) in merged order

    @property
    def key(self):
        return self.cdr_id, self.filename

    @property
    def minute(self):
        return self.calldate.replace(second=0, microsecond=0).to_pydatetime()


def _merge(call: Call, drop_copies: bool) -> None:
    sip, rtp = direct_packets(call.sip), direct_packets(call.rtp)
    if drop_copies:
        seen = {(p[1], p[4]) for p in sip}
        rtp = [p for p in rtp if (p[1], p[4]) not in seen]
    order = two_way_merge([p[1] for p in sip], [p[1] for p in rtp])
    call.merged = [(kind, (sip if kind == "sip" else rtp)[n - 1][0], (sip if kind == "sip" else rtp)[n - 1]) for kind, n in order]
    call.packets = len(call.merged)


def _choose_names(calls: list[Call]) -> list[Call]:
    best = defaultdict(bytes)
    for c in calls:
        c.before = c.status
        if c.status in READY:
            best[c.cdr_id] = max(best[c.cdr_id], c.filename.encode())
    for c in calls:
        if c.status in READY and c.filename.encode() != best[c.cdr_id]:
            c.status, c.packets = "superseded", None
    return calls


def current(folder: str) -> list[Call]:
    """The rebuild of the whole span from the archives."""
    sip, rtp, listing = direct_sip(folder), direct_rtp(folder), set(table(folder, "archive_listing").path)
    indexed = set(table(folder, "cdr_tar_part").cdr_id)
    calls = []
    for r in direct_manifest(folder).itertuples():
        key, seconds = (r.id, r.fbasename), duration(r.connect_duration)
        found = sip[key]
        call = Call(*key, int(r.id_sensor), r.calldate, seconds, seconds > 0 and r.id in indexed, found[3] if found[0] else None, rtp[key][4] if key in rtp else None)
        if not r.root or any(minute_path(r.root, r.calldate, kind) not in listing for kind in ("sip", "rtp")):
            call.status = "archive_missing"
        elif not call.media:
            call.status = "sip_only" if call.sip else "sip_failed"
            call.packets = len(direct_packets(call.sip)) if call.sip else None
        elif call.rtp is None:
            call.status = "rtp_failed"
        elif call.sip is None:
            call.status = "sip_failed"
        elif not (is_valid(call.sip) and is_valid(call.rtp)):
            call.status = "merge_failed"
        else:
            call.status = "merged"
            _merge(call, False)
        calls.append(call)
    return _choose_names(calls)


def legacy(folder: str) -> list[Call]:
    """The older rebuild of the whole span, from loose SIP files."""
    rtp, loose = direct_rtp(folder, any_duration=True), table(folder, "loose_sip")
    loose = dict(zip(loose.file_name, loose.content))
    calls = []
    for r in direct_manifest(folder).itertuples():
        key = (r.id, r.fbasename)
        if key not in rtp:
            continue
        sip = None if "/" in r.fbasename else loose.get(r.fbasename + ".pcap")
        call = Call(*key, int(r.id_sensor), r.calldate, duration(r.connect_duration), True, sip, rtp[key][4])
        if call.rtp is None:
            call.status = "rtp_failed" if sip is None else "sip_fallback"
            call.packets = None if sip is None else len(direct_packets(sip))
        elif sip is None:
            call.status = "sip_failed"
        elif is_valid(sip) and is_valid(call.rtp):
            call.status = "merged"
            _merge(call, True)
        else:
            call.status = "merge_failed"
        calls.append(call)
    return _choose_names(calls)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
