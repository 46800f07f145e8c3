"""Whole archive files: members, damage, and captures rebuilt from them."""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
import tracemalloc

from callweave.plans import archives
from callweave.sources.archives import tar_members, unzipped

from helpers import duck


def made_up_tar(names, form=tarfile.GNU_FORMAT):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w", format=form) as tar:
        for k, name in enumerate(names):
            info = tarfile.TarInfo(name)
            info.size = 700 * k
            tar.addfile(info, io.BytesIO(bytes([k]) * info.size))
        folder = tarfile.TarInfo("folder")
        folder.type = tarfile.DIRTYPE
        tar.addfile(folder)
    return out.getvalue()


def test_members_of_whole_cut_and_damaged_archives():
    names = ["a.pcap", "../b.pcap", "long" * 60 + ".pcap", "a.pcap"]
    for form in (tarfile.GNU_FORMAT, tarfile.PAX_FORMAT, tarfile.USTAR_FORMAT):
        names[2] = "long" * 60 + ".pcap" if form != tarfile.USTAR_FORMAT else "d" * 90 + "/" + "e" * 90
        data = made_up_tar(names, form)
        found = list(tar_members([data]))
        assert found == list(tar_members(data[k : k + 333] for k in range(0, len(data), 333)))
        assert [(n.decode(), b) for _, n, b, _ in found] == [(n, bytes([k]) * 700 * k) for k, n in enumerate(names)]
        assert found[0][0] == 0 and found[1][0] == 512
        cut = list(tar_members([data[: found[3][0] + 600]]))
        assert [r[:3] for r in cut[:3]] == [r[:3] for r in found[:3]] and cut[3][3] == "cut short"
        broken = bytearray(data)
        broken[found[1][0] + 3] ^= 1
        assert [r[3] for r in tar_members([bytes(broken)])] == [None, "damaged header"]
    assert [r[3] for r in tar_members([])] == ["cut short"]


def test_gzip_as_far_as_it_goes():
    data = bytes(range(256)) * 4000
    packed = gzip.compress(data)
    whole = lambda file: b"".join(unzipped(file))
    assert whole(packed) == data and whole(packed + packed) == data + data
    assert data.startswith(whole(packed[:-200])) and whole(packed[:-200])
    assert whole(packed[:-8] + b"\0" * 8) == data
    assert whole(b"no gzip") == b""


def test_members_come_out_before_the_archive_ends():
    """The made-up archive of zeros is a thousand times larger than its file; no piece or member is."""
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        for k in range(40):
            info = tarfile.TarInfo(f"{k}.pcap")
            info.size = 1_000_000
            tar.addfile(info, io.BytesIO(bytes(info.size)))
    tracemalloc.start()
    assert sum(len(body) for _, _, body, _ in tar_members(unzipped(out.getvalue(), 1024))) == 40_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000


def test_scan_equals_the_tar_library_on_sound_archives(spark, small):
    found = {}
    for r in archives.archive_tar_scan(spark, small).collect():
        found.setdefault(r.archive_path, []).append((r.member_name, r.size_bytes, r.sha256))
    sound = 0
    for path, content in duck(small).execute("SELECT archive_path, content FROM archive_files").fetchall():
        try:
            tar = tarfile.open(fileobj=io.BytesIO(content))
            want = [(m.name, tar.extractfile(m).read()) for m in tar.getmembers() if m.isreg()]
        except (tarfile.TarError, EOFError, OSError):
            continue
        want = [(n if n.isprintable() or "\t" in n else None, len(b), hashlib.sha256(b).hexdigest()) for n, b in want]
        assert sorted(x[1:] for x in found.get(path, [])) == sorted(x[1:] for x in want)
        sound += 1
    assert sound > 0


def test_recovery_gives_one_outcome_per_name(spark, small):
    rows = archives.archive_capture_recovery(spark, small).collect()
    keys = [(r.id_sensor, r.minute, r.capture_name) for r in rows]
    assert rows and len(set(keys)) == len(keys)
    assert {r.status for r in rows} <= {"merged", "sip_only", "sip_failed", "merge_failed"}
    assert all((r.packets is None) == (r.status in ("sip_failed", "merge_failed")) for r in rows)
