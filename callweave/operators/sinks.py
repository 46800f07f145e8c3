"""Capture sinks: one file per published call, named by call id.

A file is written in two steps. First, tasks write its parts: stretches of
consecutive packets or members, each into a file of its own in a staging
folder, read back and compared. A long call has many parts, so no task handles
all of it. The results are stored. Then a commit step publishes each call: a
single part is renamed, several are joined in order and the whole is renamed.
Where a store has no rename, the file is written under its final name, which
such stores show only once it is complete. A failed write publishes nothing,
and the staging folder goes when the run ends.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from callweave.config import ship_package
from callweave.functions.pcap import RAW_IP, classic_header, classic_lengths, classic_records, pcapng_header, pcapng_lengths, pcapng_records
from callweave.sources.tables import store

CALL = ["cdr_id", "filename"]
# Packets that one task writes in a row.
PART_PACKETS = 65_536
COPY_BYTES = 8 << 20

_FACTS = {
    "packets": (LongType, pa.int64()), "size_bytes": (LongType, pa.int64()), "sha256": (StringType, pa.string()),
    "read_back_ok": (BooleanType, pa.bool_()), "write_s": (DoubleType, pa.float64()),
    "write_started_at": (DoubleType, pa.float64()), "write_ended_at": (DoubleType, pa.float64()), "error": (StringType, pa.string()),
}
_CALL = {"cdr_id": (LongType, pa.int64()), "filename": (StringType, pa.string())}
_PART = _CALL | {"part": (LongType, pa.int64()), "path": (StringType, pa.string())} | {k: v for k, v in _FACTS.items() if k != "error"}
_WRITE = _CALL | {"output_path": (StringType, pa.string())} | _FACTS
PART_SCHEMA, WRITE_SCHEMA = (StructType([StructField(n, t()) for n, (t, _) in fields.items()]) for fields in (_PART, _WRITE))


def _batch(rows: list[dict], fields: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(n, t) for n, (_, t) in fields.items()]))


@dataclass(frozen=True)
class CaptureFolder:
    """A folder for capture files: a path that every task can write, or a URI that Arrow's file systems know."""

    uri: str

    def open(self) -> tuple[fs.FileSystem, str]:
        """The file system and the path on it; raises ``ValueError`` if there is no way to write there."""
        try:
            if "://" in self.uri:
                return fs.FileSystem.from_uri(self.uri)
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        except (pa.ArrowException, OSError, NotImplementedError) as exc:
            raise ValueError(f"capture files cannot be written to {self.uri}: {exc}") from exc


def renames(files: fs.FileSystem) -> bool:
    """Whether the store can rename a file in one step; object stores cannot, but show a file only once it is complete."""
    return files.type_name in ("local", "hdfs") or files.type_name.startswith("py::")


def file_sha256(files: fs.FileSystem, path: str) -> str:
    digest = hashlib.sha256()
    with files.open_input_stream(path) as source:
        while piece := source.read(COPY_BYTES):
            digest.update(piece)
    return digest.hexdigest()


def _exists(files: fs.FileSystem, path: str) -> bool:
    return files.get_file_info(path).type == fs.FileType.File


def publish(files: fs.FileSystem, parts: list[dict], final: str, staging: str, rename: bool) -> str:
    """Make one file of ``parts`` (``path`` and ``sha256``) and return its SHA-256; an earlier file is replaced.

    A repeated call gives the same file.
    """
    if rename and len(parts) == 1:
        if _exists(files, parts[0]["path"]):
            files.move(parts[0]["path"], final)
        elif not _exists(files, final) or file_sha256(files, final) != parts[0]["sha256"]:
            raise OSError("the written part is gone")
        return parts[0]["sha256"]
    target = f"{staging}/{uuid.uuid4().hex}" if rename else final
    whole = hashlib.sha256()
    with files.open_output_stream(target) as out:
        for part in parts:
            with files.open_input_stream(part["path"]) as source:
                while piece := source.read(COPY_BYTES):
                    whole.update(piece)
                    out.write(piece)
    if file_sha256(files, target) != whole.hexdigest():
        files.delete_file(target)
        raise OSError("read back differs from the parts written")
    if rename:
        files.move(target, final)
    return whole.hexdigest()


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
    """Stretches of a sorted batch with equal call and part: the key, the first row and the one behind the last."""
    ids, parts = batch.column("cdr_id").to_numpy(), batch.column("part").to_numpy()
    names = batch.column("filename")
    change = (ids[1:] != ids[:-1]) | (parts[1:] != parts[:-1])
    if len(names) > 1:
        change |= ~np.array(pa.compute.equal(names[1:], names[:-1]).to_pylist(), dtype=bool)
    bounds = [0, *(np.flatnonzero(change) + 1).tolist(), len(ids)]
    for start, end in zip(bounds, bounds[1:]):
        if end > start:
            yield (int(ids[start]), names[start].as_py(), int(parts[start])), start, end


# From the first row, the one behind the last, and whether a part begins there, to the bytes of these rows and their number of packets.
Stretch = Callable[[int, int, bool], tuple[bytes, int]]


def _write_parts(folder: CaptureFolder, staging: str, encoder: Callable[[], Callable[[pa.RecordBatch], Stretch]]):
    """Writes each part to a file of its own.

    ``encoder`` makes a function that takes a batch, which mostly holds many
    short calls, as a whole and hands out the bytes of its stretches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = folder.open()
        # A folder of its own, because tasks that make many files in one folder wait for each other.
        mine = f"{root}/{staging}/{uuid.uuid4().hex}"
        files.create_dir(mine)
        encode = encoder()
        key = out = None
        rows: list[dict] = []

        def close() -> None:
            out.close()
            row["size_bytes"], row["sha256"] = out_size[0], digest.hexdigest()
            row["read_back_ok"] = file_sha256(files, row["path"]) == row["sha256"]
            row["write_ended_at"] = time.time()
            row["write_s"] = time.perf_counter() - started
            rows.append(row)

        try:
            for batch in batches:
                stretch = encode(batch)
                for k, start, end in _runs(batch):
                    begins = k != key
                    if begins:
                        if key is not None:
                            close()
                        key, digest, out_size, started = k, hashlib.sha256(), [0], time.perf_counter()
                        row = dict(zip(_PART, k)) | {"path": f"{mine}/{uuid.uuid4().hex}", "packets": 0, "write_started_at": time.time()}
                        out = files.open_output_stream(row["path"])
                    data, packets = stretch(start, end, begins)
                    out.write(data)
                    digest.update(data)
                    out_size[0] += len(data)
                    row["packets"] += packets
                if len(rows) >= 1024:
                    yield _batch(rows, _PART)
                    rows.clear()
            if key is not None:
                close()
        finally:
            if out is not None and not out.closed:
                out.close()
        if rows:
            yield _batch(rows, _PART)

    return run


def _commit(folder: CaptureFolder, staging: str):
    """Publishes each call from its parts, sorted by call and part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = folder.open()
        stored = itertools.chain.from_iterable(b.to_pylist() for b in batches)
        rows: list[dict] = []
        for (cdr_id, filename), parts in itertools.groupby(stored, lambda p: (p["cdr_id"], p["filename"])):
            parts, started = list(parts), time.perf_counter()
            row = {"cdr_id": cdr_id, "filename": filename, "packets": sum(p["packets"] for p in parts), "read_back_ok": False}
            try:
                if not all(p["read_back_ok"] for p in parts):
                    raise OSError("read back differs from what was written")
                row["sha256"] = publish(files, parts, f"{root}/{cdr_id}.pcap", f"{root}/{staging}", renames(files))
                row |= {"output_path": f"{folder.uri.rstrip('/')}/{cdr_id}.pcap", "read_back_ok": True, "size_bytes": sum(p["size_bytes"] for p in parts)}
            except OSError as exc:  # reported for this call; the others go on
                row["error"] = f"{type(exc).__name__}: {exc}"
            row["write_s"] = sum(p["write_s"] for p in parts) + time.perf_counter() - started
            row["write_started_at"], row["write_ended_at"] = min(p["write_started_at"] for p in parts), time.time()
            rows.append(row)
            if len(rows) >= 1024:
                yield _batch(rows, _WRITE)
                rows = []
        if rows:
            yield _batch(rows, _WRITE)

    return run


def _write_files(rows: DataFrame, order: str, out_dir: str, work_dir: str, encoder) -> DataFrame:
    ship_package(rows.sparkSession)
    folder = CaptureFolder(out_dir)
    files, root = folder.open()
    staging = f".parts-{uuid.uuid4().hex}"
    files.create_dir(f"{root}/{staging}")
    try:
        ordered = rows.repartition("cdr_id", "part").sortWithinPartitions(*CALL, "part", order)
        parts = store(ordered.mapInArrow(_write_parts(folder, staging, encoder), PART_SCHEMA), os.path.join(work_dir, "parts"))
        parts = parts.repartition("cdr_id").sortWithinPartitions(*CALL, "part")
        return store(parts.mapInArrow(_commit(folder, staging), WRITE_SCHEMA), os.path.join(work_dir, "files"))
    finally:
        files.delete_dir(f"{root}/{staging}")


def _packet_encoder(fmt: str):
    """Encodes packets; the row with ordinal 0 gives the link types of the file header."""

    def encode(rows: pa.RecordBatch) -> Stretch:
        is_packet = rows.column("ordinal").to_numpy() > 0
        links = list(zip(*(rows.column(c).to_pylist() for c in ("sip_link", "rtp_link"))))
        packets = rows.filter(pa.array(is_packet))
        data = packets.column("data").cast(pa.binary())
        bounds = np.frombuffer(data.buffers()[1] or bytes(4), dtype=np.int32)[data.offset : data.offset + len(data) + 1].astype(np.int64)
        held = np.frombuffer(data.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
        sizes = np.diff(bounds)
        columns = [*(packets.column(c).to_numpy() for c in ("ts_ns", "orig_len")), sizes, held]
        if not len(packets):
            records, lengths = b"", sizes
        elif fmt == "pcapng":
            records, lengths = pcapng_records(packets.column("source_rank").to_numpy(), *columns), pcapng_lengths(sizes)
        else:
            records, lengths = classic_records(*columns), classic_lengths(sizes)
        # Packets before each row, and where each packet's record ends.
        before = np.concatenate([[0], np.cumsum(is_packet)]).tolist()
        ends = np.concatenate([[0], np.cumsum(lengths)]).tolist()

        def stretch(start: int, end: int, begins: bool) -> tuple[bytes, int]:
            first, last = before[start], before[end]
            found = records[ends[first] : ends[last]]
            if not is_packet[start]:
                found = (pcapng_header(links[start]) if fmt == "pcapng" else classic_header(links[start][0])) + found
            return found, last - first

        return stretch

    return lambda: encode


def write_merged_captures(ordered_packets: DataFrame, calls: DataFrame, out_dir: str, work_dir: str, fmt: str = "pcapng") -> DataFrame:
    """Write each call's packets, in merged order, to ``<out_dir>/<cdr_id>.pcap``; one ``WRITE_SCHEMA`` row per call.

    ``calls`` (cdr_id, filename, sip_link, rtp_link) names every call to
    write, with the link types of its packets; one without any packet gets a
    capture that holds none. The classic format has one link type per file, so
    a call with two of them fails.

    ``ordered_packets``: cdr_id, filename, source_rank, ts_ns, orig_len, data,
    ordinal, with one published name per cdr_id. Tables of the run go below
    ``work_dir``.
    """
    links = [F.coalesce(F.col(a), F.col(b), F.lit(RAW_IP)).cast("long").alias(a) for a, b in (("sip_link", "rtp_link"), ("rtp_link", "sip_link"))]
    calls = calls.select(*CALL, *links)
    mixed = calls.where("sip_link <> rtp_link") if fmt == "classic" else calls.limit(0)
    if fmt == "classic":
        calls = calls.where("sip_link = rtp_link")
        ordered_packets = ordered_packets.join(mixed, CALL, "left_anti")
    zero = F.lit(0).cast("long")
    opening = calls.select("*", zero.alias("part"), zero.alias("ordinal"))
    part = F.floor((F.col("ordinal") - 1) / PART_PACKETS).alias("part")
    rows = ordered_packets.select(*CALL, part, "ordinal", F.col("source_rank").cast("long").alias("source_rank"), "ts_ns", "orig_len", "data")
    written = _write_files(rows.unionByName(opening, allowMissingColumns=True), "ordinal", out_dir, work_dir, _packet_encoder(fmt))
    failed = mixed.select(*CALL, F.lit(False).alias("read_back_ok"), F.lit("packets of several link types").alias("error"))
    return written.unionByName(failed, allowMissingColumns=True) if fmt == "classic" else written


def _member_encoder():
    """Encodes members as they are; a copy of the member before is left out."""
    last_pos = None

    def encode(rows: pa.RecordBatch) -> Stretch:
        positions, bodies = rows.column("pos").to_pylist(), rows.column("body")

        def stretch(start: int, end: int, begins: bool) -> tuple[bytes, int]:
            nonlocal last_pos
            held = []
            for k in range(start, end):
                if positions[k] != last_pos or (begins and k == start):
                    held.append(bodies[k].as_py())
                    last_pos = positions[k]
            return b"".join(held), 0

        return stretch

    return encode


def write_passthrough(members: DataFrame, out_dir: str, work_dir: str) -> DataFrame:
    """Publish capture bytes unchanged: each call's members one behind the other, in ``pos`` order.

    ``members``: cdr_id, filename, segment, pos, body, with one published name
    per cdr_id.
    """
    return _write_files(members.select(*CALL, F.col("segment").alias("part"), "pos", "body"), "pos", out_dir, work_dir, _member_encoder)
