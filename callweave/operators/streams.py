"""Capture streams: a call's archive members put together and parsed into packets.

A capture is the concatenation of its member bodies in position order, cut at
any byte. Its members are dealt into segments of consecutive ones. Every
segment is read by a task of its own, as a stream, so neither the memory of a
task nor its work grows with the length of a call.

Only the first segment starts with a record. Each later one finds its first
record by itself, and what lies between two segments is passed on: the end of
one and the beginning of the next. A small step per capture (``join_segments``)
reads these bytes in order. They must end exactly where the next segment began
to read, which proves that it read true records, and it gives every segment
the number of records before it. If a segment guessed wrong, its capture is
read again from the start in one task.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from callweave.config import ship_package
from callweave.functions.records import SECOND_NS, CaptureReader, Records, read_records
from callweave.sources.tables import store

CAPTURE = ["cdr_id", "filename", "kind"]
# Members that one task reads in a row.
SEGMENT_MEMBERS = 1024
# Bytes that are read at once, and packets and bytes that leave a task together.
READ_BYTES = 1 << 20
BATCH_ROWS = 8192
BATCH_BYTES = 8 << 20

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64(), "binary": pa.binary()}


def _schema(**fields) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in fields.items()])


def _arrow(schema: StructType) -> pa.Schema:
    return pa.schema([(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields])


_KEYS = {"rec": StringType, "cdr_id": LongType, "filename": StringType, "kind": StringType, "segment": LongType, "parts": LongType}
_FACTS = {
    "n_members": LongType, "size_bytes": LongType, "sha256": StringType, "byte_order": StringType, "precision": StringType,
    "link_type": LongType, "records": LongType, "leftover_bytes": LongType, "valid": BooleanType, "elapsed_s": DoubleType,
    "started_at": DoubleType, "ended_at": DoubleType,
}
_PACKET = {"seq": LongType, "ts_ns": LongType, "fraction": LongType, "incl_len": LongType, "orig_len": LongType, "data": BinaryType}
# Rows of kind 'part' describe a segment, rows of kind 'packet' a record.
STREAM_SCHEMA = _schema(**_KEYS, **_FACTS, head=BinaryType, tail=BinaryType, lost=BooleanType, order=StringType, **_PACKET)
# Rows of kind 'capture' describe a capture and rows of kind 'part' what its segments lack; 'packet' rows lay between segments.
JOINED_SCHEMA = _schema(**_KEYS, **_FACTS, **{k: v for k, v in _PACKET.items() if k != "fraction"}, before=LongType, scale=LongType)

CAPTURE_COLUMNS = [*CAPTURE, *_FACTS]
PACKET_COLUMNS = [*CAPTURE, "seq", "ts_ns", "incl_len", "orig_len", "link_type", "data_sha256", "data"]


def in_segments(members: DataFrame) -> DataFrame:
    """Adds ``segment`` and ``parts`` to the members of captures: which part of its capture each belongs to, and of how many.

    Segments follow the position, so only the count and the range of a
    capture's positions are needed, not their order.
    """
    spans = members.groupBy(*CAPTURE).agg(F.count("*").alias("n"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    parts = F.ceil(F.col("n") / SEGMENT_MEMBERS)
    spans = spans.where(F.col("n") > SEGMENT_MEMBERS).select(*CAPTURE, "first", parts.alias("parts"), ((F.col("last") - F.col("first") + 1) / parts).alias("width"))
    placed = members.join(spans, CAPTURE, "left")
    segment = F.least(F.floor((F.col("pos") - F.col("first")) / F.col("width")), F.col("parts") - 1)
    return placed.select(*members.columns, F.coalesce(segment, F.lit(0)).alias("segment"), F.coalesce("parts", F.lit(1)).cast("long").alias("parts"))


class _Packets:
    """Columns of packets of several captures, until they make a batch."""

    def __init__(self) -> None:
        self.keys: list[tuple] = []
        self.counts: list[int] = []
        self.columns: dict[str, list[np.ndarray]] = {"seq": [], "ts_ns": [], "fraction": [], "incl_len": [], "orig_len": []}
        self.data: list[bytes] = []
        self.rows = self.bytes = 0

    def add(self, key: tuple, reader: CaptureReader, found: Records) -> None:
        n = len(found.seconds)
        self.keys.append((*key, reader.link_type))
        self.counts.append(n)
        scale = {"us": 1000, "ns": 1, None: 0}[reader.precision]
        columns = [
            np.arange(reader.records - n + 1, reader.records + 1), found.seconds * SECOND_NS + found.fraction * scale,
            found.fraction, found.incl_len, found.orig_len,
        ]
        for column, values in zip(self.columns.values(), columns):
            column.append(values)
        self.data.append(found.data)
        self.rows += n
        self.bytes += len(found.data)

    def take(self, with_data: bool) -> pa.RecordBatch:
        which = pa.array(np.repeat(np.arange(len(self.keys)), self.counts))
        names = [*_KEYS][1:] + ["link_type"]
        schema = _arrow(STREAM_SCHEMA)
        columns = {name: pa.array(values, schema.field(name).type).take(which) for name, values in zip(names, zip(*self.keys))}
        columns |= {name: pa.array(np.concatenate(values)) for name, values in self.columns.items()}
        if with_data:
            ends = np.concatenate([[0], np.cumsum(np.concatenate(self.columns["incl_len"]))]).astype(np.int32)
            columns["data"] = pa.Array.from_buffers(pa.binary(), self.rows, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(b"".join(self.data))])
        columns["rec"] = pa.repeat("packet", self.rows)
        batch = pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(self.rows, f.type) for f in schema], schema=schema)
        self.__init__()
        return batch


def _read_segments(with_data: bool, with_digest: bool):
    """Reads members, sorted by capture, segment and position, into ``STREAM_SCHEMA`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets, facts = _Packets(), []
        key = reader = digest = last_pos = None
        waiting: list[bytes] = []
        members = held = 0
        started = (0.0, 0.0)

        def read(last: bool) -> None:
            nonlocal waiting, held
            found = reader.read(b"".join(waiting), last)
            waiting, held = [], 0
            if found:
                packets.add(key, reader, found)

        def close() -> None:
            read(True)
            alone = key[-1] == 1
            facts.append(
                dict(zip([*_KEYS][1:], key)) | {
                    "rec": "part", "n_members": members, "size_bytes": reader.size,
                    "sha256": digest.hexdigest() if with_digest and alone else None,
                    "byte_order": reader.byte_order, "precision": reader.precision, "link_type": reader.link_type,
                    "records": reader.records, "leftover_bytes": reader.leftover_bytes, "valid": reader.valid,
                    "elapsed_s": time.perf_counter() - started[0], "started_at": started[1], "ended_at": time.time(),
                    # Only segments of longer captures have neighbours that need these.
                    "head": None if alone else reader.head, "tail": None if alone else reader.tail,
                    "lost": reader.lost, "order": reader.order,
                }
            )

        def full() -> Iterator[pa.RecordBatch]:
            nonlocal facts
            if packets.rows >= BATCH_ROWS or packets.bytes >= BATCH_BYTES:
                yield packets.take(with_data)
            if len(facts) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(facts, schema=_arrow(STREAM_SCHEMA))
                facts = []

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in [*_KEYS][1:]))
            for k, pos, body in zip(keys, batch.column("pos").to_pylist(), batch.column("body")):
                if k != key:
                    if key is not None:
                        close()
                        yield from full()
                    key, reader, digest = k, CaptureReader(k[3] == 0, with_data), hashlib.sha256()
                    members, last_pos, started = 0, None, (time.perf_counter(), time.time())
                if pos == last_pos:
                    continue  # a copy of the member just read
                last_pos, body = pos, body.as_py()
                members += 1
                if with_digest and k[4] == 1:
                    digest.update(body)
                waiting.append(body)
                held += len(body)
                if held >= READ_BYTES:
                    read(False)
                    yield from full()
        if key is not None:
            close()
        if packets.rows:
            yield packets.take(with_data)
        if facts:
            yield pa.RecordBatch.from_pylist(facts, schema=_arrow(STREAM_SCHEMA))

    return run


def join_segments(parts: pa.Table) -> pa.Table:
    """``JOINED_SCHEMA`` rows of one capture from the 'part' rows of its segments; a 'broken' row if they do not fit together."""
    parts = sorted(parts.to_pylist(), key=lambda p: p["segment"])
    first = parts[0]
    key = {name: first[name] for name in (*CAPTURE, "parts")}
    order, records, between, rows = first["order"], first["records"], first["tail"], []
    unread = first["leftover_bytes"] - len(between)
    scale = {"us": 1000, "ns": 1, None: 0}[first["precision"]]
    broken = first["segment"] != 0 or (order is None and first["size_bytes"] < 24)
    if order and not broken:
        rows.append(key | {"rec": "part", "segment": 0, "before": 0, "scale": 0})
    for part in parts[1:]:
        if order is None or broken:
            break
        if unread:  # Nothing is read behind a record too long to read.
            unread += part["size_bytes"]
            continue
        found, end, too_long = read_records(between + part["head"], 0, order)
        at = 0
        for k, size in enumerate(found.incl_len.tolist()):
            values = {"seq": records + k + 1, "ts_ns": int(found.seconds[k]) * SECOND_NS + int(found.fraction[k]) * scale}
            values |= {"incl_len": size, "orig_len": int(found.orig_len[k]), "data": found.data[at : at + size]}
            rows.append(key | {"rec": "packet", "link_type": first["link_type"], "segment": part["segment"]} | values)
            at += size
        records += len(found.seconds)
        rest = (between + part["head"])[end:]
        if part["order"]:
            broken = bool(rest) or part["order"] != order
            rows.append(key | {"rec": "part", "segment": part["segment"], "before": records, "scale": scale, "link_type": first["link_type"]})
            records += part["records"]
            between, unread = part["tail"], part["leftover_bytes"] - len(part["tail"])
        else:
            broken, between = part["lost"], rest
            if too_long:
                between, unread = b"", len(rest)
    if broken:
        return pa.Table.from_pylist([key | {"rec": "broken"}], schema=_arrow(JOINED_SCHEMA))
    size = sum(p["size_bytes"] for p in parts)
    left = len(between) + unread if order else max(size - 24, 0)
    facts = {name: first[name] for name in ("byte_order", "precision", "link_type")} | {
        "n_members": sum(p["n_members"] for p in parts), "size_bytes": size, "records": records, "leftover_bytes": left,
        "valid": order is not None and left == 0, "elapsed_s": sum(p["elapsed_s"] for p in parts),
        "started_at": min(p["started_at"] for p in parts), "ended_at": max(p["ended_at"] for p in parts),
    }
    return pa.Table.from_pylist([*rows, key | {"rec": "capture"} | facts], schema=_arrow(JOINED_SCHEMA))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each capture, from members sorted by capture and position."""
    found: dict[tuple, str] = {}
    key = digest = last_pos = None
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in CAPTURE))
        for k, pos, body in zip(keys, batch.column("pos").to_pylist(), batch.column("body")):
            if k != key:
                if key is not None:
                    found[key] = digest.hexdigest()
                key, digest, last_pos = k, hashlib.sha256(), None
            if pos != last_pos:
                digest.update(body.as_py())
                last_pos = pos
    if key is not None:
        found[key] = digest.hexdigest()
    columns = [*zip(*found)] if found else [[], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*columns, found.values()], [pa.int64(), *3 * [pa.string()]])], [*CAPTURE, "sha256"])


@dataclass
class ParsedCaptures:
    captures: DataFrame  # CAPTURE_COLUMNS, one row per capture
    packets: DataFrame  # PACKET_COLUMNS, one row per complete record


def parse_captures(
    members: DataFrame, path: str, keep_data: bool | int = True, packet_hashes: bool = True, digests: bool = False
) -> ParsedCaptures:
    """Read and parse captures once, into tables below ``path``.

    ``members``: cdr_id, filename, kind, pos and body, one row per member of a
    capture (copies of a member are read once), with the columns of
    ``in_segments``. ``keep_data`` keeps all packet bytes, none, or as many of
    each packet's first bytes as it says. ``packet_hashes`` fills
    ``data_sha256`` and ``digests`` the ``sha256`` of whole captures; the
    latter takes one task per capture, since a hash cannot be taken in parts.
    """
    ship_package(members.sparkSession)
    members = members.select(*CAPTURE, "segment", "parts", "pos", "body")
    data = F.col("data") if keep_data is True else F.substring("data", 1, int(keep_data)) if keep_data else F.lit(None).cast("binary")
    packet_hash = F.sha2("data", 256) if packet_hashes else F.lit(None).cast("string")
    with_data = packet_hashes or bool(keep_data)

    def read(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.repartition(*CAPTURE, "segment").sortWithinPartitions(*CAPTURE, "segment", "pos")
        found = rows.mapInArrow(_read_segments(with_data, digests), STREAM_SCHEMA)
        return store(found.withColumns({"data_sha256": packet_hash, "data": data}), os.path.join(path, name))

    stream = read(members, "stream")
    captures = stream.where("rec = 'part' AND parts = 1").select(*CAPTURE_COLUMNS)
    packets = stream.where("rec = 'packet' AND parts = 1").select(*PACKET_COLUMNS)
    long = stream.where("rec = 'part' AND parts > 1")
    if not long.limit(1).count():
        return ParsedCaptures(captures, packets)

    parts = long.select([f.name for f in STREAM_SCHEMA.fields if f.name not in _PACKET])
    joined = parts.groupBy(*CAPTURE).applyInArrow(join_segments, JOINED_SCHEMA)
    joined = store(joined.withColumns({"data_sha256": packet_hash, "data": data}), os.path.join(path, "joined"))
    whole = joined.where("rec = 'capture'").select(*CAPTURE_COLUMNS)
    gaps = joined.where("rec = 'part'").select(*CAPTURE, "segment", "before", "scale", F.col("link_type").alias("linked"))
    inside = stream.where("rec = 'packet' AND parts > 1").join(gaps, [*CAPTURE, "segment"])
    inside = inside.withColumns(
        {"seq": F.col("seq") + F.col("before"), "ts_ns": F.col("ts_ns") + F.col("fraction") * F.col("scale"), "link_type": F.coalesce("link_type", "linked")}
    )
    packets = packets.unionByName(inside.select(*PACKET_COLUMNS)).unionByName(joined.where("rec = 'packet'").select(*PACKET_COLUMNS))
    broken = joined.where("rec = 'broken'").select(*CAPTURE)
    if broken.limit(1).count():
        again = members.join(broken, CAPTURE, "left_semi").withColumns({"segment": F.lit(0).cast("long"), "parts": F.lit(1).cast("long")})
        again = read(again, "again")
        whole = whole.unionByName(again.where("rec = 'part'").select(*CAPTURE_COLUMNS))
        packets = packets.unionByName(again.where("rec = 'packet'").select(*PACKET_COLUMNS))
    if digests:
        rows = members.where("parts > 1").repartition(*CAPTURE).sortWithinPartitions(*CAPTURE, "pos")
        hashes = store(rows.mapInArrow(_hash_members, "cdr_id long, filename string, kind string, sha256 string"), os.path.join(path, "digests"))
        whole = whole.drop("sha256").join(hashes, CAPTURE).select(*CAPTURE_COLUMNS)
    return ParsedCaptures(captures.unionByName(whole), packets)
