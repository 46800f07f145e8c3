"""Members of whole capture archives: plain tar files (RTP) and gzipped ones (SIP).

An archive is one row with the file's bytes. It is read once, from its start
to where its data end or stop making sense, so that the members before a
damaged place are saved. Each member comes out as soon as it ends; besides the
file itself, a task holds one member and not the uncompressed archive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from callweave.config import ship_package

BLOCK = 512
MEMBER_SCHEMA = "archive_path string, pos bigint, member_name string, body binary, fault string"
_FIELDS = ["archive_path", "pos", "member_name", "body", "fault"]
_BATCH_BYTES = 16_000_000


# A member beyond this size fits no row; its size is taken for damage.
LARGEST_MEMBER = 2**31 - 1


def unzipped(data: bytes, step: int = 1 << 16) -> Iterator[bytes]:
    """The content of a gzip file, piece by piece, as far as it can be decompressed."""
    while data:
        stream, at = zlib.decompressobj(31), 0
        while at < len(data) and not stream.eof:
            before = stream.copy()
            try:
                yield stream.decompress(data[at : at + step])
            except zlib.error:
                # What the faulty piece holds before its fault comes out byte by byte.
                for k in range(at, min(at + step, len(data))):
                    try:
                        yield before.decompress(data[k : k + 1])
                    except zlib.error:
                        break
                return
            at += step
        data = stream.unused_data


class _Pieces:
    """Bytes that come in pieces, taken in lengths of one's own."""

    def __init__(self, pieces: Iterable[bytes]) -> None:
        self.pieces, self.held, self.at = iter(pieces), b"", 0

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, or as many as there are."""
        parts, missing = [self.held[self.at : self.at + size]], size - (len(self.held) - self.at)
        self.at += size
        while missing > 0 and (piece := next(self.pieces, None)) is not None:
            parts.append(piece[:missing])
            self.held, self.at = piece, missing
            missing -= len(piece)
        return b"".join(parts)


def _number(field: bytes) -> int:
    if field[0] & 0x80:  # large numbers are binary
        return int.from_bytes(field, "big") & ((1 << 8 * len(field) - 1) - 1)
    return int(field.strip(b" \0") or b"0", 8)


def _header_fault(header: bytes) -> str | None:
    """Why a header ends the archive, '' if it does so properly, or None."""
    if len(header) < BLOCK:
        return "cut short"
    if not any(header):
        return ""
    try:
        fits = sum(header) - sum(header[148:156]) + 8 * 32 == _number(header[148:156]) and _number(header[124:136]) >= 0
    except ValueError:
        fits = False
    return None if fits else "damaged header"


def _extended_path(records: bytes) -> bytes | None:
    """The path among 'length key=value' records."""
    while records:
        length = int(records.split(b" ", 1)[0])
        key, _, value = records[:length].split(b" ", 1)[1].partition(b"=")
        if key == b"path":
            return value[:-1]
        records = records[length:]
    return None


def tar_members(pieces: Iterable[bytes]) -> Iterator[tuple[int | None, bytes, bytes, str | None]]:
    """Position, name and body of each regular member; then, if the archive is damaged, a row with the fault."""
    archive, at, start, long_name = _Pieces(pieces), 0, None, None
    while True:
        header, body = archive.take(BLOCK), b""
        fault = _header_fault(header)
        if fault is None:
            size = _number(header[124:136])
            if size > LARGEST_MEMBER:
                fault = "damaged header"
            else:
                body = archive.take(size)
                fault = None if len(body) == size else "cut short"
        if fault is not None:
            if fault:
                yield None, b"", b"", fault
            return
        archive.take(-size % BLOCK)
        start, kind = at if start is None else start, header[156:157]
        at += BLOCK + -(-size // BLOCK) * BLOCK
        if kind == b"L":
            long_name = body.rstrip(b"\0")
        elif kind == b"x":
            try:
                long_name = _extended_path(body) or long_name
            except (ValueError, IndexError):
                pass  # the short name stands
        elif kind != b"K":
            name, prefix = header[:100].split(b"\0", 1)[0], header[345:500].split(b"\0", 1)[0]
            if header[257:263] == b"ustar\0" and prefix:
                name = prefix + b"/" + name
            name = name if long_name is None else long_name
            if kind in b"0\x007" and not name.endswith(b"/"):
                yield start, name, body, None
            start = long_name = None


def _text(name: bytes) -> str | None:
    try:
        return name.decode()
    except UnicodeDecodeError:
        return None


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("archive_path", pa.string()), ("pos", pa.int64()), ("member_name", pa.string()), ("body", pa.binary()), ("fault", pa.string())])
    rows, held = [], 0
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = content.as_py() or b""
            for pos, name, body, fault in tar_members(unzipped(data) if path.endswith(".tar.gz") else [data]):
                rows.append((path, pos, _text(name) if fault is None else None, body, fault))
                held += len(body)
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist([dict(zip(_FIELDS, r)) for r in rows], schema)
                    rows, held = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(_FIELDS, r)) for r in rows], schema)


def archive_members(files: DataFrame) -> DataFrame:
    """Every regular member of the archives in ``files`` (archive_path, content).

    Columns: archive_path, pos (of the member's first header in the plain
    archive), member_name (null if it is no valid UTF-8), body and fault. A
    damaged, cut or empty archive has one row more, with only its fault.
    Files with other endings than .tar and .tar.gz are left out.
    """
    ship_package(files.sparkSession)
    path = F.col("archive_path")
    return files.where(path.endswith(".tar") | path.endswith(".tar.gz")).select("archive_path", "content").mapInArrow(_scan, MEMBER_SCHEMA)
