"""Records of classic captures as whole columns.

``CaptureReader`` takes the bytes of a capture piece by piece and returns the
complete records of each stretch as arrays: one walk from record to record
finds where they start, and the columns are cut from the bytes in one step.

A reader may also start in the middle of a capture. It then looks for a chain
of plausible record headers, reads on from there and keeps the bytes before
it. Whether that guess was right shows later: those bytes, put behind what the
part before left unread, must end exactly with a record.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from callweave.functions.pcap import CLASSIC_MAGICS, FILE_HEADER_LEN, RECORD_HEADER_LEN

SECOND_NS = 1_000_000_000
# Longer records are not read: from such a length on, bytes are only counted.
LONGEST_RECORD = 1 << 27
# What a chain of headers must look like to be taken for records.
PLAUSIBLE_BYTES = 262_144
PLAUSIBLE_STEP_S = 86_400
# Times from 1973 on: headers of the other byte order, read three bytes off, look like records of the first days of 1970.
PLAUSIBLE_SECONDS = 100_000_000
CHAIN_RECORDS = 8
SEARCHED_BYTES = 1 << 18


@dataclass
class Records:
    """Columns of consecutive records; ``data`` holds their packets one behind the other."""

    seconds: np.ndarray
    fraction: np.ndarray
    incl_len: np.ndarray
    orig_len: np.ndarray
    data: bytes


def read_records(data: bytes, start: int, order: str, with_data: bool = True) -> tuple[Records, int, bool]:
    """All complete records from ``start`` on, where they end, and whether a record too long to read follows."""
    length = struct.Struct(order + "I").unpack_from
    starts, at, size, too_long = [], start, len(data), False
    while at + RECORD_HEADER_LEN <= size:
        packet = length(data, at + 8)[0]
        if packet > LONGEST_RECORD:
            too_long = True
            break
        if at + RECORD_HEADER_LEN + packet > size:
            break
        starts.append(at)
        at += RECORD_HEADER_LEN + packet
    raw = np.frombuffer(data, dtype=np.uint8)
    places = np.array(starts, dtype=np.int64)[:, None] + np.arange(RECORD_HEADER_LEN)
    heads = raw[places].view(order + "u4").astype(np.int64).reshape(-1, 4)
    packets = b""
    if with_data and starts:
        kept = np.ones(at - start, dtype=bool)
        kept[places - start] = False
        packets = raw[start:at][kept].tobytes()
    return Records(*heads.T, packets), at, too_long


def find_records(data: bytes) -> tuple[int, str] | None:
    """The first offset with a chain of plausible records, and their byte order; None if there is none."""
    raw = np.frombuffer(data[:SEARCHED_BYTES], dtype=np.uint8).astype(np.int64)
    n = len(raw) - RECORD_HEADER_LEN + 1
    if n <= 0:
        return None
    for order, weights in (("<", (0, 8, 16, 24)), (">", (24, 16, 8, 0))):
        numbers = sum(raw[k : len(raw) - 3 + k] << w for k, w in enumerate(weights))
        seconds, fraction, packet, original = (numbers[k : k + n] for k in (0, 4, 8, 12))
        fits = (seconds >= PLAUSIBLE_SECONDS) & (fraction < SECOND_NS) & (packet > 0) & (packet <= PLAUSIBLE_BYTES) & (original >= packet)
        after = np.arange(n) + RECORD_HEADER_LEN + np.where(fits, packet, 0)
        inside = after < n
        after = np.where(inside, after, 0)
        linked = fits & inside & fits[after] & (np.abs(seconds[after] - seconds) <= PLAUSIBLE_STEP_S)
        chain, at = linked, after
        for _ in range(CHAIN_RECORDS - 2):
            chain = chain & linked[at]
            at = after[at]
        found = np.flatnonzero(chain)
        if len(found):
            return int(found[0]), order
    return None


class CaptureReader:
    """Reads one capture, or a later part of one (``first=False``).

    ``head`` are the bytes before the first record of a later part and
    ``tail`` those after the last complete record. ``lost`` says that a later
    part gave no place to start from.
    """

    def __init__(self, first: bool = True, with_data: bool = True) -> None:
        self.first, self.with_data = first, with_data
        self.size = self.records = 0
        self.order: str | None = None
        self.byte_order: str | None = None
        self.precision: str | None = None
        self.link_type: int | None = None
        self.head = self.tail = b""
        self.unread = 0
        self.lost = False
        self._counting = False

    @property
    def leftover_bytes(self) -> int:
        """Bytes after the last complete record, or after the file header if there is none."""
        return len(self.tail) + self.unread if self.order else max(self.size - FILE_HEADER_LEN, 0)

    @property
    def valid(self) -> bool:
        return self.order is not None and self.leftover_bytes == 0

    def read(self, piece: bytes, last: bool = False) -> Records | None:
        """The records that ``piece`` completes. Without ``last``, a later part needs a long first piece to start well."""
        self.size += len(piece)
        if self._counting:
            self.unread += len(piece)
            return None
        data = self.tail + piece if self.tail else piece
        start = 0
        if self.order is None:
            start = self._enter(data) if self.first else self._search(data, last)
            if start is None:
                return None
        records, end, too_long = read_records(data, start, self.order, self.with_data)
        self.records += len(records.seconds)
        self.tail = data[end:]
        if too_long:
            self.unread, self.tail, self._counting = len(self.tail), b"", True
        return records if len(records.seconds) else None

    def _enter(self, data: bytes) -> int | None:
        known = CLASSIC_MAGICS.get(bytes(data[:4]))
        if known:
            _, self.byte_order, self.precision = known
        if len(data) >= 4 and not known:
            self._counting, self.tail = True, b""
        elif len(data) < FILE_HEADER_LEN:
            self.tail = data
        else:
            self.order = known[0]
            self.link_type = struct.unpack_from(self.order + "I", data, 20)[0]
            return FILE_HEADER_LEN
        return None

    def _search(self, data: bytes, last: bool) -> int | None:
        found = find_records(data)
        if found:
            start, self.order = found
            self.head = data[:start]
            return start
        # A short part may hold a few records only; they are read together with its neighbours.
        if last and len(data) <= SEARCHED_BYTES:
            self.head, self.tail = data, b""
        else:
            self.lost = self._counting = True
        return None
