"""Layouts of the capture files that are read and written.

Both writers turn whole columns of packets into the bytes of their records, so
any stretch of a capture can be written on its own and the stretches joined.
"""

from __future__ import annotations

import struct

import numpy as np

# First four bytes of a classic capture file and what they mean:
# little-endian microsecond, little-endian nanosecond,
# big-endian microsecond, big-endian nanosecond.
CLASSIC_MAGICS = {
    bytes.fromhex("d4c3b2a1"): ("<", "little", "us"),
    bytes.fromhex("4d3cb2a1"): ("<", "little", "ns"),
    bytes.fromhex("a1b2c3d4"): (">", "big", "us"),
    bytes.fromhex("a1b23c4d"): (">", "big", "ns"),
}

FILE_HEADER_LEN = 24
RECORD_HEADER_LEN = 16
RAW_IP = 101  # link type of packets that start with their IP header


def classic_header(link_type: int) -> bytes:
    """File header of a little-endian classic capture with nanosecond times."""
    return bytes.fromhex("4d3cb2a1") + struct.pack("<HHiIII", 2, 4, 0, 0, 262144, link_type)


def pcapng_header(link_types: list[int]) -> bytes:
    """Section header and one interface with nanosecond times per link type."""
    section = struct.pack("<IIIHHqI", 0x0A0D0D0A, 28, 0x1A2B3C4D, 1, 0, -1, 28)
    options = struct.pack("<HHB3xHH", 9, 1, 9, 0, 0)
    return section + b"".join(struct.pack("<IIHHI", 1, 32, link, 0, 0) + options + struct.pack("<I", 32) for link in link_types)


def _records(heads: np.ndarray, sizes: np.ndarray, data: np.ndarray, padding: np.ndarray, tails: np.ndarray) -> bytes:
    """Records of a head, the packet's bytes, zeros and a tail; heads and tails are rows of 32-bit numbers."""
    heads, tails = (np.ascontiguousarray(part.astype("<u4")).view(np.uint8).reshape(len(sizes), -1) for part in (heads, tails))
    lengths = heads.shape[1] + sizes + padding + tails.shape[1]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    out = np.zeros(int(lengths.sum()), dtype=np.uint8)
    out[starts[:, None] + np.arange(heads.shape[1])] = heads
    out[(ends - tails.shape[1])[:, None] + np.arange(tails.shape[1])] = tails
    # +1 where packet bytes start and -1 behind them; their running sum marks the bytes between.
    marks = np.zeros(len(out) + 1, dtype=np.int8)
    np.add.at(marks, starts + heads.shape[1], 1)
    np.add.at(marks, starts + heads.shape[1] + sizes, -1)
    out[np.cumsum(marks[:-1], dtype=np.int8) > 0] = data
    return out.tobytes()


def classic_lengths(sizes: np.ndarray) -> np.ndarray:
    """Bytes of the records of packets with these sizes."""
    return RECORD_HEADER_LEN + sizes


def classic_records(ts_ns: np.ndarray, orig_len: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> bytes:
    heads = np.column_stack([ts_ns // 1_000_000_000, ts_ns % 1_000_000_000, sizes, orig_len])
    return _records(heads, sizes, data, np.zeros_like(sizes), np.zeros((len(sizes), 0)))


def pcapng_lengths(sizes: np.ndarray) -> np.ndarray:
    """Bytes of the records of packets with these sizes, which are filled up to whole words."""
    return 32 + sizes + -sizes % 4


def pcapng_records(interface: np.ndarray, ts_ns: np.ndarray, orig_len: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> bytes:
    padding = -sizes % 4
    length = pcapng_lengths(sizes)
    heads = np.column_stack([np.full_like(sizes, 6), length, interface, ts_ns >> 32, ts_ns & 0xFFFFFFFF, sizes, orig_len])
    return _records(heads, sizes, data, padding, length[:, None])
