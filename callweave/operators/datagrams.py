"""UDP datagrams in the packets of captures, read with SQL functions on the packet bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

RAW_IP = 101  # link type of packets that start with their IP header
UDP = 17
UDP_HEADER = 8
# The longest IPv4 header, the UDP header and the fixed part of an RTP header.
RTP_HEAD_BYTES = 60 + UDP_HEADER + 12


def number_at(data: Column, start: Column | int, length: int) -> Column:
    """The big-endian unsigned number of ``length`` bytes from offset ``start`` on; NULL past the end."""
    return F.conv(F.hex(F.substring(data, F.lit(start) + 1, F.lit(length))), 16, 10).cast("long")


def _address(data: Column, start: int, port: Column) -> Column:
    return F.concat_ws(":", F.concat_ws(".", *[number_at(data, start + k, 1) for k in range(4)]), port)


def udp_datagrams(packets: DataFrame) -> DataFrame:
    """``packets`` that hold IPv4 UDP, plus ``source``, ``destination``, ``payload`` and ``payload_len``.

    ``payload`` is as long as the packet bytes kept in ``data`` allow;
    ``payload_len`` counts all bytes that were captured.
    """
    data = F.col("data")
    first = number_at(data, 0, 1)
    at = first.bitwiseAND(15) * 4
    held = packets.where(
        (F.col("link_type") == RAW_IP)
        & (F.shiftright(first, 4) == 4)
        & (number_at(data, 9, 1) == UDP)
        & (F.col("incl_len") >= at + UDP_HEADER)
    )
    return held.withColumns(
        {
            "source": _address(data, 12, number_at(data, at, 2)),
            "destination": _address(data, 16, number_at(data, at + 2, 2)),
            "payload": F.substring(data, (at + UDP_HEADER + 1).cast("int"), F.octet_length(data)),
            "payload_len": F.col("incl_len") - at - UDP_HEADER,
        }
    )
