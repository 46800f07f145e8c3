"""The archive catalog keeps only well-formed archive paths under a known sensor root."""

from __future__ import annotations

import datetime as dt

from callweave.operators.catalog import archive_catalog
from callweave.sources.tables import CallTables


def test_catalog_keeps_only_well_formed_archives(spark):
    sensors = spark.createDataFrame(
        [(1, "/spool/s1"), (2, "/spool/s1/x")], "id_sensor int, spool_root string"
    )
    rtp = "/spool/s1/2026-03-02/08/02/RTP/rtp_2026-03-02-08-02.tar"
    sip = "/spool/s1/2026-03-02/08/02/SIP/sip_2026-03-02-08-02.tar.gz"
    nested = "/spool/s1/x/2026-03-02/23/59/RTP/rtp_2026-03-02-23-59.tar"
    rejected = [
        "/spool/s1/2026-03-02/08/02/RTP/rtp_2026-03-02-08-03.tar",  # minute differs from its folder
        "/spool/s1/2026-03-02/08/02/RTP/sip_2026-03-02-08-02.tar.gz",  # kind differs from its folder
        "/spool/s1/2026-03-02/08/02/RTP/rtp_2026-03-02-08-02.tar.gz",  # RTP archives are plain tar
        "/spool/s1/2026-03-02/08/02/SIP/sip_2026-03-02-08-02.tar",  # SIP archives are gzipped
        "/spool/s1/2026-03-02/08/02/RTP/rtp_2026-03-02-08-02.tar.part",  # partial file
        "/spool/s1/2026-03-02/08/02/RTP/.rtp_2026-03-02-08-02.tar",  # hidden file
        "/spool/s1/2026-03-02/08/02/rtp/rtp_2026-03-02-08-02.tar",  # folder name is upper case
        "/spool/s1/2026-13-02/08/02/RTP/rtp_2026-13-02-08-02.tar",  # no month 13
        "/spool/s1/2026-03-02/25/02/RTP/rtp_2026-03-02-25-02.tar",  # no hour 25
        "/other/2026-03-02/08/02/RTP/rtp_2026-03-02-08-02.tar",  # root of no sensor
        "/2026-03-02/08/02/RTP/rtp_2026-03-02-08-02.tar",  # no root at all
        "/spool/s1/2026-03-02/08/02/RTP/notes.txt",
    ]
    listing = spark.createDataFrame([(p,) for p in [rtp, sip, nested, *rejected]], "path string")
    tables = CallTables(spark, None, {"sensors": sensors, "archive_listing": listing})
    got = {tuple(r) for r in archive_catalog(tables).collect()}
    assert got == {
        (rtp, 1, dt.datetime(2026, 3, 2, 8, 2), "rtp"),
        (sip, 1, dt.datetime(2026, 3, 2, 8, 2), "sip"),
        (nested, 2, dt.datetime(2026, 3, 2, 23, 59), "rtp"),
    }
