"""The repair of the archive index on rows with nulls, repeats and ids that come twice."""

from __future__ import annotations

import datetime as dt

from callweave.plans import index_repair
from callweave.sources.tables import CallTables

ARCHIVES = [f"/spool/2026-03-02/08/{m}/RTP/rtp_2026-03-02-08-{m}.tar" for m in ("00", "01")]


def made_up_tables(spark) -> CallTables:
    """Calls, names, positions and members invented for these tests."""
    minutes = [dt.datetime(2026, 3, 2, 8, m, 30) for m in (0, 1)]
    rows = {
        "sensors": ("id_sensor int, spool_root string", [(15, "/spool")]),
        "cdr": (
            "id long, calldate timestamp_ntz, id_sensor int",
            [(1, minutes[0], 15), (2, minutes[0], 15), (3, minutes[0], None), (4, minutes[0], 15), (4, minutes[1], 15), (5, minutes[0], 15)],
        ),
        "cdr_next": (
            "cdr_ID long, fbasename string",
            [(1, "a"), (1, "a"), (2, None), (3, "a"), (4, "d[1]"), (4, "e"), (None, "a")],
        ),
        "cdr_tar_part": (
            "cdr_id long, pos long",
            [(1, 0), (1, 0), (1, 512), (1, None), (2, 0), (3, 0), (4, 4096), (5, 0), (None, 0), (9, 0)],
        ),
        "rtp_chunks": (
            "archive_path string, pos long, member_name string",
            [
                (ARCHIVES[0], 0, "a.pcap"), (ARCHIVES[0], 0, "a.pcap"), (ARCHIVES[0], 512, "b.pcap"), (ARCHIVES[0], 1024, "a.pcap"),
                (ARCHIVES[0], 1536, None), (ARCHIVES[1], 4096, "d_1_.pcap"), (ARCHIVES[1], 8192, "e.pcap"), (None, 0, "a.pcap"),
            ],
        ),
    }
    return CallTables(spark, None, {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()})


def test_nulls_repeats_and_ids_that_come_twice(spark):
    found = index_repair.index_actions(made_up_tables(spark)).collect()
    first, second = ARCHIVES
    expected = [
        (1, 0, first, "keep"), (1, 512, first, "remove"), (1, None, first, "remove"), (1, 1024, first, "add"),
        (2, 0, first, "remove"), (3, 0, None, "unchecked"), (5, 0, first, "unchecked"),
        (None, 0, None, "unchecked"), (9, 0, None, "unchecked"),
        # A call id with two records is looked for in both archives.
        (4, 4096, first, "keep"), (4, 4096, second, "keep"), (4, 8192, second, "add"),
    ]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_index_rows_and_members_meet_once(spark):
    tables = made_up_tables(spark)
    joins = [df._jdf.queryExecution().optimizedPlan().toString().count("Join ") for df in (index_repair.index_actions(tables), index_repair.checked_index(tables))]
    # The checked rows are stored, so the plan of the missing ones does not check the index again.
    assert sum(joins) <= 9
