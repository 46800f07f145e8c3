"""Call selection: the manifest of calls to rebuild.

The manifest lists the calls that a sensor set saw in a half-open window,
with their capture name, coerced connected seconds and their RTP archive
positions.  It is one declarative plan:

* the call filter (sensor and time) reaches the Parquet scan of ``cdr``;
* name and position rows are semi-joined to the selected call ids before
  anything else, so only the rows of selected calls are shuffled;
* positions are pre-aggregated per call (map-side partial aggregation)
  *before* the join with names, so a call with many positions is never
  multiplied by its name rows;
* identical name rows repeat each position once more, as the original
  three-way join did, by repeating the pre-aggregated array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callweave.config import RunWindow
from callweave.functions.columns import coerce_duration, minute_of
from callweave.sources.tables import CallTables


def select_calls(tables: CallTables, window: RunWindow) -> DataFrame:
    """``cdr`` rows of the window's sensors with ``start <= calldate < end``."""
    window.validate()
    cdr = tables.cdr
    cond = (F.col("calldate") >= F.lit(window.start).cast("timestamp_ntz")) & (
        F.col("calldate") < F.lit(window.end).cast("timestamp_ntz")
    )
    if window.sensors is None:
        cond = cond & F.col("id_sensor").isNotNull()
    else:
        cond = cond & F.col("id_sensor").isin(list(window.sensors))
    return cdr.where(cond).select(
        F.col("id").alias("cdr_id"), "calldate", "id_sensor", F.col("connect_duration").alias("raw_duration")
    )


def call_positions(tables: CallTables, call_ids: DataFrame) -> DataFrame:
    """Sorted positions per selected call, repeats kept: ``cdr_id, positions``."""
    parts = tables.cdr_tar_part.select("cdr_id", "pos").join(call_ids, "cdr_id", "left_semi")
    return parts.groupBy("cdr_id").agg(F.sort_array(F.collect_list("pos")).alias("positions"))


def call_names(tables: CallTables, call_ids: DataFrame) -> DataFrame:
    """Distinct names per selected call with the number of identical name rows."""
    names = tables.cdr_next.select(F.col("cdr_ID").alias("cdr_id"), F.col("fbasename").alias("filename"))
    names = names.join(call_ids, "cdr_id", "left_semi")
    return names.groupBy("cdr_id", "filename").agg(F.count(F.lit(1)).alias("name_rows"))


def build_manifest(
    tables: CallTables, window: RunWindow, profile: str = "current", position_text: bool = True
) -> DataFrame:
    """Full manifest with the columns the rebuild needs downstream.

    Columns: cdr_id, filename, connect_duration, tar_positions, has_rtp,
    calldate, id_sensor, minute.  ``position_text=False`` leaves out
    ``tar_positions``: the positions of a call are then never gathered in one
    row, only whether there are any.
    ``profile='legacy'`` drops calls without positions and routes on the
    position text alone.
    """
    if profile not in ("current", "legacy"):
        raise ValueError(f"unknown profile {profile!r}")
    calls = select_calls(tables, window)
    ids = calls.select("cdr_id")
    names = call_names(tables, ids)
    if position_text:
        positions = call_positions(tables, ids)
    else:
        indexed = tables.cdr_tar_part.where("pos IS NOT NULL").select("cdr_id").join(ids, "cdr_id", "left_semi")
        positions = indexed.distinct().withColumn("positions", F.lit(True))
    how = "left" if profile == "current" else "inner"
    rows = calls.join(names, "cdr_id", "inner").join(positions, "cdr_id", how)
    duration = coerce_duration("raw_duration")
    has_rtp = F.col("positions").isNotNull()
    if profile == "current":
        has_rtp = (duration > 0) & has_rtp
    columns = [
        "cdr_id",
        "filename",
        duration.alias("connect_duration"),
        "calldate",
        "id_sensor",
        minute_of("calldate").alias("minute"),
        has_rtp.alias("has_rtp"),
    ]
    if position_text:
        repeated = F.when(F.col("name_rows") == 1, F.col("positions")).otherwise(
            F.sort_array(F.flatten(F.array_repeat(F.col("positions"), F.col("name_rows").cast("int"))))
        )
        columns.append(F.array_join(F.transform(repeated, lambda p: p.cast("string")), ",").alias("tar_positions"))
    return rows.select(*columns)


def call_manifest(tables: CallTables, window: RunWindow) -> DataFrame:
    """The calls to rebuild: cdr_id, filename, connect_duration, tar_positions, has_rtp."""
    m = build_manifest(tables, window, "current")
    return m.select("cdr_id", "filename", "connect_duration", "tar_positions", "has_rtp")


def call_manifest_legacy(tables: CallTables, window: RunWindow) -> DataFrame:
    """Older manifest: only calls with positions, no duration."""
    m = build_manifest(tables, window, "legacy")
    return m.select("cdr_id", "filename", "tar_positions", "has_rtp")


def media_route_plan(tables: CallTables, window: RunWindow) -> DataFrame:
    """Route of each manifest call: 'media' (SIP and RTP) or 'sip_only', with the reason."""
    m = build_manifest(tables, window, "current")
    dur = F.col("connect_duration") > 0
    pos = F.col("tar_positions").isNotNull()
    reason = (
        F.when(dur & pos, "media")
        .when(dur, "no_positions")
        .when(pos, "zero_duration")
        .otherwise("zero_duration_no_positions")
    )
    return m.select(
        "cdr_id",
        "filename",
        F.when(F.col("has_rtp"), "media").otherwise("sip_only").alias("route"),
        reason.alias("reason"),
    )


def media_route_plan_legacy(tables: CallTables, window: RunWindow) -> DataFrame:
    """Older routing over the current manifest: any position text means media."""
    m = build_manifest(tables, window, "current")
    media = F.coalesce(F.length("tar_positions") > 0, F.lit(False))
    return m.select("cdr_id", "filename", F.when(media, "media").otherwise("sip_only").alias("route"))


# Reference SQL (DuckDB) for the default selection: sensor 15, [08:02, 08:03).
CALL_MANIFEST_SQL = """
SELECT cdr_id, filename, connect_duration, tar_positions,
       (connect_duration > 0 AND tar_positions IS NOT NULL) AS has_rtp
FROM (
  SELECT c.id AS cdr_id, n.fbasename AS filename,
         max(CASE WHEN regexp_full_match(c.connect_duration, '[+]?[0-9]+')
                   AND TRY_CAST(c.connect_duration AS HUGEINT) <= 4294967295
                  THEN CAST(TRY_CAST(c.connect_duration AS HUGEINT) AS BIGINT) ELSE 0 END) AS connect_duration,
         string_agg(CAST(p.pos AS VARCHAR), ',' ORDER BY p.pos) AS tar_positions
  FROM cdr c
  JOIN cdr_next n ON n.cdr_ID = c.id
  LEFT JOIN cdr_tar_part p ON p.cdr_id = c.id
  WHERE c.id_sensor IN (15)
    AND c.calldate >= TIMESTAMP '2026-03-02 08:02:00' AND c.calldate < TIMESTAMP '2026-03-02 08:03:00'
  GROUP BY c.id, n.fbasename
) t
"""

# Reference SQL (DuckDB) for the older manifest over the default selection.
CALL_MANIFEST_LEGACY_SQL = """
SELECT c.id AS cdr_id, n.fbasename AS filename,
       string_agg(CAST(p.pos AS VARCHAR), ',' ORDER BY p.pos) AS tar_positions,
       true AS has_rtp
FROM cdr c
JOIN cdr_next n ON n.cdr_ID = c.id
JOIN cdr_tar_part p ON p.cdr_id = c.id
WHERE c.id_sensor IN (15)
  AND c.calldate >= TIMESTAMP '2026-03-02 08:02:00' AND c.calldate < TIMESTAMP '2026-03-02 08:03:00'
GROUP BY c.id, n.fbasename
"""

# Reference SQL (DuckDB) for the routing of the default selection.
MEDIA_ROUTE_PLAN_SQL = f"""
SELECT cdr_id, filename,
       CASE WHEN connect_duration > 0 AND tar_positions IS NOT NULL THEN 'media' ELSE 'sip_only' END AS route,
       CASE WHEN connect_duration > 0 AND tar_positions IS NOT NULL THEN 'media'
            WHEN connect_duration > 0 THEN 'no_positions'
            WHEN tar_positions IS NOT NULL THEN 'zero_duration'
            ELSE 'zero_duration_no_positions' END AS reason
FROM ({CALL_MANIFEST_SQL}) m
"""

# Reference SQL (DuckDB) for the older routing over the current manifest.
MEDIA_ROUTE_PLAN_LEGACY_SQL = f"""
SELECT cdr_id, filename,
       CASE WHEN coalesce(length(tar_positions), 0) > 0 THEN 'media' ELSE 'sip_only' END AS route
FROM ({CALL_MANIFEST_SQL}) m
"""

# Reference SQL (DuckDB) for the names that cannot safely name files.
INVALID_RECORD_QUARANTINE_SQL = f"""
SELECT cdr_id, filename,
       CASE WHEN filename = '' THEN 'empty' WHEN filename IN ('.', '..') THEN 'dot'
            WHEN contains(filename, '/') THEN 'slash' ELSE 'control' END AS reason
FROM ({CALL_MANIFEST_SQL}) m
WHERE filename = '' OR filename IN ('.', '..') OR contains(filename, '/')
   OR regexp_matches(filename, '[\\x00-\\x1f\\x7f]')
"""
