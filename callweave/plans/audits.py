"""Data-quality audits of the call tables and archive members.

These jobs read whole tables (all sensors, all times) and answer the
questions an operator asks before a rebuild: which calls can never be
rebuilt, which index rows point nowhere, where the data is skewed.  Each is
one declarative plan of scans, joins and aggregations; filters and column
selections reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callweave.config import SPAN_WINDOW
from callweave.functions.columns import (
    archive_path,
    coerce_duration,
    duration_class,
    hour_of,
    minute_of,
    rtp_member_name,
    sip_pattern,
    has_wildcard,
    sip_stem,
    output_file_name,
)
from callweave.operators.catalog import with_archive_paths
from callweave.operators.manifest import build_manifest
from callweave.operators.matching import match_sip_members
from callweave.sources.tables import CallTables, load_tables

# Ids per block of the distributed running maximum over id order.
ID_BLOCK = 1 << 16
# Archive bytes per block of the nearest-member search.
POS_BLOCK = 1 << 26


def duration_coercion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per raw connect_duration value class, with zero coercions and total seconds."""
    cdr = load_tables(spark, folder).cdr.select("connect_duration")
    secs = coerce_duration("connect_duration")
    return (
        cdr.select(duration_class("connect_duration").alias("class"), secs.alias("secs"))
        .groupBy("class")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(F.col("secs") == 0, 1)).alias("zero_calls"),
            F.sum("secs").cast("long").alias("total_seconds"),
        )
    )


def call_rtp_archives(tables: CallTables) -> DataFrame:
    """Every call with its RTP archive path (NULL for a NULL or unknown sensor): cdr_id, archive_path."""
    roots = tables.sensors.select("id_sensor", "spool_root")
    return (
        tables.cdr.select(F.col("id").alias("cdr_id"), "id_sensor", "calldate")
        .join(roots, "id_sensor", "left")
        .select("cdr_id", archive_path("spool_root", minute_of("calldate"), "rtp").alias("archive_path"))
    )


def call_index_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Per call: name rows, distinct names, position rows, distinct positions and positions hitting no member."""
    t = load_tables(spark, folder)
    names = (
        t.cdr_next.groupBy(F.col("cdr_ID").alias("cdr_id"))
        .agg(F.count(F.lit(1)).alias("name_rows"), F.countDistinct("fbasename").alias("names"))
    )
    parts = t.cdr_tar_part.groupBy("cdr_id", "pos").agg(F.count(F.lit(1)).alias("rows"))
    members = t.rtp_chunks.select("archive_path", "pos", F.lit(True).alias("hit")).distinct()
    located = parts.join(call_rtp_archives(t), "cdr_id", "inner").join(members, ["archive_path", "pos"], "left")
    pos_stats = located.groupBy("cdr_id").agg(
        F.sum("rows").cast("long").alias("position_rows"),
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("hit").isNull(), 1)).alias("missed_positions"),
    )
    calls = t.cdr.select(F.col("id").alias("cdr_id"))
    out = calls.join(names, "cdr_id", "left").join(pos_stats, "cdr_id", "left")
    return out.select(
        "cdr_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["name_rows", "names", "position_rows", "positions", "missed_positions"]],
    )


def index_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Name and position rows whose call id has no cdr row: source, cdr_id, rows."""
    t = load_tables(spark, folder)
    ids = t.cdr.select(F.col("id").alias("cdr_id"))
    names = t.cdr_next.select(F.lit("cdr_next").alias("source"), F.col("cdr_ID").alias("cdr_id"))
    parts = t.cdr_tar_part.select(F.lit("cdr_tar_part").alias("source"), "cdr_id")
    return (
        names.unionByName(parts)
        .join(ids, "cdr_id", "left_anti")
        .groupBy("source", "cdr_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def position_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed positions with no member header, with the nearest member below them.

    Members and missed positions of an archive are cut into blocks of
    ``POS_BLOCK`` bytes.  Inside a block a miss takes the last member sorted
    before it; a miss with none there takes the greatest member of the
    earlier blocks, from a per-block summary.  No pair of rows is compared,
    and one large archive is spread over many blocks.
    """
    t = load_tables(spark, folder)
    located = (
        t.cdr_tar_part.select("cdr_id", "pos").distinct()
        .join(call_rtp_archives(t).where(F.col("archive_path").isNotNull()), "cdr_id", "inner")
    )
    members = t.rtp_chunks.select("archive_path", "pos").distinct()
    misses = located.join(members, ["archive_path", "pos"], "left_anti")
    both = members.select(
        "archive_path", "pos", F.lit(None).cast("long").alias("cdr_id"), F.col("pos").alias("member_pos")
    ).unionByName(misses.select("archive_path", "pos", "cdr_id", F.lit(None).cast("long").alias("member_pos")))
    both = both.withColumn("_blk", F.floor(F.col("pos") / POS_BLOCK))
    inner = Window.partitionBy("archive_path", "_blk").orderBy("pos", F.col("cdr_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    both = both.withColumn("_local", F.max("member_pos").over(inner))
    blocks = both.groupBy("archive_path", "_blk").agg(F.max("member_pos").alias("_bmax"))
    earlier = Window.partitionBy("archive_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior", F.max("_bmax").over(earlier)).drop("_bmax")
    rows = both.where(F.col("cdr_id").isNotNull()).join(blocks, ["archive_path", "_blk"], "left")
    prev = F.coalesce("_local", "_prior")
    return rows.select("cdr_id", "pos", "archive_path", prev.alias("prev_pos"), (F.col("pos") - prev).alias("offset"))


def _member_sizes(members: DataFrame) -> DataFrame:
    """Archive members with the length of their body, measured before any shuffle."""
    return members.select("archive_path", "pos", "member_name", F.octet_length("body").cast("long").alias("size_bytes"))


def unclaimed_rtp_members(spark: SparkSession, folder: str) -> DataFrame:
    """RTP members no call's index row points to: archive_path, pos, member_name, size_bytes."""
    t = load_tables(spark, folder)
    claims = (
        t.cdr_tar_part.select("cdr_id", "pos").distinct()
        .join(call_rtp_archives(t).where(F.col("archive_path").isNotNull()), "cdr_id", "inner")
        .select("archive_path", "pos")
    )
    return _member_sizes(t.rtp_chunks).join(claims, ["archive_path", "pos"], "left_anti")


def span_sip_matches(t: CallTables) -> DataFrame:
    """sip member matches of every manifest row over the whole span, all sensors."""
    m = with_archive_paths(build_manifest(t, SPAN_WINDOW, position_text=False), t)
    return match_sip_members(m.select("cdr_id", "filename", "sip_archive"), t.sip_chunks)


def unclaimed_sip_members(spark: SparkSession, folder: str) -> DataFrame:
    """SIP members no call's pattern fits anywhere in the span."""
    t = load_tables(spark, folder)
    claimed = span_sip_matches(t).select("archive_path", "pos").distinct()
    return _member_sizes(t.sip_chunks).join(claimed, ["archive_path", "pos"], "left_anti")


def sip_member_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """SIP members claimed by two or more distinct calls' patterns."""
    t = load_tables(spark, folder)
    hits = span_sip_matches(t).select("archive_path", "pos", "member_name", "cdr_id").distinct()
    return (
        hits.groupBy("archive_path", "pos")
        .agg(
            F.first("member_name").alias("member_name"),
            F.count(F.lit(1)).alias("n_calls"),
            F.sort_array(F.collect_list("cdr_id")).alias("cdr_ids"),
        )
        .where(F.col("n_calls") >= 2)
    )


def duplicate_capture_names(spark: SparkSession, folder: str) -> DataFrame:
    """Capture names shared by two or more call ids, with the ids."""
    names = load_tables(spark, folder).cdr_next.select("fbasename", F.col("cdr_ID").alias("cdr_id")).distinct()
    return (
        names.groupBy("fbasename")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.sort_array(F.collect_list("cdr_id")).alias("cdr_ids"))
        .where(F.col("n_calls") >= 2)
    )


def _micros(stamp: str) -> F.Column:
    """Microseconds of a zone-less time since 1970, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(stamp)).cast("long") * 86_400 + F.hour(stamp) * 3600 + F.minute(stamp) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(stamp)) * 1_000_000).cast("long")


def late_cdr_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Call rows whose calldate is older than that of some row with a smaller id.

    The running maximum over id order is computed per block of ``ID_BLOCK``
    ids, plus the maximum of all earlier blocks from a per-block summary, so
    no step puts the whole table in one task.
    """
    cdr = load_tables(spark, folder).cdr.select(F.col("id").alias("cdr_id"), "calldate")
    blocked = cdr.withColumn("_blk", F.floor(F.col("cdr_id") / ID_BLOCK))
    inner = Window.partitionBy("_blk").orderBy("cdr_id").rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_local", F.max("calldate").over(inner))
    blocks = blocked.groupBy("_blk").agg(F.max("calldate").alias("_bmax"))
    # One row per block of ids: the window over all blocks is small.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prior", F.max("_bmax").over(earlier)).drop("_bmax")
    joined = blocked.join(blocks, "_blk", "left")
    prior = F.when(F.col("_local").isNull(), F.col("_prior")).when(F.col("_prior").isNull(), F.col("_local")).otherwise(
        F.greatest("_local", "_prior")
    )
    out = joined.withColumn("prior_max", prior).where(F.col("calldate") < F.col("prior_max"))
    lateness = _micros("prior_max") - _micros("calldate")
    return out.select("cdr_id", "calldate", "prior_max", lateness.cast("long").alias("lateness_us"))


def sensor_minute_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per sensor and minute, answered, with positions, and both."""
    t = load_tables(spark, folder)
    with_pos = t.cdr_tar_part.select("cdr_id").distinct().withColumn("has_pos", F.lit(True))
    calls = t.cdr.where(F.col("id_sensor").isNotNull()).select(
        F.col("id").alias("cdr_id"), "id_sensor", minute_of("calldate").alias("minute"),
        (coerce_duration("connect_duration") > 0).alias("answered"),
    )
    rows = calls.join(with_pos, "cdr_id", "left").withColumn("has_pos", F.coalesce("has_pos", F.lit(False)))
    return rows.groupBy("id_sensor", "minute").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.when(F.col("answered"), 1)).alias("answered"),
        F.count(F.when(F.col("has_pos"), 1)).alias("with_positions"),
        F.count(F.when(F.col("answered") & F.col("has_pos"), 1)).alias("media"),
    )


def archive_member_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: members, body bytes, distinct names and offset range."""
    t = load_tables(spark, folder)

    def stats(df: DataFrame, kind: str) -> DataFrame:
        return df.groupBy("archive_path").agg(
            F.lit(kind).alias("kind"),
            F.count(F.lit(1)).alias("members"),
            F.sum(F.octet_length("body")).cast("long").alias("body_bytes"),
            F.countDistinct("member_name").alias("names"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )

    return stats(t.rtp_chunks, "rtp").unionByName(stats(t.sip_chunks, "sip"))


def cdr_sensor_check(spark: SparkSession, folder: str) -> DataFrame:
    """Calls whose sensor is NULL, unknown or inactive, per sensor value."""
    t = load_tables(spark, folder)
    per_sensor = t.cdr.groupBy("id_sensor").agg(F.count(F.lit(1)).alias("calls"))
    sensors = t.sensors.select("id_sensor", "active")
    joined = per_sensor.join(sensors, "id_sensor", "left")
    problem = (
        F.when(F.col("id_sensor").isNull(), "null")
        .when(F.col("active").isNull(), "unknown")
        .when(~F.col("active"), "inactive")
    )
    return joined.select("id_sensor", problem.alias("problem"), "calls").where(F.col("problem").isNotNull())


def unnamed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls with no name row at all."""
    t = load_tables(spark, folder)
    named = t.cdr_next.select(F.col("cdr_ID").alias("cdr_id"))
    return (
        t.cdr.select(F.col("id").alias("cdr_id"), "calldate", "id_sensor")
        .join(named, "cdr_id", "left_anti")
    )


def largest_calls_by_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 calls with most distinct positions (a top-k report), ties by smaller id.

    Counts are partially aggregated per (call, pos) before the per-call
    count, and the top 20 is taken with a bounded ``limit`` after a global
    sort, which Spark plans as a per-partition top-k.
    """
    t = load_tables(spark, folder)
    ids = t.cdr.select(F.col("id").alias("cdr_id"))
    per_pos = t.cdr_tar_part.groupBy("cdr_id", "pos").agg(F.count(F.lit(1)).alias("rows"))
    per_call = per_pos.join(ids, "cdr_id", "left_semi").groupBy("cdr_id").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("rows").cast("long").alias("position_rows")
    )
    top = per_call.orderBy(F.col("positions").desc(), F.col("cdr_id").asc()).limit(20)
    w = Window.orderBy(F.col("positions").desc(), F.col("cdr_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cdr_id", "positions", "position_rows")


def approx_distinct_calls_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct calls with index rows per sensor (HyperLogLog++, 1% standard error)."""
    t = load_tables(spark, folder)
    calls = t.cdr.where(F.col("id_sensor").isNotNull()).select(F.col("id").alias("cdr_id"), "id_sensor")
    return (
        t.cdr_tar_part.select("cdr_id")
        .join(calls, "cdr_id", "inner")
        .groupBy("id_sensor")
        .agg(F.approx_count_distinct("cdr_id", 0.01).cast("long").alias("est_calls"))
    )


def approx_distinct_names_per_sensor_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct capture names per sensor and hour (HyperLogLog++, 1% standard error)."""
    t = load_tables(spark, folder)
    calls = t.cdr.where(F.col("id_sensor").isNotNull()).select(
        F.col("id").alias("cdr_id"), "id_sensor", hour_of("calldate").alias("hour")
    )
    names = t.cdr_next.select(F.col("cdr_ID").alias("cdr_id"), F.hex(F.encode("fbasename", "UTF-8")).alias("name_bytes"))
    return (
        calls.join(names, "cdr_id", "inner")
        .groupBy("id_sensor", "hour")
        .agg(F.approx_count_distinct("name_bytes", 0.01).cast("long").alias("est_names"))
    )


def unclaimed_loose_sip(spark: SparkSession, folder: str) -> DataFrame:
    """Loose SIP files the older rebuild can never use: unsafe name or no call name fits."""
    t = load_tables(spark, folder)
    wanted = t.cdr_next.select(F.concat("fbasename", F.lit(".pcap")).alias("file_name")).distinct().withColumn(
        "claimed", F.lit(True)
    )
    files = t.loose_sip.select("file_name", F.octet_length("content").cast("long").alias("size_bytes"))
    joined = files.join(wanted, "file_name", "left")
    reason = F.when(F.instr("file_name", "/") > 0, "unsafe").when(F.col("claimed").isNull(), "no_call")
    return joined.select("file_name", reason.alias("reason"), "size_bytes").where(F.col("reason").isNotNull())


def capture_name_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct (call, name): SIP member pattern, RTP member name, output file name."""
    names = load_tables(spark, folder).cdr_next.select(F.col("cdr_ID").alias("cdr_id"), "fbasename").distinct()
    return names.select(
        "cdr_id",
        "fbasename",
        sip_pattern("fbasename").alias("sip_pattern"),
        rtp_member_name("fbasename").alias("rtp_member"),
        output_file_name("cdr_id").alias("output_file"),
        has_wildcard(sip_stem("fbasename")).alias("is_wildcard"),
    )


# Reference SQL (DuckDB) of the audits, over views named like the tables.
# Unsigned 32-bit reading of connect_duration, shared by several statements.
_DURATION_SQL = (
    "CASE WHEN regexp_full_match(connect_duration, '[+]?[0-9]+') "
    "AND TRY_CAST(ltrim(connect_duration, '+') AS HUGEINT) <= 4294967295 "
    "THEN CAST(ltrim(connect_duration, '+') AS BIGINT) ELSE 0 END"
)

DURATION_COERCION_AUDIT_SQL = f"""
SELECT class, count(*) AS calls, count(*) FILTER (WHERE secs = 0) AS zero_calls, CAST(sum(secs) AS BIGINT) AS total_seconds
FROM (
  SELECT {_DURATION_SQL} AS secs,
         CASE WHEN connect_duration IS NULL THEN 'null'
              WHEN connect_duration = '' THEN 'empty'
              WHEN regexp_matches(connect_duration, '[ \\t\\n\\r\\f\\x0B]') THEN 'whitespace'
              WHEN regexp_full_match(connect_duration, '[+]?[0-9]+')
                   AND TRY_CAST(ltrim(connect_duration, '+') AS HUGEINT) <= 4294967295 THEN 'valid'
              WHEN regexp_full_match(connect_duration, '[+]?[0-9]+') THEN 'overflow'
              ELSE 'malformed' END AS class
  FROM cdr) t
GROUP BY class
"""

INDEX_ORPHANS_SQL = """
SELECT source, cdr_id, count(*) AS rows FROM (
  SELECT 'cdr_next' AS source, cdr_ID AS cdr_id FROM cdr_next
  UNION ALL SELECT 'cdr_tar_part', cdr_id FROM cdr_tar_part) u
WHERE cdr_id NOT IN (SELECT id FROM cdr)
GROUP BY source, cdr_id
"""

DUPLICATE_CAPTURE_NAMES_SQL = """
SELECT fbasename, count(DISTINCT cdr_ID) AS n_calls, list_sort(list(DISTINCT cdr_ID)) AS cdr_ids
FROM cdr_next GROUP BY fbasename HAVING count(DISTINCT cdr_ID) >= 2
"""

UNNAMED_CALLS_SQL = """
SELECT id AS cdr_id, calldate, id_sensor FROM cdr
WHERE NOT EXISTS (SELECT 1 FROM cdr_next n WHERE n.cdr_ID = cdr.id)
"""

CDR_SENSOR_CHECK_SQL = """
SELECT c.id_sensor,
       CASE WHEN c.id_sensor IS NULL THEN 'null' WHEN s.id_sensor IS NULL THEN 'unknown' ELSE 'inactive' END AS problem,
       c.calls
FROM (SELECT id_sensor, count(*) AS calls FROM cdr GROUP BY id_sensor) c
LEFT JOIN sensors s ON s.id_sensor = c.id_sensor
WHERE c.id_sensor IS NULL OR s.id_sensor IS NULL OR NOT s.active
"""

ARCHIVE_MEMBER_STATS_SQL = """
SELECT archive_path, kind, count(*) AS members, CAST(sum(octet_length(body)) AS BIGINT) AS body_bytes,
       count(DISTINCT member_name) AS names, min(pos) AS first_pos, max(pos) AS last_pos
FROM (SELECT *, 'rtp' AS kind FROM rtp_chunks UNION ALL SELECT *, 'sip' AS kind FROM sip_chunks) u
GROUP BY archive_path, kind
"""

SENSOR_MINUTE_CALL_COUNTS_SQL = f"""
SELECT id_sensor, minute, count(*) AS calls, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE has_pos) AS with_positions, count(*) FILTER (WHERE answered AND has_pos) AS media
FROM (
  SELECT id_sensor, date_trunc('minute', calldate) AS minute, ({_DURATION_SQL}) > 0 AS answered,
         EXISTS (SELECT 1 FROM cdr_tar_part p WHERE p.cdr_id = cdr.id) AS has_pos
  FROM cdr WHERE id_sensor IS NOT NULL) t
GROUP BY id_sensor, minute
"""

LARGEST_CALLS_BY_POSITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY positions DESC, cdr_id) AS INTEGER) AS rank, cdr_id, positions, position_rows
FROM (
  SELECT cdr_id, count(DISTINCT pos) AS positions, count(*) AS position_rows
  FROM cdr_tar_part WHERE cdr_id IN (SELECT id FROM cdr) GROUP BY cdr_id) t
ORDER BY positions DESC, cdr_id LIMIT 20
"""

LATE_CDR_ROWS_SQL = """
SELECT cdr_id, calldate, prior_max, CAST(epoch_us(prior_max) - epoch_us(calldate) AS BIGINT) AS lateness_us
FROM (
  SELECT id AS cdr_id, calldate,
         max(calldate) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM cdr) t
WHERE calldate < prior_max
"""

UNCLAIMED_LOOSE_SIP_SQL = """
SELECT file_name,
       CASE WHEN contains(file_name, '/') THEN 'unsafe' ELSE 'no_call' END AS reason,
       CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM loose_sip
WHERE contains(file_name, '/')
   OR NOT EXISTS (SELECT 1 FROM cdr_next n WHERE n.fbasename || '.pcap' = loose_sip.file_name)
"""

# RTP archive path of a call, from its sensor root and minute.
RTP_ARCHIVE_SQL = (
    "s.spool_root || '/' || strftime(date_trunc('minute', c.calldate), '%Y-%m-%d/%H/%M') "
    "|| '/RTP/rtp_' || strftime(date_trunc('minute', c.calldate), '%Y-%m-%d-%H-%M') || '.tar'"
)

CALL_INDEX_INTEGRITY_SQL = f"""
WITH pa AS (
  SELECT p.cdr_id, p.pos, count(*) AS rows, any_value({RTP_ARCHIVE_SQL}) AS archive_path
  FROM cdr_tar_part p JOIN cdr c ON c.id = p.cdr_id LEFT JOIN sensors s ON s.id_sensor = c.id_sensor
  GROUP BY p.cdr_id, p.pos),
st AS (
  SELECT cdr_id, CAST(sum(rows) AS BIGINT) AS position_rows, count(*) AS positions,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rtp_chunks r WHERE r.archive_path = pa.archive_path AND r.pos = pa.pos))
           AS missed_positions
  FROM pa GROUP BY cdr_id),
nm AS (SELECT cdr_ID AS cdr_id, count(*) AS name_rows, count(DISTINCT fbasename) AS names FROM cdr_next GROUP BY cdr_ID)
SELECT c.id AS cdr_id, coalesce(nm.name_rows, 0) AS name_rows, coalesce(nm.names, 0) AS names,
       coalesce(st.position_rows, 0) AS position_rows, coalesce(st.positions, 0) AS positions,
       coalesce(st.missed_positions, 0) AS missed_positions
FROM cdr c LEFT JOIN nm ON nm.cdr_id = c.id LEFT JOIN st ON st.cdr_id = c.id
"""

UNCLAIMED_RTP_MEMBERS_SQL = f"""
SELECT r.archive_path, r.pos, r.member_name, CAST(octet_length(r.body) AS BIGINT) AS size_bytes
FROM rtp_chunks r
WHERE NOT EXISTS (
  SELECT 1 FROM cdr_tar_part p JOIN cdr c ON c.id = p.cdr_id JOIN sensors s ON s.id_sensor = c.id_sensor
  WHERE p.pos = r.pos AND {RTP_ARCHIVE_SQL} = r.archive_path)
"""

POSITION_MISSES_SQL = f"""
WITH located AS (
  SELECT DISTINCT p.cdr_id, p.pos, {RTP_ARCHIVE_SQL} AS archive_path
  FROM cdr_tar_part p JOIN cdr c ON c.id = p.cdr_id JOIN sensors s ON s.id_sensor = c.id_sensor),
miss AS (
  SELECT * FROM located l
  WHERE NOT EXISTS (SELECT 1 FROM rtp_chunks r WHERE r.archive_path = l.archive_path AND r.pos = l.pos))
SELECT m.cdr_id, m.pos, m.archive_path,
       (SELECT max(r.pos) FROM rtp_chunks r WHERE r.archive_path = m.archive_path AND r.pos < m.pos) AS prev_pos,
       m.pos - (SELECT max(r.pos) FROM rtp_chunks r WHERE r.archive_path = m.archive_path AND r.pos < m.pos) AS "offset"
FROM miss m
"""

CAPTURE_NAME_TEMPLATES_SQL = """
SELECT DISTINCT cdr_ID AS cdr_id, fbasename,
       regexp_replace(translate(fbasename, '[]', '__'), '^-', '*') || '.pcap*' AS sip_pattern,
       fbasename || '.pcap' AS rtp_member,
       CAST(cdr_ID AS VARCHAR) || '.pcap' AS output_file,
       regexp_matches(regexp_replace(translate(fbasename, '[]', '__'), '^-', '*'), '[*?]') AS is_wildcard
FROM cdr_next
"""
