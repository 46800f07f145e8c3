"""Archive catalog: which per-minute SIP and RTP archives exist on the spool.

The spool listing is a flat table of file paths.  Archive paths carry their
sensor (through the sensor's spool root), minute and kind in the folder
layout ``<root>/yyyy-MM-dd/HH/mm/{RTP,SIP}/{rtp,sip}_yyyy-MM-dd-HH-mm.tar[.gz]``;
everything else (partial files, hidden files, notes) is ignored.

No join carries a broadcast hint.  The sensor table is normally far
below ``spark.sql.autoBroadcastJoinThreshold``, so Spark broadcasts it on
its measured size (which also keeps a sensor with a third of all calls from
becoming one skewed join partition); a sensor table above the threshold is
joined by a shuffle, with adaptive skew splitting, instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callweave.config import RunWindow
from callweave.functions.columns import archive_path
from callweave.sources.tables import CallTables

# <root>/<date>/<HH>/<mm>/<KIND>/<kind>_<date>-<HH>-<mm>.<ext>
_ARCHIVE_RE = (
    r"^(.+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]{2})/([0-9]{2})/(RTP|SIP)/"
    r"(rtp|sip)_([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-([0-9]{2})\.(tar|tar\.gz)\z"
)


def archive_catalog(tables: CallTables) -> DataFrame:
    """One row per archive file: archive_path, id_sensor, minute, kind.

    The whole-path pattern is tested once per file; the parts are then
    taken from the path split at '/', because the last five segments are
    the date, hour, minute, kind folder and file name.  (Taking every part
    with its own regex group makes Catalyst repeat the regex in the pushed
    filter and slows the generated code down badly.)
    """
    listing = tables.archive_listing.select(F.col("path").alias("archive_path"))
    parts = F.split("archive_path", "/")
    d, hh, mm, kdir, fname = (F.element_at(parts, -i) for i in (5, 4, 3, 2, 1))
    root = F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 5), "/")
    kind = F.lower(kdir)
    # The file name repeats the minute and matches the kind folder's extension.
    expected = F.concat(kind, F.lit("_"), d, F.lit("-"), hh, F.lit("-"), mm,
                        F.when(kind == "rtp", F.lit(".tar")).otherwise(F.lit(".tar.gz")))
    stamp = F.try_to_timestamp(F.concat(d, F.lit(" "), hh, F.lit(":"), mm), F.lit("yyyy-MM-dd HH:mm"))
    parsed = listing.select(
        "archive_path",
        root.alias("root"),
        kind.alias("kind"),
        d.alias("_d"),
        hh.alias("_h"),
        mm.alias("_m"),
        (F.col("archive_path").rlike(_ARCHIVE_RE) & (fname == expected) & stamp.isNotNull()).alias("_ok"),
    ).where("_ok")
    minute = F.make_timestamp_ntz(
        F.substring("_d", 1, 4).cast("int"),
        F.substring("_d", 6, 2).cast("int"),
        F.substring("_d", 9, 2).cast("int"),
        F.col("_h").cast("int"),
        F.col("_m").cast("int"),
        F.lit(0),
    )
    sensors = tables.sensors.select(F.col("spool_root").alias("root"), "id_sensor")
    return parsed.join(sensors, "root", "inner").select(
        "archive_path", "id_sensor", minute.alias("minute"), "kind"
    )


def with_archive_paths(manifest: DataFrame, tables: CallTables) -> DataFrame:
    """Add ``rtp_archive`` and ``sip_archive``: the call's minute archives on its sensor's root.

    Calls whose sensor has no sensors row get NULL paths.
    """
    roots = tables.sensors.select("id_sensor", "spool_root")
    return (
        manifest.join(roots, "id_sensor", "left")
        .withColumn("rtp_archive", archive_path("spool_root", "minute", "rtp"))
        .withColumn("sip_archive", archive_path("spool_root", "minute", "sip"))
        .drop("spool_root")
    )


def missing_archives(manifest: DataFrame, tables: CallTables) -> DataFrame:
    """Required (id_sensor, minute, kind) without an archive: id_sensor, minute, kind, calls."""
    kinds = F.explode(F.array(F.lit("rtp"), F.lit("sip"))).alias("kind")
    required = manifest.select("id_sensor", "minute", "cdr_id").select("id_sensor", "minute", "cdr_id", kinds)
    catalog = archive_catalog(tables).select("id_sensor", "minute", "kind")
    missing = required.join(catalog, ["id_sensor", "minute", "kind"], "left_anti")
    return missing.groupBy("id_sensor", "minute", "kind").agg(F.countDistinct("cdr_id").alias("calls"))


def missing_archive_check(tables: CallTables, window: RunWindow) -> DataFrame:
    """Archives the window's manifest calls need but the spool listing lacks."""
    from callweave.operators.manifest import build_manifest

    return missing_archives(build_manifest(tables, window, position_text=False), tables)


# Reference SQL (DuckDB) of the catalog over the listing and sensors views.
# ``rest`` is the path after the sensor root: '/yyyy-MM-dd/HH/mm/RTP/rtp_yyyy-MM-dd-HH-mm.tar';
# the stamp in the file name starts at its 27th character.
ARCHIVE_CATALOG_SQL = """
SELECT archive_path, id_sensor, strptime(substr(rest, 2, 16), '%Y-%m-%d/%H/%M') AS minute,
       CASE WHEN rest LIKE '%.tar.gz' THEN 'sip' ELSE 'rtp' END AS kind
FROM (
  SELECT l.path AS archive_path, s.id_sensor, substr(l.path, length(s.spool_root) + 1) AS rest
  FROM archive_listing l JOIN sensors s ON starts_with(l.path, s.spool_root || '/')) x
WHERE regexp_full_match(rest,
        '/[0-9]{4}-[0-9]{2}-[0-9]{2}/[0-9]{2}/[0-9]{2}/(RTP/rtp_[0-9-]{16}[.]tar|SIP/sip_[0-9-]{16}[.]tar[.]gz)')
  AND substr(rest, 27, 16) = substr(rest, 2, 10) || '-' || substr(rest, 13, 2) || '-' || substr(rest, 16, 2)
  AND TRY_CAST(strptime(substr(rest, 2, 16), '%Y-%m-%d/%H/%M') AS TIMESTAMP) IS NOT NULL
"""

# Reference SQL (DuckDB) of the missing-archive check for the default selection.
MISSING_ARCHIVE_CHECK_SQL = f"""
WITH m AS (
  SELECT DISTINCT c.id AS cdr_id, c.id_sensor, date_trunc('minute', c.calldate) AS minute
  FROM cdr c JOIN cdr_next n ON n.cdr_ID = c.id
  WHERE c.id_sensor IN (15)
    AND c.calldate >= TIMESTAMP '2026-03-02 08:02:00' AND c.calldate < TIMESTAMP '2026-03-02 08:03:00'),
req AS (SELECT m.*, k.kind FROM m, (VALUES ('rtp'), ('sip')) k(kind)),
cat AS ({ARCHIVE_CATALOG_SQL})
SELECT r.id_sensor, r.minute, r.kind, count(DISTINCT r.cdr_id) AS calls
FROM req r
WHERE NOT EXISTS (SELECT 1 FROM cat WHERE cat.id_sensor = r.id_sensor AND cat.minute = r.minute AND cat.kind = r.kind)
GROUP BY r.id_sensor, r.minute, r.kind
"""
