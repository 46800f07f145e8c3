"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Largest value of the unsigned 32-bit connected-seconds field.
U32_MAX = 4294967295

# Optional single '+', then ASCII digits only, to the very end of the text.
_UNSIGNED_TEXT = r"^\+?[0-9]+\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unsigned_text(c: Column | str) -> Column:
    """True when the text is an optional '+' followed by ASCII digits only."""
    return _c(c).rlike(_UNSIGNED_TEXT)


def coerce_duration(c: Column | str) -> Column:
    """Connected seconds as an unsigned 32-bit number; anything else is 0.

    ``try_cast`` alone is too lenient (it trims white space and reads
    ``12.5``), so the text form is checked first.
    """
    c = _c(c)
    v = c.try_cast("long")
    return F.when(is_unsigned_text(c) & (v <= F.lit(U32_MAX)), v).otherwise(F.lit(0)).cast("long")


def duration_class(c: Column | str) -> Column:
    """Raw value class of a connected-seconds text."""
    c = _c(c)
    v = c.try_cast("long")
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.rlike(r"\s"), "whitespace")
        .when(is_unsigned_text(c) & (v <= F.lit(U32_MAX)), "valid")
        .when(is_unsigned_text(c), "overflow")
        .otherwise("malformed")
    )


def sip_stem(name: Column | str) -> Column:
    """SIP member pattern without its '.pcap*' tail.

    Each '[' and ']' becomes '_', then a leading '-' (first character only)
    becomes '*'; other dashes stay.
    """
    return F.regexp_replace(F.translate(_c(name), "[]", "__"), r"^-", "*")


def sip_pattern(name: Column | str) -> Column:
    """Glob that selects a call's members in its SIP archive."""
    return F.concat(sip_stem(name), F.lit(".pcap*"))


def has_wildcard(stem: Column | str) -> Column:
    """True when a pattern stem holds a '*' or '?' wildcard."""
    return _c(stem).rlike(r"[*?]")


def glob_regex(stem: Column | str) -> Column:
    """Anchored Java regex equal to the glob ``<stem>.pcap*``.

    '*' is any run of characters, '?' exactly one character, everything else
    literal; DOTALL so that line breaks inside names are ordinary characters.
    """
    escaped = F.regexp_replace(_c(stem), r"([\\^$.|+()\[\]{}])", r"\\$1")
    wild = F.regexp_replace(F.regexp_replace(escaped, r"\*", ".*"), r"\?", ".")
    return F.concat(F.lit(r"(?s)\A"), wild, F.lit(r"\.pcap.*\z"))


def glob_tail(stem: Column | str) -> Column:
    """Literal text after the last wildcard of a stem (the whole stem if none)."""
    return F.regexp_extract(_c(stem), r"([^*?]*)\z", 1)


def rtp_member_name(name: Column | str) -> Column:
    """Name of a call's members in its RTP archive."""
    return F.concat(_c(name), F.lit(".pcap"))


def output_file_name(cdr_id: Column | str) -> Column:
    """File name of a published call capture: the numeric id only."""
    return F.concat(_c(cdr_id).cast("string"), F.lit(".pcap"))


def output_path(out_dir: str, cdr_id: Column | str) -> Column:
    return F.concat(F.lit(out_dir.rstrip("/") + "/"), output_file_name(cdr_id))


def minute_of(ts: Column | str) -> Column:
    """Zone-less minute of a zone-less timestamp."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.lit(0))


def hour_of(ts: Column | str) -> Column:
    """Zone-less hour of a zone-less timestamp."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def archive_path(spool_root: Column | str, minute: Column | str, kind: str) -> Column:
    """Path of a sensor's per-minute archive of the given kind ('rtp' or 'sip')."""
    m = _c(minute)
    folder = F.date_format(m, "yyyy-MM-dd/HH/mm")
    stamp = F.date_format(m, "yyyy-MM-dd-HH-mm")
    if kind == "rtp":
        return F.concat(_c(spool_root), F.lit("/"), folder, F.lit("/RTP/rtp_"), stamp, F.lit(".tar"))
    if kind == "sip":
        return F.concat(_c(spool_root), F.lit("/"), folder, F.lit("/SIP/sip_"), stamp, F.lit(".tar.gz"))
    raise ValueError(f"unknown archive kind {kind!r}")


def elapsed_text(seconds: Column | str) -> Column:
    """Whole seconds as '<h>h <m>m <s>s'; hours do not wrap at 24."""
    s = _c(seconds).cast("long")
    return F.format_string("%dh %dm %ds", F.floor(s / 3600), F.floor((s % 3600) / 60), s % 60)


def two_decimals(c: Column | str) -> Column:
    """A number as text with two decimals."""
    return F.format_string("%.2f", _c(c).cast("double"))


def unsafe_name_reason(name: Column | str) -> Column:
    """Why a capture name cannot safely name a file, or NULL when it can."""
    n = _c(name)
    return (
        F.when(n == "", "empty")
        .when(n.isin(".", ".."), "dot")
        .when(F.instr(n, "/") > 0, "slash")
        .when(n.rlike(r"[\x00-\x1f\x7f]"), "control")
    )
