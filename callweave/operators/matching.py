"""Matching calls to the members of their minute's SIP archive.

A call selects the members of its SIP archive whose whole name fits the
glob ``<stem>.pcap*`` (``[``/``]`` made ``_``, a leading ``-`` made ``*``).
A bare pattern join would compare every call with every member of its
archive.  Instead both sides get equi-join keys:

* a member name ``M`` fits ``<stem>.pcap*`` exactly when some prefix of ``M``
  that ends right before an occurrence of ``.pcap`` fits ``<stem>``.  Each
  member is therefore expanded into its *stems* (one per ``.pcap``
  occurrence, usually one);
* a literal stem (no ``*``/``?``) must equal a member stem: a plain
  equi-join on ``(archive_path, stem)``;
* a wildcard stem ends in a literal tail (the text after its last
  wildcard); any fitting member stem ends with that tail.  Both sides are
  keyed by ``(archive_path, key_len, right(tail, key_len))`` with
  ``key_len = min(len(tail), 64)``, and only the few candidate pairs that
  share the key are checked with the anchored regex.  Member stems are
  expanded only for the key lengths that wildcard calls of the same archive
  actually use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callweave.functions.columns import glob_regex, glob_tail, has_wildcard, sip_stem

# Longest literal tail used as a join key for wildcard patterns.
TAIL_KEY_LEN = 64


def member_stems(members: DataFrame) -> DataFrame:
    """Expand members (archive_path, pos, member_name) into one row per stem."""
    parts = F.split(F.col("member_name"), r"\.pcap", -1)
    stems = F.when(
        F.size(parts) > 1,
        F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), ".pcap")),
    ).otherwise(F.array().cast("array<string>"))
    return members.select("archive_path", "pos", "member_name", F.explode(stems).alias("stem"))


def match_sip_members(calls: DataFrame, members: DataFrame) -> DataFrame:
    """Members fitting each call's pattern.

    ``calls``: cdr_id, filename, sip_archive.  ``members``: archive_path, pos,
    member_name.  Returns cdr_id, filename, archive_path, pos, member_name.
    """
    pats = calls.select(
        "cdr_id", "filename", F.col("sip_archive").alias("archive_path"), sip_stem("filename").alias("stem")
    ).where(F.col("archive_path").isNotNull())
    needed = pats.select("archive_path").distinct()
    members = members.select("archive_path", "pos", "member_name").join(needed, "archive_path", "left_semi")
    stems = member_stems(members)

    literal = pats.where(~has_wildcard("stem")).select("cdr_id", "filename", "archive_path", "stem")
    lit_hits = literal.join(stems, ["archive_path", "stem"], "inner").select(
        "cdr_id", "filename", "archive_path", "pos", "member_name"
    )

    wild = pats.where(has_wildcard("stem")).select(
        "cdr_id", "filename", "archive_path", glob_regex("stem").alias("regex"), glob_tail("stem").alias("tail")
    )
    wild = wild.withColumn("key_len", F.least(F.length("tail"), F.lit(TAIL_KEY_LEN))).withColumn(
        "key", F.expr("right(tail, key_len)")
    )
    lens = wild.select("archive_path", "key_len").distinct()
    keyed = (
        stems.join(lens, "archive_path", "inner")
        .where(F.length("stem") >= F.col("key_len"))
        .withColumn("key", F.expr("right(stem, key_len)"))
    )
    wild_hits = (
        keyed.join(wild, ["archive_path", "key_len", "key"], "inner")
        .where(F.regexp(F.col("member_name"), F.col("regex")))
        .select("cdr_id", "filename", "archive_path", "pos", "member_name")
    )
    return lit_hits.unionByName(wild_hits).dropDuplicates(["cdr_id", "filename", "archive_path", "pos"])
