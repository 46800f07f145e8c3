"""Near-duplicate documents by SimHash fingerprints, found with pigeonring filtering.

A fingerprint has 64 bits in seven consecutive segments, closed to a ring. If
two fingerprints differ in at most three bits, some segment starts a chain in
which every prefix of k segments differs in at most 3k/7 bits. The first two
segments of that chain are therefore equal, and so is one of the next two.
Each fingerprint is filed under these three segments for every start; only
fingerprints that share such a key meet, and the chain's budgets prune them
before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, prepare, read_table, stored, unpacked

SHINGLE_WORDS = 3
MAX_BITS = 3
WIDTHS = (10, 9, 9, 9, 9, 9, 9)
STARTS = tuple(64 - sum(WIDTHS[: k + 1]) for k in range(7))
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    digest, n = xxhash.xxh64_digest, max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k : k + n] for k in range(shingle_words))) if n > 1 or len(words) == shingle_words else [words]
    hashes = np.frombuffer(b"".join([digest(b" ".join(s), 42) for s in shingles]), dtype=np.uint8).reshape(n, 8)
    votes = np.concatenate([np.bincount(hashes[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc`` (the id) and ``fp`` (the fingerprint as a signed long) of every row."""
    prepare(docs.sparkSession)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            fps = pa.array(np.array(fps, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, "doc long, fp long")


def _ring_keys() -> Column:
    """One key for each chain start and each choice of its third equal segment."""
    part = [F.shiftrightunsigned("fp", STARTS[k]).bitwiseAND((1 << WIDTHS[k]) - 1) for k in range(7)]
    keys = []
    for start in range(7):
        for third in (2, 3):
            a, b, c = start, (start + 1) % 7, (start + third) % 7
            table = F.lit((2 * start + third - 2) << 40)
            keys.append(table + F.shiftleft(part[a], 20) + F.shiftleft(part[b], 10) + part[c])
    return F.explode(F.array(*keys))


def _linked(fp: np.uint64, others: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Which of ``others`` stay within the chain's budgets from ``start`` on, the full distance last."""
    alive = np.arange(len(others))
    differing = fp ^ others
    total = np.zeros(len(others), dtype=np.int64)
    for k in range(7):
        s = (start + k) % 7
        segment = (differing[alive] >> np.uint64(STARTS[s])) & np.uint64((1 << WIDTHS[s]) - 1)
        total = total + np.bitwise_count(segment)
        within = total * 7 <= max_bits * (k + 1)
        alive, total = alive[within], total[within]
    return alive


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the fingerprints of each bucket: one fewer than members per connected part.

    Rows come sorted by key. Every fingerprint taken up links all that are
    near it and not linked yet, so no bucket gives more links than members.
    """

    def links(key: int, fps: np.ndarray, nodes: np.ndarray, a: list, b: list) -> None:
        start = (key >> 40) // 2
        left_fp, left_node = fps[1:], nodes[1:]
        queue = [(fps[0], nodes[0])]
        while len(left_fp):
            fp, node = queue.pop() if queue else (left_fp[0], left_node[0])
            near = _linked(fp, left_fp, start, MAX_BITS)
            fresh = [(left_fp[k], left_node[k]) for k in near if left_node[k] != node]
            queue += fresh
            a += [node] * len(fresh)
            b += [n for _, n in fresh]
            left_fp, left_node = np.delete(left_fp, near), np.delete(left_node, near)

    rest_key, rest_fp, rest_node = (np.empty(0, dtype=np.int64) for _ in range(3))
    for batch in batches:
        key, fp, node = (np.concatenate([r, batch.column(k).to_numpy()]) for k, r in enumerate((rest_key, rest_fp, rest_node)))
        edges = np.flatnonzero(np.diff(key)) + 1
        last = edges[-1] if len(edges) else 0  # the last bucket may go on in the next batch
        rest_key, rest_fp, rest_node = key[last:], fp[last:], node[last:]
        yield _links_of(key[:last], fp[:last], node[:last], links)
    yield _links_of(rest_key, rest_fp, rest_node, links)


def _links_of(key, fp, node, links) -> pa.RecordBatch:
    a: list[int] = []
    b: list[int] = []
    bounds = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
    for k in np.flatnonzero(np.diff(bounds) > 1):
        s = slice(bounds[k], bounds[k + 1])
        links(int(key[s][0]), fp[s].view(np.uint64), node[s], a, b)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``links`` (a, b).

    Alternates two star steps until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest node next to it.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        links = stored(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: the id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most three bits are linked;
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Null and empty texts have fingerprint zero and link like others.
    Rows without an id get a fingerprint and the component of documents with
    the same fingerprint. Repeated rows give repeated results.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    # Equal fingerprints are merged first, so a group of copies of any size is one node from here on.
    nodes = prints.groupBy("fp").agg(F.min("doc").alias("node"), F.count("*").alias("n"))
    nodes = stored(nodes.where("node IS NOT NULL"))
    filed = nodes.select(_ring_keys().alias("key"), "fp", "node").repartition("key").sortWithinPartitions("key", "fp")
    roots = connected(filed.mapInArrow(_bucket_links, "a long, b long"))
    groups = (
        nodes.join(roots, "node", "left")
        .where("n > 1 OR root IS NOT NULL")
        .select("fp", F.coalesce("root", "node").alias("component_id"))
    )
    return prints.join(groups, "fp", "left").select(
        F.col("doc").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        F.coalesce("component_id", "doc").alias("component_id"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: that with the smallest id.

    Of repeated rows with one id, one stays. Rows without an id stay.
    """
    columns = docs.columns
    found = near_duplicates(docs.select(id_col, text_col), id_col, text_col)
    keep = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("id")).distinct()
    rows = packed(docs).withColumn("id", F.col("row")[id_col].cast("long"))
    named = rows.where("id IS NOT NULL").join(keep, "id", "left_semi").dropDuplicates(["id"])
    return unpacked(named.unionByName(rows.where("id IS NULL")), columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
