"""Benchmark passages in documents: SimHash of item-sized windows, then exact similarity.

Each item has a 64-bit SimHash of its five-word shingles. Every window of a
document that is as long as an item, and holds enough shingles of items to be
similar to one, gets its SimHash too. A multi-index over the eight bytes of the
fingerprints finds all items within the radius of a window: 23 differing bits
in eight blocks leave one block with at most two. The weighted shingles then
give the exact similarity. Windows at the least similarity differ in ten bits
on average, so hardly any lies beyond the radius.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import WordHashes, packed, prepare, read_table, stored, unpacked

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 23
# Bounds of the items held by one task at a time; more items are handled in further passes.
ITEMS_PER_PASS = 20_000
BYTES_PER_PASS = 32_000_000
_FILTER_BITS = 22
_NEAR_BYTES = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 2


def shingle_hashes(text: bytes, known: WordHashes) -> np.ndarray:
    """A hash of every run of five words, lower-cased, in order; none for shorter texts."""
    words = text.lower().split()
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    mixed = hashes[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' bits; the difference of two rows has the votes of a window."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


class ItemIndex:
    """The benchmark items of one pass, by their length in shingles.

    ``spread`` says how many texts of the whole benchmark hold a shingle, if more than one.
    """

    def __init__(self, items: list[tuple[int, bytes]], spread: dict[int, int]):
        self.known = WordHashes()
        found = [(item, shingle_hashes(text, self.known)) for item, text in items]
        self.items = [(item, Counter(s.tolist())) for item, s in found if len(s)]
        # A shingle that many items share says less about each of them.
        self.weight = {x: 1 / spread.get(x, 1) for _, shingles in self.items for x in shingles}
        self.total = [sum(self.weight[x] * n for x, n in shingles.items()) for _, shingles in self.items]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        by_length: defaultdict[int, list[int]] = defaultdict(list)
        prints = []
        for k, s in enumerate(s for _, s in found if len(s)):
            self.filter[s >> np.uint64(64 - _FILTER_BITS)] = True
            by_length[len(s)].append(k)
            prints.append(np.packbits(_bit_sums(s)[-1] * 2 > len(s)))
        self.lengths = {n: (np.array(ks), np.array([prints[k] for k in ks])) for n, ks in by_length.items()}

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window and an item, repeats included.

        What the item lacks weighs as much as the mean shingle of the item.
        """
        window, wanted = Counter(shingles.tolist()), self.items[item][1]
        both = {x: min(n, window[x]) for x, n in wanted.items() if x in window}
        shared = sum(self.weight[x] * n for x, n in both.items())
        foreign = (len(shingles) - sum(both.values())) / wanted.total()
        return shared / (self.total[item] * (1 + foreign))

    def matches(self, text: bytes, least: float = LEAST_SIMILARITY) -> list[tuple[int, float, int]]:
        """Item, similarity and first word of the best window for each item found in ``text``."""
        shingles = shingle_hashes(text, self.known)
        hits = np.flatnonzero(self.filter[shingles >> np.uint64(64 - _FILTER_BITS)])
        hits = hits[[x in self.weight for x in shingles[hits].tolist()]] if len(hits) else hits
        best: dict[int, tuple[float, int]] = {}
        if not len(hits):
            return []
        reach = max(self.lengths)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1):
            first = max(0, part[0] - reach)
            near = shingles[first : part[-1] + reach]
            sums = _bit_sums(near)
            held = np.zeros(len(near) + 1, dtype=np.int64)
            held[part - first + 1] = 1
            held = np.cumsum(held)
            for length, (items, prints) in self.lengths.items():
                size = min(length, len(near))
                inside = held[size:] - held[: len(held) - size]
                # With more foreign shingles than this, no window reaches the least similarity.
                starts = np.flatnonzero((inside > 0) & ((size - inside) * least <= length * (1 - least) + 1e-6))
                windows = np.packbits((sums[starts + size] - sums[starts]) * 2 > size, axis=1)
                for some in range(0, len(starts), 4096):
                    w = windows[some : some + 4096]
                    close = np.zeros((len(w), len(items)), dtype=bool)
                    for block in range(8):
                        close |= _NEAR_BYTES[w[:, block][:, None], prints[:, block]]
                    a, b = np.nonzero(close)
                    a, b = (x[np.bitwise_count(w[a] ^ prints[b]).sum(axis=1) <= RADIUS] for x in (a, b))
                    for at, item in zip(starts[some + a].tolist(), items[b].tolist()):
                        score = self.similarity(near[at : at + size], item)
                        if score >= least and score > best.get(item, (0.0, 0))[0]:
                            best[item] = (score, int(first) + at)
        return [(self.items[item][0], *found) for item, found in sorted(best.items())]


def _shingles(texts: DataFrame) -> DataFrame:
    """One row with ``shingle`` for each different shingle of each text."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for text in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(shingle_hashes(text.as_py(), known)).view(np.int64))], ["shingle"])

    return texts.mapInArrow(shingles, "shingle long")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SIMILARITY
) -> DataFrame:
    """Pairs of document and benchmark item: the id, ``item_id``, ``similarity`` and ``first_word``.

    A pair is returned once, with its best window, if the similarity is at
    least ``least``. Items and documents with fewer than five words, null
    texts and items without an id match nothing. Repeated documents give
    repeated rows, repeated items count once.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text")).dropna().distinct()
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-count // ITEMS_PER_PASS), -(-size // BYTES_PER_PASS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    spread = stored(_shingles(items.select("text").distinct()).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        some = part.orderBy("item_id", "text").collect()
        shared = spread.join(_shingles(part.select("text")), "shingle", "left_semi").toArrow()
        shared = (shared["shingle"].to_numpy().view(np.uint64), shared["n"].to_numpy())
        held = spark.sparkContext.broadcast(([(r.item_id, bytes(r.text)) for r in some], shared))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            texts, shared = held.value
            index = ItemIndex(texts, dict(zip(*(x.tolist() for x in shared))))
            for batch in batches:
                at, pairs = [], []
                for row, text in enumerate(batch.column(1)):
                    matches = index.matches(text.as_py() or b"", least) if index.items else []
                    at += [row] * len(matches)
                    pairs += matches
                item, similarity, first = zip(*pairs) if pairs else ((), (), ())
                columns = [pa.array(item, pa.int64()), pa.array(similarity, pa.float64()), pa.array(first, pa.int64())]
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "item_id", "similarity", "first_word"])

        pairs = rows.mapInArrow(search, f"id {kind}, item_id long, similarity double, first_word long")
        found = pairs if found is None else found.union(pairs)
    return found.withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark passage; rows without an id stay."""
    pairs = find_benchmark_passages(docs, benchmark, id_col, text_col)
    hits = stored(pairs.select(F.col(id_col).alias("id")).distinct())
    rows = packed(docs).withColumn("id", F.col("row")[id_col])
    return unpacked(rows.join(hits, "id", "left_anti"), docs.columns)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the similarity."""
    return find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
