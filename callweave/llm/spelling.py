"""Groups of spelling variants, found with frequency-vector tries.

A word's vector counts its letters by group. One inserted letter raises one
count by one, a deleted one lowers one, and a replaced one does both. The
words of a shard form a trie over these counts; a depth-first search walks it
with many words at once and lets each spend one surplus and one deficit.
Words that reach a leaf are compared letter by letter.

The first counts of the vector name the shard, so a word can only be near
words of its own shard and of a few neighbouring ones. Each pair of such
shards is searched in a task of its own.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import prepare, read_table, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Letters that are counted together, the most telling ones first. All other letters form a last group.
GROUPS = ("e", "a", "i", "n", "r", "s", "t", "o", "l", "u", "d", "c", "m", "p", "bfgv", "hjkqwxyz")
LEVELS = len(GROUPS) + 1
LEVEL_OF = np.full(256, LEVELS - 1)
for _level, _letters in enumerate(GROUPS):
    LEVEL_OF[[ord(c) for c in _letters]] = _level
# Counts stop here. Clipped counts of near words still differ by one at most.
MOST = 15
SHARD_WORDS = 20_000
COUNTED_WORDS = 300_000
# Branches with fewer pairs than this are leaves.
LEAF_PAIRS = 4096
# Words up to this length are compared as rows of a table, longer ones one by one.
TABLE_WIDTH = 40


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 6) -> DataFrame:
    """``word`` and ``n`` (occurrences) of all runs of Latin letters, A-Z in lower case; null texts hold none."""
    prepare(docs.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def taken() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= min_chars}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Lower case of bytes changes A-Z alone.
                counts.update(WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(counts) > COUNTED_WORDS:
                    yield taken()
        yield taken()

    found = docs.select(F.col(text_col).cast("binary")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word and one column per letter group."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * LEVELS + LEVEL_OF[letters], minlength=len(words) * LEVELS)
    return np.minimum(counts, MOST).astype(np.int8).reshape(-1, LEVELS)


def one_edit(a: str, b: str) -> bool:
    """Whether the different words ``a`` and ``b`` are one inserted, deleted or replaced letter apart."""
    p = len(os.path.commonprefix([a, b]))
    return a[p + 1 :] == b[p + 1 :] or a[p + 1 :] == b[p:] or a[p:] == b[p + 1 :]


class _Letters:
    """Words as rows of letters, for comparing many pairs at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.array([len(w) for w in words])
        cut = [w.encode("latin-1") if len(w) <= TABLE_WIDTH else b"" for w in words]
        self.table = np.array(cut, dtype=f"S{TABLE_WIDTH + 2}").view(np.uint8).reshape(len(words), -1)


def near_pairs(left: _Letters, right: _Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of row numbers whether the two words are one edit apart."""
    near = np.zeros(len(a), dtype=bool)
    long = (left.sizes[a] > TABLE_WIDTH) | (right.sizes[b] > TABLE_WIDTH)
    for k in np.flatnonzero(long):
        near[k] = left.words[a[k]] != right.words[b[k]] and one_edit(left.words[a[k]], right.words[b[k]])
    gap = left.sizes[a] - right.sizes[b]
    same = np.flatnonzero(~long & (gap == 0))
    near[same] = (left.table[a[same]] != right.table[b[same]]).sum(axis=1) == 1
    for sign, short, i, full, j in ((-1, left, a, right, b), (1, right, b, left, a)):
        k = np.flatnonzero(~long & (gap == sign))
        x, y = short.table[i[k]][:, :-1], full.table[j[k]]
        # Equal up to the first difference, and after it once the longer word skips a letter.
        first = (x != y[:, :-1]).argmax(axis=1)
        later = x != y[:, 1:]
        last = np.where(later.any(axis=1), later.shape[1] - 1 - later[:, ::-1].argmax(axis=1), -1)
        near[k] = last < first
    return near


def search_trie(words: list[str], queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all (query, word) pairs that are one edit apart, as two arrays."""
    counts, asked = letter_counts(words), letter_counts(queries)
    # In this order every branch of the trie is one range of rows.
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    left, right = _Letters(queries), _Letters(words)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def compare(low: int, high: int, q: np.ndarray) -> None:
        step = max(1, (1 << 18) // len(q))
        for start in range(low, high, step):
            rows = np.arange(start, min(high, start + step))
            a, b = np.repeat(q, len(rows)), np.tile(rows, len(q))
            change = counts[b] - asked[a]
            fits = (np.maximum(change, 0).sum(axis=1) <= 1) & (np.minimum(change, 0).sum(axis=1) >= -1)
            found.append((a[fits], order[b[fits]]))

    def descend(level: int, low: int, high: int, q: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if level == LEVELS or (high - low) * len(q) <= LEAF_PAIRS:
            if len(q):
                compare(low, high, q)
            return
        values, starts = np.unique(counts[low:high, level], return_index=True)
        for value, start, end in zip(values, starts, [*starts[1:], high - low]):
            change = value - asked[q, level]
            more, less = surplus + np.maximum(change, 0), deficit + np.maximum(-change, 0)
            open_ = (more <= 1) & (less <= 1)
            descend(level + 1, low + start, low + end, q[open_], more[open_], less[open_])

    none = np.zeros(len(queries), dtype=np.int8)
    if words and queries:
        descend(0, 0, len(words), np.arange(len(queries)), none, none)
    empty = np.zeros(0, dtype=np.int64)
    a, b = (np.concatenate([empty, *(pair[k] for pair in found)]) for k in (0, 1))
    steps = range(0, len(a), 1 << 18)
    near = np.concatenate([empty.astype(bool), *(near_pairs(left, right, a[k : k + (1 << 18)], b[k : k + (1 << 18)]) for k in steps)])
    return a[near], b[near]


def _search_shards(left: pa.Table, right: pa.Table) -> pa.Table:
    """For each word of two shards how many words of the other are near, and the most frequent of those."""
    tables = [(t.column("word").to_pylist(), t.column("n").to_numpy()) for t in (left, right)]
    (asking, asking_n), (words, words_n) = tables
    a, b = search_trie(words, asking)
    out: list[list] = [[], [], [], []]
    # A shard searched against itself gives every pair in both directions already.
    same = left.num_rows and right.num_rows and left.column("shard")[0] == right.column("shard")[0]
    for own, names, near, near_names, near_n in [(a, asking, b, words, words_n)] + ([] if same else [(b, words, a, asking, asking_n)]):
        rank = sorted(range(len(near_names)), key=lambda k: (-near_n[k], near_names[k]))
        place = np.empty(len(rank), dtype=np.int64)
        place[rank] = np.arange(len(rank))
        order = np.lexsort((place[near], own))
        rows, starts, sizes = np.unique(own[order], return_index=True, return_counts=True)
        best = near[order][starts]
        out[0] += [names[k] for k in rows]
        out[1] += sizes.tolist()
        out[2] += near_n[best].tolist()
        out[3] += [near_names[k] for k in best]
    types = (pa.string(), pa.int64(), pa.int64(), pa.string())
    return pa.table([pa.array(c, t) for c, t in zip(out, types)], ["word", "n_near", "form_n", "form"])


def _in_shards(words: DataFrame, levels: int) -> DataFrame:
    """Adds ``path`` (the first ``levels`` counts, four bits each), ``part`` and ``shard``."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist())[:, :levels].astype(np.int64)
            path = counts @ (1 << 4 * np.arange(levels, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(path)], ["word", "n", "path"])

    found = stored(words.select("word", "n").mapInArrow(placed, "word string, n long, path long"))
    parts = found.groupBy("path").agg(F.ceil(F.count("*") / SHARD_WORDS).alias("parts"))
    found = found.join(parts, "path").withColumn("part", F.pmod(F.xxhash64("word"), "parts"))
    return found.select("word", "n", "path", "part", F.concat_ws(".", "path", "part").alias("shard"))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n``: how many words are one edit away, and the most frequent of them.

    ``words`` holds distinct ``word`` values of Latin letters and their ``n``.
    Ties go to the first word in code-point order. Words with no near word are
    left out.
    """
    prepare(words.sparkSession)
    # Each level parts a shard about threefold.
    levels = min(LEVELS - 2, 2 + round(math.log(1 + words.count() / SHARD_WORDS, 3)))
    placed = stored(_in_shards(words, levels))
    steps = [0, *(1 << 4 * k for k in range(levels))]
    moves = sorted({up - down for up in steps for down in steps if up >= down})
    shards = placed.select("path", "part", "shard").distinct()
    other = shards.select(F.col("path").alias("to"), F.col("part").alias("to_part"), F.col("shard").alias("to_shard"))
    pairs = shards.withColumn("to", F.explode(F.array(*[F.col("path") + m for m in moves]))).join(other, "to")
    pairs = stored(pairs.where("path <> to OR part <= to_part").select("shard", "to_shard"))
    words = placed.select("word", "n", "shard")
    left = words.join(pairs, "shard").select("word", "n", "shard", F.col("shard").alias("a"), F.col("to_shard").alias("b"))
    right = words.join(pairs.withColumnsRenamed({"shard": "from_shard", "to_shard": "shard"}), "shard")
    right = right.select("word", "n", "shard", "from_shard", F.col("shard").alias("b")).toDF("word", "n", "shard", "a", "b")
    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(_search_shards, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every row of ``words``.

    ``form`` is the most frequent near word, if it is ``ratio`` times as
    frequent as the word or more, else null. ``root`` is the last word reached
    by following forms. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"))
    near = near_words(words)
    found = words.join(near, "word", "left")
    usual = F.col("form_n") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(usual, F.col(c)).alias(c) for c in ("form", "form_n")]))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each pass doubles how far a root lies from its word.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if not roots.where("next IS NOT NULL").limit(1).count():
            break
        roots = roots.drop("next")
    found = found.join(roots.drop("next"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The variants among all words of the texts with ``min_chars`` letters and ``min_count`` occurrences or more."""
    return group_variants(count_words(docs, text_col, min_chars).where(F.col("n") >= min_count), ratio)


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the whole texts of all documents."""
    return spelling_variants(read_table(spark, folder, "documents"))
