"""Hard negatives for contrastive training, mined by threshold joins.

For an anchor, the rows of its own label with the largest inner products are
its positives. Rows of other labels that score a stated share of a positive's
score are hard negatives for that pair.

Both searches ask for the best rows of a window of scores. A first threshold,
estimated from a sample, keeps the join small; windows that do not fill are
searched again with a lower one, down to the lower end of the window. The
threshold join works like this for each batch of rows:

* the dimensions are put in order of their weight, and a row is listed under
  the first of them only, until the norm of the rest cannot reach the
  threshold by itself;
* partial scores are summed over the lists, a slice of dimensions at a time,
  and pairs are dropped once the norms of what remains cannot lift them over
  the threshold;
* the pairs that are left get their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.llm.common import prepare, read_table, stored

SLICES = 4
SAMPLE_ROWS = 4096
# Numbers in the anchors that one pass over the rows carries along: 16 MB.
ANCHOR_NUMBERS = 2_000_000
ANCHORS_AT_ONCE = 128
# The first threshold aims at this many times the rows a window needs.
AMPLE = 3
# A threshold above every score. Below this share of pairs still alive, their exact scores cost less than further slices.
CLOSED = 2**60
FEW_PAIRS = 0.05
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "anchor_id long, window long, positive_id long, positive_score long, id long, score long"


@dataclass
class Asked:
    """Anchors and, for each of them, the same number of score windows; a window whose threshold is above its end is closed."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray
    positive_scores: np.ndarray
    threshold: np.ndarray
    high: np.ndarray
    same_label: bool
    wanted: int


class InvertedRows:
    """The lists of one batch of rows, for thresholds from ``least`` and anchors up to the norm ``longest``."""

    def __init__(self, vectors: np.ndarray, least: float, longest: float):
        values = vectors.astype(np.float64)
        self.dimensions = np.argsort(-(values**2).sum(axis=0), kind="stable")
        values = values[:, self.dimensions]
        self.cuts = np.linspace(0, values.shape[1], SLICES + 1).astype(int)
        rest = self._rest(values)
        listed = (rest[:-1] * longest >= least).sum(axis=0)
        # Rows listed under the most slices come first, so the lists of a slice hold its first rows.
        order = np.argsort(-listed, kind="stable")
        self.rows = order[listed[order] > 0]
        self.listed, self.values, self.rest = listed[self.rows], values[self.rows], rest[:, self.rows]

    def _rest(self, values: np.ndarray) -> np.ndarray:
        """Norms of what follows the start of each slice, and of nothing."""
        return np.sqrt(np.stack([(values[:, c:] ** 2).sum(axis=1) for c in self.cuts]))

    def reaching(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of an anchor and a row whose score may reach the anchor's threshold."""
        x = anchors.astype(np.float64)[:, self.dimensions]
        rest = self._rest(x)
        # Rounding errors stay far below this margin.
        limit = (thresholds - 1e-9 * (1 + rest[0] * self.rest[0].max(initial=0)))[:, None]
        scores = np.zeros((len(x), len(self.rows)))
        for k, (start, end) in enumerate(zip(self.cuts, self.cuts[1:]), 1):
            n = int((self.listed >= k).sum())
            scores[:, :n] += x[:, start:end] @ self.values[:n, start:end].T
            at = np.minimum(self.listed, k)
            alive = scores + rest[at].T * self.rest[at, np.arange(len(at))] >= limit
            if alive.sum() <= FEW_PAIRS * alive.size:
                break
        a, b = np.nonzero(alive)
        return a, self.rows[b]


def _best_in_windows(asked: Asked, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The best rows of one batch for every open window, as columns of ``FOUND``."""
    open_ = asked.threshold <= asked.high
    least = np.where(open_, asked.threshold, np.inf).min(axis=1)
    index = InvertedRows(vectors, least.min(), np.sqrt((asked.vectors.astype(np.float64) ** 2).sum(axis=1).max()))
    for start in range(0, len(asked.ids), ANCHORS_AT_ONCE):
        a, b = index.reaching(asked.vectors[start : start + ANCHORS_AT_ONCE], least[start : start + ANCHORS_AT_ONCE])
        a += start
        fits = (ids[b] != asked.ids[a]) & ((labels[b] == asked.labels[a]) == asked.same_label)
        a, b = a[fits], b[fits]
        scores = np.zeros(len(a), dtype=np.int64)
        for k in range(0, len(a), 1 << 16):
            part = slice(k, k + (1 << 16))
            scores[part] = (asked.vectors[a[part]] * vectors[b[part]]).sum(axis=1)
        order = np.lexsort((ids[b], -scores, a))
        a, b, scores = a[order], b[order], scores[order]
        for w in range(asked.high.shape[1]):
            inside = np.flatnonzero((scores >= asked.threshold[a, w]) & (scores <= asked.high[a, w]))
            rank = np.arange(len(inside)) - np.searchsorted(a[inside], a[inside])
            k = inside[rank < asked.wanted]
            yield asked.ids[a[k]], np.full(len(k), w), asked.positives[a[k], w], asked.positive_scores[a[k], w], ids[b[k]], scores[k]


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype=np.int64)


def _join(rows: DataFrame, asked: Asked) -> DataFrame:
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for found in _best_in_windows(asked, ids, labels, _vectors(batch.column("vector"))):
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], [c.split()[0] for c in FOUND.split(", ")])

    return rows.select("id", "label", "vector").mapInArrow(joined, FOUND)


def _first_thresholds(asked: Asked, low: np.ndarray, sample: pa.Table, count: int) -> np.ndarray:
    """Sets thresholds above which about ``AMPLE`` times the wanted rows of each window should lie; returns the windows' tops."""
    ids, labels, vectors = sample.column("id").to_numpy(), sample.column("label").to_numpy(), _vectors(sample.column("vector")).astype(np.float64)
    rank = AMPLE * asked.wanted * len(ids) / count
    top = asked.high.copy()
    for a, x in enumerate(asked.vectors.astype(np.float64)):
        scores = vectors @ x
        scores = np.sort(scores[(ids != asked.ids[a]) & ((labels == asked.labels[a]) == asked.same_label)])[::-1]
        top[a] = np.minimum(top[a], 2 * max(scores.max(initial=0), 0))
        for w in range(low.shape[1]):
            # Between the top and the first sample row of the window, scores are taken to be spread evenly.
            inside = scores[(scores >= low[a, w]) & (scores <= top[a, w])]
            steps = np.concatenate([top[a, w : w + 1], inside, low[a, w : w + 1]])
            asked.threshold[a, w] = np.floor(np.interp(rank, np.arange(len(steps)), steps))
    asked.threshold = np.where(low > asked.high, CLOSED, np.maximum(asked.threshold, low))
    return top


def _fill_windows(rows: DataFrame, sample: pa.Table, count: int, asked: Asked, low: np.ndarray) -> DataFrame:
    """The first ``wanted`` rows of every window from ``low`` to ``asked.high``, with their ``rank``."""
    top = _first_thresholds(asked, low, sample, count)
    found = None
    while True:
        more = stored(_join(rows, asked))
        found = more if found is None else found.unionByName(more)
        sizes = np.zeros_like(low)
        for r in more.groupBy("anchor_id", "window").count().collect():
            sizes[np.searchsorted(asked.ids, r.anchor_id), r.window] = r["count"]
        done = (asked.threshold == CLOSED) | (asked.threshold <= low) | (sizes >= asked.wanted)
        if done.all():
            break
        # Windows that lack rows are searched again, four times as far down from their top.
        further = top - 4 * np.maximum(top - asked.threshold, 1)
        asked.threshold = np.where(done, CLOSED, np.maximum(further, low))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= asked.wanted)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Components are multiplied by
    ``scale`` and rounded down, so scores are exact integers. A negative has
    another label than the anchor and scores between the two ``percent`` of
    the positive's score. Higher scores come first, ties go to the smaller id.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows without
    an id, label or vector, with an empty vector, with null or non-finite
    components or with a norm above 700,000 take no part. Rows of one id count
    once, with the least of their labels and vectors. Vectors of different
    lengths never meet. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    prepare(spark)
    parts = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), parts.alias("x"), is_anchor.alias("asks"))
    squares = F.aggregate("x", F.lit(0.0), lambda s, x: s + x * x)
    fit = F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("x") > 0) & (squares * scale**2 < 2.0**55)
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fit)
    whole = F.transform("x", lambda x: F.floor(x * scale)).alias("vector")
    rows = rows.select("id", "asks", "label", whole).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"), F.max("asks").alias("asks"))
    rows = stored(rows.select("id", "asks", "row.*", F.size("row.vector").alias("size")))

    found = []
    for size, count, asking in sorted(map(tuple, rows.groupBy("size").agg(F.count("*"), F.count_if("asks")).collect())):
        same = rows.where(F.col("size") == size)
        sample = same.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
        blocks = -(-asking * size // ANCHOR_NUMBERS)
        for block in range(blocks):
            anchors = same.where("asks").where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).orderBy("id").toArrow()
            if anchors.num_rows:
                found.append(_mine_block(same, sample, count, anchors, positives, negatives, percent))
    if not found:
        return spark.createDataFrame([], RESULT)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _mine_block(
    rows: DataFrame, sample: pa.Table, count: int, anchors: pa.Table, positives: int, negatives: int, percent: tuple[int, int]
) -> DataFrame:
    ids, labels, vectors = anchors.column("id").to_numpy(), anchors.column("label").to_numpy(), _vectors(anchors.column("vector"))

    def asked(near: np.ndarray, scores: np.ndarray, high: np.ndarray, same_label: bool, wanted: int) -> Asked:
        return Asked(ids, labels, vectors, near, scores, np.zeros_like(high), high, same_label, wanted)

    one = np.zeros((len(ids), 1), dtype=np.int64)
    best = _fill_windows(rows, sample, count, asked(one, one, one + CLOSED - 1, True, positives), one - CLOSED)
    near, scores = np.zeros((2, len(ids), positives), dtype=np.int64)
    # Without a positive the window stays closed.
    low, high = np.ones_like(near), np.zeros_like(near)
    for r in best.collect():
        at = np.searchsorted(ids, r.anchor_id), r["rank"] - 1
        near[at], scores[at] = r.id, r.score
        low[at], high[at] = -(-percent[0] * r.score // 100), percent[1] * r.score // 100
    found = _fill_windows(rows, sample, count, asked(near, scores, high, False, negatives), low)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return mine_negatives(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
