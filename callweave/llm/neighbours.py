"""Approximate nearest neighbours by inner product with hash-prefix forests.

Each tree gives every vector a long string of hash bits and keeps the strings
sorted. A query descends to the strings that share its longest prefix in each
tree, then all trees ascend together, one bit at a time, until enough
candidates share the prefix. All of them are scored exactly.

The rows are dealt into blocks of bounded size, and so are the queries. Every
block of queries meets every block of rows in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callweave.llm.common import prepare, read_table, stored

TREES = 144
HASH_BITS = 32
# The trees ascend until their shared prefixes cover this many times the block's distinct vectors, repeats counted.
# Vectors without any structure need this much for nine of ten true neighbours; clustered ones reach it deeper down.
EFFORT = 0.45
# Shared prefixes of a small block, which has few vectors near any query.
LEAST_MATCHES = 1500
ROW_BLOCK = 8192
QUERY_BLOCK = 2048


class HashPrefixForest:
    """Sorted hash strings of the distinct vectors of one block."""

    def __init__(self, vectors: np.ndarray, longest: float, trees: int = TREES):
        self.vectors = vectors
        planes = np.random.default_rng(20).standard_normal((vectors.shape[1] + 1, trees * HASH_BITS))
        self.planes, self.trees = planes, trees
        # A further component brings all vectors to one length, so that the angle orders them by inner product.
        missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        codes = self._codes(np.column_stack([vectors, missing]))
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, HASH_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.int64).T.copy()

    def candidates(self, queries: np.ndarray, effort: float = EFFORT):
        """For each query the rows that share its prefix in any tree, at the depth where they are enough."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        n = len(self.vectors)
        low = np.zeros((self.trees, len(queries)), dtype=np.int64)
        high = np.full_like(low, n)
        open_queries = np.arange(len(queries))
        for depth in range(min(HASH_BITS, n.bit_length() + 2), 0, -1):
            free = HASH_BITS - depth
            prefix = codes[:, open_queries] >> free << free
            for t in range(self.trees):
                low[t, open_queries] = np.searchsorted(self.sorted[t], prefix[t], "left")
                high[t, open_queries] = np.searchsorted(self.sorted[t], prefix[t] + (1 << free), "left")
            enough = (high - low)[:, open_queries].sum(axis=0) >= max(effort * n, LEAST_MATCHES)
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        low[:, open_queries], high[:, open_queries] = 0, n
        for q in range(len(queries)):
            found = np.zeros(n, dtype=bool)
            for t in range(self.trees):
                found[self.order[t, low[t, q] : high[t, q]]] = True
            yield np.flatnonzero(found)


def _vectors(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_block(queries: pa.Table, rows: pa.Table, k: int, longest: float) -> pa.Table:
    """The ``k`` nearest rows of one block for each query of one block."""
    found: list[list] = [[], [], []]
    if len(queries) and len(rows):
        ids = rows.column("id").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        distinct, which = np.unique(_vectors(rows)[by_id], axis=0, return_inverse=True)
        # Equal vectors tie, and ties go to small ids, so k and the query itself are all that can count.
        members = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[members], np.arange(len(distinct) + 1))
        forest = HashPrefixForest(distinct, longest)
        query_vectors = _vectors(queries)
        for own, query, near in zip(queries.column("id").to_pylist(), query_vectors, forest.candidates(query_vectors)):
            rough = distinct[near] @ query
            if len(near) > k + 1:
                near = near[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-9 * longest**2]
            exact = (distinct[near] * query).sum(axis=1)
            pairs = [(-s, i) for s, v in zip(exact.tolist(), near) for i in ids[by_id[members[starts[v] : min(starts[v + 1], starts[v] + k + 1)]]].tolist()]
            best = [pair for pair in sorted(pairs) if pair[1] != own][:k]
            found[0] += [own] * len(best)
            found[1] += [i for _, i in best]
            found[2] += [-s for s, _ in best]
    return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of up to ``k`` neighbours of each query.

    ``is_query`` is a condition on the id column. Nearness is the inner
    product in double precision, ties go to the smaller id, and a row is no
    neighbour of itself. Rows without an id and vectors that are null, empty,
    zero or hold null or non-finite components take no part. Rows of one id
    count once, with the least of their vectors. Vectors of different lengths
    are no neighbours.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    fit = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & fit).groupBy("id").agg(F.min("vector").alias("vector"), F.first("asks").alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = stored(rows.withColumns({"size": F.size("vector"), "norm": norm}))
    count, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max("norm")).first()
    row_blocks, query_blocks = -(-count // ROW_BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own)
        return df.select("id", "vector", "size", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["size", "row_block", "query_block"]
    queries = dealt(rows.where("asks"), "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    blocks = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    longest = longest or 0.0
    found = queries.cogroup(blocks).applyInArrow(
        lambda q, r: search_block(q, r, k, longest), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
