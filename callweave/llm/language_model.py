"""Text probabilities by a hierarchical Pitman-Yor model of words.

Every previous word has a restaurant whose customers are the words that follow
it, and whose dishes come from one parent restaurant that all of them share.
The parent draws new words evenly. Gibbs sweeps seat the customers anew: how
many tables serve a word is drawn from its exact distribution given all other
seatings. The last sweeps are averaged; they give the score of a text and its
perplexity.

The work is dealt out three times, in parts of bounded size. Documents are
gathered in chunks, each with its distinct words. The counts of a word and its
contexts go to the bucket that owns the word, which therefore sees all its
customers, seats them and answers the chunks. What the seated words take from
each context is summed by context, and the chunks get these sums as well. The
few words that are frequent enough to fill a bucket are spread over all of
them by context.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import WordHashes, prepare, read_table, remainder, stored

CHUNK_TOKENS = 1_500_000
BUCKET_TOKENS = 3_000_000
# Words with a larger share of all tokens are spread over the buckets. There cannot be more than 2,000 of them.
FREQUENT_SHARE = 1 / 2000
# Sweeps before the averaged ones, and the averaged ones.
BURN_IN = 3
SAMPLES = 4
STRENGTH = 1.0
# White space is no part of a word, so no word has this hash but by chance.
END = xxhash.xxh64_intdigest(b"\n")
_EXACT = 64
# Weights of seatings held at once.
_WEIGHTS = 400_000
_HALF = np.uint64(32)


def _log_seatings(discount: float) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, by n and t."""
    ways = np.full((_EXACT + 1, _EXACT + 1), -np.inf)
    ways[0, 0] = 0
    for n in range(1, _EXACT + 1):
        t = np.arange(1, n + 1)
        with np.errstate(divide="ignore"):
            joined = ways[n - 1, t] + np.log(np.maximum(n - 1 - discount * t, 0))
        ways[n, t] = np.logaddexp(ways[n - 1, t - 1], joined)
    return ways


def draw_tables(customers: np.ndarray, opening: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that serve each dish, given its customers and the weight ``opening`` of a new table.

    Exact for the first 64 customers of a dish. Further ones sit down in groups
    that grow by a quarter, each with the chances that its first customer has.
    """
    ways = _log_seatings(discount)
    first = np.minimum(customers, _EXACT).astype(np.uint8)
    order = np.argsort(first, kind="stable")
    bounds = np.searchsorted(first[order], np.arange(_EXACT + 2))
    tables = (first > 0).astype(np.float64)
    for n in range(2, _EXACT + 1):
        t = np.arange(1, n + 1)
        step = _WEIGHTS // n
        for start in range(bounds[n], bounds[n + 1], step):
            at = order[start : min(start + step, bounds[n + 1])]
            weight = ways[n, t] + np.log(opening[at])[:, None] * t
            weight = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (weight < rng.random(len(at))[:, None] * weight[:, -1:]).sum(axis=1)
    seated, at = _EXACT, np.flatnonzero(customers > _EXACT)
    while len(at):
        group = np.minimum(-(-seated // 4), customers[at] - seated).astype(np.int64)
        chance = opening[at] / (seated - discount * tables[at] + opening[at])
        tables[at] += rng.binomial(group, chance)
        seated += -(-seated // 4)
        at = at[customers[at] > seated]
    return tables


def _packed(values: np.ndarray, kind: str) -> bytes:
    """An array as compressed bytes, the first bytes of all values first."""
    values = np.ascontiguousarray(values, dtype=kind)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def _unpacked(cell: bytes, kind: str) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(cell), dtype=np.uint8)
    return raw.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpacked(cell.as_py(), kind) for cell in column if cell.is_valid)])


def _discount(counts: np.ndarray) -> float:
    """The usual estimate from how many counts are one and two."""
    once, twice = ((counts == n).sum() for n in (1, 2))
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


class Restaurants:
    """The words of one of several buckets, with their customers in every context.

    ``word`` and ``context`` number the words and contexts of each count.
    Hashes deal the words to the buckets, so the other buckets hold about as
    much as this one. Words marked in ``spread`` are dealt by context instead.
    """

    def __init__(self, word: np.ndarray, context: np.ndarray, count: np.ndarray, spread: np.ndarray, buckets: int = 1):
        self.word, self.context, self.count, self.buckets = word, context, count, buckets
        self.parts = np.where(spread, buckets, 1)
        self.many = np.flatnonzero(count > 1)
        self.tables = np.ones(len(count))  # at first, one for each word of a restaurant
        self.discount = _discount(count)
        self.customers = self._customers()
        self.root_discount = _discount(self.customers)
        self.parent_tables = np.minimum(self.customers, 1)

    def _customers(self) -> np.ndarray:
        return np.bincount(self.word, weights=self.tables, minlength=len(self.parts)) * self.parts

    def _everywhere(self, values: np.ndarray) -> float:
        """A sum over the words of all buckets, from those of this one."""
        return (values * (self.buckets / self.parts)).sum()

    def sweep(self, rng: np.random.Generator) -> None:
        """Seat all customers anew, first those of the contexts, then those of their parent."""
        fresh = (STRENGTH + self.root_discount * self._everywhere(self.parent_tables)) / (self._everywhere(self.customers > 0) + 1)
        parent = (self.customers - self.root_discount * self.parent_tables + fresh) / (STRENGTH + self._everywhere(self.customers))
        own = self.tables[self.many]
        others = np.bincount(self.context, weights=self.tables)[self.context[self.many]] - own if len(own) else own
        opening = STRENGTH + self.discount * (own + others * self.buckets)
        self.tables[self.many] = draw_tables(self.count[self.many], opening * parent[self.word[self.many]], self.discount, rng)
        self.customers = self._customers()
        self.parent_tables = draw_tables(self.customers, np.full(len(self.customers), fresh), self.root_discount, rng)

    def seat(self, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Means over the last sweeps: discounted counts, and the customers and discounted customers of each word's parent."""
        own, customers, kept = 0.0, 0.0, 0.0
        for k in range(BURN_IN + SAMPLES):
            self.sweep(rng)
            if k >= BURN_IN:
                own = own + (self.count - self.discount * self.tables) / SAMPLES
                customers = customers + self.customers / self.parts / SAMPLES
                kept = kept + (self.customers - self.root_discount * self.parent_tables) / self.parts / SAMPLES
        return own, customers, kept


@dataclass(frozen=True)
class Totals:
    """Sums over all buckets, and the frequent words with their counts and discounted customers."""

    tokens: float
    words: float
    customers: float
    kept: float
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_kept: np.ndarray

    def parent(self, kept: np.ndarray) -> np.ndarray:
        """Probability of words in the parent restaurant; unseen ones keep nothing."""
        return (kept + (STRENGTH + self.customers - self.kept) / (self.words + 1)) / (STRENGTH + self.customers)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents to chunks: ids, tokens per document, distinct words and the place of each token's word among them."""
    known, held, waiting = WordHashes(), [], 0

    def chunk() -> pa.RecordBatch:
        ids, learns, tokens = zip(*held)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        lengths = np.array([len(t) for t in tokens])
        columns = [pa.array([uuid.uuid4().hex]), pa.array([ids], pa.list_(kind)), pa.array([learns]), pa.array([len(places)])]
        columns += [pa.array([x], pa.binary()) for x in (_packed(lengths, "<u4"), _packed(words, "<u8"), _packed(places, "<u4"))]
        return pa.RecordBatch.from_arrays(columns, ["chunk", "ids", "learns", "n_tokens", "lengths", "words", "places"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for doc, learns, text in zip(*(batch.column(k) for k in range(3))):
            words = (text.as_py() or b"").lower().split()
            tokens = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
            held.append((doc.as_py(), learns.as_py(), np.append(tokens, np.uint64(END))))
            waiting += len(words) + 1
            if waiting >= CHUNK_TOKENS:
                yield chunk()
                held, waiting = [], 0
    if held:
        yield chunk()


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that may be frequent, with their tokens in each chunk."""
    for batch in batches:
        for words, places in zip(batch.column("words"), batch.column("places")):
            counts = np.bincount(_unpacked(places.as_py(), "<u4"))
            often = np.flatnonzero(counts * 2 >= counts.sum() * FREQUENT_SHARE)
            yield pa.RecordBatch.from_arrays([pa.array(_unpacked(words.as_py(), "<u8")[often].view(np.int64)), pa.array(counts[often])], ["word", "n"])


def _owner(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 32-bit hashes; larger hashes have larger buckets."""
    return (hashes.astype(np.uint64) * np.uint64(buckets) >> _HALF).astype(np.int64)


def _contexts(words: np.ndarray) -> np.ndarray:
    """What tells the contexts of one word apart: half of the hash, the half that deals no words."""
    return words.astype(np.uint32)


class Pairs:
    """The distinct pairs of word and previous word in a chunk, by the buckets that own them."""

    def __init__(self, words: np.ndarray, places: np.ndarray, buckets: int, frequent: np.ndarray):
        # A text starts after an end.
        pairs, pair_of = np.unique(places.astype(np.int64) << 32 | np.roll(places, 1), return_inverse=True)
        word, context = pairs >> 32, pairs & 0xFFFFFFFF
        spread = np.isin(words, frequent)[word]
        hashes = words[word] >> _HALF
        hashes[spread] = (hashes[spread] ^ words[context[spread]]) * np.uint64(0x9E3779B97F4A7C15) >> _HALF
        owner = _owner(hashes, buckets)
        order = np.argsort(owner, kind="stable")
        self.word, self.context, self.owner = word[order], context[order], owner[order]
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.of_token = place[pair_of]
        # Where the pairs of another word or bucket start.
        self.starts = np.flatnonzero(np.diff(self.word, prepend=-1) | np.diff(self.owner, prepend=-1))


def _cells(chunk: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(_unpacked(chunk.column(n)[row].as_py(), k) for n, k in (("words", "<u8"), ("places", "<u4"), ("lengths", "<u4")))


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counts of each chunk, cut up by the buckets that own them."""
    for batch in batches:
        for row in range(len(batch)):
            words, places, lengths = _cells(batch, row)
            pairs = Pairs(words, places, buckets, frequent)
            learnt = np.repeat(np.array(batch.column("learns")[row].as_py()), lengths)
            counts = np.bincount(pairs.of_token[learnt], minlength=len(pairs.word))
            fan = np.diff(pairs.starts, append=len(pairs.word))
            owners, cuts = np.unique(pairs.owner, return_index=True)
            cuts = np.append(cuts, len(pairs.word))
            word_cuts = np.searchsorted(pairs.starts, cuts)
            columns = [(words[pairs.word[pairs.starts]], "<u8", word_cuts), (fan, "<u4", word_cuts)]
            columns += [(_contexts(words)[pairs.context], "<u4", cuts), (counts, "<u4", cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners), pa.array([batch.column("chunk")[row].as_py()] * len(owners), pa.string())]
                + [pa.array([_packed(x[a:b], kind) for a, b in zip(at, at[1:])], pa.binary()) for x, kind, at in columns],
                ["bucket", "chunk", "words", "fan", "contexts", "counts"],
            )


_SEATED = pa.schema(
    [("chunk", pa.string()), ("bucket", pa.int64())]
    + [(n, pa.binary()) for n in ("counts", "kept", "own", "contexts", "taken")]
    + [("word", pa.int64())]
    + [(f"sum_{n}", pa.float64()) for n in ("tokens", "words", "customers", "kept")]
)
_SEATED_DDL = (
    "chunk string, bucket long, counts binary, kept binary, own binary, contexts binary, taken binary,"
    " word long, sum_tokens double, sum_words double, sum_customers double, sum_kept double"
)


def _seat(asked: pa.Table, buckets: int, frequent: np.ndarray) -> pa.Table:
    """Seat the words of one bucket.

    Three kinds of rows come out: for each chunk the counts and discounted
    customers of its words and the discounted counts of its pairs; for each
    bucket of contexts what the words take from them; and the sums of all
    words (no ``word``) and of each frequent one.
    """
    bucket = asked["bucket"][0].as_py()
    words, fan, contexts, counts = (_joined(asked[n], k) for n, k in (("words", "<u8"), ("fan", "<u4"), ("contexts", "<u4"), ("counts", "<u4")))
    distinct, word_at = np.unique(words, return_inverse=True)
    pairs, pair_at = np.unique(np.repeat(word_at, fan) << 32 | contexts, return_inverse=True)
    count = np.bincount(pair_at, weights=counts, minlength=len(pairs))
    del words, fan, contexts, counts
    learnt = np.flatnonzero(count)
    word = pairs[learnt] >> 32
    context_ids, context = np.unique(pairs[learnt] & 0xFFFFFFFF, return_inverse=True)
    spread = np.isin(distinct, frequent)
    restaurants = Restaurants(word, context, count[learnt], spread, buckets)
    own_learnt, customers, kept = restaurants.seat(np.random.default_rng(bucket))
    own = np.zeros(len(pairs))
    own[learnt] = own_learnt
    word_count = np.bincount(word, weights=count[learnt], minlength=len(distinct))

    rows, word_end, pair_end = [], 0, 0
    for chunk, cell in zip(asked["chunk"].to_pylist(), asked["fan"]):
        chunk_fan = _unpacked(cell.as_py(), "<u4")
        at = word_at[word_end : word_end + len(chunk_fan)]
        pair = pair_at[pair_end : pair_end + int(chunk_fan.sum())]
        word_end, pair_end = word_end + len(at), pair_end + len(pair)
        rows.append({"chunk": chunk, "bucket": bucket, "counts": _packed(word_count[at], "<i8"), "kept": _packed(kept[at], "<f4"), "own": _packed(own[pair], "<f4")})
    taken = np.bincount(context, weights=count[learnt] - own_learnt, minlength=len(context_ids))
    owners, cuts = np.unique(_owner(context_ids, buckets), return_index=True)
    for owner, a, b in zip(owners.tolist(), cuts, [*cuts[1:], len(context_ids)]):
        rows.append({"bucket": owner, "contexts": _packed(context_ids[a:b], "<u4"), "taken": _packed(taken[a:b], "<f4")})
    sums = {"sum_tokens": word_count.sum(), "sum_words": float((word_count[~spread] > 0).sum()), "sum_customers": customers.sum(), "sum_kept": kept.sum()}
    rows.append(sums)
    for k in np.flatnonzero(spread & (word_count > 0)):
        rows.append({"word": int(distinct[k].view(np.int64)), "sum_tokens": word_count[k], "sum_kept": kept[k]})
    return pa.Table.from_pylist(rows, _SEATED)


def _ask_contexts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """The words of each chunk as contexts, cut up by the buckets that add them up."""
    for batch in batches:
        for chunk, words in zip(batch.column("chunk").to_pylist(), batch.column("words")):
            contexts = np.sort(_contexts(_unpacked(words.as_py(), "<u8")))
            owners, cuts = np.unique(_owner(contexts, buckets), return_index=True)
            cells = [_packed(contexts[a:b], "<u4") for a, b in zip(cuts, [*cuts[1:], len(contexts)])]
            yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array([chunk] * len(owners)), pa.array(cells, pa.binary())], ["bucket", "chunk", "contexts"])


def _add_contexts(asked: pa.Table, parts: pa.Table) -> pa.Table:
    """What all words take from each context that a chunk asks for."""
    contexts, at = np.unique(_joined(parts["contexts"], "<u4"), return_inverse=True)
    taken = np.append(np.bincount(at, weights=_joined(parts["taken"], "<f4"), minlength=len(contexts)), 0.0)
    cells = []
    for cell in asked["contexts"]:
        wanted = _unpacked(cell.as_py(), "<u4")
        place = np.searchsorted(contexts, wanted)
        known = np.append(contexts, 0)[place] == wanted
        cells.append(_packed(np.where(known, taken[place], 0), "<f4"))
    return pa.table([asked["chunk"], asked["bucket"], pa.array(cells, pa.binary())], ["chunk", "bucket", "taken"])


def _scores(chunk: pa.Table, answers: pa.Table, buckets: int, totals: Totals) -> pa.Table:
    """The documents of one chunk with their scores."""
    answers = answers.sort_by("bucket")
    words, places, lengths = _cells(chunk.combine_chunks().to_batches()[0], 0)
    pairs = Pairs(words, places, buckets, totals.frequent)
    count, kept, taken = np.zeros(len(words)), np.zeros(len(words)), np.zeros(len(words))
    asked = pairs.word[pairs.starts]
    count[asked], kept[asked] = _joined(answers["counts"], "<i8"), _joined(answers["kept"], "<f4")
    spread = np.flatnonzero(np.isin(words, totals.frequent))
    at = np.searchsorted(totals.frequent, words[spread])
    count[spread], kept[spread] = totals.frequent_counts[at], totals.frequent_kept[at]
    taken[np.argsort(_contexts(words), kind="stable")] = _joined(answers["taken"], "<f4")
    likely = _joined(answers["own"], "<f4") + (STRENGTH + taken[pairs.context]) * totals.parent(kept)[pairs.word]
    score = np.log10(likely / (STRENGTH + count[pairs.context]))
    base = np.log10((count + 1.0) / (totals.tokens + totals.words + 1))
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64)[places], base[places], score[pairs.of_token])]
    ids, learns = (chunk[n].combine_chunks().flatten() for n in ("ids", "learns"))
    return pa.table([ids, learns, pa.array(lengths.astype(np.int64)), *map(pa.array, sums)], ["id", "learns", "n_tokens", "n_known", "base_score", "score"])


def _totals(seated: DataFrame, frequent: np.ndarray) -> Totals:
    """The sums of all buckets; one row for each frequent word, and one for all words."""
    sums = [F.coalesce(F.sum(f"sum_{n}"), F.lit(0.0)).alias(n) for n in ("tokens", "words", "customers", "kept")]
    rows = seated.where("sum_tokens IS NOT NULL").groupBy("word").agg(*sums).collect()
    whole = next((r for r in rows if r.word is None), None)
    by_word = {r.word: r for r in rows if r.word is not None}
    found = [by_word.get(w) for w in frequent.view(np.int64).tolist()]
    counts, kept = (np.array([r[n] if r else 0.0 for r in found]) for n in ("tokens", "kept"))
    tokens, words, customers, all_kept = (whole[n] if whole else 0.0 for n in ("tokens", "words", "customers", "kept"))
    return Totals(tokens, words + len(by_word), customers, all_kept, frequent, counts, kept)


def score_texts(docs: DataFrame, learns: Column, id_col: str = "doc_id", text_col: str = "text", bucket_tokens: int = BUCKET_TOKENS) -> DataFrame:
    """One row per document with the log10 probability of its text under a model of the rows where ``learns`` holds.

    Tokens are the words between white space, A-Z in lower case, and one end
    per text. Columns: the id, ``held_out`` (not learnt from), ``n_tokens``,
    ``n_known`` (tokens that occur in learnt texts), ``train_tokens``,
    ``base_score`` (add-one word frequencies), ``score`` (this model) and
    ``perplexity`` (per token, from ``score``). Null and empty texts have the
    end as their only token. Repeated rows count and are returned as often as
    they occur; ids may be null. Where nothing is learnt, every word is as likely as any other.
    ``bucket_tokens`` bounds the tokens whose words one task seats.
    """
    prepare(docs.sparkSession)
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learns, F.lit(False)).alias("learns"), F.col(text_col).cast("binary").alias("text"))
    chunks = stored(rows.mapInArrow(_index, f"chunk string, ids array<{kind}>, learns array<boolean>, n_tokens long, lengths binary, words binary, places binary"))
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 1
    buckets = -(-tokens // bucket_tokens)
    often = chunks.select("words", "places").mapInArrow(_frequent, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    often = often.where(F.col("n") * 2 >= tokens * FREQUENT_SHARE).select("word").collect()
    frequent = np.sort(np.array([r.word for r in often], dtype=np.int64).view(np.uint64))

    asked = chunks.mapInArrow(lambda batches: _ask(batches, buckets, frequent), "bucket long, chunk string, words binary, fan binary, contexts binary, counts binary")
    seated = stored(asked.groupBy("bucket").applyInArrow(lambda cells: _seat(cells, buckets, frequent), _SEATED_DDL))
    totals = _totals(seated, frequent)
    parts = seated.where("contexts IS NOT NULL").select("bucket", "contexts", "taken")
    contexts = chunks.select("chunk", "words").mapInArrow(lambda batches: _ask_contexts(batches, buckets), "bucket long, chunk string, contexts binary")
    taken = contexts.groupBy("bucket").cogroup(parts.groupBy("bucket")).applyInArrow(_add_contexts, "chunk string, bucket long, taken binary")
    answers = seated.where("chunk IS NOT NULL").select("chunk", "bucket", "counts", "kept", "own").unionByName(taken, allowMissingColumns=True)
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, found: _scores(chunk, found, buckets, totals), f"id {kind}, learns boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col),
        (~F.col("learns")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(totals.tokens)).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that leaves out every seventh of them."""
    return score_texts(read_table(spark, folder, "documents"), remainder(F.col("doc_id"), 7) != 2)
