"""Operators against plain versions that compare everything with everything."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from callweave.llm import byte_bpe, contamination, line_dups, neighbours, personal_data, shards, simhash_dups

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def texts(spark, medium):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text").collect()]


def plain_fingerprint(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(documents, texts):
    rows = texts[:400] + [(10_000, None), (10_001, ""), (10_002, texts[0][1] + " end")]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    out = simhash_dups.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{p:016x}", root(i)) for i, p in prints.items()}


def test_every_pair_within_three_bits_is_linked(spark):
    rng = np.random.default_rng(1)
    bases = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, 3, replace=False)) for b in bases]
    both = np.array([*map(int, bases), *near], dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(list(zip(both, range(600))), "fp long, node long")
    filed = nodes.select(simhash_dups._ring_keys().alias("key"), "fp", "node").repartition("key").sortWithinPartitions("key", "fp")
    links = {tuple(sorted(r)) for r in filed.mapInArrow(simhash_dups._bucket_links, "a long, b long").collect()}
    assert links == {(k, k + 300) for k in range(300)}


def test_tokens_equal_the_library_and_decode_back(documents, texts, odd_pairs):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb"))}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = texts[:200] + [(20_000 + k, t) for k, (_, t) in enumerate(odd_pairs)] + [(30_000, "<|endoftext|> don't"), (30_001, "12 ab, c'd  \n\n e" * 20_000)]
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(documents(rows))).collect()
    want = dict(rows)
    for r in coded:
        text = want[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode() and r.n_tokens * 4 == len(r.token_ids)


def test_safe_pieces_do_not_change_tokens(texts):
    ranks = byte_bpe._encoding(byte_bpe._rank_lines(None))
    for text in [t for _, t in texts[:60] if t] + ["it's 'll we'd  3a é_é　 ​.\n \n x" * 9]:
        ids = [i for part in byte_bpe.encode_text(ranks, text, piece_chars=7) for i in part]
        assert ids == ranks.encode_ordinary(text)


def test_shared_lines(documents, texts):
    # Made-up lines around the bounds: too short, of white space, in other letter case.
    rows = texts[:500] + [(40_000 + k, "A shared Line of some length \n\nshort\n" + "\t a shared line OF some length\nown %d" % k) for k in range(4)] + [(41_000, None)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    for r in line_dups.drop_shared_lines(documents(rows)).collect():
        lines = (dict(rows)[r.doc_id] or "").split("\n")
        gone = [len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != r.doc_id for x in lines]
        assert r.text == "\n".join(x for x, g in zip(lines, gone) if not g)
        assert (r.n_lines, r.n_dropped) == (len(lines), sum(gone))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(documents, texts):
    # Made-up addresses and numbers, none of a real person.
    odd = "a@b.c x@y@z.de @q 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 4111 1111 1111 1111 4111-1111-1111-1112 +49 (30) 1234-5678 +1 2 é+44 20 7946 0958 a.@b..c a@b.c.d@e.f"
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[ -]", "", s)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    rows = texts + [(50_000, odd), (50_001, None), (50_002, "DE89370400440532013000 is the bank account")]
    out = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(documents(rows)).collect()}
    for i, t in rows:
        found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, ok)) in enumerate(plain.items()) for m in re.finditer(pattern, t or "") if ok(m[0])]
        assert [s for s in out[i] if s[0] in plain] == [(kind, a, b) for a, _, kind, b in sorted(found)]
    assert ("iban", 0, 22) in out[50_002]


def test_account_numbers_before_capitals_and_numbers():
    # Published example numbers, none of a real account.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    text = f"IBAN {german} BIC COBADEFFXXX, {british} {german} 2024 EUR, {german}5, {german[:-1]}1 BIC"
    assert [text[s["start"] : s["end"]] for s in personal_data.find_spans(text) if s["kind"] == "iban"] == [german, british, german]


def test_neighbours_recall_and_order(spark, medium):
    df = spark.read.parquet(f"{medium}/embeddings.parquet")
    rows = df.collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for k in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[k]).sum(axis=1)
        best = [i for _, i in sorted((-s, i) for s, i in zip(scores, ids) if i != ids[k])[:20]]
        mine = found[ids[k]]
        assert mine == sorted(mine, key=lambda x: (-x[1], x[0])) and len(mine) == 20
        assert all(abs(s - scores[ids == i][0]) < 1e-12 for i, s in mine)
        hits += len({i for i, _ in mine} & set(best))
    assert hits >= 0.9 * 20 * len(found)


def test_shards_are_even_and_gapless(documents, texts):
    rows = texts + [(60_000 + k, "the same text in many rows") for k in range(2000)]
    out = shards.shard_by_size(documents(rows)).collect()
    size, slots, groups = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in out:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        groups[dict(rows)[r.doc_id]].add(r.shard)
    mean, largest = sum(size.values()) / 40, max(r.size for r in out)
    assert sorted(size) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(abs(s - mean) for s in size.values()) <= largest + mean / 100


def test_benchmark_passages(spark, documents):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    items = [[word() for _ in range(n)] for n in (5, 12, 40, 40, 80)]
    noise = lambda n: [word() for _ in range(n)]
    changed = items[3][:20] + ["other"] + items[3][21:]  # 31 of 41 windows shared: below the bound
    close = items[4][:2] + ["other"] + items[4][3:]
    docs = [noise(50) + items[0] + noise(9), items[1], noise(300) + [w.upper() for w in items[2]], changed, noise(20) + close + noise(20), noise(200), items[2][:30]]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = contamination.find_benchmark_passages(documents([(k, " ".join(t)) for k, t in enumerate(docs)]), table).collect()

    def similarity(a, b):  # no shingle here is shared by two items or repeated, so all weigh the same
        a, b = ({" ".join(x[k : k + 5]).lower() for k in range(len(x) - 4)} for x in (a, b))
        return len(a & b) / len(a | b)

    want = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            n = min(len(item), len(doc))
            best = max(similarity(doc[k : k + n], item) for k in range(len(doc) - n + 1))
            if best >= 0.8:
                want[d, i] = round(best, 9)
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == want and len(want) == 4


def test_benchmark_passages_with_one_word_changed(spark, documents, monkeypatch):
    rng = np.random.default_rng(6)
    items = [[f"w{x}" for x in rng.integers(0, 10**9, 54)] for _ in range(400)]
    docs = [(k, " ".join(["before", *t[:27], "other", *t[28:], "after"])) for k, t in enumerate(items)]
    # Every second item stands in the benchmark twice.
    rows = [(k, " ".join(t)) for k, t in enumerate(items)] + [(k + 1000, " ".join(t)) for k, t in enumerate(items) if k % 2]
    table = spark.createDataFrame(rows, "item_id long, text string")
    pairs = lambda: {(r.doc_id, r.item_id): (round(r.similarity, 9), r.first_word) for r in contamination.find_benchmark_passages(documents(docs), table).collect()}
    found = pairs()
    assert found == {(k % 1000, k): (round(45 / 55, 9), 1) for k, _ in rows}
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 250)
    assert pairs() == found


def test_digests(spark, medium):
    row = personal_data.document_personal_data(spark, medium).where("n_email = 1 AND n_ip + n_card + n_phone = 0 AND NOT spans LIKE '%,%'").first()
    assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
