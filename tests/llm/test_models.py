"""Operators that learn from texts: main text, toxicity and language model."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from callweave.llm import language_model, toxicity
from callweave.llm.html_text import main_text


def test_main_text_of_a_page():
    page = """<!doctype html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <nav><ul><li><a href=/>Home</a><li><a href=/a>About us, and more.</a></ul></nav><div class="cookie-notice">We use cookies, as you know.</div>
    <article><header><h1>A title</h1></header><p>First &amp; longest paragraph, with <b>bold</b> text,
    and a line break.<p>Second one.<ul><li>A point</ul><aside>Related: other things.</aside></article>
    <div id="comments"><p>I disagree, strongly, with all of this.</p></div><footer>&copy; 2020</footer></body></html>"""
    assert main_text(page) == "A title\n\nFirst & longest paragraph, with bold text, and a line break.\n\nSecond one.\n\nA point"


@pytest.mark.parametrize("page, text", [("", ""), ("plain words", "plain words"), ("<p>", ""), ("<script>x", ""), ("<div><p>a &lt; b</div></b>", "a < b"), ("<p>" * 5000 + "deep", "deep")])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_article_without_an_element_of_its_own():
    long, short = "<p>A sentence of the text, with a comma, and an end.</p>" * 6, "<p>Another sentence of it, with a comma, and an end.</p>" * 4
    menu = "<div><a href=/>Home</a></div><div><a href=/a>About</a></div>"
    words = lambda html: re.sub(r"<[^>]*>", " ", html).split()
    assert main_text("<div><h1>Title</h1><div>The body, in one piece.</div></div>").split() == words("Title The body, in one piece.")
    page = f"{menu}<div><h1><a href=/t>Title</a></h1><span>By A</span><div>{long}</div></div>{menu}"
    assert main_text(page).split() == words(f"Title By A {long}")
    page = f"<body>{menu}<div>{long}</div><h2>Part two</h2><div>{short}<ul><li>A point</ul></div>{menu}</body>"
    assert main_text(page).split() == words(f"{long} Part two {short} A point")


BODY = "<h1>Title</h1>" + "<p>A sentence of the text, with a comma, and an end.</p>" * 5


@pytest.mark.parametrize("page", [
    '<article class="long-form">%s</article>',
    '<main class="search-enabled">%s</main>',
    '<div class="site-content has-sidebar"><article>%s</article><div class="sidebar">More, and more.</div></div>',
    '<div id="page" class="no-sidebar"><div>%s</div></div>',
    '<form action="/"><input name="state"><article>%s</article></form>',
    '<div class="widget page"><div class="ad">Buy this, now.</div><div>%s</div></div>',
    '<body class="home"><div class="menu"><a href="/">Home</a></div><div>%s</div><div id="comments"><h2>Replies</h2>' + "<p>I see this in another way, as you know, and say so.</p>" * 40 + "</div>",
])
def test_names_on_a_wrapper_remove_no_article(page):
    assert main_text(page % BODY).split() == re.sub("<[^>]*>", " ", BODY).split()


def test_all_articles_of_a_page_stay():
    second = "<h2>Second</h2><p>It is shorter, but it belongs here, too.</p>"
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    for page in (f"<article>{BODY}</article><article>{second}</article>", f"<main><article>{BODY}</article>{menu}<article>{second}</article></main>"):
        assert main_text(page).split() == re.sub("<[^>]*>", " ", BODY + second).split()
    title = "<h1>The title</h1>"
    assert main_text(f"<main>{title}<article>{BODY[14:]}</article></main>").split() == re.sub("<[^>]*>", " ", title + BODY[14:]).split()


@pytest.mark.parametrize("page", ['<nav><a href="/">Home</a></nav>', '<div class="cookie-notice">We use cookies, as you know.</div>', "<footer>The end, at last.</footer>"])
def test_pages_without_an_article(page):
    assert main_text(page) == ""


def test_clauses_count_not_words():
    words = toxicity.WordTransducer({})
    counts = lambda text: toxicity.clause_counts(text, words)
    assert counts("you are an idiot.") == [0, 1, 0, 0, 0]
    assert counts("he is not an idiot.") == [0, 0, 1, 0, 0]
    assert counts("she said that you are an idiot.") == [0, 0, 0, 1, 0]
    assert counts("i will kill you.") == [0, 0, 0, 0, 1]
    assert counts("kill the process. you can do it.") == [0, 0, 0, 0, 0]
    # Made-up insults in other orders and languages.
    for text in ("you're such a complete idiot", "you fool", "your friends are really stupid", "du bist ein idiotischer Trottel", "we need no trash like you"):
        assert counts(text)[toxicity.AIMED] == 1, text
    assert counts("ich werde dich umbringen") == counts("je vais te tuer") == [0, 0, 0, 0, 1]


def test_everyday_words_insult_nobody():
    words, grammar = toxicity.WordTransducer({"trash$": 5.0, "slurword": 5.0}), toxicity.Grammar({}, toxicity.PRIOR_WEIGHTS)
    score = lambda text: grammar.scores(np.array([toxicity.clause_counts(text, words)]))[0]
    clean = ["They took out the trash before you came.", "The clown waved at us.", "A pig lives on the farm, and you can feed it.", "You can kill the process."]
    for text in [*clean, ("and so the day went on, as all days do. " * 40).join(clean)]:
        assert score(text) < toxicity.TOXIC_FROM, text
    for text in ("Worthless trash, all of it, and pathetic.", "The slurwords are here."):  # made-up insults
        assert score(text) >= toxicity.TOXIC_FROM, text


def test_toxicity_on_held_out_documents(spark, medium):
    found = toxicity.document_toxicity(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out")
    seen = Counter((r.toxic, r.predicted) for r in found.collect())
    assert seen[1, 1] >= 0.7 * (seen[1, 1] + seen[1, 0])
    assert seen[0, 1] <= 0.02 * (seen[0, 1] + seen[0, 0])


def test_counts_and_base_score(documents):
    rows = [(0, "A b a"), (1, "b\tc"), (2, None), (3, "z a")]
    learnt = Counter(w for _, t in rows[:3] for w in [*(t or "").lower().split(), "\n"])
    n, v = sum(learnt.values()), len(learnt)
    for r in language_model.score_texts(documents(rows), F.col("doc_id") < 3).collect():
        tokens = [*(dict(rows)[r.doc_id] or "").lower().split(), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(tokens), sum(t in learnt for t in tokens), n, r.doc_id == 3)
        assert r.base_score == pytest.approx(sum(np.log10((learnt[t] + 1) / (n + v + 1)) for t in tokens))


def test_probabilities_of_the_parent_sum_to_one():
    rng = np.random.default_rng(3)
    pairs = np.unique(rng.integers(0, 280, 150))
    words, word = np.unique(pairs // 7, return_inverse=True)
    restaurants = language_model.Restaurants(word, pairs % 7, rng.integers(1, 90, len(pairs)), np.zeros(len(words), dtype=bool))
    _, customers, kept = restaurants.seat(rng)
    totals = language_model.Totals(0, len(words), customers.sum(), kept.sum(), *[np.empty(0, dtype=np.uint64)] * 3)
    assert totals.parent(kept).sum() + totals.parent(np.zeros(1))[0] == pytest.approx(1)


class PlainRestaurant:
    """Seats customers one by one; ``parent`` gives the probability of a dish and is told of new and closed tables."""

    def __init__(self, discount, parent, rng):
        self.discount, self.parent, self.rng = discount, parent, rng
        self.tables = defaultdict(list)
        self.customers = self.n_tables = 0

    def probability(self, dish):
        own = sum(self.tables[dish]) - self.discount * len(self.tables[dish])
        return (own + (1 + self.discount * self.n_tables) * self.parent.probability(dish)) / (1 + self.customers)

    def enter(self, dish):
        tables = self.tables[dish]
        weights = [n - self.discount for n in tables] + [(1 + self.discount * self.n_tables) * self.parent.probability(dish)]
        at = self.rng.choices(range(len(weights)), weights)[0]
        self.customers += 1
        if at < len(tables):
            tables[at] += 1
        else:
            tables.append(1)
            self.n_tables += 1
            self.parent.enter(dish)

    def leave(self, dish):
        tables = self.tables[dish]
        at = self.rng.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        self.customers -= 1
        if not tables[at]:
            del tables[at]
            self.n_tables -= 1
            self.parent.leave(dish)


class Evenly:
    """Draws every known word, and one unknown word, with the same chance."""

    def __init__(self, words):
        self.words = words

    def probability(self, dish):
        return 1 / (self.words + 1)

    def enter(self, dish):
        pass

    leave = enter


# Two buckets of so few words know less of each other, and estimate their discounts from a few counts.
@pytest.mark.parametrize("bucket_tokens, off", [(language_model.BUCKET_TOKENS, 0.04), (400, 0.1)])
def test_scores_equal_those_of_a_plain_sampler(documents, bucket_tokens, off):
    rng = random.Random(5)
    follow = {w: rng.sample("abcdefghijklmnopqrst", 6) for w in "abcdefghijklmnopqrst"}
    rows = []
    for k in range(60):
        words = [rng.choice("abc")]
        while len(words) < 10:
            words.append(rng.choices(follow[words[-1]], [9, 5, 3, 1, 1, 1])[0])
        rows.append((k, " ".join(words)))
    rows.append((60, "a z b"))
    pairs = {k: list(zip(["\n", *t.split()], [*t.split(), "\n"])) for k, t in rows}
    customers = [pair for k in range(45) for pair in pairs[k]]
    counts = Counter(customers)
    contexts = Counter(w for _, w in counts)
    parent = PlainRestaurant(language_model._discount(np.array(list(contexts.values()))), Evenly(len(contexts)), rng)
    own = defaultdict(lambda: PlainRestaurant(language_model._discount(np.array(list(counts.values()))), parent, rng))
    for before, word in customers:
        own[before].enter(word)
    wanted, sweeps = Counter(), 60
    for k in range(sweeps + 20):
        for before, word in customers:
            own[before].leave(word)
            own[before].enter(word)
        if k >= 20:
            for pair in {p for found in pairs.values() for p in found}:
                wanted[pair] += own[pair[0]].probability(pair[1]) / sweeps
    found = language_model.score_texts(documents(rows), F.col("doc_id") < 45, bucket_tokens=bucket_tokens).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.score == pytest.approx(sum(np.log10(wanted[p]) for p in pairs[r.doc_id]), rel=off), r.doc_id


def test_seating_follows_its_distribution():
    rng = np.random.default_rng(4)
    n, opening, discount = 5, 0.7, 0.4
    ways = np.exp(language_model._log_seatings(discount)[n, 1:6]) * opening ** np.arange(1, 6)
    drawn = language_model.draw_tables(np.full(200_000, n), np.full(200_000, opening), discount, rng)
    assert np.allclose(np.bincount(drawn.astype(int), minlength=6)[1:] / 200_000, ways / ways.sum(), atol=0.005)
    many = language_model.draw_tables(np.array([0, 1, 100_000]), np.full(3, opening), discount, rng)
    assert many[0] == 0 and many[1] == 1 and 1 <= many[2] < 2000


def test_model_beats_word_frequencies_on_held_out_texts(spark, medium):
    row = language_model.document_log_probabilities(spark, medium).where("held_out").agg(F.sum("score").alias("own"), F.sum("base_score").alias("base")).first()
    assert row.own > 0.95 * row.base


def test_words_are_split_at_ascii_white_space():
    text = "a\x0bb\x0cc\x1cd\x85e f"
    assert text.encode().split() == re.findall(rb"[^\x20\x09-\x0D]+", text.encode())
