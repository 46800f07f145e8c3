"""Toxicity scores from a weighted finite-state pattern grammar.

One transducer reads words and writes symbols: insult, threat, target,
negation, reported speech. A second one reads the symbols of a clause in order
and writes what the clause says: an insult aimed at somebody, a denied or a
reported one, a threat against somebody, or a plain insult. Everyday words are
plain insults only in a pile of them: who takes out the trash, or sees a clown,
insults nobody. Words that labelled clean texts do not use need no company.

The grammar starts with common insults. Labelled texts add the stems that
toxic texts use and others do not, and set the weight of each clause type.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, prepare, read_table, remainder, stored, unpacked

# The most labelled texts that the grammar is fitted on.
LABELLED_TEXTS = 20_000
# The most learned stems, best first.
LEARNED_STEMS = 5_000
TOXIC_FROM = 0.7

INSULTS = (
    "asshole bastard bitch clown cretin degenerate disgusting dumbass fool idiot idiotic imbecile jerk loser lowlife moron moronic"
    " pathetic pig prick scum scumbag stupid swine trash vermin worthless"
    " abschaum arschloch dummkopf idioten trottel versager widerlich wertlos"
    " abruti connard crétin débile imbécile minable ordure salaud"
    " basura cabrón escoria estúpido gilipollas imbécil inútil patético"
).split()
THREATS = "kill murder hurt destroy beat stab shoot hang burn umbringen töten schlagen tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your yours yourself u he she him her they them these those du dich dir ihr euch tu toi vous te ti usted ustedes vosotros tú er sie il elle ils elles él ella ellos".split()
# Targets that an insult follows without a verb, as in "you fool".
ADDRESSED = "you u du ihr tu tú toi vous usted ustedes vosotros".split()
# Targets that stand before the verb of a threat, as in "je vais te tuer".
OBJECTS = "dich euch te vous".split()
# Verbs that say what their target is, and both in one word.
VERBS = "are is am was were be been r bist ist seid sind war warst es est sont êtes étais était eres son sois era eras".split()
SHORT_FORMS = "you're he's she's they're".split()
COMPARISONS = "like wie comme como".split()
# Words that may stand between a target and what it is called; so may all adverbs.
ARTICLES = "a an one such ein eine un une una unos unas des".split()
BETWEEN = (
    "the so just all nothing but and or more than as very too quite total complete absolute utter real big little old dirty sick damn damned bloody fucking"
    " ganz und sehr si très et muy tan y"
).split()
NEGATIONS = "not never no isn't aren't wasn't don't doesn't didn't won't nicht kein keine nie niemals pas jamais nunca jamás ni".split()
REPORTS = "said says wrote writes called quoted quote claimed reported sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, CLAUSE_END, ADDRESS, OBJECT, VERB, LIKE, FILLER, ARTICLE, TELLING = (1 << k for k in range(13))
_SYMBOLS = (
    (INSULT, INSULTS), (THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (ADDRESS, ADDRESSED),
    (OBJECT, OBJECTS), (VERB, VERBS), (TARGET | VERB, SHORT_FORMS), (LIKE, COMPARISONS), (FILLER, BETWEEN), (FILLER | ARTICLE, ARTICLES),
)
_HIT = INSULT | THREAT

PLAIN, AIMED, DENIED, REPORTED, THREATENING = range(5)
# Weights of the clause types before any label is seen: bias first, then the five types.
PRIOR_WEIGHTS = np.array([-3.0, 6.0, 7.0, 2.0, 2.0, 6.0])
PRIOR_STRENGTH = 1.0

# States of the clause transducer.
_OPEN, _DENYING, _REPORTING = range(3)
# What an insult needs to be aimed: to come next, after an article too, or after one more word too.
_NOT_AIMED, _NEXT, _NAMING, _DESCRIBING = range(4)
# How many words a negation reaches.
_NEGATION_REACH = 2
# How many words lie at most between a target and its verb, a threat and its target, and an object and its threat.
_VERB_REACH, _THREAT_REACH, _OBJECT_REACH = 2, 5, 2
# How many words apart different insults make a pile.
PILE_WORDS = 200

_PART = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_ADVERB_ENDS = ("ly", "ment", "mente")
_STEM_LENGTHS = range(4, 9)


def stems(word: str) -> Iterator[str]:
    """The beginnings of a word, and the whole word with an end mark."""
    yield from (word[:n] for n in _STEM_LENGTHS if n <= len(word))
    yield word + "$"


class WordTransducer(dict):
    """Words of a text, split at white space, to the symbols they stand for."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned
        self.fixed: dict[str, int] = {}
        for symbol, words in _SYMBOLS:
            for word in words:
                self.fixed[word] = self.fixed.get(word, 0) | symbol

    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        symbols = CLAUSE_END if word[-1] in ".,;:!?|" else 0
        for part in _PART.findall(word.replace("’", "'")):
            symbols |= self.fixed.get(part, FILLER if part.endswith(_ADVERB_ENDS) else 0)
            if any(s in self.learned for s in stems(part)):
                listed = any(self.fixed.get(part[:n], 0) & INSULT for n in range(3, len(part) + 1))
                symbols |= INSULT if listed else INSULT | TELLING
        self[word] = symbols
        return symbols


def read_clause(symbols: list[int]) -> int | None:
    """What a clause says, from the symbols of its words; None if it says nothing toxic."""
    state, reach = _OPEN, 0
    # How many more words may come before the verb of a target, the target of a threat or the threat to an object.
    verb = target = threat = 0
    aimed, likened, threatened = _NOT_AIMED, None, _OPEN
    found = None

    def say(says: int, state: int) -> None:
        nonlocal found
        # The plainest toxic reading of a clause counts.
        if found in (None, DENIED, REPORTED, PLAIN):
            says = (says, DENIED, REPORTED)[state]
            found = says if found is None or says not in (DENIED, REPORTED) else found

    for s in symbols:
        if s & REPORT:
            state = _REPORTING
        elif s & NEGATION and state != _REPORTING:
            state, reach = _DENYING, _NEGATION_REACH + 1
        if s & TARGET:
            if target:
                say(THREATENING, threatened)
            if likened == LIKE:
                say(AIMED, state)
        if s & INSULT:
            if aimed:
                say(AIMED, state)
            elif s & TELLING:
                say(PLAIN, state)
        if s & THREAT:
            if threat:
                say(THREATENING, state)
            target, threatened = _THREAT_REACH + 2, state
        likened = INSULT if s & INSULT else LIKE if s & LIKE and likened == INSULT else None
        if s & VERB and (verb or s & TARGET):
            aimed = _NAMING
        elif s & ADDRESS:
            aimed = _NEXT
        elif aimed == _NAMING and s & ARTICLE:
            aimed = _DESCRIBING
        elif not s & (FILLER | INSULT | NEGATION):
            aimed = _NEXT if aimed == _DESCRIBING else _NOT_AIMED
        verb = _VERB_REACH + 1 if s & TARGET else max(0, verb - 1)
        threat = _OBJECT_REACH + 1 if s & OBJECT else max(0, threat - 1)
        target = max(0, target - 1)
        if state == _DENYING:
            reach -= 1
            state = _DENYING if reach else _OPEN
    return found


def clause_counts(text: str, words: WordTransducer) -> list[int]:
    """How many clauses of each type a text has."""
    counts = [0] * 5
    split = text.lower().split()
    symbols = list(map(words.__getitem__, split))
    array = np.array(symbols, dtype=np.uint16)
    hits = np.flatnonzero(array & _HIT)
    if len(hits):
        insults = np.flatnonzero(array & INSULT).tolist()
        for a, b in zip(insults, insults[1:]):
            if b - a <= PILE_WORDS and _PART.findall(split[a]) != _PART.findall(split[b]):
                symbols[a] |= TELLING
                symbols[b] |= TELLING
        ends = np.concatenate([np.flatnonzero(array & CLAUSE_END), [len(symbols) - 1]])
        for clause in np.unique(np.searchsorted(ends, hits)):
            says = read_clause(symbols[ends[clause - 1] + 1 if clause else 0 : ends[clause] + 1])
            if says is not None:
                counts[says] += 1
    return counts


def _features(counts: np.ndarray) -> np.ndarray:
    """The first clause of a type says most, each further one less."""
    return np.column_stack([np.ones(len(counts)), 1 - 0.3**counts])


@dataclass(frozen=True)
class Grammar:
    """Learned stems with their log-odds, and the weights of the clause types."""

    learned: dict[str, float]
    weights: np.ndarray

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_features(counts) @ self.weights))


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on clause types, drawn towards the prior weights where labels say little."""
    x, w = _features(counts), PRIOR_WEIGHTS.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - toxic) + PRIOR_STRENGTH * (w - PRIOR_WEIGHTS)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(len(w)), gradient)
        w -= np.clip(step, -1, 1)
    return w


def choose_stems(rows: list[tuple[str, int, int]]) -> dict[str, float]:
    """Of nested stems, the longest that still covers the toxic texts of the shorter one."""
    toxic = {stem: t for stem, t, _ in rows}
    widest: dict[str, int] = {}
    for stem, t in toxic.items():
        for n in _STEM_LENGTHS:
            if n < len(stem.rstrip("$")) or (stem.endswith("$") and n == len(stem) - 1):
                widest[stem[:n]] = max(widest.get(stem[:n], 0), t)
    return {stem: math.log((t + 0.5) / (c + 0.5)) for stem, t, c in rows if widest.get(stem, 0) < 0.95 * t}


def learn_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Grammar:
    """Fit the grammar on up to ``LABELLED_TEXTS`` documents with a ``toxic`` label of 0 or 1.

    ``labels`` has the id and ``toxic``; rows without either are left out, and
    an id with several labels is toxic if one of them says so. Without labels
    the grammar keeps its own insults and prior weights.
    """
    spark = docs.sparkSession
    prepare(spark)
    label = labels.select(F.col(id_col).alias("id"), "toxic").where("id IS NOT NULL AND toxic IN (0, 1)")
    label = label.groupBy("id").agg(F.max("toxic").cast("long").alias("toxic"))
    sample = label.orderBy(F.xxhash64("id"), "id").limit(LABELLED_TEXTS)
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    texts = stored(docs.select(F.col(id_col).alias("id"), text).join(F.broadcast(sample), "id").select("text", "toxic"))
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n:
        return Grammar({}, PRIOR_WEIGHTS)

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = set(_PART.findall(text.as_py().lower()))
                found[toxic].update({s for w in words for s in stems(w)})
            # Stems that occur in one toxic text, or in none, cannot be told from chance.
            kept = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_pydict({"stem": kept, "toxic": [found[1][s] for s in kept], "clean": [found[0][s] for s in kept]})

    counted = texts.mapInArrow(count_stems, "stem string, toxic long, clean long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # The chance that so many of a stem's texts are toxic at the base rate, against the number of stems looked at.
    base = max(n_toxic, 1) / n
    surprise = F.col("toxic") * math.log(1 / base) - F.col("clean") * 3
    telling = counted.where((F.col("toxic") >= 3) & (F.col("clean") * 200 <= F.col("toxic")) & (surprise >= math.log(1e6) + 3))
    rows = telling.orderBy(F.desc("toxic"), "clean", "stem").limit(LEARNED_STEMS).collect()
    learned = choose_stems([tuple(r) for r in rows])

    def count_clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTransducer(learned)
        for batch in batches:
            counts = [clause_counts(t.as_py(), words) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.list_(pa.int64())), batch.column(1)], ["counts", "toxic"])

    seen = texts.mapInArrow(count_clauses, "counts array<long>, toxic long").groupBy("counts", "toxic").count().collect()
    times = [r["count"] for r in seen]
    counts = np.repeat(np.array([r["counts"] for r in seen]), times, axis=0)
    return Grammar(learned, fit_weights(counts, np.repeat([r["toxic"] for r in seen], times)))


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.7 on).

    Null and empty texts get the score of a text without matched clauses.
    Columns of these names are replaced.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        words = _transducer(grammar)
        counts = [clause_counts((t.as_py() or b"").decode("utf-8", "replace"), words) for t in texts]
        return pa.array(grammar.scores(np.array(counts).reshape(-1, 5)))

    rows = packed(docs).withColumn("found", score(F.col("row")[text_col].cast("binary")))
    return unpacked(rows, docs.columns, score=F.col("found"), predicted=(F.col("found") >= TOXIC_FROM).cast("int"))


_TRANSDUCERS: dict[int, tuple[Grammar, WordTransducer]] = {}


def _transducer(grammar: Grammar) -> WordTransducer:
    """The word transducer of a grammar, kept between the batches of a task."""
    held = _TRANSDUCERS.get(0)
    if held is None or held[0] is not grammar:
        held = _TRANSDUCERS[0] = (grammar, WordTransducer(grammar.learned))
    return held[1]


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(remainder(F.col("doc_id"), 3) != 1)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the toxic ones, by a grammar fitted on two thirds of the labels."""
    scored = score_toxicity(packed(docs).select("row", F.col("row")["text"].alias("text")), learn_grammar(docs, _training_labels(labels)))
    return unpacked(scored.where("predicted = 0"), docs.columns)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar fitted on documents outside the held-out third."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grammar = learn_grammar(docs, _training_labels(read_table(spark, folder, "labels")))
    return score_toxicity(docs, grammar).select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score", "predicted")
