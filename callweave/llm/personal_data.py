"""Personal data in whole texts: patterns propose, checksums confirm, context words adjust the score.

E-mail addresses, IP addresses, payment cards and phone numbers that pass
their checks are always reported. Bank account numbers (IBAN) and US social
security numbers are reported when checksum and nearby words make them likely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callweave.llm.common import packed, prepare, read_table, unpacked

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"

# Score of a span that passed its check, before its context is read.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "ssn": 0.3}
# Words near a span that speak for its kind.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "cvv"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "contact"),
    "iban": ("iban", "account", "bank", "transfer", "konto"),
    "ssn": ("ssn", "social security", "social-security"),
}
# Characters of an account number by country; those of other countries may have any length.
IBAN_CHARS = {
    country: int(chars)
    for chars, countries in (x.split(":") for x in (
        "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA"
        " 23:AE,GI,IL,IQ,OM,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM"
        " 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU"
    ).split())
    for country in countries.split(",")
}
# Words near a span that speak for a mere identifier.
COUNTER_CONTEXT = ("version", "order no", "invoice no", "isbn", "tracking")
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_WORD_END = re.compile(r"(?<=[A-Z0-9])(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outwards from each ``@``, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Takes each stretch of dotted numbers four by four."""
    for run in _DOTTED.finditer(text):
        parts, at = run.group().split("."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield at, end
            at = end + 1


def _digits(text: str, start: int, end: int) -> str:
    return "".join(filter("0123456789".__contains__, text[start:end]))


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _digits(text, *m.span())
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(text, *m.span())) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Capitals and numbers may follow an account number, so every word may be its last; the longest that passes counts."""
    at = 0
    while m := _IBAN.search(text, at):
        at = m.start() + 1
        for end in reversed([e.start() for e in _WORD_END.finditer(text, m.start(), min(m.end() + 1, len(text))) if e.start() <= m.end()]):
            account = text[m.start() : end].replace(" ", "")
            if len(account) == IBAN_CHARS.get(account[:2], max(15, len(account))) and mod97(account):
                yield m.start(), end
                at = end
                break


def _ssns(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _SSN.finditer(text))


_FINDERS = {"email": _emails, "ip": _addresses, "card": _cards, "phone": _phones, "iban": _ibans, "ssn": _ssns}


def _score(text: str, kind: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}".lower()
    score = PRIOR[kind]
    if any(re.search(rf"\b{word}", near) for word in CONTEXT[kind]):
        score += 0.5 * (1 - score) if kind != "ssn" else 0.5
    if any(word in near for word in COUNTER_CONTEXT):
        score *= 0.6
    return round(score, 3)


def find_spans(text: str) -> list[dict]:
    """All spans of ``text`` in order of start and kind; offsets count code points, ends are exclusive."""
    found = []
    for rank, kind in enumerate(KINDS):
        for start, end in _FINDERS[kind](text):
            score = _score(text, kind, start, end)
            if rank < len(BASE_KINDS) or score >= LEAST_SCORE:
                found.append((start, rank, {"kind": kind, "start": start, "end": end, "score": score}))
    return [span for *_, span in sorted(found, key=lambda x: x[:2])]


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``spans``: kind, start, end and score of each piece of personal data.

    Null and empty texts have no spans. A column named ``spans`` is replaced.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([find_spans((t.as_py() or b"").decode("utf-8", "replace")) for t in texts], kind)

    rows = packed(docs)
    return unpacked(rows.withColumn("found", spans(F.col("row")[text_col].cast("binary"))), docs.columns, spans=F.col("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind, a digest of the checked base spans and the list of all spans for every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
