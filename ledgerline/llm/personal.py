"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, logins in links, and accounts.

One Aho-Corasick automaton finds anchors in a single pass: at-signs, digits, plus signs, link schemes and words that
announce an account. At each anchor a small parser reads outwards to the borders of the value and checks it. A text
is so read about once, however long the runs of characters are that an address could be made of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Values found by their form alone.
FORMS = ("email", "ip", "card", "phone")
#: Values found by what stands around them: card and phone numbers that touch other findings, links that hold a login,
#: and accounts behind a word that announces one.
KINDS = (*FORMS, "joined_card", "joined_phone", "login", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
AUTHORITY = re.compile(r"[^\s/?#@]+@[^\s/?#@]+")
#: What may stand between a word for an account and its number, and the number itself.
ACCOUNT = re.compile(r"(?:\x20?(?i:no|nr|number|id))?[.:#=\x20]{0,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9](?:[\x20-]?[0-9]){5,17})(?![A-Za-z0-9])", re.ASCII)
CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
_NOT_DIGITS = {ord(c): None for c in " ().+-"}

Span = tuple[int, int, int]


@cache
def anchors() -> ahocorasick.Automaton:
    """Finds every anchor; its value is the kind of parser to start and the anchor's length."""
    automaton = ahocorasick.Automaton()
    words = {"@": "at", "+": "plus", **dict.fromkeys("0123456789", "digit"), **dict.fromkeys(SCHEMES, "scheme")}
    words |= {form: "cue" for cue in CUES for form in (cue, cue.upper(), cue.capitalize())}
    for word, parser in words.items():
        automaton.add_word(word, (parser, len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others (Luhn)."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _is_card(value: str) -> bool:
    digits = value.translate(_NOT_DIGITS) if len(value) <= 40 else ""
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 8 <= sum("0" <= c <= "9" for c in value) <= 15


def _is_account(value: str) -> bool:
    plain = value.replace(" ", "").replace("-", "").upper()
    return not plain[0].isalpha() or 15 <= len(plain) <= 34 and passes_iban(plain)


def _small(number: str) -> bool:
    """Whether a number of any length is at most 255."""
    short = number.lstrip("0")
    return len(short) <= 3 and int(short or 0) <= 255


def _apart(start: int, end: int, spans: list[Span]) -> list[tuple[int, int]]:
    """What is left of a stretch between the given spans."""
    parts, at = [], start
    for a, b, _ in spans:
        if a < end and b > start:
            parts.append((at, max(at, a)))
            at = max(at, b)
    return [*parts, (at, end)]


def personal_spans(text: str) -> list[Span]:
    """(start, end, kind number) of all findings by kind, then start; positions count code points.

    Findings of one form do not overlap, the leftmost goes first, and a candidate that fails its check is used up. What
    such a candidate holds beside other findings is then read again, as a joined card or phone number.
    """
    found: list[list[Span]] = [[] for _ in KINDS]
    ends = [0] * len(KINDS)
    failed: list[tuple[int, int, int]] = []
    for last, (parser, length) in anchors().iter(text):
        start = last - length + 1
        if parser == "digit":
            if start >= ends[1] and text.startswith(".", start + 1) and (own := FOUR_NUMBERS.match(text, _digits_from(text, start, ends[1]))):
                ends[1] = own.end()
                if all(map(_small, own.groups())):
                    found[1].append((*own.span(), 1))
            if start >= ends[2] and (own := DIGITS.match(text, start)):
                ends[2] = own.end()
                if _is_card(own[0]):
                    found[2].append((*own.span(), 2))
                elif own.end() - start > 16:
                    failed.append((*own.span(), 2))
        elif parser == "at":
            begin = start
            while begin > ends[0] and text[begin - 1] in LOCAL_PART:
                begin -= 1
            if begin < start and (own := DOMAIN.match(text, start + 1)):
                ends[0] = own.end()
                found[0].append((begin, own.end(), 0))
        elif parser == "plus":
            if own := PHONE.match(text, start):
                (found[3] if _is_phone(own[0]) else failed).append((*own.span(), 3))
        elif parser == "scheme":
            if own := AUTHORITY.match(text, last + 1):
                found[6].append((start, own.end(), 6))
        elif start >= ends[7] and (own := ACCOUNT.match(text, last + 1)) and _is_account(own[1]):
            ends[7] = own.end()
            found[7].append((*own.span(1), 7))
    for start, end, kind in failed:
        others = sorted(s for k in range(4) if k != kind for s in found[k] if s[0] < end and s[1] > start)
        for a, b in _apart(start, end, others) if others else []:
            pattern, passes = (DIGITS, _is_card) if kind == 2 else (PHONE, _is_phone)
            if (own := pattern.search(text, a, b)) and passes(own[0]):
                found[kind + 2].append((*own.span(), kind + 2))
    return [span for own in found for span in own]


def _digits_from(text: str, at: int, least: int) -> int:
    """Where the run of digits that ends at `at` begins, not before `least`."""
    while at > least and "0" <= text[at - 1] <= "9":
        at -= 1
    return at


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of every whole text: the id column and `found`, an array of (kind, start, end).

    Findings come by kind, in the order of `KINDS`, then by start. Positions count code points, the end is exclusive. Null
    and empty texts have none. One row comes out for each row, repeated ones too; other columns are dropped.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in personal_spans(x.as_py() or "")] for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], [id_column, "found"])

    return docs.select(id_column, text).mapInArrow(find, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, found array<struct<kind:string,start:int,end:int>>")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by form, a digest of the findings by form, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    by_form = F.filter("found", lambda s: s.kind.isin(*FORMS))
    return found.select("doc_id", *map(count, FORMS), F.sha2(joined(by_form), 256).alias("base_sha256"), joined("found").alias("spans"))
