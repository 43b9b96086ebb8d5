"""Personal data in texts: patterns propose, checksums confirm, context scores.

Patterns propose spans of e-mail addresses, IP addresses, payment cards, phone
numbers and bank accounts. The Luhn sum confirms cards and the mod-97 sum bank
accounts. Words just before a span raise its score when they name its kind
("card", "IBAN") and lower it when they name something else ("order",
"version"). Spans of well-formed e-mail addresses, IP addresses, cards and
phone numbers are always reported, whatever their score; other kinds only from
a minimum score on.

Positions are code points, the end exclusive. A missing or empty text has no
spans. Texts of any length are searched whole, in time that grows in
proportion to their length. Repeated rows each get their result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from deskflow.sources.tables import read_table

ALWAYS = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS, "iban")
MIN_SCORE = 0.5

_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_MAILBOX = re.compile(r"[^A-Za-z0-9._%+-]")
# A match inside a run of digits would also start at the run's first digit.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Characters of a bank account number by its country.
_IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28,
    "NL": 18, "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26,
    "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
    # In use without being registered.
    "AO": 25, "BF": 28, "BJ": 28, "CF": 27, "CG": 27, "CI": 28, "CM": 27, "CV": 25, "DZ": 26, "GA": 27, "GQ": 27, "GW": 25,
    "IR": 26, "KM": 27, "MA": 28, "MG": 27, "ML": 28, "MZ": 25, "NE": 28, "SN": 28, "TD": 27, "TG": 28,
}
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
_IBAN_OF = {country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])")
            for country, n in _IBAN_LENGTHS.items()}
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CONTEXT_CHARS = 60
# Words before a span that speak for its kind, and words that speak against any.
_FOR = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|login)\b"),
    "card": re.compile(r"(?i)\b(?:card|credit|debit|visa|mastercard|payment)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|account|bank|transfer)\b"),
}
_AGAINST = re.compile(r"(?i)\b(?:order|version|serial|isbn|invoice|part|example)\b")
# Score of a confirmed span without any context.
_BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8}


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn sum."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number passes the ISO 7064 mod-97 sum."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every host part found, extended to the left up to the previous address.

    Going from each ``@`` outwards gives the leftmost matches without trying
    every start inside a long run of letters.
    """
    done = at = 0
    while host := _MAIL_HOST.search(text, at):
        begin = host.start()
        while begin > done and _NOT_MAILBOX.match(text, begin - 1) is None:
            begin -= 1
        if begin < host.start():
            yield begin, host.end()
            done = at = host.end()
        else:
            at = host.start() + 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, each as long as its country has them."""
    at = 0
    while start := _IBAN_START.search(text, at):
        whole = _IBAN_OF[start[1]].match(text, start.start()) if start[1] in _IBAN_OF else None
        if whole and mod97(whole[0]):
            yield whole.span()
            at = whole.end()
        else:
            at = start.end()


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", found[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", found[0])) <= 15:
                yield "phone", *found.span()
    yield from (("iban", *span) for span in _accounts(text))


def personal_spans(text: str | None) -> list[Span]:
    """All confirmed spans of a text by start, then kind, with their scores."""
    spans = []
    for kind, start, end in _proposed(text or ""):
        before = text[max(0, start - _CONTEXT_CHARS):start]
        score = _BASE_SCORE[kind] + 0.2 * bool(_FOR[kind].search(before)) - 0.4 * bool(_AGAINST.search(before))
        if kind in ALWAYS or score >= MIN_SCORE:
            spans.append(Span(start, kind, end, round(min(score, 1.0), 2)))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``, the spans of each document."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": s.kind, "start": s.start, "end": s.end, "score": s.score}
                      for s in personal_spans(text)] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": found})

    span = "struct<kind: string, start: bigint, end: bigint, score: double>"
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id bigint, found array<{span}>")


def _joined(spans: list) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def summarise(found: DataFrame) -> DataFrame:
    """Counts per kind, the spans as text, and a digest of the spans that are
    always reported, to compare runs by."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            always = [[s for s in spans if s["kind"] in ALWAYS] for spans in batch["found"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                **{f"n_{kind}": [sum(s["kind"] == kind for s in spans) for spans in always] for kind in ALWAYS},
                "base_sha256": [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in always],
                "spans": [_joined(spans) for spans in batch["found"]],
            })

    counts = ", ".join(f"n_{kind} bigint" for kind in ALWAYS)
    return found.mapInPandas(digest, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    return summarise(find_personal_data(read_table(spark, tables_dir, "documents")))
