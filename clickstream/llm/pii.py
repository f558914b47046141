"""Find personal data in texts, also where it is disguised.

Plain identifiers are found as they stand. A text with signs of a disguise is
rewritten (look-alike characters, spelled digits, "at" and "dot"), searched
again, and what is found is mapped back to the characters it came from.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
#: Characters that look like, or mean, an ASCII one: Cyrillic and Greek letters, then signs.
TWINS = dict(zip("асеорхуіјѕԁАВСЕНКМОРТХУІЈЅοαιν", "aceopxyijsdABCEHKMOPTXYIJSoaiv")) | {"＠": "@", "﹫": "@", "．": ".", "。": ".", "․": ".", "＋": "+", "‐": "-", "‑": "-", "–": "-"}
for _zero in (0x0660, 0x06F0, 0x0966, 0xFF10):  # Arabic, Persian, Devanagari and wide digits
    TWINS |= {chr(_zero + d): str(d) for d in range(10)}
TWINS |= {chr(c + 0xFEE0): chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B))}  # wide letters

_DIGIT = rf"(?a:{'|'.join(DIGIT_WORDS)})"
_BRACKETED_AT, _BRACKETED_DOT = (rf"\s?[\[({{<]\s?{w}\s?[\])}}>]\s?" for w in ("at", "dot"))
_LABEL = r"[A-Za-z0-9-]+"
#: A bare "at" stands for a sign only if a spelled "dot" follows the next labels.
_REWRITTEN = re.compile(
    rf"(?P<at>{_BRACKETED_AT}|\sat\s(?={_LABEL}(?:\.{_LABEL})*(?:\sdot\s|{_BRACKETED_DOT})))|(?P<dot>{_BRACKETED_DOT}|\sdot\s)"
    rf"|\b(?P<digit>{_DIGIT})\b(?:[ -](?={_DIGIT}\b))?|(?P<twin>[{re.escape(''.join(TWINS))}])", re.I)
#: What a text has if its rewriting can show more. A spelled digit alone can't: numbers have several.
_SIGNS = re.compile(
    rf"\sdot\s|[\[({{<]\s?(?:at|dot)\s?[\])}}>]|\b{_DIGIT}\b[ ().-]*(?:[0-9]|{_DIGIT}\b)"
    rf"|[0-9][ ().-]+{_DIGIT}\b|[{re.escape(''.join(TWINS))}]", re.I)


def _emails(text: str) -> Iterator[Span]:
    """As a search for a local part and a domain from the left, but led by the signs between them."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str, span: Span) -> str:
    return _NOT_DIGIT.sub("", text[slice(*span)])


def plain_identifiers(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as they stand in the text."""
    ips = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    cards = [s for s in (m.span() for m in _CARD.finditer(text)) if s[1] - s[0] >= 16 and 16 <= len(d := _digits(text, s)) <= 19 and _luhn(d)]
    phones = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_digits(text, m.span())) <= 15] if "+" in text else []
    return {"email": list(_emails(text)), "ip": ips, "card": cards, "phone": phones}


def rewritten(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where each of its characters starts and ends in the source."""
    out, starts, ends, at = [], [], [], 0
    for m in _REWRITTEN.finditer(text):
        kind, found = m.lastgroup, m[m.lastgroup]
        sign = {"at": "@", "dot": "."}.get(kind) or (str(DIGIT_WORDS.index(found.lower())) if kind == "digit" else TWINS.get(found, found))
        out += [text[at : m.start()], sign]
        starts += [*range(at, m.start()), m.start()]
        ends += [*range(at + 1, m.start() + 1), m.end(kind)]
        at = m.end()
    out.append(text[at:])
    return "".join(out), [*starts, *range(at, len(text))], [*ends, *range(at + 1, len(text) + 1)]


def _inside(span: Span, others: list[Span]) -> bool:
    """Whether one of the others, which are in order and apart, holds the whole span."""
    before = bisect_right(others, span[0], key=lambda other: other[0])
    return before > 0 and span[1] <= others[before - 1][1]


def disguised_identifiers(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Source spans that only the rewritten text shows; none lies inside a plain one of its kind.

    One that reaches further than a plain span stands beside it: a disguised
    character can cut an identifier short without hiding all of it.
    """
    if not _SIGNS.search(text):
        return {kind: [] for kind in KINDS}
    clear, starts, ends = rewritten(text)
    found = {}
    for kind, spans in plain_identifiers(clear).items():
        back = [(starts[a], ends[b - 1]) for a, b in spans]
        found[kind] = [span for span in back if not _inside(span, plain[kind])]
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every whole text.

    Takes ``doc_id, text``; other columns don't matter. Returns one row per row:
    ``doc_id`` and ``found``, a list of ``kind, start, end, plain`` by kind and
    start, counted in characters; ``plain`` is false for what was disguised. A
    null or empty text has an empty list.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py()
                plain = plain_identifiers(text)
                hidden = disguised_identifiers(text, plain)
                rows.append([{"kind": k, "start": a, "end": b, "plain": p} for k in KINDS
                             for a, b, p in sorted([(*s, True) for s in plain[k]] + [(*s, False) for s in hidden[k]])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(item))], names=["doc_id", "found"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, "doc_id long, found array<struct<kind:string,start:int,end:int,plain:boolean>>")
