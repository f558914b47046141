import random
import re

from clickstream.llm.pii import KINDS, disguised_identifiers, find_personal_data, plain_identifiers
from tests.llm.conftest import ODD_TEXTS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def by_pattern(text):
    """The definition: matches from the left, then the checks."""
    out = {}
    for kind, pattern in PATTERNS.items():
        out[kind] = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out[kind].append(m.span())
    return out


def test_plain_identifiers_match_the_patterns():
    """Texts and numbers are made up for the test."""
    rng = random.Random(4)
    parts = ["a@b.c", "x.y%", "@", ".", "1", "25", "255", "+", " ", "-", "(", "4111111111111111", "10.0.0.1", "+1 (555) 010-9999", "é", "a-b", "٣"]
    for _ in range(40000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert plain_identifiers(text) == by_pattern(text), text


def hidden(text):
    found = disguised_identifiers(text, plain_identifiers(text))
    return [(k, text[a:b]) for k in KINDS for a, b in found[k]]


def test_disguises_map_back_to_the_source():
    """Addresses and numbers are made up for the test."""
    assert hidden("write to jo.doe at example dot org today") == [("email", "jo.doe at example dot org")]
    assert hidden("jo (at) mail [dot] example dot com!") == [("email", "jo (at) mail [dot] example dot com")]
    assert hidden("jо＠exаmple.com") == [("email", "jо＠exаmple.com")]
    assert hidden("call +one five five five zero one zero nine nine nine nine now") == [
        ("phone", "+one five five five zero one zero nine nine nine nine")]
    assert hidden("host １０.0.0.１") == [("ip", "１０.0.0.１")]
    assert hidden("look at example.com, one at a time, dot by dot") == []
    assert hidden("me@example.com and 10.0.0.1 at home dot") == []


def test_a_disguise_that_reaches_beyond_a_plain_part_is_kept():
    """Addresses and numbers are made up for the test."""
    for kind, text, part in [
            ("email", "аlice@example.com", "lice@example.com"), ("email", "alice@example.cоm", "alice@example.c"),
            ("email", "alice@mail.example dot com", "alice@mail.example"), ("phone", "+49 170 555 two three four five six seven", "+49 170 555")]:
        assert [text[a:b] for a, b in plain_identifiers(text)[kind]] == [part]
        assert hidden(text) == [(kind, text)]
    assert hidden("me@example.com – or １ of 10.0.0.1") == []


def test_few_signs_of_a_disguise_are_enough():
    """Addresses and numbers are made up for the test."""
    for text in ("+49 170 five five five 1234", "+49 170 5551 two three four", "+four 9 1705551234"):
        assert ("phone", text) in hidden(text)
    assert hidden("jo at mail.example dot com") == [("email", "jo at mail.example dot com")]
    assert hidden("fıve ſix – seven") == []


def test_texts_without_signs_hide_nothing():
    """Texts and numbers are made up for the test."""
    rng = random.Random(5)
    parts = ["a@b.c", "@", ".", "1", "25", "+", " ", " ", "-", "(", "4111111111111", "0.0.1", "+1 (555) 010-9", "one", "Five", "at", "dot", "é", "–"]
    for _ in range(40000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        # The letter at the end is a sign by itself, so the text is always searched.
        assert hidden(text) == hidden(text + "\n!\nо"), text


def test_rows(make_docs):
    rows = {r.doc_id: [tuple(s) for s in r.found] for r in find_personal_data(make_docs(ODD_TEXTS + ["é me@x.org (at)"])).collect()}
    assert rows == {i: [] for i in range(len(ODD_TEXTS))} | {len(ODD_TEXTS): [("email", 2, 10, True)]}
