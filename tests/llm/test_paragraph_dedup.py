import random

from clickstream.llm.paragraph_dedup import repeated_paragraphs
from tests.llm.conftest import ODD_TEXTS, random_words


def test_finds_copies_and_near_copies_only(make_docs):
    rng = random.Random(6)
    shared, texts, wanted = [random_words(rng, 60, 10**6) for _ in range(8)], list(ODD_TEXTS), {}
    for i in range(len(texts), 130):
        lines = [random_words(rng, rng.randrange(80), 10**6) for _ in range(3)]
        if i % 2:
            words, which = shared[i % 8].split(" "), i % 8
            words[rng.randrange(len(words))] = "changed%d" % i
            words = words if i >= 30 and i % 3 else shared[i % 8].upper().split(" ")
            lines.insert(1, " ".join(words))
            wanted.setdefault(which, []).append(i)
        texts.append("\n".join(lines))
    docs = make_docs(texts)
    rows = repeated_paragraphs(docs).collect()
    expected = {(i, 1, group[0], i != group[0]) for group in wanted.values() for i in group}
    found = {(r.doc_id, r.line, r.first_doc, r.removed) for r in rows}
    assert {f[:2] for f in found} == {e[:2] for e in expected}
    assert len(found & expected) > 0.9 * len(expected)
    assert len(repeated_paragraphs(docs.union(docs)).collect()) == len(rows)
    assert repeated_paragraphs(docs.limit(0)).collect() == []


def test_many_different_paragraphs_that_begin_alike(make_docs):
    """Pairs of near copies stay whole among many paragraphs that share a passage."""
    rng = random.Random(8)
    passage, texts = random_words(rng, 60, 10**6), []
    for i in range(60):
        words = f"{passage} {random_words(rng, 60, 10**6)}".split(" ")
        texts.append(" ".join(words))
        words[100] = "changed%d" % i
        texts.append(" ".join(words))
    found = {(r.doc_id, r.first_doc) for r in repeated_paragraphs(make_docs(texts)).collect()}
    wanted = {(i, i - i % 2) for i in range(120)}
    assert found <= wanted
    assert len(found) > 0.95 * len(wanted)


def test_passages_inside_different_lines(make_docs):
    """Passages of 51 words are found in the middle of lines and over line ends; other documents stay out."""
    rng = random.Random(9)
    texts, wanted = list(ODD_TEXTS), {}
    for which in range(60):
        passage = random_words(rng, 51, 10**6).split(" ")
        for copy in range(3):
            words = passage[:]
            if copy:
                words[rng.randrange(3, 48)] += "\n"
            wanted[len(texts)] = len(texts) - copy
            texts.append(f"{random_words(rng, rng.randrange(90), 10**6)} {' '.join(words)} {random_words(rng, 90, 10**6)}")
        texts.append(random_words(rng, 200, 10**6))
    found = repeated_paragraphs(make_docs(texts), inside=True).collect()
    assert {r.doc_id for r in found} <= set(wanted)
    assert len({r.doc_id for r in found}) > 0.95 * len(wanted)
    # A stretch that reaches over the passage's edge may be alike in two of the three copies only.
    assert all(wanted[r.first_doc] == wanted[r.doc_id] and r.removed == (r.doc_id != r.first_doc) for r in found)
    assert repeated_paragraphs(make_docs(texts).limit(0), inside=True).collect() == []
