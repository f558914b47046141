"""All texts are made up for the test."""

import random

import pytest

from clickstream.llm.passages import recurring_passages
from tests.llm.conftest import ODD_TEXTS, random_words


def documents(rng, length, change=None, n=60):
    """Pairs of documents with one passage in common, some of it at their very start or end."""
    texts = []
    for _ in range(n):
        passage = random_words(rng, length, 10**6).split(" ")
        for copy in range(2):
            words = passage[:]
            if copy and change is not None:
                words[change] = "changed"
            before, after = (random_words(rng, rng.choice([0, 0, 7, 90]), 10**6) for _ in range(2))
            texts.append("\n".join([before, " ".join(words), after, random_words(rng, 40, 10**6)]))
    return texts


@pytest.mark.parametrize("length, change, least", [(30, None, 1.0), (34, None, 1.0), (45, None, 1.0), (200, None, 1.0), (60, 30, 1.0), (51, 25, 0.7)])
def test_finds_every_passage_that_is_long_enough(make_docs, length, change, least):
    texts = documents(random.Random(length), length, change)
    rows = recurring_passages(make_docs(texts)).collect()
    found = {r.doc_id for r in rows}
    assert len(found) >= least * len(texts)
    assert all(r.first_doc == r.doc_id - r.doc_id % 2 and r.removed == (r.doc_id % 2 == 1) for r in rows)


def test_leaves_short_passages_and_odd_texts_alone(make_docs):
    docs = make_docs(ODD_TEXTS + documents(random.Random(1), 22))
    found = {r.doc_id for r in recurring_passages(docs).collect()}
    assert len(found) <= 6  # a few bits of each word around a stretch may agree by chance
    assert recurring_passages(docs.limit(0)).collect() == []


def test_repeats_within_one_text_and_repeated_rows(make_docs):
    passage = random_words(random.Random(2), 40, 10**6)
    docs = make_docs([f"{passage} {random_words(random.Random(3), 50, 10**6)} {passage}", "the same word " * 40])
    rows = recurring_passages(docs).collect()
    assert {(r.doc_id, r.first_doc) for r in rows} == {(0, 0), (1, 1)}
    assert {r.word < 40 for r in rows if r.doc_id == 0 and not r.removed} == {True}
    assert sorted(map(str, recurring_passages(docs.union(docs)).collect())) == sorted(map(str, rows))
