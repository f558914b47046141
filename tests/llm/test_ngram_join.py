import random
import re

import pytest

from clickstream.llm import ngram_join
from clickstream.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS, random_words


def shingles(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    """All pairs."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 75 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "new%d" % rng.randrange(10**6)
    return " ".join(words)


@pytest.mark.parametrize("seed,group,growth", [(1, 2_000_000, 16), (2, 3000, 2)])
def test_matches_all_pairs(make_docs, monkeypatch, seed, group, growth):
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", group)
    monkeypatch.setattr(ngram_join, "GROWTH", growth)
    rng = random.Random(seed)
    passage = random_words(rng, 60, 10**6)
    texts = list(ODD_TEXTS) + ["one two three four", "One two\tthree four", "one two three four five"]
    for _ in range(40):
        base = random_words(rng, rng.randrange(5, 120), 10**6)
        texts += [edited(rng, base, rng.randrange(5)) for _ in range(rng.choice([1, 1, 2, 6]))]
        texts.append(f"{base} {passage}")
    big = random_words(rng, 150, 10**6)
    texts += [edited(rng, big, rng.randrange(4)) for _ in range(120)] + [big] * 20
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(make_docs(texts)).collect()}
    assert got == expected(texts)


def test_copies_in_several_batches_are_one_set(spark, monkeypatch):
    """Repeated shingles would cancel out where elements with the same nodes are sought."""
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 500)
    repeats, choose = [], ngram_join._first_elements

    def watched(sets, percent):
        repeats.extend(r.n for r in sets.selectExpr("size(shingles) - size(array_distinct(shingles)) AS n").collect())
        return choose(sets, percent)

    monkeypatch.setattr(ngram_join, "_first_elements", watched)
    rng = random.Random(6)
    text = random_words(rng, 100, 10**6)
    batch = [text, edited(rng, text, 2)] * 12
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, len(batch))
    try:
        docs = spark.createDataFrame(list(enumerate(batch * 2)), "doc_id long, text string").coalesce(1)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    finally:
        spark.conf.set(size, before)
    assert repeats == [0, 0]
    assert got == expected(batch * 2)


def test_repeated_rows_and_no_rows(make_docs):
    docs = make_docs(["a b c d e f", "x"])
    rows = ngram_join.similar_documents(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(0, 2, 0)] * 2 + [(1, 1, 1)] * 2
    assert ngram_join.similar_documents(docs.limit(0)).collect() == []


def test_components_of_a_long_path_and_a_loop(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(60, 50), (55, 60), (70, 70), (60, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 55: 50, 60: 50, 70: 70}
