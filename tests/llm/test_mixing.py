import random
import re
from collections import defaultdict

import pytest

from clickstream.llm.mixing import mix_sources
from tests.llm.conftest import ODD_TEXTS, random_words


def shared_out(sizes, weights, total, most):
    """Targets by dividing what is above a source's room again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = total - sum(target.values())
        part = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if part[s] > most * sizes[s] + 1e-9}
        for s in over or free:
            target[s] = most * sizes[s] if over else part[s]
        free -= over or free
    return target


def test_targets_and_copies(make_docs):
    rng = random.Random(1)
    texts = [random_words(rng, rng.randrange(200)) for _ in range(900)] + ODD_TEXTS
    docs = make_docs(texts, sources=["a", "a", "B", None, "", "c", "a", "é", "a", "a"])
    rows = mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    want = shared_out(sizes, (3, 1, 2), 1.5 * sum(sizes.values()), 2.0)
    assert len(rows) == len(texts)
    for r in rows:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(want[s])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 200 + 0.02 * want[s]
    assert sorted(rows) == sorted(mix_sources(docs.repartition(5)).collect())


def test_no_words_and_no_rows(make_docs):
    docs = make_docs([None, "", " "])
    assert [(r["size"], r.target, r.taken) for r in mix_sources(docs).collect()] == [(0, 0.0, 0)] * 3
    assert mix_sources(docs.limit(0)).collect() == []
    assert len(mix_sources(docs.union(docs)).collect()) == 6
