import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from clickstream.llm.fingerprints import compare_with_next, fingerprints, weighted_samples, with_end_of
from tests.llm.conftest import ODD_TEXTS, random_words


def test_collisions_estimate_the_generalised_jaccard_similarity():
    rng, found, wanted = random.Random(8), [], []
    for _ in range(300):
        terms = np.array([rng.getrandbits(63) for _ in range(40)], np.uint64)
        a, b = (np.array([rng.choice([0, 1, 1, 2, 5]) for _ in terms]) for _ in range(2))
        x, y = (weighted_samples(terms[w > 0], w[w > 0]) for w in (a, b))
        found.append((x == y).mean())
        wanted.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert np.mean(found) == pytest.approx(np.mean(wanted), abs=0.02)
    assert np.abs(np.array(found) - wanted).max() < 0.3


def test_neighbours_and_edited_texts(make_docs):
    rng = random.Random(3)
    texts = ODD_TEXTS + [random_words(rng, rng.randrange(1, 300), 10**6) for _ in range(60)]
    rows = {r.doc_id: r for r in compare_with_next(make_docs(texts)).collect()}
    marks = fingerprints([t or "" for t in texts])
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        after = (i + 1) % len(texts)
        edited = with_end_of(text or "", texts[after] or "")
        assert rows[i].n_chars == len(text or "")
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == marks[i].tobytes().hex()
        assert rows[i].near_edited == (marks[i] == fingerprints([edited])[0]).mean()
        assert rows[i].near_next == (marks[i] == marks[after]).mean()
    long = [r for r in rows.values() if r.n_chars > 800 and r.doc_id > len(ODD_TEXTS)]
    assert min(r.near_edited for r in long) > 0.3 and max(r.near_next for r in long) < 0.1


def test_repeated_rows_and_no_rows(make_docs):
    docs = make_docs(["a b c", "d"])
    rows = compare_with_next(docs.union(docs)).collect()
    assert Counter(r.doc_id for r in rows) == {0: 2, 1: 2}
    assert [r.near_next for r in compare_with_next(docs.where("doc_id = 0")).collect()] == [1.0]
    assert compare_with_next(docs.limit(0)).collect() == []
