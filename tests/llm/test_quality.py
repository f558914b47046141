import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from clickstream.llm import quality
from tests.llm.conftest import ODD_TEXTS, random_words


def labelled_texts(n):
    """Made-up texts; label 0 marks a stretch of symbols or one word again and again."""
    rng, texts, labels = random.Random(2), [], []
    for i in range(n):
        text, good = random_words(rng, rng.randrange(5, 400)), rng.random() < 0.7
        if not good:
            text += rng.choice([" buy!!! $$$" * 40, " same" * 90, " | x | y" * 40]) + " " + random_words(rng, 50)
        texts.append(text)
        labels.append((i, int(good)))
    return texts, labels


def test_held_out_accuracy(spark, make_docs):
    texts, labels = labelled_texts(600)
    docs = make_docs(texts + ODD_TEXTS)
    table = spark.createDataFrame(labels + [(5, labels[5][1]), (10**6, 1), (7, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit_quality_model(docs, table)).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.7) == bool(label) for i, label in labels if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(unseen) > 100 and np.mean(unseen) > 0.95


def test_held_out_labels_are_not_used(spark, make_docs):
    texts, labels = labelled_texts(80)
    docs = make_docs(texts)
    turned = [(i, 1 - q if zlib.crc32(str(i).encode()) % 4 == 2 else q) for i, q in labels]
    a, b = (quality.fit_quality_model(docs, spark.createDataFrame(x, "doc_id long, quality int")) for x in (labels, turned))
    assert all(np.array_equal(a.weights[k], b.weights[k]) for k in a.weights)


def test_no_labels_and_no_rows(spark, make_docs):
    docs, none = make_docs(["a", None, ""]), spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit_quality_model(docs, none)
    assert [r.score for r in quality.score_quality(docs, model).collect()] == [0.5] * 3
    assert quality.score_quality(docs.limit(0), model).collect() == []


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    x, bounds, labels = rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]), np.array([1.0, 0.0, 1.0])
    model = quality.fit_bags(x, bounds, labels, width=4, steps=1)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}

    def loss():
        p = model._forward(x, bounds)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, bounds, labels).items():
        weight = model.weights[name]
        at = (0,) * weight.ndim
        change = []
        for step in (1e-5, -1e-5):
            moved = np.array(weight)
            moved[at] += step
            model.weights[name] = moved
            change.append(loss())
        model.weights[name] = weight
        assert (change[0] - change[1]) / 2e-5 == pytest.approx(gradient[at], abs=1e-6)


def test_every_byte_is_in_one_passage():
    texts = ["", "a" * 2500, "b B", "é" * 700]
    (features, bounds), = quality.passage_features(pa.array(texts))
    assert np.diff(bounds).tolist() == [1, 3, 1, 2]
    shares = (features[:, :quality.N_KINDS] ** 2).sum(1)
    assert shares == pytest.approx([0] + [1] * 6)
