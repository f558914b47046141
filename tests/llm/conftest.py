import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, h1 string, rank int, b string"


def document_rows(texts, sources=("a", "b", None)):
    """Documents with the given texts and extra columns whose names the operators use inside."""
    return [(i, t, None, sources[i % len(sources)], None, "x", 1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **kw):
        return spark.createDataFrame(document_rows(texts, **kw), DOCUMENTS).repartition(3)
    return make


def random_words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up words for the tests."""
    return " ".join("w%x" % rng.randrange(vocabulary) for _ in range(n))


#: Made-up odd texts: null, empty, blanks only, ties in case, long, non-ASCII.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b c", "A B C", "Éa éA", "x" * 30000, "\x00 \x1f", "\U0001f600 " * 50]
