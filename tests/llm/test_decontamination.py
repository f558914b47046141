import random
import re

from clickstream.llm import decontamination as dc
from tests.llm.conftest import ODD_TEXTS, random_words


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, width=10):
    """Every window of every item, held against every place of the document."""
    mine, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        n = min(width, len(theirs))
        for i in range(len(theirs) - n + 1) if n else ():
            for at in range(len(mine) - n + 1):
                if mine[at:at + n] == theirs[i:i + n]:
                    hit |= {*range(at, at + n)}
                    found.add(str(item))
    return len(mine), len(hit), sorted(found)


def test_matches_the_definition(spark, make_docs):
    rng = random.Random(9)
    items = [(i, random_words(rng, rng.randrange(1, 40), 60)) for i in range(24)]
    items += [(100, None), (101, " . "), (102, "éa ÉB"), (103, items[3][1]), (None, "w1")]
    texts = list(ODD_TEXTS) + ["x éa-ÉB", items[0][1]]
    for _ in range(150):
        parts = [random_words(rng, rng.randrange(20), 60)]
        for _ in range(rng.randrange(3)):
            source = words(rng.choice(items)[1])
            cut = rng.randrange(len(source) + 1)
            parts += [" ".join(source[cut:cut + rng.randrange(30)]).upper(), random_words(rng, rng.randrange(9), 60)]
        texts.append(rng.choice([" ", ", "]).join(parts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in dc.find_contamination(make_docs(texts), benchmark).collect()}
    want = {i: expected(t, [x for x in items if x[0] is not None]) for i, t in enumerate(texts)}
    for i, (n, hit, found) in want.items():
        assert got[i][0] == n and got[i][2] == found, texts[i]
        assert got[i][1] == expected(texts[i], items)[1]
    assert len(got) == len(texts)


def test_proximity_matches(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "rare common common2 odd")], "item_id long, text string")
    docs = make_docs(["x rare common common2 odd", "rare common so common2 odd", "rare a b c d e f g odd", "common common2 common"])
    windows = dc.benchmark_windows(benchmark)
    everything = dc.marked_places(windows.selectExpr("explode(terms) t").selectExpr(f"t & {dc.PLACES - 1}"))
    rarest = dc.rarest_terms(windows, dc.term_counts(docs, everything))
    found = dc.phrase_starts(dc.positional_index(docs, everything), rarest, slack=2)
    assert sorted((r.doc_id, r.start, r.gap) for r in found.collect()) == [(0, 1, 0), (1, 0, 1)]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in dc.find_contamination(make_docs(["a b"]), none).collect()] == [(2, 0, [])]
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert dc.find_contamination(make_docs([]), some).collect() == []
