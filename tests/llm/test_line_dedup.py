import random
from collections import defaultdict

from clickstream.llm.line_dedup import LineRuns, drop_common_lines, hashed_lines
from tests.llm.conftest import ODD_TEXTS, random_words

BLANKS = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(texts, min_chars, min_docs):
    """The definition, document by document."""
    holders = defaultdict(set)
    split = [(t or "").split("\n") for t in texts]
    for i, lines in enumerate(split):
        for line in lines:
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = {}
    for i, lines in enumerate(split):
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_matches_the_definition(make_docs):
    rng = random.Random(5)
    shared = [random_words(rng, 12) for _ in range(6)] + ["É" * 41, "short line"]
    texts = []
    for _ in range(60):
        lines = [rng.choice([str, str.upper, lambda s: f"\t {s}\r"])(rng.choice(shared)) for _ in range(rng.randrange(4))]
        lines += [random_words(rng, rng.randrange(15)) for _ in range(rng.randrange(4))]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += ODD_TEXTS + ["é" * 41] * 3
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_common_lines(make_docs(texts)).collect()}
    want = expected(texts, 40, 5)
    assert got == want
    assert sum(w[1] for w in want.values()) > 20


def test_repeated_rows_and_no_rows(make_docs):
    line = "the same line of more than forty characters, surely"
    docs = make_docs([line] * 5)
    got = drop_common_lines(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(i, "") for i in range(4)] * 2 + [(4, line)] * 2)
    assert drop_common_lines(docs.where("doc_id < 0")).collect() == []


def test_later_batches_meet_the_runs_of_earlier_ones(spark, make_docs):
    lines = hashed_lines(make_docs(["one\ntwo", "two\nthree", "three\nfour", "one\nfive"]), 1)
    runs, unseen = LineRuns(spark, fanout=2), []
    for doc in range(4):
        batch = lines.where(f"doc_id = {doc}")
        unseen.append(sorted(r.pos for r in runs.unseen(batch).collect()))
        runs.add(batch)
    assert unseen == [[0, 1], [1], [1], [1]]
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert sorted((r.n_docs, r.last_doc) for r in runs.rows().collect()) == [(1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]
