from tokenizers import Tokenizer

from clickstream.llm.token_counts import TokenTotals, changes, count_tokens
from clickstream.llm.tokens import default_tokenizer_path
from tests.llm.conftest import ODD_TEXTS


def test_inserts_revisions_deletes_and_a_batch_committed_twice(spark, make_docs, tmp_path):
    path = default_tokenizer_path()
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + ["one two", "three"]
    old = count_tokens(make_docs(texts), path, "v1")
    new = count_tokens(make_docs(["now longer than before"] * len(texts)), path, "v1").where("doc_id = 4")
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    totals.commit("load", changes(old))
    for _ in range(2):
        totals.commit("revise", changes(new, old.where("doc_id IN (4, 11)")))
    left = {i: t for i, t in enumerate(texts) if i != 11} | {4: "now longer than before"}
    wanted = {}
    for i, text in left.items():
        n, tokens = wanted.get(("a", "b", None)[i % 3], (0, 0))
        wanted[("a", "b", None)[i % 3]] = (n + 1, tokens + len(library.encode(text or "", add_special_tokens=False).ids))
    assert {r.source: (r.n_docs, r.n_tokens) for r in totals.totals().collect()} == wanted
    totals.commit("clear", changes(deleted=old.where("doc_id NOT IN (4, 11)").union(new)))
    assert totals.totals().collect() == []
