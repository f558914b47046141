import random

import corpus_pipeline
from tests.llm.conftest import random_words


def test_each_stage_decides(spark, make_docs, tmp_path):
    """Texts and labels are made up for the test."""
    rng = random.Random(1)
    texts = [random_words(rng, 80, 10**6) for _ in range(120)] + [random_words(rng, 40) + " !!! $$$" * 60 for _ in range(40)]
    leaked = random_words(rng, 30, 10**6)
    texts += [texts[0], texts[1] + " end", f"{random_words(rng, 60, 10**6)} {leaked}", None]
    docs = make_docs(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 120)) for i in range(160)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.stored(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns
        kept.append({r.doc_id for r in left.select("doc_id").collect()})
    assert not kept[0] & {*range(120, 160)} and kept[0] >= {*range(120), 160, 161, 162}
    assert kept[0] - kept[1] == {160, 161}
    assert kept[1] - kept[2] == {162}
    assert kept[3] <= kept[2]
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == left.count() and {"doc_id", "tokens", "start"} <= {*tokens.columns}
