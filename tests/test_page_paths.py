"""Frequent page paths: long sessions in pieces, and how much is stored on the way."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickstream.plans.paths import frequent_page_paths


def made_up_log(spark, sessions):
    rows = [(s, 60 * i, p) for s, pages in sessions.items() for i, p in enumerate(pages)]
    return spark.createDataFrame(rows, "session_id string, t long, page_id bigint").selectExpr("session_id", "timestamp_seconds(t) AS action_time", "page_id")


@pytest.mark.parametrize("size", [2, 5, 512])
def test_paths_cross_the_pieces_of_long_sessions(spark, size):
    rng = random.Random(5)
    sessions = {str(s): [rng.choice([1, 2, -3]) for _ in range(n)] for s, n in enumerate([1, 2, 4, 5, 6, 10, 11, 23])}
    sessions |= {"x": [7, 8, 9, 7, 8, 9, 7], "y": [1, 7, 8, 9, 7, 8, 9, 7]}
    follow = Counter(path for pages in sessions.values()
                     for path in {tuple(pages[i:j]) for i in range(len(pages)) for j in range(i + 3, len(pages) + 1)})
    wanted = sorted(("-".join(map(str, p)), len(p), n, n / 10) for p, n in follow.items() if n >= 2)
    assert max(w[1] for w in wanted) == 7
    assert sorted(tuple(r) for r in frequent_page_paths(made_up_log(spark, sessions), size=size).collect()) == wanted


def test_steps_store_less_than_the_log(spark, tmp_path):
    log = made_up_log(spark, {str(s): [1, 2, 3, 4, 5, 6] * 5 for s in range(40)})
    before = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert frequent_page_paths(log).count() == sum(min(6, 31 - n) for n in range(3, 31))
    finally:
        spark.sparkContext.setCheckpointDir(before)
    stored = sum(pq.read_metadata(f).num_rows for f in Path(tmp_path).rglob("*.parquet"))
    assert 0 < stored < log.count()
