import hashlib
import math
import random

import pytest

from clickstream.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string"


def expected(rows, k, rounds):
    """The same clusters, vector by vector, in plain integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[n]
    found = assign()
    return sorted((i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found), tuple(centroids[n])) for (i, _), (d, n) in zip(kept, found))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors on a coarse grid, with ties, repeats and unusable ones."""
    rng = random.Random(4)
    made = [(i, [rng.randrange(-8, 9) / 8 for _ in range(4)], None, None) for i in range(300)]
    made += [(300 + i, v, 1, "x") for i, v in enumerate([
        None, [], [1.0] * 3, [1.0] * 5, [None, 0.0, 0.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [0.0, float("-inf"), 0.0, 0.0], [-0.0] * 4, [1e5, -1e5, 0.0, 0.0]])]
    return made + made[:20]


@pytest.mark.parametrize("k, rounds", [(16, 3), (3, 0), (1, 1)])
def test_matches_plain_integers(spark, rows, k, rounds):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), k, rounds, dimensions=4).collect()
    assert sorted((*r[:5], tuple(r.centroid)) for r in found) == expected(rows, k, rounds)


def test_few_and_no_vectors(spark, rows):
    few = spark.createDataFrame(rows[:3], SCHEMA)
    assert sorted((r.distance for r in cluster_vectors(few, dimensions=4).collect())) == [0, 0, 0]
    huge = cluster_vectors(spark.createDataFrame([(1, [3e38] * 4, 0, "")], SCHEMA), dimensions=4).collect()
    assert [r.distance for r in huge] == [0]
    none = cluster_vectors(few.limit(0), dimensions=4)
    assert none.collect() == [] and none.columns == cluster_vectors(few, dimensions=4).columns
