"""Ids of contained intervals agree with the pairs, also for repeated ids, reversed dates and NULLs."""

import random
from datetime import date, timedelta

import pytest

from clickstream.operators import contained_ids, containment_pairs
from tests.conftest import most_shuffled


@pytest.mark.parametrize("seed,ids,days", [(1, 25, 60), (2, 4, 12), (3, 3, 8)])
def test_contained_ids_match_the_pairs(spark, seed, ids, days):
    rng = random.Random(seed)

    def day():
        return None if rng.random() < 0.05 else date(2024, 1, 1) + timedelta(rng.randrange(days))

    rows = [(rng.choice(["a", "b", None]), rng.randrange(ids), day(), day()) for _ in range(2 * ids + 8)]
    df = spark.createDataFrame(rows, "brand string, id int, s date, e date")
    wanted = {r.inner_id for r in containment_pairs(df, "brand", "id", "s", "e").collect()}
    assert wanted
    assert {r.id for r in contained_ids(df, "brand", "id", "s", "e").collect()} == wanted


def test_pairs_are_distinct_and_not_shuffled(spark):
    # The ids 7 and 8 have two intervals each, so that one pair is found several times.
    day = date(2024, 1, 1)
    rows = [("a", i, day + timedelta(i), day + timedelta(400 - i)) for i in range(150)]
    rows += [("b", 7, day, day + timedelta(90)), ("b", 7, day + timedelta(1), day + timedelta(80)),
             ("b", 8, day + timedelta(5), day + timedelta(9)), ("b", 8, day + timedelta(40), day + timedelta(50))]
    pairs = containment_pairs(spark.createDataFrame(rows, "brand string, id int, s date, e date"), "brand", "id", "s", "e")
    found = [tuple(r) for r in pairs.collect()]
    assert sorted(found) == [("a", o, i) for o in range(150) for i in range(o + 1, 150)] + [("b", 7, 8)]
    assert 0 < most_shuffled(pairs) < 2000
