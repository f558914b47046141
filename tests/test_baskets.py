"""Products that go together, and recommendations."""

import pytest
from pyspark.sql import functions as F

from clickstream.operators import top_k
from clickstream.plans.baskets import hit_share, products_bought_together, recommend_products, split_last_week
from tests.conftest import data_dir, most_shuffled


def test_pairs_and_lift(spark):
    baskets = spark.createDataFrame([("1,2",), ("2, 1,1",), ("1",), ("3",), (None,), ("null",), (" , ",), ("x",)], "pay_product_ids string")
    (row,) = products_bought_together(baskets).collect()
    assert tuple(row) == (1, 2, 2, pytest.approx(2 * 4 / (3 * 2)))


@pytest.fixture(scope="module")
def clicks(spark):
    history, later = split_last_week(spark.read.parquet(data_dir("sf0.1") + "/visit_actions.parquet"))
    return history.cache(), later.cache()


def test_recommendations_hit_about_as_often_as_the_most_clicked_products(clicks):
    history, later = clicks
    lists = recommend_products(history).cache()
    reach = history.distinct().groupBy("product_id").agg(F.count("*").alias("n"))
    popular = top_k(reach, 1000, [F.desc("n"), "product_id"])
    new = history.select("user_id").distinct().crossJoin(popular).join(history, ["user_id", "product_id"], "left_anti")
    plain = top_k(new.drop("rank"), 10, [F.desc("n"), "product_id"], ["user_id"])
    found, baseline = hit_share(lists, later).first(), hit_share(plain, later).first()
    assert found.users >= 200 and found.share >= 0.8 * baseline.share
    # Not everyone gets the same products.
    assert lists.join(plain.select("user_id", "product_id"), ["user_id", "product_id"]).count() < 0.9 * lists.count()


def test_lists_hold_new_products_only_and_are_full(clicks):
    history, _ = clicks
    lists = recommend_products(history)
    assert lists.join(history, ["user_id", "product_id"], "left_semi").isEmpty()
    products = history.select("product_id").distinct().count()
    sizes = history.distinct().groupBy("user_id").agg(F.least(F.lit(10), F.lit(products) - F.count("*")).alias("want")).where("want > 0")
    got = lists.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"), F.count_distinct("product_id").alias("different"))
    wrong = sizes.join(got, "user_id", "full").where("NOT (want <=> n AND want <=> last AND want <=> different)")
    assert wrong.isEmpty()


def test_the_last_week_teaches_nothing(spark):
    """Made-up clicks: one before the last week, two in it."""
    rows = [(1, 5, "2024-01-01 23:59:59"), (1, 6, "2024-01-02 00:00:00"), (2, -1, "2024-02-01 00:00:00"), (2, 7, "2024-01-08 10:00:00")]
    actions = spark.createDataFrame(rows, "user_id bigint, click_product_id bigint, t string").withColumn("action_time", F.col("t").cast("timestamp"))
    history, later = split_last_week(actions)
    assert [tuple(r) for r in history.collect()] == [(1, 5)] and later.count() == 2
    assert recommend_products(history).collect() == []


def test_users_with_alike_clicks_share_products(spark):
    """Made-up clicks of two groups of users with separate tastes."""
    rows = [(u, 10 * (u % 2) + p) for u in range(20) for p in range(6) if p != u % 6] + [(99, 10), (99, 11)]
    lists = recommend_products(spark.createDataFrame(rows, "user_id bigint, product_id bigint"), k=4)
    assert {r.product_id for r in lists.where("user_id = 99").collect()} == {12, 13, 14, 15}


def test_scored_products_are_not_shuffled(spark):
    """Made-up clicks: 90 users with 10 of 100 products each, which lead to nearly all others."""
    rows = [(u, (u * 7 + p * (u % 9 + 1)) % 100) for u in range(90) for p in range(10)]
    lists = recommend_products(spark.createDataFrame(rows, "user_id bigint, product_id bigint"))
    assert len(lists.collect()) == 900
    assert 0 < most_shuffled(lists) <= len(rows)
