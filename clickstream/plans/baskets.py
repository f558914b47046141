"""Products that go together: bought in one payment, or clicked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions import id_list, utc_date
from clickstream.operators import top_k
from clickstream.session import stored

DAYS_HELD_OUT = 7
#: Users with more products than this don't teach which products are alike. Their
#: pairs would grow with the square of that number, and they are no one's taste, but bots'.
MOST_PRODUCTS = 500
#: A product leads to so many others.
NEIGHBOURS = 100
#: How much less a product counts that everyone clicks.
DAMPING = 0.6
#: A task scores so many products at most, those of several users counted for each, unless one user has more.
SCORED_AT_ONCE = 1_000_000


def products_bought_together(actions: DataFrame) -> DataFrame:
    """``product_a, product_b, baskets, lift`` of every two products that were paid for together.

    A basket is a row with paid products, each of which counts once. The lift is how much
    more often the two meet than they would if they had nothing to do with each other.
    """
    baskets = actions.select(F.array_sort(F.array_distinct(id_list("pay_product_ids"))).alias("items")).where(F.size("items") > 0)
    single = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # One product after the other meets those behind it in the list.
    rest = F.expr("slice(items, place + 2, size(items))")
    pairs = baskets.select("items", F.posexplode("items").alias("place", "product_a")).select("product_a", F.explode(rest).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    total = baskets.agg(F.count(F.lit(1)).alias("total"))  # one row
    return pairs.join(single.select(F.col("product").alias("product_a"), F.col("n").alias("a")), "product_a") \
        .join(single.select(F.col("product").alias("product_b"), F.col("n").alias("b")), "product_b").crossJoin(F.broadcast(total)) \
        .select("product_a", "product_b", "baskets", (F.col("baskets").cast("double") * F.col("total") / (F.col("a").cast("double") * F.col("b"))).alias("lift"))


def split_last_week(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clicked ``user_id, product_id`` before the log's last week, and in it."""
    clicks = actions.where("click_product_id <> -1").select("user_id", F.col("click_product_id").alias("product_id"), utc_date("action_time").alias("day"))
    last = F.broadcast(clicks.agg(F.date_sub(F.max("day"), DAYS_HELD_OUT - 1).alias("since")))  # one row
    dated = clicks.crossJoin(last)
    return dated.where("day < since").select("user_id", "product_id"), dated.where("day >= since").select("user_id", "product_id")


def recommend_products(clicks: DataFrame, k: int = 10, most_products: int = MOST_PRODUCTS, neighbours: int = NEIGHBOURS,
                       damping: float = DAMPING) -> DataFrame:
    """``user_id, rank, product_id``: the ``k`` products for each user that they haven't clicked yet.

    A product leads to those that the same users clicked. Each of a user's products
    gives to every product it leads to the share of its own users who clicked that one, too,
    divided by the number of all users who did, to the power of ``damping``. At 0, what
    everyone clicks wins for everyone; at 1, what only alike users click. The products with the
    greatest sums are recommended. Where these are fewer than ``k``, the most clicked ones follow.

    A user's products lead to many times as many others. They are therefore scored where the user's
    clicks are, in as many tasks as keep each one small, and only the recommended ones leave it.
    """
    owned = stored(clicks.distinct(), "clicked-products")
    reach = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))
    sizes = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("owned"))
    taught = owned.join(sizes.where(F.col("owned").between(2, most_products)).select("user_id"), "user_id")
    together = taught.join(taught.withColumnRenamed("product_id", "other"), "user_id").where("product_id <> other") \
        .groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("n"))
    shares = together.join(reach, "product_id").join(reach.select(F.col("product_id").alias("other"), F.col("users").alias("other_users")), "other") \
        .select("product_id", "other", (F.col("n") / F.col("users") / F.pow("other_users", F.lit(damping))).alias("share"))
    leads = top_k(shares, neighbours, [F.round("share", 12).desc(), "other"], ["product_id"]).drop("rank")
    popular = reach.select("product_id", F.row_number().over(Window.orderBy(F.desc("users"), "product_id")).cast("long").alias("place"))
    # What a clicked product gives to others, and to itself: that it isn't new. What a place among the most clicked ones gives: its product.
    gifts = leads.select(F.lit("product").alias("kind"), F.col("product_id").alias("key"), F.col("other").alias("product_id"), "share", F.lit(False).alias("old")) \
        .union(reach.select(F.lit("product"), "product_id", "product_id", F.lit(0.0), F.lit(True))) \
        .union(popular.select(F.lit("place"), "place", "product_id", F.lit(0.0), F.lit(False)))
    gifts, popular = stored(gifts, "product-leads"), stored(popular, "popular-products")  # their sizes tell how to join them
    tasks = owned.count() * (neighbours + 2) // SCORED_AT_ONCE + 1
    in_order = Window.partitionBy("user_id").orderBy("product_id")
    # Among the k most clicked products and as many more as a user has clicked, k are new to them.
    place = F.row_number().over(in_order).cast("long")
    last = F.when(F.lead("product_id").over(in_order).isNull(), place + k).otherwise(place)
    keys = owned.repartition(tasks, "user_id").select("user_id", "product_id", place.alias("place"), last.alias("last")).select("user_id", F.explode(F.concat(
        F.array(F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("key"))),
        F.transform(F.sequence("place", "last"), lambda p: F.struct(F.lit("place").alias("kind"), p.alias("key"))))).alias("from"))
    scores = keys.select("user_id", "from.*").join(gifts, ["kind", "key"]).groupBy("user_id", "product_id").agg(F.sum("share").alias("score"), F.max("old").alias("old"))
    ranked = top_k(scores.where("NOT old").join(popular, "product_id"), k, [F.round("score", 9).desc(), "place"], ["user_id"])
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id")


def hit_share(lists: DataFrame, later: DataFrame) -> DataFrame:
    """One row ``users, hits, share``: of the users with a list and later clicks, those who clicked a product on it."""
    active = later.distinct().join(lists.select("user_id").distinct(), "user_id", "left_semi")
    hit = active.join(lists.select("user_id", "product_id", F.lit(1).alias("listed")), ["user_id", "product_id"], "left")
    by_user = hit.groupBy("user_id").agg(F.coalesce(F.max("listed"), F.lit(0)).alias("hit"))
    return by_user.agg(F.count(F.lit(1)).alias("users"), F.coalesce(F.sum("hit"), F.lit(0)).alias("hits"), F.avg("hit").alias("share"))


# Equivalent SQL for DuckDB.
PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH baskets AS (
  SELECT row_number() OVER () AS basket, list_distinct(list_filter(list_transform(string_split(pay_product_ids, ','),
           lambda x: CASE WHEN regexp_full_match(trim(x, ' ' || chr(9) || chr(10) || chr(13)), '-?[0-9]+') THEN try_cast(trim(x, ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) END),
           lambda x: x IS NOT NULL)) AS items
  FROM visit_actions WHERE pay_product_ids IS NOT NULL
), sold AS MATERIALIZED (SELECT basket, unnest(items) AS product FROM baskets),
single AS (SELECT product, count(*) AS n FROM sold GROUP BY 1)
SELECT p.a AS product_a, p.b AS product_b, p.n AS baskets,
       p.n::DOUBLE * (SELECT count(DISTINCT basket) FROM sold) / (x.n::DOUBLE * y.n) AS lift
FROM (SELECT s.product AS a, t.product AS b, count(*)::BIGINT AS n FROM sold s JOIN sold t ON s.basket = t.basket AND s.product < t.product GROUP BY 1, 2) p
JOIN single x ON x.product = p.a JOIN single y ON y.product = p.b
"""
