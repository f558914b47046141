"""Clicks by area, product and seller; search keywords; category reach.

Click rows are joined to the city and product dimensions. Both are small
fixed tables, so Spark broadcasts them by its size check (the
``autoBroadcastJoinThreshold`` statistics test, re-checked at run time by AQE)
and falls back to a shuffle join if they ever grow; no hint is forced. The join
then happens map-side and each query needs one shuffle, for its aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions import format_hundredths, share_hundredths
from clickstream.operators import top_k

OTHER_LABEL = "其他"  # "other": the label before the remainder share in a remark


def located_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Click rows with their area, city name, product name and seller type;
    rows whose city or product is unknown drop out of the inner joins."""
    clicks = actions.where(F.col("click_product_id") != -1).select("city_id", "click_product_id")
    return (
        clicks.join(cities.select("city_id", "city_name", "area"), "city_id")
        .join(
            products.select(F.col("product_id").alias("click_product_id"), "product_name", "seller_type"),
            "click_product_id",
        )
    )


def area_product_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per (area, product_name); products sharing a name merge."""
    return located_clicks(actions, cities, products).groupBy("area", "product_name").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def seller_type_clicks(actions: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks per (area, seller_type); a NULL seller type is its own group."""
    return located_clicks(actions, cities, products).groupBy("area", "seller_type").agg(
        F.count(F.lit(1)).alias("clicks")
    )


def city_share_remark(city_counts: DataFrame, keys: list[str], k: int = 2) -> DataFrame:
    """Per key: ``(city,share),(city,share)其他rest`` over its top ``k`` cities.

    ``city_counts`` holds ``keys, city_name, n, clicks`` (``clicks`` the key's
    total). Shares are rounded to hundredths; the rest is 1 minus the rounded
    shares, never below 0. Only ``k`` rows per key are gathered.
    """
    top = top_k(city_counts, k, [F.desc("n"), F.asc("city_name")], keys, "_city_rank").withColumn(
        "_h", share_hundredths("n", "clicks")
    )
    entries = top.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_city_rank", "city_name", "_h"))).alias("_top")
    )
    shown = F.array_join(
        F.transform(F.col("_top"), lambda s: F.concat(F.lit("("), s["city_name"], F.lit(","),
                                                      format_hundredths(s["_h"]), F.lit(")"))),
        ",",
    )
    used = F.aggregate(F.col("_top"), F.lit(0).cast("bigint"), lambda acc, s: acc + s["_h"])
    rest = F.greatest(F.lit(100).cast("bigint") - used, F.lit(0).cast("bigint"))
    return entries.select(*keys, F.concat(shown, F.lit(OTHER_LABEL), format_hundredths(rest)).alias("remark"))


def top_products_by_area(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked product names per area, each with a remark giving
    the click shares of its top two cities.

    Counts are taken once per (area, product_name, city_name), a set bounded by
    the dimensions; totals, ranks and remarks are derived from that.
    """
    per_city = located_clicks(actions, cities, products).groupBy("area", "product_name", "city_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy("area", "product_name")).cast("bigint")
    products_with_remark = city_share_remark(per_city.withColumn("clicks", total), ["area", "product_name", "clicks"])
    ranked = top_k(products_with_remark, k, [F.desc("clicks"), F.asc("product_name")], ["area"])
    return ranked.where("area IS NOT NULL AND product_name IS NOT NULL").select(
        "area", F.col("rank").cast("int").alias("rank"), "product_name", "clicks", "remark"
    )


def top_search_keywords(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent search keywords, compared exactly as stored."""
    kw = F.col("search_keyword")
    counts = (
        actions.where(kw.isNotNull() & (kw != "null"))
        .groupBy(kw.alias("keyword"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    ranked = top_k(counts, k, [F.desc("searches"), F.asc("keyword")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "keyword", "searches")


def top_products(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked products with their names (NULL when unknown).
    The name lookup runs after the top-k, on ``k`` rows."""
    counts = (
        actions.where(F.col("click_product_id") != -1)
        .groupBy(F.col("click_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    ranked = top_k(counts, k, [F.desc("clicks"), F.asc("product_id")])
    return ranked.join(products.select("product_id", "product_name"), "product_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "product_id", "product_name", "clicks"
    )


def approx_category_reach(actions: DataFrame, relative_error: float = 0.0075) -> DataFrame:
    """Approximate distinct clicking users per category (HyperLogLog++ sketches,
    merged map-side, so no user list is ever gathered)."""
    return (
        actions.where(F.col("click_category_id") != -1)
        .groupBy(F.col("click_category_id").alias("category_id"))
        .agg(F.approx_count_distinct("user_id", relative_error).cast("bigint").alias("users"))
    )


def storage_partition_max(actions: DataFrame) -> DataFrame:
    """Largest click category id within each storage partition (``action_date``)
    of the action log."""
    return actions.groupBy("action_date").agg(F.max("click_category_id").alias("max_click_category_id"))


def distinct_actions(actions: DataFrame) -> DataFrame:
    """The action log with exact repeated rows removed (all columns compared,
    NULL equal to NULL); duplicates are dropped map-side before the shuffle."""
    return actions.distinct()


# Equivalent SQL for DuckDB.

_LOCATED_CLICKS_SQL = """
  SELECT c.area, c.city_name, p.product_name, p.seller_type
  FROM visit_actions a
  JOIN cities c ON a.city_id = c.city_id
  JOIN products p ON a.click_product_id = p.product_id
  WHERE a.click_product_id <> -1
"""

AREA_PRODUCT_CLICKS_SQL = f"""
SELECT area, product_name, count(*)::BIGINT AS clicks FROM ({_LOCATED_CLICKS_SQL}) GROUP BY 1, 2
"""

SELLER_TYPE_CLICKS_SQL = f"""
SELECT area, seller_type, count(*)::BIGINT AS clicks FROM ({_LOCATED_CLICKS_SQL}) GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_AREA_SQL = f"""
WITH pc AS (SELECT area, product_name, city_name, count(*) AS n FROM ({_LOCATED_CLICKS_SQL}) GROUP BY 1, 2, 3),
t AS (SELECT area, product_name, sum(n)::BIGINT AS clicks FROM pc GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY clicks DESC, product_name) AS rank FROM t),
s AS (
  SELECT pc.area, pc.product_name, pc.city_name,
         CAST(floor(pc.n::DOUBLE / t.clicks * 100 + 0.5) AS BIGINT) AS h,
         row_number() OVER (PARTITION BY pc.area, pc.product_name ORDER BY pc.n DESC, pc.city_name) AS cr
  FROM pc JOIN t USING (area, product_name)
),
f AS (
  SELECT *, CASE WHEN h % 100 = 0 THEN (h // 100)::VARCHAR || '.0'
                 WHEN h % 10 = 0 THEN (h // 100)::VARCHAR || '.' || ((h % 100) // 10)::VARCHAR
                 ELSE (h // 100)::VARCHAR || '.' || lpad((h % 100)::VARCHAR, 2, '0') END AS hs
  FROM s WHERE cr <= 2
),
m AS (
  SELECT area, product_name,
         string_agg('(' || city_name || ',' || hs || ')', ',' ORDER BY cr) AS shown,
         greatest(100 - sum(h), 0)::BIGINT AS rest
  FROM f GROUP BY 1, 2
)
SELECT r.area, r.rank::INT AS rank, r.product_name, r.clicks,
       m.shown || '其他' || CASE WHEN m.rest % 100 = 0 THEN (m.rest // 100)::VARCHAR || '.0'
                 WHEN m.rest % 10 = 0 THEN (m.rest // 100)::VARCHAR || '.' || ((m.rest % 100) // 10)::VARCHAR
                 ELSE (m.rest // 100)::VARCHAR || '.' || lpad((m.rest % 100)::VARCHAR, 2, '0') END AS remark
FROM r JOIN m USING (area, product_name)
WHERE r.rank <= 3
"""

TOP_SEARCH_KEYWORDS_SQL = """
SELECT rank::INT AS rank, keyword, searches FROM (
  SELECT search_keyword AS keyword, count(*)::BIGINT AS searches,
         row_number() OVER (ORDER BY count(*) DESC, search_keyword) AS rank
  FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
  GROUP BY search_keyword
) WHERE rank <= 20
"""

TOP_PRODUCTS_SQL = """
SELECT r.rank::INT AS rank, r.product_id, p.product_name, r.clicks FROM (
  SELECT click_product_id AS product_id, count(*)::BIGINT AS clicks,
         row_number() OVER (ORDER BY count(*) DESC, click_product_id) AS rank
  FROM visit_actions WHERE click_product_id <> -1 GROUP BY click_product_id
) r LEFT JOIN products p ON r.product_id = p.product_id
WHERE r.rank <= 10
"""

DISTINCT_ACTIONS_SQL = "SELECT DISTINCT * FROM visit_actions"
