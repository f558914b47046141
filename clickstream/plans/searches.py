"""What searches lead to: each action is credited to the latest search of its session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions import list_size

KINDS = ["clicks", "orders", "pays"]


def search_keyword_conversion(actions: DataFrame) -> DataFrame:
    """``keyword, searches, clicks, orders, pays``: searches, and what followed them.

    An action is credited to the latest search of its session that isn't later
    than itself; of searches at the same time, to the greatest keyword in binary order.

    A session is cut into hours. Within an hour, each action finds the latest search
    so far, and actions are counted by it. Those that find none take the last search of
    an earlier hour. That is looked up among the counts, so no session is ever sorted as a whole.
    """
    keyword = F.when(F.col("search_keyword") != "null", F.col("search_keyword"))
    rows = actions.select(
        "session_id", "action_time", F.floor(F.unix_seconds("action_time") / 3600).alias("hour"), keyword.alias("keyword"),
        (F.col("click_category_id") != -1).cast("long").alias("clicks"), (list_size("order_category_ids") > 0).cast("long").alias("orders"),
        (list_size("pay_category_ids") > 0).cast("long").alias("pays"))
    so_far = Window.partitionBy("session_id", "hour").orderBy("action_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    search = F.when(F.col("keyword").isNotNull(), F.struct("action_time", "keyword"))
    counts = rows.withColumn("search", F.max(search).over(so_far)).groupBy("session_id", "hour", F.col("search.keyword").alias("keyword")) \
        .agg(F.max("search").alias("last"), *[F.sum(k).alias(k) for k in KINDS])
    before = Window.partitionBy("session_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    credited = counts.select(F.coalesce("keyword", F.max("last").over(before)["keyword"]).alias("keyword"), F.lit(0).cast("long").alias("searches"), *KINDS)
    none = [F.lit(0).cast("long").alias(k) for k in KINDS]
    searches = rows.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches")).select("keyword", "searches", *none)
    return credited.union(searches).where("keyword IS NOT NULL").groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ["searches", *KINDS]])


# Equivalent SQL for DuckDB.
def _holds_element(column: str) -> str:
    return f"({column} IS NOT NULL AND trim({column}) <> 'null' AND regexp_matches({column}, '[^,\\s]'))"


SEARCH_KEYWORD_CONVERSION_SQL = f"""
WITH searches AS (
  SELECT session_id, action_time, search_keyword FROM visit_actions WHERE search_keyword IS NOT NULL AND search_keyword <> 'null'
), latest AS (SELECT session_id, action_time, max(search_keyword) AS keyword FROM searches GROUP BY 1, 2),
credited AS (
  SELECT l.keyword, count(*) FILTER (click_category_id <> -1) AS clicks,
         count(*) FILTER ({_holds_element("order_category_ids")}) AS orders, count(*) FILTER ({_holds_element("pay_category_ids")}) AS pays
  FROM visit_actions a ASOF JOIN latest l ON a.session_id = l.session_id AND a.action_time >= l.action_time GROUP BY 1
)
SELECT s.keyword, s.searches, coalesce(clicks, 0)::BIGINT AS clicks, coalesce(orders, 0)::BIGINT AS orders, coalesce(pays, 0)::BIGINT AS pays
FROM (SELECT search_keyword AS keyword, count(*)::BIGINT AS searches FROM searches GROUP BY 1) s LEFT JOIN credited c ON s.keyword = c.keyword
"""
