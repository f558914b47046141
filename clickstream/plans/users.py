"""What users come back for and what they leave unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions import id_list, utc_date


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many were active again n days later.

    Users are reduced to their distinct days before anything else, so a user
    with very many rows weighs as much as any other.
    """
    days = actions.select("user_id", utc_date("action_time").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    active = days.join(first, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_n")).agg(
        F.count("*").alias("active_users"))
    cohorts = active.where("day_n = 0").select("cohort_day", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_day").select(
        "cohort_day", "day_n", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("rate"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that a user ordered and hasn't paid for at or after the latest order.

    One aggregation keeps the latest order and payment of each user and product.
    """
    def events(column: str, name: str, other: str) -> DataFrame:
        return actions.select("user_id", F.explode(id_list(column)).alias("product_id"), F.col("action_time").alias(name),
                              F.lit(None).cast("timestamp").alias(other))

    both = events("order_product_ids", "ordered", "paid").unionByName(events("pay_product_ids", "paid", "ordered"))
    return both.groupBy("user_id", "product_id").agg(F.max("ordered").alias("last_order_time"), F.max("paid").alias("paid")) \
        .where("last_order_time IS NOT NULL AND (paid IS NULL OR paid < last_order_time)").drop("paid")


# Equivalent SQL for DuckDB, over the tables registered as views under their names.

USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM visit_actions),
f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM f GROUP BY cohort_day),
a AS (SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_n, count(*) AS active_users FROM d JOIN f USING (user_id) GROUP BY 1, 2)
SELECT cohort_day, day_n, cohort_users, active_users, active_users / cohort_users AS rate FROM a JOIN n USING (cohort_day)
"""

UNPAID_ORDERS_SQL = """
WITH o AS (SELECT user_id, action_time, TRY_CAST(trim(unnest(string_split(order_product_ids, ','))) AS BIGINT) AS product_id FROM visit_actions),
p AS (SELECT user_id, action_time, TRY_CAST(trim(unnest(string_split(pay_product_ids, ','))) AS BIGINT) AS product_id FROM visit_actions),
l AS (SELECT user_id, product_id, max(action_time) AS last_order_time FROM o WHERE product_id IS NOT NULL GROUP BY ALL)
SELECT * FROM l WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.user_id = l.user_id AND p.product_id = l.product_id AND p.action_time >= l.last_order_time)
"""
