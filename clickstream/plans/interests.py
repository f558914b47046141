"""Interest profiles: what each user clicks, as a map that grows with every day of the log.

A day's part of the profiles is stored under its date, as one map for each user.
Adding a day writes that part and reads nothing else, so days may come in any
order, and a day that comes again replaces itself. The profiles are the sum of the
parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTS = "map<bigint,bigint>"


def add_maps(a: Column, b: Column) -> Column:
    """The keys of both maps, each with the sum of its values."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


def most_counted(counts: Column) -> Column:
    """The key with the greatest value, the smallest key on a tie."""
    ranked = F.transform(F.map_entries(counts), lambda e: F.struct(e["value"].alias("n"), (-e["key"]).alias("key")))
    return -F.array_max(ranked)["key"]


def add_days(actions: DataFrame, folder: str) -> None:
    """Store the clicks of all days in ``actions``, which must hold these days in full."""
    clicks = actions.where("click_category_id <> -1").groupBy("action_date", "user_id", "click_category_id").agg(F.count(F.lit(1)).alias("n"))
    parts = clicks.groupBy("action_date", "user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("click_category_id", "n"))).alias("category_clicks"))
    parts.repartition("action_date", F.pmod(F.hash("user_id"), F.lit(8))).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("action_date").parquet(folder)


def read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """``user_id, clicks, top_category, category_clicks`` over all days added so far."""
    parts = spark.read.schema(f"user_id bigint, category_clicks {COUNTS}, action_date date").parquet(folder)
    nothing = F.create_map().cast(COUNTS)
    profiles = parts.groupBy("user_id").agg(F.aggregate(F.collect_list("category_clicks"), nothing, add_maps).alias("category_clicks"))
    total = F.aggregate(F.map_values("category_clicks"), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return profiles.select("user_id", total.alias("clicks"), most_counted(F.col("category_clicks")).alias("top_category"), "category_clicks")


# Equivalent SQL for DuckDB.
USER_INTEREST_PROFILES_SQL = """
SELECT user_id, sum(n)::BIGINT AS clicks, arg_max(category, (n, -category)) AS top_category,
       map_from_entries(list((category, n))) AS category_clicks
FROM (SELECT user_id, click_category_id AS category, count(*) AS n FROM visit_actions WHERE click_category_id <> -1 GROUP BY 1, 2)
GROUP BY user_id
"""
