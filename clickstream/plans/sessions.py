"""Session analyses: page-to-page conversion, page sequences and summaries.

Within a session, rows are ordered by ``action_time`` then ``page_id``. A
session may hold a large share of the log (a bot runs one session a day), so
ordered work never sorts a whole session in one task: rows are cut into hourly
buckets and stitched together by :func:`clickstream.operators.ordered_successors`.
Plain per-session counts use two-level aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions import list_size
from clickstream.operators import ordered_successors, successor_counts

BUCKET_SECONDS = 3600
SELECTED_PATH = [1, 2, 3, 4, 5, 6, 7]
VISIT_ORDER = ["action_time", "page_id"]


def _bucket(bucket_seconds: int):
    return F.floor(F.unix_seconds("action_time") / bucket_seconds).cast("bigint")


def page_successors(actions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``session_id, step, from_page, to_page`` for every row; ``to_page`` is NULL
    for the last row of a session."""
    rows = actions.select("session_id", "action_time", "page_id")
    succ = ordered_successors(rows, "session_id", VISIT_ORDER, "page_id", _bucket(bucket_seconds),
                              position="step", successor="to_page")
    return succ.select("session_id", "step", F.col("page_id").alias("from_page"), "to_page")


def page_jump_counts(actions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``from_page, to_page, jumps`` including ``to_page`` NULL for session ends,
    so that per page the jumps sum to its views."""
    counts = successor_counts(actions, "session_id", VISIT_ORDER, "page_id", _bucket(bucket_seconds))
    return counts.select(F.col("value").alias("from_page"), F.col("next_value").alias("to_page"), F.col("n").alias("jumps"))


def page_conversion(actions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Jumps A -> B divided by all views of A (session-ending views included).

    One scan: views are the sum of a page's jump counts including session ends,
    computed over the aggregated (page x page) table.
    """
    counts = page_jump_counts(actions, bucket_seconds)
    views = F.sum("jumps").over(Window.partitionBy("from_page"))
    return (
        counts.withColumn("views", views.cast("bigint"))
        .where(F.col("to_page").isNotNull())
        .select("from_page", "to_page", "jumps", "views",
                (F.col("jumps") / F.col("views")).cast("double").alias("rate"))
    )


def page_conversion_selected(actions: DataFrame, path: list[int] = SELECTED_PATH,
                             bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Conversion along a fixed page path, one row per consecutive pair even
    without jumps; ``rate`` is NULL when the from page has no views."""
    spark = actions.sparkSession
    steps = [(i, *pair) for i, pair in enumerate(zip(path[:-1], path[1:]))]
    pairs = spark.createDataFrame(steps, "step int, from_page bigint, wanted bigint")
    counts = page_jump_counts(actions, bucket_seconds).where(F.col("from_page").isin(path[:-1]))
    along = F.when(F.col("to_page") == F.col("wanted"), F.col("jumps"))
    return (
        pairs.join(counts, "from_page", "left")
        .groupBy("step", "from_page", F.col("wanted").alias("to_page"))
        .agg(F.coalesce(F.sum(along), F.lit(0)).cast("bigint").alias("jumps"),
             F.coalesce(F.sum("jumps"), F.lit(0)).cast("bigint").alias("views"))
        .select("from_page", "to_page", "jumps", "views",
                F.try_divide(F.col("jumps").cast("double"), F.col("views")).alias("rate"))
    )


def session_page_jumps(actions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every consecutive page pair of each session, with the 1-based step of
    the earlier row."""
    succ = page_successors(actions, bucket_seconds)
    return succ.where(F.col("to_page").isNotNull()).select(
        "session_id", F.col("step").cast("int").alias("step"), "from_page", "to_page"
    )


def session_page_lists(actions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each session's pages in visit order, with their number.

    Each hourly bucket is sorted on its own; the session's list is the
    concatenation of its buckets' lists in time order. The result row holds the
    whole session, as asked, but no sort ever spans more than one bucket.
    """
    per_bucket = (
        actions.select("session_id", "action_time", "page_id", _bucket(bucket_seconds).alias("_bucket"))
        .groupBy("session_id", "_bucket")
        .agg(F.array_sort(F.collect_list(F.struct(*VISIT_ORDER))).alias("_visits"))
    )
    lists = per_bucket.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("_bucket", "_visits"))).alias("_chunks")
    )
    pages = F.flatten(F.transform("_chunks", lambda c: F.transform(c["_visits"], lambda v: v["page_id"])))
    return lists.select("session_id", pages.alias("pages")).withColumn(
        "n", F.size("pages").cast("bigint")
    )


def session_page_histogram(actions: DataFrame) -> DataFrame:
    """Views per (session, page)."""
    return actions.groupBy("session_id", "page_id").agg(F.count(F.lit(1)).alias("views"))


def session_summary(actions: DataFrame) -> DataFrame:
    """Owner, time span, action count, distinct pages and action kinds per session.

    Aggregates first per (session, page), then per session, so distinct pages
    come out of the second level and a hot session is combined map-side.
    """
    per_page = actions.groupBy("session_id", "page_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("click_category_id") != -1).alias("clicks"),
        F.count_if(list_size("order_category_ids") > 0).alias("orders"),
        F.count_if(list_size("pay_category_ids") > 0).alias("pays"),
    )
    return per_page.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("actions").cast("bigint").alias("actions"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("pays").cast("bigint").alias("pays"),
    )


def session_funnel_reach(actions: DataFrame) -> DataFrame:
    """Sessions in all, and sessions with a click, an order and a payment."""
    per_session = actions.groupBy("session_id").agg(
        F.max((F.col("click_category_id") != -1).cast("int")).alias("c"),
        F.max((list_size("order_category_ids") > 0).cast("int")).alias("o"),
        F.max((list_size("pay_category_ids") > 0).cast("int")).alias("p"),
    )
    return per_session.agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("c").cast("bigint").alias("with_click"),
        F.sum("o").cast("bigint").alias("with_order"),
        F.sum("p").cast("bigint").alias("with_pay"),
    ).select(
        "sessions",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["with_click", "with_order", "with_pay"]],
    )


# Equivalent SQL for DuckDB.

_NEXT_PAGE_SQL = """
  SELECT session_id, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS nxt,
         row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS step
  FROM visit_actions
"""

PAGE_CONVERSION_SQL = f"""
WITH s AS ({_NEXT_PAGE_SQL}),
v AS (SELECT page_id, count(*) AS views FROM visit_actions GROUP BY 1),
j AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS jumps FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2)
SELECT from_page, to_page, jumps::BIGINT AS jumps, views::BIGINT AS views, jumps::DOUBLE / views AS rate
FROM j JOIN v ON j.from_page = v.page_id
"""

PAGE_CONVERSION_SELECTED_SQL = f"""
WITH s AS ({_NEXT_PAGE_SQL}),
v AS (SELECT page_id, count(*) AS views FROM visit_actions GROUP BY 1),
j AS (SELECT page_id AS from_page, nxt AS to_page, count(*) AS jumps FROM s WHERE nxt IS NOT NULL GROUP BY 1, 2),
p AS (SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) t(from_page, to_page))
SELECT p.from_page::BIGINT AS from_page, p.to_page::BIGINT AS to_page,
       coalesce(j.jumps, 0)::BIGINT AS jumps, coalesce(v.views, 0)::BIGINT AS views,
       CASE WHEN v.views IS NULL THEN NULL ELSE coalesce(j.jumps, 0)::DOUBLE / v.views END AS rate
FROM p LEFT JOIN j ON p.from_page = j.from_page AND p.to_page = j.to_page
LEFT JOIN v ON p.from_page = v.page_id
"""

SESSION_PAGE_JUMPS_SQL = f"""
SELECT session_id, step::INT AS step, page_id AS from_page, nxt AS to_page
FROM ({_NEXT_PAGE_SQL}) WHERE nxt IS NOT NULL
"""

SESSION_PAGE_LISTS_SQL = """
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages, count(*)::BIGINT AS n
FROM visit_actions GROUP BY session_id
"""

SESSION_PAGE_HISTOGRAM_SQL = """
SELECT session_id, page_id, count(*)::BIGINT AS views FROM visit_actions GROUP BY 1, 2
"""

_HAS_ELEMENTS_SQL = """
  len(CASE WHEN {c} IS NULL OR trim({c}) = 'null' THEN []::VARCHAR[]
      ELSE list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: x <> '') END) > 0
"""

SESSION_SUMMARY_SQL = f"""
SELECT session_id, min(user_id) AS user_id,
       timezone('UTC', min(action_time)) AS first_time, timezone('UTC', max(action_time)) AS last_time,
       count(*)::BIGINT AS actions, count(DISTINCT page_id)::BIGINT AS pages,
       count(*) FILTER (WHERE click_category_id <> -1)::BIGINT AS clicks,
       count(*) FILTER (WHERE {_HAS_ELEMENTS_SQL.format(c='order_category_ids')})::BIGINT AS orders,
       count(*) FILTER (WHERE {_HAS_ELEMENTS_SQL.format(c='pay_category_ids')})::BIGINT AS pays
FROM visit_actions GROUP BY session_id
"""

SESSION_FUNNEL_REACH_SQL = f"""
SELECT count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT session_id) FILTER (WHERE click_category_id <> -1)::BIGINT AS with_click,
       count(DISTINCT session_id) FILTER (WHERE {_HAS_ELEMENTS_SQL.format(c='order_category_ids')})::BIGINT AS with_order,
       count(DISTINCT session_id) FILTER (WHERE {_HAS_ELEMENTS_SQL.format(c='pay_category_ids')})::BIGINT AS with_pay
FROM visit_actions
"""
