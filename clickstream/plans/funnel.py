"""Category funnel: clicks, orders and payments per category.

A row of the action log carries a click (``click_category_id`` not -1), an
order list and a pay list. The *exclusive* funnel counts a row as one kind
only (click, else order, else pay); the *independent* funnel counts every kind
a row carries. Every list element counts, repeats included.

Plan shape: one scan, an ``inline`` of (kind, category) pairs, one partial +
final aggregation on category. Hot categories are absorbed by the map-side
partial aggregation, so the shuffle carries at most one row per category per
task. Rankings then run over the aggregated categories, whose number is bounded
by the category dimension, not by the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clickstream.functions import id_list, utc_date
from clickstream.operators import top_k, with_rank
from clickstream.sources.actions import action_line_rejects, parse_action_lines, parsed_lines_as_actions

CLICK, ORDER, PAY = 0, 1, 2
MEASURES = ["clicks", "orders", "pays"]


def action_kinds(actions: DataFrame, exclusive: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(kind, category_id)`` row per counted click, order or payment."""
    click = F.col("click_category_id")
    is_click = click != -1
    orders = id_list("order_category_ids")
    pays = id_list("pay_category_ids")

    def tagged(ids, kind):
        return F.transform(ids, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("category_id")))

    click_pair = F.array(F.struct(F.lit(CLICK).alias("kind"), click.alias("category_id")))
    if exclusive:
        pairs = (
            F.when(is_click, click_pair)
            .when(F.size(orders) > 0, tagged(orders, ORDER))
            .otherwise(tagged(pays, PAY))
        )
    else:
        none = F.array().cast("array<struct<kind:int,category_id:bigint>>")
        pairs = F.concat(F.when(is_click, click_pair).otherwise(none), tagged(orders, ORDER), tagged(pays, PAY))
    return actions.select(*keep, F.inline(pairs))


def count_kinds(kinds: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot (kind, key) rows into clicks, orders and pays per key, zero-filled."""
    return kinds.groupBy(*keys).agg(
        F.count_if(F.col("kind") == CLICK).cast("bigint").alias("clicks"),
        F.count_if(F.col("kind") == ORDER).cast("bigint").alias("orders"),
        F.count_if(F.col("kind") == PAY).cast("bigint").alias("pays"),
    )


def category_counts(actions: DataFrame, exclusive: bool = True) -> DataFrame:
    """``category_id, clicks, orders, pays`` for every category with a count."""
    return count_kinds(action_kinds(actions, exclusive), ["category_id"])


def rank_categories(counts: DataFrame, name: str = "rank") -> DataFrame:
    """Rank by clicks, orders, pays (all descending), then category_id."""
    order = [F.desc("clicks"), F.desc("orders"), F.desc("pays"), F.asc("category_id")]
    return with_rank(counts, order, name=name).withColumn(name, F.col(name).cast("int"))


def category_funnel(actions: DataFrame) -> DataFrame:
    """Every category ranked by its exclusive click, order and pay counts."""
    return rank_categories(category_counts(actions, exclusive=True))


def category_funnel_independent(actions: DataFrame) -> DataFrame:
    """Every category ranked by counts where a row counts for each kind it has."""
    return rank_categories(category_counts(actions, exclusive=False))


def category_funnel_clicked(actions: DataFrame) -> DataFrame:
    """Independent counts for categories with id >= 0 and at least one click."""
    counts = category_counts(actions, exclusive=False)
    return rank_categories(counts.where((F.col("clicks") > 0) & (F.col("category_id") >= 0)))


def category_counters(actions: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Exclusive counts per category, unordered. When ``observation`` is given,
    the overall click, order and pay totals are reported through it as a side
    output once the result has been computed."""
    counts = category_counts(actions, exclusive=True)
    if observation is None:
        return counts
    return counts.observe(
        observation,
        F.sum("clicks").alias("clicks"),
        F.sum("orders").alias("orders"),
        F.sum("pays").alias("pays"),
    )


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of the exclusive ranking."""
    return category_funnel(actions).where(F.col("rank") <= k)


def top_category_sessions(actions: DataFrame, categories: int = 10, sessions: int = 10) -> DataFrame:
    """For each top-ranked category, the sessions that clicked it most.

    The top categories are at most ``categories`` rows, a bound fixed by the
    ranking, so they are broadcast to the click rows; the per-(category,
    session) counts are pre-aggregated map-side and the per-category top-k runs
    a partial group limit before its shuffle.
    """
    top = F.broadcast(top_categories(actions, categories).select("category_id"))
    clicks = (
        actions.where(F.col("click_category_id") != -1)
        .select(F.col("click_category_id").alias("category_id"), "session_id")
        .join(top, "category_id")
        .groupBy("category_id", "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    ranked = top_k(clicks, sessions, [F.desc("clicks"), F.asc("session_id")], ["category_id"])
    return ranked.select("category_id", F.col("rank").cast("int").alias("rank"), "session_id", "clicks")


def daily_category_funnel(actions: DataFrame) -> DataFrame:
    """Exclusive counts per UTC day of ``action_time`` and category."""
    kinds = action_kinds(actions.withColumn("day", utc_date("action_time")), True, keep=("day",))
    return count_kinds(kinds, ["day", "category_id"])


def area_category_funnel(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Independent counts per sales area and category; rows without a known
    city are left out. The city dimension joins by size-checked broadcast."""
    located = actions.join(cities.select("city_id", "area"), "city_id")
    return count_kinds(action_kinds(located, False, keep=("area",)), ["area", "category_id"])


def category_conversion_rates(actions: DataFrame) -> DataFrame:
    """Orders per click and payments per order of each category (independent counts)."""
    counts = category_counts(actions, exclusive=False)
    return counts.select(
        "category_id", *MEASURES,
        F.try_divide(F.col("orders").cast("double"), F.nullif("clicks", F.lit(0))).alias("order_rate"),
        F.try_divide(F.col("pays").cast("double"), F.nullif("orders", F.lit(0))).alias("pay_rate"),
    )


def funnel_by_text_category_id(actions: DataFrame) -> DataFrame:
    """Exclusive counts listed by category id compared as text ('10' < '2')."""
    counts = category_counts(actions, exclusive=True)
    ranked = with_rank(counts, [F.col("category_id").cast("string").asc()], name="position")
    return ranked.select("category_id", *MEASURES, F.col("position").cast("int").alias("position"))


def category_funnel_from_lines(lines: DataFrame) -> DataFrame:
    """The exclusive ranking computed from raw action lines (valid lines only)."""
    return category_funnel(parsed_lines_as_actions(parse_action_lines(lines)))


def run_category_funnel_log(lines: DataFrame, output_dir: str, mode: str = "errorifexists") -> DataFrame:
    """The log job: parse raw action lines, write the quarantined lines to
    ``<output_dir>/rejects`` and the ranking to ``<output_dir>/category_ranking``
    (Parquet), and return the ranking as read back from the written table."""
    action_line_rejects(lines).write.mode(mode).parquet(f"{output_dir}/rejects")
    category_funnel_from_lines(lines).write.mode(mode).parquet(f"{output_dir}/category_ranking")
    return lines.sparkSession.read.parquet(f"{output_dir}/category_ranking")


# Equivalent SQL for DuckDB, over the tables registered as views under their names.

_ID_LISTS_SQL = """
  SELECT *,
    CASE WHEN order_category_ids IS NULL OR trim(order_category_ids) = 'null' THEN []::VARCHAR[]
         ELSE list_filter(list_transform(string_split(order_category_ids, ','), lambda x: trim(x)), lambda x: x <> '') END AS o,
    CASE WHEN pay_category_ids IS NULL OR trim(pay_category_ids) = 'null' THEN []::VARCHAR[]
         ELSE list_filter(list_transform(string_split(pay_category_ids, ','), lambda x: trim(x)), lambda x: x <> '') END AS p
  FROM visit_actions
"""

EXCLUSIVE_KINDS_SQL = f"""
WITH a AS ({_ID_LISTS_SQL}),
k AS (
  SELECT 1 AS kind, click_category_id AS category_id, action_time, city_id FROM a WHERE click_category_id <> -1
  UNION ALL SELECT 2, TRY_CAST(unnest(o) AS BIGINT), action_time, city_id FROM a
    WHERE click_category_id = -1 AND len(o) > 0
  UNION ALL SELECT 3, TRY_CAST(unnest(p) AS BIGINT), action_time, city_id FROM a
    WHERE click_category_id = -1 AND len(o) = 0 AND len(p) > 0
)
SELECT * FROM k WHERE category_id IS NOT NULL
"""

INDEPENDENT_KINDS_SQL = f"""
WITH a AS ({_ID_LISTS_SQL}),
k AS (
  SELECT 1 AS kind, click_category_id AS category_id, action_time, city_id FROM a WHERE click_category_id <> -1
  UNION ALL SELECT 2, TRY_CAST(unnest(o) AS BIGINT), action_time, city_id FROM a
  UNION ALL SELECT 3, TRY_CAST(unnest(p) AS BIGINT), action_time, city_id FROM a
)
SELECT * FROM k WHERE category_id IS NOT NULL
"""

_COUNTS_SQL = """
  count(*) FILTER (WHERE kind = 1)::BIGINT AS clicks,
  count(*) FILTER (WHERE kind = 2)::BIGINT AS orders,
  count(*) FILTER (WHERE kind = 3)::BIGINT AS pays
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id))::INT AS rank
FROM (SELECT category_id, {_COUNTS_SQL} FROM ({EXCLUSIVE_KINDS_SQL}) GROUP BY category_id)
"""

CATEGORY_FUNNEL_INDEPENDENT_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id))::INT AS rank
FROM (SELECT category_id, {_COUNTS_SQL} FROM ({INDEPENDENT_KINDS_SQL}) GROUP BY category_id)
"""

CATEGORY_FUNNEL_CLICKED_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id))::INT AS rank
FROM (SELECT category_id, {_COUNTS_SQL} FROM ({INDEPENDENT_KINDS_SQL}) GROUP BY category_id)
WHERE clicks > 0 AND category_id >= 0
"""

CATEGORY_COUNTERS_SQL = f"""
SELECT category_id, {_COUNTS_SQL} FROM ({EXCLUSIVE_KINDS_SQL}) GROUP BY category_id
"""

TOP_CATEGORIES_SQL = f"SELECT * FROM ({CATEGORY_FUNNEL_SQL}) WHERE rank <= 10"

TOP_CATEGORY_SESSIONS_SQL = f"""
WITH top AS (SELECT category_id FROM ({CATEGORY_FUNNEL_SQL}) WHERE rank <= 10),
c AS (
  SELECT click_category_id AS category_id, session_id, count(*)::BIGINT AS clicks
  FROM visit_actions WHERE click_category_id IN (SELECT category_id FROM top)
  GROUP BY 1, 2
)
SELECT category_id, rank, session_id, clicks FROM (
  SELECT *, (row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id))::INT AS rank FROM c
) WHERE rank <= 10
"""

DAILY_CATEGORY_FUNNEL_SQL = f"""
SELECT CAST(timezone('UTC', action_time) AS DATE) AS day, category_id, {_COUNTS_SQL}
FROM ({EXCLUSIVE_KINDS_SQL}) GROUP BY 1, 2
"""

AREA_CATEGORY_FUNNEL_SQL = f"""
SELECT c.area, k.category_id, {_COUNTS_SQL}
FROM ({INDEPENDENT_KINDS_SQL}) k JOIN cities c ON k.city_id = c.city_id
GROUP BY 1, 2
"""

CATEGORY_CONVERSION_RATES_SQL = f"""
SELECT category_id, clicks, orders, pays,
  CASE WHEN clicks = 0 THEN NULL ELSE orders::DOUBLE / clicks END AS order_rate,
  CASE WHEN orders = 0 THEN NULL ELSE pays::DOUBLE / orders END AS pay_rate
FROM (SELECT category_id, {_COUNTS_SQL} FROM ({INDEPENDENT_KINDS_SQL}) GROUP BY category_id)
"""

FUNNEL_BY_TEXT_CATEGORY_ID_SQL = f"""
SELECT category_id, clicks, orders, pays,
  (row_number() OVER (ORDER BY CAST(category_id AS VARCHAR)))::INT AS position
FROM (SELECT category_id, {_COUNTS_SQL} FROM ({EXCLUSIVE_KINDS_SQL}) GROUP BY category_id)
"""
