"""Brand promotion calendars: covered days, merged runs, gaps and containment.

A promotion row is *valid* when both dates are set and ``enddate`` is not
before ``startdate``; it covers every day from start to end inclusive. Brands
are compared exactly as stored.

One brand may hold a large share of all promotions, so the ordered work is
bucketed by start date (see :mod:`clickstream.operators.intervals`) and day
counts come from merged runs, never from one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.operators import contained_ids, containment_pairs, merge_intervals, running_max_before


def valid_promotions(promotions: DataFrame) -> DataFrame:
    s, e = F.col("startdate"), F.col("enddate")
    return promotions.where(s.isNotNull() & e.isNotNull() & (e >= s))


def promo_merged_ranges(promotions: DataFrame) -> DataFrame:
    """Each brand's maximal runs of consecutive covered days (overlapping or
    touching promotions merge)."""
    return merge_intervals(valid_promotions(promotions), "brand", "startdate", "enddate")


def promo_days(promotions: DataFrame) -> DataFrame:
    """Distinct days covered per brand: the summed lengths of its merged runs."""
    return promo_merged_ranges(promotions).groupBy("brand").agg(F.sum("days").cast("bigint").alias("days"))


def contained_promotions(promotions: DataFrame) -> DataFrame:
    """Pairs of a brand's promotions where the inner lies strictly inside the outer."""
    return containment_pairs(promotions, "brand", "id", "startdate", "enddate")


def uncontained_promotions(promotions: DataFrame) -> DataFrame:
    """Rows whose id is not the inner id of any contained pair; repeats stay."""
    inner = contained_ids(promotions, "brand", "id", "startdate", "enddate")
    return promotions.join(inner, "id", "left_anti").select("id", "brand", "startdate", "enddate")


def promo_gaps(promotions: DataFrame) -> DataFrame:
    """Days between each promotion and the latest end among the brand's earlier
    promotions (ordered by start, end, id); negative for an overlap."""
    rows = valid_promotions(promotions).select("id", "brand", "startdate", "enddate").distinct()
    with_prev = running_max_before(rows, "brand", ["startdate", "enddate", "id"], "enddate", "prev_end")
    return with_prev.select(
        "id", "brand", "startdate", "enddate", "prev_end",
        (F.datediff("startdate", "prev_end") - 1).cast("int").alias("gap_days"),
    )


def daily_active_promotions(promotions: DataFrame) -> DataFrame:
    """For each covered day, the number of brands and of promotions running.

    A sweep line instead of one row per promotion-day: each promotion adds +1
    on its start and -1 the day after its end, each brand's merged run does the
    same for brands, and running sums over the calendar give the counts. The
    calendar has one row per day between the first start and the last end, so
    its size depends on the date span, not on the number of promotions.
    """
    valid = valid_promotions(promotions)
    runs = merge_intervals(valid, "brand", "startdate", "enddate")

    def deltas(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
        return (
            df.select(F.inline(F.array(
                F.struct(F.col(start).alias("day"), F.lit(1).alias("d")),
                F.struct(F.date_add(end, 1).alias("day"), F.lit(-1).alias("d")),
            )))
            .groupBy("day").agg(F.sum("d").alias(name))
        )

    promo_delta = deltas(valid, "startdate", "enddate", "dp")
    brand_delta = deltas(runs, "range_start", "range_end", "db")
    span = promo_delta.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        calendar.join(promo_delta, "day", "left").join(brand_delta, "day", "left")
        .select(
            "day",
            F.sum(F.coalesce("db", F.lit(0))).over(w).cast("bigint").alias("brands"),
            F.sum(F.coalesce("dp", F.lit(0))).over(w).cast("bigint").alias("promotions"),
        )
    )
    return counted.where(F.col("promotions") > 0)


# Equivalent SQL for DuckDB. These enumerate days, a different method from the
# merged-run plans above.

_VALID_SQL = "SELECT * FROM promotions WHERE startdate IS NOT NULL AND enddate IS NOT NULL AND enddate >= startdate"

_BRAND_DAYS_SQL = f"""
  SELECT DISTINCT brand, CAST(unnest(generate_series(startdate, enddate, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({_VALID_SQL})
"""

PROMO_DAYS_SQL = f"SELECT brand, count(*)::BIGINT AS days FROM ({_BRAND_DAYS_SQL}) GROUP BY brand"

PROMO_MERGED_RANGES_SQL = f"""
WITH d AS ({_BRAND_DAYS_SQL}),
g AS (SELECT brand, day, day - CAST(row_number() OVER (PARTITION BY brand ORDER BY day) AS INTEGER) AS grp FROM d)
SELECT brand, min(day) AS range_start, max(day) AS range_end, count(*)::BIGINT AS days
FROM g GROUP BY brand, grp
"""

CONTAINED_PROMOTIONS_SQL = """
SELECT DISTINCT o.brand, o.id AS outer_id, i.id AS inner_id
FROM promotions o JOIN promotions i ON o.brand = i.brand AND o.id <> i.id
WHERE i.startdate > o.startdate AND i.enddate < o.enddate
"""

UNCONTAINED_PROMOTIONS_SQL = f"""
SELECT id, brand, startdate, enddate FROM promotions
WHERE id NOT IN (SELECT inner_id FROM ({CONTAINED_PROMOTIONS_SQL}))
"""

PROMO_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT id, brand, startdate, enddate FROM ({_VALID_SQL}))
SELECT id, brand, startdate, enddate, prev_end, (startdate - prev_end - 1)::INT AS gap_days
FROM (SELECT *, max(enddate) OVER (PARTITION BY brand ORDER BY startdate, enddate, id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v)
"""

DAILY_ACTIVE_PROMOTIONS_SQL = f"""
WITH d AS (
  SELECT brand, CAST(unnest(generate_series(startdate, enddate, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({_VALID_SQL})
)
SELECT day, count(DISTINCT brand)::BIGINT AS brands, count(*)::BIGINT AS promotions FROM d GROUP BY day
"""
