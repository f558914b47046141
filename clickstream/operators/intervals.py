"""Operators over closed date intervals grouped by a key.

A key may hold a large share of all intervals (one brand can dominate a
promotion calendar), so none of these operators sorts a whole key in one task.
Each splits a key's intervals into time buckets of ``bucket_days`` by start
date, does the ordered work per (key, bucket), and then combines the much
smaller per-bucket summaries per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_DAYS = 32


def _bucket(c: Column, bucket_days: int) -> Column:
    return F.floor(F.unix_date(c) / bucket_days).cast("bigint")


def _merge_ordered(df: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Merge the intervals of each group of ``keys`` into maximal runs.

    Intervals that overlap or touch (one ends the day before the other starts)
    join one run. Returns ``keys, range_start, range_end``.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    prev_max = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_max.isNull() | (F.col(start) > F.date_add(prev_max, 1)), 1).otherwise(0)
    runs = (
        df.withColumn("_open", opens)
        .withColumn("_run", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return runs.groupBy(*keys, "_run").agg(
        F.min(start).alias("range_start"), F.max(end).alias("range_end")
    ).drop("_run")


def merge_intervals(df: DataFrame, key: str, start: str, end: str,
                    bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Maximal runs of consecutive covered days per key.

    Rows must be valid (non-NULL bounds, ``end >= start``). Returns
    ``key, range_start, range_end, days``. First merges within (key, start
    bucket), then merges the resulting runs per key, which is exact because a
    union of unions is the union.
    """
    local = _merge_ordered(
        df.select(key, start, end).withColumn("_bucket", _bucket(F.col(start), bucket_days)),
        [key, "_bucket"], start, end,
    )
    merged = _merge_ordered(
        local.select(key, F.col("range_start").alias(start), F.col("range_end").alias(end)),
        [key], start, end,
    )
    return merged.withColumn(
        "days", (F.datediff("range_end", "range_start") + 1).cast("bigint")
    )


def running_max_before(df: DataFrame, key: str, order: Sequence[str], value: str, name: str,
                       bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Greatest ``value`` among the rows of the same key that come earlier in
    ``order``; NULL for a key's first row.

    ``order[0]`` must be a date column: rows are bucketed by it, the running
    maximum is taken within each (key, bucket), and the maxima of all earlier
    buckets are carried in from a per-(key, bucket) summary. ``order`` should be
    a total order so that "earlier" is well defined.
    """
    lead = order[0]
    with_bucket = df.withColumn("_bucket", _bucket(F.col(lead), bucket_days))
    w_local = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = with_bucket.withColumn(
        "_local", F.max(value).over(w_local.rowsBetween(Window.unboundedPreceding, -1))
    )
    w_bucket = Window.partitionBy(key).orderBy("_bucket")
    carried = (
        with_bucket.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
        .withColumn("_carried", F.max("_bucket_max").over(w_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .select(key, "_bucket", "_carried")
    )
    return (
        local.join(carried, [key, "_bucket"])
        .withColumn(name, F.greatest("_local", "_carried"))
        .drop("_local", "_carried", "_bucket")
    )


def contained_ids(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """The ids that :func:`containment_pairs` has as inner ids, without building pairs.

    An interval is contained if one of another id that starts earlier ends
    later. So each start date needs two things only: the latest end of all
    earlier starts, and the latest one of any other id than that one's. Both are
    running values over a key's distinct start dates.
    """
    rows = df.select(key, id_col, start, end).dropna()
    each_id = rows.groupBy(key, start, id_col).agg(F.max(end).alias("_end"))
    latest = Window.partitionBy(key, start).orderBy(F.desc("_end"), F.desc(id_col))
    days = (
        each_id.withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= 2)
        .groupBy(key, start).agg(
            F.max(F.when(F.col("_place") == 1, F.struct("_end", F.col(id_col).alias("_id")))).alias("_first"),
            F.max(F.when(F.col("_place") == 2, F.col("_end"))).alias("_second"),
        )
    )
    in_order = Window.partitionBy(key).orderBy(start)
    led = days.withColumn("_best", F.max("_first").over(in_order)).withColumn("_before", F.lag("_best").over(in_order))
    # While one id leads, the best other end is the former leader's or one of the days since.
    changed = F.coalesce(F.col("_before._id") != F.col("_best._id"), F.lit(False))
    other = F.greatest(
        F.when(F.col("_first._id") != F.col("_best._id"), F.col("_first._end")).otherwise(F.col("_second")),
        F.when(changed, F.col("_before._end")),
    )
    led = led.withColumn("_other", other).withColumn("_reign", F.sum(changed.cast("int")).over(in_order))
    reign = Window.partitionBy(key, "_reign").orderBy(start)
    led = led.withColumn("_other", F.max("_other").over(reign))
    earlier = led.select(key, start, "_before", F.lag("_other").over(in_order).alias("_other"))
    longest = F.when(F.col("_before._id") != F.col(id_col), F.col("_before._end")).otherwise(F.col("_other"))
    return rows.join(earlier, [key, start]).where(longest > F.col(end)).select(id_col).distinct()


def containment_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str,
                      bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs (outer, inner) of the same key and different id where
    ``inner.start > outer.start`` and ``inner.end < outer.end``, both strictly.

    Rows with a NULL bound never pair; reversed rows (end before start) take
    part as written. Returns distinct ``key, outer_id, inner_id``.

    This is a bucketed range join, not a join on the key alone. Each row spans
    the buckets from its smaller to its larger date, and every qualifying pair
    has overlapping spans. The pair is found where the later of the two spans'
    first buckets lies: an inner row meets the outers spanning its first bucket,
    or an outer row meets the inners spanning the outer's first bucket. The
    second case is only possible for reversed inner rows.

    So two rows meet once. The pairs may far outnumber the rows, and are only
    shuffled to remove repeats where one of the ids has several intervals. For the
    same reason the rows are dealt over all shuffle partitions, however few they are.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
        .select(key, id_col, start, end)
        .dropDuplicates()
        .withColumn("_several", F.count(F.lit(1)).over(Window.partitionBy(key, id_col)) > 1)
        .withColumn("_lo", _bucket(F.least(start, end), bucket_days))
        .withColumn("_hi", _bucket(F.greatest(start, end), bucket_days))
    )

    def side(frame: DataFrame, prefix: str, bucket: Column) -> DataFrame:
        return frame.select(
            F.col(key),
            bucket.alias("_b"),
            F.col("_lo").alias(f"{prefix}_lo"),
            F.col(id_col).alias(f"{prefix}_id"),
            F.col(start).alias(f"{prefix}_start"),
            F.col(end).alias(f"{prefix}_end"),
        )

    contained = (
        (F.col("i_start") > F.col("o_start"))
        & (F.col("i_end") < F.col("o_end"))
        & (F.col("i_id") != F.col("o_id"))
    )
    first, spanned = F.col("_lo"), F.explode(F.sequence("_lo", "_hi"))

    def pairs(outers: DataFrame, inners: DataFrame) -> DataFrame:
        inner_first = side(inners, "i", first).repartition(partitions, key, "_b").join(
            side(outers, "o", spanned).repartition(partitions, key, "_b"), [key, "_b"]
        ).where(contained)
        reversed_inners = inners.where(F.col(end) < F.col(start))
        outer_first = side(outers, "o", first).join(
            side(reversed_inners, "i", spanned), [key, "_b"]
        ).where(contained & (F.col("i_lo") < F.col("o_lo")))
        cols = [F.col(key), F.col("o_id").alias("outer_id"), F.col("i_id").alias("inner_id")]
        return inner_first.select(*cols).unionByName(outer_first.select(*cols))

    once, several = rows.where(~F.col("_several")), rows.where("_several")
    repeating = pairs(several, rows).unionByName(pairs(once, several)).dropDuplicates()
    return pairs(once, once).unionByName(repeating)
