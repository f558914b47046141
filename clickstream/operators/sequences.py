"""Ordered sequences within a key, without sorting a whole key in one task.

A session can hold a large share of all rows (a bot user), so the rows of a
key are cut into time buckets. Positions and successors are computed per
(key, bucket); a small per-(key, bucket) summary then supplies each bucket's
offset and the first value of the next non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_successors(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                       position: str = "position", successor: str = "next_value") -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the ``value`` of
    the next row (NULL for the key's last row).

    ``bucket`` must be non-decreasing along ``order`` within a key (for example
    the hour of the first ordering column), and ``order`` should be a total
    order of the rows that can differ in ``value``.
    """
    framed = df.withColumn("_bucket", bucket)
    w_local = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = (
        framed.withColumn("_rn", F.row_number().over(w_local))
        .withColumn("_next", F.lead(value).over(w_local))
    )
    w_buckets = Window.partitionBy(key).orderBy("_bucket")
    summary = (
        framed.groupBy(key, "_bucket")
        .agg(
            F.count(F.lit(1)).alias("_count"),
            F.min_by(value, F.struct(*order)).alias("_first"),
        )
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_count").over(w_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn("_next_first", F.lead("_first").over(w_buckets))
        .select(key, "_bucket", "_count", "_offset", "_next_first")
    )
    return (
        local.join(summary, [key, "_bucket"])
        .withColumn(position, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .withColumn(successor, F.when(F.col("_rn") == F.col("_count"), F.col("_next_first"))
                    .otherwise(F.col("_next")))
        .drop("_bucket", "_rn", "_next", "_count", "_offset", "_next_first")
    )


def successor_counts(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """``value, next_value, n``: how often one value is followed by the other.

    ``next_value`` is NULL for the last row of a key. ``bucket`` and ``order`` are
    as in :func:`ordered_successors`. Within a bucket, pairs are counted as they
    stand; only the first and the last value of each bucket go on to meet those
    of the next.
    """
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = (
        df.select(*dict.fromkeys([key, *order, value]), bucket.alias("_bucket"))
        .withColumn("_opens", F.row_number().over(local) == 1)
        .withColumn("_next", F.lead(F.struct(F.col(value).alias("value"))).over(local))
    )
    closes = F.col("_next").isNull()
    inside = rows.where(~closes).groupBy(F.col(value).alias("value"), F.col("_next.value").alias("next_value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ends = rows.where(F.col("_opens") | closes).groupBy(key, "_bucket").agg(
        F.max(F.when(F.col("_opens"), F.col(value))).alias("_first"), F.max(F.when(closes, F.col(value))).alias("value")
    )
    across = ends.select("value", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket")).alias("next_value"), F.lit(1).alias("n"))
    return inside.union(across).groupBy("value", "next_value").agg(F.sum("n").alias("n"))
