"""Ranking, top-k and per-key collections.

Top-k uses ``row_number`` filtered by ``<= k``; Spark plans that with a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
k rows per group and a hot group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(order: Sequence[Column | str], partition_by: Sequence[str] = ()):
    if partition_by:
        return Window.partitionBy(*partition_by).orderBy(*order)
    return Window.orderBy(*order)


def with_rank(df: DataFrame, order: Sequence[Column | str], partition_by: Sequence[str] = (),
              name: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free position (``row_number``) within each partition.

    ``order`` must be a total order (end it with a key) so ranks are
    reproducible. Without ``partition_by`` the ranking runs in one task, which
    is meant for aggregated inputs whose size is bounded by a dimension.
    """
    return df.withColumn(name, F.row_number().over(_window(order, partition_by)))


def top_k(df: DataFrame, k: int, order: Sequence[Column | str], partition_by: Sequence[str] = (),
          name: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, ties cut by the rest of ``order``."""
    return with_rank(df, order, partition_by, name).where(F.col(name) <= k)


def top_k_array(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column | str],
                values: Sequence[str], name: str = "top") -> DataFrame:
    """The ``k`` best rows of each key as an ordered ``array<struct>`` column."""
    ranked = top_k(df, k, order, keys, "_rank")
    return ranked.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rank", *values))),
            lambda s: F.struct(*[s[v].alias(v) for v in values]),
        ).alias(name)
    )


def sorted_values_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """All values of each key, duplicates kept, in ascending order.

    Values are first counted per (key, value) so the shuffle carries one row per
    distinct value; the final list is then expanded from the counts.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(value, "_n"))),
                lambda s: F.array_repeat(s[value], s["_n"].cast("int")),
            )
        ).alias(name)
    )


def histogram_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "histogram") -> DataFrame:
    """Value-to-frequency map per key, built from a pre-aggregated count."""
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(value, "_n"))).alias(name)
    )
