"""Keyed state merges: additive upserts, lookups and set inserts.

These are the batch forms of what the streaming jobs do to their state tables:
each is one shuffle on the key, with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_add(stored: DataFrame, delta: DataFrame, keys: Sequence[str], value: str = "n") -> DataFrame:
    """Add ``delta``'s counts to ``stored``: keys in both are summed, keys in one
    side keep that side's count. Keys repeated within ``delta`` are summed too."""
    cols = [*keys, value]
    return (
        stored.select(*cols)
        .unionByName(delta.select(*cols))
        .groupBy(*keys)
        .agg(F.sum(value).cast("bigint").alias(value))
    )


def lookup_with_default(delta: DataFrame, stored: DataFrame, keys: Sequence[str], value: str = "n",
                        delta_name: str = "delta_n", stored_name: str = "stored_n",
                        flag_name: str = "is_stored") -> DataFrame:
    """For every key of ``delta``: its count, the stored count (0 when absent) and
    whether the key is stored."""
    right = stored.select(*keys, F.col(value).alias("_stored"), F.lit(True).alias("_hit"))
    return (
        delta.select(*keys, F.col(value).alias(delta_name))
        .join(right, list(keys), "left")
        .select(
            *keys,
            delta_name,
            F.coalesce("_stored", F.lit(0)).cast("bigint").alias(stored_name),
            F.coalesce("_hit", F.lit(False)).alias(flag_name),
        )
    )


def existing_keys(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key has a matching record in ``table`` (semi-join)."""
    return df.join(table.select(*keys), list(keys), "left_semi")


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows to insert into a set table: distinct on ``keys`` and not yet in
    ``target``. Appending them is idempotent."""
    return rows.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
