"""Ad-click messages: ``<epoch ms> <area> <city> <userid> <adid>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions import is_integer_text, utc_date

#: Milliseconds of the years 1 to 9999, the range of a timestamp.
MILLIS_RANGE = (-62135596800000, 253402300799999)

CLICK_COLUMNS = ["partition", "offset", "event_time", "dt", "area", "city", "userid", "adid"]


def annotate_ad_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed click fields and ``reason`` (NULL for a valid message).

    A valid value splits at every single space into exactly five non-empty
    fields, the first an integer epoch-millisecond timestamp before the year 10000. ``event_time`` is
    that instant and ``dt`` its UTC date.
    """
    v = F.col(value)
    parts = F.split(v, " ", -1)
    ms = F.get(F.col("_parts"), 0)
    millis = ms.try_cast("bigint")
    reason = (
        F.when(v.isNull(), F.lit("null value"))
        .when(v == "", F.lit("empty value"))
        .when(F.size("_parts") != 5, F.lit("expected 5 fields"))
        .when(F.array_contains("_parts", ""), F.lit("empty field"))
        .when(~is_integer_text(ms) | ~millis.between(*MILLIS_RANGE), F.lit("bad timestamp"))
    )
    event_time = F.timestamp_millis(F.when(millis.between(*MILLIS_RANGE), millis))
    return messages.withColumn("_parts", parts).select(
        "*",
        reason.alias("reason"),
        event_time.alias("event_time"),
        utc_date(event_time).alias("dt"),
        F.get(F.col("_parts"), 1).alias("area"),
        F.get(F.col("_parts"), 2).alias("city"),
        F.get(F.col("_parts"), 3).alias("userid"),
        F.get(F.col("_parts"), 4).alias("adid"),
    ).drop("_parts")


def parse_ad_messages(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid clicks with their broker position; redelivered copies stay."""
    annotated = annotate_ad_messages(messages)
    return annotated.where(F.col("reason").isNull()).select(*CLICK_COLUMNS, *extra)


def ad_message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that fail parsing, unchanged, with a short reason."""
    annotated = annotate_ad_messages(messages)
    return annotated.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
