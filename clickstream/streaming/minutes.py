"""Clicks per ad and minute, kept up to date as a stream.

A click counts if it arrives within the allowed lateness of its own event time,
whatever other clicks came before it. So a minute stays open as long as clicks of
that minute may arrive, and lateness is no matter of the watermark.

Spark keeps a count for each ad, event minute and *hour of arrival*. An hour of
arrival ends for good: once the topic has passed it, Spark forgets its counts,
and with them every minute that can get no more clicks. A minute's clicks are the
sum over the hours in which they arrived.

Each partition of the topic is a stream with a watermark of its own, and the
slowest one decides what is forgotten. So the partitions may be read in any
order and at any pace.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstream.functions import minute_of
from clickstream.sources.ads import parse_ad_messages

#: How long after its event time a click may arrive.
ALLOWED_LATENESS = "48 hours"
#: How far a partition's arrival times may run backwards.
ARRIVAL_DISORDER = "10 minutes"


def punctual(clicks: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """The clicks that arrived at most ``lateness`` after they happened."""
    return clicks.where(F.col("broker_ts") <= F.col("event_time") + F.expr(f"INTERVAL {lateness}"))


def count_by_arrival(partitions: Sequence[DataFrame], lateness: str = ALLOWED_LATENESS, disorder: str = ARRIVAL_DISORDER) -> DataFrame:
    """Streaming counts by ``arrival`` (hour), ``adid`` and ``minute`` of the messages of all ``partitions``."""
    clicks = reduce(DataFrame.union, [
        punctual(parse_ad_messages(messages, extra=("broker_ts",)), lateness).select("broker_ts", "adid", minute_of("event_time").alias("minute"))
        .withWatermark("broker_ts", disorder) for messages in partitions])
    return clicks.groupBy(F.window("broker_ts", "1 hour").alias("arrival"), "adid", "minute").agg(F.count(F.lit(1)).alias("clicks")) \
        .select(F.col("arrival.start").alias("arrival"), "adid", "minute", "clicks")


def start_minute_counts(partitions: Sequence[DataFrame], output: str, checkpoint: str, interval: str = "5 seconds", available_now: bool = False) -> StreamingQuery:
    """Write the counts that each micro-batch changed to the folder ``output``.

    ``partitions`` are streams of ``partition, offset, broker_ts, value``, one for
    each partition of the topic. A micro-batch that runs again after a failure
    replaces what it wrote before.
    """
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={batch}")

    writer = count_by_arrival(partitions).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def minute_counts(spark: SparkSession, output: str) -> DataFrame:
    """``adid, minute, clicks`` as of the last micro-batch written to ``output``.

    The count of one hour of arrival only grows, so its greatest value is the latest.
    """
    changes = spark.read.schema("arrival timestamp, adid string, minute timestamp, clicks long").parquet(output)
    latest = changes.groupBy("arrival", "adid", "minute").agg(F.max("clicks").alias("clicks"))
    return latest.groupBy("adid", "minute").agg(F.sum("clicks").alias("clicks"))
