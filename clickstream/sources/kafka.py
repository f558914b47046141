"""Kafka topics as streaming (or batch) DataFrames.

The Kafka connector is a separate package; these helpers only build and
validate the reader and writer options, so the same code runs wherever the
connector is on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_source_options(brokers: Sequence[str] | str, topics: Sequence[str] | str | None = None,
                         starting_offsets: str | Mapping[str, Mapping[int, int]] = "latest",
                         group_id: str | None = None) -> dict[str, str]:
    """Reader options: ``subscribe`` to topics, or ``assign`` exact partitions
    when ``starting_offsets`` maps topic -> partition -> offset."""
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    if not servers:
        raise ValueError("at least one broker is required")
    options = {"kafka.bootstrap.servers": servers}
    if isinstance(starting_offsets, Mapping):
        spec = {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()}
        options["assign"] = json.dumps({t: sorted(int(p) for p in parts) for t, parts in spec.items()})
        options["startingOffsets"] = json.dumps(spec)
    else:
        if not topics:
            raise ValueError("topics are required unless exact offsets are given")
        options["subscribe"] = topics if isinstance(topics, str) else ",".join(topics)
        if starting_offsets not in ("latest", "earliest"):
            raise ValueError("starting_offsets must be 'latest', 'earliest' or a mapping")
        options["startingOffsets"] = starting_offsets
    if group_id:
        options["kafka.group.id"] = group_id
    return options


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Messages as ``partition, offset, broker_ts, value`` (value decoded as UTF-8)."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "partition", "offset", F.col("timestamp").alias("broker_ts"), F.col("value").cast("string").alias("value")
    )


def offsets_from(messages: DataFrame, start: int | Mapping[int, int]) -> DataFrame:
    """Replay a stored topic from a starting offset (one for all partitions, or
    one per partition); the filter reaches the Parquet scan."""
    if isinstance(start, Mapping):
        cond = F.lit(False)
        for partition, offset in start.items():
            cond = cond | ((F.col("partition") == partition) & (F.col("offset") >= offset))
        return messages.where(cond)
    return messages.where(F.col("offset") >= start)


def kafka_sink_options(brokers: Sequence[str] | str, topic: str) -> dict[str, str]:
    servers = brokers if isinstance(brokers, str) else ",".join(brokers)
    if not servers or not topic:
        raise ValueError("brokers and topic are required")
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def as_kafka_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Keyless records in the layout the Kafka writer expects."""
    return df.select(F.col(value).cast("string").alias("value"))


def write_kafka(df: DataFrame, brokers: Sequence[str] | str, topic: str) -> None:
    """Publish each row's ``value`` as a keyless message (batch write)."""
    as_kafka_records(df).write.format("kafka").options(**kafka_sink_options(brokers, topic)).save()
