"""Per-micro-batch word counts of the text topic (not cumulative).

Batches are the job's logical batches (broker time // ``seconds``), so the
counts do not depend on how Spark groups messages into micro-batches: each
Spark micro-batch writes its (batch_id, word, n) rows under its own id, and
the result sums them per (batch_id, word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clickstream.plans.words import WORD_BATCH_SECONDS, batch_word_count
from clickstream.streaming.state import VersionedTables

WORD_COUNTS = "word_counts"
WORD_COUNT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("word", StringType()), StructField("n", LongType()),
])


def process_batch(batch: DataFrame, epoch: int, tables: VersionedTables, seconds: int = WORD_BATCH_SECONDS) -> None:
    if tables.is_committed(epoch):
        return
    tables.write(WORD_COUNTS, epoch, batch_word_count(batch, seconds))
    tables.commit(epoch)


def start_stream_word_count(messages: DataFrame, state_root: str, checkpoint: str,
                            seconds: int = WORD_BATCH_SECONDS, available_now: bool = False) -> StreamingQuery:
    """Start counting words per batch on a stream of ``broker_ts, value``."""
    tables = VersionedTables(messages.sparkSession, state_root)
    writer = (
        messages.writeStream
        .foreachBatch(lambda df, epoch: process_batch(df, epoch, tables, seconds))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{seconds} seconds")
    return writer.start()


def batch_word_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The per-batch counts written so far."""
    tables = VersionedTables(spark, state_root)
    return tables.read(WORD_COUNTS, WORD_COUNT_SCHEMA).groupBy("batch_id", "word").agg(
        F.sum("n").cast("bigint").alias("n")
    )
