"""Streaming ad-click blacklist with a feedback loop.

For every micro-batch of the ad-click topic:

1. malformed messages go to the ``rejects`` table;
2. clicks of users already on ``black_list`` are dropped (the list is re-read
   from committed state for every batch);
3. the rest are counted per (dt, userid, adid) and added to ``user_ad_count``;
4. every user with a stored total at or over the threshold is added to
   ``black_list`` once; ``area_city_ad_count`` counts the clicks that were kept.

A Spark micro-batch may cover several of the job's logical batches (broker
time // ``batch_seconds``), for example when a backlog is replayed. They are
resolved together in closed form: a user's ban batch is the first logical batch
whose running total (stored total plus this micro-batch's deltas so far)
reaches the threshold, the banning batch counts in full and later clicks of the
user are dropped. This equals processing the logical batches one by one, with
no loop on the driver.

State lives in :class:`VersionedTables` under a shared folder; the stream's
checkpoint tracks source offsets. Together they give exactly-once results: a
batch replayed under the same id reads the same committed state and overwrites
its own output.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from clickstream.operators import insert_if_absent
from clickstream.plans.ads import BAN_THRESHOLD, BLACKLIST_BATCH_SECONDS, USER_AD_KEY, batch_of
from clickstream.sources.ads import annotate_ad_messages
from clickstream.streaming.state import VersionedTables

USER_AD_COUNT = "user_ad_count"
AREA_CITY_AD_COUNT = "area_city_ad_count"
BLACK_LIST = "black_list"
REJECTS = "rejects"

USER_AD_COUNT_SCHEMA = StructType([
    StructField("dt", DateType()), StructField("userid", StringType()),
    StructField("adid", StringType()), StructField("n", LongType()),
])
AREA_CITY_AD_COUNT_SCHEMA = StructType([
    StructField("dt", DateType()), StructField("area", StringType()), StructField("city", StringType()),
    StructField("adid", StringType()), StructField("n", LongType()),
])
#: After so many micro-batches, what they stored is merged.
SNAPSHOT_EVERY = 100

BLACK_LIST_SCHEMA = StructType([StructField("userid", StringType()), StructField("banned_batch", LongType())])
REJECTS_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("value", StringType()), StructField("reason", StringType()),
])


def _merge_earlier_batches(tables: VersionedTables, epoch: int) -> None:
    """Keep one row per counter and user of what all batches before ``epoch`` stored."""
    for table, schema, partition_by in (
        (USER_AD_COUNT, USER_AD_COUNT_SCHEMA, ("dt",)), (AREA_CITY_AD_COUNT, AREA_CITY_AD_COUNT_SCHEMA, ("dt",)),
        (BLACK_LIST, BLACK_LIST_SCHEMA, ()),
    ):
        rows = tables.read(table, schema, before=epoch)
        if "n" in rows.columns:
            rows = rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))
        tables.write_snapshot(table, epoch, rows, partition_by)


def process_batch(batch: DataFrame, epoch: int, tables: VersionedTables, threshold: int = BAN_THRESHOLD,
                  batch_seconds: int = BLACKLIST_BATCH_SECONDS) -> None:
    """Apply one micro-batch of raw messages to the state tables."""
    if tables.is_committed(epoch):
        return
    if epoch and epoch % SNAPSHOT_EVERY == 0:
        _merge_earlier_batches(tables, epoch)
    annotated = annotate_ad_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables.write(REJECTS, epoch,
                     annotated.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason"))

        banned_before = tables.read(BLACK_LIST, BLACK_LIST_SCHEMA, before=epoch)
        clicks = (
            annotated.where(F.col("reason").isNull())
            .withColumn("batch_id", batch_of("broker_ts", batch_seconds))
            .alias("c")
            # A ban ends a user's clicks after the banning batch, the rest of
            # which may arrive in a later micro-batch.
            .join(banned_before.alias("b"), F.expr("c.userid = b.userid AND c.batch_id > b.banned_batch"), "left_anti")
        )
        deltas = (
            clicks.groupBy("batch_id", *USER_AD_KEY).agg(F.count(F.lit(1)).alias("n"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            # The days a micro-batch touches are few (late data spans two days),
            # so they are fetched to prune the stored counters by partition.
            days = [row["dt"] for row in deltas.select("dt").distinct().collect()]
            stored = (
                tables.read(USER_AD_COUNT, USER_AD_COUNT_SCHEMA, before=epoch, partition_filter=F.col("dt").isin(days))
                .groupBy(*USER_AD_KEY).agg(F.sum("n").alias("_stored"))
            )
            w = Window.partitionBy(*USER_AD_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
            running = deltas.join(stored, USER_AD_KEY, "left").withColumn(
                "_total", F.coalesce("_stored", F.lit(0)) + F.sum("n").over(w)
            )
            bans = running.where(F.col("_total") >= threshold).groupBy("userid").agg(
                F.min("batch_id").alias("banned_batch")
            )
            kept = F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch"))
            counted = deltas.join(bans, "userid", "left").where(kept)
            tables.write(USER_AD_COUNT, epoch,
                         counted.groupBy(*USER_AD_KEY).agg(F.sum("n").cast("bigint").alias("n")),
                         partition_by=("dt",))
            tables.write(AREA_CITY_AD_COUNT, epoch,
                         clicks.join(bans, "userid", "left").where(kept)
                         .groupBy("dt", "area", "city", "adid").agg(F.count(F.lit(1)).alias("n")),
                         partition_by=("dt",))
            tables.write(BLACK_LIST, epoch, insert_if_absent(banned_before, bans, ["userid"]))
        finally:
            deltas.unpersist()
        tables.commit(epoch)
    finally:
        annotated.unpersist()


def start_ad_blacklist(messages: DataFrame, state_root: str, checkpoint: str, threshold: int = BAN_THRESHOLD,
                       batch_seconds: int = BLACKLIST_BATCH_SECONDS, available_now: bool = False) -> StreamingQuery:
    """Start the blacklist job on a stream of ``partition, offset, broker_ts, value``.

    Runs a micro-batch every ``batch_seconds`` seconds, or, with
    ``available_now``, processes what is available and stops.
    """
    tables = VersionedTables(messages.sparkSession, state_root)
    writer = (
        messages.writeStream
        .foreachBatch(lambda df, epoch: process_batch(df, epoch, tables, threshold, batch_seconds))
        .option("checkpointLocation", checkpoint)
        .queryName(f"ad_blacklist_{abs(hash(state_root))}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{batch_seconds} seconds")
    return writer.start()


def user_ad_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Current stored (dt, userid, adid) totals."""
    tables = VersionedTables(spark, state_root)
    return tables.read(USER_AD_COUNT, USER_AD_COUNT_SCHEMA).groupBy(*USER_AD_KEY).agg(
        F.sum("n").cast("bigint").alias("n")
    )


def area_city_ad_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """Current (dt, area, city, adid) totals of kept clicks."""
    tables = VersionedTables(spark, state_root)
    return tables.read(AREA_CITY_AD_COUNT, AREA_CITY_AD_COUNT_SCHEMA).groupBy("dt", "area", "city", "adid").agg(
        F.sum("n").cast("bigint").alias("n")
    )


def black_list(spark: SparkSession, state_root: str) -> DataFrame:
    """Users on the blacklist with the logical batch that banned them."""
    return VersionedTables(spark, state_root).read(BLACK_LIST, BLACK_LIST_SCHEMA)


def rejected_messages(spark: SparkSession, state_root: str) -> DataFrame:
    """Malformed messages with a short reason, as the job stored them."""
    return VersionedTables(spark, state_root).read(REJECTS, REJECTS_SCHEMA)


def stream_user_ad_totals(clicks: DataFrame) -> DataFrame:
    """Unfiltered running totals per (dt, userid, adid) as a streaming
    aggregation with Spark-managed, checkpointed state (no watermark: late
    clicks always count towards their day)."""
    return clicks.groupBy(*USER_AD_KEY).agg(F.count(F.lit(1)).alias("n"))
