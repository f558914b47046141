"""Streaming jobs: file replay in fixed batches, restart, and replay of a batch."""

import os

import pytest
from pyspark.sql import functions as F

from clickstream.plans import ads, words
from clickstream.sources.ads import parse_ad_messages
from clickstream.streaming import blacklist, words as word_stream
from clickstream.streaming.state import VersionedTables
from tests.conftest import as_multiset
from tests.test_golden import blacklist_clicks


def write_batches(df, folder, column, start_seconds=0):
    """One Parquet file per distinct value of ``column``, with rising mtimes."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    for i, value in enumerate(values):
        target = os.path.join(folder, f"part{i}")
        df.where(F.col(column) == value).drop("_b").coalesce(1).write.parquet(target)
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (1_000_000 + i, 1_000_000 + i))
    return values


def file_stream(spark, folder, schema, files_per_batch=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch) \
        .option("recursiveFileLookup", "true").parquet(folder)


def run_with_restart(start, msgs, column, tmp_path):
    """Process the first batch and stop; then restart from the checkpoint for the others. Returns the state folder."""
    schema, src, state = msgs.schema, tmp_path / "src", str(tmp_path / "state")
    batches = msgs.withColumn("_b", F.col(column))
    first = batches.agg(F.min("_b")).first()[0]
    for folder, part in (("a", batches.where(F.col("_b") == first)), ("b", batches.where(F.col("_b") > first))):
        write_batches(part, str(src / folder), "_b")
        start(file_stream(msgs.sparkSession, str(src), schema), state, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    return state


def test_blacklist_over_three_micro_batches_with_restart(spark, tmp_path):
    state = run_with_restart(blacklist.start_ad_blacklist, blacklist_clicks(spark), "broker_ts", tmp_path)
    clicks = parse_ad_messages(blacklist_clicks(spark), extra=("broker_ts",))
    want = ads.ad_blacklist_totals(clicks)
    assert as_multiset(blacklist.user_ad_totals(spark, state).collect()) == as_multiset(want.collect())
    assert {r.userid for r in blacklist.black_list(spark, state).collect()} == {"u1", "u2"}
    assert len(VersionedTables(spark, state).committed()) == 3


def test_blacklist_batch_replay_changes_nothing(spark, tmp_path):
    msgs = blacklist_clicks(spark)
    tables = VersionedTables(spark, str(tmp_path / "state"))
    blacklist.process_batch(msgs, 0, tables)
    first = blacklist.user_ad_totals(spark, str(tmp_path / "state")).collect()
    blacklist.process_batch(msgs, 0, tables)
    assert as_multiset(blacklist.user_ad_totals(spark, str(tmp_path / "state")).collect()) == as_multiset(first)
    # One micro-batch holding all three logical batches gives the same answer.
    clicks = parse_ad_messages(msgs, extra=("broker_ts",))
    assert as_multiset(first) == as_multiset(ads.ad_blacklist_totals(clicks).collect())
    kept = blacklist.area_city_ad_totals(spark, str(tmp_path / "state"))
    assert as_multiset(kept.collect()) == as_multiset(ads.area_city_ad_daily_totals(clicks).collect())


def batches_of(msgs):
    times = sorted(r[0] for r in msgs.select("broker_ts").distinct().collect())
    return [msgs.where(F.col("broker_ts") == t) for t in times]


def test_blacklist_after_a_crash_before_the_commit(spark, tmp_path, monkeypatch):
    msgs = blacklist_clicks(spark)
    tables = VersionedTables(spark, str(tmp_path / "state"))
    for epoch, batch in enumerate(batches_of(msgs)):
        with monkeypatch.context() as patched:
            patched.setattr(tables, "commit", lambda epoch: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                blacklist.process_batch(batch, epoch, tables)
        blacklist.process_batch(batch, epoch, tables)
    want = ads.ad_blacklist_totals(parse_ad_messages(msgs, extra=("broker_ts",)))
    assert as_multiset(blacklist.user_ad_totals(spark, tables.root).collect()) == as_multiset(want.collect())


def test_snapshots_change_no_totals(spark, tmp_path, monkeypatch):
    msgs, stored = blacklist_clicks(spark), []
    for every in (1, 2, 100):
        monkeypatch.setattr(blacklist, "SNAPSHOT_EVERY", every)
        tables = VersionedTables(spark, str(tmp_path / str(every)))
        for epoch, batch in enumerate(batches_of(msgs)):
            blacklist.process_batch(batch, epoch, tables)
        stored.append([as_multiset(read(spark, tables.root).collect()) for read in (
            blacklist.user_ad_totals, blacklist.area_city_ad_totals, blacklist.black_list, blacklist.rejected_messages)])
    assert stored[0] == stored[1] == stored[2]


def test_a_batch_reads_the_snapshot_and_what_came_since(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    schema = spark.range(0).schema
    for epoch in range(6):
        tables.write("t", epoch, spark.range(epoch, epoch + 1))
        tables.commit(epoch)
    tables.write_snapshot("t", 4, spark.range(4))
    read = tables.read("t", schema, before=6)
    assert sorted(r.id for r in read.collect()) == list(range(6))
    assert not any("epoch=3" in f for f in read.inputFiles())
    assert sorted(r.id for r in tables.read("t", schema, before=3).collect()) == [0, 1, 2]


def test_word_count_restart(spark, tmp_path):
    # Made-up messages in three logical batches.
    data = [(0, i, f"2024-01-01 00:00:{5 * i:02d}", "a b " * (i + 1)) for i in range(3)]
    msgs = spark.createDataFrame(data, "partition int, offset bigint, ts string, value string") \
        .withColumn("broker_ts", F.col("ts").cast("timestamp")).drop("ts")
    state = run_with_restart(word_stream.start_stream_word_count, msgs, "broker_ts", tmp_path)
    assert as_multiset(word_stream.batch_word_counts(spark, state).collect()) == as_multiset(words.batch_word_count(msgs).collect())
    assert len(VersionedTables(spark, state).committed()) == 3


def test_word_count_stream_is_per_batch(spark, tmp_path):
    # Made-up messages in two logical batches (broker time // 5 s).
    data = [(0, 0, "2024-01-01 00:00:01", "a a b"), (0, 1, "2024-01-01 00:00:06", "a")]
    msgs = spark.createDataFrame(data, "partition int, offset bigint, ts string, value string") \
        .withColumn("broker_ts", F.col("ts").cast("timestamp")).drop("ts")
    src = tmp_path / "src"
    src.mkdir()
    write_batches(msgs.withColumn("_b", F.col("offset")), str(src), "_b")
    q = word_stream.start_stream_word_count(file_stream(spark, str(src), msgs.schema), str(tmp_path / "state"),
                                            str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    got = word_stream.batch_word_counts(spark, str(tmp_path / "state"))
    assert as_multiset(got.collect()) == as_multiset(words.batch_word_count(msgs).collect())
    assert sorted((r.word, r.n) for r in got.collect()) == [("a", 1), ("a", 2), ("b", 1)]


def test_streaming_totals_with_managed_state(spark, tmp_path):
    msgs = blacklist_clicks(spark)
    src = tmp_path / "src"
    src.mkdir()
    write_batches(msgs.withColumn("_b", F.col("broker_ts")), str(src), "_b")
    clicks = parse_ad_messages(file_stream(spark, str(src), msgs.schema))
    q = (blacklist.stream_user_ad_totals(clicks).writeStream.outputMode("complete").format("memory")
         .queryName("user_ad_totals_test").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("user_ad_totals_test").collect()
    want = ads.user_ad_daily_totals(parse_ad_messages(msgs)).collect()
    assert as_multiset(got) == as_multiset(want)
