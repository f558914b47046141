"""Clicks per ad and minute as a stream. All messages are made up for the test."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from clickstream.plans import ads
from clickstream.sources.ads import parse_ad_messages
from clickstream.streaming.minutes import minute_counts, punctual, start_minute_counts
from tests.conftest import as_multiset

SCHEMA = "partition int, offset bigint, broker_ts timestamp, value string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def messages(spark):
    """Three partitions over ten days; clicks are up to 50 hours late, and some are dated after their arrival."""
    rng, rows = random.Random(2), []
    for partition in range(3):
        arrivals = sorted(rng.randrange(10 * 86400) for _ in range(200))
        for offset, second in enumerate(arrivals):
            late = rng.choice([0, 0, 1, 3600, 48 * 3600, 48 * 3600 + 1, 50 * 3600, -7200])
            clicked = START + timedelta(seconds=second - late)
            value = rng.choice([f"{int(clicked.timestamp() * 1000)} a c u {rng.randrange(2)}"] * 9 + ["bad", None])
            rows.append((partition, offset, START + timedelta(seconds=second), value))
    return spark.createDataFrame(rows, SCHEMA).cache()


def expected(messages):
    return as_multiset(ads.ad_clicks_per_minute(punctual(parse_ad_messages(messages, extra=("broker_ts",)))).collect())


def streams(spark, folder):
    return [spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(str(folder)).where(F.col("partition") == n) for n in range(3)]


def run(spark, messages, tmp_path, cuts):
    """Write one part of the topic after the other, and restart the stream for each."""
    for i, cut in enumerate(cuts):
        messages.where(cut).coalesce(1).write.parquet(str(tmp_path / "topic" / str(i)))
        query = start_minute_counts(streams(spark, tmp_path / "topic"), str(tmp_path / "counts"), str(tmp_path / "checkpoint"), available_now=True)
        query.awaitTermination()
    return query, as_multiset(minute_counts(spark, str(tmp_path / "counts")).collect())


@pytest.mark.parametrize("cuts", [
    ["true"],
    [f"offset BETWEEN {i * 50} AND {i * 50 + 49}" for i in range(4)],
    ["partition = 2", "partition = 0 AND offset < 90", "partition = 0 AND offset >= 90", "partition = 1"],
], ids=["at once", "by time, with restarts", "one partition after the other"])
def test_any_batches_and_order_give_the_same_counts(spark, messages, tmp_path, cuts):
    assert run(spark, messages, tmp_path, cuts)[1] == expected(messages)


def test_forgets_hours_of_arrival_that_have_ended(spark, messages, tmp_path):
    query, _ = run(spark, messages, tmp_path, [f"offset BETWEEN {i * 50} AND {i * 50 + 49}" for i in range(4)])
    held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert held < 0.1 * messages.count()


def test_a_batch_that_runs_again_replaces_its_counts(spark, messages, tmp_path):
    run(spark, messages, tmp_path, ["offset < 100", "offset >= 100"])
    # Without the mark of its end, the last batch runs again after a restart.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for path in (last, last.with_name(f".{last.name}.crc")):
        path.unlink(missing_ok=True)
    start_minute_counts(streams(spark, tmp_path / "topic"), str(tmp_path / "counts"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert as_multiset(minute_counts(spark, str(tmp_path / "counts")).collect()) == expected(messages)
