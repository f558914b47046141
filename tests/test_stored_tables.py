"""Tables that grow by loads: interest profiles, the warehouse's action log and the billing statement."""

import random

import pytest
from pyspark.sql import functions as F

from clickstream import jobs
from clickstream.plans.interests import add_days, read_profiles
from clickstream.sources.actions import parse_action_lines
from clickstream.warehouse import load_action_log
from tests.conftest import as_multiset, data_dir


def profile_rows(spark, folder):
    return sorted((r.user_id, r.clicks, r.top_category, tuple(sorted(r.category_clicks.items()))) for r in read_profiles(spark, folder).collect())


def test_profiles_are_the_same_for_any_order_of_days(spark, tmp_path):
    actions = spark.read.parquet(data_dir("odd") + "/visit_actions.parquet").cache()
    add_days(actions, str(tmp_path / "at once"))
    want = profile_rows(spark, str(tmp_path / "at once"))
    days = sorted(r[0] for r in actions.select("action_date").distinct().collect())
    random.Random(1).shuffle(days)
    for first, last in [(0, 1), (1, 2), (2, len(days)), (0, 1)]:  # two single days, the others, and the first again
        add_days(actions.where(F.col("action_date").isin(days[first:last])), str(tmp_path / "by day"))
    assert profile_rows(spark, str(tmp_path / "by day")) == want


def test_profile_ties_and_users_without_clicks(spark, tmp_path):
    rows = [("2024-01-01", 1, 7), ("2024-01-01", 1, 3), ("2024-01-02", 1, 3), ("2024-01-02", 1, 7), ("2024-01-02", 2, -1)]
    actions = spark.createDataFrame(rows, "d string, user_id bigint, click_category_id bigint").withColumn("action_date", F.col("d").cast("date"))
    add_days(actions, str(tmp_path / "p"))
    assert profile_rows(spark, str(tmp_path / "p")) == [(1, 4, 3, ((3, 2), (7, 2)))]


def line(day, page, keyword="null"):
    return f"{day}_1_s_{page}_{day} 10:00:00_{keyword}_5_6_null_null_null_null_2"


@pytest.fixture
def table(spark, tmp_path):
    return f"log_{abs(hash(str(tmp_path)))}", str(tmp_path / "warehouse")


def held(spark, table):
    return sorted((r.source_file, str(r.action_date), r.page_id) for r in spark.table(table).collect())


def test_a_file_that_is_loaded_again_replaces_its_rows(spark, table):
    """The lines are made up for the test. Two files hold rows of one day."""
    schema = "source_file string, line_no bigint, line string"
    first = [("/a=1/x.log", 1, line("2024-01-01", 1)), ("/a=1/x.log", 2, line("2024-01-02", 2)), ("/a=1/x.log", 3, "broken"), ("/a=1/x.log", 4, "")]
    second = [("y", 1, line("2024-01-02", 3)), ("y", 2, line("2024-01-02", 3))]
    report = load_action_log(spark.createDataFrame(first + second, schema), *table)
    assert sorted(map(tuple, report.collect())) == [("/a=1/x.log", 4, 2, 2), ("y", 2, 2, 0)]
    before = held(spark, table[0])
    assert before == [("/a=1/x.log", "2024-01-01", 1), ("/a=1/x.log", "2024-01-02", 2), ("y", "2024-01-02", 3), ("y", "2024-01-02", 3)]
    again = load_action_log(spark.createDataFrame(first, schema), *table)
    assert [tuple(r) for r in again.collect()] == [("/a=1/x.log", 4, 2, 2)] and held(spark, table[0]) == before
    # The file no longer has a row of the first day, nor a broken line.
    changed = load_action_log(spark.createDataFrame([("/a=1/x.log", 1, line("2024-01-02", 9))], schema), *table)
    assert [tuple(r) for r in changed.collect()] == [("/a=1/x.log", 1, 1, 0)]
    assert held(spark, table[0]) == [("/a=1/x.log", "2024-01-02", 9)] + before[2:]
    assert spark.table(f"{table[0]}_rejects").count() == 0


def test_the_table_has_the_parsed_rows(spark, table):
    lines = spark.read.parquet(data_dir("odd") + "/action_lines.parquet")
    report = load_action_log(lines, *table).collect()
    parsed = parse_action_lines(lines)
    assert as_multiset(spark.table(table[0]).select(parsed.columns).collect()) == as_multiset(parsed.collect())
    assert all(r.lines == r.loaded + r.rejected for r in report) and sum(r.lines for r in report) == lines.count()
    assert spark.sql(f"SHOW PARTITIONS {table[0]}").count() >= 30


def test_billing_statement_written_twice(spark, tmp_path):
    first = jobs.ad_billing_statement(spark, data_dir("odd"), str(tmp_path / "bill")).collect()
    again = jobs.ad_billing_statement(spark, data_dir("odd"), str(tmp_path / "bill")).collect()
    assert as_multiset(first) == as_multiset(again)
    assert all(r.delivered == r.repeated + r.banned + r.billable for r in first)
