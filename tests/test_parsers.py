"""Edge cases of the raw-input parsers; all lines are made up for the tests."""

import datetime as dt

from clickstream.plans import funnel
from clickstream.sources.actions import action_line_rejects, parse_action_lines
from clickstream.sources.ads import ad_message_rejects, parse_ad_messages
from clickstream.sources.logs import parse_profile_lines, profile_line_rejects
from clickstream.streaming import blacklist
from clickstream.streaming.state import VersionedTables

FIELDS = "2026-03-01_1_s_2_2026-03-01 10:00:00_null_-1_-1_{}_null_null_null_5"
MESSAGE = "partition int, offset bigint, broker_ts timestamp, value string"


def test_long_lists_and_ids_of_nineteen_digits(spark):
    good = {
        "1,2": [1, 2], " 3 , 4,": [3, 4], "1000000000000000000": [10**18], "0000000000000000007": [7], "-5": [-5], "": [],
        ",".join(["12"] * 100_000): [12] * 100_000,
    }
    bad = ["1 2", "1,x", "9223372036854775808", "1-2", "--1", "-", "1,- 2"]
    lines = spark.createDataFrame(
        [("f", i, FIELDS.format(x)) for i, x in enumerate([*good, *bad])], "source_file string, line_no bigint, line string")
    parsed = {r.line_no: r.order_category_ids for r in parse_action_lines(lines).collect()}
    assert parsed == dict(enumerate(good.values()))
    assert {r.reason for r in action_line_rejects(lines).collect()} == {"bad order_category_ids"}


def test_category_counts_take_long_lists(spark):
    row = (dt.datetime(2026, 3, 1), -1, -1, ",".join(["7"] * 50_000), None)
    actions = spark.createDataFrame([row], "action_time timestamp, click_category_id bigint, click_product_id bigint, "
                                           "order_category_ids string, pay_category_ids string").selectExpr("*", "CAST(NULL AS STRING) search_keyword")
    assert [tuple(r)[:4] for r in funnel.category_funnel(actions).collect()] == [(7, 0, 50_000, 0)]


def test_timestamps_out_of_range_are_set_aside(spark):
    now = dt.datetime(2026, 3, 1)
    values = ["1772359200000 a c u 1", "99999999999999999 a c u 1", "253402300800000 a c u 1", "-99999999999999999 a c u 1"]
    messages = spark.createDataFrame([(0, i, now, v) for i, v in enumerate(values)], MESSAGE)
    assert [r.offset for r in parse_ad_messages(messages).collect()] == [0]
    assert [(r.offset, r.reason) for r in ad_message_rejects(messages).orderBy("offset").collect()] == [(i, "bad timestamp") for i in (1, 2, 3)]


def test_profiles_are_exactly_one_object(spark):
    lines = ['{"username":"a","age":20}', '{"username":"b","age":20.0} ', '{"username":"c","age":20.00000000001}', '{"username":"d","age":1}{}',
             '{"username":"e"} {"username":"f"}', '{"username":"g"}}', '{"username":"h"},{}', '{}] [{}', "[]", ""]
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert sorted(map(tuple, parse_profile_lines(table).collect())) == [("a", 20), ("b", 20), ("c", None)]
    assert sorted(r.line for r in profile_line_rejects(table).collect()) == sorted(lines[3:])


def test_a_batch_in_two_parts_counts_in_full(spark, tmp_path):
    start = dt.datetime(2026, 3, 1, 10)
    clicks = [(0, i, start, "1772359200000 a c u 1") for i in range(27)] + [(0, 27, start + dt.timedelta(seconds=3), "1772359203000 a c u 1")]
    tables = VersionedTables(spark, str(tmp_path))
    for epoch, part in enumerate((clicks[:22], clicks[22:])):
        blacklist.process_batch(spark.createDataFrame(part, MESSAGE), epoch, tables)
    assert [r.n for r in blacklist.user_ad_totals(spark, str(tmp_path)).collect()] == [27]
    assert [r.userid for r in blacklist.black_list(spark, str(tmp_path)).collect()] == ["u"]
