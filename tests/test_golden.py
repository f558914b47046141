"""Hand-worked cases on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstream import jobs
from clickstream.plans import ads, funnel, logs, paths, products, promotions, sessions, words
from clickstream.sources import actions as action_source
from clickstream.sources import ads as ad_source
from clickstream.sources import logs as log_source

# Made-up action log lines: 13 '_'-separated fields each.
ACTION_LINES = [
    "2024-01-01_1_s1_1_2024-01-01 10:00:00_lamp_-1_-1_null_null_null_null_1",
    "2024-01-01_1_s1_2_2024-01-01 10:00:05_null_1_10_null_null_null_null_1",
    "2024-01-01_1_s1_3_2024-01-01 10:00:09_null_-1_-1_1,2_10,20_null_null_1",
    "2024-01-01_1_s1_2_2024-01-01 10:00:12_null_-1_-1_null_null_1,2_10,20_1",
    "2024-01-01_2_s2_1_2024-01-01 11:00:00_null_1_10_null_null_null_null_2",
    "2024-01-01_2_s2_2_2024-01-01 11:00:03_null_2_20_null_null_null_null_2",
    "2024-01-01_3_s3_1_2024-01-01 12:00:00_null_1_10_2_20_null_null_1",
    "2024-01-01_4_s4_3_2024-01-01 13:00:00_null_-1_-1_3,3_30,30_null_null_3",
]


@pytest.fixture(scope="module")
def golden(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(ACTION_LINES)], "source_file string, line_no bigint, line string"
    )
    actions = action_source.parsed_lines_as_actions(action_source.parse_action_lines(lines))
    cities = spark.createDataFrame([(1, "Alba", "North"), (2, "Brin", "North"), (3, "Cora", "South")],
                                   "city_id bigint, city_name string, area string")
    prods = spark.createDataFrame([(10, "lamp", "self"), (20, "desk", None), (30, "rug", "self")],
                                  "product_id bigint, product_name string, seller_type string")
    return actions, cities, prods


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_exclusive_funnel(golden):
    actions, _, _ = golden
    got = rows(funnel.category_funnel(actions), "category_id", "clicks", "orders", "pays", "rank")
    assert got == [(1, 3, 1, 1, 1), (2, 1, 1, 1, 2), (3, 0, 2, 0, 3)]


def test_independent_and_clicked_funnels(golden):
    actions, _, _ = golden
    measures = ("category_id", "clicks", "orders", "pays")
    assert rows(funnel.category_funnel_independent(actions), *measures) == [(1, 3, 1, 1), (2, 1, 2, 1), (3, 0, 2, 0)]
    assert rows(funnel.category_funnel_clicked(actions), *measures) == [(1, 3, 1, 1), (2, 1, 2, 1)]


def test_counters_report_totals(spark, golden):
    from pyspark.sql import Observation

    actions, _, _ = golden
    obs = Observation("totals")
    counts = funnel.category_counters(actions, obs)
    assert rows(counts, "category_id", "clicks") == [(1, 3), (2, 1), (3, 0)]
    assert obs.get == {"clicks": 4, "orders": 4, "pays": 2}


def test_text_order_of_category_ids(spark):
    actions = spark.createDataFrame(
        [(c, None, None) for c in [1, 2, 10, 11, 20, 3]],
        "click_category_id bigint, order_category_ids string, pay_category_ids string",
    )
    got = funnel.funnel_by_text_category_id(actions).orderBy("position").collect()
    assert [r.category_id for r in got] == [1, 10, 11, 2, 20, 3]


def test_dirty_id_lists(spark):
    actions = spark.createDataFrame(
        [(-1, "2, 2,", None), (-1, "null", "5"), (-1, " , ", "6,6"), (-1, None, None), (7, "8", "9")],
        "click_category_id bigint, order_category_ids string, pay_category_ids string",
    )
    got = rows(funnel.category_funnel(actions), "category_id", "clicks", "orders", "pays")
    assert got == [(2, 0, 2, 0), (5, 0, 0, 1), (6, 0, 0, 2), (7, 1, 0, 0)]


def test_page_conversion(golden):
    actions, _, _ = golden
    got = rows(sessions.page_conversion(actions), "from_page", "to_page", "jumps", "views", "rate")
    assert got == [(1, 2, 2, 3, 2 / 3), (2, 3, 1, 3, 1 / 3), (3, 2, 1, 2, 1 / 2)]


def test_session_pages_and_jumps_across_buckets(spark):
    base = dt.datetime(2024, 1, 1, 9, 59, 58)
    data = [("s", base + dt.timedelta(seconds=i), p) for i, p in enumerate([5, 1, 1, 7, 2])]
    data += [("s", base + dt.timedelta(hours=3), 9), ("t", base, 4)]
    actions = spark.createDataFrame(data, "session_id string, action_time timestamp, page_id bigint")
    lists = {r.session_id: list(r.pages) for r in sessions.session_page_lists(actions, bucket_seconds=1).collect()}
    assert lists == {"s": [5, 1, 1, 7, 2, 9], "t": [4]}
    jumps = rows(sessions.session_page_jumps(actions, bucket_seconds=1), "session_id", "step", "from_page", "to_page")
    assert jumps == [("s", 1, 5, 1), ("s", 2, 1, 1), ("s", 3, 1, 7), ("s", 4, 7, 2), ("s", 5, 2, 9)]


def test_top_products_by_area_remarks(golden):
    actions, cities, prods = golden
    got = rows(products.top_products_by_area(actions, cities, prods), "area", "product_name", "clicks", "remark")
    assert got == [("North", "desk", 1, "(Brin,1.0)其他0.0"), ("North", "lamp", 3, "(Alba,0.67),(Brin,0.33)其他0.0")]


@pytest.mark.parametrize("counts,remark", [
    ([3, 2, 1], "(A,0.5),(B,0.33)其他0.17"),
    ([1, 1, 1], "(A,0.33),(B,0.33)其他0.34"),
    ([7, 1], "(A,0.88),(B,0.13)其他0.0"),
    ([23, 17], "(A,0.57),(B,0.43)其他0.0"),  # 23 / 40 * 100 is a little less than 57.5 in doubles
    ([5], "(A,1.0)其他0.0"),
])
def test_share_remark(spark, counts, remark):
    total = sum(counts)
    df = spark.createDataFrame([("k", name, n, total) for name, n in zip("ABC", counts)],
                               "key string, city_name string, n bigint, clicks bigint")
    assert products.city_share_remark(df, ["key"]).collect()[0].remark == remark


PROMO_CASES = {  # brand: (intervals as June 2024 days, covered days)
    "disjoint": ([(2, 4), (10, 13)], 7),
    "overlap": ([(1, 10), (8, 15)], 15),
    "share": ([(1, 5), (5, 9)], 9),
    "nested": ([(1, 20), (5, 8), (10, 25)], 25),
    "same_start": ([(1, 10), (1, 5)], 10),
    "same_end": ([(1, 10), (4, 10)], 10),
    "one_day": ([(7, 7)], 1),
}


@pytest.fixture(scope="module")
def promos(spark):
    data, next_id = [], 1
    for brand, (intervals, _) in PROMO_CASES.items():
        for start, end in intervals:
            data.append((next_id, brand, dt.date(2024, 6, start), dt.date(2024, 6, end)))
            next_id += 1
    # Odd rows: a repeat, a reversed interval, a NULL bound and a brand with a trailing space.
    data += [data[0], (100, "odd", dt.date(2024, 6, 9), dt.date(2024, 6, 3)), (101, "odd", None, dt.date(2024, 6, 3)),
             (102, "one_day ", dt.date(2024, 6, 7), dt.date(2024, 6, 8))]
    return spark.createDataFrame(data, "id bigint, brand string, startdate date, enddate date")


def test_promo_days(promos):
    got = dict(rows(promotions.promo_days(promos), "brand", "days"))
    want = {brand: days for brand, (_, days) in PROMO_CASES.items()}
    want["one_day "] = 2
    assert got == want


def test_contained_pairs(promos):
    assert rows(promotions.contained_promotions(promos), "brand", "outer_id", "inner_id") == [("nested", 7, 8)]


def test_promo_gaps(promos):
    got = {r.id: r.gap_days for r in promotions.promo_gaps(promos).collect()}
    assert got[1] is None and got[2] == 5 and got[4] == -3 and got[6] == -1


def test_merged_ranges(promos):
    got = [r for r in rows(promotions.promo_merged_ranges(promos), "brand", "range_start", "range_end", "days")
           if r[0] == "disjoint"]
    assert got == [("disjoint", dt.date(2024, 6, 2), dt.date(2024, 6, 4), 3),
                   ("disjoint", dt.date(2024, 6, 10), dt.date(2024, 6, 13), 4)]


def test_top_ads_ties(spark):
    values = [f"1704067200000 r c u{i} {ad}" for i, ad in enumerate([1, 1, 1, 2, 2, 3, 3, 4, 4, 10, 10])]
    msgs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "partition int, offset bigint, broker_ts timestamp, value string")
    top = ads.top_ads_by_region(ad_source.parse_ad_messages(msgs))
    assert rows(top, "area", "rank", "adid", "clicks") == [("r", 1, "1", 3), ("r", 2, "2", 2), ("r", 3, "3", 2)]
    line = ads.render_top_ads_lines(top).collect()[0].value
    assert line == "r\t(1,3),(2,2),(3,2)"


def test_top_ads_lines_are_written(spark, tmp_path):
    # Made-up clicks.
    values = ["1704067200000 North Alba 1 2", "1704067200000 North Alba 3 2", "1704067200000 North Alba 1 7", "1704067200000 South Brig 1 5"]
    spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], "partition int, offset bigint, broker_ts timestamp, value string") \
        .write.parquet(str(tmp_path / "ad_events.parquet"))
    top = jobs.top_ads_by_region(spark, str(tmp_path), str(tmp_path / "lines"))
    assert top.count() == 3
    assert {r.value for r in spark.read.text(str(tmp_path / "lines")).collect()} == {"North\t(2,2),(7,1)", "South\t(5,1)"}


def test_ad_message_rejects(spark):
    # Made-up messages, malformed on purpose.
    values = ["x North Alba 1 2", "1704067200000 North", "1704067200000  North Alba 1", None, "",
              "1704067200000 North Alba 1 2 3", "1704067200000 North Alba 1 2"]
    msgs = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "partition int, offset bigint, broker_ts timestamp, value string")
    assert [r.offset for r in ad_source.ad_message_rejects(msgs).collect()] == [0, 1, 2, 3, 4, 5]
    parsed = ad_source.parse_ad_messages(msgs).collect()
    assert len(parsed) == 1 and parsed[0].dt == dt.date(2024, 1, 1) and parsed[0].adid == "2"


def blacklist_clicks(spark):
    """The three-batch example: (day, user, ad) x n per batch, threshold 20."""
    batches = [
        [("d1", "u1", "a", 19), ("d1", "u2", "a", 10), ("d1", "u2", "b", 10)],
        [("d1", "u1", "a", 3), ("d1", "u1", "b", 1), ("d2", "u2", "a", 10)],
        [("d2", "u1", "b", 5), ("d1", "u2", "a", 10)],
    ]
    day = {"d1": 1704067200000, "d2": 1704153600000}
    data, offset = [], 0
    for b, batch in enumerate(batches):
        broker = dt.datetime(2024, 1, 3, 0, 0, 0) + dt.timedelta(seconds=3 * b)
        for d, user, ad, n in batch:
            for _ in range(n):
                data.append((0, offset, broker, f"{day[d]} North Alba {user} {ad}"))
                offset += 1
    return spark.createDataFrame(data, "partition int, offset bigint, broker_ts timestamp, value string")


def test_blacklist_batch_rules(spark):
    clicks = ad_source.parse_ad_messages(blacklist_clicks(spark), extra=("broker_ts",))
    first = spark.sql("select unix_seconds(timestamp'2024-01-03 00:00:00') div 3 as b").collect()[0].b
    banned = rows(ads.banned_users(clicks), "userid", "banned_batch")
    assert banned == [("u1", first + 1), ("u2", first + 2)]
    totals = rows(ads.ad_blacklist_totals(clicks), "dt", "userid", "adid", "n")
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert totals == [(d1, "u1", "a", 22), (d1, "u1", "b", 1), (d1, "u2", "a", 20), (d1, "u2", "b", 10),
                      (d2, "u2", "a", 10)]


def test_traffic_lines(spark):
    lines = spark.createDataFrame(
        [("1\tx\thost\t10\t20\tok",), ("2\tx\t1\t2\tok",), ("",), ("3\ty\tz",), ("4\ty\th\t-\t5\tok",),
         ("5\ty\th\t7\t9\tok\t\t",), ("6\tz\th\t5000000000\t1\tok",)],
        "line string",
    )
    got = rows(logs.traffic_totals(lines), "subscriber", "up", "down", "total")
    assert got == [("x", 11, 22, 33), ("y", 7, 9, 16), ("z", 5000000000, 1, 5000000001)]
    assert len(log_source.traffic_line_rejects(lines).collect()) == 3


def test_word_tokens(spark):
    msgs = spark.createDataFrame([("a  b a ",), ("",), ("   ",), (None,), ("a\tb",)], "value string")
    got = dict(rows(words.word_count(msgs), "word", "n"))
    assert got == {"a": 2, "b": 1, "": 2, "a\tb": 1}


def test_weighted_words(spark):
    phrases = spark.createDataFrame([("red fox", 4), ("red", 1), (None, 3), ("fox", None)], "phrase string, weight bigint")
    got = rows(words.weighted_words(phrases), "word", "weights", "total")
    assert got == [("fox", [4], 4), ("red", [1, 4], 5)]


def test_recovery_commands(spark):
    lines = spark.createDataFrame([("/d/f: MISSING 1 blocks of total size 8 B.",), (" Status: CORRUPT",)], "line string")
    got = logs.recovery_commands(lines).collect()
    assert [(r.path, r.command) for r in got] == [("/d/f", "hdfs debug recoverLease -path /d/f -retries 20")]


def test_mean_age(spark):
    # Made-up profile lines, some unreadable or without a usable age.
    lines = spark.createDataFrame(
        [('{"username":"a","age":30}',), ('{"age":31.0,"username":"b"}',), ('{"username":"c","age":35}',),
         ('{"username":"d","age":"40"}',), ('{"username":"e","age":20.5}',), ("{username: f, age: 9",),
         ('{"username":7}',)],
        "line string",
    )
    assert mean_age_row(logs.mean_age(lines)) == (32.0, 3)
    typed = [(r.username, r.age) for r in logs.typed_profiles(lines).collect()]
    assert (None, None) in typed and ("d", None) in typed and len(typed) == 6
    assert mean_age_row(logs.mean_age(lines.where(F.lit(False)))) == (None, 0)


def mean_age_row(df):
    row = df.collect()[0]
    return row.mean_age, row.users


def test_missing_blocks_by_dir(spark):
    lines = spark.createDataFrame(
        [("/a/b/c/f.orc: MISSING 2 blocks of total size 10 B.",), ("/a/b/c/f.orc: MISSING 2 blocks of total size 10 B.",),
         ("/a/b/g: MISSING 1 blocks of total size 5 B.",), ("Status: CORRUPT",)],
        "line string",
    )
    assert rows(logs.missing_blocks_by_dir(lines), "dir", "files", "blocks", "bytes") == [("/a/b", 2, 3, 15)]


def test_raw_action_line_edge_cases(spark):
    good = ACTION_LINES[2]
    # Made-up raw lines, most of them malformed on purpose.
    cases = [
        (good, True),
        (good + "\r", True),
        (good + "_", True),
        (good.replace("1,2_10,20", " 1, 2 ,_10,20,"), True),
        ("", False),
        (good[:40], False),
        (good.replace("_3_2024", "_x3_2024"), False),
        (good.replace("_null_-1_-1_", "_desk_lamp_-1_-1_"), False),
        (good.replace("1,2_10,20", "1,a_10,20"), False),
        (good.replace("2024-01-01 10:00:09", "2024-01-01 25:00:09"), False),
        (good + "\r\r", False),
    ]
    lines = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(cases)],
                                  "source_file string, line_no bigint, line string")
    parsed = {r.line_no: r for r in action_source.parse_action_lines(lines).collect()}
    rejected = {r.line_no: r.reason for r in action_source.action_line_rejects(lines).collect()}
    for i, (_, ok) in enumerate(cases):
        assert (i + 1 in parsed) == ok and (i + 1 in rejected) == (not ok), i
    assert parsed[4].order_category_ids == [1, 2] and parsed[4].order_product_ids == [10, 20]
    assert parsed[2].city_id == 1 and parsed[1].search_keyword is None
    assert parsed[1].action_time == dt.datetime(2024, 1, 1, 10, 0, 9)


def test_ad_click_bursts_joined_by_a_late_click(spark):
    """Made-up clicks: twelve, twelve more 90 seconds later, and one between them."""
    def bursts(times):
        rows = [("u", f"2024-01-01 {t}", str(i % 3)) for i, t in enumerate(times)]
        clicks = spark.createDataFrame(rows, "userid string, t string, adid string").withColumn("event_time", F.col("t").cast("timestamp"))
        return [(str(r.first_click)[11:], str(r.last_click)[11:], r.clicks, r.ads) for r in ads.ad_click_bursts(clicks).collect()]

    apart = ["10:00:00"] * 12 + ["10:01:30"] * 12
    assert bursts(apart) == []
    assert bursts(apart + ["10:00:45"]) == [("10:00:00", "10:01:30", 25, 3)]
    assert bursts(["10:59:30"] * 10 + ["11:00:30"] * 10) == []  # exactly a minute
    assert bursts(["10:59:31"] * 10 + ["11:00:30"] * 10) == [("10:59:31", "11:00:30", 20, 3)]


def test_frequent_page_paths_with_recurring_pages(spark):
    """Made-up sessions of four views each."""
    rows = [(s, f"2024-01-01 10:{i * 20}:00", p) for s, pages in (("a", [1, 2, 1, 2]), ("b", [3, 1, 2, 1])) for i, p in enumerate(pages[:3])]
    rows += [("a", "2024-01-01 11:00:00", 2), ("b", "2024-01-01 11:00:00", 1)]
    actions = spark.createDataFrame(rows, "session_id string, t string, page_id bigint").withColumn("action_time", F.col("t").cast("timestamp"))
    assert [tuple(r) for r in paths.frequent_page_paths(actions).collect()] == [("1-2-1", 3, 2, 1.0)]
