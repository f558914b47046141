"""Laws, brute-force comparisons and approximation bounds on the real tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from clickstream import jobs
from clickstream.operators import containment_pairs, merge_intervals, ordered_successors, running_max_before
from clickstream.plans import ads, funnel, sessions
from clickstream.sources import actions as action_source
from clickstream.sources.kafka import kafka_source_options
from clickstream.sources.tables import read_table, read_text_lines
from tests.conftest import as_multiset, data_dir

SF = data_dir("sf0.01")


def random_intervals(seed, n=300, brands=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        end = start + dt.timedelta(days=rng.randint(-3, 90))
        rows.append((i, f"b{rng.randint(0, brands - 1)}", start, end))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_interval_operators_match_brute_force(spark, seed):
    rows = random_intervals(seed)
    df = spark.createDataFrame(rows, "id bigint, brand string, s date, e date")
    valid = [r for r in rows if r[3] >= r[2]]

    days = {}
    for _, brand, s, e in valid:
        days.setdefault(brand, set()).update(s + dt.timedelta(d) for d in range((e - s).days + 1))
    merged = merge_intervals(df.where(F.col("e") >= F.col("s")), "brand", "s", "e", bucket_days=7)
    assert {r.brand: r.days for r in merged.groupBy("brand").agg(F.sum("days").alias("days")).collect()} == \
        {b: len(d) for b, d in days.items()}

    pairs = {(o[1], o[0], i[0]) for o in rows for i in rows
             if o[1] == i[1] and o[0] != i[0] and i[2] > o[2] and i[3] < o[3]}
    got = {(r.brand, r.outer_id, r.inner_id) for r in containment_pairs(df, "brand", "id", "s", "e", 7).collect()}
    assert got == pairs

    ordered = sorted(valid, key=lambda r: (r[1], r[2], r[3], r[0]))
    want, best = {}, {}
    for i, brand, s, e in ordered:
        want[i] = best.get(brand)
        best[brand] = max(best.get(brand, e), e)
    got = running_max_before(df.where(F.col("e") >= F.col("s")), "brand", ["s", "e", "id"], "e", "prev", 7)
    assert {r.id: r.prev for r in got.collect()} == want


def test_ordered_successors_match_a_plain_window(spark):
    actions = read_table(spark, SF, "visit_actions").select("session_id", "action_time", "page_id")
    bucketed = ordered_successors(actions, "session_id", ["action_time", "page_id"], "page_id",
                                  F.floor(F.unix_seconds("action_time") / 600), "pos", "nxt")
    from pyspark.sql import Window
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    plain = actions.select("session_id", "page_id", F.row_number().over(w).alias("pos"), F.lead("page_id").over(w).alias("nxt"))
    assert as_multiset(bucketed.select("session_id", "page_id", "pos", "nxt").collect()) == as_multiset(plain.collect())


def test_rates_of_a_page_sum_to_at_most_one(spark):
    conv = jobs.page_conversion(spark, SF)
    sums = conv.groupBy("from_page").agg(F.sum("rate").alias("r")).collect()
    assert sums and all(r.r <= 1 + 1e-9 for r in sums)


def test_results_do_not_depend_on_partitioning(spark):
    actions = read_table(spark, SF, "visit_actions")
    a = funnel.category_funnel(actions).collect()
    b = funnel.category_funnel(actions.repartition(13, "user_id")).collect()
    assert as_multiset(a) == as_multiset(b)
    c = sessions.page_conversion(actions.repartition(7)).collect()
    assert as_multiset(c) == as_multiset(sessions.page_conversion(actions).collect())


def test_independent_counts_dominate_exclusive(spark):
    ex = {r.category_id: r for r in jobs.category_funnel(spark, SF).collect()}
    ind = {r.category_id: r for r in jobs.category_funnel_independent(spark, SF).collect()}
    for cid, r in ex.items():
        assert ind[cid].clicks >= r.clicks and ind[cid].orders >= r.orders and ind[cid].pays >= r.pays


def test_daily_funnel_sums_to_total(spark):
    daily = jobs.daily_category_funnel(spark, SF).groupBy("category_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("orders").alias("orders"), F.sum("pays").alias("pays"))
    total = jobs.category_funnel(spark, SF).select("category_id", "clicks", "orders", "pays")
    assert as_multiset(daily.collect()) == as_multiset(total.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_plus_parsed_is_everything(spark, folder):
    base = data_dir(folder)
    n = read_table(spark, base, "action_lines").count()
    assert jobs.parse_action_lines(spark, base).count() + jobs.action_line_rejects(spark, base).count() == n
    m = read_table(spark, base, "ad_events").count()
    assert jobs.parse_ad_messages(spark, base).count() + jobs.ad_message_rejects(spark, base).count() == m
    t = read_table(spark, base, "traffic_lines").count()
    totals = jobs.traffic_line_rejects(spark, base).count()
    from clickstream.sources.logs import parse_traffic_lines
    assert parse_traffic_lines(read_table(spark, base, "traffic_lines")).count() + totals == t


def test_log_funnel_equals_funnel_of_parsed_lines(spark, tmp_path):
    lines = read_table(spark, SF, "action_lines")
    written = funnel.run_category_funnel_log(lines, str(tmp_path / "out"))
    parsed = action_source.parsed_lines_as_actions(action_source.parse_action_lines(lines))
    assert as_multiset(written.collect()) == as_multiset(funnel.category_funnel(parsed).collect())
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert rejects.count() == jobs.action_line_rejects(spark, SF).count()


def test_text_files_keep_line_numbers(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    for f in range(2):
        (folder / f"part-{f}.log").write_text("".join(f"line {f}-{i}\n" for i in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 4000
    assert all(r.line == f"line {r.source_file[-5]}-{r.line_no}" for r in got)


def test_approx_reach_within_bounds(spark):
    approx = {r.category_id: r.users for r in jobs.approx_category_reach(spark, SF).collect()}
    actions = read_table(spark, SF, "visit_actions").where(F.col("click_category_id") != -1)
    exact = {r.c: r.u for r in actions.groupBy(F.col("click_category_id").alias("c"))
             .agg(F.countDistinct("user_id").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (1 if n < 50 else 0.02 * n)


def test_approx_users_by_ad_day_within_bounds(spark):
    approx = {(r.dt, r.adid): r.users for r in jobs.approx_distinct_users_by_ad_day(spark, SF).collect()}
    clicks = jobs.parse_ad_messages(spark, SF)
    exact = {(r.dt, r.adid): r.u for r in clicks.groupBy("dt", "adid").agg(F.countDistinct("userid").alias("u")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_rank_bound(spark):
    totals = sorted(r.total for r in jobs.traffic_totals(spark, SF).collect())
    n = len(totals)
    for row in jobs.approx_traffic_quantiles(spark, SF).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == row.value]
        assert ranks and any(abs(r - row.q * n) <= 0.01 * n + 1 for r in ranks)


def test_banned_set_is_the_blacklist_set(spark):
    clicks = ad_source_clicks(spark)
    banned = {r.userid for r in ads.banned_users(clicks, threshold=3).collect()}
    totals = ads.user_ad_daily_totals(clicks).where(F.col("n") >= 3).select("userid").distinct().collect()
    assert banned == {r.userid for r in totals}


def ad_source_clicks(spark):
    from clickstream.sources.ads import parse_ad_messages
    return parse_ad_messages(read_table(spark, SF, "ad_events"), extra=("broker_ts",))


def test_kafka_options():
    opts = kafka_source_options(["b1:9092", "b2:9092"], "ads")
    assert opts == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "ads", "startingOffsets": "latest"}
    exact = kafka_source_options("b1:9092", starting_offsets={"test": {0: 11}})
    assert exact["assign"] == '{"test": [0]}' and exact["startingOffsets"] == '{"test": {"0": 11}}'
    with pytest.raises(ValueError):
        kafka_source_options("", "ads")


def test_plans_have_no_cartesian_product_or_python(spark):
    for name in ["category_funnel", "top_products_by_area", "page_conversion", "contained_promotions",
                 "promo_gaps", "banned_users", "ad_totals_after_purge", "weighted_words"]:
        plan = getattr(jobs, name)(spark, SF)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_and_columns_reach_the_scan(spark):
    plan = jobs.ad_events_from_offsets(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(offset), GreaterThanOrEqual(offset,11)]" in plan
    plan = jobs.top_search_keywords(spark, SF)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<search_keyword:string>" in plan


def test_mean_is_exact(spark):
    got = jobs.mean_age(spark, SF).collect()[0]
    from clickstream.sources.logs import parse_profile_lines
    ages = [r.age for r in parse_profile_lines(read_table(spark, SF, "profile_lines")).collect() if r.age is not None]
    assert got.users == len(ages) and math.isclose(got.mean_age, sum(ages) / len(ages))
