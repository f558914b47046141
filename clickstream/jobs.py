"""One function per named query: ``fn(spark, table_dir) -> DataFrame``.

Each reads the Parquet tables it needs from ``table_dir`` (one
``<table>.parquet`` per table) and returns the lazy result of the matching
analysis in :mod:`clickstream.plans`.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream import warehouse
from clickstream.plans import ads, baskets, funnel, interests, logs, paths, products, promotions, purchases, searches, sessions, users, words
from clickstream.sources import actions as action_source
from clickstream.sources import ads as ad_source
from clickstream.sources import logs as log_source
from clickstream.sources.kafka import offsets_from
from clickstream.session import checkpoint_root
from clickstream.sources.tables import read_table
from clickstream.streaming import blacklist as blacklist_stream
from clickstream.streaming import minutes as minute_stream
from clickstream.streaming import words as word_stream
from clickstream.streaming.replay import table_stream

log = logging.getLogger(__name__)


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "visit_actions")


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def _report(row: DataFrame, name: str) -> None:
    """Write a one-row report beside a query's result, and log it."""
    folder = _run_folder(row.sparkSession, name)
    row.write.json(folder)
    log.info("%s: %s (in %s)", name, row.sparkSession.read.schema(row.schema).json(folder).first(), folder)


# ----------------------------------------------------------- category funnel

def category_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnel.category_funnel(_actions(spark, base))


def category_funnel_independent(spark: SparkSession, base: str) -> DataFrame:
    return funnel.category_funnel_independent(_actions(spark, base))


def category_funnel_clicked(spark: SparkSession, base: str) -> DataFrame:
    return funnel.category_funnel_clicked(_actions(spark, base))


def category_counters(spark: SparkSession, base: str) -> DataFrame:
    """The counters of each category; their overall totals are reported beside them."""
    counters = funnel.category_counters(_actions(spark, base))
    _report(counters.agg(*[F.sum(c).alias(c) for c in ("clicks", "orders", "pays")]), "category_totals")
    return counters


def top10_categories(spark: SparkSession, base: str) -> DataFrame:
    return funnel.top_categories(_actions(spark, base), 10)


def top10_category_sessions(spark: SparkSession, base: str) -> DataFrame:
    return funnel.top_category_sessions(_actions(spark, base), 10, 10)


def daily_category_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnel.daily_category_funnel(_actions(spark, base))


def area_category_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnel.area_category_funnel(_actions(spark, base), read_table(spark, base, "cities"))


def category_conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    return funnel.category_conversion_rates(_actions(spark, base))


def funnel_by_text_category_id(spark: SparkSession, base: str) -> DataFrame:
    return funnel.funnel_by_text_category_id(_actions(spark, base))


# -------------------------------------------------- products, areas, keywords

def _dims(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _actions(spark, base), read_table(spark, base, "cities"), read_table(spark, base, "products")


def area_product_clicks(spark: SparkSession, base: str) -> DataFrame:
    return products.area_product_clicks(*_dims(spark, base))


def top_products_by_area(spark: SparkSession, base: str) -> DataFrame:
    return products.top_products_by_area(*_dims(spark, base), k=3)


def seller_type_clicks(spark: SparkSession, base: str) -> DataFrame:
    return products.seller_type_clicks(*_dims(spark, base))


def top_search_keywords(spark: SparkSession, base: str) -> DataFrame:
    return products.top_search_keywords(_actions(spark, base), 20)


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return products.top_products(_actions(spark, base), read_table(spark, base, "products"), 10)


def approx_category_reach(spark: SparkSession, base: str) -> DataFrame:
    return products.approx_category_reach(_actions(spark, base))


def partition_max(spark: SparkSession, base: str) -> DataFrame:
    return products.storage_partition_max(_actions(spark, base))


def distinct_actions(spark: SparkSession, base: str) -> DataFrame:
    return products.distinct_actions(_actions(spark, base))


# ------------------------------------------------------------------ sessions

def page_conversion(spark: SparkSession, base: str) -> DataFrame:
    return sessions.page_conversion(_actions(spark, base))


def page_conversion_selected(spark: SparkSession, base: str) -> DataFrame:
    return sessions.page_conversion_selected(_actions(spark, base))


def session_page_jumps(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_page_jumps(_actions(spark, base))


def session_page_lists(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_page_lists(_actions(spark, base))


def session_page_histogram(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_page_histogram(_actions(spark, base))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_summary(_actions(spark, base))


def session_funnel_reach(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_funnel_reach(_actions(spark, base))


# ---------------------------------------------------------------- promotions

def _promotions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "promotions")


def promo_days(spark: SparkSession, base: str) -> DataFrame:
    return promotions.promo_days(_promotions(spark, base))


def contained_promotions(spark: SparkSession, base: str) -> DataFrame:
    return promotions.contained_promotions(_promotions(spark, base))


def uncontained_promotions(spark: SparkSession, base: str) -> DataFrame:
    return promotions.uncontained_promotions(_promotions(spark, base))


def promo_gaps(spark: SparkSession, base: str) -> DataFrame:
    return promotions.promo_gaps(_promotions(spark, base))


def promo_merged_ranges(spark: SparkSession, base: str) -> DataFrame:
    return promotions.promo_merged_ranges(_promotions(spark, base))


def daily_active_promotions(spark: SparkSession, base: str) -> DataFrame:
    return promotions.daily_active_promotions(_promotions(spark, base))


# ------------------------------------------------------------- raw action log

def _action_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "action_lines")


def parse_action_lines(spark: SparkSession, base: str) -> DataFrame:
    return action_source.parse_action_lines(_action_lines(spark, base))


def action_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return action_source.action_line_rejects(_action_lines(spark, base))


def category_funnel_log(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected lines and the ranking to a fresh folder, and return the written ranking."""
    return funnel.run_category_funnel_log(_action_lines(spark, base), _run_folder(spark, "category_funnel_log"))


# ------------------------------------------------------------------ ad clicks

def _ad_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ad_events")


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return ad_source.parse_ad_messages(_ad_events(spark, base), extra=("broker_ts",))


def parse_ad_messages(spark: SparkSession, base: str) -> DataFrame:
    return ad_source.parse_ad_messages(_ad_events(spark, base))


def ad_message_rejects(spark: SparkSession, base: str) -> DataFrame:
    return ad_source.ad_message_rejects(_ad_events(spark, base))


def top_ads_by_region(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The ranking, also written to the folder ``output`` as one text line per area.

    Without ``output`` the lines go to a new folder in the session's checkpoint folder.
    """
    top = ads.top_ads_by_region(_clicks(spark, base), 3)
    ads.render_top_ads_lines(top).write.text(output or _run_folder(spark, "top_ads_by_region"))
    return top


def ad_events_from_offsets(spark: SparkSession, base: str) -> DataFrame:
    return offsets_from(_ad_events(spark, base), 11).select("partition", "offset", "broker_ts", "value")


def top_ads_by_area_day(spark: SparkSession, base: str) -> DataFrame:
    return ads.top_ads_by_area_day(_clicks(spark, base), 3)


def ad_clicks_per_minute(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_clicks_per_minute(_clicks(spark, base))


def late_ad_clicks(spark: SparkSession, base: str) -> DataFrame:
    return ads.late_ad_clicks(_clicks(spark, base))


def approx_distinct_users_by_ad_day(spark: SparkSession, base: str) -> DataFrame:
    return ads.approx_distinct_users_by_ad_day(_clicks(spark, base))


def filter_banned_clicks(spark: SparkSession, base: str) -> DataFrame:
    clicks = _clicks(spark, base)
    return ads.filter_banned_clicks(clicks, ads.users_over_threshold(clicks)).select(*ad_source.CLICK_COLUMNS)


def publish_clean_clicks(spark: SparkSession, base: str) -> DataFrame:
    clicks = ad_source.parse_ad_messages(_ad_events(spark, base), extra=("value",))
    return ads.publish_clean_clicks(clicks, ads.users_over_threshold(clicks))


def user_ad_batch_deltas(spark: SparkSession, base: str) -> DataFrame:
    return ads.user_ad_batch_deltas(_clicks(spark, base))


def user_ad_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return ads.user_ad_daily_totals(_clicks(spark, base))


def banned_users(spark: SparkSession, base: str) -> DataFrame:
    return ads.banned_users(_clicks(spark, base))


def area_city_ad_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    return ads.area_city_ad_daily_totals(_clicks(spark, base))


def ad_totals_after_purge(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_totals_after_purge(_clicks(spark, base))


# ------------------------------------------------------------ operations logs

def traffic_totals(spark: SparkSession, base: str) -> DataFrame:
    return logs.traffic_totals(read_table(spark, base, "traffic_lines"))


def traffic_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    return log_source.traffic_line_rejects(read_table(spark, base, "traffic_lines"))


def subscriber_traffic_sum_count(spark: SparkSession, base: str) -> DataFrame:
    return logs.subscriber_traffic_sum_count(read_table(spark, base, "traffic_lines"))


def top_subscribers_by_traffic(spark: SparkSession, base: str) -> DataFrame:
    return logs.top_subscribers_by_traffic(read_table(spark, base, "traffic_lines"), 10)


def approx_traffic_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return logs.approx_traffic_quantiles(read_table(spark, base, "traffic_lines"))


def typed_profiles(spark: SparkSession, base: str) -> DataFrame:
    return logs.typed_profiles(read_table(spark, base, "profile_lines"))


def mean_age(spark: SparkSession, base: str) -> DataFrame:
    return logs.mean_age(read_table(spark, base, "profile_lines"))


def recovery_commands(spark: SparkSession, base: str) -> DataFrame:
    return logs.recovery_commands(read_table(spark, base, "fsck_lines"))


def missing_blocks_by_dir(spark: SparkSession, base: str) -> DataFrame:
    return logs.missing_blocks_by_dir(read_table(spark, base, "fsck_lines"))


# ---------------------------------------------------------------------- words

def word_count(spark: SparkSession, base: str) -> DataFrame:
    return words.word_count(read_table(spark, base, "text_messages"))


def top_words(spark: SparkSession, base: str) -> DataFrame:
    return words.top_words(read_table(spark, base, "text_messages"), 20)


def weighted_words(spark: SparkSession, base: str) -> DataFrame:
    return words.weighted_words(read_table(spark, base, "phrase_counts"))


# ------------------------------------------------------------------ streams

def _run_blacklist(spark: SparkSession, base: str) -> str:
    """Replay the ad-click topic through the streaming blacklist job; returns its state folder."""
    run = _run_folder(spark, "ad_blacklist")
    query = blacklist_stream.start_ad_blacklist(
        table_stream(spark, base, "ad_events"), f"{run}/state", f"{run}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return f"{run}/state"


def ad_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """The user-ad totals that the streaming blacklist job stores."""
    return blacklist_stream.user_ad_totals(spark, _run_blacklist(spark, base))


def blacklist_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The malformed messages that the streaming blacklist job set aside."""
    return blacklist_stream.rejected_messages(spark, _run_blacklist(spark, base))


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    return users.user_retention(_actions(spark, base))


def unpaid_orders(spark: SparkSession, base: str) -> DataFrame:
    return users.unpaid_orders(_actions(spark, base))


def stream_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Replay the text topic through the per-batch word count stream."""
    run = _run_folder(spark, "stream_word_count")
    query = word_stream.start_stream_word_count(
        table_stream(spark, base, "text_messages"), f"{run}/state", f"{run}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return word_stream.batch_word_counts(spark, f"{run}/state")


def stream_ad_clicks_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Replay the ad-click topic, partition by partition, through the stream of clicks per ad and minute."""
    run = _run_folder(spark, "ad_clicks_per_minute")
    numbers = sorted(r.partition for r in _ad_events(spark, base).select("partition").distinct().collect())
    partitions = [table_stream(spark, base, "ad_events").where(F.col("partition") == n) for n in numbers]
    minute_stream.start_minute_counts(partitions, f"{run}/counts", f"{run}/checkpoint", available_now=True).awaitTermination()
    return minute_stream.minute_counts(spark, f"{run}/counts")


# ------------------------------------------- stored tables that grow, and models

def user_interest_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Add every day of the log to stored interest profiles, and return the profiles."""
    folder = _run_folder(spark, "interest_profiles")
    interests.add_days(_actions(spark, base), folder)
    return interests.read_profiles(spark, folder)


def load_action_log(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Load the raw action files into the warehouse table ``table``, a new one if not given, and report on each file."""
    run = _run_folder(spark, "action_log")
    return warehouse.load_action_log(_action_lines(spark, base), table or f"action_log_{run.rsplit('/', 1)[1]}", run)


def search_keyword_conversion(spark: SparkSession, base: str) -> DataFrame:
    return searches.search_keyword_conversion(_actions(spark, base))


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    return baskets.products_bought_together(_actions(spark, base))


def product_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten new products for each user, learned before the last week; how many users they hit in it is reported."""
    history, later = baskets.split_last_week(_actions(spark, base))
    folder = _run_folder(spark, "recommendations")
    baskets.recommend_products(history).write.parquet(folder)
    lists = spark.read.parquet(folder)
    _report(baskets.hit_share(lists, later), "recommendation_hits")
    return lists


def frequent_page_paths(spark: SparkSession, base: str) -> DataFrame:
    return paths.frequent_page_paths(_actions(spark, base))


def ad_click_bursts(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_click_bursts(_clicks(spark, base))


def ad_attribution(spark: SparkSession, base: str) -> DataFrame:
    return ads.ad_attribution(_clicks(spark, base), _actions(spark, base))


def ad_billing_statement(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The billing statement as written to the folder ``output``, a new one if not given; its days replace those stored there."""
    folder = output or _run_folder(spark, "ad_billing_statement")
    statement = ads.ad_billing_statement(_clicks(spark, base))
    statement.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(folder)
    return spark.read.schema(statement.schema).parquet(folder).select(statement.columns)


def purchase_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Each known user's chance of paying in the log's last week; the error of these predictions is reported."""
    folder = _run_folder(spark, "purchase_prediction")
    purchases.purchase_prediction(_actions(spark, base)).write.parquet(folder)
    predicted = spark.read.parquet(folder)
    _report(purchases.squared_error(predicted), "purchase_prediction_error")
    return predicted
