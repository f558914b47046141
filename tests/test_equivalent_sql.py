"""Every query with equivalent SQL gives the same rows as DuckDB on the same tables."""

import pytest

from clickstream import jobs
from clickstream.plans import ads, baskets, funnel, interests, logs, paths, products, promotions, searches, sessions, words
from tests.conftest import as_multiset, data_dir, duck_for

EQUIVALENT_SQL = {
    "category_funnel": funnel.CATEGORY_FUNNEL_SQL,
    "category_funnel_clicked": funnel.CATEGORY_FUNNEL_CLICKED_SQL,
    "category_funnel_independent": funnel.CATEGORY_FUNNEL_INDEPENDENT_SQL,
    "category_counters": funnel.CATEGORY_COUNTERS_SQL,
    "top10_categories": funnel.TOP_CATEGORIES_SQL,
    "top10_category_sessions": funnel.TOP_CATEGORY_SESSIONS_SQL,
    "daily_category_funnel": funnel.DAILY_CATEGORY_FUNNEL_SQL,
    "area_category_funnel": funnel.AREA_CATEGORY_FUNNEL_SQL,
    "category_conversion_rates": funnel.CATEGORY_CONVERSION_RATES_SQL,
    "funnel_by_text_category_id": funnel.FUNNEL_BY_TEXT_CATEGORY_ID_SQL,
    "area_product_clicks": products.AREA_PRODUCT_CLICKS_SQL,
    "top_products_by_area": products.TOP_PRODUCTS_BY_AREA_SQL,
    "seller_type_clicks": products.SELLER_TYPE_CLICKS_SQL,
    "top_search_keywords": products.TOP_SEARCH_KEYWORDS_SQL,
    "top_products": products.TOP_PRODUCTS_SQL,
    "distinct_actions": products.DISTINCT_ACTIONS_SQL,
    "page_conversion": sessions.PAGE_CONVERSION_SQL,
    "page_conversion_selected": sessions.PAGE_CONVERSION_SELECTED_SQL,
    "session_page_jumps": sessions.SESSION_PAGE_JUMPS_SQL,
    "session_page_lists": sessions.SESSION_PAGE_LISTS_SQL,
    "session_page_histogram": sessions.SESSION_PAGE_HISTOGRAM_SQL,
    "session_summary": sessions.SESSION_SUMMARY_SQL,
    "session_funnel_reach": sessions.SESSION_FUNNEL_REACH_SQL,
    "promo_days": promotions.PROMO_DAYS_SQL,
    "contained_promotions": promotions.CONTAINED_PROMOTIONS_SQL,
    "uncontained_promotions": promotions.UNCONTAINED_PROMOTIONS_SQL,
    "promo_gaps": promotions.PROMO_GAPS_SQL,
    "promo_merged_ranges": promotions.PROMO_MERGED_RANGES_SQL,
    "daily_active_promotions": promotions.DAILY_ACTIVE_PROMOTIONS_SQL,
    "parse_ad_messages": ads.PARSE_AD_MESSAGES_SQL,
    "top_ads_by_region": ads.TOP_ADS_BY_REGION_SQL,
    "ad_events_from_offsets": ads.AD_EVENTS_FROM_OFFSETS_SQL,
    "top_ads_by_area_day": ads.TOP_ADS_BY_AREA_DAY_SQL,
    "ad_clicks_per_minute": ads.AD_CLICKS_PER_MINUTE_SQL,
    "late_ad_clicks": ads.LATE_AD_CLICKS_SQL,
    "filter_banned_clicks": ads.FILTER_BANNED_CLICKS_SQL,
    "publish_clean_clicks": ads.PUBLISH_CLEAN_CLICKS_SQL,
    "user_ad_batch_deltas": ads.USER_AD_BATCH_DELTAS_SQL,
    "user_ad_daily_totals": ads.USER_AD_DAILY_TOTALS_SQL,
    "banned_users": ads.BANNED_USERS_SQL,
    "area_city_ad_daily_totals": ads.AREA_CITY_AD_DAILY_TOTALS_SQL,
    "ad_totals_after_purge": ads.AD_TOTALS_AFTER_PURGE_SQL,
    "ad_blacklist": ads.AD_BLACKLIST_SQL,
    "traffic_totals": logs.TRAFFIC_TOTALS_SQL,
    "subscriber_traffic_sum_count": logs.SUBSCRIBER_TRAFFIC_SUM_COUNT_SQL,
    "top_subscribers_by_traffic": logs.TOP_SUBSCRIBERS_BY_TRAFFIC_SQL,
    "typed_profiles": logs.TYPED_PROFILES_SQL,
    "mean_age": logs.MEAN_AGE_SQL,
    "recovery_commands": logs.RECOVERY_COMMANDS_SQL,
    "missing_blocks_by_dir": logs.MISSING_BLOCKS_BY_DIR_SQL,
    "word_count": words.WORD_COUNT_SQL,
    "stream_word_count": words.STREAM_WORD_COUNT_SQL,
    "top_words": words.TOP_WORDS_SQL,
    "weighted_words": words.WEIGHTED_WORDS_SQL,
    "stream_ad_clicks_per_minute": ads.PUNCTUAL_CLICKS_PER_MINUTE_SQL,
    "ad_click_bursts": ads.AD_CLICK_BURSTS_SQL,
    "ad_attribution": ads.AD_ATTRIBUTION_SQL,
    "ad_billing_statement": ads.AD_BILLING_STATEMENT_SQL,
    "user_interest_profiles": interests.USER_INTEREST_PROFILES_SQL,
    "search_keyword_conversion": searches.SEARCH_KEYWORD_CONVERSION_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "frequent_page_paths": paths.FREQUENT_PAGE_PATHS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(EQUIVALENT_SQL))
def test_matches_equivalent_sql(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck_for(folder).execute(EQUIVALENT_SQL[name]).fetchall()
    assert as_multiset(got) == as_multiset(want)
