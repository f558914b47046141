"""Ad-click analyses: top ads, per-minute series, lateness, reach, blacklist.

Input is the parsed click table of :func:`clickstream.sources.ads.parse_ad_messages`
(redelivered copies included). ``dt`` is the UTC event date, so late
arrivals count on the day they happened.

The blacklist analyses follow the streaming job's rules on fixed micro-batches
(``batch_id`` = broker time in whole seconds, floored to ``batch_seconds``): a
user is banned by the first batch after which one of its (dt, adid) totals
reaches the threshold; that batch still counts in full, later clicks of the user
do not. Because nothing of a user is dropped before the ban, the banning batch
follows from unfiltered running totals, and every result here is a plain batch
plan with the same answer as the streaming job (see
:mod:`clickstream.streaming.blacklist`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstream.functions import list_size, minute_of, utc_date
from clickstream.operators import lookup_with_default, top_k, upsert_add

BAN_THRESHOLD = 20
BLACKLIST_BATCH_SECONDS = 3
USER_AD_KEY = ["dt", "userid", "adid"]


def batch_of(ts: Column | str, seconds: int) -> Column:
    """Micro-batch number of a broker time: whole epoch seconds // ``seconds``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds).cast("bigint")


def _adid_order() -> list[Column]:
    # Ads rank by numeric value; the text breaks ties between equal numbers.
    return [F.col("adid").try_cast("decimal(38,0)").asc(), F.col("adid").asc()]


def top_ads_by_region(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per area over the whole topic."""
    counts = clicks.groupBy("area", "adid").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k(counts, k, [F.desc("clicks"), *_adid_order()], ["area"])
    return ranked.select("area", F.col("rank").cast("int").alias("rank"), "adid", "clicks")


def render_top_ads_lines(top: DataFrame) -> DataFrame:
    """One text line per area: ``area<TAB>(adid,clicks),(adid,clicks),...`` in rank order."""
    per_area = top.groupBy("area").agg(F.array_sort(F.collect_list(F.struct("rank", "adid", "clicks"))).alias("_r"))
    pairs = F.array_join(
        F.transform("_r", lambda s: F.concat(F.lit("("), s["adid"], F.lit(","), s["clicks"].cast("string"), F.lit(")"))),
        ",",
    )
    return per_area.select(F.concat_ws("\t", "area", pairs).alias("value"))


def top_ads_by_area_day(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per (event day, area)."""
    counts = clicks.groupBy("dt", "area", "adid").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_k(counts, k, [F.desc("clicks"), *_adid_order()], ["dt", "area"])
    return ranked.select("dt", "area", F.col("rank").cast("int").alias("rank"), "adid", "clicks")


def ad_clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Clicks per ad per event-time minute (UTC), late arrivals included."""
    return clicks.groupBy("adid", minute_of("event_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("clicks")
    )


def late_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Per event day: clicks, those that arrived on a later UTC day, and the
    largest arrival delay in whole seconds (truncated toward zero)."""
    delay_us = F.unix_micros("broker_ts") - F.unix_micros("event_time")
    return clicks.groupBy("dt").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(utc_date("broker_ts") > F.col("dt")).cast("bigint").alias("late"),
        F.max(delay_us).alias("_max_us"),
    ).select("dt", "clicks", "late", (F.col("_max_us").cast("decimal(38,0)") / 1_000_000).cast("bigint").alias("max_delay_s"))


def approx_distinct_users_by_ad_day(clicks: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct users per (day, ad) from mergeable HyperLogLog++ sketches."""
    return clicks.groupBy("dt", "adid").agg(
        F.approx_count_distinct("userid", relative_error).cast("bigint").alias("users")
    )


def with_batch(clicks: DataFrame, seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    return clicks.withColumn("batch_id", batch_of("broker_ts", seconds))


def user_ad_batch_deltas(clicks: DataFrame, seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    """Clicks per (batch, day, user, ad) within each batch only."""
    return with_batch(clicks, seconds).groupBy("batch_id", *USER_AD_KEY).agg(F.count(F.lit(1)).alias("n"))


def user_ad_daily_totals(clicks: DataFrame) -> DataFrame:
    """Unfiltered click totals per (day, user, ad)."""
    return clicks.groupBy(*USER_AD_KEY).agg(F.count(F.lit(1)).alias("n"))


def banned_users(clicks: DataFrame, threshold: int = BAN_THRESHOLD,
                 seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    """Users with some (day, ad) total at or over ``threshold``, and the first
    batch after which that happened.

    Running totals are taken over per-batch deltas, so the window holds one row
    per batch of a (day, user, ad) key, never the clicks themselves.
    """
    deltas = user_ad_batch_deltas(clicks, seconds)
    w = Window.partitionBy(*USER_AD_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    crossing = deltas.withColumn("_total", F.sum("n").over(w)).where(F.col("_total") >= threshold)
    return crossing.groupBy("userid").agg(F.min("batch_id").alias("banned_batch"))


def users_over_threshold(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users who are banned sooner or later: those with a (day, ad) total at or over ``threshold``."""
    return user_ad_daily_totals(clicks).where(F.col("n") >= threshold).select("userid").distinct()


def filter_banned_clicks(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """Valid clicks of users not on the blacklist; the join strategy (broadcast
    or shuffle) is left to the size check, since the list can grow."""
    return clicks.join(banned.select("userid"), "userid", "left_anti")


def publish_clean_clicks(clicks: DataFrame, banned: DataFrame) -> DataFrame:
    """The messages of users not blacklisted, as they came; ``clicks`` has their ``value``."""
    return filter_banned_clicks(clicks, banned).select("partition", "offset", "value")


def counted_clicks(clicks: DataFrame, banned: DataFrame, seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    """The clicks the streaming blacklist counts: all clicks of users never
    banned, and a banned user's clicks up to and including the banning batch."""
    ban = banned.select("userid", "banned_batch")
    return (
        with_batch(clicks, seconds)
        .join(ban, "userid", "left")
        .where(F.col("banned_batch").isNull() | (F.col("batch_id") <= F.col("banned_batch")))
    )


def ad_blacklist_totals(clicks: DataFrame, threshold: int = BAN_THRESHOLD,
                        seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    """Final stored (day, user, ad) totals of the streaming blacklist."""
    banned = banned_users(clicks, threshold, seconds)
    return counted_clicks(clicks, banned, seconds).groupBy(*USER_AD_KEY).agg(F.count(F.lit(1)).alias("n"))


def area_city_ad_daily_totals(clicks: DataFrame, threshold: int = BAN_THRESHOLD,
                              seconds: int = BLACKLIST_BATCH_SECONDS) -> DataFrame:
    """Daily clicks per (area, city, ad) counted after the blacklist filter."""
    banned = banned_users(clicks, threshold, seconds)
    return counted_clicks(clicks, banned, seconds).groupBy("dt", "area", "city", "adid").agg(
        F.count(F.lit(1)).alias("n")
    )


def ad_totals_after_purge(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """The blacklist's totals with every counter of a banned user deleted; what
    remains are never-banned users, whose totals were never filtered."""
    return user_ad_daily_totals(clicks).join(users_over_threshold(clicks, threshold), "userid", "left_anti").select(
        *USER_AD_KEY, "n"
    )


def ad_click_bursts(clicks: DataFrame, least: int = 20, pause_seconds: int = 60) -> DataFrame:
    """Runs of ``least`` or more clicks of a user, each less than ``pause_seconds`` after the one before.

    Runs are found hour by hour first. What goes on is one row for each run and ad. Runs lie
    at least a pause apart, so an hour has few, however many clicks a user makes. A
    run that goes on where the last one of an earlier hour ended then joins it.
    """
    pause, at = pause_seconds * 1_000_000, F.unix_micros("event_time")
    counted = clicks.groupBy("userid", "adid", at.alias("first")).agg(F.count(F.lit(1)).alias("clicks")).withColumn("last", F.col("first"))

    def joined(runs: DataFrame, *keys: str) -> DataFrame:
        """Give runs that are less than a pause apart the start of their first one."""
        ordered = Window.partitionBy(*keys).orderBy("first")
        ended = F.max("last").over(ordered.rangeBetween(Window.unboundedPreceding, -1))
        opened = runs.withColumn("_opens", F.when(ended.isNull() | (F.col("first") - ended >= pause), F.col("first")))
        start = F.max("_opens").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return opened.withColumn("first", start).groupBy(*keys, "adid", "first").agg(F.sum("clicks").alias("clicks"), F.max("last").alias("last"))

    hourly = joined(counted.withColumn("_hour", F.floor(F.col("first") / 3_600_000_000)), "userid", "_hour").drop("_hour")
    bursts = joined(hourly, "userid").groupBy("userid", "first").agg(
        F.max("last").alias("last"), F.sum("clicks").alias("clicks"), F.count("adid").alias("ads"))
    return bursts.where(F.col("clicks") >= least).select(
        "userid", F.timestamp_micros("first").alias("first_click"), F.timestamp_micros("last").alias("last_click"), "clicks", "ads")


def ad_billing_statement(clicks: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Per day and ad: messages ``delivered``, those ``repeated``, and the clicks ``banned`` and ``billable``.

    Messages with the same content are copies of one click. Clicks of users on the
    blacklist aren't billed; their copies count towards the threshold.
    """
    copies = clicks.groupBy("dt", "adid", "userid", "event_time", "area", "city").agg(F.count(F.lit(1)).alias("n"))
    by_user = copies.groupBy("dt", "adid", "userid").agg(F.sum("n").alias("delivered"), F.count(F.lit(1)).alias("clicks"))
    banned = by_user.where(F.col("delivered") >= threshold).select("userid", F.lit(True).alias("is_banned")).distinct()
    clean = F.col("is_banned").isNull()
    return by_user.join(banned, "userid", "left").groupBy("dt", "adid").agg(
        F.sum("delivered").alias("delivered"), (F.sum("delivered") - F.sum("clicks")).alias("repeated"),
        F.sum(F.when(clean, 0).otherwise(F.col("clicks"))).alias("banned"), F.sum(F.when(clean, F.col("clicks")).otherwise(0)).alias("billable"))


def ad_attribution(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """What each ad brings in: ``clicks``, and the ``payments`` and ``payers`` credited to it.

    A payment is credited to the ad that its user clicked last before, or at the same
    time; of several at one time, to the last in binary order. As payments come long after clicks,
    a user's history is cut into hours: only counts and each hour's last click meet across them.
    """
    hour = F.floor(F.unix_seconds("at") / 3600)
    paid = actions.where(list_size("pay_category_ids") > 0).select(F.col("user_id").cast("string").alias("userid"), F.col("action_time").alias("at"), F.lit(None).cast("string").alias("adid"))
    events = clicks.select("userid", F.col("event_time").alias("at"), "adid").union(paid).withColumn("hour", hour)
    so_far = Window.partitionBy("userid", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("userid").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("adid").isNotNull(), F.struct("at", "adid"))).over(so_far)
    counts = events.withColumn("last", last).groupBy("userid", "hour", F.col("last.adid").alias("adid")).agg(
        F.max("last").alias("last"), F.count_if(F.col("adid").isNull()).alias("payments"))
    credited = counts.withColumn("adid", F.coalesce("adid", F.max("last").over(before)["adid"])).where("adid IS NOT NULL AND payments > 0") \
        .groupBy("adid", "userid").agg(F.sum("payments").alias("payments")).groupBy("adid").agg(F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("payers"))
    return clicks.groupBy("adid").agg(F.count(F.lit(1)).alias("clicks")).join(credited, "adid", "left").na.fill(0, ["payments", "payers"])


def merge_counts(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored (day, user, ad) totals plus a batch of counts: add or insert."""
    return upsert_add(stored, delta, USER_AD_KEY)


def stored_total_lookup(delta: DataFrame, stored: DataFrame) -> DataFrame:
    """Each delta key with its stored total (0 when absent) and whether it exists."""
    return lookup_with_default(delta, stored, USER_AD_KEY)


def new_banned_users(stored: DataFrame, delta: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users whose merged totals reach ``threshold`` and who are not yet listed
    (the existing list being users whose stored totals already reached it)."""
    listed = stored.where(F.col("n") >= threshold).select("userid").distinct()
    candidates = merge_counts(stored, delta).where(F.col("n") >= threshold).select("userid").distinct()
    return candidates.join(listed, "userid", "left_anti")


# Equivalent SQL for DuckDB.

VALID_CLICKS_SQL = """
  SELECT partition, "offset", broker_ts, value,
         make_timestamp(CAST(string_split(value, ' ')[1] AS BIGINT) * 1000) AS event_time,
         CAST(make_timestamp(CAST(string_split(value, ' ')[1] AS BIGINT) * 1000) AS DATE) AS dt,
         string_split(value, ' ')[2] AS area, string_split(value, ' ')[3] AS city,
         string_split(value, ' ')[4] AS userid, string_split(value, ' ')[5] AS adid
  FROM ad_events
  WHERE value IS NOT NULL AND value <> ''
    AND len(string_split(value, ' ')) = 5
    AND NOT list_contains(string_split(value, ' '), '')
    AND regexp_full_match(string_split(value, ' ')[1], '-?[0-9]+')
    AND TRY_CAST(string_split(value, ' ')[1] AS BIGINT) IS NOT NULL
"""

PARSE_AD_MESSAGES_SQL = f"""
SELECT partition, "offset", event_time, dt, area, city, userid, adid FROM ({VALID_CLICKS_SQL})
"""

AD_MESSAGE_REJECTS_KEYS_SQL = f"""
SELECT partition, "offset", value FROM ad_events
WHERE (partition, "offset") NOT IN (SELECT (partition, "offset") FROM ({VALID_CLICKS_SQL}))
"""

_ADID_ORDER_SQL = "TRY_CAST(adid AS DECIMAL(38,0)), adid"

TOP_ADS_BY_REGION_SQL = f"""
SELECT area, rank::INT AS rank, adid, clicks FROM (
  SELECT area, adid, count(*)::BIGINT AS clicks,
         row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, {_ADID_ORDER_SQL}) AS rank
  FROM ({VALID_CLICKS_SQL}) GROUP BY area, adid
) WHERE rank <= 3
"""

AD_EVENTS_FROM_OFFSETS_SQL = 'SELECT partition, "offset", broker_ts, value FROM ad_events WHERE "offset" >= 11'

TOP_ADS_BY_AREA_DAY_SQL = f"""
SELECT dt, area, rank::INT AS rank, adid, clicks FROM (
  SELECT dt, area, adid, count(*)::BIGINT AS clicks,
         row_number() OVER (PARTITION BY dt, area ORDER BY count(*) DESC, {_ADID_ORDER_SQL}) AS rank
  FROM ({VALID_CLICKS_SQL}) GROUP BY dt, area, adid
) WHERE rank <= 3
"""

AD_CLICKS_PER_MINUTE_SQL = f"""
SELECT adid, date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS clicks
FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2
"""

LATE_AD_CLICKS_SQL = f"""
SELECT dt, count(*)::BIGINT AS clicks,
       count(*) FILTER (WHERE CAST(timezone('UTC', broker_ts) AS DATE) > dt)::BIGINT AS late,
       CAST(trunc(max(epoch_us(broker_ts) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM ({VALID_CLICKS_SQL}) GROUP BY dt
"""

_BATCH_DELTAS_SQL = f"""
  SELECT CAST(floor(floor(epoch_us(broker_ts) / 1000000) / 3) AS BIGINT) AS batch_id, dt, userid, adid,
         count(*)::BIGINT AS n
  FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3, 4
"""

USER_AD_BATCH_DELTAS_SQL = f"SELECT batch_id, dt, userid, adid, n FROM ({_BATCH_DELTAS_SQL})"

USER_AD_DAILY_TOTALS_SQL = f"""
SELECT dt, userid, adid, count(*)::BIGINT AS n FROM ({VALID_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

BANNED_USERS_SQL = f"""
SELECT userid, min(batch_id)::BIGINT AS banned_batch FROM (
  SELECT *, sum(n) OVER (PARTITION BY dt, userid, adid ORDER BY batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM ({_BATCH_DELTAS_SQL})
) WHERE total >= 20 GROUP BY userid
"""

FILTER_BANNED_CLICKS_SQL = f"""
SELECT partition, "offset", event_time, dt, area, city, userid, adid FROM ({VALID_CLICKS_SQL})
WHERE userid NOT IN (SELECT userid FROM ({BANNED_USERS_SQL}))
"""

PUBLISH_CLEAN_CLICKS_SQL = f"""
SELECT partition, "offset", value FROM ({VALID_CLICKS_SQL})
WHERE userid NOT IN (SELECT userid FROM ({BANNED_USERS_SQL}))
"""

_COUNTED_CLICKS_SQL = f"""
  SELECT c.* FROM (
    SELECT *, CAST(floor(floor(epoch_us(broker_ts) / 1000000) / 3) AS BIGINT) AS batch_id FROM ({VALID_CLICKS_SQL})
  ) c LEFT JOIN ({BANNED_USERS_SQL}) b ON c.userid = b.userid
  WHERE b.banned_batch IS NULL OR c.batch_id <= b.banned_batch
"""

AD_BLACKLIST_SQL = f"""
SELECT dt, userid, adid, count(*)::BIGINT AS n FROM ({_COUNTED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

AREA_CITY_AD_DAILY_TOTALS_SQL = f"""
SELECT dt, area, city, adid, count(*)::BIGINT AS n FROM ({_COUNTED_CLICKS_SQL}) GROUP BY 1, 2, 3, 4
"""

AD_TOTALS_AFTER_PURGE_SQL = f"""
SELECT dt, userid, adid, n FROM ({USER_AD_DAILY_TOTALS_SQL})
WHERE userid NOT IN (SELECT userid FROM ({BANNED_USERS_SQL}))
"""

AD_CLICK_BURSTS_SQL = f"""
SELECT userid, min(event_time) AS first_click, max(event_time) AS last_click, count(*)::BIGINT AS clicks, count(DISTINCT adid)::BIGINT AS ads
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY userid ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, (event_time - lag(event_time) OVER (PARTITION BY userid ORDER BY event_time) >= INTERVAL 60 SECOND)::INT AS opens FROM ({VALID_CLICKS_SQL}))
) GROUP BY userid, coalesce(run, 0) HAVING count(*) >= 20
"""

PUNCTUAL_CLICKS_PER_MINUTE_SQL = f"""
SELECT adid, date_trunc('minute', event_time) AS minute, count(*)::BIGINT AS clicks
FROM ({VALID_CLICKS_SQL}) WHERE timezone('UTC', broker_ts) - event_time <= INTERVAL 48 HOUR GROUP BY 1, 2
"""

AD_BILLING_STATEMENT_SQL = f"""
WITH clicks AS (SELECT * FROM ({VALID_CLICKS_SQL})),
banned AS (SELECT DISTINCT userid FROM (SELECT userid FROM clicks GROUP BY dt, userid, adid HAVING count(*) >= 20)),
single AS (SELECT DISTINCT event_time, area, city, userid, adid, dt FROM clicks)
SELECT d.dt, d.adid, d.delivered, d.delivered - s.n AS repeated, s.banned, s.n - s.banned AS billable
FROM (SELECT dt, adid, count(*)::BIGINT AS delivered FROM clicks GROUP BY 1, 2) d
JOIN (SELECT dt, adid, count(*)::BIGINT AS n, (count(*) FILTER (userid IN (FROM banned)))::BIGINT AS banned FROM single GROUP BY 1, 2) s
  ON s.dt = d.dt AND s.adid = d.adid
"""

AD_ATTRIBUTION_SQL = f"""
WITH clicks AS (SELECT userid, event_time, adid FROM ({VALID_CLICKS_SQL})),
latest AS (SELECT userid, event_time, max(adid) AS adid FROM clicks GROUP BY 1, 2),
paid AS (
  SELECT user_id::VARCHAR AS userid, timezone('UTC', action_time) AS at FROM visit_actions
  WHERE pay_category_ids IS NOT NULL AND trim(pay_category_ids) <> 'null' AND regexp_matches(pay_category_ids, '[^,\\s]')
), credited AS (
  SELECT l.adid, count(*)::BIGINT AS payments, count(DISTINCT p.userid)::BIGINT AS payers
  FROM paid p ASOF JOIN latest l ON p.userid = l.userid AND p.at >= l.event_time GROUP BY 1
)
SELECT c.adid, c.clicks, coalesce(payments, 0) AS payments, coalesce(payers, 0) AS payers
FROM (SELECT adid, count(*)::BIGINT AS clicks FROM clicks GROUP BY 1) c LEFT JOIN credited r ON r.adid = c.adid
"""
