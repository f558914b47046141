"""Operations-log analyses: subscriber traffic, user profiles, missing blocks.

Each reads raw lines, keeps the readable ones (the rest go to a rejects
DataFrame with a reason) and aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators import top_k
from clickstream.sources.logs import parse_missing_block_lines, parse_profile_lines, parse_traffic_lines

QUANTILES = [0.5, 0.9, 0.99]
RECOVERY_RETRIES = 20


def traffic_totals(lines: DataFrame) -> DataFrame:
    """Up, down and total bytes per subscriber, summed as 64-bit integers."""
    return parse_traffic_lines(lines).groupBy("subscriber").agg(
        F.sum("up").cast("bigint").alias("up"), F.sum("down").cast("bigint").alias("down")
    ).withColumn("total", F.col("up") + F.col("down"))


def subscriber_traffic_sum_count(lines: DataFrame) -> DataFrame:
    """Total bytes, record count and mean bytes per record for each subscriber."""
    per = parse_traffic_lines(lines).groupBy("subscriber").agg(
        F.sum(F.col("up") + F.col("down")).cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("records"),
    )
    return per.withColumn("mean", F.col("total").cast("double") / F.col("records"))


def top_subscribers_by_traffic(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the most total traffic."""
    ranked = top_k(traffic_totals(lines), k, [F.desc("total"), F.asc("subscriber")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "subscriber", "up", "down", "total")


def approx_traffic_quantiles(lines: DataFrame, quantiles: list[float] = QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of per-subscriber total traffic (Greenwald-Khanna
    sketches merged across tasks; rank error at most N / ``accuracy``)."""
    totals = traffic_totals(lines)
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketch = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_v"))
    return sketch.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")))).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value")
    )


def typed_profiles(lines: DataFrame) -> DataFrame:
    """Readable profile lines as (username, age) records."""
    return parse_profile_lines(lines)


def mean_age(lines: DataFrame) -> DataFrame:
    """Mean of the known ages and the number of profiles with an age."""
    return parse_profile_lines(lines).agg(
        F.avg("age").cast("double").alias("mean_age"), F.count("age").cast("bigint").alias("users")
    )


def recovery_commands(lines: DataFrame, retries: int = RECOVERY_RETRIES) -> DataFrame:
    """A lease-recovery command for every report line about missing blocks."""
    qualifying = lines.where(F.col("line").contains(": MISSING "))
    path = F.substring_index("line", ":", 1)
    return qualifying.select(
        path.alias("path"),
        F.concat(F.lit("hdfs debug recoverLease -path "), path, F.lit(f" -retries {retries}")).alias("command"),
    )


def missing_blocks_by_dir(lines: DataFrame) -> DataFrame:
    """Missing files, blocks and bytes per top-level directory (first two path
    components), over distinct report lines."""
    parsed = parse_missing_block_lines(lines).distinct()
    top_dir = F.regexp_extract("path", r"^(/?[^/]*(/[^/]*)?)", 1)
    per_path = parsed.groupBy(top_dir.alias("dir"), "path").agg(
        F.sum("blocks").alias("blocks"), F.sum("bytes").alias("bytes")
    )
    return per_path.groupBy("dir").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("blocks").cast("bigint").alias("blocks"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


# Equivalent SQL for DuckDB.

_TRAFFIC_FIELDS_SQL = """
  SELECT line, CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS f
  FROM traffic_lines
"""

_VALID_TRAFFIC_SQL = f"""
  SELECT f[2] AS subscriber, CAST(f[len(f) - 2] AS BIGINT) AS up, CAST(f[len(f) - 1] AS BIGINT) AS down
  FROM ({_TRAFFIC_FIELDS_SQL})
  WHERE len(f) >= 5 AND regexp_full_match(f[len(f) - 2], '[0-9]+') AND regexp_full_match(f[len(f) - 1], '[0-9]+')
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT subscriber, sum(up)::BIGINT AS up, sum(down)::BIGINT AS down, (sum(up) + sum(down))::BIGINT AS total
FROM ({_VALID_TRAFFIC_SQL}) GROUP BY subscriber
"""

SUBSCRIBER_TRAFFIC_SUM_COUNT_SQL = f"""
SELECT subscriber, sum(up + down)::BIGINT AS total, count(*)::BIGINT AS records,
       sum(up + down)::DOUBLE / count(*) AS mean
FROM ({_VALID_TRAFFIC_SQL}) GROUP BY subscriber
"""

TOP_SUBSCRIBERS_BY_TRAFFIC_SQL = f"""
SELECT rank::INT AS rank, subscriber, up, down, total FROM (
  SELECT *, row_number() OVER (ORDER BY total DESC, subscriber) AS rank FROM ({TRAFFIC_TOTALS_SQL})
) WHERE rank <= 10
"""

RECOVERY_COMMANDS_SQL = """
SELECT split_part(line, ':', 1) AS path,
       'hdfs debug recoverLease -path ' || split_part(line, ':', 1) || ' -retries 20' AS command
FROM fsck_lines WHERE contains(line, ': MISSING ')
"""

MISSING_BLOCKS_BY_DIR_SQL = """
WITH d AS (
  SELECT DISTINCT line,
    regexp_extract(line, '^(.*): MISSING ([0-9]+) blocks of total size ([0-9]+) B\\.$', 1) AS path,
    CAST(regexp_extract(line, '^(.*): MISSING ([0-9]+) blocks of total size ([0-9]+) B\\.$', 2) AS BIGINT) AS blocks,
    CAST(regexp_extract(line, '^(.*): MISSING ([0-9]+) blocks of total size ([0-9]+) B\\.$', 3) AS BIGINT) AS bytes
  FROM fsck_lines WHERE regexp_matches(line, '^(.*): MISSING ([0-9]+) blocks of total size ([0-9]+) B\\.$')
)
SELECT regexp_extract(path, '^(/?[^/]*(/[^/]*)?)', 1) AS dir, count(DISTINCT path)::BIGINT AS files,
       sum(blocks)::BIGINT AS blocks, sum(bytes)::BIGINT AS bytes
FROM d GROUP BY 1
"""

_TYPED_PROFILES_SQL_BODY = """
  SELECT CASE WHEN json_type(line, '$.username') = 'VARCHAR' THEN json_extract_string(line, '$.username') END AS username,
         CASE WHEN json_type(line, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(line, '$.age') AS BIGINT)
              WHEN json_type(line, '$.age') = 'DOUBLE'
                   AND CAST(json_extract(line, '$.age') AS DOUBLE) = floor(CAST(json_extract(line, '$.age') AS DOUBLE))
              THEN CAST(CAST(json_extract(line, '$.age') AS DOUBLE) AS BIGINT) END AS age
  FROM profile_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'
"""

TYPED_PROFILES_SQL = f"SELECT username, age FROM ({_TYPED_PROFILES_SQL_BODY})"

MEAN_AGE_SQL = f"SELECT avg(age)::DOUBLE AS mean_age, count(age)::BIGINT AS users FROM ({_TYPED_PROFILES_SQL_BODY})"
