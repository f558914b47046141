"""Routes through the site that many sessions follow."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.operators import ordered_successors
from clickstream.session import stored

#: Longer sessions are cut into pieces of so many views.
PIECE = 512


def _pieces(actions: DataFrame, size: int) -> DataFrame:
    """``session_id, piece, pages, whole``: the pages of each session in order, cut after every ``size`` views.

    A piece also has the pages of the next one, so that a path of up to ``size`` views is
    whole in the piece where it starts.
    """
    hour = F.floor(F.unix_seconds("action_time") / 3600)
    views = ordered_successors(actions.select("session_id", "action_time", "page_id"), "session_id", ["action_time", "page_id"], "page_id", hour)
    own = F.floor((F.col("position") - 1) / size)
    placed = views.select("session_id", "position", F.col("page_id").cast("string").alias("page"), F.explode(F.sequence(F.greatest(own - 1, F.lit(0)), own)).alias("piece"))
    cut = placed.groupBy("session_id", "piece").agg(F.array_sort(F.collect_list(F.struct("position", "page"))).alias("views"))
    return cut.select("session_id", "piece", F.col("views.page").alias("pages"), ((F.col("piece") == 0) & (F.size("views") <= size)).alias("whole"))


def _followed(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """``session_id, path``: the different paths of ``length`` views in each piece. The id is NULL if the piece is the whole session."""
    starts = F.sequence(F.lit(1), F.least(F.lit(size), F.size("pages") - length + 1))
    paths = F.transform(starts, lambda i: F.array_join(F.slice("pages", i, F.lit(length)), ",", ""))
    return pieces.where(F.size("pages") >= length).select(F.when(~F.col("whole"), F.col("session_id")).alias("session_id"), F.explode(F.array_distinct(paths)).alias("path"))


def frequent_page_paths(actions: DataFrame, share: float = 0.01, shortest: int = 3, fewest: int = 2, size: int = PIECE) -> DataFrame:
    """``path, views, sessions, share`` of all page sequences that enough sessions follow.

    A path is at least ``shortest`` views that directly follow one another. It is
    listed if ``fewest`` sessions, and the ``share`` of all, follow it.

    Paths grow by one page at a time. A path can only be frequent if what is left of it without
    its last page is, and without its first. The log is shuffled once, to put the pages of a session into one row, or
    several if it has more than ``size`` views. Each step then reads these rows and counts the
    paths in them where they are; only the counts, and the paths of cut sessions, are shuffled.
    """
    pieces = stored(_pieces(actions, size), "session-pages")
    total = pieces.where("piece = 0").count()
    least = max(fewest, share * total)
    found, before, length = [], None, 1
    while True:
        if length > size:
            size *= 2
            pieces = stored(_pieces(actions, size), "session-pages")
        paths = _followed(pieces, length, size)
        if before is None:
            paths = paths.where("path <> ''")  # a missing page is part of no path
        else:
            for part in (length - 1, 1 - length):
                paths = paths.join(before.select(F.col("path").alias("part")), F.substring_index("path", ",", part) == F.col("part"), "left_semi")
        by_session = paths.groupBy("path", "session_id").agg(F.count(F.lit(1)).alias("n"))
        counts = by_session.groupBy("path").agg(F.sum(F.when(F.col("session_id").isNull(), F.col("n")).otherwise(1)).alias("sessions"))
        before = stored(counts.where(F.col("sessions") >= least), "frequent-paths")
        if length >= shortest:
            found.append(before.select(F.replace("path", F.lit(","), F.lit("-")).alias("path"), F.lit(length).alias("views"), "sessions"))
        if before.isEmpty():
            break
        length += 1
    if not found:
        found = [before.select("path", F.lit(length).alias("views"), "sessions")]  # no rows
    return functools.reduce(DataFrame.union, found).select("path", "views", "sessions", (F.col("sessions") / F.lit(total)).alias("share"))


# Equivalent SQL for DuckDB; no path there is longer than 12 views.
FREQUENT_PAGE_PATHS_SQL = """
WITH views AS (
  SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS place FROM visit_actions
), sessions AS (SELECT session_id, list(page_id ORDER BY place) AS pages FROM views GROUP BY 1),
paths AS (
  SELECT DISTINCT session_id, n, array_to_string(pages[i:i + n - 1], '-') AS path
  FROM (SELECT session_id, pages, unnest(range(1, len(pages) - 1)) AS i FROM sessions WHERE len(pages) > 2), range(3, 13) AS lengths(n)
  WHERE i + n - 1 <= len(pages)
)
SELECT path, n::INT AS views, count(*)::BIGINT AS sessions, count(*) / (SELECT count(*) FROM sessions)::DOUBLE AS share
FROM paths GROUP BY path, n HAVING count(*) >= 2 AND count(*) >= 0.01 * (SELECT count(*) FROM sessions)
"""
