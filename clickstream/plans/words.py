"""Word counts over the text topic and weighted phrase words.

Tokens come from splitting at every single space the way
``java.lang.String.split(" ")`` does: leading and inner empty tokens stay,
trailing ones are dropped, ``""`` is one empty token and a value of only spaces
gives none. Tabs and other spaces stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.functions import split_keep_inner
from clickstream.operators import sorted_values_by_key, top_k

WORD_BATCH_SECONDS = 5


def tokens(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``)."""
    return messages.select(*keep, F.explode(split_keep_inner(F.col(value), " ")).alias("word"))


def word_count(messages: DataFrame) -> DataFrame:
    """Occurrences of each distinct token over all messages."""
    return tokens(messages).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_count(messages: DataFrame, seconds: int = WORD_BATCH_SECONDS) -> DataFrame:
    """Per micro-batch token counts, batches being broker time // ``seconds``."""
    batched = messages.withColumn("batch_id", F.floor(F.unix_seconds("broker_ts") / seconds).cast("bigint"))
    return tokens(batched, keep=("batch_id",)).groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in binary order."""
    ranked = top_k(word_count(messages), k, [F.desc("n"), F.asc("word")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "n")


def weighted_words(phrases: DataFrame) -> DataFrame:
    """Each token carries its phrase's weight; per token, all weights in
    ascending order and their sum. Weights are pre-counted per (token, weight),
    so a frequent token never ships one row per occurrence."""
    rows = phrases.where(F.col("phrase").isNotNull() & F.col("weight").isNotNull())
    carried = tokens(rows, value="phrase", keep=("weight",))
    lists = sorted_values_by_key(carried, ["word"], "weight", "weights")
    sums = carried.groupBy("word").agg(F.sum("weight").cast("bigint").alias("total"))
    return lists.join(sums, "word").select("word", "weights", "total")


# Equivalent SQL for DuckDB.

_TOKENS_SQL = """
  SELECT {keep} unnest(CASE WHEN {v} = '' THEN ['']
                     WHEN rtrim({v}, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim({v}, ' '), ' ') END) AS word
  FROM {table} WHERE {v} IS NOT NULL
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL.format(keep='', v='value', table='text_messages')}) GROUP BY word
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT batch_id, word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL.format(
    keep="CAST(floor(floor(epoch_us(broker_ts) / 1000000) / 5) AS BIGINT) AS batch_id,",
    v='value', table='text_messages')}) GROUP BY 1, 2
"""

TOP_WORDS_SQL = f"""
SELECT rank::INT AS rank, word, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, word) AS rank FROM ({WORD_COUNT_SQL})
) WHERE rank <= 20
"""

WEIGHTED_WORDS_SQL = f"""
SELECT word, list(weight ORDER BY weight) AS weights, sum(weight)::BIGINT AS total
FROM ({_TOKENS_SQL.format(keep='weight,', v='phrase', table='(SELECT * FROM phrase_counts WHERE weight IS NOT NULL)')})
GROUP BY word
"""
