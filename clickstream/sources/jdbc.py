"""JDBC reads and writes of keyed counters and sets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` on the database and return its rows (pushed down whole)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               properties: Mapping[str, str] | None = None) -> None:
    """Append (or overwrite) rows in batches of ``batch_size`` per statement."""
    writer = (
        df.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).mode(mode)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
