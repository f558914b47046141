"""The action log as a named warehouse table, loaded file by file.

The table is partitioned by day, and within a day by the file that a row came
from. A file's rows can so be replaced without touching those of other files,
also where two files hold rows of one day. Lines that don't parse go to a table of
their own, named like the first with ``_rejects`` after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.sources.actions import PARSED_ACTION_SCHEMA, annotate_action_lines


@contextmanager
def _replacing_written_partitions_only(spark: SparkSession) -> Iterator[None]:
    """Inserts into a table take this from the session, not from the writer."""
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _replace_files(rows: DataFrame, table: str, location: str, files: list[str], keys: list[str]) -> None:
    """Put ``rows`` in place of all that ``table`` holds of ``files``; creates the table if there is none."""
    spark = rows.sparkSession
    rows = rows.select(*[c for c in rows.columns if c not in keys], *keys)
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.partitionBy(*keys).option("path", location).saveAsTable(table)
    held = spark.table(table).where(F.col("source_file").isin(files)).select(*keys).distinct()
    # Partitions are replaced by what is written to them. One that gets no rows any more is replaced by none.
    left = [{k: str(r[k]) for k in keys} for r in held.join(rows.select(*keys).distinct(), keys, "left_anti").collect()]
    with _replacing_written_partitions_only(spark):
        rows.hint("rebalance", *keys).write.insertInto(table, overwrite=True)
    nothing = rows.drop(*keys).limit(0)
    for partition in left:
        values = ", ".join(f"{k} = {{{k}}}" for k in keys)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({values}) SELECT * FROM {{nothing}}", nothing=nothing, **partition)


def load_action_log(lines: DataFrame, table: str, location: str) -> DataFrame:
    """Load raw ``source_file, line_no, line`` rows into ``table`` and report on each file.

    ``lines`` holds whole files. What the table already has of them is replaced, so
    loading them again changes nothing. ``location`` is the folder of both tables, used when they
    are created. Returns ``source_file, lines, loaded, rejected``, counted in the tables.
    """
    spark = lines.sparkSession
    files = [r.source_file for r in lines.select("source_file").distinct().collect()]
    annotated = annotate_action_lines(lines)
    _replace_files(annotated.where("reason IS NULL").select(*PARSED_ACTION_SCHEMA.fieldNames()), table, f"{location}/rows", files, ["action_date", "source_file"])
    _replace_files(annotated.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason"), f"{table}_rejects", f"{location}/rejects", files, ["source_file"])
    return load_report(spark, lines, table)


def load_report(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """How many lines each file has, and how many of them the two tables hold."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("source_file").cast("string").alias("source_file")).agg(F.count(F.lit(1)).alias(name))

    report = counted(lines, "lines").join(counted(spark.table(table), "loaded"), "source_file", "left") \
        .join(counted(spark.table(f"{table}_rejects"), "rejected"), "source_file", "left")
    return report.na.fill(0, ["loaded", "rejected"])
