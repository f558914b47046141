"""Drop lines that recur across documents, with levelled runs of line hashes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.storage import shared_path, stored

BLANKS = " \t\n\x0b\x0c\r"
HASH = ["h1", "h2"]
RUN_SCHEMA = "h1 long, h2 long, n_docs long, last_doc long"


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with ASCII capitals in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, pos, h1, h2`` for each line; lines with shorter keys have no hash."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("pos", "line"))
    lines = lines.select("doc_id", "pos", F.when(F.length("line") >= min_chars, line_key(F.col("line"))).alias("key"))
    long_enough = F.length("key") >= min_chars
    return lines.select("doc_id", "pos", F.when(long_enough, F.xxhash64("key")).alias("h1"),
                        F.when(long_enough, F.xxhash64(F.lit(1), "key")).alias("h2"))


class LineRuns:
    """Sorted runs of line hashes in levels.

    Each batch adds one run to level 0. When ``fanout`` runs have gathered on a
    level, they are merged into one run of the next, so the number of runs
    grows with the logarithm of the number of batches. A run holds a hash once,
    with the number of documents that have the line and the largest of their
    ids. A document belongs to one batch.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[str]] = [[]]

    def rows(self, paths: list[str] | None = None) -> DataFrame:
        """Every hash of the runs, summed up over them."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        if not paths:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        runs = self.spark.read.schema(RUN_SCHEMA).parquet(*paths)
        return runs if len(paths) == 1 else runs.groupBy(*HASH).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        path = shared_path(self.spark, f"line-run-{level}")
        run.repartitionByRange(*HASH).sortWithinPartitions(*HASH).write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self.rows(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of hashed lines as a run of its own."""
        # A document may repeat a line: count it once.
        once = lines.where("h1 IS NOT NULL").groupBy(*HASH, "doc_id").agg(F.lit(1).alias("one"))
        self._write(once.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The lines of a new batch that no earlier batch has, by a merge anti join."""
        return without(lines, self.rows())


def without(lines: DataFrame, run: DataFrame, *also: Column) -> DataFrame:
    """Hashed lines that ``run`` doesn't hold (or for which ``also`` is false)."""
    a, b = lines.where("h1 IS NOT NULL").alias("a"), run.alias("b").hint("merge")
    on = (F.col("a.h1") == F.col("b.h1")) & (F.col("a.h2") == F.col("b.h2"))
    for condition in also:
        on &= condition
    return a.join(b, on, "left_anti").unionByName(lines.where("h1 IS NULL"))


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop the lines that many documents share, but for the last document with each.

    Lines count as equal if they differ in blanks at their ends and the case of
    ASCII letters only. A line of at least ``min_chars`` characters (after
    trimming) found in at least ``min_docs`` documents stays only in the
    document with the largest ``doc_id``.

    Takes ``doc_id, text``; other columns don't matter. Returns
    ``doc_id, n_lines, n_dropped, text``, one row per row. A null or empty text
    has one empty line, which stays. Rows that repeat a document are one
    document, and each gets the same result. No documents give no rows.
    """
    lines = stored(hashed_lines(docs, min_chars), "lines")
    runs = LineRuns(docs.sparkSession, fanout=batches)
    for batch in range(batches):
        runs.add(lines.where(F.pmod("doc_id", F.lit(batches)) == batch))
    common = runs.rows().where(F.col("n_docs") >= min_docs)
    kept = without(lines, common, F.col("a.doc_id") < F.col("b.last_doc"))
    places = kept.groupBy("doc_id").agg(F.array_sort(F.collect_set("pos")).alias("places"))
    whole = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    joined = whole.join(places, "doc_id", "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>")))
    return joined.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("places")).cast("long").alias("n_dropped"),
        F.array_join(F.transform("places", lambda i: F.get("lines", i)), "\n").alias("text"))
