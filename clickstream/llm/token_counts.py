"""Token totals that are kept up to date by signed changes."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.hashing import row_chunks, string_buffers
from clickstream.llm.tokens import id_lists

KEYS = ["source", "lang", "tokenizer"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_path: str, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` for every whole text.

    ``tokenizer`` names the version that the counts belong to. A null text has
    no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text"), [np.zeros(0, np.int64)]
            for first, last in row_chunks(string_buffers(texts)[0], 4 << 20):
                found.append(np.diff(id_lists(texts.slice(first, last - first), tokenizer_path).offsets.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.concatenate(found).astype(np.int64))], names=["doc_id", "source", "lang", "n_tokens"])

    counted = docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        count, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Counts that come with sign 1 and counts that go with sign -1.

    A revised document is in both: its old count goes, its new one comes.
    """
    signed = [df.withColumn("sign", F.lit(sign)) for df, sign in ((inserted, 1), (deleted, -1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenTotals:
    """Documents and tokens by source, language and tokenizer version.

    Each batch adds the sums of its changes to ``folder``. A batch that is
    committed again, after a failure or by mistake, counts once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, changed: DataFrame) -> None:
        sums = changed.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
        sums.select("*", F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt")).write.mode("append").parquet(self.folder)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_docs, n_tokens``, without combinations that have no documents left."""
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(self.folder)
        counted = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return deltas.join(counted, ["batch", "attempt"]).groupBy(*KEYS).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0 OR n_tokens != 0")
