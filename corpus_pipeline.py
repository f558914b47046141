"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage is ``stage(spark, docs, sf_dir) -> DataFrame``. Its result is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``docs``. Rows that repeat a ``doc_id`` are copies of one
document and share its fate. Texts may be null; they count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.decontamination import find_contamination
from clickstream.llm.jobs import GOOD
from clickstream.llm.mixing import mix_sources
from clickstream.llm.ngram_join import similar_documents
from clickstream.llm.quality import fit_quality_model, score_quality
from clickstream.llm.storage import shared_path, stored
from clickstream.llm.token_files import read_token_files, write_token_files
from clickstream.llm.tokens import default_tokenizer_path
from clickstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    It learns from the labels of the documents at hand. Without any, all stay.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    if not model.weights["score"].any():
        return docs
    return docs.join(score_quality(docs, model).where(F.col("score") < GOOD).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or twice."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(copies, "doc_id").withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the texts as token files and return their rows."""
    folder = shared_path(spark, "corpus-tokens")
    write_token_files(docs, folder, default_tokenizer_path())
    return read_token_files(spark, folder)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
