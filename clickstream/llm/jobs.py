"""One function per corpus query: ``fn(spark, table_dir) -> DataFrame``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.llm.centroids import cluster_vectors
from clickstream.llm.decontamination import find_contamination
from clickstream.llm.fingerprints import compare_with_next
from clickstream.llm.line_dedup import drop_common_lines
from clickstream.llm.main_text import extract_main_text
from clickstream.llm.mixing import mix_sources
from clickstream.llm.ngram_join import similar_documents
from clickstream.llm.paragraph_dedup import repeated_paragraphs
from clickstream.llm.pii import KINDS, find_personal_data
from clickstream.llm.quality import fit_quality_model, held_out, score_quality
from clickstream.llm.storage import shared_path, stored
from clickstream.llm.token_alignment import align_tokenizers
from clickstream.llm.token_counts import TokenTotals, changes, count_tokens
from clickstream.llm.token_files import read_token_files, token_checksums, write_token_files
from clickstream.llm.tokens import default_tokenizer_path
from clickstream.sources.tables import read_table

#: Documents that score this much are good.
GOOD = 0.7


def common_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    found = drop_common_lines(read_table(spark, base, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document enter the mix of sources."""
    return mix_sources(read_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def token_file_checksums(spark: SparkSession, base: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place and checksum."""
    folder = shared_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder, tokenizer_path or default_tokenizer_path())
    return token_checksums(read_token_files(spark, folder))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score every document by a model learned from the labelled ones that aren't held out."""
    docs = read_table(spark, base, "documents")
    model = fit_quality_model(docs, read_table(spark, base, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are connected by near-equal sets of five-word shingles."""
    return similar_documents(read_table(spark, base, "documents"))


def token_totals(spark: SparkSession, base: str, tokenizer_path: str | None = None, batches: int = 4) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, gathered from batches of documents."""
    path = tokenizer_path or default_tokenizer_path()
    counts = stored(count_tokens(read_table(spark, base, "documents"), path, os.path.basename(path)), "token-counts")
    totals = TokenTotals(spark, shared_path(spark, "token-totals"))
    for batch in range(batches):
        totals.commit(str(batch), changes(counts.where(F.pmod("doc_id", F.lit(batches)) == batch)))
    return totals.totals()


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span.kind == kind


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(read_table(spark, base, "documents"))
    plain = F.filter("found", lambda s: s.plain)

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id", *[F.size(F.filter(plain, _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def fingerprint_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited copy and to the next document."""
    return compare_with_next(read_table(spark, base, "documents"))


def recurring_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    """Lines and passages inside lines that recur across documents, and which of them to remove."""
    return repeated_paragraphs(read_table(spark, base, "documents"), inside=True)


def token_links(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how common its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, base, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding, its distance from the centroid, and how tight the clusters are."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(read_table(spark, base, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
