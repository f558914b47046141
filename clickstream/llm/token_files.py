"""Token ids of a corpus as Parquet files, in document order, for selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from clickstream.llm.hashing import row_chunks, string_buffers
from clickstream.llm.tokens import id_lists

#: Ids are repeated values below 2^16: a dictionary packs each into 16 bits.
#: The rising numbers beside them are written as differences. Pages are small
#: and row groups are not, so that the page index finds a few documents in a
#: large group.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}
PLACES = [StructField("shard", IntegerType()), StructField("shard_start", LongType()),
          StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType()))]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = 2,
                      metadata: Sequence[str] = ("source", "lang"), options: dict[str, str] = FILE_OPTIONS) -> None:
    """Encode every whole text and write the ids in ascending ``doc_id`` order.

    Takes ``doc_id, text`` and the ``metadata`` columns; others are left out.
    A file (shard) holds a range of ids. Its rows are ``doc_id``, the metadata,
    ``shard``, ``shard_start`` (ids before it in the shard), ``n_tokens`` and
    ``tokens``. ``end_id`` follows each document. A null or empty text has no
    ids but that one. Repeated rows are written as often as they occur.
    """
    kept = docs.select("doc_id", *metadata, F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType([f for f in kept.schema if f.name != "text"] + PLACES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last in row_chunks(string_buffers(batch.column("text"))[0], 4 << 20):
                part = batch.slice(first, last - first)
                tokens = id_lists(part.column("text"), tokenizer_path, end_id)
                bounds = tokens.offsets.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("doc_id", *metadata)] + [
                        pa.array([shard] * len(part), pa.int32()), pa.array(before + bounds[:-1].astype("int64")),
                        pa.array((bounds[1:] - bounds[:-1]).astype("int64")), tokens],
                    names=schema.names)
                before += int(bounds[-1])

    kept.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, schema) \
        .write.options(**options).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files' rows, with ``start``: the ids of all documents before each.

    Columns that aren't selected afterwards aren't read.
    """
    rows = spark.read.parquet(folder)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shards_before"))
    # One row for each file that a task wrote.
    return rows.join(F.broadcast(shards), "shard").select(
        *[c for c in rows.columns if c not in ("shard", "shard_start")],
        (F.col("shards_before") + F.col("shard_start")).alias("start"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of rows read from token files.

    The checksum is the CRC-32 of the ids as little-endian 32-bit integers.
    Length and checksum are taken from the list itself.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column("tokens")
            ids, bounds = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B"), tokens.offsets.to_numpy()
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array((bounds[1:] - bounds[:-1]).astype("int64")),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "tokens").mapInArrow(
        check, "doc_id long, start long, n_tokens long, ids_crc32 long")
