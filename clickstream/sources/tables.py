"""Table and text-file readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Fixed schemas of the two dimension tables when they arrive as tab-separated text.
CITY_SCHEMA = StructType([
    StructField("city_id", LongType()),
    StructField("city_name", StringType()),
    StructField("area", StringType()),
])
PRODUCT_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("seller_type", StringType()),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table registered in the session catalog (Hive metastore or not)."""
    return spark.table(f"{database}.{name}")


def read_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a tab-separated dimension file with a fixed schema and no header."""
    return spark.read.csv(path, schema=schema, sep="\t", header=False, quote="", escape="")


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON lines, inferring the schema only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as ``source_file, line_no, line`` rows.

    ``line_no`` is the 1-based position of the line in its file. A large file is
    split across tasks. Lines are counted for each split first; a line's number is
    its place in its split after the lines of all earlier ones. No file is
    sorted or moved as a whole.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths))
    tagged = raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_place"),
        F.col("value").alias("line"),
    )
    # Places rise by one within a split, as one task reads it from start to end.
    splits = tagged.groupBy("source_file", "_split").agg(F.count(F.lit(1)).alias("_lines"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("source_file", "_split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_start"))
    return tagged.join(starts, ["source_file", "_split"]).select("source_file", (F.col("_start") + F.col("_place")).alias("line_no"), "line")
