"""Readers and writers of text files, dimension files, catalog tables and topics. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from clickstream.operators import top_k_array
from clickstream.sources.kafka import as_kafka_records
from clickstream.sources.tables import CITY_SCHEMA, read_catalog_table, read_dimension, read_text_lines


@pytest.mark.parametrize("split_bytes", [64, 1 << 20])
def test_line_numbers_of_split_files(spark, tmp_path, split_bytes):
    """The small split size cuts each file over many tasks."""
    files = {f"f{n}.log": [f"{n}:{i}" * (i % 5) for i in range(200 * n)] for n in range(4)}
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        splits = spark.read.text(str(tmp_path)).select("_metadata.file_path", "_metadata.file_block_start").distinct().count()
        got = sorted((r.source_file.rsplit("/", 1)[1], r.line_no, r.line) for r in read_text_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 50 if split_bytes == 64 else splits == 3
    assert got == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1))


def test_dimension_file_and_catalog_table(spark, tmp_path):
    (tmp_path / "city.txt").write_text('1\tAlba "X"\tNorth\n2\tBrin\t\n')
    cities = read_dimension(spark, str(tmp_path / "city.txt"), CITY_SCHEMA)
    rows = [tuple(r) for r in cities.collect()]
    assert rows == [(1, 'Alba "X"', "North"), (2, "Brin", None)]
    name = f"cities_{abs(hash(str(tmp_path)))}"
    cities.write.option("path", str(tmp_path / "table")).saveAsTable(name)
    assert sorted(tuple(r) for r in read_catalog_table(spark, "default", name).collect()) == rows


def test_records_for_a_topic_have_no_key(spark):
    clicks = spark.createDataFrame([(0, 7, "1 a b u x")], "partition int, offset bigint, value string")
    records = as_kafka_records(clicks)
    assert "key" not in records.columns and [r.value for r in records.select(F.col("value").cast("string")).collect()] == ["1 a b u x"]


def test_best_items_as_a_list(spark):
    counts = spark.createDataFrame([("n", "a", 1), ("n", "b", 3), ("n", "c", 3), ("s", "a", 2)], "area string, ad string, n int")
    got = {r.area: [tuple(t) for t in r.top] for r in top_k_array(counts, ["area"], 2, [F.desc("n"), "ad"], ["ad", "n"]).collect()}
    assert got == {"n": [("b", 3), ("c", 3)], "s": [("a", 2)]}
