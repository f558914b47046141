"""Find benchmark passages in training documents with a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstream.llm.hashing import ALPHANUMERIC, hashed_words, run_hashes, shingle_hashes
from clickstream.llm.storage import stored

WINDOW = 10
#: Terms are counted and looked up by the last bits of their hash. The tables
#: that every task gets have so many places, however large the benchmark is.
#: Terms that share a place only cost time.
PLACES = 1 << 20


def place_of(terms: np.ndarray) -> np.ndarray:
    return (terms & np.uint64(PLACES - 1)).astype(np.int64)


def _texts(table: DataFrame, key: str) -> DataFrame:
    return table.select(F.col(key), F.coalesce("text", F.lit("")).alias("text"))


def marked_places(places: DataFrame, size: int = PLACES) -> np.ndarray:
    """A table of the places that occur; at most ``size`` rows reach the driver."""
    marked = np.zeros(size, bool)
    marked[places.distinct().toArrow().column(0).to_numpy()] = True
    return marked


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id, phrase, terms``: each run of ``width`` words, or all words of a shorter item.

    ``phrase`` is a hash of the run, ``terms`` are hashes of its words.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_words(batch.column("text"), ALPHANUMERIC):
                phrases, ends = shingle_hashes(words, bounds, width)
                rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                start = bounds[rows] + np.arange(len(rows)) - ends[rows]
                stop = np.minimum(start + width, bounds[rows + 1])
                lists = [words[a:b].view(np.int64) for a, b in zip(start, stop)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(first + rows)), pa.array(phrases.view(np.int64)),
                     pa.array(lists, pa.list_(pa.int64()))], names=["item_id", "phrase", "terms"])

    item_type = benchmark.schema["item_id"].dataType.simpleString()
    return _texts(benchmark, "item_id").mapInArrow(cut, f"item_id {item_type}, phrase long, terms array<long>").distinct()


def term_counts(docs: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often the words of each wanted place occur in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for batch in batches:
            for _, words, _ in hashed_words(batch.column("text"), ALPHANUMERIC):
                places = place_of(words)
                np.add.at(total, places[wanted[places]], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["place", "n"])

    counted = _texts(docs, "doc_id").select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    rows, total = counted.toArrow(), np.zeros(PLACES, np.int64)
    total[rows.column("place").to_numpy()] = rows.column("n").to_numpy()
    return total


def rarest_terms(windows: DataFrame, counts: np.ndarray) -> DataFrame:
    """``phrase, length, term, offset, rank``: the two rarest words of each phrase, ranks 0 and 1.

    A phrase of one word has that word twice.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for phrase, terms in zip(batch.column("phrase").to_pylist(), batch.column("terms").to_pylist()):
                frequency = counts[place_of(np.array(terms, np.int64).view(np.uint64))]
                order = np.argsort(frequency, kind="stable")[[0, min(1, len(terms) - 1)]].tolist()
                rows += [(phrase, len(terms), terms[at], at, rank) for rank, at in enumerate(order)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()])],
                names=["phrase", "length", "term", "offset", "rank"])

    return windows.select("phrase", "terms").dropDuplicates(["phrase"]).mapInArrow(
        choose, "phrase long, length int, term long, offset int, rank int")


def positional_index(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Postings ``term, doc_id, positions`` of the words whose places are wanted."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds in hashed_words(batch.column("text"), ALPHANUMERIC):
                at = np.flatnonzero(wanted[place_of(words)])
                row = np.searchsorted(bounds, at, "right") - 1
                order = np.lexsort((at, words[at], row))
                at, row = at[order], row[order]
                new = np.ones(len(at), bool)
                new[1:] = (row[1:] != row[:-1]) | (words[at[1:]] != words[at[:-1]])
                heads = np.flatnonzero(new)
                positions = pa.ListArray.from_arrays(
                    pa.array(np.append(heads, len(at)).astype(np.int32)), pa.array((at - bounds[row]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words[at[heads]].view(np.int64)), batch.column("doc_id").take(pa.array(first + row[heads])), positions],
                    names=["term", "doc_id", "positions"])

    return stored(_texts(docs, "doc_id").mapInArrow(post, "term long, doc_id long, positions array<int>"), "postings")


def phrase_starts(index: DataFrame, rarest: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id, phrase, length, start, gap``: where a phrase's rarest words stand as they do in it.

    Each posting list is moved by its word's offset in the phrase, so that the
    lists of one occurrence meet at its start. With ``slack`` the second
    word may stand up to so many places off (``gap``, proximity matches).
    """
    at = index.join(rarest, "term").select(
        "doc_id", "phrase", "length", "rank", F.explode(F.transform("positions", lambda p: p - F.col("offset"))).alias("start"))
    if not slack:
        return at.where("start >= 0").groupBy("doc_id", "phrase", "length", "start").agg(F.bit_or(F.col("rank") + 1).alias("both")) \
            .where("both = 3").select("doc_id", "phrase", "length", "start", F.lit(0).alias("gap"))
    block = F.floor(F.col("start") / slack)
    first = at.where("rank = 0").select("doc_id", "phrase", "length", "start", F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    second = at.where("rank = 1").select("doc_id", "phrase", F.col("start").alias("other"), block.alias("block"))
    return first.join(second, ["doc_id", "phrase", "block"]).withColumn("gap", F.col("other") - F.col("start")) \
        .where(F.abs("gap") <= slack).select("doc_id", "phrase", "length", "start", "gap").distinct()


def _verified(docs: DataFrame, starts: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_words, n_hit, phrases``: candidates whose every word is the phrase's, and the words they cover."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = {c: batch.column(c) for c in ("phrase", "length", "start")}
            offsets = lists["phrase"].offsets.to_numpy()
            values = {c: a.values.to_numpy() for c, a in lists.items()}
            for first, words, bounds in hashed_words(batch.column("text"), ALPHANUMERIC):
                last = first + len(bounds) - 1
                mine = slice(offsets[first], offsets[last])
                row = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
                phrase, length, start = (values[c][mine].astype(np.int64) for c in ("phrase", "length", "start"))
                begin = bounds[row] + start
                fits = begin + length <= bounds[row + 1]
                row, phrase, length, begin = row[fits], phrase[fits], length[fits], begin[fits]
                same = run_hashes(words, begin, length, width).view(np.int64) == phrase
                row, phrase, length, begin = row[same], phrase[same], length[same], begin[same]
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + length, -1)
                covered = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
                found = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)), pa.array(phrase))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(np.diff(covered[bounds])), found], names=["doc_id", "n_words", "n_hit", "phrases"])

    found = starts.groupBy("doc_id").agg(F.collect_list(F.struct("phrase", "length", "start")).alias("found"))
    none = F.array().cast("array<struct<phrase:bigint,length:int,start:int>>")
    joined = _texts(docs, "doc_id").join(found, "doc_id", "left").withColumn("found", F.coalesce("found", none))
    return joined.select("doc_id", "text", *[F.col("found")[c].alias(c) for c in ("phrase", "length", "start")]).mapInArrow(
        verify, "doc_id long, n_words long, n_hit long, phrases array<long>")


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The benchmark items of which each document holds a run of ``width`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without regard to the case of ASCII letters. An item with fewer words
    counts as one run; one without words is never found.

    Takes ``doc_id, text`` and ``item_id, text``; other columns don't matter.
    Returns one row per document: ``doc_id, n_words, n_hit`` (words inside any
    such run) and ``items``, sorted as strings. A null text has no words.
    Rows that repeat a document are one document, and each gets the result.
    """
    windows = stored(benchmark_windows(benchmark, width), "benchmark-windows")
    place = F.col("term").bitwiseAND(PLACES - 1)
    counts = term_counts(docs, marked_places(windows.select(F.explode("terms").alias("term")).select(place)))
    rarest = stored(rarest_terms(windows, counts), "rarest-terms")
    index = positional_index(docs, marked_places(rarest.select(place)))
    found = stored(_verified(docs, phrase_starts(index, rarest), width), "contamination")
    items = found.where("n_hit > 0").select("doc_id", F.explode("phrases").alias("phrase")).distinct() \
        .join(windows.select("phrase", F.col("item_id").cast("string").alias("item_id")), "phrase") \
        .groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return found.drop("phrases").join(items, "doc_id", "left").withColumn(
        "items", F.coalesce("items", F.array().cast("array<string>")))
