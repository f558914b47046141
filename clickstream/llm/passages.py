"""Find passages that recur in texts, wherever they stand and however they are broken into lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.hashing import hashed_words, mix, run_hashes
from clickstream.llm.storage import stored

#: Places in the table of stretches that occur again: eight megabytes of bits. In a
#: fuller table more stretches pass that don't, which costs time and changes no result.
PLACES = 1 << 26
#: Bits kept of each word around a stretch, and a mask of the first bit of each.
WORD_BITS = 6
_FIRST_BITS = sum(1 << WORD_BITS * i for i in range(64 // WORD_BITS))


def _stretch_words(min_words: int) -> int:
    """Two thirds of the shortest passage, and so many more that the rest's bits fit 64."""
    return max(2 * min_words // 3, min_words - 64 // WORD_BITS)


def _stretches(column: pa.Array, min_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, words, bounds, row of each word, starts, keys) for runs of rows.

    Every passage of ``min_words`` words holds the start of a stretch: the
    place, of those where a stretch fits into it, with the least hash. That
    depends on the passage alone, so its copies have the same stretch. One word
    over and over is no stretch.
    """
    length = _stretch_words(min_words)
    choices = min_words - length + 1
    for first, words, bounds in hashed_words(column):
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        passages = np.flatnonzero(np.arange(len(words)) + min_words <= bounds[row + 1])
        if not len(passages):
            continue
        # Hashes near a row's end reach into the next row, but no passage has them.
        order = run_hashes(words, np.arange(len(words)), np.full(len(words), 3), 3)
        least = np.lib.stride_tricks.sliding_window_view(order, choices)[passages].argmin(1)
        starts = np.unique(passages + least)
        changes = np.concatenate([[0], np.cumsum(words[1:] != words[:-1])])
        starts = starts[changes[starts + length - 1] > changes[starts]]
        yield first, words, bounds, row, starts, run_hashes(words, starts, np.full(len(starts), length), length)


def _recurring(texts: DataFrame, min_words: int) -> np.ndarray:
    """The places of stretches that occur more than once, as bits."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys in _stretches(batch.column("text"), min_words):
                different, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(different.view(np.int64)), pa.array(n)], names=["key", "n"])

    again = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    place = F.col("key").bitwiseAND(PLACES - 1)
    packed = again.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & {63} as int))")).alias("bits")).toArrow()
    table = np.zeros(PLACES // 64, np.int64)
    table[packed.column("word").to_numpy()] = packed.column("bits").to_numpy()
    return table


def _around(words: np.ndarray, bounds: np.ndarray, row: np.ndarray, starts: np.ndarray, min_words: int) -> list[np.ndarray]:
    """A few bits of each word before and after the stretches, packed into two numbers each.

    Where a text ends, bits of the whole text stand in for words, so that only copies of it agree.
    """
    length = _stretch_words(min_words)
    texts = np.add.reduceat(np.append(mix(words), np.uint64(0)), np.minimum(bounds[:-1], len(words)))[row[starts]]
    packed = []
    for nearest, step in ((starts - 1, -1), (starts + length, 1)):
        total = np.zeros(len(starts), np.uint64)
        for i in range(min_words - length):
            at = nearest + step * i
            inside = (at >= bounds[row[starts]]) & (at < bounds[row[starts] + 1])
            word = np.where(inside, words[np.clip(at, 0, len(words) - 1)], mix(texts + np.uint64(i)))
            total |= (word >> np.uint64(64 - WORD_BITS)) << np.uint64(WORD_BITS * i)
        packed.append(total.view(np.int64))
    return packed


def _different(a: Column, b: Column) -> Column:
    """How many of the words that two numbers stand for differ."""
    bits = a.bitwiseXOR(b)
    folded = bits
    for i in range(1, WORD_BITS):
        folded = folded.bitwiseOR(F.shiftrightunsigned(bits, i))
    return F.bit_count(folded.bitwiseAND(F.lit(_FIRST_BITS)))


def recurring_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Stretches of passages that occur more than once.

    A passage of ``min_words`` words or more is found in all its copies, by the
    stretches of two thirds of that length that are chosen in it. A stretch
    and its first copy must have ``min_words`` words in common, in place: their own
    and those around them. So a changed word doesn't hide a passage, as long as a stretch beside it
    is whole. Each stretch stays where it stands first, by ``doc_id`` and place.

    Takes ``doc_id, text``. Returns ``doc_id, word`` (its first, from 0), ``n_words,
    first_doc`` and ``removed``. Null, empty and short texts have none. Rows that repeat a document count once.
    """
    texts, length = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), _stretch_words(min_words)
    table = _recurring(texts, min_words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, bounds, row, starts, keys in _stretches(batch.column("text"), min_words):
                place = (keys & np.uint64(PLACES - 1)).astype(np.int64)
                chosen = (table[place >> 6] >> (place & 63) & 1).astype(bool)
                starts, keys = starts[chosen], keys[chosen]
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(first + row[starts])), pa.array((starts - bounds[row[starts]]).astype(np.int32)), pa.array(keys.view(np.int64)),
                         *map(pa.array, _around(words, bounds, row, starts, min_words))], names=["doc_id", "word", "key", "before", "after"])

    found = stored(texts.mapInArrow(find, "doc_id long, word int, key long, before long, after long"), "stretches")
    firsts = found.groupBy("key").agg(F.min(F.struct("doc_id", "word", "before", "after")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    apart = ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("word") == F.col("first.word")))
    alike = length + 2 * (min_words - length) - _different(F.col("before"), F.col("first.before")) - _different(F.col("after"), F.col("first.after")) >= min_words
    copies = stored(found.join(firsts, "key").where(apart & alike).select("doc_id", "word", F.col("first.doc_id").alias("first_doc"), F.col("first.word").alias("first_word")).distinct(), "passages")
    kept = copies.select(F.col("first_doc").alias("doc_id"), F.col("first_word").alias("word"), "first_doc", F.lit(False).alias("removed")).distinct()
    return copies.select("doc_id", "word", "first_doc", F.lit(True).alias("removed")).union(kept) \
        .select("doc_id", "word", F.lit(length).alias("n_words"), "first_doc", "removed")
