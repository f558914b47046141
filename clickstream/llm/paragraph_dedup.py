"""Find paragraphs that recur, word for word or nearly so, by MinHash banding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.components import components_of_similar
from clickstream.llm.decontamination import marked_places
from clickstream.llm.hashing import hashed_words, mix, shingle_hashes
from clickstream.llm.passages import recurring_passages
from clickstream.llm.storage import stored

WIDTH = 5
#: Two paragraphs with a similarity of 0.75 meet in one of the bands with a
#: probability of 1 - (1 - 0.75^2)^6 = 0.993.
BANDS, ROWS = 6, 2
_SEEDS = np.random.default_rng(17).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Places by which the shingles of lines are looked up that share a band.
PLACES = 1 << 23
#: Words of 64 bits that sum up a line's shingles for a first comparison.
BIT_WORDS = 4


def _lines(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (documents, lines, sizes, keys, shingles, bounds) of long enough lines."""
    lists = pc.split_pattern(batch.column("text"), "\n")
    starts = lists.offsets.to_numpy()
    for first, words, bounds in hashed_words(lists.flatten()):
        line = first + np.flatnonzero(np.diff(bounds) >= min_words)
        if not len(line):
            continue
        sizes = np.diff(bounds)[line - first]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        kept = words[np.repeat(bounds[line - first] - ends[:-1], sizes) + np.arange(ends[-1])]
        shingles, ends = shingle_hashes(kept, ends, WIDTH)
        document = np.searchsorted(starts - starts[0], line, "right") - 1
        keys = mix(np.add.reduceat(mix(shingles), ends[:-1]))
        yield (batch.column("doc_id").take(pa.array(document)), pa.array((line - (starts - starts[0])[document]).astype(np.int32)),
               sizes, keys, shingles, ends)


def repeated_paragraphs(docs: DataFrame, min_words: int = 30, percent: int = 75, inside: bool = False) -> DataFrame:
    """Paragraphs of which other documents, or the same, have a copy or a near copy.

    A paragraph is a line of at least ``min_words`` words. Two are near copies
    if the Jaccard similarity of their five-word shingles is ``percent`` or
    more. Paragraphs connected by such pairs are a group; its first paragraph, by
    ``doc_id`` and position, stays and the others are to be removed.

    With ``inside``, passages of ``min_words`` words are found as well that stand
    inside different lines or are broken into lines differently, as stretches that may
    overlap; see :func:`clickstream.llm.passages.recurring_passages`.

    Takes ``doc_id, text``; other columns don't matter. Returns ``doc_id, line``
    (from 0; null for a stretch), ``word`` (the first of a stretch, from 0; null
    for a line), ``n_words, first_doc`` (where the group's first paragraph is)
    and ``removed``, for repeated paragraphs only. Null, empty and short texts have
    none. Rows that repeat a document have equal places and count once.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, line, sizes, keys, shingles, ends in _lines(batch, min_words):
                least = [np.minimum.reduceat(mix(shingles * seed), ends[:-1]) for seed in _SEEDS]
                bands = np.stack([mix(sum(least[b * ROWS : (b + 1) * ROWS], np.uint64(b))) for b in range(BANDS)], 1)
                yield pa.RecordBatch.from_arrays(
                    [document, line, pa.array(sizes.astype(np.int32)), pa.array(keys.view(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))],
                    names=["doc_id", "line", "n_words", "key", "bands"])

    found = stored(texts.mapInArrow(sign, "doc_id long, line int, n_words int, key long, bands array<long>"), "paragraphs")
    # Word-for-word copies have one key and one row from here on. Bands with one key have nothing to compare.
    banded = found.groupBy("key").agg(F.first("bands").alias("bands"), (-F.count("*")).alias("order")) \
        .select(F.col("key").alias("node"), "order", F.explode("bands").alias("element"))
    meeting = banded.groupBy("element").agg(F.count("*").alias("n")).where("n > 1").select("element")
    banded = stored(banded.join(meeting, "element"), "meeting-paragraphs")
    wanted = marked_places(banded.select(F.col("node").bitwiseAND(PLACES - 1)), PLACES)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys, shingles, ends in _lines(batch, min_words):
                chosen = np.flatnonzero(wanted[(keys & np.uint64(PLACES - 1)).astype(np.int64)])
                chosen = chosen[np.unique(keys[chosen], return_index=True)[1]]
                sets = [np.unique(shingles[ends[i] : ends[i + 1]]) for i in chosen]
                # For each residue, whether an odd number of shingles has it. Two sets differ in at least as many shingles as bits.
                odd = [np.bincount((x & np.uint64(64 * BIT_WORDS - 1)).astype(np.int64), minlength=64 * BIT_WORDS) & 1 for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[chosen].view(np.int64)), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                     pa.array([np.packbits(x.astype(bool)).view(np.int64) for x in odd], pa.list_(pa.int64()))], names=["key", "shingles", "bits"])

    sets = stored(texts.mapInArrow(spell_out, "key long, shingles array<long>, bits array<long>").groupBy("key")
                  .agg(F.first(F.struct("shingles", "bits")).alias("set")).select("key", "set.*"), "paragraph-shingles")

    def similar(pairs: DataFrame) -> DataFrame:
        shared = F.size(F.array_intersect("x", "y"))
        return pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a") \
            .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b") \
            .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")

    def possible(x: str, y: str) -> Column:
        """The bits don't show that too many shingles differ."""
        differ = sum(F.bit_count(F.col(f"{x}.bits_{k}").bitwiseXOR(F.col(f"{y}.bits_{k}"))) for k in range(BIT_WORDS))
        return (100 + percent) * differ <= (100 - percent) * (F.col(f"{x}.size") + F.col(f"{y}.size"))

    summed_up = sets.select(F.col("key").alias("node"), F.size("shingles").alias("size"), *[F.get("bits", F.lit(k)).alias(f"bits_{k}") for k in range(BIT_WORDS)])
    # The most frequent paragraphs of a band are held against the others first.
    groups = components_of_similar(banded.join(summed_up, "node"), ["order"], similar, possible)
    placed = found.select("doc_id", "line", "n_words", "key").distinct().join(groups.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    firsts = placed.groupBy("component").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first")).where("n > 1")
    lines = placed.join(firsts, "component").select(
        "doc_id", "line", F.lit(None).cast("int").alias("word"), "n_words", F.col("first.doc_id").alias("first_doc"),
        (~F.struct("doc_id", "line").eqNullSafe(F.col("first"))).alias("removed"))
    if not inside:
        return lines
    stretches = recurring_passages(docs, min_words)
    return lines.union(stretches.withColumn("line", F.lit(None).cast("int")).select(lines.columns))
