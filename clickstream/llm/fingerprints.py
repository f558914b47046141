"""Document fingerprints by consistent weighted sampling.

Each of a fingerprint's samples picks one shingle of a text. Two texts pick the
same with the probability of their generalised Jaccard similarity: the sum of
the smaller counts of every shingle over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstream.llm.hashing import hashed_words, mix, row_chunks, shingle_hashes, string_buffers
from clickstream.llm.storage import stored

SAMPLES = 64
WIDTH = 5
_BLOCK = 512

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Draws from the gamma distribution with shape 2, looked up by 16 random bits.
_GAMMA = np.random.default_rng(12).gamma(2.0, size=1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(np.random.default_rng(13).gamma(2.0, size=1 << 16)).astype(np.float32)
_LOW = np.uint64(0xFFFF)


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``SAMPLES`` 16-bit samples of distinct weighted terms; zeros if there are none."""
    best, samples = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint16)
    for at in range(0, len(terms), _BLOCK):
        block, log_weight = terms[at : at + _BLOCK], np.log(weights[at : at + _BLOCK]).astype(np.float32)
        bits = block[:, None] * _MULTIPLIERS
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xD6E8FEB86659FD93)
        r = _GAMMA[bits >> np.uint64(48)]
        beta = ((bits >> np.uint64(16)) & _LOW).astype(np.float32) / np.float32(1 << 16)
        cost = _LOG_GAMMA[(bits >> np.uint64(32)) & _LOW]
        level = np.zeros(bits.shape, np.float32)
        heavy = np.flatnonzero(log_weight)  # a weight of one has level 0
        level[heavy] = np.floor(log_weight[heavy, None] / r[heavy] + beta[heavy])
        cost -= r * (level - beta + 1)
        first = cost.argmin(0)
        least = cost[first, np.arange(SAMPLES)]
        better = least < best
        picked = mix(block[first] + level[first, np.arange(SAMPLES)].astype(np.int64).view(np.uint64))
        samples[better] = (picked[better] % np.uint64(65535)).astype(np.uint16) + 1
        best[better] = least[better]
    return samples


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of samples for each text, over its five-word shingles."""
    found = [np.zeros((0, SAMPLES), np.uint16)]
    for _, words, bounds in hashed_words(pa.array(texts, pa.string())):
        shingles, ends = shingle_hashes(words, bounds, WIDTH)
        found += [weighted_samples(*np.unique(shingles[a:b], return_counts=True))[None] for a, b in zip(ends[:-1], ends[1:])]
    return np.concatenate(found)


def with_end_of(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``following``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compared(ids: list, texts: list[str], following: list[str], marks: np.ndarray, next_marks: np.ndarray) -> list[pa.Array]:
    edited = [with_end_of(t, f) for t, f in zip(texts, following)]
    edited_marks = fingerprints(edited)
    return [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            pa.array([m.tobytes().hex() for m in marks], pa.string()), pa.array([m.tobytes().hex() for m in edited_marks], pa.string()),
            pa.array((marks == edited_marks).mean(1), pa.float64()), pa.array((marks == next_marks).mean(1), pa.float64())]


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited copy and the next document.

    The edited copy ends with the beginning of the next document (by
    ``doc_id``; after the last comes the first) in place of its last quarter.

    Takes ``doc_id, text``; other columns don't matter. Returns one row per row
    with ``COLUMNS``; similarities are shares of equal samples. Null texts
    count as empty; texts without words are equal to each other and unlike
    all others. Repeated rows follow each other. A single document follows itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare neighbours. A task's first text and last text are passed on: their neighbours are elsewhere."""
        shard, held, edge = TaskContext.get().partitionId(), None, None
        for batch in batches:
            for first, last in row_chunks(string_buffers(batch.column("text"))[0], 4 << 20):
                part = batch.slice(first, last - first)
                ids, rows = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
                marks = fingerprints(rows)
                if held is None:
                    edge = (ids[0], rows[0])
                else:
                    ids, rows, marks = [held[0], *ids], [held[1], *rows], np.concatenate([held[2], marks])
                held = (ids[-1], rows[-1], marks[-1:])
                n = len(ids) - 1
                yield pa.RecordBatch.from_arrays(
                    [*_compared(ids[:-1], rows[:-1], rows[1:], marks[:-1], marks[1:]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()),
                     pa.nulls(n, pa.string())], names=[*COLUMNS, "shard", "first_text", "last_text"])
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array([held[0]], pa.int64()), pa.nulls(1, pa.int64()), *[pa.nulls(1, pa.string())] * 3, *[pa.nulls(1, pa.float64())] * 2,
                 pa.array([shard], pa.int32()), pa.array([edge[1]]), pa.array([held[1]])], names=[*COLUMNS, "shard", "first_text", "last_text"])

    walked = stored(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        walk, SCHEMA + ", shard int, first_text string, last_text string"), "fingerprints")
    # One row for each task.
    edges = walked.where("shard IS NOT NULL")
    order, opening = Window.orderBy("shard"), edges.orderBy("shard").limit(1).select(F.col("first_text").alias("opening"))
    following = edges.select("doc_id", F.col("last_text").alias("text"), F.lead("first_text").over(order).alias("following")) \
        .join(F.broadcast(opening)).select("doc_id", "text", F.coalesce("following", "opening").alias("following"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, after = (c.to_pylist() for c in batch.columns)
            yield pa.RecordBatch.from_arrays(_compared(ids, rows, after, fingerprints(rows), fingerprints(after)), names=COLUMNS)

    return walked.where("shard IS NULL").select(*COLUMNS).union(following.mapInArrow(compare, SCHEMA))
