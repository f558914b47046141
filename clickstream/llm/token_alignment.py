"""Align the tokens of two tokenizers, and count in how many documents each pair of tokens meets.

An inverted index leads from a pair of ids to the documents that hold it linked.
It is made in blocks of documents. Within a block a pair has a compressed bitmap
of documents, and further ones, its planes, for the binary digits of how often
each document links it.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickstream.llm.hashing import row_chunks, string_buffers
from clickstream.llm.storage import stored
from clickstream.llm.tokens import _byte_letters

#: A block holds so many documents and bytes of text at most, one document at least.
BLOCK_ROWS, BLOCK_BYTES = 4096, 8 << 20
#: Words whose alignment a task remembers; beyond them, words are aligned each time.
REMEMBERED = 500_000

#: No token of either kind reaches over a single space between visible characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: Letters up to U+024F, which no tokenizer changes.
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]+")
_LETTER_AND_MARK = re.compile(r"[^\W_][.,;:!?]")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


class WordAligner(dict):
    """Maps a word to the alignment of its tokens, taken with a space before it.

    The alignment is (groups, links). Groups are text, as ``a1,a2|b1;``. A link is
    the A id times the number of B ids plus the B id, then two bits: whether the A
    token and whether the B token ends in it. Links are packed as 64-bit integers.
    The alignment is None if the bytes of the tokens are not those of the word.
    """

    def __init__(self, byte_level_path: str, pieces_path: str):
        super().__init__()
        self.byte_level = Tokenizer.from_file(byte_level_path)
        self.byte_level.encode_special_tokens = True
        letters = _byte_letters()
        values = {letter: value for value, letter in enumerate(letters)}
        self.letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x250)}
        self.space = letters[0x20]
        self.a_bytes = {i: bytes(values[c] for c in entry) for entry, i in self.byte_level.get_vocab().items() if all(c in values for c in entry)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_bytes = [self._piece_bytes(name) for name in names]
        # A mark after a word is a token of its own, unless a piece joins letters and marks.
        joined = any(_LETTER_AND_MARK.search(name) for name in names)
        self.marks = {} if joined else {m: self._aligned([self.byte_level.token_to_id(m)], [self.pieces.piece_to_id(m)], m.encode()) for m in ".,;:!?"}

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        single = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(single[1], 16)]) if single else piece.replace("▁", " ").encode()

    def __missing__(self, word: str) -> tuple[str, bytes] | None:
        mark = self.marks.get(word[-1:])
        if mark and _LETTERS.fullmatch(word, 0, len(word) - 1):
            groups, links = self[word[:-1]]
            return groups + mark[0], links + mark[1]
        if _LETTERS.fullmatch(word):
            a = [t.id for t in self.byte_level.model.tokenize(self.space + word.translate(self.letters))]
        else:
            a = self.byte_level.encode(" " + word, add_special_tokens=False).ids
        found = self._aligned(a, self.pieces.encode(word), (" " + word).encode())
        if len(self) < REMEMBERED and len(word) < 64:
            self[word] = found
        return found

    def _aligned(self, a: list[int], b: list[int], whole: bytes) -> tuple[str, bytes] | None:
        a_bytes, b_bytes, b_ids = [self.a_bytes[t] for t in a], [self.b_bytes[t] for t in b], len(self.b_bytes)
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return None
        groups, links, i, j, first_i, first_j = "", [], 0, 0, 0, 0
        ahead = len(a_bytes[0]) - len(b_bytes[0])  # of the A token's end before the B token's
        while True:
            link = (a[i] * b_ids + b[j]) << 2
            if ahead < 0:
                links.append(link | 1)
                i += 1
                ahead += len(a_bytes[i])
            elif ahead > 0:
                links.append(link | 2)
                j += 1
                ahead -= len(b_bytes[j])
            else:
                links.append(link | 3)
                i, j = i + 1, j + 1
                groups += f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))};"
                if i == len(a):
                    return groups, struct.pack(f"<{len(links)}q", *links)
                first_i, first_j, ahead = i, j, len(a_bytes[i]) - len(b_bytes[j])

    def align(self, text: str | None) -> tuple[str, bytes]:
        """The alignment of a whole text with a space before it; empty if it has no tokens."""
        words = [self[w] for w in _CUT.split(text)] if text else [None]
        if None in words:
            return "", b""
        groups, links = zip(*words)
        return "".join(groups)[:-1], b"".join(links)


_aligners: dict[tuple[str, str], WordAligner] = {}


def word_aligner(byte_level_path: str, pieces_path: str) -> WordAligner:
    """The aligner that the tasks of one Python worker share."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = byte_level_path, pieces_path
    if key not in _aligners:
        _aligners[key] = WordAligner(*key)
    return _aligners[key]


def _bitmaps(entries: np.ndarray, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield (pairs, documents of each, bitmaps) for sorted entries ``pair << 16 | place``.

    A bitmap is a list of 16-bit places, or one bit a place if that is no longer.
    """
    pairs, places = entries >> 16, (entries & 0xFFFF).astype("<u2")
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    counts, width = np.diff(np.append(starts, len(pairs))), (rows + 7) // 8
    dense = 2 * counts >= width
    listed = places[np.repeat(~dense, counts)]
    ends = np.concatenate([[0], np.cumsum(2 * counts[~dense])]).astype(np.int32)
    yield pairs[starts[~dense]], counts[~dense], pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(listed)])
    bits = np.zeros((dense.sum(), width * 8), bool)
    bits[np.repeat(np.arange(len(bits)), counts[dense]), places[np.repeat(dense, counts)]] = True
    ends = (np.arange(len(bits) + 1) * width).astype(np.int32)
    yield pairs[starts[dense]], counts[dense], pa.Array.from_buffers(pa.binary(), len(bits), [None, pa.py_buffer(ends), pa.py_buffer(np.packbits(bits, axis=1))])


def _index_block(pairs: np.ndarray, place: np.ndarray, rows: int) -> Iterator[pa.RecordBatch]:
    """The postings of a block of documents, given the pair and the document of each link.

    A row says that the documents in ``docs`` link ``pair`` so many times more (``times``).
    ``n_docs`` is their number in the first bitmap of a pair, which has all its documents.
    """
    if not len(pairs):
        return
    entries, times = np.unique(pairs << 16 | place, return_counts=True)
    more = times - 1
    planes = [(1, entries, True)] + [(1 << bit, entries[(more >> bit & 1) > 0], False) for bit in range(int(more.max()).bit_length())]
    for weight, chosen, whole in planes:
        for pair, counts, docs in _bitmaps(chosen, rows) if len(chosen) else ():
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair), pa.array(np.full(len(pair), weight)), pa.array(counts if whole else np.zeros_like(counts)), docs],
                names=["pair", "times", "n_docs", "docs"])


def _scores_of_block(table: pa.Table, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """By document of a block: its links' summed counts, and its links whose count is their A id's best."""
    sums, best, width = np.zeros(rows, np.int64), np.zeros(rows, np.int64), (rows + 7) // 8
    for part in table.to_batches():
        dense = pc.equal(pc.binary_length(part.column("docs")), width)
        for chosen, packed in ((part.filter(pc.invert(dense)), False), (part.filter(dense), True)):
            if not len(chosen):
                continue
            docs, times = chosen.column("docs"), chosen.column("times").to_numpy()
            ends = np.frombuffer(docs.buffers()[1], np.int32)[docs.offset : docs.offset + len(docs) + 1]
            data = np.frombuffer(docs.buffers()[2], np.uint8)[ends[0] : ends[-1]]
            for total, weights in ((sums, times * chosen.column("count").to_numpy()), (best, times * chosen.column("best").to_numpy())):
                if packed:
                    for weight, bits in zip(weights, data.reshape(-1, width)):
                        total += weight * np.unpackbits(bits, count=rows)
                else:
                    np.add.at(total, data.view("<u2"), np.repeat(weights, np.diff(ends) // 2))
    return sums, best


def align_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Each document's aligned tokens under a byte-level BPE (A) and a sentencepiece BPE (B), and how common its links are.

    Both encode the text with one space before it; special tokens in a text are
    plain text. Where tokens of both end at the same byte, a group ends. An A and a B
    token are linked if they share a byte. The count of a pair of ids is the number
    of documents that hold it linked.

    Takes ``doc_id, text``; other columns don't matter. Returns ``doc_id, n_a,
    n_b`` (tokens), ``n_groups, n_links, n_best`` (links whose count is the highest of
    their A id, ties included), ``count_sum`` (the links' counts) and
    ``groups_sha256`` (of ``a1,a2|b1;a3|b2`` in text order). Null and empty texts, and
    those whose bytes a tokenizer changes, have no tokens: all numbers are 0 and the digest
    is ''. Repeated rows count as documents of their own.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = f"block long, place int, doc_id {id_type.simpleString()}, {DOCUMENT}, pair long, times long, n_docs long, docs binary"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, task, made = word_aligner(byte_level_path, pieces_path).align, TaskContext.get().partitionId(), 0

        def filled(part: pa.RecordBatch, block: int) -> pa.RecordBatch:
            given = dict(zip(part.schema.names, part.columns)) | {"block": pa.array(np.full(len(part), block))}
            return pa.RecordBatch.from_arrays([given.get(f.name, pa.nulls(len(part), f.type)) for f in fields], schema=fields)

        for batch in batches:
            fields = pa.schema([
                ("block", pa.int64()), ("place", pa.int32()), ("doc_id", batch.column("doc_id").type), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                ("groups_sha256", pa.string()), *[(c, pa.int64()) for c in ("pair", "times", "n_docs")], ("docs", pa.binary())])
            for first, last in row_chunks(string_buffers(batch.column("text"))[0], BLOCK_BYTES):
                for start in range(first, last, BLOCK_ROWS):
                    part = batch.slice(start, min(BLOCK_ROWS, last - start))
                    found = [align(t) for t in part.column("text").to_pylist()]
                    links, place = np.frombuffer(b"".join([f[1] for f in found]), np.int64), np.repeat(np.arange(len(part)), [len(f[1]) // 8 for f in found])
                    numbers = [np.bincount(place[chosen], minlength=len(part)) for chosen in (links & 1 > 0, links & 2 > 0, links & 3 == 3, slice(None))]
                    digests = [hashlib.sha256(f[0].encode()).hexdigest() if f[0] else "" for f in found]
                    block, made = task << 32 | made, made + 1
                    yield filled(pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(len(part), dtype=np.int32)), part.column("doc_id"), *map(pa.array, numbers), pa.array(digests)],
                        names=["place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]), block)
                    for postings in _index_block(links >> 2, place, len(part)):
                        yield filled(postings, block)

    made = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(index, schema), "token-alignment")
    postings = made.where("pair IS NOT NULL").select("block", "pair", "times", "n_docs", "docs")
    # Blocks have no document in common: the union of a pair's bitmaps has as many bits as they have together.
    b_ids = sentencepiece.SentencePieceProcessor(model_file=pieces_path).get_piece_size()
    counts = postings.where("n_docs > 0").groupBy("pair").agg(F.sum("n_docs").alias("count"))
    of_same_a = Window.partitionBy(F.floor(F.col("pair") / b_ids))
    counts = stored(counts.select("pair", "count", (F.col("count") == F.max("count").over(of_same_a)).cast("long").alias("best")), "pair-counts")
    # Joined by sorting at every size: the pairs grow with the corpus.
    scored = postings.join(counts.hint("merge"), "pair").select("block", "times", "docs", "count", "best")
    documents = made.where("pair IS NULL").select(F.col("block").alias("own_block"), "place", "doc_id", *[c.split()[0] for c in DOCUMENT.split(", ")])

    def score(documents: pa.Table, postings: pa.Table) -> pa.Table:
        sums, best = _scores_of_block(postings, len(documents))
        place = documents.column("place").to_numpy()
        return documents.drop_columns(["own_block", "place"]).append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(sums[place]))

    return documents.groupBy("own_block").cogroup(scored.groupBy("block")).applyInArrow(
        score, f"doc_id {id_type.simpleString()}, {DOCUMENT}, n_best long, count_sum long")
