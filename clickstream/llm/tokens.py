"""Encode texts with the tokenizers library, piece by piece where the tokenizer is a byte-level BPE.

Such a tokenizer splits a text before it looks for tokens: where letters,
digits, marks and white space meet. A text's ids are those of its pieces, one
after the other. Pieces recur: each task encodes a piece once and remembers its ids.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickstream.llm.hashing import string_buffers

TOKENIZER = "byte_bpe_50k.json"
#: Pieces that a task remembers; beyond them, pieces are encoded for each column again.
REMEMBERED = 1_000_000

#: How a tokenizer splits texts whose ids are those of their pieces.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
#: A run of one kind, which the tokenizer doesn't split further. Letters: Latin up to U+027F, Cyrillic up to U+047F.
_RUN = re.compile(r" ?(?:[A-Za-z]+|[A-Za-zÀ-ÖØ-öø-ɿЀ-ѿ]+|[0-9]+|[!-/:-@\[-`{-~]+)")

_OTHER, _LETTER, _DIGIT, _MARK, _BLANK = range(5)
#: The kind of each byte. Bytes of other characters, among them rare white space, have none.
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _MARK
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA), 0xD0, 0xD1]] = _LETTER
_KINDS[[0x20, *range(0x09, 0x0E)]] = _BLANK
#: First bytes of visible characters; C2 and E1 to E3 also start white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def piece_starts(text: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mark bytes of UTF-8 texts before which a byte-level tokenizer always splits.

    ``rows`` are the bounds of the texts, which stand one after the other. Not
    all such places are marked: a Greek word keeps the comma after it.
    """
    if len(text) < 2:
        return np.zeros(len(text), bool)
    kinds = _KINDS[text]
    two = np.flatnonzero((kinds[:-1] == _LETTER) & (text[:-1] >= 0xC3))
    kinds[two + 1] = _LETTER
    signs = two[(text[two] == 0xC3) & ((text[two + 1] == 0x97) | (text[two + 1] == 0xB7))]  # × and ÷
    kinds[signs] = kinds[signs + 1] = _OTHER

    starts = np.zeros(len(text), bool)
    before, here = kinds[:-1], kinds[1:]
    shown = (kinds != _OTHER) & (kinds != _BLANK)
    starts[1:] = shown[:-1] & (here != _OTHER) & (before != here)
    # Letters after an apostrophe may belong to it, as in "it's".
    starts[1:] &= (text[:-1] != 0x27) | (here != _LETTER)
    # A space belongs to what follows it in the same text.
    spaces = (text[:-1] == 0x20) & _VISIBLE[text[1:]]
    spaces[rows[(rows > 0) & (rows < len(text))] - 1] = False
    starts[:-1] |= spaces
    # Other white space stands alone if there is just one.
    starts[2:] |= shown[:-2] & (kinds[1:-1] == _BLANK) & (text[1:-1] != 0x20) & shown[2:]
    return starts


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = sorted(set(range(256)) - shown)
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


class WordEncoder(dict):
    """Maps a piece of text to its ids as little-endian 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self._tokenize = self.tokenizer.model.tokenize
        letters = _byte_letters()
        self._space = letters[0x20]
        self._letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0x480)}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) if special else r"[^\s\S]")
        settings = json.loads(self.tokenizer.to_str())
        #: Other kinds may join pieces or change letters: they get whole texts.
        self.by_word = settings["normalizer"] is None and settings["pre_tokenizer"] == _BYTE_LEVEL and settings["model"]["type"] == "BPE"

    def __missing__(self, piece: str) -> bytes:
        if self.by_word and _RUN.fullmatch(piece) and not self._special.search(piece):
            letters = piece.replace(" ", self._space) if piece.isascii() else piece.translate(self._letters)
            ids = [t.id for t in self._tokenize(letters)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < REMEMBERED and len(piece) < 64:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return self.encode_column(pa.array([text])).values.to_numpy().astype("<u4").tobytes()

    def encode_column(self, texts: pa.Array, end: int | None = None) -> pa.ListArray:
        """A list with the ids of each whole text, and ``end`` after them if given."""
        rows, data = string_buffers(texts)
        text, rows = data[rows[0]:rows[-1]], rows - rows[0]
        starts = piece_starts(text, rows) if self.by_word else np.zeros(len(text), bool)
        # The tokenizer looks for special tokens first, wherever they stand.
        for row in np.flatnonzero(pc.match_substring_regex(texts, self._special.pattern).to_numpy(zero_copy_only=False)):
            starts[rows[row]:rows[row + 1]] = False
        starts[rows[:-1][rows[:-1] < rows[1:]]] = True
        starts = np.flatnonzero(starts)
        cuts = pa.py_buffer(np.append(starts, len(text)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(starts), cuts, pa.py_buffer(text)).dictionary_encode()

        encoded = [self[p] for p in pieces.dictionary.to_numpy(zero_copy_only=False)]
        order, bounds = pieces.indices.to_numpy(), np.searchsorted(starts, rows)
        if end is not None:
            order = np.insert(order, bounds[1:], len(encoded))
            bounds += np.arange(len(bounds))
            encoded.append(struct.pack("<I", end))
        found = _lists(np.cumsum([0, *map(len, encoded)]) // 4, b"".join(encoded)).take(pa.array(order))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(bounds)), found.values)


def _lists(bounds: np.ndarray, ids: bytes) -> pa.ListArray:
    values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(ids)])
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that the tasks of one Python worker share."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def id_lists(texts: pa.Array, path: str, end: int | None = None) -> pa.ListArray:
    """A list column with each text's ids, and ``end`` after them if given."""
    return word_encoder(path).encode_column(texts, end)
