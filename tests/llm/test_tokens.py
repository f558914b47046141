import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from clickstream.llm.token_files import read_token_files, token_checksums, write_token_files
from clickstream.llm.tokens import WordEncoder, default_tokenizer_path, piece_starts
from tests.llm.conftest import ODD_TEXTS

PIECES = [*"ab éÉ.,'s  \n\t   1٣!$\x1c\x85😀Ōß", " ", "'ll", "<|endoftext|>", "\r\n", " the", " Thing."]


def random_texts(n):
    """Made-up strings of letters, blanks, marks and special tokens."""
    rng = random.Random(3)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randrange(30))) for _ in range(n)]


def test_words_give_the_ids_of_the_whole_text():
    path = default_tokenizer_path()
    whole, by_word = Tokenizer.from_file(path), WordEncoder(path)
    for text in random_texts(20000):
        assert np.frombuffer(by_word.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_pieces_split_like_whole_texts():
    """White space too, whether or not the vocabulary joins it."""
    rng = random.Random(5)
    chars = [*PIECES, *"я×÷Ω你。»²-\"\t\r\x0b\xa0\u1680\u2003\u3000\u0301", "  ", "ế", "n't", "'LL"]
    texts = ["".join(rng.choice(chars) for _ in range(rng.randrange(20))) for _ in range(20000)]
    split = Tokenizer.from_file(default_tokenizer_path()).pre_tokenizer.pre_tokenize_str
    content, rows = "".join(texts).encode(), np.cumsum([0, *(len(t.encode()) for t in texts)])
    starts = piece_starts(np.frombuffer(content, np.uint8), rows)
    for text, first, last in zip(texts, rows[:-1].tolist(), rows[1:].tolist()):
        cuts = [first, *(np.flatnonzero(starts[first + 1:last]) + first + 1).tolist(), last]
        pieces = [content[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        assert [word for p in pieces for word, _ in split(p)] == [word for word, _ in split(text)]


def test_words_between_marks_and_lines_are_encoded_once():
    words = ["one", "naïve", "слово", "12", "Three"]
    texts = ["x " + a + mark + b for a in words for b in words for mark in (".\n", "...", "\t", ",***", " (", ") ")]
    path = default_tokenizer_path()
    whole, encoder = Tokenizer.from_file(path), WordEncoder(path)
    assert [encoder.encode(t) for t in texts] == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    # Each word with and without a space before it, the x, the marks and the white space.
    assert len(encoder) <= 2 * len(words) + 10


def test_other_tokenizers_get_whole_texts():
    """This one lower-cases texts and drops white space."""
    path = os.path.join(os.path.dirname(default_tokenizer_path()), "word_bpe_49k.json")
    whole, encoder = Tokenizer.from_file(path), WordEncoder(path)
    for text in ["The quick Brown fox, again.", "", " a  b\n", *random_texts(500)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_files_read_back(spark, make_docs, tmp_path):
    texts = ODD_TEXTS + random_texts(300)
    write_token_files(make_docs(texts), str(tmp_path / "t"), default_tokenizer_path())
    got = {r.doc_id: tuple(r)[1:] for r in token_checksums(read_token_files(spark, str(tmp_path / "t"))).collect()}
    whole, start = Tokenizer.from_file(default_tokenizer_path()), 0
    for i, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(got) == len(texts)


def test_encodings_and_page_index(spark, make_docs, tmp_path):
    write_token_files(make_docs(random_texts(500)), str(tmp_path / "t"), default_tokenizer_path())
    file = next(p for p in sorted((tmp_path / "t").glob("*.parquet")) if pq.read_metadata(p).num_rows)
    group = pq.read_metadata(file).row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert all(c.has_offset_index and c.has_column_index for c in columns.values())


def test_repeated_rows_and_no_rows(spark, make_docs, tmp_path):
    docs = make_docs(["a b", "c"])
    write_token_files(docs.union(docs), str(tmp_path / "t"), default_tokenizer_path())
    rows = token_checksums(read_token_files(spark, str(tmp_path / "t"))).collect()
    assert sorted((r.doc_id, r.start) for r in rows) == [(0, 0), (0, 3), (1, 6), (1, 8)]
    write_token_files(docs.limit(0), str(tmp_path / "none"), default_tokenizer_path())
    assert token_checksums(read_token_files(spark, str(tmp_path / "none"))).collect() == []
