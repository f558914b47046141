import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from clickstream.llm import token_alignment
from clickstream.llm.token_alignment import align_tokenizers
from tests.llm.conftest import ODD_TEXTS, random_words

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(pieces):
    """(id, first byte, end) of each token, given ids and their bytes."""
    found, at = [], 0
    for token, content in pieces:
        found.append((token, at, at + len(content)))
        at += len(content)
    return found


def expected(texts):
    """The same figures from whole texts, token by token."""
    byte_level, pieces = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    byte_level.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i in pieces.encode(text or "") for p in [pieces.id_to_piece(i)]]
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            aligned.append(([], [], [], []))
            continue
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(x) for x, _, e in a if lo < e <= hi) + "|" + ",".join(str(y) for y, _, e in b if lo < e <= hi)
                  for lo, hi in zip([0, *cuts], cuts)]
        aligned.append((a, b, groups, links))
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return {(i, len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
             sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links)) for i, (a, b, groups, links) in enumerate(aligned)}


def made_up_texts():
    rng = random.Random(3)
    words = ["the", "running", "naïve", "Straße", "日本語", "x y", "　", "don't", "<|endoftext|>", "</s>", "<0x41>", "12345", "a\tb", "\n", "", "  ", "😀😀", "\x1c", "​", "..."]
    texts = [t[:300] if t else t for t in ODD_TEXTS] + ["has a ▁ mark", " leads", "trails  ", "\n\n x \n y"]
    return texts + [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(60)] + [random_words(rng, 40) for _ in range(20)] * 2


def test_matches_whole_texts_token_by_token(make_docs, monkeypatch):
    texts = made_up_texts()
    docs = make_docs(texts)
    for rows in (4096, 7):  # one block or several a task
        monkeypatch.setattr(token_alignment, "BLOCK_ROWS", rows)
        found = align_tokenizers(docs, *PATHS)
        assert {tuple(r) for r in found.collect()} == expected(texts)


def test_very_long_empty_and_repeated(make_docs):
    docs = make_docs(["one two " * 20000, "one two", None])
    rows = {r.doc_id: r for r in align_tokenizers(docs, *PATHS).collect()}
    assert rows[0].n_links > 40000 and rows[1].n_links == rows[1].n_best and rows[2].groups_sha256 == ""
    assert rows[1].count_sum == 2 * rows[1].n_links
    twice = align_tokenizers(docs.union(docs), *PATHS).where("doc_id = 1").collect()
    assert [r.count_sum for r in twice] == [4 * rows[1].n_links] * 2
    assert align_tokenizers(docs.limit(0), *PATHS).collect() == []
