"""Packed pieces against direct tokenisation, and how full the sequences are."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from saleslake.llm.packing import match_runs, pack
from tests.llm.test_filters import some_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up white space around words, where token borders are easily missed.
SPACES = [(500, " a  b   c "), (501, "a \n b\n\n c\t d"), (502, "it's 'tis   x　 y"), (503, "end "), (504, "a\r\n "), (505, "<|endoftext|> a <|endoftext|>"), (506, "word " * 5000)]


def test_pieces_are_whole_and_places_do_not_overlap(texts):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    rows = [r for r in some_documents() if r[0] not in (None, 905)] + SPACES
    packed = [r.asDict() for r in pack(texts(rows), PATH).collect()]
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(by_doc) == {i for i, _ in rows}
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for n, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(ids[at : at + r["length"]].tobytes()))
            assert n == 0 or r["length"] == 1024
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(by_sequence) <= -(-sum(r["length"] for r in packed) // 1024) + 1
    assert pack(texts([]), PATH).count() == 0


def test_best_fit_fills_sequences():
    draw = np.random.default_rng(3)
    lengths = draw.integers(1, 1025, 20000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    runs = match_runs(counts, 1024)
    assert sum(r[2] - r[1] + 1 for r in runs) == 20000
    used = defaultdict(int)
    for length, low, high, first, offset in runs:
        for sequence in range(first, first + high - low + 1):
            assert used[sequence] == offset
            used[sequence] += length
    assert len(used) < 1.01 * lengths.sum() / 1024 and max(used.values()) <= 1024


def test_white_space_next_to_spaces(texts):
    draw = np.random.default_rng(9)
    parts = ["a", "word", "é", "7", "!", " ", " ", " ", "\t", "\n", "\r\n", "　", " ", "\x1c", "\x85"]
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(0, "a     b"), *((i, "".join(draw.choice(parts, draw.integers(1, 25)))) for i in range(1, 2000))]
    want = {i: zlib.crc32(np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, text in rows}
    assert {r.doc_id: r.ids_crc32 for r in pack(texts(rows), PATH).collect()} == want
