"""Documents found in small token files that the test writes."""

import numpy as np
import pytest

from saleslake.llm import token_counts


@pytest.mark.parametrize("block", [2, 6, 1 << 20])
def test_documents_across_blocks(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", block)
    files = {"a": [5, 6, 0, 0, 7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0], "b": [0], "c": [1, 2, 0, 3], "d": [4, 4], "e": []}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "half").write_bytes(b"\1\0\0\0\7")
    got = sorted((r.file[-1], r.nth, r.start, r.n_tokens, r.ended) for r in token_counts.document_lengths(spark, str(tmp_path), 0).collect())
    assert got == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 1, True), ("a", 3, 6, 9, True),
        ("b", 0, 0, 0, True), ("c", 0, 0, 2, True), ("c", 1, 3, 1, False), ("d", 0, 0, 2, False), ("f", 0, 0, 1, True),
    ]


def test_file_beyond_two_gib(spark, tmp_path):
    # A sparse file: all ids are 0 but for the separators written below.
    with open(tmp_path / "large", "wb") as file:
        file.truncate((2 << 30) + 10)
        for at in (7, (1 << 30) + 2):
            file.seek(2 * at)
            file.write(b"\1\0")
    got = [tuple(r)[1:] for r in token_counts.document_lengths(spark, str(tmp_path), 1).orderBy("nth").collect()]
    assert got == [(0, 0, 7, True), (1, 8, (1 << 30) - 6, True), (2, (1 << 30) + 3, 2, False)]
