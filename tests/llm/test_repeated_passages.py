"""Repeated passages against a plain scan over all windows."""

import random
import re
from collections import Counter

from saleslake.llm.repeated_passages import WINDOW, without_repeated_passages
from tests.llm.test_filters import ODD, prose, some_documents


def expected(rows):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    first = {}
    order = sorted({(i is not None, i or 0, t) for i, t in rows if t}, key=lambda x: x[:2])
    gone = {}
    for has_id, doc_id, text in order:
        words = word.findall(text)
        covered = set()
        for at in range(len(words) - WINDOW + 1):
            if first.setdefault(tuple(words[at : at + WINDOW]), (has_id, doc_id, text, at)) != (has_id, doc_id, text, at):
                covered |= set(range(at, at + WINDOW))
        gone[has_id, doc_id, text] = covered
    for doc_id, text in rows:
        words, covered = word.findall(text or ""), gone.get((doc_id is not None, doc_id or 0, text), set())
        yield doc_id, len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered)


def test_repeated_passages(texts):
    draw = random.Random(4)
    shared = [prose(1000 + i, draw.randrange(15, 70)) for i in range(12)]
    rows = some_documents() + [(400, "ab " * 90), (401, "a b " * 60), (402, "ab " * 40), (403, "a b c d e f g " * 30)]
    for i in range(60):
        parts = []
        for _ in range(draw.randrange(1, 6)):
            passage = draw.choice(shared)
            cut = draw.randrange(0, 12)
            parts += passage[cut : len(passage) - draw.randrange(0, 12)] + prose(draw.random(), draw.randrange(0, 25))
        rows.append((500 + i, draw.choice([" ", "\n", " \t "]).join(parts)))
    got = Counter(tuple(r) for r in without_repeated_passages(texts(rows)).collect())
    assert got == Counter(expected(rows))


def test_nothing_to_remove(texts):
    assert without_repeated_passages(texts([])).count() == 0
    assert not without_repeated_passages(texts(ODD)).where("n_removed > 0").count()


def test_no_task_needs_two_python_steps_at_once(texts, capsys):
    without_repeated_passages(texts(some_documents())).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
