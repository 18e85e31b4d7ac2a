"""Personal data spans against Python's regular expressions on made-up texts."""

import hashlib
import random
import re
from collections import Counter

from saleslake.llm.personal_data import accepted_patterns, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = {k: [m.span() for m in re.finditer(p, text or "") if valid(k, m[0])] for k, p in PATTERNS.items()}
    names = ",".join(f"{k}:{a}:{b}" for k, spans in found.items() for a, b in spans)
    return *map(len, found.values()), hashlib.sha256(names.encode()).hexdigest()


def test_fixed_patterns(texts):
    draw = random.Random(11)
    pieces = ["a.b@c.de", "_x@y.z", "@", ".", "1.2.3.4", "300.1.1.1", "001.02.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "+49 ", " ", "é😀", "5", "-", "\n", "a@b", "token"]
    rows = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(1, 14)))) for i in range(400)]
    rows += [(1000, None), (1001, ""), (1002, "7" * 50000), (1003, "x" * 100000), (1004, "a.b@c" + ".d" * 20000), (None, "a@b.c"), (1005, "q@r.s " * 500)]
    got = Counter(tuple(r)[:6] for r in personal_data(texts(rows)).collect())
    assert got == Counter((i, *expected(t)) for i, t in rows)
    assert personal_data(texts([])).count() == 0


def test_credentials_are_learnt_from_votes(texts):
    draw = random.Random(2)
    secret = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(40))
    rows = [(i, f'the é token = "{secret()}" here') for i in range(50)] + [(100 + i, f"see chapter-{i}-of-the-long-manual now") for i in range(50)]
    for r in personal_data(texts(rows)).collect():
        assert r.spans == ("secret:15:55" if r.doc_id < 100 else "")


def test_no_votes():
    assert accepted_patterns({}) == []


def test_kinds_without_a_fixed_pattern(texts):
    # Made-up people, addresses and numbers, and look-alikes that are none.
    draw = random.Random(4)
    digits = lambda n: "".join(draw.choice("23456789") for _ in range(n))
    given, family = ["Anna", "Peter", "Maria", "James", "Zoltan", "Aoife"], ["Miller", "O'Brien", "Weber-Lang", "Lopez", "Müller"]
    person = lambda: f"{draw.choice(given)} {draw.choice(family)}"
    street = lambda: f"{draw.randrange(1, 999)} {draw.choice(['Oak', 'Baker', 'Old Mill'])} {draw.choice(['Street', 'Ave', 'Road'])}"
    wanted = {
        "name": [lambda: ("Contact: ", person(), ", please."), lambda: ("ask for Dr. ", person(), " there"), lambda: ("é Patient: ", person(), " (42)")],
        "address": [lambda: ("she lives at ", street(), ", Springfield 12345."), lambda: ("ship to ", street(), ", then call")],
        "local_phone": [lambda: ("call me at ", f"({digits(3)}) {digits(3)}-{digits(4)}", " tonight"), lambda: ("phone: ", f"{digits(3)}-{digits(3)}-{digits(4)}", "")],
        "id_number": [lambda: ("my SSN is ", f"1{digits(2)}-{digits(2)}-{digits(4)}", "."), lambda: ("passport no. ", f"C{digits(8)}", " expires")],
    }
    others = [
        lambda: "The Great Gatsby and Old Mill Road are titles", lambda: f"in {draw.randrange(1900, 2000)} Germany had 12 Monkeys in cinemas",
        lambda: f"part {digits(3)}-{digits(3)}-{digits(4)} fits", lambda: f"model X{digits(6)} and order 9{digits(2)}-{digits(2)}-{digits(4)} shipped", lambda: "no data here",
    ]
    rows, want = [], {}
    for kind, makers in wanted.items():
        for _ in range(60):
            before, match, after = draw.choice(makers)()
            want[len(rows)] = f"{kind}:{len(before)}:{len(before) + len(match)}"
            rows.append((len(rows), before + match + after))
    rows += [(len(rows) + i, draw.choice(others)()) for i in range(240)]
    got = {r.doc_id: {x for x in r.spans.split(",") if x} for r in personal_data(texts(rows)).collect()}
    for kind in wanted:
        found = {(i, x) for i, xs in got.items() for x in xs if x.startswith(f"{kind}:")}
        right = {(i, x) for i, x in want.items() if x.startswith(f"{kind}:")}
        assert len(found & right) >= 0.9 * len(right), (kind, "recall", sorted(right - found)[:3])
        assert len(found & right) >= 0.9 * len(found), (kind, "precision", [(rows[i][1], x) for i, x in sorted(found - right)[:5]])
