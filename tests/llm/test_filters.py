"""Quality rules, decontamination, line dedup and near duplicates against plain brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from saleslake.llm.contamination import contamination
from saleslake.llm.line_dedup import LEAST, RUN, without_repeated_lines
from saleslake.llm.near_duplicates import near_duplicate_groups
from saleslake.llm.quality_rules import keep_good, rule_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made-up odd rows: NULL, empty, blank, other white space, repeated ids and rows.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a"), (904, "A b\x0bc\x0cd"), (905, "é è"), (905, "é è"), (905, "zwei Texte"), (None, "x y z"), (906, "\n\n")]


def prose(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}é" if draw.random() < 0.1 else f"Wo{draw.randrange(vocabulary)}" for _ in range(n)]


def some_documents():
    base = prose(1, 300)
    rows = [(i, " ".join(prose(100 + i, 60 + i))) for i in range(40)]
    rows += [(100 + i, " ".join(base[: 300 - i * 9] + prose(i, i * 9))) for i in range(12)]
    rows += [(200 + i, " ".join(base)) for i in range(5)] + [(300, "ha " * 200), (301, "## ** " * 60)]
    return rows + ODD


def test_rule_report(texts):
    got = Counter(tuple(r) for r in rule_report(texts(some_documents())).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    want = Counter()
    for doc_id, text in some_documents():
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        want[doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed] += 1
    assert got == want


def test_good_documents_stay_whole(texts):
    documents = texts(some_documents())
    kept = keep_good(documents)
    assert kept.schema == documents.schema
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(40)) <= ids and not ids & {300, 301, 900, 901, 902, None}
    assert keep_good(texts([])).count() == 0


def test_contamination(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = some_documents()
    items = [(1, rows[3][1][:90]), (2, rows[3][1][40:200]), (10, "w1, w2"), (3, None), (4, ""), (5, " ".join(prose(1, 300)[50:60])), (5, "repeated id"), (6, "é È"), (7, "x-y-z")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = Counter(tuple(r) for r in contamination(texts(rows), benchmark).collect())
    want = Counter()
    for doc_id, text in rows:
        words, hit, found = low(text), set(), set()
        for item_id, item in items:
            item = low(item)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item_id))
        want[doc_id, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)] += 1
    assert got == want and any(r[2] for r in got)
    assert contamination(texts([]), benchmark).count() == 0
    assert not contamination(texts(rows), benchmark.limit(0)).where("contaminated").count()


def test_contamination_with_few_words(spark, texts):
    # So few different words that least hashes tie within windows and windows recur within texts.
    draw = random.Random(8)
    some = lambda n, kinds: [f"v{draw.randrange(kinds)}" for _ in range(n)]
    items = [(i, some(draw.choice([1, 4, 5, 9, 10, 11, 14, 40]), 2 + i % 5)) for i in range(30)]
    rows = [(i, some(draw.randrange(40), 2 + i % 5)) for i in range(150)]
    for i in range(0, 150, 3):
        item = items[i % 30][1]
        rows[i][1][5:5] = item[draw.randrange(3) :]
    got = {r.doc_id: (r.n_hit, r.n_items) for r in contamination(texts([(i, " ".join(t)) for i, t in rows]), spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")).collect()}
    want = {}
    for doc_id, words in rows:
        hit, found = set(), set()
        for item_id, item in items:
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            at = [i for i in range(len(words) - size + 1) if tuple(words[i : i + size]) in windows]
            hit |= {i + j for i in at for j in range(size)}
            found |= {item_id} if at else set()
        want[doc_id] = (len(hit), len(found))
    assert got == want


def test_line_dedup(texts):
    draw = random.Random(5)
    rows = [(i, "\n".join(draw.choice(["", " "]) if draw.random() < 0.1 else f"line {draw.randrange(9)}" for _ in range(draw.randrange(1, 25)))) for i in range(60)]
    rows += ODD + [(950, "p\nq\nr\ns"), (951, " p\nq\r\n\nr\nother")]
    order = sorted({(i, t) for i, t in rows if t is not None and i is not None})
    seen, dead = set(), defaultdict(set)
    for doc_id, text in order:
        full = [(x.strip(" \r\t"), i) for i, x in enumerate(text.split("\n")) if x.strip(" \r\t")]
        for i in range(len(full) - RUN + 1):
            key = tuple(x for x, _ in full[i : i + RUN])
            if key in seen:
                dead[doc_id, text] |= {n for _, n in full[i : i + RUN]}
            seen.add(key)
        run = []
        for line, n in [*full, ("", None)]:
            if n in dead[doc_id, text]:
                run.append((line, n))
                continue
            if sum(len(line.split()) for line, _ in run) < LEAST:
                dead[doc_id, text] -= {n for _, n in run}
            run = []
    want = Counter((i, None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in dead[i, t])) for i, t in rows)
    got = without_repeated_lines(texts(rows))
    assert Counter((r.doc_id, r.text) for r in got.collect()) == want and any(dead.values())
    assert got.columns == [*texts([]).columns, "_deleted_lines"]
    assert without_repeated_lines(texts([])).count() == 0


def test_line_dedup_of_short_runs_with_many_words(texts):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    long, half, other, short, unspaced = words("a", 50), words("b", 25), words("c", 25), words("d", 49), "\u6f22\u5b57" * 25
    rows = [(1, long), (2, f"{half}\n\n{other}\n{short}"), (3, unspaced), (4, long), (5, f"new\n{long} \nend"), (6, f"x\n{half}\n{other}"), (7, f"{other}\n{half}"), (8, short), (9, unspaced), (10, unspaced[1:])]
    got = {r.doc_id: (r.text, r._deleted_lines) for r in without_repeated_lines(texts(rows)).collect()}
    want = {i: (t, 0) for i, t in rows} | {4: ("", 1), 5: ("new\nend", 1), 6: ("x", 2), 9: ("", 1)}
    assert got == want


def test_line_dedup_keeps_short_runs(texts):
    ending = "            }\n        }\n    }\n"
    rows = [(1, f"first();\n{ending}"), (2, f"second();\n{ending}"), (3, f"third();\n{ending}return the sum of all the values\n"), (4, f"fourth();\n{ending}return the sum of all the values\n")]
    got = {r.doc_id: r.text for r in without_repeated_lines(texts(rows)).collect()}
    assert got == dict(rows[:3]) | {4: "fourth();\n"}


def expected_groups(rows):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        least[g] += [doc_id] * (doc_id is not None)
    return Counter((d, len(s), min(least[g], default=None), d is not None and d == min(least[g])) for (d, _), s, g in zip(rows, sets, group))


def test_near_duplicates(texts):
    rows = some_documents()
    assert Counter(tuple(r) for r in near_duplicate_groups(texts(rows)).collect()) == expected_groups(rows)
    assert near_duplicate_groups(texts([])).count() == 0


def test_near_duplicates_that_no_centre_links(texts):
    # Each text has its own window of one long passage: only neighbours are similar enough.
    base, rows = prose(3, 700, 5000), []
    for i in range(40):
        at = random.Random(i).randrange(500)
        rows.append((i, " ".join(base[at : at + 200])))
    want = expected_groups(rows)
    assert 1 < sum(kept for *_, kept in want) < 20
    assert Counter(tuple(r) for r in near_duplicate_groups(texts(rows)).collect()) == want
