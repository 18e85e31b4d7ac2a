"""Ranked documents against a score computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from saleslake.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(documents, items):
    bags = [(i, Counter(WORD.findall(text.translate(LOWER)))) for i, text in documents if text]
    bags = [(i, bag) for i, bag in bags if bag]
    count, total = len(bags), sum(sum(bag.values()) for _, bag in bags)
    uses = Counter(term for _, bag in bags for term in bag)
    result = set()
    for item, text in set(items):
        scores = []
        for i, bag in bags:
            m, score = 25 + 75 * sum(bag.values()) * count // total, 0
            for term, repeats in Counter(WORD.findall((text or "").translate(LOWER))).items():
                if term in bag:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * uses[term] + 1)))
                    score += repeats * weight * (1000000000 * bag[term] // (1000 * bag[term] + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        result |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1)}
    return result


@pytest.mark.parametrize("block_terms", [1 << 14, 20])
def test_equals_scores_of_single_documents(spark, texts, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    rng = random.Random(3)
    vocabulary = ["Ab", "cd", "É1", "x-y", "the", "The", "7", " ", "zz", "q_r", "long", "tail", "w\u0000v", "été"]
    documents = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 8, 60])))) for i in range(150)]
    documents += [(1000 - i, "the same old long tail") for i in range(40)]
    documents += [(2000, None), (2001, ""), (2002, " .,! "), (2003, "the " * 300000), (None, "zz the long tail")]
    items = [(i, " ".join(rng.choices(vocabulary + ["absent"], k=rng.choice([1, 4, 12])))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "nowhere"), (53, "old tail"), (53, "old tail"), (54, "THE the zz")]
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, query long")
    got = [tuple(r) for r in lexical_search.search(texts(documents).repartition(6), queries).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(documents, items)


def test_empty_tables(spark, texts):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(texts([]), queries).count() == 0
    assert lexical_search.search(texts([(1, "a")]), queries.limit(0)).count() == 0
    assert lexical_search.search(texts([(1, "b")]), queries).count() == 0
