import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import lexical_search
from tripmart.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, k):
    counts = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counts), sum(n for *_, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for i, c, n in counts:
            m = 75 + 25 * n * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def spark_rank(spark, docs, items, k):
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(map(tuple, got.collect()))


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_equals_a_plain_ranking(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS", at_once)
    rng = random.Random(1)
    vocabulary = [a + b for a in "bcdfghklm" for b in ["a", "e", "É", "ou", "7"]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return " ".join(w.title() if rng.random() < 0.2 else w for w in rng.choices(vocabulary, weights, k=n)) + rng.choice([".", "", "-x"])

    docs = [(i, text(rng.choice([1, 5, 30, 300]))) for i in range(300)] + [(900 - i, "ba be") for i in range(30)] + [(950, None), (951, " . ")]
    items = [(i, text(n)) for i, n in enumerate([1, 3, 10, 40, 200])] + [(7, "nowhere"), (8, None), (3, None)]
    assert spark_rank(spark, docs, items, 6) == plain(docs, items, 6)


def test_many_terms_and_few_groups_are_searched_exactly():
    rng = np.random.default_rng(0)
    lists = [np.unique(rng.integers(0, 500, size=rng.integers(1, 400))) for _ in range(90)]
    held = {t: (d, rng.integers(1, 10 ** 6, size=len(d))) for t, d in enumerate(lists)}

    class Held:
        of = staticmethod(held.__getitem__)

    query = lexical_search._Query(list(range(90)), [1] * 90, rng.integers(0, 9000, size=90))
    score = np.zeros(500, dtype=np.int64)
    for t, (d, c) in held.items():
        score[d] += query.weights[t] * c
    ids = rng.permutation(500)
    doc, got = lexical_search._best(query, Held, ids, 20)
    want = np.lexsort((ids, -score))[:20]
    assert doc.tolist() == want.tolist() and got.tolist() == score[want].tolist()


def test_odd_rows(spark):
    docs = [(None, "harbor light"), (4, "harbor light"), (4, "harbor light"), (5, "meadow"), (6, "meadow"), (7, "copper")]
    got = spark_rank(spark, docs[1:], [(1, "harbor"), (1, "harbor"), (2, "meadow")], 5)
    assert [r[:3] for r in got] == [(1, 1, 4), (1, 2, 4), (2, 1, 5), (2, 2, 6)]
    last = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(None, "harbor")], "item_id long, text string"), 5)
    assert [r.doc_id for r in last.orderBy("rank").collect()] == [4, 4, None]
    assert spark_rank(spark, [], [(1, "harbor")], 5) == [] == spark_rank(spark, docs[1:], [], 5)
