import math
import os
import re
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripmart.llm import language_model as lm

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def ranks(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.tiktoken")


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w] + [None]


def test_token_counts_equal_a_plain_count(spark, documents, ranks, monkeypatch):
    monkeypatch.setattr(lm, "HELD_WORDS", 2)
    texts = ["Harbor light x harbor", "light Ünder ünder\x0bÜNDER", None, "", " \n", "harbor " * 3000, "y" * 5000, "light", "once", "ember harbor"]
    rows = [(i, texts[i % len(texts)]) for i in range(40)] + [(3, "light"), (None, "harbor new")]

    def held(i):
        return zlib.crc32(("" if i is None else str(i)).encode()) % 5 == 1

    counts = Counter(t for i, text in rows if not held(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), held(i), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n,
                   round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 6)) for i, t in rows)
    got = lm.score_texts(documents(rows), ranks).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert lm.score_texts(documents([]), ranks).count() == 0


def model(seed=0):
    rng = np.random.default_rng(seed)
    of, within = lm._classes(rng.integers(0, 50, size=1 << 16).astype(float))
    weights = {n: rng.normal(size=w.shape).astype(np.float32) / 3 for n, w in lm._first_weights().items()}
    return lm.Model(of, within, lm._log_steps(rng.dirichlet(np.ones(lm.CLASSES), size=lm.CLASSES)), weights)


def test_probabilities_of_all_pieces_add_up_to_one():
    m = model()
    state = np.tile(np.random.default_rng(1).normal(size=lm.WIDTH).astype(np.float32), (lm.CLASSES, 1))
    shares = np.exp(m.log_shares(state, np.full(lm.CLASSES, 7), np.arange(lm.CLASSES)))
    assert shares.sum() == pytest.approx(1, abs=1e-4)
    assert np.bincount(m.of, weights=np.exp(m.within)) == pytest.approx(np.ones(lm.CLASSES), abs=1e-4)


def test_every_place_is_scored_once_and_only_by_what_comes_before():
    lengths = np.array([1, 5, lm.WINDOW, lm.WINDOW + 1, 100, 8, 0 + 9])
    scored = np.concatenate([places[:, first:][mask] for first, places, mask in lm.windows(lengths)])
    assert sorted(scored) == list(range(lengths.sum()))
    m, rng = model(), np.random.default_rng(2)
    inputs = rng.integers(0, lm.CLASSES, size=(1, lm.WINDOW))
    changed = inputs.copy()
    changed[0, 10] += 1 if changed[0, 10] == 0 else -1
    a, b = (m.context(x, 0, m.projections())[0][0] for x in (inputs, changed))
    assert np.array_equal(a[:10], b[:10]) and not np.allclose(a[10:], b[10:])


def test_slopes_point_downhill():
    m, rng = model(), np.random.default_rng(3)
    text = rng.integers(0, 300, size=200).astype("u2")
    text[-1] = 0
    before = lm.log10_probabilities([text.tobytes()], m)[0]
    own = lm.Trainer(m, rate=0.002)
    for _ in range(10):
        own.learn([text.tobytes()])
    assert lm.log10_probabilities([text.tobytes()], own.model)[0] > before + 1


def test_attention_learns_from_every_document(spark):
    text = np.array([5, 7, 9, 0], dtype="u2").tobytes()
    for row in range(4):
        trained = lm.train(spark.createDataFrame([(row, bytearray(text))], "row long, pieces binary"))
        assert trained.weights["next"].any()


def test_attention_predicts_unseen_texts_better_than_pairs_alone(spark, corpus_dir, ranks):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    pairs, attention = (lm.score_texts(docs, ranks, rounds=r, share=0.5).where("held_out").agg(F.sum("score")).first()[0] for r in (0, 2))
    assert attention > pairs


def test_texts_are_read_some_at_a_time(ranks):
    texts = pd.Series([f"Harbor {n}" for n in range(2 * lm.READ + 1)])
    parts = list(lm._Reader(ranks, {b"harbor": -1.0}).read_all(texts))
    assert [len(p) for p in parts] == [lm.READ, lm.READ, 1]
    assert [r for p in parts for (r,) in p["rare"]] == [str(n) for n in range(len(texts))]


def test_class_probabilities_follow_both_choices():
    m, rng = model(), np.random.default_rng(4)
    state = rng.normal(size=(50, lm.WIDTH)).astype(np.float32)
    before, after = rng.integers(0, lm.CLASSES, size=(2, 50))

    def log_share(n, row, option):
        logits = state[row] @ m.weights["next"][n] + m.pairs[n][before[row]]
        return logits[option] - np.log(np.exp(logits).sum())

    want = [log_share(0, r, a // lm.GROUP) + log_share(a // lm.GROUP + 1, r, a % lm.GROUP) for r, a in enumerate(after)]
    assert m.log_shares(state, before, after) == pytest.approx(np.array(want), abs=1e-4)
