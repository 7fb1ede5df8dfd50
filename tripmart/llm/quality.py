"""Text quality from overlapping heuristics: a weak-label model trains a linear scorer."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Documents that the scorer is fitted on, about.
FITTED = 8000
#: Length of the hashed feature vector.
FEATURES = 512
#: Documents with a lower score are rejected.
LEAST_SCORE = 0.5

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_COMMON_MARKS = b".,;:'\"()?-"
_TEXT_BYTES = _UPPER + _LOWER + string.digits.encode() + b" \t\r\n" + _COMMON_MARKS + bytes(range(128, 256))
_PLAIN_WORD = re.compile(rb"(?<!\S)[(\"']?[A-Za-z\x80-\xff][a-z'\x80-\xff-]*[.,;:?!)\"']*(?!\S)")

#: Byte classes whose runs of three are the scorer's features.
_CLASSES = np.full(256, 7, dtype=np.int64)
for _i, _members in enumerate((_UPPER, _LOWER, bytes(range(128, 256)), string.digits.encode(), b" \t", b".,", b"\n\r")):
    _CLASSES[list(_members)] = _i


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


_RUN_BUCKETS = np.array([_bucket(f"run:{i}") for i in range(8 ** 3)])


@dataclass(frozen=True)
class Signals:
    """Shares that the labellers judge a text by."""

    words: int
    upper: float
    symbols: float
    repeats: float
    distinct: float
    plain: float


def signals(raw: bytes) -> Signals:
    words = raw.split()
    n = max(len(words), 1)
    letters = len(raw) - len(raw.translate(None, _UPPER + _LOWER))
    upper = len(raw) - len(raw.translate(None, _UPPER))
    return Signals(len(words), upper / max(letters, 1), len(raw.translate(None, _TEXT_BYTES)) / max(len(raw), 1),
                   sum(map(eq, words, islice(words, 1, None))) / n, len(set(words)) / n ** 0.8,
                   len(_PLAIN_WORD.findall(raw)) / n)


#: Labellers: 1 for good text, -1 for bad, 0 where one has no opinion.
LABELLERS = {
    "case": lambda s: -1 if s.upper > 0.5 else 1 if 0.0 < s.upper < 0.12 else 0,
    "symbols": lambda s: -1 if s.symbols > 0.03 else 0,
    "repeats": lambda s: -1 if s.repeats > 0.2 else 0,
    "variety": lambda s: 0 if s.words < 20 else -1 if s.distinct < 0.5 else 1,
    "plain_words": lambda s: -1 if s.plain < 0.7 else 1 if s.plain > 0.9 else 0,
    "sentences": lambda s: 1 if s.plain > 0.9 and s.repeats < 0.1 and s.symbols < 0.01 else -1,
}


def features(raw: bytes, s: Signals) -> np.ndarray:
    """Hashed features: runs of byte classes, and the labellers' shares in steps."""
    out = np.zeros(FEATURES, dtype=np.float32)
    classes = _CLASSES[np.frombuffer(raw, dtype=np.uint8)]
    if len(classes) > 2:
        runs = classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:]
        out += np.sqrt(np.bincount(_RUN_BUCKETS[runs], minlength=FEATURES) / len(runs))
    for name in ("upper", "symbols", "repeats", "distinct", "plain"):
        out[_bucket(f"{name}:{min(int(getattr(s, name) * 10), 12)}")] += 1
    return out


@dataclass(frozen=True)
class LabelModel:
    """How often each labeller gives each vote on good and on bad text."""

    share_good: float
    votes: np.ndarray  # [class, labeller, vote + 1]

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability of good text for rows of votes."""
        each = np.arange(patterns.shape[1])
        log = [np.log(p) + np.log(self.votes[c][each, patterns + 1]).sum(axis=1)
               for c, p in enumerate((1 - self.share_good, self.share_good))]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))

    def accuracies(self) -> np.ndarray:
        """Share of right votes among each labeller's votes."""
        right = (1 - self.share_good) * self.votes[0][:, 0] + self.share_good * self.votes[1][:, 2]
        wrong = (1 - self.share_good) * self.votes[0][:, 2] + self.share_good * self.votes[1][:, 0]
        return right / (right + wrong)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over vote patterns, from the majority vote on."""
    good = 1 / (1 + np.exp(-2.0 * patterns.sum(axis=1)))
    for _ in range(rounds):
        votes = np.empty((2, patterns.shape[1], 3))
        for c, weight in enumerate((counts * (1 - good), counts * good)):
            for v in (-1, 0, 1):
                votes[c, :, v + 1] = (weight[:, None] * (patterns == v)).sum(axis=0) + 1
            votes[c] /= votes[c].sum(axis=1, keepdims=True)
        share = (counts @ good + 1) / (counts.sum() + 2)
        model = LabelModel(float(share), votes)
        before, good = good, model.posterior(patterns)
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return model


def fit_scorer(x: np.ndarray, target: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> np.ndarray:
    """Logistic weights, the last one being the constant."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50))) - target
        speed = 0.9 * speed - 0.5 * (x.T @ error / max(len(x), 1) + penalty * weights)
        weights = weights + speed
    return weights


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def train(docs: DataFrame, text_col: str = "text", fitted: int = FITTED, id_col: str = "doc_id") -> tuple[LabelModel, np.ndarray]:
    """The label model of all documents, and scorer weights from `fitted` of them at most.

    Every document with words votes; only the counts of the vote patterns, 729 at
    most, reach the driver. The scorer's documents are chosen by the hash of their
    id and text, and repeated rows count once.
    """
    text = F.col(text_col).cast("string")
    docs = docs.where(text.rlike(r"\S"))

    @F.pandas_udf(T.StringType())
    def votes(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = map(signals, map(_raw, texts))
            yield pd.Series([",".join(str(vote(s)) for vote in LABELLERS.values()) for s in found], dtype=object)

    counted = docs.select(votes(text).alias("votes")).groupBy("votes").count().toPandas()
    patterns = np.array([list(map(int, v.split(","))) for v in counted["votes"]], dtype=np.int64).reshape(-1, len(LABELLERS))
    counts = counted["count"].to_numpy(float)
    model = fit_label_model(patterns, counts)

    @F.pandas_udf("votes string, features binary")
    def examples(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = [(raw, signals(raw)) for raw in map(_raw, texts)]
            yield pd.DataFrame({"votes": [",".join(str(vote(s)) for vote in LABELLERS.values()) for _, s in rows],
                                "features": [features(raw, s).tobytes() for raw, s in rows]})

    share = F.pmod("place", F.lit(1 << 52)) / (1 << 52)
    chosen = share < min(1.0, fitted / max(counts.sum(), 1))
    sample = (docs.select(F.xxhash64(id_col, text).alias("place"), text.alias("text")).where(chosen).dropDuplicates(["place"])
              .select("place", examples("text").alias("e")).orderBy("place").limit(fitted).select("e.*").toPandas())
    if sample.empty and counts.sum():
        raise RuntimeError("no text was chosen to fit the scorer on")
    x = np.frombuffer(b"".join(sample["features"]), dtype=np.float32).reshape(-1, FEATURES)
    seen = np.array([list(map(int, v.split(","))) for v in sample["votes"]], dtype=np.int64).reshape(-1, len(LABELLERS))
    return model, fit_scorer(x, model.posterior(seen))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability of good text; 0 for null text and text without words."""
    @F.pandas_udf(T.DoubleType())
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            out = []
            for raw in map(_raw, texts):
                s = signals(raw)
                value = float(features(raw, s) @ weights[:-1] + weights[-1])
                out.append(1 / (1 + np.exp(-np.clip(value, -50, 50))) if s.words else 0.0)
            yield pd.Series(out, dtype=float)

    return score(text.cast("string"))


def classify(docs: DataFrame, text_col: str = "text", fitted: int = FITTED, least: float = LEAST_SCORE,
             score_col: str = "quality_score", kept_col: str = "kept", id_col: str = "doc_id") -> DataFrame:
    """docs with a quality score and whether it is at least `least`.

    Every row stays, repeated ones too; equal texts get equal scores.
    """
    _, weights = train(docs, text_col, fitted, id_col)
    scored = docs.withColumn(score_col, quality_score(F.col(text_col), weights))
    return scored.withColumn(kept_col, F.col(score_col) >= least)
