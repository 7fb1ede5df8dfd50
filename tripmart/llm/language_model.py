"""Scores of texts under a small causal self-attention model of subword pieces.

The model predicts a piece from those before it in steps: by attention over the context
the group of the piece's class and then its class, and last the piece within its class,
by its share in all training texts. Frequent pieces have a class of their own.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tables import saved, spread_for_join

#: How the byte-level tokenizer cuts text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces fall into GROUP groups of GROUP classes. The last TAIL classes share the rarer pieces.
GROUP, TAIL = 32, 128
CLASSES = GROUP ** 2
#: Pieces in a context window. Windows overlap by half.
WINDOW = 16
WIDTH = 16
#: Training goes over ROUNDS different shares of the training documents, which together are all of them.
ROUNDS, SHARE = 2, 1 / 2
#: Windows that training learns from at once, and that are scored at once.
BATCH, SCORED = 128, 512
#: Frequent words whose counts every task holds, and their greatest length in bytes.
HELD_WORDS, HELD_BYTES = 100_000, 64
#: Words that a task counts before it passes the counts on.
REMEMBERED = 200_000
#: Texts whose tokens and pieces a task holds at once.
READ = 500

_LOWER = bytes(range(256)).lower()
_PIECES = np.dtype("u2")


def tokens_of(text: str | None) -> list[bytes]:
    """Runs of text between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that the model never learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def score_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                rounds: int = ROUNDS, share: float = SHARE) -> DataFrame:
    """log10 probabilities of every text, by single tokens and by the model.

    Returns id, held_out, n_tokens, n_known, train_tokens, base_score and score. Tokens
    are words and one end of text. base_score adds up the smoothed frequency of each
    token among the training tokens, of which n_known are found.

    Null text counts as empty and consists of its end. A null id counts as empty text
    where documents are dealt. Every row of docs gets a row, repeated ones too; other
    columns are ignored. tokenizer_path, a byte-level rank file, must be readable on
    every executor.
    """
    text = F.col(text_col).cast("string")
    counts = saved(count_tokens(docs.where(~held_out(F.col(id_col))), text_col), "token-counts")
    trained = docs.where(~held_out(F.col(id_col))).count()  # Each has one end.
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = n + trained, v + (trained > 0)
    usual = F.octet_length("word") <= HELD_BYTES
    frequent = {r.word.encode(): r.n for r in counts.where(usual).orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()}

    @F.pandas_udf("n_tokens long, held long, base double, rare array<string>, pieces binary")
    def read(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(tokenizer_path, {w: _base(c, n, v) for w, c in frequent.items()})
        for texts in parts:
            yield from reader.read_all(texts)

    tokens = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                               held_out(F.col(id_col)).alias("held_out"), read(text).alias("r"))
                   .select("row", "id", "held_out", "r.*"), "document-pieces")
    rare = tokens.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    unheld = rare.groupBy("row").agg(F.count("n").alias("found"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / (n + 0.5 * (v + 1)))).alias("rest"))

    model = train(tokens.where("not held_out").select("row", "pieces"), rounds, share)
    scored = tokens.select("row", "id", "held_out", "n_tokens", "held", "base", _score(F.col("pieces"), model).alias("score"))
    end = F.lit(_base(trained, n, v))
    return scored.join(spread_for_join(unheld), "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("held") + F.coalesce("found", F.lit(0)) + int(trained > 0)).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0)) + end).alias("base_score"), "score")


def _base(count: int, n: int, v: int) -> float:
    return math.log10((count + 0.5) / (n + 0.5 * (v + 1)))


def count_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) for every word of the texts."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for part in parts:
            for text in part["text"]:
                found.update(tokens_of(text))
                if len(found) >= REMEMBERED:
                    yield _counted(found)
                    found.clear()
        yield _counted(found)

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _counted(found: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": pd.Series([w.decode() for w in found], dtype=object), "n": pd.Series(list(found.values()), dtype="int64")})


class _Reader:
    """Cuts texts into tokens and pieces, and adds up the scores of the words that the task holds."""

    def __init__(self, path: str, scores: dict[bytes, float]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.end, self.scores = len(ranks), scores

    def read_all(self, texts: pd.Series) -> Iterator[pd.DataFrame]:
        """What read() finds in each text, some texts at a time, as it takes more memory than they do."""
        for at in range(0, len(texts), READ):
            found = [self.read(t) for t in texts.iloc[at:at + READ]]
            yield pd.DataFrame(found, columns=["n_tokens", "held", "base", "rare", "pieces"])

    def read(self, text: str | None) -> tuple:
        words = tokens_of(text)
        found = list(map(self.scores.get, words))
        rare = [w.decode() for w, score in zip(words, found, strict=True) if score is None]
        base = sum([score for score in found if score is not None])
        pieces = self.encoding.encode_ordinary(b"".join([b" " + w for w in words]).decode())
        return len(words) + 1, len(words) - len(rare), float(base), rare, array("H", [*pieces, self.end]).tobytes()


@dataclass
class Model:
    """The class and share of each piece, class pair frequencies, and the attention weights."""

    of: np.ndarray  # Piece to class.
    within: np.ndarray  # Log share of a piece in its class.
    pairs: np.ndarray  # Log shares after each class: of each group, then of the classes in each group.
    weights: dict[str, np.ndarray]

    def projections(self) -> tuple[np.ndarray, np.ndarray]:
        """Query, key, value and own part of each class and each place, side by side."""
        every = np.hstack([self.weights[n] for n in ("query", "key", "value", "own")])
        return self.weights["class"] @ every, self.weights["place"] @ every

    def context(self, inputs: np.ndarray, first: int, projections: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Masked attention over windows of classes: for each place from `first` on, what comes next."""
        classes, places = projections
        q, k, v, own = np.split(classes[inputs] + places, 4, axis=2)
        q = q[:, first:]
        scores = q @ k.transpose(0, 2, 1)
        scores *= np.float32(1 / math.sqrt(WIDTH))
        np.clip(scores, -60, 60, out=scores)
        np.exp(scores, out=scores)
        scores *= _MASK[first:]
        scores /= scores.sum(axis=2, keepdims=True)
        return np.tanh(own[:, first:] + scores @ v), q, k, v, scores

    def logits(self, state: np.ndarray, before: np.ndarray, group: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Of all groups, and, for the rows in the order of their next group, of all classes in it."""
        out = np.empty((2, len(state), GROUP), dtype=np.float32)
        np.matmul(state, self.weights["next"][0], out=out[0])
        out[0] += self.pairs[0][before]
        state, before, group = state[order], before[order], group[order]
        for g, rows in _runs(group):
            np.matmul(state[rows], self.weights["next"][g + 1], out=out[1, rows])
        out[1] += self.pairs[group + 1, before]
        return out

    def log_shares(self, state: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Log probability of each class in `after`, given the class before it and the attention's state."""
        group, member = np.divmod(after, GROUP)
        order, rows = np.argsort(group, kind="stable"), np.arange(len(after))
        logits = self.logits(state, before, group, order)
        chosen = np.stack([logits[0, rows, group], logits[1, rows, member[order]]])
        np.exp(logits, out=logits)
        out, within = chosen - np.log(logits.sum(axis=2))
        out[order] += within
        return out


def _runs(group: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group with its rows, which lie together."""
    ends = np.cumsum(np.bincount(group, minlength=GROUP)).tolist()
    return ((g, slice(start, end)) for g, (start, end) in enumerate(pairwise([0, *ends])) if end > start)


#: A place attends to itself and the places before it.
_MASK = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))


def windows(lengths: np.ndarray, batch: int = BATCH) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Batches of windows over texts laid end to end: (first, places, scored).

    Each place is scored in one window: the first window of a text scores all of its
    places (first is 0), later ones their second half, so that half a window of
    context is known. scored marks the places from `first` on that a text still has.
    """
    half = WINDOW // 2
    begin = np.cumsum(lengths) - lengths
    later = np.maximum(0, -(-lengths // half) - 2)
    text = np.repeat(np.arange(len(lengths)), later)
    number = np.arange(len(text)) - np.repeat(np.cumsum(later) - later, later) + 1
    for first, of, start in ((0, np.arange(len(lengths)), np.zeros(len(lengths), dtype=int)), (half, text, number * half)):
        for at in range(0, len(of), batch):
            some = of[at:at + batch]
            within = start[at:at + batch, None] + np.arange(WINDOW)
            inside = within < lengths[some][:, None]
            yield first, begin[some][:, None] + np.where(inside, within, 0), inside[:, first:]


def _laid_out(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pieces, for each the one before it (the end of text at a start), and the texts' lengths."""
    after = np.frombuffer(b"".join(pieces), dtype=_PIECES)
    lengths = np.array([len(p) // 2 for p in pieces])
    before = np.roll(after, 1)  # Every text ends with the end of text, so this holds at starts too.
    return after, before, lengths


def _batches(texts: Iterable[bytes], size: int) -> Iterator[list[bytes]]:
    """The texts in lists of about so many pieces."""
    held, pieces = [], 0
    for text in texts:
        held.append(text)
        pieces += len(text) // 2
        if pieces >= size:
            yield held
            held, pieces = [], 0
    if held:
        yield held


def train(tokens: DataFrame, rounds: int = ROUNDS, share: float = SHARE) -> Model:
    """Fit the model to documents (row, pieces).

    Piece and class pair frequencies come from all of them. The attention weights are
    trained in rounds, each on another share of the documents: every task improves
    its own copy on the windows it reads, and the copies' mean starts the next round.
    With the usual settings every document is learned from once.
    """
    counts = _totals(tokens, lambda after, before: after, 1 << 16)
    of, within = _classes(counts)
    pairs = _totals(tokens, lambda after, before: of[before] * CLASSES + of[after], CLASSES ** 2).reshape(CLASSES, CLASSES)
    single = pairs.sum(axis=0) + 0.5
    single /= single.sum()
    pairs = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
    model = Model(of, within, _log_steps(pairs), _first_weights())
    for n in range(rounds):
        place = F.pmod(F.xxhash64("row", F.lit("training")), F.lit(1 << 40)) / (1 << 40)
        model.weights = _trained(tokens.where((place >= n * share) & (place < (n + 1) * share)), model)
    return model


def _log_steps(pairs: np.ndarray) -> np.ndarray:
    """Log shares of each group and of each class in its group, from those of all classes."""
    groups = pairs.reshape(len(pairs), GROUP, GROUP)
    return np.log(np.concatenate([groups.sum(axis=2)[None], groups.transpose(1, 0, 2)])).astype(np.float32)


def _totals(tokens: DataFrame, number, size: int) -> np.ndarray:
    """How often each number comes up among all pairs of pieces; size bounds what reaches the driver."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, dtype=np.int64)
        for texts in _batches((t for part in parts for t in part["pieces"]), 1 << 18):
            after, before, _ = _laid_out(texts)
            total += np.bincount(number(after, before), minlength=size)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"number": some, "n": total[some]})

    out = np.zeros(size)
    found = tokens.select("pieces").mapInPandas(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n")).toPandas()
    out[found["number"].to_numpy(np.int64)] = found["n"]
    return out


def _classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A class for each piece and its log share there; a piece never seen counts as half of one."""
    order = np.argsort(-counts, kind="stable")
    weight = counts + 0.5
    of = np.empty(len(counts), dtype=np.int64)
    own = CLASSES - TAIL
    of[order[:own]] = np.arange(own)
    rest = np.cumsum(weight[order[own:]])
    of[order[own:]] = own + np.minimum(TAIL - 1, (TAIL * (rest - weight[order[own:]]) / rest[-1]).astype(int))
    return of, np.log(weight / np.bincount(of, weights=weight, minlength=CLASSES)[of]).astype(np.float32)


def _first_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    shapes = {"class": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), **{n: (WIDTH, WIDTH) for n in ("query", "key", "value", "own")}}
    out = {n: (rng.normal(size=s) / (4 if n in ("class", "place") else math.sqrt(WIDTH))).astype(np.float32) for n, s in shapes.items()}
    return out | {"next": np.zeros((GROUP + 1, WIDTH, GROUP), dtype=np.float32)}


def _trained(tokens: DataFrame, model: Model) -> dict[str, np.ndarray]:
    names = list(model.weights)

    def improve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, steps = Trainer(model), 0
        for texts in _batches((t for part in parts for t in part["pieces"]), 1 << 16):
            steps += own.learn(texts)
        if steps:
            yield pd.DataFrame({"steps": [steps], "weights": [np.concatenate([own.model.weights[n].ravel() for n in names])]})

    copies = tokens.select("pieces").mapInPandas(improve, "steps long, weights array<float>")
    mean = (copies.select("steps", F.posexplode("weights").alias("place", "w")).groupBy("place")
            .agg((F.sum(F.col("w") * F.col("steps")) / F.sum("steps")).alias("w")).toPandas().sort_values("place"))
    if mean.empty:
        return model.weights
    flat, out = mean["w"].to_numpy(np.float32), {}
    for name in names:
        shape = model.weights[name].shape
        out[name], flat = flat[:math.prod(shape)].reshape(shape), flat[math.prod(shape):]
    return out


class Trainer:
    """One task's copy of the model, improved by Adam on batches of windows."""

    def __init__(self, model: Model, rate: float = 0.005):
        self.model = Model(model.of, model.within, model.pairs, {n: w.copy() for n, w in model.weights.items()})
        self.rate, self.steps = rate, 0
        self.mean = {n: np.zeros_like(w) for n, w in model.weights.items()}
        self.square = {n: np.zeros_like(w) for n, w in model.weights.items()}

    def learn(self, texts: list[bytes]) -> int:
        after, before, lengths = _laid_out(texts)
        batches = list(windows(lengths))
        for i in np.random.default_rng(len(after)).permutation(len(batches)):
            first, places, scored = batches[i]
            self._step(self.model.of[before[places]], self.model.of[after[places[:, first:][scored]]], first, scored)
        return len(batches)

    def _step(self, inputs: np.ndarray, targets: np.ndarray, first: int, scored: np.ndarray) -> None:
        w = self.model.weights
        x = w["class"][inputs] + w["place"]
        state, q, k, v, attention = self.model.context(inputs, first, self.model.projections())
        known, rows = state[scored], np.arange(len(targets))
        group, member = np.divmod(targets, GROUP)
        order = np.argsort(group, kind="stable")
        error = self.model.logits(known, inputs[:, first:][scored], group, order)
        np.exp(error, out=error)
        error /= error.sum(axis=2, keepdims=True)
        error[0, rows, group] -= 1
        error[1, rows, member[order]] -= 1
        error /= len(targets)
        slope = {"next": np.zeros_like(w["next"])}
        slope["next"][0] = known.T @ error[0]
        d_known = error[0] @ w["next"][0].T
        known, d_within = known[order], np.empty_like(known)
        for g, those in _runs(group[order]):
            slope["next"][g + 1] = known[those].T @ error[1, those]
            np.matmul(error[1, those], w["next"][g + 1].T, out=d_within[those])
        d_known[order] += d_within
        d_state = np.zeros_like(state)
        d_state[scored] = d_known
        d_state *= 1 - state ** 2
        d_attention = d_state @ v.transpose(0, 2, 1)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=2, keepdims=True)) / np.float32(math.sqrt(WIDTH))
        d_x = np.zeros_like(x)
        for name, d, start in (("own", d_state, first), ("query", d_scores @ k, first), ("value", attention.transpose(0, 2, 1) @ d_state, 0),
                               ("key", d_scores.transpose(0, 2, 1) @ q, 0)):
            d = d.reshape(-1, WIDTH)
            slope[name] = x[:, start:].reshape(-1, WIDTH).T @ d
            d_x[:, start:] += (d @ w[name].T).reshape(len(x), -1, WIDTH)
        slope["place"] = d_x.sum(axis=0)
        cells = inputs.reshape(-1, 1) * WIDTH + np.arange(WIDTH)
        slope["class"] = np.bincount(cells.ravel(), weights=d_x.ravel(), minlength=CLASSES * WIDTH).reshape(CLASSES, WIDTH)
        self.steps += 1
        for name, d in slope.items():
            self.mean[name] += 0.1 * (d - self.mean[name])
            self.square[name] += 0.01 * (d * d - self.square[name])
            size = np.sqrt(self.square[name] / (1 - 0.99 ** self.steps)) + 1e-8
            w[name] -= self.rate * (self.mean[name] / (1 - 0.9 ** self.steps) / size).astype(np.float32)


def log10_probabilities(texts: list[bytes], model: Model) -> np.ndarray:
    """log10 probability of each text, given as its pieces."""
    after, before, lengths = _laid_out(texts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    classes_before, classes_after = model.of[before], model.of[after]
    total = np.bincount(text, weights=model.within[after], minlength=len(texts))
    projections = model.projections()
    for first, places, scored in windows(lengths, SCORED):
        state = model.context(classes_before[places], first, projections)[0][scored]
        here = places[:, first:][scored]
        found = model.log_shares(state, classes_before[here], classes_after[here])
        total += np.bincount(text[here], weights=found, minlength=len(texts))
    return total / math.log(10)


def _score(pieces: Column, model: Model) -> Column:
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            done = [log10_probabilities(texts, model) for texts in _batches(part, 1 << 16)]
            yield pd.Series(np.concatenate(done) if done else [], dtype=float)

    return score(pieces)
