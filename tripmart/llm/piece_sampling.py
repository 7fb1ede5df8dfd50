"""Sampled subword segmentations that decode to exactly the text they came from."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Sharpens piece probabilities: at 0 all segmentations are alike, high values
#: almost always give the likeliest one.
ALPHA = 1.0
#: Lattice edges that a task remembers before it starts over (some 150 MB).
REMEMBERED_EDGES = 2_500_000
#: Longest word whose lattice is built together with those of other words.
SHORT_WORD = 40
#: Lattice nodes built at a time.
BATCH_NODES = 20_000
#: Words sampled at a time.
BATCH_WORDS = 100_000
#: Stands for a text's own SPACE characters, which must not decode to blanks; no
#: word holds a blank.
LITERAL = " "


class PieceModel:
    """The pieces of a SentencePiece model, with probabilities by rank.

    A model trained by merges stores ranks, not probabilities; the piece of rank
    r gets a weight of (r + 2) ** -alpha. Characters without a piece of their own
    are written as the pieces of their UTF-8 bytes.
    """

    def __init__(self, path: str, alpha: float = ALPHA):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        self.pieces = {model.id_to_piece(i): (i, (rank + 2.0) ** -alpha) for rank, i in enumerate(plain)}
        self.rare = (len(ids) + 2.0) ** -alpha
        self.longest = max(map(len, self.pieces))
        self.steps, self.step_to, self.node_id, self.node_weight = self._trie()
        self.size = len(ids)
        self.written = [b""] * self.size
        for value, i in self.bytes.items():
            self.written[i] = bytes([value])
        for piece, (i, _) in self.pieces.items():
            self.written[i] = piece.replace(SPACE, " ").encode()

    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted (node, next character) keys with the node each leads to, and every node's piece."""
        nodes = {"": 0}
        for piece in self.pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        steps = np.array([nodes[p[:-1]] << 21 | ord(p[-1]) if p else -1 for p in nodes], np.int64)
        order = np.argsort(steps)
        found = [self.pieces.get(p, (0, 0.0)) for p in nodes]
        return steps[order], order, np.array([i for i, _ in found], np.int32), np.array([w for _, w in found])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids came from; the first blank is the model's own."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class Lattices(dict):
    """Word -> its last lattice node, with the forward-filtered edges of all words.

    Node n's edges lie together in key order; an edge's key is n plus the summed
    probability of the edges up to it, so one search finds a sampled edge.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.nodes = 0
        self.new: tuple[list[float], list[int], list[int]] = ([], [], [])
        self.built: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.keys, self.back, self.ids = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32)

    def learn(self, words: set[str]) -> None:
        """Builds the lattices of all new words up to SHORT_WORD together; longer ones come one by one."""
        self.arrays()  # so that longer words of an earlier call come before the new ones
        for size, alike in groupby(sorted((w for w in words.difference(self) if len(w) <= SHORT_WORD), key=len), len):
            several, most = list(alike), max(1, BATCH_NODES // (size + 1))
            for at in range(0, len(several), most):
                self._build(several[at:at + most], size)

    def _build(self, words: list[str], size: int) -> None:
        """For words of one size, by length of piece, place where it ends, and word."""
        model, count = self.model, len(words)
        nodes, longest = (size + 1) * count, max(1, min(model.longest, size))
        texts = "".join([SPACE if w == LITERAL else w for w in words])
        codes = np.zeros((size + 1, count), np.int64)
        codes[1:] = np.array(np.frombuffer(texts.encode("utf-32-le"), np.uint32) if texts else []).reshape(count, size).T
        codes = codes.ravel()
        weights, ids = np.zeros((longest, nodes)), np.zeros((longest, nodes), np.int32)

        end = np.arange(count, nodes)
        if LITERAL in words:
            end = np.delete(end, words.index(LITERAL))  # written as bytes
        node = np.zeros(len(end), np.int64)
        for length in range(longest):
            step = node << 21 | codes[end]
            at = np.minimum(np.searchsorted(model.steps, step), len(model.steps) - 1)
            known = model.steps[at] == step
            end, node = end[known], model.step_to[at[known]]
            weights[length, end] = model.node_weight[node]
            ids[length, end] = model.node_id[node]
            end = end + count
            inside = np.searchsorted(end, nodes)
            end, node = end[:inside], node[:inside]
        rare = weights[0] == 0
        weights[0, rare] = model.rare
        ids[0, rare] = model.size + codes[rare]
        weights[0, :count], ids[0, :count] = 1.0, -1

        weights, ids = (x.reshape(longest, size + 1, count) for x in (weights, ids))
        reached, shares = np.ones((size + 1, count)), np.ones(weights.shape)
        for at in range(1, size + 1):
            first = max(0, at - longest)
            up_to = np.cumsum(reached[first:at][::-1] * weights[:at - first, at], axis=0)
            total = up_to[-1]
            shares[:at - first, at] = up_to / total
            reached[at] = total
            small = total < 1e-200  # only ratios matter, and only as far back as a piece reaches
            if small.any():
                reached[first:at + 1, small] *= 1e150

        # Word after word, as a word's nodes lie together.
        weights, ids, shares = (x.transpose(2, 1, 0).ravel() for x in (weights, ids, shares))
        edges = np.flatnonzero(weights)
        row, column = np.divmod(edges, longest)
        ids = ids[edges]
        keys = self.nodes + row + np.minimum(shares[edges], 1.0) * (1 - 1e-9)
        back = np.where(ids < 0, -1, self.nodes + row - column - 1).astype(np.int32)
        self.built.append((keys, back, ids))
        self.update(zip(words, range(self.nodes + size, self.nodes + nodes, size + 1), strict=True))
        self.nodes += nodes

    def __missing__(self, word: str) -> int:
        pieces, longest, first = self.model.pieces, self.model.longest, self.nodes
        keys, back, ids = self.new
        reached = [1.0]
        keys.append(first + 1.0)
        back.append(-1)
        ids.append(-1)
        literal = word == LITERAL
        text = SPACE if literal else word
        for end in range(1, len(text) + 1):
            weights, total = [], 0.0
            for start in range(max(0, end - longest), end):
                found = None if literal else pieces.get(text[start:end])
                if found:
                    total += reached[start] * found[1]
                    weights.append((total, start, found[0]))
                elif start == end - 1:
                    total += reached[start] * self.model.rare
                    weights.append((total, start, self.model.size + ord(text[start])))
            if total < 1e-200:  # only ratios matter, and only as far back as a piece reaches
                scale = 1e150
                for i in range(max(0, end - longest), end):
                    reached[i] *= scale
                weights = [(w * scale, s, i) for w, s, i in weights]
                total *= scale
            reached.append(total)
            for up_to, start, i in weights:
                keys.append(first + end + min(up_to / total, 1.0) * (1 - 1e-9))
                back.append(first + start)
                ids.append(i)
        self.nodes = first + len(text) + 1
        self[word] = self.nodes - 1
        return self.nodes - 1

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, earlier nodes and piece ids of all edges: those built together come before those of single words."""
        if self.built or self.new[0]:
            self.keys, self.back, self.ids = (np.concatenate([old, *built, np.array(new, old.dtype)]) for old, new, *built in
                                              zip((self.keys, self.back, self.ids), self.new, *self.built, strict=True))
            self.built, self.new = [], ([], [], [])
        return self.keys, self.back, self.ids


def words_of(text: str) -> list[str]:
    """The text cut before every run of blanks and around every line end.

    No piece of several characters spans such a cut, so the lattice of a text is
    that of its words in a row.
    """
    out = []
    for n, part in enumerate(text.split(SPACE)):
        marked = part if n else SPACE + part
        cut = marked.replace(" ", " " + SPACE)
        for _ in range(2):  # the first pass joins blanks to pairs, the second pairs to runs
            cut = cut.replace(f"{SPACE} {SPACE}", SPACE + SPACE)
        out += ([LITERAL] if n else []) + cut.replace("\n", " \n ").split(" ")
    return out


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit seeds, alike on every machine."""
    x = seeds + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) * 2.0 ** -53


def sample_pieces(texts: list[str], seeds: np.ndarray, lattices: Lattices) -> list[np.ndarray]:
    """One segmentation of each text, drawn backwards over its lattice."""
    if len(lattices.ids) > REMEMBERED_EDGES:
        lattices.forget()
    words = [words_of(t) for t in texts]
    lattices.learn(set().union(*words))
    counts = np.array([len(w) for w in words])
    node = np.fromiter(map(lattices.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    keys, back, ids = lattices.arrays()
    ordinal = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = np.repeat(seeds.view(np.uint64), counts) + ordinal.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)

    # In node order, neighbouring searches touch neighbouring keys.
    drawn, at = [], np.argsort(node)
    node, seed = node[at], seed[at]
    length = np.zeros(len(node), np.int64)
    step = 0
    while len(at):
        edge = np.searchsorted(keys, node + _uniform(seed + np.uint64(step)) * (1 - 2e-9), side="right")
        more = back[edge] >= 0
        at, node, seed, edge = at[more], back[edge[more]], seed[more], edge[more]
        length[at] += 1
        drawn.append((at, ids[edge]))
        step += 1
    ends = np.cumsum(length)
    out = np.empty(ends[-1] if len(ends) else 0, np.int64)
    for step, (at, piece) in enumerate(drawn):
        out[ends[at] - 1 - step] = piece
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
    model = lattices.model
    return [_with_bytes(out[a:b], model) for a, b in zip(bounds, bounds[1:], strict=False)]


def _with_bytes(ids: np.ndarray, model: PieceModel) -> np.ndarray:
    """ids with characters that have no piece written as their bytes' pieces."""
    rare = np.flatnonzero(ids >= model.size)
    if not len(rare):
        return ids.astype(np.int32)
    parts, last = [], 0
    for i in rare:
        parts += [ids[last:i], [model.bytes[b] for b in chr(ids[i] - model.size).encode()]]
        last = i + 1
    return np.concatenate([*parts, ids[last:]]).astype(np.int32)


def encode_sampled(text: Column, key: Column, model_path: str, seed: int = 0, alpha: float = ALPHA) -> Column:
    """A sampled segmentation of each text, as (pieces, lossless), reproducible by key.

    pieces are piece ids, and lossless tells whether they decode to the text. The
    same key, text, seed and model always give the same pieces, wherever the row
    is computed. Null text counts as empty and has one piece, the model's leading
    blank. model_path must be readable on every executor.
    """
    @F.pandas_udf("pieces array<int>, lossless boolean")
    def encode(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = PieceModel(model_path, alpha)
        lattices = Lattices(model)
        for texts, keys in parts:
            begin, held = 0, 0
            seeds = keys.to_numpy(np.int64)
            for i, value in enumerate(texts):
                held += value.count(" ") + 1
                if held >= BATCH_WORDS or i == len(texts) - 1:
                    several = texts.iloc[begin:i + 1].tolist()
                    pieces = sample_pieces(several, seeds[begin:i + 1], lattices)
                    lossless = [model.decode(ids) == t for ids, t in zip(pieces, several, strict=True)]
                    # Parts of a batch go out as they are ready, so few pieces are held at a time.
                    yield pd.DataFrame({"pieces": pieces, "lossless": lossless})
                    begin, held = i + 1, 0

    return encode(F.coalesce(text.cast("string"), F.lit("")), F.xxhash64(key, F.lit(seed)))


def decode_pieces(pieces: Column, model_path: str) -> Column:
    """The text of each row of piece ids; null stays null."""
    @F.pandas_udf(T.StringType())
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_path)
        for several in parts:
            yield pd.Series([None if ids is None else model.decode(ids) for ids in several], dtype=object)

    return decode(pieces)
