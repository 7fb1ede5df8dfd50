"""Packing of tokenized documents into training sequences of balanced cost."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

CAPACITY = 2048
END_ID = 1
#: Tokens that one task packs at a time: about 1,000 sequences.
BATCH_TOKENS = 1000 * CAPACITY
#: Length at which a document's quadratic attention cost equals its linear cost.
EVEN_LENGTH = 1024
#: Words whose ids a task remembers before it starts over.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """Token ids of white-space separated words, as packed 32-bit integers.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in a row, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,")
        if "<|" in word:
            ids = self.encode(word)
        elif stem != word and stem[-1:].isascii() and stem[-1:].isalnum():
            ids = self[stem] + self[word[len(stem):]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        # Python splits at these four control characters, the tokenizer doesn't.
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.encode(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def pack(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences exactly.

    Whole sequences are cut off documents longer than one. What is left goes, in
    descending length, to the sequence with the lowest estimated attention cost
    that has room for it. Documents that fit nowhere whole are cut to fill the
    gaps, and the last tokens go to sequences whose lengths are powers of two,
    so that none needs padding.
    """
    pieces, used_sequences, rest = [], 0, []
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for n in range(whole):
            pieces.append((doc, n * capacity, capacity, used_sequences + n, 0))
        used_sequences += whole
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    rest.sort(key=lambda r: (-r[0], r[1]))
    total = sum(r[0] for r in rest)
    filled = np.zeros(total // capacity, dtype=np.int64)
    cost = np.zeros(len(filled))
    uncut = []
    for length, doc, start in rest:
        open_cost = np.where(filled <= capacity - length, cost, np.inf)
        to = int(open_cost.argmin()) if len(filled) else 0
        if not len(filled) or open_cost[to] == np.inf:
            uncut.append((length, doc, start))
            continue
        pieces.append((doc, start, length, used_sequences + to, int(filled[to])))
        filled[to] += length
        cost[to] += length * (1 + length / EVEN_LENGTH)
    gaps = [(used_sequences + int(i), int(filled[i]), capacity - int(filled[i])) for i in np.argsort(cost, kind="stable") if filled[i] < capacity]
    last = total % capacity
    for bit in reversed(range(last.bit_length())):
        if last >> bit & 1:
            gaps.append((used_sequences + len(filled) + last.bit_length() - 1 - bit, 0, 1 << bit))
    gaps.reverse()
    for length, doc, start in uncut:
        while length:
            sequence, offset, room = gaps.pop()
            take = min(room, length)
            pieces.append((doc, start, take, sequence, offset))
            if take < room:
                gaps.append((sequence, offset + take, room - take))
            start, length = start + take, length - take
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents with their places in sequences of capacity tokens.

    Returns id, start, length, ids (little-endian 32-bit token ids), doc_tokens,
    sequence_id and offset. A document is its token ids followed by end_id; null
    text counts as empty, so every row of docs has at least one piece. A task
    packs the rows that it reads, some million tokens at a time, without a
    shuffle; a repeated task gives the same sequences. tokenizer_path must be
    readable on every executor. Columns other than the two named are ignored.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in ("start", "length")),
                           T.StructField("ids", T.BinaryType()),
                           *(T.StructField(n, T.LongType()) for n in ("doc_tokens", "sequence_id", "offset"))])
    end = array("I", [end_id]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        first = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                tokens.append(words.of_text(text.as_py() or "") + end)
                ids.append(batch.column(0)[i])
                held += len(tokens[-1]) // 4
                if held >= BATCH_TOKENS:
                    out, first = _packed(ids, tokens, first, capacity)
                    yield out
                    ids, tokens, held = [], [], 0
        if tokens:
            yield _packed(ids, tokens, first, capacity)[0]

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema).withColumnRenamed("id", id_col)


_WORDS: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    """Kept for the next task of the same Python process."""
    if path not in _WORDS:
        _WORDS[path] = WordIds(path)
    return _WORDS[path]


def _packed(ids: list[pa.Scalar], tokens: list[bytes], first: int, capacity: int) -> tuple[pa.RecordBatch, int]:
    pieces = pack([len(t) // 4 for t in tokens], capacity)
    doc, start, length, sequence, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces, strict=True))
    columns = {
        "id": pa.array([i.as_py() for i in ids], ids[0].type).take(pa.array(doc)),
        "start": start, "length": length,
        "ids": [tokens[d][4 * s:4 * (s + n)] for d, s, n, _, _ in pieces],
        "doc_tokens": np.array([len(t) // 4 for t in tokens], dtype=np.int64)[doc],
        "sequence_id": first + sequence, "offset": offset,
    }
    return pa.RecordBatch.from_pydict(columns), first + int(sequence.max()) + 1
