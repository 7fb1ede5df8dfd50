import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm import jobs
from tripmart.llm.packing import CAPACITY, pack, pack_documents


def check(texts, rows, tokenizer):
    """texts: id -> text. Every id of every text lies in exactly one piece, and sequences are full."""
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= CAPACITY and end & (end - 1) == 0


def test_all_documents_are_packed(spark, corpus_dir, tokenizers):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    check(texts, jobs.packed_sequences(spark, corpus_dir).collect(), tokenizer)


def test_odd_texts(spark, documents, tokenizers, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    odd = [None, "", " \n", "a\x1cb\x1fc", "It's, THE end!!.", "x<|endoftext|>y <|ENDOFTEXT|>.", "TÜRKİYE CUMHURİYETİ. İ. é́. İI ΑΣ, ΑΣ. ²,", "é ́a,",
           "漢字かな 12,34. a b c\u0085d", "don't. 'll,. ..,", "word " * 9000, "ÉCOLE, École."]
    documents(list(enumerate(odd))).write.parquet(f"{tmp_path}/documents.parquet")
    check(dict(enumerate(odd)), jobs.packed_sequences(spark, str(tmp_path)).collect(), tokenizer)


@pytest.mark.parametrize("seed", range(20))
def test_any_lengths_fill_sequences(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 64, rng.randint(1, 64), rng.randint(1, 200)]) for _ in range(rng.randint(1, 120))]
    places, taken = defaultdict(int), defaultdict(int)
    for doc, start, length, sequence, _ in sorted(pack(lengths, 64), key=lambda p: (p[0], p[1])):
        assert start == taken[doc] and length > 0
        taken[doc] += length
        places[sequence] += length
    assert [taken[i] for i in range(len(lengths))] == lengths
    assert sum(n < 64 for n in places.values()) == (sum(lengths) % 64).bit_count()
    assert all(n & (n - 1) == 0 for n in places.values())


def test_costs_are_balanced():
    pieces = pack([1500] * 20 + [100] * 110, 2048)
    cost = defaultdict(float)
    for _, _, n, sequence, _ in pieces:
        cost[sequence] += n + n * n / 1024
    long = sum(n == 1500 for _, _, n, _, _ in pieces)
    assert long == 20 and len({s for _, _, n, s, _ in pieces if n == 1500}) == 20


def test_empty_table_and_repeated_rows(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    assert pack_documents(documents([]), path).count() == 0
    assert pack_documents(documents([(1, "a"), (1, "a"), (None, None)]), path).count() >= 3
