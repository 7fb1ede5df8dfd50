import random
import re

import numpy as np
import xxhash

from tests.llm.conftest import groups
from tripmart.llm import jobs
from tripmart.llm.components import connected_components
from tripmart.llm.simhash import close_fingerprints, fingerprint, near_duplicates, spanning_links

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check(texts, rows):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    parts = groups(texts, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r[0]: (r[1], r[2]) for r in rows} == {i: (f"{prints[i]:016x}", parts[i]) for i in texts}


def test_fingerprints_and_groups_of_all_documents(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    check(texts, jobs.document_near_copies(spark, corpus_dir).collect())


def test_odd_texts(spark, documents, tmp_path):
    base = [f"w{i}" for i in range(400)]
    odd = [None, "", " \t\n", "one", "One", "two words", "Two  WORDS", "é É", "a b c", "a b c d"]
    near = [" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(0, 400, 20)]
    texts = dict(enumerate(odd + near))
    documents(list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    check(texts, jobs.document_near_copies(spark, str(tmp_path)).collect())


def test_no_link_is_lost_around_dense_prints(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {n: got.get(n, n) for n in signed} == want


def test_large_index_entries_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.simhash.BLOCK", 4)
    test_no_link_is_lost_around_dense_prints(spark)


def test_spanning_links_join_chains():
    prints = np.array([0, 7, 63, 0xFFFF << 40], dtype=np.int64)
    assert spanning_links(prints, prints, 3).tolist() == [[7, 0], [63, 0]]


def test_repeated_rows_null_ids_and_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = near_duplicates(documents([(5, "a b"), (5, "a b"), (None, "a b"), (None, "other")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 5), (5, 5), (5, 5)]


def test_long_text():
    text = " ".join(f"w{i % 977}" for i in range(200_000))
    assert fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)
