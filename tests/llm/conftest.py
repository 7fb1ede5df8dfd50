import os

import pytest

from tripmart.workspace import checkpoint_root

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of (doc_id, text) rows."""
    def make(rows):
        full = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, TEXT_SCHEMA)
    return make


@pytest.fixture
def new_tables(spark):
    """Names of the tables that the test has left in the checkpoint folder so far."""
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    return lambda: sorted(name.rpartition("-")[0] for name in set(os.listdir(folder)) - before)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_dir():
    """Documents with labels, copies and junk: 1,000 of them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def groups(nodes, linked):
    """node -> smallest node reachable, from a test of every pair."""
    nodes, of = sorted(nodes), {n: n for n in nodes}

    def root(n):
        while of[n] != n:
            n = of[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                low, high = sorted((root(a), root(b)))
                of[high] = low
    return {n: root(n) for n in nodes}
