import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import jobs
from tripmart.llm.piece_sampling import LITERAL, SPACE, Lattices, PieceModel, decode_pieces, encode_sampled, sample_pieces, words_of

ODD = ["", " ", "  two  blanks ", "line\nends\n\n", "a▁b ▁▁ c▁", "\t\x00é漢字😀", "x" * 3000, "▁", "\n", "word " * 500, "漢" * 400]


@pytest.fixture(scope="module")
def model(tokenizers):
    return PieceModel(os.path.join(tokenizers, "piece_bpe_32k.model"))


def test_all_documents_decode_to_their_text(spark, corpus_dir):
    rows = jobs.sampled_pieces(spark, corpus_dir)
    assert rows.count() == rows.where("lossless").count() > 0


def test_odd_texts_decode_to_themselves(model):
    for seed in range(5):
        ids = sample_pieces(ODD, np.arange(len(ODD)) + seed, Lattices(model))
        assert [model.decode(i) for i in ids] == ODD


def test_pieces_in_a_table_decode_to_their_text(documents, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    df = documents([*enumerate(ODD), (99, None)]).select("text", encode_sampled(F.col("text"), F.col("doc_id"), path).alias("e"))
    got = df.select("text", "e.lossless", decode_pieces(F.col("e.pieces"), path).alias("decoded")).collect()
    assert len(got) == len(ODD) + 1
    assert all(r.lossless and r.decoded == (r.text or "") for r in got)


def test_no_piece_spans_a_cut_between_words(model):
    assert not [p for p in model.pieces if "▁" in p.lstrip("▁") or "\n" in p]


def test_pieces_of_several_blanks_are_sampled(model):
    text = "if a:\n" + " " * 7 + "return b" + " " * 16 + "c"
    several = {i for p, (i, _) in model.pieces.items() if len(p) > 1 and not p.strip(SPACE)}
    drawn = sample_pieces([text] * 300, np.arange(300), Lattices(model))
    assert len(several & set(np.concatenate(drawn).tolist())) > 3
    assert {model.decode(ids) for ids in drawn} == {text}
    assert words_of("a   b  \n c") == ["▁a", "▁▁▁b", "▁▁", "\n", "", "▁c"]


def test_words_have_the_same_lattice_alone_and_together(model):
    texts = ["▁other", "", "▁", LITERAL, "a\x00é", "漢字😀", "a" * 40, "\n", "▁international", "▁▁", "▁▁▁▁if"]
    alone, together = Lattices(model), Lattices(model)
    together.learn(set(texts))

    def edges(lattices, word):
        last, size = lattices[word], len(SPACE if word == LITERAL else word)
        keys, back, ids = lattices.arrays()
        low, high = np.searchsorted(keys, [last - size + 1e-12, last + 1 + 1e-12])
        return sorted(zip((back[low:high] - last).clip(-size - 1).tolist(), ids[low:high].tolist(), strict=True))

    for word in texts:
        assert edges(alone, word) == edges(together, word)


def test_segmentations_are_drawn_by_their_probability(model):
    def all_of(text):
        if not text:
            yield (), 1.0
        for end in range(1, len(text) + 1):
            if text[:end] in model.pieces:
                i, weight = model.pieces[text[:end]]
                for rest, p in all_of(text[end:]):
                    yield (i, *rest), weight * p

    want = dict(all_of("▁other"))
    total, n = sum(want.values()), 40_000
    got = Counter(tuple(i) for i in sample_pieces(["other"] * n, np.arange(n), Lattices(model)))
    assert set(got) <= set(want)
    for pieces, weight in want.items():
        share = weight / total
        assert abs(got[pieces] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_samples_depend_on_the_row_key_alone(spark, documents, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    df = documents([(i, "several ordinary words to segment") for i in range(40)] + [(None, None), (1, "several ordinary words to segment")])

    def run(df, **kind):
        return sorted(map(str, df.select("doc_id", encode_sampled(F.col("text"), F.col("doc_id"), path, **kind)).collect()))

    assert run(df) == run(df.repartition(7)) != run(df, seed=1)
    assert len(set(run(df.select(F.lit(1).alias("doc_id"), "text").where("text is not null")))) == 1
    assert run(documents([])) == []


def test_edges_of_lattices_built_in_many_batches_are_joined_once(model, monkeypatch):
    monkeypatch.setattr("tripmart.llm.piece_sampling.BATCH_NODES", 10)
    texts = [" ".join(f"word{n}" for n in range(200)), "word " * 20 + "y" * 60]
    want = [ids.tolist() for ids in sample_pieces(texts, np.arange(2), Lattices(model))]
    joined, lattices = [], Lattices(model)
    monkeypatch.setattr(Lattices, "arrays", lambda self, of=Lattices.arrays: joined.append(1) or of(self))
    assert [ids.tolist() for ids in sample_pieces(texts, np.arange(2), lattices)] == want
    assert len(joined) <= 2
