import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.llm.conftest import groups
from tripmart.llm.line_dedup import _alike, dedup_lines, sign_lines, similar_lines

WORDS = "harbor lantern meadow copper violin thunder marble orchard pepper saddle timber velvet walnut cobalt ember falcon".split()


def similarity(a, b):
    a, b = ({t[i:i + 5] for i in range(max(1, len(t) - 4))} for t in (a, b))
    return len(a & b) / len(a | b)


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(n))


def test_most_similar_lines_are_linked_and_no_others(spark):
    rng = random.Random(3)
    lines = []
    for n in [3, 6, 8, 9, 10, 12, 20, 40] * 12:
        base = sentence(rng, n).split()
        lines += [" ".join(base), " ".join([*base[:n // 2], rng.choice(WORDS), *base[n // 2 + 1:]])]
    lines = sorted(set(lines))
    texts = spark.createDataFrame([(t,) for t in lines], "text string")
    of = {r.h: r.text for r in texts.select("text", F.xxhash64("text").alias("h")).collect()}
    got = {frozenset((of[r.a], of[r.b])) for r in similar_lines(texts).collect()}
    want = {frozenset((a, b)) for i, a in enumerate(lines) for b in lines[i + 1:] if similarity(a, b) >= 0.8}
    assert got <= want
    assert len(want) >= 40 and len(got) >= 0.95 * len(want)


def test_long_lines_with_scattered_changes_are_linked(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    pairs = []
    for n, size, edits in [(20, 9, 4), (20, 12, 5), (40, 7, 7)] * 40:
        words = ["".join(rng.choices(letters, k=size)) for _ in range(n)]
        changed = list(words)
        for i in range(edits):  # one letter each in words that lie apart
            at = i * n // edits
            changed[at] = changed[at][:size // 2] + "#" + changed[at][size // 2 + 1:]
        pairs.append((" ".join(words), " ".join(changed)))
    texts = spark.createDataFrame([(t,) for pair in pairs for t in pair], "text string")
    want = sum(similarity(a, b) >= 0.8 for a, b in pairs)
    assert want >= 100 and similar_lines(texts).count() >= 0.97 * want


def test_near_copies_among_many_lines_of_one_template_are_linked(spark):
    rng = random.Random(9)
    letters = "abcdefghijklmnopqrstuvwxyz"
    template = "".join(rng.choices(letters, k=120))
    pairs = []
    for _ in range(150):
        own = "".join(rng.choices(letters, k=14))
        pairs.append((template + own + "abcd", template + own + "wxyz"))
    assert similarity(pairs[0][0], pairs[0][1]) > 0.9 and similarity(pairs[0][0], pairs[1][0]) < 0.8
    texts = spark.createDataFrame([(t,) for pair in pairs for t in pair], "text string")
    of = {r.h: r.text for r in texts.select("text", F.xxhash64("text").alias("h")).collect()}
    got = {frozenset((of[r.a], of[r.b])) for r in similar_lines(texts).collect()}
    assert set(map(frozenset, pairs)) <= got
    assert all(similarity(*link) >= 0.8 for link in got)


def test_lines_at_exactly_the_least_similarity_are_linked(spark):
    texts = spark.createDataFrame([("abcdefghijklm",), ("bcdefghijklmn",)], "text string")
    assert similarity("abcdefghijklm", "bcdefghijklmn") == 0.8
    assert similar_lines(texts).count() == 1
    assert similar_lines(texts, 0.81).count() == 0


def test_first_line_of_each_group_stays(documents):
    rng = random.Random(4)
    long = sentence(rng, 30)
    changed = long.replace(long.split()[10], "other")
    rows = [(3, f"{long}\nshort line\n\nonly here"), (1, f"short line\n{changed}"), (2, "short line"), (4, None), (5, ""), (None, "\n \n"),
            (6, "only heré\nshort line\nshort line")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in dedup_lines(documents(rows)).collect()}
    assert got == {1: (f"short line\n{changed}", 0), 2: ("", 1), 3: ("\nonly here", 2), 4: (None, 0), 5: ("", 0), None: ("\n \n", 0),
                   6: ("only heré", 2)}


def test_large_groups_keep_one_line(documents):
    base = sentence(random.Random(6), 40).split()
    rows = [(i, " ".join([*base[:i % 40], f"x{i}", *base[i % 40 + 1:]])) for i in range(200)] + [(500 + i, " ".join(base)) for i in range(50)]
    texts = dict(rows)
    want = len(set(groups(texts, lambda a, b: similarity(texts[a], texts[b]) >= 0.8).values()))
    assert dedup_lines(documents(rows)).where("text != ''").count() == want


def test_no_rows_repeated_rows_and_other_columns(spark, documents):
    assert dedup_lines(documents([])).count() == 0
    clash = spark.createDataFrame([(1, "a b", 7, 8), (1, "a b", 7, 8), (2, "a b", 7, 8)], "doc_id long, text string, gone long, `line.x` long")
    out = dedup_lines(clash)
    assert out.columns == ["doc_id", "text", "gone", "line.x", "lines_removed"]
    assert sorted(map(tuple, out.collect())) == [(1, "a b", 7, 8, 0)] * 2 + [(2, "", 7, 8, 1)]


def test_very_many_lines_and_clashing_names(spark):
    text = "\n".join(["the same line again and again"] * 200_000 + ["one other"])
    docs = spark.createDataFrame([(1, text, 5)], "doc_id long, text string, kept long")
    assert [tuple(r) for r in dedup_lines(docs).collect()] == [(1, "the same line again and again\none other", 5, 199_999)]


def keys_of(lines):
    """The keys of each line, in the order of lines."""
    signed = pd.concat(sign_lines(iter([pd.DataFrame({"text": lines})])))
    return list(signed.groupby("line", sort=False)["band"].agg(set))


def test_unrelated_lines_of_few_syllables_hardly_ever_share_a_key():
    rng = random.Random(11)
    syllables = "the an er in on re th nd ha en".split()
    lines = ["".join(rng.choice(syllables) + rng.choice(["", "", " "]) for _ in range(rng.randint(30, 150))) for _ in range(3000)]
    keys = pd.Series([k for own in keys_of(lines) for k in own])
    assert keys.duplicated(keep=False).sum() < 150


def test_similar_lines_of_every_length_share_a_key():
    rng = random.Random(12)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for n in (40, 130, 165, 190, 600):
        met = 0
        for _ in range(200):
            text = "".join(rng.choices(letters, k=n))
            cut = n // 10
            one, other = keys_of([text[cut:], text[:n - cut]])
            met += bool(one & other)
        assert met >= 190, n


def test_comparing_many_lines_at_once_equals_comparing_pairs():
    rng = random.Random(13)
    base = sentence(rng, 30).split()
    texts = [" ".join([*base[:i], *(rng.choice(WORDS) for _ in range(i % 5)), *base[i + i % 5:]]) for i in range(25)] + ["ab", "ab  ", "héé 😀 x"]
    every = np.arange(len(texts))
    want = [[similarity(a.ljust(5, "\0"), b.ljust(5, "\0")) >= 0.8 for b in texts] for a in texts]
    assert _alike(texts, every, every[:9], 0.8).tolist() == [row[:9] for row in want]


def test_tables_used_on_the_way_are_removed(documents, new_tables):
    assert dedup_lines(documents([(1, "one line"), (2, "one line\nanother")])).count() == 2
    assert new_tables() == ["removed-lines"]


def test_only_documents_that_may_lose_lines_are_shuffled(documents, tmp_path):
    path = f"{tmp_path}/documents.parquet"
    documents([(1, "one line"), (2, "one line\nanother"), (3, "seven copper kettles")]).write.parquet(path)
    out = dedup_lines(documents([]).sparkSession.read.parquet(path))
    assert {r.doc_id: r.lines_removed for r in out.where("lines_removed > 0").collect()} == {2: 1}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan.split("Join")[0]
