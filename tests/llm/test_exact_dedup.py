import hashlib
from collections import defaultdict

import pytest

from tripmart.llm import jobs
from tripmart.llm.exact_dedup import exact_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    of = defaultdict(list)
    for i, t in rows:
        of[(t or "").translate(LOWER)].append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in of.items() for i in ids)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_groups_of_equal_texts(spark, small_dir, folder):
    path = small_dir.replace("sf0.001", folder)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, jobs.document_copies(spark, path).collect())) == expected(rows)


def test_only_ascii_case_is_ignored(documents):
    rows = [(1, "Éa"), (2, "éa"), (3, "ÉA"), (4, None), (5, ""), (6, " ")]
    assert sorted(map(tuple, exact_duplicates(documents(rows)).collect())) == expected(rows)


def test_a_full_filter_keeps_the_result(documents):
    rows = [(i, f"text {i % 3000}") for i in range(4000)]
    out = exact_duplicates(documents(rows), max_filter_bytes=1)
    assert sorted(map(tuple, out.collect())) == expected(rows)


def test_repeated_rows_keep_one_and_null_ids_lose(documents):
    out = exact_duplicates(documents([(1, "a"), (1, "a"), (None, "a"), (None, "b")]))
    assert sorted((r.group_size, r.keep_id or 0, r.kept) for r in out.collect()) == [
        (1, 0, True), (3, 1, False), (3, 1, False), (3, 1, True)]


def test_empty_table_and_clashing_columns(spark, documents):
    assert exact_duplicates(documents([])).count() == 0
    clash = spark.createDataFrame([(1, "x", 9, 9)], "doc_id long, text string, sha long, `keep_id` long")
    assert exact_duplicates(clash).first().keep_id == 1
