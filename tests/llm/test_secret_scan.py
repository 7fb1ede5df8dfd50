import hashlib
import re

import pytest

from tripmart.llm import jobs
from tripmart.llm.secret_scan import LEDGER_SCHEMA, RULES, find_secrets, scan_unseen

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def expected(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = [s[2] for s in spans]
    joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
    return *(kinds.count(k) for k in ("assign", "access", "hex")), hashlib.sha256(joined.encode()).hexdigest()


def test_secrets_of_all_documents(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:5] for r in jobs.document_secrets(spark, corpus_dir).collect()}
    assert got == {i: expected(t) for i, t in texts.items()}
    assert any(t[0] for t in got.values())


# All credentials below are made up for the test.
ODD = [
    "password=token: abcdefgh", "TOKEN = 'abcdef' secret:abc api_key=x", "😀 é password: hunter22 AKIA" + "A" * 16,
    "AKIAAKIA AKIA" + "Z" * 15, "f" * 23 + " " + "0" * 24 + "g" + "a" * 30, "apikey========", None, "", "passwordpassword=123456",
    "-----BEGIN RSA PRIVATE KEY----- https://me:word@host", "secret\n=abcdefg secret = \"" + "b" * 40 + "\"",
]


def test_odd_texts(spark, documents, tmp_path):
    documents(list(enumerate(ODD))).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:5] for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(ODD)}


def test_own_kinds_add_spans(documents):
    found, _ = find_secrets(documents([(1, ODD[9])]))
    assert [s.kind for s in found.first().findings] == ["private_key", "url_login"]


def test_long_logins_and_tokens_are_found(documents):
    token = "github_pat_" + "A1" * 11 + "_" + "b2C" * 19 + "d4"
    found, _ = find_secrets(documents([(1, f"https://{'u' * 70}:{token}@host")]))
    assert len(token) == 93 and [s.kind for s in found.first().findings] == ["url_login", "code_host"]


@pytest.mark.parametrize("times", [255, 256, 257, 40_000])
def test_texts_with_many_secrets(spark, documents, tmp_path, times):
    text = "".join(f"é token={'short' if i % 3 else 'longer'}{i % 7} " for i in range(times)) + "secret=abc"
    documents([(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    assert tuple(jobs.document_secrets(spark, str(tmp_path)).first())[1:5] == expected(text)


def test_web_tokens_start_where_a_word_starts(documents):
    token = "eyJ" + "a" * 9 + "." + "b" * 9 + "." + "c" * 9
    found, _ = find_secrets(documents([(1, f"at {token}, x{token}"), (2, "eyJ" * 100_000)]))
    assert {r.path: [(s.kind, s.start, s.end) for s in r.findings] for r in found.collect()} == {
        1: [("web_token", 3, 3 + len(token))], 2: []}


def test_only_unseen_contents_and_rule_versions_are_scanned(spark, documents):
    first = documents([(1, ODD[1]), (2, ODD[1]), (2, "plain")])
    found, ledger = find_secrets(first)
    assert ledger.count() == 2 * len(RULES)
    assert sorted((r.path, len(r.findings)) for r in found.collect()) == [(1, 1), (2, 0), (2, 1)]
    assert scan_unseen(first, ledger=ledger).count() == 0

    later = first.union(documents([(3, "password=secret99")]))
    found, new = find_secrets(later, ledger=ledger)
    assert new.count() == len(RULES)
    assert sorted((r.path, len(r.findings)) for r in found.collect()) == [(1, 1), (2, 0), (2, 1), (3, 1)]

    changed = (RULES[0].__class__("assign", 2, "plain"), *RULES[1:])
    found, new = find_secrets(first, ledger=ledger, rules=changed)
    assert {(r.rule, r.version) for r in new.collect()} == {("assign", 2)}
    assert sorted((r.path, len(r.findings)) for r in found.collect()) == [(1, 0), (2, 0), (2, 1)]
    assert scan_unseen(documents([]), ledger=spark.createDataFrame([], LEDGER_SCHEMA)).count() == 0


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None)]])
def test_empty_and_null_rows(documents, rows):
    assert [r.findings for r in find_secrets(documents(rows))[0].collect()] == [[] for _ in rows]
