import re

from tripmart.llm import jobs
from tripmart.llm.license_scan import LEAST_MATCH, TEMPLATES, LicenseAutomaton, scan_licenses, words_of

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i:i + len(p)]) == p]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_of_all_documents(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    rows = jobs.document_licenses(spark, corpus_dir).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in texts.items()}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)


def test_odd_texts(spark, documents, tmp_path):
    odd = [None, "", "MIT License MIT-license mit license", "é mit\nlicense", "general public licensee", "General_Public~License apache  license",
           "mit licensé", *(t for several in TEMPLATES.values() for t in several)]
    documents(list(enumerate(odd))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.document_licenses(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in enumerate(odd)}
    own = [label for label, several in TEMPLATES.items() for _ in several]
    for r in rows:
        if r.doc_id >= 7:
            assert own[r.doc_id - 7] in r.labels.split(",") and r.score == 1


def test_matches_are_the_longest_shared_runs():
    templates = {"a": ["one two three four five six one two three four seven"], "b": ["two three four five nine one two"]}
    automaton = LicenseAutomaton(templates)
    texts = [words_of(t) for several in templates.values() for t in several]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for text in ("x one two three four five nine one two three four seven y", "two three four five six one two three four five",
                 "one two three one two three four", "six one two three four seven one two"):
        words = words_of(text)
        longest = [max((n for n in range(end + 1) if tuple(words[end - n:end]) in runs), default=0) for end in range(len(words) + 1)]
        want = [(e, n) for e, n in enumerate(longest) if n >= LEAST_MATCH and (e == len(words) or longest[e + 1] <= n)]
        assert [(end, n) for end, n, _ in automaton.matches(words)] == want
        for end, n, state in automaton.matches(words):
            for template, to in automaton.states[state].ends:
                assert texts[template][to - n:to] == words[end - n:end]


def test_a_changed_wording_is_found_with_its_place(documents):
    text = "before it " + TEMPLATES["isc"][0].replace("any purpose", "every aim") + " after it"
    row = scan_licenses(documents([(1, text)])).first()
    assert [(s.label, s.first_word, s.end_word) for s in row.spans] == [("isc", 2, row.n_words - 2)]
    assert 0.9 < row.spans[0].cover < 1


def test_plain_prose_and_empty_table(documents):
    assert scan_licenses(documents([])).count() == 0
    assert scan_licenses(documents([(1, "use of the software in the source and with the license of all")])).first().spans == []


def test_each_notice_gets_its_own_label_only():
    automaton = LicenseAutomaton(TEMPLATES)
    for label, several in TEMPLATES.items():
        for text in several:
            assert {s[0] for s in automaton.spans(words_of("before " + text + " after"))} == {label}
