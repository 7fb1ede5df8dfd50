import re
import unicodedata

import pytest

from tripmart.llm import jobs
from tripmart.llm.pii import GIVEN_NAMES, Surrogates, _check_digit_fits, pseudonymize, replace_personal_data

# All persons, addresses and numbers below are made up for the test.
KEY = Surrogates(b"test")
PRIVATE = re.compile(r"[\w.]+@\w+\.example\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b4\d{15}\b|\b(?:\d{1,3}\.){3}\d{1,3}\b")


def replaced(text):
    return replace_personal_data(text, KEY)[0]


def test_no_entity_of_a_document_survives(spark, corpus_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()}
    held = 0
    for r in jobs.document_surrogates(spark, corpus_dir).collect():
        old, new = PRIVATE.findall(texts[r.doc_id]), PRIVATE.findall(r.text)
        assert not set(old) & set(new) and len(old) == len(new)
        held += len(old)
        if not old and "@" not in texts[r.doc_id]:
            assert r.text == texts[r.doc_id]
    assert held > 20


def test_kinds_keep_their_format():
    old = "Mail Ann.Lee7@mail3.example.com or jo@shop.de, call +1 (212) 555-0142 or +49 30 1234567, pay 4111 1111 1111 1111 from 8.8.4.4."
    new = replaced(old)
    m = re.fullmatch(r"Mail [A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\d\.example\.com or [a-z]{2}@[a-z]{4}-de\.example, call \+1 \(\d{3}\) \d{3}-\d{4} or "
                     r"\+49 \d\d \d{7}, pay (4\d{3} \d{4} \d{4} \d{4}) from [\d.]+\.", new)
    assert m and _check_digit_fits(m[1].replace(" ", ""))


@pytest.mark.parametrize("number", ["+12125550142", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678",
                                    "0170 1234567", "030/1234567", "020 7946 0958", "+4915112345678"])
def test_phone_numbers_of_other_forms_are_replaced(number):
    new, found = replace_personal_data(f"Call {number}, please.", KEY)
    assert found["phone"] == 1 and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {number}, please.")


@pytest.mark.parametrize("name", ["Señor Juan Carlos García Márquez", "Dr. J. Smith", "Mr O'Neil", "Frau Anne-Marie Keller", "Herr Ludwig von Hohenfels"])
def test_all_words_of_a_name_are_replaced(name):
    new = replaced(f"{name} came.")
    kept = set(re.findall(r"\w{2,}", name.split(" ", 1)[1])) & set(re.findall(r"\w+", new))
    assert kept <= {"von"} and new.endswith(" came.")


@pytest.mark.parametrize("name", ["Dr. 王伟", "Dr. Øé", "Señor Íñigo", "Dr. Ünal Şahin", "Dr. Δήμος", "Dr. דוד", "Dr. محمد", "Dr. 김민수"])
def test_names_of_every_script_change_and_keep_their_script(name):
    new = replaced(f"{name} came.")
    old, got = name.split(" ", 1)[1], new.split(" ", 1)[1].removesuffix(" came.")
    for a, b in zip(old.split(), got.split(), strict=True):
        assert a != b and len(a) == len(b)
        assert [unicodedata.name(c).split()[0] for c in a] == [unicodedata.name(c).split()[0] for c in b]


def test_no_value_is_its_own_surrogate():
    letters = "abcdefghijklmnopqrstuvwxyz"
    assert not [n for a in letters for b in letters for n in [f"{a}{b}k"] if KEY.name(n) == n]
    assert not [(a, b) for a in range(7) for b in range(9) if KEY.permute("all", [a, b], [7, 9]) == [a, b]]


def test_numbers_that_no_card_has_stay():
    assert replaced("Order 8007782375593431 of 1234567812345678") == "Order 8007782375593431 of 1234567812345678"


def test_dates_are_no_phone_numbers():
    text = "On 01.05.2024 12:30, 01-05-2024 12 30 and 2024-01-05 12 30 45"
    assert replaced(text) == text


def test_same_person_same_surrogate():
    one, two = replaced("Frau Anna Keller kam. Keller und ANNA gingen."), replaced("Dr. Keller")
    first, last = re.match(r"Frau (\w+) (\w+) kam", one).groups()
    assert one == f"Frau {first} {last} kam. {last} und {first.upper()} gingen." and two == f"Dr. {last}"
    assert first.lower() in GIVEN_NAMES["latin", "female"] and first != "Anna"
    assert re.fullmatch("г-н [А-Я][а-я]+ [А-Я][а-я]+в", replaced("г-н Иван Петров"))
    assert replaced("A@mail1.example.com a@mail1.example.com").lower().split()[0] == replaced("a@mail1.example.com")
    assert re.sub(r"\D", "", replaced("(212) 555-0142")) == re.sub(r"\D", "", replaced("212-555-0142"))


def test_distinct_values_never_share_a_surrogate():
    for make in (lambda i: f"4{i:015d}", lambda i: f"10.0.{i // 256}.{i % 256}", lambda i: f"a{i % 10}{i // 10}@mail1.example.com", lambda i: f"212 555-{i:04d}"):
        assert len({replaced(make(i)) for i in range(2000)}) == 2000
    names = {*sum(GIVEN_NAMES.values(), []), *(a + b for a in "bcdfg" for b in ("aria", "nna", "eter"))}
    assert len({KEY.name(n) for n in names}) == len(names)
    assert sorted(KEY.permute("all", [a, b], [7, 9]) for a in range(7) for b in range(9)) == [[a, b] for a in range(7) for b in range(9)]


def test_another_key_gives_other_surrogates():
    assert replace_personal_data("jo.mae@mail1.example.com", Surrogates(b"other"))[0] != replaced("jo.mae@mail1.example.com")


def test_plain_numbers_and_odd_rows(documents):
    text = "Version 1.2.3, 999.1.1.1, 2024-01-05 12:30, 3.14159265358979 and a@b"
    assert replaced(text) == text
    assert pseudonymize(documents([]), b"k").count() == 0
    rows = pseudonymize(documents([(None, None), (1, ""), (1, "")]), b"k").collect()
    assert [r.text for r in rows] == [None, "", ""]
