"""Replacement of personal data by keyed surrogates of the same kind and format."""

from __future__ import annotations

import hashlib
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "female"): "anna maria laura julia emma sophie claire lucia elena sarah emily alice marta ines nina".split(),
    ("latin", "male"): "peter paul thomas martin james david lucas pablo carlos jean pierre hans karl john michael".split(),
    ("cyrillic", "female"): "анна мария елена ольга наталья ирина светлана татьяна".split(),
    ("cyrillic", "male"): "иван пётр сергей алексей дмитрий андрей николай михаил".split(),
}
#: Titles that announce a person's name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra г-н г-жа".split()
#: Letters that stand in for each other, so that surrogates stay pronounceable.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ")
ROUNDS = 8

EMAIL = re.compile(r"(?<![\w.+-])([\w+-][\w.+-]*)@([\w-]+(?:\.[\w-]+)+)")
NUMBER = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)"
    r"|(?P<card>[2-6]\d{3}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]?\d{6}[ -]?\d{5}))(?!\w)"
    r"|(?P<phone>(?P<country>\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}|(?P<abroad>\+\d{1,3}[ .-])(?:\(0\)[ .-]?)?"
    r"(?:\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\d(?:[ .-]?\d{2,4}){2,5})"
    r"|(?P<joined>\+(?:[17]|\d\d))\d{6,13}"
    # National numbers start with a zero; dates such as 01.05.2024 are none.
    r"|(?<!\d-)(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?P<trunk>0)[1-9](?:(?:[ .-]?\d\d){4}|\d{1,3}[ /-]?\d{5,8}|\d{0,3}[ /-]\d{2,4}(?:[ -]\d{2,4}){1,3}))(?!\w)"
    r")")
#: Small words within a name, which stay.
PARTICLES = "de del della der den di da du la le van von y".split()
#: A title and all name words after it: initials, and words with hyphens or apostrophes too.
NAME = re.compile(rf"\b(?:{'|'.join(TITLES)})\b\.?((?:(?: (?:{'|'.join(PARTICLES)}))* "
                  r"[^\W\d_a-zа-яα-ω](?:\.|[^\W\d_]*(?:['’-][^\W\d_]+)*))+)")
#: The parts of a name that are replaced; single letters would be met all over a text.
NAME_PART = re.compile(r"[^\W\d_]{2,}")
KINDS = ("email", "ip", "card", "phone", "name")

_CLASS = {c: (n, i) for n, a in enumerate(ALPHABETS) for i, c in enumerate(a)}


def _script(c: str) -> str:
    return unicodedata.name(c, "").split(" ")[0]


@cache
def _neighbours(first: int, last: int, script: str) -> str:
    """The letters of one script in a range of characters that have no case, or a capital of their own."""
    letters = (c for c in map(chr, range(first, last)) if c.isalpha() and _script(c) == script)
    return "".join(c for c in letters if c not in _CLASS and c == c.lower() and len(c.upper()) == 1 and c.upper().lower() == c)


@cache
def _class(c: str) -> tuple[str, int] | None:
    """The letters that may stand in for c, and its place there; None if c stays.

    A letter of no alphabet above is replaced by one from its part of the character
    table, so accented letters stay accented and every script stays itself.
    """
    if c in _CLASS:
        return ALPHABETS[_CLASS[c][0]], _CLASS[c][1]
    size = 128 if ord(c) < 0x2E80 else 2048
    first = ord(c) // size * size
    near = _neighbours(first, first + size, _script(c)) if c.isalpha() else ""
    return (near, near.index(c)) if c in near and len(near) > 1 else None


class Surrogates:
    """Keyed one-to-one replacements, the same in every document and task.

    Each replacement permutes all values of one kind and format, so two values
    never share a surrogate and no table of past choices is needed. A surrogate
    that fails a check (say, a card number without a valid check digit for one
    that had it, or a name that stands for another one) is replaced in turn until
    one passes, which keeps the permutation one-to-one.
    """

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        self.given = {}
        for names in GIVEN_NAMES.values():
            order = sorted(names, key=lambda n: self._bytes(f"given|{n}", 8))
            self.given.update(zip(order, order[1:] + order[:1], strict=True))

    def _bytes(self, what: str, size: int) -> bytes:
        out, block = b"", 0
        while len(out) < size:
            out += hashlib.blake2b(f"{block}|{what}".encode(), key=self.key).digest()
            block += 1
        return out[:size]

    def permute(self, kind: str, values: list[int], sizes: list[int]) -> list[int]:
        """A keyed permutation, without fixed points, of all lists whose i-th value is below sizes[i].

        The lists are mixed, counted up by one and the mixing is undone. So no list comes
        back unchanged, and repeated steps go through all lists before they return.
        """
        out = self._mix(kind, values, sizes, range(ROUNDS), 1)
        for i in reversed(range(len(out))):
            out[i] = (out[i] + 1) % sizes[i]
            if out[i]:
                break
        return self._mix(kind, out, sizes, reversed(range(ROUNDS)), -1)

    def _mix(self, kind: str, values: list[int], sizes: list[int], rounds: Iterable[int], sign: int) -> list[int]:
        half = len(values) // 2
        out = list(values)
        for n in rounds:
            fixed, moved = (range(half), range(half, len(out))) if n % 2 == 0 else (range(half, len(out)), range(half))
            noise = self._bytes(f"{kind}|{n}|{sizes}|{[out[i] for i in fixed]}", 8 * len(moved))
            for j, i in enumerate(moved):
                out[i] = (out[i] + sign * int.from_bytes(noise[8 * j:8 * j + 8], "big")) % sizes[i]
        return out

    def letters(self, kind: str, text: str, passes: Callable[[str], bool] = lambda _: True) -> str:
        """Lower-case text with each letter and digit replaced by one of its class."""
        found = [_class(c) for c in text]
        places = [i for i, f in enumerate(found) if f]
        if not places:
            return text
        classes, values = ([found[i][n] for i in places] for n in (0, 1))
        shape = kind + "|" + "".join(" " if f else c for f, c in zip(found, text, strict=True))
        sizes = [len(a) for a in classes]
        while True:
            values = self.permute(shape, values, sizes)
            out = list(text)
            for i, a, v in zip(places, classes, values, strict=True):
                out[i] = a[v]
            if passes(done := "".join(out)):
                return done

    def email(self, m: re.Match) -> str:
        name, host = m[1].lower(), m[2].lower()
        reserved = re.search(r"(^|\.)example\.(com|org|net)$", host)
        own = host[:reserved.start()] if reserved else host.rpartition(".")[0]
        end = host[reserved.start():] if reserved else f"-{host.rpartition('.')[2]}.example"
        moved = self.letters("email" + end, f"{name}@{own}")
        return _cased_like(m[0], moved + end)

    def ip(self, text: str) -> str | None:
        octets = text.split(".")
        if any(int(o) > 255 or o != str(int(o)) for o in octets):
            return None
        values, was = [int(o) for o in octets], ipaddress.ip_address(text).is_global
        while True:
            values = self.permute("ip", values, [256] * 4)
            if ipaddress.ip_address(out := ".".join(map(str, values))).is_global == was:
                return out

    def card(self, text: str) -> str:
        digits = re.sub(r"\D", "", text)
        was = _check_digit_fits(digits)
        rest = self.letters("card" + digits[0], digits[1:], lambda d: _check_digit_fits(digits[0] + d) == was)
        return _digits_like(text, digits[0] + rest)

    def phone(self, m: re.Match) -> str:
        country = m["country"] or m["abroad"] or m["joined"] or m["trunk"] or ""
        digits = re.sub(r"\D", "", m["phone"][len(country):])
        low = digits[0] < "2"
        return country + _digits_like(m["phone"][len(country):],
                                      self.letters("phone", digits, lambda d: (d[0] < "2") == low))

    def name(self, word: str) -> str:
        """Another name of its script: a known one's gender stays, and any other's last letter."""
        lower = word.lower()
        new = self.given.get(lower)
        if new is None:
            new = self.letters("name" + lower[-1], lower[:-1], lambda n: n + lower[-1] not in self.given) + lower[-1]
        return _cased_like(word, new)


def _check_digit_fits(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits_like(text: str, digits: str) -> str:
    """text with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _cased_like(text: str, new: str) -> str:
    if text.islower() or text.isupper():
        return new.upper() if text.isupper() else new
    return "".join(n.upper() if i < len(text) and text[i].isupper() else n for i, n in enumerate(new))


def replace_personal_data(text: str, surrogates: Surrogates) -> tuple[str, dict[str, int]]:
    """text with surrogates, and how many entities of each kind it held."""
    found = dict.fromkeys(KINDS, 0)

    def counted(kind: str, old: str, new: str | None) -> str:
        if new is None:
            return old
        found[kind] += 1
        return new

    def number(m: re.Match) -> str:
        if m["ip"]:
            return counted("ip", m[0], surrogates.ip(m["ip"]))
        if m["card"]:
            return counted("card", m[0], surrogates.card(m["card"]))
        return counted("phone", m[0], surrogates.phone(m))

    names = {w for m in NAME.finditer(text) for name in NAME_PART.findall(m[1]) if name not in PARTICLES
             for w in (name, name.upper())}
    if names:
        some = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=lambda n: (-len(n), n))))})\b")
        text = some.sub(lambda m: counted("name", m[0], surrogates.name(m[0])), text)
    text = NUMBER.sub(number, text)
    if "@" in text:
        text = EMAIL.sub(lambda m: counted("email", m[0], surrogates.email(m)), text)
    return text, found


def with_surrogates(text: Column, key: bytes) -> Column:
    """A struct of the text with surrogates and the entities replaced, by kind.

    Null text stays null. Whoever holds key can tell which surrogate stands for a
    value they know; keep it as secret as the data.
    """
    @F.pandas_udf("text string, " + ", ".join(f"{k} int" for k in KINDS))
    def replace(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key)
        for texts in parts:
            done = [(None, {}) if t is None else replace_personal_data(t, surrogates) for t in texts]
            yield pd.DataFrame({"text": pd.Series([t for t, _ in done], dtype=object),
                                **{k: pd.Series([n.get(k, 0) for _, n in done], dtype="int32") for k in KINDS}})

    return replace(text.cast("string"))


def pseudonymize(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """docs with surrogates in text_col; every row and every other column stays."""
    return docs.withColumn(text_col, with_surrogates(F.col(text_col), key)["text"])
