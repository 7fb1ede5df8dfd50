"""License detection: a suffix automaton over license wordings read against whole texts."""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Wordings of common licenses and license notices, by label.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}
#: Phrases that name a license by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Words in a row that a template and a text must share.
LEAST_MATCH = 4
#: Words between two matches of one template that still belong to one span.
LARGEST_GAP = 20
#: Share of a template's words that a span must cover to give its label.
LEAST_COVER = 0.6

_KEPT = frozenset((string.ascii_lowercase + string.digits).encode()) | frozenset(range(128, 256))
_WORD_BYTES = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class State:
    """A set of word runs that end at the same template positions."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: list[tuple[int, int]] = field(default_factory=list)


class LicenseAutomaton:
    """Generalised suffix automaton of the words of all templates."""

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(label, words_of(t)) for label, several in templates.items() for t in several]
        self.labels = [label for label, _ in texts]
        self.sizes = [len(words) for _, words in texts]
        self.tokens: dict[bytes, int] = {}
        self.states = [State(0)]
        for template, (_, words) in enumerate(texts):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, self.tokens.setdefault(word, len(self.tokens)))
                self.states[last].ends.append((template, end))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            if state.link > 0:
                self.states[state.link].ends.extend(state.ends)

    def _extend(self, last: int, token: int) -> int:
        states = self.states
        known = states[last].next.get(token)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is not None:
            return self._split(last, known, token)
        states.append(State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and token not in states[at].next:
            states[at].next[token] = new
            at = states[at].link
        if at < 0:
            states[new].link = 0
        else:
            to = states[at].next[token]
            states[new].link = to if states[to].length == states[at].length + 1 else self._split(at, to, token)
        return new

    def _split(self, at: int, to: int, token: int) -> int:
        """A state for the shorter runs of state to, which now end in more places."""
        states = self.states
        states.append(State(states[at].length + 1, states[to].link, dict(states[to].next)))
        new = len(states) - 1
        states[to].link = new
        while at >= 0 and states[at].next.get(token) == to:
            states[at].next[token] = new
            at = states[at].link
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Longest shared runs (end in words, length, state) of LEAST_MATCH words or more."""
        states, at, length = self.states, 0, 0
        for i, token in enumerate(map(self.tokens.get, words)):
            if length and (token is None or token not in states[at].next):
                if length >= LEAST_MATCH:
                    yield i, length, at
                if token is None:
                    at = length = 0
                    continue
                while at > 0 and token not in states[at].next:
                    at = states[at].link
                    length = states[at].length
            if token is not None and token in states[at].next:
                at, length = states[at].next[token], length + 1
        if length >= LEAST_MATCH:
            yield len(words), length, at

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, first word, end word, share of the template covered) of each span.

        Matches of one template that follow each other in both the template and
        the text, with small gaps, form one span. Where spans of several templates
        overlap, the one that covers the largest share of its template stays.
        """
        open_: dict[int, list[int]] = {}
        done = []

        def close(template: int, chain: list[int]) -> None:
            done.append((self.labels[template], chain[0], chain[1], chain[3] / self.sizes[template]))

        for end, length, state in self.matches(words):
            for template, to in sorted(set(self.states[state].ends)):
                chain = open_.get(template)
                begin = end - length
                # The text may repeat the last words of the match before.
                again = max(0, chain[1] - begin, chain[2] - (to - length)) if chain else 0
                if chain and to > chain[2] and begin - chain[1] <= LARGEST_GAP and again < length:
                    open_[template] = [chain[0], end, to, chain[3] + length - again]
                elif not chain or begin >= chain[1]:
                    if chain:
                        close(template, chain)
                    open_[template] = [begin, end, to, length]
        for template, chain in open_.items():
            close(template, chain)
        kept: list[tuple[str, int, int, float]] = []
        ends: list[int] = []  # Kept spans don't overlap, so their ends are in the order of their starts.
        for span in sorted((s for s in done if s[3] >= LEAST_COVER), key=lambda s: (-s[3], s[1] - s[2], s[1], s[0])):
            at = bisect_right(ends, span[1])
            if at == len(ends) or kept[at][1] >= span[2]:
                kept.insert(at, span)
                ends.insert(at, span[2])
        return kept


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> dict[str, list[int]]:
    """Word positions at which each phrase starts."""
    joined = b" " + b" ".join(words) + b" "
    places = {}
    for phrase in phrases:
        wanted, at, found = b" " + phrase.encode() + b" ", -1, []
        before, counted = 0, 0
        while (at := joined.find(wanted, at + 1)) >= 0:
            counted += joined.count(b" ", before, at)
            before = at
            found.append(counted)
        places[phrase] = found
    return places


SCAN_SCHEMA = ("n_words long, places array<struct<label:string,word:long>>, "
               "spans array<struct<label:string,first_word:long,end_word:long,cover:double>>")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """id, n_words, phrase places and template spans of every row of docs.

    Null text counts as empty; repeated rows each get a row; other columns of
    docs are ignored.
    """
    @F.pandas_udf(SCAN_SCHEMA)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LicenseAutomaton(templates)
        for texts in parts:
            rows = []
            for text in texts:
                words = words_of(text)
                places = phrase_places(words, phrases)
                rows.append((len(words),
                             [{"label": phrases[p], "word": w} for p, several in places.items() for w in several],
                             [dict(zip(("label", "first_word", "end_word", "cover"), s, strict=True))
                              for s in automaton.spans(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "places", "spans"])

    return docs.select(F.col(id_col), scan(F.col(text_col).cast("string")).alias("scan")).select(id_col, "scan.*")
