"""License detection by template markup compiled to token automata.

A template is a license's wording with two kinds of markup: ``[[ ... ]]`` may be
missing, and ``{n}`` stands for one to ``n`` words of the licensor's choice (names,
versions). Each template becomes an automaton over words; a text carries the
license where the automaton reaches its end, that is where every mandatory word
stands in place. Plain phrases are found beside the templates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortcast.llm.columns import with_text_columns, words_of

# Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

AS_IS = """the software is provided as is {3} without warranty of any kind express or implied including but not limited
to the warranties of merchantability fitness for a particular purpose and noninfringement"""
BSD_START = """redistribution and use in source and binary forms with or without modification are permitted provided that
the following conditions are met [[1]] redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with the
distribution"""

# Wording of common licenses and grants, as (label, template).
TEMPLATES = [
    ("mit", """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to
use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
[[including the next paragraph]] shall be included in all copies or substantial portions of the software """
     + AS_IS.replace(" {3}", "")),
    ("mit", "[[this {3} is]] released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("isc", """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
granted provided that the above copyright notice and this permission notice appear in all copies"""),
    ("bsd-3-clause", BSD_START + """ [[3]] neither the name of {12} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission"""),
    ("bsd-2-clause", BSD_START + " this software is provided by {8} as is"),
    ("apache", """licensed under the apache license version 2 0 [[the license you may not use this file except in
compliance with the license]]"""),
    ("gpl", """this program is free software you can redistribute it and or modify it under the terms of the gnu general
public license as published by the free software foundation either version {1} of the license [[or at your option any
later version]]"""),
    ("gpl", "licensed under the gnu general public license [[version {2}]]"),
    ("cc-by-nc", "licensed under [[a]] [[the]] [[creative commons]] cc by nc {2}"),
    ("cc-by-nc", "licensed under [[a]] [[the]] creative commons attribution noncommercial {2}"),
    ("cc-by", "licensed under [[a]] [[the]] [[creative commons]] cc by 4 0"),
]

MARKUP = re.compile(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+")


@dataclass
class Automaton:
    """States numbered from 0; ``final`` is reached after the last mandatory word."""

    label: str
    step: list[dict[bytes, int]]  # state -> word -> next state
    other: dict[int, int]  # state -> next state on any word
    skip: dict[int, list[int]]  # state -> states reached without a word
    final: int

    def reach(self, states: set[int]) -> set[int]:
        out, todo = set(states), list(states)
        while todo:
            for nxt in self.skip.get(todo.pop(), ()):
                if nxt not in out:
                    out.add(nxt)
                    todo.append(nxt)
        return out

    def length_at(self, words: list[bytes], start: int) -> int:
        """Words read from ``start`` until the template is complete; 0 if it doesn't match there."""
        states, at = self.reach({0}), start
        while states and self.final not in states and at < len(words):
            word = words[at]
            states = self.reach({s for x in states for s in (self.step[x].get(word), self.other.get(x)) if s is not None})
            at += 1
        return at - start if self.final in states else 0


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one template. Optional regions may nest; a template holds at least one mandatory word."""
    step: list[dict[bytes, int]] = [{}]
    other: dict[int, int] = {}
    skip: dict[int, list[int]] = {}
    opened: list[int] = []
    last_mandatory = 0
    for mark in MARKUP.findall(template):
        here = len(step) - 1
        if mark == "[[":
            opened.append(here)
        elif mark == "]]":
            skip.setdefault(opened.pop(), []).append(here)
        elif mark[0] == "{":
            most = int(mark[1:-1])
            for i in range(most):
                other[here + i] = here + i + 1
                step.append({})
                if i:
                    skip.setdefault(here + i, []).append(here + most)
        else:
            step[here][mark.encode()] = here + 1
            step.append({})
        if not opened and mark != "]]":
            last_mandatory = len(step) - 1
    return Automaton(label, step, other, skip, last_mandatory)


def first_words(automaton: Automaton) -> set[bytes]:
    return {w for s in automaton.reach({0}) for w in automaton.step[s]}


def places(line: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions where a phrase stands in a line of blank-separated words with blanks around."""
    at = word = done = 0
    while (at := line.find(phrase, at)) >= 0:
        word += line.count(b" ", done, at)
        done = at
        yield word
        at += 1


class LicenseScanner:
    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]) -> None:
        self.phrases = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]
        self.starts: dict[bytes, list[Automaton]] = {}
        for automaton in (compile_template(*t) for t in templates):
            for word in first_words(automaton):
                self.starts.setdefault(word, []).append(automaton)

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        """(words, phrase places, first and last place, phrase labels, all labels, score) of one text."""
        words = words_of(text)
        line = b" " + b" ".join(words) + b" "
        found = [(at, label) for phrase, label in self.phrases for at in places(line, phrase)]
        named = {label for _, label in found}
        matched = set()
        for word, automata in self.starts.items():
            if b" " + word + b" " in line:
                for at in places(line, b" " + word + b" "):
                    matched |= {a.label for a in automata if a.label not in matched and a.length_at(words, at)}
        at = [place for place, _ in found]
        score = 1.0 if matched else 0.5 if named else 0.0
        return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(named)),
                ",".join(sorted(named | matched)), score)


FIELDS = [("n_words", T.LongType()), ("n_base", T.LongType()), ("first_word", T.LongType()),
          ("last_word", T.LongType()), ("base_labels", T.StringType()), ("labels", T.StringType()),
          ("score", T.DoubleType())]


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with the licenses that each text names or grants.

    ``score`` is 1 where a template's mandatory wording stands in full, 0.5
    where a license is only named, else 0. Null and empty texts have no words,
    no places and empty labels.
    """
    chosen = (PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates)

    def make():
        scan = LicenseScanner(*chosen).scan
        return lambda texts: list(zip(*map(scan, texts))) or [[] for _ in FIELDS]

    return with_text_columns(docs, text_col, FIELDS, make)
