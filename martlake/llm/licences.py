"""Licence wording in texts, found by templates with optional and replaceable regions.

A template is licence text with markup: ``<<beginOptional>>`` to
``<<endOptional>>`` may be missing, and ``<<var;most=N>>`` stands for up to N
words of any wording. It is compiled into an automaton over words, whose states
are the places between the template's parts; a text holds the licence where
all other wording follows word for word, whatever its case, punctuation and
line breaks. All places of a text are followed at once: a state is the sorted set of
word positions that reach it, so the work ends as soon as no position is left.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from martlake.llm.scoring import add_scores
from martlake.llm.texts import Words, slices, text_lengths

WORD, ANY, SKIP = range(3)

#: Names of licences, as short as they are used in running text.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

VERSION = "<<beginOptional>>,<<endOptional>> <<beginOptional>>version<<endOptional>>"

#: Notices and licence texts by label.
TEMPLATES = {
    "gpl-2.0": f"GNU General Public License {VERSION} 2 <<beginOptional>>0<<endOptional>>",
    "gpl-3.0": f"GNU General Public License {VERSION} 3 <<beginOptional>>0<<endOptional>>",
    "gpl-notice": "This program is free software <<beginOptional>>you can<<endOptional>> redistribute it and/or modify it under the terms of the GNU "
                  "<<beginOptional>>Lesser<<endOptional>> <<beginOptional>>Affero<<endOptional>> General Public License as published by the Free Software Foundation",
    "apache-2.0": f"Apache License {VERSION} 2.0",
    "cc-by-nc": "CC BY NC",
    "cc-by-sa": "CC BY SA",
    "cc-by-nd": "CC BY ND",
    "cc-by-nc-sa": "CC BY NC SA",
    "cc-by-nc-nd": "CC BY NC ND",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;most=12>> to deal in the <<var;most=3>> without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the <<var;most=3>> "
           "and to permit persons to whom the <<var;most=3>> is furnished to do so, subject to the following conditions",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
           "copyright notice and this permission notice appear in all copies",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "all-rights-reserved": "<<beginOptional>>Copyright <<var;most=12>><<endOptional>> All rights reserved",
}


@dataclass
class Automaton:
    """Arcs out of every state in template order; the last state accepts."""

    arcs: list[list[tuple[int, int, int]]] = field(default_factory=lambda: [[]])

    def step(self, kind: int, value: int) -> None:
        self.arcs[-1].append((kind, value, len(self.arcs)))
        self.arcs.append([])

    @classmethod
    def of(cls, template: str) -> Automaton:
        made, opened = cls(), []
        for markup, text in re.findall(r"<<(.*?)>>|((?:(?!<<).)+)", template, re.DOTALL):
            if markup == "beginOptional":
                opened.append(len(made.arcs) - 1)
            elif markup == "endOptional":
                if not opened:
                    raise ValueError("<<endOptional>> without <<beginOptional>>")
                made.arcs[opened.pop()].append((SKIP, 0, len(made.arcs) - 1))
            elif markup:
                most = re.fullmatch(r"var;most=(\d+)", markup)
                if not most:
                    raise ValueError(f"unknown markup <<{markup}>>")
                made.step(ANY, int(most[1]))
            else:
                for key in Words([text], ascii=True).key.tolist():
                    made.step(WORD, key)
        if opened:
            raise ValueError("<<beginOptional>> without <<endOptional>>")
        return made

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and word after the last one of the accepted places, one per end: the shortest."""
        n = len(words.key)
        reached: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in self.arcs]
        reached[0].append((np.arange(n), np.arange(n)))
        at = start = np.zeros(0, dtype=np.int64)
        for state, arcs in enumerate(self.arcs):
            parts, reached[state] = reached[state], []
            if len(parts) == 1:
                at, start = parts[0]
            elif parts:
                at, start = (np.concatenate(p) for p in zip(*parts))
                order = np.lexsort((-start, at))
                at, start = at[order], start[order]
                first = np.diff(at, prepend=-1) > 0
                at, start = at[first], start[first]
            else:
                continue
            for kind, value, to in arcs if len(at) else []:
                if kind == SKIP:
                    reached[to].append((at, start))
                elif kind == WORD:
                    fits = at < n
                    fits[fits] = (words.key[at[fits]] == np.uint64(value)) & (words.text[at[fits]] == words.text[start[fits]])
                    reached[to].append((at[fits] + 1, start[fits]))
                else:
                    # the last place from which a word position can be reached, if it is at most ``value`` words back
                    last = np.full(n + 1, -1)
                    last[at] = np.arange(len(at))
                    last = np.maximum.accumulate(last)
                    near = np.flatnonzero(last >= 0)
                    near = near[near - at[last[near]] <= value]
                    begun = start[last[near]]
                    same = words.text[near - 1] == words.text[np.minimum(begun, n - 1)]
                    same |= near == begun
                    reached[to].append((near[same], begun[same]))
        if not len(self.arcs[-1]) and len(at):
            full = at > start
            return start[full], at[full]
        return at[:0], at[:0]


class Scanner:
    """Automata of (label, template) pairs, run side by side over whole texts."""

    def __init__(self, templates: list[tuple[str, str]]) -> None:
        self.templates = [(label, Automaton.of(text)) for label, text in templates]

    def scan(self, texts: list) -> pd.DataFrame:
        found = []
        for part in slices(text_lengths(texts)):
            words = Words(texts[part], ascii=True)
            places = [[] for _ in range(words.count)]
            for k, (label, automaton) in enumerate(self.templates):
                first, end = automaton.find(words)
                text = words.text[first]
                for t, a, b in zip(text.tolist(), (first - words.bounds[text]).tolist(), (end - words.bounds[text]).tolist()):
                    places[t].append({"template": k, "label": label, "first": a, "after": b})
            found += zip(np.diff(words.bounds).tolist(), places)
        return pd.DataFrame(found, columns=["n_words", "places"])


def scan(docs: DataFrame, templates: list[tuple[str, str]], into: str = "licences") -> DataFrame:
    """Add the struct ``into`` for the whole text of every row: its number of words and all places that match.

    A place has the index of its ``template`` and its ``label``, its ``first`` word, from 0, and the word ``after`` it. Words
    are runs of digits, letters and non-ASCII characters, with A to Z in lower
    case. NULL and empty texts have no words and no places; places may overlap.
    """
    return add_scores(docs, Scanner(templates), "scan", "n_words long, places array<struct<template:int,label:string,first:long,after:long>>", into)
