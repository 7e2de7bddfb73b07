"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled sample text recognises every
string that occurs in the sample. A text is parsed, from left to right, into
the longest phrases the automaton knows; a text in the automaton's own language
needs few, long phrases. Phrases times the bits that name a place in the sample
estimate the text's code length, and the language with the shortest code wins.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark.sql import DataFrame

from martlake.llm.sampling import labelled_texts
from martlake.llm.scoring import add_scores
from martlake.llm.texts import slices, text_lengths

#: Symbols: padding, everything that is no letter, letters that no sample holds; known letters follow.
PAD, GAP, RARE, FIRST = 0, 1, 2, 3


def automaton(symbols: list[int]) -> list[dict[int, int]]:
    """For each state of the suffix automaton, the state that each symbol leads to; state 0 is the empty string."""
    step: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for s in symbols:
        new = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and s not in step[p]:
            step[p][s] = new
            p = link[p]
        if p < 0:
            continue
        q = step[p][s]
        if longest[q] != longest[p] + 1:
            twin = len(step)
            step.append(dict(step[q]))
            longest.append(longest[p] + 1)
            link.append(link[q])
            link[q] = twin
            while p >= 0 and step[p].get(s) == q:
                step[p][s] = twin
                p = link[p]
            q = twin
        link[new] = q
    return step


class Ways:
    """Where each state leads on each symbol, in a table that grows with the transitions, not with the alphabet.

    The rows of all states lie over each other in one long row, each shifted so
    that its entries fall on free places. An entry names its state, so a lookup
    tells its own entries from those of others.
    """

    def __init__(self, steps: list[dict[int, int]], size: int) -> None:
        room = 4 * sum(map(len, steps)) + 1
        stride = next(n for n in range(int(room * 0.618) + 1, 2 * room + 2) if math.gcd(n, room) == 1)
        taken, self.shift, at = bytearray(room + size), np.zeros(len(steps), dtype=np.int64), 0
        place, owner, to = [], [], []
        for state in sorted(range(len(steps)), key=lambda x: -len(steps[x])):
            for _ in range(100):
                at = (at + stride) % room
                if not any(taken[at + symbol] for symbol in steps[state]):
                    break
            else:  # hardly ever: a stretch of its own at the end
                at = len(taken)
                taken.extend(bytes(size))
            self.shift[state] = at
            for symbol, target in steps[state].items():
                taken[at + symbol] = 1
                place.append(at + symbol)
                owner.append(state)
                to.append(target)
        self.owner, self.to = (np.full(len(taken), -1, dtype=np.int32) for _ in range(2))
        self.owner[place], self.to[place] = owner, to

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The state each one leads to, -1 where no phrase goes on."""
        at = self.shift[state] + symbol
        return np.where(self.owner[at] == state, self.to[at], -1)


class CrossParser:
    """Suffix automata of the sample texts of some languages, in one table."""

    def __init__(self, samples: dict[str, str], width: int = 512) -> None:
        self.langs, self.width = sorted(samples), width
        letters = sorted({c for t in samples.values() for c in t.lower() if c.isalpha()})
        self.symbol = np.full(sys.maxunicode + 1, GAP, dtype=np.min_scalar_type(FIRST + len(letters)))
        self.symbol[[i for i in range(sys.maxunicode + 1) if chr(i).isalpha()]] = RARE
        self.symbol[[ord(c) for c in letters]] = np.arange(FIRST, FIRST + len(letters))
        size, steps = FIRST + len(letters), []
        self.first = np.full((len(self.langs), size), -1, dtype=np.int64)
        for first, lang in zip(self.first, self.langs):
            start = len(steps)
            steps += [{symbol: start + to for symbol, to in ways.items()} for ways in automaton(self.symbols([samples[lang]])[0].tolist())]
            first[list(steps[start])] = list(steps[start].values())
        # a last state from which nothing goes on: before the text, and after a letter that no phrase holds
        self.end = len(steps)
        self.first[self.first < 0] = self.end
        self.ways = Ways([*steps, {}], size)
        self.bits = np.array([math.log2(max(2, len(samples[x]))) for x in self.langs])

    def symbols(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row, each run of non-letters as one gap, and the text of each symbol."""
        parts = [(t.lower() if isinstance(t, str) else "").encode("utf-32-le", "replace") for t in texts]
        code = np.frombuffer(b"".join(parts), dtype=np.uint32)
        text = np.repeat(np.arange(len(parts)), [len(p) // 4 for p in parts])
        found = self.symbol[code]
        keep = (found != GAP) | np.append(True, (found[:-1] != GAP) | (text[1:] != text[:-1]))[: len(found)]
        return found[keep], text[keep]

    def phrases(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of each text in each language, and the number of its letters.

        Texts are parsed side by side in stretches of ``width`` symbols, so a
        very long text needs no more memory than short ones.
        """
        found, text = self.symbols(texts)
        letters = np.bincount(text[found != GAP], minlength=len(texts))
        n = np.bincount(text, minlength=len(texts))
        lanes = -(-n // self.width)
        first_lane, first = np.cumsum(lanes) - lanes, np.cumsum(n) - n
        place = np.arange(len(text)) - first[text]
        grid = np.zeros((self.width, int(lanes.sum())), dtype=np.int64)
        grid[place % self.width, first_lane[text] + place // self.width] = found
        state = np.full((len(self.langs), grid.shape[1]), self.end)
        count = np.zeros(state.shape, dtype=np.int64)
        for column in grid:
            to = np.where(column == PAD, state, self.ways.follow(state, column))
            stuck = to < 0
            count += stuck
            state = np.where(stuck, self.first[:, column], to)
        total = np.zeros((len(texts), len(self.langs)), dtype=np.int64)
        np.add.at(total, np.repeat(np.arange(len(texts)), lanes), count.T)
        return total, letters

    def identify(self, texts: list) -> dict[str, np.ndarray]:
        """Language and its probability, from the code lengths, for each text; ``und`` and 0 where there is no letter."""
        lang, score = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
        for part in slices(text_lengths(texts), 1_000_000) if self.langs else ():
            phrases, letters = self.phrases(texts[part])
            bits = phrases * self.bits
            best = bits.argmin(axis=1)
            sure = 1 / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -60, 0)).sum(axis=1)
            lang[part] = np.where(letters > 0, np.array(self.langs, dtype=object)[best], "und")
            score[part] = np.where(letters > 0, sure, 0.0)
        return {"lang": lang, "score": score}


def train(docs: DataFrame, per_language: int = 48, passage: int = 500) -> CrossParser:
    """Build the automata from rows with a ``lang``.

    Each language is sampled by ``per_language`` documents (see
    ``labelled_texts``), of each a passage of ``passage`` characters from its
    middle, so the automata have a fixed greatest size.
    """
    rows = labelled_texts(docs, None, "lang", per_language)
    cut = [t[max(0, len(t) - passage) // 2 :][:passage] for t in rows["text"]]
    return CrossParser(rows.assign(text=cut).groupby("lang")["text"].agg("\n".join).to_dict())


def identify(docs: DataFrame, parser: CrossParser, into: str = "language") -> DataFrame:
    """Add the struct ``into`` (lang, score) for the whole text of every row.

    The score is the winner's probability between 0 and 1. Texts that are NULL
    or hold no letter, and all texts when no labelled row was given, get
    ``und`` and 0. Ties go to the first language by name.
    """
    return add_scores(docs, parser, "identify", "lang string, score double", into)
