"""Whole texts as numpy arrays: word hashes and positions without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def slices(lengths: np.ndarray, most: int = 2_000_000) -> Iterator[slice]:
    """Consecutive row ranges of at most ``most`` characters each; a longer text stands alone."""
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += int(n)
    if start < len(lengths):
        yield slice(start, len(lengths))


def text_lengths(texts) -> np.ndarray:
    return np.array([len(t) if isinstance(t, str) else 0 for t in texts], dtype=np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of several texts: runs of letters, digits and non-ASCII characters, case folded (only A to Z with ``ascii``).

    ``data`` are the UTF-8 bytes of all texts, one line feed after each;
    word k is ``data[start[k]:end[k]]`` of text ``text[k]`` with hash ``key[k]``.
    """

    def __init__(self, texts, ascii: bool = False) -> None:
        lower = (lambda t: t.encode("utf-8", "replace").lower()) if ascii else (lambda t: t.lower().encode("utf-8", "replace"))
        parts = [lower(t) if isinstance(t, str) else b"" for t in texts]
        self.count = len(parts)
        self.data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        bounds = np.cumsum([0] + [len(p) + 1 for p in parts])
        letters = np.zeros(256, dtype=np.int8)
        letters[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = 1
        step = np.diff(letters[self.data], prepend=np.int8(0))
        self.start, self.end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers(BASE, n), out=sums[1:])
        self.key = mix((sums[self.end] - sums[self.start]) * powers(BASE_INVERSE, n)[self.start])
        self.bounds = np.searchsorted(self.start, bounds)
        self.text = np.repeat(np.arange(self.count), np.diff(self.bounds))
