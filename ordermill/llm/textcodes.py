"""Hashes of words and word shingles, computed on whole texts with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_WORD = 1 << 64
_INVERSE = pow(_BASE, -1, _WORD)
#: Characters that are hashed at once; longer texts are cut at a space.
_SPAN = 1 << 20


@cache
def letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def word_characters() -> np.ndarray:
    """For every code point: can it be part of a word (letter, digit or underscore)?"""
    return np.fromiter((chr(i).isalnum() or i == 95 for i in range(0x110000)), bool, 0x110000)


def code_points(text: str) -> np.ndarray:
    """Code points of the text in lower case."""
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


@cache
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order."""
    out, at = [], 0
    while at < len(text):
        end = text.find(" ", at + _SPAN)
        end = len(text) if end < 0 else end
        c = code_points(text[at:end])
        at = end
        inside = np.zeros(len(c) + 2, bool)
        inside[1:-1] = word_characters()[c]
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = turns[::2], turns[1::2]
        if not len(starts):
            continue
        size = 1 << int(len(c) + 1).bit_length()  # few table sizes
        sums = np.zeros(len(c) + 1, np.uint64)
        np.cumsum((c + np.uint32(1)).astype(np.uint64) * _powers(_BASE, size)[:len(c)], out=sums[1:])
        out.append(mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words none."""
    w = word_hashes(text or "")
    if not len(w):
        return w
    n = max(1, len(w) - words + 1)
    total = np.zeros(n, np.uint64)
    for k in range(min(words, len(w))):
        total = total * np.uint64(_BASE) + w[k:k + n]
    return np.unique(mixed(total))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` 64-bit codes, in order; none if there are fewer."""
    if len(codes) < size:
        return np.empty(0, np.uint64)
    table = 1 << int(len(codes) + 1).bit_length()
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, table)[:len(codes)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _powers(_INVERSE, table)[:len(codes) - size + 1])
