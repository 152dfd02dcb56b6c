"""Word shingles of texts as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

import re

import numpy as np

SHINGLE_WORDS = 5

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_windows(text: str | None, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in order, regardless of case and punctuation.

    A text with fewer words has one window of all its words; one without words has none.
    """
    words = _WORD.findall((text or "").lower())
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer((" ".join(words) + " ").encode("utf-8", "surrogatepass"), np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(size, len(words))
    return stretch_hashes(data, starts[: len(starts) - size + 1], ends[size - 1 :])


def plain_words(text: str | None) -> str:
    """The words of a text in lower case, with a space between them."""
    return " ".join(_WORD.findall((text or "").lower()))


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes from a start up to its end, wherever it stands."""
    global _powers
    if len(data) >= len(_powers[0]):
        length = 2 * len(data) + 2
        _powers = tuple(np.concatenate([[np.uint64(1)], np.full(length, base).cumprod()]) for base in (_BASE, _INVERSE))
    # A polynomial over all bytes so far; differences give the value of any stretch.
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][: len(data)])])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of word shingles, sorted."""
    return np.unique(word_windows(text, size))
