"""Word hashes of a text as numpy arrays."""

from __future__ import annotations

import numpy as np

#: An odd factor has an inverse modulo 2**64, so a word's hash is a difference of prefix sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

#: Byte values that belong to words: ASCII letters and digits, and all bytes of other characters.
IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])

_known: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for later calls."""
    if len(_known.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _known[base] = np.cumprod(steps)
    return _known[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of ``h`` over the whole number."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of ``text``; case and punctuation do not matter."""
    raw = np.frombuffer(text.lower().encode(), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[False, IN_WORD[raw], False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(raw)))]
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(raw))[starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; a shorter text is one run."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = mix(total * np.uint64(FACTOR) + words[k : len(words) - n + 1 + k])
    return total


def spaced_hashes(words: np.ndarray, n: int) -> list[np.ndarray]:
    """Hashes of ``n`` words in a row, by their first word, then of ``n`` words with another one left out among them.

    Equal to those of ``ngram_hashes`` for the same ``n`` words.
    """
    onward = lambda total, at: mix(total[: max(0, len(words) - at)] * np.uint64(FACTOR) + words[at:])
    row, spaced = mix(words), []
    for k in range(1, n):
        spaced = [*(onward(total, k + 1) for total in spaced), onward(row, k + 1)]
        row = onward(row, k)
    return [row, *spaced]
