"""Words, word hashes and shingles of UTF-8 texts, vectorised over a whole text."""

from __future__ import annotations

import numpy as np

# ASCII capitals become lower case; other letters keep theirs.
LOWER = bytes(range(256)).lower()
# The same, with every ASCII character that is neither letter nor digit as a space.
LETTERS = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in LOWER)
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return text.translate(LETTERS).split() if text else []


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every lower-cased word between ASCII white space, read eight
    bytes at a time for all words at once."""
    padded = text.translate(LOWER) + b" " * 8
    inside = np.concatenate(([False], ~_SPACE[np.frombuffer(padded, np.uint8)]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    at, left = edges[0::2], edges[1::2] - edges[0::2]
    eight = np.ndarray((len(padded) - 7,), np.uint64, padded, 0, (1,))
    hashes, open_words = left.astype(np.uint64) * _A, slice(None)
    while len(at):
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        hashes[open_words] = mix(hashes[open_words] ^ (eight[at] << unused))
        more = np.flatnonzero(left > 8)
        open_words = more if isinstance(open_words, slice) else open_words[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run,
    a text without words none."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for k in range(size):
        runs = runs * _A + words[k:k + count]
    return np.unique(mix(runs))
