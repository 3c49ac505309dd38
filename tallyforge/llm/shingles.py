"""Word shingles of a text as 64-bit hashes, computed with numpy on the UTF-8 bytes.

A word is a run of ASCII letters, digits or non-ASCII characters of the lower-cased text, so case,
spacing and ASCII punctuation don't matter.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IN_WORD = np.zeros(256, dtype=np.int8)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_BYTE_CODE = mixed(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_PLACE = mixed(np.arange(1, 4097, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the length in bytes of each word, in order."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)
    edges = np.diff(_IN_WORD[raw], prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = ends - starts
    if not starts.size:
        return np.empty(0, dtype=np.uint64), lengths
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    letters = raw[np.repeat(starts, lengths) + place]
    weight = _PLACE[place % _PLACE.size] + (place // _PLACE.size).astype(np.uint64) * _GOLDEN
    return mixed(np.add.reduceat(_BYTE_CODE[letters] * weight, firsts)), lengths


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, a text without words none."""
    words, _ = word_hashes(text or "")
    if not words.size:
        return words
    width = min(width, words.size)
    total = np.zeros(words.size - width + 1, dtype=np.uint64)
    for j in range(width):
        total += words[j : words.size - width + 1 + j] * _PLACE[j]
    return np.unique(mixed(total))


def signatures(shingles: np.ndarray, size: int) -> np.ndarray:
    """MinHash: the smallest shingle under each of ``size`` hash functions."""
    out = np.empty(size, dtype=np.uint64)
    for i in range(size):
        out[i] = (mixed_once(shingles ^ _BYTE_CODE[i])).min()
    return out


def mixed_once(x: np.ndarray) -> np.ndarray:
    """One multiply-and-fold round; enough to reorder hashes that are already evenly spread."""
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
