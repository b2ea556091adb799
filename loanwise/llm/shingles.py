"""Hashes of word runs, for many texts at a time."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
# Texts are hashed together up to about this many bytes.
BATCH_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words' hashes in text order, and the text each word is in.

    Words are runs of bytes above the space character.  One running sum of
    ``byte * base^position`` gives every word's polynomial hash.
    """
    raw = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    in_word = data > 32
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = np.multiply.accumulate(np.full(len(data), _BASE))
    total = np.cumsum(data * powers, dtype=np.uint64)
    back = np.multiply.accumulate(np.full(len(data), _UNBASE))
    hashes = mix((total[ends - 1] - total[starts - 1]) * back[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.searchsorted(text_ends, starts, side="left")


def shingle_hashes(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``words`` words, and the text each run is in.

    A text with fewer words has one run, of all its words; one without words
    has none.
    """
    hashes, owner = word_hashes(texts)
    if not len(hashes):
        return hashes, owner
    count, runs = len(hashes), np.zeros_like(hashes)
    for i in range(min(words, count)):
        same = owner[i:] == owner[:count - i]
        runs[:count - i][same] += mix(hashes[i:][same] + np.uint64(i))
    whole = np.zeros(count, dtype=bool)
    if count >= words:
        whole[:count - words + 1] = owner[words - 1:] == owner[:count - words + 1]
    kept = whole | np.append(True, owner[1:] != owner[:-1])
    return mix(runs[kept]), owner[kept]


def text_batches(texts: list[str], size: int = BATCH_BYTES) -> list[tuple[int, int]]:
    """Consecutive ranges of texts of about ``size`` characters, one text at least."""
    ranges, first, held = [], 0, 0
    for at, text in enumerate(texts):
        held += len(text)
        if held >= size:
            ranges.append((first, at + 1))
            first, held = at + 1, 0
    return ranges + ([(first, len(texts))] if first < len(texts) else [])
