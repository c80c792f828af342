"""Whole texts as flat numpy byte arrays, for hashing without per-word Python.

All hashes here are 64-bit and depend only on the bytes hashed, so every task
on every machine gets the same value for the same string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in groups of about this many bytes; a longer text stands alone.
GROUP_BYTES = 1 << 21

#: Single spaces between words. Tokenizers end a token there, whatever stands around.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"(?<!\S) | (?!\S)")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def groups_by_size(sizes: Sequence[int], limit: int = GROUP_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``, one item at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers 0..n-1 and their inverses, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, GROUP_BYTES + (1 << 16))
        _powers[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
            for base in (_BASE, _UNBASE)
        ]
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    powers, _ = power_tables(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers, out=out[1:])
    return out


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
    """Hash of bytes [start, end) for each pair, from ``prefix_hash`` sums."""
    _, inverse = power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word's index (one
    entry more than texts). Words are runs without ASCII white space; A-Z
    count as a-z."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    upper = (data >= 65) & (data <= 90)
    data = np.where(upper, data + 32, data).astype(np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    hashes = substring_hashes(prefix_hash(data), starts, ends)
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return hashes, np.searchsorted(starts, text_starts)


def words_of(text: str) -> list[str]:
    """The text cut at single spaces between words; other white space stays in them."""
    return BETWEEN_WORDS.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
