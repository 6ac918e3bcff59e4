"""Hashed word shingles, shared by the operators that compare texts."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


class WordHashes(dict):
    """Word -> 64-bit hash, the same on every machine; forgets all when it is full."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return value

    def one(self, word: bytes) -> int:
        """The hash of an encoded word."""
        return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")

    def of(self, text: str) -> np.ndarray:
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of `size` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + len(out)]) * MIX
        out ^= out >> SHIFT
    return out


def labelled(found: np.ndarray) -> np.ndarray:
    """Tell repeats of a shingle apart by mixing in how often it came before."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if first.all():
        return found
    at = np.arange(len(found))
    seen = at - np.maximum.accumulate(np.where(first, at, 0))
    out = found.copy()
    out[order] += seen.astype(np.uint64) * MIX
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Jaccard similarity of two labelled shingle lists, counting only shingles that also keep their order.

    An alignment that reaches `least` skips at most a known number of shingles, so only matches within that
    distance of the diagonal are looked at. Anything below `least` may be returned as 0."""
    total = len(a) + len(b)
    if not total or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    need = least * total / (1 + least)
    inside = np.abs(at_a - at_b) <= total - 2 * need + 1
    at_a, at_b = at_a[inside], at_b[inside]
    if len(at_a) < need - 1e-9:
        return 0.0
    path = at_b[np.argsort(at_a)]
    kept = len(path)
    if np.any(path[1:] < path[:-1]):
        ends: list[int] = []  # longest rising run by its last element
        for x in path.tolist():
            k = bisect_left(ends, x)
            ends[k : k + 1] = [x]
        kept = len(ends)
    return kept / (total - kept)
