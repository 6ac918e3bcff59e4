"""Content-chosen anchors: a lossless way to compare all windows of a text by a few of its positions.

A window is any run of `length` bytes. Its anchor is the quarter-length piece inside it with the smallest
hash, the leftmost of equals. The choice depends on the window's own bytes only, so equal windows have equal
anchors at equal places, and a window whose anchor piece occurs nowhere else is unique. Neighbouring windows
mostly share an anchor; such a run is one slice, about 150 windows at 400 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes hashed in one go; anchor positions are kept in so many low bits.
BITS = 20
BLOCK = 1 << BITS
BASE = 0x5851F42D4C957F2D
MASK = np.uint64(BLOCK - 1)
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(BASE, BLOCK), powers(pow(BASE, -1, 2**64), BLOCK)


def mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Hashed:
    """Hashes of any run of bytes in a block, from one pass over it."""

    def __init__(self, block: np.ndarray):
        self.sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[block] * UP[: len(block)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each run of `length` bytes."""
        return mixed((self.sums[length:] - self.sums[:-length]) * DOWN[: len(self.sums) - length])

    def runs(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * DOWN[start])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


@dataclass
class Slices:
    """Per slice: index of its text, first window, number of windows, hashes of its anchor and of all its bytes."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def blocks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into blocks: (bytes, start of each piece in the block, its text, its place in the text).
    A text longer than a block is cut into pieces that overlap, so that each window lies in one piece."""
    parts: list[bytes] = []
    where: list[tuple[int, int, int]] = []
    size = 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, BLOCK - length + 1):
            part = text[at : at + BLOCK]
            if size + len(part) > BLOCK:
                yield np.frombuffer(b"".join(parts), np.uint8), *np.array(where).T
                parts, where, size = [], [], 0
            where.append((size, k, at))
            parts.append(part)
            size += len(part)
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), *np.array(where).T


def slices(texts: list[bytes], length: int) -> Iterator[Slices]:
    """All windows of `texts`, as slices. Texts shorter than a window have none."""
    piece = max(1, length // 4)
    for block, begins, text, place in blocks(texts, length):
        hashed = Hashed(block)
        pieces = hashed.every(piece)
        at = np.arange(len(pieces), dtype=np.uint64)
        # The place in the low bits finds the leftmost minimum and tells anchors apart.
        anchor = sliding_min((pieces & ~MASK) | at, length - piece + 1)
        owner = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(block))))
        inside = owner[: len(anchor)] == owner[length - 1 :]
        change = np.ones(len(anchor), bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change)
        count = np.diff(np.append(first, len(anchor)))
        first, count = first[inside[first]], count[inside[first]]
        own = owner[first]
        yield Slices(
            text[own], first - begins[own] + place[own], count,
            pieces[(anchor[first] & MASK).astype(np.int64)].view(np.int64), hashed.runs(first, count + length - 1).view(np.int64),
        )
