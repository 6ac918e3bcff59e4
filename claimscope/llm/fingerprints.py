"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the `SIZE` smallest hashes of a text's distinct five-word shingles. The fingerprints of two
parts merge into that of the whole, and any two tell how much their texts resemble each other, how much of one is
contained in the other, and how many distinct shingles a text has.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from claimscope.llm.shingles import WordHashes, shingles
from claimscope.llm.tables import small_batches

#: Hashes kept, and bits of each. The standard error of a likeness is 0.03 at most.
SIZE, BITS = 256, 48
#: Characters whose words are hashed in one go.
CHUNK = 1 << 20


def smallest(found: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The `size` smallest distinct hashes, sorted."""
    if len(found) > 8 * size:
        low = np.unique(np.partition(found, 2 * size)[: 2 * size])
        if len(low) >= size:
            return low[:size]
    return np.unique(found)[:size]


def sketch(text: str, hashes: WordHashes, size: int = SIZE) -> np.ndarray:
    """The fingerprint of a text as sorted hashes. Case and white space do not count; fewer than five words are one shingle."""
    kept = np.zeros(0, np.uint64)
    before = np.zeros(0, np.uint64)
    at = 0
    while at < len(text):
        end = at + CHUNK
        while end < len(text) and not text[end].isspace():
            end += 1
        words = np.concatenate([before, hashes.of(text[at:end])])
        at = end
        if len(words) >= 5 or at >= len(text) and not len(kept):
            kept = smallest(np.concatenate([kept, shingles(words) >> np.uint64(64 - BITS)]), size)
        before = words[-4:]
    return kept


def merged(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of two parts together; shingles across the seam are not in it."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of distinct shingles that two texts have in common, of all that either has; 1 for two empty texts."""
    both = merged(a, b, size)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """How many distinct shingles a text has: exact below `size`, else told from how dense the kept hashes lie."""
    return float(len(a)) if len(a) < size else (size - 1) / (float(a[-1]) / 2.0**BITS)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The share of the first text's distinct shingles that the second has too; 1 for an empty first text."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size) / distinct_shingles(a, size))


def written(a: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(a.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : BITS // 8].tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    """Undo `written`."""
    held = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, BITS // 8)
    return np.pad(held, ((0, 0), (0, 8 - BITS // 8))).view("<u8").ravel()


def fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), alike: dict[str, tuple[str, str]] | None = None, size: int = SIZE) -> DataFrame:
    """`docs` with a column `<name>_fingerprint` in place of each column in `texts`. NULL texts count as empty; all rows stay.

    `alike` names further columns, each the estimated resemblance of two of the texts."""
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        @lru_cache(maxsize=2 * len(texts))  # neighbours may share texts
        def told(text: str) -> tuple[np.ndarray, str]:
            found = sketch(text, hashes, size)
            return found, written(found)

        for batch in small_batches(batches):
            rows = [[told(t or "") for t in row] for row in zip(*(batch[c].to_pylist() for c in texts))]
            found = {c: [row[k] for row in rows] for k, c in enumerate(texts)}
            prints = [pa.array([text for _, text in found[c]], pa.string()) for c in texts]
            likely = [pa.array([resemblance(x, y, size) for (x, _), (y, _) in zip(found[a], found[b])], pa.float64()) for a, b in pairs.values()]
            yield pa.record_batch([*(batch[c] for c in rest), *prints, *likely], [*rest, *new, *pairs])

    pairs = alike or {}
    rest, new = [c for c in docs.columns if c not in texts], [f"{c}_fingerprint" for c in texts]
    schema = StructType([*(docs.schema[c] for c in rest), *(StructField(c, StringType()) for c in new), *(StructField(c, DoubleType()) for c in pairs)])
    return docs.select(*rest, *texts).mapInArrow(tell, schema)


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """`resemblance` of two columns of fingerprints."""
    return pa.array([resemblance(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


@F.arrow_udf(DoubleType())
def contained(a: pa.Array, b: pa.Array) -> pa.Array:
    """`containment` of the first column's texts in those of the second."""
    return pa.array([containment(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


@F.arrow_udf(DoubleType())
def n_distinct(a: pa.Array) -> pa.Array:
    """`distinct_shingles` of a column of fingerprints."""
    return pa.array([distinct_shingles(read(x)) for x in a.to_pylist()], pa.float64())
