"""Find benchmark passages in training documents by their word windows.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lower-cased.
A benchmark item's windows are its runs of ten consecutive words (a shorter item is one window). The
windows travel to the tasks as a hash set, in blocks of a fixed size, so a benchmark of any size is
handled with bounded memory: each block is one more pass over the documents. Every hash hit is
verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import same, text_tag

WINDOW = 10
#: Benchmark characters in one broadcast block (about 100 MB of windows in a task).
BLOCK_CHARS = 4_000_000
#: Words that a task looks at in one go.
SLICE_WORDS = 2_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: Byte table: A-Z to lower case, other ASCII non-alphanumerics to a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class Windows:
    """The hash set of one block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            length = min(WINDOW, len(ids))
            for k in range(len(ids) - length + 1 if ids else 0):
                owners.setdefault(tuple(ids[k : k + length]), set()).add(item_id)
        self.owners = owners
        self.hashes = {
            n: np.unique(self.rolled(np.array([w for w in owners if len(w) == n], np.uint64).ravel(), n)[::n])
            for n in {len(w) for w in owners}
        }

    @staticmethod
    def rolled(ids: np.ndarray, n: int) -> np.ndarray:
        """The hash of every run of n ids."""
        out = np.zeros(max(0, len(ids) - n + 1), np.uint64)
        for k in range(n):
            out = (out ^ ids[k : k + len(out)]) * FACTOR
            out ^= out >> np.uint64(29)
        return out

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, words, item ids) of every window that occurs; id 0 is a word outside the benchmark."""
        known = np.concatenate(([0], np.cumsum(ids != 0)))
        for n, hashes in self.hashes.items():
            starts = np.flatnonzero(known[n:] - known[:-n] == n) if len(ids) >= n else np.array([], int)
            if not len(starts):
                continue
            rolled = self.rolled(ids, n)[starts]
            at = np.minimum(np.searchsorted(hashes, rolled), len(hashes) - 1)
            for k in starts[hashes[at] == rolled].tolist():
                if owners := self.owners.get(tuple(ids[k : k + n].tolist())):
                    yield k, n, owners


def scan(windows: Windows, texts: list[str | None]) -> tuple[list[int], list[list[int]], list[list[str]]]:
    """Per text: its number of words, the positions of hit words, the ids of the items found."""
    counts: list[int] = []
    found: list[list[int]] = []
    items: list[list[str]] = []
    get = windows.vocabulary.get
    waiting: list[np.ndarray] = []

    def flush() -> None:
        if not waiting:
            return
        # One array for many texts, with a word outside the benchmark between them.
        starts = np.cumsum([0] + [len(w) + 1 for w in waiting])
        joined = np.zeros(starts[-1], np.uint64)
        for start, ids in zip(starts, waiting):
            joined[start : start + len(ids)] = ids
        hit: dict[int, tuple[set[int], set[str]]] = {}
        for k, n, owners in windows.hits(joined):
            doc = int(np.searchsorted(starts, k, side="right")) - 1
            at, own = hit.setdefault(doc, (set(), set()))
            at.update(range(k - int(starts[doc]), k - int(starts[doc]) + n))
            own.update(owners)
        for doc in range(len(waiting)):
            at, own = hit.get(doc, ((), ()))
            found.append(sorted(at))
            items.append([x for x in own if x is not None])
        waiting.clear()

    size = 0
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        waiting.append(np.fromiter((get(w, 0) for w in words), np.uint64, len(words)))
        size += len(words)
        if size > SLICE_WORDS:
            flush()
            size = 0
    flush()
    return counts, found, items


def contamination(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside any occurrence of a benchmark window), n_items
    (items with such windows), items_sha256 (of their ids, sorted as strings, comma-joined), contaminated,
    and hit_words, the positions of the hit words.

    NULL and empty texts have no words; an item without words has no window, an item without an id marks
    words but is not counted; items that share an id count once. An empty benchmark finds nothing. A
    document row that repeats another with the same id and text gets the same result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    texts = docs.select("doc_id", text_tag("text").alias("tag"), "text")

    def pass_over(block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in part.collect()])

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            windows = Windows(shared.value)
            for batch in batches:
                n_words, hit, own = scan(windows, batch["text"].tolist())
                yield pd.DataFrame({"doc_id": batch["doc_id"], "tag": batch["tag"], "n_words": n_words, "hit": hit, "own": own})

        return texts.mapInPandas(find, f"doc_id {id_type}, tag int, n_words long, hit array<int>, own array<string>")

    found = reduce(DataFrame.unionAll, [pass_over(k) for k in range(blocks)])
    if blocks > 1:
        found = found.groupBy("doc_id", "tag", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
            F.array_distinct(F.flatten(F.collect_list("own"))).alias("own"),
        )
    return found.select(
        "doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"), F.size("own").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("own"), ","), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"), F.array_sort("hit").alias("hit_words"), F.col("tag").alias("text_tag"),
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without those that hold a benchmark window, with all their columns. NULL texts stay."""
    leaks = contamination(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("leak_id"), F.col("text_tag").alias("leak_tag")).distinct()
    return docs.join(leaks, same(docs["doc_id"], F.col("leak_id")) & (text_tag(docs["text"]) == F.col("leak_tag")), "left_anti")
