"""Groups of near-duplicate documents by Order MinHash.

A document is its list of five-word shingles, each labelled by how often it came before. A sketch takes the
two shingles with the smallest hash values and keeps them in text order, so it agrees only where texts share
words in the same order. Exact copies are merged first; documents that share a sketch are aligned, and the
verified links are joined into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.banding import linked_groups
from claimscope.llm.shingles import WordHashes, aligned_similarity, labelled, shingles
from claimscope.llm.tables import saved

#: Two texts of similarity 0.8 agree in one sketch with probability 0.64, in none of twelve with 5 in a million.
SKETCHES = 12
SEEDS = np.random.default_rng(9).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def order_sketches(found: np.ndarray) -> list[int]:
    """Per seed, one key for the two smallest shingles in text order, and one for each two sketches in a row."""
    keys = np.zeros(SKETCHES, np.uint64)
    for k, seed in enumerate(SEEDS):
        ranks = found * seed
        ranks ^= ranks >> np.uint64(31)
        first = int(ranks.argmin())
        ranks[first] = np.iinfo(np.uint64).max
        second = int(ranks.argmin())
        keys[k] = shingles(np.array([k, found[min(first, second)], found[max(first, second)]], np.uint64))[0]
    both = shingles(np.concatenate([keys, keys[:1]]), 2)
    return np.concatenate([keys, both]).view(np.int64).tolist()


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id and class_id, the smallest doc_id of its group of near duplicates.

    Two documents are linked when at least `similarity` of their five-word shingles agree, in the same order;
    groups are the connected components. Case and white space do not count. Documents without words, NULL
    texts included, are groups of their own; so are documents without an id. Rows that share an id belong to
    one group.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = hashes.of(text or "")
                found = labelled(shingles(words)) if len(words) else words
                rows.append((len(found), hashlib.blake2b(words.tobytes(), digest_size=16).digest(), order_sketches(found)) if len(words) else (0, None, []))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["size", "digest", "keys"])], axis=1)

    sketched = saved(docs.select("doc_id", "text").mapInPandas(sketch, f"doc_id {id_type}, size long, digest binary, keys array<long>"), "sketches")
    texts = sketched.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("doc_id", "size", "keys")).alias("own"), F.count(F.lit(1)).alias("copies"),
    )
    texts = saved(texts.select("digest", F.col("own.doc_id").alias("node"), "own.size", "own.keys", "copies"), "texts")
    hashes = WordHashes()

    def held(nodes: DataFrame) -> DataFrame:
        return saved(docs.select(F.col("doc_id").alias("node"), "text").filter("text IS NOT NULL").join(nodes, "node"), "compared")

    found = linked_groups(
        texts, similarity, held, lambda text: labelled(shingles(hashes.of(text))),
        lambda x, y: aligned_similarity(x, y, similarity) >= similarity,
    )
    groups = texts.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return sketched.select("doc_id", "digest").join(groups, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` with one row of each group of near duplicates, that with the smallest doc_id, and with all columns.

    Rows without an id are in no group and stay; of rows that share an id one stays."""
    groups = near_duplicates(docs, similarity)
    first = groups.filter("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(docs.filter("doc_id IS NULL"))
