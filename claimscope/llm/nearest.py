"""Nearest neighbours by cosine: int8 tiles first, exact scores for what survives.

Queries are taken in groups of a fixed size. A group is broadcast and every task multiplies it with its
own candidates, tile by tile, in int8. Each vector carries the length of its rounding error, which bounds
the error of every product; only pairs whose upper bound reaches the query's current fifth-best exact
score are computed again in double precision. Each task keeps a small heap per query, and the heaps of
all tasks are merged at the end. Nothing is approximate in the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import shared_folder

#: Queries in one broadcast group (4 MB for 64 dimensions), and candidates in one tile.
GROUP_QUERIES = 8_192
TILE = 512


class Quantised:
    """Unit vectors in int8 steps, with the length of what rounding took from each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        # Scaling by the largest component first keeps the norm finite; cosine does not change.
        self.scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.norms = np.sqrt((self.scaled * self.scaled).sum(axis=1))
        unit = self.scaled / self.norms[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.codes * self.step[:, None]) ** 2).sum(axis=1))

    def __len__(self) -> int:
        return len(self.ids)

    def cosine(self, rows: np.ndarray, other: "Quantised", others: np.ndarray) -> np.ndarray:
        dots = (self.scaled[rows] * other.scaled[others]).sum(axis=1)
        return dots / (self.norms[rows] * other.norms[others])


class Heaps:
    """The k best candidates of each query so far, best first, ties to the smaller id."""

    def __init__(self, queries: Quantised, k: int):
        self.queries, self.k = queries, k
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.floor = np.full(len(queries), -np.inf)

    def add(self, tile: Quantised) -> None:
        q = self.queries
        # Products of int8 codes are whole numbers; float32 holds them exactly up to 1,000 dimensions,
        # and the slack covers the rounding beyond.
        dots = q.codes.astype(np.float32) @ tile.codes.astype(np.float32).T
        dots *= q.step[:, None].astype(np.float32)
        dots *= tile.step[None, :].astype(np.float32)
        bound = (q.error[:, None] + (1 + q.error[:, None]) * tile.error[None, :] + 1e-5).astype(np.float32)
        floor = np.maximum(self.floor, self.score[:, -1])
        if len(tile) > self.k + 1:  # k + 1, as one of them may be the query itself
            low = np.partition(dots - bound, -(self.k + 1), axis=1)[:, -(self.k + 1)]
            floor = np.maximum(floor, low)
        rows, cols = np.nonzero(dots + bound >= floor[:, None])
        keep = q.ids[rows] != tile.ids[cols]
        rows, cols = rows[keep], cols[keep]
        if not len(rows):
            return
        exact = np.concatenate([
            q.cosine(rows[at : at + 200_000], tile, cols[at : at + 200_000]) for at in range(0, len(rows), 200_000)
        ])
        touched = np.unique(rows)
        rows = np.concatenate([rows, np.repeat(touched, self.k)])
        score = np.concatenate([exact, self.score[touched].ravel()])
        ids = np.concatenate([tile.ids[cols], self.id[touched].ravel()])
        order = np.lexsort((ids, -score, rows))
        rows, score, ids = rows[order], score[order], ids[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = rank < self.k
        self.score[rows[best], rank[best]] = score[best]
        self.id[rows[best], rank[best]] = ids[best]


def usable(vector: Column) -> Column:
    """Not NULL, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            group_queries: int = GROUP_QUERIES) -> DataFrame:
    """The `k` nearest rows of every row that `is_query` marks: query_id, rank, vec_id, score.

    Rows whose vector is NULL, zero, or has a NULL or non-finite component, and rows without an id, take no
    part. Only vectors of equal length are compared. A query never finds rows with its own id; a row that
    repeats another is a candidate of its own. With fewer than `k` candidates all are returned.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"),
    ).filter(F.col("id").isNotNull() & usable(F.col("vector")))
    queries = rows.filter("asks").select("id", "vector").dropDuplicates(["id"])
    groups = 1 + queries.count() // group_queries
    found = shared_folder(spark, "nearest")
    schema = "query_id long, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(found)

    for group in range(groups):
        part = queries.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        shared = spark.sparkContext.broadcast(by_length(part))

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            heaps = {}
            for length, (ids, values) in shared.value.items():
                heaps[length] = Heaps(Quantised(ids, values), k)
                # The queries are rows of the table too, so their own k-th best score is a floor for all.
                seed = Heaps(heaps[length].queries, k)
                for at in range(0, min(len(ids), 8 * TILE), TILE):
                    seed.add(Quantised(ids[at : at + TILE], values[at : at + TILE]))
                heaps[length].floor = seed.score[:, -1]
            for batch in batches:
                for length, (ids, values) in by_length(batch).items():
                    for at in range(0, len(ids) if length in heaps else 0, TILE):
                        heaps[length].add(Quantised(ids[at : at + TILE], values[at : at + TILE]))
            for heap in heaps.values():
                row, rank = np.nonzero(np.isfinite(heap.score))
                yield pd.DataFrame({
                    "query_id": heap.queries.ids[row], "vec_id": heap.id[row, rank], "score": heap.score[row, rank],
                })

        rows.select("id", "vector").mapInPandas(search, schema).write.mode("append").parquet(found)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = spark.read.schema(schema).parquet(found).withColumn("rank", F.row_number().over(best))
    return merged.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_length(batch: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch, per vector length."""
    lengths = batch["vector"].map(len).to_numpy(dtype=int)
    return {
        int(n): (batch["id"].to_numpy(np.int64)[lengths == n], np.stack(batch["vector"][lengths == n].to_list()).astype(np.float64))
        for n in np.unique(lengths)
    }
