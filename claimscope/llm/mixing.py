"""Mix sources to target weights by balanced sampling with the cube method.

Every document of a source is taken the same number of times on average. The whole part is certain; for the
fraction, each document starts with an inclusion probability, and steps through the null space of the balance
equations move the probabilities of three documents at a time until they are 0 or 1, while the sums of words
and of documents stay as they are. Blocks of documents do this side by side and leave at most two open
documents each, which are gathered into new blocks, until a source has one block left. There the last two are
rounded to the nearest total.
"""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import same, saved, text_tag

#: Documents of a block, on average.
BLOCK_ROWS = 5_000
TINY = 1e-9


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """source, source_size, documents, target: one row per source.

    Filling every source to the same level per weight gives each its part; those that would pass `most` times
    their size stop there and leave the rest to the others. Sorted by the level at which they stop, a running
    sum tells which ones do.
    """
    sources = saved(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")), "sources")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    cap = most * F.col("source_size")
    by_level = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = share * F.sum("source_size").over(everything)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_level)
    full = F.sum(cap).over(by_level) + cap / F.col("weight") * open_weight <= budget
    sources = sources.withColumns({"full": full, "budget": budget})
    left = F.col("budget") - F.sum(F.when(F.col("full"), cap).otherwise(0.0)).over(everything)
    level = left / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return sources.select("source", "source_size", "documents", F.when(F.col("full"), cap).otherwise(level * F.col("weight")).alias("target"))


def flight(sizes: list[int], chances: list[float], pick: random.Random) -> list[float]:
    """Move `chances` to 0 or 1 until at most two are open, keeping their sum and their sum times `sizes`."""
    out = list(chances)
    held: list[int] = []
    for k, chance in enumerate(out):
        if not TINY < chance < 1 - TINY:
            out[k] = float(round(chance))
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = (sizes[i] for i in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min((1 - out[i]) / w if w > 0 else out[i] / -w for i, w in zip(held, way) if w)
        down = min(out[i] / w if w > 0 else (1 - out[i]) / -w for i, w in zip(held, way) if w)
        step = up if pick.random() * (up + down) < down else -down
        for i, w in zip(held, way):
            out[i] += step * w
            if not TINY < out[i] < 1 - TINY:
                out[i] = float(round(out[i]))
        held = [i for i in held if 0 < out[i] < 1]
    return out


def landing(sizes: list[int], chances: list[float]) -> list[float]:
    """Round the last open chances so that the words taken come nearest to their expectation."""
    at = [k for k, x in enumerate(chances) if 0 < x < 1]
    want = sum(sizes[k] * chances[k] for k in at)
    best = min(range(1 << len(at)), key=lambda bits: abs(want - sum(sizes[k] for j, k in enumerate(at) if bits >> j & 1)))
    out = list(chances)
    for j, k in enumerate(at):
        out[k] = float(best >> j & 1)
    return out


def settle(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["doc_id", "text_tag", "size"], ignore_index=True)
    last = block["blocks"][0] == 1
    sizes, chances = block["size"].tolist(), block["chance"].tolist()
    pick = random.Random(f"{block['source'][0]} {block['block'][0]} {len(block)}")
    chances = flight(sizes, chances, pick)
    return block.assign(chance=landing(sizes, chances) if last else chances)


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often to take each document: doc_id, text_tag, source, size (words), source_size, target, copies, taken.

    The mix holds `share` times all words. Sources in code point order, NULL as the last one, have `weights` in
    turn; a source gives at most `most` times its words and the others share what it leaves. `taken` is copies
    times size; copies is at most `most`, rounded up. A source without words has target 0 and takes nothing.
    NULL and empty texts have size 0. The same documents always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(docs.select("doc_id", text_tag("text").alias("text_tag"), F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    targets = saved(source_targets(sized, weights, share, most), "targets")
    longest = targets.agg(F.max("documents")).first()[0] or 0
    targets = targets.withColumnRenamed("source", "of_source")
    rows = sized.join(targets, same(F.col("source"), F.col("of_source"))).drop("of_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times + TINY)
    open_rows = rows.withColumns({"certain": whole, "chance": F.greatest(times - whole, F.lit(0.0)), "left": F.col("documents")})
    settled = []
    while True:
        blocks = F.ceil(F.col("left") / block_rows)
        dealt = open_rows.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("doc_id", "text_tag"), blocks)})
        done = saved(dealt.groupBy("source", "block").applyInPandas(settle, dealt.schema), "settled")
        if longest <= block_rows:
            settled.append(done)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.filter(~is_open))
        open_rows = done.filter(is_open).withColumn("left", 2 * F.col("blocks")).drop("blocks", "block")
        longest = 2 * math.ceil(longest / block_rows)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("certain") + F.col("chance")).cast("long")
    return out.select("doc_id", "text_tag", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of `docs` as often as `mix` takes it, with all its columns and `taken`, the words
    that this copy adds. `options` are those of `mix`."""
    plan = mix(docs, **options).filter("copies > 0")
    plan = plan.groupBy(F.col("doc_id").alias("__id"), F.col("text_tag").alias("__tag"), F.col("source").alias("__source")).agg(
        F.max("copies").alias("__copies"), F.first("size").alias("__size"),
    )
    on = same(docs["doc_id"], F.col("__id")) & (text_tag(docs["text"]) == F.col("__tag")) & same(docs["source"].cast("string"), F.col("__source"))
    columns = [docs[c] for c in docs.columns if c != "taken"]
    repeated = docs.join(plan, on).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return repeated.select(*columns, F.col("__size").alias("taken"))
