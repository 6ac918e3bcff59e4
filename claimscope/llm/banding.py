"""Groups of texts that are alike, found among the texts that share a band key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil, inf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.components import components
from claimscope.llm.tables import saved

#: So many open pairs are compared at once; more are first cut down by comparing with further partners.
OPEN_PAIRS = 200_000
#: Texts under one key that a task pairs with as many others.
BLOCK = 256
#: Pairs that a task compares in one go, about.
CELL_PAIRS = 4_000


def linked_groups(
    texts: DataFrame, similarity: float, held: Callable[[DataFrame], DataFrame], read: Callable[[str], np.ndarray], alike: Callable[[np.ndarray, np.ndarray], bool],
) -> DataFrame:
    """node, component for all `texts` (node, size, keys) that are linked to another one.

    `held` gives (node, text) for a table of nodes, `read` the distinct shingles of a text, and `alike` tells
    whether two of these agree in at least `similarity` of all. First each text meets two partners per key, which
    settles most groups in linear time. Keys whose texts are then in several components are worked off: while
    many pairs are open, with the text that shares its keys most as partner, at last by `rare_keys`, which
    leaves out only pairs that cannot be alike.
    """
    def compare(pairs: DataFrame) -> DataFrame:
        return saved(alike_pairs(pairs, held(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), read, alike), "alike")

    tried = [saved(partner_pairs(texts, similarity), "pairs")]
    links = [compare(tried[0])]
    found = saved(components(links[0]), "groups")
    before = inf
    while True:
        left, count = open_texts(texts, found)
        if not count:
            return found
        last = count <= OPEN_PAIRS or count > before / 2
        pairs = all_pairs(rare_keys(left, similarity, held, read), similarity) if last else hub_pairs(left, similarity)
        pairs = saved(pairs, "pairs")
        tried.append(saved(pairs.join(reduce(DataFrame.unionAll, tried), ["a", "b"], "left_anti"), "pairs"))
        links.append(compare(tried[-1]))
        if not links[-1].isEmpty():
            found = saved(components(reduce(DataFrame.unionAll, links)), "groups")
        if last:
            return found
        before = count


def ordered(pairs: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs a < b of (node, size, peer) whose sizes allow `similarity`."""
    alike = F.least("size", "peer.size") >= similarity * F.greatest("size", "peer.size")
    return pairs.filter((F.col("node") != F.col("peer.node")) & alike).select(
        F.least("node", "peer.node").alias("a"), F.greatest("node", "peer.node").alias("b"),
    ).distinct()


def partner_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """Every text with two others under each key: the smallest node and one picked by hash, which differs from
    key to key. Texts that are alike share most of their keys, so they meet through many pickings."""
    keyed = texts.select("node", "size", F.explode("keys").alias("key"))
    own = F.struct("node", "size")
    picked = keyed.groupBy("key").agg(
        F.min(own).alias("first"), F.min(F.struct(F.hash("node", "key").alias("by"), own.alias("own")))["own"].alias("other"), F.count(F.lit(1)).alias("texts"),
    ).filter("texts > 1")
    return ordered(keyed.join(picked, "key").select("node", "size", F.explode(F.array("first", "other")).alias("peer")), similarity)


def open_texts(texts: DataFrame, found: DataFrame) -> tuple[DataFrame, int]:
    """The texts under keys that hold several components, and how many pairs across components there are.

    Two texts alone under a key have been partners."""
    keyed = texts.join(found, "node", "left").select("node", "size", F.coalesce("component", "node").alias("component"), F.explode("keys").alias("key"))
    parts = keyed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    crowded = parts.groupBy("key").agg(
        F.sum("n").alias("texts"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"),
    ).filter("texts > 2 AND open > 0")
    crowded = saved(crowded, "crowded")
    count = int(crowded.agg(F.sum("open")).first()[0] or 0)
    return (saved(keyed.join(crowded, "key"), "open") if count else keyed), count


def hub_pairs(left: DataFrame, similarity: float) -> DataFrame:
    """Every text with the one under each key that shares its keys with the most texts."""
    shares = left.groupBy("node").agg(F.sum("texts").alias("shares"))
    hubs = left.join(shares, "node").groupBy("key").agg(F.max(F.struct("shares", "node", "size", "component")).alias("peer"))
    return ordered(left.join(hubs, "key").filter("component <> peer.component"), similarity)


def rare_keys(left: DataFrame, similarity: float, held: Callable[[DataFrame], DataFrame], read: Callable[[str], np.ndarray]) -> DataFrame:
    """The texts of `left` under their rarest shingles, so many that two alike texts have one in common.

    Alike texts share at least `similarity` of the shingles of each, so they cannot differ in all of the others
    and one more. Shingles of a common line or template are the last to be taken. `rank` counts a text's shingles from the rarest."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, tag, text in zip(batch["node"], batch["tag"], batch["text"]):
                found = read(text)
                yield pd.DataFrame({"node": node, "tag": tag, "size": len(found), "key": found.view(np.int64)})

    nodes = left.select("node", "component").distinct()
    parts = saved(held(nodes.select("node")).select("node", F.xxhash64("text").alias("tag"), "text").mapInPandas(split, "node long, tag long, size long, key long"), "shingles")
    shared = parts.groupBy("key").agg(F.count(F.lit(1)).alias("texts"))
    rank = F.row_number().over(Window.partitionBy("node", "tag").orderBy("texts", "key"))
    rare = parts.join(shared, "key").withColumn("rank", rank).filter(F.col("rank") <= F.col("size") - F.ceil(similarity * F.col("size") - 1e-6) + 1)
    return saved(rare.filter("texts > 1").join(nodes, "node").select("key", "node", "size", "component", "texts", "rank"), "rare")


def all_pairs(left: DataFrame, similarity: float) -> DataFrame:
    """The texts of `rare_keys` that can be alike, across components; a crowded key is spread over tasks in blocks.

    Two alike texts meet under the rarest shingle that they share. It leaves each of them enough shingles, itself included,
    for all that they must have in common, which is at least `common` of both sizes together. The shorter text
    must share more of its own, so it is only looked for under fewer keys. A line or passage that is common to many
    texts, but not enough to make them alike, lies behind these bounds and pairs none of them."""
    common = similarity / (1 + similarity)
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    own, each = F.pmod(F.hash("node"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    rows = left.select("key", "node", "size", "component", "rank", own.alias("row"), each.alias("column"))
    shorter = left.filter(F.col("size") - F.col("rank") + 1 >= 2 * common * F.col("size") - 1e-6)
    columns = shorter.select("key", F.struct("node", "size", "component", "rank").alias("peer"), own.alias("column"), each.alias("row"))
    behind = F.least(F.col("size") - F.col("rank"), F.col("peer.size") - F.col("peer.rank")) + 1
    may = (
        (F.struct("size", "node") > F.struct("peer.size", "peer.node")) & (F.col("component") != F.col("peer.component"))
        & (behind >= common * (F.col("size") + F.col("peer.size")) - 1e-6)
    )
    return ordered(rows.join(columns, ["key", "row", "column"]).filter(may), similarity)


def alike_pairs(pairs: DataFrame, texts: DataFrame, read: Callable[[str], np.ndarray], alike: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Those of `pairs` (a, b) whose `texts` (node, text) are `alike` once `read`; a node may have several texts.

    Pairs are dealt to the cells of a square by both their ends. A cell gets and reads each of its texts once,
    and the pairs of a text that is in very many spread over a row and a column of cells."""
    side = max(8, ceil(sqrt(pairs.count() / CELL_PAIRS)))
    cell = F.pmod(F.xxhash64("a"), F.lit(side)) * side + F.pmod(F.xxhash64("b"), F.lit(side))
    dealt = pairs.select("a", "b", cell.alias("cell"))
    wanted = dealt.select(F.col("cell").alias("at"), F.explode(F.array("a", "b")).alias("node")).distinct()

    def verify(pairs: pd.DataFrame, texts: pd.DataFrame) -> pd.DataFrame:
        known: dict[int, list[np.ndarray]] = {}
        for node, text in zip(texts["node"], texts["text"]):
            known.setdefault(node, []).append(read(text))
        keep = [any(alike(x, y) for x in known.get(a, ()) for y in known.get(b, ())) for a, b in zip(pairs["a"], pairs["b"])]
        return pairs.loc[np.array(keep, bool), ["a", "b"]]

    held = texts.join(wanted, "node").select("at", "node", "text")
    return dealt.groupBy("cell").cogroup(held.groupBy("at")).applyInPandas(verify, "a long, b long")
