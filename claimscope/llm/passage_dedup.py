"""Repeated passages across documents by paragraph MinHash.

Paragraphs are the long lines of a text and its short lines in a row, joined. Equal paragraphs are merged, the
rest are banded by MinHash over five-word shingles, colliding ones are compared by exact Jaccard similarity, and
links are joined into groups. Of each group the first occurrence stays. In what is left, long runs of words that
repeat word for word, inside other paragraphs or across lines, are found by short windows that are chosen by
their content alone, and followed to their full length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.banding import linked_groups
from claimscope.llm.shingles import MIX, SHIFT, WordHashes, shingles
from claimscope.llm.tables import saved, text_tag

#: Ten bands of two hashes miss a pair of similarity 0.8 with probability 0.00004.
BANDS, ROWS = 10, 2
SEEDS = np.random.default_rng(2).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Words whose paragraphs are banded in one go.
GATHERED = 100_000
#: Shorter paragraphs repeat by chance or by custom (greetings, captions) and are left alone.
MIN_WORDS = 30
#: Runs of so many words are cut wherever they repeat word for word.
LONG_RUN = 50
#: A key that holds more than one in so many rows is hot, so there are never more hot keys than this.
HOT_SHARE = 1_000
WORD = re.compile(r"\S+")


def band_keys(found: list[np.ndarray]) -> np.ndarray:
    """One key per paragraph and band, from the smallest shingles of each paragraph in `found`."""
    joined = np.concatenate(found)
    starts = np.cumsum([0] + [len(x) for x in found[:-1]])
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k, seed in enumerate(SEEDS):
        ranks = joined * seed
        ranks ^= ranks >> np.uint64(31)
        band = (keys[:, k // ROWS] ^ np.minimum.reduceat(ranks, starts)) * MIX
        keys[:, k // ROWS] = band ^ (band >> SHIFT)
    return keys.view(np.int64)


def paragraph_node(words: np.ndarray) -> int:
    """A paragraph's identity: a hash of all its words."""
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)


def chosen_windows(words: np.ndarray, long_run: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of short windows, one in every run of `long_run` words: the one with the smallest hash.

    Equal runs choose equal windows at equal places. Neighbouring runs mostly share theirs."""
    if len(words) < long_run:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = shingles(words, window_size(long_run))
    reach = len(found) - (len(words) - long_run)
    near = np.lib.stride_tricks.sliding_window_view(found, reach)
    starts = np.unique(np.arange(len(near)) + near.argmin(axis=1))
    return starts, found[starts].view(np.int64)


def window_size(long_run: int) -> int:
    return max(1, long_run * 2 // 5)


def paragraphs(lines: list[np.ndarray], min_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """First line, last line and words of every paragraph of at least `min_words` words."""
    first = 0
    for k in range(len(lines) + 1):
        if k == len(lines) or not 0 < len(lines[k]) < min_words:
            if k > first and sum(map(len, lines[first:k])) >= min_words:
                yield first, k - 1, np.concatenate(lines[first:k])
            if k < len(lines) and len(lines[k]) >= min_words:
                yield k, k, lines[k]
            first = k + 1


def repeated_passages(docs: DataFrame, similarity: float = 0.8, min_words: int = MIN_WORDS, long_run: int = LONG_RUN) -> DataFrame:
    """Every passage that repeats: doc_id, paragraph and last (its first and last line, from 0), start (its first
    word in the text, from 0; NULL for a whole paragraph), text_tag, n_words, kept (true for the first
    occurrence), kept_doc_id and kept_paragraph (where that is).

    Whole paragraphs of at least `min_words` words are alike when the Jaccard similarity of their five-word
    shingles is at least `similarity`. In what is left without their repeats, every run of at least `long_run`
    words that occurs again is a passage, at its full length. Case and white space do not count. The first
    occurrence is the one with the smallest doc_id and place; a repeat within one document counts too. NULL and
    empty texts have no passages. Rows that are equal in id and text count as one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        rows: list[tuple] = []
        found: list[np.ndarray] = []
        windows: list[tuple] = []

        def keyed() -> Iterator[pd.DataFrame]:
            if rows:
                yield pd.DataFrame(rows, columns=columns[:-1]).assign(keys=list(band_keys(found)))
            if windows:
                ids, tags, starts, nodes = zip(*windows)
                counts = [len(x) for x in starts]
                inner = pd.DataFrame({"doc_id": pd.Series(ids).repeat(counts).array, "text_tag": np.repeat(tags, counts), "paragraph": -1, "last": -1})
                yield inner.assign(begin=np.concatenate(starts), n_words=0, node=np.concatenate(nodes), size=0, keys=None)
            rows.clear()
            found.clear()
            windows.clear()

        waiting = 0
        for batch in batches:
            for doc_id, tag, text in zip(batch["doc_id"], batch["text_tag"], batch["text"]):
                lines = [hashes.of(line) for line in (text or "").split("\n")]
                begins = np.cumsum([0, *map(len, lines)])
                for first, last, words in paragraphs(lines, min_words):
                    found.append(np.unique(shingles(words)))
                    rows.append((doc_id, tag, first, last, begins[first], len(words), paragraph_node(words), len(found[-1])))
                starts, nodes = chosen_windows(np.concatenate(lines), long_run)
                if len(starts):
                    windows.append((doc_id, tag, starts, nodes))
                waiting += begins[-1]
                if waiting > GATHERED:
                    yield from keyed()
                    waiting = 0
        yield from keyed()

    columns = ["doc_id", "text_tag", "paragraph", "last", "begin", "n_words", "node", "size", "keys"]
    texts = docs.select("doc_id", text_tag("text").alias("text_tag"), "text")
    passages = saved(texts.mapInPandas(
        split, f"doc_id {id_type}, text_tag int, paragraph int, last int, begin int, n_words int, node long, size int, keys array<long>",
    ), "paragraphs")
    found = passages.filter("paragraph >= 0")
    nodes = found.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_tag", "paragraph", "last")).alias("at"), F.first("size").alias("size"), F.first("keys").alias("keys"), F.count(F.lit(1)).alias("n"),
    )
    nodes = saved(nodes, "paragraph-nodes")
    hashes = WordHashes()

    def alike(p: np.ndarray, q: np.ndarray) -> bool:
        both = len(np.intersect1d(p, q, assume_unique=True))
        return both >= similarity * (len(p) + len(q) - both)

    groups = linked_groups(nodes, similarity, lambda found: lines_of(found, nodes, texts), lambda line: np.unique(shingles(hashes.of(line))), alike)
    repeated = nodes.join(groups, "node", "left").filter("component IS NOT NULL OR n > 1").select("node", "at", "n", F.coalesce("component", "node").alias("passage"))
    repeated = repeated.join(repeated.groupBy("passage").agg(F.min("at").alias("first")), "passage").select("node", "first", "n")
    whole = saved(with_repeats(found.drop("size", "keys"), saved(repeated, "repeats")).select(
        "doc_id", "paragraph", "last", "begin", "text_tag", "n_words", F.struct("doc_id", "text_tag", "paragraph", "last").eqNullSafe(F.col("first")).alias("kept"),
        F.col("first.doc_id").alias("kept_doc_id"), F.col("first.paragraph").alias("kept_paragraph"),
    ), "whole")
    inner = repeated_runs(texts, passages.filter("paragraph < 0").select("node", "doc_id", "text_tag", "begin"), whole.filter("NOT kept"), long_run)
    return whole.withColumn("begin", F.lit(None).cast("int")).withColumnRenamed("begin", "start").unionByName(inner)


def with_repeats(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """`rows` joined to `repeats` (node, n: rows of that node, and more), which holds each node once.

    The few nodes that hold a large share of all rows are broadcast, so none of them lands in one task."""
    most = rows.count() / HOT_SHARE
    hot = F.broadcast(repeats.filter(F.col("n") > most))
    others = rows.join(hot.select("node"), "node", "left_anti").join(repeats.filter(F.col("n") <= most), "node")
    return rows.join(hot, "node").unionByName(others)


def repeated_runs(texts: DataFrame, windows: DataFrame, gone: DataFrame, long_run: int) -> DataFrame:
    """Runs of at least `long_run` words that repeat in `texts` once the paragraphs `gone` are cut.

    Only texts with chosen `windows` that occur again are read once more, and only the runs around these are compared."""
    def repeats(rows: DataFrame, first: list[Column]) -> DataFrame:
        return saved(rows.groupBy("node").agg(F.count(F.lit(1)).alias("n"), *first).filter("n > 1"), "repeats")

    gone = gone.groupBy(F.col("doc_id").alias("in_doc"), F.col("text_tag").alias("in_tag")).agg(F.collect_set(F.struct("begin", "n_words")).alias("gone"))
    left = with_repeats(windows, repeats(windows, [])).drop("n").join(gone, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_tag") == F.col("in_tag")), "left")
    cut = F.exists("gone", lambda x: (x["begin"] < F.col("begin") + window_size(long_run)) & (F.col("begin") < x["begin"] + x["n_words"]))
    left = saved(left.filter(~F.coalesce(cut, F.lit(False))).drop("in_doc", "in_tag"), "windows")
    spots = with_repeats(left, repeats(left, [])).groupBy(F.col("doc_id").alias("in_doc"), F.col("text_tag").alias("in_tag")).agg(
        F.collect_set("begin").alias("spots"), F.first("gone").alias("gone"),
    )
    hashes = WordHashes()

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, tag, text, spots, gone in zip(*(batch[c] for c in ("doc_id", "text_tag", "text", "spots", "gone"))):
                lines = [hashes.of(line) for line in text.split("\n")]
                ends = np.cumsum([len(x) for x in lines])
                runs = shingles(np.concatenate(lines), long_run)
                near = np.zeros(len(runs), bool)
                for at in spots:
                    near[max(0, at + window_size(long_run) - long_run) : at + 1] = True
                for x in gone if gone is not None else ():
                    near[max(0, x["begin"] - long_run + 1) : x["begin"] + x["n_words"]] = False
                at = np.flatnonzero(near)
                lines_at = {"line": np.searchsorted(ends, at, side="right"), "last": np.searchsorted(ends, at + long_run - 1, side="right")}
                yield pd.DataFrame({"doc_id": pd.Series([doc_id]).repeat(len(at)).array, "text_tag": tag, "start": at, **lines_at, "node": runs[at].view(np.int64)})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    holders = texts.join(spots, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_tag") == F.col("in_tag"))).drop("in_doc", "in_tag")
    runs = saved(holders.mapInPandas(follow, f"doc_id {id_type}, text_tag int, start int, line int, last int, node long"), "runs")
    own = F.struct("doc_id", "text_tag", "start", "line")
    found = with_repeats(runs, repeats(runs, [F.min(own).alias("first")])).withColumn("kept", own.eqNullSafe(F.col("first")))
    # Runs that start at one word after another are one passage, named by where its beginning comes first.
    passage = ["doc_id", "text_tag", "kept"]
    number = F.dense_rank().over(Window.partitionBy(*passage).orderBy("start"))
    return found.withColumn("row", F.col("start") - number).groupBy(*passage, "row").agg(
        F.min("line").alias("paragraph"), F.max("last").alias("last"), F.min("start").alias("start"),
        (F.max("start") - F.min("start") + long_run).alias("n_words"), F.min(F.struct("start", "first"))["first"].alias("first"),
    ).select("doc_id", "paragraph", "last", "start", "text_tag", "n_words", "kept", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.line").alias("kept_paragraph"))


def lines_of(nodes: DataFrame, known: DataFrame, texts: DataFrame) -> DataFrame:
    """node and text of the paragraphs `nodes`, cut from `texts` where `known` says they are."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [(w["node"], "\n".join(text.split("\n")[w["paragraph"] : w["last"] + 1])) for text, wanted in zip(batch["text"], batch["wanted"]) for w in wanted]
            yield pd.DataFrame(lines, columns=["node", "text"])

    wanted = nodes.join(known, "node").groupBy("at.doc_id", "at.text_tag").agg(F.collect_list(F.struct("node", F.col("at.paragraph").alias("paragraph"), F.col("at.last").alias("last"))).alias("wanted"))
    wanted = wanted.withColumnsRenamed({"doc_id": "in_doc", "text_tag": "in_tag"})
    holders = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_tag") == F.col("in_tag")))
    return saved(holders.select("text", "wanted").mapInPandas(cut, "node long, text string").dropDuplicates(["node"]), "lines")


def cut_text(text: str, spans: list[dict]) -> str:
    """`text` without the lines and words of `spans`. Whole lines have start -1."""
    lines = {k for x in spans if x["start"] < 0 for k in range(x["paragraph"], x["last"] + 1)}
    cut = {k for x in spans if x["start"] >= 0 for k in range(x["start"], x["start"] + x["n_words"])}
    out, at = [], 0
    for k, line in enumerate(text.split("\n")):
        words = [m.span() for m in WORD.finditer(line)]
        left = [j for j in range(len(words)) if at + j not in cut]
        at += len(words)
        if k in lines or words and not left:
            continue
        if len(left) < len(words):
            breaks = [0, *(i for i in range(1, len(left)) if left[i] > left[i - 1] + 1), len(left)]
            line = " ".join(line[words[left[a]][0] : words[left[b - 1]][1]] for a, b in zip(breaks, breaks[1:]))
        out.append(line)
    return "\n".join(out)


def without_repeats(docs: DataFrame, similarity: float = 0.8, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with all but the first occurrence of every repeated passage cut from `text`; all rows and columns stay."""
    @F.pandas_udf("string")
    def trimmed(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([text if spans is None else cut_text(text, spans) for text, spans in zip(texts, cuts)], dtype=object)

    span = F.struct("paragraph", "last", F.coalesce("start", F.lit(-1)).alias("start"), "n_words")
    cuts = repeated_passages(docs, similarity, min_words).filter("NOT kept")
    cuts = cuts.groupBy(F.col("doc_id").alias("__id"), F.col("text_tag").alias("__tag")).agg(F.collect_list(span).alias("__cuts"))
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(F.col("__id")) & (text_tag(docs["text"]) == F.col("__tag")), "left")
    return joined.select(*[trimmed(docs["text"], F.col("__cuts")).alias(c) if c == "text" else docs[c] for c in docs.columns])
