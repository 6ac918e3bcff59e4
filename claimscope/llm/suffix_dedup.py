"""Remove every byte that lies in a long string which occurs more than once, by sorting suffixes.

Suffixes are compared by tokens, hashes of their leading bytes, so that none carries its text along. Sampled
splitters deal them into buckets by these tokens, each bucket is sorted, and equal suffixes are neighbours;
the first and last of every bucket are compared across bucket boundaries.

This starts with runs of neighbouring suffixes that share an anchor (see `anchors`): a run equal to another is
repeated as a whole, one whose anchor occurs nowhere else is unique. The runs in between, where a repeated
string begins or ends, are cut into short runs and sorted again, and what is still undecided suffix by suffix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.anchors import Hashed, slices
from claimscope.llm.tables import same, saved, text_tag

#: Bytes of the shortest string whose repeats are removed.
LENGTH = 400
#: Suffixes in a short run.
SHORT = 16


def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Sorted rows with `whole` (both tokens equal a neighbour's) and `part` (only the first one does)."""
    first, second = rows["first"].to_numpy(), rows["second"].to_numpy()
    lead = first[1:] == first[:-1]
    both = lead & (second[1:] == second[:-1])
    only = lead & ~both
    out = rows.copy()
    for name, found in (("whole", both), ("part", only)):
        marks = out[name].to_numpy(copy=True)
        marks[1:] |= found
        marks[:-1] |= found
        out[name] = marks
    return out


def compared(suffixes: DataFrame) -> DataFrame:
    """`suffixes` (doc_id, text_tag, start, windows, first, second) that share a token, with `whole` and `part`."""
    columns = suffixes.columns
    schema = suffixes.schema.simpleString()[len("struct<") : -1].replace(":", " ") + ", whole boolean, part boolean, edge boolean"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last row so far, which the next batch may match
        top = True
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.assign(whole=False, part=False, edge=False)
            rows = neighbours(batch if held is None else pd.concat([held, batch], ignore_index=True))
            if top:
                rows.loc[rows.index[0], "edge"] = True
                top = False
            held, rows = rows.iloc[-1:], rows.iloc[:-1]
            yield rows[rows["whole"] | rows["part"] | rows["edge"]]
        if held is not None:
            yield held.assign(edge=True)

    # Place and document take part in the dealing, so that one string in many documents fills many buckets.
    order = ["first", "second", "doc_id", "start"]
    marked = saved(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(scan, schema), "suffixes")
    edges = marked.filter("edge").toPandas()  # two rows a bucket
    if len(edges):
        edges = neighbours(edges.sort_values(["first", "second"], ignore_index=True))
    ends = suffixes.sparkSession.createDataFrame(list(edges.astype(object).where(edges.notna(), None).itertuples(index=False, name=None)), marked.schema)
    return marked.filter("NOT edge").unionAll(ends).filter("whole OR part").select(*columns, "whole", "part")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, text_tag, start, stop: byte ranges, overlapping ones included, that cover all repeats of `length` bytes."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_tag("text").alias("text_tag"), F.col("text").cast("binary").alias("text")).filter(F.length("text") >= length)
    schema = f"doc_id {id_type}, text_tag int, start int, windows int, first long, second long"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in slices(batch["text"].tolist(), length):
                found = pd.DataFrame({"text": s.text, "start": s.start, "windows": s.windows, "first": s.anchor, "second": s.digest})
                found = found.astype({"first": "Int64", "second": "Int64"})  # keeps every bit beside missing values
                again = found.duplicated(["first", "second"], keep=False)
                # Of runs that repeat right here, neighbours are joined and one of each goes on to be compared.
                here = found[again]
                joint = (here["text"].diff() == 0) & (here["start"].diff() == here["windows"].shift())
                here = here.groupby((~joint).cumsum()).agg({"text": "first", "start": "first", "windows": "sum"})
                out = pd.concat([found[~found.duplicated(["first", "second"])], here.astype({"windows": "int64"})])
                own = batch.iloc[out["text"].to_numpy()]
                out["doc_id"], out["text_tag"] = own["doc_id"].to_numpy(), own["text_tag"].to_numpy()
                yield out[["doc_id", "text_tag", "start", "windows", "first", "second"]]

    runs = saved(texts.mapInPandas(cut, schema), "runs")
    known = runs.filter("first IS NULL")
    levels = [compared(runs.filter("first IS NOT NULL"))]
    for most in (SHORT, 1):
        levels.append(compared(saved(opened(docs, levels[-1].filter("part"), length, most), "short-runs")))
    spans = known
    for marked in levels:
        spans = spans.unionAll(marked.filter("whole").select(*known.columns))
    return spans.select("doc_id", "text_tag", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))


def opened(docs: DataFrame, runs: DataFrame, length: int, most: int) -> DataFrame:
    """`runs` cut into runs of at most `most` suffixes, at places that depend on their anchor.

    `first` becomes a hash of the bytes that all suffixes of a short run share within `length`, `second` one of
    all their bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc_id, tag, packed, found in zip(batch["doc_id"], batch["text_tag"], batch["packed"], batch["found"]):
                text = unpack(packed)
                for run in found:
                    at, n = run["start"], run["windows"]
                    hashed = Hashed(np.frombuffer(text, np.uint8, n + length - 1, at))
                    anchor = 0
                    if most > 1:
                        pieces = hashed.every(max(1, length // 4)).view(np.int64)
                        anchor = n - 1 + int(np.argmax(pieces[n - 1 :] == run["first"]))
                    starts = np.unique(np.append(np.arange(anchor % most, n, most), 0))
                    count = np.diff(np.append(starts, n))
                    # Where a full short run would begin: its suffixes share the bytes from its last one on.
                    core = starts - (starts - anchor) % most + most - 1
                    shared = np.full(len(core), length - most + 1 if most > 1 else length // 2)
                    out.append(pd.DataFrame({
                        "doc_id": doc_id, "text_tag": tag, "start": at + starts, "windows": count,
                        "first": hashed.runs(core, shared).view(np.int64), "second": hashed.runs(starts, count + length - 1).view(np.int64),
                    }))
            if out:
                yield pd.concat(out)

    wanted = runs.groupBy("doc_id", "text_tag").agg(F.collect_list(F.struct("start", "windows", "first")).alias("found"))
    schema = runs.drop("whole", "part").schema
    return with_found(packed(docs.filter("text IS NOT NULL")), wanted, "inner").mapInPandas(cut, schema)


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text_tag and the compressed UTF-8 bytes of the text, which halves what a join has to move."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            yield batch[["doc_id", "text_tag"]].assign(packed=[compress(text) for text in batch["text"]])

    texts = docs.select("doc_id", text_tag("text").alias("text_tag"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_tag int, packed binary")


def with_found(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """`texts` with the column `found` of their document."""
    found = found.withColumnsRenamed({"doc_id": "in_doc", "text_tag": "in_tag"})
    return texts.join(found, same(F.col("doc_id"), F.col("in_doc")) & (F.col("text_tag") == F.col("in_tag")), how).drop("in_doc", "in_tag")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, spans (maximal removed byte ranges, start and stop) and kept, the other bytes.

    Texts are UTF-8 bytes. A byte is removed when a string of `length` bytes that covers it also starts at
    another place in any document, the same one included; both places lose it, overlapping ones too. Strings
    never cross documents. NULL counts as an empty text; a text shorter than `length` stays whole. Rows that
    repeat another, with the same id or not, are texts of their own and so repeat each other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            spans, kept, sizes = [], [], []
            for packed_text, found in zip(batch["packed"], batch["found"]):
                text = unpack(packed_text)
                sizes.append(len(text))
                merged: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in found) if found is not None else ():
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                ends = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                spans.append([{"start": a, "stop": b} for a, b in merged])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": sizes, "spans": spans, "kept": kept})

    found = repeated_spans(docs, length).groupBy("doc_id", "text_tag").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return with_found(packed(docs), found, "left").mapInPandas(remove, f"doc_id {id_type}, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary")
