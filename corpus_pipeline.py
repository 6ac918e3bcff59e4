"""Turn raw documents into a training mix: drop toxic documents, near copies, repeated passages and documents
that leak benchmark items, then mix the sources to their target weights."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import decontaminate, mixing, near_dedup, passage_dedup, toxicity
from claimscope.llm.jobs import read
from claimscope.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learned from `labels` does not find toxic."""
    labels = read(spark, folder, "labels")
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels.filter(~toxicity.held_out(F.col("doc_id")))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each passage only where it comes first."""
    return passage_dedup.without_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of `benchmark`."""
    return decontaminate.without_leaks(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.mixed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table in `folder`. Each stage's result is written to the shared
    checkpoint folder and read back, so that a lost executor costs no more than the stage in hand."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
