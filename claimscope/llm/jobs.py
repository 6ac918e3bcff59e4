"""The operators of this package applied to whole tables: each job takes (spark, folder), where the folder
holds `<table>.parquet`, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import collocations, decontaminate, main_text, mixing, near_dedup, nearest, passage_dedup, suffix_dedup, token_counts, toxicity, warc
from claimscope.llm.tables import shared_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the lower-casing word tokenizer, and whether a 2,048-token context holds them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.token_counts(read(spark, folder, "documents"), path)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as deduplicated WARC files into the shared folder and list what they hold."""
    archives = shared_folder(spark, "warc")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return decontaminate.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("hit_words", "text_tag")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every fiftieth vector."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat within and across documents, with the occurrence to keep."""
    return passage_dedup.repeated_passages(read(spark, folder, "documents")).drop("text_tag")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its strings of 400 bytes that occur elsewhere."""
    found = suffix_dedup.without_repeats(read(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.fit(docs, labels.filter(~toxicity.held_out(F.col("doc_id"))))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most."""
    return collocations.collocations(read(spark, folder, "documents"))
