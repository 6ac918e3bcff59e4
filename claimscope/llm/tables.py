"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet and read it back: later steps start from the files, so a lost
    executor costs no more than the step in hand."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_tag(text: Column | str) -> Column:
    """A short fingerprint that tells apart rows which share an id but not their text."""
    return F.hash(text)


def same(left: Column, right: Column) -> Column:
    """Equality that also matches NULL with NULL."""
    return left.eqNullSafe(right)


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in parts of about `most` bytes, so that few texts at a time become Python strings."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(1, batch.nbytes))
        for at in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(at, rows)
