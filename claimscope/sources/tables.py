"""Published tables: write in full, read back, list, and expose as SQL views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from claimscope.sources.feeds import FEED_FIELDS, FEEDS, feed_path, feed_schema, read_feed_csv


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def materialize(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> str:
    """Write table `name` under `root` in full, failing if it already exists.

    Builds write into a fresh run folder (see `claimscope.plans.build`), so a
    table is never appended to and nothing earlier is deleted.

    With `partition_by`, rows are range-partitioned on the partition and sort
    columns first, so each task writes few, large, sorted files instead of one
    file per partition value.
    """
    path = table_path(root, name)
    out = df
    if partition_by:
        out = out.repartitionByRange(*[F.col(c) for c in [*partition_by, *sort_by]])
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def publish_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each frame as a temporary view for ad-hoc `spark.sql`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def table_inventory(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """(name, exists, rows, bytes) for each table; rows and bytes are NULL when it is absent.

    `bytes` sums the sizes of the distinct data files, taken from the scan's file metadata.
    """
    schema = StructType(
        [
            StructField("name", StringType(), False),
            StructField("exists", BooleanType(), False),
            StructField("rows", LongType(), True),
            StructField("bytes", LongType(), True),
        ]
    )
    parts: list[DataFrame] = []
    for name in names:
        try:
            df = read_table(spark, root, name)
        except Exception:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("name"),
                    F.lit(False).alias("exists"),
                    F.lit(None).cast(LongType()).alias("rows"),
                    F.lit(None).cast(LongType()).alias("bytes"),
                )
            )
            continue
        files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
        per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s"))
        parts.append(
            per_file.agg(
                F.lit(name).alias("name"),
                F.lit(True).alias("exists"),
                F.coalesce(F.sum("n"), F.lit(0)).cast(LongType()).alias("rows"),
                F.coalesce(F.sum("s"), F.lit(0)).cast(LongType()).alias("bytes"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def stage_feeds(spark: SparkSession, feeds_root: str, out_root: str) -> DataFrame:
    """Write the four raw feeds as all-text staging tables with lineage; one report row per feed.

    Tables land in `out_root` as `<feed>.parquet`, the layout the raw feeds
    have, so every job can read the staged copy in place of the raw one.
    `load_file_name` keeps its value and is filled from the file actually read
    where NULL. `out_root` must be a new folder: staging never appends.
    """
    rows = []
    for feed in FEEDS:
        raw = spark.read.parquet(feed_path(feeds_root, feed))
        fields = feed_schema(feed)
        staged = raw.select(
            *[
                F.coalesce(F.col("load_file_name"), F.col("_metadata.file_name")).alias("load_file_name")
                if f.name == "load_file_name"
                else F.col(f.name).cast(f.dataType)
                for f in fields
            ]
        )
        materialize(staged, out_root, f"{feed}.parquet")
        written = read_table(spark, out_root, f"{feed}.parquet")
        # Two one-row counts (staged rows, and input rows without a file name) stacked and
        # summed into one report row; no join is needed to put them side by side.
        filled = raw.agg(F.lit(0).cast(LongType()).alias("rows"),
                         F.count_if(F.col("load_file_name").isNull()).cast(LongType()).alias("file_names_filled"))
        counted = written.agg(F.count(F.lit(1)).cast(LongType()).alias("rows"),
                              F.lit(0).cast(LongType()).alias("file_names_filled"))
        rows.append(
            counted.unionByName(filled).agg(
                F.lit(feed).alias("feed"),
                F.sum("rows").cast(LongType()).alias("rows"),
                F.sum("file_names_filled").cast(LongType()).alias("file_names_filled"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def text_profile(df: DataFrame, feed: str, fields: Sequence[str]) -> DataFrame:
    """Per text field of a staged feed: rows, NULLs, empty values and code points, in one pass; all 0 for an empty feed."""
    found = df.select(*fields).unpivot([], list(fields), "column", "value").groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"), F.sum(F.char_length("value").cast(LongType())).alias("characters"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in fields])).alias("column"))
    counts = [F.coalesce(c, F.lit(0).cast(LongType())).alias(c) for c in ("rows", "nulls", "empties", "characters")]
    return names.join(found, "column", "left").select(F.lit(feed).alias("feed"), "column", *counts)


def stage_csv_feeds(spark: SparkSession, files: dict[str, str], out_root: str) -> DataFrame:
    """Load feeds from CSV into all-text staging tables with file name and load time; one report row per field.

    Tables land in `out_root`, a new folder, in the layout of `stage_feeds`.
    """
    parts = []
    for feed, path in files.items():
        materialize(read_feed_csv(spark, path, feed), out_root, f"{feed}.parquet")
        parts.append(text_profile(read_table(spark, out_root, f"{feed}.parquet"), feed, FEED_FIELDS[feed]))
    return reduce(DataFrame.unionByName, parts)
