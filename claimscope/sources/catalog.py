"""Stored tables with one current state each, replaced as a whole or part by part.

Every write goes to a new folder and becomes current with one appended row of the catalog, so readers see
a table before or after a write, never in between. A write that stopped leaves no row and is ignored. Each row names
the input that the table now reflects, so that a layer is only read again while its input is the same. Nothing is deleted;
old folders are left to the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimscope.sources.tables import materialize

ENTRY = "version string, name string, reflects string, path string, schema string, columns array<string>, part string, parts array<string>"
#: Stands for NULL among the values of a partition column.
NO_VALUE = "__NULL__"


def new_version() -> str:
    """Ids sort by time; the random part keeps them unique."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def text_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(NO_VALUE))


def files_tag(spark: SparkSession, paths: Sequence[str]) -> str:
    """A fingerprint of the names, sizes and times of all files under `paths`. The files are listed, not opened."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    files = listed.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file"))
    n, total = files.agg(F.count(F.lit(1)), F.sum("file")).first()
    return f"{n}:{total}"


@dataclass
class Catalog:
    spark: SparkSession
    root: str
    entries: dict[str, list] = field(default_factory=dict)
    _adding: threading.Lock = field(default_factory=threading.Lock, repr=False)

    def __post_init__(self) -> None:
        try:
            rows = self.spark.read.schema(ENTRY).parquet(f"{self.root}/catalog").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        for row in sorted(rows, key=lambda r: r["version"]):
            self._take(row)

    def _take(self, row) -> None:
        """Only the newest whole version and the parts written since then count."""
        self.entries[row["name"]] = ([] if row["part"] is None else self.entries.get(row["name"], [])) + [row]

    def reflects(self, name: str) -> str | None:
        """What the current state of table `name` was made from; None when it is not stored."""
        return self.entries[name][-1]["reflects"] if name in self.entries else None

    def read(self, name: str) -> DataFrame:
        """The current state of table `name`. Filters on its partition column prune folders."""
        if name not in self.entries:
            raise KeyError(f"table {name} is not stored in {self.root}")
        taken: set[str] = set()
        frames = []
        for row in reversed(self.entries[name]):
            if row["part"] is None or set(row["parts"]) - taken:
                df = self.spark.read.schema(StructType.fromJson(json.loads(row["schema"]))).parquet(row["path"]).select(*row["columns"])
                if row["part"] is not None:
                    df = df.where(text_of(row["part"]).isin(sorted(set(row["parts"]) - taken)))
                elif taken:
                    df = df.where(~text_of(self.entries[name][-1]["part"]).isin(sorted(taken)))
                frames.append(df)
            taken |= set(row["parts"] or ())
        return reduce(DataFrame.unionAll, frames)

    def record(self, reflects: str, written: dict[str, tuple[str, DataFrame]], part: str | None = None, parts: Sequence[str] = ()) -> None:
        """Make files the current state of their tables, or of the `parts` of one; `written` has the path of each and the frame written there."""
        rows = [
            (new_version(), name, reflects, path, df.schema.json(), df.columns, part, None if part is None else list(parts)) for name, (path, df) in written.items()
        ]
        found = self.spark.createDataFrame(rows, ENTRY)
        # Writes that add to one folder at the same time would remove each other's unfinished files.
        with self._adding:
            found.coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")
            for row in rows:
                self._take(dict(zip(found.columns, row)))

    def replace(self, name: str, reflects: str, df: DataFrame, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
        """Store `df` as the whole table `name` and return it read back."""
        path = materialize(df, f"{self.root}/tables/{name}", new_version(), partition_by, sort_by)
        self.record(reflects, {name: (path, df)})
        return self.read(name)

    def replace_parts(self, name: str, reflects: str, df: DataFrame, part: str, parts: Sequence[str], sort_by: Sequence[str] = ()) -> DataFrame:
        """Store `df` in place of those rows of table `name` whose column `part` is one of `parts` (as text), and return the table.

        Other parts stay as they are and are not written. Without `parts`, only what the table reflects is noted."""
        path = self.entries[name][-1]["path"]
        if parts:
            path = materialize(df, f"{self.root}/tables/{name}", new_version(), (part,), sort_by)
        self.record(reflects, {name: (path, df)}, part, parts)
        return self.read(name)
