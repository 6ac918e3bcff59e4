"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL matches NULL on every key; the result has one copy of each key.

    The right side's keys are renamed first, so frames derived from one another
    join without ambiguous column references.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("right", "full", "full_outer", "outer", "right_outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])


#: A table of so many short rows takes some tens of megabytes in memory.
SMALL_ROWS = 200_000


def broadcast_if_small(df: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """Mark `df` for a broadcast join when it has at most `most` rows; counting stops there.

    A larger table is joined by shuffle, where adaptive execution splits hot keys.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


#: A key that holds more than one in so many rows is hot, so there are never more hot keys than this.
HOT_SHARE = 1_000


def hot_keys(df: DataFrame, key: str) -> list:
    """The values of `key` that more than one in `HOT_SHARE` rows have: fewer than `HOT_SHARE` values."""
    total = df.count()
    shares = df.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) * HOT_SHARE).alias("_share"))
    return [r[0] for r in shares.where(F.col("_share") > total).select(key).collect()]


def join_dimension(left: DataFrame, right: DataFrame, key: str, row_id: str, most: int = SMALL_ROWS) -> DataFrame:
    """Left join to `right`, which is unique on `key`, in tasks of even size whatever the keys' shares.

    A dimension of at most `most` rows is broadcast. Otherwise the rows of each hot key, and those without a
    key, are dealt by `row_id` over several parts, and the hot key's one dimension row is repeated for each.
    All parts of all hot keys together are at most twice `HOT_SHARE`.
    """
    small = broadcast_if_small(right, most)
    if small is not right:
        return left.join(small, key, "left")
    total = left.count()
    shares = left.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) * HOT_SHARE).alias("_share"))
    hot = F.broadcast(shares.where(F.col("_share") > total).select(key, F.ceil(F.col("_share") / total).cast("int").alias("_parts")))
    parts = F.coalesce(F.col("_parts"), F.when(F.col(key).isNull(), HOT_SHARE), F.lit(1))
    dealt = left.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(row_id), parts).cast("int")).drop("_parts")
    copies = right.where(F.col(key).isNotNull()).join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copies, [key, "_part"], "left").drop("_part")
