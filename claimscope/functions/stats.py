"""Exact, distributed order statistics: quantiles with linear interpolation and average ranks.

Both work on value counts: rows are first aggregated to one row per (group,
value) with map-side combining. Each group's values are cut into ranges, which are
sorted and summed up in tasks of their own; the few sums per range then tell how many values
lie ahead of it. So neither a hot group nor one of very many values lands in one task. Quantiles
interpolate at position p * (n - 1) of the sorted values, like
PERCENTILE_CONT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope.functions.joins import join_null_safe

_GROUP = "_grp"
#: Ranges per factor of e in value, and the value from which ranges widen in proportion.
RANGES, FINEST = 64, 1e-6


def _groups(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_GROUP]


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """(by..., _v double, _w long): non-NULL values and how often each occurs per group."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    src = df if by else df.withColumn(_GROUP, F.lit(0))
    w = F.sum(F.col(weight)).cast("long") if weight else F.count(F.lit(1))
    return src.where(v.isNotNull()).groupBy(*_groups(by), v.alias("_v")).agg(w.alias("_w"))


def value_range(v: Column) -> Column:
    """The number of a value's range: it never falls as the value rises, and needs no look at the data. NaN comes last."""
    spread = F.signum(v) * F.log1p(F.abs(v) / FINEST) * RANGES
    return F.when(F.isnan(v), F.lit(2**63 - 1)).otherwise(F.floor(spread))


def _with_positions(vc: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add _n, the size of the group, and _before, how many of its values are smaller."""
    keys = [*_groups(by), "_range"]
    vc = vc.withColumn("_range", value_range(F.col("_v")))
    group = Window.partitionBy(*_groups(by))
    ahead = F.coalesce(F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = vc.groupBy(*keys).agg(F.sum("_w").alias("_in")).select(*keys, F.sum("_in").over(group).alias("_n"), ahead.alias("_ahead"))
    inside = F.sum("_w").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1))
    counted = vc.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    return join_null_safe(counted, ranges, keys).withColumn("_before", F.col("_ahead") + F.col("_inside")).drop("_range", "_ahead", "_inside")


def quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """(by..., q, value) for every group with at least one non-NULL value.

    Exact: the value at 0-based rank floor(p(n-1)) and ceil(p(n-1)) is found
    from running counts, then interpolated linearly.
    """
    keys = _groups(by)
    pos_vc = _with_positions(value_counts(df, value, by, weight), by)
    x = pos_vc.withColumn("q", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    x = x.withColumn("_pos", F.col("q") * (F.col("_n") - 1))
    lo, hi = F.floor("_pos"), F.ceil("_pos")
    end = F.col("_before") + F.col("_w")
    in_lo = (F.col("_before") <= lo) & (lo < end)
    in_hi = (F.col("_before") <= hi) & (hi < end)
    x = x.where(in_lo | in_hi)
    agg = x.groupBy(*keys, "q").agg(
        F.max(F.when(in_lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(in_hi, F.col("_v"))).alias("_hi"),
        F.max("_pos").alias("_pos"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    out = agg.select(*keys, "q", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"))
    return out if by else out.drop(_GROUP)


def quantile_columns(
    df: DataFrame,
    value: str | Column,
    named_probs: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per group with one column per named quantile."""
    probs = sorted(set(named_probs.values()))
    long = quantiles(df, value, probs, by)
    keys = _groups(by) if by else []
    aggs = [F.max(F.when(F.col("q") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in named_probs.items()]
    if keys:
        return long.groupBy(*keys).agg(*aggs)
    return long.agg(*aggs)


def average_ranks(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None, rank_name: str = "rank"
) -> DataFrame:
    """(by..., value, rank): 1-based rank of each distinct value, ties sharing their mean rank."""
    pos_vc = _with_positions(value_counts(df, value, by, weight), by)
    rank = F.col("_before") + (F.col("_w") + F.lit(1)) / F.lit(2.0)
    out = pos_vc.select(*_groups(by), F.col("_v").alias(value), rank.alias(rank_name), F.col("_n"))
    return out if by else out.drop(_GROUP)
