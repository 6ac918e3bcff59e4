"""Exact and near duplicate claims.

Both rules look at claims of one beneficiary and provider, so both start from
the same collapsed table: one row per (beneid, provider, claim_start,
reimb_amt) with its number of copies. Collapsing first means a pile of
identical claims becomes one row with a count, whatever its size.

Near duplicates count the other claims within +-`days` whose amounts satisfy
|a - b| <= tol * max(a, b). For non-negative amounts that is
(1 - tol) * a <= b and (1 - tol) * b <= a, so the count for one amount is a
range count. It is computed with a sweep instead of a pair join: data points
and query points of one (beneficiary, provider, day) are sorted together and a
running sum reads off how many data points lie below each bound. The work is
linear in the number of distinct amounts; no pairs are formed, so a busy
beneficiary-provider-day cannot blow up. All bounds are compared in decimal, so
the tolerance boundary is exact. Most claims have no other claim of the same
beneficiary and provider within `days`; they are left out of the sweep.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType
from claimscope.operators import claims_sql

from claimscope.functions.joins import broadcast_if_small, join_null_safe

DUP_KEYS = ["beneid", "provider", "claim_start", "reimb_amt"]
#: So many signals take about 100 MB in memory.
SIGNAL_ROWS = 1_000_000
#: So many hashes take about 300 MB in memory.
SIGNAL_HASHES = 5_000_000
_KEY = DecimalType(20, 6)


def _keyed() -> Column:
    return F.col("beneid").isNotNull() & F.col("provider").isNotNull() & F.col("claim_start").isNotNull()


def claim_groups(fact: DataFrame) -> DataFrame:
    """(beneid, provider, claim_start, reimb_amt, copies, _part); NULLs group together.

    All groups of one beneficiary and provider are in one task, where neighbours are found without another shuffle.
    Groups without a full key have no neighbours; `_part` keeps them from gathering in one task."""
    rows = fact.select(*DUP_KEYS, F.when(~_keyed(), F.xxhash64(*DUP_KEYS)).alias("_part"))
    return rows.repartition("beneid", "provider", "_part").groupBy(*DUP_KEYS, "_part").agg(F.count(F.lit(1)).alias("copies"))


def alike_groups(groups: DataFrame, days: int = 1) -> DataFrame:
    """The groups with several copies or another group of the same beneficiary and provider within `days`.

    No other group can have a duplicate."""
    pair = Window.partitionBy("beneid", "provider", "_part").orderBy("claim_start")
    gap = F.least(F.datediff("claim_start", F.lag("claim_start").over(pair)), F.datediff(F.lead("claim_start").over(pair), "claim_start"))
    return groups.withColumn("_gap", F.when(_keyed(), gap)).where((F.col("copies") > 1) | (F.col("_gap") <= days)).drop("_part", "_gap")


def near_totals(groups: DataFrame, days: int = 1, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """The groups with near_total: claims, itself included, matching each eligible group; NULL for others.

    Eligible groups have beneficiary, provider, date and a non-negative amount.
    """
    amt = F.col("reimb_amt")
    low = (F.lit(Decimal(1) - Decimal(tolerance)) * amt).cast(_KEY)
    amt_key = amt.cast(_KEY)

    def point(sweep: Column, key: Column, tie: int, day: Column, weight: Column, asks: bool) -> Column:
        return F.struct(sweep.cast("int").alias("sweep"), key.alias("key"), F.lit(tie).alias("tie"), day.alias("day"),
                        weight.cast("long").alias("weight"), F.lit(asks).alias("asks"))

    below, upto, none = F.lit(0), F.lit(1), F.lit(0)
    # Sweep "below": data key b, query key (1 - tol) * a; queries sort first on ties (strict <).
    # Sweep "upto": data key (1 - tol) * b, query key a; data sorts first on ties (<=).
    points = [point(below, amt_key, 1, F.col("claim_start"), F.col("copies"), False), point(upto, low, 0, F.col("claim_start"), F.col("copies"), False)]
    for o in range(-days, days + 1):
        day = F.date_add("claim_start", o)
        points += [point(below, low, 0, day, none, True), point(upto, amt_key, 1, day, none, True)]
    # Other groups pass through, spread over sweeps of their own.
    alone = point(F.pmod(F.xxhash64(*DUP_KEYS), F.lit(1000)) + 2, F.lit(None).cast(_KEY), 0, F.lit(None).cast("date"), none, True)
    eligible = F.coalesce(_keyed() & (amt >= 0), F.lit(False))
    spread = groups.select(*DUP_KEYS, "copies", F.explode(F.when(eligible, F.array(*points)).otherwise(F.array(alone))).alias("p")).select(*DUP_KEYS, "copies", "p.*")
    sweep = Window.partitionBy("beneid", "provider", "day", "sweep").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = spread.withColumn("cum", F.sum("weight").over(sweep)).where("asks")
    signed = F.when(F.col("sweep") == upto, F.col("cum")).when(F.col("sweep") == below, -F.col("cum"))
    return swept.groupBy(*DUP_KEYS, "copies").agg(F.sum(signed).cast(LongType()).alias("near_total"))


def duplicate_signals(fact: DataFrame, days: int = 1, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """(DUP_KEYS..., dup_exact_flag, dup_near_count) for every key group of the fact with an exact or near duplicate."""
    return near_totals(alike_groups(claim_groups(fact), days), days, tolerance).select(
        *DUP_KEYS,
        (F.col("copies") > 1).cast(IntegerType()).alias("dup_exact_flag"),
        F.coalesce(F.col("near_total") - 1, F.lit(0)).cast(LongType()).alias("dup_near_count"),
    ).where((F.col("dup_exact_flag") == 1) | (F.col("dup_near_count") >= 1))


def attach_duplicate_signals(fact: DataFrame, signals: DataFrame) -> DataFrame:
    """Add dup_exact_flag and dup_near_count to every fact row (null-safe join on the four keys); 0 without a signal.

    The signals are broadcast up to `SIGNAL_ROWS`. Of more, only hashes of their keys are, up to `SIGNAL_HASHES`, and just the
    claims with such a hash are shuffled. Beyond that, all claims are."""
    def joined(claims: DataFrame, found: DataFrame) -> DataFrame:
        return join_null_safe(claims, found, DUP_KEYS, "left").select(
            *fact.columns,
            F.coalesce("dup_exact_flag", F.lit(0)).alias("dup_exact_flag"),
            F.coalesce("dup_near_count", F.lit(0).cast(LongType())).alias("dup_near_count"),
        )

    small = broadcast_if_small(signals, SIGNAL_ROWS)
    if small is not signals:
        return joined(fact, small)
    spread = signals.hint("shuffle_hash")
    hashes = signals.select(F.xxhash64(*DUP_KEYS).alias("_key"))
    few = broadcast_if_small(hashes, SIGNAL_HASHES)
    if few is hashes:
        return joined(fact, spread)
    keyed = fact.withColumn("_key", F.xxhash64(*DUP_KEYS))
    alone = keyed.join(few, "_key", "left_anti").select(*fact.columns, F.lit(0).alias("dup_exact_flag"), F.lit(0).cast(LongType()).alias("dup_near_count"))
    return alone.unionByName(joined(keyed.join(few, "_key", "left_semi"), spread))


def exact_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.select("claimid", "dup_exact_flag")


def near_duplicates(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("dup_near_count") >= 1).select("claimid", "dup_near_count")

# Reference SQL (DuckDB, over the raw feed views): duplicates found pair by pair.
EXACT_DUPLICATES_SQL = claims_sql.RULES + "\nSELECT * FROM exact_dups"
NEAR_DUPLICATES_SQL = claims_sql.RULES + "\nSELECT * FROM near_dups"
