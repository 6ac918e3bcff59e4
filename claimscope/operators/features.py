"""Per-claim features: code counts, diagnosis prefix, calendar, length of stay and amount flags.

All of them are row-local expressions on the fact (no shuffle); the duplicate
signals come from `duplicates` and are attached by `featured_claims`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from claimscope.config import Settings
from claimscope.operators import claims_sql
from claimscope.functions.cleaning import non_null_count
from claimscope.operators.curate import DX, PX
from claimscope.operators.duplicates import attach_duplicate_signals, duplicate_signals

CLAIM_FEATURE_COLUMNS = [
    "claimid", "claim_type", "provider", "beneid", "claim_start", "claim_end", "reimb_amt", "deductible_paid",
    "dx_count", "px_count", "primary_dx_prefix", "drg", "dow", "is_weekend", "month", "quarter", "los_days",
    "short_stay_flag", "amount_zero_flag", "amount_high_flag", "exact_duplicate_flag", "near_duplicate_group_size",
]


def los_days() -> Column:
    """Inpatient stay in days, floored at 0; NULL unless both stay dates exist."""
    ok = (F.col("claim_type") == "IP") & F.col("admit_dt").isNotNull() & F.col("discharge_dt").isNotNull()
    return F.when(ok, F.greatest(F.datediff("discharge_dt", "admit_dt"), F.lit(0))).cast(IntegerType())


def dx_prefix() -> Column:
    """First character of the first diagnosis: the outpatient peer key."""
    return F.substring("dx1", 1, 1)


def with_claim_features(fact: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Adds dx_count, px_count, primary_dx_prefix, dow, is_weekend, month, quarter,
    los_days, short_stay_flag, amount_zero_flag and amount_high_flag."""
    dow = (F.dayofweek("claim_start") - 1).cast(IntegerType())
    los = los_days()
    # One projection: a chain of withColumn calls would analyse the whole plan once per column.
    return fact.withColumns({
        "dx_count": non_null_count(DX),
        "px_count": non_null_count(PX),
        "primary_dx_prefix": dx_prefix(),
        "dow": dow,
        "is_weekend": dow.isin(0, 6),
        "month": F.month("claim_start").cast(IntegerType()),
        "quarter": F.quarter("claim_start").cast(IntegerType()),
        "los_days": los,
        "short_stay_flag": F.when(los < 2, 1).otherwise(0).cast(IntegerType()),
        "amount_zero_flag": (F.col("reimb_amt") == 0).cast(IntegerType()),
        "amount_high_flag": (F.col("reimb_amt") > F.lit(s.high_amount)).cast(IntegerType()),
    })


def featured_claims(fact: DataFrame, s: Settings = Settings(),
                    keep: Callable[[str, Callable[[], DataFrame]], DataFrame] = lambda _, make: make()) -> DataFrame:
    """Every fact row with its claim features and duplicate signals.

    `keep(name, make)` may store the signals, which are counted before they are joined, and return them read back."""
    signals = keep("duplicate_signals", lambda: duplicate_signals(fact, s.near_days, s.near_tolerance))
    return attach_duplicate_signals(with_claim_features(fact, s), signals)


def claim_feature_exprs() -> list[Column]:
    """The 22 claim feature columns of a frame carrying features and duplicate signals."""
    return [
        *[F.col(c) for c in CLAIM_FEATURE_COLUMNS[:-2]],
        F.coalesce(F.col("dup_exact_flag"), F.lit(0)).cast(IntegerType()).alias("exact_duplicate_flag"),
        F.coalesce(F.col("dup_near_count"), F.lit(0)).cast(LongType()).alias("near_duplicate_group_size"),
    ]


def claim_features(scored: DataFrame) -> DataFrame:
    return scored.select(*claim_feature_exprs())

# Reference SQL (DuckDB, over the raw feed views) for the claim features.
CLAIM_FEATURES_SQL = claims_sql.RULES + f"\nSELECT {', '.join(CLAIM_FEATURE_COLUMNS)} FROM features_claim"
