"""Claim rules: peer z-scores, upcoding, overcharge fences, and their per-claim and per-provider roll-up.

All claim-level outputs are columns of one frame (`score_claims`) built from the
fact with one shuffle join for the duplicate signals and joins to the
per-peer-key tables (broadcast after counting their rows), instead of one table per rule joined back on claim id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from claimscope.config import Settings
from claimscope.operators import claims_sql
from claimscope.functions.joins import broadcast_if_small
from claimscope.functions.stats import quantile_columns
from claimscope.operators.features import dx_prefix
from claimscope.operators.peers import PeerTables

FLAG_COLUMNS = [
    "dup_exact_flag", "dup_near_count", "upcoding_ip_flag", "upcoding_op_flag", "overcharge_z_flag", "overcharge_iqr_flag",
]


def peer_key() -> Column:
    """DRG for inpatient claims, first diagnosis character for outpatient ones."""
    return F.when(F.col("claim_type") == "IP", F.col("drg")).otherwise(dx_prefix())


def peer_iqr(fact: DataFrame) -> DataFrame:
    """(claim_type, peer_key, q1, q3) of the raw amount over all history."""
    rows = fact.select("claim_type", peer_key().alias("peer_key"), "reimb_amt").where(
        F.col("reimb_amt").isNotNull() & F.col("peer_key").isNotNull()
    )
    return quantile_columns(rows, "reimb_amt", {"q1": 0.25, "q3": 0.75}, by=["claim_type", "peer_key"])


def _capped_z(value: Column, mean: str, sd: str, cap: float | None, guard: Column) -> Column:
    z = F.when(guard & (F.col(sd) > 0), (value - F.col(mean)) / F.col(sd))
    if cap is None:
        return z
    return F.when(z.isNotNull(), F.least(z, F.lit(float(cap))))


def score_claims(featured: DataFrame, peers: PeerTables, fences: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Claims with features and duplicate signals, plus claim z-scores and the rule flags."""
    ip_peers = peers.ip_peers.select(
        F.col("drg").alias("_ip_key"), F.col("mean_reimb").alias("_ip_mean"), F.col("sd_reimb").alias("_ip_sd"),
        F.col("mean_los").alias("_ip_mean_los"), F.col("sd_los").alias("_ip_sd_los"),
    )
    op_peers = peers.op_peers.select(
        F.col("dx_prefix").alias("_op_key"), F.col("mean_reimb").alias("_op_mean"), F.col("sd_reimb").alias("_op_sd")
    )
    bounds = fences.select(
        F.col("claim_type").alias("_f_type"), F.col("peer_key").alias("_f_key"), F.col("q1").alias("_q1"), F.col("q3").alias("_q3")
    )
    is_ip = F.col("claim_type") == "IP"
    is_op = F.col("claim_type") == "OP"
    x = featured.join(broadcast_if_small(ip_peers), is_ip & (F.col("drg") == F.col("_ip_key")), "left")
    x = x.join(broadcast_if_small(op_peers), is_op & (F.col("primary_dx_prefix") == F.col("_op_key")), "left")
    x = x.withColumns({"_pk": peer_key()})
    x = x.join(broadcast_if_small(bounds), (F.col("claim_type") == F.col("_f_type")) & (F.col("_pk") == F.col("_f_key")), "left")

    amt = F.col("reimb_amt").cast("double")
    has_amt = amt.isNotNull()
    # Columns are added in two single projections (z-scores, then the flags that read them):
    # every withColumn call would analyse the whole plan again.
    x = x.withColumns({
        "z_ip_reimb": _capped_z(amt, "_ip_mean", "_ip_sd", s.z_cap, is_ip & has_amt & F.col("_ip_key").isNotNull()),
        "z_ip_los": _capped_z(F.col("los_days").cast("double"), "_ip_mean_los", "_ip_sd_los", None,
                              is_ip & has_amt & F.col("_ip_key").isNotNull() & F.col("los_days").isNotNull()),
        "z_op_reimb": _capped_z(amt, "_op_mean", "_op_sd", s.z_cap, is_op & has_amt & F.col("_op_key").isNotNull()),
    })

    def flag(pred: Column) -> Column:
        return F.coalesce(pred, F.lit(False)).cast(IntegerType())

    fence = F.col("_q3") + F.lit(s.fence_k) * (F.col("_q3") - F.col("_q1"))
    x = x.withColumns({
        "upcoding_ip_flag": flag(
            (F.col("z_ip_reimb") > s.upcoding_ip_z) & ((F.col("z_ip_los") < s.upcoding_ip_los_z) | (F.col("short_stay_flag") == 1))
        ),
        "upcoding_op_flag": flag(F.col("z_op_reimb") > s.upcoding_op_z),
        "overcharge_z_flag": flag((F.col("z_ip_reimb") > s.overcharge_z) | (F.col("z_op_reimb") > s.overcharge_z)),
        "overcharge_iqr_flag": flag(amt > fence),
    })
    return x.drop("_ip_key", "_ip_mean", "_ip_sd", "_ip_mean_los", "_ip_sd_los", "_op_key", "_op_mean", "_op_sd", "_pk", "_f_type", "_f_key", "_q1", "_q3")


def claim_z(scored: DataFrame) -> DataFrame:
    return scored.select("claimid", "claim_type", "z_ip_reimb", "z_ip_los", "z_op_reimb")


def upcoding(scored: DataFrame) -> DataFrame:
    return scored.select("claimid", "upcoding_ip_flag", "upcoding_op_flag")


def overcharge(scored: DataFrame) -> DataFrame:
    return scored.select("claimid", "overcharge_z_flag", "overcharge_iqr_flag")


def claim_flag_exprs() -> list[Column]:
    """The six rule outputs, 0 where a rule gives nothing."""
    return [
        F.coalesce("dup_exact_flag", F.lit(0)).cast(IntegerType()).alias("dup_exact_flag"),
        F.coalesce("dup_near_count", F.lit(0)).cast(LongType()).alias("dup_near_count"),
        *[F.coalesce(c, F.lit(0)).cast(IntegerType()).alias(c) for c in FLAG_COLUMNS[2:]],
    ]


def claim_flags(scored: DataFrame, keep: tuple[str, ...] = ("claimid",)) -> DataFrame:
    """The six rule outputs of every claim, with the `keep` columns in front."""
    return scored.select(*keep, *claim_flag_exprs())


PROVIDER_FLAG_COLUMNS = [
    "provider", "claims_total", "dup_exact_claims", "dup_near_total", "upcoding_ip_claims", "upcoding_op_claims",
    "overcharge_z_claims", "overcharge_iqr_claims",
]


def provider_flags(flags: DataFrame) -> DataFrame:
    """Per provider over all history: claims and flagged-claim counts (near pairs count twice)."""
    return flags.groupBy("provider").agg(
        F.count(F.lit(1)).cast(LongType()).alias("claims_total"),
        F.sum("dup_exact_flag").cast(LongType()).alias("dup_exact_claims"),
        F.sum("dup_near_count").cast(LongType()).alias("dup_near_total"),
        F.sum("upcoding_ip_flag").cast(LongType()).alias("upcoding_ip_claims"),
        F.sum("upcoding_op_flag").cast(LongType()).alias("upcoding_op_claims"),
        F.sum("overcharge_z_flag").cast(LongType()).alias("overcharge_z_claims"),
        F.sum("overcharge_iqr_flag").cast(LongType()).alias("overcharge_iqr_claims"),
    )

# Reference SQL (DuckDB, over the raw feed views) for the rule outputs.
CLAIM_Z_SQL = claims_sql.RULES + "\nSELECT * FROM claim_z"
PEER_IQR_SQL = claims_sql.RULES + "\nSELECT * FROM peer_fences"
UPCODING_SQL = claims_sql.RULES + "\nSELECT claimid, upcoding_ip_flag, upcoding_op_flag FROM flags"
OVERCHARGE_SQL = claims_sql.RULES + "\nSELECT claimid, overcharge_z_flag, overcharge_iqr_flag FROM flags"
CLAIM_FLAGS_SQL = claims_sql.RULES + "\nSELECT * EXCLUDE (provider) FROM flags"
PROVIDER_FLAGS_SQL = claims_sql.RULES + "\nSELECT * FROM provider_flags"
