"""The two published feature tables and the holdout roster's feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from claimscope.config import Settings
from claimscope.functions.joins import broadcast_if_small
from claimscope.operators import claims_sql
from claimscope.operators.features import CLAIM_FEATURE_COLUMNS, claim_feature_exprs
from claimscope.operators.peers import PEER_NORM_COLUMNS
from claimscope.operators.rules import PROVIDER_FLAG_COLUMNS, claim_flag_exprs

WINDOW_FEATURES = [
    "claims_30d", "claims_90d", "claims_365d", "reimb_30d", "reimb_90d", "reimb_365d", "avg_reimb_day_30d",
    "unique_benes_30d", "unique_benes_90d", "unique_benes_365d", "dx_distinct_30d", "px_distinct_30d",
    "deductible_share_30d",
]
PROVIDER_FEATURE_COLUMNS = [
    "provider", "label_provider_fraud_1_0", *WINDOW_FEATURES, *PEER_NORM_COLUMNS[1:], *PROVIDER_FLAG_COLUMNS[1:],
]
CLAIM_TABLE_COLUMNS = [
    *CLAIM_FEATURE_COLUMNS, "dup_exact_flag", "dup_near_count", "upcoding_ip_flag", "upcoding_op_flag",
    "overcharge_z_flag", "overcharge_iqr_flag", "label_provider_fraud_1_0",
]

#: So many labels take about 200 MB in memory.
LABEL_ROWS = 2_000_000


def _labels(labels: DataFrame, s: Settings) -> DataFrame:
    lab = labels.select(F.col("provider").alias("_l_provider"), F.col("potential_fraud").cast(IntegerType()).alias("label_provider_fraud_1_0"))
    return lab


def features_claim(scored: DataFrame, labels: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Claim features, the six rule flags and the provider's 0/1 label; one row per fact claim."""
    x = scored.select(*claim_feature_exprs(), *claim_flag_exprs())
    # Broadcast, so that the claims are not shuffled and a provider with many of them makes no long task.
    lab = broadcast_if_small(_labels(labels, s), LABEL_ROWS)
    out = x.join(lab, F.col("provider") == F.col("_l_provider"), "left")
    return out.select(*CLAIM_TABLE_COLUMNS)


def features_provider(
    provider_flags: DataFrame, latest: DataFrame, peer_norm: DataFrame, labels: DataFrame, s: Settings = Settings()
) -> DataFrame:
    """One row per distinct provider of the fact: label, latest window features, peer z summaries
    and rule counts. A NULL provider gives one row whose other columns are all NULL.

    The base is the provider flag table, which already has exactly one row per fact
    provider, so no separate distinct pass is needed; the other tables join on provider.
    """
    lab = _labels(labels, s)
    base = provider_flags
    x = base.join(lab, F.col("provider") == F.col("_l_provider"), "left").drop("_l_provider")
    x = x.join(latest.select("provider", *WINDOW_FEATURES), "provider", "left")
    x = x.join(peer_norm, "provider", "left")
    null_provider = F.col("provider").isNull()
    return x.select(
        "provider", *[F.when(~null_provider, F.col(c)).alias(c) for c in PROVIDER_FEATURE_COLUMNS[1:]]
    )


def with_claim_average(providers: DataFrame) -> DataFrame:
    """Provider features plus avg_reimb_per_claim, the 30-day amount per 30-day claim; NULL without such claims."""
    ratio = F.try_divide(F.col("reimb_30d").cast("double"), F.col("claims_30d").cast("double"))
    return providers.withColumn("avg_reimb_per_claim", F.when(F.col("claims_30d") != 0, ratio))


def holdout_features(roster: DataFrame, providers: DataFrame) -> DataFrame:
    """Feature rows for each distinct trimmed roster provider, label NULL; unknown ones all NULL."""
    ids = roster.select(F.trim("provider").alias("provider")).select(
        F.when(F.col("provider") != "", F.col("provider")).alias("provider")
    ).distinct()
    feats = providers.drop("label_provider_fraud_1_0")
    x = ids.join(feats, "provider", "left").withColumn("label_provider_fraud_1_0", F.lit(None).cast(IntegerType()))
    return x.select(*PROVIDER_FEATURE_COLUMNS)


# Reference SQL (DuckDB, over the raw feed views) for the two feature tables.
FEATURES_CLAIM_SQL = claims_sql.RULES + "\nSELECT * FROM features_claim"
FEATURES_PROVIDER_SQL = claims_sql.PROVIDERS + "\nSELECT * FROM features_provider"
