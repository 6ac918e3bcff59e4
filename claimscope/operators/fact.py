"""The claim fact and the joins and bridges built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from claimscope.functions.joins import join_dimension
from claimscope.operators import claims_sql
from claimscope.operators.curate import DX, PX, LoadStopped

FACT_COLUMNS = [
    "claim_type", "claimid", "provider", "beneid", "claim_start", "claim_end", "admit_dt", "discharge_dt",
    "reimb_amt", "deductible_paid", "admit_dx", "drg", *DX, *PX, "icd_version",
]
# Beneficiary attributes carried by the claim view.
BENE_ATTRIBUTES = ["dob", "dod", "gender", "race", "state", "county", "chronic_diabetes", "chronic_heartfailure", "chronic_kidney"]


def claim_fact(ip: DataFrame, op: DataFrame) -> DataFrame:
    """Bag union of curated inpatient (IP) and outpatient (OP) claims in the 29 fact columns.

    Outpatient rows get NULL admission, discharge and DRG.
    """
    ip_rows = ip.withColumns({"claim_type": F.lit("IP")})
    op_rows = op.withColumns({
        "claim_type": F.lit("OP"),
        "admit_dt": F.lit(None).cast(DateType()),
        "discharge_dt": F.lit(None).cast(DateType()),
        "drg": F.lit(None).cast(StringType()),
    })
    return ip_rows.select(*FACT_COLUMNS).unionByName(op_rows.select(*FACT_COLUMNS))


def shared_claim_ids(ip: DataFrame, op: DataFrame) -> DataFrame:
    """Claim ids present in both feeds (semi join of the id columns only)."""
    return ip.select("claimid").join(op.select("claimid"), "claimid", "left_semi")


def require_disjoint_feeds(ip: DataFrame, op: DataFrame) -> None:
    shared = [r["claimid"] for r in shared_claim_ids(ip, op).limit(5).collect()]
    if shared:
        raise LoadStopped(f"claim ids occur in both claim feeds: {shared}")


def claim_with_dims(fact: DataFrame, labels: DataFrame, benes: DataFrame) -> DataFrame:
    """Every fact claim with its provider's label and nine beneficiary attributes (left joins).

    Both dimensions are unique on their key, so no claim is dropped or repeated. Claims of
    a provider or beneficiary with very many of them are dealt over several tasks.
    """
    lab = labels.select("provider", "potential_fraud")
    ben = benes.select("beneid", *BENE_ATTRIBUTES)
    return join_dimension(join_dimension(fact, lab, "provider", "claimid"), ben, "beneid", "claimid").select(
        *FACT_COLUMNS, "potential_fraud", *BENE_ATTRIBUTES
    )


def dated_codes(fact: DataFrame, slots: list[str]) -> DataFrame:
    """(provider, day, code): one row per non-NULL slot of a dated claim; repeats kept."""
    codes = F.array_compact(F.array(*[F.col(c) for c in slots]))
    return fact.where(F.col("claim_start").isNotNull()).select(
        "provider", F.col("claim_start").alias("day"), F.explode(codes).alias("code")
    )


def code_dx(fact: DataFrame) -> DataFrame:
    return dated_codes(fact, DX)


def code_px(fact: DataFrame) -> DataFrame:
    return dated_codes(fact, PX)


def entity_claim_count(fact: DataFrame, dimension: str, entity_id: str | None) -> DataFrame:
    """(dimension, id, n): claims whose provider (or beneficiary) equals `entity_id` exactly."""
    col = "provider" if dimension == "provider" else "beneid"
    match = F.col(col) == F.lit(entity_id) if entity_id is not None else F.lit(False)
    return fact.where(match).agg(F.count(F.lit(1)).cast(LongType()).alias("n")).select(
        F.lit(dimension).alias("dimension"), F.lit(entity_id).cast(StringType()).alias("id"), "n"
    )


def smallest_id(dim: DataFrame, key: str) -> str | None:
    """Smallest non-NULL key of a dimension in string order (a single scalar)."""
    return dim.agg(F.min(key)).first()[0]

# Reference SQL (DuckDB, over the raw feed views) for the claim fact.
CLAIM_FACT_SQL = claims_sql.CURATED + "\nSELECT * FROM fact"
