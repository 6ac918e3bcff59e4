"""Typing the raw feeds into curated tables, with primary-key gates.

Each curation is one projection (no shuffle), after which identical repeated rows
count once; claims are only shuffled for it when their id repeats. The key gate then looks for NULL or
repeated keys; any violation stops the load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from claimscope.config import Settings
from claimscope.operators import claims_sql
from claimscope.functions import cleaning as C
from claimscope.sources.feeds import CHRONIC_FIELDS, DX_SLOTS, PX_SLOTS

CHRONIC_NAMES = [
    "chronic_alzheimer",
    "chronic_heartfailure",
    "chronic_kidney",
    "chronic_cancer",
    "chronic_copd",
    "chronic_depression",
    "chronic_diabetes",
    "chronic_ihd",
    "chronic_osteoporosis",
    "chronic_ra",
    "chronic_stroke",
]
DX = [f"dx{i}" for i in range(1, 11)]
PX = [f"px{i}" for i in range(1, 7)]

# 1 -> 0 and 2 -> 1 for gender and the chronic condition flags.
ONE_TWO = {"1": 0, "2": 1}
# Renal disease indicator.
RENAL = {"0": 0, "Y": 1}
RACES = ["1", "2", "3", "4", "5"]


class LoadStopped(RuntimeError):
    """Raised when a key gate finds violations; nothing further is written."""


def curate_provider_labels(raw: DataFrame) -> DataFrame:
    """provider (trimmed, NULL if blank) and potential_fraud (YES/NO -> boolean)."""
    return raw.select(
        C.blank_to_null("provider").alias("provider"),
        C.yes_no("potential_fraud").alias("potential_fraud"),
    ).distinct()


def curate_beneficiaries(raw: DataFrame, s: Settings = Settings(), on_error: str = "raise") -> DataFrame:
    """25 typed beneficiary columns in feed order."""
    tokens = s.missing_tokens
    cols = [
        C.normalize_missing("beneid", tokens).alias("beneid"),
        C.guarded_date("dob", on_error).alias("dob"),
        C.guarded_date("dod", on_error).alias("dod"),
        C.recode("gender", ONE_TWO).alias("gender"),
        C.keep_if_in("race", RACES).alias("race"),
        C.recode("renaldiseaseindicator", RENAL).alias("renal_disease_ind"),
        C.strict_number("state", IntegerType(), (), on_error).alias("state"),
        C.strict_number("county", IntegerType(), (), on_error).alias("county"),
        C.strict_number("noofmonths_partacov", IntegerType(), ("NA",), on_error).alias("months_part_a"),
        C.strict_number("noofmonths_partbcov", IntegerType(), ("NA",), on_error).alias("months_part_b"),
    ]
    cols += [C.recode(src, ONE_TWO).alias(dst) for src, dst in zip(CHRONIC_FIELDS, CHRONIC_NAMES)]
    cols += [
        C.money("ipannualreimbursementamt", (), on_error).alias("ip_annual_reimb"),
        C.money("ipannualdeductibleamt", (), on_error).alias("ip_annual_deduct"),
        C.money("opannualreimbursementamt", (), on_error).alias("op_annual_reimb"),
        C.money("opannualdeductibleamt", (), on_error).alias("op_annual_deduct"),
    ]
    return raw.select(*cols).distinct()


def _claim_columns(s: Settings, inpatient: bool, on_error: str):
    tokens = s.missing_tokens
    ids = [C.blank_to_null(c).alias(c) for c in ("beneid", "claimid", "provider")]
    dates = [C.strict_date("claimstartdt", on_error).alias("claim_start"), C.strict_date("claimenddt", on_error).alias("claim_end")]
    if inpatient:
        dates += [C.strict_date("admissiondt", on_error).alias("admit_dt"), C.strict_date("dischargedt", on_error).alias("discharge_dt")]
    amounts = [
        C.money("inscclaimamtreimbursed", ("NA",), on_error).alias("reimb_amt"),
        C.money("deductibleamtpaid", ("NA",), on_error).alias("deductible_paid"),
    ]
    codes = [C.standardize_code("clmadmitdiagnosiscode", tokens).alias("admit_dx")]
    if inpatient:
        codes.append(C.standardize_code("diagnosisgroupcode", tokens).alias("drg"))
    codes += [C.standardize_code(src, tokens).alias(dst) for src, dst in zip(DX_SLOTS, DX)]
    codes += [C.standardize_code(src, tokens).alias(dst) for src, dst in zip(PX_SLOTS, PX)]
    return ids + dates + amounts + codes


#: The hashes of so many repeated ids take about 60 MB in memory.
REPEATED_IDS = 1_000_000


def _each_once(raw: DataFrame, key: Column, typed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The distinct rows of `typed(raw)`, whose rows can only be equal where `key` is.

    Only rows whose key repeats are compared as a whole. With more than `REPEATED_IDS` such keys, all rows are."""
    keyed = raw.withColumn("_key", F.xxhash64(key))
    repeated = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key").persist()
    if repeated.limit(REPEATED_IDS + 1).count() > REPEATED_IDS:
        repeated.unpersist()
        return typed(raw).distinct()
    single = keyed.join(F.broadcast(repeated), "_key", "left_anti")
    return typed(single).unionByName(typed(keyed.join(F.broadcast(repeated), "_key", "left_semi")).distinct())


def _with_icd(df: DataFrame, s: Settings) -> DataFrame:
    return df.withColumn("icd_version", C.icd_version("claim_start", s.icd10_cutover))


def curate_inpatient(raw: DataFrame, s: Settings = Settings(), on_error: str = "raise") -> DataFrame:
    """28 typed inpatient columns; physicians and lineage are dropped."""
    return _each_once(raw, C.blank_to_null("claimid"), lambda rows: _with_icd(rows.select(*_claim_columns(s, True, on_error)), s))


def curate_outpatient(raw: DataFrame, s: Settings = Settings(), on_error: str = "raise") -> DataFrame:
    """25 typed outpatient columns; physicians and lineage are dropped."""
    return _each_once(raw, C.blank_to_null("claimid"), lambda rows: _with_icd(rows.select(*_claim_columns(s, False, on_error)), s))


def key_violations(df: DataFrame, key: str, table: str) -> DataFrame:
    """(tbl, key_value, n): key values that are NULL or sit on two or more distinct rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col(key).isNull() | (F.col("n") >= 2)).select(
        F.lit(table).alias("tbl"),
        F.col(key).cast(StringType()).alias("key_value"),
        F.col("n").cast(LongType()),
    )


def require_unique_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """Stop the load when `key` is NULL or repeated in `df`; otherwise return `df` unchanged."""
    bad = key_violations(df, key, table).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r['key_value']!r} x{r['n']}" for r in bad)
        raise LoadStopped(f"{table}: key {key} is NULL or repeated ({sample})")
    return df

# Reference SQL (DuckDB, over the raw feed views) for the curated tables; tests compare the jobs with it.
CURATED_PROVIDER_LABELS_SQL = claims_sql.CURATED + "\nSELECT * FROM labels"
CURATED_INPATIENT_SQL = claims_sql.CURATED + "\nSELECT * FROM ip_cur"
CURATED_OUTPATIENT_SQL = claims_sql.CURATED + "\nSELECT * FROM op_cur"
