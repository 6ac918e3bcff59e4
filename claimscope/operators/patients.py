"""Jobs that follow a patient across claims: patient mix per provider, contradicting claims, hospital episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimscope.functions.cleaning import MONEY_SUM, is_token
from claimscope.operators.curate import CHRONIC_NAMES

# Beneficiary ids that name nobody.
NOBODY = ("", "NA", "N/A", "NULL")


def is_somebody(beneid: str | Column = "beneid") -> Column:
    return F.coalesce(~is_token(beneid, NOBODY), F.lit(False))


def is_stay() -> Column:
    """An inpatient claim discharged on or after its admission; false when a date is missing."""
    return (F.col("claim_type") == "IP") & F.coalesce(F.col("discharge_dt") >= F.col("admit_dt"), F.lit(False))


def beneficiary_profile(benes: DataFrame) -> DataFrame:
    """One row per beneficiary: date of birth, coverage months and how many chronic conditions are present."""
    present = [F.coalesce(F.col(c) == 0, F.lit(False)).cast("int") for c in CHRONIC_NAMES]
    return benes.select("beneid", "dob", "months_part_a", "months_part_b", sum(present[1:], present[0]).alias("chronic_count"))


def age_at(day: str, dob: str) -> Column:
    """Completed years; a birthday on 29 February falls on 1 March in other years. NULL before birth."""
    def in_year(c: str) -> Column:
        return F.month(c) * 100 + F.dayofmonth(c)

    return F.when(F.col(day) >= F.col(dob), F.year(day) - F.year(dob) - (in_year(day) < in_year(dob)).cast("int"))


def provider_patient_mix(fact: DataFrame, profile: DataFrame) -> DataFrame:
    """Per provider: claims, distinct known patients, their mean age at the claims, and the mean chronic
    conditions and coverage months over the patients, each counted once.

    Claims are summed per provider and patient first, so a busy provider spreads over its patients.
    """
    known = profile.withColumn("known", F.lit(True))
    claims = fact.select("provider", "beneid", "claim_start").join(known, "beneid", "left").withColumn("age", age_at("claim_start", "dob"))
    traits = ["known", "chronic_count", "months_part_a", "months_part_b"]
    patients = claims.groupBy("provider", "beneid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("age").alias("ages"), F.count("age").alias("aged"), *[F.max(c).alias(c) for c in traits],
    )
    return patients.groupBy("provider").agg(
        F.sum("n").cast(LongType()).alias("claims"),
        F.count("known").cast(LongType()).alias("patients"),
        F.try_divide(F.sum("ages").cast("double"), F.sum("aged").cast("double")).alias("mean_age"),
        F.avg("chronic_count").alias("mean_chronic_count"),
        F.avg("months_part_a").alias("mean_months_part_a"),
        F.avg("months_part_b").alias("mean_months_part_b"),
    )


def claim_conflicts(fact: DataFrame, benes: DataFrame) -> DataFrame:
    """Claims that start after the patient's death, stays that overlap other stays, and outpatient claims inside a stay.

    Stays that contain or cross a span [from, to] are those admitted before `to` less those discharged by
    `from`; stays of no length on a span of no length are in the second count only and are added back. Both
    counts are running sums over a patient's days, so no two claims are ever paired.
    """
    stay = is_stay()
    claims = fact.where(is_somebody()).select(
        "claimid", "provider", "beneid", "claim_start", stay.alias("is_stay"),
        F.when(stay, F.col("admit_dt")).when(F.col("claim_type") == "OP", F.col("claim_start")).alias("from"),
        F.when(stay, F.col("discharge_dt")).when(F.col("claim_type") == "OP", F.col("claim_start")).alias("to"),
    )
    at_once = F.col("is_stay") & (F.col("from") == F.col("to"))
    marks = claims.where(F.col("from").isNotNull()).select("beneid", F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.col("is_stay").cast("int").alias("admitted"), F.lit(0).alias("left"), at_once.cast("int").alias("at_once")),
        F.struct(F.col("to").alias("day"), F.lit(0).alias("admitted"), F.col("is_stay").cast("int").alias("left"), F.lit(0).alias("at_once")),
    )).alias("m")).select("beneid", "m.*")
    days = marks.groupBy("beneid", "day").agg(*[F.sum(c).alias(c) for c in ("admitted", "left", "at_once")])
    so_far = Window.partitionBy("beneid").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        "beneid", "day", "at_once", (F.sum("admitted").over(so_far) - F.col("admitted")).alias("admitted_before"), F.sum("left").over(so_far).alias("left_by"),
    ).where("admitted_before > 0 OR left_by > 0")
    starts = days.select("beneid", F.col("day").alias("from"), "left_by", "at_once")
    ends = days.select("beneid", F.col("day").alias("to"), "admitted_before")
    x = claims.join(starts, ["beneid", "from"], "left").join(ends, ["beneid", "to"], "left")
    x = x.join(benes.where("dod IS NOT NULL").select("beneid", "dod"), "beneid", "left")
    others = (
        F.coalesce("admitted_before", F.lit(0)) - F.coalesce("left_by", F.lit(0))
        + F.when(F.col("from") == F.col("to"), F.coalesce("at_once", F.lit(0))).otherwise(0)
        - F.when(F.col("is_stay") & (F.col("from") < F.col("to")), 1).otherwise(0)
    ).cast(LongType())
    return x.select(
        "claimid", "provider", F.coalesce(F.col("claim_start") > F.col("dod"), F.lit(False)).alias("after_death"),
        F.when(F.col("is_stay"), others).otherwise(0).alias("overlapping_stays"),
        F.when(~F.col("is_stay"), others).otherwise(0).alias("stays_around"),
    ).where("after_death OR overlapping_stays > 0 OR stays_around > 0")


def hospital_episodes(fact: DataFrame) -> DataFrame:
    """Stays of one patient that overlap or touch, at any provider, joined into episodes, with the days since the last one.

    Stays admitted on one day always belong together, so the windows run over a patient's admission days.
    """
    stays = fact.where(is_stay() & is_somebody()).select("beneid", "admit_dt", "discharge_dt", "provider", "reimb_amt")
    days = stays.groupBy("beneid", "admit_dt").agg(F.max("discharge_dt").alias("until"))
    by_day = Window.partitionBy("beneid").orderBy("admit_dt")
    before = F.max("until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("opens", F.when(before.isNull() | (F.col("admit_dt") > before), F.col("admit_dt")))
    days = days.select("beneid", "admit_dt", F.max("opens").over(by_day).alias("episode_start"))
    episodes = stays.join(days, ["beneid", "admit_dt"]).groupBy("beneid", "episode_start").agg(
        F.max("discharge_dt").alias("episode_end"),
        F.count(F.lit(1)).cast(LongType()).alias("claims"),
        F.countDistinct("provider").cast(LongType()).alias("providers"),
        F.sum("reimb_amt").cast(MONEY_SUM).alias("reimb_sum"),
    )
    last_end = F.lag("episode_end").over(Window.partitionBy("beneid").orderBy("episode_start"))
    return episodes.withColumn("days_since_previous", F.datediff("episode_start", last_end))
