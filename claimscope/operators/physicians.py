"""Physicians who share claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimscope.functions import cleaning as C
from claimscope.operators.patients import NOBODY
from claimscope.sources.feeds import FEED_FIELDS, INPATIENT, OUTPATIENT

# PHY and digits; other text in a physician field is a note and names nobody.
PHYSICIAN_ID = r"^PHY[0-9]+\z"


def physician(field: str) -> Column:
    t = F.trim(F.col(field))
    return F.when(t.rlike(PHYSICIAN_ID), t)


def physician_network(raw_ip: DataFrame, raw_op: DataFrame) -> DataFrame:
    """Per attending and operating physician who stand together on a claim: claims, providers, beneficiaries and amount.

    Roles matter: A attending with B operating is another pair than B attending with A operating. Most claims
    name no pair and are dropped before repeated rows are merged.
    """
    def shared(raw: DataFrame, feed: str) -> DataFrame:
        pairs = raw.select(*[F.trim(c).alias(c) for c in FEED_FIELDS[feed]], physician("attendingphysician").alias("attending_physician"),
                           physician("operatingphysician").alias("operating_physician"))
        return pairs.where(F.col("attending_physician") != F.col("operating_physician")).distinct().select(
            "attending_physician", "operating_physician", C.blank_to_null("provider").alias("provider"),
            C.normalize_missing("beneid", NOBODY).alias("beneid"), C.money("inscclaimamtreimbursed", ("NA",)).alias("reimb_amt"),
        )

    return shared(raw_ip, INPATIENT).unionAll(shared(raw_op, OUTPATIENT)).groupBy("attending_physician", "operating_physician").agg(
        F.count(F.lit(1)).cast(LongType()).alias("claims"),
        F.countDistinct("provider").cast(LongType()).alias("providers"),
        F.countDistinct("beneid").cast(LongType()).alias("beneficiaries"),
        F.sum("reimb_amt").cast(C.MONEY_SUM).alias("reimb_sum"),
    )
