import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from claimscope.operators.curate import DX, PX
from claimscope.operators.rollups import (
    fact_rollups, in_last_windows, provider_daily, provider_items, provider_rollups, provider_rollups_latest, rolling_distinct_events,
)
from claimscope.plans.model import ClaimsModel


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return ClaimsModel(spark, os.path.join(data_dir, "sf0.001"))


def test_rollups_match_brute_force(model):
    fact = model.fact.select("provider", "beneid", "claim_start", "reimb_amt", "deductible_paid", "dx1", "px1").collect()
    daily = defaultdict(lambda: {"claims": 0, "reimb": Decimal(0), "ded": Decimal(0)})
    benes = defaultdict(set)
    for r in fact:
        if r["provider"] is None or r["claim_start"] is None:
            continue
        d = daily[(r["provider"], r["claim_start"])]
        d["claims"] += 1
        d["reimb"] += r["reimb_amt"] or 0
        d["ded"] += r["deductible_paid"] or 0
        if r["beneid"] is not None:
            benes[r["provider"]].add((r["claim_start"], r["beneid"]))
    got = {(r["provider"], r["day"]): r for r in model.rollups.collect()}
    by_provider = defaultdict(list)
    for (p, day) in daily:
        by_provider[p].append(day)
    checked = 0
    for p, days in by_provider.items():
        days.sort()
        for i, day in enumerate(days):
            row = got[(p, day)]
            for n in (30, 90, 365):
                window = days[max(0, i - n + 1): i + 1]
                assert row[f"claims_{n}d"] == sum(daily[(p, d)]["claims"] for d in window)
                assert row[f"reimb_{n}d"] == sum(daily[(p, d)]["reimb"] for d in window)
                lo = day - dt.timedelta(days=n - 1)
                want_benes = len({b for d, b in benes[p] if lo <= d <= day})
                assert row[f"unique_benes_{n}d"] == want_benes
            checked += 1
    assert checked == len(got)


def test_an_item_seen_again_and_again_gives_two_events(spark):
    day = dt.date(2015, 1, 1)
    days = [*range(0, 60, 3), 89]  # the last one exactly 32 days after the one before
    items = spark.createDataFrame([("P1", day + dt.timedelta(days=d), "dx", "4019") for d in days], "provider string, day date, kind string, item string")
    got = sorted((r["day"], r["dx_distinct_30d"]) for r in rolling_distinct_events(items).collect())
    assert got == [(day + dt.timedelta(days=d), delta) for d, delta in ((0, 1), (57 + 30, -1), (89, 1), (89 + 30, -1))]


def _claims(spark, provider):
    """Four claims for each of 1,000 providers and, where `provider` says so, others; days, patients and codes vary."""
    n = F.col("id")
    return spark.range(6000).select(
        provider.alias("provider"), F.date_add(F.lit(dt.date(2015, 1, 1)), (n * 7 % 500).cast("int")).alias("claim_start"),
        F.concat(F.lit("B"), n % 11).alias("beneid"), (n % 90).cast("decimal(12,2)").alias("reimb_amt"), (n % 4).cast("decimal(12,2)").alias("deductible_paid"),
        *[F.when(n % (i + 2) == 0, (n % 13).cast("string")).alias(c) for i, c in enumerate([*DX, *PX])],
    )


def test_rollups_are_the_same_for_providers_with_few_and_many_claims(spark):
    fact = _claims(spark, F.when(F.col("id") % 3 == 0, "BUSY").when(F.col("id") % 1000 != 1, F.concat(F.lit("P"), F.col("id") % 1000)))
    want = provider_rollups(provider_daily(fact), provider_items(fact)).collect()
    got = fact_rollups(fact).collect()
    assert {r["provider"] for r in got} >= {"BUSY", "P2"}
    assert sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_claims_of_usual_providers_are_only_dealt_by_provider(spark):
    plan = fact_rollups(_claims(spark, F.concat(F.lit("P"), F.col("id") % 1000)))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("REPARTITION_BY_COL" in line for line in shuffles)


def test_last_rollups_follow_only_what_their_windows_hold(spark):
    busy = F.when(F.col("id") % 3 == 0, "BUSY").when(F.col("id") % 1000 != 1, F.concat(F.lit("P"), F.col("id") % 50))
    fact = _claims(spark, busy).withColumn("claim_start", F.when(F.col("reimb_amt") != 17, F.col("claim_start")))
    needed = in_last_windows(fact)
    want = provider_rollups_latest(fact_rollups(fact)).collect()
    got = provider_rollups_latest(fact_rollups(needed)).collect()
    assert len(want) > 30 and sorted(got) == sorted(want)
    kept = provider_items(needed).where("provider IS NOT NULL").join(needed.groupBy("provider").agg(F.max("claim_start").alias("last")), "provider")
    ages = {r["kind"]: r["age"] for r in kept.groupBy("kind").agg(F.max(F.datediff("last", "day")).alias("age")).collect()}
    assert ages["bene"] < 365 and ages["dx"] < 30 and ages["px"] < 30


def test_stored_last_rollups_equal_those_of_all_days(model):
    assert sorted(model.rollups_latest.collect()) == sorted(provider_rollups_latest(fact_rollups(model.fact)).collect())
