"""Beneficiary typing, roster features and summaries of the feature tables, on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from claimscope.operators import curate
from claimscope.operators import feature_tables as ft
from claimscope.operators import peers, profiling, quality
from claimscope.sources.feeds import BENEFICIARIES, FEED_FIELDS


def beneficiary(**fields):
    row = dict.fromkeys(FEED_FIELDS[BENEFICIARIES], "1") | {"dob": "1940-02-29", "dod": None, "race": "5", "renaldiseaseindicator": "0"}
    return tuple((row | fields).values())


def beneficiaries(spark, *rows):
    return curate.curate_beneficiaries(spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in FEED_FIELDS[BENEFICIARIES])))


def test_beneficiaries_are_typed(spark):
    odd = beneficiary(
        beneid=" B2 ", dob="2/3/1941", dod=" 2010-01-31 ", gender=" 2 ", race="6", renaldiseaseindicator=" y", noofmonths_partacov="NA", noofmonths_partbcov=" ",
        chroniccond_alzheimer="2", chroniccond_stroke="3", ipannualreimbursementamt="-80.5", opannualdeductibleamt=None,
    )
    got = {r.beneid: r for r in beneficiaries(spark, beneficiary(beneid="B1"), beneficiary(beneid="B1"), odd, beneficiary(beneid="n/a")).collect()}
    assert len(got) == 3 and None in got
    plain, other = got["B1"], got["B2"]
    assert (plain.dob, plain.dod, plain.gender, plain.race, plain.renal_disease_ind, plain.months_part_a) == (dt.date(1940, 2, 29), None, 0, 5, 0, 1)
    assert (other.dob, other.dod, other.gender, other.race, other.renal_disease_ind) == (None, dt.date(2010, 1, 31), 1, None, 1)
    assert (other.months_part_a, other.months_part_b, other.chronic_alzheimer, other.chronic_stroke, other.chronic_ra) == (None, None, 1, None, 0)
    assert (other.ip_annual_reimb, other.op_annual_deduct) == (Decimal("-80.50"), None)


def test_an_impossible_birth_date_stops_the_load(spark):
    with pytest.raises(Exception, match="cannot parse dob"):
        beneficiaries(spark, beneficiary(dob="1941-02-29")).collect()


@pytest.fixture(scope="module")
def providers(spark):
    rows = [("P1", 1, 4, Decimal(100)), ("P2", 0, 0, Decimal(0)), ("P3", None, None, None)]
    known = spark.createDataFrame(rows, "provider string, label_provider_fraud_1_0 int, claims_30d long, reimb_30d decimal(22,2)")
    return known.selectExpr("*", *[f"CAST(NULL AS long) AS {c}" for c in ft.PROVIDER_FEATURE_COLUMNS if c not in known.columns])


def test_roster_features_and_claim_average(spark, providers):
    roster = spark.createDataFrame([("P1 ",), ("P1",), ("P9",), ("P2",)], "provider string")
    found = ft.holdout_features(roster, providers)
    assert found.columns == ft.PROVIDER_FEATURE_COLUMNS
    assert {(r.provider, r.label_provider_fraud_1_0, r.claims_30d) for r in found.collect()} == {("P1", None, 4), ("P2", None, 0), ("P9", None, None)}
    assert found.count() == 3
    assert {r.provider: r.avg_reimb_per_claim for r in ft.with_claim_average(providers).collect()} == {"P1": 25.0, "P2": None, "P3": None}


def test_totals_ranges_and_reconciliation(spark, providers):
    rows = [("IP", "P1", 10), ("IP", "P1", 20), ("IP", "P2", 60), ("IP", None, 200), ("OP", "P2", 5), ("OP", "P2", None)]
    claims = spark.createDataFrame([(t, p, None if a is None else Decimal(a)) for t, p, a in rows], "claim_type string, provider string, reimb_amt decimal(12,2)")
    ranges = {r.claim_type: r[1:] for r in quality.amount_range_check(claims, 60, 4).collect()}
    assert ranges == {"IP": (10, 200, 72.5, 40.0, 1), "OP": (5, 5, 5.0, 5.0, 1)}
    total = profiling.portfolio_totals(claims, providers).collect()
    assert [tuple(r) for r in total] == [(6, 295, 59.0, 3, 1, 100, 50.0)]
    checks = {r.check: r.n for r in quality.feature_reconciliation(providers, claims, claims).collect()}
    assert checks == {"features_provider_rows": 3, "features_claim_rows": 6, "fact_rows": 6, "fact_distinct_provider": 3, "labelled_providers": 2}


def test_inpatient_peer_summary_leaves_out_zero_scores(spark):
    stats = spark.createDataFrame([("P1", 3, 0.0, 1.0), ("P1", 2, 1.5, None), ("P1", 1, -0.5, -3.0), ("P2", 4, 0.0, None)], "provider string, n_claims long, z_reimb double, z_los double")
    got = {r.provider: r[1:] for r in peers.provider_peer_norm_ip(stats).collect()}
    assert got == {"P1": (6, 0.5, 1.5, -1.0, 1.0), "P2": (4, None, 0.0, None, None)}
