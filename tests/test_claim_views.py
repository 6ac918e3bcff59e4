"""Checks and views of the claim fact on a few claims worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimscope.operators import fact as fct
from claimscope.operators import peers as pr
from claimscope.operators import physicians as ph
from claimscope.operators import quality as qa
from claimscope.operators import rollups as ru
from claimscope.sources.feeds import FEED_FIELDS, INPATIENT, OUTPATIENT


def frame(spark, fields, rows):
    """Rows given as dicts; all other fields are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], ", ".join(f"{c} {t}" for c, t in fields.items()))


@pytest.fixture(scope="module")
def tables(spark):
    # Made up: an unknown provider, an unknown beneficiary, missing keys and repeated codes.
    day = dt.date(2009, 1, 5)
    fields = {c: "string" for c in fct.FACT_COLUMNS} | {c: "date" for c in ("claim_start", "claim_end", "admit_dt", "discharge_dt")}
    fields |= {"reimb_amt": "decimal(18,2)", "deductible_paid": "decimal(18,2)"}
    fact = frame(spark, fields, [
        {"claim_type": "IP", "claimid": "c1", "provider": "P1", "beneid": "B1", "claim_start": day, "dx1": "4019", "dx3": "4019", "px1": "9904"},
        {"claim_type": "IP", "claimid": "c2", "provider": "P9", "beneid": "B1", "claim_start": day, "dx2": "25000"},
        {"claim_type": "OP", "claimid": "c3", "provider": "P1", "beneid": "B9", "dx1": "V5861"},
        {"claim_type": "OP", "claimid": "c4", "claim_start": day},
    ])
    benes = frame(spark, {"beneid": "string"} | dict.fromkeys(fct.BENE_ATTRIBUTES, "string"), [{"beneid": "B1", "state": "10"}, {"beneid": "B2"}])
    labels = spark.createDataFrame([("P1", True), ("P2", False)], "provider string, potential_fraud boolean")
    return fact, benes, labels


def test_claims_with_dimensions(tables):
    fact, benes, labels = tables
    got = fct.claim_with_dims(fact, labels, benes)
    assert got.columns == [*fct.FACT_COLUMNS, "potential_fraud", *fct.BENE_ATTRIBUTES]
    assert {r["claimid"]: (r["potential_fraud"], r["state"]) for r in got.collect()} == {
        "c1": (True, "10"), "c2": (None, "10"), "c3": (True, None), "c4": (None, None),
    }


def test_codes_of_dated_claims(tables):
    fact = tables[0]
    assert sorted((r["provider"], r["code"]) for r in fct.code_dx(fact).collect()) == [("P1", "4019"), ("P1", "4019"), ("P9", "25000")]
    assert [(r["provider"], r["code"]) for r in fct.code_px(fact).collect()] == [("P1", "9904")]


def test_claims_of_one_entity(tables):
    fact = tables[0]
    counts = [tuple(fct.entity_claim_count(fact, d, i).first()) for d, i in (("provider", "P1"), ("beneficiary", "B1"), ("provider", "p1"), ("provider", None))]
    assert counts == [("provider", "P1", 2), ("beneficiary", "B1", 2), ("provider", "p1", 0), ("provider", None, 0)]


def test_keys_nulls_and_reconciliation(tables):
    fact, benes, labels = tables
    ip, op = fact.where("claim_type = 'IP'"), fact.where("claim_type = 'OP'")
    assert {tuple(r) for r in qa.foreign_key_check(ip, op, benes, labels).collect()} == {("ip", "provider", "c2", "P9"), ("op", "beneficiary", "c3", "B9")}
    assert {r[0]: r[1] for r in qa.null_rates(fact, ["provider", "dx1", "claimid"]).collect()} == {
        "null_pct_provider": 25.0, "null_pct_dx1": 50.0, "null_pct_claimid": 0.0,
    }
    assert {r[0]: r[1] for r in qa.fact_reconciliation(fact, ip, op, fact.limit(3)).collect()} == {
        "fact_rows": 4, "ip_plus_op": 4, "fact_minus_sources": 0, "joined_rows": 3, "fact_minus_joined": 1,
    }
    assert {r[0]: r[1] for r in qa.key_cardinalities(ip, op, fact, benes).collect()} == {
        "ip_rows": 2, "ip_distinct_claimid": 2, "op_rows": 2, "op_distinct_claimid": 2,
        "fact_rows": 4, "fact_distinct_beneid": 2, "fact_distinct_provider": 2, "beneficiary_rows": 2,
    }


def test_growth_against_the_month_before(spark):
    months = [("P1", dt.date(2009, 1, 1), 4, 100), ("P1", dt.date(2009, 3, 1), 6, 0), ("P1", dt.date(2009, 4, 1), 3, 50), ("P2", dt.date(2009, 4, 1), 1, 9)]
    df = spark.createDataFrame(months, "provider string, month_start date, claims long, reimb_sum long")
    got = {(r["provider"], r["month_start"].month): (r["claims_mom"], r["reimb_mom"]) for r in ru.provider_mom_growth(df).collect()}
    assert got == {("P1", 1): (None, None), ("P1", 3): (0.5, -1.0), ("P1", 4): (-0.5, None), ("P2", 4): (None, None)}
    assert [(r["provider"], r["month_start"].month) for r in ru.monthly_preview(df, 2).collect()] == [("P1", 1), ("P1", 3)]


def test_peer_reports(spark):
    groups = spark.createDataFrame([("a", 30), ("b", 29), (None, 2), ("c", 2)], "drg string, n_claims long")
    assert [r["drg"] for r in pr.small_peer_groups(groups).collect()] == ["c", None, "b"]
    stats = spark.createDataFrame([("P2", "a", 3.0), ("P1", "b", 3.0), ("P1", "a", 3.0), ("P3", "a", None), ("P4", "a", 9.0)], "provider string, drg string, z_reimb double")
    assert [(r["provider"], r["drg"]) for r in pr.top_outliers(stats, "drg", 4).collect()] == [("P4", "a"), ("P1", "a"), ("P1", "b"), ("P2", "a")]


def test_physicians_who_share_claims(spark):
    def raw(feed, rows):
        return frame(spark, dict.fromkeys(FEED_FIELDS[feed], "string"), rows)

    # Made up: a repeated row, a note in a physician field, the same pair in the other roles.
    one = {"claimid": "c1", "attendingphysician": "PHY1", "operatingphysician": " PHY2", "provider": "P1", "beneid": "B1", "inscclaimamtreimbursed": "100"}
    ip = raw(INPATIENT, [one, one, one | {"claimid": "c2", "provider": "P2", "inscclaimamtreimbursed": "NA"}, one | {"operatingphysician": "see note"}])
    op = raw(OUTPATIENT, [one | {"claimid": "c3", "inscclaimamtreimbursed": "20"}, one | {"attendingphysician": "PHY2", "operatingphysician": "PHY1"},
                          one | {"operatingphysician": "PHY1"}, one | {"operatingphysician": None}])
    got = ph.physician_network(ip, op).withColumn("reimb_sum", F.col("reimb_sum").cast("int"))
    assert {tuple(r) for r in got.collect()} == {("PHY1", "PHY2", 3, 2, 1, 120), ("PHY2", "PHY1", 1, 1, 1, 100)}
