import datetime as dt
from decimal import Decimal

from claimscope.operators import duplicates
from claimscope.operators.duplicates import attach_duplicate_signals, duplicate_signals

D = dt.date(2015, 6, 1)


def test_near_and_exact_duplicates_match_brute_force(spark):
    # Boundary cases: exactly 1% apart, just over 1%, one and two days apart, a zero amount,
    # a negative amount, NULL keys, exact copies and a busy beneficiary-provider day.
    rows = [
        ("C1", "B1", "P1", D, Decimal("100.00")),
        ("C2", "B1", "P1", D, Decimal("100.00")),
        ("C3", "B1", "P1", D + dt.timedelta(days=1), Decimal("99.00")),
        ("C4", "B1", "P1", D + dt.timedelta(days=1), Decimal("98.99")),
        ("C5", "B1", "P1", D + dt.timedelta(days=2), Decimal("100.00")),
        ("C6", "B1", "P1", D, Decimal("0.00")),
        ("C7", "B1", "P1", D, Decimal("0.00")),
        ("C8", "B1", "P1", D, Decimal("-5.00")),
        ("C9", None, "P1", D, Decimal("100.00")),
        ("C10", "B1", "P1", None, Decimal("100.00")),
        ("C11", "B1", "P2", D, Decimal("100.00")),
        ("C12", "B1", "P1", D, None),
    ] + [(f"H{i}", "B2", "P1", D, Decimal(1000 + i)) for i in range(40)]
    fact = spark.createDataFrame(rows, "claimid string, beneid string, provider string, claim_start date, reimb_amt decimal(12,2)")
    got = {
        r["claimid"]: (r["dup_exact_flag"], r["dup_near_count"])
        for r in attach_duplicate_signals(fact, duplicate_signals(fact)).collect()
    }

    def near(a, b):
        if a[0] == b[0] or None in (a[1], a[2], a[3], a[4], b[1], b[2], b[3], b[4]):
            return False
        if a[4] < 0 or b[4] < 0 or (a[1], a[2]) != (b[1], b[2]) or abs((a[3] - b[3]).days) > 1:
            return False
        return abs(a[4] - b[4]) <= Decimal("0.01") * max(a[4], b[4])

    def same_key(a, b):
        return a[0] != b[0] and a[1:] == b[1:]

    assert len(got) == len(rows)
    for a in rows:
        want_near = sum(near(a, b) for b in rows)
        want_exact = int(any(same_key(a, b) for b in rows))
        assert got[a[0]] == (want_exact, want_near), a[0]
    assert got["C1"] == (1, 2) and got["C4"] == (0, 1)


def test_only_claims_with_a_duplicate_give_signals(spark):
    """Most claims have no duplicate, so signals stay few and claims are not shuffled to find them."""
    rows = [("B1", "P1", D + dt.timedelta(days=5 * i), Decimal(100)) for i in range(50)]
    rows += [("B2", "P1", D, Decimal(100)), ("B2", "P1", D + dt.timedelta(days=1), Decimal("99.50")), ("B2", "P1", D, Decimal(500))]
    rows += [(None, "P1", D, Decimal(7))] * 2
    fact = spark.createDataFrame(rows, "beneid string, provider string, claim_start date, reimb_amt decimal(12,2)")
    got = {(r["beneid"], r["reimb_amt"]): (r["dup_exact_flag"], r["dup_near_count"]) for r in duplicate_signals(fact).collect()}
    assert got == {("B2", Decimal("100.00")): (0, 1), ("B2", Decimal("99.50")): (0, 1), (None, Decimal("7.00")): (1, 0)}


def test_only_claims_that_may_have_one_of_many_signals_are_shuffled(spark, monkeypatch):
    rows = [(f"C{i}", f"B{i // 2}" if i else None, "P1", D, Decimal(10 * (i // 4))) for i in range(40)]
    fact = spark.createDataFrame(rows, "claimid string, beneid string, provider string, claim_start date, reimb_amt decimal(12,2)")
    signals = duplicate_signals(fact)
    want = sorted(attach_duplicate_signals(fact, signals).collect())
    monkeypatch.setattr(duplicates, "SIGNAL_ROWS", 3)
    got = attach_duplicate_signals(fact, signals)
    assert sorted(got.collect()) == want
    assert "LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(duplicates, "SIGNAL_HASHES", 3)
    assert sorted(attach_duplicate_signals(fact, signals).collect()) == want


def test_claims_are_shuffled_once_to_find_neighbours(spark):
    fact = spark.createDataFrame([("B1", "P1", D, Decimal(1))], "beneid string, provider string, claim_start date, reimb_amt decimal(12,2)")
    groups = duplicates.alike_groups(duplicates.claim_groups(fact))
    assert groups._jdf.queryExecution().executedPlan().toString().split("== Initial")[0].count("Exchange ") == 1
