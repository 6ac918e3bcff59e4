from decimal import Decimal

from claimscope.operators import curate
from claimscope.sources.feeds import OUTPATIENT, feed_schema


def test_repeated_rows_count_once_and_only_they_are_compared(spark, monkeypatch):
    """Made-up claims: C1 comes twice but for spaces, C3 twice with different amounts."""
    fields = feed_schema(OUTPATIENT)
    given = [("C1", "10"), (" C1 ", "10"), ("C2", "20"), ("C3", "30"), ("C3", "31"), (None, "5"), ("", "5")]
    rows = [{"claimid": claim, "inscclaimamtreimbursed": amount, "claimstartdt": "2015-01-02"} for claim, amount in given]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows], fields)
    want = [("", Decimal(5)), ("C1", Decimal(10)), ("C2", Decimal(20)), ("C3", Decimal(30)), ("C3", Decimal(31))]

    def found(df):
        return sorted((r["claimid"] or "", r["reimb_amt"]) for r in df.collect())

    typed = curate.curate_outpatient(raw)
    assert found(typed) == want
    assert "LeftAnti" in typed._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(curate, "REPEATED_IDS", 1)
    assert found(curate.curate_outpatient(raw)) == want
