import os

import duckdb
import pytest

from claimscope.operators import quality
from claimscope.plans import jobs

FEEDS = ["provider_fraud_labels", "beneficiaries", "inpatient_claims", "outpatient_claims"]
CHECKS = {
    "row_counts": quality.ROW_COUNTS_SQL,
    "duplicate_keys": quality.DUPLICATE_KEYS_SQL,
    "orphan_keys": quality.ORPHAN_KEYS_SQL,
    "placeholder_ids": quality.PLACEHOLDER_IDS_SQL,
    "placeholder_codes": quality.PLACEHOLDER_CODES_SQL,
    "bad_date_formats": quality.BAD_DATE_FORMATS_SQL,
}


def duck(folder):
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_raw_checks_match_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    want = sorted(tuple(r) for r in duck(root).execute(CHECKS[name]).fetchall())
    got = sorted(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
    assert got == want


def test_staging_report_has_every_check(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = jobs.staging_report(spark, root).collect()
    assert len(rows) == 23
    assert [r["test"] for r in rows] == sorted(r["test"] for r in rows)
    con = duck(root)
    want = {}
    for sql in CHECKS.values():
        if sql is quality.ROW_COUNTS_SQL:
            continue
        want.update({k: v for k, v in con.execute(sql).fetchall()})
    assert {r["test"]: r["n"] for r in rows} == want
    assert {r["table_name"] for r in rows if r["test"].startswith("bad_")} == {"multiple tables"}


def test_placeholder_codes_counts_distinct_tokens_per_row(spark):
    cols = ", ".join(f"clmdiagnosiscode_{i} string" for i in range(1, 11))
    pcols = ", ".join(f"clmprocedurecode_{i} string" for i in range(1, 7))
    dx = ["NA", " na", "N/A", None, "4019", "", "", None, None, None]
    row = tuple(dx) + tuple([None] * 6)
    df = spark.createDataFrame([row], f"{cols}, {pcols}")
    feeds = {"inpatient_claims": df, "outpatient_claims": df}
    got = {r["check"]: r["n"] for r in quality.placeholder_codes(feeds).collect()}
    assert got == {"placeholder_dx_ip": 3, "placeholder_px_ip": 0, "placeholder_dx_op": 3, "placeholder_px_op": 0}


def test_missing_profile_orders_by_count(spark):
    df = spark.createDataFrame([(1, None, None), (None, None, 3), (3, None, 4)], "a int, b int, c int")
    rows = [tuple(r) for r in quality.missing_profile(df).collect()]
    assert rows == [("b", 3, 100.0), ("a", 1, 33.33), ("c", 1, 33.33)]


def test_staging_report_reads_each_claim_feed_once(spark, data_dir, capsys):
    jobs.staging_report(spark, os.path.join(data_dir, "odd")).explain("formatted")
    plan = capsys.readouterr().out
    assert [plan.count(f"{feed}.parquet]") for feed in ("inpatient_claims", "outpatient_claims")] == [1, 1]
