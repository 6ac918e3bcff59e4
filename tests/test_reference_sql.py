"""Each job against its reference SQL, run by DuckDB over the same raw feeds.

The SQL states every query the direct way (pairwise self-joins, correlated
subqueries, frames over raw rows), so agreement checks the distributed
shortcuts: collapsed duplicate groups, the near-duplicate sweep, quantiles from
value counts and rolling distinct counts from coverage events.
"""

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from claimscope.operators import curate, duplicates, fact, feature_tables, features, peers, profiling, rollups, rules
from claimscope.plans import jobs

FEEDS = ["provider_fraud_labels", "beneficiaries", "inpatient_claims", "outpatient_claims"]

# job name -> (reference SQL, key columns)
CASES = {
    "curate_provider_labels": (curate.CURATED_PROVIDER_LABELS_SQL, ["provider"]),
    "curate_inpatient": (curate.CURATED_INPATIENT_SQL, ["claimid"]),
    "curate_outpatient": (curate.CURATED_OUTPATIENT_SQL, ["claimid"]),
    "claim_fact": (fact.CLAIM_FACT_SQL, ["claimid"]),
    "claim_features": (features.CLAIM_FEATURES_SQL, ["claimid"]),
    "ip_drg_caps": (peers.IP_DRG_CAPS_SQL, ["drg"]),
    "ip_drg_peers": (peers.IP_DRG_PEERS_SQL, ["drg"]),
    "provider_drg_stats": (peers.PROVIDER_DRG_STATS_SQL, ["provider", "drg"]),
    "op_prefix_caps": (peers.OP_PREFIX_CAPS_SQL, ["dx_prefix"]),
    "op_prefix_peers": (peers.OP_PREFIX_PEERS_SQL, ["dx_prefix"]),
    "provider_op_prefix_stats": (peers.PROVIDER_OP_PREFIX_STATS_SQL, ["provider", "dx_prefix"]),
    "provider_peer_norm": (peers.PROVIDER_PEER_NORM_SQL, ["provider"]),
    "exact_duplicates": (duplicates.EXACT_DUPLICATES_SQL, ["claimid"]),
    "near_duplicates": (duplicates.NEAR_DUPLICATES_SQL, ["claimid"]),
    "claim_z": (rules.CLAIM_Z_SQL, ["claimid"]),
    "peer_iqr": (rules.PEER_IQR_SQL, ["claim_type", "peer_key"]),
    "upcoding": (rules.UPCODING_SQL, ["claimid"]),
    "overcharge": (rules.OVERCHARGE_SQL, ["claimid"]),
    "claim_flags": (rules.CLAIM_FLAGS_SQL, ["claimid"]),
    "provider_flags": (rules.PROVIDER_FLAGS_SQL, ["provider"]),
    "provider_monthly": (rollups.PROVIDER_MONTHLY_SQL, ["provider", "month_start"]),
    "provider_daily": (rollups.PROVIDER_DAILY_SQL, ["provider", "day"]),
    "provider_rollups": (rollups.PROVIDER_ROLLUPS_SQL, ["provider", "day"]),
    "features_claim": (feature_tables.FEATURES_CLAIM_SQL, ["claimid"]),
    "features_provider": (feature_tables.FEATURES_PROVIDER_SQL, ["provider"]),
    "amount_percentiles": (profiling.AMOUNT_PERCENTILES_SQL, ["claim_type"]),
    "box_stats": (profiling.BOX_STATS_SQL, ["claim_type"]),
    "iqr_outliers": (profiling.IQR_OUTLIERS_SQL, ["claim_type"]),
    "mad_outliers": (profiling.MAD_OUTLIERS_SQL, ["claim_type"]),
    "los_distribution": (profiling.LOS_DISTRIBUTION_SQL, []),
    "los_sanity": (profiling.LOS_SANITY_SQL, []),
    "claim_summary": (profiling.CLAIM_SUMMARY_SQL, ["claim_type"]),
    "coding_intensity": (profiling.CODING_INTENSITY_SQL, ["claim_type", "total_codes"]),
}


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.date()
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in idx)


@pytest.fixture(scope="module")
def duck_of(data_dir):
    cons = {}

    def get(folder):
        if folder not in cons:
            con = duckdb.connect()
            for t in FEEDS:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, folder)}/{t}.parquet')")
            cons[folder] = con
        return cons[folder]

    return get


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, duck_of, name):
    sql, keys = CASES[name]
    root = os.path.join(data_dir, "sf0.001")
    cur = duck_of("sf0.001").execute(sql)
    cols = [d[0] for d in cur.description]
    want = [tuple(_plain(v) for v in r) for r in cur.fetchall()]
    got_df = getattr(jobs, name)(spark, root)
    assert set(cols) <= set(got_df.columns), set(cols) - set(got_df.columns)
    got = [tuple(_plain(r[c]) for c in cols) for r in got_df.select(*cols).collect()]
    assert len(got) == len(want)
    idx = [cols.index(k) for k in keys]
    got.sort(key=lambda r: _sort_key(r, idx))
    want.sort(key=lambda r: _sort_key(r, idx))
    for g, w in zip(got, want):
        bad = [(c, gv, wv) for c, gv, wv in zip(cols, g, w) if not _same(gv, wv)]
        assert not bad, (tuple(g[i] for i in idx), bad[:5])
