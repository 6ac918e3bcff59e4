"""Named jobs over one feed folder: each takes (spark, feeds_root) and returns a DataFrame.

`feeds_root` is a folder holding the raw feeds as `<feed>.parquet`. These are the
entry points a scheduler or notebook calls; each builds what it needs through
`ClaimsModel` with default `Settings`. Layers are stored under the session's warehouse folder: while
the feeds stay the same, later jobs read them and compute nothing twice.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.operators import correlation as co
from claimscope.operators import curate as cur
from claimscope.operators import duplicates as dup
from claimscope.operators import fact as fct
from claimscope.operators import feature_tables as ft
from claimscope.operators import features as fe
from claimscope.operators import fraud_model as fm
from claimscope.operators import patients as pa
from claimscope.operators import peers as pr
from claimscope.operators import physicians as ph
from claimscope.operators import profiling as pf
from claimscope.operators import quality as qa
from claimscope.operators import rollups as ru
from claimscope.operators import rules as rl
from claimscope.plans import build
from claimscope.plans import updates
from claimscope.plans.model import ClaimsModel, stored_model
from claimscope.sources.feeds import BENEFICIARIES, LABELS, load_feeds
from claimscope.sources.tables import publish_views


def _m(spark: SparkSession, root: str, gates: bool = False, renew: Sequence[str] = ()) -> ClaimsModel:
    """The model of one feed folder.

    The curation and fact jobs run with the key gates on, so they stop (raising
    `LoadStopped`) on a NULL or repeated key or a claim id in both feeds, as the
    build does. Analysis jobs read the curated frames as they are; the build
    (`feature_store_build`) gates every layer before it publishes anything. Jobs that publish a
    table `renew` it: each run replaces the stored one."""
    return stored_model(spark, root, gates=gates, renew=renew)


# curation and the fact ----------------------------------------------------------
def curate_provider_labels(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, gates=True).labels


def curate_beneficiaries(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, gates=True).benes


def curate_inpatient(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, gates=True).ip


def curate_outpatient(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, gates=True).op


def claim_fact(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, gates=True, renew=["claim_fact"]).fact


def claim_with_dims(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).claim_with_dims


def code_dx(spark: SparkSession, root: str) -> DataFrame:
    return fct.code_dx(_m(spark, root).fact)


def code_px(spark: SparkSession, root: str) -> DataFrame:
    return fct.code_px(_m(spark, root).fact)


def entity_claim_count(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return fct.entity_claim_count(m.fact, "provider", fct.smallest_id(m.labels, "provider"))


# claim features and rules -----------------------------------------------------
def claim_features(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return m.keep("claim_features", lambda: fe.claim_features(m.featured))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dup.exact_duplicates(_m(spark, root).featured)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dup.near_duplicates(_m(spark, root).featured)


def claim_z(spark: SparkSession, root: str) -> DataFrame:
    return rl.claim_z(_m(spark, root).scored)


def upcoding(spark: SparkSession, root: str) -> DataFrame:
    return rl.upcoding(_m(spark, root).scored)


def peer_iqr(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fences


def overcharge(spark: SparkSession, root: str) -> DataFrame:
    return rl.overcharge(_m(spark, root).scored)


def claim_flags(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).claim_flags


def provider_flags(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).provider_flags


# rollups ----------------------------------------------------------------------
def provider_monthly(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, renew=["provider_monthly"]).monthly


def provider_daily(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).daily


def provider_rollups(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).rollups


def provider_rollups_latest(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).rollups_latest


def provider_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return ru.provider_mom_growth(_m(spark, root).monthly)


def monthly_preview(spark: SparkSession, root: str) -> DataFrame:
    return ru.monthly_preview(_m(spark, root).monthly, 5)


# peers ------------------------------------------------------------------------
def ip_drg_caps(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.ip_caps


def ip_drg_peers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.ip_peers


def provider_drg_stats(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.ip_stats


def op_prefix_caps(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.op_caps


def op_prefix_peers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.op_peers


def provider_op_prefix_stats(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peers.op_stats


def provider_peer_norm_ip(spark: SparkSession, root: str) -> DataFrame:
    return pr.provider_peer_norm_ip(_m(spark, root).peers.ip_stats)


def provider_peer_norm(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).peer_norm


def small_peer_groups(spark: SparkSession, root: str) -> DataFrame:
    return pr.small_peer_groups(_m(spark, root).peers.ip_peers, 30)


def top_ip_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pr.top_outliers(_m(spark, root).peers.ip_stats, "drg", 20)


def top_op_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pr.top_outliers(_m(spark, root).peers.op_stats, "dx_prefix", 20)


# feature tables -------------------------------------------------------------------
def features_provider(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, renew=["features_provider"]).features_provider


def features_claim(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root, renew=["features_claim"]).features_claim


FEATURE_TABLES = ("features_claim", "features_provider")


def feature_slice(
    spark: SparkSession, root: str, table: str = "features_claim",
    columns: Sequence[str] = ("claimid", "claim_type", "reimb_amt", "deductible_paid", "los_days", "dx_count", "px_count"),
) -> DataFrame:
    """The given columns of a stored feature table, one row per row of it. The table is made only if it is not stored yet."""
    if table not in FEATURE_TABLES:
        raise ValueError(f"unknown feature table {table}; there are {', '.join(FEATURE_TABLES)}")
    return getattr(_m(spark, root), table).select(*columns)


def holdout_features(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return ft.holdout_features(m.roster, m.features_provider)


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    parts = [
        cur.key_violations(m.typed_labels, "provider", "provider_labels"),
        cur.key_violations(m.typed_benes, "beneid", "beneficiary"),
        cur.key_violations(m.typed_ip, "claimid", "claims_inpatient"),
        cur.key_violations(m.typed_op, "claimid", "claims_outpatient"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.foreign_key_check(m.typed_ip, m.typed_op, m.typed_benes, m.typed_labels)


# raw-feed audit -----------------------------------------------------------------
def _raw_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_feeds(spark, root)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return qa.row_counts(_raw_feeds(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    f = _raw_feeds(spark, root)
    return qa.duplicate_keys(f[BENEFICIARIES], f[LABELS])


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return qa.orphan_keys(_raw_feeds(spark, root))


def placeholder_ids(spark: SparkSession, root: str) -> DataFrame:
    return qa.placeholder_ids(_raw_feeds(spark, root))


def placeholder_codes(spark: SparkSession, root: str) -> DataFrame:
    return qa.placeholder_codes(_raw_feeds(spark, root))


def bad_date_formats(spark: SparkSession, root: str) -> DataFrame:
    return qa.bad_date_formats(_raw_feeds(spark, root))


def staging_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.staging_report(_raw_feeds(spark, root))


# curated and fact checks -----------------------------------------------------------
def fact_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.fact_reconciliation(m.fact, m.ip, m.op, m.claim_with_dims)


def key_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.key_cardinalities(m.ip, m.op, m.fact, m.benes)


def null_rates(spark: SparkSession, root: str) -> DataFrame:
    return qa.null_rates(_m(spark, root).fact)


def feature_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.feature_reconciliation(m.features_provider, m.features_claim, m.fact)


def missing_profile(spark: SparkSession, root: str, table: str = "features_provider") -> DataFrame:
    m = _m(spark, root)
    return qa.missing_profile(m.features_provider if table == "features_provider" else m.features_claim)


def zero_profile(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.zero_profile(m.features_claim, m.features_provider)


def negative_profile(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.negative_profile(m.features_claim, m.features_provider)


def amount_range_check(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return qa.amount_range_check(m.fact, m.s.ip_amount_limit, m.s.op_amount_limit)


# distributions and risk screens -------------------------------------------------
def amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return pf.amount_percentiles(_m(spark, root).fact)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pf.iqr_outliers(_m(spark, root).fact)


def mad_outliers(spark: SparkSession, root: str) -> DataFrame:
    return pf.mad_outliers(_m(spark, root).fact)


def los_distribution(spark: SparkSession, root: str) -> DataFrame:
    return pf.los_distribution(fe.with_claim_features(_m(spark, root).fact))


def los_sanity(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return pf.los_sanity(fe.with_claim_features(m.fact), m.fact)


def _profile_long(m: ClaimsModel) -> DataFrame:
    return pf.profile_long(m.features_claim, m.features_provider)


def quantile_table(spark: SparkSession, root: str) -> DataFrame:
    return pf.quantile_table(_profile_long(_m(spark, root)))


def fd_bin_counts(spark: SparkSession, root: str) -> DataFrame:
    return pf.fd_bin_counts(pf.metric_stats(_profile_long(_m(spark, root))))


def histogram(spark: SparkSession, root: str, fixed_bins: int | None = None) -> DataFrame:
    long = _profile_long(_m(spark, root))
    return pf.histogram(long, pf.metric_stats(long), fixed_bins)


def density_curve(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    return pf.density_curve(_m(spark, root).fact, points=points)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return pf.box_stats(_m(spark, root).fact)


def claim_summary(spark: SparkSession, root: str) -> DataFrame:
    return pf.claim_summary(_m(spark, root).features_claim)


def portfolio_totals(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return pf.portfolio_totals(m.features_claim, m.features_provider)


def melt_metrics(spark: SparkSession, root: str) -> DataFrame:
    return pf.melt_metrics(_m(spark, root).features_provider)


def coding_intensity(spark: SparkSession, root: str) -> DataFrame:
    return pf.coding_intensity(_m(spark, root).features_claim)


def avg_reimb_per_claim(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).providers_with_ratio


def scatter_bins(spark: SparkSession, root: str) -> DataFrame:
    return pf.scatter_bins(_m(spark, root).providers_with_ratio)


def provider_label_summary(spark: SparkSession, root: str) -> DataFrame:
    return pf.provider_label_summary(_m(spark, root).features_provider)


def z_tail_counts(spark: SparkSession, root: str) -> DataFrame:
    return pf.z_tail_counts(_m(spark, root).features_provider)


def high_value_low_volume(spark: SparkSession, root: str) -> DataFrame:
    return pf.high_value_low_volume(_m(spark, root).providers_with_ratio)


def z_risk_matrix(spark: SparkSession, root: str) -> DataFrame:
    return pf.z_risk_matrix(_m(spark, root).features_provider)


def risk_indicators(spark: SparkSession, root: str) -> DataFrame:
    return pf.risk_indicators(_m(spark, root).providers_with_ratio)


# correlation ----------------------------------------------------------------------
def _matrix(m: ClaimsModel, method) -> DataFrame:
    claims = method(m.features_claim, pf.CLAIM_METRICS, "features_claim")
    providers = method(m.providers_with_ratio, co.PROVIDER_CORR_METRICS, "avg_reimb_per_claim")
    return claims.unionByName(providers)


def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _matrix(_m(spark, root), co.pearson_matrix)


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    return _matrix(_m(spark, root), co.spearman_matrix)


def high_corr_pairs(spark: SparkSession, root: str) -> DataFrame:
    orders = {"features_claim": pf.CLAIM_METRICS, "avg_reimb_per_claim": co.PROVIDER_CORR_METRICS}
    return co.high_corr_pairs(pearson_matrix(spark, root), orders)


def redundant_pairs(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    matrix = co.pearson_matrix(m.providers_with_ratio, co.PROVIDER_CORR_METRICS, "avg_reimb_per_claim")
    return co.redundant_pairs(matrix, co.PROVIDER_CORR_METRICS)


def vif(spark: SparkSession, root: str, intercept: bool = False) -> DataFrame:
    return co.vif(_m(spark, root).features_provider, co.VIF_METRICS, intercept)


def corr_test(
    spark: SparkSession, root: str, x: str = "claims_30d", y: str = "reimb_30d", method: str = "pearson"
) -> DataFrame:
    return co.corr_test(_m(spark, root).providers_with_ratio, x, y, method)


# the batch build ---------------------------------------------------------------
def feature_store_build(spark: SparkSession, root: str) -> DataFrame:
    return build.feature_store_build(spark, root)


def stage_feeds(spark: SparkSession, root: str) -> DataFrame:
    return build.stage_only(spark, root)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return build.published_inventory(spark, root)


# patients, physicians and fraud scores --------------------------------------------
def beneficiary_profile(spark: SparkSession, root: str) -> DataFrame:
    """Patient mix per provider; the profile of every beneficiary is written as a table of its own."""
    m = _m(spark, root)
    return pa.provider_patient_mix(m.fact, m.keep("beneficiary_profile", lambda: pa.beneficiary_profile(m.benes)))


def claim_conflicts(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return pa.claim_conflicts(m.fact, m.benes)


def hospital_episodes(spark: SparkSession, root: str) -> DataFrame:
    return pa.hospital_episodes(_m(spark, root).fact)


def physician_network(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return ph.physician_network(m.raw_ip, m.raw_op)


def holdout_fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    """Fraud probability of every roster provider; the fitted model is stored as table `fraud_model`."""
    m = _m(spark, root, renew=["fraud_model"])
    model = m.keep("fraud_model", lambda: fm.fit(m.features_provider, m.roster))
    return fm.score(ft.holdout_features(m.roster, m.features_provider), model)


def scored_roster(spark: SparkSession, root: str, roster: DataFrame) -> DataFrame:
    """Fraud probability of the providers of another roster, by the model that `holdout_fraud_scores` stored last."""
    m = _m(spark, root)
    return fm.score(ft.holdout_features(roster, m.features_provider), m.catalog.read("fraud_model"))


# later claims and SQL over the layers ---------------------------------------------
def monthly_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Store the monthly rollup of the claims loaded before `cutoff`, refresh it with those loaded since; the rows that changed.

    Only the months that the later claims touch are written again, and no other table."""
    m = _m(spark, root)
    before = F.coalesce(F.col("loaded_at") < F.lit(cutoff), F.lit(False))
    updates.store_months(m, before, f"{m.reflects} before {cutoff}")
    return updates.refresh_months(m, ~before)


def feature_store_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature store from one delivery of claims per year, late claims included; what each delivery changed."""
    return updates.apply_deliveries(spark, root)


LAYERS = {
    "provider_fraud_labels": lambda m: m.raw_labels,
    "beneficiaries": lambda m: m.raw_benes,
    "inpatient_claims": lambda m: m.raw_ip,
    "outpatient_claims": lambda m: m.raw_op,
    "curate_provider_labels": lambda m: m.labels,
    "curate_beneficiaries": lambda m: m.benes,
    "curate_inpatient": lambda m: m.ip,
    "curate_outpatient": lambda m: m.op,
    "claim_fact": lambda m: m.fact,
    "claim_with_dims": lambda m: m.claim_with_dims,
    "provider_monthly": lambda m: m.monthly,
    "provider_mom_growth": lambda m: ru.provider_mom_growth(m.monthly),
    "provider_peer_norm_ip": lambda m: pr.provider_peer_norm_ip(m.peers.ip_stats),
    "provider_peer_norm": lambda m: m.peer_norm,
    "features_claim": lambda m: m.features_claim,
    "features_provider": lambda m: m.features_provider,
}
MONEY_BY_LABEL_SQL = """
SELECT potential_fraud, claim_type, count(DISTINCT provider) AS providers, count(DISTINCT beneid) AS beneficiaries,
       count(*) AS claims, CAST(sum(reimb_amt) AS DECIMAL(22, 2)) AS reimb_sum
FROM claim_with_dims
GROUP BY potential_fraud, claim_type
"""


def published_views(spark: SparkSession, root: str, query: str = MONEY_BY_LABEL_SQL) -> DataFrame:
    """Answer SQL text over the names in `LAYERS`, by default the money at stake per fraud label.

    Every name can be used; those that the text mentions are computed and registered as temporary views.
    """
    m = _m(spark, root)
    words = set(re.findall(r"\w+", query.lower()))
    publish_views(spark, {name: layer(m) for name, layer in LAYERS.items() if name in words})
    return spark.sql(query)
