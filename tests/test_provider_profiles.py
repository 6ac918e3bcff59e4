"""Profiles of provider and claim features against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from claimscope.operators import profiling as pf
from claimscope.operators import quality as qa

METRICS = [*pf.PROVIDER_METRICS, "avg_reimb_per_claim"]


@pytest.fixture(scope="module")
def providers(spark):
    # Made up: counts with many ties, z scores, and NULLs in every metric.
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({c: rng.normal(0, 2, 300) for c in METRICS})
    for c in ("claims_30d", "unique_benes_30d", "dx_distinct_30d", "px_distinct_30d"):
        pdf[c] = rng.integers(0, 9, 300).astype(float)
    pdf["reimb_30d"] = np.round(pdf["reimb_30d"] * 100)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.1)
    pdf.insert(0, "provider", [f"P{i:03}" for i in range(300)])
    rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in pdf.itertuples(index=False)]
    return pdf, spark.createDataFrame(rows, "provider string, " + ", ".join(f"{c} double" for c in METRICS)).cache()


@pytest.fixture(scope="module")
def melted(providers):
    """The provider metrics, one constant metric and one without values, in long form."""
    from pyspark.sql import functions as F

    wide = providers[1].select(*METRICS, F.lit(4.0).alias("constant"), F.lit(None).cast("double").alias("nothing"))
    return pf.melt(wide, wide.columns).withColumn("table_name", F.lit("t")).cache()


def bins_of(x: np.ndarray) -> int:
    q1, q3 = np.quantile(x, [0.25, 0.75])
    if len(x) < 2 or q1 == q3:
        return 10
    return int(min(max((x.max() - x.min()) // (2 * (q3 - q1) / len(x) ** (1 / 3)), 10), 200))


def test_histogram_and_bin_counts(providers, melted):
    pdf, _ = providers
    stats = pf.metric_stats(melted).cache()
    bins = {r["column"]: r["bins"] for r in pf.fd_bin_counts(stats).collect()}
    got = pf.histogram(melted, stats).toPandas().sort_values(["column", "bin"])
    assert bins["constant"] == bins["nothing"] == 10 and "nothing" not in set(got["column"])
    assert got.loc[got["column"] == "constant", ["bin", "lo", "hi", "n"]].values.tolist() == [[1, 4, 4, 300]]
    for c in METRICS:
        x, h = pdf[c].dropna().to_numpy(), got[got["column"] == c]
        assert bins[c] == bins_of(x) == len(h)
        n, edges = np.histogram(x, bins[c])
        assert h["n"].sum() == len(x) and np.allclose(h["lo"], edges[:-1]) and np.allclose(h["hi"], edges[1:])
        if c not in ("claims_30d", "unique_benes_30d", "dx_distinct_30d", "px_distinct_30d", "reimb_30d"):  # whole numbers can lie on an edge
            assert h["n"].tolist() == n.tolist()


def test_quantile_table(providers, melted):
    pdf, _ = providers
    got = pf.quantile_table(melted).toPandas().set_index(["column", "q"])["value"]
    for c in METRICS:
        assert np.allclose(got[c].sort_index(), pdf[c].quantile(pf.PROFILE_PROBS))
    assert len(got["nothing"]) == 5 and got["nothing"].isna().all()


def test_density_curve(spark):
    x = np.array([1.0, 2.0, 2.0, 5.0, 90.0])
    df = spark.createDataFrame([("IP", float(v)) for v in x] + [("OP", 3.0), ("OP", 3.0)], "claim_type string, reimb_amt double")
    got = pf.density_curve(df, points=25).toPandas().sort_values("point")
    grid, h = np.linspace(1, 90, 25), x.std(ddof=1) * len(x) ** -0.2
    want = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert set(got["claim_type"]) == {"IP"} and np.allclose(got["x"], grid) and np.allclose(got["density"], want)


def test_melted_metrics_keep_nulls(providers):
    pdf, df = providers
    got = pf.melt_metrics(df).toPandas().pivot(index="provider", columns="metric", values="value")
    want = pdf.set_index("provider")[pf.PROVIDER_METRICS]
    pd.testing.assert_frame_equal(got[pf.PROVIDER_METRICS], want, check_names=False)


def test_scatter_bins(providers):
    pdf, df = providers
    got = pf.scatter_bins(df, 7).toPandas()
    for a, b in pf.SCATTER_PAIRS:
        both = pdf[[a, b]].dropna()
        place = both.apply(lambda v: np.minimum(np.floor((v - v.min()) / ((v.max() - v.min()) / 7)) + 1, 7)).astype(int)
        mine = got[got["pair"] == f"{a}_vs_{b}"].set_index(["x_bin", "y_bin"])["n"].to_dict()
        assert mine == place.value_counts().to_dict()


def test_z_tails_and_bands(providers):
    pdf, df = providers
    got = {r["column"]: (r["n_abs_gt_2"], r["n_abs_gt_3"]) for r in pf.z_tail_counts(df).collect()}
    assert got == {c: ((pdf[c].abs() > 2).sum(), (pdf[c].abs() > 3).sum()) for c in pf.Z_COLUMNS}
    both = pdf[["ip_avg_z_reimb_365", "op_avg_z_reimb_365"]].dropna()
    names = ["lt_-2", "-2_0", "0_2", "ge_2"]
    bands = both.apply(lambda v: pd.cut(v, [-np.inf, -2, 0, 2, np.inf], right=False, labels=names).astype(str))
    assert {(r["ip_band"], r["op_band"]): r["n"] for r in pf.z_risk_matrix(df).collect()} == bands.value_counts().to_dict()


def test_screens(providers):
    pdf, df = providers
    ratio, claims, share = pdf["avg_reimb_per_claim"].quantile(0.95), pdf["claims_30d"].quantile(0.25), pdf["deductible_share_30d"].quantile(0.05)
    want = pdf[(pdf["avg_reimb_per_claim"] > ratio) & (pdf["claims_30d"] < claims)]
    assert {r["provider"] for r in pf.high_value_low_volume(df).collect()} == set(want["provider"])
    got = {r["indicator"]: (r["threshold"], r["n"], r["pct"]) for r in pf.risk_indicators(df).collect()}
    tripped = {
        "ip_avg_z_gt_2": (2.0, (pdf["ip_avg_z_reimb_365"] > 2).sum()), "op_avg_z_gt_2": (2.0, (pdf["op_avg_z_reimb_365"] > 2).sum()),
        "avg_reimb_per_claim_gt_p95": (ratio, (pdf["avg_reimb_per_claim"] > ratio).sum()),
        "deductible_share_lt_p05": (share, (pdf["deductible_share_30d"] < share).sum()),
    }
    assert got == {k: (pytest.approx(t), n, pytest.approx(100 * n / 300)) for k, (t, n) in tripped.items()}


def test_zero_and_negative_profiles(spark, providers):
    pdf, df = providers
    claims = spark.createDataFrame([(0.0, 1), (-5.0, -1), (None, None), (0.0, 0), (7.0, 2), (-0.5, 3)], "reimb_amt double, los_days int")
    zeros = {r["column"]: (r["n"], r["pct"]) for r in qa.zero_profile(claims, df).collect()}
    assert zeros["reimb_amt"] == (2, 33.33) and zeros["claims_30d"][0] == (pdf["claims_30d"] == 0).sum()
    assert {r["column"]: r["n"] for r in qa.negative_profile(claims, df).collect()} == {
        "reimb_amt": 2, "los_days": 1, "reimb_30d": (pdf["reimb_30d"] < 0).sum(),
    }
