"""Distributions, outlier counts and provider risk screens.

Charts of the exploratory analysis are re-expressed as the tables behind them:
histogram bins, density curves and box-plot numbers. Statistics skip NULLs and
quantiles interpolate linearly (see `claimscope.functions.stats`). Metrics are
reshaped to long form (table_name, column, value) so one aggregate serves every
metric; thresholds are one-row aggregates joined back on a constant key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from claimscope.functions.cleaning import MONEY_SUM
from claimscope.operators import claims_sql
from claimscope.functions.stats import quantile_columns, quantiles

CLAIM_METRICS = ["reimb_amt", "deductible_paid", "los_days", "dx_count", "px_count"]
Z_COLUMNS = [
    "ip_avg_z_reimb_365", "ip_max_z_reimb_365", "ip_avg_z_los_365", "ip_max_z_los_365",
    "op_avg_z_reimb_365", "op_max_z_reimb_365",
]
PROVIDER_METRICS = [
    "claims_30d", "reimb_30d", "avg_reimb_day_30d", "unique_benes_30d", "dx_distinct_30d", "px_distinct_30d",
    "deductible_share_30d", *Z_COLUMNS,
]
PROFILE_PROBS = [0.25, 0.5, 0.75, 0.95, 0.99]


def _one(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def amount_percentiles(fact: DataFrame) -> DataFrame:
    """Per claim type: min, p25, p50, p75, p95, p99 and max of the amount."""
    rows = fact.where(F.col("reimb_amt").isNotNull())
    q = quantile_columns(rows, "reimb_amt", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}, by=["claim_type"])
    mm = rows.groupBy("claim_type").agg(
        F.min(F.col("reimb_amt").cast(DoubleType())).alias("min_amt"), F.max(F.col("reimb_amt").cast(DoubleType())).alias("max_amt")
    )
    return mm.join(q, "claim_type").select("claim_type", "min_amt", "p25", "p50", "p75", "p95", "p99", "max_amt")


def iqr_outliers(df: DataFrame, col: str = "reimb_amt", by: str = "claim_type", k: float = 1.5) -> DataFrame:
    """Per group: q1, q3 and counts strictly outside the k * IQR fences."""
    q = quantile_columns(df, col, {"q1": 0.25, "q3": 0.75}, by=[by])
    x = F.col(col).cast(DoubleType())
    iqr = F.col("q3") - F.col("q1")
    counted = df.where(x.isNotNull()).join(F.broadcast(q), by).groupBy(by).agg(
        F.count_if(x < F.col("q1") - k * iqr).cast(LongType()).alias("n_low"),
        F.count_if(x > F.col("q3") + k * iqr).cast(LongType()).alias("n_high"),
    )
    return q.join(counted, by).select(by, "q1", "q3", "n_low", "n_high")


def mad_outliers(df: DataFrame, col: str = "reimb_amt", by: str = "claim_type", cut: float = 3.5) -> DataFrame:
    """Per group: median, MAD and the count with |x - median| / (1.4826 MAD) > cut (0 when MAD is 0)."""
    x = F.col(col).cast(DoubleType())
    rows = df.where(x.isNotNull()).select(by, x.alias("x"))
    med = quantile_columns(rows, "x", {"median": 0.5}, by=[by])
    dev = rows.join(F.broadcast(med), by).withColumn("d", F.abs(F.col("x") - F.col("median")))
    mad = quantile_columns(dev, "d", {"mad": 0.5}, by=[by])
    robust = F.try_divide(F.col("d"), F.lit(1.4826) * F.col("mad"))
    counted = dev.join(F.broadcast(mad), by).groupBy(by).agg(
        F.count_if((F.col("mad") > 0) & (robust > cut)).cast(LongType()).alias("n_outliers")
    )
    return med.join(mad, by).join(counted, by).select(by, "median", "mad", "n_outliers")


def los_distribution(claims: DataFrame) -> DataFrame:
    """Min, quartiles and max of inpatient length of stay."""
    rows = claims.where((F.col("claim_type") == "IP") & F.col("los_days").isNotNull())
    q = quantile_columns(rows, "los_days", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    mm = rows.agg(F.min("los_days").cast(IntegerType()).alias("min_los"), F.max("los_days").cast(IntegerType()).alias("max_los"))
    return _one(mm).join(_one(q), "_k", "left").select("min_los", "p25", "p50", "p75", "max_los")


def los_sanity(claims: DataFrame, fact: DataFrame) -> DataFrame:
    """Overlapping counts of IP stays < 0, = 0, < 2 and > 30 days, plus reversed stay dates."""
    los = F.col("los_days")
    a = claims.where((F.col("claim_type") == "IP") & los.isNotNull()).agg(
        F.count_if(los < 0).cast(LongType()).alias("los_negative"),
        F.count_if(los == 0).cast(LongType()).alias("los_zero"),
        F.count_if(los < 2).cast(LongType()).alias("los_short"),
        F.count_if(los > 30).cast(LongType()).alias("los_long"),
    )
    b = fact.where(F.col("claim_type") == "IP").agg(
        F.count_if(F.col("discharge_dt") < F.col("admit_dt")).cast(LongType()).alias("discharge_before_admit")
    )
    return _one(a).join(_one(b), "_k").drop("_k")


def melt(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (), name: str = "column") -> DataFrame:
    """Wide to long: (ids..., name, value double), NULLs kept."""
    return df.select(*ids, *[F.col(c).cast(DoubleType()).alias(c) for c in cols]).unpivot(list(ids), list(cols), name, "value")


def profile_long(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """(table_name, column, value) for the 5 claim and 13 provider profiling metrics."""
    c = melt(claims, CLAIM_METRICS).withColumn("table_name", F.lit("features_claim"))
    p = melt(providers, PROVIDER_METRICS).withColumn("table_name", F.lit("features_provider"))
    return c.unionByName(p).select("table_name", "column", "value")


def metric_stats(long: DataFrame) -> DataFrame:
    """Per (table_name, column): n non-NULL, min, max, mean, q1, median, q3."""
    keys = ["table_name", "column"]
    basic = long.groupBy(*keys).agg(
        F.count("value").cast(LongType()).alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
    )
    q = quantile_columns(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    return basic.join(q, keys, "left")


def quantile_table(long: DataFrame) -> DataFrame:
    """(table_name, column, q, value) for five quantiles; value NULL when a metric has no values."""
    keys = ["table_name", "column"]
    grid = long.select(*keys).distinct().withColumn("q", F.explode(F.array(*[F.lit(p) for p in PROFILE_PROBS])))
    q = quantiles(long, "value", PROFILE_PROBS, by=keys)
    return grid.join(q, [*keys, "q"], "left").select(*keys, "q", "value")


def fd_bins(stats: DataFrame) -> Column:
    """Freedman-Diaconis bin count clamped to [10, 200]; 10 when n < 2 or the IQR is 0."""
    iqr = F.col("q3") - F.col("q1")
    width = F.lit(2.0) * iqr / F.cbrt(F.col("n").cast(DoubleType()))
    raw = F.floor((F.col("max") - F.col("min")) / width)
    clamped = F.least(F.greatest(raw, F.lit(10)), F.lit(200))
    return F.when((F.col("n") < 2) | (iqr == 0) | iqr.isNull(), F.lit(10)).otherwise(clamped).cast(IntegerType())


def fd_bin_counts(stats: DataFrame) -> DataFrame:
    return stats.select("table_name", "column", fd_bins(stats).alias("bins"))


def histogram(long: DataFrame, stats: DataFrame, fixed_bins: int | None = None) -> DataFrame:
    """Equal-width bins over [min, max] per metric, empty bins kept; the maximum falls in the last bin.

    A constant metric gives one bin holding all its values. Bin counts come from
    one aggregate over (metric, bin); the bin grid (at most 200 per metric) is
    generated from the statistics and joined to it.
    """
    keys = ["table_name", "column"]
    nb = F.lit(fixed_bins) if fixed_bins else fd_bins(stats)
    st = stats.where(F.col("n") > 0).select(
        *keys, "min", "max", "mean", "median",
        F.when(F.col("max") == F.col("min"), F.lit(1)).otherwise(nb).cast(IntegerType()).alias("bins"),
    ).withColumn("width", (F.col("max") - F.col("min")) / F.col("bins"))
    st_b = F.broadcast(st)
    vals = long.where(F.col("value").isNotNull()).join(st_b, keys)
    raw_bin = F.floor((F.col("value") - F.col("min")) / F.col("width")) + 1
    b = F.when(F.col("width") == 0, F.lit(1)).otherwise(F.least(raw_bin, F.col("bins"))).cast(IntegerType())
    counts = vals.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).cast(LongType()).alias("n"))
    grid = st.select(*keys, "min", "width", "mean", "median", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys, "bin",
        (F.col("min") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
        (F.col("min") + F.col("bin") * F.col("width")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast(LongType()).alias("n"),
        "mean", "median",
    )


def density_curve(fact: DataFrame, col: str = "reimb_amt", by: str = "claim_type", points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on `points` even grid points from min to max.

    Bandwidth is Scott's rule, SD * n^(-1/5). Each distinct value adds its kernel
    only to grid points within 40 bandwidths: beyond that exp(-x^2/2) underflows
    to exactly 0.0 in double precision, so the truncation changes nothing while
    keeping the work proportional to the values, not values x grid.
    """
    x = F.col(col).cast(DoubleType())
    rows = fact.where(x.isNotNull()).select(by, x.alias("v"))
    st = rows.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).where(F.col("sd") > 0)
    st = st.withColumn("h", F.col("sd") * F.pow(F.col("n").cast(DoubleType()), F.lit(-0.2))).withColumn(
        "step", (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    )
    vc = rows.groupBy(by, "v").agg(F.count(F.lit(1)).alias("w")).join(F.broadcast(st), by)
    reach = F.lit(40.0) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("lo")) / F.col("step")).cast(IntegerType()))
    last = F.least(F.lit(points - 1), F.floor((F.col("v") + reach - F.col("lo")) / F.col("step")).cast(IntegerType()))
    spread = vc.where(first <= last).select(by, "v", "w", "lo", "step", "h", F.explode(F.sequence(first, last)).alias("point"))
    gx = F.col("lo") + F.col("point") * F.col("step")
    u = (gx - F.col("v")) / F.col("h")
    sums = spread.groupBy(by, "point").agg(F.sum(F.col("w") * F.exp(F.lit(-0.5) * u * u)).alias("s"))
    grid = st.select(by, "n", "h", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, [by, "point"], "left")
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        by, F.col("point").cast(IntegerType()), (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce(F.col("s"), F.lit(0.0)) / norm).alias("density"),
    )


def box_stats(df: DataFrame, col: str = "reimb_amt", by: str = "claim_type", k: float = 1.5) -> DataFrame:
    """Per group: quartiles, whiskers at the furthest values within k * IQR, and the outlier count."""
    x = F.col(col).cast(DoubleType())
    rows = df.where(x.isNotNull()).select(by, x.alias("x"))
    q = quantile_columns(rows, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=[by])
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - k * iqr, F.col("q3") + k * iqr
    agg = rows.join(F.broadcast(q), by).groupBy(by).agg(
        F.min(F.when(F.col("x") >= lo, F.col("x"))).alias("whisker_lo"),
        F.max(F.when(F.col("x") <= hi, F.col("x"))).alias("whisker_hi"),
        F.count_if((F.col("x") < lo) | (F.col("x") > hi)).cast(LongType()).alias("n_outliers"),
    )
    return q.join(agg, by).select(by, "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def melt_metrics(providers: DataFrame) -> DataFrame:
    """(provider, metric, value) for the 13 provider metrics, NULLs kept."""
    return melt(providers, PROVIDER_METRICS, ids=["provider"], name="metric")


def claim_summary(claims: DataFrame) -> DataFrame:
    """Per claim type: rows, amount count/mean/median/SD/min/max, LOS, dx and px means and medians."""
    def r(c):
        return F.bround(c.cast(DoubleType()), 2)

    amt = F.col("reimb_amt").cast(DoubleType())
    basic = claims.groupBy("claim_type").agg(
        F.count(F.lit(1)).cast(LongType()).alias("rows"),
        F.count("reimb_amt").cast(LongType()).alias("amt_count"),
        r(F.avg(amt)).alias("amt_mean"),
        r(F.stddev_samp(amt)).alias("amt_sd"),
        r(F.min(amt)).alias("amt_min"),
        r(F.max(amt)).alias("amt_max"),
        r(F.avg("los_days")).alias("los_mean"),
        r(F.avg("dx_count")).alias("dx_mean"),
        r(F.avg("px_count")).alias("px_mean"),
    )
    long = melt(claims, ["reimb_amt", "los_days", "dx_count", "px_count"], ids=["claim_type"])
    med = quantiles(long, "value", [0.5], by=["claim_type", "column"])
    wide = med.groupBy("claim_type").agg(
        *[r(F.max(F.when(F.col("column") == c, F.col("value")))).alias(n) for c, n in (
            ("reimb_amt", "amt_median"), ("los_days", "los_median"), ("dx_count", "dx_median"), ("px_count", "px_median"))]
    )
    return basic.join(wide, "claim_type", "left").select(
        "claim_type", "rows", "amt_count", "amt_mean", "amt_median", "amt_sd", "amt_min", "amt_max",
        "los_mean", "los_median", "dx_mean", "dx_median", "px_mean", "px_median",
    )


def portfolio_totals(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """One row: claim count and amounts; providers, active providers and their 30-day amounts."""
    c = claims.agg(
        F.count(F.lit(1)).cast(LongType()).alias("claims"),
        F.sum("reimb_amt").cast(MONEY_SUM).alias("total_amt"),
        F.avg(F.col("reimb_amt").cast(DoubleType())).alias("mean_amt"),
    )
    p = providers.agg(
        F.count(F.lit(1)).cast(LongType()).alias("providers"),
        F.count_if(F.col("claims_30d") > 0).cast(LongType()).alias("active_providers"),
        F.sum("reimb_30d").cast(MONEY_SUM).alias("total_reimb_30d"),
        F.avg(F.col("reimb_30d").cast(DoubleType())).alias("mean_reimb_30d"),
    )
    return _one(c).join(_one(p), "_k").drop("_k")


def coding_intensity(claims: DataFrame) -> DataFrame:
    """Claims and mean amount per (claim type, total codes), plus claim type ALL, in one aggregate."""
    total = (F.col("dx_count") + F.col("px_count")).cast(IntegerType())
    tagged = claims.select(
        F.explode(F.array(F.col("claim_type"), F.lit("ALL"))).alias("claim_type"),
        total.alias("total_codes"),
        F.col("reimb_amt").cast(DoubleType()).alias("amt"),
    )
    return tagged.groupBy("claim_type", "total_codes").agg(
        F.count(F.lit(1)).cast(LongType()).alias("n"), F.avg("amt").alias("mean_amt")
    )


def provider_label_summary(providers: DataFrame) -> DataFrame:
    """Per fraud label (1, 0, or NULL for unlabelled providers) and provider metric: providers in
    the group, how many have a value, and the mean and median of the metric.

    Labelled, clean and unlabelled providers side by side, as one table.
    Metrics are melted to long form, so one aggregate (combined map-side) serves all of them;
    the medians come from the exact value-count quantiles.
    """
    label = "label_provider_fraud_1_0"
    long = melt(providers, PROVIDER_METRICS, ids=[label], name="metric")
    stats = long.groupBy(label, "metric").agg(
        F.count(F.lit(1)).cast(LongType()).alias("providers"),
        F.count("value").cast(LongType()).alias("n"),
        F.avg("value").alias("mean"),
    )
    medians = quantile_columns(long.withColumn("_label", F.coalesce(F.col(label), F.lit(-1))), "value",
                               {"median": 0.5}, by=["_label", "metric"])
    keyed = stats.withColumn("_label", F.coalesce(F.col(label), F.lit(-1)))
    return keyed.join(medians, ["_label", "metric"], "left").select(label, "metric", "providers", "n", "mean", "median")


SCATTER_PAIRS = [("claims_30d", "avg_reimb_per_claim"), ("unique_benes_30d", "reimb_30d")]


def scatter_bins(providers: DataFrame, bins: int = 30) -> DataFrame:
    """(pair, x_bin, y_bin, n): 2-D equal-width bin counts over rows with both values."""
    parts = []
    for xc, yc in SCATTER_PAIRS:
        rows = providers.select(F.col(xc).cast(DoubleType()).alias("x"), F.col(yc).cast(DoubleType()).alias("y")).where(
            F.col("x").isNotNull() & F.col("y").isNotNull()
        )
        st = rows.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))

        def bin_of(v, lo, hi):
            w = (F.col(hi) - F.col(lo)) / bins
            return F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((F.col(v) - F.col(lo)) / w) + 1, F.lit(bins))).cast(IntegerType())

        binned = _one(rows).join(F.broadcast(_one(st)), "_k").select(
            bin_of("x", "x0", "x1").alias("x_bin"), bin_of("y", "y0", "y1").alias("y_bin")
        )
        parts.append(
            binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).cast(LongType()).alias("n")).select(
                F.lit(f"{xc}_vs_{yc}").alias("pair"), "x_bin", "y_bin", "n"
            )
        )
    return parts[0].unionByName(parts[1])


def z_tail_counts(providers: DataFrame) -> DataFrame:
    """Per z column: providers with |z| > 2 and |z| > 3."""
    long = melt(providers, Z_COLUMNS)
    return long.groupBy("column").agg(
        F.count_if(F.abs("value") > 2).cast(LongType()).alias("n_abs_gt_2"),
        F.count_if(F.abs("value") > 3).cast(LongType()).alias("n_abs_gt_3"),
    )


def _thresholds(providers: DataFrame) -> DataFrame:
    """One row: p95 of avg_reimb_per_claim, p25 of claims_30d, p05 of deductible_share_30d."""
    a = quantile_columns(providers, "avg_reimb_per_claim", {"p95_ratio": 0.95})
    b = quantile_columns(providers, "claims_30d", {"p25_claims": 0.25})
    c = quantile_columns(providers, "deductible_share_30d", {"p05_share": 0.05})
    return _one(a).join(_one(b), "_k", "full").join(_one(c), "_k", "full")


def high_value_low_volume(providers: DataFrame) -> DataFrame:
    """Providers above the p95 amount per claim and below the p25 30-day volume (both strict)."""
    t = F.broadcast(_thresholds(providers))
    x = _one(providers).join(t, "_k")
    return x.where((F.col("avg_reimb_per_claim") > F.col("p95_ratio")) & (F.col("claims_30d") < F.col("p25_claims"))).select(
        "provider", "claims_30d", "avg_reimb_per_claim"
    )


def _band(c: str) -> Column:
    v = F.col(c)
    return F.when(v < -2, "lt_-2").when(v < 0, "-2_0").when(v < 2, "0_2").otherwise("ge_2")


def z_risk_matrix(providers: DataFrame) -> DataFrame:
    """Providers by bands of mean IP and mean OP amount z (both needed)."""
    rows = providers.where(F.col("ip_avg_z_reimb_365").isNotNull() & F.col("op_avg_z_reimb_365").isNotNull())
    return rows.groupBy(_band("ip_avg_z_reimb_365").alias("ip_band"), _band("op_avg_z_reimb_365").alias("op_band")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("n")
    )


def risk_indicators(providers: DataFrame) -> DataFrame:
    """Four provider screens: threshold, providers tripping it, and their share of all providers."""
    t = F.broadcast(_thresholds(providers))
    x = _one(providers).join(t, "_k")
    wide = x.agg(
        F.count(F.lit(1)).alias("_all"),
        F.count_if(F.col("ip_avg_z_reimb_365") > 2).alias("ip_avg_z_gt_2"),
        F.count_if(F.col("op_avg_z_reimb_365") > 2).alias("op_avg_z_gt_2"),
        F.count_if(F.col("avg_reimb_per_claim") > F.col("p95_ratio")).alias("avg_reimb_per_claim_gt_p95"),
        F.count_if(F.col("deductible_share_30d") < F.col("p05_share")).alias("deductible_share_lt_p05"),
        F.max("p95_ratio").alias("t3"),
        F.max("p05_share").alias("t4"),
    )
    names = ["ip_avg_z_gt_2", "op_avg_z_gt_2", "avg_reimb_per_claim_gt_p95", "deductible_share_lt_p05"]
    long = wide.unpivot(["_all", "t3", "t4"], names, "indicator", "n")
    threshold = (
        F.when(F.col("indicator") == "avg_reimb_per_claim_gt_p95", F.col("t3"))
        .when(F.col("indicator") == "deductible_share_lt_p05", F.col("t4"))
        .otherwise(F.lit(2.0))
    )
    return long.select(
        "indicator", threshold.cast(DoubleType()).alias("threshold"), F.col("n").cast(LongType()),
        F.try_divide(F.lit(100.0) * F.col("n"), F.col("_all")).alias("pct"),
    )

# Reference SQL (DuckDB, over the raw feed views) for the distribution summaries.
AMOUNT_PERCENTILES_SQL = claims_sql.CURATED + """
SELECT claim_type, min(reimb_amt)::DOUBLE AS min_amt, quantile_cont(reimb_amt::DOUBLE, 0.25) AS p25,
  quantile_cont(reimb_amt::DOUBLE, 0.5) AS p50, quantile_cont(reimb_amt::DOUBLE, 0.75) AS p75,
  quantile_cont(reimb_amt::DOUBLE, 0.95) AS p95, quantile_cont(reimb_amt::DOUBLE, 0.99) AS p99, max(reimb_amt)::DOUBLE AS max_amt
FROM fact WHERE reimb_amt IS NOT NULL GROUP BY 1"""
BOX_STATS_SQL = claims_sql.CURATED + """,
q AS (SELECT claim_type, quantile_cont(reimb_amt::DOUBLE, 0.25) AS q1, quantile_cont(reimb_amt::DOUBLE, 0.5) AS median,
        quantile_cont(reimb_amt::DOUBLE, 0.75) AS q3 FROM fact WHERE reimb_amt IS NOT NULL GROUP BY 1)
SELECT q.claim_type, q1, median, q3,
  min(reimb_amt::DOUBLE) FILTER (WHERE reimb_amt >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(reimb_amt::DOUBLE) FILTER (WHERE reimb_amt <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE reimb_amt < q1 - 1.5 * (q3 - q1) OR reimb_amt > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN fact f ON f.claim_type = q.claim_type AND f.reimb_amt IS NOT NULL
GROUP BY q.claim_type, q1, median, q3"""
IQR_OUTLIERS_SQL = claims_sql.CURATED + """,
q AS (SELECT claim_type, quantile_cont(reimb_amt::DOUBLE, 0.25) AS q1, quantile_cont(reimb_amt::DOUBLE, 0.75) AS q3
      FROM fact WHERE reimb_amt IS NOT NULL GROUP BY 1)
SELECT q.claim_type, q1, q3, count(*) FILTER (WHERE reimb_amt < q1 - 1.5 * (q3 - q1)) AS n_low,
  count(*) FILTER (WHERE reimb_amt > q3 + 1.5 * (q3 - q1)) AS n_high
FROM q JOIN fact f ON f.claim_type = q.claim_type AND f.reimb_amt IS NOT NULL GROUP BY q.claim_type, q1, q3"""
MAD_OUTLIERS_SQL = claims_sql.CURATED + """,
m AS (SELECT claim_type, quantile_cont(reimb_amt::DOUBLE, 0.5) AS median FROM fact WHERE reimb_amt IS NOT NULL GROUP BY 1),
d AS (SELECT f.claim_type, m.median, abs(reimb_amt::DOUBLE - m.median) AS dev FROM fact f JOIN m USING (claim_type)
      WHERE reimb_amt IS NOT NULL),
mm AS (SELECT claim_type, any_value(median) AS median, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY 1)
SELECT mm.claim_type, mm.median, mm.mad,
  count(*) FILTER (WHERE mm.mad > 0 AND d.dev / (1.4826 * mm.mad) > 3.5) AS n_outliers
FROM mm JOIN d USING (claim_type) GROUP BY 1, 2, 3"""
LOS_DISTRIBUTION_SQL = claims_sql.CURATED + """
SELECT min(los_days) AS min_los, quantile_cont(los_days, 0.25) AS p25, quantile_cont(los_days, 0.5) AS p50,
  quantile_cont(los_days, 0.75) AS p75, max(los_days) AS max_los
FROM feat WHERE claim_type = 'IP' AND los_days IS NOT NULL"""
LOS_SANITY_SQL = claims_sql.CURATED + """
SELECT count(*) FILTER (WHERE los_days < 0) AS los_negative, count(*) FILTER (WHERE los_days = 0) AS los_zero,
  count(*) FILTER (WHERE los_days < 2) AS los_short, count(*) FILTER (WHERE los_days > 30) AS los_long,
  (SELECT count(*) FROM fact WHERE claim_type = 'IP' AND discharge_dt < admit_dt) AS discharge_before_admit
FROM feat WHERE claim_type = 'IP' AND los_days IS NOT NULL"""
CLAIM_SUMMARY_SQL = claims_sql.RULES + """
SELECT claim_type, count(*) AS rows, count(reimb_amt) AS amt_count, round_even(avg(reimb_amt::DOUBLE), 2) AS amt_mean,
  round_even(quantile_cont(reimb_amt::DOUBLE, 0.5), 2) AS amt_median, round_even(stddev_samp(reimb_amt::DOUBLE), 2) AS amt_sd,
  round_even(min(reimb_amt::DOUBLE), 2) AS amt_min, round_even(max(reimb_amt::DOUBLE), 2) AS amt_max,
  round_even(avg(los_days), 2) AS los_mean, round_even(quantile_cont(los_days, 0.5), 2) AS los_median,
  round_even(avg(dx_count), 2) AS dx_mean, round_even(quantile_cont(dx_count, 0.5), 2) AS dx_median,
  round_even(avg(px_count), 2) AS px_mean, round_even(quantile_cont(px_count, 0.5), 2) AS px_median
FROM features_claim GROUP BY 1"""
CODING_INTENSITY_SQL = claims_sql.RULES + """
SELECT claim_type, dx_count + px_count AS total_codes, count(*) AS n, avg(reimb_amt::DOUBLE) AS mean_amt
FROM features_claim GROUP BY 1, 2
UNION ALL
SELECT 'ALL', dx_count + px_count, count(*), avg(reimb_amt::DOUBLE) FROM features_claim GROUP BY 2"""
