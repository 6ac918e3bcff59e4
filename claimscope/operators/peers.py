"""Peer normalisation: how far each provider bills above claims of the same kind.

Inpatient peers share a DRG; outpatient peers share the first character of the
first diagnosis. One implementation serves both: caps (a high quantile of the
amount per peer key), peer statistics of the capped amount and of any uncapped
measures, and provider-within-peer statistics with z-scores.

Peer tables have one row per peer key, so their size follows the number of
codes, not claims. They are broadcast after their rows have been counted, and
joined by shuffle (with skew splitting) when there are too many. Provider statistics
aggregate with map-side combining, so a provider holding a large share of the
claims costs no more than its share of the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimscope.config import Settings
from claimscope.operators import claims_sql
from claimscope.functions.joins import broadcast_if_small
from claimscope.functions.stats import quantiles
from claimscope.operators.features import dx_prefix, los_days


def latest_claim_date(fact: DataFrame) -> dt.date | None:
    """as_of: the latest claim_start of the whole fact (one scalar)."""
    return fact.agg(F.max("claim_start")).first()[0]


def eligible_claims(fact: DataFrame, as_of: dt.date | None, s: Settings = Settings()) -> DataFrame:
    """Claims in [as_of - peer_days, as_of] with an amount and a peer key, tagged with
    peer_key, amount (double) and los_days. IP needs DRG and both stay dates, OP needs dx1.

    `as_of` is a literal, so the date filter reaches the Parquet scan.
    """
    if as_of is None:
        return fact.where(F.lit(False)).select(
            "claim_type", "provider", F.lit(None).cast("string").alias("peer_key"),
            F.lit(None).cast("double").alias("amount"), F.lit(None).cast("int").alias("los_days"),
        )
    start = as_of - dt.timedelta(days=s.peer_days)
    ip = (F.col("claim_type") == "IP") & F.col("drg").isNotNull() & F.col("admit_dt").isNotNull() & F.col("discharge_dt").isNotNull()
    op = (F.col("claim_type") == "OP") & F.col("dx1").isNotNull()
    picked = fact.where(
        F.col("claim_start").between(F.lit(start), F.lit(as_of)) & F.col("reimb_amt").isNotNull() & (ip | op)
    )
    return picked.select(
        "claim_type",
        "provider",
        F.when(F.col("claim_type") == "IP", F.col("drg")).otherwise(dx_prefix()).alias("peer_key"),
        F.col("reimb_amt").cast("double").alias("amount"),
        los_days().alias("los_days"),
    )


def peer_caps(eligible: DataFrame, claim_type: str, key_name: str, q: float) -> DataFrame:
    """(key_name, p99): the interpolated `q` quantile of the amount per peer key."""
    rows = eligible.where(F.col("claim_type") == claim_type)
    caps = quantiles(rows, "amount", [q], by=["peer_key"])
    return caps.select(F.col("peer_key").alias(key_name), F.col("value").alias("p99"))


def _capped(eligible: DataFrame, claim_type: str, key_name: str, caps: DataFrame, s: Settings) -> DataFrame:
    rows = eligible.where(F.col("claim_type") == claim_type).withColumnRenamed("peer_key", key_name)
    return rows.join(broadcast_if_small(caps), key_name, "inner").withColumn("capped", F.least(F.col("amount"), F.col("p99")))


def peer_stats(eligible: DataFrame, claim_type: str, key_name: str, caps: DataFrame, with_los: bool, s: Settings) -> DataFrame:
    """Per peer key: n_claims, mean and sample SD of the capped amount (and of LOS)."""
    rows = _capped(eligible, claim_type, key_name, caps, s)
    aggs = [
        F.count(F.lit(1)).cast(LongType()).alias("n_claims"),
        F.avg("capped").alias("mean_reimb"),
        F.stddev_samp("capped").alias("sd_reimb"),
    ]
    if with_los:
        aggs += [F.avg(F.col("los_days").cast("double")).alias("mean_los"), F.stddev_samp(F.col("los_days").cast("double")).alias("sd_los")]
    return rows.groupBy(key_name).agg(*aggs)


def _z(value: str, mean: str, sd: str):
    return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd))


def provider_peer_stats(
    eligible: DataFrame, claim_type: str, key_name: str, caps: DataFrame, peers: DataFrame, with_los: bool, s: Settings
) -> DataFrame:
    """Per (provider, peer key): n_claims, mean capped amount (and LOS) and z against the peers."""
    rows = _capped(eligible, claim_type, key_name, caps, s)
    aggs = [F.count(F.lit(1)).cast(LongType()).alias("n_claims"), F.avg("capped").alias("mean_reimb")]
    if with_los:
        aggs.append(F.avg(F.col("los_days").cast("double")).alias("mean_los"))
    per = rows.groupBy("provider", key_name).agg(*aggs)
    peer_cols = [F.col(key_name), F.col("mean_reimb").alias("p_mean_reimb"), F.col("sd_reimb").alias("p_sd_reimb")]
    if with_los:
        peer_cols += [F.col("mean_los").alias("p_mean_los"), F.col("sd_los").alias("p_sd_los")]
    pb = peers.select(*peer_cols)
    out = per.join(pb, key_name, "left").withColumn("z_reimb", _z("mean_reimb", "p_mean_reimb", "p_sd_reimb"))
    cols = ["provider", key_name, "n_claims", "mean_reimb"]
    if with_los:
        out = out.withColumn("z_los", _z("mean_los", "p_mean_los", "p_sd_los"))
        cols += ["mean_los", "z_reimb", "z_los"]
    else:
        cols += ["z_reimb"]
    return out.select(*cols)


class PeerTables:
    """The six peer tables of one fact, each computed when first read."""

    def __init__(self, fact: DataFrame, s: Settings = Settings(), as_of: dt.date | None = None,
                 keep: Callable[[str, Callable[[], DataFrame]], DataFrame] = lambda _, make: make()):
        """`keep(name, make)` may store the tables that others build on and return them read back."""
        self.s = s
        self.keep = keep
        self.as_of = as_of if as_of is not None else latest_claim_date(fact)
        self.eligible = eligible_claims(fact, self.as_of, s)

    @cached_property
    def ip_caps(self) -> DataFrame:
        return self.keep("ip_drg_caps", lambda: peer_caps(self.eligible, "IP", "drg", self.s.cap_quantile))

    @cached_property
    def op_caps(self) -> DataFrame:
        return self.keep("op_prefix_caps", lambda: peer_caps(self.eligible, "OP", "dx_prefix", self.s.cap_quantile))

    @cached_property
    def ip_peers(self) -> DataFrame:
        return self.keep("ip_drg_peers", lambda: peer_stats(self.eligible, "IP", "drg", self.ip_caps, True, self.s))

    @cached_property
    def op_peers(self) -> DataFrame:
        return self.keep("op_prefix_peers", lambda: peer_stats(self.eligible, "OP", "dx_prefix", self.op_caps, False, self.s))

    @cached_property
    def ip_stats(self) -> DataFrame:
        return provider_peer_stats(self.eligible, "IP", "drg", self.ip_caps, self.ip_peers, True, self.s)

    @cached_property
    def op_stats(self) -> DataFrame:
        return provider_peer_stats(self.eligible, "OP", "dx_prefix", self.op_caps, self.op_peers, False, self.s)


def provider_peer_norm_ip(ip_stats: DataFrame, zero_z: float = 1e-12) -> DataFrame:
    """Per inpatient provider: claims in peer groups, max z, and mean z leaving out zero z."""
    def nz(c):
        return F.when(F.abs(F.col(c)) >= zero_z, F.col(c))

    return ip_stats.groupBy("provider").agg(
        F.sum("n_claims").cast(LongType()).alias("ip_claims_365"),
        F.avg(nz("z_reimb")).alias("avg_z_reimb"),
        F.max("z_reimb").alias("max_z_reimb"),
        F.avg(nz("z_los")).alias("avg_z_los"),
        F.max("z_los").alias("max_z_los"),
    )


PEER_NORM_COLUMNS = [
    "provider", "ip_claims_365", "ip_avg_z_reimb_365", "ip_max_z_reimb_365", "ip_avg_z_los_365",
    "ip_max_z_los_365", "op_claims_365", "op_avg_z_reimb_365", "op_max_z_reimb_365",
]


def provider_peer_norm(ip_stats: DataFrame, op_stats: DataFrame) -> DataFrame:
    """Per provider of either side: IP and OP totals, max z and unweighted mean z (zeros count).

    Written as one aggregate over the union of both sides instead of a full outer
    join: each side has at most one row per provider, and a NULL provider forms a
    single group.
    """
    ip = ip_stats.groupBy("provider").agg(
        F.sum("n_claims").cast(LongType()).alias("ip_claims_365"),
        F.avg("z_reimb").alias("ip_avg_z_reimb_365"),
        F.max("z_reimb").alias("ip_max_z_reimb_365"),
        F.avg("z_los").alias("ip_avg_z_los_365"),
        F.max("z_los").alias("ip_max_z_los_365"),
    )
    op = op_stats.groupBy("provider").agg(
        F.sum("n_claims").cast(LongType()).alias("op_claims_365"),
        F.avg("z_reimb").alias("op_avg_z_reimb_365"),
        F.max("z_reimb").alias("op_max_z_reimb_365"),
    )
    both = ip.unionByName(op, allowMissingColumns=True)
    return both.groupBy("provider").agg(*[F.max(c).alias(c) for c in PEER_NORM_COLUMNS[1:]]).select(*PEER_NORM_COLUMNS)


def small_peer_groups(ip_peers: DataFrame, minimum: int = 30) -> DataFrame:
    """DRGs with fewer than `minimum` eligible claims, smallest first (a report only)."""
    return ip_peers.where(F.col("n_claims") < minimum).orderBy(F.col("n_claims").asc(), F.col("drg").asc_nulls_last())


def top_outliers(stats: DataFrame, key_name: str, k: int = 20) -> DataFrame:
    """The k provider-peer rows with the highest amount z (NULL last), ties by provider and key."""
    return stats.orderBy(
        F.col("z_reimb").desc_nulls_last(), F.col("provider").asc_nulls_last(), F.col(key_name).asc_nulls_last()
    ).limit(k)

# Reference SQL (DuckDB, over the raw feed views) for the peer tables.
IP_DRG_CAPS_SQL = claims_sql.PEERS + "\nSELECT * FROM ip_caps"
IP_DRG_PEERS_SQL = claims_sql.PEERS + "\nSELECT * FROM ip_peers"
PROVIDER_DRG_STATS_SQL = claims_sql.PEERS + "\nSELECT * FROM ip_stats"
OP_PREFIX_CAPS_SQL = claims_sql.PEERS + "\nSELECT * FROM op_caps"
OP_PREFIX_PEERS_SQL = claims_sql.PEERS + "\nSELECT * FROM op_peers"
PROVIDER_OP_PREFIX_STATS_SQL = claims_sql.PEERS + "\nSELECT * FROM op_stats"
PROVIDER_PEER_NORM_SQL = claims_sql.PEERS + "\nSELECT * FROM peer_norm"
