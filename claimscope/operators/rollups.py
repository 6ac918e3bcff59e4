"""Provider activity over time: monthly and daily rollups, trailing windows, growth.

Windows run over daily rows per provider, never over claims: a provider has at
most one row per calendar day, so a busy provider's window partition is bounded
by the number of days covered, however many claims it files.

Rolling distinct counts are exact without distinct window aggregates. For each
distinct (provider, item, day) the item covers the active days in
[day, day + N), and days that follow within N make one run; a +1 at the start of a run and a -1 at its
end, summed and accumulated per provider in day order, give the number of
distinct items seen in the trailing N calendar days of every active day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from claimscope.config import Settings
from claimscope.operators import claims_sql
from claimscope.functions.cleaning import MONEY_SUM
from claimscope.functions.joins import broadcast_if_small, hot_keys, join_null_safe
from claimscope.operators.curate import DX, PX

ROLLUP_COLUMNS = [
    "provider", "day", "claims_30d", "claims_90d", "claims_365d", "reimb_30d", "reimb_90d", "reimb_365d",
    "avg_reimb_day_30d", "deductible_share_30d", "unique_benes_30d", "unique_benes_90d", "unique_benes_365d",
    "dx_distinct_30d", "px_distinct_30d",
]
#: The last active days of so many providers take about 300 MB in memory.
LAST_DAYS = 4_000_000
DAILY_COLUMNS = ["provider", "day", "claims", "reimb_sum", "deductible_sum", "unique_benes", "dx_distinct", "px_distinct"]


def provider_monthly(fact: DataFrame) -> DataFrame:
    """Per provider and month of dated claims: counts, amount sums and distinct beneficiaries."""
    dated = fact.where(F.col("claim_start").isNotNull())
    return dated.groupBy("provider", F.trunc("claim_start", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("claims"),
        F.sum("reimb_amt").cast(MONEY_SUM).alias("reimb_sum"),
        F.sum("deductible_paid").cast(MONEY_SUM).alias("deductible_sum"),
        F.countDistinct("beneid").cast(LongType()).alias("unique_benes"),
        F.count_if(F.col("claim_type") == "IP").cast(LongType()).alias("ip_claims"),
        F.count_if(F.col("claim_type") == "OP").cast(LongType()).alias("op_claims"),
    )


def changed_months(stored: DataFrame, again: DataFrame) -> DataFrame:
    """Claims and amount before and after for the rows that gained a claim; claims already stored add none."""
    before = stored.select("provider", "month_start", F.col("claims").alias("claims_stored"), F.col("reimb_sum").alias("reimb_before"))
    after = again.select("provider", "month_start", F.col("claims").alias("claims_after"), F.col("reimb_sum").alias("reimb_after"))
    x = join_null_safe(after, before, ["provider", "month_start"], "left").withColumn("claims_before", F.coalesce("claims_stored", F.lit(0).cast(LongType())))
    return x.where("claims_after > claims_before").select("provider", "month_start", "claims_before", "claims_after", "reimb_before", "reimb_after")


def provider_items(fact: DataFrame, deal_by: Sequence[str] = ("provider", "kind", "item")) -> DataFrame:
    """Distinct (provider, day, kind, item) of dated claims: kind is bene, dx or px. Tasks hold all rows equal in `deal_by`."""
    dated = fact.where(F.col("claim_start").isNotNull())
    bene = F.struct(F.lit("bene").alias("kind"), F.col("beneid").alias("item"))
    codes = [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("item")) for kind, slots in (("dx", DX), ("px", PX)) for c in slots]
    items = F.when(F.coalesce(*DX, *PX).isNotNull(), F.array(bene, *codes)).otherwise(F.array(bene))
    exploded = dated.select("provider", F.col("claim_start").alias("day"), F.explode(items).alias("i"))
    return (
        exploded.select("provider", "day", "i.kind", "i.item")
        .where(F.col("item").isNotNull())
        # The days of an item are followed in order later on; dealt out this way, rows are shuffled once for both steps.
        .repartition(*deal_by)
        .groupBy("provider", "day", "kind", "item")
        .agg(F.lit(1).alias("_one"))
        .drop("_one")
    )


def daily_sums(fact: DataFrame) -> DataFrame:
    """Per provider and active day: claims and amount sums."""
    return fact.where(F.col("claim_start").isNotNull()).groupBy("provider", F.col("claim_start").alias("day")).agg(
        F.count(F.lit(1)).cast(LongType()).alias("claims"),
        F.sum("reimb_amt").cast(MONEY_SUM).alias("reimb_sum"),
        F.sum("deductible_paid").cast(MONEY_SUM).alias("deductible_sum"),
    )


def provider_daily(fact: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Per provider and active day: claims, amount sums, distinct beneficiaries and codes."""
    dated = fact.where(F.col("claim_start").isNotNull())
    claims = dated.select("provider", F.col("claim_start").alias("day"), F.lit(1).alias("claims"), "reimb_amt", "deductible_paid")
    items = items if items is not None else provider_items(fact)
    # One aggregate over claims and items together, in place of one each and a join.
    return claims.unionByName(items.select("provider", "day", "kind"), allowMissingColumns=True).groupBy("provider", "day").agg(
        F.count("claims").cast(LongType()).alias("claims"),
        F.sum("reimb_amt").cast(MONEY_SUM).alias("reimb_sum"),
        F.sum("deductible_paid").cast(MONEY_SUM).alias("deductible_sum"),
        F.count_if(F.col("kind") == "bene").cast(LongType()).alias("unique_benes"),
        F.count_if(F.col("kind") == "dx").cast(LongType()).alias("dx_distinct"),
        F.count_if(F.col("kind") == "px").cast(LongType()).alias("px_distinct"),
    )


def _distinct_metrics(s: Settings) -> list[tuple[str, str, int]]:
    metrics = [("bene", f"unique_benes_{n}d", n) for n in s.rolling_spans]
    metrics += [("dx", f"dx_distinct_{s.code_span}d", s.code_span), ("px", f"px_distinct_{s.code_span}d", s.code_span)]
    return metrics


def rolling_distinct_events(items: DataFrame, s: Settings = Settings()) -> DataFrame:
    """(provider, day, metric columns...): +1/-1 coverage events of distinct items, to be summed per metric.

    One pass: each (provider, kind, item, day) row learns the item's previous and next day from one window. An item seen
    again within N days stays covered, so only the first day of such a run gives a +1 and only its last a -1.
    """
    metrics = _distinct_metrics(s)
    by_day = Window.partitionBy("provider", "kind", "item").orderBy("day")
    spans = items.where(F.col("provider").isNotNull()).select(
        "provider", "kind", "day",
        F.datediff("day", F.lag("day").over(by_day)).alias("since"), F.datediff(F.lead("day").over(by_day), "day").alias("until"),
    )
    kinds: dict[str, list[tuple[str, int]]] = {}
    for kind, name, n in metrics:
        kinds.setdefault(kind, []).append((name, n))
    events = []
    for k in range(max(map(len, kinds.values()))):
        # The k-th metric of the row's own kind.
        name = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(of[k][0])) for kind, of in kinds.items() if k < len(of)])
        n = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(of[k][1])) for kind, of in kinds.items() if k < len(of)])
        first, last = F.col("since").isNull() | (F.col("since") > n), F.col("until").isNull() | (F.col("until") > n)
        events.append(F.struct(name.alias("metric"), F.when(first, F.col("day")).alias("day"), F.lit(1).alias("delta")))
        events.append(F.struct(name.alias("metric"), F.when(last, F.date_add("day", n)).alias("day"), F.lit(-1).alias("delta")))
    exploded = spans.select("provider", F.explode(F.array(*events)).alias("e")).where(F.col("e.metric").isNotNull() & F.col("e.day").isNotNull())
    return exploded.select(
        "provider", F.col("e.day").alias("day"), *[F.when(F.col("e.metric") == name, F.col("e.delta")).alias(name) for _, name, _ in metrics]
    )


def provider_rollups(daily: DataFrame, items: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Trailing-window features for every active day of every (non-NULL) provider; `daily` needs only the `daily_sums`."""
    metrics = [m[1] for m in _distinct_metrics(s)]
    active = daily.where(F.col("provider").isNotNull()).withColumn("_active", F.lit(1))
    events = rolling_distinct_events(items, s).withColumn("_active", F.lit(0))
    both = active.unionByName(events, allowMissingColumns=True)
    per_day = both.groupBy("provider", "day").agg(
        F.max("_active").alias("_active"),
        F.sum("claims").alias("claims"),
        F.sum("reimb_sum").cast(MONEY_SUM).alias("reimb_sum"),
        F.sum("deductible_sum").cast(MONEY_SUM).alias("deductible_sum"),
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).alias(m) for m in metrics],
    )
    running = Window.partitionBy("provider").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_day.select(
        "provider", "day", "_active", "claims", "reimb_sum", "deductible_sum",
        *[F.sum(m).over(running).cast(LongType()).alias(m) for m in metrics],
    ).where(F.col("_active") == 1)

    if s.rolling_frame == "days":
        out = _calendar_windows(counted, s)
    else:
        out = _row_windows(counted, s)
    windows = [c for c in out.columns if c not in ("provider", "day", *metrics)]
    return out.select("provider", "day", *windows, *metrics)


def fact_rollups(fact: DataFrame, s: Settings = Settings()) -> DataFrame:
    """`provider_rollups` of a fact, with few shuffles.

    The claims of most providers fit in one task each: they are dealt by provider once, and every later step finds them
    together. Those of the few providers with a large share are dealt by item and added up per day before they meet."""
    large = hot_keys(fact, "provider")
    is_large = F.col("provider").isin(large)
    usual = fact.where(~is_large)
    items = provider_items(usual, ["provider"])
    out = provider_rollups(daily_sums(usual.repartition("provider")), items, s)
    if not large:
        return out
    busy = fact.where(is_large)
    items = provider_items(busy)
    return out.unionByName(provider_rollups(daily_sums(busy), items, s))


def in_last_windows(fact: DataFrame, s: Settings = Settings()) -> DataFrame:
    """All claims, with only those beneficiaries and codes that a window ending on their provider's last active day can hold.

    The others are NULL: they count on earlier days alone. The rollup of each provider's last active day stays the same."""
    last = fact.where(F.col("provider").isNotNull()).groupBy("provider").agg(F.max("claim_start").alias("_last"))
    age = F.datediff("_last", "claim_start")
    spans = {"beneid": max(s.rolling_spans), **dict.fromkeys([*DX, *PX], s.code_span)}
    columns = [F.when(age < spans[c], F.col(c)).alias(c) if c in spans else F.col(c) for c in fact.columns]
    return fact.join(broadcast_if_small(last, LAST_DAYS), "provider", "left").select(*columns)


def _row_windows(counted: DataFrame, s: Settings) -> DataFrame:
    """Sums over the current and previous N-1 active days, from running sums.

    A bounded row frame makes Spark re-aggregate the whole frame for every row
    (rows x N work). Instead each quantity gets one running sum and one running
    count of non-NULL values; the sum over the last N rows is the running sum
    minus the running sum N rows back (`lag`), exact in decimal. A window sum is
    NULL when its frame holds no value, as with a frame aggregate.
    """
    by_day = Window.partitionBy("provider").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nonzero = F.when(F.col("reimb_sum") != 0, F.col("reimb_sum"))
    sums = {"claims": F.col("claims"), "reimb": F.col("reimb_sum"), "ded": F.col("deductible_sum"), "nz": nonzero}
    keep = ["provider", "day", *[c for c in counted.columns if c.startswith(("unique_benes_", "dx_distinct_", "px_distinct_"))]]
    cum = counted.select(
        *keep,
        *[F.sum(F.coalesce(v, F.lit(0))).over(running).alias(f"_s_{k}") for k, v in sums.items()],
        *[F.count(v).over(running).alias(f"_k_{k}") for k, v in sums.items()],
    )

    def last(kind: str, key: str, n: int):
        col = F.col(f"_{kind}_{key}")
        return col - F.coalesce(F.lag(col, n).over(by_day), F.lit(0))

    def window_sum(key: str, n: int):
        return F.when(last("k", key, n) > 0, last("s", key, n))

    cols = [window_sum("claims", n).cast(LongType()).alias(f"claims_{n}d") for n in s.rolling_spans]
    cols += [window_sum("reimb", n).cast(MONEY_SUM).alias(f"reimb_{n}d") for n in s.rolling_spans]
    n30 = s.code_span
    cols.append((window_sum("nz", n30).cast("double") / last("k", "nz", n30)).alias("avg_reimb_day_30d"))
    reimb30 = window_sum("reimb", n30)
    cols.append(F.when(reimb30 > 0, window_sum("ded", n30).cast("double") / reimb30.cast("double")).alias("deductible_share_30d"))
    return cum.select(*keep, *cols)


def _calendar_windows(counted: DataFrame, s: Settings) -> DataFrame:
    """Sums over the calendar days [day - N + 1, day] (range frames on the day number)."""
    by_day = Window.partitionBy("provider").orderBy(F.unix_date("day"))

    def frame(n: int):
        return by_day.rangeBetween(1 - n, 0)

    cols = [F.sum("claims").over(frame(n)).cast(LongType()).alias(f"claims_{n}d") for n in s.rolling_spans]
    cols += [F.sum("reimb_sum").over(frame(n)).cast(MONEY_SUM).alias(f"reimb_{n}d") for n in s.rolling_spans]
    w30 = frame(s.code_span)
    nonzero = F.when(F.col("reimb_sum") != 0, F.col("reimb_sum").cast("double"))
    cols.append(F.avg(nonzero).over(w30).alias("avg_reimb_day_30d"))
    ded = F.sum("deductible_sum").over(w30).cast("double")
    reimb = F.sum("reimb_sum").over(w30).cast("double")
    cols.append(F.when(reimb > 0, ded / reimb).alias("deductible_share_30d"))
    keep = [c for c in counted.columns if c.startswith(("unique_benes_", "dx_distinct_", "px_distinct_"))]
    return counted.select("provider", "day", *cols, *keep)


def provider_rollups_latest(rollups: DataFrame) -> DataFrame:
    """Each provider's rollup row for its own last active day.

    A hash aggregate keeping the row of the greatest day (`max_by`), combined
    map-side, so no sort of a provider's days is needed.
    """
    others = [c for c in rollups.columns if c not in ("provider", "day")]
    row = F.max_by(F.struct(*[F.col(c) for c in others]), F.col("day")).alias("_row")
    latest = rollups.groupBy("provider").agg(F.max("day").alias("day"), row)
    return latest.select("provider", "day", *[F.col(f"_row.{c}").alias(c) for c in others])


def provider_mom_growth(monthly: DataFrame) -> DataFrame:
    """Growth against the provider's previous month present in the monthly rollup."""
    w = Window.partitionBy("provider").orderBy("month_start")
    x = monthly.withColumn("prev_claims", F.lag("claims").over(w)).withColumn("prev_reimb", F.lag("reimb_sum").over(w))

    def growth(cur: str, prev: str):
        p = F.col(prev).cast("double")
        return F.when(p.isNotNull() & (p != 0), (F.col(cur).cast("double") - p) / p)

    return x.select(
        "provider", "month_start", "claims", "reimb_sum", "prev_claims", "prev_reimb",
        growth("claims", "prev_claims").alias("claims_mom"), growth("reimb_sum", "prev_reimb").alias("reimb_mom"),
    )


def monthly_preview(monthly: DataFrame, k: int = 5) -> DataFrame:
    return monthly.orderBy(F.col("provider").asc_nulls_last(), F.col("month_start").asc()).limit(k)

# Reference SQL (DuckDB, over the raw feed views) for the monthly and daily rollups.
PROVIDER_MONTHLY_SQL = claims_sql.CURATED + """
SELECT provider, date_trunc('month', claim_start)::DATE AS month_start, count(*) AS claims, sum(reimb_amt) AS reimb_sum,
  sum(deductible_paid) AS deductible_sum, count(DISTINCT beneid) AS unique_benes,
  count(*) FILTER (WHERE claim_type = 'IP') AS ip_claims, count(*) FILTER (WHERE claim_type = 'OP') AS op_claims
FROM fact WHERE claim_start IS NOT NULL GROUP BY 1, 2"""
PROVIDER_DAILY_SQL = claims_sql.PROVIDERS + """
SELECT d.*,
  (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider IS NOT DISTINCT FROM d.provider AND f.claim_start = d.day) AS unique_benes,
  (SELECT count(DISTINCT code) FROM dated_codes c
    WHERE c.kind = 'dx' AND c.provider IS NOT DISTINCT FROM d.provider AND c.day = d.day) AS dx_distinct,
  (SELECT count(DISTINCT code) FROM dated_codes c
    WHERE c.kind = 'px' AND c.provider IS NOT DISTINCT FROM d.provider AND c.day = d.day) AS px_distinct
FROM daily_sums d"""
PROVIDER_ROLLUPS_SQL = claims_sql.PROVIDERS + """
SELECT w.provider, w.day, w.claims_30d, w.claims_90d, w.claims_365d, w.reimb_30d, w.reimb_90d, w.reimb_365d,
  w.avg_reimb_day_30d, w.deductible_share_30d,
  (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = w.provider AND f.claim_start BETWEEN w.day - 29 AND w.day) AS unique_benes_30d,
  (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = w.provider AND f.claim_start BETWEEN w.day - 89 AND w.day) AS unique_benes_90d,
  (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = w.provider AND f.claim_start BETWEEN w.day - 364 AND w.day) AS unique_benes_365d,
  (SELECT count(DISTINCT code) FROM dated_codes c
    WHERE c.kind = 'dx' AND c.provider = w.provider AND c.day BETWEEN w.day - 29 AND w.day) AS dx_distinct_30d,
  (SELECT count(DISTINCT code) FROM dated_codes c
    WHERE c.kind = 'px' AND c.provider = w.provider AND c.day BETWEEN w.day - 29 AND w.day) AS px_distinct_30d
FROM windows w"""

