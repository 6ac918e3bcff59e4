"""Data-quality checks on raw feeds, curated tables, the fact and the feature tables.

Every check is an aggregate that returns a small DataFrame of (name, count)
rows; several counts over one table are computed in a single pass (one `agg`
with many `count_if`s, then `unpivot`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from claimscope.functions.cleaning import ISO_DATE_SHAPE, MONEY, is_token
from claimscope.functions.stats import quantile_columns
from claimscope.sources.feeds import BENEFICIARIES, DX_SLOTS, FEEDS, INPATIENT, LABELS, OUTPATIENT, PX_SLOTS

TOKENS = ("NA", "N/A", "NULL", "")


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _long(df: DataFrame, counts: dict[str, Column], name_col: str = "check", value_col: str = "n") -> DataFrame:
    """One pass over `df` computing every count, returned as (name, n) rows."""
    wide = df.agg(*[c.cast(LongType()).alias(k) for k, c in counts.items()])
    return wide.unpivot([], list(counts), name_col, value_col)


def row_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """(tbl, n): stored rows of each raw feed, repeats included."""
    return _stack([feeds[f].agg(F.lit(f).alias("tbl"), F.count(F.lit(1)).cast(LongType()).alias("n")) for f in FEEDS])


def duplicate_keys(benes: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of raw key values (untrimmed, case-sensitive) that occur on more than one row."""
    def repeats(df: DataFrame, key: str, name: str) -> DataFrame:
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        return counted.agg(F.lit(name).alias("check"), F.count_if(F.col("c") > 1).cast(LongType()).alias("n"))

    return repeats(benes, "beneid", "dup_beneid_in_beneficiary").unionByName(
        repeats(labels, "provider", "dup_provider_in_train")
    )


def orphan_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Claim rows whose raw key is absent from the raw dimension; a NULL key is an orphan.

    A NULL key never matches in the anti-join, so it is counted as an orphan.
    """
    benes = feeds[BENEFICIARIES].select("beneid").distinct()
    provs = feeds[LABELS].select("provider").distinct()

    def orphans(claims: DataFrame, dim: DataFrame, key: str, name: str) -> DataFrame:
        # Count rows per key first (map-side combine), so the anti-join moves one
        # row per key value and a key holding many claims is not a hot partition.
        per_key = claims.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        return per_key.join(dim, key, "left_anti").agg(
            F.lit(name).alias("check"), F.coalesce(F.sum("c"), F.lit(0)).cast(LongType()).alias("n")
        )

    return _stack([
        orphans(feeds[INPATIENT], benes, "beneid", "orphan_bene_in_inpatient"),
        orphans(feeds[OUTPATIENT], benes, "beneid", "orphan_bene_in_outpatient"),
        orphans(feeds[INPATIENT], provs, "provider", "orphan_provider_in_inpatient"),
        orphans(feeds[OUTPATIENT], provs, "provider", "orphan_provider_in_outpatient"),
    ])


def placeholder_ids(feeds: dict[str, DataFrame], tokens: Sequence[str] = TOKENS) -> DataFrame:
    """Id fields holding a missing-value token; NULL is not counted."""
    def cnt(c: str) -> Column:
        return F.count_if(F.coalesce(is_token(c, tokens), F.lit(False)))

    return _stack([
        _long(feeds[BENEFICIARIES], {"placeholder_beneid_beneficiary": cnt("beneid")}),
        _long(feeds[INPATIENT], {"placeholder_provider_ip": cnt("provider"), "placeholder_claimid_ip": cnt("claimid")}),
        _long(feeds[OUTPATIENT], {"placeholder_provider_op": cnt("provider"), "placeholder_claimid_op": cnt("claimid")}),
    ])


def _distinct_tokens_held(slots: Sequence[str], tokens: Sequence[str]) -> Column:
    held = F.array(*[F.upper(F.trim(F.col(c))) for c in slots])
    return F.size(F.array_intersect(held, F.array(*[F.lit(t) for t in tokens])))


def placeholder_codes(feeds: dict[str, DataFrame], tokens: Sequence[str] = TOKENS) -> DataFrame:
    """Sum over rows of the number of distinct tokens held by some diagnosis (or procedure) slot."""
    def total(slots):
        return F.coalesce(F.sum(_distinct_tokens_held(slots, tokens)), F.lit(0))

    return _stack([
        _long(feeds[INPATIENT], {"placeholder_dx_ip": total(DX_SLOTS), "placeholder_px_ip": total(PX_SLOTS)}),
        _long(feeds[OUTPATIENT], {"placeholder_dx_op": total(DX_SLOTS), "placeholder_px_op": total(PX_SLOTS)}),
    ])


def _is_bad_date(c: str, tokens: Sequence[str]) -> Column:
    v = F.col(c)
    return v.isNotNull() & ~is_token(c, tokens) & ~v.rlike(ISO_DATE_SHAPE)


def _bad_date(c: str, tokens: Sequence[str]) -> Column:
    return F.count_if(_is_bad_date(c, tokens))


def bad_date_formats(feeds: dict[str, DataFrame], tokens: Sequence[str] = TOKENS) -> DataFrame:
    """Non-NULL, non-token date text (untrimmed) not shaped exactly YYYY-MM-DD."""
    return _stack([
        _long(feeds[INPATIENT], {
            "bad_claimstartdt_ip": _bad_date("claimstartdt", tokens),
            "bad_claimenddt_ip": _bad_date("claimenddt", tokens),
            "bad_admissiondt_ip": _bad_date("admissiondt", tokens),
            "bad_dischargedt_ip": _bad_date("dischargedt", tokens),
        }),
        _long(feeds[OUTPATIENT], {
            "bad_claimstartdt_op": _bad_date("claimstartdt", tokens),
            "bad_claimenddt_op": _bad_date("claimenddt", tokens),
        }),
        _long(feeds[BENEFICIARIES], {"bad_dob_bene": _bad_date("dob", tokens), "bad_dod_bene": _bad_date("dod", tokens)}),
    ])


# (test, table_name, issue) of the staging report.
REPORT_ROWS = [
    ("dup_beneid_in_beneficiary", BENEFICIARIES, "duplicate_beneid"),
    ("dup_provider_in_train", LABELS, "duplicate_provider"),
    ("orphan_bene_in_inpatient", INPATIENT, "beneid_not_in_beneficiary"),
    ("orphan_bene_in_outpatient", OUTPATIENT, "beneid_not_in_beneficiary"),
    ("orphan_provider_in_inpatient", INPATIENT, "provider_not_in_train"),
    ("orphan_provider_in_outpatient", OUTPATIENT, "provider_not_in_train"),
    ("placeholder_beneid_beneficiary", BENEFICIARIES, "beneid_is_placeholder"),
    ("placeholder_provider_ip", INPATIENT, "provider_is_placeholder"),
    ("placeholder_provider_op", OUTPATIENT, "provider_is_placeholder"),
    ("placeholder_claimid_ip", INPATIENT, "claimid_is_placeholder"),
    ("placeholder_claimid_op", OUTPATIENT, "claimid_is_placeholder"),
    ("placeholder_dx_ip", INPATIENT, "diagnosis_has_placeholder"),
    ("placeholder_px_ip", INPATIENT, "procedure_has_placeholder"),
    ("placeholder_dx_op", OUTPATIENT, "diagnosis_has_placeholder"),
    ("placeholder_px_op", OUTPATIENT, "procedure_has_placeholder"),
]
DATE_CHECK_TABLE = "multiple tables"


def _keyed_counts(df: DataFrame, keys: dict[str, str], counts: dict[str, Column]) -> DataFrame:
    """(kind, key, rows, counts...): rows per value of each key column, and every count summed up per value of the first one.

    One pass over `df` serves the key checks and the row-level counts alike."""
    first = next(iter(keys))
    each = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for kind, c in keys.items()]))
    rows = df.select(*[c.cast(LongType()).alias(name) for name, c in counts.items()], each.alias("at"))
    sums = [F.coalesce(F.sum(F.when(F.col("at.kind") == first, F.col(name))), F.lit(0)).alias(name) for name in counts]
    return rows.groupBy("at.kind", "at.key").agg(F.count(F.lit(1)).alias("rows"), *sums)


def staging_report(feeds: dict[str, DataFrame], tokens: Sequence[str] = TOKENS) -> DataFrame:
    """The 23-row raw audit: duplicates, orphans, placeholders and date shapes, ordered by test. Each claim feed is read once."""
    def token(c: str) -> Column:
        return F.coalesce(is_token(c, tokens), F.lit(False))

    def total(counts: DataFrame, found: dict[str, Column]) -> DataFrame:
        names = [c for c in counts.columns if c not in ("kind", "key", "rows", "known")]
        return _long(counts, found | {c: F.coalesce(F.sum(c), F.lit(0)) for c in names})

    benes = _keyed_counts(feeds[BENEFICIARIES], {"bene": "beneid"}, {
        "placeholder_beneid_beneficiary": token("beneid"), "bad_dob_bene": _is_bad_date("dob", tokens), "bad_dod_bene": _is_bad_date("dod", tokens),
    })
    labels = _keyed_counts(feeds[LABELS], {"provider": "provider"}, {})
    known = benes.select("kind", "key").unionAll(labels.select("kind", "key")).withColumn("known", F.lit(True))
    parts = [
        total(benes, {"dup_beneid_in_beneficiary": F.count_if(F.col("rows") > 1)}),
        total(labels, {"dup_provider_in_train": F.count_if(F.col("rows") > 1)}),
    ]
    dates = {INPATIENT: ("claimstartdt", "claimenddt", "admissiondt", "dischargedt"), OUTPATIENT: ("claimstartdt", "claimenddt")}
    for feed, tag in ((INPATIENT, "ip"), (OUTPATIENT, "op")):
        claims = _keyed_counts(feeds[feed], {"bene": "beneid", "provider": "provider"}, {
            f"placeholder_provider_{tag}": token("provider"), f"placeholder_claimid_{tag}": token("claimid"),
            f"placeholder_dx_{tag}": _distinct_tokens_held(DX_SLOTS, tokens), f"placeholder_px_{tag}": _distinct_tokens_held(PX_SLOTS, tokens),
            **{f"bad_{c}_{tag}": _is_bad_date(c, tokens) for c in dates[feed]},
        })
        # One row per key value, so a key that holds many claims is no hot partition; NULL matches nothing.
        claims = claims.join(known, ["kind", "key"], "left")
        orphan = {kind: F.coalesce(F.sum(F.when(F.col("known").isNull() & (F.col("kind") == kind), F.col("rows"))), F.lit(0)) for kind in ("bene", "provider")}
        parts.append(total(claims, {f"orphan_{kind}_in_{feed.removesuffix('_claims')}": n for kind, n in orphan.items()}))
    named = {test: (table, issue) for test, table, issue in REPORT_ROWS}
    tests = F.create_map(*[x for test, row in named.items() for x in (F.lit(test), F.array(*map(F.lit, row)))])
    other = F.array(F.lit(DATE_CHECK_TABLE), F.lit("bad_date_format_regex"))
    return _stack(parts).withColumn("about", F.coalesce(tests[F.col("check")], other)).select(
        F.col("check").alias("test"), F.col("about")[0].alias("table_name"), F.col("about")[1].alias("issue"), "n",
    ).orderBy("test")


def foreign_key_check(ip: DataFrame, op: DataFrame, benes: DataFrame, labels: DataFrame) -> DataFrame:
    """(feed, dimension, claimid, key_value): curated claims whose non-NULL key is unknown."""
    b = benes.select(F.col("beneid").alias("key_value")).distinct()
    p = labels.select(F.col("provider").alias("key_value")).distinct()
    parts = []
    for feed, claims in (("ip", ip), ("op", op)):
        for dim, key, known in (("beneficiary", "beneid", b), ("provider", "provider", p)):
            rows = claims.where(F.col(key).isNotNull()).select("claimid", F.col(key).alias("key_value")).distinct()
            parts.append(
                rows.join(known, "key_value", "left_anti").select(
                    F.lit(feed).alias("feed"), F.lit(dim).alias("dimension"), "claimid", "key_value"
                )
            )
    return _stack(parts)


def fact_reconciliation(fact: DataFrame, ip: DataFrame, op: DataFrame, joined: DataFrame) -> DataFrame:
    """Fact rows against curated IP + OP rows and against the joined claim view."""
    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast(LongType()).alias(name)).withColumn("_k", F.lit(1))

    wide = n(fact, "fact_rows").join(n(ip, "ip"), "_k").join(n(op, "op"), "_k").join(n(joined, "joined_rows"), "_k")
    wide = wide.select(
        "fact_rows",
        (F.col("ip") + F.col("op")).alias("ip_plus_op"),
        (F.col("fact_rows") - F.col("ip") - F.col("op")).alias("fact_minus_sources"),
        "joined_rows",
        (F.col("fact_rows") - F.col("joined_rows")).alias("fact_minus_joined"),
    )
    return wide.unpivot([], wide.columns, "check", "n")


def key_cardinalities(ip: DataFrame, op: DataFrame, fact: DataFrame, benes: DataFrame) -> DataFrame:
    """Row counts and distinct key counts of the curated feeds and the fact."""
    parts = [
        _long(ip, {"ip_rows": F.count(F.lit(1)), "ip_distinct_claimid": F.countDistinct("claimid")}, "k"),
        _long(op, {"op_rows": F.count(F.lit(1)), "op_distinct_claimid": F.countDistinct("claimid")}, "k"),
        _long(fact, {
            "fact_rows": F.count(F.lit(1)),
            "fact_distinct_beneid": F.countDistinct("beneid"),
            "fact_distinct_provider": F.countDistinct("provider"),
        }, "k"),
        _long(benes, {"beneficiary_rows": F.count(F.lit(1))}, "k"),
    ]
    return _stack(parts)


def null_rates(fact: DataFrame, cols: Sequence[str] = ("reimb_amt", "deductible_paid", "dx1")) -> DataFrame:
    """(metric, pct): percent of fact rows NULL in each column, 2 places, halves away from zero."""
    n = F.count(F.lit(1))
    aggs = [
        F.round(F.try_divide(F.lit(100.0) * F.count_if(F.col(c).isNull()), n), 2).cast(DoubleType()).alias(f"null_pct_{c}")
        for c in cols
    ]
    wide = fact.agg(*aggs)
    return wide.unpivot([], wide.columns, "metric", "pct")


def feature_reconciliation(providers: DataFrame, claims: DataFrame, fact: DataFrame) -> DataFrame:
    """Feature table row counts against the fact, and labelled providers."""
    prov = providers.agg(
        F.count(F.lit(1)).alias("features_provider_rows"), F.count("label_provider_fraud_1_0").alias("labelled_providers")
    ).withColumn("_k", F.lit(1))
    clm = claims.agg(F.count(F.lit(1)).alias("features_claim_rows")).withColumn("_k", F.lit(1))
    fct = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        (F.countDistinct("provider") + F.max(F.col("provider").isNull().cast("int"))).alias("fact_distinct_provider"),
    ).withColumn("_k", F.lit(1))
    wide = prov.join(clm, "_k").join(fct, "_k").select(
        *[F.col(c).cast(LongType()).alias(c) for c in (
            "features_provider_rows", "features_claim_rows", "fact_rows", "fact_distinct_provider", "labelled_providers"
        )]
    )
    return wide.unpivot([], wide.columns, "check", "n")


def missing_profile(df: DataFrame) -> DataFrame:
    """(column, n, pct): every column with NULLs, pct to 2 places (halves to even), most first."""
    rows = F.count(F.lit(1))
    wide = df.agg(rows.alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = wide.unpivot(["_rows"], df.columns, "column", "n")
    return long.where(F.col("n") > 0).select(
        "column",
        F.col("n").cast(LongType()),
        F.bround(F.lit(100.0) * F.col("n") / F.col("_rows"), 2).alias("pct"),
    ).orderBy(F.col("n").desc(), F.col("column"))


def zero_profile(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Zeros as a share of all rows: reimb_amt of claims, claims_30d and unique_benes_30d of providers."""
    def part(df, cols):
        wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c) == 0).alias(c) for c in cols])
        return wide.unpivot(["_rows"], list(cols), "column", "n").select(
            "column", F.col("n").cast(LongType()), F.bround(F.lit(100.0) * F.col("n") / F.col("_rows"), 2).alias("pct")
        )

    return part(claims, ["reimb_amt"]).unionByName(part(providers, ["claims_30d", "unique_benes_30d"]))


def negative_profile(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Values strictly below 0: reimb_amt and los_days of claims, reimb_30d of providers."""
    return _long(claims, {"reimb_amt": F.count_if(F.col("reimb_amt") < 0), "los_days": F.count_if(F.col("los_days") < 0)}, "column").unionByName(
        _long(providers, {"reimb_30d": F.count_if(F.col("reimb_30d") < 0)}, "column")
    )


def amount_range_check(fact: DataFrame, ip_limit, op_limit) -> DataFrame:
    """Per claim type: min, max, mean, median and count above the type's plausibility limit."""
    rows = fact.where(F.col("reimb_amt").isNotNull())
    limit = F.when(F.col("claim_type") == "IP", F.lit(ip_limit)).otherwise(F.lit(op_limit))
    basic = rows.groupBy("claim_type").agg(
        F.min("reimb_amt").cast(MONEY).alias("min_amt"),
        F.max("reimb_amt").cast(MONEY).alias("max_amt"),
        F.avg(F.col("reimb_amt").cast("double")).alias("mean_amt"),
        F.count_if(F.col("reimb_amt") > limit).cast(LongType()).alias("n_above"),
    )
    med = quantile_columns(rows, "reimb_amt", {"median_amt": 0.5}, by=["claim_type"])
    return basic.join(med, "claim_type", "left").select("claim_type", "min_amt", "max_amt", "mean_amt", "median_amt", "n_above")


# DuckDB SQL stating the raw-feed checks over views named after the feeds.
_TOKEN_LIST = ", ".join(f"'{t}'" for t in TOKENS)


def _sql_is_token(c: str) -> str:
    return f"upper(trim({c})) IN ({_TOKEN_LIST})"


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS tbl, CAST(COUNT(*) AS BIGINT) AS n FROM {f}" for f in FEEDS
)

DUPLICATE_KEYS_SQL = (
    "SELECT 'dup_beneid_in_beneficiary' AS \"check\", CAST(COUNT(*) AS BIGINT) AS n "
    "FROM (SELECT beneid FROM beneficiaries GROUP BY beneid HAVING COUNT(*) > 1) "
    "UNION ALL "
    "SELECT 'dup_provider_in_train', CAST(COUNT(*) AS BIGINT) "
    "FROM (SELECT provider FROM provider_fraud_labels GROUP BY provider HAVING COUNT(*) > 1)"
)

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", CAST(COUNT(*) AS BIGINT) AS n FROM {claims} c "
    f"WHERE c.{key} IS NULL OR NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = c.{key})"
    for name, claims, dim, key in (
        ("orphan_bene_in_inpatient", INPATIENT, BENEFICIARIES, "beneid"),
        ("orphan_bene_in_outpatient", OUTPATIENT, BENEFICIARIES, "beneid"),
        ("orphan_provider_in_inpatient", INPATIENT, LABELS, "provider"),
        ("orphan_provider_in_outpatient", OUTPATIENT, LABELS, "provider"),
    )
)

PLACEHOLDER_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {_sql_is_token(c)}) AS BIGINT) AS n FROM {feed}"
    for name, feed, c in (
        ("placeholder_beneid_beneficiary", BENEFICIARIES, "beneid"),
        ("placeholder_provider_ip", INPATIENT, "provider"),
        ("placeholder_provider_op", OUTPATIENT, "provider"),
        ("placeholder_claimid_ip", INPATIENT, "claimid"),
        ("placeholder_claimid_op", OUTPATIENT, "claimid"),
    )
)


def _sql_tokens_held(slots: Sequence[str]) -> str:
    held = ", ".join(f"upper(trim({c}))" for c in slots)
    return " + ".join(f"(CASE WHEN '{t}' IN ({held}) THEN 1 ELSE 0 END)" for t in TOKENS)


PLACEHOLDER_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", CAST(COALESCE(SUM({_sql_tokens_held(slots)}), 0) AS BIGINT) AS n FROM {feed}"
    for name, feed, slots in (
        ("placeholder_dx_ip", INPATIENT, DX_SLOTS),
        ("placeholder_px_ip", INPATIENT, PX_SLOTS),
        ("placeholder_dx_op", OUTPATIENT, DX_SLOTS),
        ("placeholder_px_op", OUTPATIENT, PX_SLOTS),
    )
)

BAD_DATE_FORMATS_SQL = " UNION ALL ".join(
    f"SELECT 'bad_{c}_{tag}' AS \"check\", CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({_sql_is_token(c)}) "
    f"AND NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS BIGINT) AS n FROM {feed}"
    for c, tag, feed in (
        ("claimstartdt", "ip", INPATIENT), ("claimenddt", "ip", INPATIENT),
        ("admissiondt", "ip", INPATIENT), ("dischargedt", "ip", INPATIENT),
        ("claimstartdt", "op", OUTPATIENT), ("claimenddt", "op", OUTPATIENT),
        ("dob", "bene", BENEFICIARIES), ("dod", "bene", BENEFICIARIES),
    )
)
