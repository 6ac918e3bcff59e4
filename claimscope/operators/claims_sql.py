"""The claims chain restated in plain SQL (DuckDB dialect) over the raw feeds.

Each constant here is a common-table-expression block that turns the raw feed
views (`inpatient_claims`, `outpatient_claims`, `provider_fraud_labels`) into
the curated claims, the fact, claim features, peer tables, rule flags, daily
activity and the provider feature table, written the direct way: correlated
subqueries, self-joins and window frames over raw rows. It is far slower than
the Spark jobs and has no place in production; tests run it on small feeds and
compare its answers with the jobs, and the query modules build their reference
SQL from it (`<QUERY>_SQL` constants next to each job).
"""

from __future__ import annotations

# Missing-value tokens, compared after trimming spaces and upper-casing.
TOKENS = "('NA', 'N/A', 'NULL', '')"
DX = [f"dx{i}" for i in range(1, 11)]
PX = [f"px{i}" for i in range(1, 7)]


def _id(col: str) -> str:
    return f"CASE WHEN trim({col}, ' ') <> '' THEN trim({col}, ' ') END AS {col}"


def _date(col: str, alias: str) -> str:
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN NULL::DATE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
        f"make_date(split_part({t}, '-', 1)::INT, split_part({t}, '-', 2)::INT, split_part({t}, '-', 3)::INT) "
        f"ELSE error('cannot parse {col}: ' || {col}) END AS {alias}"
    )


def _money(col: str, alias: str) -> str:
    t = f"trim({col}, ' ')"
    return f"CASE WHEN {t} IS NULL OR {t} = '' OR {t} = 'NA' THEN NULL ELSE CAST({t} AS DECIMAL(12, 2)) END AS {alias}"


def _code(col: str, alias: str) -> str:
    u = f"upper(trim({col}, ' '))"
    return f"CASE WHEN {u} IN {TOKENS} THEN NULL ELSE replace({u}, '.', '') END AS {alias}"


def _claim_columns(inpatient: bool) -> str:
    cols = [_id("beneid"), _id("claimid"), _id("provider"), _date("claimstartdt", "claim_start"), _date("claimenddt", "claim_end")]
    if inpatient:
        cols += [_date("admissiondt", "admit_dt"), _date("dischargedt", "discharge_dt")]
    cols += [
        _money("inscclaimamtreimbursed", "reimb_amt"),
        _money("deductibleamtpaid", "deductible_paid"),
        _code("clmadmitdiagnosiscode", "admit_dx"),
    ]
    if inpatient:
        cols.append(_code("diagnosisgroupcode", "drg"))
    cols += [_code(f"clmdiagnosiscode_{i}", f"dx{i}") for i in range(1, 11)]
    cols += [_code(f"clmprocedurecode_{i}", f"px{i}") for i in range(1, 7)]
    return ", ".join(cols)


def _curated(feed: str, inpatient: bool) -> str:
    return (
        "SELECT DISTINCT *, CASE WHEN claim_start >= DATE '2015-10-01' THEN 'ICD10' ELSE 'ICD9' END AS icd_version "
        f"FROM (SELECT {_claim_columns(inpatient)} FROM {feed})"
    )


FACT_COLUMNS = [
    "claim_type", "claimid", "provider", "beneid", "claim_start", "claim_end", "admit_dt", "discharge_dt",
    "reimb_amt", "deductible_paid", "admit_dx", "drg", *DX, *PX, "icd_version",
]


def _op_fact_column(col: str) -> str:
    if col == "claim_type":
        return "'OP' AS claim_type"
    if col in ("admit_dt", "discharge_dt"):
        return f"NULL::DATE AS {col}"
    if col == "drg":
        return "NULL::VARCHAR AS drg"
    return col


def _present(cols: list[str]) -> str:
    return " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in cols)


# Curated feeds, the fact and per-claim features.
CURATED = f"""WITH
labels AS (
  SELECT DISTINCT CASE WHEN trim(provider, ' ') <> '' THEN trim(provider, ' ') END AS provider,
    CASE upper(trim(potential_fraud, ' ')) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS potential_fraud
  FROM provider_fraud_labels
),
ip_cur AS ({_curated("inpatient_claims", True)}),
op_cur AS ({_curated("outpatient_claims", False)}),
fact AS (
  SELECT {", ".join("'IP' AS claim_type" if c == "claim_type" else c for c in FACT_COLUMNS)} FROM ip_cur
  UNION ALL
  SELECT {", ".join(_op_fact_column(c) for c in FACT_COLUMNS)} FROM op_cur
),
feat AS (
  SELECT f.*,
    ({_present(DX)})::INT AS dx_count,
    ({_present(PX)})::INT AS px_count,
    substr(dx1, 1, 1) AS primary_dx_prefix,
    dayofweek(claim_start)::INT AS dow,
    dayofweek(claim_start) IN (0, 6) AS is_weekend,
    month(claim_start)::INT AS month,
    quarter(claim_start)::INT AS quarter,
    CASE WHEN claim_type = 'IP' AND admit_dt IS NOT NULL AND discharge_dt IS NOT NULL
         THEN greatest(discharge_dt - admit_dt, 0) END::INT AS los_days,
    CASE WHEN claim_type = 'IP' AND admit_dt IS NOT NULL AND discharge_dt IS NOT NULL
         AND greatest(discharge_dt - admit_dt, 0) < 2 THEN 1 ELSE 0 END AS short_stay_flag,
    CASE WHEN reimb_amt IS NULL THEN NULL WHEN reimb_amt = 0 THEN 1 ELSE 0 END AS amount_zero_flag,
    CASE WHEN reimb_amt IS NULL THEN NULL WHEN reimb_amt > 75000 THEN 1 ELSE 0 END AS amount_high_flag
  FROM fact f
)"""

# Peer groups of the last 365 days before the latest claim, with p99 caps and z-scores.
PEERS = CURATED + """,
as_of_day AS (SELECT max(claim_start) AS as_of FROM fact),
eligible AS (
  SELECT f.*, CASE WHEN claim_type = 'IP' THEN drg ELSE primary_dx_prefix END AS peer_key
  FROM feat f, as_of_day
  WHERE claim_start BETWEEN as_of - INTERVAL 365 DAY AND as_of AND reimb_amt IS NOT NULL
    AND ((claim_type = 'IP' AND drg IS NOT NULL AND admit_dt IS NOT NULL AND discharge_dt IS NOT NULL)
      OR (claim_type = 'OP' AND dx1 IS NOT NULL))
),
ip_caps AS (SELECT peer_key AS drg, quantile_cont(reimb_amt::DOUBLE, 0.99) AS p99 FROM eligible WHERE claim_type = 'IP' GROUP BY 1),
op_caps AS (SELECT peer_key AS dx_prefix, quantile_cont(reimb_amt::DOUBLE, 0.99) AS p99 FROM eligible WHERE claim_type = 'OP' GROUP BY 1),
ip_capped AS (SELECT e.*, least(e.reimb_amt::DOUBLE, c.p99) AS capped FROM eligible e JOIN ip_caps c ON e.peer_key = c.drg WHERE e.claim_type = 'IP'),
op_capped AS (SELECT e.*, least(e.reimb_amt::DOUBLE, c.p99) AS capped FROM eligible e JOIN op_caps c ON e.peer_key = c.dx_prefix WHERE e.claim_type = 'OP'),
ip_peers AS (
  SELECT peer_key AS drg, count(*) AS n_claims, avg(capped) AS mean_reimb, stddev_samp(capped) AS sd_reimb,
    avg(los_days::DOUBLE) AS mean_los, stddev_samp(los_days::DOUBLE) AS sd_los
  FROM ip_capped GROUP BY 1
),
op_peers AS (
  SELECT peer_key AS dx_prefix, count(*) AS n_claims, avg(capped) AS mean_reimb, stddev_samp(capped) AS sd_reimb
  FROM op_capped GROUP BY 1
),
ip_stats AS (
  SELECT s.provider, s.drg, s.n_claims, s.mean_reimb, s.mean_los,
    CASE WHEN p.sd_reimb > 0 THEN (s.mean_reimb - p.mean_reimb) / p.sd_reimb END AS z_reimb,
    CASE WHEN p.sd_los > 0 THEN (s.mean_los - p.mean_los) / p.sd_los END AS z_los
  FROM (SELECT provider, peer_key AS drg, count(*) AS n_claims, avg(capped) AS mean_reimb, avg(los_days::DOUBLE) AS mean_los
        FROM ip_capped GROUP BY 1, 2) s
  JOIN ip_peers p ON s.drg = p.drg
),
op_stats AS (
  SELECT s.provider, s.dx_prefix, s.n_claims, s.mean_reimb,
    CASE WHEN p.sd_reimb > 0 THEN (s.mean_reimb - p.mean_reimb) / p.sd_reimb END AS z_reimb
  FROM (SELECT provider, peer_key AS dx_prefix, count(*) AS n_claims, avg(capped) AS mean_reimb FROM op_capped GROUP BY 1, 2) s
  JOIN op_peers p ON s.dx_prefix = p.dx_prefix
),
peer_norm AS (
  SELECT coalesce(i.provider, o.provider) AS provider, i.ip_claims_365, i.ip_avg_z_reimb_365, i.ip_max_z_reimb_365,
    i.ip_avg_z_los_365, i.ip_max_z_los_365, o.op_claims_365, o.op_avg_z_reimb_365, o.op_max_z_reimb_365
  FROM (SELECT provider, sum(n_claims) AS ip_claims_365, avg(z_reimb) AS ip_avg_z_reimb_365, max(z_reimb) AS ip_max_z_reimb_365,
          avg(z_los) AS ip_avg_z_los_365, max(z_los) AS ip_max_z_los_365 FROM ip_stats GROUP BY 1) i
  FULL OUTER JOIN (SELECT provider, sum(n_claims) AS op_claims_365, avg(z_reimb) AS op_avg_z_reimb_365,
          max(z_reimb) AS op_max_z_reimb_365 FROM op_stats GROUP BY 1) o
  ON i.provider IS NOT DISTINCT FROM o.provider
)"""

# Duplicate signals (pairwise, the direct way), claim z-scores, fences and the six rule flags.
RULES = PEERS + """,
exact_dups AS (
  SELECT a.claimid, CASE WHEN EXISTS (
      SELECT 1 FROM fact b WHERE b.claimid <> a.claimid
        AND b.beneid IS NOT DISTINCT FROM a.beneid AND b.provider IS NOT DISTINCT FROM a.provider
        AND b.claim_start IS NOT DISTINCT FROM a.claim_start AND b.reimb_amt IS NOT DISTINCT FROM a.reimb_amt
    ) THEN 1 ELSE 0 END AS dup_exact_flag
  FROM fact a
),
near_dups AS (
  SELECT a.claimid, count(*) AS dup_near_count
  FROM fact a JOIN fact b
    ON a.beneid = b.beneid AND a.provider = b.provider AND a.claimid <> b.claimid
   AND abs(a.claim_start - b.claim_start) <= 1
   AND a.reimb_amt >= 0 AND b.reimb_amt >= 0
   AND abs(a.reimb_amt - b.reimb_amt) <= 0.01 * greatest(a.reimb_amt, b.reimb_amt)
  GROUP BY 1
),
claim_z AS (
  SELECT f.claimid, f.claim_type,
    CASE WHEN f.claim_type = 'IP' AND f.reimb_amt IS NOT NULL AND ip.drg IS NOT NULL AND ip.sd_reimb > 0
         THEN least((f.reimb_amt::DOUBLE - ip.mean_reimb) / ip.sd_reimb, 3.0) END AS z_ip_reimb,
    CASE WHEN f.claim_type = 'IP' AND f.reimb_amt IS NOT NULL AND ip.drg IS NOT NULL AND f.los_days IS NOT NULL AND ip.sd_los > 0
         THEN (f.los_days - ip.mean_los) / ip.sd_los END AS z_ip_los,
    CASE WHEN f.claim_type = 'OP' AND f.reimb_amt IS NOT NULL AND op.dx_prefix IS NOT NULL AND op.sd_reimb > 0
         THEN least((f.reimb_amt::DOUBLE - op.mean_reimb) / op.sd_reimb, 3.0) END AS z_op_reimb
  FROM feat f
  LEFT JOIN ip_peers ip ON f.claim_type = 'IP' AND f.drg = ip.drg
  LEFT JOIN op_peers op ON f.claim_type = 'OP' AND f.primary_dx_prefix = op.dx_prefix
),
peer_fences AS (
  SELECT claim_type, CASE WHEN claim_type = 'IP' THEN drg ELSE substr(dx1, 1, 1) END AS peer_key,
    quantile_cont(reimb_amt::DOUBLE, 0.25) AS q1, quantile_cont(reimb_amt::DOUBLE, 0.75) AS q3
  FROM fact
  WHERE reimb_amt IS NOT NULL AND (CASE WHEN claim_type = 'IP' THEN drg ELSE substr(dx1, 1, 1) END) IS NOT NULL
  GROUP BY 1, 2
),
flags AS (
  SELECT f.claimid, f.provider, e.dup_exact_flag, coalesce(n.dup_near_count, 0) AS dup_near_count,
    CASE WHEN z.z_ip_reimb > 2.5 AND (z.z_ip_los < -0.5 OR f.short_stay_flag = 1) THEN 1 ELSE 0 END AS upcoding_ip_flag,
    CASE WHEN z.z_op_reimb > 3 THEN 1 ELSE 0 END AS upcoding_op_flag,
    CASE WHEN z.z_ip_reimb > 3 OR z.z_op_reimb > 3 THEN 1 ELSE 0 END AS overcharge_z_flag,
    CASE WHEN f.reimb_amt::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END AS overcharge_iqr_flag
  FROM feat f
  JOIN exact_dups e USING (claimid)
  LEFT JOIN near_dups n USING (claimid)
  JOIN claim_z z USING (claimid)
  LEFT JOIN peer_fences q ON q.claim_type = f.claim_type
    AND q.peer_key = (CASE WHEN f.claim_type = 'IP' THEN f.drg ELSE f.primary_dx_prefix END)
),
provider_flags AS (
  SELECT provider, count(*) AS claims_total, sum(dup_exact_flag) AS dup_exact_claims, sum(dup_near_count) AS dup_near_total,
    sum(upcoding_ip_flag) AS upcoding_ip_claims, sum(upcoding_op_flag) AS upcoding_op_claims,
    sum(overcharge_z_flag) AS overcharge_z_claims, sum(overcharge_iqr_flag) AS overcharge_iqr_claims
  FROM flags GROUP BY 1
),
features_claim AS (
  SELECT f.claimid, f.claim_type, f.provider, f.beneid, f.claim_start, f.claim_end, f.reimb_amt, f.deductible_paid,
    f.dx_count, f.px_count, f.primary_dx_prefix, f.drg, f.dow, f.is_weekend, f.month, f.quarter, f.los_days,
    f.short_stay_flag, f.amount_zero_flag, f.amount_high_flag,
    g.dup_exact_flag AS exact_duplicate_flag, g.dup_near_count AS near_duplicate_group_size,
    g.dup_exact_flag, g.dup_near_count, g.upcoding_ip_flag, g.upcoding_op_flag, g.overcharge_z_flag, g.overcharge_iqr_flag,
    l.potential_fraud::INT AS label_provider_fraud_1_0
  FROM feat f JOIN flags g USING (claimid) LEFT JOIN labels l ON l.provider = f.provider
)"""

# Daily activity, trailing windows over active days and the provider feature table.
PROVIDERS = RULES + f""",
daily_sums AS (
  SELECT provider, claim_start AS day, count(*) AS claims, sum(reimb_amt) AS reimb_sum, sum(deductible_paid) AS deductible_sum
  FROM fact WHERE claim_start IS NOT NULL GROUP BY 1, 2
),
dated_codes AS (
  SELECT provider, claim_start AS day, 'dx' AS kind, unnest([{", ".join(DX)}]) AS code FROM fact WHERE claim_start IS NOT NULL
  UNION ALL
  SELECT provider, claim_start AS day, 'px' AS kind, unnest([{", ".join(PX)}]) AS code FROM fact WHERE claim_start IS NOT NULL
),
windows AS (
  SELECT provider, day,
    sum(claims) OVER w30 AS claims_30d, sum(claims) OVER w90 AS claims_90d, sum(claims) OVER w365 AS claims_365d,
    sum(reimb_sum) OVER w30 AS reimb_30d, sum(reimb_sum) OVER w90 AS reimb_90d, sum(reimb_sum) OVER w365 AS reimb_365d,
    avg(CASE WHEN reimb_sum <> 0 THEN reimb_sum::DOUBLE END) OVER w30 AS avg_reimb_day_30d,
    CASE WHEN sum(reimb_sum) OVER w30 > 0
         THEN (sum(deductible_sum) OVER w30)::DOUBLE / (sum(reimb_sum) OVER w30)::DOUBLE END AS deductible_share_30d
  FROM daily_sums WHERE provider IS NOT NULL
  WINDOW w30 AS (PARTITION BY provider ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
         w90 AS (PARTITION BY provider ORDER BY day ROWS BETWEEN 89 PRECEDING AND CURRENT ROW),
         w365 AS (PARTITION BY provider ORDER BY day ROWS BETWEEN 364 PRECEDING AND CURRENT ROW)
),
latest_windows AS (
  SELECT w.* FROM windows w
  JOIN (SELECT provider, max(day) AS day FROM daily_sums WHERE provider IS NOT NULL GROUP BY 1) m USING (provider, day)
),
latest_distinct AS (
  SELECT l.provider,
    (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = l.provider AND f.claim_start BETWEEN l.day - 29 AND l.day) AS unique_benes_30d,
    (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = l.provider AND f.claim_start BETWEEN l.day - 89 AND l.day) AS unique_benes_90d,
    (SELECT count(DISTINCT beneid) FROM fact f WHERE f.provider = l.provider AND f.claim_start BETWEEN l.day - 364 AND l.day) AS unique_benes_365d,
    (SELECT count(DISTINCT code) FROM dated_codes c
      WHERE c.kind = 'dx' AND c.provider = l.provider AND c.day BETWEEN l.day - 29 AND l.day) AS dx_distinct_30d,
    (SELECT count(DISTINCT code) FROM dated_codes c
      WHERE c.kind = 'px' AND c.provider = l.provider AND c.day BETWEEN l.day - 29 AND l.day) AS px_distinct_30d
  FROM latest_windows l
),
features_provider AS (
  SELECT p.provider,
    CASE WHEN p.provider IS NOT NULL THEN lab.potential_fraud::INT END AS label_provider_fraud_1_0,
    l.claims_30d, l.claims_90d, l.claims_365d, l.reimb_30d, l.reimb_90d, l.reimb_365d, l.avg_reimb_day_30d,
    d.unique_benes_30d, d.unique_benes_90d, d.unique_benes_365d, d.dx_distinct_30d, d.px_distinct_30d, l.deductible_share_30d,
    {", ".join(f"CASE WHEN p.provider IS NOT NULL THEN pn.{c} END AS {c}" for c in (
        "ip_claims_365", "ip_avg_z_reimb_365", "ip_max_z_reimb_365", "ip_avg_z_los_365", "ip_max_z_los_365",
        "op_claims_365", "op_avg_z_reimb_365", "op_max_z_reimb_365"))},
    {", ".join(f"CASE WHEN p.provider IS NOT NULL THEN p.{c} END AS {c}" for c in (
        "claims_total", "dup_exact_claims", "dup_near_total", "upcoding_ip_claims", "upcoding_op_claims",
        "overcharge_z_claims", "overcharge_iqr_claims"))}
  FROM provider_flags p
  LEFT JOIN labels lab ON lab.provider = p.provider
  LEFT JOIN latest_windows l ON l.provider = p.provider
  LEFT JOIN latest_distinct d ON d.provider = p.provider
  LEFT JOIN peer_norm pn ON pn.provider = p.provider
)"""
