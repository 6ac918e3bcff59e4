"""Thresholds and options shared by the jobs, gathered in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    # Text values that stand for "missing" in the raw feeds (compared after trim + upper-case).
    missing_tokens: tuple[str, ...] = ("NA", "N/A", "NULL", "")
    # Claims starting on or after this date carry ICD-10 style codes.
    icd10_cutover: date = date(2015, 10, 1)
    # Claim amount above which amount_high_flag is set.
    high_amount: Decimal = Decimal("75000")
    # Peer groups: look-back in days before the latest claim date, and the cap quantile.
    peer_days: int = 365
    cap_quantile: float = 0.99
    # Claim z-scores are capped at this value; None leaves them uncapped.
    z_cap: float | None = 3.0
    # Rule thresholds.
    upcoding_ip_z: float = 2.5
    upcoding_ip_los_z: float = -0.5
    upcoding_op_z: float = 3.0
    overcharge_z: float = 3.0
    fence_k: float = 1.5
    # Near duplicates: same beneficiary and provider, start within this many days,
    # amounts within this relative tolerance of the larger one.
    near_days: int = 1
    near_tolerance: Decimal = Decimal("0.01")
    # Rolling windows.
    rolling_spans: tuple[int, ...] = (30, 90, 365)
    code_span: int = 30
    # "rows" sums over the last N active days; "days" sums over N calendar days.
    rolling_frame: str = "rows"
    # Plausibility limits of amount_range_check.
    ip_amount_limit: Decimal = Decimal("125000")
    op_amount_limit: Decimal = Decimal("102500")
    # Mean z of inpatient peers treats |z| below this as zero.
    zero_z: float = 1e-12
