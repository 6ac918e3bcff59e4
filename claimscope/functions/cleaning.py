"""Column expressions that clean and type raw text fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Strict parsers stop the job with `raise_error` on a value they cannot
read; guarded parsers turn such a value into NULL.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

# Shapes of date text: exactly YYYY-MM-DD, and year-month-day with 1-2 digit parts.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOOSE_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_token(col: str | Column, tokens: Iterable[str]) -> Column:
    """True when the trimmed, upper-cased value is a missing-value token (NULL stays NULL)."""
    return F.upper(F.trim(_c(col))).isin(list(tokens))


def normalize_missing(col: str | Column, tokens: Iterable[str]) -> Column:
    """Trimmed text, or NULL when it is a missing-value token."""
    t = F.trim(_c(col))
    return F.when(~is_token(col, tokens), t)


def blank_to_null(col: str | Column) -> Column:
    """Trimmed text, NULL only when blank."""
    t = F.trim(_c(col))
    return F.when(t != "", t)


def standardize_code(col: str | Column, tokens: Iterable[str]) -> Column:
    """Upper-cased code without dots; NULL when the value is a missing-value token."""
    u = F.upper(F.trim(_c(col)))
    return F.when(~u.isin(list(tokens)), F.translate(u, ".", ""))


def yes_no(col: str | Column) -> Column:
    """YES -> true, NO -> false (trimmed, any case), anything else NULL."""
    u = F.upper(F.trim(_c(col)))
    return F.when(u == "YES", F.lit(True)).when(u == "NO", F.lit(False))


def recode(col: str | Column, mapping: dict[str, int]) -> Column:
    """Map trimmed, upper-cased text to integers; unmapped values become NULL."""
    u = F.upper(F.trim(_c(col)))
    out = None
    for key, value in mapping.items():
        cond = u == key.upper()
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.cast(IntegerType())


def keep_if_in(col: str | Column, allowed: Iterable[str]) -> Column:
    """Integer value of the trimmed text when it is one of `allowed`, else NULL."""
    t = F.trim(_c(col))
    return F.when(t.isin(list(allowed)), t.cast(IntegerType()))


def _fail(name: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot parse {name}: '"), F.coalesce(value, F.lit("NULL")), F.lit("'")))


def strict_date(col: str, on_error: str = "raise") -> Column:
    """Claim dates: NULL if blank, else year-month-day with 1-2 digit parts; others stop the job."""
    t = F.trim(F.col(col))
    # Once the shape is checked, a plain cast reads 1-2 digit parts and rejects impossible dates.
    parsed = t.try_cast("date")
    ok = t.rlike(LOOSE_DATE_SHAPE) & parsed.isNotNull()
    bad = F.lit(None).cast("date") if on_error == "null" else _fail(col, F.col(col))
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("date")).when(ok, parsed).otherwise(bad)


def guarded_date(col: str, on_error: str = "raise") -> Column:
    """Birth/death dates: NULL unless shaped YYYY-MM-DD; an impossible well-shaped date stops the job."""
    t = F.trim(F.col(col))
    parsed = t.try_cast("date")
    bad = F.lit(None).cast("date") if on_error == "null" else _fail(col, F.col(col))
    shaped = t.rlike(ISO_DATE_SHAPE)
    return F.when(shaped & parsed.isNotNull(), parsed).when(shaped, bad)


def strict_number(col: str, dtype, null_tokens: Iterable[str] = (), on_error: str = "raise") -> Column:
    """Trimmed text as a number; blank and the exact `null_tokens` are NULL, others stop the job."""
    t = F.trim(F.col(col))
    missing = t.isNull() | (t == "")
    for tok in null_tokens:
        missing = missing | (t == tok)
    parsed = t.try_cast(dtype)
    bad = F.lit(None).cast(dtype) if on_error == "null" else _fail(col, F.col(col))
    return F.when(missing, F.lit(None).cast(dtype)).when(parsed.isNotNull(), parsed).otherwise(bad)


def money(col: str, null_tokens: Iterable[str] = (), on_error: str = "raise") -> Column:
    return strict_number(col, MONEY, null_tokens, on_error)


def icd_version(start: str | Column, cutover: date) -> Column:
    """ICD10 for claims starting on or after the cutover; ICD9 otherwise, also for a NULL date."""
    return F.when(_c(start) >= F.lit(cutover), F.lit("ICD10")).otherwise(F.lit("ICD9"))


def non_null_count(cols: Iterable[str]) -> Column:
    """Number of non-NULL values among the columns, as int."""
    return F.size(F.array_compact(F.array(*[F.col(c) for c in cols]))).cast(IntegerType())
