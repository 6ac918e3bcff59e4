import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimscope.functions import cleaning as C

TOKENS = ("NA", "N/A", "NULL", "")


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_is_token_trims_and_ignores_case(spark):
    got = one_col(spark, ["NA", " n/a ", "null", "", "  ", "PRV1", None], C.is_token("v", TOKENS))
    assert got == [True, True, True, True, True, False, None]


def test_standardize_code_drops_dots_and_tokens(spark):
    got = one_col(spark, [" 401.9", "v5861", "NA", "9904.0", None], C.standardize_code("v", TOKENS))
    assert got == ["4019", "V5861", None, "99040", None]


def test_yes_no(spark):
    assert one_col(spark, [" yes", "No ", "?", None, "unknown"], C.yes_no("v")) == [True, False, None, None, None]


def test_strict_date_reads_unpadded_and_padded_text(spark):
    got = one_col(spark, ["2015-3-7", " 2015-03-07 ", "", None], C.strict_date("v"))
    assert got == [dt.date(2015, 3, 7), dt.date(2015, 3, 7), None, None]


def test_strict_date_stops_on_junk(spark):
    df = spark.createDataFrame([("07/03/2015",)], "v string")
    with pytest.raises(PySparkException):
        df.select(C.strict_date("v")).collect()
    assert df.select(C.strict_date("v", on_error="null")).first()[0] is None


def test_guarded_date_keeps_only_iso_shape(spark):
    got = one_col(spark, ["1940-01-31", "01/31/1940", "1940-1-31", "NA", None], C.guarded_date("v"))
    assert got == [dt.date(1940, 1, 31), None, None, None, None]


def test_money_parses_decimal_and_tokens(spark):
    got = one_col(spark, ["123", "123.40", "-80", "0", "NA", "", None], C.money("v", ["NA"]))
    assert got == [Decimal("123.00"), Decimal("123.40"), Decimal("-80.00"), Decimal("0.00"), None, None, None]


def test_icd_version_cutover(spark):
    df = spark.createDataFrame([(dt.date(2015, 9, 30),), (dt.date(2015, 10, 1),), (None,)], "d date")
    got = [r[0] for r in df.select(C.icd_version(F.col("d"), dt.date(2015, 10, 1))).collect()]
    assert got == ["ICD9", "ICD10", "ICD9"]
