"""Stored tables: whole and partial replacement, reuse, refresh and deliveries."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from claimscope.operators import rollups
from claimscope.plans import build, jobs
from claimscope.sources.catalog import Catalog
from claimscope.sources.feeds import FEEDS, ROSTER


def rows_of(df):
    return sorted((tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture()
def feeds(data_dir, scratch_dir):
    """A copy of the feeds, whose store starts empty."""
    for f in (*FEEDS, ROSTER):
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{f}.parquet"), os.path.join(scratch_dir, f"{f}.parquet"))
    return scratch_dir


def test_parts_are_replaced_and_others_stay(spark, scratch_dir):
    types = "k string, v int, month date"
    rows = [("a", 1, dt.date(2016, 1, 1)), ("b", 2, dt.date(2016, 2, 1)), ("c", 3, None)]
    catalog = Catalog(spark, f"{scratch_dir}/store")
    assert catalog.reflects("t") is None
    first = catalog.replace("t", "one", spark.createDataFrame(rows, types), ["month"])
    assert rows_of(first) == rows_of(spark.createDataFrame(rows, types))
    again = [("d", 4, dt.date(2016, 2, 1)), ("e", 5, dt.date(2016, 3, 1))]
    catalog.replace_parts("t", "two", spark.createDataFrame(again, types), "month", ["2016-02-01", "2016-03-01", "__NULL__"])
    want = sorted([rows[0], *again], key=repr)
    assert rows_of(Catalog(spark, catalog.root).read("t")) == want and rows_of(first) == sorted(rows, key=repr)
    held = files(catalog.root + "/tables")
    assert rows_of(catalog.replace_parts("t", "three", spark.createDataFrame([], types), "month", [])) == want
    assert files(catalog.root + "/tables") == held and Catalog(spark, catalog.root).reflects("t") == "three"
    assert rows_of(catalog.replace("t", "four", spark.createDataFrame([], types), ["month"])) == []


def test_jobs_read_stored_layers_until_the_feeds_change(spark, feeds):
    run = build.build_feature_store(spark, feeds)
    store = os.path.dirname(os.path.dirname(run))
    held = files(store)
    rates = rows_of(jobs.null_rates(spark, feeds))
    sliced = jobs.feature_slice(spark, feeds)
    assert files(store) == held
    whole = spark.read.parquet(f"{run}/features_claim")
    assert sliced.schema == whole.select(*sliced.columns).schema and rows_of(sliced) == rows_of(whole.select(*sliced.columns))
    for wrong in ({"table": "claim_fact"}, {"columns": ["no_such_column"]}):
        with pytest.raises((ValueError, AnalysisException)):
            jobs.feature_slice(spark, feeds, **wrong)
    n = jobs.claim_fact(spark, feeds).count()
    assert len({os.path.dirname(os.path.dirname(f)) for f in files(store) - held if "/tables/claim_fact/" in f}) == 1

    # Made up for the test: the outpatient feed is delivered again with half of its claims.
    path = os.path.join(feeds, "outpatient_claims.parquet")
    spark.read.parquet(path).where(F.hash("claimid") % 2 == 0).toPandas().to_parquet(path + ".new", coerce_timestamps="us")
    os.replace(path + ".new", path)
    assert jobs.claim_fact(spark, feeds).count() < n and rows_of(jobs.null_rates(spark, feeds)) != rates
