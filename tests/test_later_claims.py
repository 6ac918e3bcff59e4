import os

from claimscope.operators import fraud_model
from claimscope.operators.feature_tables import PROVIDER_FEATURE_COLUMNS
from claimscope.plans import build, jobs
from claimscope.sources.feeds import read_feed_csv

import numpy as np
import pytest


def test_csv_values_come_back_unchanged(spark, scratch_dir):
    # Made up for the test: every character that CSV treats in its own way, NULL and empty text.
    values = ["a,b", 'say "x"', '"', "back\\slash", '\\"', "two\nlines", "cr\r\nlf", " outer ", "007", "NA", "null", "", None, "é😀", "#x"]
    df = spark.createDataFrame([(f"P{k}", v) for k, v in enumerate(values)], "provider string, potential_fraud string")
    path = os.path.join(scratch_dir, "labels")
    df.write.options(header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    back = {r["provider"]: r for r in read_feed_csv(spark, path, "provider_fraud_labels").collect()}
    assert [back[f"P{k}"]["potential_fraud"] for k in range(len(values))] == values
    assert all(r["load_file_name"].endswith(".csv") and r["loaded_at"] for r in back.values())

    store = os.path.join(scratch_dir, "store")
    for _ in range(2):
        report = {r["column"]: r for r in build.stage_csv_only(spark, {"provider_fraud_labels": path}, store).collect()}
        assert tuple(report["potential_fraud"])[2:] == (len(values), 1, 1, sum(len(v or "") for v in values))
    staged = spark.read.parquet(build.latest_run(spark, store, "staged") + "/staging/provider_fraud_labels.parquet")
    assert staged.count() == len(values)


def test_views_answer_the_callers_sql(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = jobs.published_views(spark, root, "SELECT count(*) AS n FROM inpatient_claims i LEFT SEMI JOIN curate_inpatient c ON trim(i.claimid) = c.claimid")
    assert rows.first()["n"] == spark.read.parquet(f"{root}/inpatient_claims.parquet").count()


def providers(spark, labels, rng):
    rows = []
    for k, label in enumerate(labels):
        x = [float(v) for v in rng.normal(size=len(fraud_model.FEATURES)) * 10 + (label or 0) * 5]
        x[0], x[1] = None if k % 7 == 0 else x[0], 0.1  # NULLs in one feature, no spread in another
        rows.append((f"P{k}", label, *x))
    features = ", ".join(f"{c} double" for c in fraud_model.FEATURES)
    df = spark.createDataFrame(rows, f"provider string, {fraud_model.LABEL} int, {features}")
    return df.select(*PROVIDER_FEATURE_COLUMNS)


def test_fraud_model_minimises_its_loss(spark):
    df = providers(spark, [0, 1, 0, 0, 1, None] * 20, np.random.default_rng(3))
    roster = spark.createDataFrame([(" P1 ",), ("P5",)], "provider string")
    model = fraud_model.fit(df, roster)
    rows = df.toPandas()
    rows = rows[rows[fraud_model.LABEL].notna() & ~rows["provider"].isin(["P1", "P5"])]
    x, y = rows[fraud_model.FEATURES].to_numpy(float), rows[fraud_model.LABEL].to_numpy(float)
    spread = np.nanmax(x, 0) > np.nanmin(x, 0)
    x = np.where(spread, np.nan_to_num((x - np.nanmean(x, 0)) / np.where(spread, np.nanstd(x, 0), 1)), 0)
    found = {r["feature"]: r["weight"] for r in model.collect()}
    w = np.array([found[c] for c in fraud_model.FEATURES])
    p = 1 / (1 + np.exp(-(x @ w + found[fraud_model.INTERCEPT])))
    # At the minimum the gradient is zero.
    assert np.abs(x.T @ (p - y) / len(y) + 2 * fraud_model.PENALTY * w).max() < 1e-6 and abs((p - y).mean()) < 1e-6
    scores = {r["provider"]: r["fraud_score"] for r in fraud_model.score(df, model).collect()}
    assert np.allclose([scores[k] for k in rows["provider"]], p)


def test_fraud_model_without_a_choice(spark):
    none = spark.createDataFrame([], "provider string")
    same = providers(spark, [1, 1, None], np.random.default_rng(3))
    assert {r["fraud_score"] for r in fraud_model.score(same, fraud_model.fit(same, none)).collect()} == {1.0}
    with pytest.raises(ValueError):
        fraud_model.fit(same.where("provider = 'P2'"), none)
