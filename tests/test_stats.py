import random

import numpy as np
import pandas as pd
import pytest

from pyspark.sql import functions as F

from claimscope.functions.stats import average_ranks, quantiles, value_range


@pytest.fixture(scope="module")
def grouped(spark):
    rng = random.Random(7)
    rows = []
    # A hot group with many repeated values, a group of one value, a group with NULLs only.
    for _ in range(3000):
        rows.append(("hot", float(rng.choice([1, 2, 2, 3, 5, 8, 13]))))
    for _ in range(200):
        rows.append(("wide", rng.uniform(-100, 100)))
    for _ in range(500):
        rows.append(("far apart", rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12)))
    rows += [("endless", v) for v in (float("inf"), float("-inf"), 0.0, -0.0, 5.0)]
    rows.append((None, 1.0))
    rows.append(("single", 42.0))
    rows.append(("nulls", None))
    rows.append(("wide", None))
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_quantiles_match_linear_interpolation(grouped):
    rows, df = grouped
    probs = [0.0, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]
    got = {(r["g"], r["q"]): r["value"] for r in quantiles(df, "v", probs, by=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in pdf[pdf["g"] != "endless"].groupby("g"):
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.percentile(part["v"], p * 100, method="linear")), rel=1e-12, abs=1e-9)
    assert not any(g == "nulls" for g, _ in got) and got[(None, 0.5)] == 1.0


def test_average_ranks_match_pandas(grouped):
    rows, df = grouped
    got = {(r["g"], r["v"]): r["rank"] for r in average_ranks(df, "v", by=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    assert got[(None, 1.0)] == 1.0
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="average")
    for r in pdf.drop_duplicates(["g", "v"]).itertuples():
        assert got[(r.g, r.v)] == pytest.approx(r.rank)


def test_ranges_keep_the_order_and_split_a_group(spark):
    rng = random.Random(2)
    values = sorted([rng.uniform(0, 5000) for _ in range(3000)] + [-(10 ** rng.uniform(-8, 15)) for _ in range(500)] + [0.0, float("inf"), float("-inf")]) + [float("nan")]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v double")
    found = [r[0] for r in df.orderBy("k").select(value_range(F.col("v"))).collect()]
    assert found == sorted(found) and max(found.count(x) for x in set(found[500:])) < 100
