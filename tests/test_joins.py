import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimscope.functions.joins import join_dimension


@pytest.fixture(scope="module")
def sides(spark):
    # Made up: one key holds a third of the rows, another third has none.
    left = spark.range(3000).select(
        F.col("id").alias("claimid"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 700)).alias("k"),
    )
    right = spark.createDataFrame([("hot", 1), (None, 2), *[(f"k{i}", i) for i in range(600)]], "k string, v int")
    return left, right


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_every_row_meets_its_dimension_row_once(sides, most):
    left, right = sides
    got = join_dimension(left, right, "k", "claimid", most).toPandas().set_index("claimid").sort_index()
    known = {k: v for k, v in map(tuple, right.collect()) if k is not None}
    want = left.toPandas().set_index("claimid")["k"].map(known)
    assert len(got) == 3000 and list(got.columns) == ["k", "v"]
    pd.testing.assert_series_equal(got["v"].astype(float), want.astype(float), check_names=False, check_index_type=False)


def test_hot_keys_are_dealt_over_tasks(spark, sides):
    left, right = sides
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        sizes = join_dimension(left, right, "k", "claimid", 0).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sizes.sum() == 3000 and sizes.max() < 1.5 * sizes.mean()
