"""Fraud probability of providers: logistic regression over the provider features.

A fitted model is a small table (feature, mean, deviation, weight) with one row per feature and one for the
intercept, so it can be written, read and applied to later rosters with SQL expressions alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.operators.feature_tables import PROVIDER_FEATURE_COLUMNS

LABEL = "label_provider_fraud_1_0"
FEATURES = [c for c in PROVIDER_FEATURE_COLUMNS if c not in ("provider", LABEL)]
INTERCEPT = "(intercept)"
#: Weight of the sum of squared weights in the loss.
PENALTY = 0.005


def scaled(feature: str, mean: float | None, deviation: float | None) -> Column:
    """A feature centred and scaled; NULLs and features without spread are 0."""
    if not deviation:
        return F.lit(0.0)
    return F.coalesce((F.col(feature).cast("double") - F.lit(mean)) / F.lit(deviation), F.lit(0.0))


def fit(providers: DataFrame, roster: DataFrame) -> DataFrame:
    """Learn from the labelled rows of `providers` that are not on `roster`.

    When all labels agree, every weight is 0 and the intercept infinite, which scores exactly that label.
    Raises ValueError when there is no row to learn from.
    """
    listed = roster.select(F.trim("provider").alias("provider")).distinct()
    rows = providers.where(F.col(LABEL).isNotNull()).join(listed, "provider", "left_anti")
    values = {c: F.col(c).cast("double") for c in FEATURES}
    stats = rows.agg(
        F.min(LABEL).alias("least"), F.max(LABEL).alias("most"),
        *[F.avg(v).alias(f"mean_{c}") for c, v in values.items()],
        # A constant's computed deviation can differ from 0 in the last bits.
        *[F.when(F.min(v) < F.max(v), F.stddev_pop(v)).alias(f"deviation_{c}") for c, v in values.items()],
    ).first()
    if stats["least"] is None:
        raise ValueError("no labelled provider to learn from")
    if stats["least"] == stats["most"]:
        weights, intercept = [0.0] * len(FEATURES), float("inf") if stats["most"] else float("-inf")
    else:
        x = rows.select(F.col(LABEL).cast("double").alias("label"), *[scaled(c, stats[f"mean_{c}"], stats[f"deviation_{c}"]).alias(c) for c in FEATURES])
        x = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(x).select("label", "features")
        # The estimator halves its penalty term.
        model = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=1000).fit(x)
        weights, intercept = model.coefficients.toArray().tolist(), float(model.intercept)
    table = [(c, stats[f"mean_{c}"], stats[f"deviation_{c}"], w) for c, w in zip(FEATURES, weights)] + [(INTERCEPT, None, None, intercept)]
    return providers.sparkSession.createDataFrame(table, "feature string, mean double, deviation double, weight double")


def score(rows: DataFrame, model: DataFrame) -> DataFrame:
    """provider and fraud_score, the probability of fraud, for rows with the provider features."""
    total = F.lit(0.0)
    for r in model.collect():  # one row per feature
        total = total + (F.lit(r["weight"]) if r["feature"] == INTERCEPT else F.lit(r["weight"]) * scaled(r["feature"], r["mean"], r["deviation"]))
    return rows.select("provider", (1 / (1 + F.exp(-total))).alias("fraud_score"))
