import os

import numpy as np
import pandas as pd

from claimscope.operators.profiling import PROVIDER_METRICS
from claimscope.plans import jobs


def test_label_summary_matches_pandas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    providers = jobs.features_provider(spark, root).toPandas()
    got = jobs.provider_label_summary(spark, root).toPandas()
    assert len(got) == providers["label_provider_fraud_1_0"].nunique(dropna=False) * len(PROVIDER_METRICS)
    for label, group in providers.groupby("label_provider_fraud_1_0", dropna=False):
        for metric in PROVIDER_METRICS:
            values = pd.to_numeric(group[metric], errors="coerce").astype(float).dropna()
            mask = (got["metric"] == metric) & (
                got["label_provider_fraud_1_0"].isna() if pd.isna(label) else got["label_provider_fraud_1_0"] == label
            )
            row = got[mask].iloc[0]
            assert row["providers"] == len(group)
            assert row["n"] == len(values)
            if len(values):
                assert np.isclose(row["mean"], values.mean())
                assert np.isclose(row["median"], values.median())
            else:
                assert pd.isna(row["mean"]) and pd.isna(row["median"])
