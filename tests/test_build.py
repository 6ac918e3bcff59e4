import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimscope.operators.curate import LoadStopped
from claimscope.plans import build, jobs

FEEDS = ["provider_fraud_labels", "beneficiaries", "inpatient_claims", "outpatient_claims", "holdout_roster"]


def rows_of(df):
    """Rows in a stable order, doubles rounded: parallel sums may differ in the last bits."""
    def norm(v):
        return float(f"{v:.10g}") if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_build_publishes_every_table(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = os.path.join(scratch_dir, "store")
    run = build.build_feature_store(spark, root, store)
    assert build.latest_run(spark, store) == run
    inv = {r["name"]: r for r in build.table_inventory(spark, run, build.PUBLISHED).collect()}
    assert all(inv[n]["exists"] and inv[n]["rows"] > 0 for n in build.PUBLISHED)
    published = spark.read.parquet(f"{run}/features_provider")
    assert rows_of(published) == rows_of(jobs.features_provider(spark, root))
    staged = spark.read.parquet(f"{run}/staging/outpatient_claims.parquet")
    assert staged.where("load_file_name IS NULL").count() == 0
    assert all(f.dataType.simpleString() == "string" for f in staged.schema.fields if f.name != "loaded_at")

    rerun = build.build_feature_store(spark, root, store)
    assert rerun != run and build.latest_run(spark, store) == rerun
    assert rows_of(spark.read.parquet(f"{rerun}/features_provider")) == rows_of(published)


def test_build_stops_on_claim_id_in_both_feeds(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    feeds = os.path.join(scratch_dir, "feeds")
    os.makedirs(feeds)
    for f in FEEDS:
        shutil.copyfile(os.path.join(src, f"{f}.parquet"), os.path.join(feeds, f"{f}.parquet"))
    ip_id = pq.read_table(os.path.join(src, "inpatient_claims.parquet")).column("claimid")[0].as_py()
    op = pq.read_table(os.path.join(src, "outpatient_claims.parquet"))
    ids = op.column("claimid").to_pylist()
    ids[0] = ip_id  # made up for the test: an outpatient claim reusing an inpatient claim id
    op = op.set_column(op.schema.get_field_index("claimid"), "claimid", pc.cast(ids, op.schema.field("claimid").type))
    pq.write_table(op, os.path.join(feeds, "outpatient_claims.parquet"))

    store = os.path.join(scratch_dir, "store")
    with pytest.raises(LoadStopped):
        build.build_feature_store(spark, feeds, store)
    assert build.latest_run(spark, store) is None
    runs = os.listdir(os.path.join(store, "runs"))
    assert len(runs) == 1
    assert not os.path.exists(os.path.join(store, "runs", runs[0], "features_provider"))
    assert os.path.exists(os.path.join(store, "runs", runs[0], "staging_report"))


@pytest.mark.parametrize("feed, key, other", [
    ("provider_fraud_labels", "provider", "potential_fraud"), ("beneficiaries", "beneid", "county"),
    ("inpatient_claims", "claimid", "deductibleamtpaid"), ("outpatient_claims", "claimid", "deductibleamtpaid"),
])
def test_build_stops_on_a_repeated_or_missing_key(spark, data_dir, scratch_dir, feed, key, other):
    for name in FEEDS:
        shutil.copyfile(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    table = pq.read_table(os.path.join(scratch_dir, f"{feed}.parquet"))
    first = table.slice(0, 1).to_pylist()[0]
    for value in (first[key], None):  # made up for the test: a second row of one id, then a row without an id
        row = first | {key: value, other: "Yes" if first[other] == "No" else "No" if feed.startswith("provider") else "7"}
        pq.write_table(pa.concat_tables([table, pa.Table.from_pylist([row], table.schema)]), os.path.join(scratch_dir, f"{feed}.parquet"))
        store = os.path.join(scratch_dir, f"store-{value}".strip())
        with pytest.raises(LoadStopped):
            build.build_feature_store(spark, scratch_dir, store)
        assert build.latest_run(spark, store) is None
