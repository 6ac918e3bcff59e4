"""The full batch build: raw feeds to the published claim and provider feature tables.

Layout: every build writes a complete set of tables into a new run folder
`<store>/runs/<run id>/`, and appends one row to `<store>/manifest` when the
whole run has finished. Readers take the newest run in the manifest, so a
rerun replaces every table for its readers at once; a run that stopped midway
never reaches the manifest and is ignored. Nothing is appended to a table and
no earlier run is deleted (retention is left to the storage's own policy).

Each layer is written, read back and pinned into the model, so the next layer
reads from storage and a lost executor recomputes only from the last written
layer. The staging audit only reports; the key gates stop the run before any
feature table is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.config import Settings
from claimscope.operators import curate as cur
from claimscope.operators import quality as qa
from claimscope.operators import rules as rl
from claimscope.operators.fact import FACT_COLUMNS
from claimscope.plans.model import ClaimsModel, feeds_tag
from claimscope.session import at_once, store_root
from claimscope.sources.catalog import Catalog, new_version
from claimscope.sources.feeds import load_feeds
from claimscope.sources.tables import materialize, read_table, stage_csv_feeds, stage_feeds, table_inventory

# Tables a finished build publishes, in the order they are written.
PUBLISHED = (
    "staging_report",
    "curated_provider_labels",
    "curated_beneficiaries",
    "curated_inpatient",
    "curated_outpatient",
    "claim_fact",
    "provider_monthly",
    "ip_drg_caps",
    "ip_drg_peers",
    "provider_drg_stats",
    "op_prefix_caps",
    "op_prefix_peers",
    "provider_op_prefix_stats",
    "peer_iqr",
    "provider_peer_norm",
    "claim_scored",
    "claim_flags",
    "provider_flags",
    "provider_rollups",
    "features_claim",
    "features_provider",
)


def new_run(store: str) -> tuple[str, str]:
    """(run id, run folder): ids sort by start time, the random part keeps them unique."""
    run_id = new_version()
    return run_id, f"{store}/runs/{run_id}"


def latest_run(spark: SparkSession, store: str, kind: str = "manifest") -> str | None:
    """Folder of the newest finished run, or None when no run has finished.

    `kind` is the list of runs to look in: `manifest` for whole builds, `staged` for runs that only loaded feeds."""
    try:
        manifest = spark.read.parquet(f"{store}/{kind}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = manifest.agg(F.max("run_id").alias("run_id")).first()
    return None if row is None or row["run_id"] is None else f"{store}/runs/{row['run_id']}"


def _record(spark: SparkSession, store: str, run_id: str, feeds_root: str, kind: str = "manifest") -> None:
    done = spark.createDataFrame(
        [(run_id, feeds_root, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, feeds_root string, finished_at timestamp",
    )
    done.coalesce(1).write.mode("append").parquet(f"{store}/{kind}")


def _write(m: ClaimsModel, run: str, name: str, df: DataFrame, attr: str | None = None,
           partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    materialize(df, run, name, partition_by, sort_by)
    back = read_table(m.spark, run, name)
    if attr:
        m.pin(attr, back)
    return back


def _built(m: ClaimsModel, *layers: str) -> None:
    """Have the model write these layers now, side by side: what two of them need is there already."""
    at_once(*[partial(getattr, m, name) for name in layers])


def build_feature_store(
    spark: SparkSession, feeds_root: str, store: str | None = None, settings: Settings = Settings()
) -> str:
    """Run the whole build; return the finished run folder.

    Raises `LoadStopped` (writing no feature table) when a curated table has a
    NULL or repeated key, or the claim fact repeats a claim id.
    """
    store = store or store_root(spark, feeds_root)
    run_id, run = new_run(store)
    reflects = feeds_tag(spark, feeds_root, settings)

    staged_root = f"{run}/staging"
    stage_feeds(spark, feeds_root, staged_root).collect()
    m = ClaimsModel(spark, staged_root, settings, gates=True, layers=run)
    _write(m, run, "staging_report", qa.staging_report(load_feeds(spark, staged_root)))
    # The key gates run when the curated tables are first read: all four stop the load before anything is derived.
    _built(m, "labels", "benes", "ip", "op")
    cur.require_unique_key(m.fact, "claimid", "claim_fact")
    _built(m, "monthly")

    peers = m.peers
    peers.ip_stats = _write(m, run, "provider_drg_stats", peers.ip_stats)
    peers.op_stats = _write(m, run, "provider_op_prefix_stats", peers.op_stats)
    _built(m, "fences")
    _write(m, run, "provider_peer_norm", m.peer_norm, "peer_norm")

    _built(m, "claim_flags")
    _write(m, run, "provider_flags", m.provider_flags, "provider_flags")
    _write(m, run, "provider_rollups", m.rollups, "rollups", sort_by=("provider", "day"))

    _built(m, "features_claim", "features_provider")
    _record(spark, store, run_id, feeds_root)
    # From now on, other jobs read these layers instead of making their own.
    Catalog(spark, store).record(reflects, {name: (f"{run}/{name}", df) for name, df in m.kept.items()})
    return run


def feature_store_build(spark: SparkSession, feeds_root: str) -> DataFrame:
    """Build the store of `feeds_root` and return its published provider feature table."""
    run = build_feature_store(spark, feeds_root)
    return read_table(spark, run, "features_provider")


def stage_only(spark: SparkSession, feeds_root: str) -> DataFrame:
    """Stage the raw feeds in place of the last ones staged; one report row per feed.

    Readers find them in `staging` under `latest_run(spark, store, "staged")`."""
    store = store_root(spark, feeds_root)
    run_id, run = new_run(store)
    report = stage_feeds(spark, feeds_root, f"{run}/staging")
    _record(spark, store, run_id, feeds_root, "staged")
    return report


def stage_csv_only(spark: SparkSession, files: dict[str, str], store: str) -> DataFrame:
    """Stage feeds delivered as CSV (`files`: feed -> path) in place of the last ones staged, and profile every field."""
    run_id, run = new_run(store)
    report = stage_csv_feeds(spark, files, f"{run}/staging")
    _record(spark, store, run_id, ", ".join(files.values()), "staged")
    return report


def published_inventory(spark: SparkSession, feeds_root: str, names: Sequence[str] = PUBLISHED) -> DataFrame:
    """Existence, rows and bytes of the published tables of the newest finished build.

    Builds the store first when no build of `feeds_root` has finished yet.
    """
    store = store_root(spark, feeds_root)
    run = latest_run(spark, store) or build_feature_store(spark, feeds_root, store)
    return table_inventory(spark, run, names)
