"""The claims model of one feed folder: every derived frame, built lazily and once.

`ClaimsModel` binds the operators to the feed schemas. Each property is computed
on first use and reused by later properties, so one job builds the fact, the
peer tables and the scored claims once. Curated tables pass their key gates
before anything reads them. Frames that several later frames read are layers: they are written once as
Parquet and read back (`keep`), by later jobs too while the feeds stay the same (`stored_model`).
Published tables are written by `claimscope.plans.build`, which pins each
written layer (`pin`) so later layers read it from storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import claimscope
from claimscope.config import Settings
from claimscope.session import at_once, ensure_checkpoint_dir, run_folder, store_root
from claimscope.operators import curate as cur
from claimscope.operators import fact as fct
from claimscope.operators import feature_tables as ft
from claimscope.operators import features as fe
from claimscope.operators import peers as pr
from claimscope.operators import rollups as ru
from claimscope.operators import rules as rl
from claimscope.sources.catalog import Catalog, files_tag
from claimscope.sources.feeds import BENEFICIARIES, FEEDS, INPATIENT, LABELS, OUTPATIENT, ROSTER, feed_path, read_feed
from claimscope.sources.tables import materialize, read_table


class ClaimsModel:
    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = Settings(), gates: bool = True,
        layers: str | None = None, catalog: Catalog | None = None, reflects: str = "", renew: Sequence[str] = (),
    ):
        """`layers` is the folder that layers are written to. With a `catalog`, layers are stored there instead, and those
        that reflect the same input (`reflects`) are read, not made, unless they are to be made anew (`renew`)."""
        self.spark = spark
        self.root = root
        self.s = settings
        self.gates = gates
        self._layers = layers
        self.catalog = catalog
        self.reflects = reflects
        self._renew = renew
        self.kept: dict[str, DataFrame] = {}

    def keep(self, name: str, make: Callable[[], DataFrame], partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
        """Write layer `name` once as Parquet and return it read back; only read it if the catalog has it.

        Later frames scan only the columns and row groups they need, their plans stay shallow, and a lost
        executor costs no more than the layer in hand. Without a catalog, layers go into the folder `layers`, or
        else into a new one under the session's shared checkpoint folder.
        """
        if self.catalog and self.catalog.reflects(name) == self.reflects and name not in self._renew:
            return self.catalog.read(name)
        df = make()
        if self.catalog:
            return self.catalog.replace(name, self.reflects, df, partition_by, sort_by)
        layers = self._layers = self._layers or run_folder(ensure_checkpoint_dir(self.spark))
        materialize(df, layers, name, partition_by, sort_by)
        self.kept[name] = df
        return read_table(self.spark, layers, name, df.columns)

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Use `df` as the frame `name` from now on, e.g. a table just written and read back.

        Later properties build on the pinned frame, so a build that writes each
        layer and pins its copy reads every layer from storage, not from lineage.
        """
        self.__dict__[name] = df
        return df

    def prepare(self, *names: str) -> None:
        """Have these frames, which need the fact but not each other, made side by side."""
        self.fact
        at_once(*[partial(getattr, self, name) for name in names if name not in self.__dict__])

    # raw feeds -------------------------------------------------------------
    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.root, feed)

    @cached_property
    def raw_labels(self) -> DataFrame:
        return self.raw(LABELS)

    @cached_property
    def raw_benes(self) -> DataFrame:
        return self.raw(BENEFICIARIES)

    @cached_property
    def raw_ip(self) -> DataFrame:
        return self.raw(INPATIENT)

    @cached_property
    def raw_op(self) -> DataFrame:
        return self.raw(OUTPATIENT)

    @cached_property
    def roster(self) -> DataFrame:
        return self.raw(ROSTER)

    # curated (typed, deduplicated, before the gates) ------------------------
    @cached_property
    def typed_labels(self) -> DataFrame:
        return self.keep("curated_provider_labels", lambda: cur.curate_provider_labels(self.raw_labels))

    @cached_property
    def typed_benes(self) -> DataFrame:
        return self.keep("curated_beneficiaries", lambda: cur.curate_beneficiaries(self.raw_benes, self.s))

    @cached_property
    def typed_ip(self) -> DataFrame:
        return self.keep("curated_inpatient", lambda: cur.curate_inpatient(self.raw_ip, self.s))

    @cached_property
    def typed_op(self) -> DataFrame:
        return self.keep("curated_outpatient", lambda: cur.curate_outpatient(self.raw_op, self.s))

    def _gate(self, df: DataFrame, key: str, table: str) -> DataFrame:
        return cur.require_unique_key(df, key, table) if self.gates else df

    @cached_property
    def labels(self) -> DataFrame:
        return self._gate(self.typed_labels, "provider", "provider_labels")

    @cached_property
    def benes(self) -> DataFrame:
        return self._gate(self.typed_benes, "beneid", "beneficiary")

    @cached_property
    def ip(self) -> DataFrame:
        return self._gate(self.typed_ip, "claimid", "claims_inpatient")

    @cached_property
    def op(self) -> DataFrame:
        return self._gate(self.typed_op, "claimid", "claims_outpatient")

    # fact and joins --------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        def by_month() -> DataFrame:
            at_once(lambda: self.ip, lambda: self.op)
            if self.gates:
                fct.require_disjoint_feeds(self.ip, self.op)
            return with_claim_month(fct.claim_fact(self.ip, self.op))

        # By claim month, so that month filters prune whole folders, and by provider and date within each file.
        return self.keep("claim_fact", by_month, ("claim_month",), ("provider", "claim_start")).select(*fct.FACT_COLUMNS)

    @cached_property
    def claim_with_dims(self) -> DataFrame:
        return fct.claim_with_dims(self.fact, self.labels, self.benes)

    # peers -------------------------------------------------------------------
    @cached_property
    def peers(self) -> pr.PeerTables:
        return pr.PeerTables(self.fact, self.s, keep=self.keep)

    @cached_property
    def peer_tables(self) -> list[DataFrame]:
        """The inpatient and the outpatient peer table, made side by side."""
        peers = self.peers
        return at_once(lambda: peers.ip_peers, lambda: peers.op_peers)

    @cached_property
    def fences(self) -> DataFrame:
        return self.keep("peer_iqr", lambda: rl.peer_iqr(self.fact))

    @cached_property
    def peer_norm(self) -> DataFrame:
        return pr.provider_peer_norm(self.peers.ip_stats, self.peers.op_stats)

    # claims ------------------------------------------------------------------
    @cached_property
    def featured(self) -> DataFrame:
        """The fact with claim features and duplicate signals; needs no peer tables."""
        return fe.featured_claims(self.fact, self.s, self.keep)

    @cached_property
    def scored(self) -> DataFrame:
        def make() -> DataFrame:
            self.prepare("featured", "fences", "peer_tables")
            return rl.score_claims(self.featured, self.peers, self.fences, self.s)

        return self.keep("claim_scored", make)

    @cached_property
    def provider_flags(self) -> DataFrame:
        return rl.provider_flags(rl.claim_flags(self.scored, keep=("provider",)))

    @cached_property
    def features_claim(self) -> DataFrame:
        return self.keep("features_claim", lambda: ft.features_claim(self.scored, self.labels, self.s))

    @cached_property
    def claim_flags(self) -> DataFrame:
        return self.keep("claim_flags", lambda: rl.claim_flags(self.scored))

    # rollups -----------------------------------------------------------------
    @cached_property
    def items(self) -> DataFrame:
        return ru.provider_items(self.fact)

    @cached_property
    def monthly(self) -> DataFrame:
        return self.keep("provider_monthly", lambda: ru.provider_monthly(self.fact), ("month_start",), ("provider",))

    @cached_property
    def daily(self) -> DataFrame:
        return ru.provider_daily(self.fact, self.items)

    @cached_property
    def rollups(self) -> DataFrame:
        return ru.fact_rollups(self.fact, self.s)

    @cached_property
    def rollups_latest(self) -> DataFrame:
        def make() -> DataFrame:
            # A build has already written the rollups of all days. Otherwise, only items that the last days can count are followed.
            written = "rollups" in self.__dict__
            return ru.provider_rollups_latest(self.rollups if written else ru.fact_rollups(ru.in_last_windows(self.fact, self.s), self.s))

        return self.keep("provider_rollups_latest", make)

    # provider table ------------------------------------------------------------
    @cached_property
    def features_provider(self) -> DataFrame:
        def make() -> DataFrame:
            self.prepare("scored", "rollups_latest")
            return ft.features_provider(self.provider_flags, self.rollups_latest, self.peer_norm, self.labels, self.s)

        return self.keep("features_provider", make)

    @cached_property
    def providers_with_ratio(self) -> DataFrame:
        return ft.with_claim_average(self.features_provider)


def with_claim_month(fact: DataFrame) -> DataFrame:
    """The fact with the column that it is partitioned by."""
    return fact.withColumn("claim_month", F.trunc("claim_start", "month"))


def feeds_tag(spark: SparkSession, root: str, settings: Settings = Settings()) -> str:
    """What layers made now from the feeds in `root` reflect: the feeds' files, the settings and the library's version."""
    return f"{claimscope.__version__} {files_tag(spark, [feed_path(root, f) for f in FEEDS])} {settings}"


def stored_model(spark: SparkSession, root: str, settings: Settings = Settings(), gates: bool = False, renew: Sequence[str] = ()) -> ClaimsModel:
    """The model of a feed folder over the layers in its feature store; layers that are missing or older than the feeds are made."""
    return ClaimsModel(spark, root, settings, gates, catalog=Catalog(spark, store_root(spark, root)), reflects=feeds_tag(spark, root, settings), renew=renew)
