"""The build job: run staging models, the fact, snapshots, tests and marts in dependency order."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from claimflow.models import fact, marts, snapshots, staging
from claimflow.operators.latest import get_latest_load
from claimflow.plans.journal import BUILT, RunJournal, Outcome
from claimflow.quality.checks import verdict
from claimflow.quality.warehouse import FACT_TESTS
from claimflow.warehouse import Sources, Warehouse

# The materialized nodes in build order, each mapped to its upstream dependencies. Nodes in the same
# layer are independent and run concurrently.
LAYERS = (
    {
        "fct_claims": ["staging_claims"],
        "members_snapshot": ["staging_members"],
        "providers_snapshot": ["staging_providers"],
    },
    {"fct_claims_tests": ["fct_claims"], "dim_members": ["members_snapshot"]},
    {
        "dim_providers": ["staging_providers", "fct_claims_tests"],
        "fct_member_claims_daily": ["fct_claims_tests"],
    },
)


def staging_models(sources: Sources) -> dict[str, DataFrame]:
    """Return the staging views that the materialized models depend on, keyed by name."""
    return {
        "staging_claims": staging.stage_claims(staging.current_claims(sources.claims)),
        "staging_members": staging.stage_members(get_latest_load(sources.members)),
        "staging_providers": staging.stage_providers(
            get_latest_load(sources.providers)
        ),
    }


def build_warehouse(
    warehouse: Warehouse,
    sources: Sources,
    journal: RunJournal,
    severity: str = "error",
    full_refresh: bool = False,
) -> dict[str, Outcome]:
    """Build the warehouse models and return the outcome of each node not already finished.

    Staging models are views over the sources and have no row count; all others are materialized.
    Every finished node is registered as a temp view under its name. If the fact table fails a test
    at severity ``error``, downstream marts are skipped and keep their existing rows; at ``warn``
    they are built. ``full_refresh`` rebuilds the fact table instead of merging into it.
    """
    staging_dfs = staging_models(sources)
    for name, df in staging_dfs.items():
        df.createOrReplaceTempView(name)
    journal.run(dict.fromkeys(staging_dfs, partial(Outcome, BUILT)))

    nodes = _BuildNodes(
        warehouse, sources, staging_dfs["staging_providers"], severity, full_refresh
    )
    for layer in LAYERS:
        journal.run({name: getattr(nodes, name) for name in layer}, needs=layer)
        warehouse.publish(*filter(journal.finished, layer))
    return journal.attempted


@dataclass(frozen=True)
class _BuildNodes:
    """The materialized nodes of a build. Each is idempotent and named after its table."""

    warehouse: Warehouse
    sources: Sources
    providers: DataFrame
    severity: str
    full_refresh: bool

    def fct_claims(self) -> Outcome:
        write = fact.refresh_fact if self.full_refresh else fact.merge_new_loads
        write(self.warehouse.table("fct_claims"), self.sources.claims)
        return self._built("fct_claims")

    def members_snapshot(self) -> Outcome:
        loads = staging.stage_members(self.sources.members)
        snapshots.MEMBER_HISTORY.advance(
            self.warehouse.table("members_snapshot"), loads
        )
        return self._built("members_snapshot")

    def providers_snapshot(self) -> Outcome:
        loads = staging.stage_providers(self.sources.providers)
        snapshots.PROVIDER_HISTORY.advance(
            self.warehouse.table("providers_snapshot"), loads
        )
        return self._built("providers_snapshot")

    def fct_claims_tests(self) -> Outcome:
        """Test each fact table version once. Severity affects the outcome, not the saved results."""
        claims, results = map(self.warehouse.table, ("fct_claims", "fct_claims_tests"))
        notes = {"source_version": claims.version().number}
        if results.version().notes != notes:
            results.overwrite(FACT_TESTS.run(claims.read()), notes)
        return Outcome(*verdict(results.read(), self.severity))

    def dim_members(self) -> Outcome:
        df = snapshots.build_member_dimension(
            self.warehouse.table("members_snapshot").read()
        )
        return Outcome(BUILT, self.warehouse.table("dim_members").overwrite(df))

    def dim_providers(self) -> Outcome:
        df = marts.build_provider_dimension(
            self.providers, self.warehouse.read("fct_claims")
        )
        return Outcome(BUILT, self.warehouse.table("dim_providers").overwrite(df))

    def fct_member_claims_daily(self) -> Outcome:
        mart, claims = map(
            self.warehouse.table, ("fct_member_claims_daily", "fct_claims")
        )
        marts.MEMBER_DAY_AGGREGATE.follow(mart, claims)
        return self._built("fct_member_claims_daily")

    def _built(self, name: str) -> Outcome:
        return Outcome(BUILT, self.warehouse.table(name).row_count())
