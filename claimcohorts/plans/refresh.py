"""Rebuild the cohorts at each data refresh and track how late-arriving claims revise the headline counts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.job import reused_table
from claimcohorts.plans.listed_claims import CodeListClaims
from claimcohorts.reports.headline import headline_counts
from claimcohorts.session import run_concurrently
from claimcohorts.sources.scratch import passing_scratch
from claimcohorts.sources.store import Table
from claimcohorts.sources.tables import CLAIM_TABLES, Sources

GROUP = ["cohort", "year", "ins"]


def loaded_before(sources: Sources, load_cutoff: date) -> Sources:
    """Filter the claim tables to rows whose ``load_dt`` is null or before ``load_cutoff``."""
    return sources.where(
        isnull("load_dt") | (col("load_dt") < load_cutoff), *CLAIM_TABLES
    )


class SharedCoverage(InfantJob):
    """Infants and their coverage. Neither depends on claims, so refreshes of the same sources can share them."""

    @reused_table
    def kept_picks(self) -> DataFrame:
        return self.picks


class RefreshedStudy:
    """Stored ``episodes`` and ``infants`` tables, and the ``history`` of their counts.

    After each refresh, superseded versions written by this instance are deleted. Versions written by an
    earlier process are left to the retention policy; see `Table.obsolete_folders`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: StudyConfig = DEFAULT_CONFIG
    ):
        self.config = config
        self.episodes = Table(spark, f"{folder}/delivery_episodes")
        self.infants = Table(spark, f"{folder}/infant_records")
        self.history = Table(spark, f"{folder}/count_history")

    def latest_refresh(self) -> int:
        """Return the number of the last completed refresh, or 0 if there is none."""
        return (
            int(self.history.newest().details["tag"].split()[0])
            if self.history.exists()
            else 0
        )

    def refresh(
        self,
        sources: Sources,
        refresh_no: int,
        load_cutoff: date | None = None,
        coverage: SharedCoverage | None = None,
        code_list_claims: CodeListClaims | None = None,
    ) -> DataFrame:
        """Rebuild from the claims loaded before ``load_cutoff`` (all claims if None) and return the history.

        Refreshes are numbered consecutively from 1. The latest can be rerun, including after an interruption,
        and reuses any tables completed with the same cutoff and parameters. Sources bucketed by person
        keep that layout with any cutoff. ``coverage`` and ``code_list_claims`` can be shared across
        refreshes and must be built from the same sources and parameters.
        """
        latest = self.latest_refresh()
        if refresh_no not in (latest or 1, latest + 1):
            raise ValueError(f"refresh {refresh_no} cannot follow refresh {latest}")
        sources.require(*DeliveryJob.reads, *InfantJob.reads)
        snapshot = loaded_before(sources, load_cutoff) if load_cutoff else sources
        tag = f"{refresh_no} {load_cutoff} {self.config.as_text()}"

        def rebuild_if_stale(table: Table, build: Callable[[], DataFrame]) -> None:
            if not table.is_tagged(tag):
                with passing_scratch():
                    table.write(build(), tag)

        def get_prefiltered_snapshot() -> Sources:
            return (
                loaded_before(code_list_claims.as_sources, load_cutoff)
                if load_cutoff
                else code_list_claims.as_sources
            )

        def build_delivery_episodes() -> DataFrame:
            job = DeliveryJob(snapshot, self.config)
            if code_list_claims:
                job.code_hits = DeliveryJob(
                    get_prefiltered_snapshot(), self.config
                ).code_hits
            return job.episodes

        def build_infant_records() -> DataFrame:
            job = InfantJob(snapshot, self.config)
            if coverage:
                job.spine, job.picks = coverage.spine, coverage.kept_picks
            if code_list_claims:
                prefiltered_job = InfantJob(get_prefiltered_snapshot(), self.config)
                prefiltered_job.spine = job.spine
                job.newborn_matches = prefiltered_job.newborn_matches
            return job.records

        builders = {
            self.episodes: build_delivery_episodes,
            self.infants: build_infant_records,
        }
        run_concurrently(
            sources.spark,
            [
                partial(rebuild_if_stale, table, build)
                for table, build in builders.items()
            ],
        )
        rebuild_if_stale(self.history, partial(self._history_up_to, refresh_no))
        for table in (*builders, self.history):
            table.free_replaced()
        return self.history.read()

    def _history_up_to(self, refresh_no: int) -> DataFrame:
        counts = headline_counts(self.episodes.read(), self.infants.read(), self.config)
        count_exprs = (f"{refresh_no:d} AS refresh_no", *GROUP, "coalesce(n, 0) AS n")
        if refresh_no == 1:
            return counts.selectExpr(*count_exprs, "bigint(NULL) AS revision")
        prior_history = self.history.read().where(col("refresh_no") < refresh_no)
        previous_counts = prior_history.where(
            col("refresh_no") == refresh_no - 1
        ).selectExpr(*GROUP, "n AS n_before")
        revision_expr = "coalesce(n, 0) - coalesce(n_before, 0) AS revision"
        return prior_history.union(
            counts.join(previous_counts, GROUP, "full").selectExpr(
                *count_exprs, revision_expr
            )
        )
