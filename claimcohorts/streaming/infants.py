"""Streaming tables for the infant job."""

from functools import cached_property

from pyspark.sql import DataFrame

from claimcohorts.plans.infants import (
    build_birth_spine,
    covered_months,
    find_early_lines,
    first_line_of_claims,
    join_coverage_runs,
    months_as_runs,
    runs_to_segments,
    compute_any_claim_timing,
)
from claimcohorts.sources.incremental import BatchLog
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.scratch import create_scratch_folder
from claimcohorts.sources.store import Table
from claimcohorts.streaming.live import LivePersonTable, distinct_persons


class _LiveInfantTable(LivePersonTable):
    @cached_property
    def spine(self) -> DataFrame:
        """The birth spine, materialized once and reused across micro-batches, unlike per-batch scratch tables."""
        return Table(self.spark, create_scratch_folder(self.spark, "spine")).write(
            build_birth_spine(self.fixed["dob"], self.config)
        )


class LiveAnyClaimTiming(_LiveInfantTable):
    """First claim and early claim counts per infant. A late-arriving line can move its claim to an earlier date."""

    name = "any_claim_timing"

    @property
    def claims(self) -> BatchLog:
        return self.log("evidence", first_line_of_claims)

    def arrivals(self) -> DataFrame:
        return self.streams["medical_adj"].select("pers_id", "clm_id", "dos_from")

    def remember(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return distinct_persons(
            self.claims.append(
                find_early_lines(PersonTable(batch_df), self.spine, self.config),
                batch_id,
            )
        )

    def rebuild(self, persons: DataFrame) -> DataFrame:
        return compute_any_claim_timing(self.claims.rows_of(persons), self.config)


class LiveCoverageSegments(_LiveInfantTable):
    """Coverage segments per infant. A backdated month can extend a segment or merge two segments.

    The log stores runs of consecutive months rather than individual months. Even a batch that affects every
    infant therefore reads roughly one row per segment and recent batch, regardless of how much history is loaded.
    """

    name = "coverage_segments"

    @property
    def runs(self) -> BatchLog:
        return self.log("evidence", join_coverage_runs)

    def arrivals(self) -> DataFrame:
        return self.streams["agg_yrmon_plan"]

    def remember(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        runs = months_as_runs(
            covered_months(PersonTable(batch_df), self.spine, self.config)
        )
        return distinct_persons(self.runs.append(runs, batch_id))

    def rebuild(self, persons: DataFrame) -> DataFrame:
        return runs_to_segments(join_coverage_runs(self.runs.rows_of(persons)))
