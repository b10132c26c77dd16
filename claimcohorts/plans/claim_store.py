"""Copies of the large tables, bucketed by person for per-person processing."""

from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from claimcohorts.config import DEFAULT_CONFIG
from claimcohorts.operators.sizes import estimated_bytes
from claimcohorts.plans.job import Job, table
from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.person_tables import PERSON, BucketedScans
from claimcohorts.sources.scratch import create_working_folder
from claimcohorts.sources.tables import PERSON_COPIES, Sources

# The salt column for each table, used to spread a placeholder person id's rows across write tasks.
WRITE_SALT_COLUMNS = {
    "medical_adj": "clm_id",
    "med_dx": "clm_id",
    "agg_yrmon_plan": "yrmon",
    "agg_yr_plan": "yr",
    "dob": "dob_derv",
}


def store_bucketed_by_person(
    sources: Sources, output_dir: str | None = None, run_id: str | None = None
) -> Sources:
    """Return the sources bucketed by person, so that selecting a cohort of any size shuffles no rows outside it.

    Bucketing shuffles each table once, so it pays off from the second use. Existing copies in ``output_dir``
    are reused if their source table is unchanged or, when that cannot be determined, if ``run_id`` matches.
    If ``output_dir`` is the source directory, later jobs on it discover the copies automatically. Without
    ``output_dir``, the copies are scratch tables, and already bucketed sources are returned unchanged.
    """
    if output_dir is None and all(map(sources.layout, WRITE_SALT_COLUMNS)):
        return sources
    output_dir = output_dir or create_working_folder(sources.spark, "persons")
    return (
        PersonStoreJob(sources, output_dir=output_dir, run_id=run_id)
        .run()
        .stored_sources()
    )


def summarize_persons(lines: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return row counts, distinct claim count and service date range per person. Null ids form a single group."""
    combined = lines.selectExpr(
        "pers_id", "clm_id", "dos_from", "true AS is_line"
    ).union(diagnoses.selectExpr("pers_id", "clm_id", "date(NULL)", "false"))
    return combined.groupBy("pers_id").agg(
        expr("count_if(is_line) AS n_lines"),
        expr("count_if(NOT is_line) AS n_dx"),
        expr("count(DISTINCT clm_id) AS n_claims"),
        expr("min(dos_from) AS first_dos"),
        expr("max(dos_from) AS last_dos"),
    )


class ClaimStoreJob(Job):
    """Writes claim lines and diagnoses unchanged, with matching bucketing, and validates their row counts."""

    name = "claims_by_person"
    reads = ("medical_adj", "med_dx")
    stores = {"lines": "medical_adj", "diagnoses": "med_dx"}
    unaffected_by = frozenset(DEFAULT_CONFIG.as_text())

    def layout(self, attribute: str) -> Buckets:
        return Buckets.for_size(
            PERSON,
            estimated_bytes(self.sources["medical_adj"]),
            WRITE_SALT_COLUMNS[self.stores[attribute]],
        )

    @table
    def lines(self) -> DataFrame:
        return self.sources["medical_adj"]

    @table
    def diagnoses(self) -> DataFrame:
        return self.sources["med_dx"]

    def stored_sources(self) -> Sources:
        """Return sources that read this job's tables from the bucketed copies, for use by downstream jobs."""
        stored = {
            name: self.stored(attribute) for attribute, name in self.stores.items()
        }
        return replace(
            self.sources.replacing(**self.tables()),
            signature=self.sources.signature,
            layout=lambda name: (
                BucketedScans.of(stored[name])
                if name in stored
                else self.sources.layout(name)
            ),
        )

    def run(self) -> Self:
        pending_tables = [
            name
            for attribute, name in self.stores.items()
            if not self.is_finished(attribute)
        ]
        outputs = super().run().tables()
        for name in pending_tables:
            if (n_stored := outputs[name].count()) != (
                n_source := self.sources[name].count()
            ):
                raise RuntimeError(
                    f"stored {n_stored} rows of {name} instead of {n_source}"
                )
        return self


class PersonStoreJob(ClaimStoreJob):
    """Also writes enrollment and dates of birth. Each table's bucket count is based on its own size."""

    name = PERSON_COPIES
    reads = tuple(WRITE_SALT_COLUMNS)
    stores = {
        **ClaimStoreJob.stores,
        "months": "agg_yrmon_plan",
        "years": "agg_yr_plan",
        "births": "dob",
    }

    def layout(self, attribute: str) -> Buckets:
        name = self.stores[attribute]
        n_cores = self.sources.spark.sparkContext.defaultParallelism
        return Buckets.for_size(
            PERSON,
            estimated_bytes(self.sources[name]),
            WRITE_SALT_COLUMNS[name],
            n_cores,
        )

    def tag(self, attribute: str) -> str | None:
        if self.sources.signature is None:
            return super().tag(attribute)
        return " ".join(
            [
                self.sources.signature(self.stores[attribute]),
                *self.sources.id_types.values(),
            ]
        )

    @table
    def months(self) -> DataFrame:
        return self.sources["agg_yrmon_plan"]

    @table
    def years(self) -> DataFrame:
        return self.sources["agg_yr_plan"]

    @table
    def births(self) -> DataFrame:
        return self.sources["dob"]
