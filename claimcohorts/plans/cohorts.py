"""Delivery and newborn cohort definitions for the person-year methods, and the code hits both use as input.

Each row has a ``cohort`` label, so a report on both cohorts scans the claim tables only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from claimcohorts.operators.codes import (
    CPT,
    DELIVERY_LIST,
    ICD_10_CM,
    ICD_10_PCS,
    NEWBORN_LIST,
    match_claims,
)
from claimcohorts.plans.job import Job, reused_table
from claimcohorts.sources.tables import CODED_CLAIMS, Sources


@dataclass(frozen=True)
class Cohort:
    """A cohort defined by the diagnosis codes and selected procedure code types of one code list."""

    label: str
    tab: str
    procedure_types: tuple[str, ...]

    def entry(self) -> Column:
        """Return a struct of the cohort label and hit code type for entries this cohort uses, otherwise null."""
        code_type = col("code_type")
        is_cohort_code = (col("tab") == self.tab) & code_type.isin(
            ICD_10_CM, *self.procedure_types
        )
        hit_code_type = when(code_type == ICD_10_CM, code_type).otherwise(
            "/".join(self.procedure_types)
        )
        return when(
            is_cohort_code,
            struct(lit(self.label).alias("cohort"), hit_code_type.alias("code_type")),
        )


DELIVERIES = Cohort("Deliveries", DELIVERY_LIST, (CPT, ICD_10_PCS))
NEWBORNS = Cohort("Newborns", NEWBORN_LIST, (CPT,))

# Baby count for a group of hits: 1 unless a diagnosis indicates more. Null for the newborn cohort.
HIT_BABY_COUNT_SQL = f"if(cohort = '{DELIVERIES.label}', max(coalesce(baby_count, 1)), NULL) AS baby_count"


def cohort_entries(codelists: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return the cohorts' code list entries. Only delivery diagnoses keep their baby counts and duplicates."""
    is_delivery_dx = f"cohort = '{DELIVERIES.label}' AND code_type = '{ICD_10_CM}'"
    return (
        codelists.withColumn("entry", coalesce(*(cohort.entry() for cohort in cohorts)))
        .where("entry IS NOT NULL")
        .select("entry.*", "code", "baby_count")
        .groupBy(
            "cohort",
            "code_type",
            "code",
            expr(f"if({is_delivery_dx}, baby_count, NULL) AS baby_count"),
        )
        .agg(
            expr(
                f"explode(sequence(1, if({is_delivery_dx}, count(*), 1))) AS repeat_no"
            )
        )
        .drop("repeat_no")
    )


def cohort_hits(sources: Sources, cohorts: Sequence[Cohort]) -> DataFrame:
    """Return billed codes that exactly match the cohorts' code lists, with the claim's filing year."""
    entries = cohort_entries(sources["codelists"], cohorts)
    return match_claims(
        sources["med_dx"], sources["medical_adj"], entries, trim=False
    ).selectExpr(
        "cohort",
        "pers_id",
        "yr AS year",
        "dos",
        "clm_id",
        "code",
        "code_type",
        "baby_count",
        "payor_code",
    )


class SharedHits(Job):
    """Materializes both cohorts' hits as a scratch table, so that multiple jobs share one scan of the claims."""

    name = "shared_hits"
    reads = CODED_CLAIMS
    stores = {}

    @reused_table
    def hits(self) -> DataFrame:
        return cohort_hits(self.sources, (DELIVERIES, NEWBORNS))


class CohortJob(Job):
    """A job based on the hits of its ``cohorts``. Reuses ``shared`` hits if provided, otherwise computes them."""

    cohorts: ClassVar[tuple[Cohort, ...]] = (DELIVERIES, NEWBORNS)
    shared: SharedHits | None = None

    def find_hits(self) -> DataFrame:
        if self.shared is None:
            return cohort_hits(self.sources, self.cohorts)
        return self.shared.hits.where(
            col("cohort").isin([cohort.label for cohort in self.cohorts])
        )
