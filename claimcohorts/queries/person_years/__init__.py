"""Queries for the staged and simple methods and their comparison with published birth counts."""

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.staged import StagedDeliveryJob, StagedJob, StagedNewbornJob
from claimcohorts.reports import cohort_quality, comparisons
from claimcohorts.sources.scratch import materialize, tidy
from claimcohorts.sources.tables import CODED_CLAIMS, Sources, open_sources

_HIT = ("pers_id", "year", "dos", "clm_id", "code", "code_type")
_HIT_DOB = ("dob_derv", "mult_dob", "n_dobs", "has_dob", "has_mult_dob")


def _claims_and_dob(spark: SparkSession, source_dir: str) -> Sources:
    return open_sources(spark, source_dir, *CODED_CLAIMS, "dob")


def _person_year_columns(criterion: str, offset_column: str) -> list[str]:
    """Return the person-year select expressions, replacing the ``_ok`` suffix with the cohort's ``criterion``."""
    return [
        *(
            "dob_derv",
            "has_dob",
            "has_mult_dob",
            f"any_claim_ok AS any_claim_{criterion}",
        ),
        *(f"min_{offset_column}", f"max_{offset_column}"),
        *(
            "n_claims",
            f"n_claims_ok AS n_claims_{criterion}",
            "n_code_hits",
            f"n_code_hits_ok AS n_code_hits_{criterion}",
        ),
        *("first_dos", "last_dos"),
    ]


@tidy
def staged_delivery_hits(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all delivery code hits with date-of-birth and age-at-service flags."""
    hits = StagedDeliveryJob(_claims_and_dob(spark, source_dir), config).hits
    return hits.selectExpr(
        *_HIT, "baby_count", *_HIT_DOB, "age_at_dos", "qualifies AS age_ok"
    )


@tidy
def staged_newborn_hits(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all newborn code hits with date-of-birth and birth-window flags."""
    hits = StagedNewbornJob(_claims_and_dob(spark, source_dir), config).hits
    return hits.selectExpr(
        *_HIT, "payor_code", *_HIT_DOB, "days_from_dob", "qualifies AS in_dob_window"
    )


@tidy
def staged_delivery_person_years(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate delivery evidence by person and year, both overall and at childbearing age."""
    person_years = StagedDeliveryJob(
        _claims_and_dob(spark, source_dir), config
    ).person_years
    baby_count_columns = ("baby_count", "baby_count_ok AS baby_count_age_ok")
    return person_years.selectExpr(
        "year",
        "pers_id",
        *baby_count_columns,
        *_person_year_columns("age_ok", "age_at_dos"),
    )


@tidy
def staged_newborn_person_years(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate newborn evidence by person and year, both overall and within the birth window."""
    person_years = StagedNewbornJob(
        _claims_and_dob(spark, source_dir), config
    ).person_years
    return person_years.selectExpr(
        "year", "pers_id", *_person_year_columns("in_window", "days_from_dob")
    )


@tidy
def delivery_stage_counts(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the staged delivery job, write its tables, and return the counts remaining after each filter."""
    return StagedDeliveryJob.run_from(spark, source_dir, config, output_dir).counts


@tidy
def newborn_stage_counts(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the staged newborn job, write its tables, and return the counts remaining after each filter."""
    return StagedNewbornJob.run_from(spark, source_dir, config, output_dir).counts


@tidy
def stage_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the persons, babies and claims dropped by each date-of-birth filter."""
    return comparisons.stage_effects(
        StagedJob.open(spark, source_dir, config).stage_counts
    )


@tidy
def claim_counts_by_stage(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the number of claims, code hits and claims per person at each stage."""
    return comparisons.claims_by_stage(stage_effects(spark, source_dir, config))


@tidy
def enrollment_qc(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of persons without enrollment at each stage."""
    return comparisons.unenrolled_by_stage(
        StagedJob.open(spark, source_dir, config).stage_counts
    )


@tidy
def dob_qc(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down the unfiltered populations by date-of-birth status: missing, multiple or single."""
    return comparisons.dob_status_shares(
        StagedJob.open(spark, source_dir, config).dob_split
    )


@tidy
def hit_profile(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count code hits and distinct persons by code type and date-of-birth flags."""
    return cohort_quality.hits_by_flags(
        StagedJob(_claims_and_dob(spark, source_dir), config).hits
    )


@tidy
def code_specificity(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of hits at a plausible age for each billed code in the delivery and newborn code lists."""
    return cohort_quality.qualifying_share_by_code(
        StagedJob(_claims_and_dob(spark, source_dir), config).hits
    )


@tidy
def frequency_profile(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return value frequencies for checking that the cohort rules behave as intended."""
    infant_job = InfantJob.open(spark, source_dir, config)
    return cohort_quality.value_frequencies(
        infant_job, materialize(StagedJob(infant_job.sources, config).hits, "hits")
    )
