"""Queries for the infant job's steps and downstream tables."""

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.plans.infants import InfantJob, build_birth_spine
from claimcohorts.reports import cohort_quality, infants
from claimcohorts.sources.scratch import tidy
from claimcohorts.sources.tables import CODED_CLAIMS, open_sources


def _job(
    spark: SparkSession, source_dir: str, config: StudyConfig, *tables: str
) -> InfantJob:
    return InfantJob(open_sources(spark, source_dir, "dob", *tables), config)


def _coverage_records(
    spark: SparkSession, source_dir: str, config: StudyConfig
) -> DataFrame:
    return _job(spark, source_dir, config, "agg_yrmon_plan").coverage_records


def _any_claim_records(
    spark: SparkSession, source_dir: str, config: StudyConfig
) -> DataFrame:
    return _job(
        spark, source_dir, config, "agg_yrmon_plan", "medical_adj"
    ).any_claim_records


def infant_spine(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the cohort denominator: all persons with a single date of birth that falls in the study period."""
    return build_birth_spine(open_sources(spark, source_dir)["dob"], config)


@tidy
def coverage_segments(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Collapse infants' monthly enrollment into continuous coverage segments per plan."""
    return _job(spark, source_dir, config, "agg_yrmon_plan").segments


@tidy
def coverage_distances(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all candidate segments for `infant_coverage_pick`, with their payer and distance from birth."""
    return _job(spark, source_dir, config, "agg_yrmon_plan").distances


@tidy
def infant_coverage_pick(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Select each infant's coverage segment closest to birth, which determines payer and days to enrollment."""
    return _job(spark, source_dir, config, "agg_yrmon_plan").picks


@tidy
def newborn_code_hits(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return infants' diagnosis and procedure lines that match a newborn code, with timing relative to birth."""
    return _job(spark, source_dir, config, *CODED_CLAIMS).newborn_hits


@tidy
def newborn_claim_timing(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the days from birth to each infant's first newborn-code claim, overall and by code type."""
    return _job(spark, source_dir, config, *CODED_CLAIMS).newborn_timing


@tidy
def any_claim_timing(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the days from birth to each infant's first claim of any type, along with early claim counts."""
    return _job(spark, source_dir, config, "medical_adj").any_claim_timing


@tidy
def infant_records(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full infant job, write its tables, and return one record per infant."""
    return InfantJob.run_from(spark, source_dir, config, output_dir).records


@tidy
def pre_birth_claims(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the newborn-code hits dated before the infant's date of birth."""
    return cohort_quality.hits_before_birth(
        newborn_code_hits(spark, source_dir, config)
    )


@tidy
def infant_cohort_summary(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of each birth cohort with timely enrollment, and the share of those with an early claim."""
    return infants.cohort_summary(
        InfantJob.open(spark, source_dir, config).records, config
    )


@tidy
def infant_waterfall(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count infants remaining after each inclusion criterion: any enrollment, timely enrollment and a newborn code."""
    return infants.waterfall(
        InfantJob.open(spark, source_dir, config).newborn_records, config
    )


@tidy
def infant_claim_windows(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count enrolled infants with a newborn-code claim or any claim within each window, by year and payer."""
    return infants.claim_windows(
        InfantJob.open(spark, source_dir, config).records, config
    )


@tidy
def infant_counts_display(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Format the headline infant counts for display."""
    return infants.counts_for_display(infant_claim_windows(spark, source_dir, config))


@tidy
def newborn_window_counts(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count infants with a newborn-code claim within each window, among those enrolled within a year."""
    return infants.newborn_window_counts(
        InfantJob.open(spark, source_dir, config).newborn_records
    )


@tidy
def pooled_any_claim(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of enrolled infants with any claim within 30, 60 and 90 days, pooling complete birth years."""
    return infants.pooled_any_claim(
        _any_claim_records(spark, source_dir, config), config
    )


@tidy
def claim_evidence_overlap(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count enrolled infants by whether they are identified by a newborn code, any claim, both or neither."""
    return infants.evidence_overlap(
        InfantJob.open(spark, source_dir, config).records, config
    )


@tidy
def approx_timing_quantiles(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return approximate percentiles of the days to enrollment and to first claims, by payer."""
    return infants.timing_quantiles(
        InfantJob.open(spark, source_dir, config).records, config
    )
