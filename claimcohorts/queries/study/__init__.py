"""Queries that span multiple jobs: the main comparison, the published bundles and the full study."""

from collections.abc import Mapping, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.models import linkage
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.editions import compute_change_impact
from claimcohorts.plans.extract import WINDOWS, ClaimsExtract, DayWindow
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.job import Run
from claimcohorts.plans.listed_claims import CodeListClaims
from claimcohorts.plans.refresh import RefreshedStudy, SharedCoverage
from claimcohorts.plans.study import export_results, run_study, summarize_tables
from claimcohorts.plans.warehouse import qualify_table_names, run_in_warehouse
from claimcohorts.reports import comparisons, deliveries, infants
from claimcohorts.session import run_concurrently
from claimcohorts.sources.catalog import Catalog
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.scratch import materialize, tidy, create_working_folder
from claimcohorts.sources.tables import Sources, open_sources

# Claim load date cutoff for each refresh. The last refresh has no cutoff and includes all claims.
LOAD_LIMITS = (date(2025, 1, 1), date(2025, 7, 1), None)

SLOWEST_TO_FIRST_CLAIM = """
    SELECT pers_id, dob, ins, days_to_enroll, days_to_first_any_claim, IDENTIFIER(:flag) AS has_claim
    FROM infant_records
    WHERE days_to_enroll <= :enrollment_days AND birth_year BETWEEN :first_year AND :last_year
    ORDER BY days_to_first_any_claim DESC NULLS FIRST, dob, pers_id
"""


@tidy
def study_run(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run or resume the full study, writing any missing tables, and return the size of each result table."""
    return summarize_tables(
        run_study(
            spark,
            source_dir,
            output_dir or create_working_folder(spark, "study"),
            config,
        )
    )


@tidy
def study_refresh(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    load_limits: Sequence[date | None] = LOAD_LIMITS,
) -> DataFrame:
    """Refresh the stored cohorts once per load date cutoff and return the revision history of the headline counts.

    All refreshes share one temporary copy of the sources bucketed by person, the infant coverage, and a
    single scan of the claims for code-list matches.
    """
    sources = store_bucketed_by_person(Sources.from_folder(spark, source_dir))
    study = RefreshedStudy(
        spark, output_dir or create_working_folder(spark, "refresh"), config
    )
    coverage = SharedCoverage(sources, config)
    code_list_claims = CodeListClaims(sources, config)
    for refresh_no, load_limit in enumerate(load_limits, start=1):
        if refresh_no >= study.latest_refresh():
            study.refresh(sources, refresh_no, load_limit, coverage, code_list_claims)
    return study.history.read()


@tidy
def export_user_query(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the infant records, then use SQL to export enrolled infants in descending order of days to first claim."""
    output_dir = output_dir or create_working_folder(spark, "export")
    InfantJob.run_from(spark, source_dir, config, output_dir)
    limits = {
        name: getattr(config, name)
        for name in ("enrollment_days", "first_year", "last_year")
    }
    parameters = {"flag": f"nb_claim_{config.newborn_claim_days}d", **limits}
    return export_results(
        spark,
        output_dir,
        SLOWEST_TO_FIRST_CLAIM,
        parameters,
        f"{output_dir}/slowest_infants",
    )


@tidy
def cohort_claims_extract(
    spark: SparkSession,
    source_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
    windows: Mapping[str, DayWindow] = WINDOWS,
) -> DataFrame:
    """Write all claim lines and diagnoses around each delivery and birth, and return a summary per cohort member."""
    extract = ClaimsExtract(
        spark, output_dir or create_working_folder(spark, "extract")
    )
    extract.cut(Run(Sources.from_folder(spark, source_dir), config), windows)
    return extract.summary()


@tidy
def mother_infant_linkage(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all infants and delivered babies, linked where unambiguous, with the match rule or non-match reason."""
    sources = open_sources(spark, source_dir, *InfantJob.reads, "agg_yr_plan")
    return linkage.link_cohorts(
        InfantJob(sources, config), DeliveryJob(sources, config)
    )


@tidy
def birth_count_reconciliation(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down the difference between the counts of identified infants and delivered babies for each year."""
    return linkage.reconcile_birth_counts(
        mother_infant_linkage(spark, source_dir, config)
    )
