"""Loading, checking and profiling the source tables."""

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.operators.cleaning import clean_text_columns
from claimcohorts.operators.sizes import repartition_for_parallelism
from claimcohorts.plans.claim_store import ClaimStoreJob, summarize_persons
from claimcohorts.plans.persons import collapse_dob
from claimcohorts.sources.schemas import SCHEMAS
from claimcohorts.sources.scratch import tidy
from claimcohorts.sources.tables import CODED_CLAIMS, STUDY_TABLES, open_sources


@tidy
def store_claims_by_person(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write claim lines and diagnoses bucketed by person, and return a per-person summary of the written tables."""
    job = ClaimStoreJob.run_from(spark, source_dir, output_dir=output_dir)
    return summarize_persons(job.lines, job.diagnoses)


def clean_text(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Select the columns in a table's declared schema and apply the same text cleaning as the code-list load."""
    return clean_text_columns(
        repartition_for_parallelism(
            open_sources(spark, source_dir)[table].select(*SCHEMAS[table])
        )
    )


def person_dob(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse the date-of-birth table to one row per person."""
    return collapse_dob(open_sources(spark, source_dir)["dob"])
