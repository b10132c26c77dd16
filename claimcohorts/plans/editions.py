"""Compare cohort membership between the current and a draft version of the code lists."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.operators.codes import DELIVERY_LIST, NEWBORN_LIST
from claimcohorts.operators.sizes import broadcast_if_small
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.reports.headline import compare_members, headline_members
from claimcohorts.session import run_concurrently
from claimcohorts.sources.scratch import materialize
from claimcohorts.sources.tables import Sources

CODE_COLUMNS = {"med_dx": "dx", "medical_adj": "proc_cd"}


def compute_change_impact(
    sources: Sources, draft_codelists: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the members kept, gained and lost per cohort and year if ``draft_codelists`` replaced the code lists.

    No output is persisted. The large tables are scanned no more often than for a single version, because
    both versions share the candidate claim rows, their claim spans and the infant coverage.
    """
    versions = (sources["codelists"], draft_codelists)
    all_entries = (
        versions[0].select("tab", "code").union(draft_codelists.select("tab", "code"))
    )
    codes = all_entries.where(col("tab").isin(DELIVERY_LIST, NEWBORN_LIST)).selectExpr(
        "trim(code) AS listed_code"
    )

    def materialize_matching_rows(table_name: str) -> DataFrame:
        is_listed = trim(CODE_COLUMNS[table_name]) == col("listed_code")
        return materialize(
            sources[table_name].join(broadcast_if_small(codes), is_listed, "left_semi"),
            table_name,
        )

    scans = [
        lambda: materialize(InfantJob(sources, config).coverage_records, "coverage")
    ]
    scans += [
        partial(materialize_matching_rows, table_name) for table_name in CODE_COLUMNS
    ]
    coverage, *matched_dfs = run_concurrently(sources.spark, scans)
    filtered_tables = dict(zip(CODE_COLUMNS, matched_dfs, strict=True))
    old_job, new_job = (
        DeliveryJob(sources.replacing(codelists=version, **filtered_tables), config)
        for version in versions
    )
    combined_job = DeliveryJob(sources, config)
    combined_job.code_hits = old_job.code_hits.union(new_job.code_hits)
    old_job.claim_spans = new_job.claim_spans = materialize(
        combined_job.claim_spans, "spans"
    )

    def build_members(delivery_job: DeliveryJob) -> DataFrame:
        infant_job = InfantJob(delivery_job.sources, config)
        infant_job.coverage_records = coverage
        return headline_members(
            delivery_job.counted_episodes, infant_job.newborn_records, config
        )

    return compare_members(
        *run_concurrently(
            sources.spark,
            [partial(build_members, old_job), partial(build_members, new_job)],
        )
    )
