"""Run the full study as a single resumable pipeline."""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.operators.ranking import with_row_number
from claimcohorts.operators.statements import run_query, to_storable
from claimcohorts.plans.benchmark import BenchmarkJob
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.cohorts import CohortJob, SharedHits
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob, find_newborn_matches
from claimcohorts.plans.job import Job, Run, reused_table, table
from claimcohorts.plans.listed_claims import CodeListClaims
from claimcohorts.plans.simple import (
    SimpleDeliveryJob,
    SimpleNewbornJob,
    SubmitterNewbornJob,
)
from claimcohorts.plans.staged import (
    StagedDeliveryJob,
    StagedNewbornJob,
    count_stages,
    get_staged_person_years,
)
from claimcohorts.reports import comparisons, deliveries, infants
from claimcohorts.session import run_concurrently
from claimcohorts.sources.scratch import passing_scratch
from claimcohorts.sources.store import Table
from claimcohorts.sources.tables import (
    CLAIM_TABLES,
    CODED_CLAIMS,
    STUDY_TABLES,
    Sources,
)

log = logging.getLogger(__name__)


class StudyInfantJob(InfantJob):
    """Infant job that matches newborn codes against the prefiltered ``listed`` claims shared with other jobs."""

    listed: Sources

    @reused_table
    def newborn_matches(self) -> DataFrame:
        """Newborn code matches, materialized because the stored hits read them for both diagnoses and procedures."""
        claims = (self.listed[name] for name in CODED_CLAIMS)
        return find_newborn_matches(
            *claims, self.spine, self.sources.heavy_ids(*CLAIM_TABLES)
        )


class ComparisonJob(Job):
    """Build the main benchmark comparisons from the tables written by other jobs in the same run."""

    name = "comparisons"
    reads = ()
    stores = {"vital": "vital_comparison", "overall": "overall_comparison"}
    unaffected_by = frozenset()

    @property
    def same_run(self) -> Run:
        return Run(self.sources, self.config, self.output_dir, self.run_id)

    @table
    def births(self) -> DataFrame:
        return self.same_run.job(BenchmarkJob).births

    @table
    def vital(self) -> DataFrame:
        delivery_counts = deliveries.person_year_counts(
            self.same_run.job(DeliveryJob).episodes
        )
        infant_windows = infants.claim_windows(
            self.same_run.job(InfantJob).records, self.config
        )
        return comparisons.vital_comparison(
            delivery_counts, infant_windows, self.births, self.config
        )

    @table
    def overall(self) -> DataFrame:
        stage_counts = count_stages(get_staged_person_years(self.same_run), self.config)
        headline = comparisons.headline_stage(stage_counts, self.config)
        return comparisons.pivot_measure_totals(
            comparisons.compare_measures(headline, self.births)
        )


# Jobs within a phase do not depend on each other's output, so they run concurrently.
PHASES: tuple[tuple[type[Job], ...], ...] = (
    (
        BenchmarkJob,
        DeliveryJob,
        StudyInfantJob,
        StagedDeliveryJob,
        StagedNewbornJob,
        SimpleDeliveryJob,
        SimpleNewbornJob,
        SubmitterNewbornJob,
    ),
    (ComparisonJob,),
)
JOB_NAMES = tuple(job.name for phase in PHASES for job in phase)

RESULT_TABLES = (
    "load_birth_benchmark",
    "delivery_code_hits",
    "delivery_claim_spans",
    "delivery_qualified_hits",
    "delivery_episode_labels",
    "delivery_episode_summary",
    "delivery_episodes",
    "infant_spine",
    "coverage_segments",
    "infant_coverage_pick",
    "newborn_code_hits",
    "newborn_claim_timing",
    "any_claim_timing",
    "infant_records",
    "delivery_stage_counts",
    "newborn_stage_counts",
    "simple_delivery_counts",
    "simple_newborn_counts",
    "submitter_newborn_counts",
    "vital_comparison",
    "overall_comparison",
)


def open_study(
    spark: SparkSession,
    source: str | Sources,
    output_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    run_id: str | None = None,
) -> Run:
    """Validate the tables in ``source`` (a directory or `Sources`) and return a run that writes to ``output_dir``.

    Tables already completed with the same ``run_id`` and parameters are reused. The ID defaults to a
    fingerprint of the source files, so a restart resumes the run and changed data starts a new one.
    Warehouse sources cannot be fingerprinted, so each run gets a new ID; pass it back in to resume.
    """
    sources = (
        Sources.from_folder(spark, source) if isinstance(source, str) else source
    ).require(*STUDY_TABLES)
    run = Run(sources, config, output_dir, run_id or _fingerprint_inputs(sources))
    log.info("the id of this run is %s", run.run_id)
    return run


@passing_scratch()
def run_study(
    spark: SparkSession,
    source: str | Sources,
    output_dir: str,
    config: StudyConfig = DEFAULT_CONFIG,
    jobs: Sequence[str] = JOB_NAMES,
    run_id: str | None = None,
    by_person: bool = False,
) -> dict[str, DataFrame]:
    """Write any missing tables for the selected jobs, one directory per job, and return the result tables.

    ``by_person`` first writes the large tables bucketed by person. All runs on the same data share these copies.
    """
    if unknown := set(jobs) - set(JOB_NAMES):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {JOB_NAMES}")
    run = open_study(spark, source, output_dir, config, run_id)
    if by_person:
        run = replace(
            run, sources=store_bucketed_by_person(run.sources, output_dir, run.run_id)
        )
    code_list_claims = CodeListClaims(run.sources, config).as_sources
    shared_hits = SharedHits(code_list_claims, config)

    def prepare_job(job_class: type[Job]) -> Job:
        job = run.job(job_class)
        if isinstance(job, CohortJob):
            job.shared = shared_hits
        elif isinstance(job, StudyInfantJob):
            job.listed = code_list_claims
        return job

    outputs: dict[str, DataFrame] = {}
    for phase in PHASES:
        for completed_job in run_concurrently(
            spark, [prepare_job(job).run for job in phase if job.name in jobs]
        ):
            outputs |= completed_job.tables()
    return {name: outputs[name] for name in RESULT_TABLES if name in outputs}


def read_result_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Return the completed result tables in a study's output directory, keyed by name."""
    tables = {
        name: Table(spark, f"{output_dir}/{job.name}/{name}")
        for phase in PHASES
        for job in phase
        for name in job.stores.values()
        if name in RESULT_TABLES
    }
    return {
        name: result_table.read()
        for name, result_table in tables.items()
        if result_table.exists()
    }


def query_results(
    spark: SparkSession,
    output_dir: str,
    statement: str,
    parameters: Mapping[str, object],
) -> DataFrame:
    """Run SQL with `run_query` against a study's completed result tables, which it can reference by name."""
    if not (tables := read_result_tables(spark, output_dir)):
        raise FileNotFoundError(f"{output_dir} holds no finished table of a study")
    return run_query(spark, statement, tables, parameters)


def export_results(
    spark: SparkSession,
    output_dir: str,
    statement: str,
    parameters: Mapping[str, object],
    export_dir: str,
) -> DataFrame:
    """Overwrite the table in ``export_dir`` with the full result of `query_results` and return the written table.

    Files do not preserve row order, so a leading 1-based ``row_no`` column records the query's ordering.
    Column names must also be unique, so duplicates get a suffix: a second ``pers_id`` becomes
    ``pers_id_2``, and a ``row_no`` returned by the query becomes ``row_no_2``.
    """
    result = to_storable(
        query_results(spark, output_dir, statement, parameters), reserved=["row_no"]
    )
    with passing_scratch():
        return Table(spark, export_dir).write(with_row_number(result, "row_no"))


def summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and, if it has a ``pers_id`` column, its distinct person count."""

    def select_person_ids(name: str, df: DataFrame) -> DataFrame:
        has_ids = "pers_id" in df.columns
        return df.select(
            lit(name), lit(has_ids), expr("pers_id" if has_ids else "NULL"), lit(1)
        )

    def build_placeholder_row(name: str, df: DataFrame) -> DataFrame:
        one_row = df.sparkSession.range(1, numPartitions=1)
        return one_row.select(
            lit(name), lit("pers_id" in df.columns), lit(None), lit(0)
        )

    # The placeholder row ensures that empty tables still appear in the summary.
    dfs = (
        build(name, df)
        for name, df in tables.items()
        for build in (select_person_ids, build_placeholder_row)
    )
    combined = reduce(DataFrame.union, dfs).toDF(
        "table_name", "has_ids", "pers_id", "n"
    )
    return combined.groupBy("table_name").agg(
        expr("sum(n) AS n_rows"),
        expr("if(bool_or(has_ids), count(DISTINCT pers_id), NULL) AS n_persons"),
    )


def _fingerprint_inputs(sources: Sources) -> str:
    if sources.signature is None:
        return uuid4().hex[:16]
    inputs = [sources.id_types, *map(sources.signature, STUDY_TABLES)]
    return hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:16]
