"""Run the main study in a warehouse, reading from and writing to named tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.plans.benchmark import births_by_payer, compare_to_benchmark
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.reports.headline import headline_counts
from claimcohorts.session import run_concurrently
from claimcohorts.sources.catalog import Catalog
from claimcohorts.sources.database import Database
from claimcohorts.sources.scratch import materialize_result, passing_scratch

SOURCE_TABLES = (*InfantJob.reads, "agg_yr_plan", "vital_stats")
RESULT_TABLES = ("delivery_episodes", "infant_records", "vital_comparison")

type Warehouse = Catalog | Database


def qualify_table_names(
    schema: str, tables: tuple[str, ...] = SOURCE_TABLES
) -> dict[str, str]:
    """Map each default table name to its qualified name in ``schema``."""
    return {table: f"{schema}.{table}" for table in tables}


def run_in_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    source_names: Mapping[str, str],
    output_schema: str,
    config: StudyConfig = DEFAULT_CONFIG,
    by_person: bool = False,
) -> dict[str, DataFrame]:
    """Replace all `RESULT_TABLES` in ``output_schema`` together and return them as read back from the warehouse.

    Person and claim IDs keep their source type, whether numeric or string. A missing table or column
    fails the job before any data is fetched or written. Each database table is read only once.
    Catalog tables already bucketed by person are used as is; ``by_person`` makes the job write its
    own bucketed copies. All intermediate tables are removed when the job ends.
    """
    outputs = qualify_table_names(output_schema, RESULT_TABLES)
    if conflicts := {name.lower() for name in outputs.values()} & {
        name.lower() for name in source_names.values()
    }:
        raise ValueError(f"results would replace the source tables {sorted(conflicts)}")
    with passing_scratch():
        warehouse_sources = (
            warehouse.sources(spark, source_names)
            .with_ids_as_given()
            .require(*SOURCE_TABLES)
        )
        sources = (
            store_bucketed_by_person(warehouse_sources)
            if by_person
            else warehouse_sources
        )
        cohort_tasks = [
            lambda: materialize_result(
                lambda: DeliveryJob(sources, config).episodes, "episodes"
            ),
            lambda: materialize_result(
                lambda: InfantJob(sources, config).records, "infants"
            ),
        ]
        cohorts = run_concurrently(spark, cohort_tasks)
        births = births_by_payer(sources["vital_stats"], config)
        comparison = compare_to_benchmark(headline_counts(*cohorts, config), births)
        warehouse.replace_tables(
            dict(zip(outputs.values(), [*cohorts, comparison], strict=True))
        )
    return {table: warehouse.table(spark, name) for table, name in outputs.items()}
