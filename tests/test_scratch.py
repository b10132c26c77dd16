"""Tests that scratch tables are cleaned up when the job that uses them finishes."""

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.queries import deliveries, study
from claimcohorts.queries.specifications import specification
from claimcohorts.session import SHUFFLE_CLEANUP_CONF, run_concurrently, session_setting
from claimcohorts.sources.scratch import fold_stored, materialize, passing_scratch, tidy
from tests.support import assert_matches_sql, get_input_table_paths


def test_tidy_keeps_result_dependencies_until_caller_scope_exits(spark, new_tables):
    @tidy
    def run_job():
        source_df, limit_df = run_concurrently(
            spark, [lambda: materialize(spark.range(9), "step")] * 2
        )
        filtered_df = materialize(source_df.where("id > 2"), "step")
        return filtered_df.where(col("id") < limit_df.agg(F.max("id")).scalar())

    with passing_scratch():
        result = run_job()
        assert len(new_tables()) == 2 and result.count() == 5
    assert not new_tables()


def test_fold_stored_keeps_only_latest_result(spark, new_tables):
    table_counts = []

    def add(df, increment):
        table_counts.append(len(new_tables()))
        return materialize(df, "aside").select((col("id") + increment).alias("id"))

    result = fold_stored(add, [1, 10, 100], spark.range(1), "sums")
    assert (
        table_counts == [0, 1, 1]
        and result.first().id == 111
        and new_tables() == get_input_table_paths(result)
    )


def test_shuffle_files_can_be_cleaned_up_right_after_materialize(spark):
    local_dirs = [
        Path(folder)
        for folder in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file for folder in local_dirs for file in folder.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        materialize(spark.range(1000).repartition(4, "id"), "step")
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before


def test_failed_job_cleans_up_scratch_tables(spark, new_tables):
    with pytest.raises(ZeroDivisionError):
        tidy(lambda: materialize(spark.range(3), "step").limit(1 // 0))()
    assert not new_tables()


def test_cleanup_is_skipped_when_result_lineage_is_unknown(spark, new_tables):
    result = tidy(lambda: materialize(spark.range(3), "step").rdd.toDF())()
    assert len(new_tables()) == 1 and result.count() == 3


@pytest.mark.parametrize(
    "query",
    [deliveries.delivery_episodes, deliveries.delivery_counts],
)
def test_completed_query_keeps_only_result_dependencies(
    spark_at_scale, dirty_folder, new_tables, query
):
    result = query(spark_at_scale, dirty_folder)
    assert new_tables() == get_input_table_paths(result) - {Path(dirty_folder)}
    assert_matches_sql(result, dirty_folder, specification(query.__name__))


def test_job_that_writes_outputs_leaves_no_scratch_tables(
    spark_at_scale, dirty_folder, new_tables, tmp_path
):
    for job_cls in (DeliveryJob, InfantJob):
        job_cls.run_from(spark_at_scale, dirty_folder, output_dir=str(tmp_path))
    assert not new_tables()


def test_cached_job_result_outlives_scope_of_first_access(spark, dirty_folder):
    job = InfantJob.open(spark, dirty_folder)
    with passing_scratch():
        n_infants = job.spine.count()
    assert job.records.count() == n_infants
