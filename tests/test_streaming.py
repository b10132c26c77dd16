import re
from random import Random

import pytest

from claimcohorts.plans.infants import (
    find_coverage_segments,
    join_coverage_runs,
    months_as_runs,
    runs_to_segments,
)
from claimcohorts.queries.specifications import specification
from claimcohorts.sources.tables import Sources
from claimcohorts.streaming.deliveries import LiveDeliveryEpisodes, LiveDeliveryHits
from claimcohorts.streaming.infants import LiveAnyClaimTiming, LiveCoverageSegments
from claimcohorts.streaming.live import STATE_DEFAULTS, read_landing_streams
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    create_df,
    plans_run,
    write_table,
    write_tables,
)

STREAMED_TABLES = ("med_dx", "medical_adj", "agg_yrmon_plan")
LIVE_TABLES = (
    LiveDeliveryHits,
    LiveDeliveryEpisodes,
    LiveAnyClaimTiming,
    LiveCoverageSegments,
)


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_streaming_table_matches_batch_result_across_restart(
    spark, dirty_rows, dirty_folder, tmp_path, live_table
):
    """Rows are in random order, so related claim rows, duplicates and enrollment months are split across loads."""

    def write_landing_files(load_id: int) -> None:
        for name in STREAMED_TABLES:
            write_table(
                tmp_path / "landing" / name / f"load{load_id}.parquet",
                name,
                dirty_rows[name][load_id::2],
            )

    def process_available_files():
        streams = read_landing_streams(spark, f"{tmp_path}/landing", files_per_batch=1)
        return live_table(
            streams, Sources.from_folder(spark, dirty_folder), f"{tmp_path}/out"
        ).catch_up(partitions=3)

    write_landing_files(0)
    first_load_folder = write_tables(
        tmp_path / "first",
        **(dirty_rows | {name: dirty_rows[name][::2] for name in STREAMED_TABLES}),
    )
    assert_matches_sql(
        process_available_files(), first_load_folder, specification(live_table.name)
    )

    # Simulate a crash between writing a batch and committing it, which forces a replay.
    for commit_file in (
        tmp_path / "out" / live_table.name / "checkpoint" / "commits"
    ).iterdir():
        commit_file.unlink()
    write_landing_files(1)
    assert_matches_sql(
        process_available_files(), dirty_folder, specification(live_table.name)
    )
    assert not any(spark.conf.get(key, None) for key in STATE_DEFAULTS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    is_stateful = (tmp_path / "out" / live_table.name / "checkpoint" / "state").exists()
    assert is_stateful == (live_table is LiveDeliveryHits)


@pytest.mark.parametrize(
    "order", [("med_dx", None, "medical_adj"), ("medical_adj", "med_dx", "med_dx")]
)
def test_episodes_handle_empty_duplicate_and_single_table_batches(
    spark, dirty_folder, tmp_path, order
):
    static_sources = Sources.from_folder(spark, dirty_folder)
    for batch_id, incoming_table in enumerate(order):
        batch_sources = static_sources.replacing(
            **{
                name: static_sources[name].where("false")
                for name in STREAMED_TABLES
                if name != incoming_table
            }
        )
        streaming_table = LiveDeliveryEpisodes(
            batch_sources, static_sources, str(tmp_path)
        )
        streaming_table.take_batch(streaming_table.arrivals(), batch_id)
    assert_matches_sql(
        streaming_table.read(), dirty_folder, specification(streaming_table.name)
    )


def test_large_batch_does_not_sample_span_log_for_skewed_claims(
    spark_at_scale, dirty_folder, tmp_path
):
    sources = Sources.from_folder(spark_at_scale, dirty_folder)
    streaming_table = LiveDeliveryEpisodes(sources, sources, str(tmp_path))
    with plans_run(spark_at_scale) as plans:
        streaming_table.take_batch(streaming_table.arrivals(), 0)
    span_scan_plans = [
        plan for plan in plans if re.search(r"Location: .*/spans/", plan)
    ]
    assert span_scan_plans and not any("Sample" in plan for plan in span_scan_plans)
    assert_matches_sql(
        streaming_table.read(), dirty_folder, specification(streaming_table.name)
    )


def test_incrementally_merged_coverage_runs_match_batch_segments(spark):
    rng = Random(2)
    schema = "pers_id bigint, plan string, yrmon bigint, age int"
    year_months = [
        year * 100 + month for year in (2020, 2021) for month in range(1, 13)
    ]
    enrollment_rows = [
        (person, rng.choice("AB"), rng.choice(year_months), rng.choice([None, 0, 1]))
        for person in range(60)
        for _ in range(2 * person)
    ]
    first_df, second_df, third_df = (
        join_coverage_runs(
            months_as_runs(create_df(spark, schema, enrollment_rows[n::3]))
        )
        for n in range(3)
    )
    merged_df = join_coverage_runs(
        join_coverage_runs(first_df.union(second_df)).union(third_df)
    )
    assert_rows(
        runs_to_segments(merged_df),
        find_coverage_segments(create_df(spark, schema, enrollment_rows)),
    )


def test_continuous_coverage_is_logged_as_one_row_per_person(spark, tmp_path):
    enrollment_rows = [
        {"pers_id": person, "yrmon": year * 100 + month, "prim_med_plan": "Medicaid"}
        for person in range(20)
        for year in range(2020, 2025)
        for month in range(1, 13)
    ]
    dob_rows = [
        {"pers_id": person, "dob_derv": day("2020-01-05")} for person in range(20)
    ]
    sources = Sources.from_folder(
        spark,
        write_tables(tmp_path / "tables", dob=dob_rows, agg_yrmon_plan=enrollment_rows),
    )
    streaming_table = LiveCoverageSegments(sources, sources, f"{tmp_path}/out")
    streaming_table.take_batch(streaming_table.arrivals(), 0)
    assert streaming_table.runs.read().count() == 20
    assert_rows(
        streaming_table.read().select("pers_id", "n_months"),
        [(person, 60) for person in range(20)],
    )


def test_diagnoses_are_deduplicated_per_partition_then_globally(spark, tmp_path):
    codelist_rows = [
        {
            "tab": "delivery",
            "code_type": "ICD-10-CM",
            "code": "Z370",
            "source_sheet": "codes",
        }
    ]
    duplicate_rows = [{"pers_id": 1, "clm_id": 2, "dx": "Z370"}] * 1000
    n_files = 4
    for file_index in range(n_files):
        write_table(
            tmp_path / "landing" / "med_dx" / f"{file_index}.parquet",
            "med_dx",
            duplicate_rows,
        )
    write_table(tmp_path / "landing" / "medical_adj" / "0.parquet", "medical_adj", [])
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", n_files)
    static_sources = Sources.from_folder(
        session, write_tables(tmp_path / "fixed", codelists=codelist_rows)
    )
    streaming_table = LiveDeliveryHits(
        read_landing_streams(session, f"{tmp_path}/landing"),
        static_sources,
        f"{tmp_path}/out",
    )
    query = streaming_table.start(partitions=3)
    query.awaitTermination()
    dropped_counts = [
        operator.customMetrics["numDroppedDuplicateRows"]
        for operator in query.recentProgress[0].stateOperators
    ]
    assert (
        dropped_counts == [n_files - 1, n_files * (len(duplicate_rows) - 1)]
        and streaming_table.read().count() == 1
    )
