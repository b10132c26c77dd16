"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from claimcohorts.operators import joins
from claimcohorts.plans import staged
from claimcohorts.plans.claim_store import ClaimStoreJob
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.queries import deliveries, infants, person_years
from claimcohorts.queries.specifications import specification
from claimcohorts.sources import tables
from tests.support import (
    assert_matches_sql,
    get_data_folder,
    day,
    plans_run,
    write_tables,
)


def get_downstream_operators(df, table: str) -> list[list[str]]:
    """Return the operators downstream of each scan of the table, in execution order."""

    def walk(node, ancestors: list[str]):
        children = node.children()
        if (
            node.nodeName().startswith("Scan")
            and f"/{table}" in node.relation().location().rootPaths().toString()
        ):
            yield ancestors
        for i in range(children.size()):
            yield from walk(children.apply(i), [node.simpleString(25), *ancestors])

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), []))


def describe_operators_before(operators: list[str], name: str) -> str:
    return " ".join(
        operators[: next(i for i, op in enumerate(operators) if name in op)]
    )


def get_table_scans(df, table: str) -> list[str]:
    """Return the description of each scan of the source table in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


def test_largest_join_prunes_columns_and_pushes_down_date_filter(spark_at_scale):
    (scan,) = get_table_scans(
        infants.any_claim_timing(spark_at_scale, get_data_folder("sf0.001")),
        "medical_adj",
    )
    assert "ReadSchema: struct<pers_id:bigint,clm_id:bigint,dos_from:date>" in scan
    assert "GreaterThanOrEqual(dos_from,2019-01-01)" in scan


def test_first_enrollment_month_filter_is_pushed_down(spark_at_scale):
    (scan,) = get_table_scans(
        infants.coverage_segments(spark_at_scale, get_data_folder("sf0.001")),
        "agg_yrmon_plan",
    )
    assert "GreaterThanOrEqual(yrmon,201801)" in scan


def test_code_lists_are_broadcast_regardless_of_threshold(spark_at_scale):
    hits = deliveries.delivery_code_hits(spark_at_scale, get_data_folder("sf0.001"))
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_each_claim_table_is_scanned_once_across_cohorts_and_code_types(spark):
    for query in (person_years.stage_effects, infants.newborn_code_hits):
        df = query(spark, get_data_folder("sf0.001"))
        assert (
            len(get_table_scans(df, "medical_adj"))
            == len(get_table_scans(df, "med_dx"))
            == 1
        )


def test_claim_lines_are_bloom_filtered_and_joined_before_aggregation(spark_at_scale):
    (operators,) = get_downstream_operators(
        deliveries.delivery_claim_spans(spark_at_scale, get_data_folder("sf0.001")),
        "medical_adj",
    )
    assert "Aggregate" not in describe_operators_before(operators, "LeftSemi")
    assert re.search(
        r"BroadcastHashJoin .*\[_word", describe_operators_before(operators, "Exchange")
    )


def test_enrollment_is_filtered_to_delivery_months_before_aggregation(spark_at_scale):
    payers = deliveries.payer_at_delivery(spark_at_scale, get_data_folder("sf0.001"))
    (scan,), (operators,) = get_table_scans(
        payers, "agg_yrmon_plan"
    ), get_downstream_operators(payers, "agg_yrmon_plan")
    pushed_filters = (
        "IsNotNull(prim_med_plan)",
        "GreaterThanOrEqual(yrmon,201901)",
        "LessThanOrEqual(yrmon,202512)",
    )
    assert all(condition in scan for condition in pushed_filters)
    assert "Aggregate" not in describe_operators_before(operators, "LeftSemi")


def test_heavy_key_detection_runs_once_per_source_across_jobs(
    spark_at_scale, monkeypatch
):
    scanned_tables = []
    original_find_heavy_keys = joins.find_heavy_keys

    def spy_find_heavy_keys(df, *key_sets):
        scanned_tables.extend(
            name
            for path in df.inputFiles()
            for name in re.findall(r"/(\w+)\.parquet$", path)
        )
        return original_find_heavy_keys(df, *key_sets)

    for module in (joins, tables):
        monkeypatch.setattr(module, "find_heavy_keys", spy_find_heavy_keys)
    monkeypatch.setattr(
        joins,
        "materialize",
        lambda *_: pytest.fail("facts were stored only to be probed"),
    )
    sources = tables.Sources.from_folder(spark_at_scale, get_data_folder("sf0.001"))
    assert (
        DeliveryJob(sources).spanned_hits
        and InfantJob(sources).records
        and staged.StagedJob(sources).hits
    )
    assert sorted(scanned_tables) == ["agg_yrmon_plan", "med_dx", "medical_adj"]


def test_bucketed_hits_and_person_years_are_not_shuffled(
    spark_at_scale, dirty_folder, tmp_path
):
    job = staged.StagedDeliveryJob.run_from(
        spark_at_scale, dirty_folder, output_dir=str(tmp_path)
    )
    non_skewed_hits, _ = job.stored("hits").read_apart([])
    payers = staged.attach_payers(
        job.stored("person_years").read_bucketed(), job.sources["agg_yr_plan"]
    )
    for df, table in (
        (staged.roll_up_person_years(non_skewed_hits), "flagged_hits"),
        (payers, "person_years"),
    ):
        (operators,) = get_downstream_operators(df, table)
        assert "Exchange" not in " ".join(operators)


def test_claims_bucketed_by_person_are_filtered_without_shuffle(spark_at_scale):
    folder = get_data_folder("sf0.01")
    sources = ClaimStoreJob.run_from(spark_at_scale, folder).stored_sources()
    lines = sources.of_persons("medical_adj", InfantJob(sources).spine)
    assert all(
        "Exchange" not in " ".join(operators)
        for operators in get_downstream_operators(lines, "medical_adj")
    )
    assert lines.count() < sources["medical_adj"].count() * 0.8
    assert_matches_sql(
        InfantJob(sources).any_claim_timing, folder, specification("any_claim_timing")
    )
    assert_matches_sql(
        DeliveryJob(sources).claim_spans, folder, specification("delivery_claim_spans")
    )


def test_spine_is_computed_once(spark_at_scale):
    with plans_run(spark_at_scale) as plans:
        records = InfantJob.open(spark_at_scale, get_data_folder("sf0.001")).records
    assert sum("/dob.parquet" in plan for plan in plans) == 1 and not get_table_scans(
        records, "dob"
    )


def test_hot_infant_id_with_many_plans_does_not_skew_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    entries = [(0, 202001 + n % 7, f"plan {n % 400}") for n in range(1500)]
    entries += [(1 + n % 300, 202001 + n // 300, "Medicaid") for n in range(3000)]
    folder = write_tables(
        tmp_path,
        dob=[
            {"pers_id": person, "dob_derv": day("2020-03-15")} for person in range(301)
        ],
        agg_yrmon_plan=[
            {"pers_id": person, "yrmon": month, "prim_med_plan": plan}
            for person, month, plan in entries
        ],
    )
    job = InfantJob.open(session, folder)
    for df, name in (
        (job.segments, "coverage_segments"),
        (job.distances, "coverage_distances"),
    ):
        assert_matches_sql(df, folder, specification(name))
        hot_key_counts = [
            n
            for _, n in df.groupBy(spark_partition_id())
            .agg(expr("count_if(pers_id = 0)"))
            .collect()
        ]
        assert max(hot_key_counts) < sum(hot_key_counts) / 3
    assert_matches_sql(job.picks, folder, specification("infant_coverage_pick"))
    (operators,) = get_downstream_operators(job.picks, "agg_yrmon_plan")
    *_, salted_shuffle_idx, person_shuffle_idx = (
        i for i, op in enumerate(operators) if op.startswith("Exchange")
    )
    assert re.search(
        r"Filter \(_rank#\d+ = 1\)",
        " ".join(operators[salted_shuffle_idx:person_shuffle_idx]),
    )
