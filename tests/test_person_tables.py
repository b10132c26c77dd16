"""Filtering to a cohort shuffles little more than the cohort's rows, regardless of key count or table layout."""

import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from claimcohorts import cli
from claimcohorts.operators import joins
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.deliveries import DeliveryJob
from claimcohorts.plans.infants import InfantJob
from claimcohorts.plans.refresh import loaded_before
from claimcohorts.queries.specifications import specification
from claimcohorts.sources import person_tables
from claimcohorts.sources.catalog import Catalog
from claimcohorts.sources.store import FINISHED_MARKER
from claimcohorts.sources.tables import Sources
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_folder,
    day,
    plans_run,
    count_shuffled_rows,
    run_sql,
)

SAMPLE_SCALE = "sf0.01"


@pytest.fixture(scope="module")
def by_person(spark_at_scale) -> Sources:
    return store_bucketed_by_person(
        Sources.from_folder(spark_at_scale, get_data_folder(SAMPLE_SCALE))
    )


@pytest.fixture
def useless_sieves(monkeypatch) -> None:
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", joins.BLOOM_BYTES_PER_WORD)
    monkeypatch.setattr(joins, "MAX_SIEVES", 1)


def run_scalar_query(statement: str) -> int:
    return run_sql(get_data_folder(SAMPLE_SCALE), statement)[1][0][0]


def test_shuffle_stays_small_when_claims_exceed_one_bloom_filter(
    spark_at_scale, monkeypatch
):
    spans_sql = f"({specification('delivery_claim_spans')})"
    n_claims = run_scalar_query(f"SELECT count(*) FROM {spans_sql}")
    n_lines = run_scalar_query(f"SELECT sum(n_lines) FROM {spans_sql}")
    monkeypatch.setattr(
        joins,
        "MAX_SIEVE_BYTES",
        n_claims // 10 // joins.KEYS_PER_WORD * joins.BLOOM_BYTES_PER_WORD,
    )
    spans = DeliveryJob.open(spark_at_scale, get_data_folder(SAMPLE_SCALE)).claim_spans
    assert n_lines <= count_shuffled_rows(spans, "dos_thru") < 1.15 * n_lines
    assert_matches_sql(
        spans, get_data_folder(SAMPLE_SCALE), specification("delivery_claim_spans")
    )


@pytest.mark.parametrize(
    "key", ["id DIV 10", "'P' || (id DIV 10)", "if(id % 3 = 0, 7L, id)"]
)
def test_range_partitioned_bloom_filters_do_not_drop_or_duplicate_matches(
    spark_at_scale, monkeypatch, key
):
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", 1024)
    df = spark_at_scale.range(20_000).selectExpr(
        f"{key} AS person", "nullif(id, 40) AS claim"
    )
    filtered_df = joins.narrow_to_keys(df, df.where("claim % 20 = 0 OR claim IS NULL"))
    assert_rows(filtered_df.where("claim % 20 = 0"), df.where("claim % 20 = 0"))
    assert filtered_df.count() < 1300


def test_key_range_filters_are_pushed_down(spark_at_scale, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SIEVE_BYTES", 1024)
    lines = Sources.from_folder(spark_at_scale, get_data_folder(SAMPLE_SCALE))[
        "medical_adj"
    ]
    with plans_run(spark_at_scale) as plans:
        joins.narrow_to_keys(lines, spark_at_scale.range(700).toDF("pers_id"))
    scans = [plan for plan in plans if "medical_adj.parquet" in plan]
    assert len(scans) == 3 and all("ThanOrEqual(pers_id," in plan for plan in scans)


@pytest.mark.parametrize("hashed_bytes", [person_tables.MAX_HASHED_BYTES_PER_BUCKET, 0])
def test_lines_bucketed_by_person_need_no_bloom_filter(
    by_person, useless_sieves, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(person_tables, "MAX_HASHED_BYTES_PER_BUCKET", hashed_bytes)
    (placeholder_id,) = by_person.heavy_persons("medical_adj") - {None}
    n_lines = run_scalar_query(
        f"SELECT sum(n_lines) FROM ({specification('delivery_claim_spans')}) WHERE pers_id != {placeholder_id}"
    )
    spans = DeliveryJob(by_person).claim_spans
    assert (
        n_lines
        <= count_shuffled_rows(
            spans.where(col("pers_id") != placeholder_id), "dos_thru"
        )
        < 1.05 * n_lines
    )
    assert_matches_sql(
        spans, get_data_folder(SAMPLE_SCALE), specification("delivery_claim_spans")
    )


def test_infant_job_does_not_shuffle_adult_enrollment_or_claim_lines(
    by_person, useless_sieves
):
    job = InfantJob(by_person)
    assert (
        count_shuffled_rows(job.segments, "yrmon")
        == count_shuffled_rows(job.any_claim_timing, "dos_from")
        == 0
    )
    assert_matches_sql(
        job.records, get_data_folder(SAMPLE_SCALE), specification("infant_records")
    )
    unbucketed_job = InfantJob.open(by_person.spark, get_data_folder(SAMPLE_SCALE))
    assert (
        count_shuffled_rows(unbucketed_job.segments, "yrmon")
        > 2 * count_shuffled_rows(job.segments, "month")
        > 0
    )


def test_enrollment_years_and_dobs_are_filtered_to_mothers_without_shuffle(
    by_person, useless_sieves
):
    episodes = DeliveryJob(by_person).episodes
    assert_matches_sql(
        episodes, get_data_folder(SAMPLE_SCALE), specification("delivery_episodes")
    )
    mothers = episodes.select("pers_id")
    for table, column in (("agg_yr_plan", "age"), ("dob", "dobs")):
        filtered_df = by_person.of_persons(table, mothers)
        assert (
            count_shuffled_rows(filtered_df, column) == 0
            and 0 < filtered_df.count() < by_person[table].count() / 2
        )


def test_load_date_cutoff_preserves_bucketing(by_person, useless_sieves):
    cutoff = day("2023-01-01")
    unbucketed_sources = Sources.from_folder(
        by_person.spark, get_data_folder(SAMPLE_SCALE)
    )
    timing = InfantJob(loaded_before(by_person, cutoff)).any_claim_timing
    assert count_shuffled_rows(timing, "dos_from") == 0
    assert_rows(
        timing, InfantJob(loaded_before(unbucketed_sources, cutoff)).any_claim_timing
    )


def test_placeholder_id_rows_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sources = store_bucketed_by_person(
        Sources.from_folder(session, get_data_folder(SAMPLE_SCALE))
    )
    lines = sources.of_persons("medical_adj", sources["dob"])
    partition_counts = (
        lines.groupBy("pers_id", spark_partition_id()).count().groupBy("pers_id")
    )
    _, n_rows, max_partition_rows = (
        partition_counts.agg(F.sum("count").alias("n"), F.max("count"))
        .orderBy(desc("n"))
        .first()
    )
    assert (
        n_rows > sources["medical_adj"].count() / 20 and max_partition_rows < n_rows / 2
    )


def test_bucketed_copies_are_used_until_source_table_changes(
    spark_at_scale, dirty_folder, tmp_path
):
    folder = str(shutil.copytree(dirty_folder, tmp_path / "claims"))

    def get_bucketed_tables(sources: Sources) -> set[str]:
        return {
            table
            for table in ("medical_adj", "agg_yrmon_plan")
            if sources.large(table).layout()
        }

    assert not get_bucketed_tables(Sources.from_folder(spark_at_scale, folder))
    cli.main(["layout", "--source", folder])
    assert get_bucketed_tables(Sources.from_folder(spark_at_scale, folder)) == {
        "medical_adj",
        "agg_yrmon_plan",
    }
    assert (
        store_bucketed_by_person(sources := Sources.from_folder(spark_at_scale, folder))
        is sources
    )
    assert not get_bucketed_tables(sources.with_text_ids())
    assert_matches_sql(
        DeliveryJob.open(spark_at_scale, folder).episodes,
        folder,
        specification("delivery_episodes"),
    )

    enrollment_path = f"{folder}/agg_yrmon_plan.parquet"
    pq.write_table(pq.read_table(enrollment_path).slice(50), enrollment_path)
    assert get_bucketed_tables(Sources.from_folder(spark_at_scale, folder)) == {
        "medical_adj"
    }
    assert_matches_sql(
        InfantJob.open(spark_at_scale, folder).records,
        folder,
        specification("infant_records"),
    )
    cli.main(["layout", "--source", folder])
    assert [
        marker.parts[-3] for marker in tmp_path.rglob(f"v000002/{FINISHED_MARKER}")
    ] == ["agg_yrmon_plan"]


def test_reuses_existing_person_bucketing_of_catalog_table(
    spark_at_scale, useless_sieves, tmp_path
):
    file_sources = Sources.from_folder(spark_at_scale, get_data_folder(SAMPLE_SCALE))
    name = f"months_{uuid4().hex}"
    file_sources["agg_yrmon_plan"].write.bucketBy(5, "pers_id").saveAsTable(
        name, path=f"{tmp_path}/months"
    )
    file_sources["dob"].createOrReplaceTempView(f"{name}_dob")
    try:
        sources = Catalog().sources(
            spark_at_scale, {"agg_yrmon_plan": name, "dob": f"{name}_dob"}
        )
        segments = InfantJob(sources).segments
        assert (
            count_shuffled_rows(segments, "yrmon") == 0
            and sources.large("dob").layout() is None
        )
        assert_matches_sql(
            segments, get_data_folder(SAMPLE_SCALE), specification("coverage_segments")
        )
    finally:
        spark_at_scale.sql(f"DROP TABLE {name}")
        spark_at_scale.catalog.dropTempView(f"{name}_dob")
