from datetime import date
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from claimcohorts.plans import infants
from claimcohorts.plans.refresh import RefreshedStudy, loaded_before
from claimcohorts.queries import study
from claimcohorts.queries.specifications import specification
from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.tables import PERSON_COPIES, Sources
from tests.support import assert_matches_sql, plans_run


def test_refreshes_of_same_sources_compute_coverage_once(
    spark, dirty_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        infants, "pick_coverage", pick_coverage_spy := Mock(wraps=infants.pick_coverage)
    )
    study.study_refresh(
        spark,
        dirty_folder,
        output_dir=str(tmp_path),
        load_limits=(date(2021, 1, 1), None),
    )
    assert pick_coverage_spy.call_count == 1
    records = RefreshedStudy(spark, str(tmp_path)).infants.read()
    assert_matches_sql(records, dirty_folder, specification("infant_records"))


def test_refreshes_of_same_sources_scan_claims_for_codes_once(
    spark, dirty_folder, tmp_path
):
    with plans_run(spark) as plans:
        study.study_refresh(
            spark,
            dirty_folder,
            output_dir=str(tmp_path),
            load_limits=(date(2021, 1, 1), None),
        )
    assert (
        sum(
            f"{PERSON_COPIES}/med_dx" in plan and "codelists.parquet" in plan
            for plan in plans
        )
        == 1
    )


def test_load_date_cutoff_reuses_cached_heavy_keys(spark, dirty_folder):
    sources = Sources.from_folder(spark, dirty_folder)
    heavy_person_ids = sources.heavy_persons("medical_adj")
    with plans_run(spark) as plans:
        assert (
            loaded_before(sources, date(2024, 1, 1)).heavy_persons("medical_adj")
            == heavy_person_ids
        )
    assert not plans


def test_bucket_count_is_at_least_core_count_unless_table_is_small():
    counts = [
        Buckets.for_size("pers_id", size_mb * 1024**2, n_cores=12).count
        for size_mb in (4, 400, 40_000)
    ]
    assert counts == [4, 16, 128]
