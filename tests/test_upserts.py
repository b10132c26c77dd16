import re
from datetime import date

import pytest

from claimcohorts.plans.upserts import EpisodeTable, InfantTable, filter_loaded_since
from claimcohorts.queries.specifications import specification
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.tables import Sources
from tests.support import assert_matches_sql, assert_rows, plans_run, write_tables

SINCE = date(2023, 1, 1)


@pytest.fixture(scope="module")
def earlier_folder(dirty_rows, tmp_path_factory) -> str:
    """Write a snapshot of the dirty tables as they were before ``SINCE`` and return its folder."""
    snapshot_rows = {
        name: [row for row in dirty_rows[name] if (row["load_dt"] or date.min) < SINCE]
        for name in ("med_dx", "medical_adj")
    }
    snapshot_rows["agg_yrmon_plan"] = [
        row for row in dirty_rows["agg_yrmon_plan"] if row["yrmon"] < 202301
    ]
    return write_tables(
        tmp_path_factory.mktemp("earlier"), **(dirty_rows | snapshot_rows)
    )


@pytest.mark.parametrize(
    "kind, name",
    [(EpisodeTable, "delivery_episode_summary"), (InfantTable, "infant_records")],
)
def test_merge_is_atomic_idempotent_and_matches_full_rebuild(
    spark, earlier_folder, dirty_folder, tmp_path, monkeypatch, kind, name
):
    target = kind(spark, str(tmp_path))
    current_sources = Sources.from_folder(spark, dirty_folder)
    target.build(Sources.from_folder(spark, earlier_folder))
    original_create_text = FileSystem.create_text

    def fail_before_final_marker(filesystem, path, text):
        if f"/{name}/" in path:
            raise OSError("power cut")
        original_create_text(filesystem, path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "create_text", fail_before_final_marker)
        target.merge(current_sources, filter_loaded_since(current_sources, SINCE))
    assert_matches_sql(target.read(), earlier_folder, specification(name))

    for is_rerun in (False, True):
        changes_df = target.merge(
            current_sources, filter_loaded_since(current_sources, SINCE)
        )
        assert changes_df.where("action != 'keep'").isEmpty() == is_rerun
        assert_matches_sql(target.read(), dirty_folder, specification(name))


def test_merge_matches_codes_before_shuffling_claims(
    spark_at_scale, earlier_folder, dirty_folder, tmp_path
):
    target = EpisodeTable(spark_at_scale, str(tmp_path))
    current_sources = Sources.from_folder(spark_at_scale, dirty_folder)
    target.build(Sources.from_folder(spark_at_scale, earlier_folder))
    with plans_run(spark_at_scale) as plans:
        target.merge(current_sources, filter_loaded_since(current_sources, SINCE))
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", "\n".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if re.search(r"\b(proc_cd|dx)#", columns)
    ]
    assert_matches_sql(
        target.read(), dirty_folder, specification("delivery_episode_summary")
    )


def test_new_dob_rows_insert_update_and_delete_infants(
    spark_at_scale, dirty_rows, dirty_folder, tmp_path
):
    unflagged_dob_rows = [row | {"mult_dob": None} for row in dirty_rows["dob"][::2]]
    initial_folder = write_tables(
        tmp_path / "in", **(dirty_rows | {"dob": unflagged_dob_rows})
    )
    target = InfantTable(spark_at_scale, f"{tmp_path}/out")
    current_sources = Sources.from_folder(spark_at_scale, dirty_folder)
    target.build(Sources.from_folder(spark_at_scale, initial_folder))
    initial_df = target.read()
    target.merge(
        current_sources, filter_loaded_since(current_sources, date(2100, 1, 1))
    )
    assert_matches_sql(target.read(), dirty_folder, specification("infant_records"))
    assert not initial_df.join(target.read(), "pers_id", "left_anti").isEmpty()


def test_merge_applies_backdated_corrected_and_deleted_enrollment(spark, tmp_path):
    def create_sources(folder_name: str, plan_by_person: dict[int, str]) -> Sources:
        enrollment_rows = [
            {"pers_id": person, "yrmon": 202411, "prim_med_plan": plan}
            for person, plan in plan_by_person.items()
        ]
        dob_rows = [
            {"pers_id": person, "dob_derv": date(2024, 11, 5)} for person in range(1, 5)
        ]
        return Sources.from_folder(
            spark,
            write_tables(
                tmp_path / folder_name, dob=dob_rows, agg_yrmon_plan=enrollment_rows
            ),
        )

    target = InfantTable(spark, f"{tmp_path}/out")
    current_sources = create_sources(
        "now", {1: "Medicaid", 2: "Commercial", 4: "Medicaid"}
    )
    target.build(
        create_sources("before", {2: "Medicaid", 3: "Medicaid", 4: "Medicaid"})
    )
    changes_df = target.merge(
        current_sources, filter_loaded_since(current_sources, date(2025, 1, 1))
    ).select("pers_id", "action", "ins")
    expected_updates = [
        (1, "update", "Medicaid"),
        (2, "update", "Commercial"),
        (3, "update", "Not Enrolled"),
    ]
    assert_rows(changes_df, [*expected_updates, (4, "keep", "Medicaid")])
