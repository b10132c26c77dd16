import json
import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimcohorts import cli
from claimcohorts.plans import infants
from claimcohorts.plans.claim_store import ClaimStoreJob
from claimcohorts.plans.study import (
    query_results,
    run_study,
    read_result_tables,
    summarize_tables,
)
from claimcohorts.queries.specifications import specification
from claimcohorts.sources.schemas import SourceError
from claimcohorts.sources.store import FINISHED_MARKER, Table
from claimcohorts.sources.tables import Sources
from tests.support import assert_matches_sql, assert_rows, write_table, write_tables


def get_completed_versions(folder: Path) -> set[str]:
    return {
        str(marker.parent.relative_to(folder))
        for marker in folder.rglob(FINISHED_MARKER)
    }


@pytest.fixture(scope="module")
def study_folder(spark, dirty_folder, tmp_path_factory) -> str:
    folder = os.path.relpath(tmp_path_factory.mktemp("study"))
    run_study(spark, dirty_folder, folder)
    return folder


def test_study_results_support_parameterized_sql(spark, study_folder):
    statement = (
        "SELECT sum(IDENTIFIER(:flag)) FROM infant_records WHERE birth_year = :year"
    )
    result_df = query_results(
        spark, study_folder, statement, {"flag": "nb_claim_60d", "year": 2021}
    )
    infants_df = read_result_tables(spark, study_folder)["infant_records"]
    assert_rows(
        result_df,
        [(infants_df.where("nb_claim_60d = 1 AND birth_year = 2021").count(),)],
    )


def test_study_fails_before_writing_when_column_is_missing(spark, tmp_path):
    source_folder = write_tables(tmp_path / "in")
    path = f"{source_folder}/submitter_info.parquet"
    pq.write_table(pq.read_table(path).drop_columns("medicaid_plan"), path)
    with pytest.raises(SourceError, match="medicaid_plan"):
        run_study(spark, source_folder, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_jobs_can_read_from_claim_store(spark, dirty_folder):
    timing_df = infants.InfantJob(
        ClaimStoreJob.run_from(spark, dirty_folder).stored_sources()
    ).newborn_timing
    assert_matches_sql(timing_df, dirty_folder, specification("newborn_claim_timing"))


def test_summary_includes_empty_tables(spark):
    tables = {"persons": spark.range(0).toDF("pers_id"), "counts": spark.range(0)}
    assert_rows(summarize_tables(tables), [("persons", 0, 0), ("counts", 0, None)])


def test_cli_loads_csv_sheets(spark, tmp_path):
    (tmp_path / "births.csv").write_text("Tab,Code,Baby Count\ndelivery,01960,2.0\n")
    cli.main(
        [
            "codelists",
            "--sheet",
            f"Births={tmp_path}/births.csv",
            "--output",
            str(tmp_path),
        ]
    )
    codelists_df = Table(spark, f"{tmp_path}/codelists/codelists").read()
    assert_rows(
        codelists_df.select("code", "baby_count", "source_sheet"),
        [("01960", 2, "Births")],
    )


@pytest.mark.parametrize(
    "setting", ["enrollment_months=13", "no_such_parameter=1", "no value"]
)
def test_cli_rejects_invalid_parameters(setting):
    with pytest.raises(SystemExit):
        cli.parse_args(["study", "--source", "in", "--output", "out", "--set", setting])


def test_sql_command_prints_and_stores_full_result_in_query_order(
    spark, study_folder, tmp_path, capsys
):
    statement = "WITH ids AS (FROM range(150)) SELECT id FROM ids WHERE string(id) RLIKE '.{1}' ORDER BY id DESC;"
    cli.main(["sql", "--output", study_folder, statement])
    assert capsys.readouterr().out.split() == ["id", *map(str, range(149, -1, -1))]
    for _ in range(2):
        cli.main(
            ["sql", "--output", study_folder, "--store", f"{tmp_path}/mine", statement]
        )
    assert_rows(
        Table(spark, f"{tmp_path}/mine").read(), [(150 - i, i) for i in range(150)]
    )
    cli.main(["obsolete", "--output", str(tmp_path)])
    assert capsys.readouterr().out.split() == [f"{tmp_path}/mine/v000001"]


def test_codelist_sizes_include_every_list_in_large_sheet(spark, tmp_path):
    csv_rows = "".join(f"list{i},A,2\nlist{i},B,\n" for i in range(60))
    (tmp_path / "many.csv").write_text(f"Tab,Code,Baby Count\n{csv_rows}")
    cli.main(
        ["codelists", "--sheet", f"Many={tmp_path}/many.csv", "--output", str(tmp_path)]
    )
    sizes_df = Table(spark, f"{tmp_path}/codelists/codelist_sizes").read()
    assert_rows(sizes_df, [(f"list{i}", 2, 1) for i in range(60)])
