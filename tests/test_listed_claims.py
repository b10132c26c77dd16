import pytest

from claimcohorts.operators.codes import (
    DELIVERY_LIST,
    NEWBORN_LIST,
    match_claims,
    select_entries,
)
from claimcohorts.plans.listed_claims import CodeListClaims
from claimcohorts.sources.tables import CLAIM_TABLES, Sources
from tests.support import assert_rows, write_tables


@pytest.mark.parametrize("trim", [True, False])
def test_code_list_prefilter_preserves_matches_for_null_padded_and_duplicate_rows(
    spark, tmp_path, trim
):
    # Synthetic claims with deliberately malformed codes.
    codes = [
        "Z370",
        " Z370 ",
        "z370",
        "Z370\t",
        "99460",
        "99460 ",
        "",
        " ",
        "J00",
        None,
    ]
    rows = [
        {"pers_id": key, "clm_id": key, "code": code}
        for key in (1, 1, None)
        for code in codes
    ]
    entries = [
        (DELIVERY_LIST, "ICD-10-CM", code) for code in ("Z370", "Z370", "", None)
    ]
    entries += [
        (NEWBORN_LIST, "CPT", "99460 "),
        (NEWBORN_LIST, "ICD-10-CM", "Z370"),
        (None, "ICD-10-CM", "J00"),
    ]
    folder = write_tables(
        tmp_path,
        med_dx=[row | {"dx": row["code"]} for row in rows],
        medical_adj=[row | {"proc_cd": row["code"]} for row in rows],
        codelists=[
            {"tab": tab, "code_type": code_type, "code": code}
            for tab, code_type, code in entries
        ],
    )
    sources = Sources.from_folder(spark, folder)
    filtered_sources = CodeListClaims(sources).as_sources
    for tab in (DELIVERY_LIST, NEWBORN_LIST):
        actual, expected = (
            match_claims(
                claims["med_dx"],
                claims["medical_adj"],
                select_entries(sources["codelists"], tab),
                trim,
            )
            for claims in (filtered_sources, sources)
        )
        assert_rows(actual, expected)
    assert [filtered_sources[table].count() for table in CLAIM_TABLES] == [18, 18]


def test_handles_empty_claim_tables_without_load_dates(spark, tmp_path):
    empty_sources = Sources.from_folder(spark, write_tables(tmp_path))
    without_load_dt = empty_sources.replacing(
        **{table: empty_sources[table].drop("load_dt") for table in CLAIM_TABLES}
    )
    assert all(
        CodeListClaims(without_load_dt).as_sources[table].isEmpty()
        for table in CLAIM_TABLES
    )
