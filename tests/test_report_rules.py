"""Tests for the sensitivity and quality report rules, using small synthetic datasets and hand-computed results."""

from claimcohorts.queries import deliveries, person_years
from tests.support import assert_rows, day, write_tables
from tests.test_cohort_rules import (
    CODELISTS,
    make_birth_row,
    make_claim_line,
    make_enrollment_months,
)


def make_enrollment_row(person_id: int, plan: str, age: int = 30) -> dict:
    return {"pers_id": person_id, "yr": 2021, "prim_med_plan": plan, "age": age}


def make_diagnosis_row(
    person_id: int, claim_id: int, code: str, service_date: str = "2021-03-01"
) -> dict:
    return {
        "pers_id": person_id,
        "clm_id": claim_id,
        "yr": 2021,
        "dx": code,
        "dos": day(service_date),
    }


def test_larger_episode_gap_merges_more_claims(spark, tmp_path):
    claims = [
        make_claim_line(1, i, f"2021-03-{day_of_month:02}")
        for i, day_of_month in enumerate([1, 2, 5, 19])
    ]
    claims.append(make_claim_line(2, 9, "2021-06-01"))
    folder = write_tables(
        tmp_path,
        codelists=CODELISTS,
        medical_adj=claims,
        med_dx=[make_diagnosis_row(1, 0, "TWINS")],
    )
    episodes_by_gap = {0: 5, 1: 4, 3: 3, 7: 3, 14: 2, 30: 2}
    expected = [(gap, 2021, n, 2, n + 1, n - 2) for gap, n in episodes_by_gap.items()]
    assert_rows(deliveries.episode_gap_sensitivity(spark, folder), expected)


def test_delivery_month_payer_can_differ_from_annual_payer(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        codelists=CODELISTS,
        medical_adj=[
            make_claim_line(person, person, "2021-03-31") for person in range(1, 5)
        ],
        agg_yr_plan=[
            make_enrollment_row(person, "Medicaid") for person in (1, 1, 2, 3, 4)
        ],
        agg_yrmon_plan=[
            *(
                *make_enrollment_months(1, "Medicaid", 202103, 202103),
                *make_enrollment_months(1, "Com-Ers", 202103),
            ),
            *(
                *make_enrollment_months(2, "Medicaid", 202102, 202104),
                *make_enrollment_months(3, None, 202103),
                *make_enrollment_months(4, "Federal", 202103),
            ),
        ],
    )
    expected = [("Commercial", 1, 0.25), ("Not Enrolled", 2, 0.5), ("Other", 1, 0.25)]
    assert_rows(
        deliveries.payer_at_delivery(spark, folder),
        [(2021, "Medicaid", *row) for row in expected],
    )


def test_exclusion_flags_use_only_codes_from_episode_claims(spark, tmp_path):
    exclusions = [
        {"tab": "delivery_twin_excl", "code_type": "ICD-10-PCS", "code": "TWO "},
        {"tab": "stillbirth_excl", "code_type": "ICD-10-CM", "code": "STILL"},
    ]
    folder = write_tables(
        tmp_path,
        codelists=CODELISTS + exclusions,
        medical_adj=[
            *(make_claim_line(n, n, "2021-03-01") for n in (1, 2, 3)),
            make_claim_line(1, 1, "2021-03-01", code=" TWO"),
        ],
        med_dx=[
            make_diagnosis_row(2, 2, "STILL"),
            make_diagnosis_row(3, 99, "STILL"),
            make_diagnosis_row(3, 3, "TWO"),
        ],
    )
    flags = deliveries.episode_exclusion_flags(spark, folder).select(
        "pers_id", "is_multiple", "is_stillbirth"
    )
    assert_rows(flags, [(1, True, False), (2, False, True), (3, False, False)])


def test_dob_qc_groups_persons_by_dob_status(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        codelists=CODELISTS,
        medical_adj=[
            *(make_claim_line(person, person, "2021-03-01") for person in (1, 2, 3, 4)),
            make_claim_line(1, 9, "2021-04-01"),
        ],
        dob=[
            make_birth_row(1, "1990-01-01"),
            make_birth_row(2, "1950-01-01"),
            make_birth_row(3, "1990-01-01", flagged=1),
        ],
    )
    statuses = [
        ("Single DOB", 2, 1, 2, 3, 2, 0.5),
        ("Multiple DOB", 1, 1, 1, 1, 1, 0.25),
    ]
    statuses += [("No DOB", 1, 0, 1, 1, 0, 0.25)]
    expected = [
        ("Deliveries", 2021, payer, *status)
        for payer in ("Other", "Total")
        for status in statuses
    ]
    assert_rows(person_years.dob_qc(spark, folder), expected)
