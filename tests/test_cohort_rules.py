"""Test the cohort rules on small synthetic datasets against hand-computed results."""

import pytest

from claimcohorts.config import StudyConfig
from claimcohorts.queries import deliveries, infants, person_years
from tests.support import assert_rows, day, write_tables

CODELISTS = [
    {"tab": "delivery", "code_type": "ICD-10-CM", "code": "TWINS", "baby_count": 2},
    {"tab": "delivery", "code_type": "CPT", "code": "BIRTH"},
    {"tab": "newborn", "code_type": "CPT", "code": "CHECK"},
]


def make_claim_line(
    person_id: int,
    claim_id: int,
    start_date: str | None,
    end_date: str | None = None,
    code: str = "BIRTH",
) -> dict:
    service_dates = {
        "dos_from": start_date and day(start_date),
        "dos_thru": start_date and day(end_date or start_date),
    }
    return {
        "pers_id": person_id,
        "clm_id": claim_id,
        "yr": 2021,
        "proc_cd": code,
        **service_dates,
    }


def make_birth_row(person_id: int, dob: str, flagged: int | None = None) -> dict:
    return {"pers_id": person_id, "dob_derv": day(dob), "mult_dob": flagged}


def make_enrollment_months(
    person_id: int, plan: str | None, *yrmons: int
) -> list[dict]:
    return [
        {"pers_id": person_id, "prim_med_plan": plan, "yrmon": yrmon}
        for yrmon in yrmons
    ]


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_tables(
        tmp_path, codelists=CODELISTS, **rows_by_table
    )


def test_keeps_all_hits_for_person_with_any_claim_in_maternal_age_range(spark, tables):
    folder = tables(
        dob=[
            make_birth_row(1, "2009-06-01"),
            make_birth_row(2, "1970-01-01"),
            make_birth_row(4, "1990-01-01"),
        ],
        medical_adj=[
            *(make_claim_line(1, 1, "2021-05-31"), make_claim_line(1, 2, "2021-06-01")),
            *(
                make_claim_line(2, 3, "2021-01-01"),
                make_claim_line(3, 4, "2021-01-01"),
                make_claim_line(4, 5, None),
            ),
        ],
    )
    qualified_df = deliveries.delivery_qualified_hits(spark, folder).select(
        "pers_id", "age_at_dos", "age_status"
    )
    assert_rows(
        qualified_df, [(1, 11, "in range"), (1, 12, "in range"), (3, None, "unknown")]
    )
    older_range_df = deliveries.delivery_qualified_hits(
        spark, folder, StudyConfig(min_maternal_age=13, max_maternal_age=55)
    )
    assert_rows(older_range_df.select("pers_id"), [(2,), (3,)])


def test_episode_uses_procedure_date_and_deduplicates_diagnoses(spark, tables):
    folder = tables(
        medical_adj=[
            make_claim_line(1, 1, "2020-12-30", "2021-01-03", code="ROOM"),
            *[make_claim_line(1, 1, "2021-01-01")] * 2,
        ],
        med_dx=[{"pers_id": 1, "clm_id": 1, "dx": "TWINS "}] * 2,
        agg_yr_plan=[{"pers_id": 1, "yr": 2021, "prim_med_plan": "Com-Ers"}] * 2,
    )
    episodes_df = deliveries.delivery_episodes(spark, folder).select(
        "n_dx_rows",
        "n_cpt_rows",
        "n_claims",
        "episode_len_days",
        "baby_count",
        "delivery_dt",
        "delivery_dt_src",
        "ins",
    )
    assert_rows(
        episodes_df, [(1, 2, 1, 4, 2, day("2021-01-01"), "cpt", "Commercial")] * 2
    )


def test_larger_gap_threshold_merges_episodes(spark, tables):
    folder = tables(
        medical_adj=[
            make_claim_line(1, 1, "2021-01-01"),
            make_claim_line(1, 2, "2021-01-04"),
        ]
    )
    assert (
        deliveries.delivery_episode_summary(
            spark, folder, StudyConfig(episode_gap_days=2)
        ).count()
        == 2
    )
    assert (
        deliveries.delivery_episode_summary(
            spark, folder, StudyConfig(episode_gap_days=3)
        ).count()
        == 1
    )


def test_selects_nearest_segment_and_prefers_commercial_on_ties(spark, tables):
    def make_coverage_rows(person_id: int) -> list[dict]:
        medicaid_rows = make_enrollment_months(
            person_id, "Medicaid", 201911, 201912, 201912, 202001, 202003, 202013
        )
        return [
            *medicaid_rows,
            *make_enrollment_months(person_id, "Commercial", 202001, 202002),
            *make_enrollment_months(person_id, None, 202004),
        ]

    births = [
        make_birth_row(1, "2020-01-15"),
        make_birth_row(2, "2019-10-20"),
        make_birth_row(3, "2020-04-10"),
    ]
    folder = tables(
        dob=births,
        agg_yrmon_plan=[
            *make_coverage_rows(1),
            *make_coverage_rows(2),
            *make_coverage_rows(3),
        ],
    )
    expected_segments = [
        (1, "Medicaid", 1, day("2019-11-01"), day("2020-01-31"), 4, None),
        (1, "Medicaid", 2, day("2020-03-01"), day("2020-03-31"), 1, None),
        (1, "Commercial", 1, day("2020-01-01"), day("2020-02-29"), 2, None),
    ]
    assert_rows(
        infants.coverage_segments(spark, folder).where("pers_id = 1"), expected_segments
    )
    selected_df = infants.infant_coverage_pick(spark, folder).select(
        "pers_id", "ins", "days_to_enroll", "n_tied_at_min"
    )
    assert_rows(
        selected_df,
        [(1, "Commercial", 0, 2), (2, "Medicaid", 12, 1), (3, "Medicaid", 10, 1)],
    )


def test_claims_after_cutoff_set_window_flags_but_are_censored(spark, tables):
    birth_dates = ["2020-01-01", "2020-01-01", "2025-06-20", "2025-06-20", "2025-07-05"]
    first_claim_dates = ["2020-01-06", "2019-12-31", "2025-06-30", "2025-07-05"]
    folder = tables(
        dob=[
            make_birth_row(person_id, dob) for person_id, dob in enumerate(birth_dates)
        ],
        medical_adj=[
            make_claim_line(person_id, 1, service_date)
            for person_id, service_date in enumerate(first_claim_dates)
        ],
    )
    columns = (
        "pers_id",
        "followup_days",
        "any_claim_event",
        "any_claim_time",
        "any_claim_30d",
    )
    expected = [
        (0, 400, 1, 5, 1),
        (1, 400, 0, 400, 0),
        (2, 10, 1, 10, 1),
        (3, 10, 0, 10, 1),
        (4, -5, 0, -5, 0),
    ]
    assert_rows(infants.infant_records(spark, folder).select(*columns), expected)


def test_summary_windows_are_configurable(spark, tables):
    folder = tables(
        dob=[make_birth_row(1, "2020-01-01"), make_birth_row(2, "2020-01-01")],
        agg_yrmon_plan=[
            *make_enrollment_months(1, "Medicaid", 202001),
            *make_enrollment_months(2, "Medicaid", 202006),
        ],
        medical_adj=[
            make_claim_line(1, 1, "2020-02-15", code="CHECK"),
            make_claim_line(2, 2, "2020-01-02", code="CHECK"),
        ],
    )

    def get_counts(config: StudyConfig):
        summary_df = infants.infant_cohort_summary(spark, folder, config).where(
            "birth_year = '2020'"
        )
        return summary_df.select("n_enrolled_in_window", "n_nb_claim", "n_any_claim")

    assert_rows(get_counts(StudyConfig()), [(2, 1, 1)])
    assert_rows(
        get_counts(
            StudyConfig(enrollment_months=3, newborn_claim_days=60, any_claim_days=7)
        ),
        [(1, 1, 0)],
    )


def test_newborn_window_can_be_one_sided(spark, tables):
    folder = tables(
        dob=[make_birth_row(1, "2021-01-10")],
        medical_adj=[make_claim_line(1, 1, "2021-01-09", code="CHECK")],
    )
    assert person_years.staged_newborn_hits(spark, folder).first().in_dob_window
    assert (
        not person_years.staged_newborn_hits(
            spark, folder, StudyConfig(days_before_dob=0)
        )
        .first()
        .in_dob_window
    )
