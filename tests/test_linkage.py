from collections import Counter
from datetime import date, timedelta

import pytest

from claimcohorts.config import StudyConfig
from claimcohorts.models import linkage
from claimcohorts.queries import study
from claimcohorts.queries.specifications import with_dependencies
from claimcohorts.sources.scratch import materialize
from tests.support import assert_rows, get_data_folder, run_sql, write_tables
from tests.test_cohort_rules import CODELISTS, make_enrollment_months

INFANTS_SQL = with_dependencies("""-- uses: infant_spine
SELECT pers_id FROM infant_spine WHERE birth_year <= 2025
""")
BABY_COUNTS_SQL = with_dependencies("""-- uses: delivery_episodes
SELECT DISTINCT pers_id, episode_id, baby_count FROM delivery_episodes
""")
HEADLINE_COUNTS_SQL = with_dependencies("""-- uses: vital_comparison
SELECT year, sum(if(cohort LIKE 'Infants%', n, 0)) AS infants, sum(n) - infants AS babies, infants - babies
FROM vital_comparison WHERE ins = 'Total' GROUP BY year HAVING sum(n) > 0
""")
MOST_FREQUENT_ID_SQL = "SELECT mode(pers_id) FROM medical_adj"


@pytest.fixture(scope="module")
def families(tmp_path_factory) -> str:
    # Synthetic families: (person ID, days since 2020-12-31, plan, claim ID).
    mothers = [
        (1, 61, "Medicaid", 11),
        (2, 61, "Medicaid", 12),
        (3, 69, "Commercial", 13),
        (4, 75, "Medicaid", 14),
    ]
    mothers += [
        (5, 85, "Medicaid", 15),
        (6, 100, "Medicaid", 16),
        (7, 100, "Medicaid", 17),
        (8, 0, "Medicaid", 18),
    ]
    mothers += [
        (1, 200, "Medicaid", 19),
        *((9, 250 + 3 * n, "Medicaid", 50 + n) for n in range(13)),
    ]
    babies = [
        (101, 63, "Medicaid", 11),
        (102, 61, "Medicaid", 22),
        (103, 70, "Commercial", 23),
    ]
    babies += [
        (104, 75, "Commercial", 24),
        (105, 80, None, 12),
        (106, 100, "Medicaid", 26),
        (107, 100, "Medicaid", 27),
    ]
    babies += [
        (108, 1, "Medicaid", 28),
        (109, 250, "Medicaid", 50),
        (110, 200, None, 19),
    ]

    def to_date(day: int) -> date:
        return date(2020, 12, 31) + timedelta(day)

    def make_claim_line(person: int, day: int, claim: int) -> dict:
        code = "BIRTH" if person < 100 else "CHECK"
        return {
            "pers_id": person,
            "clm_id": claim,
            "proc_cd": code,
            "dos_from": to_date(day),
            "dos_thru": to_date(day),
        }

    return write_tables(
        tmp_path_factory.mktemp("families"),
        codelists=CODELISTS,
        medical_adj=[
            make_claim_line(person, day, claim)
            for person, day, _, claim in mothers + babies
        ],
        dob=[
            {"pers_id": person, "dob_derv": to_date(day)}
            for person, day, _, _ in babies
        ],
        agg_yr_plan=[
            {"pers_id": p, "yr": to_date(day).year, "prim_med_plan": plan}
            for p, day, plan, _ in mothers
        ],
        agg_yrmon_plan=[
            row
            for person, day, plan, _ in babies
            for row in make_enrollment_months(person, plan, 202100 + to_date(day).month)
        ],
    )


@pytest.fixture(scope="module")
def planted(spark, families):
    return materialize(study.mother_infant_linkage(spark, families), "births")


def test_synthetic_families_match_expected_linkage_rules(planted):
    expected = [
        (101, 1, "linked", "shared claim number", 1),
        (102, 2, "linked", "same day and payer", 1),
        (103, 3, "linked", "next day, same payer", 1),
        (104, 4, "linked", "same day, other payer", 1),
        (105, None, "infant only", "infant never enrolled", None),
        (None, 5, "delivery only", "mother's age unknown", None),
        *(
            (infant, None, "ambiguous", "same day and payer", 2)
            for infant in (106, 107)
        ),
        *(
            (None, mother, "candidate mother", "same day and payer", None)
            for mother in (6, 7)
        ),
        (108, 8, "linked", "next day, same payer", 1),
        (109, None, "infant only", "no partner near that day", None),
        *[(None, 9, "delivery only", "id stands for many persons", None)] * 13,
        (110, 1, "linked", "shared claim number", 1),
    ]
    assert_rows(
        planted.select("infant_id", "mother_id", "status", "reason", "n_candidates"),
        expected,
    )


def test_linkage_thresholds_are_configurable(spark, families):
    births = study.mother_infant_linkage(
        spark, families, StudyConfig(shared_claim_days=1, max_episodes_per_mother=13)
    )
    actual = births.where("infant_id IN (101, 109)").select(
        "infant_id", "mother_id", "status"
    )
    assert_rows(actual, [(101, None, "infant only"), (109, 9, "linked")])


def test_reconciliation_explains_count_differences_including_cross_year_birth(planted):
    expected = [
        (2020, "linked", "born and delivered in different years", 0, 1, -1),
        (2021, "linked", "born and delivered in different years", 1, 0, 1),
        (2021, "infant only", "no partner near that day", 1, 0, 1),
        (2021, "delivery only", "mother's age unknown", 0, 1, -1),
        (2021, "delivery only", "id stands for many persons", 0, 1, -1),
        (2021, "infant not counted", "not enrolled in time", -1, 0, -1),
        (2021, "baby not counted", "one episode counts per mother and year", 0, -1, 1),
    ]
    assert_rows(
        linkage.reconcile_birth_counts(planted).where("net_infants != 0"), expected
    )


@pytest.mark.parametrize("tables", ["sample", "dirty at scale"])
def test_linkage_covers_both_cohorts_and_reconciles_to_headline_counts(
    spark, spark_at_scale, dirty_folder, tables
):
    session, folder = (
        (spark, get_data_folder("sf0.01"))
        if tables == "sample"
        else (spark_at_scale, dirty_folder)
    )
    linkage_df = materialize(study.mother_infant_linkage(session, folder), "births")
    births = linkage_df.collect()
    assert_rows(
        [(row.infant_id,) for row in births if row.infant_id is not None],
        run_sql(folder, INFANTS_SQL)[1],
    )

    row_counts = Counter(
        (row.mother_id, row.episode_id) for row in births if row.mother_id is not None
    )
    claim_link_counts = Counter(
        (row.mother_id, row.episode_id)
        for row in births
        if row.reason == linkage.SHARED_CLAIM
    )
    baby_counts = Counter(
        {
            (mother, episode): n
            for mother, episode, n in run_sql(folder, BABY_COUNTS_SQL)[1]
        }
    )
    assert row_counts == baby_counts | claim_link_counts
    links = [row for row in births if row.status == linkage.LINKED]
    assert all(row.n_candidates == 1 for row in links)
    assert run_sql(folder, MOST_FREQUENT_ID_SQL)[1][0][0] not in {
        row.mother_id for row in links
    }

    totals = (
        linkage.reconcile_birth_counts(linkage_df)
        .groupBy("year")
        .sum("n_infants", "n_babies", "net_infants")
        .collect()
    )
    assert_rows(
        [row for row in totals if any(row[1:])], run_sql(folder, HEADLINE_COUNTS_SQL)[1]
    )
