"""Test claims extraction around each member's index date, and maternal continuity of coverage."""

from datetime import timedelta
from random import Random

import pytest

from claimcohorts import cli
from claimcohorts.plans import extract
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.extract import ClaimsExtract, DayWindow
from claimcohorts.plans.job import Run
from claimcohorts.queries.specifications import specification
from claimcohorts.reports.continuity import with_event_coverage
from claimcohorts.sources.person_tables import PersonTable
from claimcohorts.sources.tables import Sources
from tests.support import assert_matches_sql, assert_rows, day, create_df


@pytest.mark.parametrize(
    "window", [DayWindow(0, 0), DayWindow(0, 9), DayWindow(3, 20), DayWindow(200, 1)]
)
def test_assigns_rows_to_member_with_nearest_index_date_within_window(spark, window):
    rng, start = Random(3), day("1969-11-01")
    members = [
        ("c", n % 4, n, start + timedelta(rng.randrange(150)))
        for n in rng.sample(range(99), 40)
    ]
    rows = [
        (person_id, start + timedelta(n), "kept")
        for person_id in range(5)
        for n in range(-30, 190)
    ]
    rows += [rows[70], (1, None, ""), (None, start, "")]
    expected = []
    for person_id, service_date, note in rows:
        offsets = [
            ((service_date - index_date).days, episode_id, index_date)
            for _, member_person_id, episode_id, index_date in members
            if member_person_id == person_id and service_date
        ]
        if candidates := [
            entry for entry in offsets if -window.before <= entry[0] <= window.after
        ]:
            offset_days, episode_id, index_date = min(
                candidates, key=lambda entry: (abs(entry[0]), entry[1])
            )
            expected.append(
                (
                    person_id,
                    service_date,
                    note,
                    "c",
                    episode_id,
                    index_date,
                    offset_days,
                )
            )

    members_df = create_df(
        spark,
        "cohort string, pers_id bigint, episode_id bigint, index_dt date",
        members,
    )
    table = PersonTable(
        create_df(spark, "pers_id bigint, dos date, episode_id string", rows)
    )
    assert_rows(
        extract.rows_of_members(
            table, "dos", extract.assign_member_date_ranges(members_df, window)
        ),
        expected,
    )


def test_extract_is_replaced_atomically(
    spark_at_scale, dirty_folder, tmp_path, monkeypatch
):
    sources = Sources.from_folder(spark_at_scale, dirty_folder)
    claims_extract = ClaimsExtract(spark_at_scale, str(tmp_path))
    claims_extract.cut(Run(store_bucketed_by_person(sources)))
    for table_name in extract.SERVICE_DAYS:
        extracted_df = (
            claims_extract.tables()[table_name]
            .where("member_cohort = 'delivery'")
            .select(*sources[table_name].columns)
        )
        assert (
            extracted_df.exceptAll(sources[table_name]).isEmpty()
            and not extracted_df.isEmpty()
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(extract, "rows_of_members", lambda *_: 1 / 0)
        claims_extract.cut(Run(sources), {"infant": DayWindow(0, 7)})
    assert_matches_sql(
        claims_extract.summary(), dirty_folder, specification("cohort_claims_extract")
    )

    cli.main(
        [
            "extract",
            "--source",
            dirty_folder,
            "--output",
            str(tmp_path),
            "--window",
            "infant=0,7",
        ]
    )
    assert_rows(
        claims_extract.summary().selectExpr(
            "min(cohort)", "min(first_day)", "max(last_day)"
        ),
        [("infant", 0, 7)],
    )


def test_coverage_around_delivery_matches_hand_computed_results(spark):
    months_by_person = {
        1: [
            (202102, "Federal"),
            *((month, "Medicaid") for month in (202011, 202012, 202101, 202105)),
        ],
        2: [
            (202012, "Medicaid"),
            (202012, "Com-Ers"),
            (202012, "Com-Ers"),
            (202101, None),
            (202103, "Commercial"),
        ],
        3: [(202104, ""), (202105, "Federal"), (202113, "Federal"), (202106, None)],
    }
    rows = [
        (person_id, *month)
        for person_id, months in months_by_person.items()
        for month in months
    ]
    enrollment = PersonTable(
        create_df(spark, "pers_id bigint, yrmon bigint, prim_med_plan string", rows)
    )
    expected = [
        (1, day("2020-12-31"), "Medicaid", 1, 2, False, 1, "Other", 0),
        (1, day("2021-03-01"), "Not Enrolled", None, None, None, None, None, None),
        (2, day("2020-12-01"), "Commercial", 0, 0, False, 0, "Commercial", 2),
        (3, day("2021-04-15"), "Other", 0, 1, True, 1, None, None),
        (4, day("2021-04-15"), "Not Enrolled", None, None, None, None, None, None),
    ]
    events_df = create_df(
        spark, "pers_id bigint, dt date", [row[:2] for row in expected]
    )
    assert_rows(with_event_coverage(events_df, "dt", enrollment), expected)
    empty_enrollment = PersonTable(enrollment.rows.limit(0))
    assert_rows(
        with_event_coverage(events_df, "dt", empty_enrollment).select("ins").distinct(),
        [("Not Enrolled",)],
    )
