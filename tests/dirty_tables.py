"""Small source tables in which every kind of fault is common. All of it is made up for the tests."""

import random
from collections import defaultdict
from datetime import date, timedelta

PLACEHOLDER = 999
PLANS = ["Medicaid"] * 4 + [
    "Commercial",
    "Com-Ers",
    "Com-ErsTrs",
    "Com-Trs",
    "Federal",
    "medicaid",
    "",
    None,
]
DIAGNOSES = [
    "D1",
    "D2",
    "D3",
    " D1",
    "D2 ",
    "d1",
    "D1\t",
    "N1",
    "N2",
    "N1 ",
    "B1",
    "TW",
    "SB",
    "P1",
    "X",
    "",
    None,
]
PROCEDURES = [
    "P1",
    "P2",
    "P1 ",
    "0P3",
    "Q1",
    "C1",
    "C2",
    " C1",
    "NQ",
    "TP",
    "D1",
    "X",
    "",
    None,
]
CODELISTS = [
    ("delivery", "ICD-10-CM", "D1", None),
    ("delivery", "ICD-10-CM", "D1", None),
    ("delivery", "ICD-10-CM", "D2", 2),
    ("delivery", "ICD-10-CM", "D2", 3),
    ("delivery", "ICD-10-CM", "D3 ", 0),
    ("delivery", "ICD-10-CM", "B1", 1),
    ("delivery", "ICD-10-CM", None, 4),
    ("delivery", "CPT", "P1", 5),
    ("delivery", "CPT", "P2", None),
    ("delivery", "CPT", " P2", None),
    ("delivery", "CPT", "never billed", None),
    ("delivery", "ICD-10-PCS", "Q1", None),
    ("delivery", "ICD-10-PCS", "P1", None),
    ("delivery", "cpt", "0P3", None),
    ("delivery", None, "X", None),
    ("Delivery", "ICD-10-CM", "X", None),
    ("newborn", "ICD-10-CM", "N1", None),
    ("newborn", "ICD-10-CM", "N1", 1),
    ("newborn", "ICD-10-CM", "N2", None),
    ("newborn", "ICD-10-CM", "B1", None),
    ("newborn", "CPT", "C1", None),
    ("newborn", "CPT", "C1", None),
    ("newborn", "CPT", "C2 ", None),
    ("newborn", "ICD-10-PCS", "NQ", None),
    ("delivery_twin_excl", "ICD-10-CM", "TW", None),
    ("delivery_twin_excl", "ICD-10-PCS", "TP", None),
    ("stillbirth_excl", "ICD-10-CM", " SB", None),
    (None, "CPT", "X", None),
]
SUBMITTERS = [
    ("1", "MD", "C"),
    ("2", None, "C"),
    ("2", "MD", None),
    ("3", "x", None),
    ("04", "MD", None),
    (None, "MD", "C"),
]
# Day offsets from birth that fall on either side of each window boundary.
BOUNDARY_DAY_OFFSETS = [
    -8,
    -7,
    -1,
    0,
    0,
    0,
    1,
    2,
    7,
    8,
    30,
    31,
    60,
    61,
    90,
    91,
    120,
    121,
    269,
    270,
    365,
    366,
    400,
    401,
]


def generate_dirty_tables(seed: int, n_persons: int = 240) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables: dict[str, list[dict]] = defaultdict(list)

    def add_with_duplicates(table: str, **row) -> None:
        tables[table].extend([row] * rng.choice([1, 1, 1, 1, 1, 2, 3]))

    def maybe_null(value, null_probability: float = 0.1):
        return None if rng.random() < null_probability else value

    def jitter_date(base_date: date, day_offsets) -> date:
        return base_date + timedelta(rng.choice(day_offsets))

    def add_claim(person_id: int, service_date: date) -> None:
        header = {
            "pers_id": maybe_null(
                PLACEHOLDER if rng.random() < 0.3 else person_id, 0.03
            ),
            "clm_id": maybe_null(rng.randrange(600), 0.05),
            "yr": maybe_null(service_date.year + rng.choice([0, 0, 0, 1]), 0.05),
            "payor_code": maybe_null(rng.randint(1, 5)),
        }
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            add_with_duplicates(
                "medical_adj",
                **header,
                proc_cd=rng.choice(PROCEDURES),
                dos_from=maybe_null(jitter_date(service_date, [0, 0, 1])),
                dos_thru=maybe_null(
                    jitter_date(service_date, [-9, -2, -1, 0, 0, 1, 3, 25]), 0.25
                ),
                admit_dt=maybe_null(jitter_date(service_date, [-1, 0, 2]), 0.5),
                discharge_dt=maybe_null(jitter_date(service_date, [-2, 0, 3, 30]), 0.5),
                claim_type=rng.choice(["IP", " OP", "PR ", None]),
                load_dt=maybe_null(jitter_date(service_date, [-40, 10, 200, 2000])),
            )
        for _ in range(rng.choice([0, 1, 2, 3])):
            dates = {
                "dos": maybe_null(jitter_date(service_date, [0, 0, 1])),
                "load_dt": maybe_null(jitter_date(service_date, [10, 200, 2000])),
            }
            add_with_duplicates("med_dx", **header, **dates, dx=rng.choice(DIAGNOSES))

    for person_id in [*range(n_persons), PLACEHOLDER]:
        event_date = jitter_date(
            date(rng.randint(2018, 2026), 1, 1), [0, 59, 170, 180, 181, 364]
        )
        age = (
            30
            if person_id == PLACEHOLDER
            else rng.choice([0] * 8 + [11, 12, 13, 30, 30, 50, 51])
        )
        birth_date = (
            event_date
            if age == 0
            else jitter_date(
                date(event_date.year - age, event_date.month, min(event_date.day, 28)),
                [-1, 0, 1],
            )
        )
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            dobs = rng.choice([None, [], [birth_date], [birth_date, None, birth_date]])
            add_with_duplicates(
                "dob",
                pers_id=person_id,
                dob_derv=maybe_null(jitter_date(birth_date, [0, 0, 3])),
                mult_dob=maybe_null(1, 0.88),
                dobs=dobs,
            )
        for _ in range(rng.choice([0, 2, 5, 9])):
            add_claim(person_id, jitter_date(event_date, BOUNDARY_DAY_OFFSETS))
        for year in rng.choices(
            range(event_date.year - 1, event_date.year + 2), [1, 4, 2], k=3
        ):
            add_with_duplicates(
                "agg_yr_plan",
                pers_id=person_id,
                yr=year,
                prim_med_plan=rng.choice(PLANS),
                age=maybe_null(year - birth_date.year),
            )
        for plan in rng.choices(PLANS, k=rng.choice([0, 1, 2, 3])):
            start_month = (
                event_date.year * 12
                + event_date.month
                - 1
                + rng.choice([-14, -3, -1, 0, 0, 0, 1, 2, 12, 13])
            )
            for month in rng.sample(range(start_month, start_month + 6), 4):
                yrmon = month // 12 * 100 + rng.choice(
                    [month % 12 + 1] * 20 + [0, 13, 99]
                )
                add_with_duplicates(
                    "agg_yrmon_plan",
                    pers_id=person_id,
                    yrmon=yrmon,
                    prim_med_plan=plan,
                    age=maybe_null(month % 3),
                )

    for entry in CODELISTS:
        tables["codelists"].append(
            dict(
                zip(("tab", "code_type", "code", "baby_count"), entry),
                source_sheet="Sheet",
            )
        )
    for submitter in SUBMITTERS:
        tables["submitter_info"].append(
            dict(zip(("payor_code", "medicaid_plan", "commercial_plan"), submitter))
        )
    for year in range(2018, 2024):
        payers = (
            "medicaid",
            "private_insurance",
            "self_pay",
            "other",
            "unknown_or_not_stated",
            "total",
        )
        tables["vital_stats"].append(
            {
                "year": year,
                **{payer: maybe_null(rng.choice([0, 7, 20])) for payer in payers},
            }
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return dict(tables)
