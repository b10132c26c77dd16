import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from claimcohorts.config import StudyConfig
from claimcohorts.functions import dates, numbers, payers, text
from claimcohorts.operators.display import PERCENT_METADATA, format_measures
from claimcohorts.queries import inputs
from tests.support import assert_rows, get_data_folder, day, create_df, run_sql


def assert_cases(spark, schema: str, expression, cases) -> None:
    """Assert that the expression returns the expected value for each ``(*inputs, expected)`` case."""
    df = create_df(spark, schema, cases)
    assert_rows(df.select(*df.columns[:-1], expression), cases)


def test_age_counts_completed_calendar_years(spark):
    cases = [
        ("2008-02-29", "2020-02-28", 11),
        ("2008-02-29", "2020-02-29", 12),
        ("2008-02-29", "2021-02-28", 12),
        ("2008-02-29", "2021-03-01", 13),
        ("1970-06-15", "2021-06-14", 50),
        ("1970-06-15", "2021-06-15", 51),
        ("2021-06-15", "2020-06-16", 0),
        ("2021-06-15", "2020-06-15", -1),
    ]
    cases = [(day(dob), day(as_of), age) for dob, as_of, age in cases] + [
        (None, day("2020-01-01"), None)
    ]
    assert_cases(
        spark, "born date, on date, age int", dates.age_years("on", "born"), cases
    )


def test_is_valid_yrmon_accepts_only_yyyymm(spark):
    valid = [202001, 202012, 999912]
    invalid = [202000, 202013, 202099, 20201, 2020101, -202001, 2**62]
    cases = [(yrmon, yrmon in valid) for yrmon in valid + invalid]
    assert_cases(
        spark, "yrmon bigint, real boolean", dates.is_valid_yrmon("yrmon"), cases
    )


def test_month_index_round_trips(spark):
    months_df = create_df(spark, "yrmon bigint", [(201912,), (202001,)]).withColumn(
        "i", dates.yrmon_index("yrmon")
    )
    month_starts_df = months_df.withColumn("start", dates.month_start("i"))
    actual_df = month_starts_df.select(
        "start", dates.to_yrmon("start"), dates.month_index("start") - col("i")
    )
    assert_rows(
        actual_df, [(day("2019-12-01"), 201912, 0), (day("2020-01-01"), 202001, 0)]
    )


def test_plan_to_payer_mapping_requires_exact_match(spark):
    cases = [
        ("Medicaid", "Medicaid"),
        ("Com-Trs", "Commercial"),
        (None, "Not Enrolled"),
    ]
    cases += [(plan, "Other") for plan in ("medicaid", "Commercial ", "", "Federal")]
    assert_cases(
        spark, "plan string, ins string", payers.map_plan_to_payer("plan"), cases
    )


def test_parse_integer_truncates_decimals_and_returns_null_for_invalid_input(spark):
    cases = [
        ("2", 2),
        ("2.0", 2),
        ("2.6", 2),
        ("04", 4),
        ("-2.6", -2),
        (".5", 0),
        ("3.", 3),
        ("1e1", 10),
    ]
    cases += [
        (invalid, None)
        for invalid in ("two", "2d", "1,5", "NaN", "99999999999", "", None)
    ]
    assert_cases(spark, "cell string, n int", numbers.parse_integer("cell"), cases)


def test_bin_start_floors_positive_and_negative_values(spark):
    assert_cases(
        spark,
        "x int, bin int",
        numbers.bin_start("x", 7),
        [(0, 0), (6, 0), (7, 7), (-1, -7), (None, None)],
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = [
        (1, 16, "6.2%"),
        (3, 16, "18.8%"),
        (7, 2000, "0.4%"),
        (0, 5, "0.0%"),
        (5, 5, "100.0%"),
        (1, 0, None),
    ]
    assert_cases(
        spark,
        "a bigint, b bigint, shown string",
        numbers.format_percent("a", "b"),
        cases,
    )


def test_measures_are_formatted_by_column_name(spark):
    schema = "year int, n_claims bigint, pct_kept double, claims_per_person double, pct_enrolled double"
    df = create_df(spark, schema, [(2020, 1234567, 0.1234, 2.346, 6.3)]).withMetadata(
        "pct_enrolled", PERCENT_METADATA
    )
    assert_rows(format_measures(df), [(2020, "1,234,567", "12.3%", "2.35", "6.3%")])


# Synthetic text with characters commonly introduced by pasting from documents.
TEXT_CLEANING_CASES = [
    ("“Café” – naïve’s Straße…", '"Cafe" - naive\'s Strasse...'),
    ("Ærø Œuvre Łódź Đặng ǣ ǿ", "AEro OEuvre Lodz Dang ae o"),
    ("éệ ß́", "ee ss"),
    ("  a\t\tb\r\nc d e　f\u0085", "a b c d e f"),
    ("Ελληνικά й й 日本語", "Ελληνικά й й 日本語"),
    (" \t ", ""),
    ("01960", "01960"),
    (None, None),
]


def test_clean_text_folds_to_ascii_and_collapses_whitespace(spark):
    assert_cases(
        spark,
        "raw string, clean string",
        text.clean_text(col("raw")),
        TEXT_CLEANING_CASES,
    )


def test_clean_text_is_idempotent(spark):
    rows = [
        (f"a{chr(code_point)}́ {chr(code_point)}",)
        for code_point in range(0x80, 0x2200)
    ]
    cleaned_df = create_df(spark, "raw string", rows).select(
        text.clean_text(col("raw")).alias("clean")
    )
    assert cleaned_df.where(text.clean_text(col("clean")) != col("clean")).isEmpty()


def test_cleaned_documents_match_nfd_reference(spark):
    translation_table = str.maketrans(
        {
            **text.ASCII_EXPANSIONS,
            **text.PUNCTUATION_TO_ASCII,
            **dict(zip("øØłŁđĐ", "oOlLdD")),
        }
    )

    def reference_clean_text(raw: str | None) -> str | None:
        if raw is None:
            return None
        unaccented = "".join(
            c for c in unicodedata.normalize("NFD", raw) if not unicodedata.combining(c)
        )
        return re.sub(r"\s+", " ", unaccented.translate(translation_table)).strip()

    _, documents = run_sql(
        get_data_folder("sf0.001"), "SELECT doc_id, text, lang, source FROM documents"
    )
    expected = [
        (doc_id, *map(reference_clean_text, texts)) for doc_id, *texts in documents
    ]
    assert_rows(inputs.clean_text(spark, get_data_folder("sf0.001")), expected)


def test_converts_headers_to_snake_case(spark):
    cases = [
        ("Baby Count", "baby_count"),
        (" Code  TYPE ", "code_type"),
        ("Review-Note:", "review_note"),
    ]
    assert_cases(
        spark, "header string, name string", text.to_snake_case(col("header")), cases
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"enrollment_months": 13},
        {"newborn_claim_days": 45},
        {"headline_stage": 4},
        {"last_complete_year": 2030},
    ],
)
def test_study_config_rejects_invalid_parameters(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        StudyConfig(**setting)
