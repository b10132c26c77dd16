import re
from collections import Counter
from random import Random

from claimcohorts.llm import queries
from claimcohorts.llm.quality_rules import QualityRule, apply_quality_rules
from tests.llm.support import (
    assert_matches_duckdb,
    assert_no_udf_or_shuffle,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_parquet_tables,
)
from tests.support import assert_rows, get_data_folder

WORDS = generate_text(Random(9), 80).split()
LINES = [" ".join(WORDS[start : start + 20]) for start in range(0, 80, 20)]

# Synthetic texts that each violate exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:19]),
    "repeated_passages": " ".join(WORDS + WORDS[:20]),
    "too_many_words": generate_text(Random(1), 100_001),
    "odd_word_length": " ".join(WORDS) + " " + "x" * 600,
    "many_symbols": " ".join(WORDS) + " #*$%&|<>#",
    "many_exclamations": " ".join(WORDS) + "!" * 17,
    "few_stop_words": " ".join(word for word in WORDS if len(word) > 3),
    "doubled_words": " ".join(f"{word} {word}" for word in WORDS),
    "repeated_lines": "\n".join(
        [" ".join(WORDS), *["menu", "home", "menu"] * 2, "home", "home"]
    ),
    "mostly_bullets": "\n".join(f" • {line}" for line in LINES),
    "many_ellipses": "... \n".join(LINES),
}


def test_each_rule_flags_its_violation(spark):
    docs_df = create_documents_df(
        spark, enumerate([" ".join(WORDS), *FAILING_TEXT_BY_RULE.values()])
    )
    evaluated_df = apply_quality_rules(
        with_conflicting_columns(docs_df, "kept", "n_words", "words", "key")
    )
    expected = [
        (i + 1, [rule], i < 2, False, "theirs")
        for i, rule in enumerate(FAILING_TEXT_BY_RULE)
    ]
    result_df = evaluated_df.select(
        "doc_id", "failed_rules", "base_failed", "kept", "words"
    )
    assert_rows(result_df, [(0, [], False, True, "theirs"), *expected])


def test_metrics_match_hand_computed_values(spark):
    rows = [
        (1, "é #1\n \né #1\n\né #1 \n \n<b>"),
        (2, "a " * 9),
        (3, "a b c d e f g h X a b c d e f g h"),
        (4, None),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = [
        (1, 7, 12, 5, 1, 0),
        (2, 9, 9, 0, 0, 9),
        (3, 17, 17, 0, 0, 16),
        (4, 0, 0, 0, 0, 0),
    ]
    assert_rows(
        apply_quality_rules(create_documents_df(spark, rows)).select(*columns), expected
    )


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("shouting", "n_exclamations", per="n_words", at_most=0.3)]
    docs_df = create_documents_df(
        spark,
        [(1, "a " * 10), (2, "a " * 9 + "b!!!"), (3, "a " * 9 + "b!!!!"), (4, "")],
    )
    result_df = apply_quality_rules(docs_df, rules, base_rules=[]).select(
        "doc_id", "kept"
    )
    assert_rows(result_df, [(1, True), (2, True), (3, False), (4, True)])


def test_empty_input(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql_without_udf_or_shuffle(spark, tmp_path):
    rng = Random(2)
    repetitive_texts = [" ".join(rng.choices(["ab", "a\nb"], k=n)) for n in range(60)]
    edge_case_folder = write_parquet_tables(
        tmp_path,
        documents=create_documents_df(
            spark,
            with_edge_case_rows([*FAILING_TEXT_BY_RULE.values(), *repetitive_texts]),
        ),
    )
    for folder in (edge_case_folder, get_data_folder("sf0.01")):
        result_df = queries.quality_verdicts(spark, folder)
        assert_matches_duckdb(
            result_df, folder, queries.read_query_sql("quality_verdicts")
        )
        assert_no_udf_or_shuffle(result_df)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def test_query_matches_python_reference(spark, tmp_path):
    sample_rows = queries.read_table(
        spark, get_data_folder("sf0.001"), "documents"
    ).collect()
    rows = with_edge_case_rows(
        [*FAILING_TEXT_BY_RULE.values(), *(row.text for row in sample_rows)]
    )
    result_rows = queries.quality_verdicts(
        spark,
        write_parquet_tables(tmp_path, documents=create_documents_df(spark, rows)),
    ).collect()
    assert_rows(
        [row[:7] for row in result_rows],
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    assert all(
        row.kept == (not row.failed_rules) and not (row.kept and row.base_failed)
        for row in result_rows
    )


def test_bullet_and_ellipsis_detection_ignores_surrounding_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, "\t- one\r\n \t• two…\t\r\nthree...\r\nfour... - five\r\n")]
    )
    assert apply_quality_rules(docs_df).select(
        "n_lines", "n_bullet_lines", "n_ellipsis_lines"
    ).collect() == [(4, 2, 2)]
