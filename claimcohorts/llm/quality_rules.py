"""Rule-based quality filtering: a table of thresholds, compiled into one projection with no UDF and no shuffle.

Words are delimited by ASCII whitespace, and lines are counted only if they contain a word.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimcohorts.llm.expressions import let, total, expand_struct

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
BULLETS = "-*•‣◦"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from have",
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als",
    "fr": "de la le et les des en un du une que pour est par qui dans avec sur pas au",
    "es": "de la que el en y los se del las un por con no su una para es al lo",
}


class QualityRule(NamedTuple):
    """A text passes if ``count``, divided by ``per`` if given, is within the inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_few_words", "n_words", at_least=20),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=0.3),
)
RULES = (
    QualityRule("too_many_words", "n_words", at_most=100_000),
    QualityRule("odd_word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("many_symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("many_exclamations", "n_exclamations", per="n_words", at_most=0.2),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("doubled_words", "n_doubled_words", per="n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.6),
    QualityRule("mostly_bullets", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("many_ellipses", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INLINE_WHITESPACE = " \t\v\f\r"


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    base_rules: Sequence[QualityRule] = BASE_RULES,
    stop_words: Iterable[str] = tuple(" ".join(STOP_WORDS.values()).split()),
) -> DataFrame:
    """Add the counts from `compute_text_counts`, the names of the ``failed_rules``, ``base_failed`` and ``kept``.

    ``kept`` is true if no rule failed, and ``base_failed`` if any of ``base_rules`` did. A ratio with a zero
    denominator never fails a rule. Null and empty texts have all-zero counts, so they fail the minimum word count.
    Texts are processed in full in O(n log n) time, each row is evaluated independently, and empty input is supported.
    """

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = _get_failed_rules([*base_rules, *rules], counts)
        result = counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )
        return result.withField(
            "base_failed", size(_get_failed_rules(base_rules, counts)) > 0
        )

    return expand_struct(
        docs,
        let(compute_text_counts(coalesce("text", lit("")), stop_words), evaluate_rules),
    )


def compute_text_counts(text: Column, stop_words: Iterable[str]) -> Column:
    """Return a struct of all the counts that a rule can reference.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_doubled_words`` words equal to the previous word,
    and ``n_repeat_words`` words inside a window of `REPEAT_WINDOW` words that occurs more than once.
    """
    case_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(words: Column, lines: Column, marks: Column) -> Column:
        n_symbols = length(replace(marks, lit("!")))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": n_symbols,
            "n_exclamations": length(marks) - n_symbols,
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_replace(text, f"[^{SYMBOLS}!]+", "").alias("marks"),
    )
    return let(
        parts,
        lambda parsed: build_counts(parsed["words"], parsed["lines"], parsed["marks"]),
    )


def _starts_with_bullet(line: Column) -> Column:
    return left(ltrim(line, lit(_INLINE_WHITESPACE)), lit(1)).isin(*BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        rtrim(line, lit(_INLINE_WHITESPACE)),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _get_failed_rules(rules: Sequence[QualityRule], counts: Column) -> Column:
    def get_name_if_failed(rule: QualityRule) -> Column:
        value = (
            try_divide(counts[rule.count], counts[rule.per])
            if rule.per
            else counts[rule.count]
        )
        return when(
            (value < lit(rule.at_least)) | (value > lit(rule.at_most)), rule.name
        )

    return array_compact(array(*map(get_name_if_failed, rules)).cast("array<string>"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows that share a hash are compared word by word."""

    def find_duplicate_starts(entries: Column) -> Column:
        """Return the start of each (key, start) struct whose key occurs more than once."""

        def is_duplicate(ordered: Column, i: Column) -> Column:
            return ordered[i]["key"].isin(
                get(ordered, i - 1)["key"], get(ordered, i + 1)["key"]
            )

        return let(
            sort_array(entries),
            lambda ordered: F.filter(ordered, lambda _, i: is_duplicate(ordered, i))[
                "start"
            ],
        )

    def key_by_text(start: Column) -> Column:
        return _key_start_struct(
            concat_ws(" ", *(words[start + offset] for offset in range(REPEAT_WINDOW))),
            start,
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        repeated = find_duplicate_starts(
            transform(
                find_duplicate_starts(transform(hashes, _key_start_struct)), key_by_text
            )
        )
        has_duplicate_hashes = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hashes, let(sort_array(repeated), count_covered_words)
        ).otherwise(0)

    return let(_hash_windows(words), count_from_hashes)


def _hash_windows(words: Column) -> Column:
    """Hash every sliding window by doubling: two n-word hashes combine into one 2n-word hash."""

    def combine_hashes(hashes: Column, stride: int) -> Column:
        return transform(
            hashes,
            lambda h, i: shiftleft(h, stride).bitwiseXOR(get(hashes, i + stride)),
        )

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while stride := min(width, REPEAT_WINDOW - width):
        hashes, width = (
            let(hashes, partial(combine_hashes, stride=stride)),
            width + stride,
        )
    return F.slice(hashes, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))


def _key_start_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))
