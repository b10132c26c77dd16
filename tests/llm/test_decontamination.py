import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcohorts.llm import queries
from claimcohorts.llm.decontamination import find_contamination, remove_contamination
from claimcohorts.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    assert_matches_duckdb,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
    write_parquet_tables,
)
from tests.support import assert_rows, get_data_folder, create_df

SEQUENCES = st.lists(st.integers(1, 4) | st.just(70_000), max_size=150)


def items(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def reference_contamination(text, benchmark, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = tokenize(item)
        n = min(window, len(item))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1) if n}
        for i in (i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams):
            matched_positions.update(range(i, i + n))
            matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = Random(1)
    long_items = [generate_text(rng, n) for n in (10, 11, 25, 40)]
    benchmark = [
        *zip((9, 10, 11, 100), long_items),
        (5, "Ab, AB!"),
        (5, "one"),
        (6, ""),
        (7, None),
        (8, "?!"),
    ]
    benchmark += [(None, "line line"), (12, long_items[2]), (12, long_items[2])]
    words = long_items[0].split()
    texts = [
        f"{generate_text(rng, 20)} {item.upper()}. {generate_text(rng, 5)}"
        for item in long_items
    ]
    texts += [
        f"{long_items[1]} -- {long_items[2]}",
        " ".join(words[:5]),
        " ".join(words[5:]),
        " ".join(words[:9]),
    ]
    texts += [
        f"{generate_text(rng, 30_000)} {long_items[3]}",
        *(generate_text(rng, 50) for _ in range(20)),
    ]
    return with_edge_case_rows([long_items[2], *texts]), benchmark


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_sorts_all_suffixes(symbols):
    symbols = [*symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(SEQUENCES, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    index = FMIndex(np.array([*symbols, 0]))
    encoded_pattern = np.array(
        [symbol if symbol in symbols else -1 for symbol in pattern]
    )
    (low,), (high,) = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "options", [{"window": 10}, {"window": 3, "shard_bytes": 500, "block_bytes": 400}]
)
def test_contamination_matches_brute_force_ngram_scan(spark, corpus, options):
    rows, benchmark = corpus
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows),
        "n_words",
        "item_ids",
        "word_spans",
        "item_id",
        "contaminated",
    )
    result_df = find_contamination(
        docs_df, with_conflicting_columns(items(spark, benchmark), "doc_id"), **options
    )
    expected = [
        (doc_id, "theirs", *reference_contamination(text, benchmark, options["window"]))
        for doc_id, text in rows
    ]
    assert_rows(
        result_df.select(
            "doc_id", "item_id", "n_words", "n_hit", "item_ids", "contaminated"
        ),
        expected,
    )


@pytest.mark.parametrize("block_bytes", [1, 1000])
def test_adjacent_matches_are_removed_as_one_span(spark, block_bytes):
    docs_df = create_documents_df(
        spark, [(1, "Où: red fox, Blue Jay! Fin. red fox"), (2, "red jay"), (3, None)]
    )
    result_df = find_contamination(
        docs_df,
        items(spark, [(1, "red fox"), (2, "blue jay")]),
        block_bytes=block_bytes,
    )
    cleaned_df = remove_contamination(result_df).select("doc_id", "text", "word_spans")
    assert_rows(
        cleaned_df,
        [(1, "Où: Fin. ", [(1, 5), (6, 8)]), (2, "red jay", []), (3, None, [])],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), items(spark, [(1, "a")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), items(spark, [])
    )
    assert_rows(result_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])


def test_query_matches_reference_sql_without_shuffle(spark, corpus, tmp_path):
    edge_case_folder = write_parquet_tables(
        tmp_path,
        documents=create_documents_df(spark, corpus[0]),
        benchmark=items(spark, corpus[1]),
    )
    for folder in (edge_case_folder, get_data_folder("sf0.01")):
        result_df = queries.benchmark_contamination(spark, folder)
        assert_matches_duckdb(
            result_df, folder, queries.read_query_sql("benchmark_contamination")
        )
        assert "Exchange" not in get_physical_plan(result_df)
