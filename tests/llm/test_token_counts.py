import json
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from claimcohorts.llm import queries
from claimcohorts.llm.token_counts import TokenCounter, count_tokens
from claimcohorts.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    TEXT_STRATEGY,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder


def reference_token_counts(tokenizer_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 2048


@pytest.fixture(scope="module")
def counter_and_library():
    tokenizer_json = Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return TokenCounter(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(text=TEXT_STRATEGY)
def test_counts_match_reference_tokenizer(counter_and_library, text):
    counter, tokenizer = counter_and_library
    assert counter.count_all([text.encode()]).tolist() == [
        len(tokenizer.encode(text, add_special_tokens=False))
    ]


def test_cache_eviction_does_not_change_counts(counter_and_library, monkeypatch):
    counter, tokenizer = counter_and_library
    monkeypatch.setattr("claimcohorts.llm.tokenizing.MAX_REMEMBERED_BYTES", 9000)
    for text in (generate_text(Random(seed % 3), 200) for seed in range(9)):
        assert counter.count_all([text.encode()]).tolist() == [
            len(tokenizer.encode(text, add_special_tokens=False))
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rng = Random(8)
    rows = with_edge_case_rows(
        [
            generate_text(rng, 30),
            generate_text(rng, 30_000),
            "the " * 2048,
            "the " * 2049,
            "ha" * 50_000,
        ]
    )
    counts_df = count_tokens(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_tokens", "over_limit"
        ),
        resolve_tokenizer_path(name),
    )
    expected = reference_token_counts(resolve_tokenizer_path(name), rows)
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["dropout"] = 0.1
    (path := tmp_path / "dropout.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(create_documents_df(spark, []), str(path))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path(queries.TOKENIZER)
        ).collect()
        == []
    )


def test_query_matches_reference_without_shuffle(spark):
    folder = get_data_folder("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = queries.token_counts(spark, folder)
    assert_rows(
        result_df,
        reference_token_counts(resolve_tokenizer_path(queries.TOKENIZER), rows),
    )
    assert "Exchange" not in get_physical_plan(result_df)
