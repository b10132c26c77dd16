import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimcohorts.llm import queries
from claimcohorts.llm.substring_dedup import plan_exchange, remove_repeated_passages
from claimcohorts.llm.suffix_runs import SuffixRuns, SortDimensions
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder

TINY_CORPORA = st.lists(
    st.tuples(st.integers(0, 4), st.text("ab\0", max_size=70)), max_size=6
)


def compute_removal_masks(rows, window_size):
    """Yield a per-byte mask for each row, marking windows that also occur in a document with a lower ID."""
    min_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for i in range(len(data) - window_size + 1):
            min_doc_id_by_window.setdefault(data[i : i + window_size], doc_id)
    for doc_id, data in rows:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if min_doc_id_by_window[data[i : i + window_size]] < doc_id:
                removal_mask[i : i + window_size] = True
        yield removal_mask


def reference_substring_dedup(rows, window_size):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for (doc_id, data), removal_mask in zip(
        rows, compute_removal_masks(rows, window_size), strict=True
    ):
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, list(
            zip(boundaries[::2], boundaries[1::2], strict=True)
        ), np.frombuffer(data, np.uint8)[~removal_mask].tobytes()


@pytest.fixture(scope="module")
def corpus():
    rng = Random(5)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 15_000)
    texts = [
        f"{generate_text(rng, 10)} {passage[: rng.randint(40, 300)]}{generate_text(rng, 10)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        f"x{long_text[:70_000]}y{long_text[70_000:]}",
        "a" * 49,
        "a" * 50,
        "b" + "a" * 50,
        "ab " * 30,
    ]
    texts += [
        (repeated_text := generate_text(rng, 30)) + repeated_text,
        "é" * 40 + "è",
        "é" * 40 + "ê",
        passage[:25],
        passage[25:50],
    ]
    rows = with_edge_case_rows(texts)
    rng.shuffle(rows)
    return [*rows, (-(2**62), passage[100:200]), (2**62, passage)]


@settings(deadline=None, max_examples=200)
@given(TINY_CORPORA, st.integers(1, 30), st.booleans())
def test_suffix_sort_repeats_match_brute_force(rows, window_size, split_runs):
    rows = [(doc_id, text.encode() * 2) for doc_id, text in rows]
    runs = SuffixRuns.of_texts(
        SortDimensions(window_size),
        np.array([i for i, _ in rows], int),
        np.arange(len(rows)),
        [t for _, t in rows],
    )
    spans, _ = (runs.one_by_one() if split_runs else runs).find_repeats()
    actual_masks = [np.zeros(len(data), bool) for _, data in rows]
    for _, row_idx, start, end in spans:
        actual_masks[row_idx][start:end] = True
    assert all(
        map(np.array_equal, actual_masks, compute_removal_masks(rows, window_size))
    )


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "cell_bytes": 4000, "fan_out": 4},
        {"min_bytes": 130},
    ],
)
def test_deduplication_matches_brute_force(spark_at_scale, corpus, options):
    docs_df = with_conflicting_columns(
        create_documents_df(spark_at_scale, corpus),
        "variant",
        "start",
        "cell",
        "removed_spans",
        "_salt",
    )
    columns = ("doc_id", "removed_spans", "kept_bytes", "variant", "_salt")
    result_df = remove_repeated_passages(docs_df, **options).select(*columns)
    assert_rows(
        result_df,
        [
            (*row, "theirs", "theirs")
            for row in reference_substring_dedup(corpus, options["min_bytes"])
        ],
    )


def test_shared_boilerplate_does_not_cause_partition_skew(spark):
    rng = Random(6)
    rows = [
        (
            i,
            f"{generate_text(rng, 8)} all rights reserved by the said author {generate_text(rng, 8)}",
        )
        for i in range(4000)
    ]
    texts_df = create_documents_df(spark, rows).selectExpr(
        "doc_id", "0L AS variant", "text"
    )
    exchange = plan_exchange(texts_df, SortDimensions(50), cell_bytes=4000, fan_out=512)
    partition_sizes = Counter()
    for batch in exchange.deal_documents(texts_df.toArrow().to_batches()):
        for block in filter(lambda block: block["facts"], batch.to_pylist()):
            partition_sizes[block["cell"]] += len(
                SuffixRuns.from_blocks(
                    exchange.shape, [block["facts"]], [block["data"]]
                )
            )
    assert max(partition_sizes.values()) < len(rows) / 3


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .selectExpr("doc_id", "binary(text)")
        .collect()
    )
    rows = [(doc_id, bytes(data)) for doc_id, data in rows]
    expected = []
    for (doc_id, data), removal_mask in zip(
        rows, compute_removal_masks(rows, 50), strict=True
    ):
        digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removal_mask]
        ).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                removal_mask.sum(),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                digest,
            )
        )
    assert_rows(queries.repeated_passages(spark, folder), expected)
