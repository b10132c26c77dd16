import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from claimcohorts.llm import lexical_search, queries
from claimcohorts.llm.lexical_search import search
from claimcohorts.llm.maxscore import (
    BOUND_UNIT,
    PostingList,
    find_top_k_documents,
    cumulative_upper_bounds,
)
from claimcohorts.llm.search_index import BM25Scorer, SearchIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    create_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder, create_df


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_impacts(docs: list[tuple]) -> list[tuple[int | None, dict[bytes, int]]]:
    term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if extract_terms(text)
    ]
    n_docs = len(term_freqs)
    n_tokens = sum(counts.total() for _, counts in term_freqs)
    doc_freqs = Counter(term for _, counts in term_freqs for term in counts)

    def compute_impact(term: bytes, tf: int, doc_length: int) -> int:
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9 * tf // (1000 * tf + 20 * (50 + 50 * doc_length * n_docs // n_tokens))
        )

    return [
        (
            doc_id,
            {
                term: compute_impact(term, tf, counts.total())
                for term, tf in counts.items()
            },
        )
        for doc_id, counts in term_freqs
    ]


def reference_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms_by_item = defaultdict(set)
    ranking = []
    impacts = reference_impacts(docs)
    for item_id, text in items:
        terms_by_item[item_id] |= set(extract_terms(text))
    for item_id, terms in terms_by_item.items():
        scores = [
            (doc_id, sum(doc_impacts.get(term, 0) for term in terms))
            for doc_id, doc_impacts in impacts
        ]
        scores.sort(key=lambda entry: (-entry[1], entry[0] is not None, entry[0] or 0))
        ranking += [
            (item_id, rank, *entry)
            for rank, entry in enumerate(scores[:k], start=1)
            if entry[1] > 0
        ]
    return ranking


def to_posting_lists(impacts: np.ndarray, n_paired: int) -> list[PostingList]:
    """Build a posting list for each nonzero row of a term-document impact matrix."""
    posting_lists = []
    for term_idx, row in enumerate(impacts):
        joint_maxima = [
            -(-((row + other) * (row > 0) * (other > 0)).max() // BOUND_UNIT)
            for other in impacts[:term_idx]
        ]
        pair_args = (term_idx, np.array(joint_maxima)) if term_idx < n_paired else ()
        posting_lists.append(
            PostingList(np.flatnonzero(row), row[row > 0], int(row.max()), *pair_args)
        )
    return [postings for postings in posting_lists if len(postings.docs)]


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 7), st.integers(1, 30)),
        elements=st.sampled_from([0, 0, 1, 2, 3, 9]),
    ),
    st.integers(0, 7),
    st.integers(1, 6),
    st.sampled_from([1, 1, BOUND_UNIT, 5 * BOUND_UNIT, 99 * BOUND_UNIT]),
)
def test_pruning_preserves_top_k_documents(impact_units, n_paired, k, min_score):
    impacts = impact_units * (BOUND_UNIT // 2)
    posting_lists = to_posting_lists(impacts, n_paired)
    totals = impacts.sum(axis=0)
    expected = [
        doc
        for doc in sorted(range(len(totals)), key=lambda doc: -totals[doc])[:k]
        if totals[doc] >= min_score
    ]
    result = find_top_k_documents(posting_lists, len(totals), k, min_score)
    assert (
        result.docs.tolist() == expected
        and result.scores.tolist() == totals[expected].tolist()
    )
    assert np.all(
        cumulative_upper_bounds(posting_lists)[1:]
        >= impacts[impacts.any(axis=1)].cumsum(axis=0).max(axis=1)
    )


def test_pairwise_bounds_prune_more_postings_than_per_term_bounds():
    impacts = np.zeros((3, 1000), np.int64)
    impacts[0, ::2] = impacts[1, 1::2] = 4 * BOUND_UNIT
    impacts[2, :3] = 5 * BOUND_UNIT
    unpaired, paired = (
        find_top_k_documents(to_posting_lists(impacts, n_paired), 1000, k=3)
        for n_paired in (0, 2)
    )
    assert unpaired.docs.tolist() == paired.docs.tolist() == [0, 1, 2]
    assert (unpaired.n_read, paired.n_read) == (503, 3)


def test_index_stores_joint_maximum_for_each_term_pair(spark, tmp_path):
    docs = [(n, generate_text(Random(n), 5 + n)) for n in range(60)]
    index = SearchIndex(spark, str(tmp_path)).build(
        create_documents_df(spark, docs).coalesce(1), n_paired_terms=30
    )
    pairs = index.table("pairs").orderBy("pair_no").collect()
    quantized_impacts = [
        {term: math.ceil(impact / BOUND_UNIT) for term, impact in doc.items()}
        for _, doc in reference_impacts(docs)
    ]

    def compute_joint_maximum(a: bytes, b: bytes) -> int:
        return max(
            (doc[a] + doc[b] for doc in quantized_impacts if a in doc and b in doc),
            default=0,
        )

    assert len(pairs) == 30 and b"the" in {row.term for row in pairs}
    for row in pairs:
        assert row.joint_maxima == [
            compute_joint_maximum(row.term, other.term)
            for other in pairs[: row.pair_no]
        ]


@pytest.mark.parametrize(
    ("shard_bytes", "n_paired_terms", "terms_per_block"),
    [(10**7, 512, 10**5), (20_000, 0, 40)],
)
def test_ranking_matches_brute_force_on_edge_cases(
    spark_at_scale, tmp_path, shard_bytes, n_paired_terms, terms_per_block
):
    rng = Random(5)
    texts = [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(150)),
        *["a group of copies"] * 60,
    ]
    docs = with_edge_case_rows([*texts, f"{'long text ' * 300_000}needle"])
    rng.shuffle(docs)
    query_texts = [
        *(generate_text(rng, n) for n in (1, 3, 10, 40, 3000)),
        "COPIES, copies!",
        "needle",
        "unknown",
        *EDGE_CASE_TEXTS,
    ]
    items = [
        *((f"q{n}", text) for n, text in enumerate(query_texts)),
        ("q0", "one"),
        ("q6", "needle"),
        (None, texts[0]),
    ]

    docs_df = with_conflicting_columns(
        create_documents_df(spark_at_scale, docs).coalesce(2), "term", "shard", "score"
    )
    SearchIndex(spark_at_scale, str(tmp_path)).build(
        docs_df, shard_bytes=shard_bytes, n_paired_terms=n_paired_terms
    )
    benchmark_df = with_conflicting_columns(
        create_df(spark_at_scale, "item_id string, text string", items),
        "terms",
        "doc_id",
        "rank",
    )
    ranked_df = search(
        SearchIndex(spark_at_scale, str(tmp_path)),
        benchmark_df,
        k=7,
        terms_per_block=terms_per_block,
    )
    assert_rows(ranked_df, reference_ranking(docs, items, 7))


def test_pilot_shard_thresholds_prune_candidates_in_remaining_shards(
    spark, tmp_path, monkeypatch
):
    rng, candidate_counts = Random(6), []
    docs = [(n, generate_text(rng, rng.randint(20, 60))) for n in range(1600)]
    items = [(n, generate_text(rng, 12)) for n in range(10)]

    def find_candidates_spy(*args, original=lexical_search.find_candidates):
        candidate_counts.append((candidates_df := original(*args)).count())
        return candidates_df

    monkeypatch.setattr(lexical_search, "find_candidates", find_candidates_spy)
    index = SearchIndex(spark, str(tmp_path)).build(
        create_documents_df(spark, docs).repartitionByRange(16, "doc_id")
    )
    pilot_shards = (
        index.table("postings")
        .where(index.is_pilot())
        .where("size(doc_ids) > 0")
        .collect()
    )
    assert sorted(max(shard.doc_ids) // 400 for shard in pilot_shards) == [0, 1, 2, 3]
    assert_rows(
        search(index, create_df(spark, "item_id bigint, text string", items), k=10),
        reference_ranking(docs, items, 10),
    )
    # Without score thresholds, the other 12 shards would return three times as many candidates as the 4 pilot shards.
    assert candidate_counts[1] < 1.2 * candidate_counts[0]


def test_empty_tables_and_zero_idf_terms_return_no_results(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    items_df = create_df(spark, "item_id bigint, text string", [(1, "same")])
    assert search(index.build(create_documents_df(spark, [])), items_df).collect() == []
    assert (
        search(
            index.build(create_documents_df(spark, [(n, "same") for n in range(600)])),
            items_df,
        ).collect()
        == []
    )
    assert search(index, items_df.limit(0)).collect() == []


def test_impacts_are_exact_for_large_document_in_large_corpus():
    n_docs, n_tokens, tf = 10**11, 3 * 10**13, 10**9
    (impact,) = BM25Scorer(200, 50, n_docs, n_tokens).impacts(
        *(np.array([n]) for n in (25_000, tf, 0, tf))
    )
    assert impact == 25_000 * (
        10**9 * tf // (1000 * tf + 20 * (50 + 50 * tf * n_docs // n_tokens))
    )


def test_query_matches_reference_sql(spark):
    ranked_df = queries.ranked_documents(spark, get_data_folder("sf0.01"))
    assert_matches_duckdb(
        ranked_df, get_data_folder("sf0.01"), queries.read_query_sql("ranked_documents")
    )
    assert [dtype for _, dtype in ranked_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(ranked_df))
