import math
import struct
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimcohorts.llm import queries
from claimcohorts.llm.weighted_sampling import (
    fingerprint_texts,
    fingerprint_weights,
    fingerprint_similarity,
    sample_texts,
)
from tests.llm.support import (
    TEXT_STRATEGY,
    create_documents_df,
    mix_hash,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, create_df


def weights_of(text: str | None) -> dict[bytes, float]:
    return {
        word: 1 + math.log(n)
        for word, n in Counter((text or "").encode().lower().split()).items()
    }


def weighted_jaccard(a: dict, b: dict) -> float:
    pairs = [(a.get(term, 0), b.get(term, 0)) for term in a.keys() | b.keys()]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def reference_fingerprint(text: str | None, n_samples: int) -> bytes:
    """Apply consistent weighted sampling as published, term by term and without log-transforming the costs."""

    def draw_candidate(
        term: bytes, weight: float, sample_index: int
    ) -> tuple[float, int]:
        bits = mix_hash(xxhash.xxh64_intdigest(term) ^ mix_hash(sample_index + 1))
        uint32_parts = divmod(bits, 2**32)
        uint16_parts = struct.unpack("<4H", struct.pack("<Q", mix_hash(bits)))
        c = -sum(math.log((n + 0.5) / 2**32) for n in uint32_parts)
        r = -sum(math.log((n + 0.5) / 2**16) for n in uint16_parts[:2])
        beta = (uint16_parts[2] + 0.5) / 2**16
        t = math.floor(math.log(weight) / r + beta)
        return (
            c / (math.exp(r * (t - beta)) * math.exp(r)),
            (uint16_parts[3] + t) % 2**16,
        )

    terms = weights_of(text).items()
    min_candidates = (
        min((draw_candidate(*term, sample_index) for term in terms), default=(0, 0))
        for sample_index in range(n_samples)
    )
    return b"".join(struct.pack("<H", value) for _, value in min_candidates)


@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_samples_match_reference_implementation(texts):
    samples = sample_texts([text.encode() for text in texts], 8, seed=0)
    assert [row.tobytes() for row in samples] == [
        reference_fingerprint(text, 8) for text in texts
    ]


@pytest.mark.parametrize("n_shared", [0, 20, 100, 190])
def test_collision_rate_approximates_weighted_jaccard(n_shared):
    rng, n_samples = Random(n_shared), 4000
    shared_text = f"{generate_text(rng, n_shared)} "
    texts = [
        shared_text * 3 + generate_text(rng, 200 - n_shared),
        shared_text + generate_text(rng, 200 - n_shared),
    ]
    left, right = sample_texts([text.encode() for text in texts], n_samples, seed=1)
    similarity = weighted_jaccard(*map(weights_of, texts))
    assert abs(np.mean(left == right) - similarity) < 4 * math.sqrt(
        similarity * (1 - similarity) / n_samples
    )


def test_similarity_reflects_magnitudes_of_custom_weights(spark):
    base = {"a": 0.001, "b": 0.7, "c": 30.0}
    variants = [
        base,
        {term: weight / 4 for term, weight in base.items()},
        {"a": 20.0, "b": 0.7, "c": 9.0},
        {"d": 1.0},
    ]
    invalid_weights = {"v": 0.0, "w": -1.0, "x": None, "y": math.nan, "z": math.inf}
    weights_df = spark.createDataFrame(
        enumerate([*variants, None, base | invalid_weights, invalid_weights]),
        "n int, w map<string, double>",
    )
    fingerprints_df = fingerprint_weights(weights_df.coalesce(1), "w", n_samples=2000)
    base_fingerprint = lit(fingerprints_df.where("n = 0").first().fingerprint)
    actual = dict(
        fingerprints_df.select(
            "n", fingerprint_similarity(col("fingerprint"), base_fingerprint)
        ).collect()
    )
    assert actual == pytest.approx(
        dict(
            enumerate(
                [*(weighted_jaccard(base, variant) for variant in variants), 0, 1, 0]
            )
        ),
        abs=0.04,
    )


def test_fingerprints_edge_case_rows_and_long_text(spark):
    rows = with_edge_case_rows(
        [
            "A b a",
            "b a\ta",
            generate_text(Random(1), 50),
            f"{'long text ' * 400_000}end",
        ]
    )
    fingerprints_df = fingerprint_texts(
        with_conflicting_columns(create_documents_df(spark, rows), "fingerprint"),
        n_samples=16,
    )
    assert_rows(
        fingerprints_df.select("doc_id", "fingerprint"),
        [(doc_id, reference_fingerprint(text, 16)) for doc_id, text in rows],
    )
    assert (
        "Exchange" not in get_physical_plan(fingerprints_df)
        and len(fingerprints_df.columns) == 5
    )
    assert fingerprint_texts(create_documents_df(spark, [])).collect() == []
    # Deliberately invalid UTF-8.
    assert (
        len(
            fingerprint_texts(spark.sql("SELECT string(X'FF20C3') AS text"))
            .first()
            .fingerprint
        )
        == 256
    )


def test_similarity_compares_whole_samples_not_bytes(spark):
    pairs_df = spark.sql(
        "VALUES (X'01020304', X'01020305'), (X'0102', X'01020304'), (NULL, X'0102'), (X'0000', X'0000')"
    )
    assert [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(col("col1"), col("col2"))
        ).collect()
    ] == [0.5, None, None, 1.0]


def test_query_estimates_similarity_to_edited_and_next_text(spark):
    rng = Random(2)
    rows = [
        (
            doc_id,
            text := generate_text(rng, 300),
            text[:1200] + generate_text(rng, 70),
            generate_text(rng, 300),
        )
        for doc_id in range(6)
    ]
    revisions_df = create_df(
        spark, "doc_id bigint, text string, edited_text string, next_text string", rows
    )
    similarity_df = queries.fingerprint_likeness(revisions_df)
    assert get_physical_plan(similarity_df).count("per_row(") == 1
    for row in similarity_df.collect():
        original, edited, unrelated = map(weights_of, rows[row.doc_id][1:])
        assert (row.near_edited, row.near_next) == pytest.approx(
            (weighted_jaccard(original, edited), weighted_jaccard(original, unrelated)),
            abs=0.15,
        )
        assert row.fingerprint == reference_fingerprint(rows[row.doc_id][1], 128).hex()
