import math
from operator import mul
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, spark_partition_id

from claimcohorts.llm import hard_negatives, queries
from claimcohorts.llm.binary_codes import BinaryCodes, RandomRotation, encode
from claimcohorts.llm.hard_negatives import (
    build_vector_index,
    match_anchor,
    mine_hard_negatives,
    plan_waves,
)
from tests.llm.support import (
    assert_matches_duckdb,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_data_folder

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label string"
COMPONENTS = st.integers(-3, 3) | st.integers(-(10**8), 10**8)


def reference_triples(
    rows: list[tuple], anchor_stride: int, n_positives: int, n_negatives: int
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive_id, _ in [
            entry for entry in scored if entry[2] == anchor_label
        ][:n_positives]:
            negatives = [
                (vec_id, score)
                for score, vec_id, label in scored
                if label != anchor_label
                and 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (negative_id, score) in enumerate(
                negatives[:n_negatives], start=1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, positive_score, score)
                )
    return triples


def quantize_vectors(vectors: np.ndarray, bits_per_dimension: int) -> BinaryCodes:
    rotation = RandomRotation(vectors.shape[1], bits_per_dimension)
    return BinaryCodes(pa.table(encode(vectors.astype(float), rotation)), rotation)


def test_rotation_preserves_inner_products_and_is_invertible():
    vectors = np.random.default_rng(0).normal(size=(5, 50))
    rotation = RandomRotation(50, 4, seed=3)
    rotated = rotation.apply(vectors)
    assert np.allclose(rotated @ rotated.T, vectors @ vectors.T) and np.allclose(
        rotation.undo(rotated), vectors
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64, st.tuples(st.integers(1, 6), st.integers(1, 70)), elements=COMPONENTS
    ),
    st.sampled_from([1, 4]),
)
def test_exact_scores_are_within_error_bounds(vectors, bits_per_dimension):
    codes = quantize_vectors(vectors, bits_per_dimension)
    for query in vectors:
        estimates, error_bounds = codes.estimate(query, np.arange(len(vectors)))
        assert np.all(np.abs(vectors @ query - estimates) <= error_bounds)


def test_error_bounds_prune_most_clustered_vectors_without_recall_loss():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 64))
    vectors = np.floor(
        32 * (centroids[rng.integers(20, size=5000)] + rng.normal(size=(5000, 64)) / 2)
    ).astype(int)
    scores = vectors @ vectors[0]
    rows = np.arange(1, 5000)
    low = scores[1:].max() * 3 // 10
    high = scores[1:].max() * 9 // 10
    ((top_rows, _),), n_scored = match_anchor(
        quantize_vectors(vectors, 4), vectors, rows, vectors[0], [(low, high)], k=10
    )
    rows_in_band = [row for row in rows if low <= scores[row] <= high]
    assert top_rows.tolist() == sorted(rows_in_band, key=lambda row: -scores[row])[:10]
    assert n_scored < len(rows) / 10


@pytest.mark.parametrize("shard_components", [10**6, 900])
def test_triples_match_brute_force_on_edge_cases(spark_at_scale, shard_components):
    rng = Random(4)
    rows = [
        (n, [rng.gauss(0, 0.02) for _ in range(12)], rng.choice("aab c"))
        for n in range(-50, 1500)
    ]
    rows += [(n, rows[0][1], rng.choice("ab")) for n in range(1500, 2200)]
    edge_cases = [
        None,
        [],
        [0.0] * 12,
        [0.1],
        [0.1, None],
        [math.nan],
        [-math.inf],
        [-1e-9] * 12,
        [3e4] * 12,
    ]
    rows += [(3000 + 100 * n, vector, "a") for n, vector in enumerate(edge_cases)]
    rows += [
        rows[50],
        rows[51],
        (100, rows[7][1], "c"),
        (None, [1.0], "a"),
        (5000, [1.0], None),
        (6000, [1.0], "lone"),
    ]
    embeddings_df = with_conflicting_columns(
        spark_at_scale.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        "vector",
        "row_no",
        "score",
        "code",
    )
    index = build_vector_index(embeddings_df)
    triples_df = mine_hard_negatives(
        index, col("vec_id") % 100 == 0, 3, 4, shard_components=shard_components
    )
    assert_rows(triples_df, reference_triples(rows, 100, 3, 4))
    assert not [
        node
        for node in ("Cartesian", "Broadcast")
        if node in get_physical_plan(triples_df)
    ]


@given(st.integers(1, 3000), st.integers(1, 300), st.integers(1, 500))
def test_waves_cover_each_shard_once_with_bounded_shuffle_size(
    n_shards, n_blocks, n_cores
):
    waves = list(plan_waves(n_shards, n_blocks, n_cores))
    assert [shard for wave in waves for shard in wave] == list(range(n_shards))
    assert max(map(len, waves)) * n_blocks <= max(n_shards, n_cores + n_blocks)


def test_tiles_are_evenly_partitioned_with_one_shuffle_per_input(spark):
    def describe_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        metadata = {
            "row_no": shard["shard"][0].as_py(),
            "anchor_id": block["block"][0].as_py(),
            "band": len(shard),
        }
        return pa.Table.from_pylist([metadata | {"vec_id": 0, "score": 0}])

    shards_df = spark.range(100).selectExpr("int(id % 10) AS shard")
    anchors_df = spark.range(100).toDF("row_no")
    tiles_df = hard_negatives.find_candidates(
        shards_df, range(3, 7), anchors_df, 4, describe_tile
    )
    assert get_physical_plan(tiles_df).count("Exchange") == 2
    assert_rows(
        tiles_df,
        [(shard, block, 10, 0, 0) for shard in range(3, 7) for block in range(4)],
    )
    assert_rows(
        tiles_df.groupBy(spark_partition_id()).count(),
        [(partition_id, 2) for partition_id in range(8)],
    )


def test_score_thresholds_prune_later_waves_and_preserve_ties(spark, monkeypatch):
    rng, candidates_per_shard = Random(8), []
    # Use few distinct component values to produce many tied scores.
    rows = [
        (n, [rng.randint(-3, 3) / 256 for _ in range(12)], rng.choice("abc"))
        for n in range(12_800)
    ]

    def find_candidates_spy(
        shards_df, wave, *args, original=hard_negatives.find_candidates
    ):
        candidates_per_shard.append(
            (candidates_df := original(shards_df, wave, *args)).count() / len(wave)
        )
        return candidates_df

    monkeypatch.setattr(hard_negatives, "find_candidates", find_candidates_spy)
    monkeypatch.setattr(
        hard_negatives,
        "plan_waves",
        lambda n_shards, n_blocks, _: plan_waves(n_shards, n_blocks, 8),
    )
    index = build_vector_index(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    triples_df = mine_hard_negatives(
        index, col("vec_id") % 500 == 0, 3, 4, shard_components=12 * 400
    )
    assert_rows(triples_df, reference_triples(rows, 500, 3, 4))
    for first_count, *later_counts in np.array_split(candidates_per_shard, 2):
        assert max(later_counts) < first_count / 3


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None, "a")], [(1, [1.0], "a"), (2, [0.5], "b")], [(0, [1.0], "a")] * 2],
)
def test_returns_no_triples_without_anchors_or_positives(spark, rows):
    assert (
        queries.training_triples(
            spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [127.0, 181.0, 182.0, 8e6])
def test_scores_are_exact_across_int32_boundary(spark, length):
    rows = [
        (0, [length], "a"),
        (1, [length], "a"),
        (2, [0.8 * length], "b"),
        (3, [-length], "b"),
    ]
    assert_rows(
        queries.training_triples(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)),
        reference_triples(rows, 100, 5, 10),
    )


def test_error_bounds_hold_when_counts_exceed_16_bits():
    vectors = np.random.default_rng(2).integers(-200, 200, size=(20, 1024))
    for rows in (np.arange(20), np.arange(3)):
        estimates, error_bounds = quantize_vectors(vectors, 8).estimate(
            vectors[0], rows
        )
        assert np.all(np.abs(vectors[rows] @ vectors[0] - estimates) <= error_bounds)


def test_rejects_vectors_whose_scores_overflow_int64(spark):
    with pytest.raises(Exception, match="vector 7 exceed 64 bits"):
        build_vector_index(spark.createDataFrame([(7, [1e30], "a")], EMBEDDINGS_SCHEMA))


def test_query_matches_reference_sql(spark):
    triples_df = queries.training_triples(
        queries.read_table(spark, get_data_folder("sf0.1"), "embeddings")
    )
    assert_matches_duckdb(
        triples_df, get_data_folder("sf0.1"), queries.read_query_sql("training_triples")
    )
    assert [dtype for _, dtype in triples_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
