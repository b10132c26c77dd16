import math
import re
import struct
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col

from claimcohorts.llm import queries
from claimcohorts.llm.resampling import (
    count_ngrams,
    fit_log_ratios,
    hash_ngrams,
    resample,
)
from tests.llm.support import (
    create_documents_df,
    mix_hash,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows, get_data_folder

TOKEN_PATTERN = rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+"
ROWS = with_edge_case_rows(
    [
        generate_text(Random(seed), n) + ", so?!"
        for seed, n in enumerate([5, 40, 40, 30_000])
    ]
)


def reference_buckets(text, n_buckets):
    hashes = [
        xxhash.xxh64_intdigest(token)
        for token in re.findall(TOKEN_PATTERN, (text or "").encode())
    ]
    return [
        value % n_buckets
        for value in (
            *hashes,
            *(mix_hash((mix_hash(a) + b) % 2**64) for a, b in pairwise(hashes)),
        )
    ]


def reference_weight(text, log_ratios):
    buckets = reference_buckets(text, len(log_ratios))
    return math.fsum(log_ratios[bucket] for bucket in buckets) if buckets else None


@pytest.mark.parametrize("n_target", [1, 4])
def test_log_ratios_and_gumbel_keys_match_reference_for_any_target_size(
    spark, n_target
):
    raw_counts, target_counts = (
        Counter(b for _, text in rows for b in reference_buckets(text, 512))
        for rows in (ROWS, ROWS[:n_target])
    )
    expected_ratios = [
        math.log(
            (target_counts[b] + 30)
            / (raw_counts[b] / raw_counts.total() * target_counts.total() + 30)
        )
        for b in range(512)
    ]
    fitted_ratios = fit_log_ratios(
        create_documents_df(spark, ROWS),
        create_documents_df(spark, ROWS[:n_target]),
        n_buckets=512,
    )
    assert fitted_ratios.tolist() == pytest.approx(expected_ratios)

    def reference_gumbel_key(doc_id, text):
        noise_hash = xxhash.xxh64_intdigest(struct.pack("<i", 9), 42)
        noise_hash = (
            noise_hash
            if doc_id is None
            else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), noise_hash)
        )
        log_weight = reference_weight(text, expected_ratios)
        return (
            None
            if log_weight is None
            else log_weight - math.log(-math.log(((noise_hash >> 12) + 0.5) / 2**52))
        )

    resampled_df = resample(
        create_documents_df(spark, ROWS), fitted_ratios, k=5, seed=9
    )
    assert_rows(
        resampled_df.select("doc_id", "gumbel_key"),
        [(row[0], reference_gumbel_key(*row)) for row in ROWS],
    )


def test_ngram_hashes_are_consistent_and_collision_free_in_large_hash_space():
    texts = [(text or "").encode() for _, text in ROWS]
    doc_indices, buckets = hash_ngrams(texts, 2**62)
    for i, text in enumerate(texts):
        tokens = re.findall(TOKEN_PATTERN, text)
        bigrams = list(pairwise(tokens))
        assert sorted(Counter(buckets[doc_indices == i]).values()) == sorted(
            Counter([*tokens, *bigrams]).values()
        )


def test_ngram_counts_are_aggregated_across_partitions(spark):
    expected = sum(
        np.bincount(hash_ngrams([(text or "").encode()], 64)[1], minlength=64)
        for _, text in ROWS
    )
    assert (
        count_ngrams(create_documents_df(spark, ROWS).repartition(5), 64).tolist()
        == expected.tolist()
    )


def test_selects_top_k_gumbel_keys_regardless_of_partitioning(spark):
    log_ratios = np.random.default_rng(0).normal(size=64)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS), "log_weight", "position", "kept"
    )
    ranked_rows = sorted(
        resample(docs_df, log_ratios, k=7).collect(), key=lambda row: row.draw
    )
    assert_rows(
        [row[:2] for row in ranked_rows],
        [(doc_id, reference_weight(text, log_ratios)) for doc_id, text in ROWS],
    )
    keys = [row.gumbel_key for row in ranked_rows]
    assert keys == [*sorted(keys[:-4], reverse=True), None, None, None, None]
    assert [(row.draw, row.kept) for row in ranked_rows] == [
        (n + 1, n < 7) for n in range(len(ROWS))
    ]
    assert_rows(resample(docs_df.repartition(3), log_ratios, k=7), ranked_rows)


def test_sampling_is_proportional_to_document_weight(spark):
    log_ratios = np.zeros(1024)
    log_ratios[hash_ngrams([b"heavy"], 1024)[1]] = np.log(3)
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'heavy', 'light') AS text"
    )
    sampled_df = resample(docs_df, log_ratios, k=1500).where("kept")
    assert sampled_df.where("doc_id % 2 = 0").count() / 1500 == pytest.approx(
        0.75, abs=0.04
    )


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, None)])
    empty_df = create_documents_df(spark, [])
    assert fit_log_ratios(docs_df, empty_df) == pytest.approx(0)
    assert resample(empty_df, fit_log_ratios(empty_df, docs_df), k=5).collect() == []
    assert [row.kept for row in resample(docs_df, np.zeros(4), k=5).collect()] == [
        True,
        True,
    ]


def test_held_out_accuracy_on_sample_data(spark):
    docs_df, labels_df = (
        queries.read_table(spark, get_data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    held_out_df = resample(docs_df, fit_log_ratios(docs_df, target_df), k=850).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.95 and selection_rates[0] < 0.1


def test_query_sampling_rate_matches_positive_label_rate(spark):
    folder = get_data_folder("sf0.001")
    positive_rate = (
        queries.read_table(spark, folder, "labels").agg(avg("quality")).first()[0]
    )
    assert Counter(
        row.kept for row in queries.quality_resampling(spark, folder).collect()
    )[True] == round(200 * positive_rate)
