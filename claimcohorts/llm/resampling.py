"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one on the target texts and one on the full raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, log, shiftrightunsigned, xxhash64

from claimcohorts.llm.arrays import mix_hash64
from claimcohorts.llm.tasks import ship_package, iter_text_slices, map_text_slices
from claimcohorts.llm.words import SPLIT_PUNCTUATION, TokenizedTexts
from claimcohorts.operators.ranking import with_block_position
from claimcohorts.sources.scratch import materialize

N_BUCKETS = 2**14
# Additive smoothing: the pseudocount per bucket in both models, after scaling them to the target's size.
PRIOR_PER_BUCKET = 30


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in ``target`` to its probability in ``docs``.

    Smoothing shrinks the ratios of low-count buckets towards 1; otherwise sampling noise would penalize
    every long document outside a small target. If the target or the raw corpus has no words, all
    ratios are 1 and the resampling is uniform.
    """
    raw_counts = count_ngrams(docs, n_buckets)
    target_counts = count_ngrams(target, n_buckets)
    expected_counts = (
        raw_counts / raw_counts.sum() * target_counts.sum()
        if raw_counts.any()
        else target_counts
    )
    return np.log(
        (target_counts + PRIOR_PER_BUCKET) / (expected_counts + PRIOR_PER_BUCKET)
    )


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count the n-grams of all texts by hash bucket, pre-aggregating each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                counts += np.bincount(
                    hash_ngrams(texts, n_buckets)[1], minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents by importance weight, or all of them if there are fewer.

    Returns each row's ``doc_id``, ``log_weight``, ``gumbel_key``, ``draw`` (the key's one-based
    rank) and ``kept``. Other columns are dropped to avoid shuffling text during ranking.

    Null, empty and blank texts have a null weight and key, and rank last. Long texts are not truncated.
    The noise is a hash of ``doc_id`` and ``seed``, so task retries are deterministic. Ties are broken by
    ``doc_id``, nulls first, and duplicate rows get consecutive ranks. Empty input returns an empty DataFrame.
    """
    weighted = map_text_slices(
        docs.select("doc_id", "text"),
        partial(_compute_log_weights, log_ratios),
        "log_weight double",
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    gumbel_key = col("log_weight") - log(-log(uniform))
    keyed = materialize(
        weighted.select("doc_id", "log_weight", gumbel_key.alias("gumbel_key")),
        "weights",
    )
    ranked = with_block_position(keyed, [], [desc("gumbel_key"), asc("doc_id")])
    return ranked.select(
        *keyed.columns,
        col("position").alias("draw"),
        (col("position") <= k).alias("kept")
    )


def hash_ngrams(texts: list[bytes], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each unigram's and bigram's text index and bucket. Tokens are cased words and punctuation runs."""
    words = TokenizedTexts(texts, SPLIT_PUNCTUATION)
    vocabulary, codes = words.encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )[codes]
    text_indices = words.owners
    within_text = text_indices[1:] == text_indices[:-1]
    bigrams = mix_hash64((mix_hash64(hashes[:-1]) + hashes[1:])[within_text])
    buckets = np.concatenate([hashes, bigrams]) % n_buckets
    return np.concatenate([text_indices, text_indices[1:][within_text]]), buckets.view(
        np.int64
    )


def _compute_log_weights(log_ratios: np.ndarray, texts: list[bytes]) -> list:
    text_indices, buckets = hash_ngrams(texts, len(log_ratios))
    log_weights = np.bincount(text_indices, log_ratios[buckets], len(texts))
    return [
        pa.array(log_weights, mask=np.bincount(text_indices, minlength=len(texts)) == 0)
    ]
