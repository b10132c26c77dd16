"""Weighted MinHash fingerprints using consistent weighted sampling (Ioffe, 2010).

For each sample, two gamma variates and one uniform variate are derived from each term's hash. They
quantize the term's log weight and assign it a cost; the sample is the minimum-cost term together with
its quantized weight. The probability that two weighted sets match on a sample equals their generalised
Jaccard similarity: the sum of the element-wise minimum weights over the sum of the maximum weights.

A fingerprint keeps 16 bits per sample, so distinct samples collide with probability 1 in 65,536.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    length,
    map_entries,
    size,
    struct,
    substring,
    try_divide,
    when,
)

from claimcohorts.llm.arrays import is_run_start, mix_hash64
from claimcohorts.llm.expressions import index_range, let, expand_struct
from claimcohorts.llm.tasks import ship_package, iter_text_slices
from claimcohorts.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts

# With this many samples the standard error of a similarity estimate is at most 0.045.
N_SAMPLES = 128
SAMPLE_BYTES = 2


def fingerprint_texts(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    n_samples: int = N_SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Add a binary ``fingerprint`` of ``text``, or one fingerprint per input-to-output mapping in ``columns``.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A term that occurs ``n``
    times has weight ``1 + ln n``. Identical texts get identical fingerprints, and no shuffle is needed.

    Null, empty and blank texts get an all-zero fingerprint. Texts are never truncated, each input
    row produces one output row, and an empty input gives an empty result.
    """
    columns = columns or {"text": "fingerprint"}
    _prepare_sampling(docs, n_samples)

    @arrow_udf("array<binary>")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            # Duplicates are sampled once, and a row's texts, which may be near-duplicates, share their variates.
            texts = batch.flatten().fill_null("").dictionary_encode()
            samples = [
                sample_texts(chunk, n_samples, seed)
                for _, chunk in iter_text_slices(texts.dictionary)
            ]
            fingerprints = _as_binary(np.concatenate(samples)).take(texts.indices)
            yield pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(columns), fingerprints
            )

    def to_struct(fingerprints: Column) -> Column:
        return struct(
            *(fingerprints[i].alias(name) for i, name in enumerate(columns.values()))
        )

    return expand_struct(
        docs,
        to_struct(
            fingerprint_udf(array(*(col(name).cast("string") for name in columns)))
        ),
    )


def fingerprint_weights(
    df: DataFrame, weights_col: str, n_samples: int = N_SAMPLES, seed: int = 0
) -> DataFrame:
    """Add the ``fingerprint`` of ``weights_col``, a map from terms to custom weights such as tf-idf.

    Only positive, finite weights are used. A map that is null or has no valid weights gets an all-zero fingerprint.
    """
    _prepare_sampling(df, n_samples)

    @arrow_udf("binary")
    def fingerprint_udf(entries: pa.Array) -> pa.Array:
        terms, weights = entries.flatten().flatten()
        set_ids = np.repeat(
            np.arange(len(entries)), entries.value_lengths().fill_null(0)
        )
        hashes = _hashes(terms, seed)
        term_ids = np.arange(len(set_ids))
        return _as_binary(
            draw_samples(
                hashes, weights.to_numpy(), term_ids, set_ids, len(entries), n_samples
            )
        )

    entries = map_entries(weights_col).cast(
        "array<struct<term: string, weight: double>>"
    )
    valid_entries = F.filter(
        entries, lambda entry: (entry["weight"] > 0) & (entry["weight"] < float("inf"))
    )
    return expand_struct(
        df, struct(fingerprint_udf(valid_entries).alias("fingerprint"))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples, or null if either fingerprint is null or their lengths differ."""

    def match_fraction(pair: Column) -> Column:
        def is_match(sample_idx: Column) -> Column:
            start = sample_idx * SAMPLE_BYTES + 1
            return substring(pair[0], start, SAMPLE_BYTES) == substring(
                pair[1], start, SAMPLE_BYTES
            )

        n_samples = (length(pair[0]) / SAMPLE_BYTES).cast("int")
        return try_divide(size(F.filter(index_range(n_samples), is_match)), n_samples)

    return when(length(left) == length(right), let(array(left, right), match_fraction))


def sample_texts(texts: list[bytes], n_samples: int, seed: int) -> np.ndarray:
    """Tokenize UTF-8 texts and run `draw_samples` with sublinear term-frequency weights."""
    tokens = TokenizedTexts(texts, SPLIT_ON_WHITESPACE, lower=True)
    vocabulary, token_ids = tokens.encode()
    doc_tokens, counts = np.unique_counts(tokens.owners << 32 | token_ids)
    weighted_terms, term_ids = np.unique_inverse(counts << 32 | doc_tokens & 0xFFFFFFFF)
    hashes = _hashes(vocabulary, seed)[weighted_terms & 0xFFFFFFFF]
    weights = 1 + np.log(weighted_terms >> 32)
    return draw_samples(
        hashes, weights, term_ids, doc_tokens >> 32, len(texts), n_samples
    )


def draw_samples(
    hashes: np.ndarray,
    weights: np.ndarray,
    term_ids: np.ndarray,
    set_ids: np.ndarray,
    n_sets: int,
    n_samples: int,
) -> np.ndarray:
    """Return one row of samples per set. Set ``set_ids[i]`` (sorted ascending) contains term ``term_ids[i]``."""
    samples = np.zeros((n_sets, n_samples), "<u2")
    log_weights = np.log(weights)
    starts = np.flatnonzero(is_run_start(set_ids))
    for sample_idx, salt in enumerate(
        mix_hash64(np.arange(1, n_samples + 1)) if len(starts) else ()
    ):
        bits = mix_hash64(hashes ^ salt)
        bits32 = bits.view("<u4").reshape(-1, 2).T
        bits16 = mix_hash64(bits).view("<u2").reshape(-1, 4).T
        c = _gamma_variates(bits32[0], bits32[1])
        r = _gamma_variates(bits16[0], bits16[1])
        beta = _bits_to_uniform(bits16[2])
        quantized = np.floor(log_weights / r + beta)
        log_cost = np.log(c) - r * (quantized - beta + 1)
        # Pack the sample value into the low 16 bits of each cost, so the minimum also yields the selected sample.
        _low_16_bits(log_cost)[:] = bits16[3] + quantized.astype(np.int64)
        samples[set_ids[starts], sample_idx] = _low_16_bits(
            np.minimum.reduceat(log_cost.take(term_ids), starts)
        )
    return samples


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    return (bits + 0.5) * 0.5 ** (8 * bits.itemsize)


def _gamma_variates(bits: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Return Gamma(shape=2, scale=1) variates, each the sum of two exponential variates."""
    return -np.log(_bits_to_uniform(bits) * _bits_to_uniform(other_bits))


def _low_16_bits(values: np.ndarray) -> np.ndarray:
    return values.view("<u2")[::4]


def _hashes(terms: pa.Array, seed: int) -> np.ndarray:
    term_bytes = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh64_intdigest(term, seed) for term in term_bytes),
        np.uint64,
        len(terms),
    )


def _as_binary(samples: np.ndarray) -> pa.Array:
    return pa.array(map(np.ndarray.tobytes, samples), pa.binary())


def _prepare_sampling(df: DataFrame, n_samples: int) -> None:
    if n_samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    ship_package(df.sparkSession)
