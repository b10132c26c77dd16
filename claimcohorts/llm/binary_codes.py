"""Binary quantization of rotated vectors (after Gao and Long, 2024), with guaranteed inner product error bounds.

A vector ``x`` is zero-padded, rotated and encoded as its sign bits. The inverse rotation decodes these to a
vector ``v``, whose cosine similarity with ``x`` is stored as the alignment. Then ``x = s v + r``, where the
scale ``s`` and the norm of the residual ``r`` are derived from the alignment and the two norms. A query ``q``
is rotated and quantized to a few bit planes, with quantization error ``e``. Popcounts then estimate
``<x, q>``, and by Cauchy-Schwarz the error is at most ``|r| |q| + s |e|``.

Padding allocates more bits per dimension. The relative residual norm is about 0.6 with one bit, 0.25 with eight.
"""

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from claimcohorts.llm.arrays import mix_hash64

CODE_COLUMNS = "code binary, norm double, code_norm double, alignment double"
N_ROUNDS = 3
N_QUERY_PLANES = 6
# Conservative bound on floating-point error in an estimate or residual, relative to the two vectors' norms.
ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class RandomRotation:
    """A random rotation for vectors of length ``n_dimensions``, using sign flips and Walsh-Hadamard transforms.

    The rotation is derived from the seed, so no matrix needs to be broadcast to tasks.
    """

    n_dimensions: int
    bits_per_dimension: int
    seed: int = 0

    @property
    def n_bits(self) -> int:
        return max(
            64, 1 << (self.n_dimensions * self.bits_per_dimension - 1).bit_length()
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        rotated = np.pad(
            vectors.astype(np.float64), ((0, 0), (0, self.n_bits - self.n_dimensions))
        )
        for signs in self._signs:
            rotated = _hadamard_transform(rotated * signs)
        return rotated

    def undo(self, rotated: np.ndarray) -> np.ndarray:
        for signs in self._signs[::-1]:
            rotated = _hadamard_transform(rotated) * signs
        return rotated[:, : self.n_dimensions]

    @cached_property
    def _signs(self) -> np.ndarray:
        bits = (
            mix_hash64(
                mix_hash64(np.arange(N_ROUNDS * self.n_bits) + 1) ^ np.uint64(self.seed)
            )
            & 1
        )
        return np.where(bits, 1.0, -1.0).reshape(N_ROUNDS, self.n_bits)


def encode(vectors: np.ndarray, rotation: RandomRotation) -> dict[str, pa.Array]:
    """Quantize vectors and return their `CODE_COLUMNS`. A zero vector has alignment 0."""
    bits = rotation.apply(vectors) > 0
    decoded = rotation.undo(np.where(bits, 1.0, -1.0)) / np.sqrt(rotation.n_bits)
    norms = np.linalg.norm(vectors, axis=1)
    code_norms = np.linalg.norm(decoded, axis=1)
    return {
        "code": pa.array(
            map(np.ndarray.tobytes, np.packbits(bits, axis=1)), pa.binary()
        ),
        "norm": pa.array(norms),
        "code_norm": pa.array(code_norms),
        "alignment": pa.array(
            _safe_divide((vectors * decoded).sum(axis=1), norms * code_norms).clip(0, 1)
        ),
    }


class BinaryCodes:
    """Quantized vectors loaded from a table's `CODE_COLUMNS` for scoring against queries."""

    def __init__(self, table: pa.Table, rotation: RandomRotation):
        norms, code_norms, alignments = (
            table[name].to_numpy() for name in ("norm", "code_norm", "alignment")
        )
        words = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint64).reshape(
            -1, rotation.n_bits // 64
        )
        self._rotation = rotation
        self._words = words.T.copy()
        self._n_ones = np.bitwise_count(words).sum(axis=1)
        self._scales = _safe_divide(norms * alignments, code_norms)
        self._residuals = norms * (np.sqrt(1 - alignments**2) + ROUNDING_MARGIN)

    def estimate(
        self, query: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product with ``query`` and its error bound for each selected row."""
        (rotated,) = self._rotation.apply(query[None])
        offset = rotated.min()
        step = np.ptp(rotated) / (2**N_QUERY_PLANES - 1) or 1.0
        levels = np.rint((rotated - offset) / step).astype(np.uint8)
        quantized = offset + step * levels

        masked_sums = offset * self._n_ones[row_indices] + step * self._levels_at_ones(
            levels, row_indices
        )
        inner_products = (2 * masked_sums - quantized.sum()) / np.sqrt(
            self._rotation.n_bits
        )

        scales = self._scales[row_indices]
        error_bounds = self._residuals[row_indices] * np.linalg.norm(
            query
        ) + scales * np.linalg.norm(rotated - quantized)
        return scales * inner_products, error_bounds

    def _levels_at_ones(
        self, levels: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Sum ``levels`` over the set bits of each selected code.

        When most rows are selected, scanning all codes is faster than gathering the subset first.
        """
        if 2 * len(row_indices) > self._words.shape[1]:
            return _weighted_popcount(self._words, levels)[row_indices]
        return _weighted_popcount(self._words.take(row_indices, axis=1), levels)


def _weighted_popcount(words: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Sum ``levels`` over the set bits in each column of ``words``, one row at a time for cache locality."""
    total = np.zeros(words.shape[1], np.min_scalar_type(len(levels) << N_QUERY_PLANES))
    masked_words = np.empty_like(total, np.uint64)
    popcounts = np.empty_like(total, np.uint8)
    for plane in reversed(range(N_QUERY_PLANES)):
        total <<= 1
        for word, mask in zip(
            words, np.packbits(levels >> plane & 1).view(np.uint64), strict=True
        ):
            total += np.bitwise_count(
                np.bitwise_and(word, mask, out=masked_words), out=popcounts
            )
    return total


def _hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal, self-inverse Hadamard transform as a Kronecker product of two smaller ones."""
    height = 1 << vectors.shape[1].bit_length() // 2
    width = vectors.shape[1] // height
    row_transformed = vectors.reshape(-1, width) @ _hadamard_matrix(width)
    return (
        _hadamard_matrix(height) @ row_transformed.reshape(-1, height, width)
    ).reshape(vectors.shape)


@cache
def _hadamard_matrix(size: int) -> np.ndarray:
    indices = np.arange(size)
    return np.where(
        np.bitwise_count(indices & indices[:, None]) % 2, -1.0, 1.0
    ) / np.sqrt(size)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
    )
