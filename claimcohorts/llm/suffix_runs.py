"""A shuffle-efficient representation of document suffixes, with a depth-limited radix sort.

Only the first ``depth`` bytes of a suffix (its window) are compared. A window's anchor is its
minimizer: the fixed-length substring with the smallest hash (Roberts et al., 2004). Equal windows
have equal anchors, so suffixes can be sorted independently per anchor. Adjacent suffixes usually
share an anchor too, so they are grouped into a run that stores their overlapping bytes once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from claimcohorts.llm.arrays import (
    expand_ranges,
    is_in_duplicate_run,
    counts_to_offsets,
    is_run_start,
    mix_hash64,
)

# Run metadata fields: document ID, variant, offset in the document, suffix count, and anchor offset in the run.
DOC_ID, VARIANT, START, N_SUFFIXES, ANCHOR_AT = range(5)
N_METADATA_FIELDS = 5
WHOLE_WINDOW = -1

# Approximate number of suffixes per NumPy batch, chosen to fit in the CPU cache.
SUFFIXES_PER_STEP = 2**16

_WORD_BYTES = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SortDimensions:
    """Anchor and run sizes derived from the sort depth."""

    depth: int

    @property
    def anchor_bytes(self) -> int:
        return min(max(self.depth // 3, 1), 32)

    @property
    def max_suffixes(self) -> int:
        return self.depth - self.anchor_bytes + 1

    @property
    def row_bytes(self) -> int:
        """Size of the longest run, padded so that a full machine word can be read at its last byte."""
        return self.max_suffixes + self.depth + _WORD_BYTES - 2


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of adjacent suffixes, each with one metadata row in ``facts`` and one row of bytes in ``data``."""

    shape: SortDimensions
    facts: np.ndarray
    data: np.ndarray

    @classmethod
    def of_texts(
        cls,
        dims: SortDimensions,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        texts: Sequence[bytes],
    ) -> SuffixRuns:
        """Build runs from texts, assigning each suffix with a full window to exactly one run."""
        data = np.frombuffer(b"".join([*texts, bytes(dims.row_bytes)]), np.uint8)
        offsets = counts_to_offsets([len(text) for text in texts])
        suffix_ends = np.maximum(offsets[1:] - dims.depth + 1, offsets[:-1])
        is_boundary = np.zeros(len(data), bool)
        is_boundary[offsets] = is_boundary[suffix_ends] = True
        batch_ranges = pairwise(
            [*range(0, offsets[-1], SUFFIXES_PER_STEP), offsets[-1]]
        )
        run_batches = [
            _split_into_runs(dims, data, is_boundary, start, end)
            for start, end in batch_ranges
        ]
        starts, counts, anchor_pos = np.concatenate(
            [np.zeros((3, 0), np.int64), *run_batches], axis=1
        )
        doc_idx = offsets.searchsorted(starts, "right") - 1
        metadata = np.column_stack(
            [
                doc_ids[doc_idx],
                variants[doc_idx],
                starts - offsets[doc_idx],
                counts,
                anchor_pos,
            ]
        )
        has_window = starts < suffix_ends[doc_idx]
        return cls(
            dims,
            metadata[has_window],
            sliding_window_view(data, dims.row_bytes)[starts[has_window]],
        )

    @classmethod
    def from_blocks(
        cls,
        dims: SortDimensions,
        meta_blocks: Sequence[bytes],
        data_blocks: Sequence[bytes],
    ) -> SuffixRuns:
        """Deserialize and concatenate blocks produced by `to_block`."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(block), np.uint8).reshape(
                N_METADATA_FIELDS * 8, -1
            )
            for block in meta_blocks
        ]
        offsets = counts_to_offsets([plane.shape[1] for plane in planes])
        runs = cls(
            dims,
            np.zeros((offsets[-1], N_METADATA_FIELDS), "<i8"),
            np.zeros((offsets[-1], dims.row_bytes), np.uint8),
        )
        for plane, block, (start, end) in zip(
            planes, data_blocks, pairwise(offsets), strict=True
        ):
            block_runs = runs[start:end]
            block_runs.facts.view(np.uint8)[:] = plane.T
            block_runs.data[block_runs._is_used()] = np.frombuffer(
                decompress(block), np.uint8
            )
        return runs

    def to_block(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize to compressed metadata and data. Metadata is transposed into byte planes to compress better."""
        planes = self.facts.astype("<i8").view(np.uint8).T.tobytes()
        return compressor.compress(planes), compressor.compress(
            self.data[self._is_used()].tobytes()
        )

    def __len__(self) -> int:
        return len(self.facts)

    def __getitem__(self, rows: np.ndarray | slice) -> SuffixRuns:
        return SuffixRuns(self.shape, self.facts[rows], self.data[rows])

    def anchors(self) -> np.ndarray:
        """Return the hash of each run's anchor."""
        is_whole_window = self.facts[:, ANCHOR_AT] == WHOLE_WINDOW
        anchors = self._hashes(
            np.where(is_whole_window, 0, self.facts[:, ANCHOR_AT]),
            self.shape.anchor_bytes,
        )
        anchors[is_whole_window] = self[is_whole_window]._hashes(0, self.shape.depth)
        return anchors

    def one_by_one(self) -> SuffixRuns:
        """Explode into one run per suffix, using the whole window as the anchor."""
        run_idx, offsets = expand_ranges(0, self.facts[:, N_SUFFIXES])
        metadata = self.facts[run_idx]
        data = np.zeros((len(run_idx), self.shape.row_bytes), np.uint8)
        metadata[:, START] += offsets
        metadata[:, [N_SUFFIXES, ANCHOR_AT]] = 1, WHOLE_WINDOW
        data[:, : self.shape.depth] = sliding_window_view(
            self.data, self.shape.depth, axis=1
        )[run_idx, offsets]
        return SuffixRuns(self.shape, metadata, data)

    def find_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort the suffixes to find windows that also occur in a document with a smaller ID.

        Returns the duplicate byte spans as rows of (doc_id, variant, start, end), and the indices
        of the runs that may still contain the first occurrence of a window.
        """
        is_duplicate = np.zeros((len(self), self.shape.max_suffixes), bool)
        for rows, groups in self._sharing_an_anchor():
            batch = self[rows]
            run_idx, suffixes = expand_ranges(
                batch._row_starts(), batch.facts[:, N_SUFFIXES]
            )
            suffixes, is_start = radix_sort_suffixes(
                batch.data.reshape(-1), suffixes, groups[run_idx], self.shape.depth
            )
            run_idx, offsets = np.divmod(suffixes, self.shape.row_bytes)
            doc_ids = batch.facts[run_idx, DOC_ID]
            is_later_doc = (
                doc_ids
                > np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[
                    is_start.cumsum() - 1
                ]
            )
            is_duplicate[rows[run_idx[is_later_doc]], offsets[is_later_doc]] = True
        matched_rows = np.flatnonzero(is_duplicate.any(axis=1))
        rows, edges = np.nonzero(
            np.diff(is_duplicate[matched_rows], prepend=False, append=False)
        )
        rows = matched_rows[rows[::2]]
        dup_starts = edges[::2]
        dup_ends = edges[1::2]
        doc_ids, variants, starts, counts, _ = self.facts[rows].T
        spans = np.column_stack(
            [
                doc_ids,
                variants,
                starts + dup_starts,
                starts + dup_ends + self.shape.depth - 1,
            ]
        )
        return spans, np.delete(
            np.arange(len(self)), rows[dup_ends - dup_starts == counts]
        )

    def _sharing_an_anchor(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return batches of (row indices, anchor group IDs) for runs whose anchor occurs in multiple documents.

        An anchor group is never split across batches.
        """
        anchors = self.anchors()
        rows = np.argsort(anchors)
        is_start = is_run_start(anchors[rows])
        groups = is_start.cumsum()
        is_shared = np.zeros(len(self) + 1, bool)
        is_shared[groups[is_run_start(self.facts[rows, DOC_ID]) & ~is_start]] = True
        rows, is_start = rows[is_shared[groups]], is_start[is_shared[groups]]
        starts = np.flatnonzero(is_start)
        splits = starts[
            is_run_start(
                counts_to_offsets(self.facts[rows, N_SUFFIXES])[starts]
                // SUFFIXES_PER_STEP
            )
        ]
        return [
            (rows[start:end], is_start[start:end].cumsum())
            for start, end in pairwise([*splits, len(rows)])
        ]

    def _hashes(self, starts: np.ndarray | int, n_bytes: int) -> np.ndarray:
        words = _machine_words(self.data.reshape(-1), "<u8")
        positions = self._row_starts() + starts
        return mix_hash64(
            _hash_words(
                [
                    words[positions + offset]
                    for offset in range(0, n_bytes, _WORD_BYTES)
                ],
                n_bytes,
            )
        )

    def _row_starts(self) -> np.ndarray:
        return np.arange(len(self)) * self.shape.row_bytes

    def _is_used(self) -> np.ndarray:
        masks_by_count = np.tri(
            self.shape.max_suffixes + 1,
            self.shape.row_bytes,
            self.shape.depth - 2,
            dtype=bool,
        )
        return masks_by_count[self.facts[:, N_SUFFIXES]]


def radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """MSD radix sort suffixes by their first ``depth`` bytes within ``groups``, which must be in ascending order.

    Each pass splits every group by the next digit, which has as many bytes as fit into one machine
    word alongside the group ID. Singleton groups are dropped after each pass. Returns the remaining
    suffixes, which are exactly the duplicate windows, and a mask marking the start of each group.
    """
    words = _machine_words(data, ">u8")
    groups, sorted_bytes = groups.astype(np.uint64), 0
    while sorted_bytes < depth and len(suffixes):
        digit_bytes = min(
            (64 - max(int(groups[-1]).bit_length(), 1)) // 8, depth - sorted_bytes
        )
        keys = (groups << (8 * digit_bytes)) | (
            words[suffixes + sorted_bytes] >> (64 - 8 * digit_bytes)
        )
        order = np.argsort(keys, kind="stable" if sorted_bytes else "quicksort")
        is_start = is_run_start(keys[order])
        tied_idx = np.flatnonzero(is_in_duplicate_run(is_start))
        suffixes = suffixes[order[tied_idx]]
        groups = is_start[tied_idx].cumsum(dtype=np.uint64)
        sorted_bytes += digit_bytes
    return suffixes, is_run_start(groups)


def _split_into_runs(
    dims: SortDimensions,
    data: np.ndarray,
    is_boundary: np.ndarray,
    start: int,
    end: int,
) -> np.ndarray:
    """Split the suffixes from ``start`` to ``end`` into runs and return their starts, sizes and anchor positions."""
    words = _machine_words(data, "<u8")
    max_suffixes = dims.max_suffixes
    n_hashes = end - start + max_suffixes - 1
    anchor_words = [
        words[start + offset :][:n_hashes]
        for offset in range(0, dims.anchor_bytes, _WORD_BYTES)
    ]
    hashes = _hash_words(anchor_words, dims.anchor_bytes)
    # Pack the position into the low 32 bits of each hash so the sliding minimum also gives the argmin.
    minima = (hashes >> 32 << 32) | np.arange(n_hashes, dtype=np.uint64)
    width = 1
    while width < max_suffixes:
        stride = min(width, max_suffixes - width)
        minima = np.minimum(minima[:-stride], minima[stride:])
        width = width + stride
    run_starts = np.flatnonzero(is_run_start(minima >> 32) | is_boundary[start:end])
    # An anchor can repeat indefinitely in periodic text, so split runs that exceed the maximum length.
    run_idx, chunk_idx = expand_ranges(
        0, -(-np.diff(run_starts, append=end - start) // max_suffixes)
    )
    run_starts = run_starts[run_idx] + chunk_idx * max_suffixes
    anchor_pos = minima[run_starts].astype(np.uint32) - run_starts
    return np.stack(
        [run_starts + start, np.diff(run_starts, append=end - start), anchor_pos]
    )


def _hash_words(words: Sequence[np.ndarray], n_bytes: int) -> np.ndarray:
    """Hash strings of length ``n_bytes``, given as little-endian machine words. The high bits are the best mixed."""
    hashes = _GOLDEN_RATIO
    for word in [*words[:-1], words[-1] << (-8 * n_bytes % 64)]:
        hashes = (hashes ^ (hashes >> 32) ^ word) * _GOLDEN_RATIO
    return hashes


def _machine_words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the 8-byte word starting at each byte offset."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), dtype, data, strides=(1,))
