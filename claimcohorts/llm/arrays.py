"""Small numpy idioms that the operators share inside their tasks."""

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of these many consecutive items begins, and last where they end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number of every range, as the index of its range and the number itself."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - counts_to_offsets(counts)[:-1])[owners],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it. The first does."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def is_in_duplicate_run(opens: np.ndarray) -> np.ndarray:
    """From `opens_run`, whether each value equals one of its neighbours."""
    return ~(opens & np.roll(opens, -1))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit numbers."""
    # The shifts and multipliers are those of the SplitMix64 finalizer.
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
