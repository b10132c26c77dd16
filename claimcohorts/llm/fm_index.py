"""FM-index (Ferragina and Manzini, 2000), built by each task over its shard.

All methods are vectorized over arrays of queries.
"""

import numpy as np

from claimcohorts.llm.arrays import is_in_duplicate_run, counts_to_offsets, is_run_start

SAMPLE_EVERY = 16


class FMIndex:
    """Index over a symbol sequence terminated by a unique 0 sentinel. A row is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_EVERY == 0
        self._n_rows = len(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of rows prefixed by each phrase ``symbols[start:start + length]``, using backward search.

        A negative value represents a symbol that is absent from the indexed sequence.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._n_rows)
        active, n_matched = np.arange(len(starts)), 0
        while len(
            active := active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
        ):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            unmatched = active[symbol < 0]
            high[unmatched] = low[unmatched]
            active = active[symbol >= 0]
            symbol = symbol[symbol >= 0]
            low[active] = self._preceding.sorted_rank(symbol, low[active])
            high[active] = self._preceding.sorted_rank(symbol, high[active])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_position(rows[~is_sampled])
        return positions


class WaveletTree:
    """Wavelet tree that stores all nodes of a level in a single bit vector (a wavelet matrix).

    Levels split on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the smaller symbols in the whole sequence plus the equal symbols before each position."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, (symbols >> level) & 1)
        return positions

    def sorted_position(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbol at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.get(positions))
        return positions


class BitVector:
    """Bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self._n_zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (self._bit(positions) - 1)
        )

    def descend(self, positions: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where this level's zeros precede its ones."""
        n_ones = self.rank(positions)
        return np.where(branch_bits, self._n_zeros + n_ones, positions - n_ones)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = min(63 // bits_per_symbol, n)
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys[: n - offset] |= symbols[offset:]
    suffix_array = np.empty(n, np.int32)
    ranks = np.empty(n, np.int32)
    rows = suffixes = np.arange(n, dtype=np.int32)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_group_start = is_run_start(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(rows * is_group_start)
        is_tied = is_in_duplicate_run(is_group_start)
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = ranks[suffixes].astype(np.int64) * n + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
