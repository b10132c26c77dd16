"""Vectorized tokenization of text batches, without allocating a Python object per token."""

from collections.abc import Sequence
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

from claimcohorts.llm.arrays import counts_to_offsets


def _build_byte_class_table(punctuation: int) -> bytes:
    char_classes = dict.fromkeys(whitespace, 0) | dict.fromkeys(
        ascii_letters + digits, 1
    )
    return bytes(
        char_classes.get(chr(byte), punctuation if byte < 128 else 1)
        for byte in range(256)
    )


# Tokenization modes. A token is a maximal run of bytes of the same class; class 0 marks delimiters.
SPLIT_ON_WHITESPACE = _build_byte_class_table(punctuation=1)
DROP_PUNCTUATION = _build_byte_class_table(punctuation=0)
SPLIT_PUNCTUATION = _build_byte_class_table(punctuation=2)


class TokenizedTexts:
    """Tokens of a batch of UTF-8 texts, indexed consecutively across the batch.

    Token ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at ``data[text_starts[t]]`` and contains
    tokens ``first[t]`` to ``first[t + 1]`` (exclusive). ``lower`` affects only the letters A to Z.
    """

    def __init__(self, texts: Sequence[bytes], class_table: bytes, lower: bool = False):
        joined = b" ".join([b"", *texts, b""])
        self.data = joined.lower() if lower else joined
        byte_classes = np.frombuffer(joined.translate(class_table), np.uint8)
        self._run_starts = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        self._word_runs = np.flatnonzero(byte_classes[self._run_starts] != 0)
        self.starts = self._run_starts[self._word_runs]
        self.ends = self._run_starts[self._word_runs + 1]
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the vocabulary as bytes and each token's index into it."""
        if not len(self.starts):
            return pa.array([], pa.large_binary()), np.zeros(0, np.int32)
        buffers = [None, pa.py_buffer(self._run_starts), pa.py_buffer(self.data)]
        runs = pa.Array.from_buffers(
            pa.large_binary(), len(self._run_starts) - 1, buffers
        )
        encoded = runs.take(self._word_runs).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token integer ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[self.first])
