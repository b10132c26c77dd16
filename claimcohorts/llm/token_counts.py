"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcohorts.llm import tokenizing
from claimcohorts.llm.arrays import counts_to_offsets
from claimcohorts.llm.tasks import map_text_slices

MAX_CACHED_PARTS = 150_000

_NO_SYMBOL = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "unk_token",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each untruncated ``text``.

    ``tokenizer_path`` is a BPE tokenizer file from the ``tokenizers`` library. Counts match that library's,
    without adding BOS/EOS tokens. A special token that appears in the text counts as one token.

    Null and empty texts have zero bytes and tokens. Duplicate rows are counted independently, and empty
    input yields empty output. A word of n bytes takes O(n log n) time, so there is no text length limit.
    """
    definition = tokenizing.broadcast_tokenizer_definition(
        docs.sparkSession, tokenizer_path
    )
    _validate_bpe_settings(json.loads(definition.value))
    counts_df = map_text_slices(
        docs, partial(_count_slice, definition), "n_bytes bigint, n_tokens bigint"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


class MergeTable:
    """Ranked merge rules of a BPE model."""

    def __init__(self, model: dict):
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._symbols = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]

    def count(self, word: str) -> int:
        """Return the word's token count: the number of initial symbols minus the number of merges applied.

        Symbols form a doubly linked list, and a min-heap orders adjacent pairs by rank and position.
        Pairs invalidated by an earlier merge stay in the heap and are skipped when popped (lazy deletion).
        """
        get_rank = self._ranks.get
        char_ids = map(self._symbols.get, [*word[:-1], word[-1] + self._word_end])
        symbols = [symbol for symbol in char_ids if symbol is not None]
        n_initial, n_merges = len(symbols), 0
        heap = [
            (rank, i)
            for i, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        # A single sentinel node terminates both ends of the list, as index n and as index -1.
        symbols.append(_NO_SYMBOL)
        prev_idx = list(range(-1, n_initial))
        next_idx = [*range(1, n_initial + 1), n_initial]
        while heap:
            rank, left = heappop(heap)
            right = next_idx[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            n_merges += 1
            symbols[left] = merged = self._merged[rank]
            symbols[right] = _NO_SYMBOL
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
                heappush(heap, (rank, prev_idx[left]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(heap, (rank, left))
        return n_initial - n_merges


class TokenCounter:
    """Splits texts with the tokenizer's normalizer and pre-tokenizer, then counts the tokens in each pre-token."""

    def __init__(self, definition: str):
        tokenizer = tokenizing.load_tokenizer(definition)
        settings = json.loads(definition)
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._parts_of = partial(tokenizing.model_parts, tokenizer)
        self._count_long = MergeTable(settings["model"]).count
        self._count_short = lru_cache(MAX_CACHED_PARTS)(self._count_long)
        self._memory = tokenizing.WordCache(tokenizer, self._count, self._count_short)

    def count_all(self, texts: list[bytes]) -> np.ndarray:
        tokens_per_word, word_offsets = self._memory.look_up(texts)
        return np.diff(counts_to_offsets(tokens_per_word.to_numpy())[word_offsets])

    def _count(self, text: str) -> int:
        segments = self._special.split(text)
        n_tokens = len(segments) - 1
        for segment in segments:
            for pre_token in self._parts_of(segment):
                is_short = len(pre_token) <= tokenizing.MAX_PLAIN_LETTERS
                n_tokens += (
                    self._count_short(pre_token)
                    if is_short
                    else self._count_long(pre_token)
                )
        return n_tokens


@lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    """Return one counter per worker process, so its word cache is reused across tasks."""
    return TokenCounter(definition)


def _count_slice(definition: Broadcast, texts: list[bytes]) -> list:
    return [list(map(len, texts)), _get_counter(definition.value).count_all(texts)]


def _validate_bpe_settings(settings: dict) -> None:
    model = settings["model"]
    added_tokens = settings["added_tokens"]
    if "merges" not in model or not settings["pre_tokenizer"]:
        raise ValueError("only BPE tokenizers with a pre-tokenizer can be counted")
    token_options = (
        *_UNSUPPORTED_TOKEN_OPTIONS,
        *["normalized"] * bool(settings["normalizer"]),
    )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token.get(option) for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"these tokenizer options are not supported: {', '.join(unsupported)}"
        )
