"""Shared helpers for token counting and packing: loading ``tokenizers`` files and caching results per word."""

import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimcohorts.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts

MAX_DEFINITION_BYTES = 64 * 1024**2
MAX_REMEMBERED_BYTES = 48 * 1024**2
MAX_BATCHES = 512
MAX_PLAIN_LETTERS = 48

_WHITESPACE_PROBE = " It's  a\ttest,\n\nof 12 \r\n 3\v-\f- ways "
# A plain word is a sequence of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_PUNCTUATION = '.,:;!?)"*#$%&'
_PLAIN_WORD = re.compile(
    f"([{_LETTERS}]{{1,{MAX_PLAIN_LETTERS}}})([{_PUNCTUATION}]{{0,8}})"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer_definition(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer's JSON file, so that only the driver needs the file."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def model_parts(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize a text and split it into pre-tokens, which the tokenizer's model encodes independently."""
    text = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    if tokenizer.pre_tokenizer is None:
        return [text] if text else []
    return [
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


class WordCache[T: (int, bytes)]:
    """Size-bounded cache of per-word tokenization results, backed by Arrow arrays.

    ``text_fn`` computes the result for any text, and ``pre_token_fn`` for one pre-token from `model_parts`;
    results must be additive. Plain words are converted to pre-tokens with a translation table, which is several
    times faster than calling the tokenizer. Both optimizations are validated against the tokenizer first.
    If the tokenizer preserves whitespace between words, each text is treated as a single word.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        text_fn: Callable[[str], T],
        pre_token_fn: Callable[[str], T],
    ):
        self._by_word = _drops_whitespace(tokenizer)
        self._spelling = _build_letter_translation(tokenizer) if self._by_word else None
        self._of_text = text_fn
        self._of_part = pre_token_fn
        self._of_marks = lru_cache(text_fn)
        self._kind = pa.int64() if isinstance(text_fn(""), int) else pa.large_binary()
        self._known: list[pa.RecordBatch] = []

    def look_up(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the result for each word and the offsets that delimit each text's words."""
        if not self._by_word:
            return pa.array(list(map(self._compute, texts)), self._kind), np.arange(
                len(texts) + 1
            )
        words = TokenizedTexts(texts, SPLIT_ON_WHITESPACE)
        unique_words, codes = words.encode()
        return self._results(unique_words).take(codes), words.first

    def _results(self, words: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(
            self._known, pa.schema({"word": words.type, "result": self._kind})
        )
        word_idx = pc.index_in(cache["word"], words)
        hits = word_idx.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        computed = pa.array(
            list(map(self._compute, words.take(misses).to_numpy(zero_copy_only=False))),
            self._kind,
        )
        if len(misses):
            self._remember(
                pa.record_batch([words.take(misses), computed], cache.schema)
            )
        results = pa.concat_arrays(
            [*cache["result"].filter(word_idx.is_valid()).chunks, computed]
        )
        return results.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, batch: pa.RecordBatch) -> None:
        """Cache a batch. When full, evict the newer half of the cache, since frequent words tend to be seen first."""
        self._known.append(batch)
        cumulative_bytes = np.cumsum(
            [
                max(entry.nbytes, MAX_REMEMBERED_BYTES // MAX_BATCHES)
                for entry in self._known
            ]
        )
        if cumulative_bytes[-1] > MAX_REMEMBERED_BYTES:
            del self._known[cumulative_bytes.searchsorted(MAX_REMEMBERED_BYTES // 2) :]

    def _compute(self, word: bytes) -> T:
        text = word.decode(errors="replace")
        if self._spelling and (match := _PLAIN_WORD.fullmatch(text)):
            return self._of_part(match[1].translate(self._spelling)) + self._of_marks(
                match[2]
            )
        return self._of_text(text)


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    per_word_ids = [
        token_id for word in _WHITESPACE_PROBE.split() for token_id in encode(word)
    ]
    return encode(_WHITESPACE_PROBE) == per_word_ids and all(
        token.split() == [token] for token in added_tokens
    )


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its pre-tokenized form. Return None unless a plain word's letters form one pre-token."""
    translation = {
        ord(letter): "".join(model_parts(tokenizer, letter)) for letter in _LETTERS
    }
    probes = [
        (word, suffix)
        for word in (_LETTERS, _LETTERS[::-1])
        for suffix in ("", *_PUNCTUATION, _PUNCTUATION)
    ]
    is_single_pre_token = all(
        model_parts(tokenizer, word + suffix)
        == [word.translate(translation), *model_parts(tokenizer, suffix)]
        for word, suffix in probes
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    may_contain_added_token = any(
        set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
    )
    return (
        translation
        if is_single_pre_token
        and all(translation.values())
        and not may_contain_added_token
        else None
    )
