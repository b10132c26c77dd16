"""Detect and remove benchmark passages in training documents, using one FM-index per shard.

Each task splits its documents into shards and indexes every word in a shard. Benchmark phrases are
looked up in the local index, so documents are never shuffled and frequent passages cause no skew. The
benchmark is distributed to executors as size-bounded files, which are searched against each index in turn.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimcohorts.llm.arrays import expand_ranges
from claimcohorts.llm.fm_index import FMIndex
from claimcohorts.llm.spans import (
    SPANS_TYPE,
    remove_byte_spans,
    total_span_length,
    build_span_lists,
    merge_ranges,
)
from claimcohorts.llm.tasks import map_text_slices
from claimcohorts.llm.words import DROP_PUNCTUATION, TokenizedTexts
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.scratch import create_scratch_folder

SHARD_BYTES = 2 * 1024**2
BLOCK_BYTES = 4 * 1024**2
PAIR_SLOTS = 2**22

_END, _SEPARATOR, _FIRST_WORD = range(3)
_MATCH_SCHEMA = f"n_words bigint, word_spans {SPANS_TYPE}, byte_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every sequence of ``window`` consecutive words in ``text`` that also occurs in a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns; items shorter than the window are matched in full. Words
    are runs of ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII only.
    Documents are read and indexed once. No process holds more than ``block_bytes`` of items at a time.

    Adds ``n_words``, ``n_hit`` (the number of matched words), ``contaminated``, the sorted distinct
    ``item_ids`` as strings, and the merged matches as ``word_spans`` and ``byte_spans``. A
    byte span extends to the start of the next word, so it includes trailing punctuation.

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    ``item_ids``. Every row, including duplicates, gets its own result. Text length is unlimited because a shard
    grows to fit. An empty benchmark flags nothing, and empty ``docs`` returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = [
        _distribute_block(docs.sparkSession, items)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    annotated = map_text_slices(
        docs, partial(_search_shard, blocks, window), _MATCH_SCHEMA, shard_bytes
    )
    return annotated.withColumns(
        {
            "n_hit": total_span_length(col("word_spans")),
            "contaminated": F.size("word_spans") > 0,
        }
    )


def remove_contamination(annotated: DataFrame) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from ``text``. Uncontaminated and null texts are unchanged."""
    return annotated.withColumn(
        "text", remove_byte_spans(col("text"), col("byte_spans")).cast("string")
    )


class _PhraseMatches(NamedTuple):
    """Phrases matched in a shard, each with its (start row, end row, length) in the FM-index and its item id."""

    ranges: np.ndarray
    item_ids: list[str | None]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    items = benchmark.where(col("text") != "").select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + len(item_id or "")
    yield block


def _distribute_block(
    spark: SparkSession, items: Sequence[tuple[str | None, bytes]]
) -> str:
    """Distribute the items to executors as an Arrow file of dictionary-encoded words, and return the file name."""
    words = TokenizedTexts([text for _, text in items], DROP_PUNCTUATION, lower=True)
    vocabulary, codes = words.encode()
    word_lists = pa.ListArray.from_arrays(
        words.first, pa.DictionaryArray.from_arrays(codes, vocabulary)
    )
    block = pa.record_batch(
        {
            "item_id": pa.array([item_id for item_id, _ in items], pa.string()),
            "words": word_lists,
        }
    )
    with pa.ipc.new_file(sink := pa.BufferOutputStream(), block.schema) as writer:
        writer.write(block)
    folder = create_scratch_folder(spark, "benchmark")
    name = f"items-{uuid4().hex}.arrow"
    FileSystem(spark, folder).create(f"{folder}/{name}", sink.getvalue().to_pybytes())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _search_block(
    index: FMIndex,
    vocabulary: pa.Array,
    bigram_filter: np.ndarray,
    block: pa.RecordBatch,
    window: int,
) -> _PhraseMatches:
    words = block["words"].values
    item_offsets = block["words"].offsets.to_numpy()
    code_to_symbol = (
        pc.add(pc.index_in(words.dictionary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    symbols = code_to_symbol[words.indices.to_numpy()]
    # A phrase cannot match if the shard lacks any of its words or bigrams, so search only the runs between those gaps.
    is_known = symbols >= 0
    is_item_start = np.zeros(len(symbols) + 1, bool)
    is_item_start[item_offsets] = True
    extends_run = (
        is_known
        & np.roll(is_known, 1)
        & bigram_filter[_hash_bigrams(symbols)]
        & ~is_item_start[:-1]
    )
    run_starts = np.flatnonzero(is_known & ~extends_run)
    run_ends = np.flatnonzero(is_known & ~np.roll(extends_run, -1)) + 1
    is_candidate = (run_ends - run_starts >= window) | (
        is_item_start[run_starts] & is_item_start[run_ends]
    )
    run_starts, run_lengths = (
        run_starts[is_candidate],
        (run_ends - run_starts)[is_candidate],
    )
    run_indices, starts = expand_ranges(
        run_starts, np.maximum(run_lengths - window, 0) + 1
    )
    lengths = np.minimum(run_lengths, window)[run_indices]

    low, high = index.search(symbols, starts, lengths)
    item_indices = item_offsets.searchsorted(starts[low < high], "right") - 1
    return _PhraseMatches(
        np.column_stack([low, high, lengths])[low < high],
        block["item_id"].take(item_indices).to_pylist(),
    )


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    """Hash each symbol together with its predecessor."""
    unsigned = symbols.astype(np.uint32)
    return (np.roll(unsigned, 1) * np.uint32(1_000_003) + unsigned) % np.uint32(
        PAIR_SLOTS
    )


def _search_shard(blocks: Sequence[str], window: int, texts: list[bytes]) -> list:
    words = TokenizedTexts(texts, DROP_PUNCTUATION, lower=True)
    vocabulary, codes = words.encode()
    # A separator follows each text so that matches and merged spans cannot cross text boundaries.
    text_offsets = words.first + np.arange(len(texts) + 1)
    symbols = np.append(
        np.insert(codes + _FIRST_WORD, words.first[1:], _SEPARATOR), np.int32(_END)
    )
    index = FMIndex(symbols)
    bigram_filter = np.zeros(PAIR_SLOTS, bool)
    bigram_filter[_hash_bigrams(symbols)] = True

    readers = (pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))) for name in blocks)
    block_matches = [
        _search_block(index, vocabulary, bigram_filter, reader.get_batch(0), window)
        for reader in readers
    ]
    # Deduplicate row ranges so that a phrase shared by several items is located only once.
    ranges, phrase_to_range = np.unique(
        np.vstack([matches.ranges for matches in block_matches]),
        axis=0,
        return_inverse=True,
    )
    row_to_range, rows = expand_ranges(ranges[:, 0], ranges[:, 1] - ranges[:, 0])
    positions = index.locate(rows)

    starts, ends = merge_ranges(positions, positions + ranges[row_to_range, 2])
    text_indices = text_offsets.searchsorted(starts, "right") - 1
    hits = np.unique(
        np.column_stack(
            [text_offsets.searchsorted(positions, "right") - 1, row_to_range]
        ),
        axis=0,
    )
    ids = [item_id for matches in block_matches for item_id in matches.item_ids]
    return [
        words.counts,
        *_build_word_and_byte_spans(
            words, text_indices, starts - text_indices, ends - text_indices
        ),
        _collect_matched_item_ids(hits, phrase_to_range, ids, len(texts)),
    ]


def _build_word_and_byte_spans(
    words: TokenizedTexts,
    text_indices: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> list:
    n_texts = len(words.counts)
    word_offsets = words.first[text_indices]
    byte_offsets = words.text_starts[text_indices]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.text_starts[text_indices + 1] - 1,
    )
    return [
        build_span_lists(
            text_indices, span_starts - word_offsets, span_ends - word_offsets, n_texts
        ),
        build_span_lists(
            text_indices,
            words.starts[span_starts] - byte_offsets,
            byte_ends - byte_offsets,
            n_texts,
        ),
    ]


def _collect_matched_item_ids(
    hits: np.ndarray,
    phrase_to_range: np.ndarray,
    ids: Sequence[str | None],
    n_texts: int,
) -> list[list[str]]:
    """Return the sorted, distinct, non-null item ids of the phrases matched in each text."""
    ids_by_range = defaultdict(set)
    ids_by_text = [set() for _ in range(n_texts)]
    for range_index, item_id in zip(phrase_to_range.tolist(), ids, strict=True):
        ids_by_range[range_index].add(item_id)
    for text_index, range_index in hits.tolist():
        ids_by_text[text_index] |= ids_by_range[range_index]
    return [sorted(item_ids - {None}) for item_ids in ids_by_text]
