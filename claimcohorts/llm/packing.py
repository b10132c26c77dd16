"""Pack tokenized documents into training sequences, shortest pack first (Krell et al., 2021).

The packing plan is computed from the length histogram, which has at most ``capacity`` rows regardless
of corpus size. Each piece is then assigned a position from its rank among pieces of the same length.
Token ids are stored as bytes, encoded as little-endian unsigned 32-bit integers.
"""

import struct
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    substring,
    transform,
    when,
)

from claimcohorts.llm import tokenizing
from claimcohorts.llm.expressions import let, temp_column_name
from claimcohorts.llm.tasks import map_text_slices
from claimcohorts.operators.ranking import with_block_position
from claimcohorts.sources.scratch import materialize

ID_TYPE = np.dtype("<u4")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the ids into pieces of up to ``capacity``.

    Returns one row per piece with ``doc_id``, ``doc_tokens``, its ``start`` in the document, its ``length``
    and its ``ids``. Other columns are dropped. A null or empty text yields one piece containing
    only ``end_id``. Rows with a null or duplicate ``doc_id`` are processed like any other document.
    """
    definition = tokenizing.broadcast_tokenizer_definition(
        docs.sparkSession, tokenizer_path
    )
    encode = partial(_encode_slice, definition, end_id)
    encoded = map_text_slices(docs.select("doc_id", "text"), encode, "ids binary")

    def split_into_pieces(ids: Column) -> Column:
        n_tokens = (F.length(ids) / ID_TYPE.itemsize).cast("bigint")

        def build_piece(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                least(n_tokens - start, lit(capacity)).alias("length"),
                substring(
                    ids, start * ID_TYPE.itemsize + 1, capacity * ID_TYPE.itemsize
                ).alias("ids"),
                n_tokens.alias("doc_tokens"),
            )

        return transform(sequence(lit(0), n_tokens - 1, lit(capacity)), build_piece)

    return encoded.select("doc_id", inline(let(col("ids"), split_into_pieces)))


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps.

    Pieces need ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Pieces of equal length are placed in ``doc_id`` and ``start`` order, and each
    duplicate row gets its own position. Additional columns, such as the ids, are shuffled only once.
    Empty input returns an empty DataFrame.
    """
    row_id_col = temp_column_name()
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    staged = materialize(with_row_id, "pieces")
    histogram = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    sort_cols = [col("doc_id"), col("start"), col(row_id_col)]
    ranked = with_block_position(
        staged.select("length", *sort_cols), ["length"], sort_cols
    )
    placed = _join_by_rank(ranked, list(plan_packing(histogram, capacity)))
    assignments = placed.select(
        row_id_col,
        expr("first_sequence + nth DIV per_sequence").alias("sequence_id"),
        expr("first_offset + nth % per_sequence * length").alias("offset"),
    )
    return staged.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(
    packed: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens`` before padding, its ordered ``pieces`` and the padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two. It has at most
    ``capacity`` pieces, which bounds the size of each ``collect_list``.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(
            collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
        ).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    padding = array_repeat(lit(_as_bytes([pad_id])), pad_length.cast("int"))
    # array_join only accepts strings; casting to string and back preserves the bytes.
    ids = array_join(concat("pieces.ids", padding).cast("array<string>"), "").cast(
        "binary"
    )
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id", "n_tokens", pieces.alias("pieces"), ids.alias("ids")
    )


class PackingPattern(NamedTuple):
    """Consecutive sequences with the same piece lengths so far, totalling ``used`` tokens per sequence."""

    used: int
    first_sequence: int
    n_sequences: int


class Placement(NamedTuple):
    """Equal-length pieces, starting at ``first_rank``, assigned ``per_sequence`` at a time to consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign lengths in descending order to the shortest pattern, opening new sequences when they do not fit.

    Each length adds at most two patterns. A pattern needs one placement per distinct length, and
    fewer than sqrt(2 * capacity) distinct lengths fit. Regardless of the counts, there are
    therefore fewer than (2 * capacity) ** 1.5 placements: 742,000 for a capacity of 4,096.
    """
    patterns: list[PackingPattern] = []
    n_opened = 0
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        for first_seq, (n_sequences, per_sequence, offset) in _fill_shortest(
            patterns, length, count, capacity
        ).items():
            yield Placement(
                length, n_placed + 1, first_seq, n_sequences, per_sequence, offset
            )
            n_placed += n_sequences * per_sequence
        # No existing sequence has room, so fill each new one with this length before opening the next.
        while n_placed < count:
            per_sequence = min(capacity // length, count - n_placed)
            n_sequences = (count - n_placed) // per_sequence
            yield Placement(
                length, n_placed + 1, n_opened, n_sequences, per_sequence, 0
            )
            heappush(
                patterns, PackingPattern(per_sequence * length, n_opened, n_sequences)
            )
            n_placed += n_sequences * per_sequence
            n_opened += n_sequences


def _fill_shortest(
    patterns: list[PackingPattern], length: int, count: int, capacity: int
) -> dict[int, tuple[int, int, int]]:
    """Add up to ``count`` pieces to a min-heap of patterns, one piece per sequence at a time.

    Returns (sequence count, pieces per sequence, first offset) for each updated pattern, keyed by its first sequence.
    """
    assignments = {}
    while count and patterns and patterns[0].used + length <= capacity:
        used, first_seq, n_sequences = heappop(patterns)
        _, per_sequence, offset = assignments.get(first_seq, (0, 0, used))
        n_assigned = min(n_sequences, count)
        count -= n_assigned
        heappush(patterns, PackingPattern(used + length, first_seq, n_assigned))
        assignments[first_seq] = n_assigned, per_sequence + 1, offset
        if n_remaining := n_sequences - n_assigned:
            heappush(
                patterns, PackingPattern(used, first_seq + n_assigned, n_remaining)
            )
            if per_sequence:
                assignments[first_seq + n_assigned] = n_remaining, per_sequence, offset
    return assignments


def _join_by_rank(ranked: DataFrame, placements: list[Placement]) -> DataFrame:
    """Range join each piece to the placement covering its ``position``, adding its zero-based index there as ``nth``.

    Joining on length alone would compare every piece of a common length with all of its placements. Instead, each
    length's ranks are bucketed into as many bands as it has placements, so a piece is compared with about two.
    """
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = ranked.sparkSession.createDataFrame(
        pa.table(list(columns), names=Placement._fields)
    )
    plan = plan.withColumn(
        "last_rank", expr("first_rank + n_sequences * per_sequence - 1")
    )
    # The size bound on both broadcast tables depends only on the capacity; see `plan_packing`.
    widths = broadcast(
        plan.groupBy("length").agg(expr("ceil(max(last_rank) / count(*)) AS width"))
    )
    covered_bands = expr("explode(sequence(first_rank DIV width, last_rank DIV width))")
    bands = broadcast(
        plan.join(widths, "length").withColumn("band", covered_bands).drop("width")
    )
    banded = ranked.join(widths, "length").withColumn(
        "band", expr("position DIV width")
    )
    placed = banded.join(bands, ["length", "band"]).where(
        "position BETWEEN first_rank AND last_rank"
    )
    return placed.withColumn("nth", expr("position - first_rank"))


class TextEncoder:
    """Encodes texts as token ids, using a cache to tokenize each distinct word only once."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizing.load_tokenizer(definition)
        self._tokenize_part = self._tokenizer.model.tokenize
        self._memory = tokenizing.WordCache(
            self._tokenizer, self._encode_text, self._encode_part
        )

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        word_ids, first_word_indices = self._memory.look_up(texts)
        _, offsets, ids = word_ids.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(word_ids) + 1)[first_word_indices]
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds.tolist())]

    def _encode_text(self, text: str) -> bytes:
        return _as_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_part(self, part: str) -> bytes:
        return _as_bytes([token.id for token in self._tokenize_part(part)])


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TextEncoder:
    """Return the worker process's cached encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)


def _encode_slice(definition: Broadcast, end_id: int, texts: list[bytes]) -> list:
    return [
        [
            ids + _as_bytes([end_id])
            for ids in _get_encoder(definition.value).encode_all(texts)
        ]
    ]


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
