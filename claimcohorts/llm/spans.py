"""Spans of a text: arrays of ``start`` and ``end``, counted from 0, with the end left out."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    coalesce,
    get,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from claimcohorts.llm.expressions import index_range, let, total

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge ranges that overlap or touch. With both sides sorted, a gap is a start beyond the end before it."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def build_span_lists(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.Array:
    """One list of spans per text, from spans that are sorted by their text."""
    spans = pa.StructArray.from_arrays(
        [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(n_texts + 1)), spans
    )


def merge_spans(spans: Column) -> Column:
    """`unite_ranges` for a column of spans."""

    def merge(sides: Column) -> Column:
        starts, ends = sides["starts"], sides["ends"]
        opening = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        closing = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(opening, closing).cast(SPANS_TYPE)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge,
    )


def total_span_length(spans: Column) -> Column:
    """The summed length of spans that do not overlap."""
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of a text without its merged byte spans. Null stays null."""

    def remainder(data: Column) -> Column:
        def gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            end = coalesce(get(spans, i)["start"], length(data))
            return substring(data, start + 1, end - start).cast("string")

        # Casts between bytes and strings keep the bytes as they are, also inside a character.
        return array_join(transform(index_range(size(spans) + 1), gap), "").cast(
            "binary"
        )

    return when(size(spans) > 0, let(text.cast("binary"), remainder)).otherwise(
        text.cast("binary")
    )
