"""Cross-document exact substring deduplication using a depth-limited suffix sort.

Suffixes are hash-partitioned by anchor (minimizer) into buckets called cells, and each cell is
radix-sorted by one task; see `suffix_runs`. Three things keep cells small regardless of data skew:

- The number of cells scales with the corpus size. A task writes to at most ``fan_out`` cells, so a
  larger corpus needs more shuffle stages, each of which determines one more digit of the cell ID.
- Every task deduplicates locally before the shuffle, forwarding only the first occurrence of a window.
- A skewed anchor that occurs in many different contexts is partitioned by full-window hash instead.

With n shuffle stages the anchors are processed in n sequential waves, each of which cleans up its
shuffle files before the next begins. This keeps disk usage at about twice the corpus size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    octet_length,
    when,
    xxhash64,
)

from claimcohorts.llm.arrays import is_run_start
from claimcohorts.llm.expressions import temp_column_name
from claimcohorts.llm.spans import SPANS_TYPE, remove_byte_spans, merge_spans
from claimcohorts.llm.suffix_runs import SUFFIXES_PER_STEP, SuffixRuns, SortDimensions
from claimcohorts.llm.tasks import ship_package, iter_text_slices
from claimcohorts.operators.joins import lookup_join
from claimcohorts.session import (
    SHUFFLE_CLEANUP_CONF,
    session_setting,
    shuffle_partitions,
)
from claimcohorts.sources.scratch import materialize, tidy

CELL_BYTES = 4 * 1024**2
FAN_OUT = 512
# Minimum fraction of all runs for an anchor to count as skewed. Caps the list at ten million hashes.
MIN_COMMON_SHARE = 1e-7
COMMON_ANCHOR_SAMPLE_COUNT = 100

_TEXT_KEY_COLUMNS = ["doc_id", "variant"]
_SPAN_COLUMNS = [*_TEXT_KEY_COLUMNS, "start", "end"]
# A block holds either serialized runs (facts and data) or spans already identified as duplicates.
_BLOCK_SCHEMA = "cell bigint, facts binary, data binary, spans binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "facts": pa.binary(),
        "data": pa.binary(),
        "spans": pa.binary(),
    }
)


@tidy
def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    cell_bytes: int = CELL_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Adds the merged
    ``removed_spans`` and the remaining ``kept_bytes``; a span may end inside a multi-byte character.
    Each task holds the suffixes of about ``cell_bytes`` of text, or of one longer document.

    Null texts are treated as empty, and short texts are unchanged. Duplicates within a document are kept.
    Rows that share a ``doc_id`` are not deduplicated against each other, and each gets the result for its
    own text. Rows with a null ``doc_id`` are excluded from matching. Empty input yields empty output.
    """
    if min_bytes < 1 or fan_out < 2:
        raise ValueError("min_bytes must be at least 1 and fan_out at least 2")
    variant_col = temp_column_name()
    keyed_df = _with_variant(docs.drop("removed_spans"), variant_col)
    texts = keyed_df.select(
        col("doc_id").cast("bigint"), col(variant_col).alias("variant"), "text"
    )
    texts = texts.where(col("doc_id").isNotNull() & (octet_length("text") >= min_bytes))
    texts = texts.where("variant = 0").union(texts.where("variant != 0").distinct())
    spans_df = _find_duplicate_spans(
        texts, plan_exchange(texts, SortDimensions(min_bytes), cell_bytes, fan_out)
    ).select(
        col("doc_id").cast(docs.schema["doc_id"].dataType),
        col("variant").alias(variant_col),
        "removed_spans",
    )
    spans = coalesce("removed_spans", array().cast(SPANS_TYPE))
    output_cols = {
        "removed_spans": spans,
        "kept_bytes": remove_byte_spans(coalesce("text", lit("")), spans),
    }
    return (
        lookup_join(keyed_df, spans_df, ["doc_id", variant_col], "left")
        .withColumns(output_cols)
        .drop(variant_col)
    )


@dataclass(frozen=True)
class Exchange:
    """Multi-stage shuffle that partitions suffixes into cells. Cell IDs have ``n_digits`` digits in base ``base``."""

    shape: SortDimensions
    cell_bytes: int
    base: int
    n_digits: int
    common_anchors: Broadcast

    def deal_documents(
        self, batches: Iterator[pa.RecordBatch], wave: int = 0
    ) -> Iterator[pa.RecordBatch]:
        for runs in _iter_suffix_runs(self.shape, self.cell_bytes, batches):
            wave_runs = (
                runs[(runs.anchors() >> 48) % self.n_digits == wave]
                if self.n_digits > 1
                else runs
            )
            yield from self._deal(wave_runs, origin=zlib.crc32(runs.facts), digit=1)

    def deal_further(self, digit: int, blocks: pa.Table) -> pa.Table:
        repartitioned = self._deal(
            self._runs_in(blocks), blocks["cell"][0].as_py(), digit
        )
        span_blocks = blocks.filter(blocks["spans"].is_valid()).cast(
            _BLOCK_ARROW_SCHEMA
        )
        return pa.concat_tables(
            [span_blocks, pa.Table.from_batches(repartitioned, _BLOCK_ARROW_SCHEMA)]
        )

    def finish(self, blocks: pa.Table) -> pa.Table:
        spans, _ = self._runs_in(blocks).find_repeats()
        upstream_spans = b"".join(
            map(zstandard.decompress, blocks["spans"].drop_null().to_pylist())
        )
        spans = np.concatenate(
            [
                spans,
                np.frombuffer(upstream_spans, "<i8").reshape(-1, len(_SPAN_COLUMNS)),
            ]
        )
        return pa.table(list(spans.T), names=_SPAN_COLUMNS)

    def _runs_in(self, blocks: pa.Table) -> SuffixRuns:
        return SuffixRuns.from_blocks(
            self.shape,
            *(blocks[name].drop_null().to_pylist() for name in ("facts", "data")),
        )

    def _deal(
        self, runs: SuffixRuns, origin: int, digit: int
    ) -> Iterator[pa.RecordBatch]:
        """Emit local duplicate spans, then partition the remaining runs into cells.

        The first ``digit`` digits of the target cell ID come from the run's hash, and the rest from ``origin``.
        """
        compressor = zstandard.ZstdCompressor(level=1)
        n_cells = self.base**self.n_digits
        stride = self.base ** (self.n_digits - digit)
        spans, remaining_rows = runs.find_repeats()
        span_block = {
            "cell": origin % n_cells,
            "spans": compressor.compress(spans.astype("<i8").tobytes()),
        }
        yield pa.RecordBatch.from_pylist([span_block], _BLOCK_ARROW_SCHEMA)
        for source_runs, rows, hashes in self._routes(runs, remaining_rows):
            cell_ids = (hashes % n_cells).astype(
                np.int64
            ) // stride * stride + origin % stride
            order = np.argsort(cell_ids, kind="stable")
            cell_ids = cell_ids[order]
            rows = rows[order]
            blocks = []
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(cell_ids)), len(cell_ids)]
            ):
                metadata, data = source_runs[rows[start:end]].to_block(compressor)
                blocks.append(
                    {"cell": cell_ids[start], "facts": metadata, "data": data}
                )
            yield pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)

    def _routes(
        self, runs: SuffixRuns, rows: np.ndarray
    ) -> Iterator[tuple[SuffixRuns, np.ndarray, np.ndarray]]:
        """Yield (runs, row indices, partition hashes), splitting runs with skewed anchors into single suffixes."""
        anchors = runs.anchors()[rows]
        skewed_anchors = self.common_anchors.value
        is_skewed = skewed_anchors.searchsorted(
            anchors, "right"
        ) > skewed_anchors.searchsorted(anchors)
        yield runs, rows[~is_skewed], anchors[~is_skewed]
        skewed_rows = rows[is_skewed]
        batch_size = max(SUFFIXES_PER_STEP // self.shape.max_suffixes, 1)
        for start in range(0, len(skewed_rows), batch_size):
            exploded_runs = runs[skewed_rows[start : start + batch_size]].one_by_one()
            yield exploded_runs, np.arange(len(exploded_runs)), exploded_runs.anchors()


def _with_variant(docs: DataFrame, variant_col: str) -> DataFrame:
    """Add a text hash to distinguish rows that share a ``doc_id``. Other rows get 0 to minimize shuffle size."""
    id_counts = docs.groupBy("doc_id").agg(count("*").alias(variant_col))
    duplicate_ids = materialize(id_counts.where(col(variant_col) > 1), "repeated-ids")
    if duplicate_ids.isEmpty():
        return docs.withColumn(variant_col, lit(0).cast("bigint"))
    joined_df = lookup_join(docs, duplicate_ids, ["doc_id"], "left")
    return joined_df.withColumn(
        variant_col, when(col(variant_col).isNotNull(), xxhash64("text")).otherwise(0)
    )


def plan_exchange(
    texts: DataFrame, dims: SortDimensions, cell_bytes: int, fan_out: int
) -> Exchange:
    spark = texts.sparkSession
    ship_package(spark)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_cells = max(
        math.ceil(n_bytes / cell_bytes), min(shuffle_partitions(spark), fan_out), 2
    )
    n_digits = math.ceil(math.log2(n_cells) / math.log2(fan_out))
    skewed_anchors = _find_skewed_anchors(
        texts, dims, n_bytes, min_share=max(1 / n_cells, MIN_COMMON_SHARE)
    )
    base = math.ceil(n_cells ** (1 / n_digits))
    return Exchange(
        dims, cell_bytes, base, n_digits, spark.sparkContext.broadcast(skewed_anchors)
    )


def _find_skewed_anchors(
    texts: DataFrame, dims: SortDimensions, n_bytes: int, min_share: float
) -> np.ndarray:
    """Return the sorted anchors that are each frequent enough to fill a cell.

    Frequencies are estimated from a sample. Misclassifying an anchor affects only performance.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _iter_suffix_runs(dims, CELL_BYTES, batches):
            yield pa.record_batch(
                list(np.unique_counts(runs.anchors().view(np.int64))), ["anchor", "n"]
            )

    expected_runs = 2 * n_bytes / (dims.max_suffixes + 1)
    sample = texts.sample(
        min(COMMON_ANCHOR_SAMPLE_COUNT / (min_share * expected_runs), 1.0), seed=0
    )
    counts = materialize(
        sample.mapInArrow(count_anchors, "anchor bigint, n bigint"), "anchors"
    )
    n_sampled = counts.agg(F.sum("n")).first()[0] or 0
    skewed_df = (
        counts.groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .where(col("n") > max(min_share * n_sampled, 1))
    )
    return np.sort(skewed_df.toArrow()["anchor"].to_numpy().view(np.uint64))


def _find_duplicate_spans(texts: DataFrame, exchange: Exchange) -> DataFrame:
    def process_wave(wave: int) -> DataFrame:
        grouped = _find_duplicate_windows(texts, exchange, wave).groupBy(
            *_TEXT_KEY_COLUMNS
        )
        packed = grouped.agg(expr("collect_list(shiftleft(start, 32) | end) AS spans"))
        spans = expr(
            "transform(spans, span -> struct(shiftright(span, 32) AS start, span & 4294967295 AS end))"
        )
        with session_setting(texts.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
            return materialize(
                packed.select(
                    *_TEXT_KEY_COLUMNS, merge_spans(spans).alias("removed_spans")
                ),
                "removals",
            )

    grouped = reduce(
        DataFrame.union, map(process_wave, range(exchange.n_digits))
    ).groupBy(*_TEXT_KEY_COLUMNS)
    combined_df = grouped.agg(flatten(collect_list("removed_spans")).alias("spans"))
    return combined_df.select(
        *_TEXT_KEY_COLUMNS, merge_spans(col("spans")).alias("removed_spans")
    )


def _find_duplicate_windows(
    texts: DataFrame, exchange: Exchange, wave: int
) -> DataFrame:
    def repartition_blocks(blocks: DataFrame, digit: int) -> DataFrame:
        return blocks.groupBy("cell").applyInArrow(
            lambda group: exchange.deal_further(digit, group), _BLOCK_SCHEMA
        )

    # Partitioning depends on row order, so sort first to keep task retries deterministic.
    blocks = texts.sortWithinPartitions(*_TEXT_KEY_COLUMNS).mapInArrow(
        partial(exchange.deal_documents, wave=wave), _BLOCK_SCHEMA
    )
    for digit in range(2, exchange.n_digits + 1):
        blocks = repartition_blocks(blocks, digit)
    schema = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
    return blocks.groupBy("cell").applyInArrow(
        lambda group: exchange.finish(group), schema
    )


def _iter_suffix_runs(
    dims: SortDimensions, slice_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[SuffixRuns]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for rows, texts in iter_text_slices(batch["text"], slice_bytes):
            yield SuffixRuns.of_texts(dims, doc_ids[rows], variants[rows], texts)
