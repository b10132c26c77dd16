"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to any
pivot differ by at most r. A table of distances to many pivots therefore prunes nearly all pairs, and
the exact distance is computed only for the remaining candidates.

The table for a whole corpus does not fit in one task, so it is built per cell (hash bucket). When the
bits are split into r + 1 blocks, any two near-duplicates match exactly on at least one block, and each
cell holds the fingerprints that share one block value. Oversized cells are split recursively on the
bits that vary within them, so no matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    struct,
    transform,
)

from claimcohorts.llm.arrays import expand_ranges, counts_to_offsets
from claimcohorts.llm.components import connected_components, union_sets
from claimcohorts.llm.tasks import ship_package, map_text_slices
from claimcohorts.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from claimcohorts.operators.joins import lookup_join
from claimcohorts.sources.scratch import materialize, tidy

SEED = 42
MAX_CELL_SIZE = 2048
# Rows of a Hadamard matrix. Any two differ in half their bits, so the distances to them are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(16)],
    np.uint64,
)


@tidy
def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_cell: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns each row's ``doc_id``, ``fingerprint`` (see `with_fingerprint`) and ``component_id``, the
    smallest ``doc_id`` in its group. Other columns are dropped. Fingerprints are deduplicated before
    the search, and the full set of matching pairs is never materialized.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved, and rows that share a ``doc_id`` are grouped by their own texts. Null IDs are ignored when
    choosing ``component_id``, so it is null only if all IDs in the group are null. Empty input produces
    empty output.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance, max_cell).select(
        "doc_id", "fingerprint", "component_id"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each `find_near_duplicates` group, preserving all columns.

    Ties caused by null or duplicate IDs are broken by keeping a row whose text sorts first.
    """
    groups = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance, MAX_CELL_SIZE),
        "groups",
    )
    # Structs make the join key null-safe and prevent name collisions with the caller's columns.
    join_key = struct(col("doc_id").alias("doc_id")).alias("key")
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    groups = groups.select(
        join_key, "fingerprint", "component", expr("doc_id <=> component_id AS leads")
    )
    id_stats = groups.groupBy("key").agg(
        count("*").alias("n_rows"), F.max("leads").alias("leads")
    )
    # Most rows are kept, so the excluded IDs form the smaller table and stay broadcastable on larger inputs.
    excluded_ids = materialize(id_stats.where("NOT leads OR n_rows > 1"), "exceptions")
    deduped = lookup_join(keyed_docs, excluded_ids, ["key"], "left_anti").select("row")
    shared_ids = excluded_ids.where("leads")
    if not shared_ids.isEmpty():
        # Disambiguate rows that share an ID by fingerprint, recomputing it for these rows only.
        shared_id_docs = lookup_join(
            keyed_docs, materialize(shared_ids, "shared-ids"), ["key"], "left_semi"
        )
        fingerprinted = with_fingerprint(
            shared_id_docs.select("*", "row.text"), shingle_words
        )
        candidates = lookup_join(
            fingerprinted,
            groups.where("leads").distinct(),
            ["key", "fingerprint"],
            costly=True,
        )
        deduped = deduped.union(
            candidates.groupBy("component")
            .agg(min_by("row", struct("text")))
            .drop("component")
        )
    return deduped.select("row.*")


def with_fingerprint(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of the full ``text``, setting bits found in over half its shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle is ``shingle_words`` consecutive
    words (or all words of a shorter text), joined by spaces and hashed with XXH64. Repeated shingles
    are counted each time they occur.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_text_slices(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint bigint"
    )


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return near-duplicate edges (``a``, ``b``) for a set of distinct fingerprints.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    if not 0 <= max_distance < 64 or max_cell < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_cell at least 2 to that power"
        )
    ship_package(fingerprints.sparkSession)
    n_blocks, small_cells = max_distance + 1, []
    members = fingerprints.select(
        "fingerprint", lit(0).alias("cell"), _split_full_mask(n_blocks).alias("parts")
    )
    while True:
        exploded = members.select("fingerprint", "cell", explode("parts").alias("part"))
        cells = exploded.selectExpr(
            "fingerprint", "xxhash64(cell, part, fingerprint & part) AS cell"
        )
        cell_stats = cells.groupBy("cell").agg(
            count("*").alias("n"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        block_masks = _split_mask(col("varying"), n_blocks).alias("parts")
        oversized_cells = materialize(
            cell_stats.where(col("n") > max_cell).select("cell", block_masks), "crowded"
        )
        if oversized_cells.isEmpty():
            break
        small_cells.append(lookup_join(cells, oversized_cells, ["cell"], "left_anti"))
        members = materialize(lookup_join(cells, oversized_cells, ["cell"]), "members")
    sorted_cells = (
        reduce(DataFrame.unionByName, small_cells, cells)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return sorted_cells.mapInArrow(
        partial(_find_partition_edges, max_distance), "a bigint, b bigint"
    )


def cluster_within_cells(
    cells: np.ndarray, hashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs in each cell, as arrays of fingerprints and their roots."""
    dists = np.bitwise_count(PIVOTS[:, None] ^ hashes)
    # Use a total order so that task retries produce the same forest.
    order = np.lexsort([hashes, dists[0], cells])
    cells = cells[order]
    hashes = hashes[order]
    dists = dists[:, order].astype(np.int8)
    roots = np.arange(len(hashes))
    left = np.arange(len(hashes))
    # Rows are sorted by distance to the first pivot, so each row's candidates directly follow it.
    # Each iteration compares all rows with the row `step` positions ahead.
    for step in range(1, len(hashes)):
        left = left[left + step < len(hashes)]
        left = left[
            (cells[left] == cells[left + step])
            & (dists[0, left + step] - dists[0, left] <= max_distance)
        ]
        if not len(left):
            break
        candidates = left
        for pivot_dists in dists[1:]:
            candidates = candidates[
                np.abs(pivot_dists[candidates] - pivot_dists[candidates + step])
                <= max_distance
            ]
        matches = candidates[
            np.bitwise_count(hashes[candidates] ^ hashes[candidates + step])
            <= max_distance
        ]
        roots = union_sets(roots, matches, matches + step)
    has_parent = roots != np.arange(len(hashes))
    return hashes[has_parent], hashes[roots[has_parent]]


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell: int
) -> DataFrame:
    hashes = materialize(
        with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"),
        "fingerprints",
    )
    nodes = materialize(
        hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id")),
        "distinct",
    )
    components = connected_components(
        build_near_duplicate_edges(nodes, max_distance, max_cell)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    min_ids = (
        nodes.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("component_id").alias("smallest"))
    )
    labelled_components = lookup_join(components, min_ids, ["component"])
    groups = nodes.join(labelled_components, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(smallest, component_id) AS component_id",
    )
    return lookup_join(hashes, groups, ["fingerprint"])


def _find_partition_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_edges(cells: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        endpoints = cluster_within_cells(cells, hashes.astype(np.uint64), max_distance)
        return pa.record_batch(
            [endpoint.view(np.int64) for endpoint in endpoints], ["a", "b"]
        )

    # Buffer the last cell of each batch, since it may continue in the next batch.
    buffered = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate([buffered, [batch["cell"], batch["fingerprint"]]], axis=1)
        complete, buffered = np.split(rows, [rows[0].searchsorted(rows[0, -1])], axis=1)
        yield build_edges(*complete)
    yield build_edges(*buffered)


def _split_full_mask(n_blocks: int) -> Column:
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64))


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""
    set_bits = F.filter(_split_full_mask(64), lambda bit: mask.bitwiseAND(bit) != 0)

    def build_block_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_block_mask)


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> list:
    normalized = [b" ".join(text.split()) for text in texts]
    tokens = TokenizedTexts(normalized, SPLIT_ON_WHITESPACE, lower=True)
    lengths = np.minimum(tokens.counts, shingle_words)
    n_shingles = tokens.counts - lengths + (lengths > 0)
    text_indices, starts = expand_ranges(tokens.first[:-1], n_shingles)
    slices = map(
        slice,
        tokens.starts[starts].tolist(),
        tokens.ends[starts + lengths[text_indices] - 1].tolist(),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(tokens.data.__getitem__, slices), repeat(SEED)),
        "<u8",
    )
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    votes = np.array(
        [
            bits[start:end].sum(axis=0, dtype=np.int32)
            for start, end in pairwise(counts_to_offsets(n_shingles))
        ]
    )
    return [np.packbits(2 * votes > n_shingles[:, None], bitorder="little").view("<i8")]
