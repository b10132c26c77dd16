"""Mine hard negatives for contrastive training: rows with a different label that score nearly as high as a positive.

Rows are hash-partitioned into shards and anchors into blocks, both of bounded size, so frequent labels or
vectors cause no skew. Every block is matched against every shard. Binary codes give lower and upper bounds
on each row's score, and only rows that could still reach the top k are scored, using integer arithmetic.
The result is identical to a brute-force search. Nothing is broadcast or collected to the driver.

Shards are processed in waves. The current k-th best scores become lower bounds for the next wave, which then
prunes more rows and returns few candidates. Each wave shuffles at most about one copy of the index and its
result is materialized, so neither disk usage nor recomputation after a failure grows with the number of blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from claimcohorts.llm.binary_codes import (
    CODE_COLUMNS,
    BinaryCodes,
    RandomRotation,
    encode,
)
from claimcohorts.llm.tasks import ship_package
from claimcohorts.operators.ranking import top_n_per_group
from claimcohorts.session import (
    SHUFFLE_CLEANUP_CONF,
    session_setting,
    shuffle_partitions,
)
from claimcohorts.sources.scratch import fold_stored, materialize, tidy

BITS_PER_DIMENSION = 8
# Vector components per shard, and the ratio of rows in a shard to anchors in a block.
SHARD_COMPONENTS = 2 * 1024**2
ROWS_PER_ANCHOR = 8
BITS_PER_ENCODE_BATCH = 64 * 1024
# If both vectors have a norm below this limit, their score fits in 64 bits with one bit to spare.
MAX_NORM = 2**31
# Number of top candidates scored first, per requested result, to establish the pruning threshold.
INITIAL_CANDIDATES = 16
# A wave has up to this multiple of the shards in all earlier waves, and returns about this multiple of k rows per band.
WAVE_GROWTH = 3

_MATCH_COLUMNS = ["row_no", "anchor_id", "band", "vec_id", "score"]
_UNBOUNDED_BANDS_SQL = (
    f"array(named_struct('low', -{MAX_NORM**2}L, 'high', {MAX_NORM**2}L))"
)


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``rows`` with ``row_no``, ``vec_id``, ``label``, the integer ``vector`` and its binary code."""

    rows: DataFrame
    rotation: RandomRotation


def build_vector_index(
    embeddings: DataFrame,
    scale: int = 256,
    bits_per_dimension: int = BITS_PER_DIMENSION,
    seed: int = 0,
) -> VectorIndex:
    """Index rows of ``vec_id``, ``label`` and ``embedding``, quantizing each component as ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Short
    vectors, including empty ones, are zero-padded. Rows are not deduplicated, and other
    columns are ignored. The job fails if a vector is large enough to overflow a 64-bit score.
    """
    if bits_per_dimension < 1:
        raise ValueError("a code needs at least one bit per dimension")
    ship_package(embeddings.sparkSession)
    typed = embeddings.selectExpr(
        "bigint(vec_id)", "string(label)", "CAST(embedding AS array<double>)"
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid = typed.toDF("vec_id", "label", "embedding").dropna().where(is_finite)
    rotation = RandomRotation(
        valid.agg(F.max(F.size("embedding"))).first()[0] or 1, bits_per_dimension, seed
    )

    padding = array_repeat(lit(0.0), rotation.n_dimensions - F.size("embedding"))
    encoded = valid.withColumn("embedding", concat("embedding", padding)).mapInArrow(
        partial(_encode_partition, rotation, scale),
        f"vec_id bigint, label string, vector array<int>, {CODE_COLUMNS}",
    )
    return VectorIndex(
        materialize(
            encoded.withColumn("row_no", monotonically_increasing_id()), "vectors"
        ),
        rotation,
    )


@tidy
def mine_hard_negatives(
    index: VectorIndex,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_of_positive: tuple[int, int] = (30, 90),
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """For each of an anchor's top positives, find the top negatives within a percentage range of that positive's score.

    ``is_anchor`` is a predicate on ``vec_id`` and ``label``. A row's score is its inner product with the anchor.
    Positives share the anchor's label and negatives do not; rows with the anchor's id are excluded. Results are
    ranked by descending score, then ascending id. The upper bound of ``percent_of_positive`` filters out rows that
    are probably mislabelled. The range is inclusive, and a positive that scores below 0 has no negatives.

    Returns ``anchor_id``, ``positive_id``, the negative's ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors lacking positives or negatives are omitted, and an empty index returns no rows.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_of_positive[0] < percent_of_positive[1] <= 200
    ):
        raise ValueError(
            "expected at least one positive and negative, and ascending percentages from 0 to 200"
        )
    anchors = materialize(
        index.rows.where(is_anchor).select("row_no", "vec_id", "label", "vector"),
        "anchors",
    )
    rows_per_shard = max(shard_components // index.rotation.n_dimensions, 1)
    n_shards = max(
        math.ceil(index.rows.count() / rows_per_shard),
        anchors.sparkSession.sparkContext.defaultParallelism,
    )
    find_top_k = partial(
        _top_k_per_band,
        index,
        n_shards,
        anchors.count() * ROWS_PER_ANCHOR // rows_per_shard + 1,
    )

    nearest = find_top_k(
        anchors.withColumn("bands", expr(_UNBOUNDED_BANDS_SQL)),
        same_label=True,
        k=n_positives,
    )
    renames = {"rank": "band", "vec_id": "positive_id", "score": "positive_score"}
    positives = nearest.drop("band").withColumnsRenamed(renames)

    low, high = (
        col("positive_score").cast("decimal(20)") * percent / 100
        for percent in percent_of_positive
    )
    band = struct(
        ceil(low).cast("bigint").alias("low"), floor(high).cast("bigint").alias("high")
    )
    sorted_bands = sort_array(collect_list(struct("band", band.alias("ends"))))["ends"]
    with_bands = anchors.join(
        positives.groupBy("row_no").agg(sorted_bands.alias("bands")), "row_no"
    )
    negatives = find_top_k(
        materialize(with_bands, "bands"), same_label=False, k=n_negatives
    ).drop("anchor_id")
    return negatives.join(positives, ["row_no", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class AnchorMatches(NamedTuple):
    """The top rows and their scores for each band, and the number of rows scored exactly across all bands."""

    best: list[tuple[np.ndarray, np.ndarray]]
    n_scored: int


def match_anchor(
    codes: BinaryCodes,
    vectors: np.ndarray,
    rows: np.ndarray,
    anchor: np.ndarray,
    bands: Sequence[tuple[int, int]],
    k: int,
) -> AnchorMatches:
    """Find the top ``k`` of ``rows`` in each score band. ``rows`` must be ascending; earlier rows win ties."""
    estimates, radii = codes.estimate(anchor, rows)
    lower_bounds = estimates - radii
    upper_bounds = estimates + radii
    scores = np.zeros(len(rows), np.int64)
    is_scored = np.zeros(len(rows), bool)

    def select_top_k(indices: np.ndarray, low: int, high: int) -> np.ndarray:
        unscored = indices[~is_scored[indices]]
        scores[unscored], is_scored[unscored] = (
            np.einsum("ij,j", vectors.take(rows[unscored], axis=0), anchor),
            True,
        )
        in_band = indices[
            ((exact_scores := scores[indices]) >= low) & (exact_scores <= high)
        ]
        return in_band[np.lexsort((in_band, -scores[in_band]))[:k]]

    best = []
    for low, high in bands:
        candidates = np.flatnonzero(
            (upper_bounds >= low) & (lower_bounds <= high) & (low <= high)
        )
        if len(candidates) > INITIAL_CANDIDATES * k:
            distances = np.abs(estimates[candidates] - min(high, estimates.max()))
            initial_top_k = select_top_k(
                candidates[
                    np.argpartition(distances, INITIAL_CANDIDATES * k)[
                        : INITIAL_CANDIDATES * k
                    ]
                ],
                low,
                high,
            )
            low = scores[initial_top_k[-1]] if len(initial_top_k) == k else low
        top_k = select_top_k(candidates[upper_bounds[candidates] >= low], low, high)
        best.append((rows[top_k], scores[top_k]))
    return AnchorMatches(best, int(is_scored.sum()))


def plan_waves(n_shards: int, n_blocks: int, n_cores: int) -> Iterator[range]:
    """Yield each wave's shard range. The first wave has a tile per core, and later waves grow to ``n_shards`` tiles."""
    min_size, start = math.ceil(n_cores / n_blocks), 0
    while start < n_shards:
        size = max(min_size, min(WAVE_GROWTH * start, n_shards // n_blocks))
        yield range(start, min(start + size, n_shards))
        start += size


def find_candidates(
    shards: DataFrame,
    wave: range,
    anchors: DataFrame,
    n_blocks: int,
    match: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``match`` to each tile, which pairs one ``shard`` of the wave with one block of anchors.

    Tiles are few, small and expensive to process, so they are partitioned round-robin rather than by hash or size.
    """
    n_tasks = min(len(wave) * n_blocks, shuffle_partitions(anchors.sparkSession))

    def group_by_tile(
        df: DataFrame, replica_col: str, replica_ids: range
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(replica_ids[0]), lit(replica_ids[-1])))
        )
        with_tile = replicated.withColumn(
            "tile", (col("shard") - wave[0]) * n_blocks + col("block")
        )
        return with_tile.repartitionById(n_tasks, "tile").groupBy("tile")

    grouped_rows = group_by_tile(
        shards.where(col("shard").between(wave[0], wave[-1])), "block", range(n_blocks)
    )
    tiles = grouped_rows.cogroup(
        group_by_tile(
            anchors.withColumn("block", _hash_partition_id(n_blocks)), "shard", wave
        )
    )
    return tiles.applyInArrow(
        lambda shard, block: match(shard, block),
        ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
    )


def _top_k_per_band(
    index: VectorIndex,
    n_shards: int,
    n_blocks: int,
    anchors: DataFrame,
    same_label: bool,
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows across the index for each anchor and each of its ``bands``, numbered from 1."""
    spark = anchors.sparkSession
    shards = index.rows.withColumn("shard", _hash_partition_id(n_shards))
    match = partial(_match_tile, index.rotation, same_label, k)
    order = [desc("score"), asc("vec_id")]

    def merge_wave(top_k: DataFrame, wave: range) -> DataFrame:
        candidates = find_candidates(
            shards,
            wave,
            _tighten_lower_bounds(anchors, top_k.where(col("rank") == k)),
            n_blocks,
            match,
        )
        return top_n_per_group(
            candidates.union(top_k.select(_MATCH_COLUMNS)), ["row_no", "band"], order, k
        )

    empty_df = (
        spark.range(1)
        .selectExpr(*(f"id AS {name}" for name in (*_MATCH_COLUMNS, "rank")))
        .limit(0)
    )
    waves = plan_waves(n_shards, n_blocks, spark.sparkContext.defaultParallelism)
    with session_setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        return fold_stored(merge_wave, waves, empty_df, "best")


def _tighten_lower_bounds(anchors: DataFrame, kth_matches: DataFrame) -> DataFrame:
    """Raise each full band's lower bound to its k-th score. The bound is inclusive, as a tied row may win on id."""
    scores_by_band = map_from_entries(collect_list(struct("band", "score")))
    tightened_sql = "transform(bands, (ends, n) -> named_struct('low', greatest(ends.low, floors[n + 1]), 'high', ends.high))"
    with_thresholds = anchors.join(
        kth_matches.groupBy("row_no").agg(scores_by_band.alias("floors")),
        "row_no",
        "left",
    )
    return with_thresholds.withColumn("bands", expr(tightened_sql)).drop("floors")


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("row_no"), lit(n_partitions)).cast("int")


def _match_tile(
    rotation: RandomRotation, same_label: bool, k: int, shard: pa.Table, block: pa.Table
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    codes = BinaryCodes(shard, rotation)
    ids = shard["vec_id"].to_numpy()
    labels = shard["label"].unique()
    row_labels, anchor_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (shard, block)
    )
    vectors, anchors = (
        _as_matrix(table["vector"], rotation) for table in (shard, block)
    )
    # Every partial sum of a score is bounded by the product of the two norms, so 32 bits are usually enough.
    if (
        shard["norm"].to_numpy().max(initial=0)
        * np.linalg.norm(anchors, axis=1).max(initial=0)
        >= 2**30
    ):
        vectors = vectors.astype(np.int64)
        anchors = anchors.astype(np.int64)

    matches = [np.zeros((5, 0), np.int64)]
    anchor_records = block.select(["row_no", "vec_id", "bands"]).to_pylist()
    for record, anchor, label in zip(
        anchor_records, anchors, anchor_labels, strict=True
    ):
        rows = np.flatnonzero(
            ((row_labels == label) == same_label) & (ids != record["vec_id"])
        )
        bands = [(band["low"], band["high"]) for band in record["bands"]]
        for band, (top_rows, scores) in enumerate(
            match_anchor(codes, vectors, rows, anchor, bands, k).best, start=1
        ):
            matches.append(
                np.stack(
                    np.broadcast_arrays(
                        record["row_no"], record["vec_id"], band, ids[top_rows], scores
                    )
                )
            )
    return pa.table(list(np.hstack(matches)), _MATCH_COLUMNS)


def _encode_partition(
    rotation: RandomRotation, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(BITS_PER_ENCODE_BATCH // rotation.n_bits, 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        vectors = np.floor(scale * _as_matrix(chunk["embedding"], rotation))
        if len(
            overflow_rows := np.flatnonzero(
                np.linalg.norm(vectors.clip(-MAX_NORM, MAX_NORM), axis=1) >= MAX_NORM
            )
        ):
            raise OverflowError(
                f"scores of vector {chunk['vec_id'][overflow_rows[0]]} exceed 64 bits; lower the scale"
            )
        offsets = np.arange(len(chunk) + 1) * rotation.n_dimensions
        vector_array = pa.ListArray.from_arrays(
            offsets, vectors.astype(np.int32).ravel()
        )
        columns = {
            "vec_id": chunk["vec_id"],
            "label": chunk["label"],
            "vector": vector_array,
        }
        yield pa.record_batch(columns | encode(vectors, rotation))


def _as_matrix(
    vectors: pa.Array | pa.ChunkedArray, rotation: RandomRotation
) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, rotation.n_dimensions)
