"""Distributed row numbering for orderings that span multiple partitions.

Rows are split into ordered shards, numbered within each shard, and offset by the total size of
the preceding shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from claimcohorts.sources.scratch import materialize

# `monotonically_increasing_id` uses this many low bits for a row's offset within its partition.
ROW_OFFSET_BITS = 33


def with_block_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], weight: str = "1"
) -> DataFrame:
    """Add ``position``, the row number within the block defined by ``keys``, and ``block_size``.

    ``weight`` is a SQL expression for how many times each row counts, which makes the position a running sum.
    """
    # Use the source partition id as the final tiebreaker so that exact duplicates can be split across shards.
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_source"
    )
    # Range boundaries are sampled, so materialize the result before reading it twice.
    sharded = materialize(
        partitioned.drop("_source").withColumn("_shard", spark_partition_id()), "ranges"
    )
    # Wrap the block keys in a struct to make the join null-safe.
    sharded = sharded.withColumn("_block", struct(*keys))
    shard_key = ["_block", "_shard"]
    by_block = Window.partitionBy("_block")
    offsets = sharded.groupBy(*shard_key).agg(expr(f"sum({weight}) AS _n"))
    offsets = offsets.select(
        *shard_key,
        _shard_offset(by_block),
        F.sum("_n").over(by_block).alias("block_size"),
    )
    window = (
        Window.partitionBy(*shard_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = sharded.withColumn("position", expr(f"sum({weight})").over(window))
    return (
        ranked.join(offsets, shard_key)
        .withColumn("position", expr("_before + position"))
        .drop(*shard_key, "_before")
    )


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Prepend a 1-based row number column that follows the existing row order, such as after a sort."""
    indexed = materialize(
        df.select(
            monotonically_increasing_id().alias("_id"), struct("*").alias("_row")
        ),
        "rows",
    )
    sharded = indexed.withColumn("_shard", shiftright("_id", ROW_OFFSET_BITS))
    shard_sizes = sharded.groupBy("_shard").agg(count("*").alias("_n"))
    # Safe to broadcast: there is one offset per partition, regardless of the row count.
    offsets = broadcast(
        shard_sizes.select("_shard", _shard_offset(Window.partitionBy()))
    )
    position = expr(f"_before + _id - shiftleft(_shard, {ROW_OFFSET_BITS}) + 1")
    return sharded.join(offsets, "_shard").select(position.alias(name), "_row.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    For ``n`` up to 1,000, each task shuffles at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= n)


def _shard_offset(window: WindowSpec) -> Column:
    return (F.sum("_n").over(window.orderBy("_shard")) - col("_n")).alias("_before")
