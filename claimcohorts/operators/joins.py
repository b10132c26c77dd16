"""Skew-aware joins for data where a few keys, such as a placeholder person id, account for many of the rows."""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from claimcohorts.operators.sizes import (
    broadcast_limit,
    estimated_bytes,
    fits_broadcast,
    safe_to_broadcast,
)
from claimcohorts.session import shuffle_partitions
from claimcohorts.sources.scratch import materialize, tidy

SALTS_PER_PARTITION = 4
SAMPLE_BYTES = 1024**2
MIN_SAMPLE_FRACTION = 0.001
MIN_SAMPLE_OCCURRENCES = 5
# Above this stored lookup size per shuffle partition, use a sort-merge join, which can spill, instead of a hash join.
MAX_HASHED_BYTES_PER_PARTITION = 2 * 1024**2

# A Bloom filter is a table of indexed 64-bit words, capped at the larger of MAX_SIEVE_BYTES and the broadcast limit.
BLOOM_BYTES_PER_WORD = 16
MAX_SIEVE_BYTES = 64 * 1024**2
# The false positive rate is under 1% at the target load and about 30% at the maximum load.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 4, 24
# Each additional Bloom filter may cost a scan. Beyond this many, a single shuffle is cheaper.
MAX_SIEVES = 16

COPIES_PER_CHUNK = 10_000

log = logging.getLogger(__name__)


class SkewedKey(NamedTuple):
    """The value of a skewed key's first column and the number of salts to distribute its rows across."""

    value: Any
    n_salts: int


# Lazily supplies the result of `find_heavy_keys`; called only if a join needs it.
type HeavyKeys = Callable[[], dict[int, SkewedKey]]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join skewed facts to a lookup with few rows per key, equivalent to ``facts.join(lookup, keys, how)``.

    The lookup is broadcast if it passes the size check. Otherwise the skewed keys from ``heavy`` are
    salted, and only their lookup rows are replicated for each salt. If ``heavy`` is omitted, skew
    detection takes an extra scan of ``facts``; set ``costly`` to materialize ``facts`` first.
    """
    keys = list(keys)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    _require_same_types(facts, lookup, keys)
    if safe_to_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    if safe_to_broadcast(facts):
        return (
            broadcast(facts).join(lookup, keys)
            if how == "inner"
            else _shuffled_join(facts, lookup, keys, how)
        )
    if costly and not heavy:
        facts = materialize(facts, "facts")
    return _salted_join(
        facts, lookup, keys, how, heavy() if heavy else find_heavy_keys(facts, keys)
    )


def selective_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Join like `lookup_join`, optimized for a source table in which most rows have no match.

    Unmatched skewed keys are filtered out during the scan, along with the rows `narrow_to_keys` can exclude.
    """
    keys = list(keys)
    if how not in ("inner", "left_semi"):
        raise ValueError(f"a {how} join has to keep the rows without a partner")
    if fits_broadcast(facts):
        return lookup_join(facts, lookup, keys, how, heavy)
    _require_same_types(facts, lookup, keys)
    if safe_to_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    key_hash = xxhash64(*keys)
    skewed = heavy() if heavy else find_heavy_keys(facts, keys)
    n_keys, matches = lookup.agg(
        count("*"), collect_set(when(key_hash.isin(sorted(skewed)), key_hash))
    ).first()
    matched_skewed = {hash_value: skewed[hash_value] for hash_value in matches}
    facts = facts.where(~key_hash.isin(sorted(skewed.keys() - matched_skewed)))
    return _salted_join(
        narrow_to_keys(facts, lookup.select(*keys), n_keys),
        lookup,
        keys,
        how,
        matched_skewed,
    )


def find_heavy_keys(rows: DataFrame, *key_sets: Sequence[str]) -> dict[int, SkewedKey]:
    """Return the skewed keys that would each take up a large part of a task, indexed by key hash.

    Detection is based on a sample; a missed key affects performance, never correctness. Multiple sets
    of key columns that share the same first column are checked in a single scan.
    """
    max_salts = SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    n_buckets = max_salts * len(key_sets)
    fraction = min(
        max(SAMPLE_BYTES / max(estimated_bytes(rows), 1), MIN_SAMPLE_FRACTION), 1.0
    )
    sample = rows.select(*sorted({key for keys in key_sets for key in keys})).sample(
        fraction, seed=0
    )
    key_structs = (struct(xxhash64(*keys).alias("hash"), keys[0]) for keys in key_sets)
    counts = (
        sample.select(explode(array(*key_structs)).alias("key")).rollup("key").count()
    )
    # At most n_buckets keys can each hold 1/n_buckets of the rows. The extra row is the rollup total.
    top_counts = counts.orderBy(desc("count")).take(n_buckets + 1)
    rows_per_bucket = max((n / n_buckets for _, n in top_counts), default=1)
    # Scaling salts with each key's row count bounds lookup replication, however many keys are skewed.
    return {
        key.hash: SkewedKey(
            key[1], min(4 ** math.ceil(1 + math.log(n / rows_per_bucket, 4)), max_salts)
        )
        for key, n in top_counts
        if key is not None and n >= max(rows_per_bucket, MIN_SAMPLE_OCCURRENCES)
    }


@tidy
def narrow_to_keys(
    rows: DataFrame, wanted: DataFrame, n_keys: int | None = None
) -> DataFrame:
    """Prefilter ``rows`` during the scan, without shuffling them, using a Bloom filter of the ``wanted`` keys.

    Each key sets three bits of one word in a size-limited filter, and a row passes if all of its bits
    are set. There are no false negatives, but false positives are possible, so an exact join must follow.

    If the keys exceed one filter's capacity, they are split into ranges and filtered one range at a time.
    Range predicates are pushed down, so a table stored in key order is still read only once. With too
    many keys even for `MAX_SIEVES` ranges, all rows are returned; such a table should be bucketed.
    """
    _require_same_types(rows, wanted, wanted.columns)
    n_keys = wanted.count() if n_keys is None else n_keys
    max_words = (
        max(MAX_SIEVE_BYTES, broadcast_limit(rows.sparkSession)) // BLOOM_BYTES_PER_WORD
    )
    if (n_words := n_keys // KEYS_PER_WORD + 1) <= max_words:
        return _apply_bloom_filter(rows, wanted, n_words)
    if n_keys > MAX_SIEVES * max_words * MAX_KEYS_PER_WORD:
        log.warning(
            "%d keys are too many to sieve, so a whole table is shuffled; store it by person",
            n_keys,
        )
        return rows
    wanted = materialize(wanted.dropna(), "keys")
    ranges = _key_ranges(wanted, min(math.ceil(n_words / max_words), MAX_SIEVES))
    filtered_dfs = (
        _apply_bloom_filter(rows.where(in_range), wanted.where(in_range), max_words)
        for in_range in ranges
    )
    return reduce(DataFrame.union, [materialize(df, "sieved") for df in filtered_dfs])


def bloom_mask_sql(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit mask with only the key's three Bloom filter bits set."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({_hash_sql(keys)}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Expand each row into ``count_col`` copies, splitting large counts across tasks. Counts must be at least 1."""
    starts = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK))
    chunks = rows.withColumn("_start", explode(starts))
    chunk_size = least(col(count_col) - col("_start"), lit(COPIES_PER_CHUNK))
    repeated = chunks.repartition(*chunks.columns).withColumn(
        "_copy", explode(sequence(lit(1), chunk_size))
    )
    return repeated.drop(count_col, "_start", "_copy")


def _apply_bloom_filter(rows: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    word_idx = f"pmod(shiftright({_hash_sql(wanted.columns)}, 18), {n_words})"
    mask = bloom_mask_sql(wanted.columns)
    bloom_filter = wanted.groupBy(expr(f"{word_idx} AS _word")).agg(
        expr(f"bit_or({mask}) AS _set")
    )
    # Use a semi-join: the optimizer would reorder an inner join after a downstream semi-join and its shuffle.
    return rows.join(
        broadcast(bloom_filter),
        expr(f"{word_idx} = _word AND (({mask}) & ~_set) = 0"),
        "left_semi",
    )


def _key_ranges(keys: DataFrame, n_ranges: int) -> list[Column]:
    """Return predicates that split the keys into roughly equal ranges. Only first-column bounds can be pushed down."""
    key = struct(*map(_quote_identifier, keys.columns))
    first_col = col(_quote_identifier(keys.columns[0]))
    partitioned = keys.select(key.alias("key")).repartitionByRange(n_ranges, "key")
    lower_bounds = (
        partitioned.groupBy(spark_partition_id())
        .agg(F.min("key").alias("key"))
        .orderBy("key")
        .collect()
    )

    def to_key_literal(values: Sequence) -> Column:
        return struct(*map(lit, values)).cast(keys.schema)

    def build_predicate(low: Sequence | None, high: Sequence | None) -> Column:
        lower_predicate = (
            (first_col >= low[0]) & (key >= to_key_literal(low)) if low else lit(True)
        )
        return (
            lower_predicate & (first_col <= high[0]) & (key < to_key_literal(high))
            if high
            else lower_predicate
        )

    return [
        build_predicate(*bounds)
        for bounds in pairwise([None, *(row.key for row in lower_bounds[1:]), None])
    ]


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(_quote_identifier, keys))})"


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    heavy: Mapping[int, SkewedKey],
) -> DataFrame:
    if not heavy:
        return _shuffled_join(facts, lookup, keys, how)
    salt_col = f"_salt_{uuid4().hex[:8]}"
    n_salts = lit(1)
    for tier in sorted({key.n_salts for key in heavy.values()}):
        in_tier = xxhash64(*keys).isin(
            [hash_value for hash_value, key in heavy.items() if key.n_salts == tier]
        )
        n_salts = when(in_tier, tier).otherwise(n_salts)
    atomic_fields = (
        field for field in facts.schema if isinstance(field.dataType, AtomicType)
    )
    columns = [
        _quote_identifier(field.name)
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]
    # Hashing the partition id spreads exact duplicates across salts and is stable across task retries.
    salted = facts.withColumn(
        salt_col, pmod(xxhash64(*columns, spark_partition_id()), n_salts).cast("int")
    )
    replicated = lookup.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1)))
    return _shuffled_join(salted, replicated, [*keys, salt_col], how).drop(salt_col)


def _shuffled_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a shuffle join, since Spark would broadcast any side estimated to be small after column pruning."""
    max_bytes = MAX_HASHED_BYTES_PER_PARTITION * shuffle_partitions(lookup.sparkSession)
    return facts.join(
        lookup.hint(
            "shuffle_hash" if estimated_bytes(lookup) <= max_bytes else "merge"
        ),
        keys,
        how,
    )


def _quote_identifier(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values of different types hash differently."""
    if [dict(left.dtypes)[key] for key in keys] != [
        dict(right.dtypes)[key] for key in keys
    ]:
        raise TypeError(f"{list(keys)} must have the same types on both sides")
