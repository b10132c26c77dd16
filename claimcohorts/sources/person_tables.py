"""Filter a large table to a cohort without shuffling the whole table.

Unbucketed tables are prefiltered with broadcast Bloom filters, which scale to a few hundred million keys.
Tables bucketed by person need no broadcast: the keys are co-partitioned with the table and joined bucket
by bucket. This scales to any number of keys because the bucket count grows with the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from claimcohorts.operators.joins import HeavyKeys, bloom_mask_sql, selective_join
from claimcohorts.operators.sizes import estimated_bytes, fits_broadcast
from claimcohorts.sources.buckets import describe_table
from claimcohorts.sources.schemas import ID_COLUMNS
from claimcohorts.sources.store import Table

PERSON = "pers_id"
# Above this lookup size per bucket, use a sort-merge join, which can spill, instead of a shuffled hash join.
MAX_HASHED_BYTES_PER_BUCKET = 64 * 1024**2

type Shape = Callable[[DataFrame], DataFrame]


class BucketedScans(NamedTuple):
    """Two scans of a table with ``count`` person buckets: one partitioned by bucket, the other by file size."""

    by_bucket: DataFrame
    by_size: DataFrame
    count: int

    @classmethod
    def of(cls, table: Table) -> Self:
        return cls(table.read_bucketed(), table.read(), table.buckets().count)

    @classmethod
    def in_catalog(cls, spark: SparkSession, name: str) -> Self | None:
        """Return scans of a catalog table if it is unpartitioned Parquet bucketed only by person, else None."""
        metadata = describe_table(spark, name)
        is_supported = metadata.get(
            "provider", ""
        ).lower() == "parquet" and not metadata.get("partition_columns")
        if not is_supported or [
            column.lower() for column in metadata.get("bucket_columns", [])
        ] != [PERSON]:
            return None
        df = spark.table(name)
        return cls(
            df,
            spark.read.schema(df.schema).parquet(metadata["location"]),
            metadata["num_buckets"],
        )

    def shaped(self, transform: Shape) -> Self:
        return type(self)(
            transform(self.by_bucket), transform(self.by_size), self.count
        )


@dataclass(frozen=True)
class PersonTable:
    """A claims or enrollment table, with its skewed ids (``heavy``) and bucketed scans (``layout``), if known."""

    rows: DataFrame
    heavy: HeavyKeys | None = None
    layout: Callable[[], BucketedScans | None] = lambda: None

    def pick(
        self,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str,
        transform: Shape = lambda df: df,
    ) -> DataFrame:
        """Return ``transform(self.rows).join(lookup, keys, how)`` for an inner or semi join.

        The first join key must be the person id. ``transform`` applies row-wise filters and projections,
        and is passed in so that it can be applied to every scan.
        """
        hot_keys = self.heavy if tuple(keys) == ID_COLUMNS[: len(keys)] else None
        if fits_broadcast(lookup) or (scans := self.layout()) is None:
            return selective_join(transform(self.rows), lookup, keys, how, hot_keys)
        by_bucket, by_size, n_buckets = scans.shaped(transform)
        is_skewed = col(PERSON).isin(
            sorted({key.value for key in self.heavy().values()} - {None})
        )
        unskewed = _join_in_buckets(
            by_bucket.where(~is_skewed),
            lookup.where(~is_skewed),
            list(keys),
            how,
            n_buckets,
        )
        if lookup.where(is_skewed).isEmpty():
            return unskewed
        # Join skewed ids separately to avoid straggler tasks. Files are sorted, so each scan skips the other's rows.
        return unskewed.union(
            selective_join(
                by_size.where(is_skewed), lookup.where(is_skewed), keys, how, hot_keys
            )
        )


def _join_in_buckets(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, n_buckets: int
) -> DataFrame:
    strategy = (
        "shuffle_hash"
        if estimated_bytes(lookup) <= n_buckets * MAX_HASHED_BYTES_PER_BUCKET
        else "merge"
    )
    partitioned_lookup = lookup.repartition(n_buckets, PERSON)
    if keys == [PERSON]:
        return df.join(partitioned_lookup.hint(strategy), keys, how)
    # A composite-key join would shuffle the bucketed table, so prefilter with a one-word Bloom filter per person.
    mask = bloom_mask_sql(keys)
    bloom_df = partitioned_lookup.groupBy(col(PERSON).alias("_person")).agg(
        expr(f"bit_or({mask}) AS _set")
    )
    candidates = df.join(
        bloom_df.hint(strategy),
        expr(f"{PERSON} = _person AND (({mask}) & ~_set) = 0"),
        "left_semi",
    )
    return candidates.join(lookup, keys, how)
