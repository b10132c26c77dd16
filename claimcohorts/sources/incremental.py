"""Sharded Parquet tables that support incremental updates without a full rewrite.

Rows are hash-partitioned into shards on the first key column. Each update adds one part to every shard
it affects, and key lookups read only the matching shards. A shard with too many parts is compacted
independently. Once the shards average twice their target size, the table is resharded, so the cost of
a point lookup stays constant as the table grows.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from claimcohorts.operators.joins import HeavyKeys, lookup_join, selective_join
from claimcohorts.operators.sizes import estimated_bytes
from claimcohorts.sources.store import VersionedFolder

MAX_PARTS = 16
SHARD_BYTES = 128 * 1024**2
# Files are sorted by key, so a pushed-down filter on a few keys reads only the Parquet pages that can match.
ROWS_PER_PAGE = 1000
MAX_SCANNED_KEYS = 1000
# Salt new rows into this many splits per core, even with few shards. Spark coalesces the small partitions.
SPLITS_PER_CORE = 4


class Part(NamedTuple):
    """The data written to one shard by one table version."""

    folder: str
    shard: int
    is_change: bool
    n_bytes: int = 0


class ShardedTable(VersionedFolder):
    """A sharded table whose commit markers list all active parts. ``n_shards`` sets the initial shard count."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
        n_shards: int = 1,
        shard_bytes: int = SHARD_BYTES,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self.max_parts = max_parts
        self.shard_bytes = shard_bytes
        self._first_n_shards = n_shards

    @property
    def n_shards(self) -> int:
        return (
            latest.details["n_shards"]
            if (latest := self._find_newest())
            else self._first_n_shards
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        return self._scan(
            self._add_parts(df, df.schema, kept=[], is_change=False, spread=True)
        )

    def read(self) -> DataFrame:
        return self._rows_in(self.parts())

    def rows_of(self, keys: DataFrame, heavy: HeavyKeys | None = None) -> DataFrame:
        """Return the rows matching ``keys``, which holds the first key column and optionally others.

        ``keys`` is evaluated more than once and should repeat no value more than a few times. Pass known
        skewed keys as ``heavy`` to skip the skew detection scan.
        """
        first_key = col(self.key[0])
        shard = self._shard(self.n_shards).alias("shard")
        key_sample = keys.select(first_key, shard).distinct().take(MAX_SCANNED_KEYS + 1)
        has_all_keys = len(key_sample) <= MAX_SCANNED_KEYS
        shards = {row.shard for row in key_sample}
        if not has_all_keys and len(shards) < self.n_shards:
            shards = {row.shard for row in keys.select(shard).distinct().collect()}
        df = self._rows_in([part for part in self.parts() if part.shard in shards])
        if has_all_keys and key_sample:
            df = df.where(_is_any_of(first_key, [row[0] for row in key_sample]))
        # Building a Bloom filter shuffles the keys, which is only worthwhile if they are the smaller side.
        join = (
            selective_join
            if estimated_bytes(keys) < estimated_bytes(df)
            else lookup_join
        )
        return join(df, keys, keys.columns, "left_semi", heavy).select(*df.columns)

    def parts(self) -> list[Part]:
        return [Part(*part) for part in self.newest().details["parts"]]

    def _rows_in(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts)

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Return the compacted rows that replace ``parts``, which must cover complete shards."""
        return self._rows_in(parts)

    def _add_change(
        self, df: DataFrame, schema: StructType, tag: str | None = None
    ) -> None:
        parts = self.parts() if self.exists() else []
        # Stagger the part limit across shards so that they are not all compacted in the same update.
        part_counts = Counter(part.shard for part in parts)
        stagger = self.max_parts // 2 + 1
        to_compact = {
            shard
            for shard, n_parts in part_counts.items()
            if n_parts > self.max_parts - shard % stagger
        }
        if (
            n_needed := sum(part.n_bytes for part in parts) // self.shard_bytes
        ) >= 2 * self.n_shards:
            parts = self._add_parts(
                self._merged(parts), schema, kept=[], is_change=False, n_shards=n_needed
            )
        elif to_compact:
            merged_df = self._merged([p for p in parts if p.shard in to_compact])
            parts = self._add_parts(
                merged_df,
                schema,
                [p for p in parts if p.shard not in to_compact],
                is_change=False,
            )
        self._add_parts(df, schema, parts, is_change=True, tag=tag, spread=True)

    def _add_parts(
        self,
        df: DataFrame,
        schema: StructType,
        kept: Sequence[Part],
        is_change: bool,
        tag: str | None = None,
        n_shards: int | None = None,
        spread: bool = False,
    ) -> list[Part]:
        """Write ``df`` as new parts and commit a version that also includes the existing ``kept`` parts.

        ``spread`` salts the rows so that the write and later reads use all cores. Otherwise each shard gets
        few files, which suits point lookups.
        """
        n_shards = n_shards or self.n_shards
        n_splits = (
            SPLITS_PER_CORE * self.spark.sparkContext.defaultParallelism
            if spread
            else 1
        )
        salt = pmod(F.hash(*self.key), lit(max(n_splits // n_shards, 1)))

        def write_parts(path: str) -> dict:
            salted_df = df.withColumns({"shard": self._shard(n_shards), "_share": salt})
            # The rebalance hint lets Spark split a skewed key's partition across several write tasks.
            balanced_df = salted_df.hint("rebalance", col("shard"), col("_share")).drop(
                "_share"
            )
            if n_shards == 1:
                # Spark's fast prefix sort applies only to the first sort column, so it should not be constant.
                writer = balanced_df.drop("shard").sortWithinPartitions(*self.key).write
                target = f"{path}/shard=0"
            else:
                writer = balanced_df.sortWithinPartitions(
                    "shard", *self.key
                ).write.partitionBy("shard")
                target = path
            writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(target)
            version = path.removeprefix(f"{self.folder}/")
            shards = [
                name.removeprefix("shard=")
                for name in self.files.names_in(path)
                if name.startswith("shard=")
            ]
            avg_bytes = self.files.size(path) // max(len(shards), 1)
            return {
                "parts": [
                    *kept,
                    *(
                        Part(f"{version}/shard={n}", int(n), is_change, avg_bytes)
                        for n in shards
                    ),
                ]
            }

        return self._add_version(
            write_parts, schema=schema.jsonValue(), n_shards=n_shards, tag=tag
        ).details["parts"]

    def _scan(self, parts: Sequence[Part], extra_columns_ddl: str = "") -> DataFrame:
        schema = self._schema().toNullable().toDDL() + extra_columns_ddl
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/{part.folder}" for part in parts)
        )

    def _schema(self) -> StructType:
        return StructType.fromJson(self.newest().details["schema"])

    def _shard(self, n_shards: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(n_shards))


class BatchLog(ShardedTable):
    """An append-only table of streaming micro-batches.

    ``condense`` deduplicates or aggregates rows, for example to one per claim. It must preserve their schema
    and meaning, and never combine different values of the first key column. It runs on each batch and during
    compaction, so the log grows with the number of distinct records, regardless of redelivery.
    Duplicates can remain across parts, so readers should apply it again.
    """

    def __init__(
        self,
        *args,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
        **kwargs,
    ):
        super().__init__(*args, **kwargs)
        self.condense = condense

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return its stored rows. Replaying the latest batch is idempotent."""
        if self.exists() and (stored_columns := self._schema().names) != df.columns:
            raise ValueError(
                f"{self.folder} logs {stored_columns}, not {df.columns}; start again in a new folder"
            )
        if not self.is_tagged(str(batch_id)):
            compacted_df = self.condense(df)
            self._add_change(compacted_df, compacted_df.schema, tag=str(batch_id))
        version_path = f"{self.newest().path}/"
        return self._scan(
            [
                part
                for part in self.parts()
                if f"{self.folder}/{part.folder}".startswith(version_path)
            ]
        )

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        return self.condense(self._scan(parts))


class KeyedTable(ShardedTable):
    """A merge-on-read table in which an upsert replaces all rows for a key. Keys must not be null."""

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """Atomically replace all rows for ``keys`` with ``df``. Keys with no rows in ``df`` are deleted."""
        tombstones = keys.select(*self.key, lit(True).alias("_is_removal"))
        changes_df = df.unionByName(tombstones, allowMissingColumns=True)
        self._add_change(
            changes_df.withColumn("_after", lit(self._last_number())), df.schema
        )

    def _rows_in(self, parts: Sequence[Part]) -> DataFrame:
        if not (delta_parts := [part for part in parts if part.is_change]):
            return self._scan(parts)
        metadata_ddl = ", _after int, _is_removal boolean"
        last_change = (
            self._scan(delta_parts, metadata_ddl)
            .groupBy(*self.key)
            .agg(F.max("_after").alias("_last"))
        )
        df = self._scan(parts, metadata_ddl)
        current_df = lookup_join(df, last_change, self.key, "left").where(
            "_after <=> _last AND _is_removal IS NULL"
        )
        return current_df.select(*df.columns).drop("_after", "_is_removal")


def _is_any_of(key: Column, values: Sequence) -> Column:
    """Build an IN predicate as an OR of lists with at most ten values each.

    For longer lists, Parquet would use only the minimum and maximum for page skipping.
    """
    mid = len(values) // 2
    return (
        key.isin(*values)
        if len(values) <= 10
        else _is_any_of(key, values[:mid]) | _is_any_of(key, values[mid:])
    )
