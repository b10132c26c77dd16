"""Reading and writing tables bucketed by a key, using Spark's native bucketing."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from claimcohorts.sources.filesystem import FileSystem

BYTES_PER_BUCKET = 512 * 1024**2
MIN_BYTES_PER_BUCKET = 16 * 1024**2
MIN_BUCKETS = 4
MAX_BUCKETS = 65536
WRITERS_PER_BUCKET = 16


@dataclass(frozen=True)
class Buckets:
    """Table layout that hashes rows by ``key`` into ``count`` buckets.

    Multiple tasks write each bucket. If the key is skewed, ``spread_by`` names a salt column that
    also distributes a single key's rows across those tasks. ``in_place`` indicates that the input
    already has the same bucketing, so the shuffle can be skipped.
    """

    key: str
    count: int
    spread_by: str | None = None
    in_place: bool = False

    @classmethod
    def for_size(
        cls, key: str, n_bytes: int, spread_by: str | None = None, n_cores: int = 1
    ) -> Buckets:
        """Create a spec with a power-of-two bucket count sized for a table of about ``n_bytes``.

        One task reads each bucket, so use at least ``n_cores`` buckets unless that would make them too small.
        """
        count = (
            1
            << max(
                n_bytes // BYTES_PER_BUCKET,
                min(n_cores - 1, n_bytes // MIN_BYTES_PER_BUCKET),
            ).bit_length()
        )
        return cls(key, min(max(count, MIN_BUCKETS), MAX_BUCKETS), spread_by)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory as bucketed Parquet, sorted by the key within each file."""
        partitioned = df if self.in_place else self._gather(df)
        with _temporary_catalog_entry(df.sparkSession) as name:
            writer = partitioned.write.bucketBy(self.count, self.key).sortBy(self.key)
            writer.saveAsTable(
                name,
                format="parquet",
                path=FileSystem(df.sparkSession, path).absolute(path),
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a directory written by `write` as a bucketed table."""
        with _temporary_catalog_entry(spark) as name:
            location = (
                FileSystem(spark, path)
                .absolute(path)
                .replace("\\", "\\\\")
                .replace("'", "\\'")
            )
            spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) INTO {self.count:d} BUCKETS LOCATION '{location}'"
            )
            return spark.table(name)

    def _gather(self, df: DataFrame) -> DataFrame:
        """Repartition so that tasks do not each write to every bucket. Rebalancing splits oversized partitions."""
        bucket_id = pmod(F.hash(self.key), lit(self.count))
        salt = (
            xxhash64(self.spread_by, spark_partition_id())
            if self.spread_by
            else xxhash64(self.key)
        )
        writer_id = bucket_id * WRITERS_PER_BUCKET + pmod(salt, lit(WRITERS_PER_BUCKET))
        return (
            df.withColumn("_writer", writer_id)
            .hint("rebalance", col("_writer"))
            .drop("_writer")
        )


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return table metadata, such as bucketing, from ``spark_catalog``. Empty for other catalogs, which lack it."""
    if spark.catalog.getTable(name).catalog != "spark_catalog":
        return {}
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )


@contextmanager
def _temporary_catalog_entry(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table preserves its files.
    """
    name = f"claimcohorts_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
