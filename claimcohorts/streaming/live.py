"""Base classes and helpers for streaming tables: reading sources, starting queries and upserting by person."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimcohorts.config import DEFAULT_CONFIG, StudyConfig
from claimcohorts.sources.incremental import BatchLog, KeyedTable
from claimcohorts.sources.schemas import schema_of
from claimcohorts.sources.scratch import passing_scratch
from claimcohorts.sources.tables import Sources

# State never expires and would outgrow the heap, so default to RocksDB unless the session overrides it.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_streams(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    id_types: Mapping[str, str] | None = None,
) -> Sources:
    """Return streaming sources for the Parquet files in ``<landing_dir>/<table>/``, using explicit schemas."""
    reader_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}

    def read_stream(table: str) -> DataFrame:
        return (
            spark.readStream.schema(schema_of(table, id_types))
            .options(**reader_options)
            .parquet(f"{landing_dir}/{table}")
        )

    return Sources(spark, read_stream, id_types)


class LiveTable(ABC):
    """A table under ``<output_dir>/<name>/`` that is incrementally updated from ``streams`` and ``static_tables``.

    The checkpoint is stored alongside the data, so a restart resumes without losing or duplicating rows.
    """

    name: ClassVar[str]

    def __init__(
        self,
        streams: Sources,
        static_tables: Sources,
        output_dir: str,
        config: StudyConfig = DEFAULT_CONFIG,
    ):
        self.spark = static_tables.spark
        self.streams = streams
        self.fixed = static_tables
        self.folder = f"{output_dir}/{self.name}"
        self.config = config

    @abstractmethod
    def writer(self) -> DataStreamWriter: ...

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def start(
        self, trigger_interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 hour'. If omitted, process available data and stop.

        The number of state ``partitions`` is fixed on the first run and defaults to the session's shuffle
        partitions. Unlike in a batch job, small partitions are not coalesced.
        """
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        settings = {
            key: value
            for key, value in STATE_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _temporary_conf(self.spark, settings):
            return writer.start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()


class LivePersonTable(LiveTable):
    """A streaming table where a late-arriving row can change any output row for that person, but for no other.

    Each micro-batch is reduced to the data the table depends on and appended to a log that is
    sharded by person. Rows for the affected persons are then recomputed from their shards and replaced.
    The streaming query itself is stateless. Both writes are idempotent, so an interrupted batch
    can be safely replayed.
    """

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the input stream."""

    @abstractmethod
    def remember(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's relevant data to the log and return the distinct affected persons, read from storage."""

    @abstractmethod
    def rebuild(self, persons: DataFrame) -> DataFrame:
        """Recompute all output rows for the given persons from the log."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/rows", ["pers_id"])

    def log(self, name: str, compact_fn: Callable[[DataFrame], DataFrame]) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.folder}/{name}", ["pers_id"], condense=compact_fn
        )

    def writer(self) -> DataStreamWriter:
        return self.arrivals().writeStream.foreachBatch(self.take_batch)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch():
            affected_persons = self.remember(batch_df, batch_id)
            self.table.replace(affected_persons, self.rebuild(affected_persons))

    def read(self) -> DataFrame:
        return self.table.read()


def distinct_persons(df: DataFrame) -> DataFrame:
    return df.select("pers_id").distinct()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
