"""Reading from and publishing to named tables in Spark's catalog."""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimcohorts.session import run_concurrently
from claimcohorts.sources.buckets import describe_table
from claimcohorts.sources.publishing import NotOursError
from claimcohorts.sources.store import Table
from claimcohorts.sources.tables import Sources

TABLE_OWNER_MARKER = "published by claimcohorts"


@dataclass(frozen=True)
class Catalog:
    """Session catalog backend, interchangeable with `Database`. Tables are named ``schema.table``.

    A published table is an external table pointing to the latest version of a stored `Table`. Data is
    stored under ``folder``, which defaults to the schema's location. Publishing therefore deletes no
    files, and the table still serves the previous version if a job fails mid-write.
    """

    folder: str | None = None

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(name)

    def sources(self, spark: SparkSession, names: Mapping[str, str]) -> Sources:
        """Build a job's `Sources` from a mapping of inputs to catalog table names."""
        return Sources.from_names(spark, names.__getitem__)

    def replace_table(self, df: DataFrame, name: str) -> None:
        self.replace_tables({name: df})

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the tables, raising `NotOursError` if one exists that this library did not publish.

        All data is written first. Each table is then switched over in a single catalog operation, or with
        two renames if its schema changed. If a step fails, the earlier steps are rolled back.
        """
        if not tables:
            return
        spark = next(iter(tables.values())).sparkSession
        for name in tables:
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).description != TABLE_OWNER_MARKER
            ):
                raise NotOursError(
                    f"{name} exists and was not published by this library"
                )
        versions = run_concurrently(
            spark, [partial(self._store, df, name) for name, df in tables.items()]
        )
        with ExitStack() as cleanup, ExitStack() as undo:
            for name, (location, schema) in zip(tables, versions, strict=True):
                _point(spark, name, location, schema, undo, cleanup)
            undo.pop_all()

    def _store(self, df: DataFrame, name: str) -> tuple[str, StructType]:
        spark = df.sparkSession
        table = Table(
            spark,
            f"{self.folder or spark.catalog.getDatabase(name.rpartition('.')[0]).locationUri}/{name}",
        )
        schema = table.write(df).schema
        return table.files.absolute(table.newest().path), schema


def _point(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    undo: ExitStack,
    cleanup: ExitStack,
) -> None:
    def set_location(path: str) -> None:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
            {"name": name, "folder": path},
        )

    def rename_table(old_name: str, new_name: str) -> None:
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
            {"old": old_name, "new": new_name},
        )

    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).schema == schema:
        undo.callback(set_location, describe_table(spark, name)["location"])
        set_location(location)
        return
    staging_name, backup_name = (f"{name}_{uuid4().hex}" for _ in range(2))
    for temp_name in (staging_name, backup_name):
        cleanup.callback(
            spark.sql, "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": temp_name}
        )
    spark.catalog.createTable(
        staging_name, location, "parquet", schema, TABLE_OWNER_MARKER
    )
    for old_name, new_name in (
        [(name, backup_name), (staging_name, name)]
        if exists
        else [(staging_name, name)]
    ):
        rename_table(old_name, new_name)
        undo.callback(rename_table, new_name, old_name)
