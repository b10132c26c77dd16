"""Load the study's input tables by name and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from claimcohorts.operators.joins import HeavyKeys, find_heavy_keys
from claimcohorts.operators.sizes import fits_broadcast
from claimcohorts.session import Once, run_concurrently
from claimcohorts.sources.filesystem import FileSystem
from claimcohorts.sources.person_tables import PERSON, BucketedScans, PersonTable
from claimcohorts.sources.schemas import ID_COLUMNS, SCHEMAS, conform_to_schema
from claimcohorts.sources.store import Table

CLAIM_TABLES = ("med_dx", "medical_adj")
CODED_CLAIMS = (*CLAIM_TABLES, "codelists")
STUDY_TABLES = (
    *CODED_CLAIMS,
    "dob",
    "agg_yr_plan",
    "agg_yrmon_plan",
    "vital_stats",
    "submitter_info",
)
# Subfolder for copies of the tables bucketed by person.
PERSON_COPIES = "tables_by_person"


@dataclass(frozen=True, eq=False)
class Sources:
    """Input tables accessed by name, as in ``sources["med_dx"]``. Each is loaded once, on first use.

    ``id_types`` overrides the declared types of the id columns. The callbacks each take a table name:
    ``signature`` returns a fingerprint that changes with its content, ``layout`` returns its scans bucketed
    by person, if available, and ``preview`` provides its schema when ``read`` is expensive.
    For filtered sources, ``whole`` is the unfiltered parent, whose skewed ids are reused.
    """

    spark: SparkSession
    read: Callable[[str], DataFrame]
    id_types: Mapping[str, str] = field(default_factory=dict)
    signature: Callable[[str], str] | None = None
    layout: Callable[[str], BucketedScans | None] = lambda table: None
    preview: Callable[[str], DataFrame] | None = None
    whole: Sources | None = None
    _opened: Once[DataFrame] = field(default_factory=Once, init=False, repr=False)
    _probed: Once[dict] = field(default_factory=Once, init=False, repr=False)
    _laid_out: Once[BucketedScans | None] = field(
        default_factory=Once, init=False, repr=False
    )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources from ``<folder>/<table>.parquet`` files or datasets.

        A bucketed copy stored in the same folder is used as long as its source table is unchanged.
        """

        def get_signature(table: str) -> str:
            return FileSystem(spark, folder).signature(f"{folder}/{table}.parquet")

        def get_layout(table: str) -> BucketedScans | None:
            bucketed = Table(spark, f"{folder}/{PERSON_COPIES}/{table}")
            return (
                BucketedScans.of(bucketed)
                if bucketed.exists() and bucketed.is_tagged(get_signature(table))
                else None
            )

        return cls(
            spark,
            lambda table: spark.read.parquet(f"{folder}/{table}.parquet"),
            {},
            get_signature,
            get_layout,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources from a database in the Spark catalog."""
        return cls.from_names(spark, lambda table: f"{database}.{table}")

    @classmethod
    def from_names(cls, spark: SparkSession, name_of: Callable[[str], str]) -> Sources:
        """Create sources from catalog tables resolved by ``name_of``, reusing any existing bucketing by person."""
        return cls(
            spark,
            read=lambda table: spark.table(name_of(table)),
            layout=lambda table: BucketedScans.in_catalog(spark, name_of(table)),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Sources:
        """Create sources from existing DataFrames."""
        return cls(spark, frames.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._opened.get(
            table, lambda: conform_to_schema(self.read(table), table, self.id_types)
        )

    def require(self, *tables: str) -> Sources:
        """Eagerly validate the schemas of ``tables`` in parallel, so that a job fails fast on invalid input."""

        def validate(table: str) -> DataFrame:
            return (
                conform_to_schema(self.preview(table), table, self.id_types)
                if self.preview
                else self[table]
            )

        run_concurrently(
            self.spark,
            [partial(validate, name) for name in tables if name not in self._opened],
        )
        return self

    def large(self, table: str) -> PersonTable:
        """Return a `PersonTable` for cohort joins, with any available skew and bucketing information."""

        def get_compatible_layout() -> BucketedScans | None:
            scans = self.layout(table)
            # Casting the person id changes its hash, which invalidates the bucketing.
            if (
                scans is None
                or scans.by_size.select(PERSON).dtypes
                != self[table].select(PERSON).dtypes
            ):
                return None
            return scans.shaped(lambda df: conform_to_schema(df, table, self.id_types))

        return PersonTable(
            self[table],
            self.heavy_ids(table),
            partial(self._laid_out.get, table, get_compatible_layout),
        )

    def of_persons(self, table: str, persons: DataFrame) -> DataFrame:
        """Filter a table to ``persons``. A table small enough to broadcast is returned unfiltered."""
        if fits_broadcast(self[table]):
            return self[table]
        return self.large(table).pick(
            persons.select(PERSON).distinct(), [PERSON], "left_semi"
        )

    def heavy_ids(self, *tables: str) -> HeavyKeys:
        """Return a callable that finds skewed person and claim ids. Results are cached per table across joins."""
        if self.whole is not None and self.whole.id_types == self.id_types:
            return self.whole.heavy_ids(*tables)

        def detect_skew(table: str) -> dict:
            id_columns = [column for column in ID_COLUMNS if column in SCHEMAS[table]]
            key_prefixes = [id_columns[:n] for n in range(1, len(id_columns) + 1)]
            return self._probed.get(
                table, lambda: find_heavy_keys(self[table], *key_prefixes)
            )

        return lambda: {
            key_hash: key
            for table in tables
            for key_hash, key in detect_skew(table).items()
        }

    def heavy_persons(self, *tables: str) -> set:
        return {key.value for key in self.heavy_ids(*tables)().values()}

    def replacing(self, **frames: DataFrame) -> Sources:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Sources(
            self.spark,
            lambda table: frames[table] if table in frames else self[table],
            self.id_types,
            layout=lambda table: None if table in frames else self.layout(table),
        )

    def where(self, condition: Column, *tables: str) -> Sources:
        """Return a copy with ``tables`` filtered by ``condition``, preserving their bucketing."""

        def apply_filter(table: str, df: DataFrame) -> DataFrame:
            return (
                conform_to_schema(df, table, self.id_types).where(condition)
                if table in tables
                else df
            )

        def get_layout(table: str) -> BucketedScans | None:
            scans = self.layout(table)
            return scans and scans.shaped(partial(apply_filter, table))

        return Sources(
            self.spark,
            lambda table: apply_filter(table, self[table]),
            self.id_types,
            layout=get_layout,
            whole=self,
        )

    def with_text_ids(self) -> Sources:
        """Return a copy that casts person and claim ids to strings, for sites with non-numeric ids."""
        return replace(self, id_types=dict.fromkeys(ID_COLUMNS, "string"))

    def with_ids_as_given(self) -> Sources:
        """Return a copy that takes the person and claim id types from the claim lines (``medical_adj``)."""
        source_types = {
            column.lower(): dtype
            for column, dtype in (self.preview or self.read)("medical_adj").dtypes
        }
        return replace(
            self,
            id_types={
                key: source_types[key] for key in ID_COLUMNS if key in source_types
            },
        )


def open_sources(spark: SparkSession, folder: str, *tables: str) -> Sources:
    """Open the Parquet tables in ``folder`` and validate the schemas of ``tables`` up front."""
    return Sources.from_folder(spark, folder).require(*tables)
