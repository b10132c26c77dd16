"""What all jobs share: named tables that are built on demand and, given an output folder, stored."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, wraps
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import DEFAULT_CONFIG, REPORTING_PARAMETERS, StudyConfig
from claimcohorts.session import Once, run_concurrently
from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.scratch import (
    current_scope,
    materialize_result,
    passing_scratch,
    create_working_folder,
)
from claimcohorts.sources.store import Table
from claimcohorts.sources.tables import Sources, open_sources


class Job:
    """A group of tables that belong to one method.

    Each table is a property, so reading one builds what it depends on, and assigning one gives the
    later steps another input. Without ``output_dir`` the tables are lazy frames. With it, each is
    stored under ``<output_dir>/<job name>/`` and later steps read the stored copy. Tables already
    finished under the same ``run_id`` and parameters are kept, not rebuilt.

    The working tables of a step are removed as soon as its own table is written. What the job has
    to remember lasts as long as the scratch scope in which the job was created.
    """

    name: ClassVar[str]
    reads: ClassVar[tuple[str, ...]]
    # The property behind each stored table, with the name that it is stored under.
    stores: ClassVar[dict[str, str]]
    unaffected_by: ClassVar[frozenset[str]] = REPORTING_PARAMETERS

    def __init__(
        self,
        sources: Sources,
        config: StudyConfig = DEFAULT_CONFIG,
        output_dir: str | None = None,
        run_id: str | None = None,
    ):
        self.sources = sources
        self.config = config
        self.output_dir = output_dir
        self.run_id = run_id
        self._built: Once[DataFrame] = Once()
        self._scope = current_scope()

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
    ) -> Self:
        """The job over a folder of Parquet tables, storing nothing."""
        return cls(open_sources(spark, source_dir, *cls.reads), config)

    @classmethod
    def run_from(
        cls,
        spark: SparkSession,
        source_dir: str,
        config: StudyConfig = DEFAULT_CONFIG,
        output_dir: str | None = None,
    ) -> Self:
        """Run the job over a folder of Parquet tables. Without ``output_dir`` it stores into scratch space."""
        return cls(
            Sources.from_folder(spark, source_dir),
            config,
            output_dir or create_working_folder(spark, cls.name),
        ).run()

    def run(self) -> Self:
        """Check the sources, then build every table. Tables that do not read each other are built side by side."""
        self.sources.require(*self.reads)
        run_concurrently(
            self.sources.spark,
            [partial(getattr, self, attribute) for attribute in self.stores],
        )
        return self

    def tables(self) -> dict[str, DataFrame]:
        return {
            stored_as: getattr(self, attribute)
            for attribute, stored_as in self.stores.items()
        }

    def layout(self, attribute: str) -> Buckets | None:
        """How a stored table is bucketed, if at all."""
        return None

    def tag(self, attribute: str) -> str | None:
        """What a stored table must have been written under to be kept. With None it is always rebuilt."""
        parameters = (
            f"{k}={value}"
            for k, value in self.config.as_text().items()
            if k not in self.unaffected_by
        )
        return " ".join([f"run={self.run_id}", *parameters]) if self.run_id else None

    def is_finished(self, attribute: str) -> bool:
        """Whether a table is already stored under its `tag`."""
        return bool(
            (tag := self.tag(attribute))
            and (stored := self._location(attribute))
            and stored.is_tagged(tag)
        )

    def stored(self, attribute: str) -> Table | None:
        """Build a table and return where it is stored, for steps that use its layout. None if it is not stored."""
        getattr(self, attribute)
        return self._location(attribute) if attribute in self._built else None

    def _location(self, attribute: str) -> Table | None:
        if self.output_dir is None or attribute not in self.stores:
            return None
        return Table(
            self.sources.spark,
            f"{self.output_dir}/{self.name}/{self.stores[attribute]}",
        )

    def _keep(
        self, attribute: str, build: Callable[[], DataFrame], reused: bool
    ) -> DataFrame:
        if (stored := self._location(attribute)) is None:
            with self._scope.resumed():
                return materialize_result(build, attribute) if reused else build()
        if self.is_finished(attribute):
            return stored.read()
        with passing_scratch():
            return stored.write(build(), self.tag(attribute), self.layout(attribute))


@dataclass(frozen=True)
class Run:
    """What several jobs have in common when they are used together."""

    sources: Sources
    config: StudyConfig = DEFAULT_CONFIG
    output_dir: str | None = None
    run_id: str | None = None

    def job[J: Job](self, kind: type[J]) -> J:
        return kind(self.sources, self.config, self.output_dir, self.run_id)


def table(
    build: Callable[[Any], DataFrame], reused: bool = False
) -> cached_property[DataFrame]:
    """Declare one of a job's tables."""

    @wraps(build)
    def get(job: Job) -> DataFrame:
        return job._built.get(
            build.__name__,
            partial(job._keep, build.__name__, partial(build, job), reused),
        )

    return cached_property(get)


def reused_table(build: Callable[[Any], DataFrame]) -> cached_property[DataFrame]:
    """Declare a table that several steps read, so it is computed once even if the job stores nothing."""
    return table(build, reused=True)
