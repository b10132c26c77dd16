"""Versioned result tables with atomic overwrites.

Each write goes to a new numbered folder and is committed by writing a marker file last. If a job
fails midway, the previous version remains current. Readers never see a mix of versions, and no data
is modified in place. A writer may delete versions that it both wrote and superseded. All other old
versions are only listed, for the site's retention job to delete.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimcohorts.sources.buckets import Buckets
from claimcohorts.sources.filesystem import FileSystem, OwnedFolder

FINISHED_MARKER = "_FINISHED.json"
# Written before each version after the first. Readers list all versions only if it is missing or corrupt.
LAST_STARTED_MARKER = "_LAST_STARTED.json"
VERSION_NAME = re.compile(r"v\d{6,}")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """A committed version and its metadata."""

    number: int
    path: str
    details: dict[str, Any]


class VersionedFolder:
    """A folder of numbered versions, each visible only once committed. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.files = FileSystem(spark, folder)
        self._written: dict[str, OwnedFolder] = {}

    def newest(self) -> Version:
        if version := self._find_newest():
            return version
        raise FileNotFoundError(f"{self.folder} holds no finished version")

    def exists(self) -> bool:
        return self._find_newest() is not None

    def is_tagged(self, tag: str) -> bool:
        """Return whether the latest version was written with ``tag``, so a restarted job can reuse it."""
        version = self._find_newest()
        return version is not None and version.details.get("tag") == tag

    def obsolete_folders(self) -> list[str]:
        """List superseded or aborted versions and parts, which can be deleted once no reader is using them."""
        if not (latest := self._find_newest()):
            return []
        active_parts = {
            f"{self.folder}/{folder}" for folder, *_ in latest.details.get("parts", [])
        }
        referenced_versions = {path.rpartition("/")[0] for path in active_parts}
        older_versions = {
            self._path_of(number)
            for number in self._numbers_taken()
            if number < latest.number
        }
        parts = {
            f"{path}/{name}"
            for path in referenced_versions
            for name in self.files.folders_in(path)
        }
        return sorted((older_versions - referenced_versions) | (parts - active_parts))

    def free_replaced(self) -> None:
        """Delete the obsolete versions written by this instance."""
        for path in self._written.keys() & self.obsolete_folders():
            self._written.pop(path).remove()

    def _add_version(
        self, write: Callable[[str], dict | None], **metadata: Any
    ) -> Version:
        """Write and commit a version. ``write`` populates its folder and may return extra commit metadata."""
        number = self._last_number() + 1
        path = self._path_of(number)
        self._written[path] = OwnedFolder(self.spark, path)
        if number > 1:
            self.files.update_text(
                f"{self.folder}/{LAST_STARTED_MARKER}", json.dumps({"version": number})
            )
        metadata |= write(path) or {}
        self.files.create_text(f"{path}/{FINISHED_MARKER}", json.dumps(metadata))
        log.info("stored %s", path)
        return Version(number, path, metadata)

    def _find_newest(self) -> Version | None:
        for number in range(self._last_number(), 0, -1):
            if self.files.exists(
                marker := f"{self._path_of(number)}/{FINISHED_MARKER}"
            ):
                return Version(
                    number,
                    self._path_of(number),
                    json.loads(self.files.read_text(marker)),
                )
        return None

    def _last_number(self) -> int:
        """Return the highest allocated version number, whether committed or not."""
        with suppress(ValueError, Py4JJavaError):
            if self.files.exists(marker := f"{self.folder}/{LAST_STARTED_MARKER}"):
                return json.loads(self.files.read_text(marker))["version"]
        return max(self._numbers_taken(), default=0)

    def _numbers_taken(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.files.names_in(self.folder)
            if VERSION_NAME.fullmatch(name)
        ]

    def _path_of(self, number: int) -> str:
        return f"{self.folder}/v{number:06d}"


class Table(VersionedFolder):
    """A Parquet table in which each committed version is a full snapshot."""

    def write(
        self, df: DataFrame, tag: str | None = None, buckets: Buckets | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written files."""
        write = partial(buckets.write, df) if buckets else df.write.parquet
        bucket_spec = asdict(buckets) if buckets else None
        return self._scan(
            self._add_version(
                write, schema=df.schema.jsonValue(), tag=tag, buckets=bucket_spec
            )
        )

    def read(self) -> DataFrame:
        """Read the latest version, splitting files across tasks by size and ignoring any bucketing."""
        version = self.newest()
        if "parts" in version.details:
            raise ValueError(
                f"{self.folder} is kept in parts; open it as a KeyedTable or a BatchLog"
            )
        return self._scan(version)

    def buckets(self) -> Buckets:
        if not (bucket_spec := self.newest().details["buckets"]):
            raise ValueError(f"{self.folder} was not written in buckets")
        return Buckets(**bucket_spec)

    def read_bucketed(self) -> DataFrame:
        """Read a bucketed table with one task per bucket, so operations on the bucket key need no shuffle.

        Use `read_apart` if the keys may be skewed.
        """
        version = self.newest()
        return self.buckets().read(
            self.spark, version.path, StructType.fromJson(version.details["schema"])
        )

    def read_apart(self, skewed_keys: Iterable) -> tuple[DataFrame, DataFrame]:
        """Return a bucketed scan of the unskewed keys and a scan, split by size, of the null and skewed keys.

        Files are sorted by key, so each scan skips the row groups that only the other needs.
        """
        key = col(self.buckets().key)
        is_skewed = key.isNull() | key.isin(sorted(set(skewed_keys) - {None}))
        return self.read_bucketed().where(~is_skewed), self.read().where(is_skewed)

    def _scan(self, version: Version) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(version.details["schema"])
        ).parquet(version.path)


def find_obsolete_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield `VersionedFolder.obsolete_folders` for every table and report under ``folder``."""
    names = sorted(FileSystem(spark, folder).folders_in(folder))
    if any(map(VERSION_NAME.fullmatch, names)):
        yield from VersionedFolder(spark, folder).obsolete_folders()
    else:
        for name in names:
            yield from find_obsolete_folders(spark, f"{folder}/{name}")
