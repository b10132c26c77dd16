"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

from collections.abc import Collection
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        ]

    def folders_in(self, folder: str) -> list[str]:
        statuses = self._fs.listStatus(self._path(folder))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def signature(self, path: str) -> str:
        """Return a fingerprint that changes when a file or folder is overwritten or appended to."""
        summary = self._fs.getContentSummary(self._path(path))
        mtime = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return f"{self.absolute(path)}: {summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid4().hex}")
        self._write(temp_path, content, overwrite=False)
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def update_text(self, path: str, text: str) -> None:
        """Overwrite a file in place. This is not atomic, so readers may see a partial write."""
        self._write(self._path(path), text.encode(), overwrite=True)

    def _write(self, hadoop_path: JavaObject, content: bytes, overwrite: bool) -> None:
        stream = self._fs.create(hadoop_path, overwrite)
        try:
            stream.write(content)
        finally:
            stream.close()


class OwnedFolder(FileSystem):
    """A folder that must not exist when this instance is created, so the instance can safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        self.path = path
        self._own_folder = self._path(path)

    def remove(self) -> None:
        self._fs.delete(self._own_folder, True)


class TemporaryFolder(OwnedFolder):
    """A newly created, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self._name}")
        if not self._fs.mkdirs(self._own_folder):
            raise OSError(f"could not create {self.path}")
        self._fs.deleteOnExit(self._own_folder)

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._own_folder)

    def keep_only(self, required_paths: Collection[str]) -> bool:
        """Prune subfolders that contain no required path, or delete this folder if it contains none.

        Return True if anything is retained.
        """
        retained = {
            self.path + path.partition(self._name)[2]
            for path in required_paths
            if self._name in path
        }
        if not retained:
            self.remove()
            return False
        to_visit = [self.path]
        for folder in (folder for folder in to_visit if folder not in retained):
            for subfolder in (f"{folder}/{name}" for name in self.folders_in(folder)):
                if any(f"{path}/".startswith(f"{subfolder}/") for path in retained):
                    to_visit.append(subfolder)
                else:
                    self._fs.delete(self._path(subfolder), True)
        return True
