"""A commit log of sequentially numbered JSON files, written atomically on any Hadoop file system."""

import bisect
import json
import uuid

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed to the table first."""


def _get_hadoop_fs(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` class and the session's `FileSystem` for `path`."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return path_class, path_class(path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    path_class, fs = _get_hadoop_fs(spark, path)
    return fs.exists(path_class(path))


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the files and folders directly under `folder`."""
    path_class, fs = _get_hadoop_fs(spark, folder)
    return [child.getPath().getName() for child in fs.listStatus(path_class(folder))]


class CommitLog:
    """A folder of commit files with consecutive versions: `1.json`, `2.json` and so on."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = path
        self._path, self._files = _get_hadoop_fs(spark, path)

    def _file(self, version: int):
        return self._path(f"{self._folder}/{version}.json")

    def _missing(self, version: int) -> bool:
        return not self._files.exists(self._file(version))

    def last_number(self, lower_bound: int = 0) -> int:
        """Return the latest version, or 0 if none, by exponential search from `lower_bound` with no folder listing."""
        step = 1
        while not self._missing(lower_bound + step):
            lower_bound, step = lower_bound + step, step * 2
        return lower_bound + bisect.bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=self._missing
        )

    def read(self, version: int) -> dict:
        """Read and parse the commit file for `version`."""
        stream = self._files.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, version: int, content: dict) -> None:
        """Publish a commit atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{self._folder}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not (
            self._missing(version)
            and self._files.rename(temp_path, self._file(version))
        ):
            raise ConcurrentWriteError(f"{self._folder} already has a commit {version}")
