"""Small-file and directory operations on the Hadoop FileSystem API. This module never deletes data."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def _locate(self, name: str = ""):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._locate(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def children(self, name: str = "") -> list[str]:
        """List a directory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Write a new JSON file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a completed staging directory to ``name``, failing if the destination already exists."""
        renamed = not self.exists(name) and self._files.rename(
            self._locate(staging_name), self._locate(name)
        )
        # If a concurrent writer creates the destination first, rename nests the staging directory in it instead of failing.
        if not renamed or self.exists(f"{name}/{staging_name}"):
            raise FileExistsError(f"{self / name} was written by someone else")
