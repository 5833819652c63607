"""File system utilities for any Hadoop URI that complement Spark's readers and writers."""

import os
import threading
import uuid
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfrank.errors import ShelfrankError

SINGLE_WRITER_CONF = "spark.shelfrank.singleWriter"
# File systems that support atomic, exclusive file creation across applications.
_EXCLUSIVE_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs", "abfs", "abfss")

# Serializes this process's writers on file systems where rename is not exclusive.
_RENAME_LOCK = threading.Lock()


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output files, so that a mistyped path is not overwritten."""
    unexpected = [
        name
        for name in Folder(spark, path).children(".")
        if not name.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise ShelfrankError(
            f"{path} is not an earlier output, since it holds {unexpected[0]}"
        )


class Folder:
    """A folder for small metadata files. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(str(path))
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` is a regular file."""
        return self._files.isFile(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def data_file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each Spark part file in a subfolder."""
        statuses = self._files.listStatus(self._path(name))
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName().startswith("part-")
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def delete(self, name: str) -> None:
        """Delete a file or folder recursively. Callers must only pass paths written by this process."""
        self._files.delete(self._path(name), True)

    def scheme(self) -> str:
        """Return the file system's URI scheme, such as ``hdfs``."""
        return self._files.getUri().getScheme()

    def require_safe_commits(self) -> None:
        """Raise if ``create_once`` is not exclusive on this file system, unless single-writer mode is enabled."""
        if (
            self.scheme() not in _EXCLUSIVE_SCHEMES
            and self._spark.conf.get(SINGLE_WRITER_CONF, "").lower() != "true"
        ):
            raise ShelfrankError(
                f"overlapping commits could be lost on {self.scheme()}; "
                f"set {SINGLE_WRITER_CONF}=true if only one application writes to a table at a time"
            )

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a file, including the scheme."""
        return self._path(name).toUri().toString()

    def create_once(self, name: str, content: str | bytes) -> bool:
        """Atomically create a file with ``content`` if it does not exist. Only one concurrent caller gets True."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        try:
            stream = self._files.create(temp_path, False)
            try:
                stream.write(content.encode() if isinstance(content, str) else content)
            finally:
                stream.close()
            return self._claim(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        """Publish the temp file unless the target exists, and return whether that succeeded.

        An HDFS rename fails if the target exists. A POSIX rename overwrites it, so local files use a hard link.
        """
        if self.scheme() == "file":
            # Linking also fails if hard links are unsupported; the check below distinguishes the two cases.
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
        with _RENAME_LOCK:
            return not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )

    def _path(self, name: str) -> JavaObject:
        return self._files.makeQualified(self._hadoop_path(self._root, name))
