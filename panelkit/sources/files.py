"""Basic file operations on any Hadoop-compatible file system configured for Spark."""

import re

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or the local disk. No method deletes data."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def entries(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def files_matching(self, pattern: str) -> list[str]:
        """Return the URIs of the files in this directory whose names match a glob pattern."""
        glob = SharedPath(self.spark, f"{escape_glob(self.location)}/{pattern}")
        statuses = self._files.globStatus(glob._path)
        return [
            status.getPath().toUri().toString()
            for status in statuses or []
            if status.isFile()
        ]

    def fingerprint(self) -> str:
        """Hash file metadata to detect added, modified or removed files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.location)
        digest_df = files_df.selectExpr(
            "hex(bit_xor(xxhash64(path, length, modificationTime)))"
        )
        return digest_df.first()[0]

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"Could not publish {self.location}")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", location)
