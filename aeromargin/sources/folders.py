"""Directory and marker file operations on any Hadoop file system (local, HDFS, S3, ...)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage.

    A marker is a small, possibly empty file that a job writes last to record that a unit of work
    is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._resolved = None

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def address(self) -> str:
        """Return the fully qualified path, including the scheme and host."""
        return self._qualified().toString()

    def resolve(self, path: str) -> "Folder":
        """Resolve ``path`` against this directory, leaving absolute paths unchanged."""
        return (
            Folder(self.spark, path)
            if path.startswith("/") or ":/" in path
            else self / path
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def fingerprint(self) -> str:
        """Fingerprint the path, size and modification time of every file at or under this path.

        A directory may contain millions of files, so Spark lists and hashes them.
        """
        fs, path = self._resolve()
        status = fs.getFileStatus(path)
        if status.isFile():
            return f"{self.address()} {status.getLen()} {status.getModificationTime()}"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        digest_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        return files_df.selectExpr(f"concat_ws(' ', count(*), {digest_expr})").first()[
            0
        ]

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._qualified().depth()

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is under this directory, comparing fully qualified paths."""
        return Folder(self.spark, path).address().startswith(f"{self.address()}/")

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(path))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern such as ``*.parquet``."""
        return len(self._glob(pattern))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``rows/*=*``."""
        path_parts = (
            entry.getPath().toString().split("/") for entry in self._glob(pattern)
        )
        return sorted(
            "/".join(parts[-pattern.count("/") - 1 :]) for parts in path_parts
        )

    def hidden_entries(self) -> list[str]:
        """Return the URIs at or under this path that Spark ignores (leading dot or underscore)."""
        if self.is_file():
            return (
                [self._qualified().toUri().toString()] if self.name[0] in "._" else []
            )
        hidden = []
        for depth in count():
            if not self.count("*/" * depth + "*"):
                return [entry.getPath().toUri().toString() for entry in hidden]
            hidden += self._glob("*/" * depth + "[._]*")

    def make(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        (fs, path), (_, destination) = self._resolve(), target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"{self.path} cannot be moved to {target.path}")

    def set_aside(self) -> "Folder":
        """Archive this directory under its sibling ``superseded`` and return the new location."""
        target = (
            Folder(self.spark, self._qualified().getParent().toString()) / "superseded"
        )
        target = target / self.name / uuid.uuid4().hex
        self.move_to(target)
        return target

    def mark(self, name: str, text: str = "") -> None:
        """Write the marker file ``name`` in this directory, with ``text`` as its contents."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path)
        stream.write(text.encode())
        stream.close()

    def note(self, name: str) -> str:
        """Read the marker file ``name``, returning an empty string if it does not exist."""
        if not self.has(name):
            return ""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def has(self, name: str) -> bool:
        """Return whether this directory contains the marker or entry ``name``."""
        return not self.is_file() and (self / name).exists()

    @contextmanager
    def temporary_child(
        self, name: str | None = None, kept_once: str | None = None
    ) -> Iterator["Folder"]:
        """Yield a new temporary subdirectory that is deleted on success and retained on failure.

        If ``kept_once`` is given, it is retained on failure only if it contains that marker file.
        """
        temp_dir = self / (name or uuid.uuid4().hex)
        if temp_dir.exists():
            raise FileExistsError(temp_dir.path)
        fs, path = temp_dir._resolve()
        fs.mkdirs(path)
        try:
            yield temp_dir
        except Exception:
            if kept_once and not temp_dir.has(kept_once):
                fs.delete(path, True)
            raise
        fs.delete(path, True)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        fs, path = Folder(self.spark, f"{escaped_path}/{pattern}")._resolve()
        return fs.globStatus(path) or []

    def _qualified(self):
        fs, path = self._resolve()
        return fs.makeQualified(path)

    def _resolve(self):
        if self._resolved is None:
            path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
            self._resolved = (
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
                path,
            )
        return self._resolved
