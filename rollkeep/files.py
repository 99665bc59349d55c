"""Helpers for small files and directories on any file system (HDFS, object store, local)."""

from __future__ import annotations

import os
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Separators, glob characters, control characters, and hidden-file prefixes.
_UNSAFE_IN_NAME = re.compile(r"[/\\:*?\[\]{}%=\x00-\x1f]|^[._]")


def escape_path_segment(name: str) -> str:
    """Percent-encode a data-derived name as one path segment, preventing path traversal; ``unquote`` reverses it."""
    if not name:
        raise ValueError("a file or folder name cannot be empty")
    return _UNSAFE_IN_NAME.sub(lambda match: f"%{ord(match[0]):02X}", name)


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a path and the path within it. Paths without a scheme are local."""
    if ":/" not in path:
        return FileSystem.from_uri(os.path.abspath(path))
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


@dataclass(frozen=True)
class Location:
    """A path resolved with the session's Hadoop configuration. Append segments with ``/``."""

    spark: SparkSession
    path: str

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Location:
        return cls(spark, unquote(uri))

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def _class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self):
        return self._class("Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Location:
        """Return the fully qualified location (scheme and absolute path), which resolves the same on every node."""
        return Location(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def parquet_annotations(self) -> dict[str, str]:
        """Return the Parquet logical type annotation of each column in this file."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        fields = (
            reader.readFooter(self._fs.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
            .getFields()
        )
        return {
            field.getName(): str(field.getLogicalTypeAnnotation()) for field in fields
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self) -> None:
        self._put(self._path, b"")

    def write_text(self, text: str) -> None:
        """Write a small file atomically, so readers never see partial content."""
        uri, conf = self._fs.getUri(), self._fs.getConf()
        if not conf.get(f"fs.AbstractFileSystem.{uri.getScheme()}.impl"):
            # Only FileContext can rename over an existing file. Connectors that don't support it
            # are for object stores, where uploads are already atomic.
            self._put(self._path, text.encode())
            return
        temp_path = self._class("Path")(
            self._path.getParent(), f"_{uuid.uuid4().hex}.draft"
        )
        self._put(temp_path, text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            rename_enum = self._class("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            self._class("FileContext").getFileContext(uri, conf).rename(
                temp_path, self._path, options
            )

    def _put(self, path, content: bytes) -> None:
        stream = self._fs.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()


class ScratchDirectory:
    """A new, randomly named directory. This is the only kind of path that can be deleted, and only by its creator."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = parent / self.name

    def discard(self) -> None:
        self.location._fs.delete(self.location._path, True)
