"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri
        self._path_class = self._java_class("org.apache.hadoop.fs.Path")
        self._path = self._path_class(uri)
        self._hadoop_settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._hadoop_settings)

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, name)

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.uri = f"{self.uri}/{name}"
        child._path = self._path_class(child.uri)
        return child

    def qualified_uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid several Py4J round trips per file.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def visible_names(self) -> list[str]:
        """Return `names` without the hidden entries that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(_HIDDEN_PREFIXES)]

    def data_files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each non-hidden file under this directory."""
        for status in self._files.listStatus(self._path) if self.exists() else ():
            name = status.getPath().getName()
            if name.startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name).data_files()
                )
            else:
                yield name, status.getLen()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of this file, decompressing it if its extension matches a codec."""
        codec_factory = self._java_class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._hadoop_settings)
        codec = codec_factory.getCodec(self._path)
        raw_stream = self._files.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def create_marker(self) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._files.create(self._path, False).close()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def copy_file_to(self, target: Location, prefix: bytes = b"") -> None:
        """Copy this file to `target`, prepending `prefix` to its contents."""
        source = self._files.open(self._path)
        sink = target._files.create(target._path, True)
        sink.write(prefix)
        self._java_class("org.apache.hadoop.io.IOUtils").copyBytes(
            source, sink, self._hadoop_settings, True
        )

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def scratch_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)
