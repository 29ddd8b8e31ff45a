"""File system operations for any storage backend in the session's Hadoop configuration."""

import io
import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

_BUFFER_BYTES = 2**20


class Folder:
    """Driver-side directory access for listings and small control files. Tasks write all data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named file in it, exists."""
        return self._files.exists(self._child(name))

    def create(self) -> None:
        self._files.mkdirs(self._path_of(self.uri))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            match.getPath().toString()[len(self.uri) + 1 :] for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        parent_dir = posixpath.dirname(name)
        temp_path = self._child(posixpath.join(parent_dir, f"_{uuid.uuid4().hex}.tmp"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._child(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, yield its name and delete it recursively on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_of(f"{self.uri}/{name}")


def task_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use on an executor.

    Hadoop does not percent-encode URI paths, whereas Arrow expects them encoded.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def list_files_on_executor(folder_uri: str) -> Iterator[tuple[str, int, int]]:
    """Yield the name, size and mtime (ms) of each file directly in a directory, if it exists.

    Local or mounted directories are scanned lazily. For other storage, Arrow loads the full list.
    """
    fs, root = task_file_system(folder_uri)
    if fs.get_file_info(root).type != pyarrow.fs.FileType.Directory:
        return
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        with os.scandir(root) as entries:
            for entry in filter(os.DirEntry.is_file, entries):
                with suppress(FileNotFoundError):
                    yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 10**6
    else:
        for file_info in fs.get_file_info(pyarrow.fs.FileSelector(root)):
            if file_info.is_file:
                yield file_info.base_name, file_info.size, (
                    file_info.mtime_ns or 0
                ) // 10**6


def exists_on_executor(folder_uri: str, name: str) -> bool:
    fs, root = task_file_system(folder_uri)
    return fs.get_file_info(posixpath.join(root, name)).is_file


def open_on_executor(file_uri: str) -> BinaryIO:
    """Open a buffered, seekable stream on an executor without loading the whole file."""
    fs, path = task_file_system(file_uri)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def write_on_executor(
    folder_uri: str, name: str, content: bytes | Iterable[bytes]
) -> None:
    """Write bytes or an iterable of chunks to a file from an executor.

    The file only becomes visible once complete, so task retries are safe.
    """
    fs, root = task_file_system(folder_uri)
    target_path = posixpath.join(root, name)
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f"_{uuid.uuid4().hex}.tmp"
    )
    fs.create_dir(posixpath.dirname(target_path))
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        stream.writelines([content] if isinstance(content, bytes) else content)
    fs.move(temp_path, target_path)
